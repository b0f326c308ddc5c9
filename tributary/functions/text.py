"""Byte and text helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's insignificant white space: space, tab, line feed and carriage return.
JSON_SPACE = " \t\n\r"


def utf8_text(col: Column) -> Column:
    """Decode bytes as UTF-8, replacing each invalid byte sequence with U+FFFD."""
    return F.make_valid_utf8(col.cast("string"))


def trim_space(col: Column) -> Column:
    """Strip leading and trailing Unicode white space (tabs and wide spaces included)."""
    return F.regexp_replace(col, r"(?U)^\s+|\s+$", "")


def utc_day(ts: Column) -> Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / 86_400_000_000).cast("int"))


def utc_hour(ts: Column) -> Column:
    """A timestamp truncated to its UTC hour, whatever the session time zone."""
    return F.timestamp_seconds(F.floor(F.unix_micros(ts) / 3_600_000_000) * 3600)


def exact_time(text: Column) -> Column:
    """The UTC time that a ``yyyy-MM-dd HH:mm:ss`` text names; null unless it is a valid time in exactly that form."""
    time = F.try_to_timestamp(F.concat(text, F.lit("Z")), F.lit("yyyy-MM-dd HH:mm:ssX"))
    return F.when(text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$"), time)


def timed_day(text: Column) -> Column:
    """The UTC date of a ``yyyy-MM-dd HH:mm:ss`` text; null unless it is a valid time in exactly that form."""
    return utc_day(exact_time(text))
