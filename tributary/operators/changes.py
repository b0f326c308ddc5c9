"""Row-change messages: parse, quarantine and keep upserts.

A row-change message is one JSON object per changed row with the members
``database, table, type, ts, xid, commit, data, old``.  Every record ends up in
exactly one of :func:`parse_changes` and :func:`malformed_changes`, so nothing
is dropped silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.json import (
    integer_member,
    is_true_member,
    object_member,
    one_json_value,
    string_member,
    with_json_object,
    with_member_texts,
)
from tributary.functions.text import utf8_text
from tributary.sources.topics import POSITION

# The operations that can reach a dimension; compared exactly (case and space matter).
UPSERT_TYPES = ("insert", "update", "bootstrap-insert")

PARSED_COLUMNS = [
    "partition", "offset", "timestamp", "database", "table", "type",
    "ts", "xid", "is_commit", "data_json", "old_json",
]


def _reason(value: Column, text: Column, rec: Column, wrapped: Column) -> Column:
    return (
        F.when(value.isNull(), "null")
        .when(text.rlike(r"(?U)^\s*$"), "empty")
        .when(rec.isNotNull(), F.lit(None).cast("string"))
        .when(one_json_value(text, wrapped).isNotNull(), "not_object")
        .otherwise("invalid_json")
    )


def classify_records(topic: DataFrame, dedup: bool = True) -> DataFrame:
    """Each distinct record with its decoded text, its parsed object and a malformed reason.

    ``rec`` is the message as a variant when it is one JSON object; otherwise
    ``reason`` says why not: ``null``, ``empty``, ``not_object`` or ``invalid_json``.
    Streams pass ``dedup=False`` and drop landed copies with a watermark instead.
    """
    text = utf8_text(F.col("value"))
    recs = topic.select("key", "value", "partition", "offset", "timestamp", text.alias("text"))
    if dedup:
        recs = recs.dropDuplicates(POSITION)
    reason = _reason(F.col("value"), F.col("text"), F.col("rec"), F.col("wrapped"))
    return with_json_object(recs).withColumn("reason", reason).drop("wrapped")


def changes(topic: DataFrame, dedup: bool = True) -> DataFrame:
    """The parsed change records with every field later operators need.

    Columns: the record position and ``timestamp``, ``key``, ``value`` (bytes)
    and ``text``; envelope members ``database, table, type, ts, xid,
    is_commit``; ``data`` and ``old`` as ``MAP<STRING, VARIANT>`` (null unless
    an object) for structural work.  Exact payload text is added by
    :func:`with_payload_text`, after filters and joins, so only the records
    that need values pay for it.

    Records landed twice are dropped after parsing, so a query that uses only envelope
    members shuffles those and not the messages.
    """
    recs = classify_records(topic, dedup=False).where(F.col("reason").isNull())
    rec = F.col("rec")
    parsed = recs.select(
        "partition", "offset", "timestamp", "key", "value", "text",
        string_member(rec, "database").alias("database"),
        string_member(rec, "table").alias("table"),
        string_member(rec, "type").alias("type"),
        integer_member(rec, "ts").alias("ts"),
        integer_member(rec, "xid").alias("xid"),
        is_true_member(rec, "commit").alias("is_commit"),
        object_member(rec, "data").alias("data"),
        object_member(rec, "old").alias("old"),
    )
    return parsed.dropDuplicates(POSITION) if dedup else parsed


def with_data_text(df: DataFrame) -> DataFrame:
    """Add only ``data_text`` of what :func:`with_payload_text` adds."""
    if "data_text" in df.columns:
        return df
    return with_member_texts(df, "text", ["data"], whole=False).withColumn("data_text", F.col("exact.data")).drop("exact")


def with_payload_text(df: DataFrame) -> DataFrame:
    """Add ``data_text``/``old_text`` (``MAP<STRING,STRING>`` of exact member text) and
    ``data_json``/``old_json`` (compact JSON) from the message ``text``.

    Frames that already carry ``data_text`` (normalised connector events) are returned as they are.
    """
    if "data_text" in df.columns:
        return df
    return with_member_texts(df, "text", ["data", "old"]).select(
        *df.columns,
        F.col("exact.data").alias("data_text"),
        F.col("exact.data_json").alias("data_json"),
        F.col("exact.old").alias("old_text"),
        F.col("exact.old_json").alias("old_json"),
    )


def parse_changes(topic: DataFrame) -> DataFrame:
    """Every record that is one JSON object, as the fixed change envelope."""
    return with_payload_text(changes(topic)).select(*PARSED_COLUMNS)


def malformed_changes(topic: DataFrame) -> DataFrame:
    """Records that are not one JSON object, with their decoded text and a reason."""
    return classify_records(topic, dedup=False).where(F.col("reason").isNotNull()).select(
        "partition", "offset", F.col("text").alias("raw_text"), "reason"
    ).dropDuplicates(POSITION)


def upserts(parsed: DataFrame) -> DataFrame:
    """Parsed changes whose type is exactly insert, update or bootstrap-insert."""
    return parsed.where(F.col("type").isin(*UPSERT_TYPES))


def keep_upserts(topic: DataFrame) -> DataFrame:
    """The upsert changes of a topic in the public envelope."""
    return with_payload_text(upserts(changes(topic))).select(
        "partition", "offset", "database", "table", "type", "ts", "data_json"
    )
