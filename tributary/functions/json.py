"""JSON access for change messages.

Structure (is this one JSON object, which members does it have, of which JSON
type) is decided on the JVM with Spark's variant type, so queries that only
look at envelopes never leave whole-stage code generation.

Member *text* is different: a payload value must come out exactly as written
(``41.0`` stays ``41.0`` and ``12345678901234567890.123456789`` keeps every
digit).  Spark's JSON readers print floats through ``double`` and variants
normalise decimals, so :func:`member_texts` turns numbers into marked strings
before it parses.  Catalyst prunes it from every plan that does not use member
values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.functions.text import JSON_SPACE


def _path(*names: str) -> str:
    return "$" + "".join("['" + n.replace("'", "\\'") + "']" for n in names)


def computed(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column that is computed once a row.

    Catalyst copies a plain column's expression into every filter and projection that uses it,
    and each copy parses the text again.  It does not look into a generator.
    """
    return df.select("*", F.explode_outer(F.array(value)).alias(name))


def wrapped_json(text: Column) -> Column:
    """``text`` parsed as the first element of an array, with the text's hash behind it."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit(","), F.xxhash64(text).cast("string"), F.lit("]")))


def one_json_value(text: Column, wrapped: Column | None = None) -> Column:
    """Variant of ``text`` when it holds exactly one JSON value, else null.

    The parser ignores what follows a complete value.  But only if the text is one whole value
    does its hash come out as the second element of ``wrapped`` (``wrapped_json(text)``, where a
    caller has it already), with nothing after it.
    """
    check = F.xxhash64(text)
    wrapped = wrapped_json(text) if wrapped is None else wrapped
    second = F.try_variant_get(wrapped, "$[1]", "bigint")
    single = (second == check) & F.try_variant_get(wrapped, "$[2]", "variant").isNull()
    return F.when(single, F.try_variant_get(wrapped, "$[0]", "variant"))


def starts_object(text: Column) -> Column:
    """True when the first non-space character of ``text`` opens an object."""
    return text.rlike("^[" + JSON_SPACE.replace("\t", "\\t").replace("\n", "\\n").replace("\r", "\\r") + "]*\\{")


def json_object(text: Column, wrapped: Column | None = None) -> Column:
    """Variant of ``text`` when it is exactly one JSON object, else null."""
    return F.when(starts_object(text), one_json_value(text, wrapped))


def with_json_object(df: DataFrame, name: str = "rec", text: str = "text") -> DataFrame:
    """Add the column's JSON object, and as ``wrapped`` what it was taken from, parsing the text once."""
    wrapped = computed(df, "wrapped", wrapped_json(F.col(text)))
    return computed(wrapped, name, json_object(F.col(text), F.col("wrapped")))


def member(v: Column, *names: str) -> Column:
    """The member at ``names`` as a variant (SQL null when missing)."""
    return F.try_variant_get(v, _path(*names), "variant")


def json_type(v: Column) -> Column:
    """JSON type of a variant: string, number, boolean, null, object or array."""
    s = F.schema_of_variant(v)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(s == "STRING", "string")
        .when(s == "BOOLEAN", "boolean")
        .when(s == "VOID", "null")
        .when(s.startswith("OBJECT"), "object")
        .when(s.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def string_member(v: Column, *names: str) -> Column:
    """The member as text when it is a JSON string, else null."""
    m = member(v, *names)
    return F.when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))


def integer_member(v: Column, *names: str) -> Column:
    """The member when it is a JSON integer that fits a BIGINT, else null."""
    m = member(v, *names)
    return F.when(F.schema_of_variant(m) == "BIGINT", F.try_variant_get(m, "$", "bigint"))


def is_true_member(v: Column, *names: str) -> Column:
    """True only when the member is JSON ``true``."""
    m = member(v, *names)
    return F.coalesce(
        F.when(F.schema_of_variant(m) == "BOOLEAN", F.try_variant_get(m, "$", "boolean")),
        F.lit(False),
    )


def object_member(v: Column, *names: str) -> Column:
    """The member as ``MAP<STRING, VARIANT>`` when it is a JSON object, else null."""
    return F.try_variant_get(v, _path(*names), "map<string,variant>")


def scalar_text(m: Column) -> Column:
    """Text of a variant value computed on the JVM: strings as is, JSON null as null.

    Integers, booleans and strings come out exactly; decimals lose trailing
    zeros, so payload values that must keep their digits use :func:`member_texts`.
    """
    return (
        F.when(m.isNull() | F.is_variant_null(m), F.lit(None).cast("string"))
        .when(F.schema_of_variant(m) == "STRING", F.try_variant_get(m, "$", "string"))
        .otherwise(F.to_json(m))
    )


# ---------------------------------------------------------------------------
# Exact member text

# JSON text holds no raw control characters, so these can stand for other text while
# numbers are quoted: an escaped backslash, an escaped quote, a number's start and its end.
_BACKSLASH, _QUOTE, _START, _END = "\x01", "\x02", "\x03", "\x04"
# Mark a string that was a number, and one that only looks like an object or array.
# Unicode reserves these characters for internal use.
_NUMBER, _TEXT = "\ufdd0", "\ufdd1"


def _replace_all(text: Column, pairs: list[tuple[str, str]]) -> Column:
    for old, new in pairs:
        text = F.replace(text, F.lit(old), F.lit(new))
    return text


def _quote_numbers(text: Column) -> Column:
    """Valid JSON with every number written as a string that starts with the number mark.

    Escapes are hidden first, so one flat pattern tells strings from numbers, however long they are.
    """
    hidden = _replace_all(text, [("\\\\", _BACKSLASH), ('\\"', _QUOTE)])
    hidden = F.regexp_replace(hidden, r'"([{\[][^"]*+"\s*+[^:\s])', f'"{_TEXT}$1')
    marked = F.regexp_replace(hidden, '("[^"]*+")|(-?[0-9][-+.0-9eE]*+)', f"$1{_START}$2{_END}")
    return _replace_all(marked, [
        (_START + _END, ""), (_START, '"' + _NUMBER), (_END, '"'), (_QUOTE, '\\"'), (_BACKSLASH, "\\\\"),
    ])


def _plain_json(text: Column) -> Column:
    """JSON as Spark's parser prints it, without marks and with characters instead of surrogate escapes."""
    text = F.replace(F.regexp_replace(text, f'"{_NUMBER}([-+.0-9eE]+)"', "$1"), F.lit(_TEXT), F.lit(""))
    pairs = F.regexp_extract_all(text, F.lit(r"\\uD[89AB][0-9A-F]{2}\\uD[C-F][0-9A-F]{2}"), F.lit(0))
    return F.aggregate(F.array_distinct(pairs), text, lambda done, pair: F.replace(
        done, pair, F.decode(F.unhex(F.replace(pair, F.lit("\\u"), F.lit(""))), "UTF-16BE")))


def _member_text(value: Column) -> Column:
    return F.when(value.rlike(f"^[{_NUMBER}{_TEXT}]"), F.substring(value, 2, 2**31 - 1)).when(
        value.rlike(r"^[{\[]"), _plain_json(value)).otherwise(value)


def with_member_texts(df: DataFrame, text: str, names: list[str], maps: bool = True, whole: bool = True) -> DataFrame:
    """Add ``exact``, the struct of :func:`member_texts` (only its maps or whole texts if asked), read once a row."""
    quoted = computed(df, "quoted", _quote_numbers(F.col(text)))
    return computed(quoted, "exact", _member_structs(F.col("quoted"), names, maps, whole)).drop("quoted")


def member_texts(text: Column, *names: str) -> Column:
    """For each object member in ``names``: its members as exact text, and its compact JSON.

    Returns ``STRUCT<name MAP<STRING,STRING>, name_json STRING, ...>``.  A member
    that is missing, JSON null or not an object gives nulls.  String values are
    unescaped, numbers keep their literal digits, JSON null is SQL null and
    nested objects and arrays are compact JSON.  Half of a surrogate pair reads ``?``.
    """
    return _member_structs(_quote_numbers(text), names)


def _member_structs(quoted: Column, names, with_maps: bool = True, with_whole: bool = True) -> Column:
    maps = F.from_json(quoted, ", ".join(f"`{n}` map<string,string>" for n in names))
    whole = F.from_json(quoted, ", ".join(f"`{n}` string" for n in names))
    fields = []
    for n in names:
        if with_maps:
            fields.append(F.transform_values(maps[n], lambda _, v: _member_text(v)).alias(n))
        if with_whole:
            fields.append(F.when(maps[n].isNotNull(), _plain_json(whole[n])).alias(n + "_json"))
    return F.struct(*fields)
