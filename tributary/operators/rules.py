"""Routing rules: decode the rule feed, apply defaults, refuse bad rules, track versions.

A routing rule says which source table goes to which dimension table, which
columns to keep and which column is the key::

    source_table  sink_table  sink_columns (comma list)  sink_pk  sink_extend

Rules arrive as connector change events of the rule table, in one ordered
feed.  The rule feed is small (one row per rule edit): it is decoded once into
a size-checked local relation, and these operators use windows over the whole
feed freely; their outputs are bounded by the number of rule edits and are
broadcast to the change side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.joins import materialize_small
from tributary.functions.json import json_object, member, object_member, scalar_text
from tributary.functions.text import trim_space, utf8_text
from tributary.sources.topics import POSITION

RULE_FIELDS = ["source_table", "sink_table", "sink_columns", "sink_pk", "sink_extend"]

# A sink table or column name must be a plain SQL identifier.
NAME_PATTERN = r"^[A-Za-z_][A-Za-z0-9_]*$"

# The key column used when a rule gives none.
DEFAULT_KEY = "id"

RULE_COLUMNS = ["source_table", "sink_table", "columns", "sink_pk", "sink_extend"]


def decoded_rules(feed: DataFrame) -> DataFrame:
    """Each distinct rule record that is a JSON object: op, position, time and both images.

    Adds ``has_after``/``has_before``: whether that image is a JSON object.
    """
    text = utf8_text(F.col("value"))
    recs = (
        feed.dropDuplicates(POSITION)
        .select("partition", "offset", "timestamp", json_object(text).alias("rec"))
        .where(F.col("rec").isNotNull())
    )
    rec = F.col("rec")
    cols = [
        "partition", "offset", "timestamp",
        scalar_text(member(rec, "op")).alias("op"),
        F.try_variant_get(member(rec, "source", "ts_ms"), "$", "bigint").alias("source_ts_ms"),
    ]
    for side, image in (("a_", "after"), ("b_", "before")):
        cols += [scalar_text(member(rec, image, f)).alias(side + f) for f in RULE_FIELDS]
    cols += [
        object_member(rec, "after").isNotNull().alias("has_after"),
        object_member(rec, "before").isNotNull().alias("has_before"),
    ]
    return recs.select(*cols)


def decode_rules(feed: DataFrame) -> DataFrame:
    """The public form of :func:`decoded_rules`: no defaults, values copied exactly."""
    return decoded_rules(feed).drop("timestamp", "has_after", "has_before")


def clean_columns(sink_columns):
    """Split a whitelist on commas, trim items, drop empty and repeated ones, keep order and case."""
    items = F.transform(F.split(sink_columns, ",", -1), lambda x: trim_space(x))
    return F.array_distinct(F.filter(items, lambda x: x != ""))


def with_defaults(decoded: DataFrame) -> DataFrame:
    """Decoded rule records with an after image, defaults applied (keeps op and time)."""
    pk = trim_space(F.col("a_sink_pk"))
    return decoded.where("has_after").select(
        "partition", "offset", "op", "source_ts_ms", "b_source_table",
        F.col("a_source_table").alias("source_table"),
        F.col("a_sink_table").alias("sink_table"),
        clean_columns(F.col("a_sink_columns")).alias("columns"),
        F.when(pk.isNull() | (pk == ""), F.lit(DEFAULT_KEY)).otherwise(pk).alias("sink_pk"),
        F.coalesce(F.col("a_sink_extend"), F.lit("")).alias("sink_extend"),
    )


def default_rules(feed: DataFrame) -> DataFrame:
    return with_defaults(decoded_rules(feed)).select(
        "partition", "offset", "source_table", "sink_table", "columns", "sink_pk", "sink_extend"
    )


def refusal_reason(columns, sink_table, sink_pk):
    """Why a cleaned rule is refused, or null when it is accepted."""
    def good_name(c):
        return F.coalesce(c.rlike(NAME_PATTERN), F.lit(False))

    return (
        F.when(columns.isNull(), "null_columns")
        .when(F.size(columns) == 0, "empty_columns")
        .when(~good_name(sink_table) | ~F.forall(columns, good_name), "bad_name")
        .when(sink_pk.contains(","), "composite_key")
        .when(~F.array_contains(columns, sink_pk), "key_not_listed")
    )


def judged_rules(feed: DataFrame) -> DataFrame:
    return _judged(decoded_rules(feed))


def _judged(decoded: DataFrame) -> DataFrame:
    cleaned = with_defaults(decoded)
    return cleaned.withColumn(
        "reason", refusal_reason(F.col("columns"), F.col("sink_table"), F.col("sink_pk"))
    )


def rule_rejects(feed: DataFrame) -> DataFrame:
    """Refused rule records with the first reason that applies; they change no rule."""
    return judged_rules(feed).where(F.col("reason").isNotNull()).select(
        "partition", "offset", "source_table", "reason"
    )


def rule_events(feed: DataFrame) -> DataFrame:
    """What each record does to the rule of a source table, in feed order.

    ``action`` is ``set`` (an accepted r, c or u image) or ``retire`` (a delete,
    or an update that renames ``source_table`` away).  Refused records do nothing.
    """
    decoded = materialize_small(decoded_rules(feed))
    judged = _judged(decoded)
    accepted = judged.where(F.col("reason").isNull() & F.col("op").isin("r", "c", "u"))
    rule = F.struct(*[F.col(c) for c in RULE_COLUMNS[1:]])
    sets = accepted.select(
        "partition", "offset", "op", "source_ts_ms", "source_table",
        F.lit("set").alias("action"), rule.alias("rule"),
    )
    renames = accepted.where(
        (F.col("op") == "u") & F.col("b_source_table").isNotNull()
        & ~F.col("b_source_table").eqNullSafe(F.col("source_table"))
    ).select(
        "partition", "offset", "op", "source_ts_ms",
        F.col("b_source_table").alias("source_table"),
        F.lit("retire").alias("action"), F.lit(None).cast(rule_type()).alias("rule"),
    )
    deletes = decoded.where((F.col("op") == "d") & F.col("b_source_table").isNotNull()).select(
        "partition", "offset", "op", "source_ts_ms",
        F.col("b_source_table").alias("source_table"),
        F.lit("retire").alias("action"), F.lit(None).cast(rule_type()).alias("rule"),
    )
    return sets.unionByName(renames).unionByName(deletes)


def rule_type() -> str:
    return "struct<sink_table:string,columns:array<string>,sink_pk:string,sink_extend:string>"


def _effective_events(feed: DataFrame) -> DataFrame:
    """The rule events that change a rule: an identical rule sent again neither starts nor ends anything."""
    by_table = Window.partitionBy("source_table").orderBy("partition", "offset")
    prev = F.lag(F.struct("action", "rule")).over(by_table)
    same = (F.col("action") == "set") & (prev.getField("action") == "set") & (prev.getField("rule") == F.col("rule"))
    return rule_events(feed).withColumn("no_op", F.coalesce(same, F.lit(False))).where(~F.col("no_op")).drop("no_op")


def current_rules(feed: DataFrame) -> DataFrame:
    """The rule in force per source table after the whole feed, and the offset that set it."""
    last = _effective_events(feed).groupBy("source_table").agg(
        F.max_by(F.struct("action", "rule", "offset"), F.struct("partition", "offset")).alias("last")
    )
    return last.where(F.col("last.action") == "set").select(
        "source_table",
        F.col("last.rule.sink_table").alias("sink_table"),
        F.col("last.rule.columns").alias("columns"),
        F.col("last.rule.sink_pk").alias("sink_pk"),
        F.col("last.rule.sink_extend").alias("sink_extend"),
        F.col("last.offset").alias("set_offset"),
    )


def rule_validity_intervals(feed: DataFrame) -> DataFrame:
    """Every accepted rule version with the event-time interval in which it is in force.

    A resent identical rule starts no version and ends none.  Snapshot versions
    (op ``r``) are in force from the beginning of time (``valid_from_ms`` null).
    """
    by_table = Window.partitionBy("source_table").orderBy("partition", "offset")
    versions = _effective_events(feed).withColumn("valid_to_ms", F.lead("source_ts_ms").over(by_table))
    return versions.where(F.col("action") == "set").select(
        "source_table",
        F.col("rule.sink_table").alias("sink_table"),
        F.col("rule.columns").alias("columns"),
        F.col("rule.sink_pk").alias("sink_pk"),
        F.when(F.col("op") == "r", F.lit(None).cast("bigint")).otherwise(F.col("source_ts_ms")).alias("valid_from_ms"),
        "valid_to_ms",
    )


# ---------------------------------------------------------------------------
# Target tables


def accepted_sets(feed: DataFrame) -> DataFrame:
    """Every accepted rule image in feed order (``seq``), identical resends included."""
    return rule_events(feed).where(F.col("action") == "set").select(
        "source_table",
        F.col("rule.sink_table").alias("sink_table"),
        F.col("rule.columns").alias("columns"),
        F.col("rule.sink_pk").alias("sink_pk"),
        F.col("rule.sink_extend").alias("sink_extend"),
        "source_ts_ms", "op",
        F.struct("partition", "offset").alias("seq"),
    )


def table_columns(versions: DataFrame) -> DataFrame:
    """Columns of every sink table over its accepted versions, in order of first appearance.

    ``versions`` holds accepted rule versions with ``columns`` and an ordering
    column ``seq``.  Returns ``sink_table, column_name, position`` (from 1).
    Columns are only ever added: a narrower later version drops none.
    """
    cols = versions.select("sink_table", "seq", F.posexplode("columns").alias("pos", "column_name"))
    first = cols.groupBy("sink_table", "column_name").agg(F.min(F.struct("seq", "pos")).alias("first"))
    w = Window.partitionBy("sink_table").orderBy("first")
    return first.select("sink_table", "column_name", F.row_number().over(w).cast("int").alias("position"))


def provision_plan(feed: DataFrame) -> DataFrame:
    """The text columns, key and inert options every rule's target table must have."""
    sets = accepted_sets(feed)
    latest = sets.groupBy("sink_table").agg(
        F.max_by(F.struct("sink_pk", "sink_extend"), F.col("seq")).alias("latest")
    )
    return table_columns(sets).join(latest, "sink_table").select(
        "sink_table", "column_name", "position",
        F.lit("STRING").alias("data_type"),
        (F.col("column_name") == F.col("latest.sink_pk")).alias("is_key"),
        F.col("latest.sink_extend").alias("table_options"),
    )


def dim_column_evolution(feed: DataFrame) -> DataFrame:
    """When each dimension column first appeared, and whether the current rule still lists it."""
    versions = rule_validity_intervals(feed)
    cols = versions.select("sink_table", "valid_from_ms", F.explode("columns").alias("column_name"))
    first = cols.groupBy("sink_table", "column_name").agg(
        F.when(F.count(F.lit(1)) > F.count("valid_from_ms"), F.lit(None).cast("bigint"))
        .otherwise(F.min("valid_from_ms")).alias("added_from_ms")
    )
    now = current_rules(feed).select("sink_table", F.explode("columns").alias("column_name")).distinct()
    now = now.withColumn("listed_now", F.lit(True))
    return first.join(now, ["sink_table", "column_name"], "left").select(
        "sink_table", "column_name", "added_from_ms", F.coalesce("listed_now", F.lit(False)).alias("listed_now")
    )
