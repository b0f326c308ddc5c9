"""Route kept changes to dimension tables by their source table's rule.

The change side is the large, partitioned stream; the rule side is bounded by
the number of rules (or rule versions), so every join here is a checked
broadcast: one pass over the changes, no shuffle of the change side.

Records landed twice are routed twice; what returns one row per change drops the copies at the
end, when a row is cut down to its kept columns, so whole messages are never shuffled.

Inputs are the internal frames of :mod:`tributary.operators.changes`
(``changes``) and :mod:`tributary.operators.rules` (``current_rules`` or
``rule_validity_intervals``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.functions.joins import broadcast_if_small
from tributary.operators.changes import upserts, with_data_text
from tributary.sources.topics import POSITION


def _kept_names(data, columns):
    return F.array_sort(F.filter(F.map_keys(data), lambda k: F.array_contains(columns, k)))


def _pruned(data_text, columns):
    return F.map_filter(data_text, lambda k, v: F.array_contains(columns, k))


def match_rules(parsed: DataFrame, rules: DataFrame, how: str = "inner") -> DataFrame:
    """Upsert changes joined to the current rule of their table (case-sensitive, database ignored)."""
    r = broadcast_if_small(
        rules.select(
            F.col("source_table").alias("rule_table"), "sink_table", "columns", "sink_pk",
        )
    )
    return upserts(parsed).join(r, F.col("table") == F.col("rule_table"), how).drop("rule_table")


def routed(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Routed changes: kept upserts with an object ``data`` and a rule, pruned and tagged.

    Adds ``kept`` (the pruned exact-text map), ``kept_columns`` (its sorted
    names) and ``pk_value`` (text of the member named by the rule's key).
    """
    m = with_data_text(match_rules(parsed.where(F.col("data").isNotNull()), rules))
    return m.select(
        "*",
        _pruned(F.col("data_text"), F.col("columns")).alias("kept"),
        _kept_names(F.col("data"), F.col("columns")).alias("kept_columns"),
        F.try_element_at(F.col("data_text"), F.col("sink_pk")).alias("pk_value"),
    )


def route_changes(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    return routed(parsed, rules).select(
        "partition", "offset", "table", "type", "sink_table", "kept_columns"
    ).dropDuplicates(POSITION)


def unrouted_changes(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Kept changes with data whose table has no rule: kept for replay, never lost."""
    return match_rules(parsed.where(F.col("data").isNotNull()), rules, "left_anti").select(
        "partition", "offset", "database", "table", "type", "ts"
    )


def tag_sink_table(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    return match_rules(parsed.where(F.col("data").isNotNull()), rules).select(
        "partition", "offset", "database", "table", "type", "sink_table"
    )


def prune_columns(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per matched change and kept data member with its exact text."""
    m = with_data_text(match_rules(parsed, rules))
    kept = m.select("partition", "offset", _pruned(F.col("data_text"), F.col("columns")).alias("kept")).dropDuplicates(POSITION)
    return kept.select("partition", "offset", F.explode("kept").alias("column_name", "column_value"))


def routed_exploded(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """One row per routed change and kept column: the dimension cells the feed produces."""
    r = routed(parsed, rules).select("partition", "offset", "sink_table", "type", "pk_value", "kept").dropDuplicates(POSITION)
    return r.select(
        "partition", "offset", "sink_table", "type", "pk_value",
        F.explode("kept").alias("column_name", "column_value"),
    )


def reject_reason(data, sink_pk):
    key = F.try_element_at(data, sink_pk)
    return (
        F.when(data.isNull(), "no_data")
        .when(key.isNull() | F.is_variant_null(key), "no_key")
    )


def change_rejects(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Matched changes that cannot reach a dimension: no data object, or no key value."""
    m = match_rules(parsed, rules)
    return (
        m.withColumn("reason", reject_reason(F.col("data"), F.col("sink_pk")))
        .where(F.col("reason").isNotNull())
        .select("partition", "offset", "table", "reason")
    )


def routed_accepted(parsed: DataFrame, rules: DataFrame) -> DataFrame:
    """Routed changes that carry a key value: the input of the dimension upsert."""
    r = routed(parsed, rules)
    return r.where(reject_reason(F.col("data"), F.col("sink_pk")).isNull())


def route_for_database(parsed: DataFrame, rules: DataFrame, database: str) -> DataFrame:
    return routed(parsed.where(F.col("database") == database), rules).select(
        "partition", "offset", "table", "sink_table"
    )


# ---------------------------------------------------------------------------
# Routing at event time by rule versions


def match_versions(parsed: DataFrame, versions: DataFrame, how: str = "inner") -> DataFrame:
    """Kept changes with data and ts joined to the rule version in force at ``ts_ms``, or ``ts * 1000`` without it.

    The version side is bounded by the number of rule edits and is broadcast;
    the interval test runs inside the broadcast hash join on the table name.
    With ``how="left"`` every kept change comes back; ``sink_table`` is null where no version routes it.
    """
    v = broadcast_if_small(
        versions.select(
            F.col("source_table").alias("rule_table"), "sink_table", "columns", "sink_pk",
            F.col("valid_from_ms").alias("rule_valid_from_ms"), F.col("valid_to_ms").alias("rule_valid_to_ms"),
        )
    )
    usable = F.col("data").isNotNull() & F.col("ts").isNotNull()
    c = upserts(parsed) if how == "left" else upserts(parsed).where(usable)
    t = F.col("ts_ms") if "ts_ms" in parsed.columns else F.col("ts") * 1000
    cond = (
        (F.col("table") == F.col("rule_table")) & usable
        & (F.col("rule_valid_from_ms").isNull() | (F.col("rule_valid_from_ms") <= t))
        & (F.col("rule_valid_to_ms").isNull() | (t < F.col("rule_valid_to_ms")))
    )
    m = c.join(v, cond, how)
    if how == "left_anti":
        return m
    m = with_data_text(m.drop("rule_table"))
    return m.select(
        "*",
        _pruned(F.col("data_text"), F.col("columns")).alias("kept"),
        _kept_names(F.col("data"), F.col("columns")).alias("kept_columns"),
        F.try_element_at(F.col("data_text"), F.col("sink_pk")).alias("pk_value"),
    )


def route_changes_as_of(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    return match_versions(parsed, versions).select(
        "partition", "offset", "table", "sink_table", "rule_valid_from_ms", "kept_columns"
    )


def routed_cells_as_of(parsed: DataFrame, versions: DataFrame) -> DataFrame:
    """One row per change routed at event time and data member kept by its rule version."""
    return match_versions(parsed, versions).select(
        "partition", "offset", "sink_table", "type", "pk_value",
        F.explode("kept").alias("column_name", "column_value"),
    )


def replay_unrouted(parsed: DataFrame, versions: DataFrame, rules: DataFrame) -> DataFrame:
    """Changes no rule version routed at their time whose table has a rule now.

    Deterministic in its inputs, so replaying it twice gives the same rows.
    """
    missed = match_versions(parsed, versions, "left_anti")
    r = broadcast_if_small(rules.select(F.col("source_table").alias("rule_table"), "sink_table"))
    return missed.join(r, F.col("table") == F.col("rule_table")).select(
        "partition", "offset", "table", "sink_table"
    )
