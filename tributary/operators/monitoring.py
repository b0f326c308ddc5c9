"""Monitoring and audit reports over the parsed change stream.

Every report is an aggregate that Spark combines map-side, or a bucketed
ordered scan (:mod:`tributary.functions.ordered`), so none of them puts a
whole topic partition, table or hot row into one task.  Inputs are the
internal frames of :mod:`tributary.operators.changes`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tributary.functions.json import json_type
from tributary.workspace import materialize
from tributary.functions.ordered import bottom_k, next_value, running_max
from tributary.functions.text import utc_day, utc_hour, utf8_text
from tributary.sources.topics import POSITION

ARRIVAL = ["timestamp", "partition", "offset"]

# Offsets per scan bucket when scanning a topic partition in offset order.
OFFSET_BUCKET = 1_000_000


def _lag_seconds():
    """Broker arrival time minus the source ``ts`` (epoch seconds), with microsecond precision."""
    return (F.unix_micros(F.col("timestamp")) - F.col("ts") * 1_000_000) / 1_000_000.0


def id_json(parsed: DataFrame):
    """The ``data.id`` member as JSON text (null when absent or JSON null)."""
    m = F.try_element_at(F.col("data"), F.lit("id"))
    return F.when(m.isNotNull() & ~F.is_variant_null(m), F.to_json(m))


def change_volume_by_table_hour(parsed: DataFrame) -> DataFrame:
    return parsed.groupBy(
        "database", "table", "type", utc_hour(F.col("timestamp")).alias("hour")
    ).agg(F.count(F.lit(1)).alias("records"))


def ingest_lag_stats(parsed: DataFrame) -> DataFrame:
    lag = _lag_seconds()
    return parsed.where(F.col("table").isNotNull() & F.col("ts").isNotNull()).groupBy("table").agg(
        F.count(F.lit(1)).alias("records"),
        F.min(lag).alias("min_lag_s"),
        F.avg(lag).alias("avg_lag_s"),
        F.max(lag).alias("max_lag_s"),
    )


def ingest_lag_quantiles(parsed: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Median and tail lag per table in one pass (rank error about ``1/accuracy``)."""
    q = F.percentile_approx(_lag_seconds(), [0.5, 0.95, 0.99], accuracy)
    agg = parsed.where(F.col("table").isNotNull() & F.col("ts").isNotNull()).groupBy("table").agg(
        F.count(F.lit(1)).alias("records"), q.alias("q")
    )
    return agg.select(
        "table", "records",
        F.col("q")[0].alias("p50_lag_s"), F.col("q")[1].alias("p95_lag_s"), F.col("q")[2].alias("p99_lag_s"),
    )


def distinct_keys_changed(parsed: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog estimate of distinct ``data.id`` values per table and arrival day."""
    ids = parsed.where(F.col("table").isNotNull()).select(
        "database", "table", utc_day(F.col("timestamp")).alias("day"), id_json(parsed).alias("id_text")
    ).where(F.col("id_text").isNotNull())
    return ids.groupBy("database", "table", "day").agg(
        F.approx_count_distinct("id_text", rsd).cast("double").alias("approx_keys")
    )


def key_counts(topic: DataFrame) -> DataFrame:
    """Records per exact key bytes over distinct records with a key."""
    recs = topic.select("key", "partition", "offset").dropDuplicates(POSITION).where(F.col("key").isNotNull())
    return recs.groupBy("key").agg(F.count(F.lit(1)).alias("records"))


def hot_keys_top_k(topic: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` keys with the most records; ties broken by key bytes."""
    counts = key_counts(topic)
    total = counts.agg(F.sum("records")).first()[0] or 0
    top = counts.orderBy(F.col("records").desc(), F.col("key").asc()).limit(k)
    w = Window.orderBy(F.col("records").desc(), F.col("key").asc())
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        utf8_text(F.col("key")).alias("key_text"),
        "records",
        (F.col("records") / F.lit(float(total) if total else None)).alias("share"),
    )


def heavy_hitter_keys(topic: DataFrame, share: float = 0.01) -> DataFrame:
    """Keys holding at least ``share`` of all keyed records.

    Counts are exact: the per-key count is a map-side combined aggregate whose
    memory is bounded per task (Spark spills), which also bounds the error at zero.
    """
    counts = key_counts(topic)
    total = counts.agg(F.sum("records")).first()[0] or 0
    return counts.where(F.col("records") >= F.lit(share * total)).select(
        utf8_text(F.col("key")).alias("key_text"), F.col("records").alias("est_records")
    )


def copy_groups(parsed: DataFrame) -> DataFrame:
    """Parsed records grouped by equal key and value bytes (null keys equal each other).

    Groups on SHA-256 digests so the shuffle carries 64 bytes per record instead of the payload.
    """
    g = parsed.groupBy(
        F.sha2(F.col("key"), 256).alias("key_digest"), F.sha2(F.col("value"), 256).alias("value_digest")
    ).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min_by(F.struct("partition", "offset", "table", "type"), F.struct(*ARRIVAL)).alias("first"),
    )
    return g.select(
        "copies",
        F.col("first.partition").alias("partition"),
        F.col("first.offset").alias("offset"),
        F.col("first.table").alias("table"),
        F.col("first.type").alias("type"),
    )


def duplicate_deliveries(parsed: DataFrame) -> DataFrame:
    return copy_groups(parsed).where(F.col("copies") >= 2).select(
        F.col("partition").alias("first_partition"), F.col("offset").alias("first_offset"), "copies", "table"
    )


def dedup_changes(parsed: DataFrame) -> DataFrame:
    """The parsed stream with repeated deliveries removed: the first arrival of each message."""
    return copy_groups(parsed).select("partition", "offset", "table", "type")


def offset_gap_report(topic: DataFrame) -> DataFrame:
    """Missing offset ranges inside each topic partition, scanned in offset buckets."""
    pos = materialize(topic.select(*POSITION).dropDuplicates(POSITION))
    bucket = F.floor(F.col("offset") / OFFSET_BUCKET)
    nxt = next_value(pos, ["partition"], ["offset"], bucket, F.col("offset"), "next_offset")
    gaps = nxt.where(F.col("next_offset") > F.col("offset") + 1)
    return gaps.select(
        "partition",
        (F.col("offset") + 1).alias("gap_start"),
        (F.col("next_offset") - 1).alias("gap_end"),
        (F.col("next_offset") - F.col("offset") - 1).alias("missing"),
    )


def late_changes(parsed: DataFrame, allowance_s: int = 600) -> DataFrame:
    """Records whose ``ts`` is more than ``allowance_s`` behind the largest earlier ``ts`` of their partition."""
    rows = materialize(parsed.where(F.col("ts").isNotNull()).select("partition", "offset", "table", "ts"))
    bucket = F.floor(F.col("offset") / OFFSET_BUCKET)
    scanned = running_max(rows, ["partition"], ["offset"], bucket, F.col("ts"), "max_before", inclusive=False)
    return scanned.where(F.col("ts") < F.col("max_before") - allowance_s).select(
        "partition", "offset", "table", "ts", (F.col("max_before") - F.col("ts")).alias("behind_s")
    )


def _members(parsed: DataFrame, side: str = "data") -> DataFrame:
    return parsed.where(F.col("table").isNotNull() & F.col(side).isNotNull()).select(
        "table", "ts", F.explode(side).alias("column_name", "v")
    )


def observed_payload_schema(parsed: DataFrame) -> DataFrame:
    m = _members(parsed).withColumn("json_type", json_type(F.col("v")))
    return m.groupBy("table", "column_name", "json_type").agg(
        F.count(F.lit(1)).alias("records"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )


def type_conflict_columns(parsed: DataFrame) -> DataFrame:
    s = observed_payload_schema(parsed).where(F.col("json_type") != "null")
    g = s.groupBy("table", "column_name").agg(
        F.array_sort(F.collect_set("json_type")).alias("types"), F.sum("records").alias("records")
    )
    return g.where(F.size("types") >= 2)


def changed_column_stats(parsed: DataFrame) -> DataFrame:
    u = parsed.where((F.col("type") == "update") & F.col("old").isNotNull())
    return u.select("table", F.explode(F.map_keys("old")).alias("column_name")).groupBy(
        "table", "column_name"
    ).agg(F.count(F.lit(1)).alias("updates"))


def null_rate_by_column(parsed: DataFrame) -> DataFrame:
    m = _members(parsed)
    g = m.groupBy("table", "column_name").agg(
        F.count(F.lit(1)).alias("present"),
        F.count(F.when(F.is_variant_null("v"), 1)).alias("nulls"),
    )
    return g.withColumn("null_rate", F.col("nulls") / F.col("present"))


def bootstrap_progress(parsed: DataFrame) -> DataFrame:
    b = parsed.where(F.col("type").isin("bootstrap-start", "bootstrap-insert", "bootstrap-complete"))
    return b.groupBy("database", "table").agg(
        F.min(F.when(F.col("type") == "bootstrap-start", F.col("ts"))).alias("started_ts"),
        F.max(F.when(F.col("type") == "bootstrap-complete", F.col("ts"))).alias("completed_ts"),
        F.count(F.when(F.col("type") == "bootstrap-insert", 1)).alias("rows"),
        F.max(F.col("type") == "bootstrap-complete").alias("complete"),
    )


def committed_transactions(parsed: DataFrame) -> DataFrame:
    t = parsed.where(F.col("xid").isNotNull())
    return t.groupBy("xid").agg(
        F.count(F.lit(1)).alias("records"),
        F.max("is_commit").alias("committed"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.array_sort(F.collect_set("table")).alias("tables"),
    )


def change_sample_per_table(parsed: DataFrame, n: int = 100, seed: int = 17) -> DataFrame:
    """A uniform sample without replacement of ``min(n, count)`` records per table.

    Each record draws a pseudo-random rank from a hash of its position and the
    seed; the ``n`` smallest ranks per table are kept (two salted rounds, so a
    large table is never ranked in one task).
    """
    rows = parsed.where(F.col("table").isNotNull()).select("partition", "offset", "table", "type")
    rank = F.xxhash64(F.col("partition"), F.col("offset"), F.lit(seed))
    return bottom_k(rows, ["table"], rank, n)


def key_change_sessions(parsed: DataFrame, gap_s: int = 1800) -> DataFrame:
    """Bursts of changes to one source row separated by more than ``gap_s`` seconds of quiet.

    Records are first counted per (row, second), which bounds a hot row by the number of
    distinct seconds.  Bursts are found within each day, then joined across days: a day has
    few bursts, so even a hot row leaves little to the second step.  Records landed twice are
    dropped here, where no payload is shuffled with them.
    """
    keys = ["database", "table", "id_text"]
    rows = parsed.where(F.col("table").isNotNull() & F.col("ts").isNotNull()).select(
        *POSITION, "database", "table", id_json(parsed).alias("id_text"), "ts"
    ).where(F.col("id_text").isNotNull()).dropDuplicates(POSITION)
    seconds = rows.groupBy(*keys, "ts").agg(F.count(F.lit(1)).alias("changes")).select(
        *keys, F.floor(F.col("ts") / 86400).alias("day"),
        F.col("ts").alias("session_start"), F.col("ts").alias("session_end"), "changes",
    )
    return _joined_bursts(_joined_bursts(seconds, [*keys, "day"], gap_s), keys, gap_s)


def _joined_bursts(bursts: DataFrame, keys: list[str], gap_s: int) -> DataFrame:
    """Bursts of one group joined where at most ``gap_s`` seconds lie between them."""
    in_order = Window.partitionBy(*keys).orderBy("session_start")
    quiet = F.col("session_start") - F.lag("session_end").over(in_order)
    numbered = bursts.withColumn("begins", F.when(quiet <= gap_s, 0).otherwise(1)).withColumn("burst", F.sum("begins").over(in_order))
    return numbered.groupBy(*keys, "burst").agg(
        F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"), F.sum("changes").alias("changes")
    ).drop("burst")


def pruned_column_stats(routed: DataFrame) -> DataFrame:
    """Per source table, data members that routing removed, and in how many routed changes."""
    lost = routed.select(
        "table", F.explode(F.filter(F.map_keys("data"), lambda k: ~F.array_contains(F.col("columns"), k))).alias("column_name")
    )
    return lost.groupBy("table", "column_name").agg(F.count(F.lit(1)).alias("changes"))


def routing_coverage_by_rule_version(routed_as_of: DataFrame, versions: DataFrame) -> DataFrame:
    """Changes and distinct ``data.id`` values each rule version routed at event time."""
    agg = routed_as_of.groupBy(
        F.col("table").alias("source_table"), F.col("rule_valid_from_ms").alias("valid_from_ms")
    ).agg(
        F.count(F.lit(1)).alias("routed"),
        F.count_distinct(id_json(routed_as_of)).alias("keys"),
    )
    v = versions.select("source_table", "valid_from_ms", "sink_table")
    cond = (v["source_table"] == agg["source_table"]) & v["valid_from_ms"].eqNullSafe(agg["valid_from_ms"])
    return v.join(agg, cond, "left").select(
        v["source_table"], v["valid_from_ms"], v["sink_table"],
        F.coalesce(agg["routed"], F.lit(0)).alias("routed"),
        F.coalesce(agg["keys"], F.lit(0)).alias("keys"),
    )



# Reference SQL (DuckDB) over the landed change_topic: missing offset ranges per partition.
OFFSET_GAP_REPORT_SQL = """
WITH pos AS (SELECT DISTINCT "partition", "offset" FROM change_topic),
nxt AS (SELECT "partition", "offset", lead("offset") OVER (PARTITION BY "partition" ORDER BY "offset") AS next_offset FROM pos)
SELECT "partition", "offset" + 1 AS gap_start, next_offset - 1 AS gap_end, next_offset - "offset" - 1 AS missing
FROM nxt WHERE next_offset > "offset" + 1
"""

# Reference SQL (DuckDB): the ten keys with the most distinct records.
HOT_KEYS_TOP_K_SQL = """
WITH recs AS (SELECT DISTINCT "partition", "offset", key FROM change_topic WHERE key IS NOT NULL),
c AS (SELECT key, count(*) AS records FROM recs GROUP BY key),
t AS (SELECT sum(records) AS n FROM c)
SELECT CAST(row_number() OVER (ORDER BY records DESC, key ASC) AS INTEGER) AS rank, decode(key) AS key_text,
       records, records / n AS share
FROM c, t ORDER BY records DESC, key ASC LIMIT 10
"""
