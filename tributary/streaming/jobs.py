"""Structured Streaming jobs.

Every job reads a topic as a stream and writes through ``foreachBatch`` into a
``batch_id=N`` partition of its output folder, replacing that partition on a
replay.  With the checkpoint's offset and commit logs this gives exactly-once
output: a restart resumes after the last committed batch, and a batch that
was written but not committed is written again over itself.  Readers of the
output reduce it by record position (or key), which also makes copies that
were landed twice harmless.

Each ``run_*`` function starts its query and returns the
``StreamingQuery``; pass ``available_now=True`` to process what is there and
stop (tests, backfills), or leave it running as a service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.joins import broadcast_if_small, materialize_small
from tributary.functions.text import utf8_text
from tributary.operators import changes as C
from tributary.operators import debezium as D
from tributary.operators import dimensions as DIM
from tributary.operators import routing as RT
from tributary.operators import rules as R
from tributary.operators import upserts as U
from tributary.sinks.files import write_batch
from tributary.sinks.keyed import KeyedTables
from tributary.sources.topics import POSITION, read_topic, read_topic_stream
from tributary.workspace import materialize


def _start(stream: DataFrame, handler, checkpoint: str, available_now: bool, name: str | None = None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    if name:
        w = w.queryName(name)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="30 seconds")
    return w.start()


def _finish(q: StreamingQuery, available_now: bool) -> StreamingQuery:
    if available_now:
        q.awaitTermination()
        if q.exception():
            raise q.exception()
    return q


def batch_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")  # a folder without it was only half written
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


# ---------------------------------------------------------------------------
# Raw layer


def run_raw_forward(spark: SparkSession, source: str, sink: str, checkpoint: str, database: str,
                    console: int = 0, available_now: bool = False,
                    max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Copy every logged change event (c, u, d) of ``database`` from the connector feed to ``sink``.

    Values are forwarded byte for byte with their source position; snapshot
    reads, tombstones, broken records and other databases are skipped.  The first
    ``console`` forwarded rows of each batch are also printed, for watching a running job.
    """
    stream = read_topic_stream(spark, source, max_files_per_trigger)

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = D.ods_forward_rows(df, database)
        write_batch(rows, sink, batch_id)
        if console:
            print(f"Batch: {batch_id}")
            spark.read.parquet(f"{sink}/batch_id={batch_id}").show(console, truncate=False)

    return _finish(_start(stream, handle, checkpoint, available_now, "raw_forward"), available_now)


def raw_forward_output(spark: SparkSession, sink: str) -> DataFrame:
    out = spark.read.parquet(sink)
    return out.dropDuplicates(["src_partition", "src_offset"]).select("src_partition", "src_offset", "value")


def run_console_tap(spark: SparkSession, source: str, sink: str, checkpoint: str, database: str, rows: int = 20,
                    available_now: bool = False) -> StreamingQuery:
    """Forward the change stream to ``sink`` and print it beside that, ``rows`` rows of each batch.

    Only the printed rows come to the driver; Spark's console sink would bring the whole batch.
    """
    return run_raw_forward(spark, source, sink, checkpoint, database, console=rows, available_now=available_now)


# ---------------------------------------------------------------------------
# Topic text source and sinks


def run_text_source(spark: SparkSession, source: str, sink: str, checkpoint: str,
                    available_now: bool = False) -> StreamingQuery:
    """Read a topic without end as text values (a null value becomes ``''``), resuming from the checkpoint."""
    stream = read_topic_stream(spark, source)

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.select(*POSITION, F.coalesce(utf8_text(F.col("value")), F.lit("")).alias("value_text"))
        write_batch(rows, sink, batch_id)

    return _finish(_start(stream, handle, checkpoint, available_now, "text_source"), available_now)


def text_source_output(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).dropDuplicates(POSITION).select(*POSITION, "value_text")


def run_exactly_once_sink(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          available_now: bool = False) -> StreamingQuery:
    """Append each record's value text to ``sink`` exactly once, across stops, restarts and replays."""
    stream = read_topic_stream(spark, source)

    def handle(df: DataFrame, batch_id: int) -> None:
        rows = df.select(
            F.col("partition").alias("src_partition"), F.col("offset").alias("src_offset"),
            F.coalesce(utf8_text(F.col("value")), F.lit("")).alias("value"),
        )
        write_batch(rows, sink, batch_id)

    return _finish(_start(stream, handle, checkpoint, available_now, "exactly_once_sink"), available_now)


def exactly_once_output(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(sink).dropDuplicates(["src_partition", "src_offset"]).select("value")


# ---------------------------------------------------------------------------
# Dimensions and upsert topics


def run_upsert_dimensions(spark: SparkSession, source: str, rules: DataFrame, sink: str, checkpoint: str,
                          available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Upsert each micro-batch's latest routed row per dimension key into ``sink``."""
    stream = read_topic_stream(spark, source, max_files_per_trigger)
    fixed = materialize_small(rules)

    def handle(df: DataFrame, batch_id: int) -> None:
        latest = DIM.latest_per_key(RT.routed_accepted(C.changes(df), fixed))
        write_batch(latest, sink, batch_id)

    return _finish(_start(stream, handle, checkpoint, available_now, "upsert_dimensions"), available_now)


def upsert_dimensions_output(spark: SparkSession, sink: str, rules: DataFrame) -> DataFrame:
    """The dimension cells after all batches: the latest row per key across batches."""
    batches = spark.read.parquet(sink)
    win = DIM.latest_per_key(batches.select(*DIM.DIM_KEY, "timestamp", "partition", "offset", "table", "kept"))
    r = rules.select(F.col("source_table").alias("rule_table"), F.col("sink_table").alias("rule_sink"), "columns")
    joined = win.join(broadcast_if_small(r), (win["table"] == r["rule_table"]) & (win["sink_table"] == r["rule_sink"]))
    return DIM.explode_columns(joined)


def run_upsert_topic_table(spark: SparkSession, source: str, sink: str, checkpoint: str,
                           available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep a table current from a keyed upsert topic: each batch's last record per key, tombstones included."""
    stream = read_topic_stream(spark, source, max_files_per_trigger)

    def handle(df: DataFrame, batch_id: int) -> None:
        write_batch(U.last_per_key(df), sink, batch_id)

    return _finish(_start(stream, handle, checkpoint, available_now, "upsert_topic_table"), available_now)


def upsert_topic_table_output(spark: SparkSession, sink: str) -> DataFrame:
    batches = spark.read.parquet(sink).drop("batch_id")
    return U.live_rows(U.merge_last(batches))


# ---------------------------------------------------------------------------
# Windowed counts and redelivery filter


WINDOW_COUNT = "kind string, table string, window_start timestamp, records long, batch long"
SEEN_BLOCK = "kind string, partition int, block long, seen array<struct<first:long,last:long>>, batch long"

# Offsets in one row of what has been seen; a row holds the ranges without gaps, mostly a single one.
BLOCK = 65_536


def _stored_counts(spark: SparkSession, sink: str) -> KeyedTables:
    return KeyedTables(spark, f"{sink}/counts", WINDOW_COUNT, "kind", ["table", "window_start"], ["batch"], buckets=4)


def _ranges(pieces: DataFrame) -> DataFrame:
    """Offset ranges (``partition, block, first, last``) joined where they touch: one row a block."""
    by_first = Window.partitionBy("partition", "block").orderBy("first")
    reached = F.max("last").over(by_first.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.when(reached.isNull() | (F.col("first") > reached + 1), 1).otherwise(0)
    joined = pieces.withColumn("begins", begins).withColumn("run", F.sum("begins").over(by_first))
    runs = joined.groupBy("partition", "block", "run").agg(F.min("first").alias("first"), F.max("last").alias("last"))
    return runs.groupBy("partition", "block").agg(F.collect_list(F.struct("first", "last")).alias("seen"))


def run_windowed_counts(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Keep the number of parsed changes per table and UTC hour of ``ts``.

    No watermark decides what is too late: each batch adds to the stored counts of its windows.
    Copies of a record count once however far apart they land, because the offsets counted so far
    are stored too, as ranges.  So what is stored grows with the windows, and by one row for
    ``BLOCK`` records.
    """
    stream = read_topic_stream(spark, source, max_files_per_trigger)
    counts = _stored_counts(spark, sink)
    seen = KeyedTables(spark, f"{sink}/seen", SEEN_BLOCK, "kind", ["partition", "block"], ["batch"], buckets=4)

    def handle(df: DataFrame, batch_id: int) -> None:
        parsed = C.changes(df, dedup=False).where(F.col("table").isNotNull() & F.col("ts").isNotNull())
        rows = materialize(parsed.select(
            *POSITION, F.expr(f"offset div {BLOCK}").alias("block"), "table",
            F.timestamp_seconds(F.floor(F.col("ts") / 3600) * 3600).alias("window_start")).dropDuplicates(POSITION))
        blocks = seen.lookup(rows, "offsets").select("partition", "block", "seen")
        counted = F.exists("seen", lambda r: F.col("offset").between(r["first"], r["last"]))
        fresh = materialize(rows.join(blocks, ["partition", "block"], "left").where(~F.coalesce(counted, F.lit(False))).drop("seen"))
        more = fresh.groupBy("table", "window_start").agg(F.count(F.lit(1)).alias("more"))
        total = more.join(counts.lookup(more, "changes").select("table", "window_start", "records"), ["table", "window_start"], "left")
        counts.merge(total.select(
            F.lit("changes").alias("kind"), "table", "window_start", (F.coalesce("records", F.lit(0)) + F.col("more")).alias("records"),
            F.lit(batch_id).cast("long").alias("batch")), batch_id)
        # Last, so that a batch repeated after a stop in between finds its records uncounted and its counts stored.
        pieces = fresh.select("partition", "block", F.col("offset").alias("first"), F.col("offset").alias("last")).unionByName(
            blocks.select("partition", "block", F.inline("seen")))
        seen.merge(_ranges(pieces).select(
            F.lit("offsets").alias("kind"), "partition", "block", "seen", F.lit(batch_id).cast("long").alias("batch")), batch_id)

    return _finish(_start(stream, handle, checkpoint, available_now, "windowed_counts"), available_now)


def windowed_counts_output(spark: SparkSession, sink: str) -> DataFrame:
    """Changes per table and window over all batches so far."""
    return _stored_counts(spark, sink).rows().select("table", "window_start", "records")


def run_dedup_redelivered(spark: SparkSession, source: str, sink: str, checkpoint: str,
                          window_s: int = 3600, available_now: bool = False) -> StreamingQuery:
    """Drop a parsed record when a copy (equal key and value bytes) arrived at most ``window_s`` earlier.

    State is a folder of (identity, last arrival) per batch, trimmed to
    identities seen within ``2 * window_s`` of the batch's newest arrival, so
    it is bounded by the arrival rate, not by the stream's length.
    """
    stream = read_topic_stream(spark, source)
    state_root = f"{sink}/_state"
    out_root = f"{sink}/kept"

    def handle(df: DataFrame, batch_id: int) -> None:
        p = C.changes(df).select(
            *POSITION, "timestamp", "table",
            F.sha2(F.col("key"), 256).alias("kd"), F.sha2(F.col("value"), 256).alias("vd"),
        ).withColumn("is_state", F.lit(False))
        prev = f"{state_root}/batch_id={batch_id - 1}"
        if batch_id > 0 and batch_exists(spark, prev):
            st = spark.read.parquet(prev).select(
                F.lit(None).cast("int").alias("partition"), F.lit(None).cast("bigint").alias("offset"),
                F.col("last_ts").alias("timestamp"), F.lit(None).cast("string").alias("table"),
                "kd", "vd", F.lit(True).alias("is_state"),
            )
            p = p.unionByName(st)
        w = Window.partitionBy("kd", "vd").orderBy("timestamp", "partition", "offset")
        p = p.withColumn("prev_ts", F.lag("timestamp").over(w))
        gap = F.unix_micros("timestamp") - F.unix_micros("prev_ts")
        kept = p.where(~F.col("is_state") & (F.col("prev_ts").isNull() | (gap > window_s * 1_000_000)))
        write_batch(kept.select(*POSITION, "table"), out_root, batch_id)
        newest = p.agg(F.max("timestamp")).first()[0]
        if newest is not None:
            horizon = F.lit(newest) - F.expr(f"INTERVAL {2 * window_s} SECONDS")
            state = p.groupBy("kd", "vd").agg(F.max("timestamp").alias("last_ts")).where(F.col("last_ts") >= horizon)
            write_batch(state, state_root, batch_id)

    return _finish(_start(stream, handle, checkpoint, available_now, "dedup_redelivered"), available_now)


def dedup_redelivered_output(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/kept").dropDuplicates(POSITION).select(*POSITION, "table")


# ---------------------------------------------------------------------------
# Routing with live rules


def run_route_live_rules(spark: SparkSession, change_source: str, rule_source: str, sink: str, checkpoint: str,
                         available_now: bool = False, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Route the change stream by the rules present when each micro-batch runs.

    Each batch reads the rule feed afresh, so edits apply without a restart.
    The rules a batch used are stored with it, so a replayed batch routes
    exactly as before.
    """
    stream = read_topic_stream(spark, change_source, max_files_per_trigger)

    def handle(df: DataFrame, batch_id: int) -> None:
        used = f"{sink}/_rules/batch_id={batch_id}"
        if batch_exists(spark, used):
            rules = spark.read.parquet(used)
        else:
            rules = R.current_rules(read_topic(spark, rule_source))
            write_batch(rules, f"{sink}/_rules", batch_id)
            rules = spark.read.parquet(used)
        cells = RT.routed(C.changes(df), rules).select(
            *POSITION, "sink_table", "type", "pk_value", F.explode("kept").alias("column_name", "column_value")
        )
        write_batch(cells, f"{sink}/cells", batch_id)

    return _finish(_start(stream, handle, checkpoint, available_now, "route_live_rules"), available_now)


def route_live_rules_output(spark: SparkSession, sink: str) -> DataFrame:
    return spark.read.parquet(f"{sink}/cells").dropDuplicates([*POSITION, "column_name"]).drop("batch_id")
