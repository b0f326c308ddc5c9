"""Live jobs from a database connector's feed: mirrored source tables, and raw topic to dimensions.

Both keep their tables by key and in the order of the source's log, whatever order records arrive in.
So late events never overwrite newer rows, and batch boundaries, repeats and restarts change nothing.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.functions.joins import materialize_small
from tributary.functions.json import json_object, string_member
from tributary.functions.text import utf8_text
from tributary.operators import changes as C
from tributary.operators import debezium as D
from tributary.operators import dimensions as DIM
from tributary.operators import routing as RT
from tributary.operators import rules as R
from tributary.sinks.files import write_batch
from tributary.sinks.keyed import KeyedTables
from tributary.sinks.tables import is_plain, publish_dimensions
from tributary.sinks.topics import start, write_records
from tributary.sources.topics import KafkaTopic, open_stream, read_all, read_topic, spread
from tributary.streaming.jobs import batch_exists
from tributary.workspace import make_folder

_ORDER = "source_ts_ms long, file string, pos long, row int, timestamp timestamp, partition int, offset long"
SOURCE_ROW = f"table string, id_text string, {_ORDER}, deleted boolean, values map<string,string>"
DIMENSION_ROW = f"sink_table string, pk_value string, {_ORDER}, kept map<string,string>"


def _broken(records: DataFrame) -> DataFrame:
    """Records that hold something else than one JSON object; a missing value is no fault in this feed."""
    found = C.classify_records(records, dedup=False).where("reason <> 'null'")
    return found.select("partition", "offset", F.col("text").alias("raw_text"), "reason")


# ---------------------------------------------------------------------------
# Source tables


@dataclass
class SourceReplica:
    """A running (or finished) mirror; ``tables`` has one table for each source table."""

    spark: SparkSession
    out: str
    tables: KeyedTables
    stream: StreamingQuery | None = None

    def cells(self) -> DataFrame:
        """One row per present source row and member: ``table, id_text, column_name, column_value``."""
        rows = self.tables.rows().where("NOT deleted")
        return rows.select("table", "id_text", F.explode("values").alias("column_name", "column_value"))

    def quarantine(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.out}/quarantine").dropDuplicates(["partition", "offset"]).drop("batch_id")


def run_source_replica(spark: SparkSession, source: str | KafkaTopic, out: str, checkpoint: str, database: str,
                       namespace: str | None = None, available_now: bool = False, max_files_per_trigger: int | None = None,
                       buckets: int = 16) -> SourceReplica:
    """Mirror every table of ``database`` below ``out`` as its source last had it.

    A deleted row stays in its table as a mark with its place in the log, so an outdated event
    does not revive it, while a later one does.  With ``namespace`` each source table is also a
    catalog table ``(id_text, values)`` of the present rows.
    """
    tables = KeyedTables(spark, f"{out}/tables", SOURCE_ROW, "table", ["id_text"], D.SOURCE_ORDER, buckets)
    replica = SourceReplica(spark, out, tables)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = spread(batch)
        write_batch(_broken(batch), f"{out}/quarantine", batch_id)
        tables.merge(D.source_rows(batch, database), batch_id)
        if namespace:
            shown = {t: {"id_text": "id_text", "values": "`values`"} for t in tables.paths() if is_plain(t)}
            tables.publish(namespace, shown, where="NOT deleted", keys=dict.fromkeys(shown, "id_text"))

    stream = open_stream(spark, source, max_files_per_trigger)
    replica.stream = start(stream.writeStream.foreachBatch(handle), checkpoint, available_now, "source_replica")
    return replica


# ---------------------------------------------------------------------------
# Raw topic and dimensions


@dataclass
class LiveDimensions:
    """The running (or finished) streams of both layers, and what they have written so far."""

    spark: SparkSession
    out: str
    raw: str | KafkaTopic
    tables: KeyedTables
    streams: list[StreamingQuery]

    def cells(self) -> DataFrame:
        """One row per dimension row and column that any accepted version of its rule lists."""
        return DIM.table_cells(self.tables.rows(), R.table_columns(R.accepted_sets(self._feed())))

    def _feed(self) -> DataFrame:
        return read_topic(self.spark, f"{self.out}/rule_log")

    def side(self, name: str) -> DataFrame:
        """Records set aside: ``quarantine`` (broken), ``rejects`` (without values, time or key) or ``unrouted``."""
        return self.spark.read.parquet(f"{self.out}/{name}").dropDuplicates(["partition", "offset"])


def _rule_set(versions: DataFrame) -> set[tuple]:
    return {(v["source_table"], v["sink_table"], tuple(v["columns"]), v["sink_pk"], v["valid_from_ms"], v["valid_to_ms"])
            for v in versions.collect()}


def edited_tables(former: set[tuple], now: set[tuple]) -> frozenset[str]:
    """Target tables of every source table whose rule versions changed."""
    edited = {version[0] for version in former ^ now}
    return frozenset(version[1] for version in former | now if version[0] in edited)


def run_connector_to_dimensions(spark: SparkSession, source: str | KafkaTopic, rule_source: str | KafkaTopic, out: str,
                                checkpoints: str, database: str, raw: str | KafkaTopic | None = None,
                                namespace: str | None = None, available_now: bool = False,
                                max_files_per_trigger: int | None = None, buckets: int = 16) -> LiveDimensions:
    """Run both layers: forward the events of ``database`` to a raw topic, and build dimensions from that.

    The first stream writes every event of the database, unchanged, to ``raw`` (a folder below
    ``out`` unless given).  The second reads it back, routes each event by the rule version in
    force at its time at the source, and merges it into the dimension tables.  The rule feed's
    present content is loaded before the first event.  When a rule changes later, its target
    tables are filled anew from the raw topic, so the result does not depend on which came first.

    With ``namespace`` every rule's target table is in the catalog from the first batch on, with
    its columns as text; it gets more when a rule widens.
    """
    raw, rule_log = raw or f"{out}/raw", f"{out}/rule_log"
    tables = KeyedTables(spark, f"{out}/tables", DIMENSION_ROW, "sink_table", ["pk_value"], D.SOURCE_ORDER, buckets)
    for folder in (rule_log, raw):
        if isinstance(folder, str):
            make_folder(spark, folder)

    def versions_of(batch_id: int) -> DataFrame:
        return materialize_small(spark.read.parquet(f"{out}/versions/batch_id={batch_id}"))

    def rows_of(events: DataFrame, versions: DataFrame) -> DataFrame:
        matched = RT.match_versions(events, versions).where(F.col("pk_value").isNotNull())
        return matched.select("sink_table", "pk_value", *D.SOURCE_ORDER, "kept")

    def handle(batch: DataFrame, batch_id: int) -> None:
        feed = read_topic(spark, rule_log)
        if not batch_exists(spark, f"{out}/versions/batch_id={batch_id}"):  # a repeated batch keeps its rules
            write_batch(R.rule_validity_intervals(feed), f"{out}/versions", batch_id)
        versions = versions_of(batch_id)
        anew = edited_tables(_rule_set(versions_of(batch_id - 1)), _rule_set(versions)) if batch_id else frozenset()
        batch = spread(batch).persist()
        try:
            events = D.source_changes(batch, database)
            rows = rows_of(events, versions)
            if anew:
                history = rows_of(D.source_changes(read_all(spark, raw), database), versions)
                rows = rows.where(~F.col("sink_table").isin(*anew)).unionByName(history.where(F.col("sink_table").isin(*anew)))
            tables.merge(rows, batch_id, anew)
            position = ["partition", "offset", "table"]
            unusable = F.when(F.col("data").isNull(), "no_data").when(F.col("ts_ms").isNull(), "no_time")
            rejects = events.select(*position, unusable.alias("reason")).where("reason IS NOT NULL").unionByName(
                RT.match_versions(events, versions).where("pk_value IS NULL").select(*position, F.lit("no_key").alias("reason")))
            write_batch(rejects, f"{out}/rejects", batch_id)
            unrouted = RT.match_versions(events, versions, "left_anti").select(*position, "type", "ts_ms", "data_json")
            write_batch(unrouted, f"{out}/unrouted", batch_id)
        finally:
            batch.unpersist()
        if namespace:
            publish_dimensions(tables, R.provision_plan(feed), namespace)

    def forward(once: bool) -> list[StreamingQuery]:
        feed = open_stream(spark, source, max_files_per_trigger)
        mine = string_member(json_object(utf8_text(F.col("value"))), "source", "db") == database
        return [
            write_records(open_stream(spark, rule_source), rule_log, f"{checkpoints}/rules", once, "rule_log"),
            write_records(feed.where(mine), raw, f"{checkpoints}/raw", once, "raw_topic"),
            start(_broken(feed).writeStream.format("parquet").option("path", f"{out}/quarantine"),
                  f"{checkpoints}/quarantine", once, "quarantine"),
        ]

    streams = forward(True)
    if not available_now:
        streams = forward(False)
    second = open_stream(spark, raw, max_files_per_trigger).writeStream.foreachBatch(handle)
    streams.append(start(second, f"{checkpoints}/dimensions", available_now, "dimensions"))
    return LiveDimensions(spark, out, raw, tables, streams)
