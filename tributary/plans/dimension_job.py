"""The dimension job: route the change stream by live rules at event time and keep side outputs.

Two streams feed it.  What the rule feed holds is landed in a rule log before the
change stream starts, and later rules follow; the change stream runs one
``foreachBatch`` per micro-batch that

1. reads the rule versions from the rule log (and stores the versions it used,
   so a replayed batch routes exactly as before),
2. shows every rule's target table in the catalog (optional),
3. quarantines malformed records with a reason,
4. writes refused rules, rejected changes (without data, key or time) and unrouted
   changes (for replay),
5. writes one row per routed change and kept column, and merges the latest row per key into
   the dimension tables, of which only the buckets with changes are rewritten.

Every insert or update thus ends up in exactly one of cells, rejects and unrouted.

Every output is a ``batch_id=N`` partition replaced on replay, and the
checkpoints hold offsets, so a restart resumes without duplicates or gaps.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tributary.operators import changes as C
from tributary.operators import dimensions as DIM
from tributary.operators import routing as RT
from tributary.operators import rules as R
from tributary.sinks.files import write_batch, write_folder
from tributary.sinks.keyed import KeyedTables
from tributary.sinks.tables import publish_dimensions
from tributary.sources.topics import POSITION, RECORD_SCHEMA, read_topic_stream, spread
from tributary.streaming.jobs import batch_exists, _finish, _start

DIMENSION_ROW = "sink_table string, pk_value string, timestamp timestamp, partition int, offset long, kept map<string,string>"

CELL_COLUMNS = ["partition", "offset", "sink_table", "type", "pk_value", "column_name", "column_value"]


@dataclass
class DimensionJobResult:
    spark: SparkSession
    out: str
    changes: StreamingQuery
    rules: StreamingQuery
    tables: KeyedTables

    def cells(self) -> DataFrame:
        """One row per routed change and kept column, across all batches."""
        c = self.spark.read.parquet(f"{self.out}/cells")
        return c.dropDuplicates([*POSITION, "column_name"]).select(*CELL_COLUMNS)

    def side(self, name: str) -> DataFrame:
        """A side output: ``quarantine``, ``rule_rejects``, ``change_rejects`` or ``unrouted``."""
        return self.spark.read.parquet(f"{self.out}/{name}")


def run_dimension_job(spark: SparkSession, change_source: str, rule_source: str, out: str, checkpoints: str,
                      namespace: str | None = None, available_now: bool = False,
                      max_files_per_trigger: int | None = None, buckets: int = 16) -> DimensionJobResult:
    """Start (or resume) the dimension job; see the module docstring for what it writes under ``out``."""
    rule_log = f"{out}/rule_log"
    tables = KeyedTables(spark, f"{out}/tables", DIMENSION_ROW, "sink_table", ["pk_value"], DIM.ARRIVAL, buckets)

    def land_rules(df: DataFrame, batch_id: int) -> None:
        write_batch(df, rule_log, batch_id)

    def start_rules(once: bool) -> StreamingQuery:
        return _start(read_topic_stream(spark, rule_source), land_rules, f"{checkpoints}/rules", once, "rule_log")

    rules_query = _finish(start_rules(True), True)
    if not available_now:
        rules_query = start_rules(False)

    def handle(df: DataFrame, batch_id: int) -> None:
        feed = spark.read.schema(RECORD_SCHEMA).parquet(f"{rule_log}/batch_id=*")
        used = f"{out}/_versions/batch_id={batch_id}"
        if not batch_exists(spark, used):
            write_batch(R.rule_validity_intervals(feed), f"{out}/_versions", batch_id)
        versions = spark.read.parquet(used)
        write_folder(R.rule_rejects(feed), f"{out}/rule_rejects")
        df = spread(df)
        write_batch(C.malformed_changes(df), f"{out}/quarantine", batch_id)
        # Every change is parsed and routed once; a routed one keeps its columns only, another its message.
        found = RT.match_versions(C.changes(df, dedup=False), versions, "left").select(
            *POSITION, "timestamp", "database", "table", "type", "ts", "sink_table", "pk_value", "kept",
            F.col("data").isNotNull().alias("has_data"), F.when(F.col("sink_table").isNull(), F.col("text")).alias("text"),
        ).dropDuplicates(POSITION).persist()
        try:
            m = found.where(F.col("sink_table").isNotNull())
            cells = m.select(
                *POSITION, "sink_table", "type", "pk_value", F.explode("kept").alias("column_name", "column_value")
            )
            write_batch(cells, f"{out}/cells", batch_id)
            tables.merge(m.where(F.col("pk_value").isNotNull()).select(*tables.schema.names), batch_id)
            ruled = versions.select(F.col("source_table").alias("table")).distinct()
            missed = found.where(F.col("sink_table").isNull())
            usable = F.col("has_data") & F.col("ts").isNotNull()
            rejects = missed.where(~usable).join(F.broadcast(ruled), "table", "left_semi").select(
                *POSITION, "table", F.when(F.col("has_data"), "no_time").otherwise("no_data").alias("reason")
            ).unionByName(m.where(F.col("pk_value").isNull()).select(*POSITION, "table", F.lit("no_key").alias("reason")))
            write_batch(rejects, f"{out}/change_rejects", batch_id)
            unmatched = missed.where(usable).unionByName(missed.where(~usable).join(F.broadcast(ruled), "table", "left_anti"))
            unrouted = C.with_payload_text(unmatched).select(
                *POSITION, "database", "table", "type", "ts", "data_json"
            )
            write_batch(unrouted, f"{out}/unrouted", batch_id)
        finally:
            found.unpersist()
        if namespace:
            publish_dimensions(tables, R.provision_plan(feed), namespace)

    q = _start(read_topic_stream(spark, change_source, max_files_per_trigger), handle,
               f"{checkpoints}/changes", available_now, "dimension_job")
    _finish(q, available_now)
    return DimensionJobResult(spark, out, q, rules_query, tables)
