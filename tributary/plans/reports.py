"""One function per report or job result, each taking ``(spark, data_dir)``.

``data_dir`` is a folder holding the landed topics and tables as
``<name>.parquet``: ``change_topic`` (row changes of the shop database),
``binlog_topic`` (connector events), ``rule_feed`` (routing-rule changes),
``keyed_topic`` (member upsert topic), ``payment_topic`` (payment events) and
``product_rows`` (the product table read at the snapshot time).  Streaming
results run their stream over what is there (``availableNow``) into a fresh
folder under the session's work root and read the output back.  Reports on records set
aside (malformed, refused, unrouted) keep them there as a table in the same way.
Dimensions are also written as catalog tables of text columns, in the namespaces
``dim`` (current rules), ``dim_event_time``, ``dim_connector`` and ``dim_stream``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary import workspace
from tributary.functions.joins import broadcast_if_small, materialize_small
from tributary.functions.json import json_object, object_member, string_member
from tributary.functions.text import utf8_text
from tributary.operators.hierarchy import flatten_paths
from tributary.operators import changes as C
from tributary.operators import debezium as D
from tributary.operators import dimensions as DIM
from tributary.operators import monitoring as M
from tributary.operators import payments as P
from tributary.operators import routing as RT
from tributary.operators import rules as R
from tributary.operators import upserts as U
from tributary.sinks import files as SF
from tributary.sinks.tables import provision_tables, write_dimensions
from tributary.sinks.topics import topic_rows
from tributary.sources.offsets import ConsumerOffsets
from tributary.sources.topics import read_topic, spread
from tributary.plans.dimension_job import run_dimension_job
from tributary.streaming import jobs as S

# The source database whose changes the shop jobs read.
SHOP = "shop"
# The moment the product table was read for the connector snapshot (UTC).
SNAPSHOT_MS = 1772668800000
# The moment at which dimensions are rebuilt "as of" (UTC).
AS_OF = dt.datetime(2026, 3, 9, tzinfo=dt.timezone.utc)


def _topic(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_topic(spark, f"{root}/{name}.parquet")


def _changes(spark, root):
    return C.changes(spread(_topic(spark, root, "change_topic")))


def _landed_changes(spark, root):
    """The changes with records landed twice: for results that keep the latest row of a key, or drop copies late."""
    return C.changes(spread(_topic(spark, root, "change_topic")), dedup=False)


def _rules(spark, root):
    return materialize_small(R.current_rules(_topic(spark, root, "rule_feed")))


def _versions(spark, root):
    return materialize_small(R.rule_validity_intervals(_topic(spark, root, "rule_feed")))


def _stored(spark, name, df):
    """``df`` written as a table of its own under the work root, and read back."""
    out = workspace.new_folder(spark, name)
    df.write.parquet(out)
    return spark.read.schema(df.schema).parquet(out)


def _stored_dimensions(spark, winners, feed, namespace):
    """``winners`` computed once and written to the tables of ``namespace``."""
    winners = workspace.materialize(winners)
    write_dimensions(winners, R.provision_plan(feed), namespace, workspace.new_folder(spark, namespace))
    return winners


# ---------------------------------------------------------------------------
# Change records


def parse_changes(spark, root):
    """The parsed changes; records that are not one JSON object go to a table of rejects."""
    topic = spread(_topic(spark, root, "change_topic"))
    _stored(spark, "malformed_changes", C.malformed_changes(topic))
    return C.parse_changes(topic)


def malformed_changes(spark, root):
    return _stored(spark, "malformed_changes", C.malformed_changes(_topic(spark, root, "change_topic")))


def keep_upserts(spark, root):
    return C.keep_upserts(_topic(spark, root, "change_topic"))


def with_processing_time(spark, root):
    """Parsed changes with ``pt``, the wall-clock time of processing (one value per query run)."""
    return C.parse_changes(_topic(spark, root, "change_topic")).withColumn("pt", F.current_timestamp())


def changelog_table(spark, root):
    """The change topic as the SQL table ``topic_db`` with text maps, exploded to one row per map entry.

    Reading the topic this way requires every non-null value to be one JSON
    object; otherwise the run fails, as a declared-schema reader does.
    """
    topic = _topic(spark, root, "change_topic").dropDuplicates(["partition", "offset"])
    text = F.make_valid_utf8(F.col("value").cast("string"))
    checked = topic.where(F.col("value").isNotNull()).where(
        F.when(json_object(text).isNull(), F.raise_error(F.lit("change record is not one JSON object"))).otherwise(F.lit(True))
    )
    parsed = C.with_payload_text(C.changes(checked, dedup=False))
    table = parsed.select(
        "partition", "offset", "database", "table", "type",
        F.col("data_text").alias("data"), F.col("old_text").alias("old"), F.current_timestamp().alias("pt"),
    )
    table.createOrReplaceTempView("topic_db")
    return spark.sql(
        """
        SELECT partition, offset, database, `table`, type, 'data' AS side, e.key AS column_name, e.value AS column_value
        FROM topic_db LATERAL VIEW explode(data) e AS key, value
        UNION ALL
        SELECT partition, offset, database, `table`, type, 'old' AS side, e.key AS column_name, e.value AS column_value
        FROM topic_db LATERAL VIEW explode(old) e AS key, value
        """
    )


# ---------------------------------------------------------------------------
# Rules


def decode_rules(spark, root):
    return R.decode_rules(_topic(spark, root, "rule_feed"))


def default_rules(spark, root):
    return R.default_rules(_topic(spark, root, "rule_feed"))


def rule_rejects(spark, root):
    return _stored(spark, "rule_rejects", R.rule_rejects(_topic(spark, root, "rule_feed")))


def current_rules(spark, root):
    return _rules(spark, root)


def rule_validity_intervals(spark, root):
    return _versions(spark, root)


def provision_dim_tables(spark, root):
    """The columns of every target table, created or widened in the namespace ``dim``."""
    plan = materialize_small(R.provision_plan(_topic(spark, root, "rule_feed")))
    provision_tables(spark, plan, "dim", workspace.new_folder(spark, "dim"))
    return plan


def dim_column_evolution(spark, root):
    return R.dim_column_evolution(_topic(spark, root, "rule_feed"))


# ---------------------------------------------------------------------------
# Routing


def route_changes(spark, root):
    return RT.route_changes(_landed_changes(spark, root), _rules(spark, root))


def unrouted_changes(spark, root):
    return _stored(spark, "unrouted_changes", RT.unrouted_changes(_changes(spark, root), _rules(spark, root)))


def tag_sink_table(spark, root):
    return RT.tag_sink_table(_changes(spark, root), _rules(spark, root))


def prune_columns(spark, root):
    return RT.prune_columns(_landed_changes(spark, root), _rules(spark, root))


def routed_exploded(spark, root):
    return RT.routed_exploded(_landed_changes(spark, root), _rules(spark, root))


def change_rejects(spark, root):
    return _stored(spark, "change_rejects", RT.change_rejects(_changes(spark, root), _rules(spark, root)))


def route_changes_for_database(spark, root):
    return RT.route_for_database(_changes(spark, root), _rules(spark, root), SHOP)


def route_changes_as_of(spark, root):
    return RT.route_changes_as_of(_changes(spark, root), _versions(spark, root))


def replay_unrouted_changes(spark, root):
    return RT.replay_unrouted(_changes(spark, root), _versions(spark, root), _rules(spark, root))


def change_outcomes(spark, root):
    """Exactly one outcome per distinct change record; the counts add up to the records."""
    topic = _topic(spark, root, "change_topic")
    recs = C.classify_records(topic)
    rules = _rules(spark, root)
    r = broadcast_if_small(rules.select(F.col("source_table").alias("rule_table"), "sink_pk"))
    rec = F.col("rec")
    typed = recs.select(
        "reason",
        string_member(rec, "type").alias("type"),
        string_member(rec, "table").alias("table"),
        object_member(rec, "data").alias("data"),
    )
    j = typed.join(r, F.col("table") == F.col("rule_table"), "left")
    outcome = (
        F.when(F.col("reason").isNotNull(), "malformed")
        .when(~F.coalesce(F.col("type").isin(*C.UPSERT_TYPES), F.lit(False)), "filtered")
        .when(F.col("rule_table").isNull(), "unrouted")
        .otherwise(F.coalesce(RT.reject_reason(F.col("data"), F.col("sink_pk")), F.lit("routed")))
    )
    return j.groupBy(outcome.alias("outcome")).agg(F.count(F.lit(1)).alias("records"))


# ---------------------------------------------------------------------------
# Dimensions


def upsert_dimensions(spark, root):
    winners = DIM.dimension_winners(_landed_changes(spark, root), _rules(spark, root))
    return DIM.explode_columns(_stored_dimensions(spark, winners, _topic(spark, root, "rule_feed"), "dim"))


def dim_as_of_time(spark, root):
    return DIM.dimension_as_of(_landed_changes(spark, root), _rules(spark, root), AS_OF)


def source_deleted_keys(spark, root):
    return DIM.source_deleted_keys(_changes(spark, root), _rules(spark, root))


def dim_history_versions(spark, root):
    return _stored(spark, "dimension_history", DIM.dim_history_versions(_changes(spark, root), _rules(spark, root)))


def dim_tables_from_changes(spark, root):
    feed = _topic(spark, root, "rule_feed")
    columns = materialize_small(R.table_columns(R.accepted_sets(feed)))
    winners = DIM.event_time_winners(_landed_changes(spark, root), _versions(spark, root))
    return DIM.table_cells(_stored_dimensions(spark, winners, feed, "dim_event_time"), columns)


def _product_cells(spark, root):
    return DIM.dimension_winners(_landed_changes(spark, root), _rules(spark, root))


def fact_dim_lookup_current(spark, root):
    """New order lines enriched with the current product dimension row (lines never dropped)."""
    parsed = _changes(spark, root)
    lines = C.with_payload_text(parsed.where(
        (F.col("database") == SHOP) & (F.col("table") == "order_line") & (F.col("type") == "insert")
        & F.col("data").isNotNull()
    )).select(
        "partition", "offset",
        F.try_element_at("data_text", F.lit("id")).alias("line_id"),
        F.try_element_at("data_text", F.lit("product_id")).alias("product_id"),
    )
    win = DIM.dimension_winners(parsed, _rules(spark, root)).where(F.col("sink_table") == "dim_product")
    dim = win.select(
        F.col("pk_value").alias("dim_pk"),
        *[F.when(F.array_contains("columns", c), F.try_element_at("kept", F.lit(c))).alias(c) for c in ("spu_name", "price")],
    )
    return lines.join(broadcast_if_small(dim), F.col("product_id") == F.col("dim_pk"), "left").select(
        "partition", "offset", "line_id", "product_id", "spu_name", "price"
    )


def fact_dim_lookup_as_of(spark, root):
    """Each order line enriched with the product version in force at its arrival."""
    parsed = _changes(spark, root)
    lines = C.with_payload_text(parsed.where(
        (F.col("database") == SHOP) & (F.col("table") == "order_line") & (F.col("type") == "insert")
        & F.col("data").isNotNull()
    )).select(
        "partition", "offset", "timestamp",
        F.try_element_at("data_text", F.lit("id")).alias("line_id"),
        F.try_element_at("data_text", F.lit("product_id")).alias("product_id"),
    )
    hist = DIM.history_versions(parsed, _rules(spark, root)).where(F.col("sink_table") == "dim_product").select(
        F.col("pk_value").alias("v_pk"), F.col("valid_from").alias("version_from"), F.col("valid_to").alias("v_to"),
        F.try_element_at("kept", F.lit("spu_name")).alias("spu_name"),
        F.try_element_at("kept", F.lit("price")).alias("price"),
    )
    cond = (
        (F.col("product_id") == F.col("v_pk"))
        & (F.col("version_from") <= F.col("timestamp"))
        & (F.col("v_to").isNull() | (F.col("timestamp") < F.col("v_to")))
    )
    return lines.join(hist, cond, "left").select(
        "partition", "offset", "line_id", "product_id", "spu_name", "price", "version_from"
    )


def dim_product_denormalized(spark, root):
    """Product dimension rows with current brand and category names (products never dropped)."""
    win = _product_cells(spark, root)

    def col_of(c):
        return F.when(F.array_contains("columns", c), F.try_element_at("kept", F.lit(c)))

    prod = win.where(F.col("sink_table") == "dim_product").select(
        F.col("pk_value").alias("product_id"), col_of("spu_name").alias("spu_name"),
        col_of("brand_id").alias("brand_id"), col_of("category_id").alias("category_id"),
    )
    brand = win.where(F.col("sink_table") == "dim_brand").select(
        F.col("pk_value").alias("b_pk"), col_of("name").alias("brand_name"))
    cat = win.where(F.col("sink_table") == "dim_category").select(
        F.col("pk_value").alias("c_pk"), col_of("name").alias("category_name"))
    j = prod.join(brand, F.col("brand_id") == F.col("b_pk"), "left").join(cat, F.col("category_id") == F.col("c_pk"), "left")
    return j.select("product_id", "spu_name", "brand_id", "brand_name", "category_id", "category_name")


def category_path_flatten(spark, root):
    parsed = _landed_changes(spark, root)
    cats = C.with_payload_text(C.upserts(parsed).where(
        (F.col("database") == SHOP) & (F.col("table") == "category") & F.col("data").isNotNull()
    )).select(
        "timestamp", "partition", "offset",
        F.try_element_at("data_text", F.lit("id")).alias("id_text"),
        F.try_element_at("data_text", F.lit("parent_id")).alias("parent_text"),
        F.try_element_at("data_text", F.lit("name")).alias("name"),
    ).where(F.col("id_text").isNotNull())
    latest = cats.groupBy("id_text").agg(
        F.max_by(F.struct("parent_text", "name"), F.struct("timestamp", "partition", "offset")).alias("s")
    ).select("id_text", F.col("s.parent_text").alias("parent_text"), F.col("s.name").alias("name"))
    return flatten_paths(spark, latest)


# ---------------------------------------------------------------------------
# Monitoring


def change_volume_by_table_hour(spark, root):
    return M.change_volume_by_table_hour(_changes(spark, root))


def ingest_lag_stats(spark, root):
    return M.ingest_lag_stats(_changes(spark, root))


def ingest_lag_quantiles_approx(spark, root):
    return M.ingest_lag_quantiles(_changes(spark, root))


def distinct_keys_changed_approx(spark, root):
    return M.distinct_keys_changed(_changes(spark, root))


def hot_keys_top_k(spark, root):
    return M.hot_keys_top_k(_topic(spark, root, "change_topic"))


def heavy_hitter_keys_approx(spark, root):
    return M.heavy_hitter_keys(_topic(spark, root, "change_topic"))


def duplicate_deliveries(spark, root):
    return M.duplicate_deliveries(_changes(spark, root))


def dedup_changes(spark, root):
    return _stored(spark, "deduplicated_changes", M.dedup_changes(_changes(spark, root)))


def offset_gap_report(spark, root):
    return M.offset_gap_report(_topic(spark, root, "change_topic"))


def late_changes(spark, root):
    return M.late_changes(_changes(spark, root))


def observed_payload_schema(spark, root):
    return M.observed_payload_schema(_changes(spark, root))


def type_conflict_columns(spark, root):
    return M.type_conflict_columns(_changes(spark, root))


def changed_column_stats(spark, root):
    return M.changed_column_stats(_changes(spark, root))


def null_rate_by_column(spark, root):
    return M.null_rate_by_column(_changes(spark, root))


def bootstrap_progress(spark, root):
    return M.bootstrap_progress(_changes(spark, root))


def committed_transactions(spark, root):
    return M.committed_transactions(_changes(spark, root))


def change_sample_per_table(spark, root):
    return M.change_sample_per_table(_changes(spark, root))


def key_change_sessions(spark, root):
    return M.key_change_sessions(_landed_changes(spark, root))


def pruned_column_stats(spark, root):
    return M.pruned_column_stats(RT.routed(_changes(spark, root), _rules(spark, root)))


def routing_coverage_by_rule_version(spark, root):
    versions = _versions(spark, root)
    return M.routing_coverage_by_rule_version(RT.match_versions(_changes(spark, root), versions), versions)


def raw_landing_by_table_day(spark, root):
    """Land parsed records by table and day (malformed ones to quarantine) and read the landing back."""
    topic = _topic(spark, root, "change_topic")
    out = workspace.new_folder(spark, "raw_landing")
    SF.land_raw(C.changes(topic), f"{out}/landed")
    SF.write_folder(C.malformed_changes(topic), f"{out}/quarantine")
    return SF.landed_rows(spark, f"{out}/landed")


# ---------------------------------------------------------------------------
# Connector feed


def cdc_database_feed(spark, root):
    return D.cdc_database_feed(_topic(spark, root, "binlog_topic"), SHOP)


def cdc_snapshot_then_tail(spark, root):
    rows = spark.read.parquet(f"{root}/product_rows.parquet")
    return D.snapshot_then_tail(rows, _topic(spark, root, "binlog_topic"), SHOP, "product", SNAPSHOT_MS)


def normalize_debezium(spark, root):
    return D.normalize_debezium(spread(_topic(spark, root, "binlog_topic"))).select(
        "partition", "offset", "database", "table", "type", "ts", "data_json", "old_columns"
    )


def dedup_debezium_by_position(spark, root):
    return D.dedup_by_position(_topic(spark, root, "binlog_topic"))


def decode_debezium_values(spark, root):
    return D.decode_debezium_values(_topic(spark, root, "binlog_topic"))


def dim_snapshot_reconciliation(spark, root):
    rows = spark.read.parquet(f"{root}/product_rows.parquet")
    return D.snapshot_reconciliation(rows, _topic(spark, root, "binlog_topic"))


def resume_positions(spark, root):
    return D.resume_positions(_topic(spark, root, "binlog_topic"), SHOP)


def encode_debezium(spark, root):
    return D.encode_debezium(spark.read.parquet(f"{root}/product_rows.parquet"), SHOP, "product")


def topic_json_sink(spark, root):
    """Product rows written to a topic folder as JSON objects, then read back."""
    rows = D.rows_as_json(spark.read.parquet(f"{root}/product_rows.parquet"))
    out = workspace.new_folder(spark, "json_topic")
    SF.write_text_topic(rows, out, "product_rows", key="id")
    back = spark.read.parquet(out)
    return back.select(F.col("key").cast("string").cast("bigint").alias("id"), F.col("value").cast("string").alias("value"))


def raw_to_dim_end_to_end(spark, root):
    """Connector feed to dimensions: normalise shop events, route by current rules, upsert."""
    topic = _topic(spark, root, "binlog_topic")
    _stored(spark, "malformed_events", C.malformed_changes(topic))
    norm = D.as_changes(D.normalize_debezium(spread(topic), dedup=False)).where(F.col("database") == SHOP)
    winners = DIM.dimension_winners(norm, _rules(spark, root))
    return DIM.explode_columns(_stored_dimensions(spark, winners, _topic(spark, root, "rule_feed"), "dim_connector"))


# ---------------------------------------------------------------------------
# Upsert topics and payments


def topic_upsert_source(spark, root):
    return U.upsert_table(_topic(spark, root, "keyed_topic"))


def upsert_topic_log_compaction(spark, root):
    """Compact the keyed topic into a fresh folder and read the compacted topic back."""
    out = workspace.new_folder(spark, "compacted")
    SF.write_folder(U.compact_topic(_topic(spark, root, "keyed_topic")), out)
    return read_topic(spark, out).select(
        utf8_text(F.col("key")).alias("key_text"), "partition", "offset", utf8_text(F.col("value")).alias("value_text"))


def topic_upsert_sink(spark, root):
    """Each dimension as an upsert topic folder (one per sink table), read back."""
    out = workspace.new_folder(spark, "upsert_topics")
    write_upsert_topics(_product_cells(spark, root), out)
    key = F.from_json(F.col("key").cast("string"), "map<string,string>")
    return read_topic(spark, out).select(
        F.col("topic").alias("sink_table"), F.map_values(key)[0].alias("pk_value"),
        F.col("key").cast("string").alias("key_text"), F.col("value").cast("string").alias("value_text"))


def write_upsert_topics(winners, path):
    """Write dimension rows below ``path`` as one upsert topic folder (``of=<table>``) for each table."""
    records = U.dimension_upsert_records(winners).select("sink_table", F.col("key_text").alias("key"), F.col("value_text").alias("value"))
    SF.write_folder(topic_rows(records, F.col("sink_table")).withColumn("of", F.col("topic")), path, ["of"])


def payment_topic_validate(spark, root):
    """The valid payments; the others go to a table with the reason."""
    topic = _topic(spark, root, "payment_topic")
    _stored(spark, "quarantined_payments", P.quarantined_payments(topic))
    return P.valid_payments(topic)


def topic_json_source(spark, root):
    """Payments as typed rows; each run reads on from the stored offsets and adds what is new."""
    base = workspace.new_folder(spark, "typed_payments")
    offsets = ConsumerOffsets(spark, f"{base}/offsets")
    return consume_payments(spark, _topic(spark, root, "payment_topic"), offsets, f"{base}/rows")


def consume_payments(spark, topic, offsets, out):
    """Add the typed rows of unread payments to ``out`` and return all rows so far; bad JSON fails and reads nothing."""
    offsets.consume("payments", topic, lambda records, turn: SF.write_batch(P.read_json_rows(records), out, turn))
    return spark.read.parquet(out).drop("batch_id")


def payment_channel_daily_totals(spark, root):
    return P.channel_daily_totals(_topic(spark, root, "payment_topic"))


# ---------------------------------------------------------------------------
# Streams (run over what is there, then read back)


def _stream_dirs(spark, name):
    base = workspace.new_folder(spark, name)
    return f"{base}/out", f"{base}/checkpoint"


def ods_raw_forward(spark, root):
    out, ck = _stream_dirs(spark, "raw_forward")
    S.run_raw_forward(spark, f"{root}/binlog_topic.parquet", out, ck, SHOP, available_now=True)
    return S.raw_forward_output(spark, out)


def console_tap(spark, root):
    out, ck = _stream_dirs(spark, "console_tap")
    S.run_console_tap(spark, f"{root}/binlog_topic.parquet", out, ck, SHOP, available_now=True)
    return S.raw_forward_output(spark, out)


def topic_text_source(spark, root):
    out, ck = _stream_dirs(spark, "text_source")
    S.run_text_source(spark, f"{root}/change_topic.parquet", out, ck, available_now=True)
    return S.text_source_output(spark, out)


def topic_text_sink(spark, root):
    """Text values of the change topic written to a topic folder without keys, read back."""
    text = _topic(spark, root, "change_topic").dropDuplicates(["partition", "offset"]).select(
        "partition", "offset", F.coalesce(F.make_valid_utf8(F.col("value").cast("string")), F.lit("")).alias("value")
    )
    out = workspace.new_folder(spark, "text_topic")
    SF.write_text_topic(text, out, "shop_changes_copy", order=["partition", "offset"])
    return spark.read.parquet(out).select("key", F.col("value").cast("string").alias("value"))


def topic_exactly_once_sink(spark, root):
    out, ck = _stream_dirs(spark, "exactly_once")
    S.run_exactly_once_sink(spark, f"{root}/change_topic.parquet", out, ck, available_now=True)
    return S.exactly_once_output(spark, out)


def stream_upsert_dimensions(spark, root):
    out, ck = _stream_dirs(spark, "upsert_dimensions")
    rules = _rules(spark, root)
    S.run_upsert_dimensions(spark, f"{root}/change_topic.parquet", rules, out, ck, available_now=True)
    return S.upsert_dimensions_output(spark, out, rules)


def stream_upsert_topic_table(spark, root):
    out, ck = _stream_dirs(spark, "upsert_topic_table")
    S.run_upsert_topic_table(spark, f"{root}/keyed_topic.parquet", out, ck, available_now=True)
    return S.upsert_topic_table_output(spark, out)


def stream_change_counts_windowed(spark, root):
    out, ck = _stream_dirs(spark, "windowed_counts")
    S.run_windowed_counts(spark, f"{root}/change_topic.parquet", out, ck, available_now=True)
    return S.windowed_counts_output(spark, out)


def stream_dedup_redelivered(spark, root):
    out, ck = _stream_dirs(spark, "dedup_redelivered")
    S.run_dedup_redelivered(spark, f"{root}/change_topic.parquet", out, ck, available_now=True)
    return S.dedup_redelivered_output(spark, out)


def stream_route_changes_live_rules(spark, root):
    out, ck = _stream_dirs(spark, "route_live_rules")
    S.run_route_live_rules(spark, f"{root}/change_topic.parquet", f"{root}/rule_feed.parquet", out, ck, available_now=True)
    return S.route_live_rules_output(spark, out)


def dim_routing_job(spark, root):
    base = workspace.new_folder(spark, "dimension_job")
    result = run_dimension_job(
        spark, f"{root}/change_topic.parquet", f"{root}/rule_feed.parquet", f"{base}/out", f"{base}/checkpoints",
        namespace="dim_stream", available_now=True,
    )
    return result.cells()
