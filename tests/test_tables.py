"""Dimension tables in the catalog: created, widened and filled; restarts and repeated writes change nothing."""

import json

from landed_rows import topic_rows
from tributary.plans.dimension_job import run_dimension_job

PLAN = "sink_table string, column_name string, position int, is_key boolean, table_options string"
ROWS = "sink_table string, pk_value string, kept map<string,string>"


def content(spark, table):
    return sorted((tuple(r) for r in spark.table(table).collect()), key=str)


def change(key, ts, **data):
    return json.dumps({"database": "shop", "table": "brand", "type": "update", "ts": ts, "data": {"id": key, **data}})


def rule(columns, ts_ms, op="c"):
    after = {"source_table": "brand", "sink_table": "dim_brand", "sink_columns": columns, "sink_pk": "id"}
    return json.dumps({"before": None, "after": after, "source": {"ts_ms": ts_ms}, "op": op, "ts_ms": ts_ms})


def test_dimension_job_fills_its_tables(spark, tmp_path):
    topic, feed = str(tmp_path / "topic"), str(tmp_path / "feed")
    topic_rows(spark, [rule("id,name", 0, "r")]).coalesce(1).write.parquet(feed)

    def run():
        run_dimension_job(spark, topic, feed, str(tmp_path / "out"), str(tmp_path / "ck"), namespace="job_tables", available_now=True)
        return content(spark, "job_tables.dim_brand")

    topic_rows(spark, [change(1, 5, name="a"), change(2, 5, name="b"), change(1, 6, name=1.50)]).coalesce(1).write.parquet(topic)
    assert run() == [("1", "1.5"), ("2", "b")]
    assert run() == [("1", "1.5"), ("2", "b")]
    topic_rows(spark, [rule("id,name,logo", 10_000)], start=1).coalesce(1).write.mode("append").parquet(feed)
    topic_rows(spark, [change(2, 20, name="c", logo="l")], start=3, ts0=1772409700).coalesce(1).write.mode("append").parquet(topic)
    assert run() == [("1", "1.5", None), ("2", "c", "l")]
