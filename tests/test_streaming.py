"""Streams: restart and replay add nothing, and the stream equals the batch result."""

import json
import os
import shutil

from landed_rows import topic_rows
from pyspark.sql import functions as F
from tributary.operators import rules as R
from tributary.plans.dimension_job import run_dimension_job
from tributary.sinks.files import write_text_topic
from tributary.sources.topics import read_topic
from tributary.streaming import jobs as S


def _split_topic(spark, src, folder, parts):
    df = read_topic(spark, src)
    for i in range(parts):
        df.where(F.pmod(F.col("offset"), F.lit(parts)) == i).write.parquet(f"{folder}/part{i}")


def test_exactly_once_sink_survives_restart(spark, small, tmp_path):
    src = f"{small}/change_topic.parquet"
    staged = str(tmp_path / "staged")
    _split_topic(spark, src, staged, 3)
    topic = str(tmp_path / "topic")
    os.makedirs(topic)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    for i in range(3):
        for f in os.listdir(f"{staged}/part{i}"):
            if f.endswith(".parquet"):
                shutil.copy(f"{staged}/part{i}/{f}", f"{topic}/p{i}-{f}")
        S.run_exactly_once_sink(spark, topic, out, ck, available_now=True)
    S.run_exactly_once_sink(spark, topic, out, ck, available_now=True)
    got = S.exactly_once_output(spark, out).count()
    assert got == read_topic(spark, src).dropDuplicates(["partition", "offset"]).count()


def _change(**members):
    return json.dumps({"database": "shop", "type": "insert", **members})


def test_late_records_are_counted_in_any_order(spark, tmp_path):
    topic, out, ck = (str(tmp_path / x) for x in ("topic", "out", "ck"))
    day = 86_400
    batches = [[_change(table="a", ts=20 * day + i) for i in range(3)], [_change(table="a", ts=3 * day), _change(table="a", ts=20 * day)]]
    for i, values in enumerate(batches):  # the newest day first
        topic_rows(spark, values, start=10 * i, ts0=1772409600 - 5 * day * i).write.mode("append").parquet(topic)
        S.run_windowed_counts(spark, topic, out, ck, available_now=True)
    got = {r.window_start.timestamp(): r.records for r in S.windowed_counts_output(spark, out).collect()}
    assert got == {20 * day: 4, 3 * day: 1}
    # Copies that land much later, among new records, count no second time; what is stored does not grow with records.
    topic_rows(spark, [*batches[0], *[_change(table="a", ts=20 * day)] * 5]).write.mode("append").parquet(topic)
    S.run_windowed_counts(spark, topic, out, ck, available_now=True)
    got = {r.window_start.timestamp(): r.records for r in S.windowed_counts_output(spark, out).collect()}
    assert got == {20 * day: 9, 3 * day: 1}


def test_every_upsert_reaches_one_output_of_the_dimension_job(spark, small, tmp_path):
    feed = f"{small}/rule_feed.parquet"
    table = R.rule_validity_intervals(read_topic(spark, feed)).where("valid_to_ms IS NULL").first().source_table
    now = 1_773_500_000
    values = [
        _change(table=table, ts=now, data={"id": 1}), _change(table=table, ts="abc", data={"id": 2}), _change(table=table, ts=now),
        _change(table=table, ts=now, data={"x": 1}), _change(table="nobody", ts=now, data={"id": 3}), _change(table="nobody", data={"id": 4}),
        _change(ts=now, data={"id": 5}), "not json",
    ]
    topic = str(tmp_path / "topic")
    topic_rows(spark, values).write.parquet(topic)
    job = run_dimension_job(spark, topic, feed, str(tmp_path / "out"), str(tmp_path / "ck"), available_now=True)
    outputs = {name: {r.offset for r in job.side(name).select("offset").collect()} for name in ("quarantine", "change_rejects", "unrouted")}
    assert outputs == {"quarantine": {7}, "change_rejects": {1, 2, 3}, "unrouted": {4, 5, 6}}
    assert {r.offset for r in job.cells().collect()} - {3} == {0}
    reasons = {r.offset: r.reason for r in job.side("change_rejects").collect()}
    assert reasons == {1: "no_time", 2: "no_data", 3: "no_key"}


def test_a_written_topic_reads_back_in_order(spark, tmp_path):
    values = [f"v{i}" for i in range(50)]
    rows = spark.createDataFrame(list(enumerate(values)), "n int, value string").repartition(7)
    path = write_text_topic(rows, str(tmp_path / "t"), "copy", order=["n"])
    back = read_topic(spark, path)
    assert back.dropDuplicates(["partition", "offset"]).count() == 50
    assert [r.value.decode() for r in back.orderBy("partition", "offset").collect()] == values


def test_console_tap_prints_some_rows_and_forwards_all(spark, tmp_path, capsys):
    event = '{"op":"c","after":{"id":%d},"source":{"db":"shop","table":"t","ts_ms":1}}'  # made up for the test
    values = [event % i for i in range(50)]
    topic_rows(spark, values).write.parquet(str(tmp_path / "topic"))
    out = str(tmp_path / "out")
    query = S.run_console_tap(spark, str(tmp_path / "topic"), out, str(tmp_path / "ck"), "shop", rows=3, available_now=True)
    assert capsys.readouterr().out.count('"op":"c"') == 3
    assert "ConsoleTable" not in str(query.lastProgress["sink"])  # that sink brings every row to the driver
    assert {r["value"] for r in S.raw_forward_output(spark, out).collect()} == set(values)
