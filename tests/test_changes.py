"""Parsing and quarantine, checked against a plain-Python reading of the same records."""

import json

import pyarrow.parquet as pq

from tributary.operators import changes as C
from tributary.sources.topics import read_topic

from landed_rows import topic_rows

UPSERTS = {"insert", "update", "bootstrap-insert"}


def _python_outcomes(path):
    recs = {}
    for r in pq.read_table(path).to_pylist():
        recs[(r["partition"], r["offset"])] = r["value"]
    parsed, malformed = {}, {}
    for pos, v in recs.items():
        if v is None:
            malformed[pos] = "null"
            continue
        text = v.decode("utf-8", "replace")
        if text.strip() == "":
            malformed[pos] = "empty"
            continue
        try:
            obj = json.loads(text)
        except ValueError:
            malformed[pos] = "invalid_json"
            continue
        if not isinstance(obj, dict):
            malformed[pos] = "not_object"
            continue
        parsed[pos] = obj
    return recs, parsed, malformed


def test_every_record_has_one_outcome(spark, small):
    path = f"{small}/change_topic.parquet"
    recs, parsed, malformed = _python_outcomes(path)
    topic = read_topic(spark, path)
    got_parsed = {(r.partition, r.offset): r for r in C.parse_changes(topic).collect()}
    got_bad = {(r.partition, r.offset): r.reason for r in C.malformed_changes(topic).collect()}
    assert set(got_parsed) == set(parsed)
    assert got_bad == malformed
    assert len(got_parsed) + len(got_bad) == len(recs)
    for pos, obj in parsed.items():
        row = got_parsed[pos]
        t = obj.get("type")
        assert row.type == (t if isinstance(t, str) else None)
        ts = obj.get("ts")
        assert row.ts == (ts if isinstance(ts, int) and not isinstance(ts, bool) else None)
        d = obj.get("data")
        assert (row.data_json is None) == (not isinstance(d, dict))
        if isinstance(d, dict):
            assert json.loads(row.data_json) == d


def test_keep_upserts_is_exact(spark, small):
    path = f"{small}/change_topic.parquet"
    _, parsed, _ = _python_outcomes(path)
    want = {pos for pos, o in parsed.items() if o.get("type") in UPSERTS}
    got = {(r.partition, r.offset) for r in C.keep_upserts(read_topic(spark, path)).collect()}
    assert got == want


def test_odd_messages(spark):
    # Made-up messages for the test: odd types, shapes and encodings.
    values = [
        '{"database":"shop","table":"brand","type":"insert","ts":1,"data":{"id":1,"name":"a","logo":"/x"}}',
        '{"database":"shop","table":"brand","type":"INSERT","data":{"id":3}}',
        "{}",
        "not json",
        None,
        "[1]",
        '{"database":"shop","table":"brand","type":"insert","ts":"abc","data":{"id":6}}',
        b'{"database":"shop","table":"br\xffand","type":"insert","data":{"id":7}}',
        "   ",
    ]
    topic = topic_rows(spark, values)
    bad = {r.offset: r.reason for r in C.malformed_changes(topic).collect()}
    assert bad == {3: "invalid_json", 4: "null", 5: "not_object", 8: "empty"}
    kept = {r.offset: r for r in C.keep_upserts(topic).collect()}
    assert set(kept) == {0, 6, 7}
    assert kept[6].ts is None
    assert kept[7].table == "br�and"


def test_counting_changes_shuffles_no_messages(spark, small):
    counts = C.changes(read_topic(spark, f"{small}/change_topic.parquet")).groupBy("table", "type").count()
    plan = counts._jdf.queryExecution().executedPlan().toString()
    aggregates = [line for line in plan.splitlines() if "first(" in line]
    assert aggregates and not any("first(value" in line or "first(text" in line for line in aggregates)
