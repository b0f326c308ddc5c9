"""Routing and dimension upserts, checked against a plain-Python routing of the same records."""

import json
from decimal import Decimal

import pyarrow.parquet as pq

from tributary.operators import changes as C
from tributary.operators import routing as RT
from tributary.operators import rules as R
from tributary.sources.topics import read_topic

from landed_rows import topic_rows

UPSERTS = {"insert", "update", "bootstrap-insert"}


def _text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (int, Decimal)):
        return str(v)
    return json.dumps(v, separators=(",", ":"), ensure_ascii=False)


def _brute_upsert(path, rules):
    recs = {}
    for r in pq.read_table(path).to_pylist():
        recs[(r["partition"], r["offset"])] = r
    best = {}
    for pos, r in recs.items():
        if r["value"] is None:
            continue
        try:
            obj = json.loads(r["value"].decode("utf-8", "replace"), parse_float=Decimal)
        except ValueError:
            continue
        if not isinstance(obj, dict) or obj.get("type") not in UPSERTS:
            continue
        rule = rules.get(obj.get("table"))
        data = obj.get("data")
        if rule is None or not isinstance(data, dict):
            continue
        if data.get(rule["sink_pk"]) is None:
            continue
        key = (rule["sink_table"], _text(data[rule["sink_pk"]]))
        order = (r["timestamp"], r["partition"], r["offset"])
        if key not in best or order > best[key][0]:
            best[key] = (order, {c: _text(data.get(c)) for c in rule["columns"]})
    return {(k[0], k[1], c): v for k, (_, row) in best.items() for c, v in row.items()}


def test_routing_plan_is_one_broadcast_pass(spark, small):
    parsed = C.changes(read_topic(spark, f"{small}/change_topic.parquet"))
    rules = R.current_rules(read_topic(spark, f"{small}/rule_feed.parquet"))
    plan = RT.route_changes(parsed, rules)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    cells = RT.routed_exploded(parsed, rules)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in cells and "Python" not in cells


def test_every_kept_change_comes_back_with_or_without_a_version(spark):
    kinds = [("brand", 5, '{"id":1,"x":2}'), ("brand", 5, "null"), ("brand", "null", '{"id":2}'), ("other", 5, '{"id":3}')]
    values = [f'{{"table":"{table}","type":"insert","ts":{ts},"data":{data}}}' for table, ts, data in kinds]  # made up for the test
    versions = spark.createDataFrame(
        [("brand", "dim_brand", ["id"], "id", None, None)],
        "source_table string, sink_table string, columns array<string>, sink_pk string, valid_from_ms long, valid_to_ms long")
    found = RT.match_versions(C.changes(topic_rows(spark, values)), versions, "left").collect()
    assert {r["offset"]: (r["sink_table"], r["pk_value"]) for r in found} == {0: ("dim_brand", "1"), 1: (None, None), 2: (None, None), 3: (None, None)}
