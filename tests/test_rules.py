"""Rule decoding, defaults, refusals, current rules and validity intervals on a hand-built feed."""

import json

from tributary.operators import rules as R

from landed_rows import topic_rows


def _event(op, after=None, before=None, ts_ms=0):
    return json.dumps({"before": before, "after": after, "source": {"db": "shop_config", "table": "table_process",
                                                                     "ts_ms": ts_ms}, "op": op, "ts_ms": ts_ms})


def _rule(src, sink, cols, pk=None, ext=None):
    return {"source_table": src, "sink_table": sink, "sink_columns": cols, "sink_pk": pk, "sink_extend": ext}


FEED = [
    _event("r", _rule("brand", "dim_brand", "id,name")),                                     # 0 key id, options ''
    _event("c", _rule("shop", "dim_shop", "id, city,,", ""), ts_ms=1000),                    # 1 columns id, city
    _event("u", _rule("brand", "dim_brand", "id,name,logo"), _rule("brand", "dim_brand", "id,name"), 2000),  # 2 widen
    _event("u", _rule("store", "dim_shop", "id,city"), _rule("shop", "dim_shop", "id, city,,"), 3000),       # 3 rename
    _event("u", _rule("store", "dim_shop", None), _rule("store", "dim_shop", "id,city"), 4000),               # 4 null list
    _event("c", _rule("sku", "dim_sku", "a,b", "a,b"), ts_ms=5000),                          # 5 composite key
    _event("c", _rule("tag", "x; drop table y", "id"), ts_ms=6000),                          # 6 bad name
    _event("d", None, _rule("brand", "dim_brand", "id,name,logo"), 7000),                    # 7 delete
    None,                                                                                    # 8 tombstone
    _event("c", _rule("store", "dim_shop", "id,city"), ts_ms=8000),                          # 9 identical resend
]


def test_rule_pipeline(spark):
    feed = topic_rows(spark, FEED)
    decoded = {r.offset: r for r in R.decode_rules(feed).collect()}
    assert set(decoded) == set(range(10)) - {8}
    assert decoded[1].a_sink_columns == "id, city,,"
    defaults = {r.offset: r for r in R.default_rules(feed).collect()}
    assert defaults[0].sink_pk == "id" and defaults[0].sink_extend == ""
    assert defaults[1].columns == ["id", "city"] and defaults[1].sink_pk == "id"
    assert defaults[4].columns is None
    rejects = {r.offset: r.reason for r in R.rule_rejects(feed).collect()}
    assert rejects == {4: "null_columns", 5: "composite_key", 6: "bad_name"}
    current = {r.source_table: r for r in R.current_rules(feed).collect()}
    assert set(current) == {"store"}
    assert current["store"].columns == ["id", "city"] and current["store"].set_offset == 3
    versions = sorted(
        ((r.source_table, r.valid_from_ms, r.valid_to_ms, tuple(r.columns)) for r in R.rule_validity_intervals(feed).collect()),
        key=lambda x: (x[0], x[1] or -1),
    )
    assert versions == [
        ("brand", None, 2000, ("id", "name")),
        ("brand", 2000, 7000, ("id", "name", "logo")),
        ("shop", 1000, 3000, ("id", "city")),
        ("store", 3000, None, ("id", "city")),
    ]
    plan = {(r.sink_table, r.column_name): r for r in R.provision_plan(feed).collect()}
    assert [c for (t, c) in sorted(plan, key=lambda k: plan[k].position) if t == "dim_brand"] == ["id", "name", "logo"]
    assert plan[("dim_brand", "id")].is_key and not plan[("dim_brand", "name")].is_key
    assert ("dim_sku", "a") not in plan
