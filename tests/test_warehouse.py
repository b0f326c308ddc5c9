"""The live jobs over a connector feed: any order, any batches and any restart give the same tables."""

import json
import random

from landed_rows import topic_rows
from tributary.streaming.warehouse import run_connector_to_dimensions, run_source_replica


def event(table, op, at, key, db="shop", **values):
    """A made-up connector event; ``at`` is its place in the source's log."""
    row = {"id": key, **values}
    return json.dumps({
        "before": row if op == "d" else None, "after": None if op == "d" else row, "op": op, "ts_ms": at,
        "source": {"db": db, "table": table, "ts_ms": at, "file": "log.1", "pos": at, "row": 0, "server_id": 1},
    })


def rule(table, sink, columns, ts_ms, op="c", before=None):
    image = {"source_table": table, "sink_table": sink, "sink_columns": columns, "sink_pk": "id"}
    return json.dumps({"before": before, "after": image, "source": {"ts_ms": ts_ms}, "op": op, "ts_ms": ts_ms})


def land(spark, path, values, start, keys=None):
    topic_rows(spark, values, start=start, keys=keys).coalesce(1).write.mode("append").parquet(path)


def made_events(seed):
    rng = random.Random(seed)
    events, want = [], {}
    for at in range(1, 80):
        table, key, op = rng.choice(["brand", "product"]), rng.randrange(6), rng.choice(["c", "u", "u", "r", "d"])
        events.append(event(table, op, at, key, name=f"n{at}", price=1.50))
        want[table, key] = None if op == "d" else f"n{at}"
    rng.shuffle(events)
    return events + events[:9], want


def test_a_replica_ends_as_the_source_last_was(spark, tmp_path):
    events, want = made_events(1)
    feed = events + ["broken {", None, event("brand", "c", 99, 1, db="crm", name="other"), json.dumps({"op": "c"})]
    topic, out = str(tmp_path / "topic"), str(tmp_path / "out")
    for part in range(3):
        land(spark, topic, feed[part::3], part * 100)
        replica = run_source_replica(spark, topic, out, str(tmp_path / "ck"), "shop", namespace="mirror", available_now=True)
    found = {(r["table"], int(r["id_text"])): r["column_value"] for r in replica.cells().where("column_name = 'name'").collect()}
    assert found == {k: v for k, v in want.items() if v}
    assert {r["column_value"] for r in replica.cells().where("column_name = 'price'").collect()} == {"1.5"}
    assert [r["reason"] for r in replica.quarantine().collect()] == ["invalid_json"]
    assert spark.table("mirror.brand").count() == len([1 for (t, _), v in want.items() if t == "brand" and v])
    late = event("brand", "u", 0, next(k for (t, k), v in want.items() if v is None or t == "brand"), name="late")
    land(spark, topic, [late], 900)
    again = run_source_replica(spark, topic, out, str(tmp_path / "ck"), "shop", available_now=True)
    assert again.cells().where("column_value = 'late'").count() == 0


def cells(job):
    return {(r["sink_table"], r["pk_value"], r["column_name"]): r["column_value"] for r in job.cells().collect()}


def test_dimensions_do_not_depend_on_batches_restarts_or_when_a_rule_arrives(spark, tmp_path):
    events, _ = made_events(2)
    feed = [*events, "[1]", None, event("stock", "c", 5, 1, name="x"), event("brand", "c", 5, None, name="no key"),
            event("brand", "c", 500, 1, db="crm", name="other")]
    first = [rule("brand", "dim_brand", "id,name", 0, "r"), rule("product", "dim_product", "id,name", 0, "r")]
    edits = [rule("brand", "dim_brand", "id,name,price", 40, "u"), rule("product", "dim_goods", "id,price", 50, "u")]

    def run(name, batches, rules):
        at = tmp_path / name
        for part, more in zip(range(batches), [*rules, *[[]] * batches]):
            land(spark, str(at / "topic"), feed[part::batches], part * 100, ["made-up key"] * len(feed[part::batches]))
            land(spark, str(at / "rules"), more, part * 10)
            job = run_connector_to_dimensions(spark, str(at / "topic"), str(at / "rules"), str(at / "out"), str(at / "ck"), "shop",
                                              namespace=f"live_{name}", available_now=True)
        return job

    whole, split = run("whole", 1, [first + edits]), run("split", 3, [first, edits])
    assert cells(whole) == cells(split)

    want = {}
    for text in events + [feed[-3], feed[-2]]:
        e = json.loads(text)
        at, table, image = e["source"]["ts_ms"], e["source"]["table"], e["after"]
        if not image or image["id"] is None or table == "stock":
            continue
        if table == "brand":
            sink, columns = "dim_brand", ["id", "name"] + ["price"] * (at >= 40)
        else:
            sink, columns = ("dim_product", ["id", "name"]) if at < 50 else ("dim_goods", ["id", "price"])
        want.setdefault((sink, str(image["id"])), []).append((at, {c: str(image[c]) for c in columns}))
    listed = {"dim_brand": ["id", "name", "price"], "dim_product": ["id", "name"], "dim_goods": ["id", "price"]}
    assert cells(split) == {
        (*key, column): max(rows, key=lambda r: r[0])[1].get(column) for key, rows in want.items() for column in listed[key[0]]}

    for job, name in ((whole, "whole"), (split, "split")):
        assert spark.table(f"live_{name}.dim_brand").columns == ["id", "name", "price"]
        assert spark.table(f"live_{name}.dim_goods").count() == len([1 for sink, _ in want if sink == "dim_goods"])
        assert [r["reason"] for r in job.side("quarantine").collect()] == ["not_object"]
        assert {r["reason"] for r in job.side("rejects").collect()} == {"no_key"}
        assert {r["table"] for r in job.side("unrouted").collect()} == {"stock"}
        raw = spark.read.parquet(job.raw)
        assert sorted(r["value"].decode() for r in raw.collect()) == sorted(v for v in feed if v and '"db": "shop"' in v)
        assert raw.where("string(key) = 'made-up key'").count() == raw.count()
