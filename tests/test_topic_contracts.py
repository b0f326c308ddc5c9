"""Topics that are written read back as topics; readers go on where they stopped."""

import json

import pytest

from landed_rows import topic_rows
from tributary.operators import changes as C
from tributary.operators import monitoring as M
from tributary.sinks.files import land_raw, landed_rows


def change(ts, key=1, **members):
    """A made-up row change."""
    return json.dumps({"database": "shop", "table": "brand", "type": "insert", "ts": ts, "data": {"id": key}, **members})


def test_landing_keeps_table_names_as_they_are(spark, tmp_path):
    topic = topic_rows(spark, [change(1, table=name) for name in ("", "007", None, "a/b", "unknown")])
    land_raw(C.changes(topic), str(tmp_path / "landed"))
    assert {r["offset"]: r["land_table"] for r in landed_rows(spark, str(tmp_path / "landed")).collect()} == {
        0: "", 1: "007", 2: "unknown", 3: "a/b", 4: "unknown"}


def test_sessions_keep_missing_and_empty_databases_apart(spark):
    topic = topic_rows(spark, [change(1000, database=""), change(2000, database=None), change(2500, database="")])
    found = {(r["database"], r["session_start"], r["session_end"]) for r in M.key_change_sessions(C.changes(topic)).collect()}
    assert found == {("", 1000, 2500), (None, 2000, 2000)}


def test_sessions_count_copies_once_and_run_past_midnight(spark):
    seconds = [86400 - 1800, 86400 - 1800, 86400, 86400 + 1800, 86400 + 3601, 3 * 86400]
    topic = topic_rows(spark, [change(ts) for ts in seconds])
    landed_twice = C.changes(topic.union(topic), dedup=False)
    found = sorted(tuple(r)[3:] for r in M.key_change_sessions(landed_twice).collect())
    assert found == [(84600, 88200, 4), (90001, 90001, 1), (259200, 259200, 1)]
