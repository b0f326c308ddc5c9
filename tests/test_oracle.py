"""Reports that plain SQL can state, compared with their reference SQL run in DuckDB."""

import math

import duckdb
import pytest

from tributary.plans import reports
from tributary.plans.oracle import ORACLE_SQL

TABLES = ["change_topic", "keyed_topic", "rule_feed", "binlog_topic", "payment_topic", "product_rows"]


def _norm(rows):
    out = []
    for r in rows:
        out.append(tuple(round(v, 9) if isinstance(v, float) and not math.isnan(v) else v for v in r))
    return sorted(out, key=repr)


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_reference_sql(spark, data_root, name):
    folder = f"{data_root}/sf0.01"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    want = con.execute(ORACLE_SQL[name]).fetchall()
    got = [tuple(r) for r in getattr(reports, name)(spark, folder).collect()]
    assert _norm(got) == _norm(want)
