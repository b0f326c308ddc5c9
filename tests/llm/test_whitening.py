from collections import Counter

import numpy as np
import pytest

from tributary.llm.whitening import whiten

SCHEMA = "vec_id long, embedding array<double>, x string, key string"


def table(spark, vectors):
    rows = [(i, None if v is None else [None if c is None else float(c) for c in v], "clash", None) for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def brute_force(vectors, weigh_copies=False):
    """Fit and values with whole matrices; row and component to (deviation, whitened, explained)."""
    x = {i: tuple(int(np.floor(256 * float(c))) for c in v) for i, v in enumerate(vectors)
         if v and all(c is not None and np.isfinite(c) for c in v)}
    copies = Counter(x.values())
    fit = [v for v, n in copies.items() for _ in range(n if weigh_copies else 1)]
    n, sums = len(fit), [sum(column) for column in zip(*fit)]
    away = np.array([[(n * c - s) / n for c, s in zip(v, sums)] for v in fit])
    values, vectors = np.linalg.eigh(away.T @ away / n)
    order = np.argsort(-values)[:4]
    found = {}
    for i, v in x.items():
        exact = [n * c - s for c, s in zip(v, sums)]
        for k, at in enumerate(order, 1):
            whitened = np.array([e / n for e in exact]) @ vectors[:, at] / np.sqrt(values[at])
            found[i, k] = (sum(e * e for e in exact), whitened, values[at] / values.sum())
    return n, found


@pytest.mark.parametrize("weigh_copies", [False, True])
@pytest.mark.parametrize("offset", [0, 1e6, 1e13])
def test_whitening_equals_whole_matrices(spark, offset, weigh_copies):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(60, 6)) * [9, 5, 3, 2, 1, 0.5] + offset).tolist()
    vectors += [vectors[0]] * 50 + [None, [], [1.0, 2.0], [None] * 6, [float("nan")] * 6, [float("inf")] + [0.0] * 5]
    n, want = brute_force([v if v and len(v) == 6 else None for v in vectors], weigh_copies)
    rows = whiten(table(spark, vectors), weigh_copies=weigh_copies).collect()
    assert {(r["vec_id"], r["component"]) for r in rows} == set(want) and len(rows) == len(want)
    signs = {}
    for r in rows:
        deviation, whitened, explained = want[r["vec_id"], r["component"]]
        sign = signs.setdefault(r["component"], np.sign(whitened * r["whitened"]))
        assert (r["n"], int(r["deviation"])) == (n, deviation)
        assert r["whitened"] == pytest.approx(sign * whitened, abs=1e-7)
        assert r["explained"] == pytest.approx(explained, rel=1e-7)
        assert r["identity_error"] < 1e-7


def test_vectors_without_spread_stay_with_null_values(spark):
    rows = whiten(table(spark, [[1, 2], [1, 2], [1, 2]])).collect()
    assert [(r["n"], r["deviation"], r["whitened"], r["explained"], r["identity_error"]) for r in rows] == [(1, 0, None, None, None)] * 6
    rows = whiten(table(spark, [[1, 2], [3, 2]])).collect()
    assert sorted((r["component"], r["whitened"] is None) for r in rows) == [(1, False), (1, False), (2, True), (2, True)]


def test_repeated_ids_and_an_empty_table(spark):
    rows = spark.createDataFrame([(1, [1.0, 0.0]), (1, [1.0, 0.0]), (None, [0.0, 3.0])], "vec_id long, embedding array<double>")
    assert whiten(rows).count() == 6
    assert whiten(rows.limit(0)).count() == 0
