import numpy as np
import pytest

from tributary.llm import impact, neighbours


@pytest.fixture(scope="module")
def vectors():
    return np.random.default_rng(3).normal(size=(60, 8))


@pytest.fixture(scope="module")
def repeated(spark, vectors):
    """Every row three times, and the queries' rows nine times."""
    rows = [(i, v.tolist()) for i, v in enumerate(vectors) for _ in range(3 if i % 10 else 9)]
    return spark.createDataFrame(rows, "vec_id long, embedding array<double>")


def _brute(vectors, k):
    want = {}
    for q in range(0, len(vectors), 10):
        scores = vectors @ vectors[q]
        want[q] = sorted((i for i in range(len(vectors)) if i != q), key=lambda i: (-scores[i], i))[:k]
    return want


def _found(rows):
    found = {}
    for r in sorted(rows, key=lambda r: (r.query_id, r.rank)):
        found.setdefault(r.query_id, []).append(r.vec_id)
    return found


def test_highest_products_of_repeated_rows(repeated, vectors):
    rows = impact.exact_search(repeated, "vec_id % 10 = 0", k=5).collect()
    assert _found(rows) == _brute(np.floor(vectors * 256), 5)


def test_nearest_of_repeated_rows(repeated, vectors):
    rows = neighbours.nearest(repeated, "vec_id % 10 = 0", k=20, recall=1.0).collect()
    assert _found(rows) == _brute(vectors, 20)


def test_lists_hold_the_nearest_of_a_larger_table(spark):
    # Made-up clusters, one of them of equal vectors; the sample that teaches the lists is an eighth of the rows.
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(40, 24))
    vectors = centres[rng.integers(0, 40, 12_000)] + 0.6 * rng.normal(size=(12_000, 24))
    vectors[5_000:8_000] = vectors[5_000]
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = _found(neighbours.nearest(table, "vec_id % 100 = 0", k=20, query_rows=50).collect())
    assert sorted(found) == list(range(0, 12_000, 100)) and {len(x) for x in found.values()} == {20}
    hits = 0
    for q, ids in found.items():
        scores = (vectors * vectors[q]).sum(axis=1)
        scores[q] = -np.inf
        hits += (scores[ids] >= np.sort(scores)[-20] - 1e-9).sum()
    assert hits >= 0.9 * 20 * len(found)


def test_a_query_whose_lists_hold_too_few_rows_reads_all_lists(spark, monkeypatch):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(400, 6))
    learned = neighbours.learn

    def one_probe(*args):
        probing = learned(*args)
        probing.probes = 1
        return probing

    monkeypatch.setattr(neighbours, "learn", one_probe)
    table = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = _found(neighbours.nearest(table, "vec_id % 10 = 0", k=60, list_rows=10).collect())
    assert found == _brute(vectors, 60)


@pytest.mark.parametrize("search", [impact.exact_search, neighbours.nearest])
def test_odd_vectors(spark, search):
    schema = "vec_id long, embedding array<double>, vector string, list string, part string"
    assert search(spark.createDataFrame([], schema), "vec_id % 10 = 0", k=3).count() == 0
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(i, v, "x", "y", None) for i, v in enumerate(odd)] + [(None, [9.0, 9.0], "x", "y", None)]
    rows += [(i, [1.0, 2.0], "x", "y", None) for i in (10, 13, 12, 11)] + [(14, [1.0, 1.0], "x", "y", None)]
    found = search(spark.createDataFrame(rows, schema), "vec_id % 10 = 0", k=3).collect()
    assert _found(found) == {10: [11, 12, 13]}
    assert len(search(spark.createDataFrame(rows, schema), "vec_id % 10 = 0", k=9).collect()) == 4
