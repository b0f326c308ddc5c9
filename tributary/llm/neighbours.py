"""Approximate nearest neighbours by inner product with an adaptive dimension scan.

Rows are assigned to lists around centroids, and a query probes the lists nearest to it.
Within a list, vectors are rotated at random and scanned in blocks of columns.  After a
rotation, the distance over the first columns is an unbiased estimate of the whole
distance, so a hypothesis test can abandon a candidate early: when its partial distance is
larger than chance allows for one that still belongs among the nearest.

Inner products become distances by one more component, which gives all rows the same norm.
Every row is indexed; only centroids, the number of probes and each query's starting
threshold come from a sample.  The number of lists and the sample grow with the square root
of a large table, so that the rows met by a query do not grow in proportion to it.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.vectors import best, matrix, top_pairs, valid_vectors
from tributary.workspace import materialize


def _extended(x: np.ndarray, norm: float) -> np.ndarray:
    """Vectors with the component that makes their norm equal."""
    return np.concatenate([x, np.sqrt(np.maximum(0, norm ** 2 - (x * x).sum(axis=1)))[:, None]], axis=1)


def _scores(q: np.ndarray, x: np.ndarray) -> np.ndarray:
    """Inner products of rows, always added up in the same order, so that equal vectors tie."""
    return (q * x).sum(axis=1)


def _closest(x: np.ndarray, centroids: np.ndarray, cells: int = 4_000_000) -> np.ndarray:
    """The nearest centroid of each row, in blocks of bounded size."""
    half, step = 0.5 * (centroids ** 2).sum(axis=1), max(1, cells // len(centroids))
    found = [np.argmax(x[i:i + step] @ centroids.T - half, axis=1) for i in range(0, len(x), step)]
    return np.concatenate(found) if found else np.zeros(0, np.int64)


@dataclass
class Probing:
    """What a sample of rows teaches: centroids, how many lists to probe, and the sample itself."""

    ids: np.ndarray
    sample: np.ndarray
    norm: float
    centroids: np.ndarray
    rotation: np.ndarray
    probes: int = 1

    def nearness(self, q: np.ndarray) -> np.ndarray:
        """Order of lists for each query: by inner product with the centroids, less their spread."""
        return q @ self.centroids[:, :-1].T - 0.5 * (self.centroids ** 2).sum(axis=1)

    def lists_of(self, x: np.ndarray) -> np.ndarray:
        return _closest(_extended(x, self.norm), self.centroids)


def learn(ids: np.ndarray, sample: np.ndarray, norm: float, lists: int, k: int, recall: float) -> Probing:
    """Centroids by k-means, and the fewest probes that find this share of the sample's own neighbours."""
    rng = np.random.default_rng(17)
    extended = _extended(sample, norm)
    centroids = extended[rng.choice(len(extended), min(lists, len(extended)), replace=False)]
    for _ in range(12):
        near = _closest(extended, centroids)
        size = np.bincount(near, minlength=len(centroids))
        sums = np.stack([np.bincount(near, column, len(centroids)) for column in extended.T], axis=1)
        centroids = np.where(size[:, None] > 0, sums / np.maximum(size, 1)[:, None], centroids)
    rotation = np.linalg.qr(rng.normal(size=(extended.shape[1],) * 2))[0]
    probing = Probing(ids, sample, norm, centroids, rotation)
    asked = rng.choice(len(sample), min(500, len(sample)), replace=False)
    scores = sample[asked] @ sample.T
    scores[np.arange(len(asked)), asked] = -np.inf
    k = min(k, len(sample) - 1)
    if k:
        nearest = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        order = np.argsort(np.argsort(-probing.nearness(sample[asked]), axis=1), axis=1)
        ranks = np.take_along_axis(order, probing.lists_of(sample)[nearest], axis=1)
        probing.probes = int(np.quantile(ranks, recall, method="higher")) + 1
    return probing


def scan(queries: np.ndarray, limits: np.ndarray, rows: np.ndarray, rotation: np.ndarray, norm: float,
         columns: int = 16, doubt: float = 2.1) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (query, row) that no test abandons; ``limits`` are squared distances still of interest."""
    q = np.concatenate([queries, np.zeros((len(queries), 1))], axis=1) @ rotation
    x = _extended(rows, norm) @ rotation
    size = x.shape[1]
    a, b = q[:, :columns], x[:, :columns]
    partial = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * a @ b.T
    allow = lambda seen: (seen / size) * (1 + doubt / np.sqrt(seen)) ** 2 if seen < size else 1 + 1e-9
    at_q, at_x = np.nonzero(partial <= allow(min(columns, size)) * limits[:, None] + 1e-9)
    partial = partial[at_q, at_x]
    for start in range(columns, size, columns):
        stop = min(start + columns, size)
        keep = []
        for i in range(0, len(at_q), 200_000):
            part = slice(i, i + 200_000)
            gap = q[at_q[part], start:stop] - x[at_x[part], start:stop]
            partial[part] += (gap * gap).sum(axis=1)
            keep.append(partial[part] <= allow(stop) * limits[at_q[part]] + 1e-9)
        kept = np.concatenate(keep) if keep else np.zeros(0, bool)
        at_q, at_x, partial = at_q[kept], at_x[kept], partial[kept]
    return at_q, at_x


def nearest(table: DataFrame, queries: str, k: int = 20, recall: float = 0.96, sample_rows: int = 8_192,
            list_rows: int = 1024, query_rows: int = 2048) -> DataFrame:
    """Each query's k nearest found by inner product: ``query_id, rank, vec_id, score``.

    ``table(vec_id, embedding)``; ``queries`` is a condition on vec_id.  Scores are exact
    double-precision products of the original vectors; ties go to the smaller vec_id.  A query
    never meets rows of its own id, and rows repeated under one id count once.  Vectors that are
    null or zero or hold null or non-finite components take no part.  A crowded list is dealt
    into parts of about ``list_rows`` rows, so that copies of one vector spread over tasks, and
    is copied once for every ``query_rows`` queries that probe it.  A query whose lists hold
    fewer than k rows near enough goes through all lists.
    """
    schema = "query_id long, vec_id long, score double"
    valid, dimensions, _ = valid_vectors(table)
    rows = materialize(valid.where(F.exists("vector", lambda x: x != 0)))
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    count, norm = rows.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    if not count:
        return best(table.sparkSession.createDataFrame([], schema), k)
    lists = max(1, int(min(count // list_rows, 2 * count ** 0.5)))
    wanted = max(min(count, 64), min(count // 8, max(sample_rows, 4 * lists)))
    dice = F.pmod(F.xxhash64("vec_id", F.lit("sample")), F.lit(1 << 40)) / (1 << 40)
    taken = rows.where(dice <= 1.1 * wanted / count).toPandas()
    probing = learn(taken["vec_id"].to_numpy(), matrix(taken["vector"], dimensions), norm, lists, k, recall)
    shared = table.sparkSession.sparkContext.broadcast(probing)

    def assign(batches):
        for batch in batches:
            if len(batch):
                yield batch.assign(list=shared.value.lists_of(matrix(batch["vector"], dimensions)))

    def start(batches):
        """Each query with its lists and its threshold: the k-th nearest of the sample."""
        p = shared.value
        step = max(1, 8_000_000 // len(p.ids))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at:at + step]
                q, ids = matrix(part["vector"], dimensions), part["vec_id"].to_numpy()
                limit = np.full(len(q), np.inf)
                if len(p.ids) > k:
                    scores = np.where(ids[:, None] == p.ids, -np.inf, q @ p.sample.T)
                    least = np.partition(scores, len(p.ids) - k, axis=1)[:, len(p.ids) - k]
                    limit = (q * q).sum(axis=1) + p.norm ** 2 - 2 * least
                probed = np.argsort(-p.nearness(q), axis=1, kind="stable")[:, :p.probes]
                yield pd.DataFrame({"vec_id": ids, "vector": part["vector"].to_numpy(), "reach": limit, "lists": list(probed)})

    def search(asked: pd.DataFrame, members: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(members):
            return pd.DataFrame({"query_id": pd.Series(dtype="int64"), "vec_id": pd.Series(dtype="int64"), "score": pd.Series(dtype=float)})
        p, q, x = shared.value, matrix(asked["vector"], dimensions), matrix(members["vector"], dimensions)
        at_q, at_x = scan(q, asked["reach"].to_numpy(), x, p.rotation, p.norm)
        scores = np.concatenate([np.zeros(0), *[_scores(q[at_q[i:i + 50_000]], x[at_x[i:i + 50_000]]) for i in range(0, len(at_q), 50_000)]])
        return top_pairs(asked["vec_id"].to_numpy()[at_q], members["vec_id"].to_numpy()[at_x], scores, k)

    listed = materialize(rows.mapInPandas(assign, "vec_id long, vector array<double>, list int"))
    sizes = listed.groupBy("list").agg(F.ceil(F.count("*") / (2 * list_rows)).cast("int").alias("parts"))

    def probed(asked: DataFrame) -> DataFrame:
        """The best rows that ``asked(vec_id, vector, reach, lists)`` find in each part of their lists."""
        probes = asked.withColumn("list", F.explode("lists")).drop("lists")
        askers = probes.groupBy("list").agg(F.ceil(F.count("*") / query_rows).cast("int").alias("copies"))
        plan = F.broadcast(materialize(sizes.join(askers, "list")))  # a row a list
        dealt = lambda number: F.pmod(F.xxhash64("vec_id"), F.col(number)).cast("int")
        every = lambda number: F.explode(F.sequence(F.lit(0), F.col(number) - 1))
        left = probes.join(plan, "list").withColumn("asked", dealt("copies")).withColumn("part", every("parts"))
        right = listed.join(plan, "list").withColumn("part", dealt("parts")).withColumn("asked", every("copies"))
        cells = ["list", "part", "asked"]
        return left.groupBy(*cells).cogroup(right.groupBy(*cells)).applyInPandas(search, schema)

    asked = materialize(rows.where(queries).mapInPandas(start, "vec_id long, vector array<double>, reach double, lists array<int>"))
    found = materialize(probed(asked))
    served = found.groupBy("query_id").count().where(F.col("count") >= min(k, count - 1)).select(F.col("query_id").alias("vec_id"))
    short = materialize(asked.join(served, "vec_id", "left_anti"))
    if not short.isEmpty():
        everywhere = F.sequence(F.lit(0), F.lit(len(probing.centroids) - 1))
        more = probed(short.withColumn("reach", F.lit(float("inf"))).withColumn("lists", everywhere))
        found = found.join(short.select(F.col("vec_id").alias("query_id")), "query_id", "left_anti").union(more)
    return best(found, k)
