"""Exact inner-product search with an impact-ordered index, scored one impact at a time.

Vectors are turned into integers and dealt into blocks.  In each block, every dimension has
posting lists: the rows and values of one quantised impact (the size of the component).
Queries process the segments of all dimensions by falling impact and add up partial scores.
What the segments not yet processed can still change is bounded by the norms of the query and of the
row's unseen components.  Once that bound proves that few rows can be among the best, the
rest is left out and those rows are rescored exactly; without proof, all segments are read.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.vectors import best, copied, dealt, matrix, top_pairs, valid_vectors

IMPACTS = 16


class ImpactIndex:
    """The posting segments of one block of integer vectors."""

    def __init__(self, rows: np.ndarray):
        self.rows = rows
        size = np.abs(rows)
        step = int(size.max(initial=0)) // IMPACTS + 1
        level = size // step
        self.segments: list[tuple[int, list[tuple[int, np.ndarray, np.ndarray]], np.ndarray]] = []
        squares = rows.astype(np.float64) ** 2
        for impact in range(int(level.max(initial=0)), -1, -1):
            at = level == impact
            squares = np.where(at, 0.0, squares)
            postings = [(d, hits, rows[hits, d].astype(np.float64)) for d in range(rows.shape[1])
                        if len(hits := np.flatnonzero(at[:, d] & (rows[:, d] != 0)))]
            self.segments.append((impact, postings, np.sqrt(squares.sum(axis=1))))

    def search(self, queries: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (query, row) that hold every row among a query's k best, ties included."""
        weights = np.ascontiguousarray(queries.T.astype(np.float64))
        norms = np.sqrt((weights ** 2).sum(axis=0))
        partial = np.zeros((len(self.rows), len(queries)))
        k = min(k, len(self.rows))
        whole = np.linalg.norm(self.rows.astype(np.float64), axis=1).mean() or 1.0
        for _, postings, unseen in self.segments:
            for dimension, hits, values in postings:
                partial[hits] += values[:, None] * weights[dimension]
            if unseen.mean() > 0.12 * whole:
                continue  # too much is unseen for a proof
            slack = unseen[:, None] * norms * (1 + 1e-9) + 1e-6
            proven = np.partition(partial - slack, len(self.rows) - k, axis=0)[len(self.rows) - k]
            possible = partial + slack >= proven
            if possible.sum() <= 16 * k * len(queries) or not unseen.any():
                rows, found = np.nonzero(possible)
                return found, rows
        raise AssertionError("the last segment leaves nothing unseen")


def exact_search(table: DataFrame, queries: str, k: int, scale: float = 256.0, block_rows: int = 2048,
                 query_rows: int = 1024) -> DataFrame:
    """The k highest integer inner products of each query: ``query_id, rank, vec_id, score``.

    ``table(vec_id, embedding)``; ``queries`` is a condition on vec_id.  Components count as
    floor(scale * x).  A query is compared with every row but those of its own id, in cells of
    bounded size (one block of rows and one of queries).  Ties go to the smaller vec_id, and rows
    repeated under one id count once.
    Null vectors and such with null or non-finite components take no part; zero vectors do.
    """
    rows, dimensions, count = valid_vectors(table)
    schema = "query_id long, vec_id long, score long"
    if not count:
        return best(table.sparkSession.createDataFrame([], schema), k)
    whole = rows.select("vec_id", F.transform("vector", lambda x: F.floor(x * scale)).alias("vector"))
    asked = whole.where(queries)
    blocks = -(-count // block_rows)
    asked_blocks = max(1, -(-asked.count() // query_rows))

    def search(asked: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        if not len(asked) or not len(block):
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []}, dtype="int64")
        q, v = matrix(asked["vector"], dimensions), matrix(block["vector"], dimensions)
        found, hits = ImpactIndex(v).search(q, k + 1)  # one more: the query itself may be among them
        scores = np.concatenate([np.einsum("ij,ij->i", q[found[i:i + 50_000]], v[hits[i:i + 50_000]])
                                 for i in range(0, len(found), 50_000)])
        return top_pairs(asked["vec_id"].to_numpy()[found], block["vec_id"].to_numpy()[hits], scores, k)

    left = copied(dealt(asked, "asked", asked_blocks), "block", blocks).groupBy("block", "asked")
    right = copied(dealt(whole, "block", blocks), "asked", asked_blocks).groupBy("block", "asked")
    return best(left.cogroup(right).applyInPandas(search, schema), k)
