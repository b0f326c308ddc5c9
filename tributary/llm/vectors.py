"""Shared steps of vector searches: valid rows, cells of bounded size, best results per query."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def valid_vectors(table: DataFrame) -> tuple[DataFrame, int, int]:
    """``(vec_id, vector)`` as doubles, one row per id, their number of dimensions and of rows.

    Vectors that are null or empty, hold null or non-finite components or differ from the
    commonest length take no part, nor do rows without an id.  Of different vectors under one id,
    the smallest in array order counts.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    rows = table.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("vector"))
    rows = rows.where("vec_id IS NOT NULL AND size(vector) > 0").where(F.forall("vector", finite))
    sizes = rows.groupBy(F.size("vector").alias("d")).agg(F.count_distinct("vec_id").alias("ids"))
    common = sizes.orderBy(F.desc("ids"), "d").first()
    if common is None:
        return rows, 0, 0
    single = rows.where(F.size("vector") == common["d"]).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    return single, common["d"], common["ids"]


def matrix(column: pd.Series, dimensions: int) -> np.ndarray:
    return np.stack(column.to_list()) if len(column) else np.zeros((0, dimensions))


def dealt(rows: DataFrame, name: str, parts: int) -> DataFrame:
    """The rows with an even part number from 0 to parts - 1."""
    return rows.withColumn(name, F.pmod(F.xxhash64("vec_id"), F.lit(parts)).cast("int"))


def copied(rows: DataFrame, name: str, parts: int) -> DataFrame:
    """Every row once for each part number."""
    return rows.withColumn(name, F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))


def best(found: DataFrame, k: int) -> DataFrame:
    """The k highest scores of each query, ties to the smaller vec_id: ``query_id, rank, vec_id, score``."""
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def top_pairs(query_ids: np.ndarray, vec_ids: np.ndarray, scores: np.ndarray, k: int) -> pd.DataFrame:
    """The k best of each query among scored pairs, without pairs of a row with itself."""
    pairs = pd.DataFrame({"query_id": query_ids, "vec_id": vec_ids, "score": scores})
    pairs = pairs[pairs["query_id"] != pairs["vec_id"]]
    return pairs.sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True]).groupby("query_id").head(k)
