"""Whitening vectors whose copies are weighed, not repeated.

Equal vectors are grouped first.  Each distinct vector then enters the mean and the covariance
once, with a weight: one, or the number of its copies.  Tasks centre their vectors before they
multiply them, in one weighted matrix product a batch.  Each distinct vector is whitened once,
and the rows get its values back by a join.

Entries are whole numbers, so sums and deviations from the mean are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.workspace import materialize

# A vector with more than this share of all rows is joined without a shuffle; there are at most 1 / HOT of them.
HOT = 1 / 1000

# An eigenvalue below this share of the largest is rounding: its component has no spread.
FLAT = 1e-12


def whole_vectors(table: DataFrame, scale: float) -> DataFrame:
    """``vec_id, x, key``: entries ``floor(scale * c)`` as whole numbers, and a digest of them.

    Rows whose vector is null or empty, or holds null or non-finite entries, take no part; nor do
    vectors of another length than most.
    """
    finite = lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf"))
    rows = table.select("vec_id", F.col("embedding").cast("array<double>").alias("c"))
    rows = rows.where("size(c) > 0").where(F.forall("c", finite))
    lengths = rows.groupBy(F.size("c").alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size("c") == (lengths["length"] if lengths else 0))
    x = F.transform("c", lambda c: F.floor(c * F.lit(float(scale))))
    return rows.select("vec_id", x.alias("x")).withColumn("key", F.unhex(F.sha2(F.array_join("x", ","), 256)))


def _deviations(x: np.ndarray, n: int, sums: list[int]) -> np.ndarray:
    """``n * x - sums``, exactly: as 64-bit integers where they fit, else as Python's."""
    largest = max(int(x.max(initial=0)), -int(x.min(initial=0))) * n + max(map(abs, sums), default=0)
    if largest * largest * x.shape[1] < 2**63:
        return x * n - np.array(sums, np.int64)
    return x.astype(object) * n - np.array(sums, object)


def weighted_covariance(vectors: DataFrame, n: int, sums: list[int]) -> np.ndarray:
    """The covariance (divisor ``n``) of ``vectors(x, weight)``, whose weights add up to ``n``."""
    size = len(sums)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros((size, size))
        for batch in batches:
            if len(batch):
                centred = (_deviations(np.stack(batch["x"]), n, sums) / n).astype(float)
                total += (centred * batch["weight"].to_numpy(float)[:, None]).T @ centred
        yield pd.DataFrame({"i": np.arange(size), "products": list(total)})

    parts = vectors.mapInPandas(products, "i int, products array<double>")
    cells = parts.select("i", F.posexplode("products").alias("j", "product")).groupBy("i", "j").agg(F.sum("product").alias("s"))
    covariance = np.zeros((size, size))
    for i, j, s in cells.collect():  # one number for each pair of dimensions
        covariance[i, j] = s / n
    return (covariance + covariance.T) / 2


def whiten(table: DataFrame, scale: float = 256, components: int = 4, weigh_copies: bool = False) -> DataFrame:
    """The leading whitened components of every row of ``table(vec_id, embedding)``.

    Entries become whole numbers first (see ``whole_vectors``, which also says which rows take no
    part).  The fit counts each distinct vector once, or once a copy with ``weigh_copies``.

    Returns one row for each row and component, numbered from 1 by falling eigenvalue:
    ``vec_id, component, n`` (the fit's total weight), ``deviation`` (the exact sum of
    ``(n * x - S)^2`` over dimensions, S being the fit's sums; null beyond 38 digits), ``whitened``
    (the centred vector on the unit eigenvector, over the root of the eigenvalue), ``explained``
    (the eigenvalue's share of the trace) and ``identity_error`` (how far the covariance of the
    whitened fit is from the identity at most).  A component without spread cannot be
    whitened: it has null there, and null for ``explained`` if no component has any.  Repeated
    rows and null ids each give their rows; an empty table gives none.
    """
    rows = whole_vectors(table, scale)
    weight = F.col("copies") if weigh_copies else F.lit(1).cast("long")
    distinct = materialize(rows.groupBy("key", "x").agg(F.count(F.lit(1)).alias("copies")).withColumn("weight", weight))
    exact = F.sum(F.col("entry").cast("decimal(38,0)") * F.col("weight"))
    per_dimension = distinct.select("weight", "copies", F.posexplode("x").alias("i", "entry")).groupBy("i").agg(
        exact.alias("s"), F.sum("weight").alias("n"), F.sum("copies").alias("copies")).orderBy("i").collect()
    sums = [int(r["s"]) for r in per_dimension]
    n, copies = (per_dimension[0]["n"], per_dimension[0]["copies"]) if per_dimension else (0, 0)
    size = min(components, len(sums))
    values, vectors = np.linalg.eigh(weighted_covariance(distinct, n, sums))
    order = np.argsort(-values)[:size]
    trace, largest = values.sum(), values.max(initial=0)
    spread = [float(values[k]) if values[k] > FLAT * largest else None for k in order]
    axes = np.stack([vectors[:, k] / np.sqrt(e) if e else np.zeros(len(sums)) for k, e in zip(order, spread)], 1) if size else None

    def transform(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if not len(batch):
                continue
            away = _deviations(np.stack(batch.pop("x")), n, sums)
            whitened = (away / n).astype(float) @ axes
            batch["deviation"] = [str(int(d)) for d in (away * away).sum(axis=1)]
            batch["whitened"] = [[v if e else None for v, e in zip(row, spread)] for row in whitened.tolist()]
            yield batch

    white = materialize(distinct.mapInPandas(
        transform, "key binary, copies long, weight long, deviation string, whitened array<double>"))
    error = _identity_error(white, n, [k for k, e in enumerate(spread) if e])
    white = white.select("key", "copies", F.expr("try_cast(deviation AS decimal(38,0))").alias("deviation"), "whitened")
    narrow = rows.select("vec_id", "key")
    hot = F.broadcast(white.where(F.col("copies") > copies * HOT))
    found = narrow.join(hot, "key").unionByName(
        narrow.join(hot, "key", "left_anti").join(white.where(F.col("copies") <= copies * HOT), "key"))
    shares = F.array(*[F.lit(max(float(values[k]), 0.0) / float(trace) if trace > 0 else None).cast("double") for k in order])
    return found.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(n).cast("long").alias("n"), "deviation", "whitened",
        F.get(shares, F.col("at")).alias("explained"), F.lit(error).cast("double").alias("identity_error"),
    )


def _identity_error(white: DataFrame, n: int, kept: list[int]) -> float | None:
    """The largest entry of the whitened fit's covariance minus the identity, over components with spread."""
    if not kept:
        return None
    at = lambda k: F.col("whitened")[k]
    means = white.agg(*[(F.sum(at(k) * F.col("weight")) / n).alias(f"m{k}") for k in kept]).first()
    pairs = [(i, j) for i in kept for j in kept if i <= j]
    found = white.agg(*[
        (F.sum((at(i) - means[f"m{i}"]) * (at(j) - means[f"m{j}"]) * F.col("weight")) / n).alias(f"c{i}_{j}") for i, j in pairs
    ]).first()
    return max(abs(c - (i == j)) for (i, j), c in zip(pairs, found))
