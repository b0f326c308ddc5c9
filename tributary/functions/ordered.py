"""Ordered scans (previous row, next row, running max) that survive hot groups.

A plain ``Window.partitionBy(key).orderBy(...)`` puts a whole group in one
task.  A topic has only a handful of partitions, and one source row can hold a
tenth of all changes, so scans here split each group into ordered *buckets*
(an hour of arrival time, a range of offsets).  Each bucket is scanned on its
own, and the value that crosses a bucket boundary comes from a small
per-bucket aggregate scanned over buckets.  Work per task is bounded by the
bucket width, not by the size of the hottest group.

``bucket`` must be a column that never decreases along ``order`` within a group.
Group keys must be non-null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_B = "_scan_bucket"


def _edge_carry(d: DataFrame, keys: Sequence[str], order: Sequence[str], value: Column, last: bool) -> DataFrame:
    pick = F.max_by if last else F.min_by
    per = d.groupBy(*keys, _B).agg(pick(value, F.struct(*order)).alias("_edge"))
    w = Window.partitionBy(*keys).orderBy(_B)
    shift = F.lag if last else F.lead
    return per.select(*keys, _B, shift("_edge").over(w).alias("_carry"))


def _neighbour(df, keys, order, bucket, value, out, last: bool) -> DataFrame:
    d = df.withColumn(_B, bucket)
    w = Window.partitionBy(*keys, _B).orderBy(*order)
    shift = F.lag if last else F.lead
    edge_pos = F.row_number().over(w) if last else F.row_number().over(
        Window.partitionBy(*keys, _B).orderBy(*[F.col(c).desc() for c in order])
    )
    d = d.withColumn(out, shift(value).over(w)).withColumn("_edge_pos", edge_pos)
    carry = _edge_carry(d, keys, order, value, last)
    return (
        d.join(carry, [*keys, _B], "left")
        .withColumn(out, F.when(F.col("_edge_pos") == 1, F.col("_carry")).otherwise(F.col(out)))
        .drop("_edge_pos", "_carry", _B)
    )


def previous_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                   value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the group in ``order`` (null for the first)."""
    return _neighbour(df, keys, order, bucket, value, out, last=True)


def next_value(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
               value: Column, out: str) -> DataFrame:
    """Add ``out``: ``value`` of the next row of the group in ``order`` (null for the last)."""
    return _neighbour(df, keys, order, bucket, value, out, last=False)


def running_max(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                value: Column, out: str, inclusive: bool) -> DataFrame:
    """Add ``out``: the largest ``value`` among earlier rows of the group (and this one if ``inclusive``)."""
    d = df.withColumn(_B, bucket).withColumn("_v", value)
    end = Window.currentRow if inclusive else -1
    w = Window.partitionBy(*keys, _B).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
    d = d.withColumn("_within", F.max("_v").over(w))
    per = d.groupBy(*keys, _B).agg(F.max("_v").alias("_bmax"))
    wb = Window.partitionBy(*keys).orderBy(_B).rowsBetween(Window.unboundedPreceding, -1)
    carry = per.select(*keys, _B, F.max("_bmax").over(wb).alias("_carry"))
    return (
        d.join(carry, [*keys, _B], "left")
        .withColumn(out, F.greatest("_within", "_carry"))
        .drop("_within", "_carry", "_v", _B)
    )


def bottom_k(df: DataFrame, keys: Sequence[str], rank_by: Column, k: int, salt_buckets: int = 64) -> DataFrame:
    """The ``k`` rows with the smallest ``rank_by`` per group, exactly, in two salted rounds.

    Round one keeps the best ``k`` of each (group, salt) slice, so a hot group
    is spread over ``salt_buckets`` tasks; round two ranks at most
    ``k * salt_buckets`` survivors per group.
    """
    d = df.withColumn("_rank_by", rank_by).withColumn(
        "_salt", F.pmod(F.xxhash64("_rank_by"), F.lit(salt_buckets))
    )
    w1 = Window.partitionBy(*keys, "_salt").orderBy("_rank_by")
    d = d.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k)
    w2 = Window.partitionBy(*keys).orderBy("_rank_by")
    return d.withColumn("_r", F.row_number().over(w2)).where(F.col("_r") <= k).drop("_r", "_salt", "_rank_by")
