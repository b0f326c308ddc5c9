"""Bucketed scans equal plain window scans, including across bucket edges and for hot groups."""

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from tributary.functions.ordered import bottom_k, next_value, previous_value, running_max


def _data(spark):
    rnd = random.Random(7)
    rows = [("hot" if rnd.random() < 0.5 else f"k{rnd.randint(0, 9)}", i, rnd.randint(0, 1000)) for i in range(2000)]
    return spark.createDataFrame(rows, "k string, o bigint, v bigint")


def test_neighbours_and_running_max(spark):
    df = _data(spark)
    bucket = F.floor(F.col("o") / 37)
    w = Window.partitionBy("k").orderBy("o")
    want = df.select(
        "k", "o", F.lag("v").over(w).alias("p"), F.lead("v").over(w).alias("n"),
        F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)).alias("m"),
    )
    got = previous_value(df, ["k"], ["o"], bucket, F.col("v"), "p")
    got = next_value(got, ["k"], ["o"], bucket, F.col("v"), "n")
    got = running_max(got, ["k"], ["o"], bucket, F.col("v"), "m", inclusive=False)
    a = sorted(tuple(r) for r in want.collect())
    b = sorted(tuple(r) for r in got.select("k", "o", "p", "n", "m").collect())
    assert a == b


def test_bottom_k_is_exact(spark):
    df = _data(spark)
    got = bottom_k(df, ["k"], F.col("v") * 10000 + F.col("o"), 5, salt_buckets=8)
    w = Window.partitionBy("k").orderBy(F.col("v") * 10000 + F.col("o"))
    want = df.withColumn("r", F.row_number().over(w)).where("r <= 5").drop("r")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))
