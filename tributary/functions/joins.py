"""Join helpers with a checked broadcast."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest rule-like side (rules, rule versions, dimension lookups) that is broadcast.
# Rule tables hold one row per source table or rule edit, far below this.
MAX_BROADCAST_ROWS = 200_000


def broadcast_if_small(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only after counting that ``side`` has at most ``max_rows`` rows.

    The count reads at most ``max_rows + 1`` rows.  A larger side is left to
    Spark's planner (a shuffled join, re-planned at run time by AQE).
    """
    n = side.limit(max_rows + 1).count()
    return F.broadcast(side) if n <= max_rows else side


def materialize_small(side: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Compute a small, reused side once and hold it as a local relation.

    Rules and rule versions feed several joins of one job; reading them once
    on the driver (after checking they hold at most ``max_rows`` rows) keeps
    every later use free of recomputation, and Spark broadcasts a local
    relation on its own.  A larger side is returned unchanged.
    """
    rows = side.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        return side
    return side.sparkSession.createDataFrame(rows, side.schema)
