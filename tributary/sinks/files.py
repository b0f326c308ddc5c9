"""Writing topics, side outputs and tables as folders of Parquet files.

Every write is idempotent: a whole folder or one ``batch_id=N`` partition is
replaced, so a retried task, a re-run job or a replayed micro-batch leaves the
same rows behind.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.functions.text import utc_day
from tributary.sources.topics import POSITION


def write_folder(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Replace ``path`` with ``df`` (partitioned by ``partition_by`` when given)."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch to its own ``batch_id`` partition; a replay overwrites itself."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema) -> DataFrame:
    """All micro-batch partitions written by :func:`write_batch`, with their ``batch_id``."""
    return spark.read.schema(schema).option("basePath", path).parquet(f"{path}/batch_id=*")


def write_text_topic(values: DataFrame, path: str, topic: str, key: str | None = None, order: list[str] | None = None) -> str:
    """Write a ``value`` text column as a topic folder that reads back like any other (no key unless given).

    Each written partition of the topic counts its offsets from 0, in ``order`` if given.
    """
    if order:
        values = values.repartitionByRange(*order).sortWithinPartitions(*order)
    position = F.monotonically_increasing_id()
    out = values.select(
        (F.col(key).cast("string").cast("binary") if key else F.lit(None).cast("binary")).alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
        F.shiftright(position, 33).cast("int").alias("partition"),
        position.bitwiseAND((1 << 33) - 1).alias("offset"),
        F.current_timestamp().alias("timestamp"),
    )
    return write_folder(out, path)


def land_raw(records: DataFrame, path: str) -> str:
    """Land parsed records unchanged, partitioned by source table and UTC arrival day.

    ``records`` has ``partition, offset, timestamp, table`` and ``text``.  The
    folder is rewritten whole, so landing the same records again changes nothing.
    Rows also hold the table's name, because a folder's name cannot tell an empty one from none.
    """
    out = records.select(
        *POSITION,
        F.coalesce(F.col("table"), F.lit("unknown")).alias("table_name"),
        F.coalesce(F.col("table"), F.lit("unknown")).alias("land_table"),
        utc_day(F.col("timestamp")).alias("land_date"),
        F.col("text").alias("value"),
    )
    return write_folder(out, path, ["land_table", "land_date"])


def landed_rows(spark: SparkSession, path: str) -> DataFrame:
    """What :func:`land_raw` wrote: ``partition, offset, land_table, land_date, value``."""
    stored = "partition int, offset long, table_name string, value string, land_table string, land_date date"
    rows = spark.read.schema(stored).parquet(path)
    return rows.select(*POSITION, F.col("table_name").alias("land_table"), "land_date", "value")
