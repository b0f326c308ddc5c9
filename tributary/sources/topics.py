"""Message-queue topics as DataFrames.

A topic is read either from Kafka (``format("kafka")``) or from a landed
folder of Parquet files that carries Kafka's record columns: ``key`` and
``value`` (BINARY), ``topic``, ``partition``, ``offset`` and ``timestamp``.
``(partition, offset)`` identifies a record; landing can copy a row, so
:func:`distinct_records` keeps one row per position.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tributary.functions.text import utf8_text

RECORD_SCHEMA = StructType(
    [
        StructField("key", BinaryType()),
        StructField("value", BinaryType()),
        StructField("topic", StringType()),
        StructField("partition", IntegerType()),
        StructField("offset", LongType()),
        StructField("timestamp", TimestampType()),
    ]
)

POSITION = ["partition", "offset"]


@dataclass(frozen=True)
class KafkaTopic:
    """A topic of a message broker; jobs take one wherever they take the path of a landed folder."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)


def read_topic(spark: SparkSession, path: str) -> DataFrame:
    """A landed topic folder (or Parquet file) as a batch DataFrame of records."""
    return spark.read.schema(RECORD_SCHEMA).parquet(path)


def _is_file(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A landed topic folder as an unbounded stream of records.

    A single landed file is streamed from its folder with a file-name filter,
    since file streams watch folders.
    """
    reader = spark.readStream.schema(RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        folder, _, name = path.rstrip("/").rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or "/")
    return reader.parquet(path)


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "latest", **options) -> DataFrame:
    """A Kafka topic as a stream with the same record columns as a landed topic.

    Needs the Spark Kafka connector on the class path.  Offsets resume from the
    query's checkpoint, not from a consumer group.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load().select(*[f.name for f in RECORD_SCHEMA.fields])


def open_stream(spark: SparkSession, source: str | KafkaTopic, max_files_per_trigger: int | None = None) -> DataFrame:
    """A broker topic from its start, or a landed folder, as a stream of records."""
    if isinstance(source, KafkaTopic):
        return read_kafka_stream(spark, source.servers, source.name, "earliest", **source.options)
    return read_topic_stream(spark, source, max_files_per_trigger)


def read_all(spark: SparkSession, source: str | KafkaTopic) -> DataFrame:
    """What a broker topic or a landed folder holds now."""
    if not isinstance(source, KafkaTopic):
        return read_topic(spark, source)
    reader = spark.read.format("kafka").option("kafka.bootstrap.servers", source.servers).option("subscribe", source.name)
    return reader.options(**source.options).load().select(*RECORD_SCHEMA.names)


def spread(records: DataFrame) -> DataFrame:
    """Deal a topic that lies in fewer pieces than there are cores out to all of them.

    Parsing costs more than moving so few records.  A large topic has more pieces and stays as it is.
    """
    cores = records.sparkSession.sparkContext.defaultParallelism
    return records.repartition(cores) if records.rdd.getNumPartitions() < cores else records


def distinct_records(topic: DataFrame) -> DataFrame:
    """One row per ``(partition, offset)``: rows landed twice are the same record."""
    return topic.dropDuplicates(POSITION)


def value_text(topic: DataFrame) -> Column:
    """The record value as UTF-8 text (invalid bytes become U+FFFD); null stays null."""
    return utf8_text(topic["value"])


def key_text(topic: DataFrame) -> Column:
    return utf8_text(topic["key"])
