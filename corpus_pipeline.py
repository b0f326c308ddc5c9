"""From raw documents to packed training sequences, in four stages.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; the next one reads it
back from Parquet.  All but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import language, packing, simhash, toxicity
from tributary.llm.queries import vocabulary
from tributary.workspace import new_folder


def known_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language; those without any letter go.  Learns from the documents' own tags.

    Where the tags teach no language, every text with a letter stays.
    """
    model = language.train(docs)
    if not model.families:
        return docs.where(F.col("text").cast("string").rlike(r"\p{L}"))
    return docs.where(language.language_of(spark, model)["lang_pred"] != language.UNDETERMINED)


def not_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents less than 70 % likely to be toxic.  Learns from the documents that ``labels`` covers."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    models = toxicity.train(docs.select("doc_id", "text").join(labels, "doc_id"))
    return docs.where(toxicity.toxic_probability(spark, models) < 0.7)


def one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies (four-word shingles, at most four bits apart).

    Rows are told apart by number, so that null and repeated ids do no harm.  The numbered rows
    are written once and read from there, because numbering again could number them differently.
    """
    number = "row_number"
    while number in docs.columns:
        number += "_"
    folder = new_folder(spark, "numbered")
    docs.withColumn(number, F.monotonically_increasing_id()).write.parquet(folder)
    rows = spark.read.parquet(folder)
    groups = simhash.near_duplicates(rows.select(F.col(number).alias("doc_id"), "text"), shingle=4, max_bits=4)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(number))
    return rows.join(kept, number, "left_semi").drop(number)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents' tokens packed into training sequences of 4096."""
    return packing.pack(docs, vocabulary(), separator=2, capacity=4096)


STAGES = [
    ("language", known_language),
    ("toxicity", not_toxic),
    ("near_duplicates", one_of_each),
    ("packing", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over ``documents``; what each keeps is written under the shared work folder."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    out = new_folder(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{out}/{name}")
        docs = spark.read.parquet(f"{out}/{name}")
    return docs
