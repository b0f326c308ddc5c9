"""The operators applied to whole tables: one ``(spark, data_dir)`` function per job.

``data_dir`` holds one Parquet file or folder per table, named ``<table>.parquet``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm import (
    alignment, bpe, impact, language, licences, neighbours, packing, pages, scoring, simhash, token_counts, toxicity, whitening,
)
from tributary.llm.text import in_fold


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def vocabulary(folder: str | None = None, name: str = "word_bpe_49k.json") -> str:
    """A vocabulary file (the word-level BPE unless named), read once where Spark's driver runs."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def packed_sequences(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's pieces with their place in training sequences of 4096 tokens."""
    return packing.pack(_table(spark, data_dir, "documents"), vocabulary(tokenizers), separator=2, capacity=4096)


def token_round_trip(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document encoded to token ids and decoded again, as counts and digests."""
    return bpe.encode_and_decode(_table(spark, data_dir, "documents"), vocabulary(tokenizers))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its fingerprint and the smallest id of its group of near copies."""
    return simhash.near_duplicates(_table(spark, data_dir, "documents"), shingle=4, max_bits=4)


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's probability of being toxic, learned from labelled documents outside a held-out third."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text")
    labels = _table(spark, data_dir, "labels").select("doc_id", "toxic")
    models = toxicity.train(docs.where(~in_fold(3, 1)).join(labels, "doc_id"))
    return toxicity.score(docs, models).select("doc_id", in_fold(3, 1).alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's language, learned from tagged documents outside a held-out quarter."""
    docs = _table(spark, data_dir, "documents").select("doc_id", "text", "lang")
    model = language.train(docs.where(~in_fold(4, 2)))
    return language.identify(docs, model).select("doc_id", in_fold(4, 2).alias("held_out"), "lang_pred", "score")


def highest_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest integer inner products of every fiftieth vector, exactly."""
    return impact.exact_search(_table(spark, data_dir, "embeddings"), "vec_id % 50 = 0", k=5)


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty nearest vectors found for every twentieth vector."""
    return neighbours.nearest(_table(spark, data_dir, "embeddings"), "vec_id % 20 = 0", k=20)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.extract_main_text(_table(spark, data_dir, "pages"))


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's licence notices."""
    return licences.scan_licences(_table(spark, data_dir, "documents"))


def document_likelihoods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log-likelihood, learned from documents outside a held-out seventh."""
    found = scoring.score_documents(_table(spark, data_dir, "documents"), training="crc32(string(doc_id)) % 7 <> 2")
    return found.withColumn("training", ~found["training"]).withColumnRenamed("training", "held_out")


def whitened_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every vector, each distinct vector weighing one."""
    found = whitening.whiten(_table(spark, data_dir, "embeddings"))
    return found.withColumn("deviation", F.expr("try_cast(deviation AS bigint)"))


def token_alignment(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """How the tokens of a byte-level BPE and of a piece model match in every document."""
    with open(os.path.join(tokenizers or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        pieces = file.read()
    return alignment.align_tokens(_table(spark, data_dir, "documents"), vocabulary(tokenizers, "byte_bpe_50k.json"), pieces)


def document_token_counts(spark: SparkSession, data_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Every document's size in bytes and tokens, and whether it exceeds 512 tokens."""
    return token_counts.count_tokens(
        _table(spark, data_dir, "documents"), vocabulary(tokenizers, "byte_bpe_50k.json"), limit=512)
