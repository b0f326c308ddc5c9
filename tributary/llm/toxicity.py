"""Toxic documents by two class-conditional Kneser-Ney models.

Labelled documents give two models of words, one for toxic and one for ordinary text.
As in Kneser-Ney smoothing, a word counts by its contexts, the distinct words before it, so
copies of a passage add nothing.  Each count is discounted, and the freed mass goes to the
words with the same beginning, which count by their distinct endings in that class, and from
there to what both classes' discounts freed together.  So rare and inflected expressions are
judged by their beginning, and those without a telling one weigh the same in both models.

A text is judged by all its passages: the highest length-normalised difference of the two
log-likelihoods.  Long texts have more passages to find a high one by chance, so the number
of words counts too when labelled documents kept out of the models turn both into a probability.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text import WordCache, byte_words, text_bytes
from tributary.workspace import materialize

MARKS = b".,;:!?\"'()[]{}*$%&|<>-_#"
DISCOUNT = 2.0
CLASSES = ("ordinary", "toxic")


def expressions(text: bytes) -> list[bytes]:
    """Lower-cased words without surrounding marks."""
    return [w for word in byte_words(text) if (w := word.strip(MARKS))]


@dataclass
class ClassModels:
    """Log-likelihoods in toxic text less those in ordinary text, and their calibration.

    Words and beginnings whose counts the discount takes whole are not listed: they differ only by
    what their class frees (``rare_word`` and ``rare_beginning``).
    """

    words: dict[bytes, float]
    beginnings: dict[str, float]
    rare_word: float
    rare_beginning: float
    letters: int
    passage: int
    weights: tuple[float, ...] = (0.0, 0.0, 0.0)

    def ratio(self, word: bytes) -> float:
        known = self.words.get(word)
        if known is not None:
            return known
        return self.rare_word + self.beginnings.get(word.decode("utf-8", "replace")[:self.letters], self.rare_beginning)

    def measures(self, batches: Iterator[pd.Series]) -> Iterator[np.ndarray]:
        """For each text a row: 1, the highest mean ratio of a passage (0 without words), and log(1 + words)."""
        ratios = WordCache(lambda w: self.ratio(x) if (x := w.strip(MARKS)) else math.nan)
        for batch in batches:
            found = np.ones((len(batch), 3))
            for i, text in enumerate(batch):
                of_words = np.fromiter(map(ratios.__getitem__, byte_words(text)), float)
                of_words = of_words[~np.isnan(of_words)]
                sums = np.concatenate([[0.0], np.cumsum(of_words)])
                width = min(self.passage, len(of_words))
                found[i, 1:] = (sums[width:] - sums[:len(sums) - width]).max() / self.passage, math.log(len(sums))
                ratios.trim()
            yield found


def _probability(measures: np.ndarray, weights) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(measures @ np.asarray(weights), -40, 40)))


def toxic_probability(spark: SparkSession, models: ClassModels | None) -> Column:
    """The probability that column ``text`` is toxic, as an expression; 0 without models."""
    if models is None:
        return F.lit(0.0)
    shared = spark.sparkContext.broadcast(models)

    @F.pandas_udf("double")
    def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for measures in shared.value.measures(batches):
            yield pd.Series(_probability(measures, shared.value.weights))

    return probability(text_bytes())


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """The weights of a lightly regularised logistic fit by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        p = _probability(x, weights)
        hessian = x.T @ (x * (p * (1 - p))[:, None]) + 1e-2 * np.eye(len(weights))
        weights = weights + np.clip(np.linalg.solve(hessian, x.T @ (y - p) - 1e-2 * weights), -5, 5)
    return tuple(map(float, weights))


def word_contexts(rows: DataFrame) -> DataFrame:
    """``(word, ordinary, toxic)``: before how many distinct words each word of ``rows(toxic, text)`` stands, by class."""

    def contexts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        columns = ["word", "before", "toxic"]
        for batch in batches:
            pairs = set()
            for toxic, text in zip(batch["toxic"], batch["text"]):
                words = expressions(text)
                pairs.update((word, before, toxic) for word, before in zip(words, [b"", *words]))
                if len(pairs) > 200_000:  # what a task holds stays small
                    yield pd.DataFrame(list(pairs), columns=columns)
                    pairs.clear()
            yield pd.DataFrame(list(pairs), columns=columns)

    pairs = rows.select("toxic", "text").mapInPandas(contexts, "word binary, before binary, toxic int").distinct()
    return pairs.groupBy("word").agg(F.sum(1 - F.col("toxic")).alias("ordinary"), F.sum("toxic").alias("toxic"))


def _freed(of: str) -> Column:
    return F.least(F.col(of), F.lit(DISCOUNT))


def _with_likelihoods(counts: DataFrame, sizes: dict, lower: dict[str, Column]) -> DataFrame:
    """Discounted shares of both classes, with the freed mass spread by ``lower``, and their log ratio."""
    for c in CLASSES:
        own = F.greatest(F.col(c) - DISCOUNT, F.lit(0.0))
        counts = counts.withColumn(f"p_{c}", (own + F.lit(sizes[f"freed_{c}"]) * lower[c]) / F.lit(sizes[c]))
    return counts.withColumn("ratio", F.log(F.col("p_toxic") / F.col("p_ordinary")))


def _sizes(counts: DataFrame) -> dict:
    sums = [F.sum(c).cast("double").alias(c) for c in CLASSES] + [F.sum(_freed(c)).alias(f"freed_{c}") for c in CLASSES]
    return counts.agg(*sums).first().asDict()


def class_models(rows: DataFrame, letters: int = 5, passage: int = 3) -> ClassModels | None:
    """Uncalibrated models of ``rows(toxic, text)``; None if a class has no words."""
    freed = _freed("ordinary") + _freed("toxic")
    words = materialize(word_contexts(rows).withColumn("beginning", F.substring(F.col("word").cast("string"), 1, letters)))
    sizes = _sizes(words)
    if not sizes["ordinary"] or not sizes["toxic"]:
        return None
    beginnings = materialize(words.groupBy("beginning").agg(
        F.count_if(F.col("ordinary") > 0).alias("ordinary"), F.count_if(F.col("toxic") > 0).alias("toxic"), F.sum(freed).alias("freed")))
    of_beginnings = _sizes(beginnings)
    both = F.lit(of_beginnings["freed_ordinary"] + of_beginnings["freed_toxic"])
    beginnings = _with_likelihoods(beginnings, of_beginnings, dict.fromkeys(CLASSES, freed / both))
    telling = F.greatest(*CLASSES) > DISCOUNT
    below = beginnings.select("beginning", "freed", *[F.col(f"p_{c}").alias(f"lower_{c}") for c in CLASSES])
    # A word's share of its beginning is the same for both classes.
    lower = {c: freed / F.col("freed") * F.col(f"lower_{c}") for c in CLASSES}
    kept = _with_likelihoods(words.where(telling).join(below, "beginning"), sizes, lower).select("word", "ratio").toPandas()
    stems = beginnings.where(telling).select("beginning", "ratio").toPandas()

    def rare(of: dict) -> float:
        return math.log(of["freed_toxic"] / of["toxic"] / (of["freed_ordinary"] / of["ordinary"]))

    return ClassModels(dict(zip(map(bytes, kept["word"]), kept["ratio"])), dict(zip(stems["beginning"], stems["ratio"])),
                       rare(sizes), rare(of_beginnings), letters, passage)


def train(labelled: DataFrame, sample_rows: int = 24_000) -> ClassModels | None:
    """Models from ``labelled(doc_id, text, toxic)``; None if a class has no documents.

    At most about ``sample_rows`` labelled rows, chosen by hash of doc_id, are used: three
    quarters for the models, the rest for the calibration.
    """
    rows = labelled.where("toxic IN (0, 1) AND doc_id IS NOT NULL")
    share = min(1.0, sample_rows / max(1, rows.count()))
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    rows = rows.select(F.col("toxic").cast("int").alias("toxic"), text_bytes().alias("text"), (dice / share).alias("dice"))
    models = class_models(rows.where("dice < 0.75"))
    if models is None:
        return None

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for measures in models.measures(iter([batch["text"]])):
                yield pd.DataFrame(measures, columns=["one", "highest", "size"]).assign(toxic=batch["toxic"].to_numpy())

    judged = rows.where("dice >= 0.75 AND dice < 1").select("toxic", "text").mapInPandas(
        measure, "one double, highest double, size double, toxic int").toPandas()
    models.weights = _logistic(judged[["one", "highest", "size"]].to_numpy(float), judged["toxic"].to_numpy(float))
    return models


def score(docs: DataFrame, models: ClassModels | None, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` for every row of ``docs(doc_id, text)``.

    score is the probability that the text is toxic; predicted is 1 from ``threshold`` on.
    Null, empty and wordless texts get the score of a text without any evidence.  Without
    models every score is 0.  Other columns are ignored, and repeated rows stay.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), toxic_probability(docs.sparkSession, models).alias("score"))
    return found.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
