import math
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tributary.llm import language, toxicity
from tributary.llm.text import in_fold


def _auc(rows):
    ranked = sorted(rows, key=lambda r: r.score)
    ones = [i + 1 for i, r in enumerate(ranked) if r.toxic == 1]
    return (sum(ones) - len(ones) * (len(ones) + 1) / 2) / (len(ones) * (len(ranked) - len(ones)))


def test_held_out_toxicity(spark, odd_docs, data_root):
    folder = f"{data_root}/sf0.01"
    docs, labels = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "labels"))
    models = toxicity.train(docs.where(~in_fold(3, 1)).join(labels.select("doc_id", "toxic"), "doc_id"))
    held = docs.where(in_fold(3, 1))
    rows = toxicity.score(held, models).join(labels, "doc_id").where("toxic IS NOT NULL").collect()
    assert _auc(rows) > 0.85
    odd = toxicity.score(odd_docs, models).collect()
    assert len(odd) == odd_docs.count() and all(0 <= r.score <= 1 and r.predicted in (0, 1) for r in odd)


def test_likelihoods_by_hand(spark):
    # Made-up words; "grob" stands for an insult with several endings.
    rng = random.Random(5)
    plain, rude = ["haus", "hausen", "baum", "blatt", "blume", "wasser", "stein"], ["grobian", "grobiane", "grobianen", "baum", "haus", "stein"]
    rows = [(int(t), " ".join(rng.choices(rude if t else plain, k=9)).encode()) for t in [0, 1, 0, 0, 1, 0, 1, 0]]
    models = toxicity.class_models(spark.createDataFrame(rows + rows[:2], "toxic int, text binary"), letters=5, passage=3)

    pairs = {(t, b, w) for t, text in rows for words in [text.decode().split()] for b, w in zip(["", *words], words)}
    words = sorted({w for _, _, w in pairs})
    n = {(t, w): sum(p[0] == t and p[2] == w for p in pairs) for t in (0, 1) for w in words}
    m = {(t, w[:5]): sum(n[t, v] > 0 for v in words if v[:5] == w[:5]) for t in (0, 1) for w in words}

    def likelihood(counts, t, x, lower):
        own = {k: c for k, c in counts.items() if k[0] == t}
        return (max(counts[t, x] - 2, 0) + sum(min(c, 2) for c in own.values()) * lower) / sum(own.values())

    def expected(w):
        stem = [likelihood(m, t, w[:5], sum(min(m[u, w[:5]], 2) for u in (0, 1)) / sum(min(c, 2) for c in m.values())) for t in (0, 1)]
        share = sum(min(n[u, w], 2) for u in (0, 1)) / sum(min(n[u, v], 2) for u in (0, 1) for v in words if v[:5] == w[:5])
        return math.log(likelihood(n, 1, w, share * stem[1]) / likelihood(n, 0, w, share * stem[0]))

    for w in words:
        assert models.ratio(w.encode()) == pytest.approx(expected(w), abs=1e-9)
    texts = ["", "haus", "Haus, (grobian) ... baum blume stein grobiane"]
    (measured,) = models.measures(iter([pd.Series([t.encode() for t in texts])]))
    r = [expected(w) for w in "haus grobian baum blume stein grobiane".split()]
    best = max(sum(r[i:i + 3]) for i in range(4)) / 3
    assert measured.tolist() == [[1, 0, 0], pytest.approx([1, r[0] / 3, math.log(2)]), pytest.approx([1, best, math.log(7)])]


def test_toxicity_without_labels(spark, odd_docs):
    assert toxicity.train(odd_docs.withColumn("toxic", F.lit(None).cast("int"))) is None
    assert {r.score for r in toxicity.score(odd_docs, None).collect()} == {0.0}


def test_held_out_languages(spark, odd_docs, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    model = language.train(docs.where(~in_fold(4, 2)), per_language=60)
    held = docs.where(in_fold(4, 2) & F.col("lang").isNotNull())
    rows = language.identify(held, model).join(docs.select("doc_id", "lang"), "doc_id").collect()
    assert sum(r.lang == r.lang_pred for r in rows) > 0.97 * len(rows)
    odd = {r.doc_id: r.lang_pred for r in language.identify(odd_docs, model).collect()}
    assert odd[0] == odd[1] == odd[2] == "und" and odd[11] != "und"


def test_relatives_are_separated_within_their_family(spark):
    # Made-up words for four invented samples of real language codes.
    rng = random.Random(2)
    words = {"en": "thing woth ingle", "de": "schung keit unger", "fr": "eaux tion quelle", "es": "cion ador llana"}
    rows = [(i, " ".join(rng.choices(words[c].split(), k=20)), c) for i in range(200) for c in [rng.choice(list(words))]]
    model = language.train(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    assert model.families == {"germanic": ["de", "en"], "romance": ["es", "fr"]}
    assert [(d.first, d.second) for d in model.within["romance"]] == [("es", "fr")]
    assert not language.train(spark.createDataFrame([], "doc_id long, text string, lang string")).families
