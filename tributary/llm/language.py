"""Language identification in two steps: the family first, then the language within it.

Linear support vector machines tell the families apart, one for every two families, and
another set does the same for the languages of one family, so that close relatives are
separated by what distinguishes them from each other and not from the rest of the world.
A text's features are the hashed letter pairs and triples of its words.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tributary.llm.text import text_bytes

# Language codes by family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": "de en nl af sv da no nb nn is fo fy lb yi",
    "romance": "fr es it pt ro ca gl oc la",
    "slavic": "ru uk be pl cs sk sl hr sr bs mk bg",
    "indic": "hi ur bn mr ne gu pa si",
    "turkic": "tr az kk uz ky tt",
    "uralic": "fi et hu",
    "semitic": "ar he am mt",
}
SIZE = 1 << 13
UNDETERMINED = "und"


def family(code: str) -> str:
    base = code.lower().replace("_", "-").split("-")[0]
    return next((name for name, codes in FAMILIES.items() if base in codes.split()), base)


def text_features(text: str) -> tuple[np.ndarray, np.ndarray]:
    """Hashed letter pairs and triples of the words in a text, and the position of each.

    A word is a run of letters, and its ends count as one space each.
    """
    x = np.frombuffer(f" {text.lower()}  ".encode("utf-32-le", "replace"), "<u4").astype(np.uint64)
    kinds, at = np.unique(x, return_inverse=True)
    letter = np.array([chr(k).isalpha() for k in kinds.tolist()])[at]
    x = np.where(letter, x, 32)
    pairs = x[:-2] * 0x9E3779B1 + x[1:-1] * 0x85EBCA77
    triples = pairs + x[2:] * 0xC2B2AE3D
    p, t = np.flatnonzero(letter[:-2] | letter[1:-1]), np.flatnonzero(letter[1:-1])
    mixed = np.concatenate([pairs[p], triples[t]]) * np.uint64(0x9E3779B97F4A7C15)
    return (mixed >> np.uint64(51)).astype(np.int64), np.concatenate([p, t])


@dataclass
class Duel:
    """One machine between two classes: above zero speaks for the first."""

    first: str
    second: str
    weights: np.ndarray
    bias: float


def _machine(x: np.ndarray, y: np.ndarray, cost: float = 10.0, steps: int = 150) -> tuple[np.ndarray, float]:
    """A linear machine with squared hinge loss, classes weighted equally, by accelerated gradient descent."""
    x = np.concatenate([x, np.ones((len(x), 1), x.dtype)], axis=1)
    share = np.where(y > 0, 0.5 / (y > 0).sum(), 0.5 / (y < 0).sum()).astype(x.dtype)
    rate = 1 / (1 + 2 * cost * float((share * (x * x).sum(axis=1)).sum()))
    w = ahead = np.zeros(x.shape[1], x.dtype)
    for k in range(steps):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        step = ahead - rate * (ahead - 2 * cost * (x.T @ (share * y * slack)))
        w, ahead = step, step + k / (k + 3) * (step - w)
    return w[:-1], float(w[-1])


@dataclass
class LanguageModel:
    families: dict[str, list[str]] = field(default_factory=dict)
    between: list[Duel] = field(default_factory=list)
    within: dict[str, list[Duel]] = field(default_factory=dict)

    def duels(self) -> list[Duel]:
        return self.between + [d for name in self.families for d in self.within[name]]

    def decide(self, margins: dict[tuple[str, str], float]) -> tuple[str, float]:
        """The language that wins its family's duels, and how clearly each step was won (0 to 1)."""
        chosen, clear = _winner(sorted(self.families), margins)
        language, clearer = _winner(self.families[chosen], margins)
        return language, clear * clearer


def _winner(names: list[str], margins: dict[tuple[str, str], float]) -> tuple[str, float]:
    wins = {n: [0, 0.0] for n in names}
    for a, b in combinations(names, 2):
        m = margins[a, b]
        wins[a if m >= 0 else b][0] += 1
        wins[a][1] += m
        wins[b][1] -= m
    best = max(names, key=lambda n: (*wins[n], n))
    worst = min((margins[a, b] if a == best else -margins[a, b] for a, b in combinations(names, 2) if best in (a, b)), default=9.0)
    return best, float(1 / (1 + np.exp(-np.clip(4 * worst, -40, 40))))


def train(labelled: DataFrame, per_language: int = 400) -> LanguageModel:
    """A model from ``labelled(doc_id, text, lang)``, rows with null lang left out.

    Machines are fitted where Spark's driver runs, on about ``per_language`` whole documents of
    each language, chosen by hash of doc_id and sent as feature vectors of fixed size.
    """
    rows = labelled.where("lang IS NOT NULL AND doc_id IS NOT NULL AND text IS NOT NULL")
    sizes = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not sizes:
        return LanguageModel()
    dice = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) / 1_000_000
    share = F.element_at(F.create_map(*[F.lit(v) for k, n in sizes.items() for v in (k, per_language / n)]), F.col("lang"))
    chosen = rows.where(dice < share).select("lang", text_bytes().alias("text"))

    def vectors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for text in batch["text"]:
                count = np.bincount(text_features(text.decode("utf-8", "replace"))[0], minlength=SIZE).astype(np.float32)
                out.append((count * (30 / max(1.0, count.sum()))).tobytes())
            yield pd.DataFrame({"lang": batch["lang"], "vector": out})

    seen = chosen.mapInPandas(vectors, "lang string, vector binary").toPandas()
    x = np.stack([np.frombuffer(v, np.float32) for v in seen["vector"]]) if len(seen) else np.zeros((0, SIZE), np.float32)
    languages = seen["lang"].to_numpy()
    model = LanguageModel()
    for code in sorted(set(languages)):
        model.families.setdefault(family(code), []).append(code)
    groups = np.array([family(code) for code in languages])

    def duels(labels: np.ndarray, names: list[str]) -> list[Duel]:
        found = []
        for a, b in combinations(names, 2):
            rows = (labels == a) | (labels == b)
            found.append(Duel(a, b, *_machine(x[rows], np.where(labels[rows] == a, 1, -1).astype(np.float32))))
        return found

    model.between = duels(groups, sorted(model.families))
    model.within = {name: duels(languages, codes) for name, codes in model.families.items()}
    return model


class WordMargins:
    """Each word's summed weights in every duel, in a table of fixed size that starts anew when full."""

    def __init__(self, weights: np.ndarray, limit: int = 150_000):
        self.weights, self.limit = weights, limit
        self.table = np.zeros((limit, weights.shape[1] + 1), np.float32)
        self.at: dict[bytes, int] = {}

    def _learn(self, words: list[bytes]) -> None:
        first, texts = len(self.at), [w.decode("utf-8", "replace").lower() for w in words]
        features, position = text_features(" ".join(texts))
        owner = np.searchsorted(np.cumsum([len(t) + 1 for t in texts]), position, side="right")
        owner = np.minimum(owner, len(words) - 1)
        for k in range(self.weights.shape[1]):
            self.table[first:first + len(words), k] = np.bincount(owner, self.weights[features, k], len(words))
        self.table[first:first + len(words), -1] = np.bincount(owner, minlength=len(words))
        self.at.update(zip(words, range(first, first + len(words))))

    def total(self, words: list[bytes]) -> np.ndarray:
        """Over all words: the sums of every duel's weights, and the number of features."""
        total = np.zeros(self.table.shape[1])
        for start in range(0, len(words), 50_000):
            part = words[start:start + 50_000]
            new = {w for w in part if w not in self.at}
            if len(self.at) + len(new) > self.limit:
                self.at, new = {}, set(part)
            if new:
                self._learn(list(new))
            total += self.table[[self.at[w] for w in part]].sum(axis=0, dtype=np.float64)
        return total


def language_of(spark: SparkSession, model: LanguageModel) -> Column:
    """``(lang_pred, score)`` of column ``text`` as an expression, so that other columns stay where they are."""
    shared = spark.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def language(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        model = shared.value
        duels = model.duels()
        weights = np.stack([d.weights for d in duels], axis=1) if duels else np.zeros((SIZE, 0), np.float32)
        bias = np.array([d.bias for d in duels])
        margins = WordMargins(weights)
        for batch in batches:
            found = []
            for text in batch:
                total = margins.total(text.split())
                if not total[-1] or not model.families:
                    found.append((UNDETERMINED, 0.0))
                    continue
                values = total[:-1] * (30 / total[-1]) + bias
                found.append(model.decide({(d.first, d.second): v for d, v in zip(duels, values.tolist())}))
            yield pd.DataFrame(found, columns=["lang_pred", "score"])

    return language(text_bytes())


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row of ``docs(doc_id, text)``.

    lang_pred is a language the model knows, or ``und`` with score 0 where the text is null or
    has no letter, or the model knows no language.  Other columns are ignored; repeated rows stay.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), language_of(docs.sparkSession, model).alias("found"))
    return found.select("doc_id", "found.lang_pred", "found.score")
