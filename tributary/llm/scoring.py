"""Log-likelihood of whole documents under a word model learned from the same corpus.

Three things are learned from the training documents: how often every word occurs, how words
are spelled, and what follows what.  Counts cover every training document.  Frequent words are
sent to all tasks; the others stay in Spark and are joined to the documents that use them.
The recurrent network is fitted on every training document once, in several turns, by replicas
that read their own partitions and are averaged after each turn.

A frequent word gets its probability from the network; a rarer one gets its class's from the
network and its share of the class from the counts; a word that training never saw gets its
class's share of new words and the probability of its spelling.
"""

from __future__ import annotations

import math
import pickle
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm import recurrent
from tributary.llm.text import WordCache, byte_words, text_bytes
from tributary.workspace import materialize

END = b"\n"  # the token that ends every text; white space is never part of a word
SPELLING_ORDER = 5


def rare_class(word: bytes, classes: int) -> int:
    """Rare words share a class with those that end alike, which tells languages apart."""
    return zlib.crc32(word[-2:]) % classes


def count_words(texts: DataFrame, most: int = 300_000) -> DataFrame:
    """``(word, n)`` over all rows of ``texts(text)``, each text's end included."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(byte_words(text))
                found[END] += 1
                if len(found) > most:
                    yield pd.DataFrame({"word": list(found), "n": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"word": list(found), "n": list(found.values())})

    return texts.mapInPandas(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def commonest(counts: DataFrame, most: int) -> pd.DataFrame:
    """At most so many rows of ``counts(.., n)`` with the highest n, commonest first.

    Sizes are counted first, so that only rows to keep leave Spark; rows whose n is nearly that of
    the first one left out go too.
    """
    step = F.floor(F.log2("n") * 16)
    sizes = {r["step"]: r["count"] for r in counts.groupBy(step.alias("step")).count().collect()}
    least, room = None, most
    for size in sorted(sizes, reverse=True):
        room -= sizes[size]
        if room < 0:
            break
        least = size
    kept = counts.where(step >= least if least is not None else F.lit(False)).toPandas()
    return kept.sort_values(["n", kept.columns[0]], ascending=[False, True], ignore_index=True)


class Spelling:
    """Probability of a word's letters (bytes), each after up to four others, from counts over distinct words.

    ``counts`` holds each letter with all it follows; shorter sequences are their endings.
    """

    def __init__(self, counts: dict[bytes, int]):
        self.counts, self.after = Counter(), Counter()
        for gram, n in counts.items():
            for i in range(len(gram)):
                self.counts[gram[i:]] += n
                self.after[gram[i:-1]] += n

    def _next(self, gram: bytes) -> float:
        shorter = self._next(gram[1:]) if len(gram) > 1 else 1 / 256
        return (self.counts.get(gram, 0) + 4 * shorter) / (self.after.get(gram[:-1], 0) + 4)

    def log10(self, word: bytes) -> float:
        letters = b" " + word + b" "
        return sum(math.log10(self._next(letters[max(0, i - SPELLING_ORDER + 1):i + 1])) for i in range(1, len(letters)))


def learn_spelling(counts: DataFrame, most: int = 200_000) -> Spelling:
    """From every distinct word of ``counts``; the ``most`` commonest letter sequences are kept."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: Counter = Counter()
        for batch in batches:
            for word in batch["word"]:
                letters = b" " + word + b" "
                found.update([letters[max(0, j - SPELLING_ORDER):j] for j in range(2, len(letters) + 1)])
                if len(found) > 500_000:
                    yield pd.DataFrame({"gram": list(found), "n": list(found.values())})
                    found.clear()
        yield pd.DataFrame({"gram": list(found), "n": list(found.values())})

    grams = counts.select("word").mapInPandas(run, "gram binary, n long").groupBy("gram").agg(F.sum("n").alias("n"))
    kept = commonest(materialize(grams), most)
    return Spelling({bytes(g): int(n) for g, n in zip(kept["gram"], kept["n"])})


def _tokens(text: bytes, tokens: WordCache) -> np.ndarray:
    words = byte_words(text)
    words.append(END)
    return np.fromiter(map(tokens.__getitem__, words), np.int64, len(words))


def fit_network(texts: DataFrame, frequent: dict[bytes, int], weights: recurrent.Weights, shape: recurrent.Shape,
                turns: int) -> recurrent.Weights:
    """One pass over ``texts(dice, text)`` in turns, a different part each, with replicas averaged after each."""
    context = texts.sparkSession.sparkContext

    def average(rows: pd.DataFrame) -> pd.DataFrame:
        total = max(1, int(rows["tokens"].sum()))
        mean: recurrent.Weights = {}
        for tokens, packed in zip(rows["tokens"], rows["weights"]):
            for k, v in pickle.loads(packed).items():
                mean[k] = mean.get(k, 0) + v * np.float32(tokens / total)
        return pd.DataFrame({"tokens": [total], "weights": [pickle.dumps(mean)]})

    for turn in range(turns):
        shared = context.broadcast((frequent, weights))

        def replica(batches: Iterator[pd.DataFrame], shared=shared) -> Iterator[pd.DataFrame]:
            frequent, own = shared.value
            tokens = WordCache(lambda w: frequent.get(w, shape.frequent + rare_class(w, shape.rare_classes)))
            read = 0
            for batch in batches:
                own, more = recurrent.train(own, shape, [_tokens(t, tokens) for t in batch["text"]])
                read += more
                tokens.trim()
            if read:
                yield pd.DataFrame({"tokens": [read], "weights": [pickle.dumps(own)]})

        part = F.floor(F.col("dice") * turns) == turn
        replicas = texts.where(part).select("text").mapInPandas(replica, "tokens long, weights binary")
        grouped = replicas.groupBy((F.spark_partition_id() % 32).alias("few")).applyInPandas(average, "tokens long, weights binary")
        found = grouped.toPandas()  # at most 32 rows of fixed size
        if len(found):
            weights = pickle.loads(average(found)["weights"][0])
    return weights


def score_documents(docs: DataFrame, training: str = "true", listed_words: int = 150_000, turns: int = 3,
                    shape: recurrent.Shape | None = None) -> DataFrame:
    """Log10-likelihood of every row of ``docs(doc_id, text)``, learned from the rows that meet ``training``.

    Returns ``doc_id``; ``training``; ``n_tokens`` (words and one end); ``n_known``, those that
    training texts hold; ``train_tokens``; ``base_score`` under word frequencies with one added to
    each; and ``score`` under the model.  Null and empty texts are an end alone.  Repeated rows
    and null ids are scored like others (a null id is never a training row).  Without training
    texts nothing is known, and both scores rest on new words alone.  ``listed_words`` bounds the
    words sent to every task; the network reads the training documents in so many ``turns``.
    """
    shape = shape or recurrent.Shape()
    spark = docs.sparkSession
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"),
                       F.coalesce(F.expr(training), F.lit(False)).alias("training"),
                       (F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / (1 << 30)).alias("dice"))
    trained = rows.where("training")
    counts = materialize(count_words(trained.select("text")))
    ending = F.crc32(F.substring("word", -2, 2)) % shape.rare_classes
    classes = counts.groupBy(ending.cast("int").alias("ending")).agg(
        F.sum("n"), F.count("*"), F.expr("count_if(n = 1)"), F.expr("count_if(n = 2)")).toPandas()
    tokens, kinds, once, twice = (int(classes.iloc[:, i].sum()) for i in range(1, 5))
    listed = commonest(counts, listed_words)
    words = {bytes(w): int(n) for w, n in zip(listed["word"], listed["n"])}

    frequent = {w: i for i, w in enumerate(list(words)[:shape.frequent])}
    frequent_counts = np.zeros(shape.frequent)
    frequent_counts[:len(frequent)] = [words[w] for w in frequent]
    mass, types = np.zeros(shape.rare_classes), np.zeros(shape.rare_classes)
    mass[classes["ending"]], types[classes["ending"]] = classes.iloc[:, 1], classes.iloc[:, 2]
    for w in frequent:
        mass[rare_class(w, shape.rare_classes)] -= words[w]
        types[rare_class(w, shape.rare_classes)] -= 1
    discount = min(0.95, max(0.05, once / max(1, once + 2 * twice)))
    whole = mass + 1  # each class keeps room for a new word
    # A new word's spelling also says which class it is in, so that part is taken out again.
    new_share = np.log10((discount * types + 1) / whole) - np.log10((types + 1) / (types + 1).sum())

    weights = recurrent.initial_weights(shape, frequent_counts, mass + discount)
    weights = fit_network(trained.select("dice", "text"), frequent, weights, shape, turns)
    spelling = learn_spelling(counts)
    shared = spark.sparkContext.broadcast((words, frequent, weights))
    unit = np.log10(tokens + kinds + 1)

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """One row per document and unlisted word; what is known so far stands on a document's first row."""
        words, frequent, weights = shared.value
        # For each listed word, and then for each rare class: the network's token, and both scores' shares.
        groups = [rare_class(w, shape.rare_classes) for w in words]
        n = np.fromiter(words.values(), float, len(words))
        token = np.array([frequent.get(w, shape.frequent + g) for w, g in zip(words, groups)] + list(range(shape.frequent, shape.frequent + shape.rare_classes)), np.int32)
        base = np.concatenate([np.log10(n + 1), np.zeros(shape.rare_classes)])
        inner = np.log10((n - discount) / whole[groups]) if words else n
        inner = np.concatenate([np.where(token[:len(words)] < shape.frequent, 0.0, inner), np.zeros(shape.rare_classes)])
        place = {w: i for i, w in enumerate(words)}
        cache = WordCache(lambda w: place[w] if w in place else len(place) + rare_class(w, shape.rare_classes))
        number = TaskContext.get().partitionId() << 40
        for batch in batches:
            for at in range(0, len(batch), 5_000):
                part = batch.iloc[at:at + 5_000]
                docs, out, new = [], [], []
                for doc_id, known, text in zip(part["doc_id"], part["training"], part["text"]):
                    own = byte_words(text)
                    own.append(END)
                    found = np.fromiter(map(cache.__getitem__, own), np.int64, len(own))
                    unlisted = np.flatnonzero(found >= len(place))
                    docs.append(token[found])
                    rest = [own[i] for i in unlisted] or [b" %d" % number]  # a key that no word has
                    out.append((number, doc_id, known, len(own), len(own) - len(unlisted), base[found].sum() - unit * len(own), inner[found].sum(),
                                len(rest), len(unlisted) > 0))
                    new.extend(rest)
                    cache.trim()
                    number += 1
                if not out:
                    continue
                table = pd.DataFrame(out, columns=["row", "doc_id", "training", "n_tokens", "n_known", "base_score", "score", "rows", "times"])
                table["score"] += recurrent.log_likelihoods(weights, shape, docs) / np.log(10)
                repeats = table.pop("rows").to_numpy()
                first = np.cumsum(repeats) - repeats
                full = {}
                for name, column in table.items():
                    if name in ("row", "doc_id", "training", "times"):
                        full[name] = np.repeat(column.to_numpy(), repeats)
                    else:
                        full[name] = np.zeros(len(new), column.dtype)
                        full[name][first] = column.to_numpy()
                yield pd.DataFrame(full | {"word": new, "times": full["times"].astype(np.int64)})

    found = rows.select("doc_id", "training", "text").mapInPandas(
        read, "row long, doc_id long, training boolean, n_tokens long, n_known long, base_score double, score double, word binary, times long")
    letters = spark.sparkContext.broadcast(spelling)

    @F.pandas_udf("double")
    def spelled(words: pd.Series) -> pd.Series:
        """The model's share for words that training never saw; nothing for nulls."""
        out = np.zeros(len(words))
        for i in np.flatnonzero(words.notna()):
            out[i] = new_share[rare_class(words[i], shape.rare_classes)] + letters.value.log10(words[i])
        return pd.Series(out)

    shares = F.array(*[F.lit(float(x)) for x in whole])
    joined = found.join(counts, "word", "left").withColumn("new", spelled(F.when(F.col("n").isNull() & (F.col("times") > 0), F.col("word"))))
    more = F.when(F.col("n").isNull(), F.col("new")).otherwise(F.log10((F.col("n") - discount) / F.get(shares, ending.cast("int"))))
    return joined.groupBy("row").agg(
        F.first("doc_id").alias("doc_id"), F.first("training").alias("training"), F.sum("n_tokens").alias("n_tokens"),
        F.sum(F.col("n_known") + F.when(F.col("n").isNull(), 0).otherwise(F.col("times"))).alias("n_known"),
        F.lit(tokens).cast("long").alias("train_tokens"),
        F.sum(F.col("base_score") + F.col("times") * F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("base_score"),
        F.sum(F.col("score") + F.col("times") * more).alias("score")).drop("row")
