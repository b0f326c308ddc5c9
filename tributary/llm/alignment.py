"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers spell the same bytes, so their tokens' ends are two rising sequences of byte
offsets.  Merging the two is cut into pieces of equal work by the merge path: a binary search
along each diagonal finds where a piece starts in either sequence, however the tokens of one
side crowd.  Every piece merges its own ends and emits which tokens overlap.  Groups are
stitched from the overlaps in order: where a token of each side ends at the same byte, a group
ends.

All pairs of tokens that share a group are linked.  How many documents link a pair of ids is
counted over the whole corpus: documents keep their distinct pairs, tasks add them up in
blocks, and Spark adds up the blocks.  The commonest pairs, a bounded number, are then looked
up where the documents are; every other pair is joined by a shuffle, in which no key is hot.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.bpe import byte_letters
from tributary.llm.text import text_bytes
from tributary.llm.token_counts import SPLIT
from tributary.workspace import new_folder

# Token ends in one piece of a merge, and bytes of text that are aligned at once.
PIECE, BLOCK = 65_536, 2_000_000

# Id pairs that tasks count before they pass the counts on, and pairs that documents look up directly.
COUNTED, COMMON = 4_000_000, 1_000_000

# Above this size a group's ids are counted before they are paired.
WIDE = 1_024

ALIGNED = "n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, pairs binary, times binary"


def path_cuts(a: np.ndarray, b: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where pieces of ``size`` merged ends start in ``a`` and in ``b`` (both rising; ``a`` first on ties)."""
    diagonal = np.arange(0, len(a) + len(b), size)
    low, high = np.maximum(0, diagonal - len(b)), np.minimum(diagonal, len(a))
    while (open_ := low < high).any():
        middle = (low + high) // 2
        taken = open_ & (a[np.minimum(middle, len(a) - 1)] <= b[np.clip(diagonal - middle - 1, 0, len(b) - 1)])
        low = np.where(taken, middle + 1, low)
        high = np.where(open_ & ~taken, middle, high)
    return np.append(low, len(a)), np.append(diagonal - low, len(b))


def piece_overlaps(a: np.ndarray, b: np.ndarray, a0: int, a1: int, b0: int, b1: int) -> np.ndarray:
    """Rows ``(a index, b index)``: the tokens that overlap just before each end of one piece.

    A byte at which both sides end gives one row, in the piece that holds the end in ``a``.
    """
    from_a = np.stack((np.arange(a0, a1), b0 + np.searchsorted(b[b0:b1], a[a0:a1])))
    at = np.searchsorted(a[a0:a1], b[b0:b1])
    ends = a0 + at
    tied = np.zeros(b1 - b0, bool)
    inside = at < a1 - a0
    tied[inside] = a[ends[inside]] == b[b0:b1][inside]
    if a0 and b1 > b0:
        tied[0] |= a[a0 - 1] == b[b0]
    from_b = np.stack((ends, np.arange(b0, b1)))[:, ~tied]
    both = np.concatenate((from_a, from_b), axis=1)
    return both[:, np.argsort(both.sum(axis=0), kind="stable")]


def group_ends(a: np.ndarray, b: np.ndarray, size: int = PIECE) -> tuple[np.ndarray, np.ndarray]:
    """The index of each group's last token in ``a`` and in ``b``, from the token ends of both sides."""
    if not len(a) or not len(b):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    in_a, in_b = path_cuts(a, b, size)
    pieces = [piece_overlaps(a, b, *in_a[i:i + 2], *in_b[i:i + 2]) for i in range(len(in_a) - 1)]
    i, j = np.concatenate(pieces, axis=1)
    # The overlaps are a chain: each goes on with one of the two tokens before it, unless both ended.
    closed = np.ones(len(i), bool)
    closed[:-1] = (i[1:] != i[:-1]) & (j[1:] != j[:-1])
    return i[closed], j[closed]


class Spelling:
    """Two tokenizers: a byte-level BPE (vocabulary text) and a piece model (its serialised form)."""

    def __init__(self, byte_vocabulary: str, piece_model: bytes):
        import sentencepiece
        import tiktoken

        self.definition, self.library = byte_vocabulary, None
        as_byte = {letter: b for b, letter in enumerate(byte_letters())}
        loaded = json.loads(byte_vocabulary)
        special = {t["content"] for t in loaded["added_tokens"]}
        entries = {i: bytes(map(as_byte.__getitem__, t)) for t, i in loaded["model"]["vocab"].items() if t not in special}
        self.bytes_a = tiktoken.Encoding(
            "bytes", pat_str=SPLIT, mergeable_ranks={t: i for i, t in entries.items()}, special_tokens={})
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        count = self.pieces.get_piece_size()
        self.spelled_b = [
            bytes([int(self.pieces.id_to_piece(i)[3:-1], 16)]) if self.pieces.is_byte(i)
            else self.pieces.id_to_piece(i).replace("▁", " ").encode() for i in range(count)
        ]
        self.size_a = np.array([len(entries.get(i, b"")) for i in range(max(entries) + 1)], np.int64)
        self.size_b = np.array([len(t) for t in self.spelled_b], np.int64)
        # Each id as text with the mark behind it, padded with zero bytes that are taken out later.
        self.inner_a, self.last_a = (np.array([b"%d%s" % (i, m) for i in range(len(self.size_a))]) for m in (b",", b"|"))
        self.inner_b, self.last_b = (np.array([b"%d%s" % (i, m) for i in range(count)]) for m in (b",", b";"))

    def ids(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """The ids of a space and the text on either side; none if a side does not spell these bytes."""
        none = np.zeros(0, np.int64)
        if not text:
            return none, none
        whole = " " + text
        b = self.pieces.encode(text, num_threads=1)
        if b"".join(map(self.spelled_b.__getitem__, b)) != whole.encode():
            return none, none
        try:
            a = self.bytes_a.encode_to_numpy(whole, disallowed_special=())
        except ValueError:  # white space too long for that library's patterns
            a = self._tokenizer().encode(whole, add_special_tokens=False).ids
        return np.asarray(a, np.int64), np.asarray(b, np.int64)

    def _tokenizer(self):
        from tokenizers import Tokenizer

        if self.library is None:
            self.library = Tokenizer.from_str(self.definition)
            self.library.encode_special_tokens = True
        return self.library


def linked_pairs(a: np.ndarray, b: np.ndarray, first: np.ndarray, second: np.ndarray, width: int):
    """Id pairs ``a * width + b`` of groups with so many tokens on either side, their group and their number."""
    sizes = first * second
    a0, b0 = np.cumsum(first) - first, np.cumsum(second) - second
    narrow = np.flatnonzero(sizes <= WIDE)
    count = sizes[narrow]
    group = np.repeat(narrow, count)
    at = np.arange(len(group)) - np.repeat(np.cumsum(count) - count, count)
    code = a[a0[group] + at // second[group]] * width + b[b0[group] + at % second[group]]
    yield code, group, np.ones(len(code), np.int64)
    for g in np.flatnonzero(sizes > WIDE).tolist():
        ids_a, times_a = np.unique(a[a0[g]:a0[g] + first[g]], return_counts=True)
        ids_b, times_b = np.unique(b[b0[g]:b0[g] + second[g]], return_counts=True)
        code = np.add.outer(ids_a * width, ids_b).ravel()
        yield code, np.full(len(code), g), np.multiply.outer(times_a, times_b).ravel()


def align_block(texts: list[str], spelling: Spelling) -> list[tuple]:
    """What ``ALIGNED`` names, for each text."""
    ids = [spelling.ids(text) for text in texts]
    a, b = np.concatenate([x for x, _ in ids]), np.concatenate([y for _, y in ids])
    n_a, n_b = np.array([len(x) for x, _ in ids]), np.array([len(y) for _, y in ids])
    last_a, last_b = group_ends(np.cumsum(spelling.size_a[a]), np.cumsum(spelling.size_b[b]))
    first, second = np.diff(last_a, prepend=-1), np.diff(last_b, prepend=-1)
    text_of = np.searchsorted(np.cumsum(n_a), last_a, side="right")
    n_groups = np.bincount(text_of, minlength=len(texts))
    n_links = np.zeros(len(texts), np.int64)
    np.add.at(n_links, text_of, first * second)

    # The groups as text: each group's a-ids, then its b-ids.
    group_a, group_b = np.repeat(np.arange(len(first)), first), np.repeat(np.arange(len(second)), second)
    names_a, names_b = spelling.inner_a[a], spelling.inner_b[b]
    written = np.empty(len(a) + len(b), max(names_a.dtype, names_b.dtype))
    names_a[last_a], names_b[last_b] = spelling.last_a[a[last_a]], spelling.last_b[b[last_b]]
    written[np.arange(len(a)) + (last_b - second + 1)[group_a]] = names_a
    written[np.arange(len(b)) + (last_a + 1)[group_b]] = names_b

    width = len(spelling.size_b)
    parts = list(linked_pairs(a, b, first, second, width))
    code, group, times = (np.concatenate(column) for column in zip(*parts))
    pair = text_of[group] * (len(spelling.size_a) * width) + code
    order = np.argsort(pair)
    pair, times = pair[order], times[order]
    start = np.flatnonzero(np.diff(pair, prepend=-1))
    times = np.add.reduceat(times, start) if len(start) else times
    owner, code = np.divmod(pair[start], len(spelling.size_a) * width)
    cuts = np.searchsorted(owner, np.arange(len(texts) + 1))

    rows, at = [], 0
    for i in range(len(texts)):
        size = int(n_a[i] + n_b[i])
        groups = written[at:at + size].tobytes().replace(b"\0", b"")[:-1]
        at += size
        mine = slice(cuts[i], cuts[i + 1])
        rows.append((
            int(n_a[i]), int(n_b[i]), int(n_groups[i]), int(n_links[i]),
            hashlib.sha256(groups).hexdigest() if size else "",
            code[mine].astype("<u4").tobytes(), times[mine].astype("<i8").tobytes(),
        ))
    return rows


@lru_cache(maxsize=1)
def _spelling(byte_vocabulary: str, piece_model: bytes) -> Spelling:
    """The tokenizers that the tasks of one process share in turn."""
    return Spelling(byte_vocabulary, piece_model)


def aligned_documents(docs: DataFrame, byte_vocabulary: str, piece_model: bytes) -> DataFrame:
    """Every row's groups and distinct linked id pairs, written once to the shared work folder.

    ``row`` tells rows apart where ids repeat or are null.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((byte_vocabulary, piece_model))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        spelling = _spelling(*shared.value)
        columns = [field.split()[0] for field in ALIGNED.split(", ")]
        for batch in batches:
            sizes = np.cumsum([len(t) for t in batch["text"]])
            for _, block in batch.groupby(sizes // BLOCK):
                rows = align_block([t.decode("utf-8", "replace") for t in block["text"]], spelling)
                out = pd.DataFrame(rows, columns=columns)
                out.insert(0, "doc_id", block["doc_id"].to_numpy())
                yield out

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    folder = new_folder(spark, "aligned")
    found = rows.mapInPandas(run, f"doc_id long, {ALIGNED}").withColumn("row", F.monotonically_increasing_id())
    found.write.option("compression", "zstd").parquet(folder)
    return spark.read.parquet(folder)


def pair_counts(aligned: DataFrame, width: int) -> DataFrame:
    """``pair, docs, best``: how many documents link each id pair, and whether no pair of its a-id has more."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted(held: list[bytes]) -> pd.DataFrame:
            pairs, docs = np.unique(np.frombuffer(b"".join(held), "<u4"), return_counts=True)
            return pd.DataFrame({"pair": pairs.astype(np.int64), "docs": docs})

        held, size = [], 0
        for batch in batches:
            for pairs in batch["pairs"]:
                held.append(pairs)
                size += len(pairs) // 4
                if size >= COUNTED:
                    yield counted(held)
                    held, size = [], 0
        yield counted(held)

    spark = aligned.sparkSession
    folder = new_folder(spark, "pair_counts")
    parts = aligned.select("pairs").mapInPandas(count, "pair long, docs long")
    parts.groupBy("pair").agg(F.sum("docs").alias("docs")).write.parquet(folder)
    counts = spark.read.parquet(folder).withColumn("a", F.expr(f"pair div {width}"))
    best = counts.groupBy("a").agg(F.max("docs").alias("most"))  # one row per id of the vocabulary at most
    return counts.join(F.broadcast(best), "a").select("pair", "docs", (F.col("docs") == F.col("most")).alias("best"))


def common_from(counts: DataFrame, limit: int) -> int:
    """The smallest size class (eighths of a doubling) from which on at most ``limit`` pairs are left."""
    classes = counts.groupBy(size_class().alias("class")).count().orderBy(F.desc("class")).collect()  # under 520 rows
    total, lowest = 0, 1 << 20
    for row in classes:
        total += row["count"]
        if total > limit:
            break
        lowest = row["class"]
    return lowest


def size_class():
    return F.floor(F.log2("docs") * 8).cast("int")


def align_tokens(docs: DataFrame, byte_vocabulary: str, piece_model: bytes, common: int = COMMON) -> DataFrame:
    """How the tokens of two tokenizers match in every row of ``docs(doc_id, text)``.

    ``byte_vocabulary`` is the text of a byte-level BPE's file (side a, which reads a space and
    the text), ``piece_model`` a serialised piece model (side b, which adds the space itself);
    both are bounded, under 3 MB.  Special tokens' strings inside texts are plain text.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``: tokens of
    either side, groups, linked pairs of tokens, how many of them are a pair that the most documents
    have for its a-id, the sum of the links' document counts, and the digest of the groups as
    text (``a1,a2|b1;a3|b2,b3``).  Texts that are null or empty, or that a side does not spell
    byte for byte, have no tokens: zeros and an empty digest.  Every row gives one row, repeated
    rows (which count as documents of their own) and null ids too; other columns are ignored.
    """
    import sentencepiece

    width = sentencepiece.SentencePieceProcessor(model_proto=piece_model).get_piece_size()
    spark = docs.sparkSession
    aligned = aligned_documents(docs, byte_vocabulary, piece_model)
    counts = pair_counts(aligned, width)
    lowest = common_from(counts, common)
    held = counts.where(size_class() >= lowest).orderBy("pair").toPandas()  # at most ``common`` rows
    shared = spark.sparkContext.broadcast(
        (held["pair"].to_numpy(np.uint32), held["docs"].to_numpy(np.int64), held["best"].to_numpy(bool)))

    def looked_up(pairs: bytes, times: bytes):
        known, docs_of, best = shared.value
        pairs, times = np.frombuffer(pairs, "<u4"), np.frombuffer(times, "<i8")
        at = np.minimum(np.searchsorted(known, pairs), max(len(known) - 1, 0))
        found = known[at] == pairs if len(known) else np.zeros(len(pairs), bool)
        return pairs, times, docs_of[at[found]], best[at[found]], found

    def common_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            sums = []
            for pairs, times in zip(batch.pop("pairs"), batch.pop("times")):
                _, times, docs_of, best, found = looked_up(pairs, times)
                sums.append((int(times[found][best].sum()), int(times[found] @ docs_of)))
            batch[["best_common", "sum_common"]] = np.array(sums, np.int64).reshape(-1, 2)
            yield batch

    def rare_links(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, pairs, times in zip(batch["row"], batch["pairs"], batch["times"]):
                pairs, times, _, _, found = looked_up(pairs, times)
                if not found.all():
                    yield pd.DataFrame({"row": row, "pair": pairs[~found].astype(np.int64), "times": times[~found]})

    meta = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"
    names = [field.split()[0] for field in meta.split(", ")]
    known = aligned.select(*names, "pairs", "times").mapInPandas(common_sums, f"{meta}, best_common long, sum_common long")
    rare = aligned.select("row", "pairs", "times").mapInPandas(rare_links, "row long, pair long, times long")
    sums = rare.join(counts.where(size_class() < lowest), "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("best_rare"),
        F.sum(F.col("times") * F.col("docs")).alias("sum_rare"),
    )
    return known.join(sums, "row", "left").select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links",
        (F.col("best_common") + F.coalesce("best_rare", F.lit(0))).alias("n_best"),
        (F.col("sum_common") + F.coalesce("sum_rare", F.lit(0))).alias("count_sum"),
        "groups_sha256",
    )
