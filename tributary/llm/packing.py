"""Packing documents into training sequences by multiway number partitioning.

Every document is tokenized, ended with a separator id and cut into pieces: whole windows
first, then parts of at most ``part`` tokens.  Whole windows fill a sequence each.  The
other pieces are dealt into groups of bounded size, and each group is partitioned into
windows by Karmarkar and Karp's differencing method: every piece starts as a partial
partition of its own, and the two partial partitions with the largest imbalance are merged
so that the fullest windows of one meet the emptiest of the other.  If the result still has
a window above capacity, the group gets another window and is partitioned again.
"""

from __future__ import annotations

import heapq
import unicodedata
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.bpe import byte_letters
from tributary.llm.text import WordCache, text_bytes
from tributary.workspace import materialize

PIECES = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

# Marks that often end a word.  Those that special tokens are written with are left out.
MARKS = b".,;:!?%&$#*()"


@lru_cache(maxsize=1)
def word_tokens(vocabulary: str) -> WordCache:
    """Each word's token ids (little-endian 32-bit), shared by the tasks that one process runs in turn.

    White space never joins tokens in a word-level vocabulary, so a text's ids are those of
    its words.  Most words are rare, so a plain one goes straight to the merges: letters alone
    are one piece, and marks behind a letter or digit are a piece of their own.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    merges = tokenizer.model.tokenize
    letters = str.maketrans(dict(enumerate(byte_letters())))

    def ids(word: bytes) -> bytes:
        # The vocabulary has no capitals, but special tokens are matched as written.
        if word.isascii() and b"<|" not in word and word != word.lower():
            return words[word.lower()]
        stem = word.rstrip(MARKS)
        if len(stem) < len(word) and stem[-1:].isalnum():
            return words[stem] + words[word[len(stem):]]
        text = word.decode("utf-8", "replace")
        plain = text if word.isalpha() else unicodedata.normalize("NFC", text)
        if plain.isalpha() and plain.islower():
            spelled = plain if word.isalpha() else plain.encode().decode("latin-1").translate(letters)
            return np.array([token.id for token in merges(spelled)], "<u4").tobytes()
        return np.array(tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    words = WordCache(ids)
    return words


def token_ids(text: bytes, words: WordCache) -> bytes:
    """A text's token ids."""
    found = b"".join(map(words.__getitem__, text.split()))
    words.trim()
    return found


def token_pieces(docs: DataFrame, vocabulary: str, separator: int, capacity: int, part: int) -> DataFrame:
    """The pieces of every row of ``docs(doc_id, text)``: where each starts, its length and its ids' CRC-32."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = word_tokens(shared.value)
        end = separator.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = token_ids(text, words) + end
                size, start = len(ids) // 4, 0
                while start < size:
                    left = size - start
                    length = capacity if left >= capacity else min(left, part)
                    rows.append((doc_id, start, length, zlib.crc32(ids[4 * start:4 * (start + length)]), size))
                    start += length
            yield pd.DataFrame(rows, columns=["doc_id", "start", "length", "ids_crc32", "doc_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInPandas(run, PIECES)


def difference(sizes: np.ndarray, windows: int) -> np.ndarray:
    """The window of each item, by Karmarkar-Karp differencing into so many windows."""
    # A partial partition: its windows' sums above the smallest, in falling order, and a label each.
    first = np.zeros(windows, np.int64)
    heap = []
    for i, size in enumerate(sizes.tolist()):
        heap.append((-size, i, size, i))
    heapq.heapify(heap)
    parent = list(range(len(sizes)))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = parent[parent[i]]
            i = parent[i]
        return i

    def opened(sums, labels):
        if isinstance(sums, int):
            wide, names = first.copy(), np.full(windows, -1)
            wide[0], names[0] = sums, labels
            return wide, names
        return sums, labels

    count = len(sizes)
    while len(heap) > 1:
        _, _, sums_a, labels_a = heapq.heappop(heap)
        _, _, sums_b, labels_b = heapq.heappop(heap)
        sums_a, labels_a = opened(sums_a, labels_a)
        sums_b, labels_b = opened(sums_b, labels_b)
        sums, other = sums_a + sums_b[::-1], labels_b[::-1]
        for i in np.flatnonzero((labels_a >= 0) & (other >= 0)).tolist():
            parent[root(int(other[i]))] = root(int(labels_a[i]))
        labels = np.where(labels_a >= 0, labels_a, other)
        order = np.argsort(-sums, kind="stable")
        sums = sums[order]
        sums -= sums[-1]
        count += 1
        heapq.heappush(heap, (-int(sums[0]), count, sums, labels[order]))
    _, labels = opened(*heap[0][2:])
    window = {root(int(x)): i for i, x in enumerate(labels) if x >= 0}
    return np.array([window[root(i)] for i in range(len(sizes))])


def partition(sizes: np.ndarray, capacity: int) -> np.ndarray:
    """Near-equal windows of at most ``capacity``, starting from the fewest that could hold everything."""
    windows = -(-int(sizes.sum()) // capacity)
    while True:
        chosen = difference(sizes, windows)
        if np.bincount(chosen, sizes).max() <= capacity:
            return chosen
        windows += 1


def pack(docs: DataFrame, vocabulary: str, separator: int = 2, capacity: int = 4096, part: int = 1024,
         group_windows: int = 128) -> DataFrame:
    """One row per piece of every row of ``docs(doc_id, text)``, placed in a sequence.

    Returns ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.  A null or
    empty text is its separator alone.  Pieces are dealt to groups by a row number, so
    repeated rows, null ids and long texts spread evenly; a group holds about
    ``group_windows`` windows, whatever the table's size.  An empty table gives no rows.
    """
    pieces = materialize(token_pieces(docs, vocabulary, separator, capacity, part))
    total = pieces.agg(F.sum("length")).first()[0] or 0
    groups = max(1, round(total / (capacity * group_windows)))

    def place(group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["length", "doc_id", "start", "ids_crc32"], ascending=False, ignore_index=True)
        whole = int((group["length"] == capacity).sum())
        window = np.arange(len(group))
        if whole < len(group):
            window[whole:] = whole + partition(group["length"].to_numpy()[whole:], capacity)
        group["sequence_id"] = group["part_group"] * (1 << 32) + window
        group["offset"] = group.groupby("sequence_id")["length"].cumsum() - group["length"]
        return group.drop(columns="part_group")

    dealt = pieces.withColumn("part_group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    return dealt.groupBy("part_group").applyInPandas(place, f"{PIECES}, sequence_id long, offset long")
