"""Counting a text's tokens by merging many pre-tokens at once.

A byte-level BPE splits a text into pre-tokens and merges the letters of each, always the
pair with the lowest rank first.  Here the pre-tokens that a task has not met before are held
together as ragged numpy arrays: one array of symbols, and the length of each sequence.  In
every step each sequence applies its own lowest-ranked pair, wherever it occurs, all sequences
at the same time.  Sequences without a pair left are done, and their surviving symbols are
their tokens.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.bpe import SPACE, byte_letters
from tributary.llm.text import text_bytes

# How byte-level vocabularies of this kind split a text into pre-tokens.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

# A rank above all others: the pair is never merged.
NEVER = np.iinfo(np.int64).max

# Chunks of text to look up at once, and how many of them a task remembers.
CHUNKS, KNOWN = 200_000, 1_000_000


class RaggedMerger:
    """The merge rules of one vocabulary file, applied to many byte strings at once."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        ids = loaded["model"]["vocab"]
        merges = [m.split(" ") if isinstance(m, str) else m for m in loaded["model"]["merges"]]
        self.letters = np.array([ids[letter] for letter in byte_letters()], np.int64)
        self.width = max(ids.values()) + 1
        pairs = np.array([ids[a] * self.width + ids[b] for a, b in merges], np.int64)
        self.rank = np.argsort(pairs)
        self.pairs = pairs[self.rank]
        self.merged = np.array([ids[a + b] for a, b in merges], np.int64)
        # Bytes that no merge ever joins: a sequence can be cut between them.
        as_byte = {letter: b for b, letter in enumerate(byte_letters())}
        self.joined = np.zeros((256, 256), bool)
        for a, b in merges:
            self.joined[as_byte[a[-1]], as_byte[b[0]]] = True
        self.special = [t["content"] for t in loaded["added_tokens"]]

    def ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank of each pair of symbols."""
        wanted = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, wanted), len(self.pairs) - 1)
        return np.where(self.pairs[at] == wanted, self.rank[at], NEVER)

    def counts(self, words: list[bytes]) -> np.ndarray:
        """How many tokens each non-empty byte string becomes."""
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        data = np.frombuffer(b"".join(words), np.uint8)
        word = np.repeat(np.arange(len(words)), sizes)
        last = np.ones(len(data), bool)
        last[:-1] = (word[1:] != word[:-1]) | ~self.joined[data[:-1], data[1:]]
        symbols, owner = self.letters[data], word[last]
        rank = np.full(len(symbols), NEVER)
        inner = np.flatnonzero(~last)
        rank[inner] = self.ranks(symbols[inner], symbols[inner + 1])
        total = np.zeros(len(words), np.int64)
        while len(symbols):
            ends = np.flatnonzero(last)
            starts = np.concatenate(([0], ends[:-1] + 1))
            lengths = ends - starts + 1
            lowest = np.minimum.reduceat(rank, starts)
            done = lowest == NEVER
            if done.any():
                np.add.at(total, owner[done], lengths[done])
                stay = np.repeat(~done, lengths)
                symbols, rank, last = symbols[stay], rank[stay], last[stay]
                owner, lowest, lengths = owner[~done], lowest[~done], lengths[~done]
                if not len(symbols):
                    break
            at = np.flatnonzero(rank == np.repeat(lowest, lengths))
            # In a run like "aaaa" the pairs overlap: from the left, every other one is merged.
            fresh = np.ones(len(at), bool)
            fresh[1:] = np.diff(at) != 1
            run = np.flatnonzero(fresh)
            at = at[(np.arange(len(at)) - np.repeat(run, np.diff(np.append(run, len(at))))) % 2 == 0]
            symbols[at] = self.merged[rank[at]]
            last[at] = last[at + 1]
            keep = np.ones(len(symbols), bool)
            keep[at + 1] = False
            symbols, rank, last = symbols[keep], rank[keep], last[keep]
            at -= np.arange(len(at))
            changed = np.concatenate((at, at[at > 0] - 1))
            rank[changed] = NEVER
            changed = changed[~last[changed]]
            rank[changed] = self.ranks(symbols[changed], symbols[changed + 1])
        return total


class TokenCounter:
    """Token counts of texts; chunks that repeat (white space and the word behind it) are merged once."""

    def __init__(self, definition: str):
        self.merger = RaggedMerger(definition)
        self.known: dict[str, int] = {}
        self.pieces = regex.compile(SPLIT.replace(r"[^\s", f"[^{SPACE}").replace(r"\s", f"[{SPACE}]").replace(r"\S", f"[^{SPACE}]"))
        # No pre-token goes on from a word into the white space behind it.
        self.chunks = re.compile(f"[{SPACE}]*[^{SPACE}]+|[{SPACE}]+")
        self.marks = re.compile("|".join(map(re.escape, self.merger.special))) if self.merger.special else None

    def learn(self, chunks: set[str]) -> None:
        new = [c for c in chunks if c not in self.known]
        if not new:
            return
        split = [self.pieces.findall(c) for c in new]
        owner = np.repeat(np.arange(len(new)), [len(s) for s in split])
        counts = self.merger.counts([piece.encode() for s in split for piece in s])
        self.known.update(zip(new, np.bincount(owner, counts, len(new)).astype(np.int64).tolist()))

    def batch(self, texts: list[bytes]) -> list[int]:
        """The number of tokens of each text (UTF-8)."""
        totals, waiting, size = [0] * len(texts), [], 0
        for i, raw in enumerate(texts):
            text = raw.decode("utf-8", "replace")
            parts = self.marks.split(text) if self.marks else [text]
            totals[i] = len(parts) - 1
            for part in parts:
                for chunks in self._blocks(part):
                    waiting.append((i, chunks))
                    size += len(chunks)
                    if size >= CHUNKS:
                        self._add(waiting, totals)
                        waiting, size = [], 0
        self._add(waiting, totals)
        return totals

    def _blocks(self, text: str) -> Iterator[list[str]]:
        """The text's chunks; those of a very long text come in several lists."""
        if len(text) < 1_000_000:
            yield self.chunks.findall(text)
            return
        block = []
        for found in self.chunks.finditer(text):
            block.append(found.group())
            if len(block) == CHUNKS:
                yield block
                block = []
        yield block

    def _add(self, waiting: list[tuple[int, list[str]]], totals: list[int]) -> None:
        if len(self.known) > KNOWN:
            self.known.clear()
        self.learn(set().union(*[chunks for _, chunks in waiting]))
        for i, chunks in waiting:
            totals[i] += sum(map(self.known.__getitem__, chunks))


@lru_cache(maxsize=1)
def _counter(definition: str) -> TokenCounter:
    """The counter that the tasks of one process share in turn."""
    return TokenCounter(definition)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int) -> DataFrame:
    """How many tokens every row of ``docs(doc_id, text)`` has: ``doc_id, n_bytes, n_tokens, over_limit``.

    ``vocabulary`` is the text of a byte-level BPE's vocabulary file (bounded, under 2 MB, sent to
    each executor once).  A special token's string inside a text counts as that one token.  Null
    text is empty: no bytes, no tokens.  Every row gives one row, repeated rows and null ids
    too; an empty table gives none, and other columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counter = _counter(shared.value)
        for batch in batches:
            texts = batch["text"].to_list()
            tokens = np.array(counter.batch(texts), np.int64)
            yield pd.DataFrame({
                "doc_id": batch["doc_id"], "n_bytes": [len(t) for t in texts], "n_tokens": tokens, "over_limit": tokens > limit,
            })

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInPandas(run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
