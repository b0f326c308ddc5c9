"""Shared helpers for whole-text jobs: byte words, bounded caches, null-safe text."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def text_bytes(column: str = "text") -> Column:
    """The text as UTF-8 bytes, null as empty: what Python tasks read without decoding."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def byte_words(text: bytes) -> list[bytes]:
    """Words between ASCII white space, with only A-Z lower-cased."""
    return text.lower().split()


class WordCache(dict):
    """A word's derived value, computed on first use.

    Natural text repeats most of its words, so tasks look values up here.  At ``limit``
    entries (checked by ``trim``, between documents) the older half of what it knows goes:
    entries stay only if they were used since the last time.  Memory is bounded whatever the
    vocabulary.
    """

    def __init__(self, compute: Callable, limit: int = 200_000):
        super().__init__()
        self.compute, self.limit, self.older = compute, limit, {}

    def __missing__(self, word):
        value = self.older.pop(word, None)
        if value is None:
            value = self.compute(word)
        self[word] = value
        return value

    def trim(self) -> None:
        if len(self) > self.limit:
            self.older = dict(self)
            self.clear()


def in_fold(folds: int, remainder: int) -> Column:
    """Whether CRC-32 of doc_id as text leaves this remainder: a fold that never changes (a null id is in none)."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % folds == remainder, F.lit(False))
