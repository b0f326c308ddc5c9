"""Byte-pair encoding and decoding with a tokenization automaton.

The automaton reads token labels and accepts exactly the token sequences that the merge
rules produce.  It starts with one state that has an arc for every letter, and each merge
``a b -> ab``, in order of priority, adds a gadget:

* the state reached by ``a`` is replaced by a copy without the arc ``b``: those two tokens
  are merged now and never stand side by side again;
* every state with an arc ``a`` gets an arc ``ab``, which leads where ``b`` led.

Where an arc leads thus depends on its label alone, and states differ from each other only
by the arcs that were cut.  The tables keep each gadget (when a label was born, its two
parts, and the cuts); whether a state has an arc follows from them and is remembered once
asked.  A word has exactly one accepted path, found by trying long arcs first.  Decoding
emits the labels of the path.
"""

from __future__ import annotations

import hashlib
import json
import unicodedata
from collections.abc import Iterator

import pandas as pd
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.text import WordCache, text_bytes

# Unicode white space: what the vocabulary's normaliser turns into one space.
SPACE = r"\t-\r \x85\xa0  -     　"


def byte_letters() -> list[str]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    spare = iter(range(0x100, 0x200))
    return [chr(b) if b in printable else chr(next(spare)) for b in range(256)]


class TokenAutomaton:
    """The compiled automaton of one vocabulary file (a byte-level BPE with word ends)."""

    def __init__(self, definition: str):
        loaded = json.loads(definition)
        model = loaded["model"]
        self.end = model["end_of_word_suffix"] or ""
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in loaded["added_tokens"]}
        self.born: dict[str, int] = dict.fromkeys(self.ids, 0)
        self.parts: dict[str, tuple[str, str]] = {}
        self.cut: dict[tuple[str, str], int] = {}
        for time, (a, b) in enumerate((m.split(" ") if isinstance(m, str) else m for m in model["merges"]), 1):
            self._add_gadget(a, b, time)
        self.packed = {x: i.to_bytes(4, "little") for x, i in [*self.ids.items(), *self.special.items()]}
        self.reach: dict[str, int] = {}  # the longest label that starts with these (up to) three letters
        for label in self.ids:
            size = len(label.removesuffix(self.end))
            for k in range(1, min(3, size) + 1):
                self.reach[label[:k]] = max(size, self.reach.get(label[:k], 0))
        self.labels = WordCache(self.path, 100_000)
        self.has_arc = WordCache(lambda pair: self._arc(*pair))
        splits = next(p for p in loaded["pre_tokenizer"]["pretokenizers"] if p["type"] == "Split")
        self.split = regex.compile(splits["pattern"]["Regex"].replace(r"\s", SPACE))
        self.marks = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        self.letters = str.maketrans({b: letter for b, letter in enumerate(byte_letters())})

    def _add_gadget(self, a: str, b: str, time: int) -> None:
        self.cut[a, b] = time
        if a + b not in self.parts:
            self.born[a + b], self.parts[a + b] = time, (a, b)

    def _arc(self, state: str, label: str) -> bool:
        """Whether the state reached by one label has an arc for the next."""
        until = len(self.cut) + 1
        while True:
            if self.cut.get((state, label), until) < until:
                return False
            if self.born[state] > self.born[label]:  # before its birth, the state was that of its second part
                until, state = self.born[state], self.parts[state][1]
            elif self.born[label]:  # the arc came with the arc of its first part, after the cut of the same merge
                until, label = self.born[label] + 1, self.parts[label][0]
            elif self.born[state]:
                until, state = self.born[state], self.parts[state][1]
            else:
                return True

    def path(self, word: str) -> list[str]:
        """The labels of the one accepted path that spells a word of byte letters."""
        whole = word + self.end
        if whole in self.ids:
            return [whole]
        ids, has_arc, size = self.ids, self.has_arc, len(word)
        path: list[str] = []
        dead: set[tuple[int, str]] = set()
        at, stop = 0, size
        while at < size:
            last = path[-1] if path else None
            stop = min(stop, at + self.reach.get(word[at:at + 3], 2))
            while stop > at:
                label = word[at:stop] if stop < size else word[at:] + self.end
                if label in ids and (last is None or has_arc[last, label]) and (not dead or (stop, label) not in dead):
                    break
                stop -= 1
            if stop > at:
                path.append(label)
                at, stop = stop, size
            elif path:  # no way on from here: take back the last arc and try a shorter one
                dead.add((at, path.pop()))
                at, stop = at - len(last), at - 1
            else:
                raise ValueError(f"the vocabulary cannot spell {word!r}")
        return path

    def encode_word(self, raw: str) -> list[str]:
        """Labels of one white-space-free stretch of text, special tokens included."""
        labels: list[str] = []
        for piece in self.marks.split(raw) if self.marks and "<" in raw else [raw]:
            if piece in self.special:
                labels.append(piece)
                continue
            if not piece.isascii():
                piece = unicodedata.normalize("NFC", piece)
            # Letter by letter, because str.lower() has a rule of its own for a final sigma.
            lowered = piece.lower() if "\u03a3" not in piece else "".join(c.lower() for c in piece)
            for word in self.split.findall(lowered):
                if not (word.isascii() and word.isprintable()):
                    word = word.encode().decode("latin-1").translate(self.letters)
                labels += self.labels[word]
        return labels

    def encoded(self, raw: bytes) -> tuple[int, bytes, bytes]:
        """Number of tokens, their ids as little-endian 32-bit integers, and their labels joined by spaces."""
        labels = self.encode_word(raw.decode("utf-8", "replace"))
        self.labels.trim()
        self.has_arc.trim()
        return len(labels), b"".join(map(self.packed.__getitem__, labels)), " ".join(labels).encode()


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Encode every text, decode it again, and return both as digests.

    ``vocabulary`` is the text of a vocabulary file (bounded, about 2 MB, shipped once per
    executor).  Returns ``doc_id, n_tokens, ids_sha256, decoded_sha256`` for every row of
    ``docs(doc_id, text)``: the digests of the ids (little-endian unsigned 32-bit) and of the
    decoded text.  Null text is empty: no tokens, digests of nothing.  Null ids, repeated rows
    and other columns pass or are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        words = WordCache(TokenAutomaton(shared.value).encoded)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                found = [part for part in map(words.__getitem__, text.split()) if part[0]]
                rows.append((
                    sum(part[0] for part in found),
                    hashlib.sha256(b"".join([part[1] for part in found])).hexdigest(),
                    hashlib.sha256(b" ".join([part[2] for part in found])).hexdigest(),
                ))
                words.trim()
            out = pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
            out.insert(0, "doc_id", batch["doc_id"].to_numpy())
            yield out

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), text_bytes().alias("text"))
    return rows.mapInPandas(run, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
