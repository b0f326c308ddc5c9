import os
import random

import pytest
from tokenizers import Tokenizer

from tributary.llm import token_counts


@pytest.fixture(scope="module")
def definition():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


def test_counts_equal_the_library(spark, definition, odd_docs):
    library = Tokenizer.from_str(definition)
    found = token_counts.count_tokens(odd_docs, definition, limit=20).collect()
    texts = {r["doc_id"]: r["text"] or "" for r in odd_docs.collect()}
    assert len(found) == len(texts)
    for r in found:
        text = texts[r["doc_id"]]
        tokens = len(library.encode(text, add_special_tokens=False).ids)
        assert (r["n_bytes"], r["n_tokens"], r["over_limit"]) == (len(text.encode()), tokens, tokens > 20)


def test_made_up_mixtures(definition):
    library = Tokenizer.from_str(definition)
    counter = token_counts.TokenCounter(definition)
    rng = random.Random(3)
    parts = ["a", "A", " ", "  ", "\n", "'s", "<|endoftext|>", "12", "é", "漢", "\x1c", "\x85", "\xa0", "😀", "...", "ing", "aaaa", "²"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 40))) for _ in range(3000)]
    want = [len(library.encode(t, add_special_tokens=False).ids) for t in texts]
    assert counter.batch([t.encode() for t in texts]) == want


def test_very_long_texts_and_small_blocks(definition, monkeypatch):
    library = Tokenizer.from_str(definition)
    words = "".join(random.Random(1).choices("abcdefgh .", k=1_100_000))
    texts = ["a" * 1_000_000, "", words]
    monkeypatch.setattr(token_counts, "CHUNKS", 1_000)
    monkeypatch.setattr(token_counts, "KNOWN", 5_000)
    found = token_counts.TokenCounter(definition).batch([t.encode() for t in texts])
    assert found == [250_000, 0, len(library.encode(words, add_special_tokens=False).ids)]


def test_an_empty_table(spark, definition):
    assert token_counts.count_tokens(spark.createDataFrame([], "doc_id long, text string"), definition, 5).count() == 0
