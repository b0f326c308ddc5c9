import zlib

import numpy as np
import pandas as pd

from tributary.llm import packing


def test_differencing_balances_and_respects_capacity():
    sizes = np.random.default_rng(3).integers(1, 1024, 900)
    chosen = packing.partition(sizes, 4096)
    sums = np.bincount(chosen, sizes)
    assert sums.max() <= 4096 and sums.sum() == sizes.sum()
    assert len(sums) <= -(-sizes.sum() // 4096) + 2
    assert packing.partition(np.array([5]), 10).tolist() == [0]
    assert sorted(packing.partition(np.array([6, 6, 6]), 10).tolist()) == [0, 1, 2]


def test_every_id_lies_in_exactly_one_piece(spark, odd_docs, tokenizer, vocabulary):
    long = spark.createDataFrame([(100, "many words here. " * 5000), (101, "w " * 4095), (102, None)], "doc_id long, text string")
    docs = odd_docs.select("doc_id", "text").union(long)
    got = packing.pack(docs, vocabulary, group_windows=2).toPandas()
    texts = {-1 if pd.isna(r.doc_id) else r.doc_id: r.text for r in docs.toPandas().itertuples()}
    got["doc_id"] = got["doc_id"].fillna(-1)
    assert set(got["doc_id"]) == set(texts)
    for doc_id, pieces in got.groupby("doc_id"):
        ids = [*tokenizer.encode(texts[doc_id] or "", add_special_tokens=False).ids, 2]
        at = 0
        for p in pieces.sort_values("start").itertuples():
            assert (p.start, p.doc_tokens) == (at, len(ids))
            assert p.ids_crc32 == zlib.crc32(np.array(ids[at:at + p.length], "<u4").tobytes())
            at += p.length
        assert at == len(ids)
    for _, s in got.sort_values("offset").groupby("sequence_id"):
        assert s["offset"].tolist() == [0, *s["length"].cumsum().tolist()[:-1]] and s["length"].sum() <= 4096


def test_empty_table(spark, vocabulary):
    assert packing.pack(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0


def test_ids_of_words_equal_those_of_whole_texts(tokenizer, vocabulary):
    parts = ["a", "B", "I\u0307\u0338", "H\u0331", "<|endoftext|>", "<|ENDOFTEXT|>", "\x01", "\u01c5", "\u00df", "\u6f22", "\n", "\x85", "\xa0", "\u0130", "\u03a3", "7", "'S", ".", "!?", "\u2026", "e\u0301", " "]
    draw = np.random.default_rng(5)
    texts = ["".join(draw.choice(parts, draw.integers(0, 12))) for _ in range(3000)]
    words = packing.word_tokens(vocabulary)
    for text in texts:
        ids = np.frombuffer(packing.token_ids(text.encode(), words), "<u4")
        assert ids.tolist() == tokenizer.encode(text, add_special_tokens=False).ids
