import hashlib

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tributary.llm import bpe


def _expected(tokenizer, text):
    ids = tokenizer.encode(text or "", add_special_tokens=False).ids
    return ids, tokenizer.decode(ids, skip_special_tokens=False)


def test_documents_encode_and_decode_like_the_library(spark, odd_docs, tokenizer, vocabulary, small):
    docs = odd_docs.select("doc_id", "text").union(spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text"))
    want = sorted(
        (r.doc_id or -1, len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(), hashlib.sha256(text.encode()).hexdigest())
        for r in docs.collect() for ids, text in [_expected(tokenizer, r.text)]
    )
    got = sorted((r[0] or -1, *r[1:]) for r in bpe.encode_and_decode(docs, vocabulary).collect())
    assert got == want


def test_any_text_encodes_like_the_library(tokenizer, vocabulary):
    automaton = bpe.TokenAutomaton(vocabulary)

    @settings(max_examples=400, deadline=None)
    @given(st.text(alphabet=st.one_of(st.sampled_from("aeilnst'<|>. ABLN"), st.characters(max_codepoint=0x2FF))))
    def check(text):
        parts = [p for p in map(automaton.encoded, text.encode().split()) if p[0]]
        ids, decoded = _expected(tokenizer, text)
        assert np.frombuffer(b"".join(p[1] for p in parts), "<u4").tolist() == ids
        assert b" ".join(p[2] for p in parts).decode() == decoded

    check()


def test_empty_table(spark, vocabulary):
    assert bpe.encode_and_decode(spark.createDataFrame([], "doc_id long, text string"), vocabulary).count() == 0
