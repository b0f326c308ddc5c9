import re

from tributary.llm import licences

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def _brute(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    words = WORD.findall(lowered)
    places = [(i, label) for phrase, label in licences.NAMED.items() for i in range(len(words))
              if words[i:i + len(phrase.split())] == phrase.split()]
    starts = [i for i, _ in places]
    return (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted({x for _, x in places})))


def test_named_licences_match_brute_force(spark, odd_docs, small):
    # Made-up notices, some broken on purpose.
    texts = [
        "Released under the MIT License.", "under the mit-license under THE MIT license CC BY-NC 4.0", "under the mit", "mit license under the",
        "Apache License, Version 2.0; apache license version 20", "cc-by-nc cc by nc by nc", "under the mit licen\u017fe", "under the mit license \u212a", "\u212a cc by nc", "é under the mit license é",
        "İ UNDER THE MIT LICENSE", "x " * 3000 + "cc by nc",
    ]
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 1000)), "doc_id long, text string"))
    docs = docs.union(spark.read.parquet(f"{small}/documents.parquet").selectExpr("doc_id + 10000", "text"))
    want = {r.doc_id: _brute(r.text) for r in docs.collect()}
    got = {r.doc_id: (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) for r in licences.scan_licences(docs).collect()}
    assert got == want


def test_notices_need_their_key_phrase(spark):
    # Made-up notices: whole, without its key phrase, and the phrase alone.
    texts = ["Licensed under the GNU General Public License, version 3.", "Licensed under the GNU public license version", "gnu general public license"]
    rows = licences.scan_licences(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r.labels, r.base_labels) for r in rows] == [("gpl", ""), ("", ""), ("gpl", "")]
    assert rows[0].score == 1.0 and rows[1].score == 0.0 and rows[2].score == 0.5


def test_empty_table(spark):
    assert licences.scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
