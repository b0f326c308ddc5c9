"""Licence notices in documents, found with a positional index of rare words.

Each notice has a template text and a mandatory key phrase in it.  Document frequencies over
the whole table say which word of a key phrase is its rarest.  A file is looked up by these
rare words only: a hit at one position proposes where the phrase would start, the template's
word positions are intersected with the file's at that offset, and the notice counts if the
key phrase stands there in full.

Everything runs as column expressions; a file's words never leave its row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Phrases that name a licence outright, and their labels.
NAMED = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}

# Licence label, template of its notice, and the key phrase that must stand in it.
NOTICES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software",
     "hereby granted free of charge to any person obtaining a copy"),
    ("apache-2", "you may not use this file except in compliance with the license you may obtain a copy of the license at",
     "use this file except in compliance with the license"),
    ("bsd", "redistribution and use in source and binary forms with or without modification are permitted",
     "use in source and binary forms with or without modification"),
    ("gpl", "licensed under the gnu general public license version", "gnu general public license"),
    ("lgpl", "under the terms of the gnu lesser general public license", "gnu lesser general public license"),
    ("agpl", "under the terms of the gnu affero general public license", "gnu affero general public license"),
    ("mpl", "subject to the terms of the mozilla public license", "mozilla public license"),
    ("cc-by-sa", "this work is licensed under cc by sa", "cc by sa"),
    ("cc0", "dedicated to the public domain under cc0", "public domain under cc0"),
]

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]++"


def file_words(text: Column) -> Column:
    """Words of a text with A-Z lower-cased: runs of a-z, 0-9 and everything beyond ASCII."""
    # lower() turns two letters beyond ASCII into ASCII ones; texts that hold them take the slower way.
    exact = text.contains("\u212a") | text.contains("\u0130")
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.regexp_extract_all(F.when(exact, F.translate(text, upper, lower)).otherwise(F.lower(text)), F.lit(WORD), F.lit(0))


def _words(text: str) -> Column:
    return F.array(*map(F.lit, text.split()))


def _index(docs: DataFrame, templates: list[tuple[str, str, str, bool]]) -> dict[str, int]:
    """In how many rows of ``docs(words)`` each word of the key phrases occurs."""
    vocabulary = sorted({w for _, _, phrase, _ in templates for w in phrase.split()})
    held = docs.select(F.explode(F.array_intersect("words", F.array(*map(F.lit, vocabulary)))).alias("word"))
    return {w: 0 for w in vocabulary} | {r["word"]: r["count"] for r in held.groupBy("word").count().collect()}


def scan_licences(docs: DataFrame) -> DataFrame:
    """Licences of every row of ``docs(doc_id, text)``.

    Returns ``doc_id``; ``n_words``; ``n_base``, the number of places that name a licence outright,
    with the word numbers of the first and last of them (null if none); ``base_labels`` and
    ``labels``, the distinct licences named so, and those together with the ones recognised by
    their notices, sorted and joined by commas (empty if none); ``score``, the largest share
    of a notice's words found in place (0 if none).  Null and empty texts have no words.
    """
    templates = [(label, phrase, phrase, True) for phrase, label in NAMED.items()]
    templates += [(label, notice, phrase, False) for label, notice, phrase in NOTICES]
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), file_words(F.coalesce("text", F.lit(""))).alias("words"))
    files = _index(rows, templates)
    postings, rare = [], set()
    for label, notice, phrase, named in templates:
        at, word = min(enumerate(phrase.split()), key=lambda x: files[x[1]])
        rare.add(word)
        before = len(notice.partition(phrase)[0].split())
        postings.append(F.struct(F.lit(word).alias("word"), F.lit(at).alias("at"), F.lit(label).alias("label"), F.lit(named).alias("named"),
                                 _words(phrase).alias("phrase"), _words(notice).alias("notice"), F.lit(before).alias("before")))
    looked_up = F.array(*map(F.lit, sorted(rare)))

    hits = F.filter(F.transform("words", lambda w, i: F.when(F.array_contains(looked_up, w), F.struct(w.alias("word"), i.alias("at")))),
                    lambda h: h.isNotNull())
    proposed = F.flatten(F.transform("hits", lambda h: F.transform(
        F.filter(F.array(*postings), lambda p: p["word"] == h["word"]),
        lambda p: F.struct((h["at"] - p["at"]).alias("start"), p["label"].alias("label"), p["named"].alias("named"),
                           p["phrase"].alias("phrase"), p["notice"].alias("notice"), p["before"].alias("before")))))
    stands = lambda c: (c["start"] >= 0) & (F.slice("words", F.greatest(c["start"], F.lit(0)) + 1, F.size(c["phrase"])) == c["phrase"])
    in_place = lambda c: F.size(F.filter(
        F.transform(c["notice"], lambda w, i: w == F.get("words", c["start"] - c["before"] + i)), lambda same: same)) / F.size(c["notice"])

    found = rows.withColumn("hits", F.when(F.arrays_overlap("words", looked_up), hits))
    found = found.withColumn("places", F.when(F.col("hits").isNotNull(), F.filter(proposed, stands)))
    found = found.select(
        "doc_id", F.size("words").cast("long").alias("n_words"),
        F.coalesce(F.transform("places", lambda c: F.struct(
            c["start"].cast("long").alias("start"), c["label"].alias("label"), c["named"].alias("named"), in_place(c).alias("share"))),
            F.expr("array()")).alias("places"))
    named = F.filter("places", lambda c: c["named"])
    joined = lambda places: F.array_join(F.array_sort(F.array_distinct(F.transform(places, lambda c: c["label"]))), ",")
    return found.select(
        "doc_id", "n_words", F.size(named).cast("long").alias("n_base"),
        F.array_min(F.transform(named, lambda c: c["start"])).alias("first_word"),
        F.array_max(F.transform(named, lambda c: c["start"])).alias("last_word"),
        joined(named).alias("base_labels"), joined(F.col("places")).alias("labels"),
        F.coalesce(F.array_max(F.transform("places", lambda c: c["share"])), F.lit(0.0)).alias("score"))
