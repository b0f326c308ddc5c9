import random

import corpus_pipeline


def test_stages_keep_clean_documents_and_drop_the_rest(spark, tmp_path):
    # Made-up documents: clean ones, copies, one with an insult and one without letters.
    rng = random.Random(4)
    vocabulary = ["".join(rng.choices("abcdefghijklm", k=5)) for _ in range(500)]
    text = lambda: " ".join(rng.choices(vocabulary, k=80))
    rows = [(i, text(), "en", "s", 0) for i in range(160)]
    insulted = {i for i in range(0, 160, 4)}
    rows = [(i, t + " blockhead" * 3 if i in insulted else t, *rest) for i, t, *rest in rows]
    rows += [(200, rows[1][1], "en", "s", 0), (201, "123 456", None, "s", 0), (None, text(), None, None, None), (1, rows[1][1], "en", "s", 0)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i in insulted)) for i in range(160)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    packed = corpus_pipeline.run(spark, str(tmp_path)).collect()
    kept = [r.doc_id for r in packed if r.start == 0]
    assert [name for name, _ in corpus_pipeline.STAGES] == ["language", "toxicity", "near_duplicates", "packing"]
    assert sorted(i for i in kept if i is not None and i not in (1, 200)) == sorted(set(range(160)) - insulted - {1})
    assert sum(i in (1, 200) for i in kept) == 1 and kept.count(None) == 1


def test_untagged_documents_stay_if_they_have_letters(spark):
    rows = [(1, "plain words", None), (2, "123 456 !", None), (3, None, None), (4, "漢字", None), (5, "", None), (None, "7 é", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    kept = corpus_pipeline.known_language(spark, docs, "").collect()
    assert {r.text for r in kept} == {"plain words", "漢字", "7 é"}


def test_copies_are_found_when_files_are_split_differently_later(spark, tmp_path):
    # Made-up documents, each twice, in files of different sizes.
    rng = random.Random(8)
    texts = [" ".join("".join(rng.choices("abcdefghijklm", k=6)) for _ in range(60)) for _ in range(40)]
    for i in range(8):
        rows = [(j, texts[j % 40]) for j in range(i * 10, i * 10 + 10)]
        spark.createDataFrame(rows, "doc_id long, text string").coalesce(1).write.mode("append").parquet(f"{tmp_path}/docs")
    try:
        spark.conf.set("spark.sql.files.minPartitionNum", "1")
        found = corpus_pipeline.one_of_each(spark, spark.read.parquet(f"{tmp_path}/docs"), "")
        spark.conf.set("spark.sql.files.minPartitionNum", "8")
        assert sorted(r.text for r in found.collect()) == sorted(texts)
    finally:
        spark.conf.unset("spark.sql.files.minPartitionNum")
