import numpy as np

from tributary.llm import recurrent, scoring


def test_every_training_document_fits_the_network(spark):
    shape = recurrent.Shape(hidden=4, frequent_classes=8, class_size=8, rare_classes=2)
    words = [b"w%d" % i for i in range(60)]
    frequent = {w: i for i, w in enumerate(words)}
    # One document for each word, spread evenly from 0 to 1.
    docs = spark.createDataFrame([(i / 60, bytearray(w + b" " + w + b" end")) for i, w in enumerate(words)], "dice double, text binary")
    before = recurrent.initial_weights(shape, np.ones(shape.frequent), np.ones(shape.rare_classes))
    after = scoring.fit_network(docs, frequent, before, shape, turns=3)
    assert all(not np.array_equal(after["input"][i], before["input"][i]) for i in range(60))


def test_scores_of_odd_texts(spark, odd_docs):
    rows = scoring.score_documents(odd_docs, "doc_id % 2 = 0").collect()
    assert len(rows) == odd_docs.count()
    assert all(np.isfinite(r.score) and r.score < 0 for r in rows)
