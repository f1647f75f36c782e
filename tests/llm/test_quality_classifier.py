"""Quality classifier: held-out accuracy, rows it may not learn from, odd rows."""

import zlib

import numpy as np

from riskwise.llm.labelled import held_out, learning_rows
from riskwise.llm.quality_classifier import fit, ngrams, score_documents, train


def test_held_out_accuracy(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    scored = score_documents(docs.select("doc_id", "text"), train(docs, labels))
    rows = scored.join(labels, "doc_id").filter(held_out(labels.doc_id) & labels.quality.isNotNull()).collect()
    assert len(rows) > 100
    assert np.mean([(r.score >= 0.5) == (r.quality == 1) for r in rows]) > 0.95


def test_learning_rows_leave_out_held_out_and_contradicting_labels(spark, documents):
    docs = documents([(i, f"text {i}") for i in range(60)] + [(None, "none")])
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)] + [(2, 1), (4, None), (None, 1)], "doc_id long, quality int")
    got = {r.doc_id: r.label for r in learning_rows(docs, labels, "quality", 1000).collect()}
    assert got == {i: i % 2 for i in range(60) if i != 2 and zlib.crc32(str(i).encode()) % 3 != 1}


def test_ngrams_cover_the_whole_text():
    start = "plain words " * 20000
    assert set(ngrams(start)) < set(ngrams(start + "ending"))
    assert len(ngrams(None)) == len(ngrams("")) == len(ngrams(" \n")) == 0


def test_one_class_or_no_rows():
    x = [ngrams("a b c"), ngrams("d")]
    assert fit([], np.zeros(0)).score("anything") == 0.5
    assert fit(x, np.ones(2)).score(None) > 0.9 and fit(x, np.zeros(2)).score("a") < 0.1


def test_odd_rows(documents):
    model = fit([ngrams("good text here"), ngrams("BAD ## $$")] * 30, np.array([1, 0] * 30))
    docs = documents([(1, None), (1, ""), (None, "x"), (2, "BAD ## $$"), (3, "good text here")]).selectExpr("*", "'s' AS score")
    got = score_documents(docs, model).collect()
    assert len(got) == 5 and all(0 <= r.score <= 1 for r in got)
    scores = {r.text: r.score for r in got}
    assert scores["BAD ## $$"] < 0.5 < scores["good text here"] and scores[None] == scores[""]
