"""Ordinal regression: held-out accuracy on made-up texts, ordered probabilities, odd rows."""

from __future__ import annotations

import tracemalloc

import numpy as np

from shoplake.llm.ordinal import _telling_features, fit_grades, grade_documents, select_by_grade, text_features, train_grade_model

SCHEMA = "doc_id long, text string, grade string, row string"


def made_up_text(rng, grade):
    words = [f"word{i}" for i in rng.integers(0, 200, 60)]
    for bad in ("rubbish", "awful")[:2 - grade]:
        words[rng.integers(0, 60)] = bad
    return " ".join(words)


def test_recovers_grades_of_unseen_texts(spark):
    rng = np.random.default_rng(2)
    grades = rng.integers(0, 3, 900)
    docs = spark.createDataFrame([(i, made_up_text(rng, g), None, None) for i, g in enumerate(grades)], SCHEMA)
    ratings = spark.createDataFrame([(i, int(g)) for i, g in enumerate(grades[:700])], "doc_id long, grade int")
    model = train_grade_model(docs, ratings, 3)
    assert np.all(np.diff(model.thresholds) >= 0)
    got = grade_documents(docs, model).where("row.doc_id >= 700").collect()
    assert np.mean([abs(r.expected_grade - grades[r.row.doc_id]) < 0.5 for r in got]) > 0.95
    assert all(r.at_least[0] >= r.at_least[1] for r in got)


def test_odd_rows_and_missing_labels(spark):
    docs = spark.createDataFrame([(1, None, "g", "r"), (1, "", "g", "r"), (None, "x " * 100_000, None, None)], SCHEMA)
    labels = spark.createDataFrame([(1, 1, 0), (1, 0, None), (None, 1, 1)], "doc_id long, quality int, toxic int")
    assert select_by_grade(docs, labels).count() == 3
    assert select_by_grade(docs, labels.limit(0), ["doc_id"]).count() == 3
    assert select_by_grade(docs.limit(0), labels).count() == 0


def test_fit_without_rows_is_even():
    tails = fit_grades([], np.zeros(0, np.int64), 4).tail_probabilities(np.zeros(1))
    assert np.allclose(tails, [[0.75, 0.5, 0.25]])
    assert len(text_features(b"")) > 0


def test_choosing_features_takes_no_memory_per_text():
    features = [np.arange(1000, dtype=np.int32)] * 10_000
    tracemalloc.start()
    try:
        telling = _telling_features(features, np.arange(10_000) % 3)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert not telling.any() and peak < 40e6
