"""Tests that the ordinal model recovers known parameters and grades held-out documents."""

import re
from collections import Counter

import numpy as np
import pytest

from rollcall.llm import queries
from rollcall.llm.ordinal import (
    SparseMatrix,
    fit_ordinal,
    compute_loss_gradients,
    sigmoid,
)
from rollcall.llm.sequences import word_hashes
from rollcall.llm.toxicity import drop_toxic, sample_labelled_examples, score_toxicity
from tests.llm.corpus import documents, make_edge_case_records, prose, stored
from tests.support import to_multiset, dicts, get_sample_data_dir, rows

# Synthetic insults, ordered by severity from none to most severe.
INSULTS = ["", "grumbleworth", "snarkleton", "vexatrix"]


def make_graded_records():
    return [
        (doc_id, f"{prose(doc_id, 40)} {INSULTS[doc_id % 4]}") for doc_id in range(400)
    ]


def make_labels_df(spark, records):
    return spark.createDataFrame(records, "doc_id long, grade int")


def test_gradients_match_finite_differences():
    values = np.array([0.3, -1, 2, 0.7, -0.5, 0.4, 1.5])
    levels = np.array([0, 1, 2, 3])

    def loss(point):
        bounds = np.r_[-np.inf, point[4:], np.inf]
        scores = point[:4]
        probabilities = sigmoid(bounds[levels + 1] - scores) - sigmoid(
            bounds[levels] - scores
        )
        return -np.log(probabilities).sum()

    expected = [
        (loss(values + step) - loss(values - step)) / 2e-6 for step in 1e-6 * np.eye(7)
    ]
    assert np.concatenate(
        compute_loss_gradients(values[:4], values[4:], levels)
    ) == pytest.approx(expected)


def test_fit_recovers_weights_and_thresholds():
    rng = np.random.default_rng(1)
    dense = rng.random((8000, 4)) < 0.3
    weights = [0, 1, 2, 4]
    thresholds = [1, 2.5, 5]
    levels = np.searchsorted(thresholds, dense @ weights + rng.logistic(size=8000))
    features = SparseMatrix(dense.shape, *np.nonzero(dense), np.ones(dense.sum()))

    fitted = fit_ordinal(features, levels, lasso=0, ridge=0)

    assert np.concatenate(fitted) == pytest.approx(weights + thresholds, abs=0.2)


def test_predicts_grades_for_unseen_documents(spark):
    docs_df = documents(spark, make_graded_records())
    model = sample_labelled_examples(
        docs_df, make_labels_df(spark, [(doc_id, doc_id % 4) for doc_id in range(300)])
    ).fit()

    scores = dicts(score_toxicity(docs_df.filter("doc_id >= 300"), model))

    assert (np.diff(model.thresholds) > 0).all()
    assert [row["grade"] for row in scores] == [row["doc_id"] % 4 for row in scores]
    assert all(abs(row["severity"] - row["grade"]) < 0.5 for row in scores)
    assert all(row["toxic"] == (row["grade"] > 0) for row in scores)


def test_severity_matches_dense_sliding_window_reference(spark):
    def to_dense_vector(words):
        stems = [
            word[:size] + "-" for word in words for size in (4, 6) if len(word) >= size
        ]
        counts = Counter(word_hashes(words + stems).view(np.int64).tolist())
        values = np.log2(
            1 + np.array([counts[feature] for feature in model.features.tolist()])
        )
        return values / (1 + len(words) / 200) ** 0.35

    def reference_severity(text):
        words = re.findall(r"\w+", text.lower())
        window_starts = {
            min(start, max(len(words) - 400, 0)) for start in range(0, len(words), 200)
        }
        windows = [words, *(words[start : start + 400] for start in window_starts)]
        return sigmoid(
            max(to_dense_vector(window) @ model.weights for window in windows)
            - model.thresholds
        ).sum()

    labels_df = make_labels_df(spark, [(doc_id, doc_id % 4) for doc_id in range(400)])
    model = sample_labelled_examples(
        documents(spark, make_graded_records()), labels_df
    ).fit()
    texts = [
        f"{prose(1, size)} {insult} {prose(2, 3)}"
        for size in (9, 5000)
        for insult in INSULTS
    ]

    scores = dicts(
        score_toxicity(documents(spark, enumerate(texts)), model).orderBy("doc_id")
    )

    assert [row["severity"] for row in scores] == pytest.approx(
        list(map(reference_severity, texts))
    )
    assert [row["toxic"] for row in scores] == [False, True, True, True] * 2


def test_training_sample_is_bounded_and_deduplicated(spark):
    docs_df = documents(
        spark, [(doc_id, prose(doc_id % 50, 20)) for doc_id in range(200)]
    )
    labels_df = make_labels_df(
        spark, [(doc_id, int(doc_id < 5)) for doc_id in range(200)]
    )

    assert np.bincount(
        sample_labelled_examples(docs_df, labels_df).grades
    ).tolist() == [45, 5]
    assert (
        len(sample_labelled_examples(docs_df, labels_df, sample_rows=20).grades) == 20
    )


def test_handles_edge_case_records_and_labels(spark):
    docs_df = documents(spark, make_graded_records() + make_edge_case_records())
    edge_case_labels = [
        (None, 3),
        (0, None),
        (0, -1),
        (1, 0),
        (901, 0),
        (904, 0),
        (77777, 2),
    ]
    labels_df = make_labels_df(
        spark, [(doc_id, doc_id % 4) for doc_id in range(400)] + edge_case_labels
    )
    model = sample_labelled_examples(docs_df, labels_df).fit()

    non_toxic_df = drop_toxic(docs_df, model)

    assert non_toxic_df.columns == docs_df.columns
    assert rows(non_toxic_df, "doc_id", "text") == to_multiset(
        make_graded_records()[::4] + make_edge_case_records()
    )
    assert rows(score_toxicity(docs_df, model).filter("NOT toxic"), "doc_id") == rows(
        non_toxic_df, "doc_id"
    )


@pytest.mark.parametrize(
    ("size", "labels"),
    [(0, [(1, 1)]), (4, []), (4, [(0, 0), (1, 0)]), (4, [(0, 1), (1, 2)])],
)
def test_flags_nothing_without_both_clean_and_toxic_examples(spark, size, labels):
    docs_df = documents(spark, make_graded_records()[:size])

    model = (
        sample_labelled_examples(docs_df, make_labels_df(spark, labels))
        .graded_by_evidence()
        .fit()
    )

    assert rows(score_toxicity(docs_df, model)) == to_multiset(
        (doc_id, 0, 0, 0, False) for doc_id in range(size)
    )


def test_held_out_accuracy(spark):
    data_dir = get_sample_data_dir("sf0.1")
    docs_df = queries.read_table(spark, data_dir)
    labels_df = queries.read_table(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    is_held_out = "pmod(xxhash64(text), 4) = 0"
    model = (
        sample_labelled_examples(docs_df.filter(f"NOT {is_held_out}"), labels_df)
        .graded_by_evidence()
        .fit()
    )

    scores_df = score_toxicity(docs_df.filter(is_held_out), model).drop("grade")
    confusion_matrix = rows(scores_df.join(labels_df, "doc_id"), "grade", "toxic")

    assert confusion_matrix[1, True] > 0.88 * (
        confusion_matrix[1, True] + confusion_matrix[1, False]
    )
    assert confusion_matrix[0, True] < 0.01 * confusion_matrix[0, False]

    labelled_texts = sorted(
        rows(docs_df.filter(is_held_out).join(labels_df, "doc_id"), "text", "grade")
    )
    clean_words = " ".join(text for text, grade in labelled_texts if not grade).split()
    paddings = [
        " ".join(clean_words[start : start + 10_000])
        for start in range(0, 300_000, 10_000)
    ]
    padded_toxic_texts = [
        f"{text} {paddings[i % 30]}"
        for i, (text, grade) in enumerate(labelled_texts)
        if grade
    ]
    assert np.mean([model.chances(text)[0] < 0.5 for text in padded_toxic_texts]) > 0.88
    assert all(model.chances(text)[0] > 0.5 for text in paddings)


def test_query_grades_every_document(spark, medium_dir):
    scores = dicts(queries.toxicity_grades(spark, medium_dir))

    assert to_multiset([row["doc_id"]] for row in scores) == to_multiset(
        stored(medium_dir, "documents", "doc_id")
    )
    assert {row["grade"] for row in scores} == {0, 1, 2}
