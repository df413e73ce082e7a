"""Tests for the quality classifier. The low-quality texts are synthetic."""

import random

import numpy as np
import pyarrow as pa
import pytest

from airshed.llm.learning import sigmoid
from airshed.llm.quality import (
    FeedForwardNetwork,
    QualityClassifier,
    WordVectors,
    fit_temperature,
)
from tests.llm.build import (
    documents,
    make_documents,
    generate_text,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id bigint, quality int"


def make_text(style: int, seed: int, num_words: int = 80) -> str:
    """Generate plain text (styles 0 and 1), uppercase words with "!!" (2) or repeated words (3)."""
    words = generate_text(random.Random(seed), num_words).split()
    return " ".join(
        [
            words,
            words,
            [f"{word.upper()}!!" for word in words],
            np.repeat(words, 8)[:num_words],
        ][style]
    )


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [(i, make_text(i % 4, i, 20 + 7 * i)) for i in range(120)]
    labels = [(i, int(i % 4 < 2)) for i in range(120)] + [
        (0, 1),
        (1, None),
        (None, 0),
        (200, 1),
        (201, 1),
        (999, 0),
    ]
    edge_case_rows = [rows[0], (None, "no id"), (200, None), (201, "")]
    return QualityClassifier.fit(
        with_conflicting_columns(documents(spark, rows + edge_case_rows)),
        spark.createDataFrame(labels, LABELS_SCHEMA),
    )


def test_classifies_unseen_documents(spark, classifier):
    unseen_df = with_conflicting_columns(
        make_documents(spark, [make_text(i % 4, 1000 + i) for i in range(20)])
    )
    assert all(
        (row.score > 0.5) == (row.doc_id % 4 < 2)
        for row in classifier.score(unseen_df).collect()
    )
    assert (
        classifier.keep(unseen_df, 0.5).collect()
        == unseen_df.filter("doc_id % 4 < 2").collect()
    )


def test_words_with_identical_contexts_have_identical_vectors(spark):
    vectors = WordVectors.fit(
        make_documents(spark, ["the cat sat", "the dog sat", "we ran home"])
    )
    cat, dog, ran = vectors.pool(pa.array(["cat", "dog", "ran"]))
    assert cat.tolist() == dog.tolist() != ran.tolist()


def test_pooling_does_not_truncate_long_texts(classifier):
    high_quality = make_text(0, 1, 40_000)
    low_quality = make_text(2, 1, 40_000)
    high_vector, low_vector, combined_vector = classifier.vectors.pool(
        pa.array([high_quality, low_quality, f"{high_quality} {low_quality}"])
    )[:, :64]
    assert combined_vector == pytest.approx((high_vector + low_vector) / 2, abs=1e-3)


def test_network_learns_nonlinear_decision_boundary():
    points = np.random.default_rng(0).normal(size=(900, 2))
    labels = (points.prod(axis=1) > 0).astype(int)
    assert (
        np.mean(
            (
                FeedForwardNetwork.fit(points[:600], labels[:600]).probabilities(
                    points[600:]
                )
                > 0.5
            )
            == labels[600:]
        )
        > 0.93
    )


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    assert fit_temperature(
        3 * logits, rng.random(len(logits)) < sigmoid(logits)
    ) == pytest.approx(3, rel=0.06)


def test_edge_case_rows(spark, classifier):
    texts = [
        None,
        "",
        " \t",
        make_text(0, 5),
        make_text(0, 5),
        make_text(2, 5, 60_000),
        "😀",
    ]
    rows = classifier.score(
        with_conflicting_columns(documents(spark, [(None, text) for text in texts]))
    ).collect()
    assert (
        [row.score for row in rows[:3]] == [0, 0, 0]
        and rows[3] == rows[4]
        and rows[5].score < 0.3
    )
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)


def test_empty_tables_and_single_class_labels(spark, classifier):
    docs_df = make_documents(spark, ["one text", "another text"])
    assert classifier.score(make_documents(spark, [])).count() == 0
    assert (
        QualityClassifier.fit(
            docs_df.limit(0), spark.createDataFrame([], LABELS_SCHEMA)
        )
        .score(docs_df)
        .first()
        .score
        == 0.5
    )
    positive_labels_df = spark.createDataFrame([(0, 1), (1, 1)], LABELS_SCHEMA)
    assert QualityClassifier.fit(docs_df, positive_labels_df, max_examples=1).score(
        docs_df
    ).first().score == pytest.approx(2 / 3)
