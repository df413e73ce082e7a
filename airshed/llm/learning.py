"""Shared training utilities for the small classifiers: bounded training samples and an optimiser."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from airshed.functions.sql import aliased_columns
from airshed.llm.words import VALID_TEXT_EXPR


def get_binary_labels(labels: DataFrame, column: str) -> DataFrame:
    """Return one ``(doc_id, label)`` per labelled document. Nulls are dropped and conflicting labels resolve to 1."""
    non_null_labels = labels.selectExpr(
        "doc_id", f"int(int(`{column}`) <> 0) AS label"
    ).dropna()
    return non_null_labels.groupBy("doc_id").agg(*aliased_columns(label="max(label)"))


def get_labelled_texts(documents: DataFrame, sample: DataFrame) -> DataFrame:
    """Return one ``(doc_id, label, text)`` for each label in a bounded sample whose document has non-null text."""
    texts = documents.filter("text IS NOT NULL").selectExpr(
        "doc_id", f"{VALID_TEXT_EXPR} AS text"
    )
    return (
        texts.join(broadcast(sample), "doc_id")
        .groupBy("doc_id", "label")
        .agg(*aliased_columns(text="max(text)"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return 0.5 + 0.5 * np.tanh(logits / 2)


def descend(
    weights: Sequence[np.ndarray],
    gradient_fn: Callable[[], Sequence],
    steps: int,
    rate: float,
) -> None:
    """Minimise a loss using Adam with linear learning rate decay, updating ``weights`` in place."""
    moments = [(np.zeros_like(param), np.zeros_like(param)) for param in weights]
    for step in range(1, steps + 1):
        step_size = (
            rate * (1 - step / (steps + 1)) * np.sqrt(1 - 0.99**step) / (1 - 0.9**step)
        )
        for param, (first_moment, second_moment), gradient in zip(
            weights, moments, gradient_fn(), strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.01 * (gradient**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
