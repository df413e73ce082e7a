"""A document quality classifier based on random-indexing word vectors.

Each word has a sparse random index vector, and its context vector is the sum of its neighbours' index
vectors over the corpus. Word shapes (``Aa,`` or ``A!``) are embedded the same way, which provides a
signal for rare words too. The vectors are pooled per document and scored by a two-layer network.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airshed.llm.learning import get_binary_labels, descend, get_labelled_texts, sigmoid
from airshed.llm.rows import bounded_sample
from airshed.llm.task_memory import with_memory_cleanup
from airshed.llm.words import (
    VALID_TEXT_EXPR,
    WordCodePoints,
    TokenizedTexts,
    hash_to_bucket,
    over_texts,
    chunk_texts,
    concat_ranges,
)

_WORD_SLOTS, _SHAPE_SLOTS = 1 << 14, 1 << 11
_NUM_SLOTS = _WORD_SLOTS + _SHAPE_SLOTS
_DIMENSIONS = 32
# The non-zero entries of an index vector.
_SIGNS = (1, 1, -1, -1)
# Mean, standard deviation and lag-1 autocovariance of word and shape vectors, plus log length and type-token ratio.
_NUM_FEATURES = 6 * _DIMENSIONS + 2
_POOLING_BATCH_SIZE = 1 << 14
_HIDDEN = 32
_STEPS = 1500
_BATCH = 256
_DECAY = 1e-3


def _hash_to_slots(vocabulary: pa.Array) -> np.ndarray:
    """Return the vector table indices of each word (first row) and its shape (second row)."""
    code_points = WordCodePoints.of(vocabulary)
    class_masks = [
        predicate(code_points.characters)
        for predicate in (np.strings.isupper, np.strings.isalpha, np.strings.isdigit)
    ]
    shape_chars = np.select(
        class_masks, np.array([*map(ord, "Aa0")], np.uint32), code_points.points
    )
    is_run_start = (shape_chars != np.roll(shape_chars, 1)) | (
        concat_ranges(0, np.diff(code_points.bounds)) == 0
    )
    [shape_hashes] = (
        WordCodePoints(shape_chars, code_points.bounds).only(is_run_start).hashes()
    )
    [word_hashes] = WordCodePoints.of(pc.utf8_lower(vocabulary)).hashes()
    return np.stack(
        [
            hash_to_bucket(word_hashes, _WORD_SLOTS),
            _WORD_SLOTS + hash_to_bucket(shape_hashes, _SHAPE_SLOTS),
        ]
    )


@dataclass(frozen=True)
class WordVectors:
    """A fixed-size table of L2-normalised context vectors, indexed by word and shape hashes."""

    table: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, seed: int = 0) -> WordVectors:
        """Sum the index vectors of each word's two neighbours over all texts. No labels are used."""
        axes = (
            np.random.default_rng(seed)
            .random((_DIMENSIONS, _NUM_SLOTS))
            .argsort(axis=0)[: len(_SIGNS)]
        )
        columns = ["slot", *(f"d{axis}" for axis in range(_DIMENSIONS))]

        def compute_partial_sums(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((_NUM_SLOTS, _DIMENSIONS), np.int64)
            for chunk in (
                chunk for batch in batches for chunk in chunk_texts(batch["text"])
            ):
                words = TokenizedTexts.of(chunk)
                slots, bigram_starts = (
                    _hash_to_slots(words.vocabulary),
                    words.followed(),
                )
                left, right = (
                    slots.take(words.codes[positions], axis=1).ravel()
                    for positions in (bigram_starts, bigram_starts + 1)
                )
                for row_offset, neighbour in (
                    (left * _DIMENSIONS, right),
                    (right * _DIMENSIONS, left),
                ):
                    for sign, axis in zip(_SIGNS, axes, strict=True):
                        np.add.at(sums.reshape(-1), row_offset + axis[neighbour], sign)
            used_slots = np.flatnonzero(sums.any(axis=1))
            yield pa.record_batch([used_slots, *sums[used_slots].T], columns)

        schema = ", ".join(f"{name} bigint" for name in columns)
        partial_sums = documents.selectExpr(f"{VALID_TEXT_EXPR} AS text").mapInArrow(
            with_memory_cleanup(compute_partial_sums), schema
        )
        slot, *totals = (
            column.to_numpy()
            for column in partial_sums.groupBy("slot").sum(*columns[1:]).toArrow()
        )
        table = np.zeros((_NUM_SLOTS, _DIMENSIONS))
        table[slot] = np.column_stack(totals)
        return cls(
            (table / np.linalg.norm(table, axis=1, keepdims=True).clip(1)).astype(
                np.float32
            )
        )

    def pool(self, texts: pa.Array) -> np.ndarray:
        """Return one feature row per text, pooled over all its words. A text without words gets zeros."""
        words = TokenizedTexts.of(texts)
        slots = np.ascontiguousarray(_hash_to_slots(words.vocabulary).T)
        sums = np.zeros((3, len(texts), 2 * _DIMENSIONS))
        distinct_counts = np.zeros(len(texts))
        for text_index, (start, stop) in enumerate(pairwise(words.bounds.tolist())):
            distinct_counts[text_index] = np.count_nonzero(
                np.diff(np.sort(words.codes[start:stop]))
            ) + (stop > start)
            for batch_start in range(start, stop, _POOLING_BATCH_SIZE):
                codes = words.codes[
                    batch_start : min(batch_start + _POOLING_BATCH_SIZE + 1, stop)
                ]
                vectors = self.table.take(slots[codes], axis=0).reshape(len(codes), -1)
                batch_vectors = vectors[:_POOLING_BATCH_SIZE]
                sums[0, text_index] += np.einsum("wd->d", batch_vectors)
                sums[1, text_index] += np.einsum(
                    "wd,wd->d", batch_vectors, batch_vectors
                )
                sums[2, text_index] += np.einsum("wd,wd->d", vectors[1:], vectors[:-1])

        length = np.diff(words.bounds)[:, None]
        mean, mean_square = sums[:2] / length.clip(1)
        std = np.sqrt((mean_square - mean**2).clip(0))
        autocovariance = (sums[2] - (length - 1) * mean**2) / length.clip(1)
        return np.hstack(
            [
                mean,
                std,
                autocovariance,
                np.log1p(length),
                distinct_counts[:, None] / length.clip(1),
            ]
        )


@dataclass(frozen=True)
class FeedForwardNetwork:
    """A network with one ReLU hidden layer and a sigmoid output, whose logit is divided by ``temperature``."""

    centre: np.ndarray
    scale: np.ndarray
    weights: tuple[np.ndarray, ...]
    temperature: float = 1.0

    @classmethod
    def fit(
        cls, features: np.ndarray, labels: np.ndarray, seed: int = 0
    ) -> FeedForwardNetwork:
        """Train on 80% of the examples and calibrate on the rest.

        If either class is missing, the network always predicts the smoothed prior of label 1.
        """
        rng = np.random.default_rng(seed)
        num_features = features.shape[1]
        prior_logit = np.log([(labels.sum() + 1) / (len(labels) - labels.sum() + 1)])
        weights = (
            rng.normal(0, num_features**-0.5, (num_features, _HIDDEN)),
            np.zeros(_HIDDEN),
            np.zeros(_HIDDEN),
            prior_logit,
        )
        if len(np.unique(labels)) < 2:
            return cls(np.zeros(num_features), np.ones(num_features), weights)

        label_order = np.lexsort([rng.random(len(labels)), labels])
        calibration_indices = label_order[2:-1:5]
        train_indices = np.delete(label_order, np.s_[2:-1:5])
        network = cls(features.mean(axis=0), features.std(axis=0) + 1e-3, weights)

        def compute_gradients() -> list[np.ndarray]:
            batch = rng.choice(train_indices, _BATCH)
            inputs, hidden, logits = network._layers(features[batch])
            output_error = (sigmoid(logits) - labels[batch]) / _BATCH
            hidden_error = np.outer(output_error, weights[2]) * (hidden > 0)
            hidden_grad = inputs.T @ hidden_error + _DECAY * weights[0]
            output_grad = hidden.T @ output_error + _DECAY * weights[2]
            return [
                hidden_grad,
                hidden_error.sum(axis=0),
                output_grad,
                output_error.sum(),
            ]

        descend(weights, compute_gradients, _STEPS, rate=0.01)
        *_, logits = network._layers(features[calibration_indices])
        return replace(
            network, temperature=fit_temperature(logits, labels[calibration_indices])
        )

    def _layers(
        self, features: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        hidden_weights, hidden_bias, output_weights, output_bias = self.weights
        inputs = (features - self.centre) / self.scale
        hidden = np.maximum(inputs @ hidden_weights + hidden_bias, 0)
        return inputs, hidden, hidden @ output_weights + output_bias

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        """Return the calibrated probability of label 1, rounded to remove batch-dependent floating-point noise."""
        return sigmoid(self._layers(features)[2] / self.temperature).round(9)


def fit_temperature(logits: np.ndarray, labels: np.ndarray) -> float:
    """Return the temperature that minimises log loss, or 1 if either class is missing.

    Targets are smoothed as in Platt scaling, so that a few perfectly separated examples do not drive it to 0.
    """
    num_positive = labels.sum()
    num_negative = len(labels) - labels.sum()
    if not num_positive or not num_negative:
        return 1.0
    targets = np.where(
        labels == 1, (num_positive + 1) / (num_positive + 2), 1 / (num_negative + 2)
    )
    temperatures = np.geomspace(0.1, 10, 201)
    scaled_logits = logits / temperatures[:, None]
    return float(
        temperatures[
            (np.logaddexp(0, scaled_logits) - targets * scaled_logits)
            .sum(axis=1)
            .argmin()
        ]
    )


@dataclass(frozen=True)
class QualityClassifier:
    """Scores document quality with a feed-forward network over pooled word vectors."""

    vectors: WordVectors
    network: FeedForwardNetwork

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        label_column: str = "quality",
        max_examples: int = 20_000,
    ) -> QualityClassifier:
        """Fit word vectors on all documents, and the network on at most ``max_examples`` labelled ones.

        ``labels`` contains ``doc_id`` and the 0/1 ``label_column``. Null labels and texts without words are ignored.
        """
        vectors = WordVectors.fit(documents)

        def extract_features(texts: pa.Array) -> pa.Array:
            features = vectors.pool(texts).astype(np.float32)
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * _NUM_FEATURES, features.ravel()
            )

        texts = get_labelled_texts(
            documents,
            bounded_sample(
                get_binary_labels(labels, label_column), "doc_id", max_examples
            ),
        )
        examples = texts.select(
            "doc_id",
            "label",
            over_texts(extract_features, "array<float>").alias("features"),
        )
        table = examples.toArrow().sort_by("doc_id")
        features = (
            pc.list_flatten(table["features"]).to_numpy().reshape(-1, _NUM_FEATURES)
        )
        has_words = features.any(axis=1)
        return cls(
            vectors,
            FeedForwardNetwork.fit(
                features[has_words], table["label"].to_numpy()[has_words]
            ),
        )

    def score(self, documents: DataFrame) -> DataFrame:
        """Add or replace the ``score`` column with the probability of label 1.

        Null texts and texts without words score 0. The score depends only on the full ``text``, so
        duplicate rows get equal scores. Other columns pass through.
        """
        return documents.withColumn("score", over_texts(self._score, "double"))

    def keep(self, documents: DataFrame, threshold: float) -> DataFrame:
        """Filter to rows that score at least ``threshold``, leaving their columns unchanged."""
        return documents.filter(over_texts(self._score, "double") >= threshold)

    def _score(self, texts: pa.Array) -> pa.Array:
        features = self.vectors.pool(texts)
        return pa.array(self.network.probabilities(features) * features.any(axis=1))
