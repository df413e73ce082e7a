"""Detect toxic spans with a linear-chain conditional random field (CRF).

Each word is tagged as toxic or not. A tag sequence is scored from the tagged words, their prefixes
and neighbours, and a transition weight for adjacent toxic tags. The forward-backward algorithm
computes per-word marginals, which determine the span offsets and the document score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airshed.llm.chains import compute_marginals
from airshed.llm.learning import get_binary_labels, descend, get_labelled_texts, sigmoid
from airshed.llm.rows import bounded_sample, with_struct_fields
from airshed.llm.toxic_cues import with_cue_spans, hash_word_features
from airshed.llm.words import (
    VALID_TEXT_EXPR,
    TokenizedTexts,
    build_struct_lists,
    over_texts,
    splitmix64,
    word_offsets,
)
from airshed.operators.frames import union_all
from airshed.sources.scratch import stage_to_parquet

_PASSAGE_WORDS = 16
_STEPS, _PRIOR_PRECISION = 200, 0.05
# Initial log-odds that an unseen word is toxic.
_BASE_SCORE = -6.0
# Pool only the top marginals, so that low probabilities do not accumulate over a long text.
_NUM_TOP_MARGINALS = 3
# Logistic weights for the document score: an intercept, then one per top marginal. Fine-tuned on document labels.
_POOLING_WEIGHTS = (-5.0, 7.0, 2.0, 1.0)
_RESULT_SCHEMA = (
    "score double, spans array<struct<start: bigint, end: bigint, probability: double>>"
)


def _split_into_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split annotated texts into short passages with one tag per word."""
    schema = pa.schema({"text": pa.string(), "tags": pa.list_(pa.bool_())})
    for batch in batches:
        passages = []
        for text, spans in zip(
            batch["text"].to_pylist(), batch["spans"].to_pylist(), strict=True
        ):
            starts, ends = word_offsets(text).T
            tags = np.zeros(len(starts), bool)
            for span in spans or ():
                tags[
                    ends.searchsorted(span["start"], "right") : starts.searchsorted(
                        span["end"]
                    )
                ] = True
            for first_word in range(0, len(tags), _PASSAGE_WORDS):
                word_slice = slice(first_word, first_word + _PASSAGE_WORDS)
                passages.append(
                    {
                        "text": text[starts[first_word] : ends[word_slice][-1]],
                        "tags": tags[word_slice],
                    }
                )
        yield pa.RecordBatch.from_pylist(passages, schema)


def _extract_features(vocabulary: pa.Array) -> np.ndarray:
    """Return feature hashes with one column per word. The last two rows apply to the next and previous word."""
    word_features = hash_word_features(vocabulary)
    return np.vstack(
        [word_features, splitmix64(word_features[0]), splitmix64(~word_features[0])]
    ).view(np.int64)


def _word_scores(weights: np.ndarray, words: TokenizedTexts) -> np.ndarray:
    """Sum each word's feature weights, given ``weights`` aligned with the output of :func:`_extract_features`."""
    scores = weights[:-2].sum(axis=0)[words.codes]
    non_final = words.followed()
    scores[non_final + 1] += weights[-2][words.codes[non_final]]
    scores[non_final] += weights[-1][words.codes[non_final + 1]]
    return scores


@dataclass(frozen=True)
class ToxicityTagger:
    """A trained CRF tagger. Features not seen during training have zero weight."""

    features: np.ndarray
    weights: np.ndarray
    bias: float
    coupling: float
    pooling: tuple[float, ...] = _POOLING_WEIGHTS

    @classmethod
    def fit(
        cls,
        documents: DataFrame,
        labels: DataFrame,
        column: str = "toxic",
        max_examples: int = 20_000,
    ) -> ToxicityTagger:
        """Train from document-level labels: ``doc_id`` and the 0/1 ``column``.

        Samples at most ``max_examples`` documents, with a quarter of that limit reserved for toxic ones.
        Word labels come from :mod:`airshed.llm.toxic_cues`. Null labels and texts are ignored, and the
        tagger finds no spans unless both classes are present.
        """
        valid_labels = stage_to_parquet(get_binary_labels(labels, column))
        max_toxic = max_examples // 4
        limits = {1: max_toxic, 0: max_examples - max_toxic}
        sample = union_all(
            bounded_sample(valid_labels.filter(f"label = {label}"), "doc_id", n)
            for label, n in limits.items()
        )
        examples = stage_to_parquet(get_labelled_texts(documents, sample))
        # Materialize again: two Python operators in one stage would need memory for two workers per core.
        return cls.fit_spans(
            stage_to_parquet(with_cue_spans(examples))
        )._with_fitted_pooling(examples)

    @classmethod
    def fit_spans(
        cls, annotated: DataFrame, max_passages: int = 20_000
    ) -> ToxicityTagger:
        """Train from ``text`` and its toxic ``spans``, given as ``[start, end)`` character offsets.

        Maximises the likelihood on at most ``max_passages`` distinct passages of up to 16 words, with
        half of that limit reserved for passages containing a toxic word.
        """
        spans_expr = "filter(spans, span -> span.start IS NOT NULL AND span.end IS NOT NULL) AS spans"
        raw_passages = annotated.selectExpr(
            f"{VALID_TEXT_EXPR} AS text", spans_expr
        ).mapInArrow(_split_into_passages, "text string, tags array<boolean>")
        passages = stage_to_parquet(raw_passages.distinct())
        strata = (
            passages.filter(f"array_contains(tags, true) = {is_toxic}")
            for is_toxic in (True, False)
        )
        sample = (
            union_all(
                bounded_sample(stratum, "text", max_passages // 2) for stratum in strata
            )
            .toArrow()
            .sort_by("text")
        )
        return cls._maximise(
            TokenizedTexts.of(sample["text"].combine_chunks()),
            pc.list_flatten(sample["tags"]).to_numpy(),
        )

    @classmethod
    def _maximise(cls, words: TokenizedTexts, tags: np.ndarray) -> ToxicityTagger:
        features, feature_indices = np.unique(
            _extract_features(words.vocabulary), return_inverse=True
        )
        weights = np.zeros(len(features))
        bias = np.zeros(1)
        coupling = np.zeros(1)
        non_final = words.followed()
        vocab_size = len(words.vocabulary)
        observed_pairs = np.sum(tags[non_final] & tags[non_final + 1])

        def compute_gradients() -> list[np.ndarray]:
            scores = _word_scores(weights[feature_indices], words) + _BASE_SCORE + bias
            marginals, expected_pairs = compute_marginals(
                scores, words.bounds, coupling[0]
            )
            residuals = marginals - tags
            word_gradients = np.empty(feature_indices.shape)
            word_gradients[:-2] = np.bincount(words.codes, residuals, vocab_size)
            word_gradients[-2] = np.bincount(
                words.codes[non_final], residuals[non_final + 1], vocab_size
            )
            word_gradients[-1] = np.bincount(
                words.codes[non_final + 1], residuals[non_final], vocab_size
            )
            feature_gradients = np.bincount(
                feature_indices.ravel(), word_gradients.ravel(), len(features)
            )
            return [
                feature_gradients + _PRIOR_PRECISION * weights,
                residuals.sum() + _PRIOR_PRECISION * bias,
                expected_pairs - observed_pairs + coupling,
            ]

        descend([weights, bias, coupling], compute_gradients, _STEPS, rate=0.4)
        keep_mask = np.abs(weights) > 0.02
        return cls(
            features[keep_mask], weights[keep_mask], _BASE_SCORE + bias[0], coupling[0]
        )

    def _with_fitted_pooling(self, examples: DataFrame) -> ToxicityTagger:
        """Return a copy with fitted pooling weights, which control how many toxic words make a document toxic."""

        def extract_pooling_features(texts: pa.Array) -> pa.Array:
            features = _top_marginal_features(self._marginals(texts))
            return pa.ListArray.from_arrays(
                np.arange(len(texts) + 1) * features.shape[1], features.ravel()
            )

        features_df = examples.select(
            "doc_id", "label", over_texts(extract_pooling_features, "array<double>")
        )
        _, labels, features = features_df.toArrow().sort_by("doc_id")
        inputs = pc.list_flatten(features).to_numpy().reshape(-1, len(_POOLING_WEIGHTS))
        pooling = np.array(_POOLING_WEIGHTS)

        def compute_gradients() -> list[np.ndarray]:
            return [
                (sigmoid(inputs @ pooling) - labels.to_numpy()) @ inputs
                + (pooling - _POOLING_WEIGHTS) / 2
            ]

        descend([pooling], compute_gradients, 2 * _STEPS, rate=0.1)
        return replace(self, pooling=tuple(pooling))

    def tag(self, documents: DataFrame) -> DataFrame:
        """Add ``score`` and ``spans`` columns, replacing any existing columns with those names.

        ``spans`` are runs of words with a marginal of at least 0.5, as zero-based ``[start, end)``
        character offsets. ``score`` pools the three highest marginals into the probability that the
        document is toxic. Null or blank texts get a score of 0 and no spans. The result depends only
        on the full ``text``, so duplicate rows get identical results.
        """
        return with_struct_fields(documents, over_texts(self._tag, _RESULT_SCHEMA))

    def _marginals(self, texts: pa.Array) -> list[np.ndarray]:
        """Return the per-word toxicity probabilities for each text."""
        words = TokenizedTexts.of(texts)
        hashes = _extract_features(words.vocabulary)
        feature_indices = (
            pc.index_in(hashes.ravel(), pa.array(self.features))
            .fill_null(len(self.features))
            .to_numpy()
        )
        weights = np.append(self.weights, 0)[feature_indices].reshape(hashes.shape)
        marginals, _ = compute_marginals(
            _word_scores(weights, words) + self.bias, words.bounds, self.coupling
        )
        return [
            marginals[start:stop] for start, stop in pairwise(words.bounds.tolist())
        ]

    def _tag(self, texts: pa.Array) -> pa.Array:
        marginals_by_text = self._marginals(texts)
        pooling_features = _top_marginal_features(marginals_by_text)
        scores = sigmoid((pooling_features * self.pooling).sum(axis=1)) * [
            len(marginals) > 0 for marginals in marginals_by_text
        ]

        spans = []
        for text_index in np.flatnonzero(pooling_features[:, 1] >= 0.5):
            offsets, marginals = (
                word_offsets(texts[text_index].as_py()),
                marginals_by_text[text_index],
            )
            runs = np.flatnonzero(
                np.diff(marginals >= 0.5, prepend=False, append=False)
            ).reshape(-1, 2)
            spans += [
                (
                    text_index,
                    offsets[first, 0],
                    offsets[end - 1, 1],
                    marginals[first:end].max(),
                )
                for first, end in runs
            ]

        *index_columns, probability = np.array(spans).reshape(-1, 4).T
        text_index, start, end = np.array(index_columns, np.int64)
        span_lists = build_struct_lists(
            text_index.searchsorted(np.arange(len(texts) + 1)),
            start=start,
            end=end,
            probability=probability,
        )
        return pa.StructArray.from_arrays([scores, span_lists], ["score", "spans"])


def _top_marginal_features(marginals_by_text: list[np.ndarray]) -> np.ndarray:
    """Return one row per text: a constant 1 for the intercept, then the top marginals in descending order."""
    features = np.zeros((len(marginals_by_text), 1 + _NUM_TOP_MARGINALS))
    features[:, 0] = 1
    for row, marginals in zip(features, marginals_by_text, strict=True):
        row[1 : 1 + len(marginals)] = np.sort(marginals)[::-1][:_NUM_TOP_MARGINALS]
    return features
