"""Language identification that labels the spans of mixed-language text.

A word's script rules out the languages that do not use it. Character n-gram statistics score it
for the remaining languages, and Viterbi decoding picks the best labelling, penalising each switch.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airshed.functions.sql import aliased_columns
from airshed.llm.chains import viterbi_decode
from airshed.llm.rows import with_struct_fields
from airshed.llm.words import (
    VALID_TEXT_EXPR,
    WordCodePoints,
    TokenizedTexts,
    lengths_to_bounds,
    hash_to_bucket,
    build_struct_lists,
    over_texts,
    bounds_to_parent_indices,
    chunk_texts,
    splitmix64,
    word_offsets,
)

UNDETERMINED = "und"

# Unicode blocks of the major scripts, as inclusive code point ranges. All other letters share a catch-all script.
_SCRIPT_RANGES = {
    "Latin": [(0x0041, 0x02AF), (0x1E00, 0x1EFF)],
    "Greek": [(0x0370, 0x03FF), (0x1F00, 0x1FFF)],
    "Cyrillic": [(0x0400, 0x052F)],
    "Armenian": [(0x0530, 0x058F)],
    "Hebrew": [(0x0590, 0x05FF)],
    "Arabic": [(0x0600, 0x06FF), (0x0750, 0x077F), (0xFB50, 0xFDFF), (0xFE70, 0xFEFF)],
    "Devanagari": [(0x0900, 0x097F)],
    "Bengali": [(0x0980, 0x09FF)],
    "Gurmukhi": [(0x0A00, 0x0A7F)],
    "Gujarati": [(0x0A80, 0x0AFF)],
    "Oriya": [(0x0B00, 0x0B7F)],
    "Tamil": [(0x0B80, 0x0BFF)],
    "Telugu": [(0x0C00, 0x0C7F)],
    "Kannada": [(0x0C80, 0x0CFF)],
    "Malayalam": [(0x0D00, 0x0D7F)],
    "Sinhala": [(0x0D80, 0x0DFF)],
    "Thai": [(0x0E00, 0x0E7F)],
    "Lao": [(0x0E80, 0x0EFF)],
    "Tibetan": [(0x0F00, 0x0FFF)],
    "Myanmar": [(0x1000, 0x109F)],
    "Georgian": [(0x10A0, 0x10FF)],
    "Hangul": [(0x1100, 0x11FF), (0x3130, 0x318F), (0xAC00, 0xD7AF)],
    "Ethiopic": [(0x1200, 0x139F)],
    "Khmer": [(0x1780, 0x17FF)],
    "Kana": [(0x3040, 0x30FF)],
    "Han": [(0x3400, 0x9FFF), (0xF900, 0xFAFF), (0x20000, 0x323AF)],
}
_UNICODE_BLOCKS = np.array(
    sorted(
        (*block, script)
        for script, blocks in enumerate(_SCRIPT_RANGES.values())
        for block in blocks
    )
)
_SCRIPT_COUNT = len(_SCRIPT_RANGES) + 1

_MAX_NGRAM_LENGTH = 4
_NUM_BUCKETS = 1 << 18
# A language is considered to use a script if at least this fraction of its letters belong to it.
_MIN_SCRIPT_SHARE = 0.02
# Weight of the all-language background distribution added to each language's n-gram distribution.
_SMOOTHING = 0.01
_EXCLUDED_SCORE = -1e4
_RESULT_SCHEMA = "lang_pred string, score double, spans array<struct<start: bigint, end: bigint, lang: string>>"


def _count_letters_by_script(code_points: WordCodePoints) -> np.ndarray:
    """Count each word's letters by script."""
    letters = code_points.only(np.strings.isalpha(code_points.characters))
    block_ids = np.searchsorted(_UNICODE_BLOCKS[:, 0], letters.points, "right") - 1
    script_ids = np.where(
        letters.points <= _UNICODE_BLOCKS[block_ids, 1],
        _UNICODE_BLOCKS[block_ids, 2],
        len(_SCRIPT_RANGES),
    )
    num_bins = (len(letters.bounds) - 1) * _SCRIPT_COUNT
    return np.bincount(
        bounds_to_parent_indices(letters.bounds) * _SCRIPT_COUNT + script_ids,
        minlength=num_bins,
    ).reshape(-1, _SCRIPT_COUNT)


def _hash_ngrams(
    code_points: WordCodePoints,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield word indices and hash buckets for each n-gram length. Word boundaries and non-letters are encoded as 0."""
    bounds = lengths_to_bounds(np.diff(code_points.bounds) + 2)
    word_ids = bounds_to_parent_indices(bounds)
    symbols = np.zeros(bounds[-1], np.uint64)
    char_positions = (
        np.arange(len(code_points.points))
        + 2 * bounds_to_parent_indices(code_points.bounds)
        + 1
    )
    symbols[char_positions] = code_points.points * np.strings.isalpha(
        code_points.characters
    )

    hashes = np.zeros_like(symbols)
    has_letter = np.zeros(len(symbols), bool)
    for shift in range(_MAX_NGRAM_LENGTH):
        last_symbols = symbols[shift:]
        hashes = splitmix64(hashes[: len(last_symbols)] + last_symbols)
        has_letter = has_letter[: len(last_symbols)] | (last_symbols > 0)
        valid_indices = np.flatnonzero(
            has_letter & (word_ids[: len(last_symbols)] == word_ids[shift:])
        )
        yield word_ids[valid_indices], hash_to_bucket(
            hashes[valid_indices], _NUM_BUCKETS
        )


def _count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield feature counts per batch and language: n-gram buckets first, then letters per script."""
    for batch in batches:
        for language in batch["lang"].unique():
            counts = np.zeros(_NUM_BUCKETS + _SCRIPT_COUNT)
            for chunk in chunk_texts(
                batch["text"].filter(pc.equal(batch["lang"], language))
            ):
                words = TokenizedTexts.of(chunk)
                code_points = WordCodePoints.of(pc.utf8_lower(words.vocabulary))
                word_counts = np.bincount(words.codes)
                counts[_NUM_BUCKETS:] += word_counts @ _count_letters_by_script(
                    code_points
                )
                for word_ids, buckets in _hash_ngrams(code_points):
                    counts[:_NUM_BUCKETS] += np.bincount(
                        buckets, word_counts[word_ids], _NUM_BUCKETS
                    )
            feature_ids = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "lang": pa.repeat(language, len(feature_ids)),
                    "feature": feature_ids,
                    "uses": counts[feature_ids],
                }
            )


@dataclass(frozen=True)
class LanguageModel:
    """Character n-gram model holding each language's bucket log-probabilities and allowed scripts."""

    languages: tuple[str, ...]
    gram_scores: np.ndarray
    written_in: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame) -> LanguageModel:
        """Fit on the full ``text`` of every row with a non-null ``lang``. The model takes 1 MB per language.

        If the labelled texts contain no letters, the only language is ``und``.
        """
        labelled = documents.filter("lang IS NOT NULL").selectExpr(
            "string(lang) AS lang", f"{VALID_TEXT_EXPR} AS text"
        )
        partial_counts = labelled.mapInArrow(
            _count_features, "lang string, feature bigint, uses double"
        )
        totals = (
            partial_counts.groupBy("lang", "feature")
            .agg(*aliased_columns(uses="sum(uses)"))
            .toArrow()
        )

        languages = sorted(totals["lang"].unique().to_pylist()) or [UNDETERMINED]
        counts = np.zeros((len(languages), _NUM_BUCKETS + _SCRIPT_COUNT))
        language_ids = pc.index_in(totals["lang"], pa.array(languages)).to_numpy()
        counts[language_ids, totals["feature"].to_numpy()] = totals["uses"].to_numpy()

        ngram_freqs, script_freqs = (
            part / part.sum(axis=1, keepdims=True).clip(1)
            for part in np.hsplit(counts, [_NUM_BUCKETS])
        )
        smoothed = ngram_freqs + _SMOOTHING * (
            ngram_freqs.mean(axis=0) + 1 / _NUM_BUCKETS
        )
        uses_script = script_freqs >= _MIN_SCRIPT_SHARE
        return cls(
            tuple(languages),
            np.log(smoothed).astype(np.float32),
            uses_script | ~uses_script.any(axis=0),
        )

    def label(self, documents: DataFrame, switch_penalty: float = 20.0) -> DataFrame:
        """Add ``lang_pred``, ``score`` and ``spans`` to every row, replacing any existing columns with those names.

        ``spans`` cover the text with zero-based character offsets from ``start`` to ``end`` (exclusive).
        ``lang_pred`` is the language with the most words, with ties broken by name. ``score`` is its fraction
        of the words, weighted by span confidence. A null text, or one without letters, gets ``und``, 0
        and no spans. Results depend only on the full ``text``, so duplicate rows get identical results.
        """
        # The Viterbi trellis holds one score per language and word.
        chunk_bytes = (64 << 20) // max(len(self.languages), 16)
        predictions = over_texts(
            lambda texts: self._label(texts, switch_penalty),
            _RESULT_SCHEMA,
            chunk_bytes,
        )
        return with_struct_fields(documents, predictions)

    def _word_scores(self, vocabulary: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return log-likelihoods per language and word, and a mask of the words that contain a letter."""
        code_points = WordCodePoints.of(pc.utf8_lower(vocabulary))
        scores = np.zeros((len(self.languages), len(vocabulary)), np.float32)
        for word_ids, buckets in _hash_ngrams(code_points):
            for row, log_probs in zip(scores, self.gram_scores, strict=True):
                row += (
                    np.bincount(word_ids, log_probs[buckets], len(vocabulary))
                    / _MAX_NGRAM_LENGTH
                )
        letter_counts = _count_letters_by_script(code_points)
        has_letter = letter_counts.any(axis=1)
        scores[~self.written_in[:, letter_counts.argmax(axis=1)] & has_letter] = -np.inf
        return np.maximum(scores - scores.max(axis=0), _EXCLUDED_SCORE), has_letter

    def _label(self, texts: pa.Array, switch_penalty: float) -> pa.Array:
        words = TokenizedTexts.of(texts)
        scores, has_letter = self._word_scores(words.vocabulary)
        valid_indices = np.flatnonzero(has_letter[words.codes])
        codes = words.codes[valid_indices]
        bounds = np.searchsorted(valid_indices, words.bounds)
        path = viterbi_decode(scores, codes, bounds, switch_penalty)

        span_edges = np.union1d(bounds, np.flatnonzero(np.diff(path)) + 1)
        span_starts = span_edges[:-1]
        text_ids = np.searchsorted(bounds, span_starts, "right") - 1
        language_ids = path[span_starts]
        span_scores = np.stack(
            [
                np.add.reduceat(row[codes], span_starts, dtype=np.float64)
                for row in scores
            ]
        )
        confidence = np.exp(
            span_scores[language_ids, np.arange(len(span_starts))]
            - np.logaddexp.reduce(span_scores)
        )

        word_counts = np.zeros((len(texts), len(self.languages)))
        np.add.at(word_counts, (text_ids, language_ids), np.diff(span_edges))
        predicted_ids = np.where(
            word_counts.any(axis=1), word_counts.argmax(axis=1), len(self.languages)
        )
        weighted_counts = np.bincount(
            text_ids,
            np.diff(span_edges)
            * confidence
            * (language_ids == predicted_ids[text_ids]),
            len(texts),
        )

        span_bounds = np.searchsorted(span_starts, bounds)
        start = np.zeros(len(span_starts), np.int64)
        end = pc.utf8_length(texts).to_numpy().astype(np.int64)[text_ids]
        for text_id in np.flatnonzero(np.diff(span_bounds) > 1):
            later_spans = np.arange(span_bounds[text_id] + 1, span_bounds[text_id + 1])
            first_word_indices = (
                valid_indices[span_starts[later_spans]] - words.bounds[text_id]
            )
            start[later_spans] = end[later_spans - 1] = word_offsets(
                texts[text_id].as_py()
            )[first_word_indices, 0]

        language_names = pa.array([*self.languages, UNDETERMINED])
        score = np.minimum(weighted_counts / np.diff(bounds).clip(1), 1)
        spans = build_struct_lists(
            span_bounds, start=start, end=end, lang=language_names.take(language_ids)
        )
        return pa.StructArray.from_arrays(
            [language_names.take(predicted_ids), score, spans],
            ["lang_pred", "score", "spans"],
        )
