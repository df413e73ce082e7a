"""Derive word-level labels for the toxicity tagger from document-level labels.

A cue is a word or prefix that occurs almost exclusively in toxic documents, and more often than
chance or another cue can explain. Within toxic documents, words matching a cue are labelled toxic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count_distinct, length, when

from airshed.functions.sql import aliased_columns
from airshed.llm.words import (
    WordCodePoints,
    TokenizedTexts,
    lengths_to_bounds,
    build_struct_lists,
    over_texts,
    bounds_to_parent_indices,
    chunk_texts,
    splitmix64,
    word_offsets,
)
from airshed.operators.frames import with_columns
from airshed.sources.scratch import stage_to_parquet

_PREFIX_LENGTHS = (3, 4, 5, 6, 7, 8)
_MIN_DOCUMENTS = 3
# Minimum odds that a document containing the cue is toxic, relative to the odds for an arbitrary word.
_MIN_LIFT = 12
# Log-likelihood ratio thresholds for accepting a cue: over documents no other cue covers, or over all documents.
# The second is the 5% significance level, before the Bonferroni correction for the number of candidates.
_NEW_EVIDENCE, _TOTAL_EVIDENCE = 8.0, 3.0
# The second test also requires this many distinct neighbour pairs per document, to exclude words from duplicated text.
_MIN_DIVERSITY = 0.3


def hash_word_features(vocabulary: pa.Array) -> np.ndarray:
    """Hash each word (first row) and its prefixes, ignoring case and punctuation."""
    code_points = WordCodePoints.of(pc.utf8_lower(vocabulary))
    return code_points.only(np.strings.isalnum(code_points.characters)).hashes(
        *_PREFIX_LENGTHS
    )


def _sorted_unique(values: np.ndarray) -> np.ndarray:
    sorted_values = np.sort(values)
    return sorted_values[np.diff(sorted_values, prepend=-1) > 0]


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield per-chunk counts of the toxic and clean documents containing each feature."""
    for batch in batches:
        for label in (0, 1):
            for chunk in chunk_texts(
                batch["text"].filter(pc.equal(batch["label"], label))
            ):
                words = TokenizedTexts.of(chunk)
                for hashes in hash_word_features(words.vocabulary):
                    cues, cue_indices = np.unique(
                        hashes.view(np.int64), return_inverse=True
                    )
                    doc_counts = np.bincount(
                        _sorted_unique(
                            cue_indices[words.codes] * len(chunk)
                            + bounds_to_parent_indices(words.bounds)
                        )
                        // len(chunk)
                    )
                    yield pa.record_batch(
                        {
                            "cue": cues,
                            "toxic": doc_counts * label,
                            "clean": doc_counts * (1 - label),
                        }
                    )


def _log_likelihood_ratio(
    toxic_counts: np.ndarray, clean_counts: np.ndarray, odds: float
) -> np.ndarray:
    """Return the log-likelihood ratio against the baseline ``odds``, or 0 if support or lift is too low."""
    total = (toxic_counts + clean_counts).clip(1)
    ratio = toxic_counts * np.log(
        toxic_counts.clip(1) / total * (1 + 1 / odds)
    ) + clean_counts * np.log(clean_counts.clip(1) / total * (1 + odds))
    return np.where(
        (toxic_counts >= _MIN_DOCUMENTS)
        & (toxic_counts >= _MIN_LIFT * odds * clean_counts),
        ratio,
        0,
    )


@dataclass(frozen=True)
class _CoverageBitmaps:
    """Sparse bitmaps of the toxic documents containing each candidate cue.

    Candidates with identical coverage, such as the words of a duplicated text, share a bitmap.
    Candidate ``i`` uses bitmap ``bitmap[i]``, stored as 64-bit masks (``bits``) for its non-empty
    document ``blocks``. ``places`` holds each document's bit position across all blocks.
    """

    bitmap: np.ndarray
    bounds: np.ndarray
    blocks: np.ndarray
    bits: np.ndarray
    places: np.ndarray

    @classmethod
    def of(cls, occurrences: DataFrame, doc_ids: np.ndarray) -> _CoverageBitmaps:
        """Build bitmaps from rows of candidate ``index`` and document ``number``, one of the sorted ``doc_ids``."""
        by_block = occurrences.groupBy("index", *aliased_columns(block="number DIV 64"))
        packed = by_block.agg(
            *aliased_columns(bits="bit_or(shiftleft(1L, int(number % 64)))")
        )
        candidate_bitmaps = packed.groupBy("index").agg(
            *aliased_columns(bitmap="sort_array(collect_list(struct(block, bits)))")
        )
        bitmaps, candidate_groups = (
            candidate_bitmaps.groupBy("bitmap").agg(collect_list("index")).toArrow()
        )
        bitmap_indices = pc.list_parent_indices(candidate_groups).to_numpy()[
            pc.list_flatten(candidate_groups).to_numpy().argsort()
        ]
        bounds = lengths_to_bounds(pc.list_value_length(bitmaps).to_numpy())
        blocks, bits = (
            field.to_numpy() for field in pc.list_flatten(bitmaps).flatten()
        )
        unique_blocks, block_indices = np.unique(doc_ids // 64, return_inverse=True)
        return cls(
            bitmap_indices,
            bounds,
            unique_blocks.searchsorted(blocks),
            bits.view(np.uint64),
            block_indices * 64 + doc_ids % 64,
        )

    def documents(self, candidate: int) -> np.ndarray:
        """Return a boolean mask of the documents containing the candidate."""
        bitmap_slice = slice(*self.bounds[self.bitmap[candidate] :][:2])
        packed = np.zeros(self.places[-1] // 64 + 1, "<u8")
        packed[self.blocks[bitmap_slice]] = self.bits[bitmap_slice]
        return np.unpackbits(packed.view(np.uint8), bitorder="little").view(bool)[
            self.places
        ]

    def count(self, doc_mask: np.ndarray) -> np.ndarray:
        """Count the documents selected by ``doc_mask`` that contain each candidate."""
        bit_mask = np.zeros((self.places[-1] // 64 + 1) * 64, bool)
        bit_mask[self.places] = doc_mask
        overlap_counts = np.bitwise_count(
            self.bits
            & np.packbits(bit_mask, bitorder="little").view("<u8")[self.blocks]
        )
        return np.add.reduceat(overlap_counts, self.bounds[:-1], dtype=np.int64)[
            self.bitmap
        ]


def _select_cues(
    coverage: _CoverageBitmaps,
    context_counts: np.ndarray,
    clean_counts: np.ndarray,
    odds: np.ndarray,
) -> list[int]:
    """Greedily select cues, given their coverage and each toxic document's contribution to the baseline odds.

    Rare words from a heavily duplicated toxic text are rejected: one true cue covers all the
    duplicates, and those words occur in few distinct contexts.
    """
    selected: list[int] = []
    uncovered = np.ones(len(odds), bool)
    toxic_counts = coverage.count(uncovered)
    independent_counts = np.minimum(toxic_counts, context_counts) * (
        context_counts >= _MIN_DIVERSITY * toxic_counts
    )
    total_margin = (
        _log_likelihood_ratio(independent_counts, clean_counts, odds.sum())
        - _TOTAL_EVIDENCE
        - np.log(len(toxic_counts))
    )
    while True:
        uncovered_margin = (
            _log_likelihood_ratio(
                coverage.count(uncovered),
                clean_counts,
                max(odds[uncovered].sum(), 1e-9),
            )
            - _NEW_EVIDENCE
        )
        margin = uncovered_margin if uncovered_margin.max() >= 0 else total_margin
        if margin.max() < 0:
            return selected
        selected.append(int(margin.argmax()))
        without_cue = ~coverage.documents(selected[-1])
        total_margin[
            coverage.count(without_cue)
            < _MIN_LIFT * odds[without_cue].sum() * clean_counts
        ] = total_margin[selected[-1]] = -1
        uncovered &= without_cue


def _match_cues(
    words: TokenizedTexts, features: np.ndarray, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word position and cue index of every match. A word can match several cues."""
    positions, indices = [], []
    for hashes in features.view(np.int64):
        cue_index = (
            pc.index_in(hashes, pa.array(cues)).fill_null(-1).to_numpy()[words.codes]
        )
        positions.append(np.flatnonzero(cue_index >= 0))
        indices.append(cue_index[positions[-1]])
    return np.concatenate(positions), np.concatenate(indices)


def find_cues(examples: DataFrame) -> np.ndarray:
    """Return the cue hashes found in a bounded, materialized sample of ``(text, label)``.

    Examples are deduplicated, and every feature with sufficient support and lift is evaluated.
    """
    deduplicated = stage_to_parquet(
        with_columns(
            examples.select("text", "label").distinct(),
            number="monotonically_increasing_id()",
        )
    )
    chars_by_label = dict(
        deduplicated.groupBy("label").agg(F.sum(length("text"))).collect()
    )
    if not chars_by_label.get(0) or not chars_by_label.get(1):
        return np.zeros(0, np.int64)
    partial_counts = deduplicated.select("text", "label").mapInArrow(
        _count_document_frequencies, "cue bigint, toxic bigint, clean bigint"
    )
    counts = partial_counts.groupBy("cue").agg(
        *aliased_columns(toxic="sum(toxic)", clean="sum(clean)")
    )
    eligible = counts.filter(
        f"toxic >= greatest({_MIN_DOCUMENTS}, clean * {_MIN_LIFT * chars_by_label[1] / chars_by_label[0]}D)"
    )
    candidates = eligible.toArrow().sort_by(
        [("toxic", "descending"), ("cue", "ascending")]
    )
    cues = candidates["cue"].to_numpy()
    if not len(cues):
        return cues

    def match_candidates(texts: pa.Array) -> pa.Array:
        """List the candidates in each text, each with a hash of the words around its first occurrence."""
        words = TokenizedTexts.of(texts)
        features = hash_word_features(words.vocabulary)
        positions, indices = _match_cues(words, features, cues)
        pairs, first_matches = np.unique(
            bounds_to_parent_indices(words.bounds)[positions] * len(cues) + indices,
            return_index=True,
        )
        hashes = features[0, words.codes]
        non_final = words.followed()
        prev_hashes, next_hashes = np.zeros((2, len(hashes)), np.uint64)
        prev_hashes[non_final + 1], next_hashes[non_final] = (
            hashes[non_final],
            hashes[non_final + 1],
        )
        context_hashes = (splitmix64(prev_hashes) + next_hashes).view(np.int64)
        bounds = pairs.searchsorted(np.arange(len(texts) + 1) * len(cues))
        return build_struct_lists(
            bounds,
            index=pairs % len(cues),
            context=context_hashes[positions[first_matches]],
        )

    matches_col = over_texts(
        match_candidates, "array<struct<index: bigint, context: bigint>>"
    )
    toxic_docs = deduplicated.filter("label = 1")
    occurrences = toxic_docs.select("number", matches_col.alias("found")).selectExpr(
        "number", "inline(found)"
    )
    doc_ids, lengths = (
        toxic_docs.select("number", length("text")).toArrow().sort_by("number")
    )
    _, context_counts = (
        occurrences.groupBy("index")
        .agg(count_distinct("context"))
        .toArrow()
        .sort_by("index")
    )
    coverage = _CoverageBitmaps.of(occurrences, doc_ids.to_numpy())
    return cues[
        _select_cues(
            coverage,
            context_counts.to_numpy(),
            candidates["clean"].to_numpy(),
            lengths.to_numpy() / chars_by_label[0],
        )
    ]


def with_cue_spans(examples: DataFrame) -> DataFrame:
    """Return ``(text, spans)`` for a bounded, materialized sample of ``(text, label)``. Clean texts get null spans."""
    cues = find_cues(examples)

    def find_spans(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts.of(texts)
        positions = _sorted_unique(
            _match_cues(words, hash_word_features(words.vocabulary), cues)[0]
        )
        bounds = np.searchsorted(positions, words.bounds)
        offsets = np.zeros((len(positions), 2), np.int64)
        for text_index in np.flatnonzero(np.diff(bounds)):
            match_slice = slice(bounds[text_index], bounds[text_index + 1])
            offsets[match_slice] = word_offsets(texts[text_index].as_py())[
                positions[match_slice] - words.bounds[text_index]
            ]
        return build_struct_lists(bounds, start=offsets[:, 0], end=offsets[:, 1])

    spans_col = over_texts(find_spans, "array<struct<start: bigint, end: bigint>>")
    return examples.select("text", when(col("label") == 1, spans_col).alias("spans"))
