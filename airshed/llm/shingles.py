"""Word shingle sets as sorted 64-bit hashes, and a rarest-first ordering for prefix filtering."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from airshed.functions.sql import aliased_columns
from airshed.llm.task_memory import with_memory_cleanup
from airshed.llm.words import (
    VALID_TEXT_EXPR,
    WordCodePoints,
    TokenizedTexts,
    lengths_to_bounds,
    bounds_to_parent_indices,
    chunk_texts,
    splitmix64,
)
from airshed.sources.scratch import stage_to_parquet

SUMMARY_SCHEMA = "size bigint, digest binary, prefix array<bigint>"
# Extend a prefix by one shingle per this many in its set. Each extension raises the required prefix overlap by one.
SHINGLES_PER_EXTRA = 64

_MAX_COMMON_SHINGLES = 1 << 20
_SHINGLES_AT_ONCE = 5 << 20
_SETS_AT_ONCE = 100_000
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def compute_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Hash each text's distinct ``width``-word shingles after ASCII lower-casing. A shorter text is one shingle."""
    words = TokenizedTexts.of(pc.ascii_lower(texts))
    [word_hashes] = WordCodePoints.of(words.vocabulary).hashes()
    # Zero padding after each text stops shingles from crossing text boundaries and completes those of short texts.
    starts = words.bounds + np.arange(len(words.bounds)) * width
    padded_hashes = np.zeros(starts[-1] + width, np.uint64)
    padded_hashes[
        np.arange(len(words.codes)) + bounds_to_parent_indices(words.bounds) * width
    ] = word_hashes[words.codes]
    rolling_hashes = np.zeros(starts[-1], np.uint64)
    for shift in range(width):
        rolling_hashes *= _HASH_MULTIPLIER
        rolling_hashes += padded_hashes[shift : shift + len(rolling_hashes)]
    shingles = splitmix64(rolling_hashes).view(np.int64)

    shingle_sets = []
    for start, stop in pairwise(starts.tolist()):
        num_words = stop - start - width
        text_shingles = np.sort(
            shingles[start : start + max(num_words - width + 1, min(num_words, 1))]
        )
        is_duplicate = text_shingles[1:] == text_shingles[:-1]
        shingle_sets.append(
            text_shingles[np.append(True, ~is_duplicate)]
            if is_duplicate.any()
            else text_shingles
        )
    return shingle_sets


def to_list_array(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Combine arrays of hashes into one Arrow list array."""
    values = np.concatenate([np.zeros(0, np.int64), *arrays])
    return pa.ListArray.from_arrays(
        lengths_to_bounds(np.array([len(array) for array in arrays], int)), values
    )


def _find_repeated_shingles(
    batches: Iterator[pa.RecordBatch], width: int
) -> Iterator[pa.RecordBatch]:
    """Count repeated shingles among the distinct sets in each buffer of texts. Buffers can span input batches."""
    seen_hashes, buffer = set(), bytearray()

    def count_repeats() -> pa.RecordBatch:
        shingles = np.frombuffer(buffer, np.int64)
        shingles.sort()
        repeated_shingles, repeat_counts = np.unique(
            shingles[1:][shingles[1:] == shingles[:-1]], return_counts=True
        )
        return pa.record_batch({"shingle": repeated_shingles, "repeats": repeat_counts})

    for chunk in (chunk for batch in batches for chunk in chunk_texts(batch["text"])):
        for shingle_set in compute_shingle_sets(chunk.unique(), width):
            set_bytes = shingle_set.tobytes()
            if hash(set_bytes) not in seen_hashes:
                seen_hashes.add(hash(set_bytes))
                buffer += set_bytes
        if len(buffer) // 8 >= _SHINGLES_AT_ONCE or len(seen_hashes) >= _SETS_AT_ONCE:
            yield count_repeats()
            seen_hashes, buffer = set(), bytearray()
    yield count_repeats()


@dataclass(frozen=True)
class ShingleOrder:
    """Orders shingles by grade (a log-frequency bucket), then by hash. Shingles not in ``common`` have grade 0.

    The join is exact under any fixed order. This one keeps boilerplate out of the sets' prefixes.
    """

    common: np.ndarray
    grades: np.ndarray

    @classmethod
    def fit(cls, documents: DataFrame, width: int) -> ShingleOrder:
        """Grade shingles by their repeat counts within each buffer of texts, summed over the corpus.

        Counting locally avoids shuffling the many unique shingles. Only the highest grades are kept,
        up to a total of about a million shingles.
        """
        find_repeats = partial(_find_repeated_shingles, width=width)
        texts = documents.selectExpr(f"{VALID_TEXT_EXPR} AS text")
        repeat_counts = texts.mapInArrow(
            with_memory_cleanup(find_repeats), "shingle bigint, repeats bigint"
        )
        shingle_grades = stage_to_parquet(
            repeat_counts.groupBy("shingle").agg(
                *aliased_columns(grade="tinyint(1 + log2(sum(repeats)))")
            )
        )
        grade_counts = dict(shingle_grades.groupBy("grade").count().collect())
        top_grades = [
            grade
            for grade in grade_counts
            if sum(n for other, n in grade_counts.items() if other >= grade)
            <= _MAX_COMMON_SHINGLES
        ]
        common_shingles = (
            shingle_grades.filter(f"grade >= {min(top_grades, default=127)}")
            .toArrow()
            .sort_by("shingle")
        )
        return cls(
            np.append(common_shingles["shingle"], np.iinfo(np.int64).max),
            np.append(common_shingles["grade"], np.int8(0)),
        )

    def summarise(
        self, shingle_sets: Sequence[np.ndarray], threshold: Fraction
    ) -> pa.Array:
        """Return each set's size, digest and prefix: its first shingles, which any similar set must overlap."""
        prefixes = []
        for shingle_set in shingle_sets:
            indices = self.common.searchsorted(shingle_set)
            order = np.argsort(
                self.grades[indices] * (self.common[indices] == shingle_set),
                kind="stable",
            )
            max_unmatched = len(shingle_set) - math.ceil(threshold * len(shingle_set))
            prefixes.append(
                shingle_set[
                    order[: max_unmatched + 1 + len(shingle_set) // SHINGLES_PER_EXTRA]
                ]
            )
        sizes = pa.array([len(shingle_set) for shingle_set in shingle_sets], pa.int64())
        digests = pa.array(
            [hashlib.sha256(shingle_set).digest()[:16] for shingle_set in shingle_sets],
            pa.binary(),
        )
        return pa.StructArray.from_arrays(
            [sizes, digests, to_list_array(prefixes)], ["size", "digest", "prefix"]
        )
