"""Batches of texts as NumPy arrays, for the operators that work inside tasks.

A batch repeats most of its words, so features are computed once per distinct word and looked up.
Ragged data is held flat, with ``bounds``: item ``i`` owns the elements ``bounds[i]:bounds[i + 1]``.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, expr

from airshed.llm.task_memory import release_freed

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
# A text as tasks get it: never null, and always valid UTF-8.
VALID_TEXT_EXPR = "coalesce(make_valid_utf8(text), '')"

_CHUNK_BYTES = 4 << 20


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Well-mixed 64-bit hashes of integers, by the SplitMix64 finaliser and its constants."""
    mixed = values.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def hash_to_bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Array indices below ``buckets`` for 64-bit hashes."""
    return (hashes % np.uint64(buckets)).astype(np.intp)


def lengths_to_bounds(lengths: np.ndarray) -> np.ndarray:
    """The bounds of consecutive items with these lengths."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def bounds_to_parent_indices(bounds: np.ndarray) -> np.ndarray:
    """The item that each element belongs to."""
    return np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """``start, start + 1, ...`` for each start and length, concatenated."""
    bounds = lengths_to_bounds(lengths)
    return np.arange(bounds[-1]) + np.repeat(starts - bounds[:-1], lengths)


def build_struct_lists(
    bounds: np.ndarray, **fields: np.ndarray | pa.Array
) -> pa.ListArray:
    """One list of structs per item."""
    return pa.ListArray.from_arrays(
        bounds, pa.StructArray.from_arrays(list(fields.values()), list(fields))
    )


@dataclass(frozen=True)
class WordCodePoints:
    """The code points of some words."""

    points: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, words: pa.Array) -> WordCodePoints:
        joined = pc.binary_join(pa.ListArray.from_arrays([0, len(words)], words), "")[
            0
        ].as_py()
        return cls(
            np.frombuffer(joined.encode("utf-32-le"), "<u4"),
            lengths_to_bounds(pc.utf8_length(words).to_numpy()),
        )

    @property
    def characters(self) -> np.ndarray:
        """The code points as one-character strings, for the tests in ``numpy.strings``."""
        return self.points.view("<U1")

    def only(self, kept: np.ndarray) -> WordCodePoints:
        """The same words with only some of their characters."""
        return WordCodePoints(self.points[kept], lengths_to_bounds(kept)[self.bounds])

    def hashes(self, *prefixes: int) -> np.ndarray:
        """A row of hashes of the whole words, then a row for each length of prefix.

        A prefix hashes differently from the word that consists of just that prefix.
        """
        starts, ends = self.bounds[:-1], self.bounds[1:]
        running = np.zeros(len(self.points) + 1, np.uint64)
        np.cumsum(
            splitmix64(concat_ranges(0, ends - starts) << 21 | self.points),
            out=running[1:],
        )
        stops = np.stack(
            [ends, *(np.minimum(starts + length, ends) for length in prefixes)]
        )
        kinds = 2 * np.arange(len(stops))[:, None] + (stops < ends)
        return splitmix64(running[stops] - running[starts] + kinds.astype(np.uint64))


@dataclass(frozen=True)
class TokenizedTexts:
    """The :data:`WORD` matches of some texts, as ``codes`` into their distinct words."""

    vocabulary: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> TokenizedTexts:
        trimmed = pc.ascii_trim_whitespace(texts)
        split = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        encoded = split.flatten().dictionary_encode()
        counts = pc.list_value_length(split).fill_null(0).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy().astype(np.intp),
            lengths_to_bounds(counts),
        )

    def followed(self) -> np.ndarray:
        """The positions of the words that are not the last of their text."""
        inside = np.ones(len(self.codes) + 1, bool)
        inside[self.bounds] = False
        return np.flatnonzero(inside[1:])


def word_offsets(text: str) -> np.ndarray:
    """The start and end, in characters, of each word of one text."""
    return np.array(
        [match.span() for match in re.finditer(WORD_PATTERN, text)], np.int64
    ).reshape(-1, 2)


def chunk_texts(texts: pa.Array, size: int = _CHUNK_BYTES) -> Iterator[pa.Array]:
    """Consecutive runs of whole texts of about ``size`` bytes, which bounds a task's working memory."""
    run = lengths_to_bounds(pc.binary_length(texts).to_numpy())[:-1] // size
    for start, stop in pairwise([0, *np.flatnonzero(np.diff(run)) + 1, len(texts)]):
        yield texts[start:stop].cast(pa.string())


def over_texts(
    compute: Callable[[pa.Array], pa.Array],
    returns: str,
    size: int = _CHUNK_BYTES,
    column: str = VALID_TEXT_EXPR,
) -> Column:
    """A column that holds ``compute`` of a text column, applied piece by piece."""

    def in_pieces(texts: pa.Array) -> pa.Array:
        computed = pa.concat_arrays(
            [compute(piece) for piece in chunk_texts(texts, size)]
        )
        release_freed()
        return computed

    return arrow_udf(in_pieces, returns)(expr(column))
