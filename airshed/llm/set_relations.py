"""Executor-side index-level and answer-level skipping for the Jaccard join.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join", 2017.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pyarrow as pa

from airshed.llm.shingles import compute_shingle_sets
from airshed.llm.words import lengths_to_bounds, chunk_texts, concat_ranges

CANDIDATES_SCHEMA = "family bigint, other bigint"
LINKS_SCHEMA = "family bigint, other bigint, set_ids array<bigint>, links array<bigint>"

_MAX_PAIRS_PER_BATCH = 1 << 20


def iter_candidate_pairs(
    size: np.ndarray,
    max_match_size: np.ndarray,
    is_probe: np.ndarray,
    is_indexed: np.ndarray,
):
    """Pair each probe with the indexed entries no larger than it, where both satisfy the other's size bound.

    An entry's ``max_match_size`` is the size of the largest set it can still match from its prefix position,
    and decreases with that position. The index is split into blocks by set size, each ordered by position.
    A probe skips blocks of ineligible sizes, and stops in the others at the first entry whose bound is too small.
    """
    index = np.flatnonzero(is_indexed)
    index = index[np.lexsort([-max_match_size[index], size[index]])]
    starts = np.flatnonzero(np.diff(size[index], prepend=-1))
    block_set_sizes = size[index[starts]]
    stride = max(max_match_size.max(), size.max()) + 1

    probes = np.flatnonzero(is_probe)
    blocks_per_probe = block_set_sizes.searchsorted(
        np.minimum(size, max_match_size)[probes], "right"
    )
    probe = np.repeat(probes, blocks_per_probe)
    block = concat_ranges(0, blocks_per_probe)
    stops = (size * stride - max_match_size)[index].searchsorted(
        block_set_sizes[block] * stride - size[probe], "right"
    )
    return (
        np.repeat(probe, stops - starts[block]),
        index[concat_ranges(starts[block], stops - starts[block])],
    )


def candidate_families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Probe tiles of inverted lists and yield the pairs of families that may contain similar sets."""

    def deduplicate_pairs(pairs: list[np.ndarray]) -> pa.RecordBatch:
        return pa.record_batch(
            list(np.unique(np.sort(np.hstack(pairs), axis=0), axis=1)),
            ["family", "other"],
        )

    pairs, buffer_size = [], 0
    for batch in batches:
        fields = [
            field.to_numpy(zero_copy_only=False)
            for field in batch["entries"].flatten().flatten()
        ]
        for start, stop in pairwise(
            lengths_to_bounds(batch["entries"].value_lengths().to_numpy()).tolist()
        ):
            family, size, max_match_size, previous, is_probe, is_indexed = (
                field[start:stop] for field in fields
            )
            left, right = iter_candidate_pairs(
                size, max_match_size, is_probe, is_indexed
            )
            already_seen = (previous[left] == previous[right]) & (previous[left] != 0)
            is_new = ~already_seen & (
                (size[left] > size[right]) | (family[left] > family[right])
            )
            pairs.append(np.stack([family[left[is_new]], family[right[is_new]]]))
            buffer_size += pairs[-1].shape[1] + 16
            if buffer_size >= _MAX_PAIRS_PER_BATCH:
                yield deduplicate_pairs(pairs)
                pairs, buffer_size = [], 0
    if pairs:
        yield deduplicate_pairs(pairs)


@dataclass(frozen=True)
class DeltaEncodedSets:
    """Sets from one family, stored as deltas from its base set: ``member`` adds (+1) or removes (-1) ``shingle``."""

    base: np.ndarray
    ids: np.ndarray
    copies: np.ndarray
    member: np.ndarray
    shingle: np.ndarray
    sign: np.ndarray

    @classmethod
    def of(cls, base: np.ndarray, members: pa.StructArray) -> DeltaEncodedSets:
        ids, copies, *deltas = members.flatten()
        member = np.concatenate(
            [delta.value_parent_indices().to_numpy() for delta in deltas]
        )
        added, removed = (delta.flatten().to_numpy() for delta in deltas)
        sign = np.repeat([1, -1], [len(added), len(removed)])
        return cls(
            base,
            ids.to_numpy(),
            copies.to_numpy(),
            member,
            np.append(added, removed),
            sign,
        )

    def sizes(self) -> np.ndarray:
        """Return the size of each member's set."""
        return len(self.base) + self._net(self.sign)

    def overlaps(self, other: DeltaEncodedSets) -> np.ndarray:
        """Return the intersection size of every member with every member of ``other``.

        Only the base sets are intersected in full. That result is then adjusted by each member's deltas.
        """
        base_overlaps = _isin_sorted(self.base, other.base).sum() + self._net(
            self.sign * _isin_sorted(self.shingle, other.base)
        )
        overlaps = base_overlaps[:, None] + other._net(
            other.sign * _isin_sorted(other.shingle, self.base)
        )
        changed_in_both = np.intersect1d(self.shingle, other.shingle)
        if not len(changed_in_both):
            return overlaps
        return overlaps + (
            self._changes(changed_in_both) @ other._changes(changed_in_both).T
        ).astype(np.int64)

    def _net(self, signs: np.ndarray) -> np.ndarray:
        return np.bincount(self.member, signs, len(self.ids)).astype(np.int64)

    def _changes(self, shingles: np.ndarray) -> np.ndarray:
        delta_matrix = np.zeros((len(self.ids), len(shingles)), np.float32)
        is_selected = _isin_sorted(self.shingle, shingles)
        delta_matrix[
            self.member[is_selected], shingles.searchsorted(self.shingle[is_selected])
        ] = self.sign[is_selected]
        return delta_matrix


def _isin_sorted(shingles: np.ndarray, sorted_shingles: np.ndarray) -> np.ndarray:
    return (
        sorted_shingles.take(sorted_shingles.searchsorted(shingles), mode="clip")
        == shingles
    )


def linked_packs(
    batches: Iterator[pa.RecordBatch], width: int, threshold: Fraction
) -> Iterator[pa.RecordBatch]:
    """Yield one row per pair of packs with a match: the matching set ids and how many documents each matches."""
    list_type = pa.list_(pa.int64())
    schema = pa.schema(
        {
            "family": pa.int64(),
            "other": pa.int64(),
            "set_ids": list_type,
            "links": list_type,
        }
    )

    def iter_shingle_sets(texts: pa.Array) -> Iterator[np.ndarray]:
        return (
            shingle_set
            for chunk in chunk_texts(texts)
            for shingle_set in compute_shingle_sets(chunk, width)
        )

    for batch in batches:
        rows = []
        columns = [*batch.columns[:-2], *map(iter_shingle_sets, batch.columns[-2:])]
        for (
            family,
            other_family,
            is_same_pack,
            members,
            other_members,
            base,
            other_base,
        ) in zip(*columns, strict=True):
            left = DeltaEncodedSets.of(base, members.values)
            right = DeltaEncodedSets.of(other_base, other_members.values)
            intersection = left.overlaps(right)
            union = left.sizes()[:, None] + right.sizes() - intersection
            is_match = (
                intersection * threshold.denominator >= union * threshold.numerator
            )
            is_match = np.triu(is_match, 1) if is_same_pack.as_py() else is_match
            if is_match.any():
                match_counts = np.append(
                    is_match @ right.copies, left.copies @ is_match
                )
                set_ids = np.append(left.ids, right.ids)[match_counts > 0]
                rows.append(
                    {
                        "family": family,
                        "other": other_family,
                        "set_ids": set_ids,
                        "links": match_counts[match_counts > 0],
                    }
                )
        yield pa.RecordBatch.from_pylist(rows, schema)
