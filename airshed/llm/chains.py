"""Viterbi and forward-backward algorithms, vectorized over batches of word sequences."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from airshed.llm.words import lengths_to_bounds, concat_ranges


def _pack_sequences(bounds: np.ndarray) -> tuple[np.ndarray, list[int]]:
    """Pack sequences in time-major order, longest first, so that one array operation advances all of them.

    Returns the packed index of each element and the start offset of each time step.
    """
    lengths = np.diff(bounds)
    length_ranks = np.argsort(np.argsort(-lengths, kind="stable"))
    step_offsets = lengths_to_bounds(
        len(lengths) - np.cumsum(np.bincount(lengths, minlength=1))[:-1]
    )
    return (
        step_offsets[concat_ranges(0, lengths)] + np.repeat(length_ranks, lengths),
        step_offsets.tolist(),
    )


def _iter_step_slices(
    step_offsets: list[int], direction: int = 1
) -> Iterator[tuple[slice, slice]]:
    """Yield packed slices for each pair of consecutive time steps, covering the sequences present in both."""
    for step in range(len(step_offsets) - 2)[::direction]:
        prev_start, curr_start, curr_end = step_offsets[step : step + 3]
        yield slice(prev_start, prev_start + curr_end - curr_start), slice(
            curr_start, curr_end
        )


def viterbi_decode(
    scores: np.ndarray, codes: np.ndarray, bounds: np.ndarray, penalty: float
) -> np.ndarray:
    """Return the per-word states that maximise the sum of ``scores[state, code]`` minus ``penalty`` per state change."""
    packed_indices, step_offsets = _pack_sequences(bounds)
    packed_codes = np.empty_like(codes)
    packed_codes[packed_indices] = codes
    trellis = scores.take(packed_codes, axis=1)
    for prev, curr in _iter_step_slices(step_offsets):
        prev_scores = trellis[:, prev]
        trellis[:, curr] += np.maximum(
            prev_scores - np.maximum.reduce(prev_scores), -penalty
        )

    path = trellis.argmax(axis=0)
    columns = np.arange(len(codes))
    keep_state = trellis >= trellis.max(axis=0) - penalty
    for prev, curr in _iter_step_slices(step_offsets, -1):
        np.copyto(path[prev], path[curr], where=keep_state[path[curr], columns[prev]])
    return path[packed_indices]


def compute_marginals(
    scores: np.ndarray, bounds: np.ndarray, coupling: float
) -> tuple[np.ndarray, float]:
    """Return each word's marginal probability of being tagged, and the expected number of adjacent tagged pairs.

    The log-weight of a tag sequence is the sum of ``scores`` over its tagged words plus ``coupling`` per
    adjacent tagged pair.
    """
    packed_indices, step_offsets = _pack_sequences(bounds)
    unary = np.empty(len(scores))
    pairwise = np.exp(coupling)
    unary[packed_indices] = np.exp(np.clip(scores, -50, 50))

    def compute_message(odds: np.ndarray) -> np.ndarray:
        return pairwise + (1 - pairwise) / (1 + odds)

    forward, backward = unary.copy(), unary.copy()
    prev_forward = np.zeros_like(unary)
    for prev, curr in _iter_step_slices(step_offsets):
        prev_forward[curr] = forward[prev]
        forward[curr] *= compute_message(forward[prev])
    for prev, curr in _iter_step_slices(step_offsets, -1):
        backward[prev] *= compute_message(backward[curr])

    odds = forward * backward / unary
    pair_weight = prev_forward * backward * pairwise
    return (odds / (1 + odds))[packed_indices], float(
        np.sum(pair_weight / (1 + prev_forward + backward + pair_weight))
    )
