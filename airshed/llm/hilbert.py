"""Compute sort keys for vectors on multiple randomly projected and shifted Hilbert curves."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Ten axes of six bits each give a 60-bit key, which fits in a Spark bigint.
_AXES, _BITS = 10, 6


def hilbert_index(cells: np.ndarray, bits: int) -> np.ndarray:
    """Return the Hilbert index of each grid cell, given one row of coordinates per axis (Skilling, 2004)."""
    axes = cells.copy()
    for level in range(bits - 1, 0, -1):
        low_mask = (1 << level) - 1
        for axis in axes:
            high_bit = axis >> level & 1
            swap_mask = ((axes[0] ^ axis) & low_mask) * (1 - high_bit)
            axes[0] ^= high_bit * low_mask | swap_mask
            axis ^= swap_mask

    index = np.zeros(axes.shape[1:], np.int64)
    for level in reversed(range(bits)):
        for axis in axes:
            index = index << 1 | (index ^ axis >> level) & 1
    return index


def as_matrix(embeddings: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert embeddings to a float64 matrix with one row per embedding, zero-padded to ``width``."""
    matrix = np.zeros((len(embeddings), width))
    value_mask = np.arange(width) < pc.list_value_length(embeddings).to_numpy()[:, None]
    matrix[value_mask] = pc.list_flatten(embeddings).to_numpy()
    return matrix


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return scaled / np.linalg.norm(scaled, axis=1, keepdims=True)


@dataclass(frozen=True)
class HilbertCurves:
    """A set of Hilbert curves, each defined by a projection of unit vectors onto its axes and a shift per axis."""

    centre: np.ndarray
    projection: np.ndarray
    shifts: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, num_curves: int, seed: int) -> HilbertCurves:
        """Generate random curves, centred and scaled so that the sample is spread across their grids."""
        rng = np.random.default_rng(seed)
        unit_vectors = _normalize_vectors(sample)
        width = sample.shape[1]
        bases = (
            np.linalg.qr(rng.normal(size=(max(width, _AXES), _AXES)))[0][:width]
            for _ in range(num_curves)
        )
        projection = np.hstack(list(bases))
        std = (unit_vectors @ projection).std(axis=0) + 1e-9
        return cls(
            unit_vectors.mean(axis=0),
            projection / std,
            rng.uniform(0.25, 0.75, num_curves * _AXES),
        )

    def first(self, count: int) -> HilbertCurves:
        """Return the first ``count`` curves."""
        return HilbertCurves(
            self.centre,
            self.projection[:, : count * _AXES],
            self.shifts[: count * _AXES],
        )

    def keys(self, embeddings: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Return the Hilbert keys as a matrix with one row per embedding and one column per curve."""
        vectors = as_matrix(embeddings, len(self.centre))
        uniform_coords = 0.5 + 0.5 * np.tanh(
            0.8 * (_normalize_vectors(vectors) - self.centre) @ self.projection
        )
        cells = ((uniform_coords + self.shifts) * (1 << _BITS - 1)).astype(np.uint8)
        return hilbert_index(
            cells.reshape(len(vectors), len(self.shifts) // _AXES, _AXES).transpose(
                2, 0, 1
            ),
            _BITS,
        )
