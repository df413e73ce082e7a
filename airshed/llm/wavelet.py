"""A wavelet matrix (Claude et al., 2015) that stores a token sequence as bit planes with rank and select.

Tokens are assigned codes in descending frequency order. Each plane holds one bit of those codes, and
the sequence is stably sorted by that bit before the next plane. The high-order planes are mostly zeros.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from airshed.llm.words import lengths_to_bounds

# The rank directory stores one count per eight 64-bit words, an eighth of the plane's size.
_BLOCK_WORDS = 8
_BLOCK_BITS = 64 * _BLOCK_WORDS
# Full scans process the sequence in chunks that fit in the CPU cache.
_CHUNK_SIZE = 1 << 16


def count_plane_words(length: int) -> int:
    """Return a plane's size in 64-bit words, padded to whole blocks with room for a rank query at ``length``."""
    return (length // _BLOCK_BITS + 1) * _BLOCK_WORDS


def _split_into_chunks(values: np.ndarray, size: int = _CHUNK_SIZE) -> list[np.ndarray]:
    return [
        values[start : start + size] for start in range(0, max(len(values), 1), size)
    ]


def _chunked_take(table: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Return ``table[indices]`` without making a full copy of the indices or the result."""
    result = np.empty(len(indices), table.dtype)
    for index_chunk, result_chunk in zip(
        _split_into_chunks(indices), _split_into_chunks(result), strict=True
    ):
        table.take(index_chunk, out=result_chunk)
    return result


class BitPlane:
    """A bit vector with constant-time rank and logarithmic-time select."""

    def __init__(self, words: np.ndarray, length: int):
        self.blocks = words.reshape(-1, _BLOCK_WORDS)
        self.length = length
        self._ones_before = lengths_to_bounds(np.bitwise_count(self.blocks).sum(axis=1))
        self.zeros = length - int(self._ones_before[-1])

    @classmethod
    def of(cls, bits: np.ndarray) -> BitPlane:
        packed = np.packbits(bits, bitorder="little")
        return cls(
            np.pad(packed, (0, 8 * count_plane_words(len(bits)) - len(packed))).view(
                "<u8"
            ),
            len(bits),
        )

    def bits(self) -> np.ndarray:
        """Unpack the plane into a boolean array."""
        return np.unpackbits(
            self.blocks.view(np.uint8), count=self.length, bitorder="little"
        ).view(bool)

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bits at the given positions."""
        return (
            self.blocks.view(np.uint8).reshape(-1)[positions >> 3] >> (positions & 7)
            & 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        block, offset = np.divmod(positions, _BLOCK_BITS)
        prefix_lengths = np.clip(
            offset[:, None] - 64 * np.arange(_BLOCK_WORDS), 0, 64
        ).astype(np.uint64)
        words = self.blocks[block]
        popcounts = np.bitwise_count(words) - np.bitwise_count(words >> prefix_lengths)
        return self._ones_before[block] + popcounts.sum(axis=1, dtype=np.int64)

    def select(self, bit: int, ranks: np.ndarray) -> np.ndarray:
        """Return the position of the k-th occurrence of ``bit`` for each zero-based k in ``ranks``."""
        block_ranks = (
            self._ones_before
            if bit
            else np.arange(len(self._ones_before)) * _BLOCK_BITS - self._ones_before
        )
        positions = []
        for rank_chunk in _split_into_chunks(ranks, 1 << 11):
            block = block_ranks.searchsorted(rank_chunk, "right") - 1
            matches = (
                np.unpackbits(
                    self.blocks[block].view(np.uint8), axis=1, bitorder="little"
                )
                == bit
            )
            before_target = (
                matches.cumsum(axis=1, dtype=np.int16)
                <= (rank_chunk - block_ranks[block])[:, None]
            )
            positions.append(block * _BLOCK_BITS + before_target.sum(axis=1))
        return np.concatenate(positions)

    def descend(self, bits: np.ndarray | int, positions: np.ndarray) -> np.ndarray:
        """Map positions with the given bit values to their positions in the next plane."""
        ranks = self.rank(positions)
        return np.where(bits, self.zeros + ranks, positions - ranks)


@dataclass(frozen=True)
class WaveletMatrix:
    """A sequence of ``length`` tokens over the alphabet ``symbols``. ``planes`` start at the most significant bit."""

    length: int
    symbols: np.ndarray
    planes: list[BitPlane]

    @classmethod
    def of(cls, tokens: np.ndarray) -> WaveletMatrix:
        counts = np.zeros(int(tokens.max(initial=0)) + 1, np.int64)
        for chunk in _split_into_chunks(tokens, 16 * _CHUNK_SIZE):
            counts += np.bincount(chunk, minlength=len(counts))
        symbols = np.argsort(-counts, kind="stable")[: np.count_nonzero(counts)]
        token_to_code = np.zeros(len(counts), np.min_scalar_type(len(symbols)))
        token_to_code[symbols] = np.arange(len(symbols))

        codes = _chunked_take(token_to_code, tokens)
        planes = []
        bits = np.empty(len(tokens), bool)
        for level in reversed(range(max(len(symbols) - 1, 0).bit_length())):
            # Stable partition: codes with a 0 bit are compacted in place, so only those with a 1 bit are buffered.
            ones, write_offset = [], 0
            for chunk, bit_chunk in zip(
                _split_into_chunks(codes), _split_into_chunks(bits), strict=True
            ):
                np.not_equal(chunk & (1 << level), 0, out=bit_chunk)
                ones.append(chunk.compress(bit_chunk))
                zeros = chunk.compress(~bit_chunk)
                codes[write_offset : write_offset + len(zeros)] = zeros
                write_offset += len(zeros)
            np.concatenate(ones, out=codes[write_offset:])
            planes.append(BitPlane.of(bits))
        return cls(len(tokens), symbols.astype("<u4"), planes)

    def tokens(self) -> np.ndarray:
        """Decode the full sequence by inverting the sorts from the last plane to the first."""
        return _chunked_take(self.symbols, self._numbers())

    def _numbers(self) -> np.ndarray:
        codes = np.zeros(self.length, np.min_scalar_type(len(self.symbols)))
        restored = np.empty_like(codes)
        for level, plane in enumerate(reversed(self.planes)):
            codes[plane.zeros :] |= 1 << level
            cursors = [0, plane.zeros]
            for chunk, bits in zip(
                _split_into_chunks(restored),
                _split_into_chunks(plane.bits()),
                strict=True,
            ):
                for bit, indices in enumerate(
                    [np.flatnonzero(~bits), np.flatnonzero(bits)]
                ):
                    chunk[indices] = codes[cursors[bit] : cursors[bit] + len(indices)]
                    cursors[bit] += len(indices)
            codes, restored = restored, codes
        return codes

    def access(self, positions: np.ndarray) -> np.ndarray:
        """Return the tokens at the given positions without decoding the full sequence."""
        codes = np.zeros(len(positions), np.int64)
        for plane in self.planes:
            bits = plane.at(positions)
            codes = codes << 1 | bits
            positions = plane.descend(bits, positions)
        return self.symbols[codes]

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """Count the occurrences of a token in ``[start, stop)``."""
        range_start, range_stop = self._sorted_range(
            token, start, self.length if stop is None else stop
        )
        return int(range_stop - range_start)

    def locate(self, token: int) -> np.ndarray:
        """Return all positions of a token in ascending order."""
        positions = np.arange(*self._sorted_range(token, 0, self.length))
        for plane in reversed(self.planes if len(positions) else []):
            bit = int(positions[0] >= plane.zeros)
            positions = plane.select(bit, positions - bit * plane.zeros)
        return positions

    def _sorted_range(self, token: int, start: int, stop: int) -> np.ndarray:
        """Map a token's occurrences in ``[start, stop)`` to their range after the last plane's sort."""
        [matching_codes] = np.nonzero(self.symbols == token)
        if not len(matching_codes):
            return np.zeros(2, np.int64)
        bounds = np.array([start, stop])
        for level, plane in zip(
            reversed(range(len(self.planes))), self.planes, strict=True
        ):
            bounds = plane.descend(matching_codes[0] >> level & 1, bounds)
        return bounds
