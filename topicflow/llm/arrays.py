"""Vectorised hashing and indexing for many short segments concatenated in one flat array."""

from __future__ import annotations

from functools import lru_cache

import numpy as np

GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mixing function on unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def segment_ids(counts: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(counts)), counts)


def ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def distinct_per_segment(
    segment_idx: np.ndarray, values: np.ndarray, n_segments: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each segment's distinct 32-bit values in ascending order, and the segment offsets."""
    keys = np.sort((segment_idx.astype(np.uint64) << np.uint64(32)) | values)
    keys = np.concatenate([keys[:1], keys[1:][keys[1:] != keys[:-1]]])
    return keys.astype(np.uint32), np.searchsorted(
        keys, np.arange(n_segments + 1, dtype=np.uint64) << np.uint64(32)
    )


class SpanHashes:
    """Position-independent 64-bit polynomial rolling hashes for arbitrary spans of a sequence."""

    def __init__(self, values: np.ndarray) -> None:
        powers, self._inverse_powers = _powers(max(20, len(values).bit_length()))
        self._sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[: len(values)], out=self._sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix64(
            (self._sums[ends] - self._sums[starts]) * self._inverse_powers[starts]
        )


@lru_cache(maxsize=1)
def _powers(bits: int) -> tuple[np.ndarray, ...]:
    """Return the powers of an odd base and of its modular inverse, modulo 2^64."""
    return tuple(
        np.cumprod(np.full(2**bits, base, np.uint64))
        for base in (GOLDEN_GAMMA, pow(int(GOLDEN_GAMMA), -1, 2**64))
    )
