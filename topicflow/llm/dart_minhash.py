"""Weighted word shingles and their DartMinHash signatures (Christiani, 2020).

Each shingle seeds a unit-rate Poisson process of points ("darts") in the weight-rank plane. A dart
hits a text if it lies below the text's weight for that shingle. Each dart also hashes to a signature
coordinate, which keeps its lowest-ranked hit. The probability that two texts match in a coordinate
equals their weighted Jaccard similarity. Only about the first k log k hits are generated, so a length-k
signature of n shingles costs O(n + k log k), compared with O(nk) for standard MinHash.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import xxhash

from topicflow.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHashes,
    counts_to_offsets,
    mix64,
    segment_ids,
    ranges,
)
from topicflow.llm.words import Words

# Shingles are packed into 64 bits: the hash in the high 48, and the weight in units of 1/1024 in the low 16.
_WEIGHT_BITS = np.uint64(16)
_HASH_BITS = np.uint64(48)
_WEIGHT_UNITS = 1024
# Poisson(1) CDF scaled to uint64, for inverse transform sampling of an area's dart count from its hash.
_POISSON_CDF = (
    np.cumsum([1 / math.e / math.factorial(n) for n in range(15)]) * 2.0**64
).astype(np.uint64)


def weighted_shingles(
    texts: pa.Array, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct shingles of up to 65,536 texts, weighted by 1 + ln(count), and the per-text offsets.

    A text with fewer than ``shingle_size`` words produces one shingle. A text with no words is hashed
    whole, so it matches only identical texts.
    """
    words = Words(texts)
    counts = (words.counts - shingle_size + 1).clip(1)
    text_idx = segment_ids(counts)
    starts = ranges(words.borders[:-1], counts)
    hashes = SpanHashes(words.hashes()).of(
        starts, starts + words.counts.clip(max=shingle_size)[text_idx]
    )
    no_words_idx = np.flatnonzero(words.counts == 0)
    fallback_hashes = [
        xxhash.xxh64_intdigest(text.encode())
        for text in texts.take(no_words_idx).to_pylist()
    ]
    hashes[counts_to_offsets(counts)[no_words_idx]] = np.array(
        fallback_hashes, np.uint64
    )

    keys, frequencies = np.unique(
        (text_idx.astype(np.uint64) << _HASH_BITS) | (hashes >> _WEIGHT_BITS),
        return_counts=True,
    )
    weights = np.rint(_WEIGHT_UNITS * (1 + np.log(frequencies))).astype(np.uint64)
    offsets = np.searchsorted(
        keys >> _HASH_BITS, np.arange(len(texts) + 1, dtype=np.uint64)
    )
    return (keys << _WEIGHT_BITS) | weights, offsets


def unpack(shingles: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unpack shingles into hashes and weights."""
    return shingles >> _WEIGHT_BITS, shingles.astype(np.uint16) / _WEIGHT_UNITS


def dart_minhash(
    elements: np.ndarray, weights: np.ndarray, offsets: np.ndarray, n_coordinates: int
) -> np.ndarray:
    """Compute a signature of 16-bit coordinates for each weighted set. Sets must be non-empty and weights positive.

    The weight axis is split into regions [0, 1), [1, 2), [2, 4) and so on, and each region is split along the
    rank axis into unit areas. If any coordinate has no hit, the set is retried with double the rank limit.
    """
    n_sets = len(offsets) - 1
    set_idx = segment_ids(np.diff(offsets))
    rank_limits = (
        n_coordinates
        * (math.log(n_coordinates) + 2)
        / np.bincount(set_idx, weights, n_sets)
    )

    n_regions = 1 + np.ceil(np.log2(weights)).clip(0).astype(np.int64)
    element_idx = segment_ids(n_regions)
    local_region_idx = ranges(0, n_regions)
    widths = np.exp2((local_region_idx - 1).clip(0))
    coverage = weights[element_idx] / widths - (local_region_idx > 0)
    seeds = _nth_hash(elements[element_idx], local_region_idx)
    set_idx = set_idx[element_idx]

    min_ranks = np.full((n_sets, n_coordinates), np.inf)
    is_active = np.ones(n_sets, bool)
    while is_active.any():
        n_areas = np.ceil((rank_limits * is_active)[set_idx] * widths).astype(np.int64)
        region_idx = segment_ids(n_areas)
        rank_idx = ranges(0, n_areas)
        area_seeds = _nth_hash(seeds[region_idx], rank_idx)
        n_darts = np.searchsorted(_POISSON_CDF, area_seeds)
        area_idx = segment_ids(n_darts)
        darts = _nth_hash(area_seeds[area_idx], ranges(0, n_darts))
        region_idx = region_idx[area_idx]

        ranks = (
            rank_idx[area_idx] + (darts >> np.uint64(32)).astype(np.uint32) / 2**32
        ) / widths[region_idx]
        ranks[
            (darts >> np.uint64(16)).astype(np.uint16) / 2**16 >= coverage[region_idx]
        ] = np.inf
        coordinates = darts.astype(np.uint16).astype(np.int64) * n_coordinates >> 16
        np.minimum.at(
            min_ranks.reshape(-1),
            set_idx[region_idx] * n_coordinates + coordinates,
            ranks,
        )
        is_active = min_ranks.max(axis=1) >= rank_limits
        rank_limits *= 1 + is_active
    return mix64(min_ranks.view(np.uint64)).astype("<u2")


def _nth_hash(seeds: np.ndarray, indices: np.ndarray) -> np.ndarray:
    return mix64(seeds + (indices + 1).view(np.uint64) * GOLDEN_GAMMA)
