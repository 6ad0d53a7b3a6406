"""Document fingerprinting using locally consistent parsing.

A text's bytes are grouped into short phrases, each phrase is hashed, and the hashes ("names") are grouped
recursively until one remains. Phrase boundaries come from deterministic coin tossing (Cole and Vishkin,
1986), which depends on only a few neighbours. A passage therefore parses identically at any position,
except near its ends, and texts that contain it share the hashes of its interior phrases at every level.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.llm.arrays import (
    GOLDEN_GAMMA,
    SpanHashes,
    counts_to_offsets,
    distinct_per_segment,
    mix64,
)
from topicflow.llm.batches import (
    flatten_bytes,
    to_list_array,
    sanitize_text,
    with_arrow_columns,
)
from topicflow.llm.frames import column

SKETCH_SIZE = 64
# Shorter phrases are syllables and common words, which also match across unrelated texts.
MIN_PHRASE_BYTES = 8

_BYTE_HASHES = mix64(np.arange(1, 257, dtype=np.uint64) * GOLDEN_GAMMA)
# Four rounds reduce 64-bit hashes to labels in the range 0 to 5.
_COIN_TOSS_ROUNDS = 4


class ParseLevel(NamedTuple):
    """One parse tree level for a batch of texts: ``counts[i]`` consecutive phrases belong to text ``texts[i]``."""

    texts: np.ndarray
    counts: np.ndarray
    names: np.ndarray
    sizes: np.ndarray


def with_fingerprints(
    df: DataFrame, columns: Mapping[str, str] | None = None
) -> DataFrame:
    """Add a fingerprint of each full text. ``columns`` maps output to input columns (default ``fingerprint: text``).

    The format is ``<root>:<sketch>``. The root is the hash of the full text, and the sketch contains the
    ``SKETCH_SIZE`` smallest hashes among the root and all phrases of at least ``MIN_PHRASE_BYTES``. It depends
    only on the text, so duplicate rows get the same fingerprint. Null text is treated as empty, which has
    root 0. Empty input returns an empty DataFrame. Requires no shuffle.
    """
    columns = columns or {"fingerprint": "text"}
    output_ddl = ", ".join(f"`{name}` string" for name in columns)
    inputs = [sanitize_text(name) for name in columns.values()]
    return with_arrow_columns(
        df,
        inputs,
        lambda *text_arrays: [_compute_fingerprints(texts) for texts in text_arrays],
        output_ddl,
        2**17,
    )


def fingerprint_similarity(left: Column, right: Column) -> Column:
    """Estimate the Jaccard similarity (0 to 1) of two fingerprints' phrase sets. Return null if either is null.

    The smallest hashes in the union of the sketches are a random sample of the phrases in either text.
    """
    left_sketch, right_sketch = (
        F.split(F.substring_index(fingerprint, ":", -1), "-")
        for fingerprint in (left, right)
    )
    sample = F.slice(
        F.sort_array(F.array_union(left_sketch, right_sketch)), 1, SKETCH_SIZE
    )
    n_sampled = F.least(
        F.array_size(F.array_union(left_sketch, right_sketch)), F.lit(SKETCH_SIZE)
    )
    return (
        F.array_size(
            F.array_intersect(sample, F.array_intersect(left_sketch, right_sketch))
        )
        / n_sampled
    )


def extract_phrases(
    docs: DataFrame, min_bytes: int = 64, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Return one row per phrase of at least ``min_bytes``.

    The columns are ``doc_id``, ``level``, ``start`` and ``length`` (both in bytes), and ``name`` (the phrase hash).
    Matching hashes identify duplicate passages within and across documents. Null and short texts produce no rows.
    """

    def list_phrases(texts: pa.Array) -> list[pa.Array]:
        phrases_by_level = [np.zeros((5, 0), np.int64)]
        for level_no, level in enumerate(_parse(texts), start=1):
            starts = counts_to_offsets(level.sizes)[:-1]
            starts -= np.repeat(
                starts[counts_to_offsets(level.counts)[:-1]], level.counts
            )
            fields = (
                np.repeat(level.texts, level.counts),
                np.full_like(starts, level_no),
                starts,
                level.sizes,
            )
            phrases_by_level.append(
                np.stack([*fields, level.names.view(np.int64)])[
                    :, level.sizes >= min_bytes
                ]
            )
        phrases = np.concatenate(phrases_by_level, axis=1)
        text_idx, *fields = phrases[:, np.argsort(phrases[0], kind="stable")]
        entries = pa.StructArray.from_arrays(
            fields, ["level", "start", "length", "name"]
        )
        return [
            to_list_array(entries, np.searchsorted(text_idx, np.arange(len(texts) + 1)))
        ]

    texts_df = docs.select(
        column(id_col).alias("doc_id"), column(text_col).alias("content")
    )
    output_ddl = (
        "content array<struct<level: int, start: bigint, length: bigint, name: bigint>>"
    )
    return with_arrow_columns(
        texts_df, [sanitize_text("content")], list_phrases, output_ddl
    ).selectExpr("doc_id", "inline(content)")


def _compute_fingerprints(texts: pa.Array) -> list[str]:
    roots = np.zeros(len(texts), np.uint64)
    text_idx = [np.arange(len(texts))]
    hashes = [roots]
    for level in _parse(texts):
        roots[level.texts] = level.names[counts_to_offsets(level.counts)[:-1]]
        eligible_idx = np.flatnonzero(level.sizes >= MIN_PHRASE_BYTES)
        text_idx.append(np.repeat(level.texts, level.counts)[eligible_idx])
        hashes.append(level.names[eligible_idx])
    truncated_hashes, offsets = distinct_per_segment(
        np.concatenate(text_idx), np.concatenate(hashes) >> np.uint64(32), len(texts)
    )
    truncated_hashes = truncated_hashes.astype(">u4")
    sketches = (
        truncated_hashes[start:end][:SKETCH_SIZE].tobytes().hex("-", 4)
        for start, end in pairwise(offsets)
    )
    return [
        f"{root:016x}:{sketch}"
        for root, sketch in zip(roots.tolist(), sketches, strict=True)
    ]


def _parse(texts: pa.Array) -> Iterator[ParseLevel]:
    """Yield parse tree levels bottom-up. Each text is included until it is reduced to a single phrase."""
    data, offsets = flatten_bytes(texts)
    non_empty_idx = np.flatnonzero(np.diff(offsets))
    level = ParseLevel(
        non_empty_idx,
        np.diff(offsets)[non_empty_idx],
        _BYTE_HASHES.take(data),
        np.ones(len(data), np.int64),
    )
    while len(level.texts):
        level = _next_level(level)
        yield level
        if not (is_active := level.counts > 1).all():
            phrase_mask = np.repeat(is_active, level.counts)
            level = ParseLevel(
                level.texts[is_active],
                level.counts[is_active],
                level.names[phrase_mask],
                level.sizes[phrase_mask],
            )


def _next_level(level: ParseLevel) -> ParseLevel:
    """Collapse each run of equal hashes into one hash so that neighbours differ, then group the runs into phrases."""
    text_offsets = counts_to_offsets(level.counts)
    is_run_start = np.ones(len(level.names) + 1, bool)
    np.not_equal(level.names[1:], level.names[:-1], out=is_run_start[1:-1])
    is_run_start[text_offsets] = True
    run_offsets = np.flatnonzero(is_run_start)
    run_hashes = level.names[run_offsets[:-1]]
    run_lengths = np.diff(run_offsets)
    repeated_idx = np.flatnonzero(run_lengths > 1)
    run_hashes[repeated_idx] = mix64(
        run_hashes[repeated_idx]
        + run_lengths[repeated_idx].astype(np.uint64) * GOLDEN_GAMMA
    )

    text_offsets = np.searchsorted(run_offsets, text_offsets)
    phrase_offsets = _find_phrase_offsets(run_hashes, text_offsets)
    counts = np.diff(np.searchsorted(phrase_offsets, text_offsets))
    sizes = np.diff(counts_to_offsets(level.sizes)[run_offsets[phrase_offsets]])
    return ParseLevel(
        level.texts,
        counts,
        SpanHashes(run_hashes).of(phrase_offsets[:-1], phrase_offsets[1:]),
        sizes,
    )


def _find_phrase_offsets(hashes: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return phrase offsets, with a boundary at the start of each text and at each local maximum of the labels.

    Each coin-tossing round replaces a label with the index and value of the lowest bit that differs from
    its left neighbour. Adjacent labels stay distinct, so once six labels remain, local maxima are
    two to ten positions apart. The first label of each text always uses bit 0.
    """
    labels, text_starts = hashes, text_offsets[:-1]
    for _ in range(_COIN_TOSS_ROUNDS):
        diff_bits = labels ^ np.roll(labels, 1)
        diff_bits[text_starts] = 1
        lowest_bit = diff_bits & -diff_bits
        labels = 2 * np.bitwise_count(lowest_bit - 1) + (labels & lowest_bit != 0)
    is_boundary = np.zeros(len(hashes) + 1, bool)
    is_boundary[1:-2] = (labels[1:-1] > labels[:-2]) & (labels[1:-1] > labels[2:])
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)
