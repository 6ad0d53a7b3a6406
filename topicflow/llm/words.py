"""Tokenize batches of text into lowercase words without allocating a Python object per word."""

from __future__ import annotations

import sys
from functools import cache

import numpy as np
import pyarrow as pa
import regex

from topicflow.llm.arrays import SpanHashes, counts_to_offsets

LETTERS = r"\p{L}\p{M}"
LETTERS_AND_DIGITS = r"\p{L}\p{M}\p{N}"


@cache
def character_table(members: str) -> np.ndarray:
    """Build a boolean lookup table, indexed by code point, for membership in a regex character class."""
    table = np.zeros(sys.maxunicode + 1, bool)
    all_chars = (
        np.arange(len(table), dtype="<u4")
        .tobytes()
        .decode("utf-32-le", "surrogatepass")
    )
    for match in regex.finditer(f"[{members}]+", all_chars):
        table[match.start() : match.end()] = True
    return table


def to_lowercase_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of the lowercased, space-terminated texts, and the text offsets."""
    lowered = [text.lower() + " " for text in texts.to_pylist()]
    return np.frombuffer(
        "".join(lowered).encode("utf-32-le"), "<u4"
    ), counts_to_offsets([len(text) for text in lowered])


class Words:
    """The alphanumeric tokens in a batch of texts. ``counts`` holds the number of tokens per text."""

    def __init__(self, texts: pa.Array) -> None:
        code_points, text_offsets = to_lowercase_code_points(texts)
        word_boundaries = np.flatnonzero(
            np.diff(
                character_table(LETTERS_AND_DIGITS).take(code_points), prepend=False
            )
        )
        self._starts = word_boundaries[::2].copy()
        self._spans = SpanHashes(code_points)
        self.lengths = word_boundaries[1::2] - self._starts
        self.borders = np.searchsorted(self._starts, text_offsets)
        self.counts = np.diff(self.borders)

    def hashes(self) -> np.ndarray:
        return self._spans.of(self._starts, self._starts + self.lengths)

    def stem_hashes(self, prefix_length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and prefix hashes of words with at least ``prefix_length`` characters."""
        word_indices = np.flatnonzero(self.lengths >= prefix_length)
        starts = self._starts[word_indices]
        return word_indices, ~self._spans.of(starts, starts + prefix_length)
