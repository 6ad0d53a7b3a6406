"""Tokenise batches of texts with the ``tokenizers`` library, using a cache to encode each distinct word only once."""

from __future__ import annotations

import os
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from topicflow.llm.arrays import counts_to_offsets, ranges
from topicflow.llm.batches import to_binary_array, flatten_bytes

_WORDS_PER_CALL = 256


def get_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / name


def _build_split_table() -> np.ndarray:
    """Build a lookup table of the adjacent byte pairs that GPT-2 and CLIP style tokenisers always split.

    They split before a space adjacent to a visible ASCII character, and between an ASCII letter and a
    punctuation mark. Their regexes have no lookbehind, so the two sides can be tokenised independently.
    """
    visible, space = slice(0x21, 0x7F), ord(" ")
    letters = [code for code in range(128) if chr(code).isalpha()]
    table = np.zeros((256, 256), bool)
    table[visible, space] = True
    table[np.ix_(letters, list(b".,;:!?"))] = True
    return table.ravel()


_SPLIT_TABLE = _build_split_table()


class CachedTokenizer:
    """Tokeniser wrapper that reproduces full-text encodings from cached per-word token ids.

    The tokeniser must split at the boundaries defined by ``_build_split_table``. Special token strings are
    encoded as plain text. When the cache exceeds ``max_words``, the newer half is evicted, since frequent
    words tend to be cached first.
    """

    def __init__(self, definition: str, max_words: int = 2**20) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._max_words = max_words
        self._words = pa.array([], pa.large_binary())
        self._ids = np.zeros(0, np.int32)
        self._borders = np.zeros(1, np.int64)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets that delimit each text."""
        content, text_offsets = flatten_bytes(texts)
        word_offsets = _find_word_boundaries(content, text_offsets)
        words = to_binary_array(content, word_offsets).dictionary_encode()
        cache_idx = self._entries(words.dictionary)
        word_idx = words.indices.to_numpy()
        starts = self._borders[cache_idx]
        counts = (self._borders[cache_idx + 1] - starts)[word_idx]
        ids = self._ids[ranges(starts[word_idx], counts)]
        return (
            ids,
            counts_to_offsets(counts)[np.searchsorted(word_offsets, text_offsets)],
        )

    def _entries(self, words: pa.Array) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, adding any that are not yet cached."""
        if len(self._words) > self._max_words:
            n_retained = self._max_words // 2
            self._words, self._borders = (
                self._words[:n_retained],
                self._borders[: n_retained + 1],
            )
            self._ids = self._ids[: self._borders[-1]]
        word_idx = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        hits = np.flatnonzero(word_idx >= 0)
        cache_idx = np.full(len(words), -1)
        cache_idx[word_idx[hits]] = hits
        misses = np.flatnonzero(cache_idx < 0)
        cache_idx[misses] = len(self._words) + np.arange(len(misses))
        if len(misses):
            self._learn(words.take(misses))
        return cache_idx

    def _learn(self, words: pa.Array) -> None:
        ids, counts = [self._ids], []
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = (
                words[start : start + _WORDS_PER_CALL]
                .cast(pa.large_string())
                .to_pylist()
            )
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.int32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        self._words = pa.concat_arrays([self._words, words])
        self._borders = np.concatenate(
            [self._borders, len(self._ids) + np.cumsum(np.concatenate(counts))]
        )
        self._ids = np.concatenate(ids)


def _find_word_boundaries(content: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    is_boundary = np.zeros(len(content) + 1, bool)
    prev_bytes, next_bytes = content[:-1], content[1:]
    is_boundary[1:-1] = _SPLIT_TABLE.take(
        (prev_bytes.astype(np.uint16) << 8) | next_bytes
    )
    is_boundary[:-2] |= (
        (prev_bytes == ord(" ")) & (next_bytes > 0x20) & (next_bytes < 0x7F)
    )
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


@lru_cache(maxsize=1)
def cached_tokenizer(definition: str) -> CachedTokenizer:
    """Return this worker process's tokeniser, so that its cache is reused across tasks."""
    return CachedTokenizer(definition)
