"""Compression-based language identification: predict the language whose dictionary compresses a text best."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Mapping
from functools import lru_cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
import regex
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.batches import sanitize_text, with_arrow_columns
from topicflow.llm.frames import bounded_sample, column
from topicflow.llm.words import LETTERS, character_table, to_lowercase_code_points

UNDETERMINED = "und"

_EXCERPT_CHARS = 4096
# Compress texts in blocks of this size; otherwise back-references within a long text outweigh the dictionary.
_BLOCK_CHARS = 2048
_LETTER = regex.compile(r"\p{L}")


def fit_dictionaries(
    labelled_docs: DataFrame,
    text_col: str = "text",
    lang_col: str = "lang",
    dictionary_bytes: int = 2**16,
    sample_chars: int = 2**23,
) -> dict[str, bytes]:
    """Build a zstandard raw-content dictionary per language from its most frequent words, most frequent last.

    Training uses a random sample of excerpts totalling at most ``sample_chars`` characters, split evenly
    across languages, which also bounds the size of the result. Rows with a null language or no letters
    are ignored, and duplicate texts are counted once.
    """
    excerpts = (
        labelled_docs.select(
            column(lang_col).cast("string").alias("lang"),
            sanitize_text(text_col).alias("text"),
        )
        .filter(r"lang IS NOT NULL AND text RLIKE '\\p{L}'")
        .selectExpr(
            "*",
            f"1 + pmod(hash(text), greatest(1, length(text) - {_EXCERPT_CHARS})) AS start",
        )
        .selectExpr("lang", f"substring(text, start, {_EXCERPT_CHARS}) AS text")
    )
    sample = bounded_sample(
        excerpts, F.col("text"), F.length("text"), sample_chars, F.col("lang")
    ).toArrow()
    doc_freqs = defaultdict(Counter)
    for batch in sample.group_by(["lang", "text"]).aggregate([]).to_batches(256):
        for language, text in zip(
            batch["lang"].to_pylist(), _normalize_texts(batch["text"]), strict=True
        ):
            doc_freqs[language].update(set(text.split()))
    return {
        language: " ".join(
            sorted(counts, key=lambda word: (counts[word], word))
        ).encode()[-dictionary_bytes:]
        for language, counts in sorted(doc_freqs.items())
    }


def identify_language(
    docs: DataFrame,
    dictionaries: Mapping[str, bytes],
    min_margin: float = 0.01,
    text_col: str = "text",
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``accepted`` columns based on all letters in each text, without a shuffle.

    ``lang_pred`` is the language with the smallest compressed size, with ties broken by name.
    ``score`` is its margin: the fraction of bytes saved relative to the runner-up, or to using no
    dictionary if there is only one. A text with a margin below ``min_margin`` is not ``accepted``.
    Null texts and texts without letters get ``und`` with score 0 and are not accepted; the same applies to
    all texts if there are no dictionaries. Duplicate rows are scored independently. Empty input gives empty output.
    """
    languages = np.array([*sorted(dictionaries), UNDETERMINED], object)
    broadcast_dicts = docs.sparkSession.sparkContext.broadcast(
        tuple(dictionaries[name] for name in languages[:-1])
    )

    def predict_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        sizes = _compressed_sizes(_normalize_texts(texts), broadcast_dicts.value)
        best_idx = sizes[:, : max(1, len(broadcast_dicts.value))].argmin(axis=1)
        runner_up_sizes = np.where(
            np.arange(sizes.shape[1]) == best_idx[:, None], np.inf, sizes
        ).min(axis=1)
        margins = (runner_up_sizes - sizes[np.arange(len(sizes)), best_idx]).clip(
            0
        ) / runner_up_sizes.clip(1)
        can_score = np.array(
            [
                bool(broadcast_dicts.value and _LETTER.search(text))
                for text in texts.to_pylist()
            ]
        )
        return (
            languages[np.where(can_score, best_idx, -1)],
            margins * can_score,
            can_score & (margins >= min_margin),
        )

    return with_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        predict_batch,
        "lang_pred string, score double, accepted boolean",
    )


def _normalize_texts(texts: pa.Array) -> list[str]:
    """Normalize texts to lowercase words, each followed by one space, so that markup and case are ignored."""
    code_points, offsets = to_lowercase_code_points(texts)
    is_letter = character_table(LETTERS).take(code_points)
    keep_idx = np.flatnonzero(is_letter | np.roll(is_letter, 1))
    joined = (
        np.where(is_letter, code_points, ord(" "))
        .astype("<u4")[keep_idx]
        .tobytes()
        .decode("utf-32-le")
    )
    return [
        joined[start:end] for start, end in pairwise(np.searchsorted(keep_idx, offsets))
    ]


def _compressed_sizes(texts: list[str], contents: tuple[bytes, ...]) -> np.ndarray:
    """Return the compressed size in bytes of each text with each dictionary."""
    compressors = _build_compressors(contents)
    text_blocks = [
        [text[i : i + _BLOCK_CHARS].encode() for i in range(0, len(text), _BLOCK_CHARS)]
        for text in texts
    ]
    return np.array(
        [
            [sum(map(len, map(c.compress, blocks))) for blocks in text_blocks]
            for c in compressors
        ],
        float,
    ).T


@lru_cache(maxsize=1)
def _build_compressors(contents: tuple[bytes, ...]) -> list[zstandard.ZstdCompressor]:
    """Build one compressor per dictionary, padding to at least two with dictionary-free compressors.

    Uses optimal parsing, because a greedy parser takes matches that cost more than they save, making sizes noisy.
    """
    params = zstandard.ZstdCompressionParameters(
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
        strategy=zstandard.STRATEGY_BTOPT,
        window_log=max([17, *(len(content).bit_length() + 1 for content in contents)]),
        hash_log=17,
        chain_log=16,
        search_log=2,
        min_match=3,
    )
    compressors = []
    for content in contents:
        dictionary = zstandard.ZstdCompressionDict(
            content, zstandard.DICT_TYPE_RAWCONTENT
        )
        dictionary.precompute_compress(compression_params=params)
        compressors.append(
            zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
        )
    return compressors + [zstandard.ZstdCompressor(compression_params=params)] * (
        2 - len(compressors)
    )
