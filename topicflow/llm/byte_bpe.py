"""Byte-level BPE: encode text to token ids with offsets, and decode ids to bytes and text."""

from __future__ import annotations

import base64
import codecs
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from topicflow.llm.arrays import counts_to_offsets
from topicflow.llm.batches import (
    to_binary_array,
    flatten_bytes,
    to_list_array,
    sanitize_text,
    with_arrow_columns,
)
from topicflow.llm.frames import column
from topicflow.llm.token_cache import cached_tokenizer

# GPT-2 style pre-tokenisation pattern. BPE merges apply only within a single match.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_ENCODED_SCHEMA = "ids array<int>, starts array<int>, ends array<int>"
_DECODED_SCHEMA = "decoded_bytes binary, decoded_text string, pending_bytes binary"
_SLICE_BYTES = 2**21


def _build_byte_to_character() -> dict[int, int]:
    """Map bytes to vocabulary code points: visible bytes to themselves, the rest sequentially from U+0100."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + i for i, byte in enumerate(remapped_bytes)
    }


BYTE_TO_CHARACTER = _build_byte_to_character()
CHARACTER_TO_BYTE = {character: byte for byte, character in BYTE_TO_CHARACTER.items()}


@dataclass(frozen=True)
class Vocabulary:
    """A byte-level tokeniser that splits on ``SPLIT_PATTERN``, serialised in the ``tokenizers`` JSON format."""

    definition: str

    @classmethod
    def load(cls, path: str | Path) -> Vocabulary:
        """Load a ``.json`` tokeniser, or a rank file with a base64 token and its rank on each line."""
        content = Path(path).read_text(encoding="utf-8")
        if Path(path).suffix == ".json":
            return cls(content)
        entries = (line.split() for line in content.splitlines() if line)
        return cls.from_ranks(
            {base64.b64decode(token): int(rank) for token, rank in entries}
        )

    @classmethod
    def from_ranks(cls, ranks: dict[bytes, int]) -> Vocabulary:
        """Build a vocabulary from token ranks, inferring the merge rules.

        Any two tokens that concatenate to a third can merge, with priority given by the merged token's rank.
        """
        token_to_id = {
            token.decode("latin-1").translate(BYTE_TO_CHARACTER): rank
            for token, rank in ranks.items()
            if token
        }
        merges = [
            (token[:split], token[split:])
            for token in sorted(token_to_id, key=token_to_id.get)
            for split in range(1, len(token))
            if token[:split] in token_to_id and token[split:] in token_to_id
        ]
        tokenizer = Tokenizer(models.BPE(token_to_id, merges, ignore_merges=True))
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence(
            [
                pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated"),
                pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False),
            ]
        )
        return cls(tokenizer.to_str())

    @cached_property
    def token_bytes(self) -> pa.Array:
        """Lookup table from token id to bytes via ``CHARACTER_TO_BYTE``, with a final U+FFFD entry for unknown ids."""
        token_to_id = Tokenizer.from_str(self.definition).get_vocab()
        id_to_bytes = [_REPLACEMENT] * (max(token_to_id.values()) + 2)
        for token, token_id in token_to_id.items():
            is_byte_encoded = all(
                ord(character) in CHARACTER_TO_BYTE for character in token
            )
            id_to_bytes[token_id] = (
                token.translate(CHARACTER_TO_BYTE).encode("latin-1")
                if is_byte_encoded
                else token.encode()
            )
        return pa.array(id_to_bytes, pa.large_binary())

    def encode(self, texts: pa.Array) -> list[pa.Array]:
        """Encode a batch of texts into token ids and their start and end offsets in code points."""
        ids, id_offsets = cached_tokenizer(self.definition).encode(texts)
        data, text_offsets = flatten_bytes(texts)
        cumulative_chars = np.zeros(len(data) + 1, np.int32)
        np.cumsum(data & 0xC0 != 0x80, out=cumulative_chars[1:])
        text_char_starts = np.repeat(
            cumulative_chars[text_offsets[:-1]], np.diff(id_offsets)
        )
        byte_offsets = counts_to_offsets(
            np.diff(flatten_bytes(self.token_bytes)[1])[ids]
        )
        starts = cumulative_chars[1:][byte_offsets[:-1]] - 1 - text_char_starts
        ends = cumulative_chars[byte_offsets[1:]] - text_char_starts
        return [to_list_array(values, id_offsets) for values in (ids, starts, ends)]

    def decode(self, id_lists: pa.Array) -> tuple[pa.Array, list[str], list[bytes]]:
        """Decode a batch of id lists into raw bytes, text, and any incomplete trailing UTF-8 sequence."""
        unknown_id = len(self.token_bytes) - 1
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        data, byte_offsets = flatten_bytes(
            self.token_bytes.take(
                np.where((ids < 0) | (ids > unknown_id), unknown_id, ids)
            )
        )
        decoded_bytes = to_binary_array(
            data, byte_offsets[counts_to_offsets(id_lists.value_lengths().to_numpy())]
        )
        texts, pending_bytes = [], []
        for raw in decoded_bytes.to_pylist():
            decoder = codecs.getincrementaldecoder("utf-8")("replace")
            texts.append(decoder.decode(raw))
            pending_bytes.append(decoder.getstate()[0])
        return decoded_bytes, texts, pending_bytes


def encode(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Tokenise each full text, adding token ``ids`` and their code point offsets as ``starts`` and ``ends``.

    If a character is split across tokens, each token's span includes it. Special tokens are not added,
    and are treated as ordinary text in the input. Null or empty text produces empty lists, duplicate rows
    are encoded independently, and empty input returns an empty DataFrame. Requires no shuffle.
    """
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)
    return with_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        lambda texts: broadcast_vocab.value.encode(texts),
        _ENCODED_SCHEMA,
        _SLICE_BYTES,
    )


def decode(df: DataFrame, vocabulary: Vocabulary, ids_col: str = "ids") -> DataFrame:
    """Decode each list of token ids, adding the exact bytes as ``decoded_bytes`` and the text as ``decoded_text``.

    Bytes are concatenated before decoding, so characters split across tokens are preserved. An incomplete
    trailing UTF-8 sequence is excluded from the text and returned as ``pending_bytes``. Other invalid
    UTF-8, null ids and unknown ids decode to U+FFFD. A null list is treated as empty.
    """
    broadcast_vocab = df.sparkSession.sparkContext.broadcast(vocabulary)
    ids = F.coalesce(column(ids_col), F.array().cast("array<int>"))
    return with_arrow_columns(
        df,
        [ids],
        lambda id_lists: broadcast_vocab.value.decode(id_lists),
        _DECODED_SCHEMA,
    )


def round_trip(
    docs: DataFrame, vocabulary: Vocabulary, text_col: str = "text"
) -> DataFrame:
    """Apply ``encode`` and then ``decode``, using one Python worker per task instead of two."""
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list:
        encoded = broadcast_vocab.value.encode(texts)
        return [*encoded, *broadcast_vocab.value.decode(encoded[0])]

    return with_arrow_columns(
        docs,
        [sanitize_text(text_col)],
        encode_and_decode,
        f"{_ENCODED_SCHEMA}, {_DECODED_SCHEMA}",
        _SLICE_BYTES,
    )
