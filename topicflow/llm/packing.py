"""Pack tokenised documents into training sequences using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost. The attention cost is the sum of the
squared piece lengths, assuming attention is masked at piece boundaries. The two heuristics for choosing a
sequence are from Panigrahy et al., "Heuristics for Vector Bin Packing" (2011).
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from pathlib import Path
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.arrays import counts_to_offsets, ranges
from topicflow.llm.batches import (
    to_binary_array,
    to_list_array,
    ship_library,
    sanitize_text,
    with_arrow_columns,
)
from topicflow.llm.frames import column, broadcast_if_small, columns_except, saved
from topicflow.llm.token_cache import cached_tokenizer

_TOKEN_DTYPE = np.dtype("<u4")


@dataclass(frozen=True)
class BestFit:
    """Sequence capacity limits and the heuristic for choosing among the sequences that can fit a piece.

    ``residual_norm`` minimises the weighted norm of the capacity left after placement. ``dot_product``
    maximises the weighted dot product of the remaining capacity and the piece's demand. Both normalise
    each dimension by its capacity; ``weights`` apply to tokens, documents and attention, in that order.
    The attention capacity defaults to the cost of a single piece that fills a sequence.
    """

    tokens: int = 4096
    documents: int = 256
    attention: int | None = None
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)
    rule: Literal["residual_norm", "dot_product"] = "residual_norm"

    def __post_init__(self) -> None:
        if self.capacities.min() < 1 or self.rule not in (
            "residual_norm",
            "dot_product",
        ):
            raise ValueError(f"capacities must be positive and the rule known: {self}")

    @property
    def capacities(self) -> np.ndarray:
        return np.array(
            [
                self.tokens,
                self.documents,
                self.tokens**2 if self.attention is None else self.attention,
            ]
        )

    @property
    def longest_piece(self) -> int:
        return min(self.tokens, math.isqrt(self.capacities[2]))

    def place(self, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Place pieces longest first and return each one's sequence index and offset, or -1 if it cannot fit."""
        capacities = self.capacities
        weights = np.array(self.weights) / capacities.astype(float) ** 2
        remaining = np.repeat(capacities[:, None], len(lengths), axis=1)
        sequences, offsets = np.full((2, len(lengths)), -1)
        valid_idx = np.flatnonzero((lengths >= 0) & (lengths <= self.longest_piece))
        n_open = 0
        for piece in valid_idx[np.argsort(-lengths[valid_idx], kind="stable")]:
            demand = np.array([lengths[piece], 1, lengths[piece] ** 2])
            candidates = np.flatnonzero(
                (remaining[:, :n_open] >= demand[:, None]).all(axis=0)
            )
            if not len(candidates):
                sequence_idx, n_open = n_open, n_open + 1
            elif self.rule == "dot_product":
                sequence_idx = candidates[
                    ((weights * demand) @ remaining.take(candidates, axis=1)).argmax()
                ]
            else:
                residual = (
                    remaining.take(candidates, axis=1) - demand[:, None]
                ).astype(float)
                sequence_idx = candidates[(weights @ (residual * residual)).argmin()]
            sequences[piece], offsets[piece] = (
                sequence_idx,
                self.tokens - remaining[0, sequence_idx],
            )
            remaining[:, sequence_idx] -= demand
        return sequences, offsets


def tokenize_and_split(
    docs: DataFrame,
    tokenizer_path: str | Path,
    eos_token_id: int,
    piece_tokens: int = 4096,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise each full text, append ``eos_token_id``, and split documents longer than ``piece_tokens`` tokens.

    Returns only ``doc_id``, ``piece`` (zero-based), ``start`` (token offset within the document), ``length``
    and ``ids`` (little-endian uint32). Null or empty text yields a single piece containing only the EOS token.
    Every row produces its own pieces, even if its id is null or duplicated.
    """
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batch(texts: pa.Array) -> list[pa.Array]:
        ids, offsets = cached_tokenizer(tokenizer_json.value).encode(texts)
        ids = np.insert(ids, offsets[1:], eos_token_id).astype(_TOKEN_DTYPE)
        offsets = offsets + np.arange(len(offsets))
        n_pieces = -(-np.diff(offsets) // piece_tokens)
        starts = np.repeat(offsets[:-1], n_pieces) + ranges(0, n_pieces) * piece_tokens
        return [
            to_list_array(
                to_binary_array(ids, np.append(starts, len(ids))),
                counts_to_offsets(n_pieces),
            )
        ]

    texts = docs.select(
        column(id_col).alias("doc_id"), column(text_col).alias("content")
    )
    return (
        with_arrow_columns(
            texts,
            [sanitize_text("content")],
            tokenize_batch,
            "content array<binary>",
            slice_size=2**21,
        )
        .selectExpr("doc_id", "posexplode(content) AS (piece, ids)")
        .selectExpr(
            "doc_id",
            "piece",
            f"piece * {piece_tokens}L AS start",
            f"length(ids) div {_TOKEN_DTYPE.itemsize} AS length",
            "ids",
        )
    )


def pack(
    pieces: DataFrame,
    packer: BestFit = BestFit(),
    length_col: str = "length",
    shard_rows: int = 8192,
) -> DataFrame:
    """Add each piece's ``sequence_id`` and ``offset``. Pieces in a sequence are contiguous from offset 0.

    Rows are hash-partitioned, regardless of length, into shards of about ``shard_rows``. Shards are packed
    independently, so each leaves one partially filled sequence. Ties favour the earlier row and the earlier
    sequence. Duplicate rows are all packed. Both columns are null if the length is null, negative or
    exceeds the capacity of an empty sequence. Empty input produces empty output.
    """
    ship_library(pieces.sparkSession)
    passthrough_cols = columns_except(pieces, ["sequence_id", "offset"])
    indexed_df = saved(
        pieces.select(
            F.monotonically_increasing_id().alias("row"),
            F.coalesce(column(length_col).cast("bigint"), F.lit(-1)).alias("length"),
            *(column(name).alias(f"_{i}") for i, name in enumerate(passthrough_cols)),
        ),
        "pieces",
    )
    n_shards = max(1, math.ceil(indexed_df.count() / shard_rows))

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("row")
        sequences, offsets = packer.place(shard["length"].to_numpy())
        sequence_ids = sequences * n_shards + shard["shard"].to_numpy()
        return pa.table(
            {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
        ).filter(sequences >= 0)

    assignments = (
        indexed_df.selectExpr(
            "row", "length", f"pmod(xxhash64(row), {n_shards}) AS shard"
        )
        .groupBy("shard")
        .applyInArrow(pack_shard, "row bigint, sequence_id bigint, offset bigint")
    )
    packed_df = indexed_df.join(
        broadcast_if_small(assignments, "places"), "row", "left"
    )
    return packed_df.drop("row", "length").toDF(
        *passthrough_cols, "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces into one row per sequence with its concatenated ``ids``, ``doc_ids`` and ``offsets``."""
    return (
        packed_df.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(F.expr("sort_array(collect_list(struct(offset, doc_id, ids))) AS pieces"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (before, ids) -> concat(before, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )
