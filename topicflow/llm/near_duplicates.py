"""Near-duplicate document clustering using LSH banding over DartMinHash signatures.

1. Compute a signature for each text before any shuffle, then deduplicate identical texts.
2. Select as candidates the texts that share a band and whose full signatures approximately match.
3. Re-read only the candidates and verify them by comparing shingles within each candidate group.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from topicflow.llm.arrays import counts_to_offsets, ranges
from topicflow.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sanitize_text,
    with_arrow_columns,
)
from topicflow.llm.dart_minhash import dart_minhash, unpack, weighted_shingles
from topicflow.llm.frames import column, broadcast_if_small, temp_column_name, saved
from topicflow.llm.linking import link_within_groups
from topicflow.operators.graphs import connected_components

# Pairs whose estimated similarity is up to this many standard errors below the threshold are still verified exactly.
_MARGIN_STDDEVS = 4.5


@dataclass(frozen=True)
class Similarity:
    """Two texts are near duplicates if the weighted Jaccard similarity of their word shingles is >= ``threshold``.

    With the default bands, the false negative rate is about 1 in 15,000 at a similarity of exactly 0.8, and
    below 1 in a million at 0.85. A lower threshold requires more bands or a smaller band size.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    bands: int = 25
    band_size: int = 5

    @property
    def n_coordinates(self) -> int:
        return self.bands * self.band_size

    def shingles(self, texts: pa.Array) -> list[pa.Array]:
        return [to_binary_array(*weighted_shingles(texts, self.shingle_words))]

    def signatures(self, texts: pa.Array) -> list[pa.Array]:
        shingles, offsets = weighted_shingles(texts, self.shingle_words)
        matrix = dart_minhash(*unpack(shingles), offsets, self.n_coordinates)
        return [
            to_binary_array(
                matrix.ravel(), np.arange(len(texts) + 1) * self.n_coordinates
            )
        ]

    def by_signature(
        self, signatures: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        matrix = (
            flatten_bytes(signatures)[0].view("<u2").reshape(-1, self.n_coordinates)
        )
        expected = self.threshold * self.n_coordinates
        min_matches = expected - _MARGIN_STDDEVS * math.sqrt(
            expected * (1 - self.threshold)
        )
        return (
            lambda i, candidates: (matrix[candidates] == matrix[i]).sum(axis=1)
            >= min_matches
        )

    def by_shingles(
        self, shingles: pa.Array
    ) -> Callable[[int, np.ndarray], np.ndarray]:
        content, offsets = flatten_bytes(shingles)
        (hashes, weights), offsets = unpack(content.view(np.uint64)), offsets // 8
        vocabulary, codes = np.unique(hashes, return_inverse=True)
        sizes = np.diff(offsets)
        totals = np.add.reduceat(weights, offsets[:-1])
        weight_by_code = np.zeros(len(vocabulary))

        def matches(i: int, candidates: np.ndarray) -> np.ndarray:
            doc_slice = slice(offsets[i], offsets[i + 1])
            candidate_idx = ranges(offsets[candidates], sizes[candidates])
            weight_by_code[codes[doc_slice]] = weights[doc_slice]
            min_weights = np.minimum(
                weight_by_code[codes[candidate_idx]], weights[candidate_idx]
            )
            weight_by_code[codes[doc_slice]] = 0
            intersection = np.add.reduceat(
                min_weights, counts_to_offsets(sizes[candidates])[:-1]
            )
            return (
                intersection / (totals[i] + totals[candidates] - intersection)
                >= self.threshold
            )

        return matches


def cluster_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
    block_rows: int = 512,
) -> DataFrame:
    """Cluster near duplicates, returning only the integer ``doc_id``, ``class_id`` and ``is_duplicate`` per row.

    A cluster is a connected component of the near-duplicate graph. Its ``class_id`` is its smallest ``doc_id``,
    which breaks all ties; its other documents are flagged as duplicates. Case and punctuation are ignored.
    Null text is treated as empty, and texts with no words match only identical texts. Duplicate rows get the
    same result, as do different texts that first occur under the same id. Rows with a null id have a null
    ``class_id`` and are not flagged. Empty input produces empty output.
    """
    texts = docs.select(
        column(id_col).cast("bigint").alias("doc_id"),
        sanitize_text(text_col).alias("payload"),
    )
    hashed_df = texts.withColumn("digest", F.unhex(F.sha2("payload", 256)))
    signatures = with_arrow_columns(
        hashed_df,
        [F.col("payload")],
        similarity.signatures,
        "payload binary",
        slice_size=2**16,
    )
    signatures = saved(signatures, "signatures")
    distinct_df = saved(
        signatures.groupBy("digest", "payload")
        .agg(F.min("doc_id").alias("id"))
        .dropna(),
        "originals",
    )

    candidate_components = connected_components(
        link_within_groups(
            _get_candidate_buckets(distinct_df, similarity),
            similarity.by_signature,
            block_rows,
        )
    )
    groups = candidate_components.selectExpr(
        "explode(array(node, root)) AS id", "root AS group"
    ).distinct()
    candidates = (
        texts.withColumnRenamed("doc_id", "id")
        .join(broadcast_if_small(groups, "suspects"), "id")
        .distinct()
    )
    shingles = with_arrow_columns(
        candidates, [F.col("payload")], similarity.shingles, "payload binary"
    )
    roots = connected_components(
        link_within_groups(shingles, similarity.by_shingles, block_rows)
    )

    clusters = distinct_df.join(roots, F.col("id") == F.col("node"), "left").selectExpr(
        "digest", "nvl(root, id) AS root"
    )
    return signatures.join(clusters, "digest", "left").selectExpr(
        "doc_id",
        "IF(doc_id IS NULL, NULL, root) AS class_id",
        "(doc_id != root) IS TRUE AS is_duplicate",
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: Similarity = Similarity(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Keep one representative document per cluster, leaving its row unchanged.

    If rows share an id, the one whose text sorts first is kept. All rows with a null id are kept.
    """
    key_col = temp_column_name("id")
    keep_col = temp_column_name("stays")
    row_num_col = temp_column_name("copy_no")
    duplicate_ids = (
        cluster_near_duplicates(docs, similarity, id_col, text_col)
        .groupBy(F.col("doc_id").alias(key_col))
        .agg(
            F.expr(f"NOT bool_and(is_duplicate) AS {keep_col}"),
            F.expr("count(*) AS n_rows"),
        )
        .filter(f"NOT {keep_col} OR n_rows > 1")
        .drop("n_rows")
    )
    flagged_df = docs.join(
        broadcast_if_small(duplicate_ids, "duplicates"),
        column(id_col) == F.col(key_col),
        "left",
    )
    row_num = F.row_number().over(Window.partitionBy(key_col).orderBy(column(text_col)))
    deduped_df = (
        flagged_df.filter(keep_col)
        .withColumn(row_num_col, row_num)
        .filter(f"{row_num_col} = 1")
        .drop(row_num_col)
    )
    return (
        flagged_df.filter(f"{key_col} IS NULL")
        .union(deduped_df)
        .drop(key_col, keep_col)
    )


def _get_candidate_buckets(signatures: DataFrame, similarity: Similarity) -> DataFrame:
    """Return one row per signature and LSH bucket (``group``), excluding buckets with a single member."""
    width = 2 * similarity.band_size
    keys = (
        f"xxhash64({band}, substring(payload, {1 + band * width}, {width}))"
        for band in range(similarity.bands)
    )
    bands = signatures.selectExpr("id", f"explode(array({', '.join(keys)})) AS group")
    shared_buckets = bands.groupBy("group").count().filter("count > 1").select("group")
    return bands.join(broadcast_if_small(shared_buckets, "shared-bands"), "group").join(
        signatures.select("id", "payload"), "id"
    )
