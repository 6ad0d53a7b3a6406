"""Link similar members within groups of any size, without materializing all pairs in a group."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.arrays import counts_to_offsets
from topicflow.llm.batches import to_list_array, with_arrow_columns
from topicflow.llm.frames import broadcast_if_small, saved

# A matcher takes payloads and returns a function that tests which candidate indices are similar to a probe index.
Matcher = Callable[[pa.Array], Callable[[int, np.ndarray], np.ndarray]]

_ANCHORS = 8
_BYTES_PER_ROW = 8192
_ROW_WEIGHT = f"greatest(1, length(payload) / {_BYTES_PER_ROW})"
_BLOCK_INDEX = "pmod(xxhash64(id), n_blocks)"


def link_within_groups(
    members: DataFrame, matcher: Matcher, block_rows: int = 512
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as the similar pairs within each group.

    Members have a ``group``, an ``id`` and a binary ``payload``. Each group is hash-partitioned into blocks of
    about ``block_rows`` members (fewer for large payloads), and each block is clustered independently. A few
    *anchors* are replicated to every block of their group, so most of a group of duplicates merges into one
    cluster at linear cost. Only members outside that cluster are then compared with all the other blocks.
    """
    members = saved(members, "members")
    anchors_sql = ", ".join(
        f"min(IF(pmod(hash(id), {_ANCHORS}) = {bucket}, id, NULL))"
        for bucket in range(_ANCHORS)
    )
    large_groups = broadcast_if_small(
        members.groupBy("group")
        .agg(
            F.expr(f"ceil(sum({_ROW_WEIGHT}) / {block_rows}) AS n_blocks"),
            F.expr(f"array({anchors_sql}) AS anchors"),
        )
        .filter("n_blocks > 1"),
        "large-groups",
    )
    blocks = (
        members.join(large_groups, "group", "left")
        .fillna({"n_blocks": 1})
        .selectExpr(
            "*",
            f"explode(IF(array_contains(anchors, id), sequence(0L, n_blocks - 1), array({_BLOCK_INDEX}))) AS block",
            "id AS root",
            "true AS probes",
        )
    )
    clustered = saved(
        _cluster_tiles(blocks, ["group", "n_blocks", "block"], matcher), "clusters"
    )
    edges = clustered.select("id", "root")
    if not large_groups.isEmpty():
        large_group_members = clustered.filter(
            f"n_blocks > 1 AND block = {_BLOCK_INDEX}"
        ).join(members, ["group", "id"])
        edges = edges.union(
            _link_unmatched(
                saved(large_group_members, "large-group-members"), matcher, block_rows
            )
        )
    return edges.filter("id != root").toDF("a", "b")


def _link_unmatched(members: DataFrame, matcher: Matcher, block_rows: int) -> DataFrame:
    """Cluster members outside a group's largest cluster against each block, in chunks, starting from current roots."""
    multi_cluster_groups = (
        members.groupBy("group", "root")
        .agg(F.expr(f"sum({_ROW_WEIGHT}) AS load"))
        .groupBy("group")
        .agg(
            F.expr("max_by(root, load) AS bulk"),
            F.expr(f"ceil((sum(load) - max(load)) / {block_rows}) AS n_parts"),
        )
        .filter("n_parts > 0")
    )
    members = members.join(
        broadcast_if_small(multi_cluster_groups, "divided-groups"), "group"
    )
    base_cols = ["group", "id", "root", "payload"]
    unmatched = members.filter("root != bulk").selectExpr(
        *base_cols,
        "true AS probes",
        "pmod(hash(id), n_parts) AS part",
        "explode(sequence(0L, n_blocks - 1)) AS block",
    )
    block_members = members.selectExpr(
        *base_cols, "false", "explode(sequence(0L, n_parts - 1))", "block"
    )
    merged = _cluster_tiles(
        unmatched.union(block_members).withColumn("id", F.col("root")),
        ["group", "part", "block"],
        matcher,
    )
    return merged.select("id", "root")


def _cluster_tiles(
    df: DataFrame, tile_cols: Sequence[str], matcher: Matcher
) -> DataFrame:
    """Return the cluster ``root`` of each ``id`` per tile, comparing rows flagged ``probes`` with the rest of the tile.

    Rows that already share a root are not compared, so a tile of duplicates needs only one pass.
    """

    def merge_clusters(tiles: pa.Array) -> list[pa.Array]:
        is_probe, ids, roots, payloads = tiles.flatten().flatten()
        is_probe = is_probe.to_numpy(zero_copy_only=False)
        roots = roots.to_numpy().copy()
        offsets = counts_to_offsets(tiles.value_lengths().to_numpy())
        is_similar = matcher(payloads)
        for start, end in pairwise(offsets):
            tile_roots = roots[start:end]
            for probe in start + np.flatnonzero(is_probe[start : end - 1]):
                candidates = probe + np.flatnonzero(roots[probe:end] != roots[probe])
                if len(candidates) and len(
                    matched_idx := candidates[is_similar(probe, candidates)]
                ):
                    roots_to_merge = np.append(roots[matched_idx], roots[probe])
                    tile_roots[np.isin(tile_roots, roots_to_merge)] = (
                        roots_to_merge.min()
                    )
        return [
            to_list_array(
                pa.StructArray.from_arrays([ids, roots], ["id", "root"]), offsets
            )
        ]

    probes_first = F.expr(
        "sort_array(collect_list(struct(probes, id, root, payload)), false) AS content"
    )
    tiles = df.groupBy(*tile_cols).agg(probes_first)
    merged = with_arrow_columns(
        tiles,
        [F.col("content")],
        merge_clusters,
        "content array<struct<id: bigint, root: bigint>>",
        2**11,
    )
    return merged.selectExpr(*tile_cols, "inline(array_distinct(content))")
