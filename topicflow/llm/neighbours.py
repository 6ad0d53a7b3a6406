"""Approximate cosine nearest-neighbour search using Gaussian projections and a kd-tree (Sun et al., "SRS", 2014).

For two unit vectors, the ratio of their squared distance under m projections to their original squared
distance follows a chi-square distribution with m degrees of freedom. The search therefore visits leaves in order
of projected distance and scores their points using the original vectors. It stops at the radius beyond which
a vector closer than the current k-th best would be projected with probability only 1 - ``confidence``.

The top levels of the tree partition the table into *cells*, and the lower levels are built within each task. A query
first probes its own cell, then only the other cells that the same test cannot prune.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.llm.arrays import counts_to_offsets
from topicflow.llm.batches import to_list_array, with_arrow_columns
from topicflow.llm.frames import bounded_sample, column, saved
from topicflow.llm.kd_tree import BoundingBoxes, KdTree, chi_square_quantile

_MAX_CELLS = 1024
_LEAF_SIZE = 64
_QUERY_BATCH_SIZE = 128
# Keeps vectors tied with the k-th best inside the search radius despite floating-point error.
_EPSILON = 1e-9


class _Vectors(NamedTuple):
    """A matrix of row vectors, their L2 norms, and the projections of their unit vectors."""

    values: np.ndarray
    norms: np.ndarray
    points: np.ndarray

    @classmethod
    def of(
        cls, vectors: pa.Array | pa.ChunkedArray, projection: np.ndarray
    ) -> _Vectors:
        sizes = pc.list_value_length(vectors).to_numpy()
        values = np.zeros((len(sizes), sizes.max(initial=len(projection))))
        values[np.arange(values.shape[1]) < sizes[:, None]] = pc.list_flatten(
            vectors
        ).to_numpy()
        # Scaling by a power of two preserves cosines and avoids overflow or underflow when squaring extreme values.
        values = np.ldexp(
            values, -np.frexp(np.abs(values).max(axis=1, keepdims=True))[1]
        )
        norms = np.sqrt((values * values).sum(axis=1))
        values = values[:, : len(projection)]
        return cls(values, norms, values @ projection / norms[:, None])


@dataclass(frozen=True)
class NeighbourIndex:
    """Valid vectors and their cell assignments in shared storage, plus each cell's bounding box and partition count."""

    rows: DataFrame
    projection: np.ndarray
    cells: BoundingBoxes
    n_parts: tuple[int, ...]
    block_rows: int

    @classmethod
    def build(
        cls,
        df: DataFrame,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
        n_projections: int = 16,
        block_rows: int = 2048,
        sample_values: int = 2**20,
    ) -> NeighbourIndex:
        """Index all rows. Only the cell boundaries are fitted on a sample, capped at ``sample_values`` components.

        Cells with more than ``block_rows`` rows, e.g. due to many duplicate vectors, are hash-partitioned by id.
        Rows are skipped if the id is null, or if the vector is null, zero or has a null or non-finite component.
        Shorter vectors are zero-padded. Rows are deduplicated by id, keeping the vector that sorts first.
        """
        vectors = saved(_get_valid_vectors(df, id_col, vector_col), "vectors")
        n_rows, n_dims = vectors.selectExpr(
            "count(*)", "coalesce(max(size(vector)), 1)"
        ).first()
        projection = np.random.default_rng(0).standard_normal((n_dims, n_projections))
        sample = (
            bounded_sample(vectors, F.col("id"), F.size("vector"), sample_values)
            .toArrow()
            .sort_by("id")
        )
        n_cells = min(_MAX_CELLS, 1 + n_rows // block_rows)
        tree = KdTree(
            _Vectors.of(sample["vector"], projection).points,
            math.ceil(len(sample) / n_cells),
        )

        def assign_cells(batch: pa.Array) -> tuple[np.ndarray, pa.Array]:
            points = _Vectors.of(batch, projection).points
            return tree.leaf_of(points), to_list_array(
                points.ravel(), np.arange(len(points) + 1) * n_projections
            )

        rows = saved(
            with_arrow_columns(
                vectors,
                [F.col("vector")],
                assign_cells,
                "cell int, point array<double>",
            ),
            "index",
        )
        bounds = [
            F.array(*(agg(F.col("point")[axis]) for axis in range(n_projections)))
            for agg in (F.min, F.max)
        ]
        cells = BoundingBoxes(*np.full((2, len(tree.leaves), n_projections), np.inf))
        n_parts = [1] * len(tree.leaves)
        for cell, size, lows, highs in (
            rows.groupBy("cell").agg(F.count("*"), *bounds).collect()
        ):
            cells.lows[cell], cells.highs[cell], n_parts[cell] = (
                lows,
                highs,
                math.ceil(size / block_rows),
            )
        return cls(rows.drop("point"), projection, cells, tuple(n_parts), block_rows)

    def search(
        self,
        queries: DataFrame,
        k: int = 5,
        confidence: float = 0.99,
        id_col: str = "vec_id",
        vector_col: str = "embedding",
    ) -> DataFrame:
        """Return up to ``k`` nearest neighbours per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        Rows with the query's own id are excluded. The score is the double-precision cosine similarity of the
        original vectors, with ties broken by the smaller id. Each true neighbour is found with probability at
        least ``confidence``. Queries are validated like indexed rows. The result is empty if there are no
        queries or no indexed rows.
        """
        stretch = chi_square_quantile(confidence, self.projection.shape[1])
        projection, cells = self.projection, self.cells
        search_block = partial(
            _search_block, projection=projection, k=k, stretch=stretch
        )

        def find_nearest_cell(vectors: pa.Array) -> list[np.ndarray]:
            return [
                cells.squared_gaps(_Vectors.of(vectors, projection).points).argmin(
                    axis=1
                )
            ]

        def find_candidate_cells(
            vectors: pa.Array, min_scores: pa.Array
        ) -> list[pa.Array]:
            sq_distances = cells.squared_gaps(_Vectors.of(vectors, projection).points)
            in_radius = (
                sq_distances
                <= _squared_search_radius(min_scores.to_numpy(), stretch)[:, None]
            )
            return [
                to_list_array(
                    np.nonzero(in_radius)[1], counts_to_offsets(in_radius.sum(axis=1))
                )
            ]

        def probe_cells(probes: DataFrame) -> DataFrame:
            return self._in_blocks(saved(probes, "visits")).applyInArrow(
                lambda asked, rows: search_block(asked, rows),
                "query_id bigint, vec_id bigint, score double",
            )

        n_parts_sql = _cell_lookup_sql(self.n_parts)
        query_df = with_arrow_columns(
            _get_valid_vectors(queries, id_col, vector_col),
            [F.col("vector")],
            find_nearest_cell,
            "cell int",
            2**14,
        )
        query_df = saved(
            query_df.selectExpr("*", f"pmod(xxhash64(id), {n_parts_sql}) AS part"),
            "queries",
        )
        first_pass = saved(
            probe_cells(query_df.withColumn("bar", F.lit(-np.inf))), "first-neighbours"
        )

        kth_score = F.expr(f"IF(count(*) = {k}, min(score), NULL) AS bar")
        min_scores = first_pass.groupBy(F.col("query_id").alias("id")).agg(kth_score)
        with_min_score = query_df.withColumnsRenamed(
            {"cell": "home", "part": "home_part"}
        ).join(min_scores, "id", "left")
        with_min_score = with_min_score.withColumn(
            "bar", F.coalesce("bar", F.lit(-np.inf))
        )
        second_pass = probe_cells(
            with_arrow_columns(
                with_min_score,
                [F.col("vector"), F.col("bar")],
                find_candidate_cells,
                "cell array<int>",
                2**14,
            )
            .withColumn("cell", F.explode("cell"))
            .withColumn("part", F.expr(f"explode(sequence(0L, {n_parts_sql} - 1))"))
            .filter("cell != home OR part != home_part")
        )
        rank_sql = "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
        return (
            first_pass.union(second_pass)
            .selectExpr("query_id", rank_sql, "vec_id", "score")
            .filter(f"rank <= {k}")
        )

    def _in_blocks(self, probes: DataFrame):
        """Cogroup each cell partition with the queries that probe it, in blocks of about ``block_rows`` queries."""
        max_probes = dict(
            probes.groupBy("cell", "part")
            .count()
            .groupBy("cell")
            .max("count")
            .collect()
        )
        n_blocks_sql = _cell_lookup_sql(
            math.ceil(max_probes.get(cell, 0) / self.block_rows)
            for cell in range(len(self.n_parts))
        )
        query_df = probes.selectExpr(
            "id",
            "vector",
            "bar",
            "cell",
            "part",
            f"pmod(hash(id), {n_blocks_sql}) AS block",
        )
        index_df = self.rows.filter(f"{n_blocks_sql} > 0").selectExpr(
            "*",
            f"pmod(xxhash64(id), {_cell_lookup_sql(self.n_parts)}) AS part",
            f"explode(sequence(0, {n_blocks_sql} - 1)) AS block",
        )
        return query_df.groupBy("cell", "part", "block").cogroup(
            index_df.groupBy("cell", "part", "block")
        )


def _get_valid_vectors(df: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    vectors = df.select(
        column(id_col).cast("bigint").alias("id"),
        column(vector_col).cast("array<double>").alias("vector"),
    )
    is_finite = "forall(vector, x -> (abs(x) < double('inf')) IS TRUE)"
    valid_df = vectors.filter(
        f"id IS NOT NULL AND {is_finite} AND exists(vector, x -> x != 0)"
    )
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def _cell_lookup_sql(values: Iterable[int]) -> str:
    return f"array({', '.join(map(str, values))})[cell]"


def _squared_search_radius(cosines: np.ndarray, stretch: float) -> np.ndarray:
    """Return the squared projected distance beyond which the chi-square test rules out improving on ``cosines``."""
    return stretch * (2 - 2 * cosines + _EPSILON)


def _search_block(
    asked: pa.Table, rows: pa.Table, projection: np.ndarray, k: int, stretch: float
) -> pa.Table:
    """Return the top ``k`` rows for each query in ``asked`` that meet its minimum score (the ``bar`` column)."""
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if len(asked) and len(rows):
        ids = rows["id"].to_numpy()
        vectors = _Vectors.of(rows["vector"], projection)
        tree = KdTree(vectors.points, _LEAF_SIZE)
        for batch in asked.to_batches(_QUERY_BATCH_SIZE):
            query_ids = batch["id"].to_numpy()
            min_scores = batch["bar"].to_numpy()
            queries = _Vectors.of(batch["vector"], projection)
            best_ids, best_scores = _search_tree(
                tree, ids, vectors, query_ids, queries, min_scores, k, stretch
            )
            valid = np.isfinite(best_scores) & (best_scores >= min_scores[:, None])
            results.append(
                pa.table(
                    [
                        query_ids[np.nonzero(valid)[0]],
                        best_ids[valid],
                        best_scores[valid],
                    ],
                    results[0].schema,
                )
            )
    return pa.concat_tables(results)


def _search_tree(
    tree: KdTree,
    ids: np.ndarray,
    rows: _Vectors,
    query_ids: np.ndarray,
    queries: _Vectors,
    min_scores: np.ndarray,
    k: int,
    stretch: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top ``k`` ids and scores per query. Each iteration scans every active query's next-nearest leaf."""
    sq_distances = tree.boxes.squared_gaps(queries.points)
    best_ids = np.zeros((len(sq_distances), k), np.int64)
    best_scores = np.full((len(sq_distances), k), -np.inf)
    for leaf, sq_distance in zip(
        np.argsort(sq_distances).T, np.sort(sq_distances).T, strict=True
    ):
        sq_radius = _squared_search_radius(
            np.maximum(min_scores, best_scores[:, -1]), stretch
        )
        if not len(active := np.flatnonzero(sq_distance <= sq_radius)):
            break
        members = tree.leaves[leaf[active]]
        deltas = rows.points[members] - queries.points[active, None]
        is_candidate = (
            np.einsum("ijk,ijk->ij", deltas, deltas) <= sq_radius[active, None]
        )
        is_candidate &= (members >= 0) & (ids[members] != query_ids[active, None])
        query_idx = active[np.nonzero(is_candidate)[0]]
        row_idx = members[is_candidate]
        dot_products = np.einsum(
            "ij,ij->i", queries.values[query_idx], rows.values[row_idx]
        )
        scores = np.full(members.shape, -np.inf)
        scores[is_candidate] = dot_products / (
            queries.norms[query_idx] * rows.norms[row_idx]
        )

        all_ids, all_scores = np.hstack([best_ids[active], ids[members]]), np.hstack(
            [best_scores[active], scores]
        )
        top_k = np.lexsort((all_ids, -all_scores))[:, :k]
        best_ids[active], best_scores[active] = (
            np.take_along_axis(arr, top_k, 1) for arr in (all_ids, all_scores)
        )
    return best_ids, best_scores
