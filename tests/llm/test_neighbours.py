"""Tests comparing projection-based approximate nearest neighbour search with brute force."""

import math

import numpy as np
import pytest

from tests.llm.texts import read_table_rows, with_conflicting_columns
from topicflow.llm.kd_tree import KdTree, chi_square_quantile
from topicflow.llm.neighbours import NeighbourIndex
from topicflow.llm.queries import nearest_embeddings
from topicflow.session import small_frame


def embeddings(spark, rows):
    return small_frame(spark, rows, "vec_id bigint, embedding array<double>")


def cosine(a, b):
    return math.fsum(x * y for x, y in zip(a, b, strict=True)) / (
        math.hypot(*a) * math.hypot(*b)
    )


def recall(results, vectors):
    """Validate scores and ranks, then return recall@5 against the exact nearest neighbours."""
    ground_truth = set()
    for query_id in (vec_id for vec_id in vectors if vec_id % 50 == 0):
        ranked = sorted(
            (-cosine(vectors[query_id], vector), vec_id)
            for vec_id, vector in vectors.items()
            if vec_id != query_id
        )
        ground_truth |= {(query_id, vec_id) for _, vec_id in ranked[:5]}
        query_results = sorted(
            (row for row in results if row.query_id == query_id),
            key=lambda row: (-row.score, row.vec_id),
        )
        assert [row.rank for row in query_results] == [1, 2, 3, 4, 5]
    for row in results:
        assert row.score == pytest.approx(
            cosine(vectors[row.query_id], vectors[row.vec_id]), abs=1e-12
        )
    return len(ground_truth & {(row.query_id, row.vec_id) for row in results}) / len(
        ground_truth
    )


def test_chi_square_quantiles_match_reference_values():
    assert chi_square_quantile(0.99, 16) == pytest.approx(32.000, abs=1e-3)
    assert chi_square_quantile(0.95, 1) == pytest.approx(3.841, abs=1e-3)


def test_kd_tree_stores_each_point_once_within_leaf_bounding_box():
    points = np.random.default_rng(0).normal(size=(1001, 4))
    tree = KdTree(points, 20)
    assert (
        sorted(tree.leaves[tree.leaves >= 0]) == list(range(1001))
        and tree.leaves.shape[1] <= 20
    )
    assert not tree.boxes.squared_gaps(points)[
        np.arange(1001), tree.leaf_of(points)
    ].any()


def test_recall_with_clusters_noise_and_duplicate_vectors(spark, many_chunks):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(20, 32))[
        rng.integers(20, size=1000)
    ] + 0.1 * rng.normal(size=(1000, 32))
    matrix = rng.permutation(
        np.vstack([clustered, rng.normal(size=(1000, 32)), np.ones((1000, 32))])
    )
    vectors = dict(enumerate(matrix.tolist()))
    df = embeddings(spark, vectors.items())
    index = NeighbourIndex.build(df, block_rows=16, sample_values=32 * 500)
    assert index.rows.count() == 3000 and max(index.n_parts) > 50
    assert recall(index.search(df.filter("vec_id % 50 = 0")).collect(), vectors) >= 0.97


def test_handles_edge_case_vectors_ties_and_few_candidates(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [math.nan, 1.0],
        [1.0, -math.inf],
    ]
    valid_rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [1e300, 0.0]),
        (2, [1e-300]),
        (1, [-3.0, 4.0]),
    ]
    df = embeddings(
        spark,
        [
            *valid_rows,
            (None, [1.0, 0.0]),
            *((50 * (i + 1), v) for i, v in enumerate(invalid_vectors)),
        ],
    )
    df = with_conflicting_columns(df, "id", "vector", "cell", "score")
    results = NeighbourIndex.build(df).search(df.filter("vec_id % 50 = 0")).collect()
    assert sorted(map(tuple, results)) == [
        (0, 1, 2, 1.0),
        (0, 2, 3, 1.0),
        (0, 3, 1, -0.6),
    ]


def test_empty_index_returns_no_results(spark):
    assert (
        NeighbourIndex.build(embeddings(spark, []))
        .search(embeddings(spark, [(0, [1.0, 2.0])]))
        .isEmpty()
    )


def test_recall_on_sample(spark, largest_sample):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in read_table_rows(largest_sample, "embeddings")
    }
    assert (
        recall(nearest_embeddings(spark, largest_sample.folder).collect(), vectors)
        >= 0.97
    )
