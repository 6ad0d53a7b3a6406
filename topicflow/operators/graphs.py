"""Graph algorithms as iterative joins. Each iteration is checkpointed, and there is no iteration limit."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.operators.groups import with_group_aggregates
from topicflow.operators.ordered import min_agg, total
from topicflow.session import cached, configured, reliable_checkpoint

DAMPING = 0.85
_EDGES_PER_TASK = 100_000


def shortest_paths(
    edges: DataFrame, may_begin: str = "true", steps_per_iteration: int = 6
) -> DataFrame:
    """Return ``source``, ``target`` and ``hops`` for the shortest paths whose first edge satisfies ``may_begin``.

    Breadth-first search extends only the frontier, one edge at a time, to avoid joining paths to each other at hubs.
    """
    edges = reliable_checkpoint(edges.distinct(), eager=True)
    next_edges = edges.selectExpr("source AS target", "target AS next")
    paths = frontier = edges.filter(may_begin).selectExpr(
        "source", "target", "1 AS hops"
    )
    depth = 1
    while not frontier.isEmpty():
        for _ in range(steps_per_iteration):
            extended = frontier.join(next_edges, "target")
            frontier = extended.selectExpr(
                "source", "next AS target", "hops + 1 AS hops"
            ).distinct()
            paths = paths.unionByName(frontier)
        paths = reliable_checkpoint(
            paths.groupBy("source", "target").agg(F.expr("min(hops) AS hops")),
            eager=True,
        )
        depth += steps_per_iteration
        frontier = paths.filter(f"hops = {depth}")
    return paths


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` to ``root``, the smallest node in its component. Root nodes themselves are omitted.

    ``links`` is an edge list with columns ``a`` and ``b``. Implements the alternating large-star/small-star
    algorithm of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count
    never grows, and a node's neighbours are never gathered in a single task, regardless of its degree.
    """
    edges = links.filter("a != b").selectExpr(
        "greatest(a, b) AS node", "least(a, b) AS root"
    )
    while not _is_star_forest(
        edges := reliable_checkpoint(edges.distinct(), eager=True)
    ):
        bidirectional_edges = edges.selectExpr(
            "stack(2, node, root, root, node) AS (centre, neighbour)"
        )
        large_star_edges = reliable_checkpoint(
            with_group_aggregates(
                bidirectional_edges, ["centre"], "neighbour", next=min_agg("neighbour")
            )
            .filter("neighbour > centre")
            .selectExpr("neighbour AS node", "least(next, centre) AS root")
        )
        edges = with_group_aggregates(
            large_star_edges, ["node"], "root", least=min_agg("root")
        ).selectExpr("IF(root = least, node, root) AS node", "least AS root")
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every non-root node has exactly one edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (end, has_root)")
    return (
        endpoints.groupBy("end")
        .agg(F.expr("bool_or(has_root) AND count(*) > 1 AS tangled"))
        .filter("tangled")
        .isEmpty()
    )


def page_rank(
    nodes: DataFrame,
    edges: DataFrame,
    tolerance: float = 1e-8,
    steps_per_iteration: int = 6,
) -> DataFrame:
    """Compute the PageRank ``score`` of each ``node`` from edges with ``source``, ``target`` and ``weight``.

    The random walk follows an edge with probability ``DAMPING``. Otherwise, or from a dangling node,
    it teleports to a random node. The scores are proportional to the solution of x = 1 + Ax, where A
    is the damped transition matrix. Iteration stops once every node's residual 1 + Ax - x is within
    ``tolerance``, which also bounds every node's relative error.

    Each iteration propagates the residual several steps, then picks the combination of those steps
    that minimises the remaining residual. Only a small matrix of sums is collected to the driver.
    """
    transitions = reliable_checkpoint(_build_transitions(nodes, edges), eager=True)
    node_shards = transitions.groupBy(F.expr("source AS node")).agg(
        F.expr("max(shard) AS last_shard")
    )
    state = node_shards.selectExpr("*", "0D AS x", "1D AS r0")
    num_transitions, has_hubs = transitions.selectExpr(
        "count(*)", "bool_or(shard > 0)"
    ).first()
    join_keys = ["source", "shard"] if has_hubs else ["source"]

    # The edges are partitioned once and never reshuffled, so there is no need to re-optimise the plan at each step.
    spark_conf = {
        "spark.sql.shuffle.partitions": str(1 + num_transitions // _EDGES_PER_TASK),
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.constraintPropagation.enabled": "false",
    }
    with configured(nodes.sparkSession, spark_conf), cached(
        transitions.repartition(*join_keys)
    ) as transitions:
        max_residual, score_sum = np.inf, 0.0
        while max_residual > tolerance:
            for step in range(steps_per_iteration):
                state = _propagate_residual(state, transitions, join_keys, step)
            state, max_residual, score_sum = _combine_steps(
                reliable_checkpoint(state, eager=True), steps_per_iteration
            )
    return state.selectExpr("node", f"x / {score_sum!r}D AS score")


def _build_transitions(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Normalise edge weights per source into ``share``, and shard the edges of high-degree nodes.

    Each node also gets a self-loop with a null ``share``, which preserves its state columns during propagation.
    """
    edges_with_totals = with_group_aggregates(
        edges, ["source"], "target", all_weight=total("weight"), degree=total("1")
    )
    shard_expr = f"pmod(xxhash64(target), 1 + degree div {_EDGES_PER_TASK}) AS shard"
    transitions = edges_with_totals.selectExpr(
        "source", shard_expr, "target", "weight / all_weight AS share"
    )
    return transitions.union(
        nodes.selectExpr("node", "0L", "node", "CAST(NULL AS DOUBLE)")
    )


def _propagate_residual(
    state: DataFrame, transitions: DataFrame, join_keys: list[str], step: int
) -> DataFrame:
    """Add column r<step + 1> by damping r<step> and propagating it along the edges."""
    sharded_state = state.selectExpr(
        "*", "node AS source", "explode(sequence(0L, last_shard)) AS shard"
    )
    passthrough_cols = (
        F.expr(f"max(IF(share IS NULL, {name}, NULL)) AS {name}")
        for name in state.columns[1:]
    )
    return (
        transitions.join(sharded_state.hint("shuffle_hash"), join_keys)
        .groupBy(F.expr("target AS node"))
        .agg(
            *passthrough_cols,
            F.expr(f"coalesce({DAMPING}D * sum(share * r{step}), 0D) AS r{step + 1}"),
        )
    )


def _combine_steps(state: DataFrame, num_steps: int) -> tuple[DataFrame, float, float]:
    """Apply the propagation steps to x. Return the new state, its maximum absolute residual and the sum of x.

    Adding step j with weight 1 + e[j] leaves the residual r<num_steps> - sum(e[j] * deltas[j]). The baseline
    e = 0 always reduces the residual's L1 norm, so the least-squares fit is used only when it does better.
    """
    deltas = [f"(r{j} - r{j + 1})" for j in range(num_steps)]

    def build_update_exprs(corrections: Sequence[float]) -> tuple[str, str]:
        increment = " + ".join(f"{1 + e!r}D * r{j}" for j, e in enumerate(corrections))
        reduction = " + ".join(
            f"{e!r}D * {delta}" for e, delta in zip(corrections, deltas, strict=True)
        )
        return f"x + {increment}", f"r{num_steps} - ({reduction})"

    candidates = [
        build_update_exprs([0.0] * num_steps),
        build_update_exprs(_fit_least_squares(state, deltas, f"r{num_steps}")),
    ]
    metrics = state.selectExpr(
        *(
            f"struct(sum(abs({r})) AS left, max(abs({r})) AS largest, sum({x}) AS mass)"
            for x, r in candidates
        )
    ).first()
    best, (x, residual) = min(
        zip(metrics, candidates, strict=True), key=lambda pair: pair[0].left or 0.0
    )
    new_state = state.selectExpr("node", "last_shard", f"{x} AS x", f"{residual} AS r0")
    return new_state, best.largest or 0.0, best.mass or 1.0


def _fit_least_squares(
    df: DataFrame, predictors: Sequence[str], target: str
) -> list[float]:
    """Return the least-squares coefficients, building the normal equations in a single aggregation."""
    sums = df.selectExpr(
        *(
            f"coalesce(sum({a} * {b}), 0D)"
            for a in predictors
            for b in [*predictors, target]
        )
    )
    products = np.reshape(sums.first(), (len(predictors), -1))
    scale = np.sqrt(products.diagonal()).clip(min=np.finfo(float).tiny ** 0.5)
    scaled_gram = products[:, :-1] / np.outer(scale, scale)
    return (
        np.linalg.lstsq(scaled_gram, products[:, -1] / scale, rcond=1e-12)[0] / scale
    ).tolist()
