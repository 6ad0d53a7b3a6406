"""Operations on IP ranges with inclusive bounds ``lo`` and ``hi``, avoiding pairwise comparisons."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.operators.groups import with_group_aggregates
from topicflow.operators.ordered import (
    max_agg,
    in_fixed_chunks,
    partition_by_range,
    latest,
    min_agg,
    total,
    with_preceding_aggregates,
)

_ADDRESS_BITS = 32
_CHUNK_WIDTH = 2**20


def _blocks_containing_start(ranges: DataFrame, order_col: str) -> DataFrame:
    """Return the CIDR blocks containing each range's start, one per level. A block has 2^level addresses."""
    levels = ranges.selectExpr(
        order_col, "lo", f"explode(sequence(0, {_ADDRESS_BITS})) AS level"
    )
    return levels.selectExpr(
        "level", "shiftright(lo, level) AS block", f"{order_col} AS starter"
    )


def _split_into_blocks(ranges: DataFrame, order_col: str) -> DataFrame:
    """Split each range into a minimal set of CIDR blocks, at most two per level."""
    boundary_blocks = (
        "array(IF(first % 2 = 1, first, NULL), IF(end % 2 = 1, end - 1, NULL))"
    )
    return (
        ranges.selectExpr(
            order_col, "lo", "hi", f"explode(sequence(0, {_ADDRESS_BITS})) AS level"
        )
        .selectExpr(
            order_col,
            "level",
            "-shiftright(-lo, level) AS first",
            "shiftright(hi + 1, level) AS end",
        )
        .filter("first < end")
        .selectExpr(
            "level", f"explode({boundary_blocks}) AS block", f"{order_col} AS holder"
        )
        .filter("block IS NOT NULL")
    )


def find_overlaps_with_earlier(ranges: DataFrame, order_col: str) -> DataFrame:
    """Return the ``order_col`` values of ranges that overlap a range with a lower ``order_col``.

    Two ranges overlap if one contains the other's start. A sweep finds the starts inside another range.
    These are matched to their containing ranges by CIDR block, where only the minimum ``order_col`` on
    each side is needed. This keeps the work linear even if all ranges overlap.
    """
    with_max_end = with_preceding_aggregates(
        partition_by_range(ranges, [], ["lo", order_col]),
        [],
        ["lo", order_col],
        reach=max_agg("hi"),
    )
    start_blocks = _blocks_containing_start(
        with_max_end.filter("lo <= reach"), order_col
    )
    all_blocks = start_blocks.unionByName(
        _split_into_blocks(ranges, order_col), allowMissingColumns=True
    )
    min_order_aggs = {
        "first_starter": min_agg("starter"),
        "first_holder": min_agg("holder"),
    }
    return (
        with_group_aggregates(
            all_blocks, ["level", "block"], "starter, holder", **min_order_aggs
        )
        .filter(
            "first_starter IS NOT NULL AND (first_holder < starter OR first_starter < holder)"
        )
        .selectExpr(f"coalesce(starter, holder) AS {order_col}")
        .distinct()
    )


def merge_adjacent_ranges(ranges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge adjacent ranges with equal keys, counting them in ``n_ranges``. Ranges must not overlap.

    Gaps and islands: per key, the number of uncovered addresses below a range increases only at a gap.
    """
    chunked = in_fixed_chunks(ranges, "lo", _CHUNK_WIDTH)
    return (
        with_preceding_aggregates(chunked, keys, ["lo"], covered=total("hi - lo + 1"))
        .groupBy(*keys, F.expr("lo - coalesce(covered, 0)"))
        .agg(
            F.expr("min(lo) AS lo"),
            F.expr("max(hi) AS hi"),
            F.expr("count(*) AS n_ranges"),
        )
        .select("lo", "hi", *keys, "n_ranges")
    )


def overlay_ranges(
    old_ranges: DataFrame, new_ranges: DataFrame, value_cols: Sequence[str]
) -> DataFrame:
    """Return the maximal intervals over which two tables of disjoint ranges both have constant values.

    Output columns ``old`` and ``new`` are structs of ``value_cols``, null where that table has no range.
    The points where either table's value changes are swept in order, in at most 4,097 chunks.
    """

    def extract_boundaries(ranges: DataFrame, side: str) -> DataFrame:
        value = f"struct({', '.join(value_cols)})"
        return ranges.selectExpr(
            f"stack(2, lo, {value}, NULL, hi + 1, NULL, {value}) AS (point, {side}_opens, {side}_closes)"
        )

    def build_change_expr(side: str) -> str:
        value_after = f"any_value({side}_opens, true)"
        value_before = f"any_value({side}_closes, true)"
        return f"IF({value_after} <=> {value_before}, NULL, named_struct('becomes', {value_after})) AS {side}_change"

    changes = (
        extract_boundaries(old_ranges, "old")
        .unionByName(extract_boundaries(new_ranges, "new"), allowMissingColumns=True)
        .groupBy("point")
        .agg(F.expr(build_change_expr("old")), F.expr(build_change_expr("new")))
        .dropna(how="all", subset=["old_change", "new_change"])
    )
    segments = with_preceding_aggregates(
        in_fixed_chunks(changes, "point", _CHUNK_WIDTH),
        [],
        ["point"],
        lo=max_agg("point"),
        old_state=latest("old_change"),
        new_state=latest("new_change"),
    )
    return segments.filter("lo IS NOT NULL").selectExpr(
        "lo", "point - 1 AS hi", "old_state.becomes AS old", "new_state.becomes AS new"
    )
