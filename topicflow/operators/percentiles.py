"""Exact percentiles per group, without shuffling a whole group to a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.operators.lookups import null_safe_join
from topicflow.operators.ordered import (
    CHUNK,
    partition_by_range,
    total,
    with_preceding_aggregates,
)


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    percentiles: Mapping[str, int],
    sum_exprs: Mapping[str, str],
) -> DataFrame:
    """Return one row per group with the named sums and the named percentiles of ``value_col``.

    Uses the nearest-rank method: percentile p is the value at rank ceil(p * n / 100) among the n non-null
    values in ascending order, so 100 is the maximum. Values are pre-aggregated into counts before the
    shuffle, then ranked in chunks.
    """
    value_counts = df.groupBy(*keys, value_col).agg(
        F.expr(f"count({value_col}) AS _count"),
        *(F.expr(f"sum({expr}) AS {name}") for name, expr in sum_exprs.items()),
    )
    chunked = partition_by_range(value_counts, keys, [value_col])
    group_sizes = (
        chunked.groupBy(*keys, CHUNK)
        .agg(F.expr("sum(_count) AS _size"))
        .selectExpr(
            *keys, CHUNK, f"sum(_size) OVER (PARTITION BY {', '.join(keys)}) AS _size"
        )
    )
    ranked = with_preceding_aggregates(
        chunked, keys, [value_col], _below=total("_count")
    )

    def build_percentile_expr(percent: int) -> str:
        return f"min(IF((coalesce(_below, 0) + _count) * 100 >= {percent} * _size, {value_col}, NULL))"

    return (
        null_safe_join(ranked, group_sizes, [*keys, CHUNK])
        .groupBy(*keys)
        .agg(
            *(F.expr(f"sum({name}) AS {name}") for name in sum_exprs),
            *(
                F.expr(f"{build_percentile_expr(percent)} AS {name}")
                for name, percent in percentiles.items()
            ),
        )
    )
