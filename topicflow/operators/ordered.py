"""Running sums, maxima and previous values per key, for keys too large for a single task.

A regular window sends all rows of a key to one task. Here each key's rows are split into consecutive
*chunks*. Each chunk is scanned independently, seeded with the aggregate of the preceding chunks, so
only the partial aggregates, one row per chunk, are shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.epochs import slot
from topicflow.session import reliable_checkpoint

CHUNK = "_chunk"


def partition_by_range(
    rows: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Range-partition rows into chunks of roughly equal size, regardless of the key and sort value distribution.

    Partition boundaries are sampled, so the result is checkpointed to give every consumer the same chunks.
    """
    return reliable_checkpoint(
        rows.repartitionByRange(*keys, *order_cols).withColumn(
            CHUNK, F.spark_partition_id()
        )
    )


def in_fixed_chunks(rows: DataFrame, position: str, width: int) -> DataFrame:
    """Bucket rows by ``position``, a number unique within each key, so no chunk exceeds ``width`` rows per key."""
    return rows.selectExpr("*", f"{slot(position, width)} AS {CHUNK}")


@dataclass(frozen=True)
class Aggregation:
    """A ``sum``, ``min``, ``max`` or ``last`` aggregation over a SQL expression. Nulls are ignored."""

    kind: str
    value: str

    def running(self, column: str, window: str) -> str:
        agg_expr = (
            f"last({column}, true)" if self.kind == "last" else f"{self.kind}({column})"
        )
        return f"{agg_expr} OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"

    def of_chunk(self, column: str, order_cols: Sequence[str]) -> str:
        if self.kind == "last":
            return f"max_by({column}, IF({column} IS NULL, NULL, struct({', '.join(order_cols)})))"
        return f"{self.kind}({column})"


def total(expr: str) -> Aggregation:
    return Aggregation("sum", expr)


def min_agg(expr: str) -> Aggregation:
    return Aggregation("min", expr)


def max_agg(expr: str) -> Aggregation:
    return Aggregation("max", expr)


def latest(expr: str) -> Aggregation:
    return Aggregation("last", expr)


def with_preceding_aggregates(
    chunked: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[str],
    **aggregations: Aggregation,
) -> DataFrame:
    """Add a column for each named aggregation over the key's preceding rows, or null if there are none."""
    values = chunked.selectExpr(
        "*", *(f"{agg.value} AS {name}" for name, agg in aggregations.items())
    )

    chunk_window = (
        f"PARTITION BY {', '.join(keys)} " if keys else ""
    ) + f"ORDER BY {CHUNK}"
    seed_rows = (
        values.groupBy(*keys, CHUNK)
        .agg(
            *(
                F.expr(f"{agg.of_chunk(name, order_cols)} AS {name}")
                for name, agg in aggregations.items()
            )
        )
        .selectExpr(
            *keys,
            CHUNK,
            *(
                f"{agg.running(name, chunk_window)} AS {name}"
                for name, agg in aggregations.items()
            ),
        )
        .dropna(how="all", subset=list(aggregations))
    )

    row_window = f"PARTITION BY {', '.join([*keys, CHUNK])} ORDER BY _is_row, {', '.join(order_cols)}"
    return (
        values.selectExpr("*", "true AS _is_row")
        .unionByName(
            seed_rows.selectExpr("*", "false AS _is_row"), allowMissingColumns=True
        )
        .selectExpr(
            *chunked.columns,
            "_is_row",
            *(
                f"{agg.running(name, row_window)} AS {name}"
                for name, agg in aggregations.items()
            ),
        )
        .filter("_is_row")
        .drop("_is_row")
    )
