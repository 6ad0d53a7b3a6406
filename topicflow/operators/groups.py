"""Add group-level aggregates to each row, for groups too large for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.operators.lookups import null_safe_join
from topicflow.operators.ordered import Aggregation

_SALTS = 1024


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: str, **aggregations: Aggregation
) -> DataFrame:
    """Add a column for each named sum, minimum or maximum over the row's group. Null keys form a group.

    A window or a join back on the keys would send a hot key to a single task. Instead, each group is
    salted with a hash of ``salt_by``, which should have high cardinality within the group. Only one partial
    aggregate per salt is merged, and the results are joined back on key and salt.
    """
    salted = df.selectExpr("*", f"pmod(xxhash64({salt_by}), {_SALTS}) AS _salt")
    final_aggs = (
        F.expr(f"{agg.kind}({name}) AS {name}") for name, agg in aggregations.items()
    )
    aggregated = (
        salted.groupBy("_salt", *keys)
        .agg(
            *(
                F.expr(f"{agg.kind}({agg.value}) AS {name}")
                for name, agg in aggregations.items()
            )
        )
        .groupBy(*keys)
        .agg(F.collect_list("_salt").alias("_salt"), *final_aggs)
        .withColumn("_salt", F.explode("_salt"))
    )
    return null_safe_join(salted, aggregated, ["_salt", *keys]).drop("_salt")
