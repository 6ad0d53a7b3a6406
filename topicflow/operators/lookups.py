"""Joins on nullable or heavily skewed keys, such as the topic name."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import reliable_checkpoint

BROADCAST_BYTES = 256 * 2**20


def null_safe_join(
    left: DataFrame, right: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Inner join on identically named columns using null-safe equality."""
    right_aliases = {key: f"_right_{key}" for key in join_keys}
    join_condition = F.expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in right_aliases.items())
    )
    return left.join(right.withColumnsRenamed(right_aliases), join_condition).drop(
        *right_aliases.values()
    )


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Perform a null-safe inner join without shuffling all rows of a hot key to a single task.

    The lookup table's size is measured, since Spark's estimate for a derived table can be far off. It is
    broadcast if small enough. Otherwise ``df`` is salted and the lookup table is replicated once per core.
    """
    lookup_df = reliable_checkpoint(lookup_df)
    (size_bytes,) = lookup_df.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    if size_bytes <= broadcast_bytes:
        return null_safe_join(df, F.broadcast(lookup_df), join_keys)
    num_salts = df.sparkSession.sparkContext.defaultParallelism
    salted = df.selectExpr("*", f"pmod(xxhash64(*), {num_salts}) AS _salt")
    replicated = lookup_df.selectExpr(
        "*", f"explode(sequence(0L, {num_salts - 1})) AS _salt"
    )
    return null_safe_join(salted, replicated, ["_salt", *join_keys]).drop("_salt")
