"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topicflow.session import new_scratch_path, small_frame, stored

BROADCAST_BYTES = 32 * 2**20
_BUCKETS_PER_HALVING = 16


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col("`" + name.replace("`", "``") + "`")


def columns_except(rows: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the column names not in ``names``, compared case-insensitively."""
    excluded = {name.lower() for name in names}
    return [name for name in rows.columns if name.lower() not in excluded]


def temp_column_name(purpose: str) -> str:
    """Generate a unique temporary column name to avoid collisions with input columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:8]}"


def saved(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise a DataFrame to shared storage so it is computed once and survives executor loss."""
    return stored(rows, new_scratch_path(rows.sparkSession, purpose))


def broadcast_if_small(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialise the smaller side of a join, and broadcast it to avoid a shuffle if it fits in ``BROADCAST_BYTES``."""
    rows = saved(rows, purpose)
    (size_bytes,) = rows.selectExpr(
        "coalesce(sum(octet_length(to_json(struct(*)))), 0)"
    ).first()
    return F.broadcast(rows) if size_bytes <= BROADCAST_BYTES else rows


def bounded_sample(
    rows: DataFrame,
    key: Column,
    size: Column,
    budget: int,
    stratum: Column | None = None,
) -> DataFrame:
    """Return a deterministic random sample with total ``size`` at most ``budget``, split evenly across strata.

    Rows are hashed by ``key`` into buckets of geometrically decreasing size, and each stratum takes the
    buckets that fit its budget, smallest first. Only bucket sizes are collected to the driver.
    """
    bucket_col = temp_column_name("lot")
    stratum_col = temp_column_name("stratum")
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(budget)), 11) + 1) / 2.0**53
    bucketed_df = rows.withColumns(
        {
            bucket_col: F.floor(-_BUCKETS_PER_HALVING * F.log2(uniform)),
            stratum_col: F.lit("") if stratum is None else stratum.cast("string"),
        }
    )
    bucket_sizes = (
        bucketed_df.groupBy(stratum_col, bucket_col)
        .agg(F.sum(F.greatest(size, F.lit(1))))
        .collect()
    )
    stratum_budget = budget // max(
        1, len({stratum_name for stratum_name, _, _ in bucket_sizes})
    )
    used_budget = defaultdict(int)
    selected_buckets = []
    for stratum_name, bucket_id, bucket_size in sorted(
        bucket_sizes, key=lambda row: -row[bucket_col]
    ):
        if used_budget[stratum_name] + bucket_size <= stratum_budget:
            used_budget[stratum_name] += bucket_size
            selected_buckets.append((stratum_name, bucket_id))
    selected_buckets_df = small_frame(
        rows.sparkSession,
        selected_buckets,
        f"{stratum_col} string, {bucket_col} bigint",
    )
    return bucketed_df.join(
        F.broadcast(selected_buckets_df), [stratum_col, bucket_col], "left_semi"
    ).drop(stratum_col, bucket_col)
