"""Build each account's state history from the profile topic."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.labels import gender_label
from topicflow.operators.ordered import (
    partition_by_range,
    latest,
    total,
    with_preceding_aggregates,
)
from topicflow.plans.known_topics import PROFILES
from topicflow.sources.feeds import decode_timestamped_records

_END_OF_TIME = 2**63 - 1


def extract_profile_states(records: DataFrame) -> DataFrame:
    """Return one ``state`` (sex, level, vip) per ``uid`` and ``time_ms``, keeping the highest (partition, offset)."""
    state_expr = f"struct({gender_label('gender')} AS sex, level, vip)"
    return (
        decode_timestamped_records(records, PROFILES, ["uid", "gender", "level", "vip"])
        .filter("uid != ''")
        .groupBy("uid", "time_ms")
        .agg(F.expr(f"max_by({state_expr}, struct(partition_no, msg_offset)) AS state"))
    )


def build_version_history(states: DataFrame) -> DataFrame:
    """Collapse consecutive equal states into numbered SCD Type 2 versions, each valid until the next begins.

    Each change closes the previous version, and a trailing sentinel row with a null state emits the current one.
    """
    keys, order_cols = ["uid"], ["time_ms"]
    sentinels = states.groupBy("uid").agg(
        F.expr(f"IF(count(state) > 0, {_END_OF_TIME}L, NULL) AS time_ms")
    )
    timeline = partition_by_range(
        states.unionByName(sentinels, allowMissingColumns=True), keys, order_cols
    )
    changes = with_preceding_aggregates(
        timeline, keys, order_cols, previous=latest("state")
    ).filter("NOT previous <=> state")
    versions = with_preceding_aggregates(
        changes,
        keys,
        order_cols,
        version_no=total("1"),
        valid_from_ms=latest("time_ms"),
    )
    return versions.filter("previous IS NOT NULL").selectExpr(
        "uid",
        "CAST(version_no AS INT) AS version_no",
        "previous.*",
        "valid_from_ms",
        "IF(state IS NULL, NULL, time_ms) AS valid_to_ms",
    )
