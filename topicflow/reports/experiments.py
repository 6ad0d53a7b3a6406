"""A/B experiment reports on lift, assignment conflicts and audience overlap."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import HOUR_MS, slot
from topicflow.functions.labels import parse_ab_assignments
from topicflow.operators.groups import with_group_aggregates
from topicflow.operators.ordered import (
    max_agg,
    partition_by_range,
    latest,
    min_agg,
    with_preceding_aggregates,
)
from topicflow.session import reliable_checkpoint
from topicflow.sources.tables import (
    select_distinct_events,
    read_device_events,
    read_table,
)

CONTROL_VARIANT = "0"


def _get_device_assignments(events: DataFrame, *extra_group_cols: str) -> DataFrame:
    """Return each device's variant assignments and whether it clicked under each one.

    Most of a device's events repeat the same ``ab`` string, so group first to avoid parsing it for every event.
    """
    return (
        events.filter("clt != '' AND ab != ''")
        .groupBy("clt", "ab", *extra_group_cols)
        .agg(F.expr("bool_or(act <=> 'click') AS clicked"))
        .selectExpr(
            "clt", *extra_group_cols, "clicked", f"inline({parse_ab_assignments('ab')})"
        )
    )


def variant_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each variant's conversion rate, absolute lift over the control, and two-proportion z-score.

    A device converts if it clicks. Devices served multiple variants of an experiment are excluded from it.
    """
    variant_counts = (
        _get_device_assignments(read_table(spark, data_dir, "track_events"))
        .groupBy("experiment", "clt")
        .agg(
            F.expr("min(variant) AS variant"),
            F.expr("max(variant) AS other"),
            F.expr("bool_or(clicked) AS clicked"),
        )
        .filter("variant = other")
        .groupBy("experiment", "variant")
        .agg(
            F.expr("count(*) AS n_devices"), F.expr("count_if(clicked) AS n_converted")
        )
    )

    def build_control_expr(count_col: str) -> str:
        control_count = f"max(IF(variant = '{CONTROL_VARIANT}', {count_col}, NULL)) OVER (PARTITION BY experiment)"
        return f"IF(variant = '{CONTROL_VARIANT}', NULL, {control_count})"

    return (
        variant_counts.selectExpr(
            "*",
            f"{build_control_expr('n_devices')} AS m_devices",
            f"{build_control_expr('n_converted')} AS m_converted",
        )
        .selectExpr(
            "*",
            "n_converted / n_devices AS rate",
            "n_converted / n_devices - m_converted / m_devices AS lift",
            "(n_converted + m_converted) / (n_devices + m_devices) AS pooled",
        )
        .selectExpr(
            *variant_counts.columns,
            "rate",
            "lift",
            "try_divide(lift, sqrt(pooled * (1 - pooled) * (1 / n_devices + 1 / m_devices))) AS z_score",
        )
    )


def variant_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find devices that were served multiple variants of an experiment, and when they first switched.

    Only these devices' events are sorted. They are selected with a semi join on device and hour, which
    spreads a high-volume device across tasks to reduce skew.
    """
    keys = ["experiment", "clt"]
    order_cols = ["time_ms", "record_id"]
    events = (
        read_device_events(spark, data_dir)
        .filter("ab != ''")
        .withColumn("hour", F.expr(slot("time_ms", HOUR_MS)))
    )
    min_max_aggs = {"lowest": min_agg("variant"), "highest": max_agg("variant")}
    conflicts = with_group_aggregates(
        reliable_checkpoint(_get_device_assignments(events, "hour")),
        keys,
        "hour",
        **min_max_aggs,
    ).filter("lowest != highest")
    conflict_events = select_distinct_events(
        events.join(conflicts, ["clt", "hour"], "semi"), "clt", "time_ms", "ab"
    )
    assignments = conflict_events.selectExpr(
        "record_id", "clt", "time_ms", f"inline({parse_ab_assignments('ab')})"
    )
    return (
        with_preceding_aggregates(
            partition_by_range(assignments, keys, order_cols),
            keys,
            order_cols,
            previous=latest("variant"),
        )
        .filter("previous IS NULL OR previous != variant")
        .groupBy(*keys)
        .agg(
            F.expr("array_join(sort_array(collect_set(variant)), ',') AS variants"),
            F.expr("min_by(variant, struct(time_ms, record_id)) AS first_variant"),
            F.expr("max_by(variant, struct(time_ms, record_id)) AS last_variant"),
            F.expr("count(previous) AS n_switches"),
            F.expr("min(IF(previous IS NULL, NULL, time_ms)) AS first_switch_ms"),
        )
        .filter("n_switches > 0")
    )


def experiment_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute audience sizes and the Jaccard index for each pair of experiments that share a device.

    To avoid a device-level self-join, devices are counted by their set of experiments. Each distinct set
    then adds its count to the experiment pairs it contains, all of which appear in the result.
    """
    experiment_sets = (
        _get_device_assignments(read_table(spark, data_dir, "track_events"))
        .groupBy("clt")
        .agg(F.expr("sort_array(collect_set(experiment)) AS names"))
        .groupBy("names")
        .agg(F.expr("count(*) AS n"))
    )
    # Also pair each experiment with itself to get its audience size.
    pair_counts = (
        experiment_sets.selectExpr(
            "n", "names", "posexplode(names) AS (place, experiment_a)"
        )
        .selectExpr(
            "n",
            "experiment_a",
            "explode(slice(names, place + 1, size(names))) AS experiment_b",
        )
        .groupBy("experiment_a", "experiment_b")
        .agg(F.expr("sum(n) AS n_both"))
    )
    audience_size_expr = "max(IF(experiment_a = experiment_b, n_both, NULL))"
    return (
        pair_counts.selectExpr(
            "experiment_a",
            "experiment_b",
            f"{audience_size_expr} OVER (PARTITION BY experiment_a) AS n_a",
            f"{audience_size_expr} OVER (PARTITION BY experiment_b) AS n_b",
            "n_both",
        )
        .filter("experiment_a != experiment_b")
        .selectExpr("*", "n_both / (n_a + n_b - n_both) AS jaccard")
    )
