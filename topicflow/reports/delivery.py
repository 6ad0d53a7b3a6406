"""Delivery reports on record completeness, latency and volume."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import LOG_DAY, LOGGED_MS, MINUTE_MS
from topicflow.functions.text import parse_integer
from topicflow.operators.decode import decode_valid_records
from topicflow.operators.ordered import (
    max_agg,
    in_fixed_chunks,
    with_preceding_aggregates,
)
from topicflow.operators.percentiles import exact_percentiles
from topicflow.plans.known_topics import REQUESTS, SCHEMAS, TRACKING
from topicflow.plans.rule_catalog import RuleCatalog
from topicflow.sources.feeds import decode_timestamped_records
from topicflow.sources.records import OFFSETS_PER_CHUNK, read_records
from topicflow.sources.tables import (
    select_distinct_events,
    read_daily_volumes,
    read_events,
    read_table,
)

CLOCK_TOLERANCE_MS = 5 * MINUTE_MS


def offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the gaps in consumed offsets for each topic partition."""
    partition_cols = ["topic", "partition_no"]
    offsets = read_table(spark, data_dir, "topic_records").select(
        *partition_cols, "msg_offset"
    )
    chunked = in_fixed_chunks(offsets, "msg_offset", OFFSETS_PER_CHUNK)
    by_gap_length = (
        with_preceding_aggregates(
            chunked, partition_cols, ["msg_offset"], previous=max_agg("msg_offset")
        )
        .groupBy(
            *partition_cols, F.expr("coalesce(msg_offset - previous - 1, 0) AS gap")
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr("min(msg_offset) AS lowest"),
            F.expr("max(msg_offset) AS highest"),
        )
    )
    return by_gap_length.groupBy(*partition_cols).agg(
        F.expr("sum(n) AS n_records"),
        F.expr("min(lowest) AS first_offset"),
        F.expr("max(highest) AS last_offset"),
        F.expr("sum(IF(gap > 0, n, 0)) AS n_gaps"),
        F.expr("sum(gap * n) AS n_missing"),
        F.expr("max(gap) AS longest_gap"),
        F.expr("max_by(IF(gap > 0, lowest - gap, NULL), gap) AS longest_gap_start"),
    )


def collector_line_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count missing and duplicate lines in each collector log file. Line numbers start at 1."""
    line_counts = (
        read_table(spark, data_dir, "track_events")
        .filter("meta__host != '' AND meta__file_name != ''")
        .selectExpr(
            "meta__host AS host",
            "meta__file_name AS file_name",
            f"{parse_integer('meta__line_number')} AS number",
        )
        .groupBy("host", "file_name", F.expr("IF(number >= 1, number, NULL) AS line"))
        .count()
    )
    return line_counts.groupBy("host", "file_name").agg(
        F.expr("count(line) AS n_lines"),
        F.expr("coalesce(max(line), 0) AS last_line"),
        F.expr("coalesce(max(line), 0) - count(line) AS n_lost"),
        F.expr("sum(IF(line IS NULL, 0, count - 1)) AS n_doubled"),
        F.expr("sum(IF(line IS NULL, count, 0)) AS n_unnumbered"),
    )


def collector_lags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact collector-to-broker latency percentiles for tracking records, per collector and log day."""
    lags = decode_timestamped_records(
        read_records(spark, data_dir, TRACKING), TRACKING, ["meta__host"]
    ).selectExpr(
        "meta__host AS host", f"{LOG_DAY} AS log_day", f"{LOGGED_MS} - time_ms AS lag"
    )
    percentiles = {"p50_ms": 50, "p95_ms": 95, "p99_ms": 99, "max_ms": 100}
    sum_exprs = {"n_records": "1", "n_over_minute": f"IF(lag > {MINUTE_MS}, 1, 0)"}
    report = exact_percentiles(lags, ["host", "log_day"], "lag", percentiles, sum_exprs)
    return report.select("host", "log_day", "n_records", *percentiles, "n_over_minute")


def client_clock_skews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count client timestamps that are missing, in seconds, or skewed from collector time, per app version."""
    is_epoch_seconds = "et BETWEEN 1000000000 AND 9999999999"
    events = select_distinct_events(
        read_events(spark, data_dir).filter("time_ms IS NOT NULL"),
        "av",
        "et",
        "time_ms",
    )
    skews = events.selectExpr(
        "av",
        "et",
        f"CASE WHEN et > 0 AND NOT {is_epoch_seconds} THEN et - time_ms END AS skew",
    )
    count_conditions = {
        "n_events": "true",
        "n_missing": "et <= 0",
        "n_seconds": is_epoch_seconds,
        "n_ahead": f"skew > {CLOCK_TOLERANCE_MS}",
        "n_behind": f"skew < -{CLOCK_TOLERANCE_MS}",
        "n_in_step": f"abs(skew) <= {CLOCK_TOLERANCE_MS}",
    }
    sum_exprs = {
        name: f"IF({condition}, 1, 0)" for name, condition in count_conditions.items()
    }
    return exact_percentiles(skews, ["av"], "skew", {"median_skew_ms": 50}, sum_exprs)


def endpoint_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report requests, server errors, bytes and exact latency percentiles per API endpoint and log day.

    ``total_bytes`` is null if a group's sum overflows a 64-bit integer.
    """
    requests = (
        decode_valid_records(
            read_records(spark, data_dir, REQUESTS),
            SCHEMAS[REQUESTS],
            ["path", "status", "cost", "bytes"],
        )
        .filter("path != '' AND status > 0")
        .selectExpr(
            "substring_index(path, '?', 1) AS endpoint",
            f"{LOG_DAY} AS log_day",
            "status",
            "cost",
            "bytes",
        )
    )
    sum_exprs = {
        "n_requests": "1",
        "n_errors": "IF(status >= 500, 1, 0)",
        "total_bytes": "CAST(bytes AS DECIMAL(19))",
    }
    metrics = exact_percentiles(
        requests,
        ["endpoint", "log_day"],
        "cost",
        {"p50_cost": 50, "p95_cost": 95},
        sum_exprs,
    )
    return metrics.withColumn("total_bytes", F.col("total_bytes").try_cast("bigint"))


def volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag days when a topic's volume is missing, below half its baseline, or above twice its baseline.

    The baseline is the median for the same weekday over the previous four weeks and needs at least three values.
    Each topic has one row per day, so the window partitions are small.
    """
    calendar = (
        read_daily_volumes(spark, data_dir)
        .selectExpr("*", "lead(day) OVER (PARTITION BY topic ORDER BY day) AS next_day")
        .selectExpr(
            "*",
            "explode(sequence(day, coalesce(date_sub(next_day, 1), day))) AS any_day",
        )
        .selectExpr(
            "topic",
            "IF(any_day = day, num_from_kafka, NULL) AS num_from_kafka",
            "any_day AS day",
        )
    )
    lag_exprs = ", ".join(
        f"lag(num_from_kafka, {7 * n}) OVER (PARTITION BY topic ORDER BY day)"
        for n in (1, 2, 3, 4)
    )
    median_expr = "CASE size(usual) WHEN 3 THEN CAST(usual[1] AS DOUBLE) WHEN 4 THEN usual[1] / 2 + usual[2] / 2 END"
    alert_expr = (
        "CASE WHEN num_from_kafka IS NULL THEN 'missing' WHEN num_from_kafka < baseline / 2 THEN 'drop'"
        " WHEN num_from_kafka > baseline * 2 THEN 'spike' END"
    )
    return (
        calendar.selectExpr("*", f"array({lag_exprs}) AS weeks")
        .selectExpr("*", "sort_array(array_compact(weeks)) AS usual")
        .selectExpr("*", f"{median_expr} AS baseline")
        .selectExpr(
            "topic", "day", f"{alert_expr} AS alert", "num_from_kafka", "baseline"
        )
        .filter("alert IS NOT NULL")
    )


def chain_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile daily record counts written by upstream jobs with those read by each topic's own job."""
    edges = RuleCatalog.stored(spark, data_dir).topic_edges().toDF("feeder", "topic")
    flow_metrics = read_table(spark, data_dir, "flow_monitor")
    upstream_counts = (
        edges.selectExpr("*", "count(*) OVER (PARTITION BY topic) AS n_feeders")
        .join(flow_metrics.withColumnRenamed("topic", "feeder"), "feeder")
        .groupBy("topic", "dt", "n_feeders")
        .agg(F.expr("count(*) AS n_reporting"), F.expr("sum(num_into_kafka) AS n_sent"))
    )
    return upstream_counts.join(flow_metrics, ["topic", "dt"]).selectExpr(
        "topic",
        "dt",
        "n_feeders",
        "n_reporting",
        "n_sent",
        "num_from_kafka AS n_received",
        "n_sent - num_from_kafka AS n_lost",
    )
