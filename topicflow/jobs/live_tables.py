"""Stateful streaming jobs over the stored log. Batches span multiple days, so state is partitioned by day."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import DAY_MS, HOUR_MS, LOGGED_MS, epoch_ms, slot
from topicflow.operators.lookups import null_safe_join
from topicflow.operators.regions import UNKNOWN, RegionIndex
from topicflow.session import new_scratch_path, reliable_checkpoint
from topicflow.sinks.compacted_table import TARGET_FILE_BYTES
from topicflow.sources.records import (
    POSITION,
    WindowedReplaySource,
    create_stored_log_source,
)
from topicflow.sources.tables import load_regions, table_path
from topicflow.streaming.landing import EVENT_HOUR, HourlyPartitionWriter
from topicflow.streaming.lateness import LateRecordSplitter
from topicflow.streaming.push_opens import PushOpenMatcher
from topicflow.streaming.resends import ResendFilter
from topicflow.streaming.sessions import IncrementalSessionizer
from topicflow.streaming.windows import MalformedRateMonitor, RegionTrafficJob


def land_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the tracking topic partitioned by event hour, and count records, devices and late arrivals per hour."""
    job = HourlyPartitionWriter(
        spark,
        create_stored_log_source(spark, data_dir),
        new_scratch_path(spark, "landing"),
        load_regions(spark, data_dir),
    )
    is_late = f"{slot(LOGGED_MS, HOUR_MS)} > {slot(epoch_ms('server_time'), HOUR_MS)}"
    return (
        job.catch_up()
        .events.read(spark)
        .groupBy(*EVENT_HOUR)
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("count(DISTINCT clt) AS n_devices"),
            F.expr(f"count_if(country = '{UNKNOWN}') AS n_unknown"),
            F.expr(f"count_if({is_late}) AS n_logged_later"),
        )
    )


def compact_landed_hours(
    spark: SparkSession, data_dir: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Ingest the tracking topic one log day at a time, compact each hourly partition, and read back its statistics."""
    source = WindowedReplaySource(table_path(data_dir, "topic_records"), DAY_MS)
    table = (
        HourlyPartitionWriter(
            spark, source, new_scratch_path(spark, "landing"), RegionIndex.empty(spark)
        )
        .catch_up()
        .events
    )
    files_before_df = reliable_checkpoint(
        table.folders()
        .groupBy(*EVENT_HOUR)
        .agg(F.expr("sum(n_files) AS n_files_before")),
        eager=True,
    )
    table.compact(target_bytes)
    file_aggs = F.expr("sum(n_files) AS n_files_after"), F.expr(
        "sum(n_bytes) AS n_bytes"
    )
    record_aggs = F.expr("count(*) AS n_records"), F.expr(
        "count(DISTINCT clt) AS n_devices"
    )
    hourly_df = null_safe_join(
        table.read(spark).groupBy(*EVENT_HOUR).agg(*record_aggs),
        files_before_df,
        EVENT_HOUR,
    )
    return null_safe_join(
        hourly_df, table.folders().groupBy(*EVENT_HOUR).agg(*file_aggs), EVENT_HOUR
    )


def count_region_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracking records, clicks and devices per province in ten-minute event-time windows."""
    job = RegionTrafficJob(
        spark,
        create_stored_log_source(spark, data_dir),
        new_scratch_path(spark, "region-traffic"),
        load_regions(spark, data_dir),
        state_partitions=spark.sparkContext.defaultParallelism,
    )
    return job.catch_up().windows.read(spark)


def watch_broken_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor each topic's malformed message rate in one-hour sliding windows, alerting above 10%."""
    job = MalformedRateMonitor(
        spark,
        create_stored_log_source(spark, data_dir),
        new_scratch_path(spark, "broken-share"),
        state_partitions=4,
    )
    return job.catch_up().windows.read(spark)


def drop_resends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records with a payload from all topics, dropping duplicates resent within ten minutes."""
    job = ResendFilter(
        spark,
        create_stored_log_source(spark, data_dir, bytes_per_batch=None),
        new_scratch_path(spark, "resends"),
        DAY_MS,
    )
    return (
        job.catch_up().kept.read(spark).select("topic", *POSITION, "msg_key", "payload")
    )


def split_late_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return tracking records that arrived more than ten minutes late relative to their partition."""
    job = LateRecordSplitter(
        spark,
        create_stored_log_source(spark, data_dir, bytes_per_batch=None),
        new_scratch_path(spark, "lateness"),
    )
    return (
        job.catch_up().late.read(spark).select(*POSITION, "clt", "time_ms", "behind_ms")
    )


def track_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the tracking topic by device, returning both open and closed sessions."""
    job = IncrementalSessionizer(
        spark,
        create_stored_log_source(spark, data_dir),
        new_scratch_path(spark, "sessions"),
        DAY_MS,
    )
    return job.catch_up().sessions.read(spark)


def match_push_opens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each delivered push notification to app opens on the same device in the next 30 minutes."""
    job = PushOpenMatcher(
        spark,
        create_stored_log_source(spark, data_dir),
        new_scratch_path(spark, "push-opens"),
        DAY_MS,
    )
    return job.catch_up().receipts.read(spark).drop("time_ms")
