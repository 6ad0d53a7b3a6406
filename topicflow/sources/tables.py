"""Table schemas and readers. Each table is a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import ms_to_date, parse_monitor_date, time_ms
from topicflow.operators.regions import RegionIndex
from topicflow.plans.known_topics import SCHEMAS, TRACKING
from topicflow.session import reliable_checkpoint
from topicflow.storage import Storage

# This suffix marks the next release of a table, which shares the base table's schema.
NEXT_RELEASE_SUFFIX = "_next"
# Target compressed input bytes per parsing task.
STORED_BYTES_PER_TASK = 8 * 2**20

TABLE_SCHEMAS = {
    "topic_records": (
        "topic string, partition_no int, msg_offset bigint, logged_at timestamp, msg_key string, payload string"
    ),
    "track_events": f"record_id bigint, {SCHEMAS[TRACKING].ddl}",
    "ip_ranges": "lo bigint, hi bigint, country string, province string, city string",
    "ip_lines": "line_no bigint, line string",
    "topic_configs": "topic string, output_topic string, schema_json string, sql_text string",
    "topic_info": "id bigint, topic_name string",
    "topic_fields": "id bigint, topic_id bigint, field_name string, field_type string",
    "topic_flows": "id bigint, input_topic_id bigint, output_topic_id bigint",
    "transform_rules": "id bigint, pid bigint, input_field_ids string, output_field_ids string, uid bigint",
    "rule_udfs": "id bigint, udf string",
    "validation_rules": "id bigint, pid bigint, filter_sql string",
    "flow_monitor": "dt string, topic string, num_from_kafka bigint, num_into_kafka bigint",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema to avoid schema inference."""
    return spark.read.schema(
        TABLE_SCHEMAS[name.removesuffix(NEXT_RELEASE_SUFFIX)]
    ).parquet(table_path(data_dir, name))


def read_regions(spark: SparkSession, data_dir: str) -> RegionIndex:
    return RegionIndex.build(read_table(spark, data_dir, "ip_ranges"))


def load_regions(spark: SparkSession, data_dir: str) -> RegionIndex:
    """Build a region index from checkpointed IP ranges, isolating a running job from changes to the table."""
    return RegionIndex.build(
        reliable_checkpoint(read_table(spark, data_dir, "ip_ranges"))
    )


def read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all events and add ``time_ms`` and ``day``, which are null if there is no valid timestamp."""
    events = read_table(spark, data_dir, "track_events").selectExpr(
        "*", f"{time_ms()} AS time_ms"
    )
    return events.selectExpr("*", f"{ms_to_date('time_ms')} AS day")


def read_device_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read events that have a device ID and a valid timestamp."""
    return read_events(spark, data_dir).filter("clt != '' AND time_ms IS NOT NULL")


def read_daily_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``num_from_kafka`` by topic and ``day`` from the monitor table, dropping rows with invalid dates."""
    monitor = read_table(spark, data_dir, "flow_monitor")
    return monitor.selectExpr(
        "topic", f"{parse_monitor_date('dt')} AS day", "num_from_kafka"
    ).filter("day IS NOT NULL")


def select_distinct_events(events: DataFrame, *columns: str) -> DataFrame:
    """Select ``record_id`` and the given expressions, returning one row per event.

    A batch written twice produces exact duplicates, so only the required columns need to be shuffled.
    """
    return events.selectExpr("record_id", *columns).distinct()


def deduplicate_events(events: DataFrame) -> DataFrame:
    """Deduplicate events, keeping all columns. The result is partitioned by ``record_id``.

    Spark drops duplicates map-side before the shuffle and, unlike with an aggregation, never unpacks a row.
    """
    row_number = F.expr("row_number() OVER (PARTITION BY record_id ORDER BY record_id)")
    return (
        events.withColumn("_copy_no", row_number)
        .filter("_copy_no = 1")
        .drop("_copy_no")
    )


def get_target_partition_count(df: DataFrame) -> int | None:
    """Return a target partition count, or None if the input has enough files or splits to keep the cores busy.

    A few files may still hold gigabytes, so the number of partitions per core scales with the input size.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    files = df.inputFiles()
    if 2 * len(files) > cores or df.rdd.getNumPartitions() >= 2 * cores:
        return None
    storage = Storage(df.sparkSession)
    stored_bytes = sum(storage.size(unquote(uri)) for uri in files)
    return cores * max(1, ceil(stored_bytes / STORED_BYTES_PER_TASK / cores))


def ensure_parallelism(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition so that parsing uses all cores. Inputs with enough splits are not shuffled."""
    num_partitions = get_target_partition_count(df)
    return df.repartition(num_partitions, *partition_cols) if num_partitions else df
