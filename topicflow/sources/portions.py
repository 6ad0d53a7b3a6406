"""Limit the volume of topic records that each task parses and caches.

Spark sizes scan tasks by compressed bytes, and JSON payloads decompress to about ten times that size.
Short payloads grow further when parsed, since every schema column takes up space even if the field is absent.
"""

from __future__ import annotations

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import configured
from topicflow.sources.records import POSITION

# Maximum uncompressed bytes per task.
MAX_TASK_BYTES = 160 * 2**20
# Tasks up to this size finish too quickly to justify a shuffle, regardless of skew.
SHORT_TASK_BYTES = 8 * 2**20
RECORD_BYTES = (
    "64 + coalesce(octet_length(msg_key), 0) + coalesce(octet_length(payload), 0)"
)

_MAX_SKEW_RATIO = 3
_SMALL_SPLIT_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": 8 * 2**20,
    "spark.sql.files.openCostInBytes": 2**18,
}


def use_small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that caps the file split size so ``rebalance_by_size`` rarely needs to shuffle."""
    parse_bytes = spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes
    return configured(
        spark,
        {
            key: str(min(limit, parse_bytes(spark.conf.get(key))))
            for key, limit in _SMALL_SPLIT_SETTINGS.items()
        },
    )


def min_task_count(n_bytes: int) -> int:
    """Return the minimum number of tasks needed to read ``n_bytes`` of uncompressed data."""
    return ceil(n_bytes / MAX_TASK_BYTES)


def rebalance_by_size(records: DataFrame, min_parsed_bytes: int = 0) -> DataFrame:
    """Repartition the records if any partition is oversized or heavily skewed.

    Partition sizes are measured in a separate pass without parsing, because splits cannot divide a large
    row group and one day of a time-ordered log covers only a few splits. Each payload counts as at least
    ``min_parsed_bytes``, its minimum size after parsing.
    """
    padding_expr = f"greatest(0, {min_parsed_bytes} - octet_length(payload))"
    partition_stats = records.groupBy(F.spark_partition_id()).agg(
        F.expr(f"sum({RECORD_BYTES} + {padding_expr}) AS n_bytes")
    )
    sizes = [row.n_bytes for row in partition_stats.collect()]
    max_size = max(sizes, default=0)
    cores = records.sparkSession.sparkContext.defaultParallelism
    is_skewed = max_size > SHORT_TASK_BYTES and max_size > _MAX_SKEW_RATIO * sum(
        sizes
    ) / max(cores, records.rdd.getNumPartitions())
    if max_size <= MAX_TASK_BYTES and not is_skewed:
        return records
    # Target half the limit to allow for hash skew. Hashing the payload distributes records with no partition or offset.
    tasks_per_core = ceil(2 * sum(sizes) / MAX_TASK_BYTES / cores)
    return records.repartition(tasks_per_core * cores, *POSITION, "payload")
