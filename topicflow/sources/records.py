"""Kafka and Parquet sources that return records with the ``topic_records`` schema."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import DAY_MS, LOGGED_MS, OFFSET_MS, slot
from topicflow.sources.tables import (
    TABLE_SCHEMAS,
    read_table,
    ensure_parallelism,
    get_target_partition_count,
    table_path,
)
from topicflow.storage import Storage

POSITION = ("partition_no", "msg_offset")
# Number of offsets in a topic partition that one task scans sequentially.
OFFSETS_PER_CHUNK = 2**18
BACKLOG_BYTES = 64 * 2**30
_RECORDS_PER_TASK = 100_000


class RecordSource(Protocol):
    def stream(
        self, spark: SparkSession, topics: Collection[str] | None = None
    ) -> DataFrame:
        """Return a stream of records from the given topics, or from all topics if None."""


@dataclass(frozen=True)
class FolderSource:
    """Streams a Parquet file or a directory of incoming files, oldest first.

    Without a limit, each batch reads all available files. ``partitions`` repartitions each batch,
    which helps when there are too few files to fully utilize the cluster.
    """

    path: str
    files_per_batch: int | None = None
    bytes_per_batch: int | None = None
    partitions: int | None = None

    def stream(
        self, spark: SparkSession, topics: Collection[str] | None = None
    ) -> DataFrame:
        limits = {
            "maxFilesPerTrigger": self.files_per_batch,
            "maxBytesPerTrigger": self.bytes_per_batch,
        }
        reader = spark.readStream.schema(TABLE_SCHEMAS["topic_records"])
        reader = reader.options(
            **{name: limit for name, limit in limits.items() if limit is not None}
        )
        # The file stream source only accepts a single file as a glob pattern.
        path = (
            f"{self.path[:-1]}[{self.path[-1]}]"
            if Storage(spark).is_file(self.path)
            else self.path
        )
        records = reader.parquet(path)
        if topics is not None:
            records = records.filter(F.col("topic").isin(sorted(topics)))
        return (
            records.repartition(self.partitions, *POSITION)
            if self.partitions
            else records
        )


@dataclass(frozen=True)
class WindowedReplaySource:
    """Replays a complete stored log in one batch per ``span_ms`` window of log time, aligned to midnight.

    Batch boundaries are independent of the file layout and cluster. Intended for jobs with no Spark-managed state.
    """

    path: str
    span_ms: int = DAY_MS

    def stream(
        self, spark: SparkSession, topics: Collection[str] | None = None
    ) -> DataFrame:
        records = ensure_parallelism(self._read(spark), *POSITION)
        return (
            records
            if topics is None
            else records.filter(F.col("topic").isin(sorted(topics)))
        )

    def spans(self, spark: SparkSession) -> set[int]:
        """Return the IDs of all non-empty windows."""
        window_ids = self._read(spark).selectExpr(
            slot(f"{LOGGED_MS} + {OFFSET_MS}", self.span_ms)
        )
        return {window_id for (window_id,) in window_ids.distinct().collect()}

    def holds(self, window_id: int) -> str:
        """Return a SQL filter for the window's records that supports Parquet predicate pushdown."""
        start_ms = window_id * self.span_ms - OFFSET_MS
        return f"logged_at >= timestamp_millis({start_ms}) AND logged_at < timestamp_millis({start_ms + self.span_ms})"

    def _read(self, spark: SparkSession) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMAS["topic_records"]).parquet(self.path)


@dataclass(frozen=True)
class KafkaSource:
    """Streams Kafka topics using a consumer group. Requires Spark's Kafka connector.

    ``starting_offsets`` applies only to the first run; later runs resume from the checkpoint.
    A large partition backlog is split across tasks. Set ``maxRecordsPerPartition`` in ``options`` to tune their size.
    """

    servers: str
    group: str | None = None
    starting_offsets: str = "earliest"
    records_per_batch: int | None = None
    options: Mapping[str, str] = field(default_factory=dict, repr=False)

    def reader_options(self, topics: Collection[str] | None) -> dict[str, str]:
        options = {
            "kafka.bootstrap.servers": self.servers,
            "kafka.group.id": self.group,
            "startingOffsets": self.starting_offsets,
            "maxOffsetsPerTrigger": self.records_per_batch,
            **(
                {"subscribePattern": "(?!__).*"}
                if topics is None
                else {"subscribe": ",".join(sorted(topics))}
            ),
            **self.options,
        }
        return {
            name: str(value) for name, value in options.items() if value is not None
        }

    def stream(
        self, spark: SparkSession, topics: Collection[str] | None = None
    ) -> DataFrame:
        reader = spark.readStream.format("kafka").option(
            "maxRecordsPerPartition", _RECORDS_PER_TASK
        )
        return from_kafka_rows(reader.options(**self.reader_options(topics)).load())


def from_kafka_rows(kafka_df: DataFrame) -> DataFrame:
    """Convert Kafka connector rows to topic records, replacing invalid UTF-8 with U+FFFD."""
    return kafka_df.selectExpr(
        "topic",
        "`partition` AS partition_no",
        "`offset` AS msg_offset",
        "`timestamp` AS logged_at",
        "make_valid_utf8(CAST(key AS STRING)) AS msg_key",
        "make_valid_utf8(CAST(value AS STRING)) AS payload",
    )


def create_stored_log_source(
    spark: SparkSession, data_dir: str, bytes_per_batch: int | None = BACKLOG_BYTES
) -> FolderSource:
    """Create a source over ``topic_records`` for jobs whose output is independent of batch boundaries.

    Files may contain arbitrary offsets. Jobs that need offset order should pass None to read all files in one batch.
    """
    num_partitions = get_target_partition_count(
        read_table(spark, data_dir, "topic_records")
    )
    return FolderSource(
        table_path(data_dir, "topic_records"),
        bytes_per_batch=bytes_per_batch,
        partitions=num_partitions,
    )


def read_records(
    spark: SparkSession, data_dir: str, topic: str | None = None
) -> DataFrame:
    """Read stored records, optionally filtered by topic, repartitioning if needed to parse them in parallel."""
    records = read_table(spark, data_dir, "topic_records")
    return ensure_parallelism(
        records if topic is None else records.filter(F.col("topic") == topic), *POSITION
    )
