"""Base classes that manage a streaming job's source, working directory, trigger and checkpoint."""

from __future__ import annotations

import time
from abc import ABC, abstractmethod
from collections.abc import Mapping
from copy import copy
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from topicflow.functions.epochs import ZONE
from topicflow.session import configured
from topicflow.sources.portions import rebalance_by_size, use_small_splits
from topicflow.sources.records import KafkaSource, RecordSource, WindowedReplaySource
from topicflow.storage import Storage

BATCH_INTERVAL_SECONDS = 5

_BATCH_SETTINGS = {
    "spark.sql.session.timeZone": ZONE,
    # Batches are cached for only seconds, so neither compression nor sorting before a write is worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    "spark.sql.maxConcurrentOutputFileWriters": "8",
    # The JVM does not JIT-compile larger methods, so wide schemas are faster without whole-stage codegen.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # Let AQE coalesce the shuffle partitions of small results even when they are cached.
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true",
}

Job = TypeVar("Job", bound="StreamJob")


class StreamJob(ABC):
    """Base class for streaming jobs that write each batch before committing it to the checkpoint.

    On restart, Spark retries the unfinished batch with the same batch ID, so ``apply`` must be
    idempotent. The checkpoint, state and outputs are stored under ``folder``, which must be accessible
    to every executor. ``batches_of_run`` holds the IDs of the batches written since the last start.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, source: RecordSource, folder: str) -> None:
        self.spark = spark
        self.source = source
        self.folder = folder.rstrip("/")
        self.batches_of_run = range(0)

    @property
    def progress_path(self) -> str:
        return f"{self.folder}/progress"

    def settings(self) -> Mapping[str, str]:
        """Return Spark SQL config overrides that apply only to this job's query."""
        return {}

    @abstractmethod
    def stream(self) -> DataFrame:
        """Return the streaming DataFrame whose micro-batches are passed to ``apply``."""

    @abstractmethod
    def apply(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch."""

    def prepare(self) -> None:
        """Called before each run reads its first record."""
        self.batches_of_run = range(0)

    def _run_batch(self, batch: DataFrame, batch_id: int) -> None:
        self.apply(batch, batch_id)
        self.batches_of_run = range(
            self.batches_of_run.start if self.batches_of_run else batch_id, batch_id + 1
        )

    def start(
        self, interval_seconds: float | None = BATCH_INTERVAL_SECONDS
    ) -> StreamingQuery:
        """Start the query with a processing-time trigger, or with ``availableNow`` if the interval is None."""
        self.prepare()
        if interval_seconds is None:
            trigger = {"availableNow": True}
        else:
            trigger = {"processingTime": f"{int(interval_seconds * 1000)} milliseconds"}
        with configured(self.spark, {**_BATCH_SETTINGS, **self.settings()}):
            return (
                self.stream()
                .writeStream.outputMode(self.output_mode)
                .foreachBatch(self._run_batch)
                .option("checkpointLocation", self.progress_path)
                .trigger(**trigger)
                .start()
            )

    def catch_up(self: Job) -> Job:
        """Process all records available since the last checkpoint, then stop."""
        if isinstance(self.source, WindowedReplaySource):
            self._replay(self.source)
        else:
            self.start(interval_seconds=None).awaitTermination()
        return self

    def run(self, interval_seconds: float = BATCH_INTERVAL_SECONDS) -> None:
        """Run a batch every ``interval_seconds``, blocking until one fails or the process is interrupted."""
        query = self.start(interval_seconds)
        try:
            # Poll, because interrupting a blocking Py4J call would leave its connection unusable.
            while query.isActive:
                time.sleep(1)
            query.awaitTermination()
        finally:
            query.stop()

    def _replay(self, source: WindowedReplaySource) -> None:
        """Process each pending window of a stored log as one batch, then write its commit marker."""
        self.prepare()
        storage = Storage(self.spark)
        marker_dir = f"{self.progress_path}/spans"
        committed = set(map(int, storage.names(marker_dir)))
        # Clone the session, as a streaming query does, to leave the caller's session unchanged.
        replay_job = copy(self)
        with configured(self.spark, {**_BATCH_SETTINGS, **self.settings()}):
            replay_job.spark = SparkSession(
                self.spark.sparkContext, self.spark._jsparkSession.cloneSession()
            )
        records = replay_job.stream()
        for batch_id, window_id in enumerate(
            sorted(source.spans(self.spark) - committed), start=len(committed)
        ):
            self._run_batch(records.filter(source.holds(window_id)), batch_id)
            storage.publish_text(f"{marker_dir}/{window_id}", str(batch_id))


class RebalancingJob(StreamJob):
    """Base class for jobs that cache a batch's full records and therefore need to limit partition size."""

    def portioned(self, batch: DataFrame, min_parsed_bytes: int) -> DataFrame:
        """Rebalance the batch into size-limited partitions, given the minimum size of a parsed payload."""
        # The Kafka source sizes its own tasks, and measuring the batch would fetch it twice.
        return (
            batch
            if isinstance(self.source, KafkaSource)
            else rebalance_by_size(batch, min_parsed_bytes)
        )

    def catch_up(self: Job) -> Job:
        # A file stream plans each batch's splits using the current config of the caller's session.
        with use_small_splits(self.spark):
            return super().catch_up()

    def run(self, interval_seconds: float = BATCH_INTERVAL_SECONDS) -> None:
        with use_small_splits(self.spark):
            super().run(interval_seconds)
