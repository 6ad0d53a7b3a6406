"""Route late-arriving tracking records to a separate output, measuring lateness per topic partition."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import MINUTE_MS
from topicflow.operators.ordered import (
    max_agg,
    in_fixed_chunks,
    with_preceding_aggregates,
)
from topicflow.session import cached, run_concurrently
from topicflow.sinks.batch_table import BatchTable
from topicflow.sinks.versioned_table import VersionedTable
from topicflow.sources.feeds import TRACKING_FEED, Feed
from topicflow.sources.records import OFFSETS_PER_CHUNK, POSITION, RecordSource
from topicflow.sources.tables import TABLE_SCHEMAS
from topicflow.streaming.job import StreamJob

ALLOWED_LATENESS_MS = 10 * MINUTE_MS

_RECORD_SCHEMA = TABLE_SCHEMAS["topic_records"]


def with_lateness(event_times: DataFrame, high_water_marks: DataFrame) -> DataFrame:
    """Add ``behind_ms``, the lag of ``time_ms`` behind the maximum event time at lower offsets in its partition."""
    # Seed the running maximum by placing the stored high-water marks before the lowest possible offset.
    timeline = event_times.unionByName(
        high_water_marks.selectExpr("*", "-1L AS msg_offset"), allowMissingColumns=True
    )
    chunked = in_fixed_chunks(timeline, "msg_offset", OFFSETS_PER_CHUNK)
    with_running_max = with_preceding_aggregates(
        chunked, ["partition_no"], ["msg_offset"], mark=max_agg("time_ms")
    )
    return with_running_max.selectExpr(
        *event_times.columns, "mark - time_ms AS behind_ms"
    )


class LateRecordSplitter(StreamJob):
    """Routes valid, timestamped records to ``on_time`` or ``late``. Each partition must arrive in offset order.

    A record is late if it is more than ten minutes behind the maximum event time at lower offsets in its
    partition. Unlike a Spark watermark, this high-water mark is independent of batch boundaries. The state
    holds one high-water mark per partition.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        folder: str,
        event_feed: Feed = TRACKING_FEED,
    ) -> None:
        super().__init__(spark, source, folder)
        self._events = event_feed
        self.on_time = BatchTable(f"{self.folder}/on_time", _RECORD_SCHEMA)
        self.late = BatchTable(
            f"{self.folder}/late",
            f"{_RECORD_SCHEMA}, clt string, time_ms bigint, behind_ms bigint",
        )
        self._marks = VersionedTable(
            spark, f"{self.folder}/state/marks", "partition_no int, time_ms bigint"
        )

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark, [self._events.topic])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        high_water_marks = self._marks.read(spark, before=batch_id)
        event_times = self._events.judge(batch, ["clt"]).select(
            *POSITION, "clt", "time_ms"
        )
        late_or_invalid = with_lateness(event_times, high_water_marks).filter(
            f"time_ms IS NULL OR behind_ms > {ALLOWED_LATENESS_MS}"
        )
        # Cache eagerly so Spark sees that this side is small and broadcasts it instead of shuffling the payloads.
        with cached(event_times, eager=True), cached(late_or_invalid, eager=True):
            on_time = batch.join(late_or_invalid, list(POSITION), "anti")
            late = batch.join(
                late_or_invalid.dropna(subset="time_ms"), list(POSITION)
            ).hint("rebalance")
            all_times = event_times.select(*high_water_marks.columns).union(
                high_water_marks
            )
            new_high_water_marks = all_times.groupBy("partition_no").agg(
                F.expr("max(time_ms) AS time_ms")
            )
            run_concurrently(
                spark,
                [
                    partial(self.on_time.write, on_time, batch_id),
                    partial(self.late.write, late, batch_id),
                    partial(self._marks.commit, new_high_water_marks, batch_id),
                ],
            )
