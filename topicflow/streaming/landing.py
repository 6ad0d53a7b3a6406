"""Write the cleaned tracking stream to a table partitioned by event hour."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from topicflow.functions.epochs import calendar_columns, epoch_ms
from topicflow.operators.decode import (
    IS_MALFORMED,
    IS_VALID,
    decode,
    drop_valid_payloads,
)
from topicflow.operators.regions import RegionIndex
from topicflow.session import cached, run_concurrently
from topicflow.sinks.batch_table import BatchTable
from topicflow.sinks.compacted_table import CompactedTable
from topicflow.sinks.quarantine import QUARANTINE_SCHEMA
from topicflow.sources.feeds import TRACKING_FEED, Feed
from topicflow.sources.records import POSITION, RecordSource
from topicflow.streaming.job import RebalancingJob

EVENT_HOUR = ("year", "month", "day", "hour")
_ADDED_COLUMNS = "country string, province string, city string, year bigint, month bigint, day bigint, hour bigint"


class HourlyPartitionWriter(RebalancingJob):
    """Writes each valid tracking record with a device ID exactly once, partitioned by ``server_time`` hour.

    Late records go to their event hour's partition, and unparseable timestamps to the null partition. Rows are
    rebalanced by hour before writing, so low-volume hours produce one file and high-volume hours many.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        folder: str,
        regions: RegionIndex,
        event_feed: Feed = TRACKING_FEED,
    ) -> None:
        super().__init__(spark, source, folder)
        self.regions = regions
        self._feed = event_feed
        schema = f"partition_no int, msg_offset bigint, logged_at timestamp, {event_feed.schema.ddl}, {_ADDED_COLUMNS}"
        self.events = CompactedTable(spark, f"{self.folder}/events", schema, EVENT_HOUR)
        self.quarantine = BatchTable(f"{self.folder}/quarantine", QUARANTINE_SCHEMA)

    def stream(self) -> DataFrame:
        return self.source.stream(self.spark, [self._feed.topic])

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        batch = self.portioned(batch, self._feed.schema.least_bytes)
        with cached(
            drop_valid_payloads(decode(batch, self._feed.schema)), eager=True
        ) as decoded:
            valid = decoded.filter(f"{IS_VALID} AND {self._feed.decoded('clt')} != ''")
            events = (
                self.regions.with_region(
                    valid.select(*POSITION, "logged_at", "record"),
                    self._feed.decoded("ip"),
                )
                .selectExpr(
                    "* EXCEPT (record)",
                    "record.*",
                    f"{epoch_ms(self._feed.decoded('server_time'))} AS _ms",
                )
                .selectExpr("*", *calendar_columns("_ms", EVENT_HOUR))
                .hint("rebalance", *EVENT_HOUR)
            )
            malformed = decoded.filter(IS_MALFORMED).drop("record").hint("rebalance")
            writes = [
                partial(self.events.write, events, batch_id),
                partial(self.quarantine.write, malformed, batch_id),
            ]
            run_concurrently(batch.sparkSession, writes)
