"""Attribute app opens to preceding push deliveries, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import HOUR_MS, MINUTE_MS, slot
from topicflow.operators.ordered import (
    partition_by_range,
    latest,
    total,
    with_preceding_aggregates,
)
from topicflow.session import cached
from topicflow.sinks.keyed_table import KeyedTable
from topicflow.sinks.versioned_table import VersionedTable
from topicflow.sources.feeds import RECEIPT_FEED, TRACKING_FEED, Feed
from topicflow.sources.records import POSITION, RecordSource
from topicflow.streaming.job import StreamJob

OPEN_ATTRIBUTION_WINDOW_MS = 30 * MINUTE_MS

_RECEIPT_COLUMNS = (*POSITION, "push_id", "clt", "campaign", "time_ms")
_MATCH_SCHEMA = (
    "partition_no int, msg_offset bigint, push_id bigint, clt string, campaign string, time_ms bigint,"
    " n_opens bigint, first_delay_ms bigint"
)


def with_open_metrics(receipts: DataFrame, opens: DataFrame) -> DataFrame:
    """Add ``n_opens`` and ``first_delay_ms`` for opens on the same device within 30 minutes after each receipt.

    Avoids a range join by computing a running count of opens per device in reverse time order and
    taking the difference between the two bounds of each receipt's attribution window.
    """
    bounds_expr = f"stack(2, -time_ms, 1, -(time_ms + {OPEN_ATTRIBUTION_WINDOW_MS}), -1) AS (back_ms, side)"
    timeline = receipts.selectExpr("*", bounds_expr).unionByName(
        opens.selectExpr("clt", "-time_ms AS back_ms", "0 AS side", "n"),
        allowMissingColumns=True,
    )
    partition_cols = ["clt"]
    order_cols = ["back_ms", "side", *POSITION]
    chunked = partition_by_range(timeline, partition_cols, order_cols)
    return (
        with_preceding_aggregates(
            chunked,
            partition_cols,
            order_cols,
            later=total("n"),
            next_ms=latest("IF(side = 0, -back_ms, NULL)"),
        )
        .filter("side != 0")
        .groupBy(*receipts.columns)
        .agg(
            F.expr("sum(side * coalesce(later, 0)) AS n_opens"),
            F.expr("min(next_ms - time_ms) AS delay"),
        )
        .selectExpr(
            *receipts.columns,
            "n_opens",
            "IF(n_opens > 0, delay, NULL) AS first_delay_ms",
        )
    )


class PushOpenMatcher(StreamJob):
    """Maintains the ``receipts`` table, with one row per delivered push and its current open metrics.

    A stream-stream join would need a watermark and would emit every pair. Instead, both sides are stored
    in time partitions of ``period_ms``. Each batch matches and upserts only its new receipts and the stored
    receipts that shortly precede one of its opens on the same device.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        folder: str,
        period_ms: int = HOUR_MS,
        event_feed: Feed = TRACKING_FEED,
        receipt_feed: Feed = RECEIPT_FEED,
    ) -> None:
        super().__init__(spark, source, folder)
        if period_ms < OPEN_ATTRIBUTION_WINDOW_MS:
            raise ValueError(
                "a period must be at least as long as the time allowed for an open"
            )
        self._events = event_feed
        self._pushes = receipt_feed
        partition_expr = slot("time_ms", period_ms)
        key_cols = ["clt", "time_ms", *POSITION]
        self.receipts = KeyedTable(
            spark, f"{self.folder}/receipts", _MATCH_SCHEMA, key_cols, partition_expr
        )
        self._opens = VersionedTable(
            spark,
            f"{self.folder}/state/opens",
            "clt string, time_ms bigint, n bigint",
            partition_expr,
        )

    def stream(self) -> DataFrame:
        # The action name is either literal or Unicode-escaped, so this prefilter avoids parsing most payloads.
        is_open_candidate = F.expr(
            r"contains(payload, 'push_open') OR contains(payload, '\\u00')"
        )
        records = self.source.stream(
            self.spark, [self._pushes.topic, self._events.topic]
        )
        return records.filter(
            (F.col("topic") == self._pushes.topic) | is_open_candidate
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        receipt_events = self._pushes.timed(
            batch, ["clt", "push_id", "campaign", "delivered"]
        )
        delivered = receipt_events.filter("delivered AND clt != ''")
        open_events = self._events.timed(batch, ["clt", "act"]).filter(
            "act = 'push_open' AND clt != ''"
        )
        with (
            cached(batch),
            cached(delivered.select(*_RECEIPT_COLUMNS)) as new_receipts,
            cached(
                open_events.groupBy("clt", "time_ms").agg(F.expr("count(*) AS n"))
            ) as new_opens,
        ):
            lookback_bounds = new_opens.selectExpr(
                f"explode(array(time_ms, time_ms - {OPEN_ATTRIBUTION_WINDOW_MS})) AS time_ms"
            )
            partitions = self._opens.partitions_of(
                new_receipts.select("time_ms").union(lookback_bounds)
            )
            if not partitions:
                return
            self._opens.append(new_opens, batch_id)
            affected_receipts = self.receipts.read(
                spark,
                partitions,
                batch_id,
                lambda df: _filter_to_nearby_buckets(df, new_opens, -1),
            )
            with cached(
                affected_receipts.select(*_RECEIPT_COLUMNS).unionByName(new_receipts)
            ) as receipts:
                opens = _filter_to_nearby_buckets(
                    self._opens.read(
                        spark, partitions | {partition + 1 for partition in partitions}
                    ),
                    receipts,
                    1,
                )
                self.receipts.upsert(with_open_metrics(receipts, opens), batch_id)


def _filter_to_nearby_buckets(
    df: DataFrame, reference_df: DataFrame, bucket_offset: int
) -> DataFrame:
    """Keep rows in the 30-minute bucket of a reference row for the same device, or ``bucket_offset`` buckets from it."""
    bucket_expr = slot("time_ms", OPEN_ATTRIBUTION_WINDOW_MS)
    join_keys = reference_df.selectExpr(
        "clt",
        f"explode(array({bucket_expr}, {bucket_expr} + {bucket_offset})) AS half_hour",
    ).distinct()
    bucketed = df.selectExpr("*", f"{bucket_expr} AS half_hour")
    return bucketed.join(join_keys, ["clt", "half_hour"], "semi").drop("half_hour")
