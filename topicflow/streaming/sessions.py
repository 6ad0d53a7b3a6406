"""Incremental sessionization of device events, with support for late-arriving records."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import HOUR_MS, slot
from topicflow.operators.sessions import SESSION_GAP_MS, SESSION_SLOT, number_sessions
from topicflow.session import cached, column_names
from topicflow.sinks.keyed_table import KeyedTable
from topicflow.sources.feeds import TRACKING_FEED, Feed
from topicflow.sources.records import RecordSource
from topicflow.streaming.job import StreamJob

SESSION_SCHEMA = (
    "clt string, start_ms bigint, end_ms bigint, n_records bigint, n_views bigint"
)

# Sessions are tiered by duration. Each tier's partition period is _GROWTH times that of the previous tier.
_TIERS, _GROWTH = 8, 32


def _merge_spans(spans: DataFrame, group_key: Column | str) -> DataFrame:
    """Aggregate spans into one row per device and grouping key."""
    return (
        spans.groupBy("clt", group_key)
        .agg(
            F.expr("min(start_ms) AS start_ms"),
            F.expr("max(end_ms) AS end_ms"),
            F.expr("sum(n_records) AS n_records"),
            F.expr("sum(n_views) AS n_views"),
        )
        .select(*column_names(SESSION_SCHEMA))
    )


class IncrementalSessionizer(StreamJob):
    """Maintains the ``sessions`` table from tracking records, with no limit on lateness.

    Spark's session windows require a watermark and would drop late records, so the table itself holds the
    state. Each batch upserts only the changed sessions and reads only partitions near its event times.
    Sessions are partitioned by end time into periods of ``period_ms``; longer sessions use the wider periods
    of a higher tier. A session therefore always starts in the period it ends in or the previous one.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        folder: str,
        period_ms: int = HOUR_MS,
        event_feed: Feed = TRACKING_FEED,
    ) -> None:
        super().__init__(spark, source, folder)
        if period_ms < SESSION_GAP_MS:
            raise ValueError(
                "a period must be at least as long as the pause that ends a session"
            )
        self._events = event_feed
        self._widths = [period_ms * _GROWTH**tier for tier in range(_TIERS)]
        tier_cases = (
            f"WHEN end_ms - start_ms <= {width} THEN {slot('end_ms', width)} * {_TIERS} + {tier}"
            for tier, width in enumerate(self._widths)
        )
        partition = f"CASE {' '.join(tier_cases)} END"
        self.sessions = KeyedTable(
            spark,
            f"{self.folder}/sessions",
            SESSION_SCHEMA,
            ["clt", "start_ms"],
            partition,
        )

    def stream(self) -> DataFrame:
        records = self._events.timed(
            self.source.stream(self.spark, [self._events.topic]), ["clt", "act"]
        )
        return records.filter("clt != ''").select("clt", "act", "time_ms")

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        event_spans = batch.selectExpr(
            "*",
            "time_ms AS start_ms",
            "time_ms AS end_ms",
            "1 AS n_records",
            "IF(act = 'view', 1, 0) AS n_views",
        )
        with cached(_merge_spans(event_spans, F.expr(SESSION_SLOT))) as new_spans:
            periods = {
                row[0]
                for row in new_spans.selectExpr(slot("start_ms", self._widths[0]))
                .distinct()
                .collect()
            }
            if not periods:
                return
            candidate_sessions = self.sessions.read(
                spark,
                self._partitions_near(periods),
                batch_id,
                lambda df: df.join(new_spans, "clt", "semi"),
            )
            with cached(
                _find_mergeable_sessions(candidate_sessions, new_spans)
            ) as mergeable_sessions:
                merged = _merge_spans(
                    number_sessions(mergeable_sessions.unionByName(new_spans)),
                    "session_no",
                )
                self.sessions.upsert(merged, batch_id, removed=mergeable_sessions)

    def _partitions_near(self, periods: set[int]) -> set[int]:
        """Return the partitions whose sessions may merge with spans starting in the given tier-0 periods."""
        partitions = set()
        for period in periods:
            from_ms = period * self._widths[0] - SESSION_GAP_MS
            to_ms = (period + 1) * self._widths[0] + 2 * SESSION_GAP_MS
            for tier, width in enumerate(self._widths):
                partitions.update(
                    bucket * _TIERS + tier
                    for bucket in range(from_ms // width, to_ms // width + 2)
                )
        return partitions


def _find_mergeable_sessions(sessions: DataFrame, new_spans: DataFrame) -> DataFrame:
    """Return the sessions that new spans from the same device may extend or merge."""
    bounds = new_spans.groupBy("clt").agg(
        F.expr(f"min(start_ms) - {SESSION_GAP_MS} AS from_ms"),
        F.expr(f"max(end_ms) + {SESSION_GAP_MS} AS to_ms"),
    )
    return (
        sessions.join(bounds, "clt")
        .filter("end_ms >= from_ms AND start_ms <= to_ms")
        .drop("from_ms", "to_ms")
    )
