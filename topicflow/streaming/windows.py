"""Windowed counts maintained in Spark's state store and persisted to tables."""

from __future__ import annotations

from abc import abstractmethod
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import MINUTE_MS, ms_to_epoch_day
from topicflow.functions.json_text import is_object
from topicflow.operators.regions import RegionIndex
from topicflow.session import cached, configured
from topicflow.sinks.versioned_table import VersionedTable
from topicflow.sources.feeds import TRACKING_FEED, Feed
from topicflow.sources.records import RecordSource
from topicflow.streaming.job import StreamJob

_WINDOW_DAY = ms_to_epoch_day("window_start_ms")
# Spark does not expose the batch ID to a query, so generate a key in a subquery, which runs once per batch.
_BATCH_KEY = "(SELECT xxhash64(java_method('java.util.UUID', 'randomUUID')) FROM range(0, 1, 1, 1))"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


class WindowedAggregationJob(StreamJob):
    """A streaming aggregation whose updated rows are merged into tables partitioned by day.

    By default there is no watermark, so late records are always accepted and state is never evicted. Setting
    ``max_lateness`` (e.g. "3 days") adds one: older windows are evicted, and their stored rows become final.
    ``state_partitions`` cannot be changed after the first run.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        folder: str,
        max_lateness: str | None = None,
        state_partitions: int | None = None,
    ) -> None:
        super().__init__(spark, source, folder)
        self._max_lateness = max_lateness
        self._state_partitions = state_partitions

    def settings(self) -> Mapping[str, str]:
        return (
            {"spark.sql.shuffle.partitions": str(self._state_partitions)}
            if self._state_partitions
            else {}
        )

    def _windowed(
        self, df: DataFrame, time_col: str, window_duration: str, slide_duration: str
    ) -> DataFrame:
        if self._max_lateness is not None:
            df = df.withWatermark(time_col, self._max_lateness)
        return df.withColumn(
            "window", F.window(time_col, window_duration, slide_duration)
        )

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        # Spark disables AQE for the stateful query. That is already planned here, so AQE can be re-enabled.
        with configured(
            batch.sparkSession, {"spark.sql.adaptive.enabled": "true"}
        ), cached(batch):
            self.store(
                batch.selectExpr(
                    "* EXCEPT (window)", "unix_millis(window.start) AS window_start_ms"
                ),
                batch_id,
            )

    @abstractmethod
    def store(self, updates: DataFrame, batch_id: int) -> None:
        """Merge the aggregate rows updated by this batch into the output tables."""


class RegionTrafficJob(WindowedAggregationJob):
    """Counts tracking records, clicks and exact distinct devices per province in ten-minute event-time windows.

    A single aggregation keeps a total row per window and province, plus a row for each device in it. A device
    seen in only one batch is new and increments the stored device count. Both row types are partially
    aggregated before the shuffle, so a high-traffic device or province does not cause skew.
    """

    WINDOW = f"{10 * MINUTE_MS} milliseconds"
    _KEY = ("window_start_ms", "country", "province")
    _SCHEMA = "window_start_ms bigint, country string, province string, n_records bigint, n_clicks bigint, n_devices bigint"

    def __init__(
        self,
        spark: SparkSession,
        source: RecordSource,
        folder: str,
        regions: RegionIndex,
        event_feed: Feed = TRACKING_FEED,
        **options,
    ) -> None:
        super().__init__(spark, source, folder, **options)
        self.regions = regions
        self._events = event_feed
        self.windows = VersionedTable(
            spark, f"{self.folder}/windows", self._SCHEMA, _WINDOW_DAY
        )

    def settings(self) -> Mapping[str, str]:
        return {
            **super().settings(),
            "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
        }

    def stream(self) -> DataFrame:
        records = self._events.timed(
            self.source.stream(self.spark, [self._events.topic]), ["clt", "act", "ip"]
        )
        geolocated = self.regions.with_region(
            records.filter("clt != ''").select("clt", "act", "ip", "time_ms")
        )
        exploded = geolocated.selectExpr(
            "timestamp_millis(time_ms) AS time",
            "country",
            "province",
            "act",
            f"{_BATCH_KEY} AS batch_key",
            "explode(array(clt, NULL)) AS device",
        )
        return (
            self._windowed(exploded, "time", self.WINDOW, self.WINDOW)
            .groupBy("window", "country", "province", "device")
            .agg(
                F.expr("count(*) AS n_records"),
                F.expr("count_if(act = 'click') AS n_clicks"),
                F.expr("min(batch_key) = max(batch_key) AS is_new"),
            )
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        def merge_counts(stored: DataFrame, changes: DataFrame) -> DataFrame:
            # The province total row has the highest counts, and counts never decrease, so max() is the latest total.
            totals = (
                F.expr(f"max({name}) AS {name}") for name in ("n_records", "n_clicks")
            )
            return (
                stored.unionByName(changes)
                .groupBy(*self._KEY)
                .agg(*totals, F.expr("sum(n_devices) AS n_devices"))
            )

        new_devices = "IF(device IS NOT NULL AND is_new, 1L, 0L) AS n_devices"
        self.windows.merge(
            updates.selectExpr(*self._KEY, "n_records", "n_clicks", new_devices),
            batch_id,
            merge_counts,
        )


class MalformedRateMonitor(WindowedAggregationJob):
    """Monitors each topic's rate of messages that are not JSON objects, in sliding windows of log time.

    ``alerts`` holds one row per alerting window. An alert is retracted if later records lower the rate enough,
    so the final contents of both tables are independent of batch boundaries. State is 96 small rows per topic per day.
    """

    LENGTH, SLIDE = "60 minutes", "15 minutes"
    LEAST_RECORDS = 20
    _KEY = ["topic", "window_start_ms"]
    _SCHEMA = "topic string, window_start_ms bigint, n_records bigint, n_broken bigint, alert boolean"

    def __init__(
        self, spark: SparkSession, source: RecordSource, folder: str, **options
    ) -> None:
        super().__init__(spark, source, folder, **options)
        self.windows = VersionedTable(
            spark, f"{self.folder}/windows", self._SCHEMA, _WINDOW_DAY
        )
        self.alerts = VersionedTable(
            spark, f"{self.folder}/alerts", self._SCHEMA, _WINDOW_DAY
        )

    def stream(self) -> DataFrame:
        records = self.source.stream(self.spark).filter("NOT payload <=> ''")
        flagged_records = records.selectExpr(
            "topic", "logged_at", f"NOT {is_object('payload')} AS broken"
        )
        return (
            self._windowed(flagged_records, "logged_at", self.LENGTH, self.SLIDE)
            .groupBy("topic", "window")
            .agg(
                F.expr("count(*) AS n_records"), F.expr("count_if(broken) AS n_broken")
            )
        )

    def store(self, updates: DataFrame, batch_id: int) -> None:
        def upsert(stored: DataFrame, changes: DataFrame) -> DataFrame:
            return stored.join(changes, self._KEY, "anti").unionByName(changes)

        updates = updates.selectExpr(
            "*",
            f"n_records >= {self.LEAST_RECORDS} AND n_broken * 10 > n_records AS alert",
        )
        self.windows.merge(updates, batch_id, upsert)
        self.alerts.merge(
            updates,
            batch_id,
            lambda stored, changes: upsert(stored, changes).filter("alert"),
        )
