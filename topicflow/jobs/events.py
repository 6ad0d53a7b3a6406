"""Batch jobs that derive messages, deduplicated events, device state and sketches from the event table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.json_text import encode_record
from topicflow.functions.labels import normalize_account_id
from topicflow.functions.sketches import hll_sketch
from topicflow.functions.text import null_if_empty
from topicflow.operators.regions import RegionIndex, region_columns
from topicflow.session import cached, new_scratch_path, stored
from topicflow.sinks.keyed_table import KeyedTable
from topicflow.sources.tables import (
    select_distinct_events,
    read_device_events,
    read_regions,
    read_table,
    deduplicate_events,
)

ROLLING_DAYS = 7


def encode_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write events as JSON Lines for publishing to a topic, omitting ``record_id`` and null fields."""
    events = read_table(spark, data_dir, "track_events")
    fields = ", ".join(name for name in events.columns if name != "record_id")
    messages = events.selectExpr(
        "record_id", f"{encode_record(f'struct({fields})')} AS payload"
    )
    messages.select("payload").write.text(new_scratch_path(spark, "messages"))
    return messages


def deduplicate_uploads(events: DataFrame) -> DataFrame:
    """Return each event's first record, with ``n_uploads`` (distinct records) and ``n_rows`` (total rows).

    Client retries send the same device, launch, counter and client timestamp under a new record id.
    Records without a usable key are treated as separate events. Only the key columns are aggregated,
    so full rows are shuffled just once.
    """
    dedup_keys = ["clt", "lt", "eid", "et"]
    fallback_key = "IF(clt != '' AND eid > 0 AND et > 0, NULL, record_id)"
    first_uploads = (
        events.groupBy("record_id", *dedup_keys)
        .count()
        .groupBy(*dedup_keys, F.expr(fallback_key))
        .agg(
            F.expr("min(record_id) AS record_id"),
            F.expr("count(*) AS n_uploads"),
            F.expr("sum(count) AS n_rows"),
        )
        .select("record_id", "n_uploads", "n_rows")
    )
    return deduplicate_events(events).join(first_uploads, "record_id")


def remove_retries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicate events caused by batch replays and client retries, and store the result."""
    deduplicated = stored(
        deduplicate_uploads(read_table(spark, data_dir, "track_events")),
        new_scratch_path(spark, "events"),
    )
    return deduplicated.select("record_id", "clt", "server_time", "n_uploads", "n_rows")


class DeviceTable:
    """The latest known account, app version and region per device, updated incrementally in numbered batches.

    Each value is stored with its timestamp and record id, so events may arrive out of order across
    batches. Batches must not share records. Each batch upserts only the devices it contains, and the
    table is hash-partitioned by device into ``buckets`` partitions.
    """

    _LATEST = {
        "uid": "string",
        "av": "string",
        "place": "struct<country: string, province: string, city: string>",
    }

    def __init__(
        self, spark: SparkSession, path: str, regions: RegionIndex, buckets: int = 16
    ) -> None:
        self._spark = spark
        self._regions = regions
        timestamped_fields = (
            f"{name} struct<time_ms: bigint, record_id: bigint, value: {sql_type}>"
            for name, sql_type in self._LATEST.items()
        )
        schema = f"clt string, first_ms bigint, last_ms bigint, n_events bigint, {', '.join(timestamped_fields)}"
        self._table = KeyedTable(
            spark, path, schema, ["clt"], f"pmod(xxhash64(clt), {buckets})"
        )

    def apply(self, events: DataFrame, delivery: int) -> None:
        """Merge events that have a device and ``time_ms``. No-op if batch number ``delivery`` was already applied."""
        if delivery < self._table.log.next_version():
            return
        distinct_events = select_distinct_events(
            events,
            "clt",
            "time_ms",
            "ip",
            f"{normalize_account_id()} AS uid",
            f"{null_if_empty('av')} AS av",
        )
        partial_states = self._regions.locate(distinct_events).selectExpr(
            "clt",
            "time_ms AS first_ms",
            "time_ms AS last_ms",
            "1L AS n_events",
            *(
                f"IF({name} IS NULL, NULL, struct(time_ms, record_id, {name} AS value)) AS {name}"
                for name in self._LATEST
            ),
        )
        with cached(self._per_device(partial_states), eager=True) as updates:
            existing = self._table.read(
                self._spark, narrow=lambda df: df.join(updates, "clt", "semi")
            )
            self._table.upsert(
                self._per_device(existing.unionByName(updates)), delivery
            )

    def _per_device(self, partial_states: DataFrame) -> DataFrame:
        return partial_states.groupBy("clt").agg(
            F.expr("min(first_ms) AS first_ms"),
            F.expr("sum(n_events) AS n_events"),
            *(F.expr(f"max({name}) AS {name}") for name in ("last_ms", *self._LATEST)),
        )

    def read(self) -> DataFrame:
        latest_columns = (
            "uid.value AS uid",
            "av.value AS av",
            *region_columns("place.value"),
        )
        return self._table.read(self._spark).selectExpr(
            "clt", "first_ms", "last_ms", "n_events", *latest_columns
        )


def maintain_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the device table in two batches, split at the midpoint of the record id range.

    The second batch is applied twice to simulate a replay after a restart.
    """
    events = read_device_events(spark, data_dir)
    min_id, max_id = events.selectExpr(
        "coalesce(min(record_id), 0)", "coalesce(max(record_id), 0)"
    ).first()
    in_first_batch = F.col("record_id") <= (min_id + max_id) // 2
    table = DeviceTable(
        spark, new_scratch_path(spark, "devices"), read_regions(spark, data_dir)
    )
    table.apply(events.filter(in_first_batch), delivery=1)
    table.apply(events.filter(~in_first_batch), delivery=2)
    table.apply(events.filter(~in_first_batch), delivery=2)
    return table.read()


def daily_device_sketches(events: DataFrame, regions: RegionIndex) -> DataFrame:
    """Build a HyperLogLog sketch of distinct devices per day, country and province."""
    enriched = regions.with_region(events.select("day", "ip", "clt"))
    return enriched.groupBy("day", "country", "province").agg(
        F.expr(f"{hll_sketch('clt')} AS devices")
    )


def rolling_estimates(
    sketches: DataFrame, window_days: int = ROLLING_DAYS
) -> DataFrame:
    """Estimate distinct devices per country and province over a rolling window ending on each day with traffic."""
    windowed_sketches = sketches.selectExpr(
        "country",
        "province",
        "devices",
        f"explode(sequence(day, date_add(day, {window_days - 1}))) AS day",
    )
    return (
        windowed_sketches.join(sketches.select("day").distinct(), "day")
        .groupBy("day", "country", "province")
        .agg(F.expr("hll_sketch_estimate(hll_union_agg(devices)) AS est_devices"))
    )


def rolling_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store daily device sketches per province and estimate 7-day active devices using only those sketches."""
    sketches = daily_device_sketches(
        read_device_events(spark, data_dir), read_regions(spark, data_dir)
    )
    return rolling_estimates(
        stored(sketches, new_scratch_path(spark, "device-sketches"))
    )
