"""Ingest a new release of the IP address file and re-enrich stored events with it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import DAY_MS, slot, time_ms
from topicflow.operators.regions import REGION_FIELDS, RegionIndex, region_columns
from topicflow.session import (
    cached,
    run_concurrently,
    new_scratch_path,
    reliable_checkpoint,
    stored,
)
from topicflow.sinks.versioned_table import VersionedTable
from topicflow.sources.address_file import (
    RANGE_COLUMNS,
    accepted_ranges,
    validate_lines,
)
from topicflow.sources.tables import (
    TABLE_SCHEMAS,
    read_regions,
    read_table,
    deduplicate_events,
)


def publish_ranges(lines: DataFrame, folder: str) -> DataFrame:
    """Write the safe ranges to ``ip_ranges.parquet`` and the other lines to ``rejects``; return both as stored."""
    with cached(validate_lines(lines), eager=True) as validated:
        accepted = validated.filter("status = 'ok'").select(
            *RANGE_COLUMNS, *lines.drop("line").columns
        )
        rejected = validated.filter("status != 'ok'").hint("rebalance")
        stored_ranges, stored_rejects = run_concurrently(
            lines.sparkSession,
            [
                lambda: stored(accepted, f"{folder}/ip_ranges.parquet"),
                lambda: stored(rejected, f"{folder}/rejects"),
            ],
        )
    return stored_rejects.drop("line").unionByName(
        stored_ranges.selectExpr("*", "'ok' AS status")
    )


def load_address_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every line of the next release and publish the valid IP ranges for lookups."""
    return publish_ranges(
        read_table(spark, data_dir, "ip_lines"), new_scratch_path(spark, "addresses")
    )


class EnrichedEvents:
    """Region-enriched events, partitioned by week so that updates rewrite only the affected partitions."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        schema = ", ".join(
            [
                TABLE_SCHEMAS["track_events"],
                *(f"{name} string" for name in REGION_FIELDS),
            ]
        )
        week_partition = f"coalesce({slot(time_ms(), 7 * DAY_MS)}, -1)"
        self.table = VersionedTable(
            spark, f"{folder}/events", schema, week_partition, rebalance=False
        )

    def load(self, events: DataFrame, regions: RegionIndex) -> None:
        """Overwrite the table with the given events, deduplicated and enriched with regions."""
        enriched = regions.with_region(deduplicate_events(events))
        self.table.commit(
            enriched, self.table.next_version(), replacing=self.table.partitions()
        )

    def apply_release(self, regions: RegionIndex) -> DataFrame:
        """Update events whose region changes under the new IP ranges, and return them with old and new regions."""
        current = self.table.read(self._spark).selectExpr(
            "record_id",
            "ip",
            "server_time",
            *(f"{name} AS old_{name}" for name in REGION_FIELDS),
        )
        reenriched = regions.locate(current).selectExpr(
            *current.columns, *region_columns(prefix="new_")
        )
        changes = reliable_checkpoint(
            reenriched.filter(
                " OR ".join(f"old_{name} != new_{name}" for name in REGION_FIELDS)
            ),
            eager=True,
        )

        def apply_region_updates(events: DataFrame, updates: DataFrame) -> DataFrame:
            joined = events.join(updates.drop("ip", "server_time"), "record_id", "left")
            return joined.withColumns(
                {name: F.coalesce(f"new_{name}", name) for name in REGION_FIELDS}
            )

        self.table.merge(changes, self.table.next_version(), apply_region_updates)
        return changes.drop("server_time")


def reenrich_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store events with their current regions, apply the next release, and return those whose region changed."""
    events = EnrichedEvents(spark, new_scratch_path(spark, "enriched"))
    _, new_regions = run_concurrently(
        spark,
        [
            lambda: events.load(
                read_table(spark, data_dir, "track_events"),
                read_regions(spark, data_dir),
            ),
            lambda: RegionIndex.build(
                reliable_checkpoint(
                    accepted_ranges(read_table(spark, data_dir, "ip_lines"))
                )
            ),
        ],
    )
    return events.apply_release(new_regions)
