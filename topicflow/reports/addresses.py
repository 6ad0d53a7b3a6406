"""Reports on the IP range table and its coverage of event traffic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.addresses import MAX_IPV4_ADDRESS, cidr_block
from topicflow.functions.text import null_if_empty
from topicflow.operators.intervals import merge_adjacent_ranges, overlay_ranges
from topicflow.operators.regions import REGION_FIELDS
from topicflow.sources.address_file import accepted_ranges
from topicflow.sources.tables import select_distinct_events, read_regions, read_table

HEAVY_HITTER_SHARE = 0.0045
# Keeps the sketch's count error below 1/4,000 of the total row count.
_SKETCH_CAPACITY = 20_000


def compact_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge adjacent IP ranges with the same region, leaving lookup results unchanged."""
    return merge_adjacent_ranges(
        read_table(spark, data_dir, "ip_ranges"), REGION_FIELDS
    )


def release_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the IP ranges whose region is added, removed or changed in the next release."""
    new_ranges = accepted_ranges(read_table(spark, data_dir, "ip_lines"))
    changed_ranges = overlay_ranges(
        read_table(spark, data_dir, "ip_ranges"), new_ranges, REGION_FIELDS
    ).filter("NOT old <=> new")
    change_expr = "CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'removed' ELSE 'moved' END AS change"
    return changed_ranges.selectExpr(
        "lo",
        "hi",
        change_expr,
        *(
            f"{version}.{name} AS {version}_{name}"
            for version in ("old", "new")
            for name in REGION_FIELDS
        ),
    )


def unknown_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events with no region by cause and, for valid IPs missing from the range table, by /24 block."""
    rows = read_table(spark, data_dir, "track_events").select("record_id", "ip", "clt")
    geolocated = read_regions(spark, data_dir).locate(rows)
    unmatched_events = select_distinct_events(
        geolocated.filter("place IS NULL"), "ip", "ip_number", "clt"
    )
    in_ipv4_range = f"ip_number BETWEEN 0 AND {MAX_IPV4_ADDRESS}"
    cause_expr = (
        "CASE WHEN coalesce(ip, '') = '' THEN 'missing' WHEN ip_number IS NULL THEN 'unreadable'"
        f" WHEN {in_ipv4_range} THEN 'uncovered' ELSE 'out_of_space' END AS cause"
    )
    return unmatched_events.groupBy(
        F.expr(cause_expr),
        F.expr(f"IF({in_ipv4_range}, {cidr_block('ip_number')}, '') AS block"),
    ).agg(
        F.expr("count(*) AS n_events"),
        F.expr("count(DISTINCT ip) AS n_addresses"),
        F.expr(f"count(DISTINCT {null_if_empty('clt')}) AS n_devices"),
    )


def heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return heavy-hitter IPs (roughly 0.5% of rows or more), such as bots and gateways, with their regions.

    Uses one fixed-size frequent-items sketch per task to avoid shuffling all addresses.
    """
    max_candidates = int(1 / HEAVY_HITTER_SHARE) * 2
    heavy_hitters = (
        read_table(spark, data_dir, "track_events")
        .filter("ip != ''")
        .selectExpr(
            "count(*) AS n_rows",
            f"approx_top_k(ip, {max_candidates}, {_SKETCH_CAPACITY}) AS top",
        )
        .selectExpr("n_rows", "inline(top) AS (ip, est_rows)")
        .filter(f"est_rows >= {HEAVY_HITTER_SHARE} * n_rows")
        .drop("n_rows")
    )
    return read_regions(spark, data_dir).with_region(heavy_hitters)
