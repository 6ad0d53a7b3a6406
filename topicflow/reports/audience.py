"""Audience reports: activity by region and profile, cohort retention, and identity resolution across reinstalls."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import ms_to_date
from topicflow.functions.labels import normalize_account_id
from topicflow.functions.text import matches, null_if_empty
from topicflow.operators.graphs import connected_components
from topicflow.operators.groups import with_group_aggregates
from topicflow.operators.ordered import (
    partition_by_range,
    latest,
    min_agg,
    total,
    with_preceding_aggregates,
)
from topicflow.operators.profiles import extract_profile_states
from topicflow.operators.regions import REGION_FIELDS
from topicflow.plans.known_topics import PROFILES, TRACKING
from topicflow.session import reliable_checkpoint
from topicflow.sources.feeds import decode_timestamped_records
from topicflow.sources.records import read_records
from topicflow.sources.tables import (
    select_distinct_events,
    read_device_events,
    read_regions,
    read_table,
)

LINKING_IDS = ("uid", "idfa", "andid")


def daily_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily event, device and account counts by city, province and country, and overall."""
    events = select_distinct_events(
        read_device_events(spark, data_dir),
        "day",
        "ip",
        "clt",
        f"{normalize_account_id()} AS uid",
    )
    event_counts = events.groupBy("day", "ip", "clt", "uid").count()
    grouping_sets = [
        ["day", *REGION_FIELDS[:depth]] for depth in range(len(REGION_FIELDS) + 1)
    ]
    level_expr = "CASE grouping_id() WHEN 0 THEN 'city' WHEN 1 THEN 'province' WHEN 3 THEN 'country' ELSE 'all' END"
    return (
        read_regions(spark, data_dir)
        .with_region(event_counts)
        .groupingSets(grouping_sets, "day", *REGION_FIELDS)
        .agg(
            F.expr(f"{level_expr} AS level"),
            F.expr("sum(count) AS n_events"),
            F.expr("count(DISTINCT clt) AS n_devices"),
            F.expr("count(DISTINCT uid) AS n_accounts"),
        )
        .select("day", "level", *REGION_FIELDS, "n_events", "n_devices", "n_accounts")
    )


def retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily retention for each cohort of new devices, through the last day with traffic."""
    active_counts = (
        read_device_events(spark, data_dir)
        .groupBy("clt")
        .agg(F.expr("min(day) AS cohort_day"), F.expr("collect_set(day) AS days"))
        .selectExpr("cohort_day", "explode(days) AS day")
        .groupBy("cohort_day", "day")
        .agg(F.expr("count(*) AS n_active"))
    )
    # Fill date gaps: each row also generates zero-count rows for the inactive days that follow it.
    last_day = active_counts.agg(F.max("day")).scalar()
    cohort_window = "PARTITION BY cohort_day ORDER BY day"
    return (
        active_counts.withColumn("last_day", last_day)
        .selectExpr(
            "cohort_day",
            "n_active",
            f"first(n_active) OVER ({cohort_window}) AS n_cohort",
            "datediff(day, cohort_day) AS own_offset",
            f"datediff(coalesce(date_sub(lead(day) OVER ({cohort_window}), 1), last_day), cohort_day) AS last_offset",
        )
        .selectExpr("*", "explode(sequence(own_offset, last_offset)) AS day_offset")
        .selectExpr(
            "cohort_day",
            "day_offset",
            "n_cohort",
            "IF(day_offset = own_offset, n_active, 0) AS n_active",
        )
        .selectExpr("*", "n_active / n_cohort AS retention")
    )


def activity_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily tracking records and devices by the account's gender and VIP status at event time.

    The as-of join scans profiles and records together in time order, so each record matches at most one profile.
    """
    profiles = extract_profile_states(read_records(spark, data_dir, PROFILES)).filter(
        f"{normalize_account_id()} IS NOT NULL"
    )
    activity = (
        decode_timestamped_records(
            read_records(spark, data_dir, TRACKING), TRACKING, ["uid", "clt"]
        )
        .groupBy(
            F.expr(f"{normalize_account_id()} AS uid"),
            "time_ms",
            F.expr(f"{null_if_empty('clt')} AS clt"),
        )
        .agg(F.expr("count(*) AS n_records"))
    )
    timeline = activity.selectExpr("*", "true AS is_activity").unionByName(
        profiles.selectExpr("uid", "time_ms", "state", "false AS is_activity"),
        allowMissingColumns=True,
    )
    order_by = ["time_ms", "is_activity", "clt"]
    return (
        with_preceding_aggregates(
            partition_by_range(timeline, ["uid"], order_by),
            ["uid"],
            order_by,
            profile=latest("state"),
        )
        .filter("is_activity")
        .groupBy(
            F.expr(f"{ms_to_date('time_ms')} AS day"), "profile.sex", "profile.vip"
        )
        .agg(
            F.expr("sum(n_records) AS n_events"),
            F.expr("count(DISTINCT clt) AS n_devices"),
        )
    )


def shared_serials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per device and IMEI in ``imeis``, with the number of devices sharing that IMEI."""
    rows = read_table(spark, data_dir, "track_events").filter(
        "clt != '' AND imeis != ''"
    )
    imeis_expr = "array_distinct(transform(split(imeis, ','), piece -> trim(piece)))"
    device_imeis = (
        select_distinct_events(rows, "clt", "imeis")
        .groupBy("clt", "imeis")
        .count()
        .selectExpr("clt", "count", f"explode({imeis_expr}) AS imei")
        .filter(f"NOT {matches('imei', '0*')}")
        .groupBy("clt", "imei")
        .agg(F.expr("sum(count) AS n_events"))
    )
    return with_group_aggregates(
        reliable_checkpoint(device_imeis), ["imei"], "clt", n_devices=total("1")
    )


def identity_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group installs that share an account or hardware ID, directly or transitively.

    Devices sharing an ID are linked to the one with the smallest ``clt`` rather than pairwise. IDs
    containing only zeros and hyphens are placeholders and are ignored.
    """
    rows = (
        read_table(spark, data_dir, "track_events")
        .filter("clt != ''")
        .select("clt", *LINKING_IDS)
        .distinct()
    )
    devices = reliable_checkpoint(rows)
    ids = devices.unpivot("clt", list(LINKING_IDS), "kind", "id").filter(
        f"NOT {matches('id', '[0-]*')}"
    )
    edges = with_group_aggregates(
        ids, ["kind", "id"], "clt", hub=min_agg("clt")
    ).selectExpr("clt AS a", "hub AS b")
    components = connected_components(edges).withColumnRenamed("node", "clt")
    members = devices.select("clt").distinct().join(components, "clt", "left")
    return with_group_aggregates(
        members.selectExpr("clt", "coalesce(root, clt) AS group_id"),
        ["group_id"],
        "clt",
        n_devices=total("1"),
    )
