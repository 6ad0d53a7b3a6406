"""Clickstream reports: device sessions, navigation paths, clicks and purchases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import HOUR_MS, MINUTE_MS, ms_to_date, slot
from topicflow.functions.text import group_concat, null_if_empty
from topicflow.operators.graphs import page_rank
from topicflow.operators.groups import with_group_aggregates
from topicflow.operators.ordered import (
    max_agg,
    partition_by_range,
    latest,
    total,
    with_preceding_aggregates,
)
from topicflow.operators.sessions import SESSION_GAP_MS, SESSION_SLOT, number_sessions
from topicflow.session import reliable_checkpoint
from topicflow.sources.tables import (
    select_distinct_events,
    read_device_events,
    read_regions,
    read_table,
)

EVENT_ORDER = ["time_ms", "record_id"]
FUNNEL_MS = HOUR_MS
TOP_ITEMS = 10
# A KLL sketch of this size has a rank error below 0.1%.
_DWELL_SKETCH_SIZE = 4000


def page_trails(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pages and blocks each device visited per day, as comma-separated lists in event order.

    Paths are built per minute and then concatenated, so no task sorts a full day of a high-volume device's events.
    """
    aliases = {"pg": "pages", "blk": "blocks"}
    events = select_distinct_events(
        read_device_events(spark, data_dir), "clt", "day", "time_ms", *aliases
    )
    minute_paths = events.groupBy(
        "clt", "day", F.expr(f"{slot('time_ms', MINUTE_MS)} AS minute")
    ).agg(
        F.expr("count(*) AS n"),
        *(
            F.expr(
                f"IF(count({c}) = 0, NULL, {group_concat(c, ', '.join(EVENT_ORDER))}) AS {c}"
            )
            for c in aliases
        ),
    )
    return minute_paths.groupBy("clt", "day").agg(
        F.expr("sum(n) AS n_events"),
        *(
            F.expr(f"{group_concat(c, 'minute')} AS {alias}")
            for c, alias in aliases.items()
        ),
    )


def sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions, split on inactivity gaps over 30 minutes, with their entry and exit pages.

    Events are pre-aggregated by 30-minute bucket and page, so only the aggregates need sorting.
    """
    events = select_distinct_events(
        read_device_events(spark, data_dir),
        "clt",
        "time_ms",
        f"{null_if_empty('pg')} AS pg",
    )
    page_stats = events.groupBy("clt", F.expr(f"{SESSION_SLOT} AS slot"), "pg").agg(
        F.expr("count(*) AS n"),
        F.min(F.struct(*EVENT_ORDER)).alias("first"),
        F.max(F.struct(*EVENT_ORDER)).alias("last"),
    )
    bucket_bounds = events.groupBy("clt", F.expr(f"{SESSION_SLOT} AS slot")).agg(
        F.expr("min(time_ms) AS start_ms"), F.expr("max(time_ms) AS end_ms")
    )
    return (
        page_stats.join(number_sessions(bucket_bounds), ["clt", "slot"])
        .groupBy("clt", "session_no")
        .agg(
            F.expr("min(start_ms) AS start_ms"),
            F.expr("max(end_ms) AS end_ms"),
            F.expr("sum(n) AS n_events"),
            F.expr("count(DISTINCT pg) AS n_pages"),
            F.expr("min_by(pg, IF(pg IS NULL, NULL, first)) AS entry_page"),
            F.expr("max_by(pg, IF(pg IS NULL, NULL, last)) AS exit_page"),
        )
    )


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count devices per day reaching each funnel stage (exposure, click, payment) for the same item within an hour.

    The latest exposure before a click leaves the most time to convert, so two ordered scans avoid a join
    of the stages. A click or payment just after midnight also counts toward the previous day's funnel.
    """
    partition_keys = ["clt", "itemid", "day"]
    lookback_day_expr = (
        f"IF(act = 'expose', day, {ms_to_date(f'time_ms - {FUNNEL_MS}')})"
    )
    funnel_events = (
        read_device_events(spark, data_dir)
        .filter("itemid != '' AND act IN ('expose', 'click', 'pay')")
        .selectExpr(
            "clt",
            "itemid",
            "act",
            *EVENT_ORDER,
            f"explode(array_distinct(array(day, {lookback_day_expr}))) AS day",
        )
    )
    funnel_events = partition_by_range(
        funnel_events.distinct(), partition_keys, EVENT_ORDER
    )
    exposures = funnel_events.filter("act = 'expose'").select(
        "day", "clt", F.expr("1 AS reached")
    )
    attributed_events = with_preceding_aggregates(
        funnel_events,
        partition_keys,
        EVENT_ORDER,
        seen_ms=max_agg("IF(act = 'expose', time_ms, NULL)"),
    ).filter(f"act != 'expose' AND time_ms - seen_ms <= {FUNNEL_MS}")
    attributed_events = with_preceding_aggregates(
        attributed_events,
        partition_keys,
        EVENT_ORDER,
        clicked_from_ms=max_agg("IF(act = 'click', seen_ms, NULL)"),
    )
    stage_expr = f"CASE WHEN act = 'click' THEN 2 WHEN time_ms - clicked_from_ms <= {FUNNEL_MS} THEN 3 ELSE 1 END"
    return (
        exposures.union(attributed_events.selectExpr("day", "clt", stage_expr))
        .groupBy("day", "clt")
        .agg(F.expr("max(reached) AS reached"))
        .groupBy("day")
        .agg(
            F.expr("count(*) AS n_exposed"),
            F.expr("count_if(reached >= 2) AS n_clicked"),
            F.expr("count_if(reached = 3) AS n_paid"),
        )
    )


def slot_click_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exposures, clicks, click-through rate and share of page clicks by page, block and slot."""
    rows = read_table(spark, data_dir, "track_events").filter(
        "pg != '' AND blk != '' AND pos != ''"
    )
    columns = (
        "pg",
        "blk",
        "pos",
        "act = 'click' AS is_click",
        "IF(act = 'click' AND clt != '', clt, NULL) AS clicker",
    )
    events = select_distinct_events(rows.filter("act IN ('expose', 'click')"), *columns)
    slot_counts = events.groupBy("pg", "blk", "pos").agg(
        F.expr("count_if(NOT is_click) AS n_exposes"),
        F.expr("count_if(is_click) AS n_clicks"),
        F.expr("count(DISTINCT clicker) AS n_clickers"),
    )
    return with_group_aggregates(
        slot_counts, ["pg"], "blk, pos", page_clicks=total("n_clicks")
    ).selectExpr(
        *slot_counts.columns,
        "try_divide(n_clicks, n_exposes) AS click_rate",
        "try_divide(n_clicks, page_clicks) AS page_click_share",
    )


def top_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten clicked items per province, ranked by distinct devices so that one client cannot dominate.

    Spark keeps only each task's top ten per province before the ranking shuffle.
    """
    rows = read_table(spark, data_dir, "track_events").filter(
        "act = 'click' AND clt != '' AND itemid != ''"
    )
    clicks = read_regions(spark, data_dir).with_region(
        select_distinct_events(rows, "ip", "clt", "itemid")
    )
    rank_expr = "row_number() OVER (PARTITION BY country, province ORDER BY n_devices DESC, n_clicks DESC, itemid)"
    return (
        clicks.groupBy("country", "province", "itemid")
        .agg(F.expr("count(DISTINCT clt) AS n_devices"), F.expr("count(*) AS n_clicks"))
        .selectExpr(
            "country",
            "province",
            f"{rank_expr} AS item_rank",
            "itemid",
            "n_devices",
            "n_clicks",
        )
        .filter(f"item_rank <= {TOP_ITEMS}")
    )


def item_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute item PageRank over transitions between a device's consecutive clicks, weighted by distinct devices."""
    rows = read_device_events(spark, data_dir).filter("act = 'click' AND itemid != ''")
    clicks = partition_by_range(
        select_distinct_events(rows, "clt", "itemid", "time_ms"), ["clt"], EVENT_ORDER
    )
    transitions = (
        with_preceding_aggregates(
            clicks, ["clt"], EVENT_ORDER, previous=latest("struct(itemid, time_ms)")
        )
        .filter(
            f"previous.itemid != itemid AND time_ms - previous.time_ms <= {SESSION_GAP_MS}"
        )
        .groupBy(F.expr("previous.itemid AS source"), F.expr("itemid AS target"))
        .agg(F.expr("count(DISTINCT clt) AS weight"))
    )
    return page_rank(
        clicks.selectExpr("itemid AS node").distinct(), reliable_checkpoint(transitions)
    ).withColumnRenamed("node", "itemid")


def dwell_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p90 and p99 dwell time using one KLL sketch per page."""
    page_views = read_table(spark, data_dir, "track_events").filter(
        "act = 'view' AND pg != '' AND dur > 0"
    )
    sketches = (
        select_distinct_events(page_views, "pg", "dur")
        .groupBy("pg")
        .agg(
            F.expr("count(*) AS n_views"),
            F.expr(f"kll_sketch_agg_bigint(dur, {_DWELL_SKETCH_SIZE}) AS sketch"),
        )
    )
    quantile_exprs = (
        f"kll_sketch_get_quantile_bigint(sketch, {p / 100}D) AS p{p}_ms"
        for p in (50, 90, 99)
    )
    return sketches.selectExpr("pg", "n_views", *quantile_exprs)
