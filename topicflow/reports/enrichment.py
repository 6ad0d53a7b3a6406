"""Enrich stored events and records using the scalar functions and the IP geolocation lookup."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicflow.functions.epochs import calendar_columns, epoch_ms
from topicflow.functions.labels import parse_ab_assignments, gender_label
from topicflow.functions.named import register_functions
from topicflow.operators.decode import IS_VALID, decode
from topicflow.operators.regions import region_columns
from topicflow.plans.known_topics import PROFILES, SCHEMAS
from topicflow.plans.user_sql import run_sql
from topicflow.sources.records import POSITION, read_records
from topicflow.sources.tables import (
    select_distinct_events,
    read_regions,
    read_table,
    ensure_parallelism,
)

# User query that calls the registered functions in SELECT, WHERE and GROUP BY.
VARIANT_TRAFFIC_SQL = """
SELECT parse_region(ip)['province'] AS province, parse_time(server_time)['hour'] AS hour,
       parse_ab(ab)['feed_card_size'] AS variant, parse_path(pg)['channel'] AS channel, count(*) AS n_events
FROM tbl_filtered_data
WHERE clt != '' AND parse_region(ip)['country'] != 'unknown'
GROUP BY 1, 2, 3, 4
"""

# User query that calls ``parse_region`` in a lambda, a join condition, a generator and ORDER BY.
HOME_CITY_SQL = """
WITH d AS (
    SELECT clt, max_by(ip, record_id) AS last_ip,
           size(filter(collect_set(ip), x -> parse_region(x)['country'] = 'unknown')) AS n_unknown
    FROM tbl_filtered_data WHERE clt != '' AND ip != '' GROUP BY clt
)
SELECT d.clt, last_ip, n_unknown, region_key, region_value, count(*) AS n_local
FROM d JOIN tbl_filtered_data e ON e.clt = d.clt AND parse_region(e.ip)['city'] = parse_region(last_ip)['city']
LATERAL VIEW explode(parse_region(last_ip)) r AS region_key, region_value
GROUP BY 1, 2, 3, 4, 5
ORDER BY parse_region(last_ip)['city']
"""


def event_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the numeric IP address, country, province and city for every row of the event table."""
    events = read_table(spark, data_dir, "track_events").select("record_id", "ip")
    geolocated_events = read_regions(spark, data_dir).locate(events)
    return geolocated_events.selectExpr(
        "record_id", "ip AS cip", "ip_number", *region_columns()
    )


def event_calendar_parts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract calendar fields from each row's collector and client timestamps (epoch seconds or milliseconds)."""
    return (
        read_table(spark, data_dir, "track_events")
        .unpivot("record_id", ["server_time", "et"], "source_column", "epoch")
        .selectExpr("*", f"{epoch_ms('epoch')} AS ms")
        .selectExpr(
            "record_id",
            "source_column",
            "IF(ms IS NULL, NULL, epoch) AS epoch",
            *calendar_columns("ms"),
        )
    )


def profile_genders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gender label of each valid profile record and whether its code was defaulted to 0."""
    schema = SCHEMAS[PROFILES].narrowed(["uid"])
    profiles = decode(
        read_records(spark, data_dir, PROFILES), schema, flag_defaults=["gender"]
    ).filter(IS_VALID)
    return profiles.selectExpr(
        *POSITION,
        "record.uid",
        "record.gender",
        f"{gender_label('record.gender')} AS sex",
        "gender_defaulted AS defaulted",
    )


def event_assignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per event and experiment, with the variant that was served."""
    events = ensure_parallelism(
        read_table(spark, data_dir, "track_events").filter("ab != ''"), "record_id"
    )
    return select_distinct_events(events, "ab").selectExpr(
        "record_id", f"inline({parse_ab_assignments('ab')})"
    )


def query_events(
    spark: SparkSession, data_dir: str, query: str = VARIANT_TRAFFIC_SQL
) -> DataFrame:
    """Register the five SQL functions and run a user query on the event table, exposed as ``tbl_filtered_data``."""
    register_functions(spark, read_regions(spark, data_dir))
    return run_sql(
        ensure_parallelism(read_table(spark, data_dir, "track_events"), "record_id"),
        query,
    )


def device_home_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the region of each device's latest IP address and its event count in that city, ordered by city."""
    return query_events(spark, data_dir, HOME_CITY_SQL)
