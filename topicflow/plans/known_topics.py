"""Declared schemas for the four main topics, and the cleaning SQL for the tracking topic."""

from __future__ import annotations

from topicflow.functions.epochs import CALENDAR_PARTS, MIN_EPOCH_MS, MAX_EPOCH_MS
from topicflow.functions.text import parse_integer
from topicflow.plans.schema import TopicSchema

TRACKING = "app_track"
PROFILES = "user_profile"
REQUESTS = "api_access"
RECEIPTS = "push_receipt"

# Top-level keys sent by the app tracker, in event table column order.
TRACKING_TEXTS = (
    "clt uid act pg blk pos itemid sty su kv ip isp net ssid dssid tz os osv mfrs model dname sc "
    "mac imeis andid idfa idfv uuid an av ac prd api lty ua request_method"
).split()
TRACKING_NUMBERS = "eid dur et lt vt server_time".split()

_COLLECTOR_META_FIELDS = {
    "pos": "String",
    "line_number": "String",
    "file_name": "String",
    "host": "String",
}

SCHEMAS = {
    TRACKING: TopicSchema.of(
        {
            **dict.fromkeys(TRACKING_TEXTS, "String"),
            **dict.fromkeys(TRACKING_NUMBERS, "Long"),
            "ab": "Map",
            "meta": _COLLECTOR_META_FIELDS,
            "ext": {"label": "String", "schema": "String", "reserved": "String"},
        }
    ),
    PROFILES: TopicSchema.of(
        {
            "uid": "String",
            "nick": "String",
            "gender": "Integer",
            "age": "Integer",
            "level": "Integer",
            "vip": "Boolean",
            "score": "Double",
            "tags": "Array",
            "ip": "String",
            "server_time": "Long",
            "geo": {"lat": "Double", "lon": "Double", "shared": "Boolean"},
            "stats": {"posts": "Long", "fans": "Integer"},
        }
    ),
    REQUESTS: TopicSchema.of(
        {
            "clt": "String",
            "path": "String",
            "ip": "String",
            "status": "Integer",
            "cost": "Double",
            "bytes": "Long",
            "server_time": "Long",
            "meta": _COLLECTOR_META_FIELDS,
        }
    ),
    RECEIPTS: TopicSchema.of(
        {
            "clt": "String",
            "push_id": "Long",
            "campaign": "String",
            "delivered": "Boolean",
            "server_time": "Long",
        }
    ),
}

# Drops records without a device ID, and adds the region, calendar fields and A/B assignments.
TRACKING_SQL = f"""
SELECT {", ".join(TRACKING_TEXTS)},
       parse_ab(ab) AS ab,
       CASE WHEN et BETWEEN {MIN_EPOCH_MS - 999} AND {MAX_EPOCH_MS} THEN from_unixtime(et div 1000) END AS event_time,
       ext__label AS ext_label, ext__schema AS ext_schema, ext__reserved AS ext_reserved,
       meta__file_name AS meta_file_name, meta__host AS meta_host,
       place['country'] AS country, place['province'] AS province, place['city'] AS city,
       {", ".join(TRACKING_NUMBERS)},
       {parse_integer("trim(meta__pos)")} AS meta_pos,
       {parse_integer("trim(meta__line_number)")} AS meta_line_number,
       {", ".join(f"clock['{part}'] AS {part}" for part in CALENDAR_PARTS)}
FROM (SELECT *, parse_region(ip) AS place, parse_time(server_time) AS clock FROM tbl_filtered_data WHERE clt != '')
"""


def default_output_topic(topic: str) -> str:
    """Return the output topic to use when neither the job config nor its rules specify one."""
    return f"{topic}_clean"
