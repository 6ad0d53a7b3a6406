"""Brute-force reference results for the streaming jobs, shared by single-batch and multi-batch tests."""

from collections import Counter

import duckdb
import pyarrow as pa

from tests import plain
from tests.plain import group_by
from topicflow.plans.known_topics import TRACKING_NUMBERS, TRACKING_TEXTS
from topicflow.reports.duckdb_sql import FILTERS_IN_FORCE, RESOLVED_MAPPINGS

MINUTE = 60_000
HOUR = 60 * MINUTE
ARROW_TYPES = {
    "Integer": pa.int32(),
    "Long": pa.int64(),
    "Double": pa.float64(),
    "Boolean": pa.bool_(),
    "String": pa.string(),
}


def position(record):
    return record.partition_no, record.msg_offset


def tracking_messages(tables):
    """Yield the main job's expected messages as dicts, including null fields."""
    for _, values in tables.decoded("app_track"):
        if values["clt"]:
            event_time = plain.local_time(
                (abs(values["et"]) // 1000) * (1000 if values["et"] > 0 else -1000)
            )
            date_parts = plain.calendar_parts(values["server_time"])
            yield {
                **{name: values[name] for name in TRACKING_TEXTS},
                "ab": plain.assignments(values["ab"]),
                "event_time": event_time and event_time.isoformat(" "),
                **{
                    name.replace("__", "_"): values[name]
                    for name in (
                        "ext__label",
                        "ext__schema",
                        "ext__reserved",
                        "meta__file_name",
                        "meta__host",
                    )
                },
                **dict(
                    zip(("country", "province", "city"), tables.region(values["ip"]))
                ),
                **{name: values[name] for name in TRACKING_NUMBERS},
                **{
                    f"meta_{key}": plain.whole(
                        (values[f"meta__{key}"] or "").strip(" ")
                    )
                    for key in ("pos", "line_number")
                },
                **{part: date_parts.get(part) for part in plain.PARTS},
            }


def evaluate_filter(schema, rows, condition):
    """Evaluate a filter condition on each decoded row in DuckDB; return None if the condition is invalid."""
    if condition is None:
        return [True] * len(rows)
    arrow_schema = pa.schema(
        (column, ARROW_TYPES[plain.type_name(declared_type)])
        for column, _, _, declared_type in plain.columns(schema)
    )
    try:
        relation = duckdb.from_arrow(pa.Table.from_pylist(rows, arrow_schema))
        relation.filter(condition)
        result = relation.select(f"{condition}\n")
        is_boolean = [str(dtype) for dtype in result.types] == ["BOOLEAN"]
        return [is_match for (is_match,) in result.fetchall()] if is_boolean else None
    except duckdb.Error:
        return None


def rule_messages(tables, topic, schema_text=None):
    """Apply a topic's rules and return the output topic and (record, message) pairs, or None for invalid rules."""
    schema = plain.as_object(schema_text) if schema_text else plain.KNOWN_SCHEMAS[topic]
    udfs = plain.named_functions(tables.region)
    mappings = [
        (row[3], row[4], row[6], row[7])
        for row in tables.sql(RESOLVED_MAPPINGS)
        if row[2] == topic
    ]
    mapping_counts = Counter((column, udf) for _, column, udf, _ in mappings)
    schema_columns = {column for column, *_ in plain.columns(schema)}
    decoded = tables.decoded(topic, schema_text)
    condition = {row[0]: row[2] for row in tables.sql(FILTERS_IN_FORCE)}.get(topic)
    filter_mask = evaluate_filter(schema, [values for _, values in decoded], condition)

    def is_valid_mapping(_, column, udf, name):
        if udf is None:
            return name in schema_columns
        return (
            udf in udfs
            and column in schema_columns
            and (udf != "parse_gender" or mapping_counts[column, udf] == 1)
        )

    is_unambiguous = len({m[0] for m in mappings}) == 1 and len(
        {m[3] for m in mappings}
    ) == len(mappings)
    if (
        filter_mask is None
        or not is_unambiguous
        or not all(is_valid_mapping(*mapping) for mapping in mappings)
    ):
        return None

    def apply_mapping(values, column, udf, name):
        if udf is None:
            return values[name]
        result = udfs[udf](values[column])
        return (result or {}).get(name) if mapping_counts[column, udf] > 1 else result

    pairs = (pair for pair, is_match in zip(decoded, filter_mask) if is_match)
    return mappings[0][0], [
        (record, {m[3]: apply_mapping(values, *m[1:]) for m in mappings})
        for record, values in pairs
    ]


def cells(message):
    """Flatten a message, expanding map entries into ``name.key`` fields and dropping null values."""
    flattened = {}
    for name, value in message.items():
        flattened |= (
            {f"{name}.{key}": entry for key, entry in value.items()}
            if isinstance(value, dict)
            else {name: value}
        )
    return {field: value for field, value in flattened.items() if value is not None}


def field_profile(topic, output_topic, messages):
    for field in messages[0] if messages else ():
        non_null = [
            message[field] for message in messages if message[field] is not None
        ]
        distinct = {
            frozenset(value.items()) if isinstance(value, dict) else value
            for value in non_null
        }
        yield topic, field, output_topic, len(messages), len(non_null), len(distinct)


def flow_counts(tables):
    """Return the expected ``flow_monitor`` rows after the four main topics have been cleaned."""
    input_counts = Counter(
        {(row.dt, row.topic): row.num_from_kafka for row in tables.rows("flow_monitor")}
    )
    output_counts = Counter(
        {(row.dt, row.topic): row.num_into_kafka for row in tables.rows("flow_monitor")}
    )
    for topic in plain.KNOWN_SCHEMAS:
        input_counts.update(
            (f"{plain.log_day(record):%Y%m%d}", topic)
            for record in tables.records(topic)
        )
        valid_records = (
            record
            for record, values in tables.decoded(topic)
            if topic != "app_track" or values["clt"]
        )
        output_counts.update(
            (f"{plain.log_day(record):%Y%m%d}", topic) for record in valid_records
        )
    return [(*key, count, output_counts[key]) for key, count in input_counts.items()]


def landed_hours(tables):
    def get_hour_partition(pair):
        return tuple(
            map(plain.calendar_parts(pair[1]["server_time"]).get, plain.PARTS[:4])
        )

    valid_records = [
        (record, values)
        for record, values in tables.decoded("app_track")
        if values["clt"]
    ]
    for hour, pairs in group_by(valid_records, get_hour_partition).items():
        server_ms = plain.epoch_ms(pairs[0][1]["server_time"])
        n_late = (
            0
            if server_ms is None
            else sum(
                plain.logged_ms(record) >= server_ms - server_ms % HOUR + HOUR
                for record, _ in pairs
            )
        )
        n_unknown_region = sum(
            tables.region(values["ip"])[0] == "unknown" for _, values in pairs
        )
        yield *hour, len(pairs), len(
            {values["clt"] for _, values in pairs}
        ), n_unknown_region, n_late


def device_records(tables):
    return [
        (event_ms, values)
        for _, values, event_ms in tables.timed("app_track")
        if values["clt"]
    ]


def region_windows(tables):
    windows = group_by(
        device_records(tables),
        lambda pair: (
            pair[0] - pair[0] % (10 * MINUTE),
            *tables.region(pair[1]["ip"])[:2],
        ),
    )
    for key, pairs in windows.items():
        n_clicks = sum(values["act"] == "click" for _, values in pairs)
        yield *key, len(pairs), n_clicks, len({values["clt"] for _, values in pairs})


def malformed_rate_windows(tables):
    total_counts = Counter()
    malformed_counts = Counter()
    for record in tables.rows("topic_records"):
        if record.payload != "":
            windows = [
                (
                    record.topic,
                    (plain.logged_ms(record) // (15 * MINUTE) - slide_offset)
                    * 15
                    * MINUTE,
                )
                for slide_offset in range(4)
            ]
            total_counts.update(windows)
            malformed_counts.update(
                windows if plain.as_object(record.payload) is None else []
            )
    return [
        (*key, n, malformed_counts[key], n >= 20 and malformed_counts[key] * 10 > n)
        for key, n in total_counts.items()
    ]


def late_records(tables):
    max_event_ms_by_partition = {}
    for record, values, event_ms in sorted(
        tables.timed("app_track"), key=lambda event: event[0].msg_offset
    ):
        max_event_ms = max_event_ms_by_partition.get(record.partition_no, event_ms)
        if max_event_ms - event_ms > 10 * MINUTE:
            yield *position(record), values["clt"], event_ms, max_event_ms - event_ms
        max_event_ms_by_partition[record.partition_no] = max(max_event_ms, event_ms)


def sessions(tables):
    for clt, pairs in group_by(
        device_records(tables), lambda pair: pair[1]["clt"]
    ).items():
        device_sessions = []
        for event_ms, values in sorted(pairs, key=lambda pair: pair[0]):
            if (
                not device_sessions
                or event_ms - device_sessions[-1][-1][0] > 30 * MINUTE
            ):
                device_sessions.append([])
            device_sessions[-1].append((event_ms, values["act"]))
        for session in device_sessions:
            yield clt, session[0][0], session[-1][0], len(session), sum(
                action == "view" for _, action in session
            )


def push_opens(tables):
    opens_by_device = group_by(
        (pair for pair in device_records(tables) if pair[1]["act"] == "push_open"),
        lambda pair: pair[1]["clt"],
    )
    for record, values, receipt_ms in tables.timed("push_receipt"):
        if values["clt"] and values["delivered"]:
            delays = [
                open_ms - receipt_ms
                for open_ms, _ in opens_by_device[values["clt"]]
                if 0 <= open_ms - receipt_ms <= 30 * MINUTE
            ]
            push_fields = values["push_id"], values["clt"], values["campaign"]
            yield *position(record), *push_fields, len(delays), min(
                delays, default=None
            )
