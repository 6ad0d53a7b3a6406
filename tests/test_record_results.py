"""Test the batch jobs and reports that read payloads, schemas or rules against a pure-Python reference."""

from collections import Counter, defaultdict

from tests import expected, plain
from tests.expected import position
from tests.plain import group_by, percentile
from tests.tables import assert_rows
from topicflow.jobs import history
from topicflow.reports import (
    audience,
    capacity,
    delivery,
    enrichment,
    filters,
    lineage,
    payloads,
    rules,
)
from topicflow.reports.duckdb_sql import RESOLVED_MAPPINGS


def parse_object_payloads(tables, topics=None):
    """Return (record, parsed payload) pairs for payloads that are JSON objects."""
    parsed = (
        (record, plain.as_object(record.payload))
        for record in tables.rows("topic_records")
    )
    return [
        (record, obj)
        for record, obj in parsed
        if obj is not None and (topics is None or record.topic in topics)
    ]


def test_quarantine(spark, tables):
    rows = []
    for record in tables.rows("topic_records"):
        if record.topic in tables.schemas and record.payload != "":
            reason, bad_fields, _ = plain.decode(
                record.payload, tables.schemas[record.topic]
            )
            rows += (
                [(record.topic, *position(record), reason, bad_fields, record.payload)]
                if reason
                else []
            )
    assert_rows(history.quarantine_records(spark, tables.folder), rows)


def test_backfill(spark, tables):
    rows = [
        (*position(record), plain.log_day(record), *values.values())
        for record, values in tables.decoded("app_track")
    ]
    assert_rows(
        history.backfill_tracking(spark, tables.folder), rows, respell_json=True
    )


def test_recovery(spark, tables):
    outcomes = (
        (r, plain.decode(r.payload, plain.KNOWN_SCHEMAS["api_access"]))
        for r, _ in parse_object_payloads(tables, ["api_access"])
    )
    rows = [
        (*position(record), *outcome.values.values(), outcome.reason is not None)
        for record, outcome in outcomes
    ]
    assert_rows(history.recover_requests(spark, tables.folder), rows, respell_json=True)


def profile_timelines(tables):
    """Return each account's profile states, keyed by event time."""
    timelines = defaultdict(dict)
    for _, values, time in sorted(
        tables.timed("user_profile"), key=lambda event: (event[2], position(event[0]))
    ):
        if values["uid"]:
            timelines[values["uid"]][time] = (
                plain.gender(values["gender"]),
                values["level"],
                values["vip"],
            )
    return timelines


def test_profile_history(spark, tables):
    rows = []
    for uid, timeline in profile_timelines(tables).items():
        changes = []
        for time, state in timeline.items():
            changes += [(time, state)] if not changes or changes[-1][1] != state else []
        ends = [time for time, _ in changes[1:]] + [None]
        rows += [
            (uid, n, *state, time, end)
            for n, ((time, state), end) in enumerate(zip(changes, ends), start=1)
        ]
    assert_rows(history.profile_history(spark, tables.folder), rows, respell_json=True)


def test_activity_by_profile(spark, tables):
    timelines = profile_timelines(tables)
    devices = defaultdict(list)
    for _, values, time in tables.timed("app_track"):
        states = [
            state
            for start, state in timelines[values["uid"]].items()
            if start <= time and values["uid"] != "0"
        ]
        gender, _, vip = states[-1] if states else (None, None, None)
        devices[plain.local_date(time), gender, vip].append(values["clt"])
    rows = [
        (*key, len(device_ids), len(set(filter(None, device_ids))))
        for key, device_ids in devices.items()
    ]
    assert_rows(audience.activity_by_profile(spark, tables.folder), rows)


def test_profile_genders(spark, tables):
    def is_gender_defaulted(record):
        return not (
            plain.to_text(plain.as_object(record.payload).get("gender")) or ""
        ).strip(" ")

    rows = [
        (
            *position(r),
            v["uid"],
            v["gender"],
            plain.gender(v["gender"]),
            is_gender_defaulted(r),
        )
        for r, v in tables.decoded("user_profile")
    ]
    assert_rows(
        enrichment.profile_genders(spark, tables.folder), rows, respell_json=True
    )


def test_collector_lags(spark, tables):
    rows = []
    for key, events in group_by(
        tables.timed("app_track"), lambda e: (e[1]["meta__host"], plain.log_day(e[0]))
    ).items():
        lags = [plain.logged_ms(record) - time for record, _, time in events]
        rows.append(
            (
                *key,
                len(lags),
                *(percentile(lags, p) for p in (50, 95, 99, 100)),
                sum(lag > 60_000 for lag in lags),
            )
        )
    assert_rows(delivery.collector_lags(spark, tables.folder), rows, respell_json=True)


def test_endpoint_health(spark, tables):
    requests = [
        (record, values)
        for record, values in tables.decoded("api_access")
        if values["path"] and values["status"] > 0
    ]
    rows = []
    for key, pairs in group_by(
        requests, lambda pair: (pair[1]["path"].split("?")[0], plain.log_day(pair[0]))
    ).items():
        statuses, sizes, costs = (
            [values[name] for _, values in pairs]
            for name in ("status", "bytes", "cost")
        )
        rows.append(
            (
                *key,
                len(pairs),
                sum(s >= 500 for s in statuses),
                sum(sizes),
                percentile(costs, 50),
                percentile(costs, 95),
            )
        )
    assert_rows(delivery.endpoint_health(spark, tables.folder), rows, respell_json=True)


def test_undeclared_keys(spark, tables):
    days_by_key = defaultdict(list)
    for record, obj in parse_object_payloads(tables, tables.schemas):
        schema = tables.schemas[record.topic]
        scopes = [("", obj, schema)]
        scopes += [
            (key, plain.as_object(obj.get(key)) or {}, nested_schema)
            for key, nested_schema in schema.items()
            if isinstance(nested_schema, dict)
        ]
        for parent, observed, declared in scopes:
            for key in observed.keys() - declared.keys():
                days_by_key[record.topic, parent, key].append(plain.log_day(record))
    rows = [
        (*key, len(days), min(days), max(days)) for key, days in days_by_key.items()
    ]
    assert_rows(payloads.undeclared_keys(spark, tables.folder), rows)


def test_field_health(spark, tables):
    def classify_field(obj, parent, key, field_type):
        container = obj if parent is None else plain.as_object(obj.get(parent))
        text = plain.to_text((container or {}).get(key))
        is_invalid = (
            field_type != "String" and plain.typed(text or "", field_type) is None
        )
        return [
            container is None,
            text is None,
            not (text or "").strip(" "),
            is_invalid,
            True,
        ].index(True)

    by_topic = group_by(parse_object_payloads(tables), lambda pair: pair[0].topic)
    rows = []
    for topic, schema in tables.schemas.items():
        for column, parent, key, declared in plain.columns(schema):
            counts = Counter(
                classify_field(obj, parent, key, plain.type_name(declared))
                for _, obj in by_topic[topic]
            )
            rows.append(
                (topic, column, len(by_topic[topic]), *(counts[n] for n in range(5)))
            )
    assert_rows(payloads.field_health(spark, tables.folder), rows)


def top_level_values(tables):
    values = defaultdict(list)
    for record, obj in parse_object_payloads(tables):
        for key, value in obj.items():
            if value is not None:
                values[record.topic, key].append(value)
    return values


def test_suggested_types(spark, tables):
    def infer_type(value):
        if isinstance(value, plain.RawNumber):
            return "Double" if plain.whole(value.text) is None else "Long"
        return {str: "String", bool: "Boolean", dict: "Map", list: "Array"}[type(value)]

    rows = []
    for key, values in top_level_values(tables).items():
        counts = Counter(map(infer_type, values))
        top_type = min(counts, key=lambda name: (-counts[name], name))
        rows.append(
            (
                *key,
                len(values),
                len(counts),
                top_type,
                counts[top_type],
                "Double" if set(counts) == {"Long", "Double"} else top_type,
            )
        )
    assert_rows(payloads.suggested_types(spark, tables.folder), rows)


def test_key_cardinality_estimates_are_within_tolerance(spark, tables):
    scalar_values = {
        key: [
            plain.to_text(value)
            for value in values
            if not isinstance(value, dict | list)
        ]
        for key, values in top_level_values(tables).items()
    }
    estimates = payloads.key_cardinalities(spark, tables.folder).collect()
    assert {(row.topic, row.key_name): row.n_values for row in estimates} == {
        key: len(values) for key, values in scalar_values.items() if values
    }
    for row in estimates:
        exact = len(set(scalar_values[row.topic, row.key_name]))
        assert row.est_distinct >= 1 and abs(row.est_distinct - exact) <= max(
            2, 0.05 * exact
        )


def test_schemaless_overwrites(spark, tables):
    collisions = Counter(
        c
        for _, obj in parse_object_payloads(tables, ["app_track"])
        for c in plain.schemaless(obj, tables.region).overwritten
    )
    assert_rows(
        payloads.schemaless_overwrites(spark, tables.folder),
        [(*key, n) for key, n in collisions.items()],
    )


def test_mode_outcomes(spark, tables):
    def get_outcomes(record):
        if record.payload == "":
            return "skipped", "skipped"
        decoded = plain.decode(record.payload, plain.KNOWN_SCHEMAS["app_track"])
        obj = plain.as_object(record.payload)
        sql_outcome = (
            "quarantined"
            if decoded.reason
            else "written" if decoded.values["clt"] else "filtered"
        )
        return sql_outcome, (
            "quarantined"
            if obj is None or plain.schemaless(obj, tables.region).is_broken
            else "written"
        )

    counts = Counter(
        (plain.log_day(record), *get_outcomes(record))
        for record in tables.records("app_track")
    )
    assert_rows(
        payloads.mode_outcomes(spark, tables.folder),
        [(*key, n) for key, n in counts.items()],
    )


def test_schema_columns(spark, tables):
    sql_types = {name: sql_type for sql_type, name in plain.TYPE_NAMES.items()}
    rows = [
        (
            topic,
            ordinal,
            column,
            parent,
            plain.to_text(declared),
            sql_types[plain.type_name(declared)],
        )
        for topic, schema in tables.schemas.items()
        for ordinal, (column, parent, _, declared) in enumerate(
            plain.columns(schema), start=1
        )
    ]
    assert_rows(rules.schema_columns(spark, tables.folder), rows)


def test_schema_catalog_differences(spark, tables):
    topic_names = {topic.id: topic.topic_name for topic in tables.rows("topic_info")}
    fields = group_by(
        sorted(tables.rows("topic_fields"), key=lambda field: field.id),
        lambda field: topic_names.get(field.topic_id),
    )
    rows = []
    for topic in tables.schemas.keys() & topic_names.values():
        config = {
            column: plain.type_name(declared)
            for column, _, _, declared in plain.columns(tables.schemas[topic])
        }
        catalog = {
            field.field_name: plain.type_name(field.field_type)
            for field in fields[topic]
        }
        for column in config | catalog:
            diff_type = (
                "only_config"
                if column not in catalog
                else "only_catalog" if column not in config else "type_differs"
            )
            if config.get(column) != catalog.get(column):
                rows.append(
                    (topic, column, diff_type, config.get(column), catalog.get(column))
                )
    assert_rows(rules.schema_catalog_differences(spark, tables.folder), rows)


def test_filter_trial(spark, tables):
    filter_rules = tables.sql(
        "SELECT topic_name, v.id, filter_sql, v.id = max(v.id) OVER (PARTITION BY topic_name), schema_json"
        " FROM validation_rules v JOIN topic_flows f ON f.id = pid"
        " JOIN topic_info t ON t.id = input_topic_id JOIN topic_configs ON topic = topic_name"
    )
    rows = []
    for topic, rule_id, condition, is_active, schema_text in filter_rules:
        if topic in tables.schemas and (
            decoded := [values for _, values in tables.decoded(topic, schema_text)]
        ):
            outcomes = expected.evaluate_filter(
                tables.schemas[topic], decoded, condition
            )
            counts = (
                [None] * 3
                if outcomes is None
                else [outcomes.count(outcome) for outcome in (True, False, None)]
            )
            rows.append(
                (rule_id, topic, is_active, outcomes is not None, len(decoded), *counts)
            )
    assert_rows(filters.filter_trial(spark, tables.folder), rows)


def test_field_lineage(spark, tables):
    edges = defaultdict(set)
    copy_edges = defaultdict(set)
    for (
        _,
        _,
        input_topic,
        output_topic,
        input_field,
        _,
        udf,
        output_field,
        _,
    ) in tables.sql(RESOLVED_MAPPINGS):
        for graph in (edges, copy_edges) if udf is None else (edges,):
            graph[input_topic, output_field if udf is None else input_field].add(
                (output_topic, output_field)
            )
    rows = []
    for origin in edges.keys() - set().union(*edges.values()):
        copied = plain.bfs_distances(copy_edges, origin)
        rows += [
            (*origin, *node, hops, node in copied)
            for node, hops in plain.bfs_distances(edges, origin).items()
        ]
    assert_rows(lineage.field_lineage(spark, tables.folder), rows)


def test_catalog_types_impact(spark, tables):
    topic_names = dict(tables.rows("topic_info"))
    catalog = defaultdict(dict)
    for field in sorted(
        tables.rows("topic_fields"),
        key=lambda field: ("__" in field.field_name, field.id),
    ):
        schema, (parent, separator, child) = catalog[
            topic_names.get(field.topic_id)
        ], field.field_name.partition("__")
        nested_schema = schema[parent] if isinstance(schema.get(parent), dict) else {}
        schema[parent] = (
            nested_schema | {child: field.field_type} if separator else field.field_type
        )
    outcomes = Counter()
    for topic, _, _, _, _, payload in tables.rows("topic_records"):
        if (
            topic in tables.schemas
            and topic in catalog
            and plain.as_object(payload) is not None
        ):
            config_errors, catalog_errors = (
                plain.decode(payload, schemas[topic]).bad_fields
                for schemas in (tables.schemas, catalog)
            )
            outcomes[topic, config_errors, catalog_errors] += 1
    assert_rows(
        payloads.catalog_types_impact(spark, tables.folder),
        [(*key, n) for key, n in outcomes.items()],
    )


def test_key_bytes(spark, tables):
    sizes_by_key = defaultdict(list)
    for record in tables.rows("topic_records"):
        for key, raw_json in plain.raw_members(record.payload):
            sizes_by_key[record.topic, key].append(len(raw_json.encode()))
    rows = [
        (
            topic,
            key,
            len(sizes),
            sum(sizes),
            max(sizes),
            key in tables.schemas.get(topic, {}),
        )
        for (topic, key), sizes in sizes_by_key.items()
    ]
    assert_rows(capacity.key_bytes(spark, tables.folder), rows)
