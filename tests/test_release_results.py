"""Test quarantine requeueing, rule release impact and chained flows against a pure-Python reference."""

import json
from collections import Counter

import pytest

from tests import expected, plain
from tests.tables import (
    Tables,
    assert_rows,
    next_release,
    make_topic_records,
    write_table,
)
from topicflow.jobs.chains import clean_topic_chains
from topicflow.jobs.requeue import requeue_quarantine
from topicflow.plans.rule_catalog import RULE_TABLES
from topicflow.reports.releases import release_impact

# For each topic that runs under its next config, a predicate matching the decoded records that pass its SQL.
NEXT_SQL_PREDICATES = {
    "made_up": {
        "app_track": lambda v: True,
        "user_profile": lambda v: v["uid"] == "u1",
    },
    "sample": {
        "app_track": lambda v: bool(v["clt"]),
        "user_profile": lambda v: 0 <= v["age"] <= 120,
        "api_access": lambda v: (plain.typed(v["status"] or "", "Integer") or 0) > 0
        and v["path"] is not None,
    },
}


@pytest.mark.parametrize("name", NEXT_SQL_PREDICATES)
def test_requeued_records_are_written_filtered_or_requarantined(spark, request, name):
    tables = request.getfixturevalue(name)
    outcomes = Counter()
    next_schemas = {
        row.topic: plain.as_object(row.schema_json)
        for row in tables.rows("topic_configs_next")
    }
    for topic in {*NEXT_SQL_PREDICATES[name], "push_receipt"}:
        for record in tables.records(topic):
            reason = plain.decode(record.payload, tables.schemas[topic]).reason
            if reason not in (None, "empty_payload"):
                decoded = plain.decode(record.payload, next_schemas[topic])
                predicate = NEXT_SQL_PREDICATES[name].get(topic)
                outcome = (
                    "left"
                    if decoded.reason or not predicate
                    else "written" if predicate(decoded.values) else "filtered"
                )
                outcomes.update(
                    (topic, plain.log_day(record), reason, status)
                    for status in ("all", outcome)
                )
    rows = [
        (
            *key[:3],
            *(
                outcomes[*key[:3], status]
                for status in ("all", "written", "filtered", "left")
            ),
        )
        for key in outcomes
        if key[3] == "all"
    ]
    assert_rows(requeue_quarantine(spark, tables.folder), rows)


def test_release_impact(spark, tables, tmp_path):
    releases = tables, next_release(
        tables, tmp_path, "topic_fields", "transform_rules", "validation_rules"
    )
    rows = []
    for config in tables.rows("topic_configs"):
        if config.topic in tables.schemas and tables.records(config.topic):
            outputs = [
                expected.rule_messages(release, config.topic, config.schema_json)
                or (None, [])
                for release in releases
            ]
            old, new = (
                {
                    (field, record): v
                    for record, message in pairs
                    for field, v in expected.cells(message).items()
                }
                for _, pairs in outputs
            )
            for field, cells in plain.group_by(old | new, lambda cell: cell[0]).items():
                matches = [
                    old[cell] == new[cell]
                    for cell in cells
                    if cell in old and cell in new
                ]
                counts = (
                    sum(matches),
                    matches.count(False),
                    *(sum(cell not in side for cell in cells) for side in (old, new)),
                )
                rows.append(
                    (config.topic, field, outputs[0][0], outputs[1][0], *counts)
                )
    assert_rows(release_impact(spark, tables.folder), rows)


def chain_rows(tables, origin, schema_text):
    topic_names = {row.id: row.topic_name for row in tables.rows("topic_info")}
    topic = origin
    records = tables.records(origin)
    visited = []
    while plain.as_object(schema_text) and topic not in visited:
        hop_tables = Tables(tables.folder)
        hop_tables.records = {topic: records}.get
        output_topic, pairs = expected.rule_messages(
            hop_tables, topic, schema_text
        ) or (None, [])
        if not pairs:
            return
        visited.append(topic)
        for field in pairs[0][1]:
            n_present = sum(message[field] is not None for _, message in pairs)
            yield origin, len(visited), topic, output_topic, field, len(records), len(
                pairs
            ), n_present
        fields = (
            row
            for row in sorted(tables.rows("topic_fields"))[::-1]
            if topic_names.get(row.topic_id) == output_topic
        )
        schema_text = json.dumps({row.field_name: row.field_type for row in fields})
        topic = output_topic
        records = [
            record._replace(payload=json.dumps(message)) for record, message in pairs
        ]


def test_topic_chains_on_sample_data(spark, sample):
    configs = (
        config
        for config in sample.rows("topic_configs")
        if sample.records(config.topic)
    )
    rows = [
        row
        for config in configs
        for row in chain_rows(sample, config.topic, config.schema_json)
    ]
    assert max(row[1] for row in rows) > 1
    assert_rows(clean_topic_chains(spark, sample.folder), rows)


def test_converging_chains_stay_separate_and_stop_at_cycles(spark, tmp_path):
    tables = {
        "topic_records": make_topic_records("a", ['{"n":1}', '{"n":5}', ""])
        + make_topic_records("b", ['{"n":7}']),
        "topic_configs": [(topic, None, '{"n":"Long"}', None) for topic in "ab"],
        "topic_info": list(enumerate("abc")),
        "topic_fields": [(n, n, "n", "Long") for n in range(3)],
        "topic_flows": [(0, 0, 2), (1, 1, 2), (2, 2, 0)],
        "transform_rules": [
            (0, 0, "0", "2", None),
            (1, 1, "1", "2", None),
            (2, 2, "2", "0", None),
        ],
        "validation_rules": [(0, 2, "n > 1")],
    }
    for name in {*tables, *RULE_TABLES, "ip_ranges"}:
        write_table(tmp_path, name, tables.get(name, []))
    hops = [("a", 1, "ac", 3, 2), ("a", 2, "ca", 2, 1)]
    hops += [("b", 1, "bc", 1, 1), ("b", 2, "ca", 1, 1), ("b", 3, "ac", 1, 1)]
    rows = [
        (origin, hop, *edge, "n", n_read, n_written, n_written)
        for origin, hop, edge, n_read, n_written in hops
    ]
    assert_rows(clean_topic_chains(spark, str(tmp_path)), rows)
