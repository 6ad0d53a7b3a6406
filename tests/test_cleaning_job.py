"""Tests for the cleaning job's handling of invalid configs, failing SQL and outputs, using synthetic records."""

import json
from datetime import datetime, timezone

import pytest
from topicflow.plans.compile import TopicConfig, compile_rule_plans, compile_sql_plans
from topicflow.plans.known_topics import SCHEMAS
from topicflow.plans.rule_catalog import RuleCatalog
from topicflow.sources.tables import read_table

SCHEMA = '{"name":"String", "n":"Long", "ip":"String", "ab":"Map"}'
# The last second of 2024 and the first of 2025, at UTC+8.
OLD_YEAR = datetime(2024, 12, 31, 15, 59, 59, tzinfo=timezone.utc)
NEW_YEAR = datetime(2024, 12, 31, 16, tzinfo=timezone.utc)


def read_sink_messages(job):
    return [
        json.loads(row.payload)
        for row in job.sink.read(job.spark).orderBy("batch_id", "payload").collect()
    ]


@pytest.mark.parametrize(
    "sql_text, reason",
    [
        ("SELEC 1", "invalid SQL"),
        ("SELECT missing FROM tbl_filtered_data", "invalid SQL"),
        ("DROP TABLE anything", "invalid SQL"),
        ("SELECT n, n FROM tbl_filtered_data", "repeated output fields"),
        ("SELECT count(*) FROM tbl_filtered_data", "combines"),
        ("SELECT DISTINCT n FROM tbl_filtered_data", "combines"),
        ("SELECT n FROM tbl_filtered_data LIMIT 3", "combines"),
        ("SELECT lag(n) OVER (ORDER BY n) FROM tbl_filtered_data", "combines"),
        (
            "SELECT a.n FROM tbl_filtered_data a JOIN tbl_filtered_data b ON a.n = b.n",
            "combines",
        ),
        (
            "SELECT n FROM tbl_filtered_data WHERE n = (SELECT max(n) FROM tbl_filtered_data)",
            "combines",
        ),
        (
            "SELECT n FROM tbl_filtered_data UNION SELECT n FROM tbl_filtered_data",
            "combines",
        ),
    ],
)
def test_invalid_sql_rejects_only_the_affected_topic(spark, regions, sql_text, reason):
    configs = [
        TopicConfig("faulty", "out", SCHEMA, sql_text),
        TopicConfig("sound", "out", SCHEMA),
    ]
    plans = compile_sql_plans(spark, configs, regions)
    assert plans.topics == ["sound"]
    assert reason in plans.refused["faulty"]


def test_invalid_rules_report_rejection_reasons(spark, made_up, regions):
    configs = [
        TopicConfig(topic, schema=SCHEMAS.get(topic, SCHEMA))
        for topic in [*SCHEMAS, "quiet"]
    ]
    plans = compile_rule_plans(
        spark, configs, RuleCatalog.stored(spark, made_up.folder), regions
    )
    assert plans.topics == ["app_track", "user_profile"]
    assert "returns no map" in plans.refused["api_access"]
    assert "several output topics" in plans.refused["push_receipt"]
    assert "no transform rule" in plans.refused["quiet"]
