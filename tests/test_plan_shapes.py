"""Check physical plans for linear scaling: hash joins, no Python UDFs, pruned scans and one parse per payload."""

import re

import pytest

from tests.tables import get_physical_plan
from topicflow.cli import get_builtin_runs
from topicflow.operators.decode import decode, drop_valid_payloads, decode_valid_records
from topicflow.plans.known_topics import SCHEMAS, TRACKING
from topicflow.reports import behaviour, delivery, enrichment, filters
from topicflow.session import configured
from topicflow.sources.records import read_records
from topicflow.sources.tables import read_table

# These reports execute eagerly, so their plans show only a materialized result.
EAGER = (behaviour.item_ranks, filters.filter_trial)
REPORTS = [
    run
    for run in get_builtin_runs().values()
    if ".reports." in run.__module__ and run not in EAGER
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_avoid_cross_joins_and_python_udfs(spark, made_up, report):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|Python|Pandas|Arrow",
        get_physical_plan(report(spark, made_up.folder)),
    )


def test_region_lookup_does_not_shuffle_events(spark, sample):
    plan = get_physical_plan(enrichment.event_regions(spark, sample.folder))
    assert "BroadcastHashJoin" in plan and not re.search(r"\) Exchange", plan)
    assert "ReadSchema: struct<record_id:bigint,ip:string>" in plan


def test_offset_gaps_prunes_payload_column(spark, sample):
    assert "payload" not in get_physical_plan(
        delivery.offset_gaps(spark, sample.folder)
    )


def test_filters_are_pushed_down_to_file_scans(spark, sample):
    assert "EqualTo(topic,user_profile)" in get_physical_plan(
        enrichment.profile_genders(spark, sample.folder)
    )
    assert "EqualTo(act,click)" in get_physical_plan(
        behaviour.top_items(spark, sample.folder)
    )


def test_decode_projections_use_whole_stage_codegen(spark, sample):
    decoded_df = drop_valid_payloads(
        decode(read_table(spark, sample.folder, "topic_records"), SCHEMAS[TRACKING])
    )
    projections = re.findall(
        r"^\(\d+\) Project.*", get_physical_plan(decoded_df), re.MULTILINE
    )
    assert projections and all("codegen id" in line for line in projections)


def test_filters_on_decoded_columns_do_not_reparse_json(spark, sample):
    records_df = read_records(spark, sample.folder, TRACKING)
    schema = SCHEMAS[TRACKING]
    filtered_df = decode_valid_records(records_df, schema, ["clt", "dur"]).where(
        "clt != '' AND dur > 0"
    )
    with configured(spark, {"spark.sql.debug.maxToStringFields": "1000"}):
        assert (
            get_physical_plan(filtered_df).count("from_json(")
            == get_physical_plan(decode(records_df, schema)).count("from_json(")
            > 0
        )
