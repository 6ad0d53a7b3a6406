"""Check on synthetic data that per-batch work scales with batch size, not state size, and that jobs accept any topic."""

import json
from unittest.mock import patch

import pytest

from tests.tables import assert_rows, make_topic_records
from topicflow.job_file import JobFile
from topicflow.jobs.events import DeviceTable
from topicflow.plans.known_topics import RECEIPTS, TRACKING
from topicflow.streaming import resends
from topicflow.streaming.push_opens import PushOpenMatcher
from topicflow.streaming.sessions import IncrementalSessionizer

N_KEYS = 5000
START_MS = 1_735_689_600_000
MINUTE = 60_000


def payload(device, minutes=0, **more):
    return json.dumps(
        {"clt": f"d{device}", "server_time": START_MS + minutes * MINUTE, **more}
    )


def test_single_record_rewrites_only_affected_session(spark, inbox, folder):
    inbox.deliver(make_topic_records(TRACKING, map(payload, range(N_KEYS))))
    inbox.deliver(make_topic_records(TRACKING, [payload(7, -30)], N_KEYS))
    table = IncrementalSessionizer(spark, inbox.source, folder).catch_up().sessions
    assert_rows(
        table.log.read(spark).filter("version = 1").select("n_records", "is_removed"),
        [(2, False), (1, True)],
    )
    assert table.read(spark).count() == N_KEYS


def test_late_record_merges_into_session_ending_days_later(spark, inbox, folder):
    inbox.deliver(
        make_topic_records(TRACKING, [payload(1, 30 * step) for step in range(200)])
    )
    inbox.deliver(make_topic_records(TRACKING, [payload(1, -30)], 200))
    sessions_df = (
        IncrementalSessionizer(spark, inbox.source, folder)
        .catch_up()
        .sessions.read(spark)
    )
    assert_rows(
        sessions_df.select("start_ms", "n_records"), [(START_MS - 30 * MINUTE, 201)]
    )


def test_push_open_rewrites_only_matching_receipt(spark, inbox, folder):
    inbox.deliver(
        make_topic_records(
            RECEIPTS, (payload(device, delivered=True) for device in range(N_KEYS))
        )
    )
    inbox.deliver(
        make_topic_records(
            TRACKING,
            [payload("stranger", act="push_open"), payload(7, 30, act="push_open")],
        )
    )
    table = PushOpenMatcher(spark, inbox.source, folder).catch_up().receipts
    assert_rows(
        table.log.read(spark).filter("version = 1").select("clt", "n_opens"),
        [("d7", 1)],
    )
    assert table.read(spark).count() == N_KEYS


def test_deduplication_compares_only_state_with_matching_payload(spark, inbox, folder):
    inbox.deliver(make_topic_records("t", map(payload, range(N_KEYS))))
    inbox.deliver(make_topic_records("t", [payload(7)], N_KEYS))
    state_row_counts = []
    original_find_resends = resends.find_resends

    def find_resends_spy(batch_df, state_df):
        state_row_counts.append(state_df.count())
        return original_find_resends(batch_df, state_df)

    with patch.object(resends, "find_resends", find_resends_spy):
        job = resends.ResendFilter(spark, inbox.source, folder).catch_up()
    assert state_row_counts == [0, 1] and job.kept.read(spark).count() == N_KEYS


def test_upsert_writes_only_devices_in_batch(spark, regions, folder):
    events_df = spark.range(N_KEYS + 1).selectExpr(
        "id AS record_id",
        f"string(id % {N_KEYS}) AS clt",
        "id AS time_ms",
        "'' AS ip",
        "'u' AS uid",
        "'1' AS av",
    )
    table = DeviceTable(spark, folder, regions)
    table.apply(events_df.filter(f"record_id < {N_KEYS}"), 1)
    table.apply(events_df.filter(f"record_id = {N_KEYS}"), 2)
    assert_rows(
        spark.read.parquet(f"{folder}/v2-*").select("clt", "n_events"), [("0", 2)]
    )
    assert table.read().count() == N_KEYS


@pytest.mark.parametrize(
    "mode, output, columns, rows",
    [
        ("sessions", "sessions", ["clt", "n_records"], [("k1", 2)]),
        ("lateness", "late", ["clt", "behind_ms"], [("k1", 20 * MINUTE)]),
        ("landing", "events", ["who__id", "hour", "city"], [("k1", 8, "T1")] * 2),
        ("region_traffic", "windows", ["province", "n_devices"], [("P1", 1)] * 2),
        (
            "push_opens",
            "receipts",
            ["push_id", "n_opens", "first_delay_ms"],
            [(9, 2, 0)],
        ),
    ],
)
def test_stateful_jobs_accept_custom_topic_and_schema(
    spark, made_up, inbox, folder, mode, output, columns, rows
):
    tap_events = [
        {
            "who": {"id": "k1"},
            "at": START_MS + m * MINUTE,
            "act": "push_open",
            "from": "1.0.0.1",
        }
        for m in (20, 0)
    ]
    receipt = {"clt": "k1", "server_time": START_MS, "push_id": 9, "shown": True}
    inbox.deliver(
        make_topic_records("taps", map(json.dumps, tap_events))
        + make_topic_records("notices", [json.dumps(receipt)])
    )
    job_config = f"""
        mode = "{mode}"
        folder = "{folder}"
        source.path = "{inbox.folder}"
        ranges = "{made_up.folder}/ip_ranges.parquet"
        [feeds.events]
        topic = "taps"
        schema = '{{"who": {{"id": "String"}}, "at": "Long", "act": "String", "from": "String"}}'
        columns = {{ clt = "who__id", server_time = "at", ip = "from" }}
    """
    if mode == "push_opens":
        job_config += """
            [feeds.pushes]
            topic = "notices"
            schema = '{"clt": "String", "server_time": "Long", "push_id": "Long", "campaign": "", "shown": "Boolean"}'
            columns.delivered = "shown"
        """
    job = JobFile.parse(job_config).build(spark).catch_up()
    assert_rows(getattr(job, output).read(spark).select(columns), rows)
