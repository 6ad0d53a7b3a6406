"""Test that each streaming job recovers from a crash between writing a micro-batch and committing its checkpoint.

The result over several micro-batches must match that of a single uninterrupted batch.
"""

import json

import pytest
from pyspark.errors import StreamingQueryException

from tests import expected, plain
from tests.tables import assert_rows, make_topic_records
from topicflow.jobs.duckdb_sql import DEDUPLICATED_RECORDS
from topicflow.plans.known_topics import TRACKING
from topicflow.sources.records import POSITION
from topicflow.sources.tables import read_table
from topicflow.streaming.landing import EVENT_HOUR, HourlyPartitionWriter
from topicflow.streaming.lateness import LateRecordSplitter
from topicflow.streaming.push_opens import PushOpenMatcher
from topicflow.streaming.resends import ResendFilter
from topicflow.streaming.sessions import IncrementalSessionizer
from topicflow.streaming.windows import MalformedRateMonitor, RegionTrafficJob

BATCHES = 3
HALF_HOUR_MS = 30 * expected.MINUTE


@pytest.fixture
def shuffled(made_up, inbox):
    """Return an out-of-order source in which every batch spans the full time range."""
    for batch in range(BATCHES):
        inbox.deliver(made_up.rows("topic_records")[batch::BATCHES])
    return inbox.source


@pytest.fixture
def in_order(made_up, inbox):
    """Return a source whose batches deliver each partition in offset order."""
    partitions = plain.group_by(
        sorted(made_up.rows("topic_records")), lambda record: record[:2]
    ).values()
    for batch in range(BATCHES):
        inbox.deliver(
            [
                row
                for rows in partitions
                for n, row in enumerate(rows)
                if n * BATCHES // len(rows) == batch
            ]
        )
    return inbox.source


def run_with_restart(make_job):
    """Crash a job after it writes its second batch, then finish with a new instance from the same checkpoint."""
    failing_job = make_job()
    write_batch = failing_job.apply

    def write_and_crash(batch_df, batch_id):
        write_batch(batch_df, batch_id)
        if batch_id == 1:
            raise RuntimeError("the machine is gone")

    failing_job.apply = write_and_crash
    with pytest.raises(StreamingQueryException, match="the machine is gone"):
        failing_job.catch_up()
    job = make_job().catch_up()
    assert job.batches_of_run == range(1, BATCHES)
    return job


def test_hourly_landing(spark, made_up, regions, in_order, folder):
    job = run_with_restart(
        lambda: HourlyPartitionWriter(spark, in_order, folder, regions)
    )
    expected_rows = [
        (
            *expected.position(record),
            *map(plain.calendar_parts(values["server_time"]).get, EVENT_HOUR),
        )
        for record, values in made_up.decoded(TRACKING)
        if values["clt"]
    ]
    assert_rows(job.events.read(spark).select(*POSITION, *EVENT_HOUR), expected_rows)


def test_region_traffic(spark, made_up, regions, shuffled, folder):
    job = run_with_restart(
        lambda: RegionTrafficJob(spark, shuffled, folder, regions, state_partitions=2)
    )
    assert_rows(job.windows.read(spark), expected.region_windows(made_up))


def test_watermark_closes_expired_windows(spark, regions, inbox, folder):
    start_ms = 1_735_574_400_000
    for offset, (clt, hours) in enumerate(
        [("a", 0), ("b", 5), ("b", 5), ("too late", 0), ("late", 4)]
    ):
        payload = json.dumps(
            {"clt": clt, "server_time": start_ms + hours * expected.HOUR}
        )
        inbox.deliver(make_topic_records(TRACKING, [payload], offset))
    job = RegionTrafficJob(
        spark, inbox.source, folder, regions, max_lateness="2 hours", state_partitions=1
    ).catch_up()
    hour = f"(window_start_ms - {start_ms}) div {expected.HOUR}"
    assert_rows(
        job.windows.read(spark).selectExpr(hour, "n_records", "n_devices"),
        [(0, 1, 1), (4, 1, 1), (5, 2, 1)],
    )


def test_malformed_rate(spark, made_up, shuffled, folder):
    job = run_with_restart(
        lambda: MalformedRateMonitor(spark, shuffled, folder, state_partitions=2)
    )
    windows = expected.malformed_rate_windows(made_up)
    assert_rows(job.windows.read(spark), windows)
    assert_rows(job.alerts.read(spark), [window for window in windows if window[-1]])


def test_deduplicates_resent_records(spark, made_up, in_order, folder):
    job = run_with_restart(lambda: ResendFilter(spark, in_order, folder))
    assert_rows(
        job.kept.read(spark).drop("logged_at", "batch_id"),
        made_up.sql(DEDUPLICATED_RECORDS),
    )


def test_late_records(spark, made_up, in_order, folder):
    job = run_with_restart(lambda: LateRecordSplitter(spark, in_order, folder))
    late_df = job.late.read(spark)
    on_time_df = job.on_time.read(spark)
    assert_rows(
        late_df.select(*POSITION, "clt", "time_ms", "behind_ms"),
        expected.late_records(made_up),
    )
    expected_positions = [
        expected.position(record) for record, _, _ in made_up.timed(TRACKING)
    ]
    assert_rows(
        late_df.select(*POSITION).union(on_time_df.select(*POSITION)),
        expected_positions,
    )


@pytest.mark.parametrize("arrival", ["shuffled", "in_order"])
def test_sessions(spark, made_up, folder, request, arrival):
    source = request.getfixturevalue(arrival)
    job = run_with_restart(
        lambda: IncrementalSessionizer(spark, source, folder, period_ms=HALF_HOUR_MS)
    )
    assert_rows(job.sessions.read(spark), expected.sessions(made_up))


@pytest.mark.parametrize("arrival", ["shuffled", "in_order"])
def test_push_opens(spark, made_up, folder, request, arrival):
    source = request.getfixturevalue(arrival)
    job = run_with_restart(
        lambda: PushOpenMatcher(spark, source, folder, period_ms=HALF_HOUR_MS)
    )
    assert_rows(
        job.receipts.read(spark).drop("time_ms"),
        expected.push_opens(made_up),
        respell_json=True,
    )
