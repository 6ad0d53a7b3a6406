"""Test job output tables with synthetic data: versioning, replays, backfills, recovery and monitoring."""

import time
from datetime import date, datetime, timezone
from functools import partial
from pathlib import Path

import pytest

from tests.tables import assert_rows, create_table_df, make_topic_records
from topicflow.jobs.addresses import EnrichedEvents
from topicflow.jobs.history import DailyBackfill, RecoverableTable
from topicflow.operators.regions import RegionIndex
from topicflow.plans.schema import TopicSchema
from topicflow.reports.duckdb_sql import FILTERS_IN_FORCE, RESOLVED_MAPPINGS
from topicflow.session import small_frame
from topicflow.sinks import versioned_table
from topicflow.sinks.compacted_table import CompactedTable
from topicflow.sinks.keyed_table import KeyedTable
from topicflow.sinks.versioned_table import VersionedTable
from topicflow.sources.tables import read_table

KEY_VALUE_SCHEMA = "k int, v string"
NUMERIC_SCHEMA = TopicSchema.parse('{"n":"Long", "inner":{"m":"Long"}}')


def list_parquet_files(folder):
    return {path for path in Path(folder).rglob("*.parquet") if path.is_file()}


def test_commit_is_idempotent_and_overwrites_only_its_partitions(spark, folder):
    table = VersionedTable(spark, folder, KEY_VALUE_SCHEMA, "k")
    table.commit(
        small_frame(spark, [(1, "a"), (2, "b"), (-3, "c")], KEY_VALUE_SCHEMA), 0
    )
    table.commit(small_frame(spark, [(1, "new")], KEY_VALUE_SCHEMA), 1, replacing=[2])
    table.commit(small_frame(spark, [(1, "replayed")], KEY_VALUE_SCHEMA), 1)
    assert_rows(table.read(spark), [(1, "new"), (-3, "c")])
    assert_rows(table.read(spark, [1, 2], before=1), [(1, "a"), (2, "b")])
    with pytest.raises(ValueError, match="cannot go back"):
        table.commit(small_frame(spark, [], KEY_VALUE_SCHEMA), 0)


def test_failed_commit_leaves_table_unchanged(spark, folder):
    table = VersionedTable(spark, folder, KEY_VALUE_SCHEMA)
    table.commit(small_frame(spark, [(1, "a")], KEY_VALUE_SCHEMA), 0)
    with pytest.raises(Exception, match="halfway"):
        table.commit(
            spark.range(9).selectExpr(
                "1 AS k", "IF(id = 8, raise_error('halfway'), 'b') AS v"
            ),
            1,
        )
    assert_rows(table.read(spark), [(1, "a")])


def test_writer_removes_only_its_own_superseded_files(spark, folder):
    VersionedTable(spark, folder, KEY_VALUE_SCHEMA, "k").commit(
        small_frame(spark, [(1, "earlier run")], KEY_VALUE_SCHEMA), 0
    )
    previous_run_files = list_parquet_files(folder)
    table = VersionedTable(spark, folder, KEY_VALUE_SCHEMA, "k", retained=2)
    table.commit(small_frame(spark, [(2, "still current")], KEY_VALUE_SCHEMA), 1)
    for version in range(2, 6):
        table.commit(small_frame(spark, [(1, str(version))], KEY_VALUE_SCHEMA), version)
    assert table.versions() == [0, 4, 5]
    assert (
        previous_run_files <= list_parquet_files(folder)
        and len(list_parquet_files(folder)) == 4
    )
    assert_rows(table.read(spark), [(1, "5"), (2, "still current")])


def test_keyed_table_keeps_latest_rows_across_compactions(spark, folder, monkeypatch):
    monkeypatch.setattr(versioned_table, "MAX_FOLDERS", 2)
    table = KeyedTable(spark, folder, KEY_VALUE_SCHEMA, ["k"], "0")
    make_df = partial(small_frame, spark, schema=KEY_VALUE_SCHEMA)
    table.upsert(make_df([(1, "a"), (2, "b"), (3, "c")]), 0)
    table.upsert(make_df([(1, "new")]), 1, removed=make_df([(1, "a"), (2, "b")]))
    table.upsert(make_df([(4, "d")]), 2, removed=make_df([(3, "c")]))
    table.upsert(make_df([(4, "replayed")]), 2)
    assert_rows(table.read(spark), [(1, "new"), (4, "d")])
    assert_rows(table.read(spark, before=2), [(1, "new"), (3, "c")])
    assert table.log.read(spark).count() == 4


def test_compaction_handles_replays_late_rows_and_stale_files(spark, folder):
    make_df = partial(small_frame, spark, schema=KEY_VALUE_SCHEMA)
    rows = [(1, "a"), (None, "b"), (2, "c"), (1, "d"), (None, "e")]
    table = CompactedTable(spark, folder, KEY_VALUE_SCHEMA, ("k",))
    table.write(make_df(rows[:3]), 0)
    table.write(make_df(rows[3:]), 1)
    untouched_files = list_parquet_files(f"{folder}/k=2")
    assert (
        table.compact() == []
        and len(list_parquet_files(folder)) == 3
        and list_parquet_files(f"{folder}/k=2") == untouched_files
    )

    table.write(make_df(rows[3:]), 1)
    table.write(make_df([(1, "late")]), 2)
    reopened_table = CompactedTable.existing(spark, folder)
    files_before = list_parquet_files(folder)
    for _ in range(2):
        assert_rows(reopened_table.read(spark).select("k", "v"), [*rows, (1, "late")])
        assert len(reopened_table.compact()) == 4
    assert (
        files_before < list_parquet_files(folder)
        and len(list_parquet_files(folder)) == len(files_before) + 1
    )


def test_backfill_overwrites_only_requested_days(spark, folder):
    def make_records(day, payloads):
        return make_topic_records(
            "t", payloads, 10 * day, datetime(2025, 1, day, tzinfo=timezone.utc)
        )

    table = DailyBackfill(spark, folder, NUMERIC_SCHEMA)
    table.run(
        create_table_df(
            spark,
            "topic_records",
            make_records(1, ['{"n":1}', "{"])
            + make_records(2, ['{"n":2}', '{"n":"x"}']),
        )
    )
    first_day_files = list_parquet_files(f"{folder}/records/log_day=2025-01-01")
    corrected_records = make_records(1, ['{"n":9}']) + make_records(
        2, ['{"n":2}', '{"n":3}']
    )
    table.run(
        create_table_df(spark, "topic_records", corrected_records),
        date(2025, 1, 2),
        date(2025, 1, 2),
    )
    assert_rows(table.records().select("msg_offset", "n"), [(10, 1), (20, 2), (21, 3)])
    assert_rows(table.quarantine().select("msg_offset", "reason"), [(11, "not_object")])
    assert list_parquet_files(f"{folder}/records/log_day=2025-01-01") == first_day_files


def test_load_and_replay_are_idempotent(spark, folder):
    payloads = ['{"n":1}', '{"n":"x","inner":{}}', '{"inner":5}', "[]", ""]
    table = RecoverableTable(spark, folder, NUMERIC_SCHEMA)
    for _ in range(2):
        table.load(
            create_table_df(spark, "topic_records", make_topic_records("t", payloads))
        )
        table.replay()
        table.replay()
        assert_rows(
            table.output.read(spark).select("msg_offset", "n", "inner__m", "recovered"),
            [(0, 1, None, False), (1, None, 0, True), (2, 0, None, True)],
        )
        assert_rows(
            table.quarantine.read(spark).select("payload", "reason"),
            [("[]", "not_object")],
        )


def test_ip_range_release_updates_stored_events_idempotently(
    spark, made_up, regions, folder
):
    release = RegionIndex.build(
        create_table_df(spark, "ip_ranges", [(16777223, 16777223, "C", "P", "T")])
    )
    events = EnrichedEvents(spark, folder)
    events.load(read_table(spark, made_up.folder, "track_events"), regions)
    assert not events.apply_release(release).isEmpty()
    assert events.apply_release(release).isEmpty()
    expected_rows = [
        (*e, *(("C", "P", "T") if e.ip == "1.0.0.7" else ("unknown",) * 3))
        for e in made_up.events
    ]
    assert_rows(events.table.read(spark), expected_rows)
