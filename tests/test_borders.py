"""Boundary tests for the reports, using small synthetic inputs and hand-computed expected results."""

import json
from datetime import UTC, date, datetime, timedelta

import pytest

from tests.tables import assert_rows, make_topic_records, collect_rows, write_table
from topicflow.jobs import addresses as address_jobs
from topicflow.jobs import events as event_jobs
from topicflow.jobs import live_tables
from topicflow.reports import (
    addresses,
    audience,
    behaviour,
    capacity,
    delivery,
    enrichment,
    lineage,
    rules,
)
from topicflow.session import configured
from topicflow.sources.address_file import read_address_lines
from topicflow.sources.tables import TABLE_SCHEMAS

MINUTE, DAY = 60_000, 86_400_000
# 2025-01-01 00:00:00 UTC+8, in epoch milliseconds.
MIDNIGHT = 1_735_660_800_000
OLD_DAY = date(2024, 12, 31)
NEW_DAY = date(2025, 1, 1)
RANGES = [(256, 511, "C", "P", "A"), (512, 512, "C", "P", "B")]
UNKNOWN_REGION = ("unknown",) * 3


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that runs a report on the given tables, leaving all other tables empty."""

    def run_report(report, **tables):
        for name in TABLE_SCHEMAS:
            write_table(tmp_path, name, tables.get(name, []))
        return report(spark, str(tmp_path))

    return run_report


def events(columns, *rows):
    """Build events with ascending record IDs, defaulting to a single device and a midnight timestamp."""
    defaults = {
        "clt": "d",
        "server_time": MIDNIGHT,
        **dict.fromkeys(["eid", "dur", "et", "lt", "vt"], 0),
    }
    return [
        {"record_id": n, **defaults, **dict(zip(columns.split(), row, strict=True))}
        for n, row in enumerate(rows, 1)
    ]


def test_session_continues_after_gap_of_exactly_30_minutes(run):
    first = MIDNIGHT - MINUTE
    second = MIDNIGHT + 29 * MINUTE
    third = MIDNIGHT + 59 * MINUTE + 1
    result = run(
        behaviour.sessions,
        track_events=events("server_time pg", (second, "b"), (first, "a"), (third, "")),
    )
    assert_rows(
        result,
        [
            ("d", 1, first, second, 2, 2, "a", "b"),
            ("d", 2, third, third, 1, 0, None, None),
        ],
    )


def test_funnel_spans_midnight_within_one_hour_window(run):
    start = MIDNIGHT - MINUTE
    funnels = {
        "in time": [("expose", 0), ("click", 0), ("pay", 60 * MINUTE)],
        "pays late": [("expose", 0), ("click", 2 * MINUTE), ("pay", 60 * MINUTE + 1)],
        "clicks first": [("click", 0), ("expose", 0), ("pay", MINUTE)],
    }
    rows = [
        (device, act, start + delay, "i")
        for device, steps in funnels.items()
        for act, delay in steps
    ]
    result = run(
        behaviour.purchase_funnel,
        track_events=events("clt act server_time itemid", *rows),
    )
    assert_rows(result, [(OLD_DAY, 3, 2, 1)])


def test_retention_includes_days_with_no_returning_devices(run):
    rows = events(
        "clt server_time",
        ("a", MIDNIGHT - 1),
        ("b", MIDNIGHT - DAY),
        ("a", MIDNIGHT + DAY),
    )
    expected = [
        (OLD_DAY, 0, 2, 2, 1.0),
        (OLD_DAY, 1, 2, 0, 0.0),
        (OLD_DAY, 2, 2, 1, 0.5),
    ]
    assert_rows(run(audience.retention, track_events=rows), expected)


def test_click_rates_handle_zero_impressions_or_clicks(run):
    rows = events(
        "pg blk pos act",
        ("p", "b", "1", "click"),
        ("p", "b", "1", "click"),
        ("q", "b", "1", "expose"),
    )
    expected = [
        ("p", "b", "1", 0, 2, 1, None, 1.0),
        ("q", "b", "1", 1, 0, 0, 0.0, None),
    ]
    assert_rows(run(behaviour.slot_click_rates, track_events=rows + rows[:1]), expected)


def test_page_trails_keep_empty_pages_and_split_at_midnight(run):
    rows = events(
        "server_time pg",
        *((MIDNIGHT, page) for page in ("b", "", None, "a")),
        (MIDNIGHT - 1, None),
    )
    result = run(behaviour.page_trails, track_events=rows)
    assert_rows(result, [("d", NEW_DAY, 4, "b,,a", ""), ("d", OLD_DAY, 1, "", "")])


def test_top_items_rank_by_distinct_devices_then_clicks(run):
    clicks = [("a", "busy")] * 3 + [
        ("a", "wide"),
        ("b", "wide"),
        ("a", "b"),
        ("a", "B"),
    ]
    result = run(
        behaviour.top_items,
        track_events=events("clt itemid act", *((*click, "click") for click in clicks)),
    )
    assert_rows(
        result.select("item_rank", "itemid"), enumerate(["wide", "busy", "B", "b"], 1)
    )


def test_device_in_two_cities_counts_once_in_rollups(run):
    result = run(
        audience.daily_activity,
        ip_ranges=RANGES,
        track_events=events("ip uid", ("511", "0"), ("512", "u")),
    )
    rollups = [(level, None, 2, 1, 1) for level in ("province", "country", "all")]
    assert_rows(
        result.drop("day", "country", "province"),
        [("city", "A", 1, 1, 0), ("city", "B", 1, 1, 1), *rollups],
    )


def test_shared_serials_compare_as_strings_and_ignore_all_zeros(run):
    result = run(
        audience.shared_serials,
        track_events=events("clt imeis", ("a", " 01 ,01,000,,1"), ("b", "01")),
    )
    assert_rows(result, [("a", "01", 1, 2), ("a", "1", 1, 1), ("b", "01", 1, 2)])


def test_retry_deduplication_requires_event_id_and_event_time(run):
    rows = events("eid et", (1, 5), (1, 5), (0, 5), (0, 5))
    result = run(event_jobs.remove_retries, track_events=rows + rows[1:2])
    assert_rows(
        result.select("record_id", "n_uploads", "n_rows"),
        [(1, 2, 3), (3, 1, 1), (4, 1, 1)],
    )


def test_late_arriving_events_do_not_overwrite_newer_device_state(run):
    rows = events(
        "server_time uid av ip",
        (MIDNIGHT, "0", "2", "9"),
        (MIDNIGHT - 5, "u", "1", "256"),
    )
    result = run(event_jobs.maintain_devices, track_events=rows, ip_ranges=RANGES)
    assert_rows(result, [("d", MIDNIGHT - 5, MIDNIGHT, 2, "u", "2", "C", "P", "A")])


def test_ten_character_epoch_is_parsed_as_seconds(run):
    result = run(
        enrichment.event_calendar_parts,
        track_events=events("server_time et", (MIDNIGHT // 1000 - 1, 0)),
    )
    assert_rows(
        result.drop("record_id", "epoch"),
        [("server_time", 2024, 12, 31, 23, 59), ("et", 1970, 1, 1, 8, 0)],
    )


def test_ip_range_bounds_are_inclusive(run):
    rows = events("ip", ("0.255",), ("1.0.",), ("1.255",), ("2.1",), ("1.0 ",))
    expected = [
        (255, "unknown"),
        (256, "A"),
        (511, "A"),
        (513, "unknown"),
        (None, "unknown"),
    ]
    assert_rows(
        run(enrichment.event_regions, track_events=rows, ip_ranges=RANGES).select(
            "ip_number", "city"
        ),
        expected,
    )


def test_home_cities_count_unknown_as_a_city_and_are_sorted(run):
    rows = events(
        "clt ip",
        ("a", "256"),
        ("a", "9"),
        ("a", None),
        ("b", "7"),
        ("b", "300"),
        ("b", "400"),
        ("c", ""),
    )
    actual = collect_rows(
        run(enrichment.device_home_cities, track_events=rows, ip_ranges=RANGES)
    )
    assert [row[0] for row in actual] == list("bbbbaaaa")
    cities = [row for row in actual if "city" in row]
    assert cities == [
        ("b", "400", 1, "city", "A", 2),
        ("a", "9", 1, "city", "unknown", 2),
    ]


def test_offset_gaps_report_first_longest_gap_on_tie(run):
    records = [
        record
        for offset in (3, 6, 7, 10, 12)
        for record in make_topic_records("t", [None], offset)
    ]
    assert_rows(
        run(delivery.offset_gaps, topic_records=records),
        [("t", 0, 5, 3, 12, 3, 5, 2, 4)],
    )


def make_duplicate_records(*offsets_and_delays):
    """Build duplicates of one message from (offset, milliseconds after midnight) pairs."""
    start = datetime.fromtimestamp(MIDNIGHT // 1000, UTC)
    return [
        ("t", 0, offset, start + timedelta(milliseconds=delay), "k", "x")
        for offset, delay in offsets_and_delays
    ]


def test_ten_minute_resend_window_is_inclusive_and_resets_on_each_duplicate(run):
    records = make_duplicate_records(
        (0, -1), (1, 10 * MINUTE - 1), (2, 20 * MINUTE - 1), (3, 30 * MINUTE)
    )
    assert_rows(
        run(live_tables.drop_resends, topic_records=records).select("msg_offset"),
        [(0,), (3,)],
    )


def test_new_batch_starts_at_exactly_five_seconds(run):
    result = run(
        capacity.batch_sizes,
        topic_records=make_duplicate_records((0, 0), (1, 4999), (2, 5000)),
    )
    assert_rows(
        result.select("n_batches", "n_records", "p50_records", "max_records"),
        [(2, 3, 1, 2)],
    )


def test_partition_balance_reports_smallest_hot_key_on_tie(run):
    keys = [(0, "b"), (0, "a"), (0, None), (1, None)]
    records = [
        {"topic": "t", "partition_no": partition, "msg_key": key}
        for partition, key in keys
    ]
    expected = [("t", 0, 3, 1.5, 2, "a", 1 / 3), ("t", 1, 1, 0.5, 0, None, None)]
    assert_rows(run(capacity.partition_balance, topic_records=records), expected)


def test_line_numbers_are_compared_numerically(run):
    lines = [("h", "f", line_number) for line_number in ("10", "9", "09", "0", " 1")]
    rows = events("meta__host meta__file_name meta__line_number", *lines)
    assert_rows(
        run(delivery.collector_line_losses, track_events=rows),
        [("h", "f", 2, 10, 8, 1, 2)],
    )


def test_clock_skew_of_exactly_five_minutes_is_within_tolerance(run):
    client_times = [
        0,
        MIDNIGHT // 1000,
        *(MIDNIGHT + skew for skew in (-300_001, -300_000, 300_000, 300_001)),
    ]
    result = run(
        delivery.client_clock_skews, track_events=events("et", *zip(client_times))
    )
    assert_rows(result, [(None, 6, 1, 1, 1, 1, 2, -300_000)])


def test_total_bytes_overflow_returns_null_only_for_affected_endpoint(run):
    requests = [
        json.dumps({"path": path, "status": 200, "bytes": 2**63 - 1})
        for path in ("/a", "/a", "/b")
    ]
    result = run(
        delivery.endpoint_health,
        topic_records=make_topic_records("api_access", requests),
    )
    assert_rows(
        result.select("endpoint", "total_bytes"), [("/a", None), ("/b", 2**63 - 1)]
    )


def test_no_volume_alert_at_exactly_half_or_double_the_baseline(run):
    days, volumes = (1, 8, 15, 22), (49, 50, 200, 201)
    rows = [
        (f"202501{day:02}", str(n), n if day == 22 else 100, 0)
        for n in volumes
        for day in days
    ]
    alerts = (
        run(delivery.volume_alerts, flow_monitor=rows)
        .filter("alert != 'missing'")
        .drop("day")
    )
    assert_rows(alerts, [("49", "drop", 49, 100.0), ("201", "spike", 201, 100.0)])


def test_flow_reports_handle_self_loops_and_duplicate_flows(run):
    flows = [(1, 0, 1), (2, 0, 1), (3, 1, 1), (4, 1, 2), (5, 2, 9)]
    catalog = {"topic_info": list(enumerate("abc")), "topic_flows": flows}
    expected_downstream = [
        ("a", "b", 1, False),
        ("a", "c", 2, True),
        ("b", "b", 1, False),
        ("b", "c", 1, True),
    ]
    assert_rows(run(lineage.downstream_topics, **catalog), expected_downstream)
    losses = run(
        delivery.chain_losses,
        flow_monitor=[("x", "a", 0, 10), ("x", "b", 15, 3)],
        **catalog,
    )
    assert_rows(losses, [("b", "x", 2, 2, 13, 15, -2)])


def test_rule_reports_on_shared_catalog(run):
    catalog = {
        "topic_info": [(1, "in"), (2, "out")],
        "topic_flows": [(1, 1, 2)],
        "topic_fields": [
            (1, 1, "ip", None),
            (2, 2, "city", None),
            (3, 2, "cip", None),
            (4, 2, "ip", None),
        ],
        "rule_udfs": [(1, "parse_region")],
        "transform_rules": [
            (1, 1, " 01 ", "2,,3", 1),
            (2, 1, "1", "4", 9),
            (3, 1, "1,1", "4", None),
        ],
        "validation_rules": [(1, 1, "true"), (2, 1, None)],
    }
    mappings = run(rules.resolved_mappings, **catalog).select(
        "rule_id", "list_position", "udf", "output_field"
    )
    assert_rows(
        mappings,
        [
            (1, 1, "parse_region", "city"),
            (1, 3, "parse_region", "cip"),
            (2, 1, None, "ip"),
        ],
    )
    assert_rows(run(rules.filters_in_force, **catalog), [("in", 2, None, 2)])
    assert_rows(run(rules.topic_routes, **catalog), [("in", "out", 3, 1)])
    assert_rows(
        run(rules.rule_faults, **catalog),
        [(1, "bad_output"), (2, "lost_function"), (3, "bad_input")],
    )
    call_projection = "ip,parse_region ( ip ) AS  parse_region"
    assert_rows(
        run(rules.call_projections, **catalog),
        [("in", "out", call_projection, "ip,ip")],
    )
    read_projection = "parse_region['cip'] AS cip,parse_region['city'] AS city,ip"
    assert_rows(run(rules.read_projections, **catalog), [("in", read_projection, 2, 1)])


def test_compact_ranges_merges_only_contiguous_ranges(run):
    ranges = [
        (1, 2, "", "", ""),
        (3, 3, "", "", ""),
        (5, 6, "", "", ""),
        (7, 8, "", "", "x"),
    ]
    result = run(addresses.compact_ranges, ip_ranges=ranges)
    assert_rows(
        result.select("lo", "hi", "n_ranges"), [(1, 3, 2), (5, 6, 1), (7, 8, 1)]
    )


def test_ip_release_validation_diff_and_reenrichment(run):
    lines = list(
        enumerate(
            [
                "255,300,C,P,A",
                "301,510,C,P,A",
                "510,600,C,P,X",
                "600,601,C,P,X",
                "2,1,,,",
                "1,2,,",
            ],
            1,
        )
    )
    tables = {
        "ip_ranges": RANGES,
        "ip_lines": lines,
        "track_events": events("ip", ("255",), ("510",), ("511",)),
    }
    statuses = ["ok", "ok", "overlap", "overlap", "reversed", "too_few_fields"]
    assert_rows(
        run(address_jobs.load_address_file, **tables).select("line_no", "status"),
        enumerate(statuses, 1),
    )
    changes = [(255, 255, "added"), (511, 511, "removed"), (512, 512, "removed")]
    assert_rows(
        run(addresses.release_differences, **tables).select("lo", "hi", "change"),
        changes,
    )
    reenriched = [
        (1, "255", *UNKNOWN_REGION, "C", "P", "A"),
        (3, "511", "C", "P", "A", *UNKNOWN_REGION),
    ]
    assert_rows(run(address_jobs.reenrich_events, **tables), reenriched)


def test_max_ipv4_address_is_uncovered_and_next_is_out_of_range(run):
    rows = events(
        "ip",
        ("255.255.255.255",),
        ("255.255.255.256",),
        ("::1",),
        ("",),
        (None,),
        ("256",),
    )
    expected = [
        ("uncovered", "255.255.255.0/24", 1),
        ("out_of_space", "", 1),
        ("unreadable", "", 1),
        ("missing", "", 2),
    ]
    result = run(addresses.unknown_blocks, track_events=rows, ip_ranges=RANGES)
    assert_rows(result.select("cause", "block", "n_events"), expected)


def test_address_lines_are_numbered_in_file_name_order_across_partitions(
    spark, tmp_path
):
    files = {
        "part 10+.txt": [f"line {n}" for n in range(300)],
        "part 2.txt": ["", "last"],
    }
    for name, lines in files.items():
        (tmp_path / name).write_text("\n".join(lines))
    expected = [
        (name, n, line)
        for name, lines in files.items()
        for n, line in enumerate(lines, 1)
    ]
    with configured(spark, {"spark.sql.files.maxPartitionBytes": "500"}):
        for path in (str(tmp_path), f"{tmp_path}/*.txt"):
            result = read_address_lines(spark, path).select(
                "line_no", "file_name", "line_in_file", "line"
            )
            assert_rows(result, [(n, *row) for n, row in enumerate(expected, 1)])
