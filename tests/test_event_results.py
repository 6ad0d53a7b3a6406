"""Test event jobs and reports that cannot be expressed in SQL against Python reference implementations."""

import json
import math
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import combinations, pairwise

import numpy as np
import pytest

from tests import plain
from tests.plain import group_by
from tests.tables import assert_rows
from topicflow.jobs import events
from topicflow.reports import addresses, audience, behaviour, enrichment, experiments


def test_encoded_events(spark, tables):
    def encode_payload(row):
        text = json.dumps(
            {
                k: v
                for k, v in row._asdict().items()
                if v is not None and k != "record_id"
            },
            separators=",:",
            ensure_ascii=False,
        )
        return re.sub(
            r"\\u00..|\\.", lambda match: match[0][:2] + match[0][2:].upper(), text
        )

    assert_rows(
        events.encode_events(spark, tables.folder),
        [(row.record_id, encode_payload(row)) for row in tables.rows("track_events")],
    )


def test_event_assignments(spark, tables):
    expected = [
        (event.record_id, *pair)
        for event in tables.events
        for pair in plain.assignments(event.ab).items()
    ]
    assert_rows(enrichment.event_assignments(spark, tables.folder), expected)


def test_analyst_sql(spark, tables):
    counts = Counter(
        (
            tables.region(row.ip)[1],
            plain.calendar_parts(row.server_time).get("hour"),
            plain.assignments(row.ab).get("feed_card_size"),
        )
        for row in tables.rows("track_events")
        if row.clt and tables.region(row.ip)[0] != "unknown"
    )
    assert_rows(
        enrichment.query_events(spark, tables.folder),
        [(*key, "channel", n) for key, n in counts.items()],
    )


def test_variant_lift(spark, tables):
    exposures = defaultdict(list)
    for event in tables.events:
        for experiment, variant in plain.assignments(
            event.ab if event.clt else None
        ).items():
            exposures[experiment, event.clt].append((variant, event.act == "click"))
    groups = defaultdict(list)
    for (experiment, _), history in exposures.items():
        if len({variant for variant, _ in history}) == 1:
            groups[experiment, history[0][0]].append(
                any(clicked for _, clicked in history)
            )
    expected = []
    for (experiment, variant), group in groups.items():
        rate = sum(group) / len(group)
        control = groups.get((experiment, "0"))
        lift = None
        z_score = None
        if control and variant != "0":
            lift = rate - sum(control) / len(control)
            pooled_rate = sum(group + control) / len(group + control)
            if 0 < pooled_rate < 1:
                z_score = lift / math.sqrt(
                    pooled_rate
                    * (1 - pooled_rate)
                    * (1 / len(group) + 1 / len(control))
                )
        expected.append(
            (experiment, variant, len(group), sum(group), rate, lift, z_score)
        )
    assert_rows(experiments.variant_lift(spark, tables.folder), expected)


def test_variant_conflicts(spark, tables):
    exposures = defaultdict(list)
    for time, event in tables.device_events:
        for experiment, variant in plain.assignments(event.ab).items():
            exposures[experiment, event.clt].append((time, variant))
    expected = []
    for key, history in exposures.items():
        if switch_times := [
            time for (_, before), (time, after) in pairwise(history) if before != after
        ]:
            variants = ",".join(sorted({variant for _, variant in history}))
            expected.append(
                (
                    *key,
                    variants,
                    history[0][1],
                    history[-1][1],
                    len(switch_times),
                    switch_times[0],
                )
            )
    assert_rows(experiments.variant_conflicts(spark, tables.folder), expected)


def test_experiment_overlap(spark, tables):
    audiences = defaultdict(set)
    for event in tables.events:
        for experiment in plain.assignments(event.ab if event.clt else None):
            audiences[experiment].add(event.clt)
    pairs = combinations(sorted(audiences.items()), 2)
    expected = [
        (a, b, len(x), len(y), len(x & y), len(x & y) / len(x | y))
        for (a, x), (b, y) in pairs
        if x & y
    ]
    assert_rows(experiments.experiment_overlap(spark, tables.folder), expected)


def test_identity_groups(spark, tables):
    edges = defaultdict(set)
    for event in tables.events:
        for column in ("uid", "idfa", "andid"):
            if event.clt and (getattr(event, column) or "").strip("0-"):
                edges[event.clt].add((column, getattr(event, column)))
                edges[column, getattr(event, column)].add(event.clt)
    expected = []
    for clt in {event.clt for event in tables.events if event.clt}:
        component = {clt} | {
            node for node in plain.bfs_distances(edges, clt) if isinstance(node, str)
        }
        expected.append((clt, min(component), len(component)))
    assert_rows(audience.identity_groups(spark, tables.folder), expected)


def test_item_ranks_match_exact_pagerank(spark, tables):
    clicks = [
        (time, event)
        for time, event in tables.device_events
        if event.act == "click" and event.itemid
    ]
    index = {item: n for n, item in enumerate({event.itemid for _, event in clicks})}
    weights = np.zeros((len(index), len(index)))
    for device_clicks in group_by(clicks, lambda pair: pair[1].clt).values():
        edges = {
            (a.itemid, b.itemid)
            for (s, a), (t, b) in pairwise(device_clicks)
            if a.itemid != b.itemid and t - s <= 1_800_000
        }
        for source, target in edges:
            weights[index[source], index[target]] += 1
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = (weights / weights.sum(axis=1, keepdims=True)).T
    expected = np.linalg.solve(
        np.eye(len(index)) - 0.85 * transition_matrix,
        np.full(len(index), 0.15 / len(index)),
    )
    scores = dict(behaviour.item_ranks(spark, tables.folder).collect())
    assert scores == pytest.approx(
        {item: expected[n] for item, n in index.items()}, rel=1e-7
    )


def test_dwell_quantiles_are_within_rank_error_bound(spark, tables):
    views = group_by(
        (e for e in tables.events if e.act == "view" and e.pg and e.dur > 0),
        lambda event: event.pg,
    )
    estimates = behaviour.dwell_quantiles(spark, tables.folder).collect()
    assert {row.pg: row.n_views for row in estimates} == {
        page: len(page_views) for page, page_views in views.items()
    }
    for row in estimates:
        durations = sorted(event.dur for event in views[row.pg])
        for percent in (50, 90, 99):
            ranks = range(
                bisect_left(durations, row[f"p{percent}_ms"]) + 1,
                bisect_right(durations, row[f"p{percent}_ms"]) + 1,
            )
            assert any(
                abs(rank - percent * row.n_views / 100) <= 0.005 * row.n_views + 1
                for rank in ranks
            )


def test_heavy_hitter_ips_are_detected_within_error_bounds(spark, tables):
    counts = Counter(row.ip for row in tables.rows("track_events") if row.ip)
    heavy_hitters = addresses.heavy_addresses(spark, tables.folder).collect()
    assert {ip for ip, n in counts.items() if n >= 0.005 * counts.total()} <= {
        row.ip for row in heavy_hitters
    }
    for ip, estimate, *region in heavy_hitters:
        assert (
            counts[ip] >= 0.004 * counts.total()
            and abs(estimate - counts[ip]) <= 0.001 * counts.total()
        )
        assert tuple(region) == tables.region(ip)


def test_rolling_device_estimates_are_within_tolerance(spark, tables):
    days = {plain.local_date(time) for time, _ in tables.device_events}
    devices = defaultdict(set)
    for time, event in tables.device_events:
        for day in days & {
            plain.local_date(time) + timedelta(day_offset) for day_offset in range(7)
        }:
            devices[day, *tables.region(event.ip)[:2]].add(event.clt)
    estimates = {
        tuple(row[:3]): row.est_devices
        for row in events.rolling_devices(spark, tables.folder).collect()
    }
    assert estimates == pytest.approx(
        {key: len(device_ids) for key, device_ids in devices.items()}, rel=0.05, abs=2
    )
