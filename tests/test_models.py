"""Evaluate the models on held-out days or on synthetic data with known behaviour patterns."""

import math
import random
import re
from collections import Counter
from datetime import date, datetime, timedelta
from statistics import mean, median

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegressionModel

from tests import plain
from tests.made_up import EVENTS_START, MINUTE
from tests.tables import assert_rows, collect_rows, write_table
from topicflow.models import automation, returns, segments, volume
from topicflow.sources.tables import read_device_events

FORECAST_START = date(2024, 12, 15)
SCORING_DAY = date(2024, 12, 22)


def stored_volumes(tables):
    volumes = {}
    for row in tables.rows("flow_monitor"):
        if re.fullmatch("[0-9]{8}", row.dt):
            try:
                volumes[row.topic, datetime.strptime(row.dt, "%Y%m%d").date()] = (
                    row.num_from_kafka
                )
            except ValueError:
                continue
    return volumes


def test_forecast_outperforms_seasonal_naive_baseline(spark, tables):
    volumes = stored_volumes(tables)
    history = sorted(key for key in volumes if key[1] < FORECAST_START)
    baseline = {(topic, day.weekday()): volumes[topic, day] for topic, day in history}
    training_day_counts = Counter(topic for topic, _ in history)
    rows = volume.volume_forecast(spark, tables.folder).collect()

    forecast_days = [FORECAST_START + timedelta(day_offset) for day_offset in range(14)]
    expected = [
        (topic, day, n)
        for topic, n in training_day_counts.items()
        if n >= 56
        for day in forecast_days
    ]
    assert sorted(tuple(row[:3]) for row in rows) == expected
    assert all(0 <= row.forecast < math.inf for row in rows)
    holdout = [
        (row, volumes[row.topic, row.day])
        for row in rows
        if volumes.get((row.topic, row.day), 0) > 0
    ]
    model_error = median(abs(row.forecast - actual) / actual for row, actual in holdout)
    baseline_error = median(
        abs(baseline.get((r.topic, r.day.weekday()), 0) - actual) / actual
        for r, actual in holdout
    )
    assert model_error < baseline_error


def test_forecast_has_no_future_data_leakage(spark, made_up, tmp_path):
    rows = made_up.rows("flow_monitor")
    write_table(
        tmp_path,
        "flow_monitor",
        [
            row._replace(num_from_kafka=1) if row.dt >= "20241215" else row
            for row in rows
        ],
    )
    assert_rows(
        volume.volume_forecast(spark, str(tmp_path)),
        collect_rows(volume.volume_forecast(spark, made_up.folder)),
    )


def area_under_curve(scores, labels):
    scores = np.array(scores, dtype=float)
    labels = np.array(labels)
    return (np.sign(scores[labels, None] - scores[None, ~labels]).mean() + 1) / 2


def test_return_scores_predict_seven_day_returns(spark, largest_sample):
    visits = {
        (event.clt, plain.local_date(time))
        for time, event in largest_sample.device_events
    }
    last_active_days = {clt: day for clt, day in sorted(visits) if day < SCORING_DAY}
    returning_devices = {
        clt for clt, day in visits if 0 <= (day - SCORING_DAY).days < 7
    }
    rows = returns.return_scores(spark, largest_sample.folder).collect()

    assert {row.clt: row.last_day for row in rows} == last_active_days
    scores = [row.score for row in rows]
    labels = [row.clt in returning_devices for row in rows]
    recency_auc = area_under_curve([row.last_day.toordinal() for row in rows], labels)
    assert area_under_curve(scores, labels) >= max(0.7, recency_auc)
    assert mean(scores) == pytest.approx(mean(labels), abs=0.08)


def test_saved_model_reproduces_scores_without_future_data_leakage(
    spark, made_up, tmp_path
):
    past_events = [
        event
        for time, event in made_up.device_events
        if plain.local_date(time) < SCORING_DAY
    ]
    write_table(tmp_path, "track_events", past_events)
    returns.return_scores(spark, made_up.folder, model_path=f"{tmp_path}/model")
    loaded_model = LogisticRegressionModel.load(f"{tmp_path}/model")
    scores_df = returns.score_returns(
        loaded_model, read_device_events(spark, made_up.folder), SCORING_DAY
    )
    assert_rows(scores_df, collect_rows(returns.return_scores(spark, str(tmp_path))))


def test_segments_explain_most_of_the_variance(spark, sample):
    actions = plain.group_by(
        (e for e in sample.events if e.clt and e.act in segments.ACTIONS),
        lambda event: event.clt,
    )
    rows = segments.usage_segments(spark, sample.folder).collect()
    assert {row.clt: row.n_events for row in rows} == {
        clt: len(events) for clt, events in actions.items() if len(events) >= 10
    }

    action_shares = np.array(
        [
            [mean(e.act == act for e in actions[row.clt]) for act in segments.ACTIONS]
            for row in rows
        ]
    )
    labels = np.array([row.segment for row in rows])
    assert set(labels) == set(range(5))
    centroids = np.array(
        [action_shares[labels == label].mean(axis=0) for label in range(5)]
    )
    distances = np.linalg.norm(action_shares - centroids[labels], axis=1)
    assert [row.distance for row in rows] == pytest.approx(distances)
    assert (distances**2).sum() <= 0.35 * (
        (action_shares - action_shares.mean(axis=0)) ** 2
    ).sum()


@pytest.mark.parametrize("devices", [0, 1, 3])
def test_segments_handle_fewer_devices_than_clusters(spark, tmp_path, devices):
    views = [
        {"record_id": n, "clt": f"d{n // 10}", "act": "view"}
        for n in range(10 * devices + 9)
    ]
    write_table(tmp_path, "track_events", views)
    rows = segments.usage_segments(spark, str(tmp_path)).collect()
    assert [row.distance for row in rows] == [0.0] * devices and len(
        {row.segment for row in rows}
    ) <= 1


def test_automation_scores_flag_only_synthetic_bots(spark, tmp_path):
    rng, events = random.Random(8), []

    def add_session(clt, hour, n_events, median_dwell_ms):
        time = EVENTS_START + hour * 60 * MINUTE
        for _ in range(n_events):
            dwell_ms = int(median_dwell_ms * rng.lognormvariate(0, 0.5))
            time += dwell_ms
            events.append(
                {
                    "record_id": len(events),
                    "clt": clt,
                    "server_time": time,
                    "dur": dwell_ms,
                }
            )

    for user_id in range(80):
        for day in range(rng.randrange(1, 6)):
            add_session(
                f"person{user_id}",
                24 * day + rng.randrange(9, 23),
                rng.randrange(3, 20),
                20_000,
            )
    add_session("burst", 14, 900, 40)
    for night in range(5):
        add_session("crawler", 24 * night + 3, 150, 900)
    write_table(tmp_path, "track_events", events)
    rows = automation.automation_scores(spark, str(tmp_path)).collect()
    assert len(rows) == 82 and all(0 <= row.score <= 1 for row in rows)
    assert {row.clt for row in rows if row.is_automated} == {"burst", "crawler"}


def test_most_active_device_has_highest_automation_score(spark, sample):
    ((most_active_device, _),) = Counter(
        event.clt for _, event in sample.device_events
    ).most_common(1)
    rows = automation.automation_scores(spark, sample.folder).collect()
    assert max(rows, key=lambda row: row.score).clt == most_active_device
    assert 0 < mean(row.is_automated for row in rows) < 0.06
