"""Detect bots by scoring how far each device deviates from typical behavior."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import HOUR_MS, calendar_parts, slot
from topicflow.session import reliable_checkpoint
from topicflow.sources.tables import select_distinct_events, read_device_events

# Signal name -> (SQL expression, minimum standard deviation). Higher signal values are more bot-like.
SIGNALS = {
    "pace": ("ln(events_per_hour)", 0.2),
    "hours": ("hour_surprise", 0.1),
    "dwell": ("-ln(typical_dwell_ms)", 0.2),
}
# The combined distance, in robust standard deviations, at which the score is 0.5.
THRESHOLD = 5.0
# Shrink the distance for small samples, which are unreliable. At this event count it is halved.
_SMOOTHING_EVENTS = 10
_IQR_PER_STDDEV = 1.349


def compute_device_features(events: DataFrame) -> DataFrame:
    """Compute events per active hour, geometric mean dwell time and hour-of-day surprisal for each device.

    The baseline hour-of-day distribution weights all devices equally, so a high-volume bot cannot skew it.
    """
    distinct_events = select_distinct_events(
        events, "clt", "time_ms", "IF(dur > 0, dur, NULL) AS dur"
    )
    by_hour_of_day = reliable_checkpoint(
        distinct_events.groupBy(
            "clt", F.expr(f"{calendar_parts('time_ms')['hour']} AS hour")
        )
        .agg(
            F.expr("count(*) AS n"),
            F.expr(f"count(DISTINCT {slot('time_ms', HOUR_MS)}) AS active_hours"),
            F.expr("count(dur) AS n_dwells"),
            F.expr("sum(ln(dur)) AS log_dwell"),
        )
        .selectExpr("*", "n / sum(n) OVER (PARTITION BY clt) AS share")
    )
    weights = dict(by_hour_of_day.groupBy("hour").sum("share").collect())
    surprisals = ", ".join(
        f"-ln({(weights.get(hour, 0) + 1) / (sum(weights.values()) + 24)!r}D)"
        for hour in range(24)
    )
    return by_hour_of_day.groupBy("clt").agg(
        F.expr("sum(n) AS n_events"),
        F.expr("sum(n) / sum(active_hours) AS events_per_hour"),
        F.expr(f"sum(share * array({surprisals})[CAST(hour AS INT)]) AS hour_surprise"),
        F.expr("exp(try_divide(sum(log_dwell), sum(n_dwells))) AS typical_dwell_ms"),
    )


def score_automation(features: DataFrame) -> DataFrame:
    """Add a ``score`` between 0 and 1, and an ``is_automated`` flag for scores above 0.5.

    Each signal is standardized by its median and interquartile range across all devices, which are robust
    as long as bots are rare. Only deviations in the bot-like direction contribute to the score.
    """
    signal_quartiles = features.selectExpr(
        *(
            f"percentile_approx({signal}, array(0.25, 0.5, 0.75))"
            for signal, _ in SIGNALS.values()
        )
    ).first()
    squared_z_scores = []
    for (signal, min_stddev), quartiles in zip(
        SIGNALS.values(), signal_quartiles, strict=True
    ):
        q1, median, q3 = quartiles or (0.0, 0.0, 0.0)
        robust_stddev = max((q3 - q1) / _IQR_PER_STDDEV, min_stddev)
        squared_z_scores.append(
            f"pow(greatest(({signal} - {median!r}D) / {robust_stddev!r}D, 0D), 2)"
        )
    distance = f"sqrt({' + '.join(squared_z_scores)}) * n_events / (n_events + {_SMOOTHING_EVENTS})"
    scored = features.selectExpr(
        "*", f"1 / (1 + exp({THRESHOLD}D - {distance})) AS score"
    )
    return scored.selectExpr("*", "score > 0.5 AS is_automated")


def automation_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's event rate, hour-of-day surprisal, dwell time and automation score."""
    return score_automation(
        compute_device_features(read_device_events(spark, data_dir))
    )
