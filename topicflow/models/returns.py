"""Predict the probability that each known device is active in the next week."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import cached, new_scratch_path, small_frame
from topicflow.sources.tables import read_device_events

HORIZON_DAYS = 7
LOOKBACK_DAYS = 28
# Two synthetic devices, one retained and one churned, so the training set always contains both classes.
_PRIOR = [(1, HORIZON_DAYS, 1.0, 1), (LOOKBACK_DAYS, 1, 0.0, 1)]


def _compute_activity_features(events: DataFrame, as_of: date) -> DataFrame:
    """Compute idle days, active days and a next-week activity label for each device seen before ``as_of``."""
    age_days = f"datediff(DATE'{as_of}', day)"
    return (
        events.filter(f"{age_days} > -{HORIZON_DAYS}")
        .groupBy("clt")
        .agg(
            F.expr(f"max(IF({age_days} > 0, day, NULL)) AS last_day"),
            F.expr(
                f"bit_or(IF({age_days} BETWEEN 1 AND {LOOKBACK_DAYS}, shiftleft(1L, {age_days}), 0L)) AS day_bits"
            ),
            F.expr(f"max(IF({age_days} <= 0, 1D, 0D)) AS label"),
        )
        .filter("last_day IS NOT NULL")
        .selectExpr(
            "clt",
            "last_day",
            f"least(datediff(DATE'{as_of}', last_day), {LOOKBACK_DAYS}) AS idle_days",
            "bit_count(day_bits) AS active_days",
            "label",
        )
    )


def _with_features(activity: DataFrame) -> DataFrame:
    features = F.expr("array(idle_days * 1D, ln(greatest(active_days, 0.5D)))")
    return activity.withColumn("features", array_to_vector(features))


def train_return_model(events: DataFrame, as_of: date) -> LogisticRegressionModel:
    """Fit a logistic regression on features from one week before ``as_of``, labeled by activity in that week.

    Devices with identical features and labels are aggregated into one weighted example. This caps the
    training set at about 1,600 rows regardless of device count and makes training deterministic.
    """
    examples = (
        _compute_activity_features(events, as_of - timedelta(HORIZON_DAYS))
        .groupBy("idle_days", "active_days", "label")
        .count()
    )
    prior = small_frame(
        events.sparkSession,
        _PRIOR,
        "idle_days int, active_days int, label double, count bigint",
    )
    examples = examples.unionByName(prior)
    with cached(
        _with_features(examples.repartition(1).sortWithinPartitions(*examples.columns))
    ) as training:
        return LogisticRegression(weightCol="count", regParam=0.01, tol=1e-5).fit(
            training
        )


def score_returns(
    model: LogisticRegressionModel, events: DataFrame, as_of: date
) -> DataFrame:
    """Return ``last_day`` and the probability of next-week activity for each device seen before ``as_of``."""
    scored = model.transform(
        _with_features(_compute_activity_features(events, as_of).drop("label"))
    )
    return scored.select(
        "clt", "last_day", vector_to_array("probability")[1].alias("score")
    )


def return_scores(
    spark: SparkSession,
    data_dir: str,
    as_of: date = date(2024, 12, 22),
    model_path: str | None = None,
) -> DataFrame:
    """Train on events before ``as_of``, save the model, and score the devices seen in those events.

    To score later dates without retraining, use ``LogisticRegressionModel.load(model_path)`` and ``score_returns``.
    """
    events = read_device_events(spark, data_dir).filter(F.col("day") < as_of)
    model = train_return_model(events, as_of)
    model.save(model_path or new_scratch_path(spark, "return-model"))
    return score_returns(model, events, as_of)
