"""Forecast each topic's daily volume, for capacity planning."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from topicflow.functions.epochs import epoch_day
from topicflow.sources.tables import read_daily_volumes

FORECAST_DAYS = 14
MIN_HISTORY_DAYS = 56
# Lags in days (all whole weeks) for estimating growth, and the lookback window for estimating the level.
_GROWTH_LAGS = (28, 42, 56)
_RECENT_DAYS = 21


def forecast_volumes(
    volumes: DataFrame, start_date: date, horizon_days: int = FORECAST_DAYS
) -> DataFrame:
    """Forecast ``num_from_kafka`` from ``start_date`` onward, using only earlier rows.

    Log volume is modeled as trend + day-of-week seasonality + recent level. Each component is estimated
    with medians, making it robust to outages and spikes; missing days are ignored. Each topic has one
    row per day, so the whole model runs as window functions over one small partition per topic.
    """
    history = volumes.selectExpr(
        "topic",
        f"unix_date(day) - {epoch_day(start_date)} AS t",
        "ln(1 + greatest(num_from_kafka, 0) * 1D) AS y",
    ).filter("t < 0")
    future = (
        history.select("topic")
        .distinct()
        .selectExpr("topic", f"explode(sequence(0, {horizon_days - 1})) AS t")
    )

    def growth_expr(lag: int) -> str:
        lagged = f"max(y) OVER (PARTITION BY topic ORDER BY t RANGE BETWEEN {lag} PRECEDING AND {lag} PRECEDING)"
        return f"(y - {lagged}) / {lag} AS growth_{lag}"

    topic_window = "OVER (PARTITION BY topic)"
    weekday_window = "OVER (PARTITION BY topic, pmod(t, 7))"
    slope_sum = " + ".join(
        f"coalesce(median(growth_{lag}) {topic_window}, 0)" for lag in _GROWTH_LAGS
    )
    return (
        history.unionByName(future, allowMissingColumns=True)
        .selectExpr(
            "*",
            f"count(y) {topic_window} AS n_history",
            *map(growth_expr, _GROWTH_LAGS),
        )
        .filter(f"n_history >= {MIN_HISTORY_DAYS}")
        .selectExpr("*", f"t * ({slope_sum}) / {len(_GROWTH_LAGS)} AS trend")
        .selectExpr(
            "*",
            f"trend + coalesce(median(y - trend) {weekday_window}, median(y - trend) {topic_window}) AS usual",
        )
        .selectExpr(
            "*",
            f"coalesce(median(IF(t >= -{_RECENT_DAYS}, y - usual, NULL)) {topic_window}, 0) AS level",
        )
        .filter("t >= 0")
        .selectExpr(
            "topic",
            f"date_add(DATE'{start_date}', t) AS day",
            "n_history",
            "greatest(expm1(usual + level), 0D) AS forecast",
        )
    )


def volume_forecast(
    spark: SparkSession, data_dir: str, start_date: date = date(2024, 12, 15)
) -> DataFrame:
    """Forecast two weeks of volume for every topic with at least eight weeks of monitoring history."""
    return forecast_volumes(read_daily_volumes(spark, data_dir), start_date)
