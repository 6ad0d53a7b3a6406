"""Tests for bounded sampling and size-based broadcast hints."""

from pyspark.sql import functions as F

from topicflow.llm import frames


def test_sample_respects_budget_and_keeps_all_rows_of_small_strata(spark):
    df = spark.range(20_000).selectExpr("id", "IF(id < 30, 'rare', 'common') AS kind")
    sample_df = frames.bounded_sample(df, F.col("id"), F.lit(10), 10_000, F.col("kind"))
    counts = dict(sample_df.groupBy("kind").count().collect())
    assert counts["rare"] == 30 and 400 < counts["common"] <= 500


def test_sample_skips_oversized_row_without_blocking_others(spark):
    sample_df = frames.bounded_sample(
        spark.range(50), F.col("id"), F.expr("IF(id = 7, 1000, 1)"), 100
    )
    assert 40 < sample_df.count() < 50 and sample_df.filter("id = 7").isEmpty()


def test_broadcasts_only_within_size_threshold(spark, monkeypatch):
    def has_broadcast_hint():
        return (
            "broadcast"
            in frames.broadcast_if_small(spark.range(100), "test")
            ._jdf.queryExecution()
            .analyzed()
            .toString()
        )

    assert has_broadcast_hint()
    monkeypatch.setattr(frames, "BROADCAST_BYTES", 100)
    assert not has_broadcast_hint()
