"""Topic volume and skew reports for sizing batches, partitions and payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import LOGGED_MS, slot
from topicflow.functions.json_text import raw_members
from topicflow.operators.percentiles import exact_percentiles
from topicflow.plans.declarations import parse_schema_declarations
from topicflow.sources.records import read_records
from topicflow.sources.tables import read_table
from topicflow.streaming.job import BATCH_INTERVAL_SECONDS


def batch_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute percentiles of each topic's record count per five-second batch, for tuning ``records_per_batch``.

    Records are bucketed by log time. Batches with no records for the topic are excluded.
    """
    batches = (
        read_table(spark, data_dir, "topic_records")
        .groupBy("topic", F.expr(slot(LOGGED_MS, BATCH_INTERVAL_SECONDS * 1000)))
        .agg(F.expr("count(*) AS size"))
    )
    percentiles = {"p50_records": 50, "p99_records": 99, "max_records": 100}
    return exact_percentiles(
        batches, ["topic"], "size", percentiles, {"n_batches": "1", "n_records": "size"}
    )


def partition_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report skew: each partition's load relative to its topic's average, and its most frequent message key.

    Each partition is read by one task, so the largest determines batch duration. Ties go to the smallest key.
    """
    partition_columns = ["topic", "partition_no"]
    hot_key_expr = "min(IF(msg_key IS NULL, NULL, struct(-n AS less, msg_key)))"
    return (
        read_table(spark, data_dir, "topic_records")
        .groupBy(*partition_columns, "msg_key")
        .agg(F.expr("count(*) AS n"))
        .groupBy(*partition_columns)
        .agg(
            F.expr("sum(n) AS n_records"),
            F.expr("count(msg_key) AS n_keys"),
            F.expr(f"{hot_key_expr} AS busiest"),
        )
        .selectExpr(
            *partition_columns,
            "n_records",
            "n_records / avg(n_records) OVER (PARTITION BY topic) AS relative_load",
            "n_keys",
            "busiest.msg_key AS busiest_key",
            "-busiest.less / n_records AS busiest_share",
        )
    )


def key_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report payload bytes by topic and top-level key, and whether the topic's schema declares the key.

    Sizes cover the raw JSON name and value. Every occurrence counts, including duplicate keys.
    """
    declared_keys = parse_schema_declarations(
        read_table(spark, data_dir, "topic_configs")
    ).selectExpr("topic", "explode(declared.key) AS key_name", "true AS is_declared")
    return (
        read_records(spark, data_dir)
        .selectExpr("topic", f"inline({raw_members('payload')})")
        .groupBy("topic", F.expr("key AS key_name"))
        .agg(
            F.expr("count(*) AS n_sent"),
            F.expr("sum(octet_length(json)) AS n_bytes"),
            F.expr("CAST(max(octet_length(json)) AS BIGINT) AS max_bytes"),
        )
        .join(declared_keys, ["topic", "key_name"], "left")
        .fillna({"is_declared": False})
    )
