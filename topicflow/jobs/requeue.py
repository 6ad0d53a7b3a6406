"""Reprocess a cleaning job's quarantined records with updated topic configs."""

from __future__ import annotations

from collections.abc import Collection
from contextlib import suppress
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import LOG_DAY
from topicflow.operators.regions import RegionIndex
from topicflow.plans.compile import TopicConfig, read_configs, compile_sql_plans
from topicflow.plans.topic_plans import SqlPlan
from topicflow.plans.user_sql import Refusal
from topicflow.session import new_scratch_path
from topicflow.sinks.batch_table import BatchTable
from topicflow.sinks.quarantine import QUARANTINE_SCHEMA
from topicflow.sources.records import POSITION, FolderSource, create_stored_log_source
from topicflow.sources.tables import load_regions, read_table
from topicflow.streaming.cleaning import CleaningJob


def requeue(
    spark: SparkSession,
    quarantine_path: str,
    folder: str,
    configs: Collection[TopicConfig],
    regions: RegionIndex,
) -> CleaningJob:
    """Reprocess quarantined records with new configs in a separate cleaning job, and return that job.

    The job outputs the recovered records with their partition and offset. Its quarantine supersedes the
    original and contains only records that are still malformed or whose topic is rejected. Reruns in
    the same folder are incremental and process only newly quarantined records.
    """
    quarantined_topics = (
        BatchTable(quarantine_path, QUARANTINE_SCHEMA)
        .read(spark)
        .select("topic")
        .distinct()
        .collect()
    )
    configs_by_topic = {config.topic: config for config in configs}
    compiled = compile_sql_plans(
        spark,
        [
            configs_by_topic.get(topic, TopicConfig(topic))
            for (topic,) in quarantined_topics
        ],
        regions,
    )
    plans_with_position = {
        topic: replace(plan, keeps_position=True) if isinstance(plan, SqlPlan) else plan
        for topic, plan in compiled.plans.items()
    }
    plans = replace(compiled, plans=plans_with_position, reads_refused=True)
    job = CleaningJob(spark, FolderSource(f"{quarantine_path}/*"), folder, plans)
    return job.catch_up() if quarantined_topics else job


def requeue_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean all configured topics, reprocess their quarantine with the next configs, and report the outcome.

    Counts records written, filtered out or still quarantined, by topic, log day and original failure reason.
    """
    folder = new_scratch_path(spark, "requeue")
    regions = load_regions(spark, data_dir)
    current_configs, next_configs = (
        read_configs(read_table(spark, data_dir, name))
        for name in ("topic_configs", "topic_configs_next")
    )
    initial_job = CleaningJob(
        spark,
        create_stored_log_source(spark, data_dir),
        f"{folder}/first",
        compile_sql_plans(spark, current_configs, regions),
    )
    with suppress(Refusal):
        initial_job.catch_up()
    requeue_job = requeue(
        spark, initial_job.quarantine.path, f"{folder}/second", next_configs, regions
    )

    join_keys = ["topic", *POSITION]
    return (
        initial_job.quarantine.read(spark)
        .join(
            requeue_job.sink.read(spark)
            .selectExpr(*join_keys, "true AS written")
            .distinct(),
            join_keys,
            "left",
        )
        .join(
            requeue_job.quarantine.read(spark).selectExpr(*join_keys, "true AS left"),
            join_keys,
            "left",
        )
        .groupBy("topic", F.expr(f"{LOG_DAY} AS log_day"), "reason")
        .agg(
            F.expr("count(*) AS n_quarantined"),
            F.expr("count(written) AS n_written"),
            F.expr("count_if(written IS NULL AND left IS NULL) AS n_filtered"),
            F.expr("count(left) AS n_left"),
        )
    )
