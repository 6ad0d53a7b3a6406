"""Run multi-hop chains of flows, where each flow's output topic is the input of the next."""

from __future__ import annotations

import logging
from collections.abc import Collection
from dataclasses import dataclass, replace
from itertools import zip_longest

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.regions import RegionIndex
from topicflow.plans.compile import (
    PlanSet,
    TopicConfig,
    read_configs,
    compile_rule_plans,
)
from topicflow.plans.rule_catalog import RuleCatalog
from topicflow.plans.schema import TopicSchema
from topicflow.plans.topic_plans import RulePlan
from topicflow.session import new_scratch_path, small_frame, union_all
from topicflow.sinks.messages import PublishedSource
from topicflow.sources.records import RecordSource, create_stored_log_source
from topicflow.sources.tables import load_regions, read_table
from topicflow.streaming.cleaning import CleaningJob

log = logging.getLogger(__name__)

_FIELD_SCHEMA = "lane string, origin string, hop int, topic string, output_topic string, field string"
_COUNTS = ["n_read", "n_written", "n_present"]


@dataclass(frozen=True)
class Chain:
    """The sequence of plans applied to one raw topic, with the final topic and the reason the chain ends there."""

    origin: str
    plans: tuple[RulePlan, ...]
    last_topic: str
    end_reason: str

    def lanes(self) -> list[RulePlan]:
        """Return the plans with downstream topics namespaced as ``<origin>><topic>`` to isolate chains that share a topic."""
        namespaced_topics = [
            self.origin,
            *(f"{self.origin}>{plan.output_topic}" for plan in self.plans),
        ]
        return [
            replace(plan, topic=topic)
            for plan, topic in zip(self.plans, namespaced_topics, strict=False)
        ]


def trace_chains(
    spark: SparkSession,
    configs: Collection[TopicConfig],
    catalog: RuleCatalog,
    regions: RegionIndex,
) -> list[Chain]:
    """Follow each configured topic's rules downstream until reaching a cycle or a topic with no valid plan.

    After the first hop, a topic's schema comes from its registered fields, keeping the lowest id for duplicate names.
    """
    fields = (
        catalog.fields()
        .groupBy("topic", "field_name")
        .agg(F.expr("min_by(field_type, id) AS field_type"))
    )
    schemas = fields.groupBy("topic").agg(
        F.expr("sort_array(collect_list(struct(field_name, field_type)))")
    )
    catalog_configs = [
        TopicConfig(topic, schema=TopicSchema.of(dict(field_types)))
        for topic, field_types in schemas.collect()
    ]
    first_hop_plans, downstream_plans = (
        compile_rule_plans(spark, hop_configs, catalog, regions)
        for hop_configs in (configs, catalog_configs)
    )

    def trace_chain(origin: str) -> Chain:
        topic = origin
        plan_set = first_hop_plans
        visited = {}
        while topic in plan_set.plans and topic not in visited:
            visited[topic] = plan_set.plans[topic]
            topic = visited[topic].output_topic
            plan_set = downstream_plans
        end_reason = (
            "the chain has read it before"
            if topic in visited
            else plan_set.refused.get(topic, "it has no fields")
        )
        return Chain(origin, tuple(visited.values()), topic, end_reason)

    return [trace_chain(config.topic) for config in configs]


def run_chains(
    spark: SparkSession,
    source: RecordSource,
    folder: str,
    chains: Collection[Chain],
    regions: RegionIndex,
) -> list[CleaningJob]:
    """Process the backlog of all chains with one job per hop, each with its own checkpoint, and return the jobs."""
    for chain in chains:
        log.warning(
            "the chain from %s ends at %s: %s",
            chain.origin,
            chain.last_topic,
            chain.end_reason,
        )
    jobs = []
    for hop, hop_plans in enumerate(
        zip_longest(*(chain.lanes() for chain in chains)), start=1
    ):
        plan_set = PlanSet(
            {plan.topic: plan for plan in hop_plans if plan}, regions=regions
        )
        jobs.append(
            CleaningJob(spark, source, f"{folder}/hop-{hop}", plan_set).catch_up()
        )
        source = PublishedSource(
            jobs[-1].sink.path,
            "concat(regexp_replace(topic, '>.*', ''), '>', output_topic)",
        )
        if not source.has_messages(spark):
            break
    return jobs


def clean_topic_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the stored log through its flow chains and return per-hop read, write and field presence counts."""
    input_topics = (
        read_table(spark, data_dir, "topic_records").select("topic").distinct()
    )
    configs = read_configs(
        read_table(spark, data_dir, "topic_configs").join(input_topics, "topic", "semi")
    )
    regions = load_regions(spark, data_dir)
    chains = trace_chains(spark, configs, RuleCatalog.stored(spark, data_dir), regions)
    jobs = run_chains(
        spark,
        create_stored_log_source(spark, data_dir),
        new_scratch_path(spark, "chains"),
        chains,
        regions,
    )
    if not jobs:
        return small_frame(
            spark,
            [],
            ", ".join([_FIELD_SCHEMA, *(f"{name} bigint" for name in _COUNTS)]),
        ).drop("lane")

    declared_fields = [
        (namespaced_plan.topic, chain.origin, hop, plan.topic, plan.output_topic, field)
        for chain in chains
        for hop, (plan, namespaced_plan) in enumerate(
            zip(chain.plans, chain.lanes(), strict=True), start=1
        )
        for field in plan.output_types
    ]
    namespaced_topic = F.col("topic").alias("lane")
    totals = (
        union_all(job.monitor.read(spark) for job in jobs)
        .groupBy(namespaced_topic)
        .agg(
            F.expr("sum(num_from_kafka) AS n_read"),
            F.expr("sum(num_into_kafka) AS n_written"),
        )
    )
    output_fields = union_all(job.sink.read(spark) for job in jobs).select(
        namespaced_topic, F.expr("explode(json_object_keys(payload))")
    )
    field_counts = (
        output_fields.toDF("lane", "field")
        .groupBy("lane", "field")
        .agg(F.expr("count(*) AS n_present"))
    )
    return (
        small_frame(spark, declared_fields, _FIELD_SCHEMA)
        .join(totals.filter("n_written > 0"), "lane")
        .join(field_counts, ["lane", "field"], "left")
        .fillna(0, ["n_present"])
        .select("origin", "hop", "topic", "output_topic", "field", *_COUNTS)
    )
