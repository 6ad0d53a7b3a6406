"""Topic-level and field-level lineage across any number of rule stages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.graphs import shortest_paths
from topicflow.plans.rule_catalog import RuleCatalog


def downstream_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the downstream topics affected by an outage or schema change in each topic, with hop counts."""
    edges = RuleCatalog.stored(spark, data_dir).topic_edges().toDF("source", "target")
    paths = shortest_paths(edges)
    non_terminal_topics = (
        paths.filter("hops = 1")
        .selectExpr("source AS target", "true AS sends")
        .distinct()
    )
    return paths.join(non_terminal_topics, "target", "left").selectExpr(
        "source AS source_topic",
        "target AS target_topic",
        "hops",
        "sends IS NULL AS is_terminal",
    )


def field_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the fields derived from each origin field and whether its value can pass through unchanged.

    A mapping without a UDF does not rename, so its source is the input field with the same name as its output.
    These pass-through mappings also form a second copy of the graph, in which a path means the value is unchanged.
    """
    edges = (
        RuleCatalog.stored(spark, data_dir)
        .mappings()
        .selectExpr(
            "*",
            "explode(IF(udf IS NULL, array(false, true), array(false))) AS verbatim",
        )
        .selectExpr(
            "struct(input_topic AS topic, IF(udf IS NULL, output_field, input_field) AS field, verbatim) AS source",
            "struct(output_topic AS topic, output_field AS field, verbatim) AS target",
        )
    )
    derived_fields = (
        edges.filter("NOT target.verbatim")
        .select("target.topic", "target.field")
        .distinct()
    )
    annotated_edges = edges.join(
        derived_fields, F.expr("source.topic = topic AND source.field = field"), "left"
    )
    return (
        shortest_paths(annotated_edges, may_begin="topic IS NULL")
        .selectExpr(
            "source.topic AS origin_topic",
            "source.field AS origin_field",
            "target.*",
            "hops",
        )
        .groupBy("origin_topic", "origin_field", "topic", "field")
        .agg(F.expr("min(hops) AS hops"), F.expr("bool_or(verbatim) AS verbatim"))
    )
