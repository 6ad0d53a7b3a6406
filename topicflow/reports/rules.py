"""Reports that describe and validate the rule catalog and the declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.named import RESULT_TYPES
from topicflow.functions.text import group_concat, literal
from topicflow.plans.declarations import parse_schema_declarations, declared_columns
from topicflow.plans.rule_catalog import RuleCatalog
from topicflow.plans.schema import SQL_TYPES
from topicflow.sources.tables import read_table


def resolved_mappings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all transform rules with IDs resolved to names, one row per listed output field."""
    return RuleCatalog.stored(spark, data_dir).mappings()


def filters_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each input topic's active validation rule and its total number of validation rules."""
    return RuleCatalog.stored(spark, data_dir).filters()


def call_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each route's first projection, which calls every function once, as human-readable text."""
    alias = "IF(bool_or(shared), udf, min(output_field))"
    item_expr = f"IF(udf IS NULL, {group_concat('output_field')}, concat(udf, ' ( ', input_field, ' ) AS  ', {alias}))"
    return (
        RuleCatalog.stored(spark, data_dir)
        .mappings_with_sharing()
        .groupBy("input_topic", "output_topic", "input_field", "input_type", "udf")
        .agg(F.expr(f"{item_expr} AS item"))
        .groupBy("input_topic", "output_topic")
        .agg(
            F.expr(f"{group_concat('item')} AS projection"),
            F.expr(f"{group_concat('input_field')} AS input_fields"),
        )
    )


def read_projections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Render each topic's second projection, which extracts fields from function results, as human-readable text."""
    map_lookup_expr = (
        "format_string("
        + literal("%s['%s'] AS %s")
        + ", udf, output_field, output_field)"
    )
    return (
        RuleCatalog.stored(spark, data_dir)
        .mappings_with_sharing()
        .selectExpr(
            "input_topic",
            "shared",
            f"IF(shared, {map_lookup_expr}, output_field) AS item",
        )
        .groupBy("input_topic")
        .agg(
            F.expr(f"{group_concat('item', order_by='NOT shared')} AS projection"),
            F.expr("count_if(shared) AS n_map_reads"),
            F.expr("count_if(NOT shared) AS n_plain"),
        )
    )


def topic_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the routes from input to output topics. A topic with ``n_outputs`` above 1 cannot run."""
    mappings = RuleCatalog.stored(spark, data_dir).mappings()
    routes = mappings.groupBy("input_topic", "output_topic").agg(
        F.expr("count(*) AS n_mappings")
    )
    return routes.selectExpr(
        "*", "count(*) OVER (PARTITION BY input_topic) AS n_outputs"
    )


def rule_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per transform rule and fault that would silently drop the rule, misroute it or stop its topic."""
    is_resolved = "output_topic IS NOT NULL AND input_topic IS NOT NULL"
    fault_conditions = {
        "bad_flow": "output_topic IS NULL",
        "bad_input": "input_topic IS NULL",
        "foreign_input": f"{is_resolved} AND NOT field_topic_id <=> input_topic_id",
        "bad_output": "output_topic IS NOT NULL AND output_field IS NULL",
        "lost_function": "uid IS NOT NULL AND udf IS NULL",
        "unknown_function": f"udf NOT IN {tuple(RESULT_TYPES)}",
    }
    fault_exprs = ", ".join(
        f"IF({condition}, '{fault}', NULL)"
        for fault, condition in fault_conditions.items()
    )
    rule_outputs = RuleCatalog.stored(spark, data_dir).listed_outputs()
    return (
        rule_outputs.selectExpr("rule_id", f"explode(array({fault_exprs})) AS fault")
        .dropna()
        .distinct()
    )


def schema_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the flattened, typed columns of each topic's two-level schema, in declaration order."""
    return declared_columns(read_table(spark, data_dir, "topic_configs")).drop("key")


def schema_catalog_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns whose presence or type differs between a topic's declared schema and the rule catalog."""

    def normalize_type(type_column: str) -> str:
        return f"IF({type_column} IN {tuple(SQL_TYPES)}, {type_column}, 'String')"

    configs = read_table(spark, data_dir, "topic_configs")
    catalog = RuleCatalog.stored(spark, data_dir)
    config_types = (
        declared_columns(configs)
        .join(
            catalog.table("topic_info").selectExpr("topic_name AS topic"),
            "topic",
            "semi",
        )
        .groupBy("topic", "column_name")
        .agg(
            F.expr(f"max_by({normalize_type('declared_type')}, ordinal) AS config_type")
        )
    )
    catalog_types = (
        catalog.fields()
        .join(parse_schema_declarations(configs), "topic", "semi")
        .groupBy("topic", F.expr("field_name AS column_name"))
        .agg(F.expr(f"max_by({normalize_type('field_type')}, id) AS catalog_type"))
    )
    difference_expr = (
        "CASE WHEN catalog_type IS NULL THEN 'only_config' WHEN config_type IS NULL THEN 'only_catalog'"
        " ELSE 'type_differs' END AS difference"
    )
    return (
        config_types.join(catalog_types, ["topic", "column_name"], "full")
        .filter("NOT config_type <=> catalog_type")
        .selectExpr(
            "topic", "column_name", difference_expr, "config_type", "catalog_type"
        )
    )
