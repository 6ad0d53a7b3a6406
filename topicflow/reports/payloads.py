"""Reports that compare actual payloads with what the schemas and cleaning modes expect.

These reports scan each payload once, regardless of the number of topics. Resent payloads are not deduplicated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.epochs import LOG_DAY
from topicflow.functions.json_text import infer_schema_type, json_type, object_members
from topicflow.functions.sketches import hll_sketch
from topicflow.operators.any_topic import validate_records, explode_payload_keys
from topicflow.operators.decode import (
    BAD_FIELD,
    EMPTY_PAYLOAD,
    IS_VALID,
    decode,
    is_invalid_for_type,
)
from topicflow.operators.lookups import skew_safe_join
from topicflow.operators.schemaless import find_overwritten_keys, with_schemaless_reason
from topicflow.plans.declarations import (
    parse_schema_declarations,
    declared_columns,
    registered_schemas,
)
from topicflow.plans.known_topics import SCHEMAS, TRACKING
from topicflow.plans.rule_catalog import RuleCatalog
from topicflow.sources.records import POSITION, read_records
from topicflow.sources.tables import read_table

_KEY_PATH_COLUMNS = ("topic", "parent", "key")


def undeclared_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return payload keys missing from the schema, at the top level (parent "") or under a declared parent."""
    configs = read_table(spark, data_dir, "topic_configs")
    records = read_records(spark, data_dir).selectExpr(
        "topic", *POSITION, "payload", f"{LOG_DAY} AS log_day"
    )
    observed_keys = (
        explode_payload_keys(records, configs)
        .filter("key IS NOT NULL")
        .groupBy("topic", "parent", "key")
        .agg(
            F.expr("count(*) AS n_records"),
            F.expr("min(log_day) AS first_day"),
            F.expr("max(log_day) AS last_day"),
        )
    )
    top_level_keys = parse_schema_declarations(configs).selectExpr(
        "topic", "CAST(NULL AS STRING) AS parent", "explode(declared.key) AS key"
    )
    declared_keys = (
        declared_columns(configs).select("topic", "parent", "key").union(top_level_keys)
    )
    join_condition = F.expr(
        " AND ".join(f"seen.{name} <=> known.{name}" for name in _KEY_PATH_COLUMNS)
    )
    return (
        observed_keys.alias("seen")
        .join(declared_keys.alias("known"), join_condition, "anti")
        .selectExpr(
            "topic",
            "coalesce(parent, '') AS parent",
            "key AS key_name",
            "n_records",
            "first_day",
            "last_day",
        )
    )


def field_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records in which each declared column has no parent object, or is missing, blank, invalid or valid."""
    configs = read_table(spark, data_dir, "topic_configs")
    # Also count the enclosing objects (each parent and the payload root), represented by a null key.
    column_struct = "struct(parent, key, column_name, data_type)"
    parent_struct = (
        "struct(parent, NULL AS key, NULL AS column_name, NULL AS data_type)"
    )
    root_struct = (
        "struct(NULL AS parent, NULL AS key, NULL AS column_name, NULL AS data_type)"
    )
    key_paths_expr = f"inline(array({column_struct}, {parent_struct}, {root_struct}))"
    expected = declared_columns(configs).selectExpr("topic", key_paths_expr).distinct()

    payload_keys = explode_payload_keys(
        read_records(spark, data_dir).select("topic", *POSITION, "payload"), configs
    )
    observed = skew_safe_join(
        payload_keys.filter("text IS NOT NULL"), expected, _KEY_PATH_COLUMNS
    ).selectExpr(
        *expected.columns,
        "1 AS sent",
        "trim(text) = '' AS blank",
        f"{is_invalid_for_type('text', 'data_type')} AS bad",
    )
    counts = (
        observed.unionByName(expected, allowMissingColumns=True)
        .groupBy("topic", "parent", "key", "column_name")
        .agg(
            F.expr("count(sent) AS n_sent"),
            F.expr("count_if(blank) AS n_blank"),
            F.expr("count_if(bad) AS n_bad"),
        )
        .selectExpr(
            "*",
            "max(IF(key IS NULL AND parent IS NULL, n_sent, 0)) OVER (PARTITION BY topic) AS n_records",
            "max(IF(key IS NULL, n_sent, 0)) OVER (PARTITION BY topic, parent) AS n_holders",
        )
    )
    return counts.filter("key IS NOT NULL").selectExpr(
        "topic",
        "column_name",
        "n_records",
        "n_records - n_holders AS n_no_parent",
        "n_holders - n_sent AS n_missing",
        "n_blank",
        "n_bad",
        "n_sent - n_blank - n_bad AS n_good",
    )


def schema_change_impact(
    records: DataFrame, current_configs: DataFrame, next_configs: DataFrame
) -> DataFrame:
    """Count each topic's JSON objects by their invalid fields under the current and next schemas (null if valid)."""
    object_records = validate_records(records, current_configs).filter(
        f"{IS_VALID} OR reason = '{BAD_FIELD}'"
    )
    return (
        validate_records(
            object_records.selectExpr(*records.columns, "bad_fields AS bad_now"),
            next_configs,
        )
        .groupBy("topic", "bad_now", F.expr("bad_fields AS bad_next"))
        .agg(F.expr("count(*) AS n_records"))
    )


def catalog_types_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records that would enter or leave quarantine if decoded with the rule catalog's fields."""
    new_configs = registered_schemas(RuleCatalog.stored(spark, data_dir).fields())
    return schema_change_impact(
        read_records(spark, data_dir),
        read_table(spark, data_dir, "topic_configs"),
        new_configs,
    )


def _top_level_values(spark: SparkSession, data_dir: str) -> DataFrame:
    members = read_records(spark, data_dir).selectExpr(
        "topic", f"explode({object_members('payload')}) AS entry"
    )
    return members.filter("entry.text IS NOT NULL").selectExpr(
        "topic", "entry.key AS key_name", "entry"
    )


def suggested_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the most frequent inferred type per topic and top-level key, widening a Long/Double mix to Double."""
    return (
        _top_level_values(spark, data_dir)
        .groupBy("topic", "key_name", F.expr(f"{infer_schema_type('entry')} AS kind"))
        .count()
        .groupBy("topic", "key_name")
        .agg(
            F.expr("sum(count) AS n_values"),
            F.expr("CAST(count(*) AS INT) AS n_kinds"),
            F.expr("min_by(kind, struct(-count, kind)) AS main_kind"),
            F.expr("max(count) AS n_main"),
            F.expr(
                "bool_and(kind IN ('Long', 'Double')) AND bool_or(kind = 'Double') AS fractional"
            ),
        )
        .selectExpr(
            "* EXCEPT (fractional)",
            "IF(fractional, 'Double', main_kind) AS suggested_type",
        )
    )


def key_cardinalities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct scalar values per key, to identify IDs, constants and high-cardinality keys."""
    return (
        _top_level_values(spark, data_dir)
        .filter(f"{json_type('entry')} NOT IN ('object', 'array')")
        .groupBy("topic", "key_name")
        .agg(
            F.expr("count(*) AS n_values"),
            F.expr(f"hll_sketch_estimate({hll_sketch('entry.text')}) AS est_distinct"),
        )
    )


def schemaless_overwrites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count how often each schemaless stage would silently overwrite a tracking key that already has a value."""
    overwritten_keys = find_overwritten_keys(
        read_records(spark, data_dir, TRACKING).select("payload")
    )
    return overwritten_keys.groupBy("stage", "key_name").agg(
        F.expr("count(*) AS n_records")
    )


def mode_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count tracking records per log day by their outcomes in the SQL job and the schemaless job."""
    reject_cases = f"WHEN reason = '{EMPTY_PAYLOAD}' THEN 'skipped' WHEN reason IS NOT NULL THEN 'quarantined'"
    sql_outcomes = decode(
        read_records(spark, data_dir, TRACKING), SCHEMAS[TRACKING].narrowed(["clt"])
    ).selectExpr(
        "payload",
        f"{LOG_DAY} AS log_day",
        f"CASE {reject_cases} WHEN record.clt != '' THEN 'written' ELSE 'filtered' END AS sql_outcome",
    )
    return (
        with_schemaless_reason(sql_outcomes)
        .groupBy(
            "log_day",
            "sql_outcome",
            F.expr(f"CASE {reject_cases} ELSE 'written' END AS schemaless_outcome"),
        )
        .agg(F.expr("count(*) AS n_records"))
    )
