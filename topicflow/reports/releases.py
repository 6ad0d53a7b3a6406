"""Dry-run a new rule release against real traffic to measure its impact without publishing anything."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.json_text import deduplicate_keys
from topicflow.functions.text import literal
from topicflow.operators.decode import IS_VALID, decode
from topicflow.plans.compile import read_configs, compile_rule_plans
from topicflow.plans.rule_catalog import RuleCatalog
from topicflow.plans.topic_plans import RulePlan
from topicflow.plans.user_sql import parenthesize, user_sql_settings
from topicflow.session import configured, small_frame, union_all
from topicflow.sources.records import read_records
from topicflow.sources.tables import read_regions, read_table

log = logging.getLogger(__name__)

_EMPTY_FIELD_MAP = "CAST(map() AS MAP<STRING, STRING>)"
_OUTCOMES = {
    "n_same": "old = new",
    "n_changed": "old != new",
    "n_added": "old IS NULL",
    "n_removed": "new IS NULL",
}
_IMPACT_SCHEMA = (
    "topic string, field string, old_output string, new_output string, "
    + ", ".join(f"{name} bigint" for name in _OUTCOMES)
)


def _build_field_map(plan: RulePlan | None, prefix: str) -> tuple[list[str], str]:
    """Return a plan's required columns and SQL over them that maps each output field or ``field.key`` to a string."""
    if plan is None:
        return [], _EMPTY_FIELD_MAP
    call_exprs, field_exprs = plan.projection(prefix)
    entry_arrays = []
    for name, sql_type in plan.output_types.items():
        if sql_type.startswith("map"):
            entry = f"struct(concat({literal(name + '.')}, entry.key) AS key, string(entry.value) AS value)"
            entry_arrays.append(
                f"transform(nvl(map_entries({field_exprs[name]}), array()), entry -> {entry})"
            )
        else:
            entry_arrays.append(
                f"array(struct({literal(name)} AS key, string({field_exprs[name]}) AS value))"
            )
    entries = (
        f"filter(concat({', '.join(entry_arrays)}), cell -> cell.value IS NOT NULL)"
    )
    if any("." in name for name in field_exprs):
        entries = deduplicate_keys(entries)
    predicate = f"CAST({parenthesize('true' if plan.condition is None else plan.condition)} AS BOOLEAN) AS {prefix}passes"
    return [
        *call_exprs,
        predicate,
    ], f"IF({prefix}passes, map_from_entries({entries}), {_EMPTY_FIELD_MAP})"


def compare_plans(
    records: DataFrame, old: RulePlan | None, new: RulePlan | None
) -> DataFrame:
    """Count unchanged, changed, added and removed values for each output field of one topic.

    A plan is None if its release does not serve the topic. Each record is decoded once and both plans are
    evaluated on the same row, so only counts are shuffled.
    """
    (old_columns, old_map), (new_columns, new_map) = _build_field_map(
        old, "_old"
    ), _build_field_map(new, "_new")
    zipped_map = f"map_zip_with({old_map}, {new_map}, (field, old, new) -> struct(field, old, new))"
    base_plan = old or new
    return (
        decode(records, base_plan.schema)
        .filter(IS_VALID)
        .select("record.*")
        .selectExpr(*old_columns, *new_columns)
        .selectExpr(f"inline(map_values({zipped_map}))")
        .groupBy("field")
        .agg(
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in _OUTCOMES.items()
            )
        )
        .selectExpr(
            f"{literal(base_plan.topic)} AS topic",
            "field",
            f"{literal(old and old.output_topic)} AS old_output",
            f"{literal(new and new.output_topic)} AS new_output",
            *_OUTCOMES,
        )
    )


def release_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the current and next rule releases to the stored records and count the differences.

    Logs a warning with the reason for each topic that has records and that the next release would reject.
    """
    topics_df = read_table(spark, data_dir, "topic_records").select("topic").distinct()
    configs = read_configs(
        topics_df.join(read_table(spark, data_dir, "topic_configs"), "topic", "left")
    )
    regions = read_regions(spark, data_dir)
    catalogs = RuleCatalog.stored(spark, data_dir), RuleCatalog.next_release(
        spark, data_dir
    )
    old, new = (
        compile_rule_plans(spark, configs, catalog, regions) for catalog in catalogs
    )
    for topic, reason in sorted(new.refused.items()):
        log.warning("the next release refuses topic %s: %s", topic, reason)
    with configured(spark, user_sql_settings(strict=False)):
        impacts = [
            compare_plans(
                read_records(spark, data_dir, topic),
                old.plans.get(topic),
                new.plans.get(topic),
            )
            for topic in sorted({*old.plans, *new.plans})
        ]
    return union_all([small_frame(spark, [], _IMPACT_SCHEMA), *impacts])
