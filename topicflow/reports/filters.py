"""Dry-run the stored validation rules against real records."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import suppress
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.named import register_functions
from topicflow.functions.text import quote_identifier
from topicflow.operators.decode import IS_VALID, decode
from topicflow.plans.compile import TopicConfig
from topicflow.plans.declarations import parse_schema_declarations
from topicflow.plans.rule_catalog import RuleCatalog
from topicflow.plans.user_sql import (
    DataError,
    Refusal,
    SqlChecker,
    data_errors,
    parenthesize,
    user_sql_settings,
)
from topicflow.session import cached, run_concurrently, configured, small_frame
from topicflow.sources.records import read_records
from topicflow.sources.tables import read_regions, read_table

_FILTER_RESULT_SCHEMA = (
    "rule_id bigint, topic string, in_force boolean, is_valid boolean,"
    " n_records bigint, n_true bigint, n_false bigint, n_null bigint"
)


class OutcomeCounts(NamedTuple):
    """Number of rows for which a condition is true, false or null; all None if the condition is invalid."""

    n_true: int | None = None
    n_false: int | None = None
    n_null: int | None = None


def _count_outcomes(
    df: DataFrame, conditions: Mapping[int, str]
) -> tuple[int, dict[int, OutcomeCounts]]:
    """Compute the row count and each condition's outcome counts in a single pass."""
    outcome_exprs = [
        f"CAST({parenthesize(sql)} AS BOOLEAN) AS _{i}"
        for i, sql in enumerate(conditions.values())
    ]
    count_exprs = [
        f"struct(count_if(_{i}), count_if(NOT _{i}))" for i in range(len(conditions))
    ]
    with data_errors():
        n_rows, *count_pairs = (
            df.selectExpr("1", *outcome_exprs)
            .selectExpr("count(*)", *count_exprs)
            .first()
        )
    outcome_counts = (
        OutcomeCounts(n_true, n_false, n_rows - n_true - n_false)
        for n_true, n_false in count_pairs
    )
    return n_rows, dict(zip(conditions, outcome_counts, strict=True))


def _count_outcomes_skipping_errors(
    df: DataFrame, conditions: Mapping[int, str]
) -> tuple[int, dict[int, OutcomeCounts]]:
    """Run ``_count_outcomes``, bisecting the conditions to isolate and skip those that raise ``DataError``."""
    try:
        return _count_outcomes(df, conditions)
    except DataError:
        if len(conditions) <= 1:
            return df.count(), {}
    items = list(conditions.items())
    (n_rows, first), (_, second) = (
        _count_outcomes_skipping_errors(df, dict(items[start::2])) for start in (0, 1)
    )
    return n_rows, first | second


def try_filters(
    records: DataFrame,
    config: TopicConfig,
    filters: Mapping[int, str | None],
    checker: SqlChecker,
) -> list[tuple]:
    """Dry-run a topic's filters, keyed by rule ID, and return one result row per filter.

    Records are decoded once, keeping only the columns the filters reference. The result is empty if none decode.
    """
    schema, conditions = config.usable_schema(), {}
    for rule_id, filter_sql in filters.items():
        condition = "true" if filter_sql is None else filter_sql
        with suppress(Refusal):
            checker.check_condition(schema, condition)
            conditions[rule_id] = condition
    combined_sql = " ".join(conditions.values()).lower()
    referenced_cols = [
        name
        for name in schema.columns
        if "*" in combined_sql or quote_identifier(name)[1:-1].lower() in combined_sql
    ]
    decoded = decode(records, schema.narrowed(referenced_cols)).filter(IS_VALID)
    with cached(
        decoded.selectExpr(
            "1", *(f"record.{quote_identifier(name)}" for name in referenced_cols)
        )
    ) as df:
        n_records, counts_by_rule = _count_outcomes_skipping_errors(df, conditions)
    if n_records == 0:
        return []
    return [
        (
            rule_id,
            config.topic,
            rule_id == max(filters),
            rule_id in counts_by_rule,
            n_records,
            *counts_by_rule.get(rule_id, OutcomeCounts()),
        )
        for rule_id in filters
    ]


def filter_trial(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records each stored filter would keep and drop from its topic, including superseded filters.

    Filters run in strict mode, so a filter that fails to cast a value is reported as invalid.
    """
    topics_with_records = (
        read_table(spark, data_dir, "topic_records").select("topic").distinct()
    )
    configs = read_table(spark, data_dir, "topic_configs")
    usable_configs = configs.join(
        parse_schema_declarations(configs), "topic", "semi"
    ).join(topics_with_records, "topic", "semi")
    rules = RuleCatalog.stored(spark, data_dir).validation_rules()
    topic_filters = rules.groupBy("topic").agg(
        F.expr("map_from_entries(collect_list(struct(rule_id, filter_sql)))")
    )
    topics = usable_configs.select("topic", "schema_json").join(topic_filters, "topic")
    topic_rows, _ = run_concurrently(
        spark,
        [
            topics.collect,
            lambda: register_functions(spark, read_regions(spark, data_dir)),
        ],
    )
    checker = SqlChecker(spark)
    dry_runs = [
        partial(
            try_filters,
            read_records(spark, data_dir, topic),
            TopicConfig(topic, schema=schema),
            filters,
            checker,
        )
        for topic, schema, filters in topic_rows
    ]
    with configured(spark, user_sql_settings(strict=True)):
        return small_frame(
            spark,
            (row for rows in run_concurrently(spark, dry_runs) for row in rows),
            _FILTER_RESULT_SCHEMA,
        )
