"""Compile topic configs and rule tables into plans, rejecting invalid topics individually."""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Collection, Iterable, Sequence
from dataclasses import dataclass, field, replace
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.named import RESULT_TYPES, register_functions
from topicflow.operators.regions import RegionIndex
from topicflow.plans.rule_catalog import RuleCatalog
from topicflow.plans.schema import TopicSchema, InvalidSchemaError
from topicflow.plans.topic_plans import (
    DeclaredPlan,
    OutputField,
    RulePlan,
    SchemalessPlan,
    SqlPlan,
    TopicPlan,
)
from topicflow.plans.user_sql import Refusal, SqlChecker, user_sql_settings
from topicflow.session import run_concurrently, configured


@dataclass(frozen=True)
class TopicConfig:
    """Configuration for one input topic. ``schema`` is a JSON string or a parsed ``TopicSchema``."""

    topic: str
    output_topic: str | None = None
    schema: TopicSchema | str | None = None
    sql_text: str | None = None

    def usable_schema(self) -> TopicSchema:
        try:
            return (
                self.schema
                if isinstance(self.schema, TopicSchema)
                else TopicSchema.parse(self.schema)
            )
        except InvalidSchemaError as error:
            raise Refusal(str(error)) from error

    def usable_output(self) -> str:
        if self.output_topic is None:
            raise Refusal("no output topic is configured")
        return self.output_topic


@dataclass(frozen=True)
class PlanSet:
    """Compiled plans for the valid topics, and the rejection reason for each invalid topic.

    With ``strict``, SQL and filters fail on an invalid cast or division by zero instead of returning null.
    With ``reads_refused``, rejected topics are also consumed and their records are quarantined.
    """

    plans: dict[str, TopicPlan]
    refused: dict[str, str] = field(default_factory=dict)
    regions: RegionIndex | None = None
    strict: bool = False
    reads_refused: bool = False

    @property
    def topics(self) -> list[str]:
        """The topics to subscribe to."""
        return sorted([*self.plans, *(self.refused if self.reads_refused else ())])

    def for_batch(self, spark: SparkSession, batch_id: int) -> PlanSet:
        """Return these plans after registering ``parse_region`` with their IP ranges in the stream's session."""
        if self.regions is not None:
            register_functions(spark, self.regions)
        return self


def read_configs(topic_configs: DataFrame) -> list[TopicConfig]:
    """Collect the topic configs to the driver for job planning."""
    config_df = topic_configs.select("topic", "output_topic", "schema_json", "sql_text")
    return [TopicConfig(*row) for row in config_df.collect()]


def _plan_topics(
    spark: SparkSession,
    configs: Iterable[TopicConfig],
    build_plan: Callable[[TopicConfig], TopicPlan],
    strict: bool = False,
) -> PlanSet:
    def try_build_plan(config: TopicConfig) -> TopicPlan | Refusal:
        try:
            return build_plan(config)
        except Refusal as error:
            return error

    configs = list(configs)
    with configured(spark, user_sql_settings(strict)):
        results = run_concurrently(
            spark, (partial(try_build_plan, config) for config in configs)
        )
    by_topic = {
        config.topic: result for config, result in zip(configs, results, strict=True)
    }
    return PlanSet(
        plans={
            topic: result
            for topic, result in by_topic.items()
            if isinstance(result, TopicPlan)
        },
        refused={
            topic: str(result)
            for topic, result in by_topic.items()
            if isinstance(result, Refusal)
        },
        strict=strict,
    )


def _create_sql_checker(spark: SparkSession, regions: RegionIndex) -> SqlChecker:
    register_functions(spark, regions)
    return SqlChecker(spark)


def _reject_duplicate_fields(names: Iterable[str]) -> None:
    duplicates = sorted(name for name, count in Counter(names).items() if count > 1)
    if duplicates:
        raise Refusal(f"repeated output fields: {', '.join(duplicates)}")


def compile_sql_plans(
    spark: SparkSession,
    configs: Collection[TopicConfig],
    regions: RegionIndex | None = None,
    per_record: bool = True,
    strict: bool = False,
) -> PlanSet:
    """Compile plans that apply each topic's SQL, or pass decoded records through if it has none.

    With ``per_record``, SQL that combines records is rejected. Without ``regions``, every IP address
    resolves to an unknown region.
    """
    has_sql = any(config.sql_text is not None for config in configs)
    regions = (regions or RegionIndex.empty(spark)) if has_sql else None
    checker = _create_sql_checker(spark, regions) if has_sql else None

    def build_plan(config: TopicConfig) -> TopicPlan:
        output_topic = config.usable_output()
        schema = config.usable_schema()
        if config.sql_text is None:
            _reject_duplicate_fields(schema.columns)
            return DeclaredPlan(config.topic, output_topic, schema)
        sql_text, output_schema = checker.check_query(
            schema, config.sql_text, per_record
        )
        _reject_duplicate_fields(output_schema.names)
        return SqlPlan(
            config.topic, output_topic, schema, sql_text, output_schema, per_record
        )

    return replace(_plan_topics(spark, configs, build_plan, strict), regions=regions)


def compile_schemaless_plans(
    spark: SparkSession, configs: Collection[TopicConfig], regions: RegionIndex
) -> PlanSet:
    """Compile a schemaless cleaning plan for each topic."""
    return _plan_topics(
        spark,
        configs,
        lambda config: SchemalessPlan(config.topic, config.usable_output(), regions),
    )


def compile_rule_plans(
    spark: SparkSession,
    configs: Collection[TopicConfig],
    catalog: RuleCatalog,
    regions: RegionIndex | None = None,
    strict: bool = False,
) -> PlanSet:
    """Compile each topic's filter, projection and output topic from the rule tables, which are read once.

    Only the schema comes from the topic config. Rules are collected to the driver as one row per configured topic.
    """
    topics = [config.topic for config in configs]
    regions = regions or RegionIndex.empty(spark)
    sorted_mappings_expr = "sort_array(collect_list(struct(rule_id, list_position, output_topic, input_field, udf, output_field)))"
    mappings_df = catalog.mappings().filter(F.col("input_topic").isin(topics))
    mappings, conditions, checker = run_concurrently(
        spark,
        [
            lambda: dict(
                mappings_df.groupBy("input_topic")
                .agg(F.expr(sorted_mappings_expr))
                .collect()
            ),
            lambda: dict(
                catalog.filters()
                .filter(F.col("topic").isin(topics))
                .select("topic", "filter_sql")
                .collect()
            ),
            lambda: _create_sql_checker(spark, regions),
        ],
    )

    def build_plan(config: TopicConfig) -> TopicPlan:
        schema = config.usable_schema()
        condition = conditions.get(config.topic)
        output_topic = _get_single_output_topic(mappings.get(config.topic, []))
        output_fields = _resolve_output_fields(mappings[config.topic], schema)
        if condition is not None:
            checker.check_condition(schema, condition)
        return RulePlan(config.topic, output_topic, schema, condition, output_fields)

    return replace(_plan_topics(spark, configs, build_plan, strict), regions=regions)


def _get_single_output_topic(mappings: Sequence[Row]) -> str:
    output_topics = sorted({mapping.output_topic for mapping in mappings})
    if not output_topics:
        raise Refusal("no transform rule gives a mapping")
    if len(output_topics) > 1:
        raise Refusal(f"several output topics: {', '.join(output_topics)}")
    return output_topics[0]


def _resolve_output_fields(
    mappings: Sequence[Row], schema: TopicSchema
) -> tuple[OutputField, ...]:
    """Resolve each mapping to an output field.

    A mapping without a function selects the column with the output field's name, since rules do not rename.
    Mappings that share a function and input each read the map entry keyed by their output field's name.
    """
    _reject_duplicate_fields(mapping.output_field for mapping in mappings)
    column_types = {
        schema_field.column: schema_field.sql_type for schema_field in schema.fields
    }
    name_counts = Counter(name.lower() for name in schema.columns)
    call_counts = Counter((mapping.udf, mapping.input_field) for mapping in mappings)
    output_fields = []
    for mapping in mappings:
        function, name = mapping.udf, mapping.output_field
        column = name if function is None else mapping.input_field
        if column not in column_types or name_counts[column.lower()] > 1:
            raise Refusal(
                f"rule {mapping.rule_id} reads {column}, which is not one declared column"
            )
        if function is None:
            output_fields.append(OutputField(name, column_types[column], column))
            continue
        if function not in RESULT_TYPES:
            raise Refusal(
                f"rule {mapping.rule_id} calls the unknown function {function}"
            )
        return_type, entry_type = RESULT_TYPES[function]
        is_shared = call_counts[function, column] > 1
        if is_shared and entry_type is None:
            raise Refusal(
                f"rule {mapping.rule_id} reads an entry of {function}, which returns no map"
            )
        output_fields.append(
            OutputField(
                name,
                entry_type if is_shared else return_type,
                column,
                function,
                is_shared,
            )
        )
    return tuple(output_fields)
