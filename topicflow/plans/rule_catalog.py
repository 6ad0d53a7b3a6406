"""The rule catalog: six manually maintained tables in which any ID may be null or a dangling reference."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.functions.text import parse_integer
from topicflow.sources.tables import NEXT_RELEASE_SUFFIX, read_table

RULE_TABLES = (
    "topic_info",
    "topic_fields",
    "topic_flows",
    "transform_rules",
    "rule_udfs",
    "validation_rules",
)
_EDITED_TABLES = ("topic_fields", "transform_rules", "validation_rules")


@dataclass(frozen=True)
class RuleCatalog:
    """Resolves IDs to names. ``table`` reads one of the rule tables, from files or from a database."""

    table: Callable[[str], DataFrame]

    @classmethod
    def stored(cls, spark: SparkSession, data_dir: str) -> RuleCatalog:
        return cls(partial(read_table, spark, data_dir))

    @classmethod
    def next_release(cls, spark: SparkSession, data_dir: str) -> RuleCatalog:
        """Return the stored catalog, using the next release of its field and rule tables."""
        return cls(
            lambda name: read_table(
                spark,
                data_dir,
                name + NEXT_RELEASE_SUFFIX if name in _EDITED_TABLES else name,
            )
        )

    def _topics(self, prefix: str) -> DataFrame:
        return self.table("topic_info").selectExpr(
            f"id AS {prefix}_topic_id", f"topic_name AS {prefix}_topic"
        )

    def flows(self) -> DataFrame:
        """Return all flows, keyed by ``pid``, with their input and output topic names (null if unresolved)."""
        flows = self.table("topic_flows").withColumnRenamed("id", "pid")
        return flows.join(self._topics("input"), "input_topic_id", "left").join(
            self._topics("output"), "output_topic_id", "left"
        )

    def topic_edges(self) -> DataFrame:
        """Return the distinct (``input_topic``, ``output_topic``) pairs connected by a flow."""
        return self.flows().select("input_topic", "output_topic").dropna().distinct()

    def fields(self) -> DataFrame:
        """Return the fields of known topics, with their ``topic`` name."""
        topics = self.table("topic_info").selectExpr(
            "id AS topic_id", "topic_name AS topic"
        )
        return self.table("topic_fields").join(topics, "topic_id")

    def listed_outputs(self) -> DataFrame:
        """Explode transform rules to one row per output field ID and resolve their references.

        Unresolved IDs yield null names. The input topic comes from the input field, regardless of
        the flow's own input. An output field must belong to the flow's output topic.
        """
        exploded_rules = self.table("transform_rules").selectExpr(
            "id AS rule_id",
            "pid",
            "uid",
            f"{parse_integer('trim(input_field_ids)')} AS input_id",
            "posexplode_outer(split(output_field_ids, ',')) AS (place, piece)",
        )
        input_fields = self.fields().selectExpr(
            "id AS input_id",
            "topic_id AS field_topic_id",
            "topic AS input_topic",
            "field_name AS input_field",
            "field_type AS input_type",
        )
        output_fields = self.table("topic_fields").selectExpr(
            "id AS output_id",
            "topic_id AS output_topic_id",
            "field_name AS output_field",
            "field_type AS output_type",
        )
        return (
            exploded_rules.selectExpr(
                "*",
                "place + 1 AS list_position",
                f"{parse_integer('trim(piece)')} AS output_id",
            )
            .join(input_fields, "input_id", "left")
            .join(self.flows().drop("input_topic"), "pid", "left")
            .join(output_fields, ["output_id", "output_topic_id"], "left")
            .join(self.table("rule_udfs").withColumnRenamed("id", "uid"), "uid", "left")
        )

    def mappings(self) -> DataFrame:
        """Return the field mappings whose topics and fields all resolve; ``udf`` is null if there is no function."""
        return (
            self.listed_outputs()
            .dropna(subset=["input_topic", "output_topic", "output_field"])
            .select(
                "rule_id",
                "list_position",
                "input_topic",
                "output_topic",
                "input_field",
                "input_type",
                "udf",
                "output_field",
                "output_type",
            )
        )

    def mappings_with_sharing(self) -> DataFrame:
        """Return the mappings with a ``shared`` flag, true when several apply the same UDF to the same field."""
        usage_count_expr = "count(*) OVER (PARTITION BY input_topic, input_field, udf)"
        return self.mappings().selectExpr(
            "*", f"udf IS NOT NULL AND {usage_count_expr} > 1 AS shared"
        )

    def validation_rules(self) -> DataFrame:
        """Return the validation rules that belong to a known ``topic``."""
        rules = (
            self.table("validation_rules")
            .join(self.flows(), "pid")
            .dropna(subset="input_topic")
        )
        return rules.selectExpr("input_topic AS topic", "id AS rule_id", "filter_sql")

    def filters(self) -> DataFrame:
        """Return the active validation rule (highest ID) for each topic that has one."""
        return (
            self.validation_rules()
            .groupBy("topic")
            .agg(
                F.expr("max(rule_id) AS rule_id"),
                F.expr("max_by(filter_sql, rule_id) AS filter_sql"),
                F.expr("count(*) AS n_rules"),
            )
        )
