"""Represent declared topic schemas as DataFrames, so any number of topics can be processed in one pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.functions.json_text import (
    json_string,
    json_type,
    object_entries,
    object_members,
    string_member,
)
from topicflow.functions.text import group_concat, once
from topicflow.plans.schema import NESTING, SQL_TYPES


def sql_type_of(declared_type: str) -> str:
    when_clauses = " ".join(
        f"WHEN '{name}' THEN '{sql_type}'" for name, sql_type in SQL_TYPES.items()
    )
    return f"CASE {declared_type} {when_clauses} ELSE 'string' END"


def parse_schema_declarations(topic_configs: DataFrame) -> DataFrame:
    """Return each topic that has a valid schema, with its top-level fields in the array ``declared``.

    Each element has a ``key`` and its type name as ``value``. Nested objects also list their fields in ``children``.
    """
    children_expr = f"CASE WHEN {json_type('item')} = 'object' THEN {object_entries('item.text')} END"
    field_struct = f"struct(item.key, item.text AS value, {children_expr} AS children)"
    fields_expr = f"transform({object_members('schema_json')}, item -> {field_struct})"
    return topic_configs.selectExpr("topic", once(fields_expr, "declared")).filter(
        "size(declared) > 0"
    )


def declared_columns(topic_configs: DataFrame) -> DataFrame:
    """Return one row per topic and flattened column, in declaration order, with its ``parent`` and ``key``."""
    top_level = "array(struct(CAST(NULL AS STRING) AS parent, item.key, item.value))"
    nested = "transform(item.children, child -> struct(item.key AS parent, child.key, child.value))"
    leaf_fields = f"flatten(transform(declared, item -> IF(item.children IS NULL, {top_level}, {nested})))"
    return (
        parse_schema_declarations(topic_configs)
        .selectExpr("topic", f"posexplode({leaf_fields}) AS (place, leaf)")
        .selectExpr(
            "topic",
            "place + 1 AS ordinal",
            f"concat_ws('{NESTING}', leaf.parent, leaf.key) AS column_name",
            "leaf.parent",
            "leaf.value AS declared_type",
            f"{sql_type_of('leaf.value')} AS data_type",
            "leaf.key",
        )
    )


def registered_schemas(fields: DataFrame) -> DataFrame:
    """Build a ``schema_json`` for each ``topic`` from its fields in the rule catalogue.

    Names like parent__child become nested fields. For duplicate names, the highest id takes precedence.
    """

    def build_json_object(fragment_col: str, order_col: str) -> str:
        return f"concat('{{', {group_concat(fragment_col, order_col)}, '}}')"

    field_json = (
        string_member("element_at(path, -1)", "coalesce(field_type, 'String')")
        + ".json"
    )
    parent_json = (
        f"concat({json_string('parent')}, ':', {build_json_object('piece', 'id')})"
    )
    return (
        fields.selectExpr("*", f"split(field_name, '{NESTING}', 2) AS path")
        .selectExpr(
            "topic",
            "id",
            "IF(size(path) = 2, path[0], NULL) AS parent",
            f"{field_json} AS piece",
        )
        .groupBy("topic", "parent")
        .agg(
            F.expr(
                f"IF(parent IS NULL, {group_concat('piece', 'id')}, {parent_json}) AS piece"
            )
        )
        .groupBy("topic")
        .agg(F.expr(f"{build_json_object('piece', 'parent')} AS schema_json"))
    )
