"""Validate records from multiple topics in one pass by joining each to its topic's declared schema.

Records whose topic has no usable schema are dropped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicflow.functions.json_text import find_entry, object_entries
from topicflow.functions.text import bind, bind_all
from topicflow.operators.decode import failure_reason, is_invalid_for_type
from topicflow.operators.lookups import skew_safe_join
from topicflow.plans.declarations import parse_schema_declarations, sql_type_of
from topicflow.plans.schema import NESTING


def _typed_keys(declared_fields: str) -> str:
    leaves = f"transform({declared_fields}, leaf -> struct(leaf.key, {sql_type_of('leaf.value')} AS type))"
    return f"filter({leaves}, leaf -> leaf.type != 'string')"


def _with_schema_keys(records: DataFrame, topic_configs: DataFrame) -> DataFrame:
    """Add the topic schema's non-string keys as ``_typed`` and its nested objects as ``_parents``."""
    parent_struct = f"struct(item.key, {_typed_keys('item.children')} AS typed)"
    schema_keys = parse_schema_declarations(topic_configs).selectExpr(
        "topic",
        f"{_typed_keys('declared')} AS _typed",
        f"transform(filter(declared, item -> item.children IS NOT NULL), item -> {parent_struct}) AS _parents",
    )
    return skew_safe_join(records, schema_keys, ["topic"])


def _bad_keys(entries: str, typed_keys: str) -> str:
    is_invalid = bind(
        f"{find_entry(entries, 'leaf.key')}.value",
        "sent",
        is_invalid_for_type("sent", "leaf.type"),
    )
    return f"filter({typed_keys}, leaf -> {is_invalid}).key"


def _map_parents(body: str) -> str:
    """Build a SQL array expression that evaluates ``body`` for each ``parent``.

    ``body`` can reference ``held`` (the parent's raw value in ``top``) and ``inner`` (its parsed entries).
    """
    bindings = {
        "held": find_entry("top", "parent.key") + ".value",
        "inner": object_entries("held"),
    }
    return f"transform(_parents, parent -> {bind_all(bindings, body)})"


def validate_records(records: DataFrame, topic_configs: DataFrame) -> DataFrame:
    """Add the same ``bad_fields`` and ``reason`` columns that decoding with the topic's schema would produce."""
    invalid_children = f"transform({_bad_keys('inner', 'parent.typed')}, child -> concat(parent.key, '{NESTING}', child))"
    invalid_by_parent = _map_parents(
        f"IF(held != '', IF(inner IS NULL, array(parent.key), {invalid_children}), array())"
    )
    bindings = {
        "top": object_entries("payload"),
        "names": f"sort_array(concat({_bad_keys('top', '_typed')}, flatten({invalid_by_parent})))",
        "bad": "IF(size(names) > 0, array_join(names, ','), NULL)",
    }
    result_expr = bind_all(
        bindings, f"struct(bad AS bad_fields, {failure_reason('top', 'bad')} AS reason)"
    )
    return _with_schema_keys(records, topic_configs).selectExpr(
        *records.columns, f"inline(array({result_expr}))"
    )


def explode_payload_keys(records: DataFrame, topic_configs: DataFrame) -> DataFrame:
    """Explode each payload and its declared nested objects into one (``parent``, ``key``, ``text``) row per key.

    ``parent`` is null for top-level keys. Each object also emits a marker row with a null key.
    """
    root_object = "array(struct(CAST(NULL AS STRING) AS parent, top AS entries))"
    nested_objects = _map_parents("struct(parent.key AS parent, inner AS entries)")
    objects = bind(
        object_entries("payload"), "top", f"concat({root_object}, {nested_objects})"
    )
    marker_entry = "array(struct(CAST(NULL AS STRING) AS key, '{}' AS value))"
    passthrough_cols = [name for name in records.columns if name != "payload"]
    return (
        _with_schema_keys(records, topic_configs)
        .selectExpr(*passthrough_cols, f"inline({objects})")
        .selectExpr(
            *passthrough_cols,
            "parent",
            f"inline(concat({marker_entry}, entries)) AS (key, text)",
        )
    )
