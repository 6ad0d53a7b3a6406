"""Decode JSON payloads to the flat, typed columns of a declared schema.

String columns keep the raw value. Other types are trimmed and cast, defaulting to 0 or false if the
value is null or blank. Nested fields are null if their parent is missing, null or "". A *bad field*
is a value that cannot be cast to its column's type, or a parent that is not a JSON object.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from topicflow.functions.json_text import (
    MARKER,
    has_unstable_number,
    looks_respelled,
    positional_struct_type,
    object_fields,
    parse_object_fast,
    struct_type,
)
from topicflow.functions.text import (
    bind,
    boolean,
    parse_decimal,
    quote_identifier,
    literal,
    once,
    parse_integer,
)
from topicflow.plans.schema import Field, TopicSchema

EMPTY_PAYLOAD = "empty_payload"
NULL_PAYLOAD = "null_payload"
NOT_OBJECT = "not_object"
BAD_FIELD = "bad_field"

IS_VALID = "reason IS NULL"
IS_MALFORMED = f"reason != '{EMPTY_PAYLOAD}'"

_DEFAULTS = {"int": "0", "bigint": "0L", "double": "0D", "boolean": "false"}
_MAX_NARROW_COLUMNS = 8


def try_cast_text(text: str, sql_type: str) -> str:
    """Build SQL that casts a string to a number or boolean, returning null if it is blank or invalid."""
    trimmed = f"trim({text})"
    if sql_type == "double":
        return parse_decimal(trimmed)
    if sql_type == "boolean":
        return boolean(trimmed)
    return parse_integer(trimmed, sql_type)


def is_invalid_value(text: str, sql_type: str) -> str:
    return f"(trim({text}) != '' AND {try_cast_text(text, sql_type)} IS NULL)"


def is_invalid_for_type(text: str, type_column: str) -> str:
    """Like ``is_invalid_value``, but read the SQL type name from a column."""
    branches = " ".join(
        f"WHEN '{sql_type}' THEN {is_invalid_value(text, sql_type)}"
        for sql_type in _DEFAULTS
    )
    return f"CASE {type_column} {branches} ELSE false END"


def failure_reason(parsed: str, bad_fields: str) -> str:
    """Build SQL for a record's rejection reason from its parsed payload and bad fields; null if it is valid."""
    return (
        f"CASE WHEN payload IS NULL THEN '{NULL_PAYLOAD}' WHEN payload = '' THEN '{EMPTY_PAYLOAD}'"
        f" WHEN {parsed} IS NULL THEN '{NOT_OBJECT}' WHEN {bad_fields} IS NOT NULL THEN '{BAD_FIELD}' END"
    )


class _PayloadParser:
    """Builds SQL to parse a payload into the ``_texts`` column and access each field's raw value.

    The struct holds the top-level values followed by one nested struct per parent, whose first field
    is non-null if the parent is invalid.
    """

    def __init__(self, schema: TopicSchema) -> None:
        self._fields = schema.fields
        self._leaves = [field.key for field in schema.fields if field.parent is None]
        self._parents = {
            parent: [
                MARKER,
                *(field.key for field in schema.fields if field.parent == parent),
            ]
            for parent in schema.parents
        }
        self._top = [*self._leaves, *self._parents]

    def parse(self, payload: str) -> str:
        nested_types = (
            positional_struct_type(["STRING"] * len(keys))
            for keys in self._parents.values()
        )
        positional_type = positional_struct_type(
            [*["STRING"] * len(self._leaves), *nested_types]
        )
        parent_types = {
            parent: struct_type(dict.fromkeys(keys, "STRING"))
            for parent, keys in self._parents.items()
        }
        named_type = struct_type(dict.fromkeys(self._leaves, "STRING") | parent_types)
        fast_path = (
            f"CAST({parse_object_fast(payload, named_type)} AS {positional_type})"
        )
        needs_fallback = f"_texts IS NULL OR {self._may_be_respelled()} AND {has_unstable_number(payload)}"
        return bind(
            fast_path,
            "_texts",
            f"IF({needs_fallback}, CAST({self._by_level(payload)} AS {positional_type}), _texts)",
        )

    def _may_be_respelled(self) -> str:
        """Build a cheap pre-check for numbers the parser may have reformatted.

        Scanning a payload for numbers costs as much as parsing it, so narrow schemas check their columns first.
        """
        raw_values = [
            self.text(field)
            for field in self._fields
            if field.sql_type not in ("int", "bigint")
        ]
        if len(raw_values) > _MAX_NARROW_COLUMNS:
            return "true"
        return f"({' OR '.join(['false', *map(looks_respelled, raw_values)])}) <=> true"

    def _by_level(self, payload: str) -> str:
        field_exprs = [f"top.k{index}" for index in range(len(self._leaves))]
        for parent, keys in self._parents.items():
            raw_value = f"top.k{self._top.index(parent)}"
            error_struct = f"CAST(struct({raw_value}{', NULL' * (len(keys) - 1)}) AS {positional_struct_type(['STRING'] * len(keys))})"
            field_exprs.append(
                f"CASE WHEN {raw_value} != '' THEN coalesce({object_fields(raw_value, keys)}, {error_struct}) END"
            )
        return bind(
            object_fields(payload, self._top),
            "top",
            f"IF(top IS NULL, NULL, struct({', '.join(field_exprs)}))",
        )

    def _top_level(self, key: str) -> str:
        return f"_texts.k{self._top.index(key)}"

    def is_bad_parent(self, parent: str) -> str:
        return f"{self._top_level(parent)}.k0 IS NOT NULL"

    def text(self, field: Field) -> str:
        if field.parent is None:
            return self._top_level(field.key)
        return f"{self._top_level(field.parent)}.k{self._parents[field.parent].index(field.key)}"

    def converted(self, field: Field) -> str:
        """Build SQL that casts a non-string field; null if it is invalid or its parent is missing or invalid."""
        raw_value = self.text(field)
        has_valid_parent = "true"
        if field.parent is not None:
            has_valid_parent = f"{self._top_level(field.parent)} IS NOT NULL AND NOT {self.is_bad_parent(field.parent)}"
        return (
            f"CASE WHEN trim({raw_value}) != '' THEN {try_cast_text(raw_value, field.sql_type)}"
            f" WHEN {has_valid_parent} THEN {_DEFAULTS[field.sql_type]} END"
        )


def decode(
    records: DataFrame, schema: TopicSchema, flag_defaults: Sequence[str] = ()
) -> DataFrame:
    """Add ``record``, ``bad_fields`` and ``reason`` to every record, parsing each payload once.

    ``record`` is a struct of the declared columns, with invalid fields set to null. ``bad_fields``
    lists those fields in sorted order. ``reason`` is null for valid records. For each column in
    ``flag_defaults``, ``<column>_defaulted`` indicates whether its raw value was null or blank.
    """
    parser = _PayloadParser(schema)
    typed_cols = {
        field: f"_typed{index}"
        for index, field in enumerate(schema.fields)
        if field.sql_type != "string"
    }
    checks = [
        (field.column, f"{name} IS NULL AND {parser.text(field)} IS NOT NULL")
        for field, name in typed_cols.items()
    ]
    checks += [(parent, parser.is_bad_parent(parent)) for parent in schema.parents]
    invalid_names = ", ".join(
        [
            "''",
            *(
                f"IF({failed}, {literal(',' + name)}, '')"
                for name, failed in sorted(checks)
            ),
        ]
    )
    struct_args = ", ".join(
        f"{literal(field.column)}, {typed_cols.get(field) or parser.text(field)}"
        for field in schema.fields
    )
    defaulted_flags = [
        f"coalesce(trim({parser.text(field)}), '') = '' AS {quote_identifier(field.column + '_defaulted')}"
        for field in schema.fields
        if field.column in flag_defaults
    ]
    # Build `record` last: a projection with both it and `_texts` would be too wide for whole-stage codegen.
    return (
        records.selectExpr("*", once(parser.parse("payload"), "_texts"))
        .selectExpr(
            "*",
            *(
                f"{parser.converted(field)} AS {name}"
                for field, name in typed_cols.items()
            ),
        )
        .selectExpr("*", f"concat({invalid_names}) AS _bad", *defaulted_flags)
        .selectExpr("*", "IF(_bad = '', NULL, substr(_bad, 2)) AS bad_fields")
        .selectExpr(
            "*",
            f"{failure_reason('_texts', 'bad_fields')} AS reason",
            f"named_struct({struct_args}) AS record",
        )
        .drop("_texts", "_bad", *typed_cols.values())
    )


def decode_valid_records(
    records: DataFrame, schema: TopicSchema, columns: Sequence[str]
) -> DataFrame:
    """Return the records that decode successfully, with the requested schema columns added."""
    valid_records = decode(records, schema.narrowed(columns)).filter(IS_VALID)
    return valid_records.selectExpr(
        *records.columns, *(f"record.{quote_identifier(name)}" for name in columns)
    )


def drop_valid_payloads(decoded_records: DataFrame) -> DataFrame:
    """Set ``payload`` to null for valid records, since ``record`` already holds the decoded data."""
    return decoded_records.selectExpr(
        "* EXCEPT (payload)", f"IF({IS_VALID}, NULL, payload) AS payload"
    )
