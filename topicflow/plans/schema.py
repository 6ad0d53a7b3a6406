"""Declared topic schemas: keys mapped to type names, nested at most two levels deep."""

from __future__ import annotations

import json
from collections.abc import Collection, Mapping
from dataclasses import dataclass
from typing import NoReturn

from topicflow.functions.text import quote_identifier

# Maps declared type names to SQL types. Unrecognized names default to string.
SQL_TYPES = {
    "Integer": "int",
    "Long": "bigint",
    "Double": "double",
    "Boolean": "boolean",
}
NESTING = "__"


class InvalidSchemaError(ValueError):
    """Raised when the schema is not a JSON object with at least one key."""


@dataclass(frozen=True)
class Field:
    """A flattened column: either a top-level key or a key nested in a parent object."""

    parent: str | None
    key: str
    sql_type: str

    @property
    def column(self) -> str:
        return self.key if self.parent is None else f"{self.parent}{NESTING}{self.key}"


@dataclass(frozen=True)
class TopicSchema:
    """A topic's fields in declaration order, and the parent keys whose values must be objects."""

    fields: tuple[Field, ...]
    parents: tuple[str, ...]

    @classmethod
    def parse(cls, schema_json: str | None) -> TopicSchema:
        """Parse a JSON declaration such as {"uid": "String", "geo": {"lat": "Double"}}."""
        try:
            declaration = json.loads(schema_json or "", parse_constant=_reject_constant)
        except ValueError as error:
            raise InvalidSchemaError(f"the schema is not JSON: {error}") from error
        return cls.of(declaration)

    @classmethod
    def of(cls, declaration: Mapping) -> TopicSchema:
        if not isinstance(declaration, Mapping) or not declaration:
            raise InvalidSchemaError(
                "the schema is not an object with at least one key"
            )
        fields = []
        for key, value in declaration.items():
            if isinstance(value, Mapping):
                fields += [
                    Field(key, child_key, _sql_type(type_name))
                    for child_key, type_name in value.items()
                ]
            else:
                fields.append(Field(None, key, _sql_type(value)))
        return cls(
            tuple(fields),
            tuple(
                key for key, value in declaration.items() if isinstance(value, Mapping)
            ),
        )

    @property
    def columns(self) -> list[str]:
        return [field.column for field in self.fields]

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{quote_identifier(field.column)} {field.sql_type}"
            for field in self.fields
        )

    @property
    def least_bytes(self) -> int:
        """Minimum decoded record size, excluding string data: 8 bytes per column plus 8 for the null bitmap."""
        return 8 * (len(self.fields) + 1)

    def narrowed(self, columns: Collection[str]) -> TopicSchema:
        """Prune string fields not in ``columns``, reducing decoding cost without changing which records are valid."""
        required_fields = tuple(
            field
            for field in self.fields
            if field.column in columns or field.sql_type != "string"
        )
        return TopicSchema(required_fields, self.parents)


def _sql_type(declared_type: object) -> str:
    return (
        SQL_TYPES.get(declared_type, "string")
        if isinstance(declared_type, str)
        else "string"
    )


def _reject_constant(name: str) -> NoReturn:
    raise ValueError(f"{name} is not a JSON value")
