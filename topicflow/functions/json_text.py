"""SQL expression builders for strict, lossless parsing of JSON objects with ``from_json``.

The *text* of a JSON value is a string's content, a number's or boolean's original literal, or compact
JSON for an object or array. A *member* is a ``struct<key, text, json>``, where ``json`` is the
serialized "key":value pair.

By default, ``from_json`` accepts single quotes and trailing content, normalizes numbers (1.50 becomes
1.5) and keeps both values of a duplicate key. These builders work around that behavior.
"""

from __future__ import annotations

import secrets
from collections.abc import Iterable, Mapping

from topicflow.functions.text import (
    bind,
    quote_identifier,
    literal,
    matches,
    parse_integer,
)

MEMBERS_TYPE = "ARRAY<STRUCT<key: STRING, text: STRING, json: STRING>>"
# Randomized per process to prevent accidental or deliberate collisions with payload content.
MARKER = f"m{secrets.token_hex(8)}_"

_TEXT_MAP = "MAP<STRING, STRING>"
_STRICT_JSON_OPTIONS = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false', 'columnNameOfCorruptRecord', 'unread')"

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
# Integers and short decimals without a trailing zero, which round-trip through the parser unchanged.
_STABLE_NUMBER = r"-?[1-9]\d*+|0|-?(?!0\.000)\d{1,7}\.\d{0,7}[1-9]"
_END = r"[\s,\]}]"
_UNSTABLE_NUMBER = rf'[:,\[](?!")\s*+(?!(?:{_STABLE_NUMBER}){_END}){_NUMBER}{_END}'
_NEXT_NUMBER = rf'\G((?:[^"\d-]++|{_STRING})*+)({_NUMBER})(?!\s*+:)'
# The marker tags numbers that are temporarily encoded as strings.
_TAGGED_NUMBER = rf'\\"{MARKER}([-+.\w]++)\\"|{MARKER}'
# Members nested up to this depth are extracted verbatim; deeper ones are re-serialized.
_USUAL_DEPTH = 5


def _regexp_replace(text: str, pattern: str, replacement: str) -> str:
    return f"regexp_replace({text}, {literal(pattern)}, {literal(replacement)})"


def _if_braced(text: str, value: str) -> str:
    """Evaluate ``value`` only if the text starts with a brace, avoiding slow parse errors on most non-objects."""
    return f"CASE WHEN startswith(trim(LEADING ' \\t\\r\\n' FROM {text}), '{{') THEN {value} END"


def _parse(text: str, schema: str) -> str:
    """Parse the text as exactly one value of the SQL type ``schema``, or return null.

    The text is wrapped as the first of two array elements, so trailing content causes a parse error. Input
    that closes the wrapper array itself is detected because the marker must be the next and final key.
    """
    wrapped = (
        f"""concat('{{"{MARKER}":{{"items":[', {text}, ',null],"{MARKER}":null}}}}')"""
    )
    parsed = f"from_json({wrapped}, {literal(f'{MARKER} MAP<STRING, ARRAY<{schema}>>, unread STRING')}, {_STRICT_JSON_OPTIONS})"
    items = f"doc.{MARKER}['items']"
    is_valid = f"doc.unread IS NULL AND map_keys(doc.{MARKER}) = array('items', '{MARKER}') AND size({items}) = 2"
    return bind(parsed, "doc", f"CASE WHEN {is_valid} THEN {items}[0] END")


def _preserve_number_literals(text: str) -> str:
    """Rewrite an object so the parser cannot normalize its numbers, preserving the text of each value.

    Only the rare object with an affected number takes the slow path, which converts all values to strings.
    """
    tagged = _regexp_replace(text, _NEXT_NUMBER, f'$1"{MARKER}$2"')
    as_strings = _regexp_replace(
        f"to_json({_parse(tagged, _TEXT_MAP)})", _TAGGED_NUMBER, "$1"
    )
    return _if_braced(text, f"IF({has_unstable_number(text)}, {as_strings}, {text})")


def _member_pattern() -> str:
    """Build a regex that matches consecutive members of an already validated object."""
    value_pattern = _STRING
    for _ in range(_USUAL_DEPTH):
        value_pattern = (
            _STRING + r'|[{\[](?:[^"{}\[\]]++|' + value_pattern + r")*+[}\]]"
        )
    return rf"\G[\s{{,]++({_STRING}\s*+:\s*+(?:{value_pattern}|[-+.\w]++))"


def struct_type(fields: Mapping[str, str]) -> str:
    """Build a SQL struct type, quoting each field name."""
    return (
        "STRUCT<"
        + ", ".join(
            f"{quote_identifier(name)}: {sql_type}" for name, sql_type in fields.items()
        )
        + ">"
    )


def positional_struct_type(sql_types: Iterable[str]) -> str:
    """Build the SQL type ``struct<k0, k1, ...>``. JSON keys can differ only by case, but Spark field names cannot."""
    return struct_type(
        {f"k{index}": sql_type for index, sql_type in enumerate(sql_types)}
    )


def is_object(text: str) -> str:
    """Check whether the text is a single, strictly valid JSON object; false for null."""
    return f"({_parse(_if_braced(text, text), struct_type({}))} IS NOT NULL)"


def parse_object_fast(text: str, schema: str) -> str:
    """Parse a nested object in a single parser call, using a schema with string leaves.

    Returns null unless the text matches the schema. This is the fast path for typical records. Records
    that it rejects, or that match ``has_unstable_number``, must be parsed level by level.
    """
    return _parse(_if_braced(text, text), schema)


def has_unstable_number(text: str) -> str:
    """Check whether the JSON text may contain a number that the parser would normalize."""
    return f"({text} RLIKE {literal(_UNSTABLE_NUMBER)})"


def looks_respelled(text: str) -> str:
    """Check whether a parsed value may be, or contain, a number that the parser normalized."""
    return matches(text, r'0|-?\d++\.\d++(?:E-?\d++)?|(?s)["{\[].*+')


def object_fields(text: str, keys: Iterable[str]) -> str:
    """Extract the text values of the given keys as ``struct<k0, k1, ...>``; null for non-objects.

    Other keys are skipped without being copied.
    """
    fields = dict.fromkeys(keys, "STRING")
    return f"CAST({_parse(_preserve_number_literals(text), struct_type(fields))} AS {positional_struct_type(fields.values())})"


def deduplicate_keys(entries: str) -> str:
    """Deduplicate an array of structs by ``key``, keeping each key's first position and last value."""
    last_entry = "element_at(entries, -CAST(array_position(backwards, name) AS INT))"
    deduplicated = bind(
        "reverse(entries.key)",
        "backwards",
        f"transform(array_distinct(entries.key), name -> {last_entry})",
    )
    return bind(
        entries,
        "entries",
        f"IF(size(array_distinct(entries.key)) < size(entries), {deduplicated}, entries)",
    )


def find_entry(entries: str, key: str) -> str:
    """Look up a struct in an array by key; null if not found."""
    return f"get({entries}, CAST(array_position({entries}.key, {key}) AS INT) - 1)"


def parse_object_map(text: str) -> str:
    """Parse an object into a key-to-text map, retaining duplicate keys; null for non-objects."""
    return _parse(_preserve_number_literals(text), _TEXT_MAP)


def object_entries(text: str) -> str:
    """Parse an object into ``struct<key, value>`` text entries, deduplicated by key; null for non-objects."""
    return deduplicate_keys(f"map_entries({parse_object_map(text)})")


def string_member(key: str, text: str) -> str:
    """Build a member whose value is a JSON string."""
    return member(key, text, f"concat({json_string(key)}, ':', {json_string(text)})")


def member(key: str, text: str, json: str) -> str:
    """Build a member struct from SQL expressions."""
    return f"named_struct('key', {key}, 'text', {text}, 'json', {json})"


def json_string(text: str) -> str:
    """Encode the text as a quoted, escaped JSON string."""
    return f"btrim(to_json(array({text})), '[]')"


def raw_members(text: str) -> str:
    """Extract an object's members as written, including duplicate keys; null for non-objects."""
    extracted = f"regexp_extract_all({text}, {literal(_member_pattern())})"
    # Blank out every string so that an empty value identifies a JSON string.
    masked_values = (
        "map_values(" + _parse(_regexp_replace(text, _STRING, '""'), _TEXT_MAP) + ")"
    )
    reserialized = f"concat({json_string('entry.key')}, ':', IF(shape = '', {json_string('entry.value')}, entry.value))"
    fragments = f"IF(size(cut) = size(texts), cut, zip_with(map_entries(texts), {masked_values}, (entry, shape) -> {reserialized}))"
    members = f"CAST(arrays_zip(map_keys(texts), map_values(texts), {bind(extracted, 'cut', fragments)}) AS {MEMBERS_TYPE})"
    return bind(
        parse_object_map(text),
        "texts",
        f"CASE WHEN texts IS NOT NULL THEN {members} END",
    )


def object_members(text: str) -> str:
    """Extract an object's members, deduplicated by key; null for non-objects."""
    return deduplicate_keys(raw_members(text))


def json_type(entry: str) -> str:
    """Classify a member with non-null text as string, number, boolean, object or array by its last character."""
    types_by_suffix = {'"': "string", "}": "object", "]": "array", "e": "boolean"}
    branches = " ".join(
        f"WHEN endswith({entry}.json, '{suffix}') THEN '{type_name}'"
        for suffix, type_name in types_by_suffix.items()
    )
    return f"CASE {branches} ELSE 'number' END"


def infer_schema_type(entry: str) -> str:
    """Infer the schema type name of a member with non-null text."""
    numeric_type = f"IF({parse_integer(f'{entry}.text')} IS NULL, 'Double', 'Long')"
    return (
        f"CASE {json_type(entry)} WHEN 'string' THEN 'String' WHEN 'object' THEN 'Map'"
        f" WHEN 'array' THEN 'Array' WHEN 'boolean' THEN 'Boolean' ELSE {numeric_type} END"
    )


def encode_record(record: str) -> str:
    """Serialize a struct as a JSON message, omitting null fields."""
    return f"to_json({record}, map('ignoreNullFields', 'true'))"
