"""Clean JSON objects without a schema, preserving every key and the JSON type of every value.

Four stages set top-level keys in order. Each can read and overwrite the keys set before it:

1. ``ab``: promote each A/B assignment to a string field named after its experiment, and drop ``ab``.
2. ``time``: add year, month, day, hour and minute if ``server_time`` is a valid epoch timestamp.
3. ``region``: derive cip, country, province and city from ``ip``.
4. ``flatten``: flatten each key k of ``ext`` and ``meta`` to ext_k or meta_k, and drop both parents.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from topicflow.functions.epochs import CALENDAR_PARTS, calendar_parts, parse_epoch_ms
from topicflow.functions.json_text import (
    MEMBERS_TYPE,
    encode_record,
    find_entry,
    deduplicate_keys,
    member,
    object_entries,
    object_members,
    string_member,
)
from topicflow.functions.labels import parse_ab_assignments
from topicflow.functions.text import bind, bind_all, literal, once, parse_integer
from topicflow.operators.decode import failure_reason
from topicflow.operators.regions import REGION_FIELDS, RegionIndex

FLATTENED_PARENTS = ("ext", "meta")
REGION_KEYS = ("cip", *REGION_FIELDS)
# Approximate size that the calendar and region keys and their values add to a record.
ADDED_BYTES = 20 * (len(CALENDAR_PARTS) + len(REGION_KEYS))
# Keys of ``meta`` that the collector sends as strings but that are published as numbers.
NUMERIC_META_KEYS = ("line_number", "pos")


def _get_member_text(members: str, key: str) -> str:
    return find_entry(members, literal(key)) + ".text"


def _parse_key_values(text: str) -> str:
    """Parse object members without their JSON fragments, which is cheaper when no output is serialised."""
    return f"CAST({object_entries(text)} AS ARRAY<STRUCT<key: STRING, text: STRING>>)"


def _bind_payload_parts(body: str, parse_members: Callable[[str], str]) -> str:
    """Bind the parsed parts of ``payload`` as variables in the SQL expression ``body``.

    ``own``, ``ext`` and ``meta`` are member arrays, null for non-objects; ``trials`` holds the A/B assignments.
    All parts except ``own`` reflect the payload after the assignments are promoted to top-level keys.
    """

    def resolve_text(key: str) -> str:
        return f"coalesce(get(filter(trials, trial -> trial.experiment = '{key}'), 0).variant, {_get_member_text('own', key)})"

    bindings = {
        "own": parse_members("payload"),
        "ab_text": _get_member_text("own", "ab"),
        "trials": parse_ab_assignments("ab_text"),
        **{
            f"{key}_text": resolve_text(key)
            for key in ("ip", "server_time", *FLATTENED_PARENTS)
        },
        **{parent: parse_members(f"{parent}_text") for parent in FLATTENED_PARENTS},
        "time_ms": parse_epoch_ms("server_time_text"),
    }
    return bind_all(bindings, body)


def _validation_fields() -> str:
    """Build a struct of ``bad_fields`` and ``reason`` from the bound payload parts."""
    checks = {
        parent: f"{parent}_text != '' AND {parent} IS NULL"
        for parent in FLATTENED_PARENTS
    }
    for key in NUMERIC_META_KEYS:
        is_invalid_integer = f"sent IS NOT NULL AND {parse_integer('sent')} IS NULL"
        checks[f"meta__{key}"] = bind(
            _get_member_text("meta", key), "sent", is_invalid_integer
        )
    invalid_names = ", ".join(
        f"IF({is_invalid}, '{name}', NULL)" for name, is_invalid in checks.items()
    )
    bindings = {
        "names": f"concat_ws(',', {invalid_names})",
        "bad": "IF(names = '', NULL, names)",
    }
    return bind_all(
        bindings, f"struct(bad AS bad_fields, {failure_reason('own', 'bad')} AS reason)"
    )


def _number_member(key: str, number: str) -> str:
    """Build a JSON member with an integer value. The key must not require escaping."""
    return bind(
        f"CAST({number} AS STRING)",
        "digits",
        member(key, "digits", f"""concat('"', {key}, '":', digits)"""),
    )


def _flatten_parent(parent: str) -> str:
    key = f"concat('{parent}_', child.key)"
    flattened = member(
        key, "child.text", f"""concat('"{parent}_', substr(child.json, 2))"""
    )
    if parent == "meta":
        flattened = f"IF(child.key IN {NUMERIC_META_KEYS}, {_number_member(key, parse_integer('child.text'))}, {flattened})"
    return f"coalesce(transform({parent}, child -> {flattened}), array())"


def _json_fragments_without_region() -> str:
    """Build the cleaned object's JSON fragments from the bound payload parts. Region keys are cleared, not set."""
    calendar_members = ", ".join(
        _number_member(literal(name), part)
        for name, part in calendar_parts("time_ms").items()
    )
    null_region_members = ", ".join(
        member(literal(name), "NULL", "NULL") for name in REGION_KEYS
    )
    stages = (
        f"transform(trials, trial -> {string_member('trial.experiment', 'trial.variant')})",
        f"IF(time_ms IS NULL, array(), array({calendar_members}))",
        f"CAST(array({null_region_members}) AS {MEMBERS_TYPE})",
        *map(_flatten_parent, FLATTENED_PARENTS),
    )
    members = deduplicate_keys(f"concat(own, {', '.join(stages)})")
    is_consumed = (
        f"entry.key IN {FLATTENED_PARENTS} OR entry.key = 'ab' AND size(trials) > 0"
    )
    return f"filter({members}, entry -> entry.text IS NOT NULL AND NOT ({is_consumed})).json"


def with_schemaless_reason(records: DataFrame) -> DataFrame:
    """Add the validation columns ``bad_fields`` and ``reason``. ``reason`` is null for valid records."""
    return records.selectExpr(
        "*",
        f"inline(array({_bind_payload_parts(_validation_fields(), _parse_key_values)}))",
    )


def clean_schemaless(records: DataFrame, regions: RegionIndex) -> DataFrame:
    """Add ``record`` (the cleaned JSON string without null fields), ``bad_fields`` and ``reason``.

    Members that no stage modifies are copied verbatim.
    """
    partial_expr = f"struct({_validation_fields()} AS verdict, ip_text AS cip, array_join({_json_fragments_without_region()}, ',') AS body)"
    region_json = encode_record(f"struct(_draft.cip, {', '.join(REGION_FIELDS)})")
    record_json = f"concat('{{', _draft.body, IF(_draft.body = '', '', ','), substr({region_json}, 2))"
    partial_records = records.selectExpr(
        "*", once(_bind_payload_parts(partial_expr, object_members), "_draft")
    )
    return regions.with_region(partial_records, "_draft.cip").selectExpr(
        *records.columns,
        f"CASE WHEN _draft.verdict.reason IS NULL THEN {record_json} END AS record",
        "_draft.verdict.*",
    )


def find_overwritten_keys(records: DataFrame) -> DataFrame:
    """Return a row of ``stage`` and ``key_name`` for each non-null value that a stage would overwrite."""
    # The last three stages set disjoint keys, so they can only collide with the producer and the first stage.
    existing_keys = {
        "sent": "filter(own, entry -> entry.text IS NOT NULL).key",
        "present": "concat(sent, trials.experiment)",
    }
    flattened_keys = (
        f"coalesce(transform({p}.key, key -> concat('{p}_', key)), array())"
        for p in FLATTENED_PARENTS
    )
    collisions = {
        "ab": "array_intersect(trials.experiment, sent)",
        "time": f"IF(time_ms IS NULL, array(), array_intersect(present, array{CALENDAR_PARTS}))",
        "region": f"array_intersect(present, array{REGION_KEYS})",
        "flatten": f"array_intersect(present, concat({', '.join(flattened_keys)}))",
    }
    stage_exprs = (
        f"transform({keys}, key_name -> struct('{stage}' AS stage, key_name))"
        for stage, keys in collisions.items()
    )
    collisions_expr = bind_all(existing_keys, f"concat({', '.join(stage_exprs)})")
    return records.selectExpr(
        f"inline({_bind_payload_parts(collisions_expr, _parse_key_values)})"
    )
