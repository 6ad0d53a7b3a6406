"""SQL expression builders for decoding gender codes, account ids, request paths and A/B assignments."""

from __future__ import annotations

from topicflow.functions.json_text import (
    has_unstable_number,
    deduplicate_keys,
    object_fields,
    parse_object_map,
    parse_object_fast,
)

# Labels for known gender codes, and the fallback for any other code.
GENDER_LABELS = {0: "女", 1: "男"}
OTHER_GENDER = "ukn"

# The keys that parse_path returns, each mapped to its own name.
PATH_KEYS = ("itf", "channel", "_imei", "ver", "tid")


def gender_label(code: str) -> str:
    branches = " ".join(
        f"WHEN {code} = {known_code} THEN '{label}'"
        for known_code, label in GENDER_LABELS.items()
    )
    return f"CASE {branches} WHEN {code} IS NOT NULL THEN '{OTHER_GENDER}' END"


def normalize_account_id(uid: str = "uid") -> str:
    """Return the account id, or null for the "" and "0" placeholders that signed-out clients send."""
    return f"IF({uid} IN ('', '0'), NULL, {uid})"


def path_parts() -> str:
    """Build the constant map that stored rules and SQL expect from ``parse_path``."""
    return "map(" + ", ".join(f"'{key}', '{key}'" for key in PATH_KEYS) + ")"


def parse_ab_assignments(ab_json: str) -> str:
    """Parse JSON like {"name": {"val": "1", "vid": "7"}} into an array of ``struct<experiment, variant>``.

    Entries that are not objects or have no ``val`` are dropped individually. Input that is not an
    object yields an empty array.
    """

    def extract_variants(experiments: str, variant_expr: str) -> str:
        return f"transform(map_entries({experiments}), trial -> struct(trial.key, {variant_expr} AS value))"

    parsed = parse_object_fast(ab_json, "MAP<STRING, STRUCT<val: STRING>>")
    fast_path = extract_variants(
        f"IF({has_unstable_number(ab_json)}, NULL, {parsed})", "trial.value.val"
    )
    fallback = extract_variants(
        parse_object_map(ab_json), object_fields("trial.value", ["val"]) + ".k0"
    )
    assignments = f"filter({deduplicate_keys(f'coalesce({fast_path}, {fallback}, array())')}, pair -> pair.value IS NOT NULL)"
    return f"CAST({assignments} AS ARRAY<STRUCT<experiment: STRING, variant: STRING>>)"


def format_ab_assignments(assignments: str) -> str:
    """Format an assignment map as comma-separated experiment=variant pairs, sorted by experiment."""
    pairs = f"transform(sort_array(map_entries({assignments})), pair -> concat(pair.key, '=', pair.value))"
    return f"concat_ws(',', {pairs})"
