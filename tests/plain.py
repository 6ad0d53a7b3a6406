"""Pure-Python reference implementation of the library's value- and record-level rules, used as a test oracle."""

import json
import re
from collections import defaultdict, namedtuple
from datetime import datetime, timedelta, timezone

from topicflow.plans.known_topics import SCHEMAS

ZONE = timezone(timedelta(hours=8))
EPOCH = datetime(1970, 1, 1, tzinfo=timezone.utc)
TYPE_NAMES = {
    "int": "Integer",
    "bigint": "Long",
    "double": "Double",
    "boolean": "Boolean",
    "string": "String",
}
BOOLEANS = dict.fromkeys(["true", "t", "yes", "y", "1"], True) | dict.fromkeys(
    ["false", "f", "no", "n", "0"], False
)
PARTS = ("year", "month", "day", "hour", "minute")


def _declared_types(schema):
    declared = {parent: {} for parent in schema.parents}
    for field in schema.fields:
        (declared if field.parent is None else declared[field.parent])[field.key] = (
            TYPE_NAMES[field.sql_type]
        )
    return {
        key: declared[key]
        for key in dict.fromkeys(field.parent or field.key for field in schema.fields)
    }


KNOWN_SCHEMAS = {topic: _declared_types(schema) for topic, schema in SCHEMAS.items()}


class RawNumber:
    """A JSON number that preserves its source text."""

    def __init__(self, text):
        self.text = str(text)


def _reject_constant(name):
    raise ValueError(name)


def _parse(text):
    return json.loads(
        text,
        parse_int=RawNumber,
        parse_float=RawNumber,
        parse_constant=_reject_constant,
    )


def as_object(value):
    """Return the value as a dict, parsing strings as JSON, or None if it is not an object."""
    if isinstance(value, str):
        try:
            value = _parse(value)
        except ValueError:
            return None
    return value if isinstance(value, dict) else None


def raw_members(text):
    """Yield (key, raw key-value text) for each member of a JSON object, or nothing if the text is not an object."""
    decoder = json.JSONDecoder()
    end = 0
    is_object = as_object(text) is not None
    while is_object and (start := text.find('"', end)) >= 0:
        key, end = decoder.raw_decode(text, start)
        _, end = decoder.raw_decode(text, re.compile(r"[\s:]+").match(text, end).end())
        yield key, text[start:end]


def compact(value):
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{compact(key)}:{compact(item)}" for key, item in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(compact, value)) + "]"
    return (
        value.text
        if isinstance(value, RawNumber)
        else json.dumps(value, ensure_ascii=False)
    )


def canonicalize_json(text):
    """Serialize JSON in canonical form so that equivalent values compare equal. Invalid JSON is returned unchanged."""
    try:
        return json.dumps(json.loads(text), sort_keys=True)
    except ValueError:
        return text


def to_text(value):
    return value if value is None or isinstance(value, str) else compact(value)


def json_type(value):
    return {
        str: "string",
        RawNumber: "number",
        bool: "boolean",
        dict: "object",
        list: "array",
    }[type(value)]


def whole(text, bits=64):
    if (
        text is not None
        and re.fullmatch(r"[+-]?[0-9]+", text)
        and -(2 ** (bits - 1)) <= int(text) < 2 ** (bits - 1)
    ):
        return int(text)
    return None


def typed(text, target_type):
    """Cast a non-blank string to a numeric or boolean type, returning None if the cast fails."""
    text = text.strip(" ")
    if target_type == "Double":
        return (
            float(text)
            if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text)
            else None
        )
    if target_type == "Boolean":
        return BOOLEANS.get(text.lower())
    return whole(text, 32 if target_type == "Integer" else 64)


DEFAULTS = {"Integer": 0, "Long": 0, "Double": 0.0, "Boolean": False}


def type_name(declared_type):
    return (
        declared_type
        if isinstance(declared_type, str) and declared_type in DEFAULTS
        else "String"
    )


def columns(schema):
    """Yield (column, parent, key, declared type) for each column of the flattened schema."""
    for key, declared_type in schema.items():
        if isinstance(declared_type, dict):
            yield from (
                (f"{key}__{child}", key, child, child_type)
                for child, child_type in declared_type.items()
            )
        else:
            yield key, None, key, declared_type


Outcome = namedtuple("Outcome", "reason bad_fields values")


def decode(payload, schema):
    record = as_object(payload)
    if record is None:
        return Outcome(
            {None: "null_payload", "": "empty_payload"}.get(payload, "not_object"),
            None,
            None,
        )
    parents = {
        key: as_object(record.get(key))
        for key, declared_type in schema.items()
        if isinstance(declared_type, dict)
    }
    bad_fields = [
        key
        for key, nested in parents.items()
        if nested is None and record.get(key) not in (None, "")
    ]
    values = {}
    for column, parent, key, declared_type in columns(schema):
        container = record if parent is None else parents[parent]
        text = to_text((container or {}).get(key))
        field_type = type_name(declared_type)
        if container is None or field_type == "String":
            values[column] = text
        elif not (text or "").strip(" "):
            values[column] = DEFAULTS[field_type]
        else:
            values[column] = typed(text, field_type)
            if values[column] is None:
                bad_fields.append(column)
    return Outcome(
        "bad_field" if bad_fields else None,
        ",".join(sorted(bad_fields)) or None,
        values,
    )


def local_time(ms):
    try:
        return datetime(1970, 1, 1, 8) + timedelta(milliseconds=ms)
    except OverflowError:
        return None


def epoch_ms(epoch):
    """Convert a numeric or string epoch to milliseconds, returning None if it is invalid."""
    number = whole(None if epoch is None else str(epoch))
    if number is None:
        return None
    ms = number * 1000 if len(str(epoch)) == 10 else number
    return ms if local_time(ms) else None


def time_ms(server_time):
    return epoch_ms(server_time) if server_time > 0 else None


def calendar_parts(epoch):
    ms = epoch_ms(epoch)
    return {} if ms is None else {part: getattr(local_time(ms), part) for part in PARTS}


def local_date(ms):
    return local_time(ms).date()


def logged_ms(record):
    return (record.logged_at - EPOCH) // timedelta(milliseconds=1)


def log_day(record):
    return record.logged_at.astimezone(ZONE).date()


def ip_to_long(ip):
    octets = (ip or "").rstrip(".").split(".")
    number = 0
    for octet in map(whole, octets):
        if (
            octet is None
            or whole(str(number * 256)) is None
            or whole(str(number * 256 + octet)) is None
        ):
            return None
        number = number * 256 + octet
    return number


def assignments(ab):
    entries = {
        name: as_object(entry) or {} for name, entry in (as_object(ab) or {}).items()
    }
    return {
        name: to_text(entry["val"])
        for name, entry in entries.items()
        if entry.get("val") is not None
    }


def gender(code):
    return None if code is None else {0: "女", 1: "男"}.get(code, "ukn")


def named_functions(lookup_region):
    return {
        "parse_region": lambda ip: dict(
            zip(("cip", "country", "province", "city"), (ip, *lookup_region(ip)))
        ),
        "parse_time": lambda epoch: (
            {"time": int(epoch), **calendar_parts(epoch)}
            if calendar_parts(epoch)
            else None
        ),
        "parse_ab": assignments,
        "parse_gender": gender,
        "parse_path": lambda _: {
            key: key for key in ("itf", "channel", "_imei", "ver", "tid")
        },
    }


Schemaless = namedtuple("Schemaless", "message is_broken overwritten")


def schemaless(record, lookup_region):
    """Apply the A/B, time, region and flatten stages to a parsed record."""
    record, overwritten = dict(record), []

    def apply_stage(name, updates):
        overwritten.extend(
            (name, key) for key in updates if record.get(key) is not None
        )
        record.update(updates)

    ab_assignments = assignments(record.get("ab"))
    apply_stage("ab", ab_assignments)
    if ab_assignments:
        del record["ab"]
    apply_stage(
        "time",
        {
            part: RawNumber(n)
            for part, n in calendar_parts(to_text(record.get("server_time"))).items()
        },
    )
    ip = to_text(record.get("ip"))
    apply_stage(
        "region",
        dict(zip(("cip", "country", "province", "city"), (ip, *lookup_region(ip)))),
    )

    is_malformed, flattened = False, {}
    for parent in ("ext", "meta"):
        nested = record.pop(parent, None)
        is_malformed |= as_object(nested) is None and nested not in (None, "")
        flattened |= {
            f"{parent}_{key}": value for key, value in (as_object(nested) or {}).items()
        }
    for key in ("meta_pos", "meta_line_number"):
        if flattened.get(key) is not None:
            is_malformed |= whole(to_text(flattened[key])) is None
            flattened[key] = RawNumber(whole(to_text(flattened[key])))
    apply_stage("flatten", flattened)
    return Schemaless(
        {key: value for key, value in record.items() if value is not None},
        is_malformed,
        overwritten,
    )


def group_by(items, key):
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups


def percentile(values, percent):
    return sorted(values)[-(-percent * len(values) // 100) - 1]


def bfs_distances(edges, source):
    """Return the shortest hop count from ``source`` to each node reachable through one or more edges."""
    distances, frontier, depth = {}, {source}, 0
    while frontier:
        depth += 1
        frontier = {
            target
            for node in frontier
            for target in edges.get(node, ())
            if target not in distances
        }
        distances.update(dict.fromkeys(frontier, depth))
    return distances
