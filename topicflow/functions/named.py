"""The five SQL UDFs available to rules and user SQL.

Catalyst inlines them, and plans ``parse_region`` as a hash join. Spark supports SQL UDFs in
projections, filters, groupings and windows, but not in sort orders, generators, lambdas or some
join conditions. Use ``inline_function_calls`` to rewrite SQL that calls them in those positions.
"""

from __future__ import annotations

import re

from pyspark.sql import SparkSession

from topicflow.functions.addresses import address_number
from topicflow.functions.epochs import calendar_parts, parse_epoch_ms
from topicflow.functions.json_text import struct_type
from topicflow.functions.labels import parse_ab_assignments, gender_label, path_parts
from topicflow.functions.text import bind, parse_decimal
from topicflow.operators.regions import (
    REGION_FIELDS,
    UNKNOWN,
    RegionIndex,
    region_search_sql,
)

_RANGES_VIEW = "topicflow_address_ranges"
_SORTED_RANGES_VIEW = "topicflow_address_ranges_small_enough_to_broadcast"
_SUBQUERIES_IN_LAMBDAS = (
    "spark.sql.analyzer.allowSubqueryExpressionsInLambdasOrHigherOrderFunctions"
)
_REGISTERED_REGIONS = "topicflow.registeredRegions"
_TEXT_MAP = "map<string,string>"
_NUMBER_MAP = "map<string,bigint>"

# Each function's return type and, for maps, the value type.
RESULT_TYPES = {
    "parse_ab": (_TEXT_MAP, "string"),
    "parse_gender": ("string", None),
    "parse_path": (_TEXT_MAP, "string"),
    "parse_region": (_TEXT_MAP, "string"),
    "parse_time": (_NUMBER_MAP, "bigint"),
}

# Matches quoted text and comments (both skipped), "(" with any preceding name, or ")".
_BRACKET = re.compile(
    r"""(['"])(?:\\.|(?!\1).)*+\1|`[^`]*`|--[^\n]*|/\*.*?\*/|(?P<name>\w*+)\s*+\(|\)""",
    re.DOTALL,
)


def _table_free_function_bodies() -> dict[str, str]:
    """Return the SQL bodies of the UDFs that need no lookup table. Their string argument is named ``given``."""
    calendar_entries = ", ".join(
        f"'{name}', {expr}" for name, expr in calendar_parts("ms").items()
    )
    calendar_map = f"CASE WHEN ms IS NOT NULL THEN map('time', CAST(given AS BIGINT), {calendar_entries}) END"
    gender_code = f"CASE WHEN given IS NOT NULL THEN coalesce({parse_decimal('trim(given)')}, -1) END"
    return {
        "parse_ab": f"map_from_entries({parse_ab_assignments('given')})",
        "parse_gender": bind(gender_code, "code", gender_label("code")),
        "parse_path": path_parts(),
        "parse_time": bind(parse_epoch_ms("given"), "ms", calendar_map),
    }


def _region_map(ip: str, region: str) -> str:
    entries = ", ".join(
        f"'{name}', coalesce({region}.{name}, '{UNKNOWN}')" for name in REGION_FIELDS
    )
    return f"map('cip', {ip}, {entries})"


def inline_function_calls(sql_text: str) -> str:
    """Replace each UDF call in the SQL with an inline expression that is valid in any scalar position.

    Once inlined, ``parse_region`` searches a copy of the IP ranges in each task, so they must be small enough to broadcast.
    """
    region_lookup = region_search_sql(
        f"(SELECT * FROM {_SORTED_RANGES_VIEW})", address_number("given")
    )
    bodies = _table_free_function_bodies() | {
        "parse_region": bind(region_lookup, "place", _region_map("given", "place"))
    }
    suffix_stack = []

    def replace_token(match: re.Match) -> str:
        if match["name"] is None:
            return suffix_stack.pop() if match[0] == ")" and suffix_stack else match[0]
        body = bodies.get(match["name"].lower())
        prefix, suffix = (
            bind("CAST(\0 AS STRING)", "given", body).split("\0")
            if body
            else (match[0], ")")
        )
        suffix_stack.append(suffix)
        return prefix

    return _BRACKET.sub(replace_token, sql_text)


def get_required_conf(sql_text: str) -> dict[str, str]:
    """Return the Spark conf needed to run inlined SQL. Spark cannot broadcast on a join key that reads the IP ranges."""
    return (
        {"spark.sql.autoBroadcastJoinThreshold": "-1"}
        if _SORTED_RANGES_VIEW in sql_text
        else {}
    )


def _create_temp_function(
    spark: SparkSession, signature: str, return_type: str, body: str
) -> None:
    spark.sql(
        f"CREATE OR REPLACE TEMPORARY FUNCTION {signature} RETURNS {return_type} RETURN {body}"
    )


def register_functions(spark: SparkSession, regions: RegionIndex) -> None:
    """Register all five UDFs for the session and any streaming queries it starts afterwards."""
    registered_index_id = spark.conf.get(_REGISTERED_REGIONS, None)
    if registered_index_id is None or not spark.catalog.functionExists("parse_ab"):
        for name, body in _table_free_function_bodies().items():
            _create_temp_function(
                spark, f"{name}(given STRING)", RESULT_TYPES[name][0], body
            )
    if registered_index_id != regions.id:
        _register_region_function(spark, regions)
        spark.conf.set(_REGISTERED_REGIONS, regions.id)


def _register_region_function(spark: SparkSession, regions: RegionIndex) -> None:
    """Register ``parse_region`` against a release of the IP ranges. Spark plans its subquery as a hash join."""
    regions.listed().createOrReplaceTempView(_RANGES_VIEW)
    if regions.fits_broadcast:
        regions.as_one_row().createOrReplaceTempView(_SORTED_RANGES_VIEW)
        spark.conf.set(_SUBQUERIES_IN_LAMBDAS, "true")
    else:
        spark.catalog.dropTempView(_SORTED_RANGES_VIEW)
    region_type = struct_type(dict.fromkeys(REGION_FIELDS, "STRING"))
    region_lookup = (
        f"(SELECT _place FROM {_RANGES_VIEW} WHERE {regions.holds('number')})"
    )

    _create_temp_function(
        spark, "topicflow_place(number BIGINT)", region_type, region_lookup
    )
    _create_temp_function(
        spark,
        f"topicflow_region(ip STRING, place {region_type})",
        _TEXT_MAP,
        _region_map("ip", "place"),
    )
    _create_temp_function(
        spark,
        "parse_region(ip STRING)",
        _TEXT_MAP,
        f"topicflow_region(ip, topicflow_place({address_number('ip')}))",
    )
