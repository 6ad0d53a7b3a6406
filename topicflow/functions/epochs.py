"""Epoch timestamp and calendar conversions. All days and hours use the fixed offset UTC+8."""

from __future__ import annotations

from datetime import date

from topicflow.functions.text import bind, matches, parse_integer

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

ZONE = "+08:00"
OFFSET_MS = 8 * HOUR_MS
CALENDAR_PARTS = ("year", "month", "day", "hour", "minute")


def epoch_day(day: date) -> int:
    """Return the number of days since 1970-01-01."""
    return (day - date(1970, 1, 1)).days


def day_start_ms(day: date) -> int:
    return epoch_day(day) * DAY_MS - OFFSET_MS


# Supported timestamp range (years 1 to 9999), in epoch milliseconds.
MIN_EPOCH_MS = day_start_ms(date.min)
MAX_EPOCH_MS = day_start_ms(date.max) + DAY_MS - 1


def _normalize_epoch_ms(epoch: str, is_seconds: str) -> str:
    return (
        f"CASE WHEN {is_seconds} THEN {epoch} * 1000"
        f" WHEN {epoch} >= {MIN_EPOCH_MS} AND {epoch} <= {MAX_EPOCH_MS} THEN {epoch} END"
    )


def parse_epoch_ms(text: str) -> str:
    """Parse an epoch string to milliseconds, treating 10 characters as seconds. Null outside years 1 to 9999."""
    return bind(
        parse_integer(text),
        "number",
        _normalize_epoch_ms("number", f"length({text}) = 10"),
    )


def epoch_ms(epoch: str) -> str:
    """Normalize a numeric epoch to milliseconds, as ``parse_epoch_ms`` would its decimal representation."""
    has_ten_chars = (
        f"({epoch} >= 1000000000 AND {epoch} <= 9999999999)"
        f" OR ({epoch} >= -999999999 AND {epoch} <= -100000000)"
    )
    return _normalize_epoch_ms(epoch, has_ten_chars)


def time_ms(server_time: str = "server_time") -> str:
    """Return the event time in milliseconds, or null if the collector timestamp is missing, non-positive or invalid."""
    return f"CASE WHEN {server_time} > 0 THEN {epoch_ms(server_time)} END"


def slot(value: str, width: int) -> str:
    """Return a value's fixed-width bucket index, using floor division so negative values are handled correctly."""
    return f"(({value}) - pmod({value}, {width})) div {width}"


def ms_to_epoch_day(ms: str) -> str:
    return f"CAST({slot(f'{ms} + {OFFSET_MS}', DAY_MS)} AS INT)"


def ms_to_date(ms: str) -> str:
    return f"date_from_unix_date({ms_to_epoch_day(ms)})"


def calendar_parts(ms: str) -> dict[str, str]:
    """Return bigint expressions for a timestamp's year, month, day, hour and minute, keyed by name."""
    date_expr = ms_to_date(ms)
    return {
        "year": f"CAST(year({date_expr}) AS BIGINT)",
        "month": f"CAST(month({date_expr}) AS BIGINT)",
        "day": f"CAST(day({date_expr}) AS BIGINT)",
        "hour": f"pmod({ms} + {OFFSET_MS}, {DAY_MS}) div {HOUR_MS}",
        "minute": f"pmod({ms}, {HOUR_MS}) div {MINUTE_MS}",
    }


def calendar_columns(ms: str, parts: tuple[str, ...] = CALENDAR_PARTS) -> list[str]:
    """Return the requested calendar parts as aliased expressions for ``selectExpr``."""
    expressions = calendar_parts(ms)
    return [f"{expressions[part]} AS {part}" for part in parts]


def parse_monitor_date(dt: str) -> str:
    """Parse a yyyyMMdd string as a date, returning null if it is invalid."""
    iso_date = (
        f"concat_ws('-', substr({dt}, 1, 4), substr({dt}, 5, 2), substr({dt}, 7, 2))"
    )
    return f"CASE WHEN {matches(dt, '(?!0000)[0-9]{8}')} THEN try_cast({iso_date} AS DATE) END"


# A record's broker ingestion time and the corresponding date.
LOGGED_MS = "unix_millis(logged_at)"
LOG_DAY = ms_to_date(LOGGED_MS)
