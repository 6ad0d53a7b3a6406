"""Sessionise events per device, starting a new session after more than 30 minutes of inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame

from topicflow.functions.epochs import MINUTE_MS, slot

SESSION_GAP_MS = 30 * MINUTE_MS

# A device's events in one time bucket all belong to the same session, so they can be pre-aggregated
# before the shuffle. This leaves at most 48 rows per device per day, regardless of event volume.
SESSION_SLOT = slot("time_ms", SESSION_GAP_MS)


def number_sessions(intervals: DataFrame) -> DataFrame:
    """Add ``session_no``, starting at 1 per ``clt``, to activity intervals with ``start_ms`` and ``end_ms``."""
    window_prefix = "PARTITION BY clt ORDER BY start_ms, end_ms ROWS BETWEEN UNBOUNDED PRECEDING AND"
    is_same_session = (
        f"start_ms - max(end_ms) OVER ({window_prefix} 1 PRECEDING) <= {SESSION_GAP_MS}"
    )
    return (
        intervals.selectExpr("*", f"IF({is_same_session}, 0, 1) AS _opens")
        .selectExpr(
            "*",
            "CAST(sum(_opens) OVER (PARTITION BY clt ORDER BY start_ms, end_ms) AS INT) AS session_no",
        )
        .drop("_opens")
    )
