"""A merge-on-read table with one row per key, where each batch writes only changed rows."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame, SparkSession

from topicflow.session import column_names
from topicflow.sinks.versioned_table import VersionedTable


class KeyedTable:
    """A table that appends upserts and tombstones to ``log`` and resolves the latest entry per key on read.

    To move a row to a different partition, the old row must also be passed in ``removed``.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        partition: str,
    ) -> None:
        self.log = VersionedTable(
            spark, path, f"{schema}, version bigint, is_removed boolean", partition
        )
        self._columns = column_names(schema)
        self._key = key

    def upsert(
        self, updates: DataFrame, version: int, removed: DataFrame | None = None
    ) -> None:
        """Delete ``removed``, then upsert ``updates``, in one atomic commit. Idempotent per version."""
        entries = updates.selectExpr(
            *self._columns, f"{version}L AS version", "false AS is_removed"
        )
        if removed is not None:
            entries = entries.union(
                removed.selectExpr(*self._columns, f"{version}L", "true")
            )
        self.log.append(entries, version, compact=self._current)

    def read(
        self,
        spark: SparkSession,
        partitions: Collection[int] | None = None,
        before: int | None = None,
        narrow: Callable[[DataFrame], DataFrame] = lambda entries: entries,
    ) -> DataFrame:
        """Return the current rows. ``narrow`` filters log entries on key columns before the shuffle."""
        return self._current(narrow(self.log.read(spark, partitions, before))).select(
            *self._columns
        )

    def _current(self, entries: DataFrame) -> DataFrame:
        row_num = f"row_number() OVER (PARTITION BY {', '.join(self._key)} ORDER BY version DESC, is_removed) AS _age"
        return (
            entries.selectExpr("*", row_num)
            .filter("_age = 1 AND NOT is_removed")
            .drop("_age")
        )
