"""A versioned Parquet table with atomic partition overwrites and appends."""

from __future__ import annotations

import json
import posixpath
from collections import deque
from collections.abc import Callable, Collection

from pyspark.sql import DataFrame, SparkSession

from topicflow.session import column_names, small_frame
from topicflow.storage import Storage

INITIAL_LOAD_BATCH_ID = -1
DEFAULT_PARTITION = "0"
MAX_FOLDERS = 32


class VersionedTable:
    """A merge target with exactly-once semantics under batch replay.

    Each commit writes the changed partitions to a new directory, then publishes a small manifest
    listing the current directories of every partition. A job uses its batch ID as the version:
    it reads the snapshot from ``before`` that batch, and a repeated commit of a version is a no-op.
    A crash at any point leaves the last published version intact. Concurrent writers are not supported.

    ``partition`` is an integer expression over the columns. ``rebalance`` shuffles rows by it before
    a write, which avoids small files but is not worth the cost for a few large partitions. Once ``retained``
    newer versions exist, superseded files are deleted, but only those written by this instance.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition: str = DEFAULT_PARTITION,
        rebalance: bool = True,
        retained: int = 100,
    ) -> None:
        self.path = path
        self.schema = schema
        self.partition = partition
        self._rebalance = rebalance and partition != DEFAULT_PARTITION
        self._storage = Storage(spark)
        self._recent_files: deque[set[str]] = deque(maxlen=retained)

    def versions(self) -> list[int]:
        return sorted(
            int(name.removesuffix(".json"))
            for name in self._storage.names(f"{self.path}/versions")
        )

    def next_version(self) -> int:
        return max(self.versions(), default=INITIAL_LOAD_BATCH_ID) + 1

    def _listing_path(self, version: int) -> str:
        return f"{self.path}/versions/{version}.json"

    def _folders(self, before: int | None) -> dict[int, list[str]]:
        versions = [
            version for version in self.versions() if before is None or version < before
        ]
        manifest = (
            json.loads(self._storage.read_text(self._listing_path(versions[-1])))
            if versions
            else {}
        )
        return {int(partition): dirs.split() for partition, dirs in manifest.items()}

    def partitions(self, before: int | None = None) -> set[int]:
        return set(self._folders(before))

    def partitions_of(self, df: DataFrame) -> set[int]:
        """Return the distinct table partitions that the rows of ``df`` belong to."""
        partitions = df.selectExpr(self.partition)
        return {
            row[0]
            for row in (partitions if df.isLocal() else partitions.distinct()).collect()
        }

    def read(
        self,
        spark: SparkSession,
        partitions: Collection[int] | None = None,
        before: int | None = None,
    ) -> DataFrame:
        """Read the given partitions (default: all) at the latest version, or the last one preceding ``before``."""
        paths = [
            f"{self.path}/{dir_name}/part={partition}"
            for partition, dirs in self._folders(before).items()
            if partitions is None or partition in partitions
            for dir_name in dirs
        ]
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else small_frame(spark, [], self.schema)
        )

    def commit(
        self, df: DataFrame, version: int, replacing: Collection[int] = ()
    ) -> None:
        """Overwrite the partitions present in ``df`` and clear any others listed in ``replacing``."""
        self._publish(df, version, replacing, appending=False)

    def append(
        self,
        df: DataFrame,
        version: int,
        compact: Callable[[DataFrame], DataFrame] = lambda existing: existing,
    ) -> None:
        """Append rows, rewriting any partition that has reached ``MAX_FOLDERS`` directories with ``compact``."""
        to_compact = {
            partition
            for partition, dirs in self._folders(None).items()
            if len(dirs) >= MAX_FOLDERS
        }
        if to_compact:
            compacted_df = compact(self.read(df.sparkSession, to_compact))
            df = compacted_df.unionByName(df.select(*compacted_df.columns))
        self._publish(df, version, to_compact, appending=True)

    def _publish(
        self, df: DataFrame, version: int, replacing: Collection[int], appending: bool
    ) -> None:
        latest_version = max(self.versions(), default=None)
        if latest_version == version:
            return
        if latest_version is not None and latest_version > version:
            raise ValueError(
                f"{self.path} is at version {latest_version} and cannot go back to {version}"
            )
        target = self._storage.unused_path(self.path, f"v{version}")
        df = df.select(*column_names(self.schema)).selectExpr(
            "*", f"{self.partition} AS part"
        )
        if self._rebalance:
            df = df.hint("rebalance", "part")
        df.write.partitionBy("part").parquet(target)
        active_dirs = {
            partition: dirs
            for partition, dirs in self._folders(None).items()
            if partition not in replacing
        }
        for name in self._storage.names(target):
            partition = int(name.removeprefix("part="))
            active_dirs[partition] = [
                *(active_dirs.get(partition, []) if appending else []),
                posixpath.basename(target),
            ]
        manifest = {
            partition: " ".join(dirs) for partition, dirs in active_dirs.items()
        }
        self._storage.publish_text(self._listing_path(version), json.dumps(manifest))

        referenced_paths = {
            f"{self.path}/{dir_name}"
            for dirs in active_dirs.values()
            for dir_name in dirs
        }
        self._recent_files.append({self._listing_path(version), *referenced_paths})
        if len(self._recent_files) == self._recent_files.maxlen:
            self._storage.discard_own(keep=set().union(*self._recent_files))

    def merge(
        self,
        changes: DataFrame,
        version: int,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Commit ``merge_fn(existing, changes)`` for the partitions affected by ``changes``.

        ``changes`` is evaluated twice, so it should be cached or cheap to recompute.
        """
        partitions = self.partitions_of(changes)
        if partitions:
            self.commit(
                merge_fn(self.read(changes.sparkSession, partitions, version), changes),
                version,
                partitions,
            )
