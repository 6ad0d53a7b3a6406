"""Hot-reload rules and IP ranges between batches of a running cleaning job."""

from __future__ import annotations

import json
import logging
import posixpath
from collections.abc import Collection, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from topicflow.operators.regions import RegionIndex
from topicflow.plans.compile import PlanSet, TopicConfig, compile_rule_plans
from topicflow.plans.rule_catalog import RULE_TABLES, RuleCatalog
from topicflow.session import run_concurrently
from topicflow.sources.tables import TABLE_SCHEMAS
from topicflow.storage import Storage

log = logging.getLogger(__name__)

RELEASED_TABLES = (*RULE_TABLES, "ip_ranges")


class Releases:
    """Stores immutable, versioned snapshots of the rule tables and IP ranges.

    Reading the live tables could expose a job to a partial update, so releases are published atomically.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = path.rstrip("/")
        self._storage = Storage(spark)

    def latest(self) -> int:
        """Return the latest release number, or 0 if none has been published."""
        manifests = self._storage.names(f"{self._path}/published")
        return max((int(name.removesuffix(".json")) for name in manifests), default=0)

    def _folders(self, release: int) -> dict[str, str]:
        return (
            json.loads(
                self._storage.read_text(f"{self._path}/published/{release}.json")
            )
            if release
            else {}
        )

    def publish(self, tables: Mapping[str, DataFrame]) -> int:
        """Publish a release that replaces the given tables and carries over the rest. Return its number."""
        previous_release = self.latest()
        output_paths = {
            name: self._storage.unused_path(self._path, name) for name in tables
        }
        manifest = self._folders(previous_release) | {
            name: posixpath.basename(path) for name, path in output_paths.items()
        }
        if missing := sorted(set(RELEASED_TABLES) - set(manifest)):
            raise ValueError(
                f"the first release needs every table, but lacks {', '.join(missing)}"
            )
        run_concurrently(
            self._spark,
            [
                partial(tables[name].write.parquet, path)
                for name, path in output_paths.items()
            ],
        )
        self._storage.publish_text(
            f"{self._path}/published/{previous_release + 1}.json", json.dumps(manifest)
        )
        return previous_release + 1

    def read(self, spark: SparkSession, release: int, name: str) -> DataFrame:
        return spark.read.schema(TABLE_SCHEMAS[name]).parquet(
            f"{self._path}/{self._folders(release)[name]}"
        )


class ReloadingPlanner:
    """Plans each batch of a cleaning job using the latest release.

    The release number is persisted under ``folder`` before the batch runs, so a retry uses the same release.
    If a release rejects a topic, that topic's records are quarantined rather than dropped.
    """

    refused: Mapping[str, str] = {}

    def __init__(
        self,
        spark: SparkSession,
        release_store: Releases,
        configs: Collection[TopicConfig],
        folder: str,
        strict: bool = False,
    ) -> None:
        if not release_store.latest():
            raise ValueError("no release has been published")
        self.topics = sorted(config.topic for config in configs)
        self.strict = strict
        self._releases = release_store
        self._configs = configs
        self._notes = f"{folder.rstrip('/')}/state/releases"
        self._storage = Storage(spark)
        self._planned: dict[int, PlanSet] = {}

    def release_of(self, batch_id: int) -> int:
        marker_path = f"{self._notes}/{batch_id}"
        if not self._storage.exists(marker_path):
            self._storage.publish_text(marker_path, str(self._releases.latest()))
            self._storage.discard_own(keep=[marker_path])
        return int(self._storage.read_text(marker_path))

    def for_batch(self, spark: SparkSession, batch_id: int) -> PlanSet:
        release = self.release_of(batch_id)
        if release not in self._planned:
            read_table = partial(self._releases.read, spark, release)
            regions = RegionIndex.build(read_table("ip_ranges"))
            plans = compile_rule_plans(
                spark, self._configs, RuleCatalog(read_table), regions, self.strict
            )
            log.info("release %d applies from batch %d", release, batch_id)
            for topic, reason in plans.refused.items():
                log.error("release %d refuses topic %s: %s", release, topic, reason)
            self._planned = {release: plans}
        return self._planned[release].for_batch(spark, batch_id)
