"""TOML configuration for a single streaming job. See ``examples`` for a job file for each use case."""

from __future__ import annotations

import os
import tomllib
from collections.abc import Mapping
from dataclasses import dataclass, field, replace
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from topicflow.operators.regions import RegionIndex
from topicflow.plans.compile import (
    TopicConfig,
    read_configs,
    compile_rule_plans,
    compile_schemaless_plans,
    compile_sql_plans,
)
from topicflow.plans.known_topics import SCHEMAS
from topicflow.plans.rule_catalog import RuleCatalog
from topicflow.session import reliable_checkpoint
from topicflow.sinks.messages import BrokerSink
from topicflow.sinks.monitor import DatabaseMonitor
from topicflow.sources.address_file import accepted_ranges, read_address_lines
from topicflow.sources.database import Database
from topicflow.sources.feeds import Feed
from topicflow.sources.records import (
    KafkaSource,
    FolderSource,
    RecordSource,
    WindowedReplaySource,
)
from topicflow.sources.tables import TABLE_SCHEMAS
from topicflow.streaming.cleaning import CleaningJob, Planner
from topicflow.streaming.job import BATCH_INTERVAL_SECONDS, StreamJob
from topicflow.streaming.landing import HourlyPartitionWriter
from topicflow.streaming.lateness import LateRecordSplitter
from topicflow.streaming.push_opens import PushOpenMatcher
from topicflow.streaming.reload import Releases, ReloadingPlanner
from topicflow.streaming.resends import ResendFilter
from topicflow.streaming.sessions import IncrementalSessionizer
from topicflow.streaming.windows import MalformedRateMonitor, RegionTrafficJob

CLEANING_MODES = ("sql", "batch_sql", "rules", "schemaless")
STATEFUL_MODES = {
    "resends": ResendFilter,
    "lateness": LateRecordSplitter,
    "sessions": IncrementalSessionizer,
    "push_opens": PushOpenMatcher,
    "broken_share": MalformedRateMonitor,
}
REGIONAL_MODES = {"landing": HourlyPartitionWriter, "region_traffic": RegionTrafficJob}


class BadJobFile(ValueError):
    """Raised when a job file is malformed, is incomplete or contains an unknown setting."""


@dataclass(frozen=True)
class JobFile:
    """Configuration for a streaming job.

    Attributes:
        mode: the job to run, from ``CLEANING_MODES``, ``STATEFUL_MODES`` or ``REGIONAL_MODES``.
        folder: the directory for the job's checkpoints, state and output.
        source: arguments for a ``KafkaSource``, a ``FolderSource`` if ``path`` is set, or a
            ``WindowedReplaySource`` if ``span_ms`` is also set.
        interval_seconds: the trigger interval, from the start of one batch to the next.
        ranges: a Parquet table of IP ranges, read at startup.
        address_file: an alternative to ``ranges``; a text release (file, directory or glob) whose valid lines are used.
        topics: the ``output_topic``, ``schema`` and ``sql_text`` of each topic to clean, as required by
            the mode. The four main topics have built-in schemas.
        topic_table: a Parquet table with the same settings for additional topics.
        rules: the directory containing the rule tables.
        releases: an alternative to ``rules`` and ``ranges``; a directory of releases that are hot-reloaded.
        database: arguments for a ``Database``, which stores flow counts and supplies the rules unless a directory does.
        counts_so_far: a Parquet table of flow counts to resume from.
        sink: arguments for a ``BrokerSink``. If omitted, messages are written to ``<folder>/messages``.
        strict_sql: whether SQL and filters fail on an invalid cast or division by zero instead of returning null.
        feeds: for a stateful job, the ``topic``, ``schema`` and ``columns`` of its ``events`` or ``pushes``
            ``Feed``, when not reading the main topics.
        tuning: additional arguments for a stateful job, such as ``period_ms`` or ``state_partitions``.
    """

    mode: str
    folder: str
    source: Mapping[str, Any] = field(repr=False)
    interval_seconds: float = BATCH_INTERVAL_SECONDS
    ranges: str | None = None
    address_file: str | None = None
    topics: Mapping[str, Mapping[str, str]] = field(default_factory=dict)
    topic_table: str | None = None
    rules: str | None = None
    releases: str | None = None
    database: Mapping[str, Any] | None = field(default=None, repr=False)
    counts_so_far: str | None = None
    sink: Mapping[str, Any] | None = field(default=None, repr=False)
    strict_sql: bool = False
    feeds: Mapping[str, Mapping[str, Any]] = field(default_factory=dict)
    tuning: Mapping[str, Any] = field(default_factory=dict)

    @classmethod
    def parse(cls, text: str) -> JobFile:
        try:
            settings = _build_from_config(cls, tomllib.loads(text))
        except tomllib.TOMLDecodeError as error:
            raise BadJobFile(f"not TOML: {error}") from error
        modes = [*CLEANING_MODES, *STATEFUL_MODES, *REGIONAL_MODES]
        if settings.mode not in modes:
            raise BadJobFile(f"mode must be one of {', '.join(modes)}")
        return settings

    def record_source(self) -> RecordSource:
        if "span_ms" in self.source:
            return _build_from_config(WindowedReplaySource, self.source)
        return _build_from_config(
            FolderSource if "path" in self.source else KafkaSource, self.source
        )

    def build(self, spark: SparkSession) -> StreamJob:
        """Load the rules and IP ranges, and build the job without starting it."""
        common_args = spark, self.record_source(), self.folder
        options = {
            **self.tuning,
            **{
                feed_name: _feed(settings) for feed_name, settings in self.feeds.items()
            },
        }
        if self.mode in STATEFUL_MODES:
            return STATEFUL_MODES[self.mode](*common_args, **options)
        if self.mode in REGIONAL_MODES:
            return REGIONAL_MODES[self.mode](
                *common_args, self._required_regions(spark), **options
            )

        database = (
            _build_from_config(Database, self.database) if self.database else None
        )
        sink = _build_from_config(BrokerSink, self.sink) if self.sink else None
        planner = self._planner(spark, database)
        monitor = (
            DatabaseMonitor(spark, f"{self.folder}/monitor", database, planner.topics)
            if database
            else None
        )
        job = CleaningJob(*common_args, planner, sink, monitor)
        if self.counts_so_far:
            job.monitor.continue_from(_read(spark, "flow_monitor", self.counts_so_far))
        return job

    def _planner(self, spark: SparkSession, database: Database | None) -> Planner:
        configs = self._topic_configs(spark)
        if self.mode == "schemaless":
            return compile_schemaless_plans(
                spark, configs, self._required_regions(spark)
            )
        if self.mode != "rules":
            return compile_sql_plans(
                spark,
                configs,
                self._regions(spark),
                self.mode == "sql",
                self.strict_sql,
            )
        if self.releases:
            return ReloadingPlanner(
                spark,
                Releases(spark, self.releases),
                configs,
                self.folder,
                self.strict_sql,
            )
        if not self.rules and not database:
            raise BadJobFile("mode rules needs rules, releases or a database")
        catalog = (
            RuleCatalog.stored(spark, self.rules)
            if self.rules
            else RuleCatalog(partial(database.read, spark))
        )
        return compile_rule_plans(
            spark, configs, catalog, self._regions(spark), self.strict_sql
        )

    def _topic_configs(self, spark: SparkSession) -> list[TopicConfig]:
        stored_configs = (
            read_configs(_read(spark, "topic_configs", self.topic_table))
            if self.topic_table
            else []
        )
        configs = [
            config for config in stored_configs if config.topic not in self.topics
        ]
        for topic, settings in self.topics.items():
            configs.append(
                _build_from_config(
                    TopicConfig,
                    {"topic": topic, "schema": SCHEMAS.get(topic), **settings},
                )
            )
        if not configs:
            raise BadJobFile(f"mode {self.mode} needs topics or a topic_table")
        return configs

    def _regions(self, spark: SparkSession) -> RegionIndex | None:
        if self.ranges:
            return RegionIndex.build(
                reliable_checkpoint(_read(spark, "ip_ranges", self.ranges))
            )
        if self.address_file:
            return RegionIndex.build(
                reliable_checkpoint(
                    accepted_ranges(read_address_lines(spark, self.address_file))
                )
            )
        return None

    def _required_regions(self, spark: SparkSession) -> RegionIndex:
        regions = self._regions(spark)
        if regions is None:
            raise BadJobFile(f"mode {self.mode} needs ranges or an address_file")
        return regions


def _read(spark: SparkSession, table_name: str, path: str) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS[table_name]).parquet(path)


def _feed(settings: Mapping[str, Any]) -> Feed:
    feed = _build_from_config(Feed, settings)
    return replace(
        feed, schema=TopicConfig(feed.topic, schema=feed.schema).usable_schema()
    )


def _build_from_config(target_cls: type, settings: Mapping[str, Any]) -> Any:
    """Instantiate a class from its config section, expanding $NAME environment variables in ``options``."""
    kwargs = dict(settings)
    if "options" in kwargs:
        kwargs["options"] = {
            name: os.path.expandvars(str(value))
            for name, value in settings["options"].items()
        }
    try:
        return target_cls(**kwargs)
    except TypeError as error:
        raise BadJobFile(str(error).replace(".__init__()", "")) from error
