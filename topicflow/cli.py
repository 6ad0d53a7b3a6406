"""Clean, enrich, monitor and analyse topics of JSON records."""

from __future__ import annotations

import argparse
import importlib
import inspect
import logging
import pkgutil
import signal
import sys
from collections.abc import Callable, Sequence
from datetime import date
from pathlib import Path

from pyspark.logger import PySparkLogger
from pyspark.sql import DataFrame, SparkSession

from topicflow import jobs, models, reports
from topicflow.job_file import BadJobFile, JobFile
from topicflow.jobs.addresses import publish_ranges
from topicflow.jobs.history import DailyBackfill, RecoverableTable
from topicflow.jobs.requeue import requeue
from topicflow.plans.compile import TopicConfig, read_configs
from topicflow.plans.known_topics import SCHEMAS, TRACKING
from topicflow.plans.schema import TopicSchema
from topicflow.plans.user_sql import Refusal
from topicflow.reports.enrichment import query_events
from topicflow.session import build_session
from topicflow.sinks.compacted_table import TARGET_FILE_BYTES, CompactedTable
from topicflow.sources.address_file import read_address_lines
from topicflow.sources.records import read_records
from topicflow.sources.tables import load_regions, read_table
from topicflow.streaming.reload import RELEASED_TABLES, Releases


class UsageError(ValueError):
    """The command line names something that does not exist."""


def get_builtin_runs() -> dict[str, Callable[..., DataFrame]]:
    """The jobs, reports and models that need only a session and the tables' folder, by name."""
    runs = {}
    for package in (jobs, reports, models):
        for entry in pkgutil.iter_modules(package.__path__, f"{package.__name__}."):
            for name, function in inspect.getmembers(
                importlib.import_module(entry.name), inspect.isfunction
            ):
                is_own = function.__module__ == entry.name and not name.startswith("_")
                if is_own and list(inspect.signature(function).parameters)[:2] == [
                    "spark",
                    "data_dir",
                ]:
                    runs[name] = function
    return runs


def _stream(arguments: argparse.Namespace) -> None:
    """Run the streaming job that a job file describes, resuming from its saved progress."""
    settings = JobFile.parse(arguments.job_file.read_text(encoding="utf-8"))
    job = settings.build(build_session())
    if arguments.once:
        job.catch_up()
    else:
        signal.signal(signal.SIGTERM, signal.default_int_handler)
        job.run(settings.interval_seconds)


def _list(_: argparse.Namespace) -> None:
    """Name the jobs, reports and models that the command run knows."""
    for name, function in get_builtin_runs().items():
        print(f"{name}: {inspect.getdoc(function).splitlines()[0]}")


def _run(arguments: argparse.Namespace) -> None:
    """Run one job, report or model on the stored tables."""
    function = get_builtin_runs().get(arguments.name)
    if function is None:
        raise UsageError(
            f"there is no run {arguments.name}; the command list names them"
        )
    defaults = {
        name: parameter.default
        for name, parameter in inspect.signature(function).parameters.items()
    }
    chosen = {}
    for name, _, text in (setting.partition("=") for setting in arguments.set):
        if name not in list(defaults)[2:]:
            raise UsageError(f"{arguments.name} has no parameter {name}")
        chosen[name] = {date: date.fromisoformat, int: int}.get(
            type(defaults[name]), str
        )(text)
    _write_or_show(
        function(build_session(), arguments.data, **chosen), arguments.output
    )


def _sql(arguments: argparse.Namespace) -> None:
    """Run a query, which may call the named functions, on the event table as tbl_filtered_data."""
    _write_or_show(
        query_events(build_session(), arguments.data, arguments.text), arguments.output
    )


def _backfill(arguments: argparse.Namespace) -> None:
    """Decode a range of log days of one topic into a table, replacing those days only."""
    spark = build_session()
    table = DailyBackfill(spark, arguments.folder, _schema(arguments))
    table.run(_records(spark, arguments), arguments.first_day, arguments.last_day)


def _recover(arguments: argparse.Namespace) -> None:
    """Decode one topic into a table, and merge in the quarantined records with their bad fields as nulls."""
    spark = build_session()
    table = RecoverableTable(spark, arguments.folder, _schema(arguments))
    table.load(_records(spark, arguments))
    table.replay()


def _addresses(arguments: argparse.Namespace) -> None:
    """Check a release of the address file, and write its safe ranges and its rejected lines."""
    lines = read_address_lines(build_session(), arguments.address_file)
    publish_ranges(lines, arguments.folder).groupBy("status").count().orderBy(
        "status"
    ).show()


def _release(arguments: argparse.Namespace) -> None:
    """Publish rule tables and address ranges for running jobs to pick up."""
    spark = build_session()
    tables = {
        name: read_table(spark, arguments.data, name)
        for name in arguments.table or RELEASED_TABLES
    }
    print(f"published release {Releases(spark, arguments.folder).publish(tables)}")


def _requeue(arguments: argparse.Namespace) -> None:
    """Feed a job's quarantine through mended settings; what stays broken goes to the quarantine in the new folder."""
    spark = build_session()
    configs = read_configs(read_table(spark, arguments.data, arguments.settings))
    requeue(
        spark,
        arguments.quarantine,
        arguments.folder,
        configs,
        load_regions(spark, arguments.data),
    )


def _compact(arguments: argparse.Namespace) -> None:
    """Merge the small files of a landed table, and name the folders that this makes obsolete."""
    for folder in CompactedTable.existing(build_session(), arguments.table).compact(
        arguments.target_bytes
    ):
        print(folder)


def _schema(arguments: argparse.Namespace) -> TopicSchema:
    declared = (
        arguments.schema.read_text(encoding="utf-8")
        if arguments.schema
        else SCHEMAS.get(arguments.topic)
    )
    return TopicConfig(arguments.topic, schema=declared).usable_schema()


def _records(spark: SparkSession, arguments: argparse.Namespace) -> DataFrame:
    return read_records(spark, arguments.data, arguments.topic)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=60)


def _build_parser() -> argparse.ArgumentParser:
    data, output, folder, topic = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    data.add_argument("--data", required=True, help="the folder of the stored tables")
    output.add_argument(
        "--output",
        help="a new folder for the result; without it the first rows are shown",
    )
    folder.add_argument("--folder", required=True, help="the folder to write to")
    topic.add_argument("--topic", default=TRACKING)
    topic.add_argument(
        "--schema",
        type=Path,
        help="a file with the declared schema; the main topics need none",
    )

    parser = argparse.ArgumentParser(prog="topicflow", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="command")

    def command(
        action: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        added = commands.add_parser(
            name, parents=shared, help=action.__doc__, description=action.__doc__
        )
        added.set_defaults(action=action)
        return added

    stream = command(_stream)
    stream.add_argument("job_file", type=Path)
    stream.add_argument(
        "--once", action="store_true", help="process what has arrived, then stop"
    )
    command(_list)
    run = command(_run, data, output)
    run.add_argument("name")
    run.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="a parameter of the run",
    )
    command(_sql, data, output).add_argument("text")
    backfill = command(_backfill, data, folder, topic)
    backfill.add_argument("--first-day", type=date.fromisoformat, default=date.min)
    backfill.add_argument("--last-day", type=date.fromisoformat, default=date.max)
    command(_recover, data, folder, topic)
    command(_addresses, folder).add_argument(
        "address_file", help="a file, a folder or a pattern"
    )
    mended = command(_requeue, data, folder)
    mended.add_argument("quarantine")
    mended.add_argument(
        "--settings",
        choices=["topic_configs", "topic_configs_next"],
        default="topic_configs_next",
    )
    compact = command(_compact)
    compact.add_argument("table")
    compact.add_argument("--target-bytes", type=int, default=TARGET_FILE_BYTES)
    release = command(_release, data, folder)
    release.add_argument(
        "--table",
        action="append",
        choices=RELEASED_TABLES,
        help="publish only this table",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    arguments = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("topicflow").setLevel(logging.INFO)
    # A refused topic is reported in one line; PySpark would add a stack trace for each.
    PySparkLogger.getLogger("SQLQueryContextLogger").disabled = True
    try:
        arguments.action(arguments)
    except (BadJobFile, Refusal, UsageError) as error:
        sys.exit(f"topicflow: {error}")
