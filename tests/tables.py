"""Helpers for loading Parquet tables as Python rows and DuckDB views, and for comparing query results."""

import os
from bisect import bisect_right
from collections import Counter, namedtuple
from contextlib import redirect_stdout
from datetime import datetime, timezone
from functools import cache, cached_property
from io import StringIO
from itertools import count
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests import plain
from topicflow.sources.records import FolderSource
from topicflow.sources.tables import NEXT_RELEASE_SUFFIX, TABLE_SCHEMAS


class Tables:
    def __init__(self, folder):
        self.folder = str(folder)
        self.rows = cache(self._rows)
        self.decoded = cache(self._decoded)
        self._database = duckdb.connect()
        for name in TABLE_SCHEMAS:
            self._database.read_parquet(f"{self.folder}/{name}.parquet").create_view(
                name
            )

    def _rows(self, name):
        table = pq.read_table(f"{self.folder}/{name}.parquet")
        row_cls = namedtuple("Row", table.column_names)
        return [row_cls(**values) for values in table.to_pylist()]

    def sql(self, statement):
        return self._database.execute(statement).fetchall()

    def columns_of(self, statement):
        return self._database.sql(statement).columns

    @cached_property
    def _ranges(self):
        return sorted(self.rows("ip_ranges"))

    def region(self, ip):
        ip_long = plain.ip_to_long(ip)
        index = (
            bisect_right(self._ranges, ip_long, key=lambda ip_range: ip_range.lo)
            if ip_long is not None
            else 0
        )
        if index and ip_long <= self._ranges[index - 1].hi:
            return tuple(self._ranges[index - 1][2:])
        return ("unknown",) * 3

    def records(self, topic):
        return [
            record for record in self.rows("topic_records") if record.topic == topic
        ]

    @cached_property
    def schemas(self):
        """Parsed schemas by configured topic, excluding empty or invalid ones."""
        parsed = {
            config.topic: plain.as_object(config.schema_json)
            for config in self.rows("topic_configs")
        }
        return {topic: schema for topic, schema in parsed.items() if schema}

    def _decoded(self, topic, schema_json=None):
        """Return (record, column values) for each record that decodes, using the topic's known schema by default."""
        schema = (
            plain.as_object(schema_json) if schema_json else plain.KNOWN_SCHEMAS[topic]
        )
        outcomes = (
            (record, plain.decode(record.payload, schema))
            for record in self.records(topic)
        )
        return [
            (record, outcome.values)
            for record, outcome in outcomes
            if outcome.reason is None
        ]

    def timed(self, topic):
        """Return (record, column values, time in ms) for each decoded record with a valid timestamp."""
        timestamped = (
            (record, values, plain.time_ms(values["server_time"]))
            for record, values in self.decoded(topic)
        )
        return [entry for entry in timestamped if entry[2] is not None]

    @cached_property
    def events(self):
        return sorted(set(self.rows("track_events")), key=lambda event: event.record_id)

    @cached_property
    def device_events(self):
        """(time in ms, event) pairs for events with a device ID and a valid timestamp, sorted by time and record ID."""
        timestamped = (
            (plain.time_ms(event.server_time), event)
            for event in self.events
            if event.clt
        )
        return sorted(
            (pair for pair in timestamped if pair[0] is not None),
            key=lambda pair: (pair[0], pair[1].record_id),
        )


def next_release(tables, folder, *table_names):
    """Symlink the tables into ``folder``, using the next-release version of those in ``table_names``."""
    for name in TABLE_SCHEMAS:
        source = name + NEXT_RELEASE_SUFFIX if name in table_names else name
        (Path(folder) / f"{name}.parquet").symlink_to(
            f"{tables.folder}/{source}.parquet"
        )
    return Tables(folder)


def arrow_table(name, rows):
    """Build an Arrow table with the named table's schema from tuples or dicts. Dicts may omit columns."""
    schema = to_arrow_schema(
        StructType.fromDDL(TABLE_SCHEMAS[name.removesuffix(NEXT_RELEASE_SUFFIX)])
    )
    return pa.Table.from_pylist(
        [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ],
        schema,
    )


def write_table(folder, name, rows):
    Path(folder).mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(name, rows), f"{folder}/{name}.parquet")


def create_table_df(spark, name, rows):
    return spark.createDataFrame(arrow_table(name, rows))


def make_topic_records(
    topic, payloads, first_offset=0, logged_at=datetime(2025, 1, 1, tzinfo=timezone.utc)
):
    """Build ``topic_records`` rows with consecutive offsets in a single partition."""
    return [
        (topic, 0, offset, logged_at, None, payload)
        for offset, payload in enumerate(payloads, first_offset)
    ]


class FileStreamInput:
    """A streaming input directory where each delivered file is read as a separate micro-batch."""

    def __init__(self, folder):
        self.folder = Path(folder)
        self.folder.mkdir()
        self.source = FolderSource(str(folder), files_per_batch=1)
        self._numbers = count(1)

    def deliver(self, records):
        file_number = next(self._numbers)
        temp_path = self.folder / f"_{file_number}"
        pq.write_table(arrow_table("topic_records", records), temp_path)
        os.utime(temp_path, (file_number, file_number))
        temp_path.rename(self.folder / f"{file_number}.parquet")


def get_physical_plan(df):
    """Return the formatted physical plan printed by ``explain``."""
    with redirect_stdout(StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def collect_rows(df):
    table = df.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def _normalize_value(value, respell_json):
    if isinstance(value, float):
        return float(f"{value:.9g}")
    if respell_json and isinstance(value, str) and value.startswith(("{", "[")):
        return plain.canonicalize_json(value)
    return value


def assert_rows(df, expected, respell_json=False):
    """Assert that ``df`` has exactly the expected rows, in any order. ``respell_json`` canonicalizes JSON first."""
    actual, expected = (
        Counter(
            tuple(_normalize_value(value, respell_json) for value in row)
            for row in rows
        )
        for rows in (collect_rows(df), expected)
    )
    assert expected, "the input gives this check nothing to compare"
    unexpected = list((actual - expected).items())
    missing = list((expected - actual).items())
    assert (
        not unexpected and not missing
    ), f"{len(unexpected)} unexpected, such as {unexpected[:3]}; {len(missing)} missing, such as {missing[:3]}"
