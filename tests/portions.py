"""Helpers for writing a synthetic single-file topic log and checking how many records each task caches."""

import json
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.tables import FileStreamInput, arrow_table, make_topic_records
from topicflow.plans.known_topics import TRACKING
from topicflow.sources import portions

N_RECORDS = 6000
PAYLOAD = json.dumps(
    {"clt": "d1", "act": "view", "ip": "1.0.0.1", "server_time": 1_735_689_600_000}
)


def write_single_file_log(
    tables, folder, payload=PAYLOAD, total=N_RECORDS, **write_options
):
    """Write the topic log as one large file in ``folder``, symlink the other tables, and return the log."""
    for table_path in Path(tables.folder).glob("*.parquet"):
        if table_path.stem != "topic_records":
            (folder / table_path.name).symlink_to(table_path)
    log = FileStreamInput(folder / "topic_records.parquet")
    records = arrow_table(
        "topic_records", make_topic_records(TRACKING, [payload] * total)
    )
    pq.write_table(records, log.folder / "large.parquet", **write_options)
    return log


def write_skewed_tables(spark, tables, folder, payload=PAYLOAD, **write_options):
    """Write tables whose log has one large file and enough tiny files to avoid being treated as a small input."""
    log = write_single_file_log(tables, folder, payload, **write_options)
    for offset in range(spark.sparkContext.defaultParallelism):
        log.deliver(make_topic_records("unread", ["{}"], offset))
    return str(folder)


@contextmanager
def tasks_holding_at_most(spark, n_records, total=N_RECORDS):
    """Assert that the block caches all ``total`` records of the large file, with at most ``n_records`` per task."""
    dataframe_cls = type(spark.range(0))
    partition_sizes = []
    original_persist = dataframe_cls.persist

    def persist_spy(df):
        original_persist(df)
        if "payload" in df.columns:
            partition_sizes.append(
                [n for _, n in df.groupBy(F.spark_partition_id()).count().collect()]
            )
        return df

    with patch.object(dataframe_cls, "persist", persist_spy):
        yield
    assert max(map(sum, partition_sizes)) == total
    assert max(n for sizes in partition_sizes for n in sizes) <= n_records


def assert_splits_large_row_group(spark, run, tables, folder):
    data_dir = write_skewed_tables(spark, tables, folder)
    max_task_records = N_RECORDS // 2
    with patch.object(
        portions, "MAX_TASK_BYTES", max_task_records * len(PAYLOAD)
    ), tasks_holding_at_most(spark, max_task_records):
        run(spark, data_dir)


def assert_accounts_for_parse_overhead(spark, run, tables, folder):
    """Assert that a log is split when it fits in one task as stored, but not after its short payloads are parsed."""
    data_dir = write_skewed_tables(spark, tables, folder, '{"clt":"d1"}')
    with patch.object(
        portions, "MAX_TASK_BYTES", 100 * N_RECORDS
    ), tasks_holding_at_most(spark, N_RECORDS // 2):
        run(spark, data_dir)


@contextmanager
def three_tasks_per_core(spark, tables, folder):
    """Set up a single-file log that needs three tasks per core, each too large for low-volume topic coalescing.

    Yields (half the per-core record count, total record count).
    """
    n_cores = spark.sparkContext.defaultParallelism
    total = n_cores * N_RECORDS
    log = write_single_file_log(tables, folder, total=total)
    bytes_per_task = (log.folder / "large.parquet").stat().st_size // (3 * n_cores) + 1
    with patch("topicflow.sources.tables.STORED_BYTES_PER_TASK", bytes_per_task):
        yield total // (2 * n_cores), total
