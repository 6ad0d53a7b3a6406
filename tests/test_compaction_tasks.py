"""Tests that the work per compaction task scales with file size rather than table size."""

from pathlib import Path

from tests.tables import assert_rows
from topicflow.session import configured
from topicflow.sinks.compacted_table import CompactedTable


def test_each_compacted_file_is_written_by_a_separate_task(spark, folder):
    table = CompactedTable(spark, folder, "id bigint, hour bigint", ("hour",))
    for batch_id in range(2):
        table.write(
            spark.range(batch_id, 60, 2).selectExpr("id", "nullif(id % 5, 0) AS hour"),
            batch_id,
        )
    with configured(spark, {"spark.sql.shuffle.partitions": "1"}):
        table.compact()
    task_ids = [
        path.name.split("-")[1] for path in Path(folder).rglob("part-*.parquet")
    ]
    assert len(task_ids) == len(set(task_ids)) == 5
    assert_rows(
        table.read(spark).select("id", "hour"), [(n, n % 5 or None) for n in range(60)]
    )
