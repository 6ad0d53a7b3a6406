"""A Parquet table partitioned by log day that supports overwriting a date range."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import column_names, small_frame
from topicflow.sinks.batch_table import read_parquet_or_empty
from topicflow.storage import Storage

_MIN_ROWS_PER_FILE = 10_000


@dataclass(frozen=True)
class DailyTable:
    """A table stored under ``<path>/log_day=<date>``."""

    path: str
    schema: str

    def replace_days(self, df: DataFrame, first_day: date, last_day: date) -> None:
        """Overwrite an inclusive date range with ``df``, which should be cached.

        Logs are mostly time-ordered, so rows are shuffled only if the write would produce small files.
        """
        spark = df.sparkSession
        files = df.groupBy("log_day", F.spark_partition_id()).count()
        stats = (
            files.groupBy("log_day")
            .agg(F.expr("sum(count) AS n_rows"), F.expr("count(*) AS n_files"))
            .collect()
        )
        days_with_data = {row.log_day for row in stats}
        df = df.select(*column_names(self.schema))
        if sum(row.n_rows for row in stats) < _MIN_ROWS_PER_FILE * sum(
            row.n_files for row in stats
        ):
            df = df.hint("rebalance", "log_day")
        writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
        writer.partitionBy("log_day").parquet(self.path)

        # Dynamic overwrite skips days that no longer have rows (e.g. quarantined records were fixed), so clear them.
        empty_df = small_frame(spark, [], self.schema).drop("log_day")
        for partition_dir in Storage(spark).names(self.path):
            day = date.fromisoformat(partition_dir.removeprefix("log_day="))
            if first_day <= day <= last_day and day not in days_with_data:
                empty_df.write.mode("overwrite").parquet(f"{self.path}/{partition_dir}")

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet_or_empty(spark, self.path, self.schema)
