"""A Parquet table partitioned by micro-batch ID."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.session import column_names, small_frame
from topicflow.storage import Storage


def read_parquet_or_empty(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a Parquet table, or return an empty DataFrame if nothing has been written to the path yet."""
    if not Storage(spark).names(path):
        return small_frame(spark, [], schema)
    return spark.read.schema(schema).parquet(path).select(*column_names(schema))


@dataclass(frozen=True)
class BatchTable:
    """A table stored under ``<path>/<split_by...>/batch_id=<n>``. A replayed batch overwrites its previous attempt."""

    path: str
    schema: str
    split_by: tuple[str, ...] = ()

    def write(self, df: DataFrame, batch_id: int) -> None:
        if self.split_by:
            self.write_numbered(
                df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            )
        else:
            df.select(*column_names(self.schema)).write.mode("overwrite").parquet(
                f"{self.path}/batch_id={batch_id}"
            )

    def write_numbered(self, df: DataFrame) -> None:
        """Dynamically overwrite the partitions identified by the ``split_by`` and ``batch_id`` columns of ``df``."""
        (
            df.select(*column_names(self.schema), "batch_id")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(*self.split_by, "batch_id")
            .parquet(self.path)
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return read_parquet_or_empty(
            spark, self.path, f"{self.schema}, batch_id bigint"
        )
