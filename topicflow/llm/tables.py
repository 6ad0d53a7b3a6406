"""Reader for the corpus tables, each stored as a Parquet file or directory at ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from topicflow.sources.tables import table_path

_SMALL_BYTES_PER_CORE = 16 * 2**20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings``.

    Small tables with too few files to use all cores are repartitioned; other tables are not shuffled.
    """
    df = spark.read.parquet(table_path(data_dir, name))
    n_cores = spark.sparkContext.defaultParallelism
    size_bytes = int(str(df._jdf.queryExecution().analyzed().stats().sizeInBytes()))
    is_small = (
        size_bytes < n_cores * _SMALL_BYTES_PER_CORE
        and 2 * len(df.inputFiles()) <= n_cores
    )
    return df.repartition(n_cores) if is_small else df
