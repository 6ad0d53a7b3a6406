"""A partitioned batch table that supports small-file compaction while its stream is running."""

from __future__ import annotations

from posixpath import dirname
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topicflow.operators.lookups import skew_safe_join
from topicflow.session import column_names, reliable_checkpoint, small_frame
from topicflow.sinks.batch_table import BatchTable
from topicflow.storage import Storage

TARGET_FILE_BYTES = 128 * 2**20


class CompactedTable:
    """A table that compacts each partition's batches up to n into ``batch_id=-(n + 1)``, making the originals obsolete.

    A compacted directory is published by a single rename, and ``read`` skips obsolete directories. Neither a
    crash nor a replay of a compacted batch can lose or duplicate rows; later batches are appended as usual.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        partition_cols: tuple[str, ...],
    ) -> None:
        self._spark = spark
        self._batches = BatchTable(path, schema, partition_cols)
        self._storage = Storage(spark)
        self._is_new = not self._storage.exists(path)
        self._own_batches: set[int] = set()
        self._own_merges: set[str] = set()

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> CompactedTable:
        """Open an existing table, inferring its schema and partition columns from its files."""
        df = spark.read.parquet(path).drop("batch_id")
        data_cols = spark.read.parquet(unquote(df.inputFiles()[0])).columns
        return cls(
            spark,
            path,
            df.schema.toDDL(),
            tuple(name for name in df.columns if name not in data_cols),
        )

    def write(self, df: DataFrame, batch_id: int) -> None:
        self._batches.write(df, batch_id)
        self._own_batches.add(batch_id)

    def read(self, spark: SparkSession) -> DataFrame:
        df = self._batches.read(spark)
        if not any("/batch_id=-" in file_path for file_path in df.inputFiles()):
            return df
        return self._read_folders(self.folders().filter("NOT is_obsolete"))

    def folders(self) -> DataFrame:
        """List each batch ``folder`` and its partition, ``n_files``, ``n_bytes``, ``last_batch``, ``is_obsolete``."""
        partition_cols = self._batches.split_by
        file_schema = (
            "path string, modificationTime timestamp, length bigint, content binary"
        )
        partition_schema = (
            self._batches.read(self._spark)
            .select(*partition_cols, "batch_id")
            .schema.toDDL()
        )
        if self._storage.names(self._batches.path):
            files = self._spark.read.load(
                self._batches.path, "binaryFile", f"{file_schema}, {partition_schema}"
            )
        else:
            files = small_frame(self._spark, [], f"{file_schema}, {partition_schema}")
        latest_compaction_id = (
            f"least(0, min(batch_id) OVER (PARTITION BY {', '.join(partition_cols)}))"
        )
        return (
            files.groupBy(
                *partition_cols,
                "batch_id",
                F.expr("regexp_replace(path, '/[^/]*$', '') AS folder"),
            )
            .agg(F.expr("count(*) AS n_files"), F.expr("sum(length) AS n_bytes"))
            .selectExpr(
                "*",
                "greatest(batch_id, -batch_id - 1) AS last_batch",
                f"{latest_compaction_id} AS merge_id",
            )
            .selectExpr(
                "* EXCEPT (merge_id)",
                "batch_id != merge_id AND last_batch < -merge_id AS is_obsolete",
            )
        )

    def compact(self, target_bytes: int = TARGET_FILE_BYTES) -> list[str]:
        """Compact partitions with too many files for their size and return the remaining obsolete directories.

        Obsolete directories known to have been written by this instance are deleted. The library never
        deletes another run's output, so the rest are left to expire under the storage lifecycle policy.
        """
        partition_cols = self._batches.split_by
        partition_window = f"OVER (PARTITION BY {', '.join(partition_cols)})"
        dirs_to_compact = reliable_checkpoint(
            self.folders()
            .filter("NOT is_obsolete")
            .selectExpr(
                *partition_cols,
                "folder",
                f"-max(last_batch) {partition_window} - 1 AS batch_id",
                f"greatest(1, bigint(round(sum(n_bytes) {partition_window} / {target_bytes}))) AS _n_wanted",
                f"IF(max(batch_id) {partition_window} >= 0, sum(n_files) {partition_window}, 0) AS _n_mergeable",
            )
            .filter("_n_mergeable > _n_wanted"),
            eager=True,
        )
        if not dirs_to_compact.isEmpty():
            targets = dirs_to_compact.select(
                *partition_cols, "batch_id", "_n_wanted"
            ).distinct()
            # Number output files across all partitions so that each gets its own task, regardless of table size.
            (n_files,) = targets.agg(F.sum("_n_wanted")).first()
            first_file_expr = f"sum(_n_wanted) OVER (ORDER BY {', '.join(partition_cols)}) - _n_wanted AS _first_file"
            targets = targets.selectExpr("*", first_file_expr)
            df = skew_safe_join(
                self._read_folders(dirs_to_compact).drop("batch_id"),
                targets,
                partition_cols,
            )
            bucketed_df = df.selectExpr(
                "*", "int(_first_file + pmod(xxhash64(*), _n_wanted)) AS _file_no"
            )
            self._batches.write_numbered(
                bucketed_df.repartitionById(n_files, "_file_no")
            )
            self._own_merges |= {
                f"{dirname(row.folder)}/batch_id={row.batch_id}"
                for row in dirs_to_compact.collect()
            }
        remaining_dirs = []
        for row in self.folders().filter("is_obsolete").collect():
            if (
                self._is_new
                and row.batch_id in self._own_batches
                or row.folder in self._own_merges
            ):
                self._storage.remove(row.folder)
            else:
                remaining_dirs.append(row.folder)
        return sorted(remaining_dirs)

    def _read_folders(self, dirs_df: DataFrame) -> DataFrame:
        schema = f"{self._batches.schema}, batch_id bigint"
        reader = self._spark.read.schema(schema).option("basePath", self._batches.path)
        return reader.parquet(
            *(row.folder for row in dirs_df.select("folder").collect())
        ).select(*column_names(schema))
