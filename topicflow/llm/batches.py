"""Run vectorised functions on executors over size-bounded slices of Arrow batches."""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from pathlib import Path
from weakref import WeakSet
from zipfile import ZipFile

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicflow.llm.frames import column, columns_except
from topicflow.session import new_scratch_path
from topicflow.storage import Storage

BATCH_BYTES = 2**23

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def ship_library(spark: SparkSession) -> None:
    """Ship this library to the executors, unless it was loaded from an archive that Spark already distributes."""
    package_dir = Path(__file__).parents[1]
    if spark.sparkContext in _shipped_contexts or not package_dir.is_dir():
        return
    buffer = io.BytesIO()
    with ZipFile(buffer, "w", strict_timestamps=False) as archive:
        for source in package_dir.rglob("*.py"):
            archive.write(source, source.relative_to(package_dir.parent))
    path = f"{new_scratch_path(spark, 'library')}.zip"
    Storage(spark).publish_bytes(path, buffer.getvalue())
    spark.sparkContext.addPyFile(path)
    _shipped_contexts.add(spark.sparkContext)


def sanitize_text(name: str) -> Column:
    """Prepare a text column for vectorised code, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(column(name).cast("string"), F.lit("")))


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    func: Callable[..., Sequence],
    output_ddl: str,
    slice_size: int = 2**18,
) -> DataFrame:
    """Add the columns declared in ``output_ddl`` by calling ``func`` with one Arrow array per input.

    Each call receives consecutive rows whose first input totals about ``slice_size`` bytes or list
    elements. Larger rows are never split, so memory use scales with the largest row rather than the batch.
    Sets the session's Arrow batch byte limit to ``BATCH_BYTES`` if none is configured.
    """
    ship_library(df.sparkSession)
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, BATCH_BYTES)
    added_schema = StructType.fromDDL(output_ddl)
    passthrough_cols = columns_except(df, added_schema.names)
    n_inputs = len(inputs)
    arrow_types = to_arrow_schema(added_schema).types
    input_df = df.select(
        *(
            col.alias(f"_{i}")
            for i, col in enumerate([*inputs, *map(column, passthrough_cols)])
        )
    )
    result_schema = StructType(
        [*input_df.schema.fields[n_inputs:], *added_schema.fields]
    )

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in _slice_batch(batch, slice_size):
                results = zip(
                    func(*batch_slice.columns[:n_inputs]), arrow_types, strict=True
                )
                arrays = [
                    x.cast(dtype) if isinstance(x, pa.Array) else pa.array(x, dtype)
                    for x, dtype in results
                ]
                yield pa.RecordBatch.from_arrays(
                    [*batch_slice.columns[n_inputs:], *arrays], result_schema.names
                )
            # Workers are reused across tasks, and both memory pools would otherwise retain freed memory.
            pa.default_memory_pool().release_unused()
            pa.system_memory_pool().release_unused()

    return input_df.mapInArrow(process_batches, result_schema).toDF(
        *passthrough_cols, *added_schema.names
    )


def _slice_batch(batch: pa.RecordBatch, slice_size: int) -> Iterator[pa.RecordBatch]:
    length_func = (
        pc.list_value_length
        if pa.types.is_list(batch.column(0).type)
        else pc.binary_length
    )
    # Add a fixed per-row overhead, since even empty rows produce output.
    row_sizes = (
        length_func(batch.column(0)).fill_null(0).to_numpy().astype(np.int64) + 64
    )
    starts = np.flatnonzero(np.diff(np.cumsum(row_sizes) // slice_size, prepend=-1))
    for start, end in pairwise([*starts, len(batch)]):
        yield batch.slice(start, end - start)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of a string or binary array, and the value offsets."""
    _, offsets_buffer, data_buffer = (
        values := values.cast(pa.large_binary())
    ).buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from the raw bytes of the values between consecutive offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int64)
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(values).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow list array from flat values and offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
