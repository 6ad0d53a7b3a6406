"""Write web pages to WARC archives and read them back, tolerating corrupt data.

I/O goes through Spark's built-in writer and reader, so any file system Spark supports will work, and
output from failed tasks is never committed.
"""

from __future__ import annotations

import string
import uuid
from collections.abc import Callable, Iterator, Sequence
from datetime import UTC, datetime
from io import BufferedReader, BytesIO
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from topicflow.llm.batches import ship_library, sanitize_text, with_arrow_columns
from topicflow.llm.frames import column, broadcast_if_small, temp_column_name
from topicflow.llm.warc_format import (
    Gap,
    Record,
    gzip_member,
    serialize_record,
    salvage_records,
    sha1_label,
)
from topicflow.storage import Storage

Opener = Callable[[str], BinaryIO]

ENTRY_SCHEMA = (
    "path string, start bigint, end bigint, gap_reason string, record_type string, record_id string, "
    "refers_to_record string, page_id bigint, url string, fields map<string, string>, payload binary"
)
_PAGE_ID_FIELD = "Page-ID"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_BATCH_BYTES = 2**22


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 1000,
    records_per_archive: int = 10_000,
    captured_at: datetime | None = None,
) -> None:
    """Write one gzipped record per (``page_id``, ``url``, ``html``) row to a new directory of ``.warc.gz`` files.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the highest ID is
    written as a response record and the rest as revisit records that refer to it. Rows tied for the highest
    ID are all responses, and null IDs rank lowest. Null HTML becomes an empty payload and a null URL becomes
    ``about:blank``; whitespace and non-ASCII characters in URLs are percent-encoded. Other columns are
    ignored, and empty input produces an empty archive.
    """
    warc_date = (
        f"{(captured_at or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    )
    hashed_pages = pages.select(
        column("page_id").cast("bigint").alias("page_id"),
        sanitize_text("url").alias("url"),
        F.coalesce(column("html").cast("binary"), F.lit(b"")).alias("content"),
    ).withColumn("digest", F.unhex(F.sha2("content", 256)))
    originals = (
        hashed_pages.where(F.length("content") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("original"), F.count("*").alias("n_copies"))
        .where("n_copies > 1")
    )
    with_originals = hashed_pages.join(
        broadcast_if_small(originals, "originals"), "digest", "left"
    )

    def build_gzip_members(*columns: pa.Array) -> list[list[bytes]]:
        rows = zip(*(values.to_pylist() for values in columns), strict=True)
        return [
            [
                _strip_trailing_zero(gzip_member(_build_page_record(*row, warc_date)))
                for row in rows
            ]
        ]

    inputs = [F.col(name) for name in ("content", "page_id", "url", "original")]
    records = with_arrow_columns(
        with_originals, inputs, build_gzip_members, "content binary", _BATCH_BYTES
    )
    writer = records.select(F.col("content").cast("string")).write.option(
        "maxRecordsPerFile", records_per_archive
    )
    writer.text(output_dir, compression="none", lineSep="\0")
    storage = Storage(pages.sparkSession)
    for name in storage.names(output_dir):
        storage.rename(
            f"{output_dir}/{name}", f"{output_dir}/{name.removesuffix('.txt')}.warc.gz"
        )


def open_with_arrow(path: str) -> BinaryIO:
    """Open a file on any file system PyArrow supports, such as a local mount, S3 or GCS."""
    filesystem, file_path = pyarrow.fs.FileSystem.from_uri(quote(path, safe=":/@"))
    return BufferedReader(filesystem.open_input_file(file_path), _BATCH_BYTES)


def read_archives(
    spark: SparkSession, path: str, opener: Opener | None = None
) -> DataFrame:
    """Read all valid records and gaps (corrupt byte ranges) from the archives at a file, directory or glob path.

    Each row has its source file and byte range [``start``, ``end``); entries inside a gzip member report
    the range of the whole member. Beyond that, a gap has only a ``gap_reason``. A record has its header
    ``fields`` and its ``payload``, with HTTP headers stripped. Corrupt data never fails the job, and an
    empty file produces no rows.

    Archives are read in parallel. By default, Spark loads each file fully into memory, which is fine for
    ``write_archives`` output. With an ``opener`` such as ``open_with_arrow``, each task streams the file
    one record at a time, so archives can be any size.
    """
    ship_library(spark)
    schema = StructType.fromDDL(ENTRY_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def iter_entry_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        for batch in batches:
            for index, file_path in enumerate(batch["path"].to_pylist()):
                with (
                    opener(file_path)
                    if opener
                    else BytesIO(batch["content"][index].as_py())
                ) as file:
                    yield from (
                        _entry_to_row(file_path, entry)
                        for entry in salvage_records(file)
                    )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for row in iter_entry_rows(batches):
            rows.append(row)
            buffered_bytes += 1024 + len(row.get("payload", b""))
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(rows, arrow_schema)
                rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, arrow_schema)

    files = spark.read.format("binaryFile").load(path)
    return files.select(["path"] if opener else ["path", "content"]).mapInArrow(
        read_partition, schema
    )


def salvage_archives(
    spark: SparkSession, path: str, output_dir: str, opener: Opener | None = None
) -> tuple[DataFrame, DataFrame]:
    """Load archives into a new Parquet table in one pass and return the valid records and quarantined gaps."""
    entries = read_archives(spark, path, opener).withColumn(
        "quarantined", F.col("gap_reason").isNotNull()
    )
    entries.write.partitionBy("quarantined").parquet(output_dir)
    table = spark.read.schema(entries.schema).parquet(output_dir)
    records = table.where("NOT quarantined").drop("quarantined", "gap_reason")
    return records, table.where("quarantined").select(
        "path", "start", "end", "gap_reason"
    )


def resolve_revisits(
    records: DataFrame, inherited_cols: Sequence[str] = ("payload",)
) -> DataFrame:
    """Copy ``inherited_cols`` to each revisit from its response, and add the response's page ID as ``refers_to``.

    These columns are null if the response is missing. Other records pass through unchanged.
    """
    ref_col = temp_column_name("original")
    is_revisit = F.col("record_type").eqNullSafe("revisit")
    responses = (
        records.where(~is_revisit)
        .groupBy(F.col("record_id").alias("refers_to_record"))
        .agg(F.first(F.struct("page_id", *inherited_cols)).alias(ref_col))
    )
    revisits = (
        records.where(is_revisit)
        .join(responses, "refers_to_record", "left")
        .withColumns(
            {
                "refers_to": F.col(ref_col)["page_id"],
                **{name: F.col(ref_col)[name] for name in inherited_cols},
            }
        )
    )
    non_revisits = records.where(~is_revisit).withColumn(
        "refers_to", F.lit(None).cast("bigint")
    )
    return non_revisits.unionByName(revisits.drop(ref_col))


def _build_page_record(
    payload: bytes,
    page_id: int | None,
    url: str,
    original_id: int | None,
    warc_date: str,
) -> bytes:
    digest = sha1_label(payload)
    is_revisit = original_id is not None and original_id != page_id
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(page_id, digest),
        "WARC-Date": warc_date,
        "WARC-Target-URI": quote(url, safe=string.punctuation) or "about:blank",
        "WARC-Payload-Digest": digest,
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": _record_id(original_id, digest) if is_revisit else None,
        _PAGE_ID_FIELD: page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    return serialize_record(
        fields, _HTTP_HEAD % len(payload) + (b"" if is_revisit else payload)
    )


def _record_id(page_id: int | None, digest: str) -> str:
    """Build a deterministic record ID, so a revisit can reference a response written by any task."""
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{digest}/{page_id}').urn}>"


def _strip_trailing_zero(member: bytes) -> bytes:
    """Strip a gzip member's trailing zero byte, which Spark's text writer restores as the line separator.

    The last byte is the most significant byte of the uncompressed size, so it is 0 below 16 MiB.
    For larger members, an empty member is appended first.
    """
    return (member if member.endswith(b"\0") else member + gzip_member(b""))[:-1]


def _entry_to_row(path: str, entry: Record | Gap) -> dict:
    row = {"path": path, "start": entry.start, "end": entry.end}
    if isinstance(entry, Gap):
        return row | {"gap_reason": entry.reason}
    return row | {
        "record_type": entry.fields["warc-type"],
        "record_id": entry.fields["warc-record-id"],
        "refers_to_record": entry.fields.get("warc-refers-to"),
        "page_id": _parse_int64(entry.fields.get(_PAGE_ID_FIELD.lower(), "")),
        "url": entry.fields.get("warc-target-uri"),
        "fields": entry.fields,
        "payload": entry.payload,
    }


def _parse_int64(text: str) -> int | None:
    try:
        number = int(text)
    except ValueError:
        return None
    return number if -(2**63) <= number < 2**63 else None
