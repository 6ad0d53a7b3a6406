"""Tests that WARC archives round-trip and only corrupt records are lost. All pages and corruption are synthetic."""

import gzip
import hashlib
import random
from io import BytesIO
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.texts import random_text, read_table_rows, with_conflicting_columns
from topicflow.llm import warc
from topicflow.llm.queries import archived_pages
from topicflow.llm.warc_format import (
    Gap,
    Record,
    gzip_member,
    serialize_record,
    salvage_records,
)
from topicflow.session import small_frame

PAGE_SCHEMA = "page_id bigint, url string, html string"
PAYLOADS = [
    f"{random_text(random.Random(n), 60)}\r\n\r\nWARC/1.1\r\nnot a record".encode()
    for n in range(5)
]
RECORDS = [
    serialize_record(
        {
            "WARC-Type": "resource",
            "WARC-Record-ID": f"<urn:n:{n}>",
            "WARC-Date": "2024-01-01T00:00:00Z",
        },
        data,
    )
    for n, data in enumerate(PAYLOADS)
]


def payloads(entries):
    return [entry.payload for entry in entries if isinstance(entry, Record)]


@pytest.mark.parametrize(
    ("damaged", "reason"),
    [
        (RECORDS[1].replace(b"not a", b"NOT A"), "wrong_digest"),
        (RECORDS[1].replace(b"Content-Length: ", b"Content-Length: 9"), "wrong_length"),
        (RECORDS[1].replace(b"Content-Length: ", b"Content-Length: -"), "bad_header"),
        (RECORDS[1][:25], "bad_header"),
        *((b"\0" * size, "no_version_line") for size in (1, 2**14 - 3, 2**16)),
        (gzip_member(RECORDS[1])[:-8] + bytes(8), "corrupt_member"),
    ],
)
def test_validation_failure_quarantines_only_corrupt_bytes(damaged, reason):
    first, gap, last = salvage_records(BytesIO(RECORDS[0] + damaged + RECORDS[2]))
    assert payloads([first, last]) == [PAYLOADS[0], PAYLOADS[2]]
    assert gap == Gap(len(RECORDS[0]), len(RECORDS[0]) + len(damaged), reason)


@settings(deadline=None, database=None)
@given(
    st.booleans(),
    st.integers(0, 4),
    st.integers(0, 300),
    st.integers(0, 600),
    st.binary(max_size=40),
)
def test_corrupt_record_does_not_affect_other_records(
    compressed, corrupt_index, start, n_deleted, inserted_bytes
):
    parts = [gzip_member(record) if compressed else record for record in RECORDS]
    parts[corrupt_index] = (
        parts[corrupt_index][:start]
        + inserted_bytes
        + parts[corrupt_index][start + n_deleted :]
    )
    entries = list(salvage_records(BytesIO(archive := b"".join(parts))))
    assert payloads(entries) in (
        PAYLOADS,
        PAYLOADS[:corrupt_index] + PAYLOADS[corrupt_index + 1 :],
    )
    assert [entry.start for entry in entries] + [len(archive)] == [0] + [
        entry.end for entry in entries
    ]


def test_reads_archive_compressed_as_single_gzip_member():
    assert (
        payloads(salvage_records(BytesIO(gzip.compress(b"".join(RECORDS))))) == PAYLOADS
    )


def test_pages_round_trip_with_revisits(spark, folder):
    at_threshold_html = "é" * 500
    below_threshold_html = "x" * 999
    large_html = "y" * 2**24
    rows = [
        *(
            (page_id, f"https://example.invalid/{page_id}", at_threshold_html)
            for page_id in (None, -1, 3, 3, 8, 8)
        ),
        (10, "https://example.invalid/a b\r\nWARC-Type: x", below_threshold_html),
        (11, None, below_threshold_html),
        (12, "", None),
        (13, "", ""),
        (14, "", large_html),
    ]
    pages = with_conflicting_columns(
        small_frame(spark, rows, PAGE_SCHEMA).repartition(2), "digest", "content"
    )
    warc.write_archives(pages, folder, records_per_archive=3)
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1")
        for path in Path(folder).glob("*.warc.gz")
    )

    actual = warc.resolve_revisits(warc.read_archives(spark, folder)).collect()
    assert len(actual) == len(rows)
    assert {row.page_id: bytes(row.payload) for row in actual} == {
        page_id: (html or "").encode() for page_id, _, html in rows
    }
    assert {
        row.page_id: row.refers_to for row in actual if row.record_type == "revisit"
    } == {None: 8, -1: 8, 3: 8}
    assert {row.url for row in actual if row.page_id == 11} == {"about:blank"}


@pytest.mark.parametrize("opener", [None, warc.open_with_arrow])
def test_logs_gaps_and_preserves_orphaned_revisits(spark, tmp_path, opener):
    pages = small_frame(
        spark,
        [(page_id, "u", "same" * 300) for page_id in (1, 2)] + [(3, "u", "other")],
        PAGE_SCHEMA,
    )
    warc.write_archives(pages.coalesce(1), str(tmp_path / "whole"))
    (archive,) = (path.read_bytes() for path in (tmp_path / "whole").glob("*.warc.gz"))
    response = list(salvage_records(BytesIO(archive)))[1]
    (tmp_path / "a cut.warc.gz").write_bytes(
        archive[: response.end - 20] + archive[response.end :]
    )

    records, gaps = warc.salvage_archives(
        spark, str(tmp_path / "a cut.warc.gz"), str(tmp_path / "salvaged"), opener
    )
    assert [(gap.start, gap.end) for gap in gaps.collect()] == [
        (response.start, response.end - 20)
    ]
    assert {
        row.page_id: row.payload for row in warc.resolve_revisits(records).collect()
    } == {1: None, 3: b"other"}


def test_empty_table_round_trips(spark, folder):
    warc.write_archives(small_frame(spark, [], PAGE_SCHEMA), folder)
    assert warc.read_archives(spark, folder).isEmpty()


def test_sample_round_trips(spark, sample):
    html_by_page_id = {
        page["page_id"]: page["html"].encode()
        for page in read_table_rows(sample, "pages")
    }
    expected = sorted(
        (page_id, len(data), hashlib.sha1(data).hexdigest())
        for page_id, data in html_by_page_id.items()
    )
    assert (
        sorted(row[:3] for row in archived_pages(spark, sample.folder).collect())
        == expected
    )
