"""Serialize WARC records (ISO 28500) and recover valid records from corrupt archives."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator, Mapping
from io import SEEK_END, BytesIO
from typing import BinaryIO, NamedTuple

MAX_HEADER_BYTES = 2**20
MAX_RECORD_BYTES = 2**30

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b\x08"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
_READ_BYTES = 2**14
_VERSION_LINE = re.compile(rb"WARC/[01]\.\d{1,2}\r\n")
_RECORD_START = re.compile(re.escape(_GZIP_MAGIC) + b"|" + _VERSION_LINE.pattern)
_HEADER_END = re.compile(_BLANK_LINE)
_LONGEST_PATTERN = len(b"WARC/0.18\r\n")
_FOLDED_LINE = re.compile(r"\r\n[ \t]+")
_REQUIRED_FIELDS = {"warc-type", "warc-record-id", "warc-date", "content-length"}


class Record(NamedTuple):
    """A validated record and its byte range in the archive. Field names are lowercase."""

    start: int
    end: int
    fields: dict[str, str]
    payload: bytes


class Gap(NamedTuple):
    """A byte range with no valid record, and the reason validation failed at its start."""

    start: int
    end: int
    reason: str


class CorruptRecordError(Exception):
    """Raised when a record fails validation. The message is the reason code."""


class _ArchiveBuffer:
    """Random access to a seekable file without loading it fully into memory."""

    def __init__(self, file: BinaryIO) -> None:
        self._file = file
        self.size = file.seek(0, SEEK_END)

    def read(self, start: int, length: int) -> bytes:
        self._file.seek(min(start, self.size))
        return self._file.read(length)

    def find(self, pattern: re.Pattern, start: int, end: int) -> int:
        """Return the offset of the first match starting in [``start``, ``end``), or ``end`` if there is none."""
        for offset in range(start, min(end, self.size), _READ_BYTES):
            match = pattern.search(self.read(offset, _READ_BYTES + _LONGEST_PATTERN))
            if match and match.start() < _READ_BYTES:
                return min(offset + match.start(), end)
        return end


def sha1_label(content: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def serialize_record(fields: Mapping[str, object], block: bytes) -> bytes:
    """Serialize a record, omitting null fields and adding the block digest and content length."""
    fields = {
        **fields,
        "WARC-Block-Digest": sha1_label(block),
        "Content-Length": len(block),
    }
    lines = [
        "WARC/1.1",
        *(f"{name}: {value}" for name, value in fields.items() if value is not None),
    ]
    return b"".join(["\r\n".join(lines).encode(), _BLANK_LINE, block, _BLANK_LINE])


def gzip_member(content: bytes) -> bytes:
    return zlib.compress(content, level=4, wbits=_GZIP_WBITS)


def salvage_records(file: BinaryIO, members: bool = True) -> Iterator[Record | Gap]:
    """Yield the records and gaps of an uncompressed or gzipped archive in file order.

    Nothing in a corrupt record is trusted, including its declared length. The scan resumes at its second
    byte and resynchronizes on the next gzip member or version line that passes validation.
    """
    archive, offset, gap = _ArchiveBuffer(file), 0, None
    while offset < archive.size:
        try:
            if members and archive.read(offset, len(_GZIP_MAGIC)) == _GZIP_MAGIC:
                content, end = _inflate(archive, offset)
                entries = (
                    entry._replace(start=offset, end=end)
                    for entry in salvage_records(BytesIO(content), members=False)
                )
            else:
                entries = [record := _read_record(archive, offset)]
                end = record.end
        except CorruptRecordError as error:
            end = archive.find(_RECORD_START, offset + 1, archive.size)
            gap = gap._replace(end=end) if gap else Gap(offset, end, str(error))
        else:
            if gap:
                yield gap
                gap = None
            yield from entries
        offset = end
    if gap:
        yield gap


def _inflate(archive: _ArchiveBuffer, offset: int) -> tuple[bytes, int]:
    """Decompress the gzip member at ``offset`` and return its content and end offset."""
    decompressor = zlib.decompressobj(_GZIP_WBITS)
    content = bytearray()
    while not decompressor.eof:
        if not (chunk := archive.read(offset, _READ_BYTES)):
            raise CorruptRecordError("truncated_member")
        try:
            content += decompressor.decompress(chunk)
        except zlib.error as error:
            raise CorruptRecordError("corrupt_member") from error
        if len(content) > MAX_RECORD_BYTES:
            raise CorruptRecordError("oversized_member")
        offset += len(chunk)
    return bytes(content), offset - len(decompressor.unused_data)


def _read_record(archive: _ArchiveBuffer, start: int) -> Record:
    if not (version := _VERSION_LINE.match(archive.read(start, _LONGEST_PATTERN))):
        raise CorruptRecordError("no_version_line")
    header_end = archive.find(_HEADER_END, start, start + MAX_HEADER_BYTES)
    if header_end == start + MAX_HEADER_BYTES:
        raise CorruptRecordError("truncated_header")
    fields = _read_fields(
        archive.read(start, header_end - start)[version.end() :].decode(
            errors="replace"
        )
    )
    block_start = header_end + len(_BLANK_LINE)
    length = int(fields["content-length"])
    if (
        length > MAX_RECORD_BYTES
        or archive.read(block_start + length, len(_BLANK_LINE)) != _BLANK_LINE
    ):
        raise CorruptRecordError("wrong_length")

    block = archive.read(block_start, length)
    is_http = fields.get("content-type", "").lower().startswith("application/http")
    payload = block.partition(_BLANK_LINE)[2] if is_http else block
    if "warc-block-digest" in fields:
        _verify_digest(fields["warc-block-digest"], block)
    elif (
        "warc-payload-digest" in fields
        and fields["warc-type"] != "revisit"
        and "warc-truncated" not in fields
    ):
        _verify_digest(fields["warc-payload-digest"], payload)
    return Record(start, block_start + length + len(_BLANK_LINE), fields, payload)


def _read_fields(header: str) -> dict[str, str]:
    fields = {}
    for line in _FOLDED_LINE.sub(" ", header).split("\r\n"):
        name, colon, value = line.partition(":")
        name = name.strip().lower()
        # A duplicate required field indicates a truncated header that runs into the next record's header.
        if not colon or (name in fields and name in _REQUIRED_FIELDS):
            raise CorruptRecordError("bad_header")
        fields[name] = value.strip()
    if _REQUIRED_FIELDS - fields.keys() or not re.fullmatch(
        "[0-9]{1,18}", fields["content-length"]
    ):
        raise CorruptRecordError("bad_header")
    return fields


def _verify_digest(labeled_digest: str, content: bytes) -> None:
    """Verify content against a base32 or hex digest. Verification is skipped for unsupported algorithms."""
    algorithm, _, expected = labeled_digest.lower().partition(":")
    if algorithm in ("md5", "sha1", "sha256", "sha512"):
        digest = hashlib.new(algorithm, content).digest()
        if expected.rstrip("=") not in (
            base64.b32encode(digest).decode().lower().rstrip("="),
            digest.hex(),
        ):
            raise CorruptRecordError("wrong_digest")
