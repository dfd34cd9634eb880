"""Parse ARC (versions 1 and 2) and WARC 1.1 byte streams, and serialize WARC records."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import re
from collections.abc import Iterator, Mapping
from datetime import datetime
from typing import BinaryIO, NamedTuple

GZIP_MAGIC = b"\x1f\x8b"
READ_CHUNK_BYTES = 1 << 20
# Records are compressed individually, so a higher, slower level saves little space.
GZIP_LEVEL = 3

# ARC record header line. Version 2 adds five fields before the length. Legacy crawlers left spaces
# in URLs and content types, so those two groups match whatever the other fields do not.
_COMMON_HEADER_FIELDS = (
    r"(?P<url>\S.*?) (?P<ip>\S+) (?P<date>[0-9]{8,17}) (?P<content_type>.*?)"
)
_VERSION_2_FIELDS = (
    r"(?P<status>[0-9]+|-) (?P<checksum>\S+) (?P<location>\S+) [0-9]+ \S+"
)
_HEADER_PATTERNS = {
    1: re.compile(rf"{_COMMON_HEADER_FIELDS} (?P<length>[0-9]{{1,18}})\r?\n"),
    2: re.compile(
        rf"{_COMMON_HEADER_FIELDS} {_VERSION_2_FIELDS} (?P<length>[0-9]{{1,18}})\r?\n"
    ),
}
_HTTP_HEADER_END = re.compile(rb"\r?\n\r?\n")


class CorruptArchiveError(ValueError):
    """Raised when an archive is corrupt and cannot be read any further."""


class ArcRecord(NamedTuple):
    """A record at ``offset`` in the uncompressed file, preceded by ``skipped`` malformed bytes."""

    offset: int
    skipped: int
    fields: Mapping[str, str]
    block: bytes

    @property
    def is_truncated(self) -> bool:
        """Whether the file ended before the block reached its declared length."""
        return len(self.block) < int(self.fields["length"])


def open_decompressed(file: BinaryIO) -> BinaryIO:
    """Return a buffered stream that transparently decompresses single- or multi-member gzip."""
    stream = io.BufferedReader(file, READ_CHUNK_BYTES)
    return (
        gzip.GzipFile(fileobj=stream)
        if stream.peek(2).startswith(GZIP_MAGIC)
        else stream
    )


def iter_arc_records(stream: BinaryIO) -> Iterator[ArcRecord]:
    """Yield ARC records, including version blocks, each of which sets the header format.

    Each block is read to its declared length regardless of content. Where a header is expected,
    lines that do not parse as one are skipped and their bytes counted.
    """
    header_pattern, offset, skipped = None, 0, 0
    while line := stream.readline(READ_CHUNK_BYTES):
        if line.startswith(b"filedesc:"):
            version = stream.peek(1)[:1]
            header_pattern = (
                _HEADER_PATTERNS.get(int(version)) if version.isdigit() else None
            )
        if header_pattern is None:
            raise CorruptArchiveError(
                f"no version block of ARC 1 or 2 at byte {offset}"
            )
        header = header_pattern.fullmatch(line.decode(errors="backslashreplace"))
        block = _read_up_to(stream, int(header["length"])) if header else b""
        if header:
            yield ArcRecord(offset, skipped, header.groupdict(), block)
        skipped = 0 if header else skipped + len(line.strip())
        offset += len(line) + len(block)
    if skipped:
        raise CorruptArchiveError(f"the last {skipped} bytes are no record")


def iter_warc_records(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield ``(fields, block)`` for each WARC record, with field names lowercased."""
    while line := stream.readline(READ_CHUNK_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise CorruptArchiveError(f"{line[:40]!r} does not start a record")
        fields = {}
        while line := stream.readline().strip():
            name, _, value = line.decode(errors="replace").partition(":")
            fields[name.lower()] = value.strip()
        length = fields.get("content-length", "")
        block = _read_up_to(stream, int(length)) if length.isdecimal() else None
        if block is None or len(block) < int(length):
            raise CorruptArchiveError(
                f"{fields.get('warc-record-id')} lacks its length or is cut off"
            )
        yield fields, block


def encode_warc_record(fields: Mapping[str, str | None], block: bytes) -> bytes:
    """Serialize a record as a separate gzip member so readers can seek to its offset."""
    fields = {
        **fields,
        "WARC-Block-Digest": compute_warc_digest(block),
        "Content-Length": len(block),
    }
    header = "".join(
        f"{name}: {value}\r\n" for name, value in fields.items() if value is not None
    )
    record = f"WARC/1.1\r\n{header}\r\n".encode() + block + b"\r\n\r\n"
    return gzip.compress(record, GZIP_LEVEL, mtime=0)


def compute_warc_digest(content: bytes) -> str:
    """Return the Base32-encoded SHA-1 digest in WARC format."""
    return f"sha1:{base64.b32encode(hashlib.sha1(content).digest()).decode()}"


def to_warc_date(arc_date: str) -> str | None:
    """Convert ``YYYYMMDDhhmmss`` to ISO 8601, or None if invalid. Short input is zero-padded."""
    digits = arc_date.ljust(14, "0")
    try:
        timestamp = datetime(
            int(digits[:4]), *[int(digits[i : i + 2]) for i in range(4, 14, 2)]
        )
    except ValueError:
        return None
    return f"{timestamp.isoformat()}Z"


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """Split a block into its HTTP header (empty if absent) and payload."""
    if not block.startswith(b"HTTP/"):
        return b"", block
    blank_line = _HTTP_HEADER_END.search(block)
    end = blank_line.end() if blank_line else len(block)
    return block[:end], block[end:]


def _read_up_to(stream: BinaryIO, length: int) -> bytes:
    """Read up to ``length`` bytes, in chunks so a corrupt length cannot over-allocate memory."""
    chunks = []
    while length and (chunk := stream.read(min(length, READ_CHUNK_BYTES))):
        chunks.append(chunk)
        length -= len(chunk)
    return b"".join(chunks)
