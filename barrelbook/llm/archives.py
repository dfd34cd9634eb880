"""Convert a directory of legacy ARC files to WARC, deduplicating payloads.

The first pass indexes every capture by payload digest, and Spark selects one original per digest.
The second pass converts each file, writing originals in full and duplicates as revisit records.
Only metadata is shuffled, never payloads, and each task holds one record in memory at a time.
Record IDs and output bytes are deterministic, so task retries are idempotent.
"""

from __future__ import annotations

import gzip
import uuid
import zlib
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.llm.archive_formats import (
    ArcRecord,
    CorruptArchiveError,
    iter_arc_records,
    compute_warc_digest,
    split_http,
    open_decompressed,
    to_warc_date,
    encode_warc_record,
    iter_warc_records,
)
from barrelbook.llm.batches import map_records
from barrelbook.llm.staging import staging
from barrelbook.session import reliable_checkpoint, get_parallelism
from barrelbook.sources.files import resolve_filesystem, list_files, whole_file
from barrelbook.sources.store import FileStore

# Identical-payload revisit profile and HTTP response content type, as defined by the WARC spec.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_RESPONSE = "application/http;msgtype=response"
UNKNOWN_DATE = "1970-01-01T00:00:00Z"

_CAPTURE_SCHEMA = (
    "path string, offset bigint, record_id string, url string, date string, "
    "http_head string, payload_bytes bigint, payload_digest string"
)
_CONVERSION_REPORT_SCHEMA = (
    "path string, warc_path string, n_records bigint, n_revisits bigint, "
    "n_truncated bigint, n_undated bigint, skipped_bytes bigint, error string"
)
_RECORD_SCHEMA = (
    "path string, record_type string, record_id string, url string, date string, refers_to string, "
    "payload_digest string, fields map<string, string>, http_head string, payload binary"
)


class Capture(NamedTuple):
    """An ARC record and the WARC header ``fields`` derived from it."""

    source: ArcRecord
    fields: dict[str, str | None]
    http_head: bytes


def convert_archives(
    spark: SparkSession,
    source: str,
    target: str,
    precedence: Column | None = None,
    min_revisit_bytes: int = 0,
) -> DataFrame:
    """Write ``<name>.warc.gz`` under ``target`` for each ``.arc`` or ``.arc.gz`` under ``source``.

    Complete HTTP responses with identical payloads of at least ``min_revisit_bytes`` are
    deduplicated, keeping the one with the lowest ``precedence``. This is an expression over
    ``url``, ``date``, ``path`` and ``http_head`` that defaults to the date. Ties are broken by
    path and offset.

    Returns one report row per file, with counts of truncated records (flagged in the output),
    records with invalid dates (set to the Unix epoch) and skipped bytes. If a file is only partly
    readable, records before the failure are kept and ``error`` is set. Empty files are not errors.
    """
    source_uri = FileStore(spark, source).uri
    target_uri = FileStore(spark, target).uri

    def list_captures(files: Iterator[tuple]) -> Iterator[tuple]:
        for (path,) in files:
            for record, fields, http_head in _iter_captures(source_uri, path, []):
                if fields["WARC-Type"] == "response" and not record.is_truncated:
                    ref = [
                        fields[f"WARC-{name}"]
                        for name in ("Record-ID", "Target-URI", "Date")
                    ]
                    payload_info = (
                        len(record.block) - len(http_head),
                        fields["WARC-Payload-Digest"],
                    )
                    yield path, record.offset, *ref, http_head.decode(
                        "latin-1"
                    ), *payload_info

    def convert_files(files: Iterator[tuple]) -> Iterator[tuple]:
        return (
            _convert_file(source_uri, target_uri, path, revisits or [])
            for path, revisits in files
        )

    with staging(spark) as stage:
        files = stage(_list_matching_files(spark, source, r"\.arc(\.gz)?$"))
        captures = stage(
            map_records(_repartition_round_robin(files), list_captures, _CAPTURE_SCHEMA)
        )
        captures = captures.filter(F.col("payload_bytes") >= min_revisit_bytes)
        sort_key = F.col("date") if precedence is None else precedence
        ref = F.struct("record_id", "url", "date").alias("names")
        original = F.min(F.struct(sort_key, "path", "offset", ref))["names"].alias(
            "original"
        )
        originals = captures.groupBy("payload_digest").agg(
            original, F.count("*").alias("n")
        )
        revisits = captures.join(stage(originals.filter("n > 1")), "payload_digest")
        revisits = revisits.filter("record_id <> original.record_id").groupBy("path")
        revisits = revisits.agg(
            F.collect_list(F.struct("offset", "original.*")).alias("revisits")
        )
        files_with_revisits = _repartition_round_robin(
            files.join(revisits, "path", "left")
        )
        return reliable_checkpoint(
            map_records(files_with_revisits, convert_files, _CONVERSION_REPORT_SCHEMA)
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read all records from the WARC files under ``folder``. Fails on a block digest mismatch."""
    uri = FileStore(spark, folder).uri

    def read_records(files: Iterator[tuple]) -> Iterator[tuple]:
        filesystem, root = resolve_filesystem(uri)
        for (path,) in files:
            with filesystem.open_input_file(f"{root}/{path}") as file:
                for fields, block in iter_warc_records(open_decompressed(file)):
                    yield _record_to_row(path, fields, block)

    files = _repartition_round_robin(
        _list_matching_files(spark, folder, r"\.warc(\.gz)?$")
    )
    return map_records(files, read_records, _RECORD_SCHEMA, rows_per_batch=64)


def _list_matching_files(
    spark: SparkSession, folder: str, name_pattern: str
) -> DataFrame:
    return (
        list_files(spark, folder)
        .filter(F.col("path").rlike(name_pattern))
        .select("path")
    )


def _repartition_round_robin(files: DataFrame) -> DataFrame:
    """Repartition round-robin, since Spark would skip a shuffle by path after a join on path."""
    return files.repartition(get_parallelism(files.sparkSession))


def _iter_captures(uri: str, path: str, errors: list[str]) -> Iterator[Capture]:
    """Yield a file's captures. On corruption, append the error message to ``errors`` and stop."""
    filesystem, root = resolve_filesystem(uri)
    with filesystem.open_input_file(f"{root}/{path}") as file:
        try:
            yield from (
                _build_capture(path, record)
                for record in iter_arc_records(open_decompressed(file))
            )
        except (CorruptArchiveError, EOFError, gzip.BadGzipFile, zlib.error) as error:
            errors.append(str(error))


def _build_capture(path: str, record: ArcRecord) -> Capture:
    arc = record.fields
    record_key = f"{path}#{record.offset} {arc['url']} {arc['date']}"
    fields = {
        "WARC-Record-ID": f"<{uuid.uuid5(uuid.NAMESPACE_URL, record_key).urn}>",
        "WARC-Date": to_warc_date(arc["date"]) or UNKNOWN_DATE,
        "WARC-Truncated": "unspecified" if record.is_truncated else None,
    }
    if arc["url"].startswith("filedesc:"):
        fields = {"WARC-Type": "warcinfo", **fields, "Content-Type": "text/plain"}
        return Capture(record, fields, b"")
    http_head, payload = split_http(record.block)
    fields = {
        "WARC-Type": "response" if http_head else "resource",
        **fields,
        "WARC-Target-URI": quote(arc["url"], safe="%/:?#[]@!$&'()*+,;="),
        "WARC-IP-Address": None if arc["ip"] in ("-", "0", "0.0.0.0") else arc["ip"],
        "WARC-Payload-Digest": compute_warc_digest(payload),
        "Content-Type": (
            HTTP_RESPONSE if http_head else " ".join(arc["content_type"].split())
        ),
    }
    # Preserve fields specific to ARC version 2 that have no WARC equivalent.
    v2_fields = {
        name: arc.get(name, "-") for name in ("status", "checksum", "location")
    }
    fields |= {
        f"ARC-{name.title()}": value
        for name, value in v2_fields.items()
        if value != "-"
    }
    return Capture(record, fields, http_head)


def _convert_file(
    source_uri: str, target_uri: str, path: str, revisits: list[dict]
) -> tuple:
    originals = {revisit["offset"]: revisit for revisit in revisits}
    counts = Counter()
    errors = []
    filesystem, root = resolve_filesystem(target_uri)
    # Keep the full source file name so the outputs for a.arc and a.arc.gz do not collide.
    warc_path = f"{path}.warc.gz"
    with whole_file(filesystem, f"{root}/{warc_path}") as file:
        for record, fields, http_head in _iter_captures(source_uri, path, errors):
            if original := originals.get(record.offset):
                fields |= {
                    "WARC-Type": "revisit",
                    "WARC-Profile": REVISIT_PROFILE,
                    "WARC-Refers-To": original["record_id"],
                    "WARC-Refers-To-Target-URI": original["url"],
                    "WARC-Refers-To-Date": original["date"],
                }
            file.write(
                encode_warc_record(fields, http_head if original else record.block)
            )
            counts.update(
                records=1,
                truncated=record.is_truncated,
                undated=fields["WARC-Date"] == UNKNOWN_DATE,
                skipped=record.skipped,
            )
    issue_counts = [int(counts[name]) for name in ("truncated", "undated", "skipped")]
    return (
        path,
        warc_path,
        counts["records"],
        len(revisits),
        *issue_counts,
        next(iter(errors), None),
    )


def _record_to_row(path: str, fields: dict[str, str], block: bytes) -> tuple:
    expected_digest = fields.get("warc-block-digest", "")
    if expected_digest.startswith("sha1:") and expected_digest != compute_warc_digest(
        block
    ):
        raise CorruptArchiveError(
            f"{fields.get('warc-record-id')} in {path} does not match its digest"
        )
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head, payload = split_http(block) if is_http else (b"", block)
    field_names = (
        "type",
        "record-id",
        "target-uri",
        "date",
        "refers-to",
        "payload-digest",
    )
    values = [fields.get(f"warc-{name}") for name in field_names]
    return path, *values, fields, http_head.decode("latin-1"), payload
