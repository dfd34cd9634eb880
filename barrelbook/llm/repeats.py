"""Find and remove exact duplicate substrings of a minimum length across a corpus.

A corpus-wide suffix array does not fit in a single task, so it is built in independent partitions:

1. Each window of ``min_length`` bytes selects an *anchor* (a minimizer): the substring with the
   smallest hash among those a third of the window's length. Identical windows select the same
   anchor. Consecutive windows that share an anchor form a *segment*.
2. The first shuffle carries only anchor hashes. Text is shuffled only for anchors that occur more
   than once, and identical segments are deduplicated before that shuffle, whatever their count.
3. A suffix array is built over each anchor's distinct segments and scanned for maximal repeats and
   all their occurrences. The scan compares raw bytes, so hash collisions cause no false positives.
4. Skewed anchors with too many distinct segments, such as those in boilerplate lines, are split by
   recursing on their segments with much longer anchors. Only anchors that remain skewed are split
   again, until the anchor is the entire window.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.llm.batches import (
    SLICE_BYTES,
    split_batches,
    map_records,
    find_run_offsets,
)
from barrelbook.llm.documents import read_documents, row_key, join_results, replace_text
from barrelbook.llm.hashing import BYTE_HASHES, reduce_sliding_windows
from barrelbook.llm.staging import Stage, staging
from barrelbook.llm.suffix_array import Segment, find_repeat_groups
from barrelbook.session import reliable_checkpoint

_HASH_BASE = 0x01000193
# Each split of skewed anchors divides the number of non-anchor bytes in a window by this factor.
_ANCHOR_NARROWING_FACTOR = 8
_SEGMENT_SCHEMA = (
    "tag bigint, copies bigint, anchor bigint, start int, lead int, length int"
)
_SEGMENT_REPEATS_SCHEMA = (
    "segment binary, repeats array<struct<digest: binary, start: int, end: int>>"
)
_SPAN_TYPE = pa.struct({"start": pa.int32(), "end": pa.int32()})


@dataclass(frozen=True)
class RepeatSearchConfig:
    """Minimum repeat length in bytes and maximum number of segments per suffix array.

    ``crowded_segments`` only affects how the work is partitioned, not the result.
    """

    min_length: int = 200
    crowded_segments: int = 500


def find_repeated_spans(
    documents: DataFrame, config: RepeatSearchConfig | None = None
) -> DataFrame:
    """Return each document's ``n_bytes``, repeated ``spans`` and remaining bytes (``kept``).

    A byte is repeated if a window covering it also occurs elsewhere, in the same or another
    document. Every occurrence is removed, so duplicate rows keep nothing. Spans are maximal,
    end-exclusive ranges of UTF-8 bytes. Null texts and texts shorter than the window have no spans.
    Long texts are not truncated, other columns are ignored, and empty input gives empty output.
    """
    spans_df = _with_repeated_spans(documents.select("doc_id", "text"), config)
    n_bytes = F.coalesce(F.octet_length("row.text"), F.lit(0)).cast("bigint")
    return spans_df.select("row_key.doc_id", n_bytes.alias("n_bytes"), "spans", "kept")


def remove_repeats(
    documents: DataFrame, config: RepeatSearchConfig | None = None
) -> DataFrame:
    """Remove the spans reported by ``find_repeated_spans`` from each document.

    Characters split by a span boundary are also removed, and documents reduced to whitespace are
    dropped. Documents without repeats, including null and empty ones, are unchanged. All other
    columns are preserved regardless of name, except that ``n_chars`` is updated to match the text.
    """
    spans_df = _with_repeated_spans(documents, config, whole_characters=True)
    text = F.when(F.size("spans") > 0, F.col("kept").cast("string")).otherwise(
        F.col("row.text")
    )
    return replace_text(
        spans_df.filter((F.size("spans") == 0) | text.rlike(r"\S")), text
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each document is in repeats of 200+ bytes, with a hash of the rest."""
    return find_repeated_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def scan_segments(
    documents: DataFrame, config: RepeatSearchConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    """Return the segment occurrences and the ``repeats`` within each distinct ``segment``.

    Each occurrence has its document's row key (``owner``), its byte offset in that document
    (``start``) and the segment's digest (``segment``).
    """
    data = F.col("text").cast("binary").alias("data")
    copies = F.lit(1).cast("bigint").alias("copies")
    texts = documents.select(row_key().alias("owner"), data, copies)
    texts = texts.filter(F.length("data") >= config.min_length)
    return _scan_by_anchor(texts, -(-config.min_length // 3), config, stage)


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[list[int], list[int]]:
    """Merge overlapping or adjacent intervals, sorted by start, and return the starts and ends."""
    ends = np.maximum.accumulate(ends)
    gaps = starts[1:] > ends[:-1]
    return starts[np.append(True, gaps)].tolist(), ends[np.append(gaps, True)].tolist()


def _scan_by_anchor(
    texts: DataFrame, anchor_length: int, config: RepeatSearchConfig, stage: Stage
) -> tuple[DataFrame, DataFrame]:
    occurrences = _shared_segments(texts, anchor_length, config.min_length, stage)
    distinct = stage(
        occurrences.groupBy("anchor", "lead", "data").agg(
            F.sum("copies").alias("copies")
        )
    )
    occurrences = occurrences.select("owner", "start", "segment")
    if anchor_length == config.min_length:
        return occurrences, stage(_scan_distinct_segments(distinct, config.min_length))
    segment_counts = distinct.groupBy("anchor").count()
    skewed_anchors = stage(
        segment_counts.filter(F.col("count") > config.crowded_segments)
    )
    if skewed_anchors.isEmpty():
        return occurrences, stage(_scan_distinct_segments(distinct, config.min_length))

    skewed_segments = distinct.join(skewed_anchors, "anchor", "semi")
    skewed_segments = stage(
        skewed_segments.select(_digest("data").alias("owner"), "data", "copies")
    )
    next_anchor_length = (
        config.min_length
        - (config.min_length - anchor_length) // _ANCHOR_NARROWING_FACTOR
    )
    subsegments, subsegment_repeats = _scan_by_anchor(
        skewed_segments, next_anchor_length, config, stage
    )

    def to_parent_offsets(repeat: Column) -> Column:
        bounds = [
            (F.col("start") + repeat[name]).alias(name) for name in ("start", "end")
        ]
        return F.struct(repeat["digest"].alias("digest"), *bounds)

    repeats = F.flatten(F.collect_list(F.transform("repeats", to_parent_offsets)))
    skewed_repeats = (
        subsegments.join(subsegment_repeats, "segment").groupBy("owner").agg(repeats)
    )
    unskewed_repeats = _scan_distinct_segments(
        distinct.join(skewed_anchors, "anchor", "anti"), config.min_length
    )
    return occurrences, stage(unskewed_repeats.union(skewed_repeats))


def _shared_segments(
    texts: DataFrame, anchor_length: int, width: int, stage: Stage
) -> DataFrame:
    """Return the segments whose anchor occurs more than once, including their bytes."""

    def segment_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, "data"):
            extracted = [
                _extract_segments(data, anchor_length, width)
                for data in batch["data"].to_pylist()
            ]
            row_indices = np.repeat(
                np.arange(len(extracted)), [len(arrays[0]) for arrays in extracted]
            )
            columns = [
                np.concatenate(chunks) for chunks in zip(*extracted, strict=True)
            ]
            yield pa.record_batch(
                [
                    batch["tag"].take(row_indices),
                    batch["copies"].take(row_indices),
                    *columns,
                ],
                names=["tag", "copies", "anchor", "start", "lead", "length"],
            )

    texts = texts.withColumn("tag", F.xxhash64("owner"))
    with staging(texts.sparkSession) as temp_stage:
        segments = temp_stage(
            texts.select("tag", "copies", "data").mapInArrow(
                segment_batches, _SEGMENT_SCHEMA
            )
        )
        anchor_counts = segments.groupBy("anchor").agg(F.sum("copies").alias("uses"))
        shared = segments.join(
            temp_stage(anchor_counts.filter("uses > 1").select("anchor")),
            "anchor",
            "semi",
        )
        segment_struct = F.struct("anchor", "start", "lead", "length")
        segments_by_tag = temp_stage(
            shared.groupBy("tag").agg(F.collect_set(segment_struct).alias("cuts"))
        )
        occurrences = texts.join(segments_by_tag, "tag").select(
            "owner", "copies", "data", F.inline("cuts")
        )
        occurrences = occurrences.withColumn(
            "data", F.substring("data", F.col("start") + 1, F.col("length"))
        )
        return stage(occurrences.drop("length").withColumn("segment", _digest("data")))


def _extract_segments(
    data: bytes, anchor_length: int, width: int
) -> tuple[np.ndarray, ...]:
    """Return each segment's anchor hash, start offset, relative anchor offset and length."""
    anchors = np.empty(len(data) - width + 1, np.int32)
    for offset in range(0, len(anchors), SLICE_BYTES):
        block = data[offset : offset + SLICE_BYTES + width - 1]
        anchors[offset : offset + SLICE_BYTES] = (
            _find_anchors(block, anchor_length, width) + offset
        )
    run_offsets = find_run_offsets(anchors).astype(np.int32)
    starts, anchors = run_offsets[:-1], anchors[run_offsets[:-1]]
    anchor_bytes = (
        data[offset : offset + anchor_length] for offset in anchors.tolist()
    )
    hashes = b"".join(map(xxhash.xxh3_64_digest, anchor_bytes))
    return (
        np.frombuffer(hashes, np.int64),
        starts,
        anchors - starts,
        run_offsets[1:] - starts + width - 1,
    )


def _find_anchors(data: bytes, anchor_length: int, width: int) -> np.ndarray:
    """Return the start offset of each window's anchor, choosing the leftmost on hash ties."""
    hashes = reduce_sliding_windows(
        BYTE_HASHES.take(np.frombuffer(data, np.uint8)),
        anchor_length,
        lambda left, right, step: left * np.uint32(pow(_HASH_BASE, step, 1 << 32))
        + right,
    )
    packed_keys = (hashes.astype(np.int64) << 31) | np.arange(len(hashes))
    min_keys = reduce_sliding_windows(
        packed_keys, width - anchor_length + 1, lambda a, b, _: np.minimum(a, b)
    )
    return (min_keys & 0x7FFFFFFF).astype(np.int32)


def _scan_distinct_segments(distinct: DataFrame, min_length: int) -> DataFrame:
    def scan_suffix_arrays(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, itemgetter(0)):
            segments, repeats = [Segment(*row[1:]) for row in group], defaultdict(list)
            for repeat, occurrences in find_repeat_groups(segments, min_length):
                digest = hashlib.md5(repeat).digest()
                for segment_index, start in occurrences:
                    repeats[segment_index].append((digest, start, start + len(repeat)))
            yield from (
                (hashlib.md5(segments[i].data).digest(), spans)
                for i, spans in repeats.items()
            )

    # A separate partition key stops Spark from sharing this shuffle with an upstream join, which
    # keeps that join eligible for skew optimization.
    partitioned = distinct.repartition(F.xxhash64("anchor")).sortWithinPartitions(
        "anchor"
    )
    return map_records(
        partitioned.select("anchor", *Segment._fields),
        scan_suffix_arrays,
        _SEGMENT_REPEATS_SCHEMA,
    )


def _digest(data: str) -> Column:
    return F.unhex(F.md5(data))


def _with_repeated_spans(
    documents: DataFrame,
    config: RepeatSearchConfig | None,
    whole_characters: bool = False,
) -> DataFrame:
    """Return each document as ``row``, with its repeated ``spans`` and remaining bytes (``kept``)."""
    with staging(documents.sparkSession) as stage:
        occurrences, segment_repeats = scan_segments(
            documents, config or RepeatSearchConfig(), stage
        )
        # Every repeat in a segment covers its anchor, so their union is one contiguous interval.
        intervals = segment_repeats.select(
            "segment",
            F.array_min("repeats.start").alias("low"),
            F.array_max("repeats.end").alias("high"),
        )
        interval = F.expr("struct(start + low AS start, start + high AS end)")
        by_row = occurrences.join(intervals, "segment").groupBy(
            F.col("owner").alias("row_key")
        )
        intervals_by_row = reliable_checkpoint(
            by_row.agg(F.sort_array(F.collect_set(interval)).alias("stretches"))
        )

    def remove_batch_spans(texts: pa.Array, intervals: pa.Array) -> pa.Array:
        results = [
            (
                _remove_spans(data.as_py(), row_intervals.values, whole_characters)
                if row_intervals.is_valid
                else None
            )
            for data, row_intervals in zip(texts, intervals, strict=True)
        ]
        return pa.array(
            results, pa.struct({"spans": pa.list_(_SPAN_TYPE), "kept": pa.binary()})
        )

    schema = "spans array<struct<start: int, end: int>>, kept binary"
    data = F.coalesce(F.col("row.text").cast("binary"), F.lit(b""))
    # Mark the UDF as nondeterministic so a filter on its result does not evaluate it again.
    remove_spans_udf = F.arrow_udf(remove_batch_spans, schema).asNondeterministic()
    joined = join_results(documents, intervals_by_row)
    joined = joined.withColumn(
        "cut", remove_spans_udf(F.when(F.isnotnull("stretches"), data), "stretches")
    )
    spans = F.coalesce("cut.spans", F.array())
    remaining = F.coalesce("cut.kept", data)
    return joined.select(
        "row_key", "row", spans.alias("spans"), remaining.alias("kept")
    )


def _remove_spans(
    data: bytes, intervals: pa.Array, whole_characters: bool
) -> tuple[list, bytes]:
    """Merge sorted intervals into spans and return the spans and the bytes outside them."""
    starts, ends = merge_spans(*(bounds.to_numpy() for bounds in intervals.flatten()))
    parts = [data[a:b] for a, b in zip([0, *ends], [*starts, len(data)], strict=True)]
    if whole_characters:
        parts = [part.decode(errors="ignore").encode() for part in parts]
    return list(zip(starts, ends, strict=True)), b"".join(parts)
