"""Find the maximal repeats in a corpus, with all their occurrences.

The suffix arrays in ``repeats`` are built per segment, so they report a long repeat as multiple
fragments. This module chains fragments whose occurrences match up to a constant offset, then
extends each chain in both directions while all its occurrences still match. That misses only
*composite* repeats, in which every window also occurs outside the repeat. A composite repeat runs
from the start of one extended chain to the end of another, so only those spans are tested. All
steps use aggregations, so there is no limit on the number of occurrences per repeat.
"""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.llm.batches import map_records
from barrelbook.llm.documents import ROW_KEY_SCHEMA, row_key
from barrelbook.llm.repeats import RepeatSearchConfig, merge_spans, scan_segments
from barrelbook.llm.staging import Stage, staging
from barrelbook.llm.suffix_array import LEFT_DIVERSE, common_prefix
from barrelbook.session import reliable_checkpoint

_CANDIDATE_SPAN_SCHEMA = (
    f"{ROW_KEY_SCHEMA}, digest binary, start int, length int, before int, after int"
)


def find_maximal_repeats(
    documents: DataFrame,
    config: RepeatSearchConfig | None = None,
    all_composites: bool = True,
) -> DataFrame:
    """Return one row per occurrence of each maximal repeat.

    The output columns are ``repeat_id``, ``length``, ``occurrences``, ``doc_id`` and ``start``,
    with lengths and offsets in UTF-8 bytes. A repeat is maximal if extending it by one byte on
    either side would lose an occurrence. Null and empty texts have no repeats, and duplicate rows
    count as separate occurrences. Long texts are not truncated, extra columns are ignored, and
    empty input produces empty output.

    Near-duplicate texts have a composite repeat between every pair of edits, which can make the
    output large. Set ``all_composites=False`` to skip the search for composite repeats; the
    remaining repeats still cover every repeated byte.
    """
    config = config or RepeatSearchConfig()
    with staging(documents.sparkSession) as stage:
        repeats = _extend_chains(documents, config, stage)
        if all_composites:
            repeats = _with_composites(documents, repeats, config.min_length, stage)
        repeat_id = F.lower(F.hex("digest")).alias("repeat_id")
        return reliable_checkpoint(
            repeats.select(
                repeat_id, "length", "occurrences", "row_key.doc_id", "start"
            )
        )


def _extend_chains(
    documents: DataFrame, config: RepeatSearchConfig, stage: Stage
) -> DataFrame:
    """Extend suffix array fragments into maximal repeats and return their occurrences."""
    segment_locations, segment_repeats = scan_segments(documents, config, stage)
    fragments = segment_locations.join(segment_repeats, "segment").withColumn(
        "piece", F.explode("repeats")
    )
    fragments = stage(
        fragments.selectExpr(
            "piece.digest",
            "owner",
            "start + piece.start AS at",
            "piece.end - piece.start AS size",
        )
    )
    chains = stage(_build_chains(fragments, stage))
    occurrences = fragments.drop("size").join(chains, "digest")
    extended = chains.join(
        _measure_common_context(documents, occurrences), "digest"
    ).withColumns(
        {
            "length": F.expr("before + length + after"),
            "first_at": F.expr("first.at - before"),
        }
    )
    # Deduplicate, since multiple chains can extend to the same repeat.
    by_repeat = extended.groupBy("first.owner", "first_at", "length", "occurrences")
    repeats = by_repeat.agg(F.min(F.struct("digest", "before")).alias("chain"))
    repeats = stage(repeats.select("chain.*", "length", "occurrences"))
    return fragments.join(repeats, "digest").selectExpr(
        "digest", "length", "occurrences", "owner AS row_key", "at - before AS start"
    )


def _build_chains(fragments: DataFrame, stage: Stage) -> DataFrame:
    """Merge overlapping or adjacent fragments that always occur together into chains.

    Each chain has its total ``length``, plus its first fragment's ``digest`` and ``first`` location.
    """
    first_locations = stage(
        fragments.groupBy("digest").agg(F.min(F.struct("owner", "at")).alias("first"))
    )
    offset_hash = F.xxhash64("owner", F.col("at") - F.col("first.at")).cast(
        "decimal(20)"
    )
    groups = fragments.join(first_locations, "digest").groupBy(
        "digest", "first", "size"
    )
    groups = groups.agg(
        F.count("*").alias("occurrences"), F.sum(offset_hash).alias("places")
    )
    partition_cols = ["first.owner", "occurrences", "places"]
    window = Window.partitionBy(*partition_cols).orderBy("first.at", "digest")
    end = F.col("first.at") + F.col("size")
    prev_max_end = F.max(end).over(window.rowsBetween(Window.unboundedPreceding, -1))
    groups = groups.withColumn("is_new", F.col("first.at") > prev_max_end)
    return (
        groups.withColumn("chain", F.count_if("is_new").over(window))
        .groupBy(*partition_cols, "chain")
        .agg(F.min(F.struct("first", "digest")).alias("head"), F.max(end).alias("end"))
        .select(
            "head.*",
            "occurrences",
            (F.col("end") - F.col("head.first.at")).alias("length"),
        )
    )


def _measure_common_context(documents: DataFrame, occurrences: DataFrame) -> DataFrame:
    """Count the bytes ``before`` and ``after`` each chain that match across all its occurrences."""

    def extract_contexts(rows: Iterator[tuple]) -> Iterator[tuple]:
        for data, spans in rows:
            starts, ends, digests = zip(*(span.values() for span in spans), strict=True)
            merged_starts, merged_ends = merge_spans(np.array(starts), np.array(ends))
            for start, end, digest in zip(starts, ends, digests, strict=True):
                idx = bisect_right(merged_starts, start) - 1
                yield digest, data[merged_starts[idx] : start][::-1], data[
                    end : merged_ends[idx]
                ]

    def common_prefix_lengths(min_values: pa.Array, max_values: pa.Array) -> pa.Array:
        return pa.array(
            map(common_prefix, min_values.to_pylist(), max_values.to_pylist()),
            pa.int32(),
        )

    def match_length(col_name: str) -> Column:
        return F.arrow_udf(common_prefix_lengths, "int")(
            F.min(col_name), F.max(col_name)
        ).alias(col_name)

    span = F.struct("at", (F.col("at") + F.col("length")).alias("end"), "digest")
    spans_by_row = occurrences.groupBy("owner").agg(
        F.sort_array(F.collect_list(span)).alias("own")
    )
    texts = documents.select(row_key().alias("owner"), F.col("text").cast("binary"))
    rows = texts.join(spans_by_row, "owner").select("text", "own")
    contexts = map_records(
        rows, extract_contexts, "digest binary, before binary, after binary", 64
    )
    return contexts.groupBy("digest").agg(match_length("before"), match_length("after"))


def _with_composites(
    documents: DataFrame, repeats: DataFrame, min_length: int, stage: Stage
) -> DataFrame:
    """Return the occurrences of all maximal repeats bounded by a start and an end in ``repeats``."""

    def generate_candidates(rows: Iterator[tuple]) -> Iterator[tuple]:
        for key, data, spans in rows:
            starts, lengths = np.array([list(span.values()) for span in spans]).T
            yield from (
                (key, *span)
                for span in _iter_candidate_spans(data, starts, lengths, min_length)
            )

    def is_diverse(byte_col: str) -> Column:
        return (F.min(byte_col) == LEFT_DIVERSE) | (F.min(byte_col) < F.max(byte_col))

    sorted_spans = F.sort_array(F.collect_set(F.struct("start", "length"))).alias("own")
    texts = documents.select(row_key(), F.col("text").cast("binary"))
    rows = texts.join(repeats.groupBy("row_key").agg(sorted_spans), "row_key")
    candidates = stage(map_records(rows, generate_candidates, _CANDIDATE_SPAN_SCHEMA))
    groups = candidates.groupBy("digest").agg(
        F.count("*").alias("occurrences"),
        (is_diverse("before") & is_diverse("after")).alias("is_maximal"),
    )
    return candidates.join(
        stage(groups.filter("is_maximal AND occurrences > 1")), "digest"
    )


def _iter_candidate_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray, min_length: int
) -> Iterator[tuple[bytes, int, int, int, int]]:
    """Yield the digest, start, length, preceding byte and following byte of each candidate span.

    A candidate runs from the start of any repeat to the end of any repeat. It is skipped if it
    contains a window that no repeat covers.
    """
    merged_starts, merged_ends = merge_spans(starts, starts + lengths - min_length + 1)
    ends = np.unique(starts + lengths).tolist()
    for start in np.unique(starts).tolist():
        end_limit = merged_ends[bisect_right(merged_starts, start) - 1] + min_length
        prev_byte = data[start - 1] if start else LEFT_DIVERSE
        hasher, hashed_end = xxhash.xxh3_128(), start
        for end in ends[
            bisect_left(ends, start + min_length) : bisect_left(ends, end_limit)
        ]:
            hasher.update(data[hashed_end:end])
            hashed_end = end
            next_byte = data[end] if end < len(data) else LEFT_DIVERSE
            yield hasher.digest(), start, end - start, prev_byte, next_byte
