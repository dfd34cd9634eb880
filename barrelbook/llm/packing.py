"""Bin-pack documents into training sequences, splitting only those that exceed the capacity.

Uses the minimum bin slack heuristic (Gupta and Ho, 1999; Fleszar and Hindi, 2002): each sequence
starts with the longest remaining piece, and a subset-sum search finds the pieces that best fill it.
This needs only a histogram of piece lengths, so a single packing plan covers the whole corpus and
its size depends only on the capacity. Spark builds the histogram, ranks the pieces within each
length, and joins them to the plan to assign each one a position.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.functions.columns import quoted
from barrelbook.llm.batches import (
    split_batches,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
)
from barrelbook.llm.documents import (
    document_id,
    get_range_count,
    read_documents,
    sanitize_text,
)
from barrelbook.llm.tokens import BATCH_BYTES, TokenEncoder, get_vocabulary_path
from barrelbook.session import reliable_checkpoint

MAX_SEQUENCE_LENGTH = 2048
TOKENIZER_FILE = "word_bpe_49k.json"

_PIECE_SCHEMA = (
    "doc_id bigint, piece int, start bigint, length bigint, token_ids binary"
)
# Each plan row assigns the pieces of one length with rank in [first_rank, end_rank) to consecutive
# sequences starting at first_sequence. Each gets per_sequence pieces, starting at first_offset.
_PLAN_SCHEMA = (
    "length bigint, first_rank bigint, end_rank bigint, per_sequence bigint, "
    "first_sequence bigint, first_offset bigint"
)


def tokenize_and_split(
    documents: DataFrame,
    tokenizer_file: str,
    capacity: int = MAX_SEQUENCE_LENGTH,
    eos_id: int = 0,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split into pieces of up to ``capacity`` tokens.

    Only a document's last piece can be shorter than ``capacity``. Each output row has ``doc_id``,
    a zero-based ``piece`` index, its ``start`` offset in the document, its ``length``, and
    ``token_ids`` as little-endian 32-bit integers. A null or empty text produces one single-token
    piece. Duplicate rows are preserved, extra columns are ignored, and empty input produces empty
    output.
    """
    encoder = TokenEncoder(documents.sparkSession, tokenizer_file, eos_id, "<u4")

    def split_documents(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=BATCH_BYTES):
            token_ids, offsets = encoder.encode(batch["text"])
            first_piece_idx = lengths_to_offsets(-(-np.diff(offsets) // capacity))
            doc_idx = offsets_to_parent_indices(first_piece_idx)
            piece_idx = np.arange(len(doc_idx)) - first_piece_idx[doc_idx]
            boundaries = np.append(
                offsets[doc_idx] + piece_idx * capacity, len(token_ids)
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * capacity,
                    "length": np.diff(boundaries),
                    "token_ids": pack_binary(token_ids, boundaries),
                }
            )

    return documents.select(document_id(), sanitize_text()).mapInArrow(
        split_documents, _PIECE_SCHEMA
    )


def pack_pieces(pieces: DataFrame, capacity: int = MAX_SEQUENCE_LENGTH) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset`` in it, both zero-based and contiguous.

    ``pieces`` must have a ``length`` between 1 and ``capacity``; other columns are passed through.
    Pieces of equal length are assigned in row hash order, so the result does not depend on
    partitioning. Each duplicate row gets its own position.
    """
    row_hash = F.xxhash64(
        *[quoted(name) for name, dtype in pieces.dtypes if "map<" not in dtype]
    )
    hashed_pieces = reliable_checkpoint(
        pieces.select("length", row_hash.alias("lot"), F.struct("*").alias("row"))
    )
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    length_counts = dict(hashed_pieces.groupBy(valid_length).count().collect())
    if None in length_counts:
        raise ValueError(
            f"{length_counts[None]} pieces have no length from 1 to {capacity}."
        )
    plan = pieces.sparkSession.createDataFrame(
        list(_iter_plan_rows(length_counts, capacity)), _PLAN_SCHEMA
    )
    assigned = _rank_within_length(hashed_pieces, length_counts).join(
        F.broadcast(plan), "length"
    )
    assigned = assigned.filter("rank >= first_rank AND rank < end_rank")
    sequence_id = F.expr("first_sequence + (rank - first_rank) DIV per_sequence")
    offset = F.expr("first_offset + (rank - first_rank) % per_sequence * length")
    row = F.col("row").withField("sequence_id", sequence_id).withField("offset", offset)
    return assigned.select(row.alias("row")).select("row.*")


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine packed pieces into one row per sequence: ``token_ids``, ``doc_ids``, ``offsets``."""
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.array_sort(
                F.collect_list(F.struct("offset", "doc_id", "token_ids"))
            ).alias("parts")
        )
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack the corpus into 2048-token sequences and return each piece's position and checksum."""
    pieces = tokenize_and_split(
        read_documents(spark, data_dir), get_vocabulary_path(TOKENIZER_FILE)
    )
    return pack_pieces(
        pieces.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    )


def pack_min_slack(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[Counter, int]]:
    """Pack a length histogram, yielding each packing pattern and the number of sequences using it.

    A pattern counts the pieces of each length in one sequence. It stays optimal while enough of
    those pieces remain, so it is reused without another search.
    """
    length_counts = {
        length: length_counts[length]
        for length in sorted(length_counts, reverse=True)
        if length_counts[length]
    }
    while length_counts:
        longest = next(iter(length_counts))
        pattern = solve_subset_sum(
            {**length_counts, longest: length_counts[longest] - 1}, capacity - longest
        )
        pattern[longest] += 1
        n_sequences = min(
            length_counts[length] // count for length, count in pattern.items()
        )
        for length, count in pattern.items():
            length_counts[length] -= n_sequences * count
            if not length_counts[length]:
                del length_counts[length]
        yield pattern, n_sequences


def solve_subset_sum(length_counts: Mapping[int, int], capacity: int) -> Counter:
    """Return the multiset of lengths with the largest sum that does not exceed ``capacity``.

    Bit ``s`` of ``reachable`` is set if some subset sums to ``s``. The search follows the order of
    ``length_counts`` and stops at the first exact fit, which saves later lengths for small gaps.
    """
    reachable = 1
    capacity_mask = (2 << capacity) - 1
    steps = []
    for length, count in length_counts.items():
        for _ in range(min(count, capacity // length)):
            steps.append((length, reachable))
            reachable |= (reachable << length) & capacity_mask
        if reachable >> capacity:
            break
    selected = Counter()
    remaining = reachable.bit_length() - 1
    for length, prev_reachable in reversed(steps):
        if not (prev_reachable >> remaining) & 1:
            selected[length] += 1
            remaining -= length
    return selected


def _rank_within_length(
    hashed_pieces: DataFrame, length_counts: Mapping[int, int]
) -> DataFrame:
    """Add a zero-based rank within each length. Frequent lengths get more buckets to limit skew."""
    spark = hashed_pieces.sparkSession
    total = sum(length_counts.values())
    n_buckets = get_range_count(spark)
    bits = [
        (length, (n * n_buckets // total or 1).bit_length())
        for length, n in length_counts.items()
    ]
    bits = F.broadcast(spark.createDataFrame(bits, "length bigint, bits int"))
    bucketed = hashed_pieces.join(bits, "length").withColumn(
        "lane", F.expr("shiftright(lot, 64 - bits)")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lane"))
    bucket_offsets = (
        bucketed.groupBy("length", "lane")
        .count()
        .withColumn("earlier", running_count - F.col("count"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "lane").orderBy("lot")
    )
    return bucketed.join(bucket_offsets, ["length", "lane"]).withColumn(
        "rank", F.col("earlier") + rank_in_bucket - 1
    )


def _iter_plan_rows(
    length_counts: Mapping[int, int], capacity: int
) -> Iterator[tuple[int, ...]]:
    next_rank, sequence_id = Counter(), 0
    for pattern, n_sequences in pack_min_slack(length_counts, capacity):
        offset = 0
        for length, count in sorted(pattern.items(), reverse=True):
            yield length, next_rank[length], next_rank[
                length
            ] + n_sequences * count, count, sequence_id, offset
            next_rank[length] += n_sequences * count
            offset += length * count
        sequence_id += n_sequences
