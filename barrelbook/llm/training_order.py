"""Write a tokenized corpus as shards in training order.

Documents are concatenated and split into fixed-length sequences. A keyed permutation assigns each
sequence a slot without a lookup table or sort, and each range of slots becomes one file. Slot ``s``
is stored in shard ``s // sequences_per_shard`` at an offset of ``s % sequences_per_shard`` strides,
so a trainer can read sequentially and resume from a slot number alone::

    <folder>/shard-00000000.bin    little-endian token ids, no header
    <folder>/<index>/sequences/    Parquet: each slot's sequence id, location and checksum
    <folder>/<index>/documents/    Parquet: each document's offset in the unshuffled stream
    <folder>/layout.json           points to the index; written last as the commit marker
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterable, Iterator
from dataclasses import asdict, dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.llm.batches import (
    split_batches,
    map_records,
    lengths_to_offsets,
    offsets_to_parent_indices,
    pack_binary,
    unpack_binary,
)
from barrelbook.llm.documents import (
    document_id,
    get_range_count,
    read_documents,
    sanitize_text,
)
from barrelbook.llm.hashing import mix64
from barrelbook.llm.staging import Stage, staging
from barrelbook.llm.tokens import BATCH_BYTES, TokenEncoder, get_vocabulary_path
from barrelbook.session import get_job_folder
from barrelbook.sources.files import resolve_filesystem, whole_file
from barrelbook.sources.store import FileStore
from barrelbook.sources.tables import create_empty_df

VOCABULARY = "byte_bpe_50k.json"
END_OF_TEXT = 50256
FEISTEL_ROUNDS = 6
# Write the shards in this many passes, so only part of the shuffle data is on disk at a time.
PASSES = 4
LAYOUT_FILE = "layout.json"

_SEQUENCE_SCHEMA = (
    "slot bigint, sequence_id bigint, shard string, byte_offset bigint, "
    "n_tokens bigint, ids_crc32 bigint"
)


@dataclass(frozen=True)
class ShardLayout:
    """Metadata a reader needs to locate a slot."""

    n_sequences: int
    sequence_length: int
    sequences_per_shard: int
    dtype: str
    key: int
    # Each attempt gets a unique index folder, so a retry never conflicts with an aborted run.
    index: str = field(default_factory=lambda: f"index-{uuid.uuid4().hex}")

    @property
    def stride(self) -> int:
        """The size of one sequence in bytes."""
        return self.sequence_length * np.dtype(self.dtype).itemsize

    @property
    def n_shards(self) -> int:
        """The number of shard files. Only the last may be partially filled."""
        return -(-self.n_sequences // self.sequences_per_shard)

    def slots(self, shard: int) -> range:
        """Return the range of slots stored in a shard."""
        first_slot = shard * self.sequences_per_shard
        return range(
            first_slot, min(first_slot + self.sequences_per_shard, self.n_sequences)
        )


def shard_name(shard: int) -> str:
    """Return the file name of a shard."""
    return f"shard-{shard:08d}.bin"


def permute(indices: np.ndarray, size: int, key: int) -> np.ndarray:
    """Map each index through the permutation of ``range(size)`` determined by ``key``.

    A Feistel network permutes a domain rounded up to the next power of four. Out-of-range values
    are permuted again until they are in range (cycle walking), averaging under four iterations.
    """
    if len(indices) and not 0 <= indices.min() <= indices.max() < size:
        raise ValueError(f"Only numbers from 0 to below {size} can be permuted.")
    half_bits = np.uint64(max(((size - 1).bit_length() + 1) // 2, 1))
    mask = (np.uint64(1) << half_bits) - np.uint64(1)
    seed = mix64(np.array([key % 2**64], np.uint64))
    round_keys = mix64(seed + np.arange(FEISTEL_ROUNDS, dtype=np.uint64))
    values = indices.astype(np.uint64)
    pending = np.arange(len(indices))
    while len(pending):
        left = values[pending] >> half_bits
        right = values[pending] & mask
        for round_key in round_keys:
            left, right = right, left ^ (mix64(right ^ round_key) & mask)
        values[pending] = (left << half_bits) | right
        pending = pending[values[pending] >= size]
    return values.astype(np.int64)


def write_training_order(
    documents: DataFrame,
    folder: str,
    tokenizer_file: str,
    end_id: int,
    key: int = 0,
    sequence_length: int = 2048,
    sequences_per_shard: int = 4096,
) -> DataFrame:
    """Write the shards to a new or uncommitted folder and return its ``sequences`` table.

    Each document is followed by ``end_id``, which also pads the last sequence. Null and empty texts
    produce only that id, and duplicate rows are written once per occurrence. The files depend on
    the rows and the ``key``, never on partitioning. Empty input gives a layout with no shards.
    Long texts span as many sequences as needed, and other columns are ignored.
    """
    spark = documents.sparkSession
    store = FileStore(spark, folder)
    if store.is_file(LAYOUT_FILE):
        raise FileExistsError(f"{store.uri} already holds a training order.")
    encoder = TokenEncoder(spark, tokenizer_file, end_id)
    with staging(spark) as stage:
        token_stream, n_tokens = _tokenize_and_shuffle(documents, encoder, stage)
        n_sequences = -(-n_tokens // sequence_length)
        layout = ShardLayout(
            n_sequences, sequence_length, sequences_per_shard, encoder.dtype.str, key
        )
        shards = range(layout.n_shards)
        shards_per_pass = max(-(-layout.n_shards // PASSES), 1)
        sequence_dfs = [
            stage(
                _write_shards(
                    token_stream,
                    layout,
                    shards[start : start + shards_per_pass],
                    store.uri,
                )
            )
            for start in shards[::shards_per_pass]
        ]
        sequences = reduce(
            DataFrame.union, sequence_dfs, create_empty_df(spark, _SEQUENCE_SCHEMA)
        )
        index_uri = f"{store.uri}/{layout.index}"
        sequences.write.parquet(f"{index_uri}/sequences")
        token_stream.select("doc_id", "start", "n_tokens").write.parquet(
            f"{index_uri}/documents"
        )
    if not store.claim(LAYOUT_FILE, json.dumps(asdict(layout))):
        raise FileExistsError(f"Another run wrote to {store.uri} at the same time.")
    return spark.read.schema(_SEQUENCE_SCHEMA).parquet(f"{index_uri}/sequences")


def read_layout(spark: SparkSession, folder: str) -> ShardLayout:
    """Read the shard layout from a committed folder."""
    return ShardLayout(**json.loads(FileStore(spark, folder).read_text(LAYOUT_FILE)))


def read_training_order(
    spark: SparkSession, folder: str, from_slot: int = 0
) -> DataFrame:
    """Seek to ``from_slot`` and read each ``slot`` and its ``token_ids`` in order from there."""
    uri = FileStore(spark, folder).uri
    layout = read_layout(spark, folder)

    def read_shards(rows: Iterator[tuple]) -> Iterator[tuple]:
        filesystem, root = resolve_filesystem(uri)
        for (shard,) in rows:
            slots = layout.slots(shard)
            n_skipped = min(max(from_slot - slots.start, 0), len(slots))
            with filesystem.open_input_file(f"{root}/{shard_name(shard)}") as file:
                file.seek(n_skipped * layout.stride)
                for slot in slots[n_skipped:]:
                    ids = np.frombuffer(file.read(layout.stride), layout.dtype)
                    yield slot, ids.astype(np.int32)

    shards = spark.range(from_slot // layout.sequences_per_shard, layout.n_shards)
    return map_records(shards, read_shards, "slot bigint, token_ids array<int>")


def training_order_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all documents as shuffled 2048-token sequences and return each sequence's location."""
    folder = get_job_folder(spark, "training_order")
    vocabulary_path = get_vocabulary_path(VOCABULARY)
    return write_training_order(
        read_documents(spark, data_dir), folder, vocabulary_path, END_OF_TEXT
    )


def _tokenize_and_shuffle(
    documents: DataFrame, encoder: TokenEncoder, stage: Stage
) -> tuple[DataFrame, int]:
    """Return each document's ``ids`` and global ``start`` offset, plus the total token count.

    Documents are ordered by hash, which mixes sources within a sequence.
    """
    spark = documents.sparkSession

    def tokenize(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, limit=BATCH_BYTES):
            ids, offsets = encoder.encode(batch["text"])
            with_counts = batch.append_column("n_tokens", pa.array(np.diff(offsets)))
            yield with_counts.drop_columns("text").append_column(
                "ids", pack_binary(ids, offsets)
            )

    texts = documents.select(
        document_id(), F.xxhash64("doc_id", "text").alias("lot"), sanitize_text()
    )
    tokens = texts.mapInArrow(
        tokenize, "doc_id bigint, lot bigint, n_tokens bigint, ids binary"
    )
    bucket_window = Window.partitionBy("lane").orderBy("lot", "doc_id")
    running_total = F.sum("n_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    bucket = F.shiftright("lot", 64 - get_range_count(spark).bit_length())
    tokens = stage(
        tokens.withColumn("lane", bucket).withColumn("end_in_lane", running_total)
    )

    # Safe to collect: there are only a few buckets per shuffle partition, whatever the corpus size.
    totals = sorted(tokens.groupBy("lane").agg(F.sum("n_tokens")).collect())
    *starts, n_tokens = lengths_to_offsets([total for _, total in totals]).tolist()
    bucket_offsets = [
        (bucket, start) for (bucket, _), start in zip(totals, starts, strict=True)
    ]
    bucket_offsets = F.broadcast(
        spark.createDataFrame(bucket_offsets, "lane bigint, lane_start bigint")
    )
    start = F.expr("lane_start + end_in_lane - n_tokens").alias("start")
    return (
        tokens.join(bucket_offsets, "lane").select("doc_id", start, "n_tokens", "ids"),
        n_tokens,
    )


def _write_shards(
    token_stream: DataFrame, layout: ShardLayout, shards: range, uri: str
) -> DataFrame:
    """Repartition document chunks by shard and write each of the given shards in its own task."""
    seq_len = layout.sequence_length

    def split_at_sequence_boundaries(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, offsets = unpack_binary(batch["ids"], layout.dtype)
            starts = batch["start"].to_numpy()
            chunk_offsets = lengths_to_offsets(
                (starts + np.diff(offsets) - 1) // seq_len - starts // seq_len + 1
            )
            row_indices = offsets_to_parent_indices(chunk_offsets)
            sequence_ids = (
                starts[row_indices] // seq_len
                + np.arange(len(row_indices))
                - chunk_offsets[row_indices]
            )
            chunk_starts = np.maximum(starts[row_indices], sequence_ids * seq_len)
            split_offsets = np.append(
                offsets[row_indices] + chunk_starts - starts[row_indices], len(ids)
            )
            slots = permute(sequence_ids, layout.n_sequences, layout.key)
            partition_ids = (slots // layout.sequences_per_shard - shards.start).astype(
                np.int32
            )
            columns = [
                partition_ids,
                slots,
                chunk_starts,
                pack_binary(ids, split_offsets),
            ]
            chunk_batch = pa.record_batch(
                columns, names=["task", "slot", "start", "ids"]
            )
            yield chunk_batch.filter(
                (partition_ids >= 0) & (partition_ids < len(shards))
            )

    def write_shard(chunks: Iterator[tuple]) -> Iterator[tuple]:
        buffer = np.empty((len(layout.slots(0)), seq_len), layout.dtype)
        token_counts, sequence_ids = np.zeros((2, len(buffer)), np.int64)
        for _, slot, start, data in chunks:
            shard, row = divmod(slot, layout.sequences_per_shard)
            sequence_ids[row], column = divmod(start, seq_len)
            ids = np.frombuffer(data, layout.dtype)
            buffer[row, column : column + len(ids)] = ids
            token_counts[row] += len(ids)
        slots = layout.slots(shard)
        for row in np.flatnonzero(token_counts[: len(slots)] < seq_len):
            buffer[row, token_counts[row] :] = buffer[row, token_counts[row] - 1]
        filesystem, root = resolve_filesystem(uri)
        with whole_file(filesystem, f"{root}/{shard_name(shard)}") as file:
            file.write(buffer[: len(slots)].data.cast("B"))
        for row, slot in enumerate(slots):
            location = shard_name(shard), row * layout.stride
            yield slot, sequence_ids[row], *location, token_counts[row], zlib.crc32(
                buffer[row]
            )

    chunks = token_stream.select("start", "ids")
    chunks = chunks.mapInArrow(
        split_at_sequence_boundaries, "task int, slot bigint, start bigint, ids binary"
    )
    return map_records(
        chunks.repartitionById(len(shards), "task"), write_shard, _SEQUENCE_SCHEMA
    )
