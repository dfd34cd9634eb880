"""Shuffles of many small records, which travel in compressed blocks instead of a row each.

Records are numpy arrays with named fields. A block holds them field by field, so that like values
lie together, and Spark brings the blocks of one *shard* to one task.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import reduce
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barrelbook.llm.batches import find_run_offsets
from barrelbook.llm.hashing import roll

SHARD_BLOCK_SCHEMA = "shard int, size bigint, block binary"
CHUNK_RECORDS = 1 << 18


def to_block(records: np.ndarray) -> bytes:
    """The number of records, followed by their compressed fields."""
    fields = b"".join(records[name].copy() for name in records.dtype.names)
    return len(records).to_bytes(8, "little") + pa.compress(
        fields, "zstd", asbytes=True
    )


def from_block(block: pa.Scalar, dtype: np.dtype) -> np.ndarray:
    """The records that ``to_block`` was given."""
    data = block.as_buffer()
    records = np.empty(int.from_bytes(data[:8].to_pybytes(), "little"), dtype)
    fields = pa.decompress(data[8:], records.nbytes, "zstd")
    start = 0
    for name in dtype.names:
        records[name] = np.frombuffer(fields, dtype[name], len(records), start)
        start += records[name].nbytes
    return records


def joined(parts: Iterable[np.ndarray], dtype: np.dtype) -> np.ndarray:
    """All records in one array."""
    # As plain bytes they are copied at once, rather than field by field.
    plain = np.dtype((np.void, dtype.itemsize))
    arrays = [np.asarray(part).view(plain) for part in parts]
    return np.concatenate([np.empty(0, plain), *arrays]).view(dtype)


def coalesce_chunks(
    parts: Iterable[np.ndarray], size: int = CHUNK_RECORDS
) -> Iterator[np.ndarray]:
    """The same records, with small parts joined until they have ``size``. None is empty."""
    waiting, count = [], 0
    for part in parts:
        waiting.append(part)
        count += len(part)
        if count >= size:
            chunk = joined(waiting, part.dtype)
            waiting = []
            count = 0
            yield chunk
    if count:
        yield joined(waiting, waiting[0].dtype)


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each key among the distinct ones, and one place where each of those stands."""
    numbers, distinct = pd.factorize(keys)
    places = np.empty(len(distinct), np.intp)
    places[numbers] = np.arange(len(keys))
    return numbers, places


def sum_by_key(
    parts: Iterable[np.ndarray],
    dtype: np.dtype,
    keys: Sequence[str],
    values: Sequence[str],
) -> np.ndarray:
    """One record for each combination of the hashes ``keys``, with the sums of its ``values``.

    Parts are folded in as they come, so memory follows the distinct keys and not their repeats.
    """

    def folded(records: np.ndarray) -> np.ndarray:
        numbers, places = factorize(reduce(roll, [records[name] for name in keys]))
        sums = records.take(places)
        for name in values:
            sums[name] = np.bincount(numbers, records[name])
        return sums

    waiting, count, limit = [], 0, 2 * CHUNK_RECORDS
    for part in parts:
        if count > limit:
            waiting = [folded(joined(waiting, dtype))]
            count = len(waiting[0])
            limit = max(limit, 2 * len(waiting[0]))
        waiting.append(part)
        count += len(part)
    return folded(joined(waiting, dtype))


def hash_to_bucket(hashes: np.ndarray, count: int) -> np.ndarray:
    """A number below ``count`` for each hash, by its top bits."""
    buckets = (hashes >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
    return buckets.astype(np.min_scalar_type(count))


def partition_by_shard(records: np.ndarray, shards: np.ndarray) -> pa.RecordBatch:
    """A ``DEALT`` row for each shard that gets any of the records."""
    order = np.argsort(shards, kind="stable")
    runs = find_run_offsets(shards[order])
    blocks = [to_block(records.take(order[start:end])) for start, end in pairwise(runs)]
    numbers = shards[order[runs[:-1]]].astype(np.int32)
    columns = [numbers, np.diff(runs), pa.array(blocks, pa.binary())]
    return pa.record_batch(columns, names=["shard", "size", "block"])


def estimate_skew_factors(sample: DataFrame, shard_count: int) -> dict[int, int]:
    """How many usual tasks each overfull shard would fill, going by a ``DEALT`` sample."""
    sizes = dict(sample.groupBy("shard").agg(F.sum("size")).collect())
    usual = sum(sizes.values()) / shard_count
    return {
        shard: count
        for shard, size in sizes.items()
        if (count := round(size / usual)) > 1
    }


def map_shards(
    sides: Sequence[tuple[DataFrame, np.dtype]],
    shard_count: int,
    function: Callable[..., Iterator[pa.RecordBatch]],
    schema: str,
    copies: Mapping[int, int] | None = None,
) -> DataFrame:
    """Call ``function`` for each shard, with a stream of its records from each ``DEALT`` frame.

    The streams must be read in their order. Unlike in a cogroup, none has to fit in memory. A shard
    with ``copies`` runs in so many tasks, each with part of the last side and all of the others.
    """
    dtypes, last = [dtype for _, dtype in sides], len(sides) - 1

    def streams(rows: Iterator[tuple]) -> Iterator[Iterator[np.ndarray]]:
        head = next(rows)

        def stream(side: int) -> Iterator[np.ndarray]:
            nonlocal head
            while head is not None and head[1] == side:
                yield from_block(head[2], dtypes[side])
                head = next(rows, None)

        return map(stream, range(len(dtypes)))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        columns = (
            (b["shard"].to_pylist(), b["side"].to_pylist(), b["block"]) for b in batches
        )
        rows = (row for own in columns for row in zip(*own, strict=True))
        for _, own in groupby(rows, itemgetter(0)):
            yield from function(*streams(own))
        pa.default_memory_pool().release_unused()

    apply.__name__ = function.__name__
    count = F.lit(1)
    if copies:
        by_shard = F.map_from_arrays(F.lit(list(copies)), F.lit(list(copies.values())))
        count = F.least(F.coalesce(by_shard[F.col("shard")], count), F.lit(shard_count))
    every, one = (
        F.explode(F.sequence(F.lit(0), count - 1)),
        F.spark_partition_id() % count,
    )
    frames = [
        frame.select(
            "*",
            F.lit(side).alias("side"),
            (one if side == last else every).alias("copy"),
        )
        for side, (frame, _) in enumerate(sides)
    ]
    task = (F.col("shard") + F.col("copy")) % shard_count
    tasks = reduce(DataFrame.union, frames).repartitionById(shard_count, task)
    return tasks.sortWithinPartitions("shard", "side").mapInArrow(apply, schema)
