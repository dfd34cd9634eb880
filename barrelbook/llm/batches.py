"""Utilities for size-bounded Arrow batches and ragged arrays stored as flat values and offsets."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Yield slices of about ``limit`` string bytes or list items, without splitting any value."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    slice_ids = (
        np.cumsum(length_func(values).fill_null(0).to_numpy(), dtype=np.int64) // limit
    )
    return (slice(*bounds) for bounds in pairwise(find_run_offsets(slice_ids).tolist()))


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches using ``iter_slices`` on ``column`` to bound downstream memory usage."""
    yield from (
        batch[span] for batch in batches for span in iter_slices(batch[column], limit)
    )
    # Arrow would otherwise retain its peak allocation while this worker idles alongside others.
    pa.default_memory_pool().release_unused()


def make_sliced_udf(
    function: Callable[[pa.Array], pa.Array], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that applies ``function`` to each input slice from ``iter_slices``."""

    def apply(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(values[span]) for span in iter_slices(values)]
        )

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, return_type)


def map_records(
    df: DataFrame,
    function: Callable[[Iterator[tuple]], Iterator[tuple]],
    schema: str,
    rows_per_batch: int = 1000,
) -> DataFrame:
    """Stream each partition through a tuple generator, using Arrow batches for input and output."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        results = function(
            record for batch in batches for record in _iter_records(batch)
        )
        while batch_rows := list(islice(results, rows_per_batch)):
            yield pa.record_batch(
                list(zip(*batch_rows, strict=True)), schema=arrow_schema
            )

    apply.__name__ = function.__name__
    return df.mapInArrow(apply, schema)


def _iter_records(batch: pa.RecordBatch, chunk_size: int = 256) -> Iterator[tuple]:
    for start in range(0, len(batch), chunk_size):
        columns = batch.slice(start, chunk_size).columns
        yield from zip(*(column.to_pylist() for column in columns), strict=True)


def lengths_to_offsets(lengths: Iterable[int]) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_parent_indices(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that each flattened value belongs to."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def pack_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack the raw bytes of each segment into one Arrow binary value."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def unpack_binary(
    array: pa.Array, dtype: np.typing.DTypeLike
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack ``pack_binary`` output, or a string array's bytes, into flat values and offsets."""
    array = array.cast(pa.binary())
    itemsize = np.dtype(dtype).itemsize
    _, byte_offsets, data = array.buffers()
    byte_offsets = np.frombuffer(
        byte_offsets, np.int32, len(array) + 1, 4 * array.offset
    ).astype(np.int64)
    offsets = (byte_offsets - byte_offsets[0]) // itemsize
    return np.frombuffer(data or b"", dtype, offsets[-1], byte_offsets[0]), offsets
