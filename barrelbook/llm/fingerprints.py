"""Content-defined chunking fingerprints that are robust to inserted, deleted or moved text.

A gear hash of the last 32 bytes determines chunk boundaries, so identical passages are chunked the
same way regardless of position. The boundary condition is strict below the target chunk size and
lenient above it, which normalizes chunk sizes (Xia et al., "FastCDC", 2016). Fingerprinting and
containment are both column expressions and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions.columns import ColumnOrName, as_column
from barrelbook.llm.batches import make_sliced_udf
from barrelbook.llm.hashing import BYTE_HASHES, reduce_sliding_windows

TARGET_CHUNK_BYTES = 64
GEAR_WINDOW_BYTES = 32
# Chunk sizes range from target / factor to target * factor. The per-byte boundary probability is
# 1 / (target * factor) below the target size and factor / target above it.
CHUNK_SIZE_FACTOR = 4


def compute_fingerprint(
    text: ColumnOrName, target_bytes: int = TARGET_CHUNK_BYTES
) -> Column:
    """Return a text's distinct chunks as sorted, comma-separated ``digest:bytes`` entries.

    Identical texts have identical fingerprints. Null or empty text gives an empty fingerprint, and
    long text is never truncated. The result does not depend on other rows or columns.
    """
    if target_bytes <= CHUNK_SIZE_FACTOR:
        raise ValueError(
            f"Chunks must usually be longer than {CHUNK_SIZE_FACTOR} bytes."
        )

    def fingerprint_bytes(data: bytes | None) -> str:
        unique_chunks = set(iter_chunks(data or b"", target_bytes))
        return ",".join(
            sorted(f"{xxhash.xxh3_64_hexdigest(c)}:{len(c)}" for c in unique_chunks)
        )

    def fingerprint_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint_bytes(data) for data in texts.to_pylist()], pa.string()
        )

    return make_sliced_udf(fingerprint_texts, "string")(as_column(text).cast("binary"))


def compute_containment(fingerprint: ColumnOrName, other: ColumnOrName) -> Column:
    """Return the fraction (0 to 1) of ``fingerprint``'s bytes in chunks shared with ``other``.

    An empty or null fingerprint scores 1 against another empty or null one, and 0 otherwise.
    """

    def parse_entries(column: ColumnOrName) -> Column:
        return F.array_remove(
            F.split(F.coalesce(as_column(column), F.lit("")), ","), ""
        )

    def sum_bytes(entries: Column) -> Column:
        sizes = F.transform(
            entries, lambda entry: F.substring_index(entry, ":", -1).cast("bigint")
        )
        return F.aggregate(
            sizes, F.lit(0).cast("bigint"), lambda total, size: total + size
        )

    shared = F.array_intersect(parse_entries(fingerprint), parse_entries(other))
    containment = F.try_divide(sum_bytes(shared), sum_bytes(parse_entries(fingerprint)))
    return F.coalesce(containment, (F.size(parse_entries(other)) == 0).cast("double"))


def iter_chunks(data: bytes, target_bytes: int = TARGET_CHUNK_BYTES) -> Iterator[bytes]:
    """Yield the content-defined chunks of ``data`` in order."""
    gear_values = np.zeros(GEAR_WINDOW_BYTES + len(data), np.uint32)
    gear_values[GEAR_WINDOW_BYTES:] = BYTE_HASHES.take(np.frombuffer(data, np.uint8))
    # hashes[i] covers the window of bytes immediately before position i.
    hashes = reduce_sliding_windows(
        gear_values, GEAR_WINDOW_BYTES, lambda left, right, step: (left << step) + right
    )
    strict_matches = (
        hashes < (1 << 32) // (target_bytes * CHUNK_SIZE_FACTOR)
    ).tobytes()
    lenient_matches = (hashes < (1 << 32) * CHUNK_SIZE_FACTOR // target_bytes).tobytes()
    start = 0
    while start < len(data):
        target_end = start + target_bytes
        max_end = start + target_bytes * CHUNK_SIZE_FACTOR
        end = strict_matches.find(
            1, start + target_bytes // CHUNK_SIZE_FACTOR, target_end
        )
        if end < 0:
            end = lenient_matches.find(1, target_end, max_end)
        if end < 0:
            end = max_end
        yield data[start:end]
        start = end
