"""Test that record blocks reach their shard intact, regardless of partitioning."""

import numpy as np
import pyarrow as pa

from barrelbook.llm.blocks import (
    CHUNK_RECORDS,
    SHARD_BLOCK_SCHEMA,
    estimate_skew_factors,
    partition_by_shard,
    map_shards,
    sum_by_key,
)

RECORD_DTYPE = np.dtype([("key", "u8"), ("count", "i8")])


def make_unit_count_records(keys):
    return np.rec.fromarrays([keys, np.ones(len(keys))], RECORD_DTYPE)


def test_incremental_aggregation_counts_all_records():
    chunks = [make_unit_count_records(np.arange(CHUNK_RECORDS) % 1024)] * 7
    sums = sum_by_key(chunks, RECORD_DTYPE, ["key"], ["count"])
    assert sorted(sums.tolist()) == [
        (key, 7 * CHUNK_RECORDS // 1024) for key in range(1024)
    ]
    assert len(sum_by_key([], RECORD_DTYPE, ["key"], ["count"])) == 0


def test_skewed_shard_is_split_across_tasks_with_build_side_replicated(spark):
    def make_blocks_df(keys, num_partitions):
        rows = (
            partition_by_shard(
                make_unit_count_records(keys), np.array(keys)
            ).to_pylist()
            * num_partitions
        )
        return spark.createDataFrame(
            spark.sparkContext.parallelize(rows, num_partitions), SHARD_BLOCK_SCHEMA
        )

    def summarize_sides(build_chunks, stream_chunks):
        keys = [key for chunk in build_chunks for key in chunk["key"].tolist()]
        yield pa.record_batch(
            {"held": [keys], "streamed": [sum(map(len, stream_chunks))]}
        )

    build_df = make_blocks_df([0, 1, 2, 3], 2)
    stream_df = make_blocks_df([0, 1, *[3] * 98], 4)
    skew_factors = estimate_skew_factors(stream_df, 4)
    assert skew_factors == {3: 4}
    sides = [(build_df, RECORD_DTYPE), (stream_df, RECORD_DTYPE)]
    schema = "held array<bigint>, streamed bigint"
    calls = sorted(
        map(
            tuple, map_shards(sides, 4, summarize_sides, schema, skew_factors).collect()
        )
    )
    assert calls == [([0, 0], 4), ([1, 1], 4), ([2, 2], 0), *[([3, 3], 98)] * 4]
