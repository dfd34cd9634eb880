"""Joins and aggregations that handle skewed keys.

Spark's adaptive skew handling does not apply when one side of a join is an aggregate, or when a
later step relies on the join's partitioning. Both are common when looking up each row's feed, so
that join is salted here.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

# Approximate row count at which a group is too large for one task. By default it scales with the
# cluster's cores, as table and task sizes do, capped at the most rows a task should sort.
SKEW_THRESHOLD_SETTING = "spark.barrelbook.crowdedGroupRows"
SKEW_THRESHOLD_ROWS_PER_CORE = 5_000
MAX_SKEW_THRESHOLD_ROWS = 4_000_000
# A lookup table is broadcast only if its measured size is within this limit.
BROADCAST_BYTES_SETTING = "spark.barrelbook.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 32 << 20
# Spark sizes tasks by compressed bytes, which for a long-format table can mean many millions of
# rows. Tasks that sort or hash their rows target this row count instead.
TASK_ROWS_SETTING = "spark.barrelbook.taskRows"
DEFAULT_TASK_ROWS = 1 << 19

SAMPLE_ROWS = 50_000
_SKEW_SAMPLE_HITS = 8
# Maximum number of 64-bit words in a Bloom filter. Each key sets a few bits in a single word.
FILTER_WORDS = 1 << 20
_BITS_PER_KEY = 3

Reduction = Callable[[DataFrame], DataFrame]


def get_rows_per_task(spark: SparkSession) -> int:
    """Return the target number of rows for one task to sort or hash."""
    return int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))


def estimate_task_count(spark: SparkSession, row_count: int) -> int:
    """Return the number of tasks needed to sort or hash ``row_count`` rows."""
    return -(-row_count // get_rows_per_task(spark))


def sample_skewed_groups(
    rows: DataFrame,
    keys: Sequence[str],
    *extra_columns: Column,
    least_usual_rows: int = 0,
) -> list[Row]:
    """Sample up to ``SAMPLE_ROWS`` rows from skewed groups, with key hash and ``extra_columns``.

    Skewed groups are detected before the sample is capped, so the rest of the table cannot mask
    them, however large it is. The sample only affects partitioning, never results.
    """
    spark = rows.sparkSession
    default_threshold = min(
        SKEW_THRESHOLD_ROWS_PER_CORE * spark.sparkContext.defaultParallelism,
        MAX_SKEW_THRESHOLD_ROWS,
    )
    skew_threshold = int(
        spark.conf.get(
            SKEW_THRESHOLD_SETTING, str(max(default_threshold, least_usual_rows))
        )
    )
    return (
        rows.sample(min(_SKEW_SAMPLE_HITS / skew_threshold, 1.0), seed=0)
        .select(
            F.xxhash64(*keys).alias("key_hash"), *extra_columns, F.rand(1).alias("lot")
        )
        .withColumn("hits", F.count("*").over(Window.partitionBy("key_hash")))
        .filter(F.col("hits") >= _SKEW_SAMPLE_HITS)
        .orderBy("lot")
        .limit(SAMPLE_ROWS)
        .collect()
    )


def repartition_unless_skewed(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by ``keys`` ahead of a multi-step reduction, unless a group is skewed.

    Without skew, all steps reuse this one shuffle. Otherwise the rows are returned unchanged, so
    each step can pre-aggregate and shuffle by its own finer-grained keys.
    """
    return rows if sample_skewed_groups(rows, keys) else rows.repartition(*keys)


def gathered(rows: DataFrame, keys: Sequence[str], row_count: int) -> DataFrame:
    """Repartition up to ``row_count`` rows by ``keys``, adding partitions to bound task size."""
    spark = rows.sparkSession
    num_tasks = estimate_task_count(spark, row_count)
    if num_tasks <= 1:
        return rows.repartition(*keys)
    # A join on these keys shuffles its other side, which may be larger, into as many partitions.
    return rows.repartition(
        max(num_tasks, int(spark.conf.get("spark.sql.shuffle.partitions"))), *keys
    )


def reduce_groups(
    rows: DataFrame,
    keys: Sequence[str],
    reducer: Reduction,
    skew_reducer: Reduction | None = None,
    repeatable: bool = False,
) -> DataFrame:
    """Reduce rows grouped by ``keys``, keeping task size independent of table size.

    Rows are repartitioned with ``gathered``, and all steps of ``reducer`` reuse that shuffle. Groups
    too large for one task skip it, so each step can pre-aggregate and shuffle by its own keys; they
    use ``skew_reducer`` if given. Counting and sampling each rescan the keys.

    Set ``repeatable`` if the reduction is idempotent. The reduced skewed groups are then
    repartitioned with the rest, so a later join on ``keys`` can reuse the partitioning.
    """
    row_count = rows.count()
    rows_per_task = get_rows_per_task(rows.sparkSession)
    is_large = row_count > rows_per_task
    sample = (
        sample_skewed_groups(rows, keys, least_usual_rows=rows_per_task)
        if is_large
        else []
    )
    if not sample:
        return reducer(gathered(rows, keys, row_count))
    is_skewed = F.xxhash64(*keys).isin({row.key_hash for row in sample})
    non_skewed = rows.filter(~is_skewed)
    reduced_skewed = (skew_reducer or reducer)(rows.filter(is_skewed))
    if repeatable:
        return reducer(
            gathered(non_skewed.unionByName(reduced_skewed), keys, row_count)
        )
    return reducer(gathered(non_skewed, keys, row_count)).unionByName(reduced_skewed)


def fits_broadcast(lookup: DataFrame) -> bool:
    """Measure a DataFrame of primitive columns and return whether it fits the broadcast limit."""
    max_bytes = lookup.sparkSession.conf.get(
        BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES)
    )
    row_bytes = F.lit(8 * (len(lookup.columns) + 2))
    for name, dtype in lookup.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += F.coalesce(F.octet_length(name), F.lit(0))
    ((total_bytes,),) = lookup.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= int(max_bytes)


def bloom_prefilter(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Keep rows whose ``keys`` appear in ``lookup``, plus false positives, without shuffling them.

    Broadcasts a Bloom filter of bounded size. The false positive rate is about one in fifteen at
    ten million keys and rises beyond that, so an exact step must follow.
    """
    key_hash = F.xxhash64(*keys)
    one = F.lit(1).cast("bigint")
    bit_positions = [
        F.shiftright(key_hash, 58 - 6 * n).bitwiseAND(63) for n in range(_BITS_PER_KEY)
    ]
    masks = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in bit_positions
    ]
    word_index = F.pmod(key_hash, F.lit(FILTER_WORDS))
    key_mask = reduce(lambda a, b: a.bitwiseOR(b), masks)
    # Align the key types, since equal numbers of different types hash differently.
    lookup = lookup.select(
        [F.col(k).try_cast(rows.schema[k].dataType).alias(k) for k in keys]
    )
    bloom_filter = lookup.groupBy(word_index.alias("_word")).agg(
        F.bit_or(key_mask).alias("_bits")
    )
    might_contain = (word_index == F.col("_word")) & (
        key_mask.bitwiseAND(F.col("_bits")) == key_mask
    )
    return rows.join(F.broadcast(bloom_filter), might_contain, "semi")


def skew_aware_join(
    rows: DataFrame,
    lookup: DataFrame,
    on: str | Sequence[str],
    spread_by: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` with few rows per key. Supports inner, left, semi and anti.

    A small lookup is broadcast. Otherwise skewed keys are salted using the ``spread_by`` columns,
    and only their lookup rows are replicated; omit ``spread_by`` if keys are unique. A non-broadcast
    semi join shuffles only the rows that pass ``bloom_prefilter``. Size estimation and sampling
    recompute the inputs, so materialize them first if that is expensive.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(lookup):
        return rows.join(F.broadcast(lookup), keys, how)
    if how == "semi":
        rows = bloom_prefilter(rows, lookup, keys)
    sample = sample_skewed_groups(rows, keys) if spread_by else []
    # Give each skewed key one salt per sampled row, so salt buckets are roughly equal in size.
    sample_counts = dict(Counter(row.key_hash for row in sample).most_common())
    if not sample_counts:
        return rows.join(lookup, keys, how)
    key_hash = F.xxhash64(*keys)
    num_salts_by_key = F.map_from_arrays(
        F.lit(list(sample_counts)), F.lit(list(sample_counts.values()))
    )
    num_salts = F.when(
        key_hash.isin(*sample_counts), num_salts_by_key[key_hash]
    ).otherwise(1)
    # Exact duplicates match on every column, so include the partition id to spread them out.
    salted_rows = rows.withColumn(
        "_salt", F.pmod(F.hash(*spread_by, F.spark_partition_id()), num_salts)
    )
    replicated_lookup = lookup.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_rows.join(replicated_lookup, [*keys, "_salt"], how).drop("_salt")
