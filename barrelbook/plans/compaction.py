"""Compaction: rewrite partitions in which frequent writes have left many small files."""

from __future__ import annotations

import math
from collections.abc import Collection
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.dates import format_year_month
from barrelbook.functions.quantities import finite_or_null
from barrelbook.session import run_concurrently
from barrelbook.sources.plain import PlainTable, new_draft_name
from barrelbook.sources.store import PathStats
from barrelbook.sources.tables import SCHEMAS
from barrelbook.sources.versioned import NULL_PARTITION, Partitioning

TARGET_FILE_BYTES = 64 << 20

_FILE_COUNTS = pa.struct(
    {"load_month": pa.string(), "files_before": pa.int64(), "files_after": pa.int64()}
)


class CompactionError(RuntimeError):
    """Raised on a row count mismatch after a rewrite. The original files remain in use."""


def get_staging_table(spark: SparkSession, folder: str) -> PlainTable:
    """Return the table of staged updates in ``<folder>/updates``, partitioned by load month."""
    by_month = Partitioning("load_month", format_year_month("loaded_at"))
    schema = f"{SCHEMAS['balance_updates']}, load_month string"
    return PlainTable(spark, folder, "updates", schema, by_month)


def compact(
    table: PlainTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> dict[str, tuple[int, int]]:
    """Rewrite each partition that has more files than its size requires, without a shuffle.

    The new files are committed only if their row counts match the live partitions, so a concurrent
    load into one of those partitions aborts the compaction with ``CompactionError``.
    Returns each partition's file count before and after.
    """
    before = _get_partition_stats(table)
    ideal_counts = {
        name: math.ceil(stats.byte_count / target_file_bytes)
        for name, stats in before.items()
    }
    target_counts = {
        name: count
        for name, count in ideal_counts.items()
        if count < before[name].file_count
    }
    if target_counts:
        _rewrite_partitions(table, target_counts)
    after = _get_partition_stats(table)
    return {
        name: (stats.file_count, after[name].file_count)
        for name, stats in before.items()
    }


def compact_staging(
    table: PlainTable, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact a staging table, and return each month's control totals and file counts."""
    rows = [
        (month, *counts) for month, counts in compact(table, target_file_bytes).items()
    ]
    file_counts = table.spark.createDataFrame(
        pa.Table.from_struct_array(pa.array(rows, _FILE_COUNTS))
    )
    return (
        table.read()
        .groupBy("load_month")
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("update_id").alias("update_count"),
            F.sum(finite_or_null()).alias("quantity_sum"),
        )
        .join(file_counts, "load_month")
    )


def _rewrite_partitions(table: PlainTable, target_counts: dict[str, int]) -> None:
    """Coalesce each partition to its target file count, verify row counts and commit."""
    draft = new_draft_name()

    def coalesce_partition(name: str) -> None:
        table.draft_partition(
            table.read([name]).coalesce(target_counts[name]), name, draft
        )

    run_concurrently(
        table.spark, *[partial(coalesce_partition, name) for name in target_counts]
    )
    written = _count_partition_rows(table, target_counts, draft)
    expected = _count_partition_rows(table, target_counts)
    if written != expected:
        raise CompactionError(
            f"The new files hold {written} rows instead of {expected}."
        )
    table.commit(draft, replacing=target_counts)


def _get_partition_stats(table: PlainTable) -> dict[str, PathStats]:
    return {
        name: table.store.extent(table.folder_of(name)) for name in table.partitions()
    }


def _count_partition_rows(
    table: PlainTable, partitions: Collection[str], draft: str | None = None
) -> dict[str, int]:
    """Count the rows in each partition. Spark reads the counts from the file footers."""
    column = table.partitioning.column
    counts = table.read(partitions, draft).groupBy(column).count()
    name = F.coalesce(F.col(column).cast("string"), F.lit(NULL_PARTITION))
    return dict(counts.select(name, "count").collect())
