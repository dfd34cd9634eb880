"""Helpers for restartable streaming queries that accept arbitrarily late data.

A release can be staged months after publication, and duplicates can arrive after any delay. No
watermark covers that, and Spark's state store would grow without bound. These jobs therefore keep
their state in partitioned tables, and each micro-batch reads and writes only the partitions it
affects.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from barrelbook.functions.dates import format_year_month
from barrelbook.operators.versions import newest
from barrelbook.sources.versioned import MergeFunction, Partitioning, VersionedTable

LAST_BATCH_KEY = "last_batch"


def for_each_batch(
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    job_dir: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls ``process_batch`` with each micro-batch and its batch number.

    The query triggers every ``trigger_interval``, such as ``"5 minutes"``; if omitted, it processes
    all available data and stops. Checkpoints are stored in ``<job_dir>/checkpoint``. Spark can
    replay the last batch after a restart, so ``process_batch`` must be idempotent.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream_df.writeStream.option("checkpointLocation", f"{job_dir}/checkpoint")
    return writer.trigger(**trigger).foreachBatch(process_batch).start()


def is_batch_committed(table: VersionedTable, batch_no: int) -> bool:
    """Return whether this batch, or a later one, has been committed to the table."""
    return table.current().notes.get(LAST_BATCH_KEY, -1) >= batch_no


def append_once(table: VersionedTable, rows: DataFrame, batch_no: int) -> None:
    """Append a micro-batch unless it has already been committed."""
    if not is_batch_committed(table, batch_no):
        table.commit(table.draft(rows), replacing=(), notes={LAST_BATCH_KEY: batch_no})


def merge_batch_idempotently(
    table: VersionedTable, rows: DataFrame, merge_fn: MergeFunction, batch_no: int
) -> None:
    """Merge a micro-batch unless it has already been committed."""
    if not is_batch_committed(table, batch_no):
        table.merge(rows, merge_fn, notes={LAST_BATCH_KEY: batch_no})


class StreamDeduplicator:
    """Deduplicate an at-least-once stream into a table with ``opening`` as its initial state.

    Duplicates share the same ID and timestamp. The table is partitioned by that timestamp's month,
    so each batch is checked only against the IDs in the months it covers.
    """

    def __init__(self, path: str, opening: DataFrame, id_column: str, time_column: str):
        by_month = Partitioning("month", format_year_month(time_column))
        self.table = VersionedTable(
            opening.sparkSession, path, by_month, opening=opening
        )
        self.id_column = id_column

    def add(
        self,
        batch_df: DataFrame,
        batch_no: int,
        before_commit: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Deduplicate a micro-batch and append the rows that are not already stored.

        ``before_commit`` receives the new rows before they are committed. If the job stops between
        the callback and the commit, it receives the same rows again on restart.
        """
        if is_batch_committed(self.table, batch_no):
            return
        base_version = self.table.current()
        columns = self.table.opening.columns
        new_df = newest(batch_df.select(columns), [self.id_column], order=[])
        if base_version.number:
            existing_df = self.table.read(
                base_version, self.table.partitioning.partitions_of(batch_df)
            )
            new_df = new_df.join(existing_df, self.id_column, "anti")
        draft = self.table.draft(new_df.select(columns), rebalance=False)
        if before_commit:
            before_commit(self.table.read(draft))
        self.table.commit(draft, replacing=(), notes={LAST_BATCH_KEY: batch_no})

    def read(self) -> DataFrame:
        """Return all deduplicated rows."""
        return self.table.read().drop("month")
