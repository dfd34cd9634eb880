"""Backfill: load a folder of archived workbooks into a long-format history table."""

from __future__ import annotations

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.operators.sheets import (
    FILE_COLUMNS,
    LOADED,
    file_summaries,
    open_quarter_sheets,
    refused_files,
    sheet_figures,
    tidy_sheets,
)
from barrelbook.session import (
    reliable_checkpoint,
    computed_once,
    run_concurrently,
    get_parallelism,
)
from barrelbook.sources.files import read_files
from barrelbook.sources.tables import create_empty_df
from barrelbook.sources.versioned import Partitioning, VersionedTable
from barrelbook.sources.workbooks import list_workbooks

log = logging.getLogger(__name__)

# The default batch size is roughly the volume of workbooks the cluster can parse in a minute.
BATCH_BYTES_PER_CORE = 64 << 20

_LEDGER_SCHEMA = (
    "file_id bigint, path string, status string, quarter_count bigint, first_quarter string, "
    "last_quarter string, value_count bigint, value_sum double"
)


class Backfill:
    """Loads valid files into ``history``, rejects into ``quarantine``, and logs both in ``ledger``.

    Files are identified by path rather than by name; each folder represents one feed.

    Files are loaded in batches, and a batch is committed once it is in the ledger. Its history and
    quarantine rows are written first, partitioned by batch number, so rerunning an interrupted
    batch overwrites them instead of creating duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        by_batch = Partitioning("batch_no", F.col("batch_no"))
        self.history = VersionedTable(spark, f"{folder}/history", by_batch)
        self.quarantine = VersionedTable(spark, f"{folder}/quarantine", by_batch)
        self.ledger = VersionedTable(
            spark, f"{folder}/ledger", opening=create_empty_df(spark, _LEDGER_SCHEMA)
        )

    def load(
        self, archive: str, run_date: date, batch_bytes: int | None = None
    ) -> DataFrame:
        """Load the archive's files that are not in the ledger yet, and return the ledger."""
        workbooks = list_workbooks(self.spark, archive)
        pending = reliable_checkpoint(
            workbooks.join(self.ledger.read(), "path", "anti")
        )
        file_count, byte_count = pending.agg(F.count("*"), F.sum("byte_count")).first()
        default_bytes = (
            BATCH_BYTES_PER_CORE * self.spark.sparkContext.defaultParallelism
        )
        batch_count = min(
            (byte_count or 0) // (batch_bytes or default_bytes) + 1, file_count
        )
        num_partitions = get_parallelism(self.spark)
        for batch in range(batch_count):
            files = pending.filter(F.pmod("file_id", F.lit(batch_count)) == batch)
            self._load_batch(
                read_files(files.repartition(num_partitions, "path"), archive), run_date
            )
            log.info("Backfilled batch %d of %d.", batch + 1, batch_count)
        return self.ledger.read()

    def _load_batch(self, files: DataFrame, run_date: date) -> None:
        ledger_version = self.ledger.current()
        batch_no = ledger_version.number + 1

        def overwrite_partition(table: VersionedTable, df: DataFrame) -> None:
            table.commit(table.draft_partition(df, batch_no), replacing=[str(batch_no)])

        with computed_once(
            open_quarter_sheets(files, [*FILE_COLUMNS, "path"])
        ) as sheets:
            ledger_draft, *_ = run_concurrently(
                self.spark,
                lambda: self.ledger.draft(build_ledger_entries(sheets)),
                lambda: overwrite_partition(
                    self.history, tidy_sheets(sheets, run_date)
                ),
                lambda: overwrite_partition(
                    self.quarantine, refused_files(sheets).hint("rebalance")
                ),
            )
        self.ledger.commit(ledger_draft, replacing=(), based_on=ledger_version)


def build_ledger_entries(sheets: DataFrame) -> DataFrame:
    """Return each file's status, plus the quarter range, value count and sum for loaded files."""
    totals = (
        sheet_figures(sheets)
        .groupBy("file_id")
        .agg(
            F.count("quantity").alias("value_count"),
            F.sum("quantity").alias("value_sum"),
        )
    )
    is_loaded = F.col("status") == LOADED
    quarter_keys = F.when(is_loaded, F.array_compact("column_keys"))
    return (
        file_summaries(sheets)
        .select(
            "file_id",
            "path",
            "status",
            F.array_size(quarter_keys).cast("long").alias("quarter_count"),
            F.array_min(quarter_keys).alias("first_quarter"),
            F.array_max(quarter_keys).alias("last_quarter"),
        )
        .join(totals, "file_id", "left")
        .withColumn("value_count", F.when(is_loaded, F.zeroifnull("value_count")))
    )
