"""Storage layers: current and archived workbooks, raw cells, and the curated long-format table.

Each layer is a plain partitioned directory that any reader for its file format can open.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.quarters import is_quarter_key, key_to_year
from barrelbook.operators.sheets import FILE_ORDER
from barrelbook.operators.skew import skew_aware_join
from barrelbook.operators.timeline import Timeline, group_row_number
from barrelbook.operators.versions import FIGURE_KEY, newest, replace_by_key
from barrelbook.session import get_job_folder, run_concurrently
from barrelbook.sources.plain import PlainTable
from barrelbook.sources.tables import SCHEMAS, read_table
from barrelbook.sources.versioned import AVRO, ORC, FeedTable, Partitioning

CURRENT, ARCHIVE = "current", "archive"


class WorkbookLayers:
    """Stores each feed's latest workbook in ``layer=current`` and the rest in ``layer=archive``.

    Workbooks are stored as Parquet rows to avoid name collisions and the small files problem.
    The archive is append-only; each run overwrites only the current layer.
    """

    def __init__(self, spark: SparkSession, folder: str):
        by_layer = Partitioning("layer", F.col("layer"))
        schema = f"{SCHEMAS['workbooks']}, layer string"
        self.table = PlainTable(spark, folder, "workbooks", schema, by_layer)

    def add(self, workbooks: DataFrame) -> None:
        """Add workbooks that are not already stored, updating both layers in a single commit."""
        candidates = workbooks
        if self.table.partitions():
            new_workbooks = workbooks.join(self.table.read(), "file_id", "anti")
            if new_workbooks.isEmpty():
                return
            candidates = new_workbooks.unionByName(
                self.table.read([CURRENT]).drop("layer")
            )
        latest_files = newest(
            candidates.select("feed_id", *FILE_ORDER), ["feed_id"], FILE_ORDER
        )
        current = latest_files.select("file_id", F.lit(CURRENT).alias("layer"))
        with_layer = skew_aware_join(candidates, current, "file_id", how="left").fillna(
            {"layer": ARCHIVE}
        )
        draft = self.table.draft(with_layer, rebalance=False)
        self.table.commit(draft, replacing=[CURRENT])

    def manifest(self) -> DataFrame:
        """Return each stored file's layer, version number within its feed, size and checksum."""
        files = self.table.read().withColumns(
            {
                "byte_count": F.length("file_bytes").cast("long"),
                "sha256": F.sha2("file_bytes", 256),
            }
        )
        numbered = Timeline(files, ["feed_id"], FILE_ORDER).annotate(
            files, version_no=group_row_number()
        )
        return numbered.select(
            "file_id",
            "feed_id",
            "file_name",
            "version_no",
            "layer",
            "byte_count",
            "sha256",
        )


class RawLayer:
    """Stores raw cells as Avro, partitioned by ingestion date."""

    def __init__(self, spark: SparkSession, folder: str):
        by_day = Partitioning("ingest_date", F.col("ingest_date"))
        schema = f"{SCHEMAS['sheet_cells']}, feed_id bigint, file_name string, ingest_date date"
        self.table = PlainTable(spark, folder, "cells", schema, by_day, AVRO)

    def load(self, files: DataFrame, cells: DataFrame) -> None:
        """Overwrite these cells' ingestion date partitions; unknown files get a null date."""
        ingest_date = F.col("modified_at").cast("date").alias("ingest_date")
        file_metadata = files.select("scan_id", "feed_id", "file_name", ingest_date)
        rows = skew_aware_join(
            cells, file_metadata, "scan_id", ["row_no", "col_no"], "left"
        )
        self.table.overwrite_partitions(rows)

    def manifest(self) -> DataFrame:
        """Return file, cell, numeric cell and character counts for each ingestion date."""
        return (
            self.table.read()
            .groupBy("ingest_date")
            .agg(
                F.count_distinct("scan_id").alias("file_count"),
                F.count("*").alias("cell_count"),
                F.count("cell_number").alias("number_count"),
                F.zeroifnull(F.sum(F.length("cell_text"))).alias("text_chars"),
            )
        )


class CuratedLayer:
    """Stores the long-format table as ORC, partitioned by year to prune time range queries."""

    def __init__(self, spark: SparkSession, folder: str):
        by_year = Partitioning("data_year", key_to_year())
        schema = f"{SCHEMAS['balances']}, data_year int"
        self.table = PlainTable(spark, folder, "figures", schema, by_year, ORC)
        self.quarantine = FeedTable(spark, f"{folder}/quarantine")

    def write(self, balances: DataFrame) -> None:
        """Overwrite the affected year partitions and quarantine rows with invalid quarter keys."""
        malformed = balances.filter(~is_quarter_key())
        run_concurrently(
            balances.sparkSession,
            lambda: self.table.overwrite_partitions(balances.filter(is_quarter_key())),
            lambda: self.quarantine.merge(malformed, replace_by_key(FIGURE_KEY)),
        )


def archive_superseded_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each workbook to the current or archive layer and return the manifest."""
    layers = WorkbookLayers(
        spark, get_job_folder(spark, "archive_superseded_workbooks")
    )
    layers.add(read_table(spark, data_dir, "workbooks"))
    return layers.manifest()


def store_raw_by_ingest_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all scanned cells partitioned by ingestion date and return per-partition counts."""
    raw = RawLayer(spark, get_job_folder(spark, "store_raw_by_ingest_date"))
    files = read_table(spark, data_dir, "scanned_files")
    raw.load(files, read_table(spark, data_dir, "sheet_cells"))
    return raw.manifest()


def write_curated_orc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the long-format table as ORC partitioned by year, then read it back."""
    curated = CuratedLayer(spark, get_job_folder(spark, "write_curated_orc"))
    curated.write(read_table(spark, data_dir, "balances"))
    return curated.table.read()
