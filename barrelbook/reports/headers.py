"""Reports on header rows and unparseable data cells in scanned sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.functions.quantities import NUMBER_PATTERN
from barrelbook.functions.quarters import (
    key_of_header,
    key_to_quarter_number,
    key_to_year,
)
from barrelbook.operators.cells import (
    detect_header_rows,
    in_quarter_sheet,
    is_data_cell,
    is_header_cell,
    extract_quarter_headers,
)
from barrelbook.sources.tables import read_table
from barrelbook.sources.workbooks import HEADER_ROW


def parse_headers(cells: DataFrame) -> DataFrame:
    """Classify each header after the label column as ``quarter``, ``repeated`` or ``rejected``."""
    occurrence_count = F.count("*").over(Window.partitionBy("scan_id", "quarter_key"))
    status = (
        F.when(F.isnull("quarter_key"), "rejected")
        .when(occurrence_count > 1, "repeated")
        .otherwise("quarter")
    )
    return (
        cells.filter(in_quarter_sheet() & is_header_cell() & (F.col("col_no") > 1))
        .withColumn("quarter_key", key_of_header("cell_text"))
        .select(
            "scan_id",
            "col_no",
            F.col("cell_text").alias("header_text"),
            status.alias("status"),
            key_to_year().alias("data_year"),
            key_to_quarter_number().alias("quarter_no"),
            "quarter_key",
        )
    )


def find_header_rows(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Find each file's row with the most quarter headers and flag if its position is standard."""
    is_standard = in_quarter_sheet() & (F.col("header_row") == HEADER_ROW)
    return files.join(detect_header_rows(cells), "scan_id", "left").select(
        "scan_id",
        "sheet_name",
        "header_row",
        F.zeroifnull("header_count").alias("header_count"),
        F.coalesce(is_standard, F.lit(False)).alias("is_standard"),
    )


def find_unparsed_quantities(files: DataFrame, cells: DataFrame) -> DataFrame:
    """Summarize non-numeric values in quantity cells by feed, with counts and quarter ranges."""
    is_non_numeric = F.isnull("cell_number") & ~F.col("cell_text").rlike(NUMBER_PATTERN)
    file_stats = (
        cells.filter(in_quarter_sheet() & is_data_cell() & is_non_numeric)
        .join(extract_quarter_headers(cells), ["scan_id", "col_no"])
        .groupBy("scan_id", F.col("cell_text").alias("marker"))
        .agg(
            F.count("*").alias("cell_count"),
            F.min("quarter_key").alias("first_quarter"),
            F.max("quarter_key").alias("last_quarter"),
        )
    )
    return (
        file_stats.join(files, "scan_id")
        .groupBy("feed_id", "marker")
        .agg(
            F.sum("cell_count").alias("cell_count"),
            F.count("*").alias("file_count"),
            F.min("first_quarter").alias("first_quarter"),
            F.max("last_quarter").alias("last_quarter"),
        )
    )


def quarter_header_parse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each scanned column header into a year and quarter, with a parse status."""
    return parse_headers(read_table(spark, data_dir, "sheet_cells"))


def locate_header_row(spark: SparkSession, data_dir: str) -> DataFrame:
    """Locate each scanned file's quarter header row, to help recover moved or renamed tables."""
    files = read_table(spark, data_dir, "scanned_files")
    return find_header_rows(files, read_table(spark, data_dir, "sheet_cells"))


def unparsed_quantity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the non-numeric placeholders in each feed's quantity cells that load as null."""
    files = read_table(spark, data_dir, "scanned_files")
    return find_unparsed_quantities(files, read_table(spark, data_dir, "sheet_cells"))
