"""Recovery: extract long-format rows from scanned sheets whose layout may have changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.labels import clean_label
from barrelbook.functions.quarters import key_of_header
from barrelbook.operators.cells import cell_quantity, detect_header_rows
from barrelbook.operators.sections import assign_by_heads
from barrelbook.operators.skew import skew_aware_join
from barrelbook.session import reliable_checkpoint
from barrelbook.sources.tables import read_table


def recover_figures(cells: DataFrame) -> DataFrame:
    """Extract the figures from each file's quarterly table without assuming a fixed layout.

    The table starts below the row with the most quarter headers in any sheet, and each product is
    assigned to the preceding section heading. If a quarter has duplicate columns, the leftmost is
    used. Cells without a label or a numeric value are dropped.
    """
    sheet_key = ["scan_id", "sheet_name"]
    row_no = F.col("row_no")
    header_row = F.col("header_row")
    text_cells = cells.filter(F.isnotnull("cell_text"))
    text_cells = skew_aware_join(
        text_cells,
        reliable_checkpoint(detect_header_rows(cells)),
        sheet_key,
        ["row_no", "col_no"],
    )
    headers_and_labels = reliable_checkpoint(
        text_cells.filter(
            (row_no == header_row) | ((row_no > header_row) & (F.col("col_no") == 1))
        )
    )
    quarter_columns = (
        headers_and_labels.filter(row_no == header_row)
        .groupBy(*sheet_key, key_of_header("cell_text").alias("quarter_key"))
        .agg(F.min("col_no").alias("col_no"))
        .filter(F.isnotnull("quarter_key"))
    )
    label = clean_label("cell_text").alias("label")
    row_labels = assign_by_heads(
        headers_and_labels.filter(row_no > header_row).select(*sheet_key, row_no, label)
    )
    return (
        cells.select(*sheet_key, "row_no", "col_no", cell_quantity().alias("quantity"))
        .filter(F.isnotnull("quantity"))
        .join(quarter_columns.hint("merge"), [*sheet_key, "col_no"])
        .join(row_labels.hint("merge"), [*sheet_key, "row_no"])
        .select(
            *sheet_key, "row_no", "category", "sub_category", "quarter_key", "quantity"
        )
    )


def recover_scanned_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract figures from all scanned files, tolerating renamed sheets and moved or added rows."""
    return recover_figures(read_table(spark, data_dir, "sheet_cells"))
