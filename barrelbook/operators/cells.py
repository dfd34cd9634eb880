"""Extract headers, labels and values from a table of spreadsheet cells.

A header row has at most 16,384 cells and a label column at most 1,048,576, so the spreadsheet
format bounds the group size when either is grouped by file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.labels import clean_label
from barrelbook.functions.quantities import finite_or_null, is_finite, number_from_text
from barrelbook.functions.quarters import (
    HEADER_PATTERN,
    QUARTER_NUMBERS,
    key_of_header,
    key_to_quarter_number,
    key_to_year,
)
from barrelbook.sources.workbooks import (
    ANNUAL_SHEET,
    FIRST_DATA_ROW,
    HEADER_ROW,
    QUARTER_SHEET,
)

QUARTER_COLUMNS = tuple(f"q{number}" for number in QUARTER_NUMBERS)
_ANNUAL_QUARTER_NO = 0


def in_quarter_sheet() -> Column:
    """Return whether a cell belongs to the quarterly sheet."""
    return F.col("sheet_name") == QUARTER_SHEET


def is_header_cell() -> Column:
    """Return whether a cell is in the header row."""
    return F.col("row_no") == HEADER_ROW


def is_data_cell() -> Column:
    """Return whether a cell is below the header row."""
    return F.col("row_no") >= FIRST_DATA_ROW


def is_label_cell() -> Column:
    """Return whether a cell is a text cell in column A, below the header row."""
    return is_data_cell() & (F.col("col_no") == 1) & F.isnotnull("cell_text")


def cell_quantity() -> Column:
    """Return a cell's finite numeric value, falling back to parsing its text, or else null."""
    return F.coalesce(finite_or_null("cell_number"), number_from_text("cell_text"))


def extract_row_labels(cells: DataFrame) -> DataFrame:
    """Return ``scan_id``, ``row_no``, ``raw_label`` and the cleaned ``label`` per labelled row."""
    return cells.filter(in_quarter_sheet() & is_label_cell()).select(
        "scan_id",
        "row_no",
        F.col("cell_text").alias("raw_label"),
        clean_label("cell_text").alias("label"),
    )


def extract_quarter_headers(cells: DataFrame) -> DataFrame:
    """Return ``scan_id``, ``col_no``, ``header_text`` and ``quarter_key`` per quarter column."""
    return (
        cells.filter(in_quarter_sheet() & is_header_cell())
        .select(
            "scan_id",
            "col_no",
            F.col("cell_text").alias("header_text"),
            key_of_header("cell_text").alias("quarter_key"),
        )
        .filter(F.isnotnull("quarter_key"))
    )


def detect_header_rows(cells: DataFrame) -> DataFrame:
    """Find the ``sheet_name`` and ``header_row`` with the highest ``header_count`` in each file.

    Ties go to the standard quarterly sheet, then to the first sheet by name, then to the first row.
    """
    output_columns = ("sheet_name", "header_row", "header_count")
    best_candidate = F.min(
        F.struct(-F.col("header_count"), ~in_quarter_sheet(), *output_columns)
    )
    return (
        cells.filter(F.col("cell_text").rlike(HEADER_PATTERN))
        .groupBy("scan_id", "sheet_name", F.col("row_no").alias("header_row"))
        .agg(F.count("*").alias("header_count"))
        .groupBy("scan_id")
        .agg(*[best_candidate[name].alias(name) for name in output_columns])
    )


def pivot_annual_and_quarters(cells: DataFrame) -> DataFrame:
    """Pivot each sheet row into annual and quarterly columns, for every year in either sheet.

    Returns ``scan_id``, ``row_no``, ``data_year``, ``annual`` and ``q1`` to ``q4``, using only
    finite numbers. If a year or quarter has duplicate columns, the leftmost is used.
    """
    cells = cells.filter(F.col("sheet_name").isin(QUARTER_SHEET, ANNUAL_SHEET))
    text = F.col("cell_text")
    number = F.col("cell_number")
    quarter_key = key_of_header("cell_text")
    year = (
        F.when(in_quarter_sheet(), key_to_year(quarter_key))
        .when(text.rlike(r"^\d{4}\z"), text.try_cast("int"))
        .when(number.between(1000, 9999) & (number % 1 == 0), number.try_cast("int"))
    )
    period = F.when(in_quarter_sheet(), key_to_quarter_number(quarter_key)).otherwise(
        _ANNUAL_QUARTER_NO
    )
    headers = (
        cells.filter(is_header_cell())
        .withColumns({"data_year": year, "period": period})
        .filter(F.isnotnull("data_year"))
        .groupBy("scan_id", "sheet_name", "data_year", "period")
        .agg(F.min("col_no").alias("col_no"))
    )
    periods = {
        "annual": _ANNUAL_QUARTER_NO,
        **dict(zip(QUARTER_COLUMNS, QUARTER_NUMBERS)),
    }
    return (
        cells.filter(is_data_cell() & is_finite(number))
        # Force a sort-merge join: cells compress so well that Spark, estimating from file sizes,
        # would broadcast millions of them.
        .join(headers.hint("merge"), ["scan_id", "sheet_name", "col_no"])
        .groupBy("scan_id", "row_no", "data_year")
        .agg(
            *[
                F.max(F.when(F.col("period") == p, number)).alias(n)
                for n, p in periods.items()
            ]
        )
    )
