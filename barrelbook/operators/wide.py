"""Wide-format DataFrames: one label column and one column per quarter, identified by name."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.columns import quoted
from barrelbook.functions.dates import format_processed_date
from barrelbook.functions.labels import clean_label
from barrelbook.functions.quantities import (
    finite_or_null,
    is_missing,
    nan_to_null,
    number_from_text,
    round_quantity,
)
from barrelbook.functions.quarters import column_name_to_key
from barrelbook.operators.sections import roll_up_crude, usual_section, with_categories
from barrelbook.operators.validation import (
    LABEL_HEADERS,
    MAX_MISSING_RATIO,
    USUAL_CHECKS,
    SheetChecks,
)

# Metadata columns that identify a wide row's source. All other columns are sheet data.
POSITION_COLUMNS = ("sheet_id", "feed_id", "layout_name", "row_pos")


class LayoutError(ValueError):
    """Raised when a DataFrame's columns do not match the layout of a quarterly table."""


def find_label_column(df: DataFrame) -> str:
    """Return the name of the row label column, matched case-insensitively."""
    names = {name.lower(): name for name in df.columns}
    for header in LABEL_HEADERS:
        if header.lower() in names:
            return names[header.lower()]
    raise LayoutError(
        f"The label column, one of {LABEL_HEADERS}, is missing from {df.columns}."
    )


def find_quarter_columns(df: DataFrame) -> dict[str, str]:
    """Map each quarter key to its column name, in chronological order."""
    columns: dict[str, str] = {}
    for name in df.columns:
        key = column_name_to_key(name)
        if key in columns:
            raise LayoutError(
                f"Columns {columns[key]!r} and {name!r} both name the quarter {key}."
            )
        if key:
            columns[key] = name
    if not columns:
        raise LayoutError(f"None of the columns {df.columns} names a quarter.")
    return dict(sorted(columns.items()))


def quantities_by_key(df: DataFrame) -> dict[str, Column]:
    """Map each quarter key to its column cast to double. NaN and non-numeric text become null."""
    dtypes = dict(df.dtypes)

    def as_quantity(name: str) -> Column:
        if dtypes[name] == "string":
            return number_from_text(quoted(name))
        return nan_to_null(F.col(quoted(name)).cast("double"))

    return {key: as_quantity(name) for key, name in find_quarter_columns(df).items()}


def with_label(df: DataFrame) -> DataFrame:
    """Add the cleaned ``label`` column."""
    return df.withColumn("label", clean_label(quoted(find_label_column(df))))


def rename_quarters(df: DataFrame, id_cols: Sequence[str]) -> DataFrame:
    """Select ``id_cols`` followed by one quantity column per quarter, named by quarter key."""
    quantities = quantities_by_key(df)
    return df.select(*id_cols, *quantities.values()).toDF(*id_cols, *quantities)


def unpivot_quarters(
    df: DataFrame,
    id_cols: Sequence[str],
    first_key: str = "000001",
    last_key: str = "999904",
) -> DataFrame:
    """Unpivot to ``id_cols``, ``quarter_key`` and ``quantity``, preserving nulls.

    Pass a quarter range here rather than filtering later, so that only its columns are read.
    """
    quarter_keys = [
        key for key in find_quarter_columns(df) if first_key <= key <= last_key
    ]
    if not quarter_keys:
        raise LayoutError(f"The frame has no quarter from {first_key} to {last_key}.")
    return rename_quarters(df, id_cols).unpivot(
        list(id_cols), quarter_keys, "quarter_key", "quantity"
    )


def roll_up_wide(df: DataFrame) -> DataFrame:
    """Assign sections and roll up crude in each sheet, returning one column per quarter key.

    Sheets are identified by ``sheet_id``, and row positions are given by ``row_pos``.
    """
    categorised = with_categories(with_label(df), usual_section())
    renamed = rename_quarters(
        categorised, ["sheet_id", "row_pos", "label", "category", "sub_category"]
    )
    return roll_up_crude(renamed, ["sheet_id"], list(find_quarter_columns(df)))


def wide_to_long(df: DataFrame, run_date: date) -> DataFrame:
    """Convert sheets to long format. The unpivot runs last, so only wide rows are shuffled."""
    return (
        roll_up_wide(df)
        .unpivot(
            ["sheet_id", "category", "sub_category"], None, "quarter_key", "quantity"
        )
        .withColumn("processed_date", format_processed_date(run_date))
    )


def sum_sections(df: DataFrame) -> DataFrame:
    """Sum member rows by sheet and section, with one ``yYYYY0Q`` column per quarter."""
    sums = [
        round_quantity(F.sum(finite_or_null(quantity))).alias(f"y{key}")
        for key, quantity in quantities_by_key(df).items()
    ]
    return (
        df.withColumn("category", usual_section())
        .filter(F.isnotnull("category"))
        .groupBy("sheet_id", "category")
        .agg(F.count("*").alias("member_count"), *sums)
    )


def compute_missing_ratios(
    df: DataFrame, max_ratio: float = MAX_MISSING_RATIO
) -> DataFrame:
    """Compute the fraction of null or NaN values for each sheet and data column."""
    ratio = F.col("missing_count") / F.col("row_count")
    return (
        _count_missing_values(df)
        .select(
            "sheet_id",
            "row_count",
            F.explode("missing").alias("column_name", "missing_count"),
        )
        .select("sheet_id", "column_name", "row_count", "missing_count")
        .withColumns({"missing_ratio": ratio, "passed": ratio <= max_ratio})
    )


def validate_wide_sheets(
    df: DataFrame, checks: SheetChecks = USUAL_CHECKS
) -> DataFrame:
    """Return one row per sheet with its validation metrics and first failed check.

    Key columns are matched case-insensitively, consistent with Spark's column resolution.
    """
    names = {name.lower() for name in df.columns}
    has_key = all(
        any(key.lower() in names for key in keys) for keys in checks.key_spellings()
    )
    sparse_columns = F.map_filter(
        "missing",
        lambda _, count: count / F.col("row_count") > checks.max_missing_ratio,
    )
    sheets = _count_missing_values(df).withColumn(
        "sparse_names", F.map_keys(sparse_columns)
    )
    return checks.report(sheets, ["sheet_id"], F.lit(has_key))


def _count_missing_values(df: DataFrame) -> DataFrame:
    """Compute each sheet's ``row_count`` and a map of ``missing`` counts by column, in one pass."""
    dtypes = {name: dtype for name, dtype in df.dtypes if name not in POSITION_COLUMNS}
    counts = [
        F.count_if(
            (is_missing if dtype in ("float", "double") else F.isnull)(quoted(name))
        )
        for name, dtype in dtypes.items()
    ]
    missing = F.map_from_arrays(F.lit(list(dtypes)), F.array(*counts))
    return df.groupBy("sheet_id").agg(
        F.count("*").alias("row_count"), missing.alias("missing")
    )
