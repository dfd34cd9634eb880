"""Helpers for quarterly time series in the long-format table.

A series has one row per quarter, so its size is bounded by the number of quarters however large its
feed is. A plain window over one series is therefore safe at any scale.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from barrelbook.functions.quantities import is_finite
from barrelbook.functions.quarters import (
    index_of_key,
    is_quarter_key,
    key_to_quarter_number,
    key_to_year,
)

SERIES_KEY = ("feed_id", "sub_category")


def with_calendar_columns(df: DataFrame) -> DataFrame:
    """Keep rows with a valid key and add ``data_year``, ``quarter_no`` and ``quarter_index``."""
    return df.filter(is_quarter_key()).withColumns(
        {
            "data_year": key_to_year(),
            "quarter_no": key_to_quarter_number(),
            "quarter_index": index_of_key(),
        }
    )


def filter_valid_figures(balances: DataFrame) -> DataFrame:
    """Keep rows with a valid quarter key and a finite quantity, adding the calendar columns."""
    return with_calendar_columns(balances.filter(is_finite()))


def series_window() -> WindowSpec:
    """Return a window partitioned by series and ordered by ``quarter_index``."""
    return Window.partitionBy(*SERIES_KEY).orderBy("quarter_index")


def quantity_at_offset(offset: int) -> Column:
    """Return the series' quantity exactly ``offset`` calendar quarters away, or null if missing."""
    return F.first("quantity").over(series_window().rangeBetween(offset, offset))


def sorted_array_median(values: Column) -> Column:
    """Return the exact median of a sorted, non-empty numeric array."""
    size = F.size(values)
    lower = F.get(values, F.shiftright(size - 1, 1))
    upper = F.get(values, F.shiftright(size, 1))
    return lower / 2 + upper / 2
