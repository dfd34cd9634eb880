"""Helpers for referencing columns and quoting column names."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return a Column unchanged."""
    return F.col(column) if isinstance(column, str) else column


def quoted(name: str) -> str:
    """Quote a column name so that Spark treats dots, spaces and backticks literally."""
    return "`" + name.replace("`", "``") + "`"
