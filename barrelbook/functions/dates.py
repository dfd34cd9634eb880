"""Date formatting and parsing for the long table."""

from __future__ import annotations

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions.columns import ColumnOrName, as_column

# Named queries use this fixed as-of date, so that their results do not depend on the system clock.
REPORTING_DATE = date(2009, 1, 15)

PROCESSED_DATE_FORMAT = "dd/MM/yyyy"
_PROCESSED_DATE_PATTERN = r"^\d{2}/\d{2}/(?!0000)\d{4}\z"


def format_processed_date(run_date: date) -> Column:
    """Format a run date as a dd/MM/yyyy string literal for ``processed_date``."""
    return F.lit(f"{run_date.day:02d}/{run_date.month:02d}/{run_date.year:04d}")


def parse_processed_date(text: ColumnOrName) -> Column:
    """Parse a string strictly as dd/MM/yyyy, returning null for malformed or invalid dates."""
    well_formed = F.when(
        as_column(text).rlike(_PROCESSED_DATE_PATTERN), as_column(text)
    )
    return F.try_to_date(well_formed, PROCESSED_DATE_FORMAT)


def format_year_month(timestamp: ColumnOrName) -> Column:
    """Format a timestamp as yyyy-MM, independent of the session time zone."""
    return F.substring(as_column(timestamp).cast("date").cast("string"), 1, 7)


def timestamp_ntz_literal(timestamp: datetime) -> Column:
    """Convert a datetime to a ``timestamp_ntz`` literal, independent of the system time zone."""
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")
