"""Column expressions for parsing, validating and rounding quantities in kilotonnes."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions.columns import ColumnOrName, as_column

# Matches numeric strings. Values such as "[x]", ".." or "1,204.5" are treated as non-numeric.
NUMBER_PATTERN = r"^-?\d+(\.\d+)?\z"
DECIMALS = 6


def is_finite(value: ColumnOrName = "quantity") -> Column:
    """Check that a value is neither NaN nor infinite. Returns null for null input."""
    # Spark orders NaN above infinity, so one comparison rules out both.
    return F.abs(value) < math.inf


def finite_or_null(value: ColumnOrName = "quantity") -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), as_column(value))


def nan_to_null(value: ColumnOrName = "quantity") -> Column:
    """Replace NaN with null."""
    return F.when(~F.isnan(value), as_column(value))


def is_missing(value: ColumnOrName = "quantity") -> Column:
    """Check whether a value is null or NaN."""
    return F.isnull(value) | F.isnan(value)


def number_from_text(text: ColumnOrName) -> Column:
    """Parse a string as a double, returning null for placeholders and other non-numeric text."""
    text = as_column(text)
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def round_quantity(value: ColumnOrName) -> Column:
    """Round a sum or difference to ``DECIMALS`` places to remove floating-point error."""
    return F.round(value, DECIMALS)


def zero_if_negligible(value: ColumnOrName) -> Column:
    """Replace values small enough to be floating-point error with 0."""
    return F.when(F.abs(value) < 10**-DECIMALS, 0.0).otherwise(as_column(value))


def percent(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``100 * numerator / denominator``, or null if the denominator is zero."""
    return F.try_divide(as_column(numerator) * 100, denominator)
