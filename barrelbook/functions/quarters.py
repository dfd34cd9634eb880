"""Convert between three representations of a calendar quarter.

* The *header* used in a worksheet, such as ``2001 4th quarter [provisional]``.
* The *key* ``YYYY0Q``, such as ``200104``. Keys sort chronologically as strings.
* The *index*, the number of quarters since year 0, so consecutive quarters differ by one.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions.columns import ColumnOrName, as_column

# Matches publishers' quarter column headers. "3nd" is a common misspelling of "3rd".
HEADER_PATTERN = r"(?i)^[\s_]*(\d{4})[\s_]+(1st|2nd|3rd|3nd|4th)"
KEY_PATTERN = r"^\d{4}0[1-4]\z"
# Watermark for a feed that has no data loaded yet.
INITIAL_WATERMARK = "198401"
QUARTER_NUMBERS = (1, 2, 3, 4)


def key_of_header(header: ColumnOrName) -> Column:
    """Parse a header into a quarter key, returning null if it is not a quarter header."""
    year = F.regexp_extract(header, HEADER_PATTERN, 1)
    quarter_number = F.substring(F.regexp_extract(header, HEADER_PATTERN, 2), 1, 1)
    return F.when(year != "", F.concat(year, F.lit("0"), quarter_number))


def column_name_to_key(name: str) -> str | None:
    """Parse a column name into a quarter key, or return None. A leading ``y`` is ignored."""
    match = re.match(HEADER_PATTERN, name.removeprefix("y"), re.ASCII)
    return f"{match[1]}0{match[2][0]}" if match else None


def configured_mark(latest_quarter: ColumnOrName) -> Column:
    """Parse a feed's manually configured watermark into a quarter key.

    Returns ``INITIAL_WATERMARK`` if it is unset, and null if it cannot be parsed.
    """
    return F.when(F.isnull(latest_quarter), INITIAL_WATERMARK).otherwise(
        key_of_header(latest_quarter)
    )


def is_quarter_key(key: ColumnOrName = "quarter_key") -> Column:
    """Check that a key is valid. Rejects bare years, quarters outside 1-4, padding and null."""
    key = as_column(key)
    return key.isNotNull() & key.rlike(KEY_PATTERN)


def in_quarters(first_key: str, last_key: str) -> Column:
    """Check that ``quarter_key`` is valid and in range. The bounds are pushed down to the scan."""
    return F.col("quarter_key").between(first_key, last_key) & is_quarter_key()


def in_years(first_year: int, last_year: int) -> Column:
    """Check that ``quarter_key`` is valid and within the inclusive year range."""
    return in_quarters(f"{first_year:04d}01", f"{last_year:04d}04")


def key_to_year(key: ColumnOrName = "quarter_key") -> Column:
    """Extract the year from a valid key."""
    return F.substring(key, 1, 4).try_cast("int")


def key_to_quarter_number(key: ColumnOrName = "quarter_key") -> Column:
    """Extract the quarter number (1 to 4) from a valid key."""
    return F.substring(key, 6, 1).try_cast("int")


def index_of_key(key: ColumnOrName = "quarter_key") -> Column:
    """Convert a valid key to a quarter index."""
    return key_to_year(key) * 4 + key_to_quarter_number(key) - 1


def date_to_quarter_index(date: ColumnOrName) -> Column:
    """Return the index of the quarter containing a date or timestamp."""
    return F.year(date) * 4 + F.quarter(date) - 1


def key_of_index(index: ColumnOrName) -> Column:
    """Convert a quarter index to a key."""
    index = as_column(index)
    return F.lpad((F.floor(index / 4) * 100 + index % 4 + 1).cast("string"), 6, "0")


def parse_key(key: str) -> int:
    """Parse a key string into a quarter index. Raises ``ValueError`` if it is malformed."""
    if not re.fullmatch(r"[0-9]{4}0[1-4]", key):
        raise ValueError(f"{key!r} is not a quarter key of the form YYYY01 to YYYY04.")
    return int(key[:4]) * 4 + int(key[5]) - 1
