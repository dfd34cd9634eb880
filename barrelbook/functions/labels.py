"""Column expressions for cleaning row labels and parsing their sections and products."""

from __future__ import annotations

import re
from collections.abc import Iterable
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

from barrelbook.functions.columns import ColumnOrName, as_column

# Section and product names of an oil balance, spelt as in the source data.
PRODUCTION = "Indigenous production"
IMPORTS = "Imports"
EXPORTS = "Exports"
SECTIONS = (PRODUCTION, IMPORTS, EXPORTS)

CRUDE_OIL = "Crude oil"
NGLS = "NGLs"
CONDENSATE = "Condensate"
FEEDSTOCKS = "Feedstocks"
CRUDE_AND_NGLS = "Crude Oil & NGLs"
PRODUCTS = (CRUDE_OIL, NGLS, CONDENSATE, FEEDSTOCKS, CRUDE_AND_NGLS)

# A section member's sub-category has the form "<section>_<product>".
CRUDE_PRODUCTION = f"{PRODUCTION}_{CRUDE_AND_NGLS}"
FEEDSTOCKS_PRODUCTION = f"{PRODUCTION}_{FEEDSTOCKS}"

# Matches a footnote marker such as "[note 3]", including any leading whitespace.
NOTE_PATTERN = r"\s*\[note\s*\d+\]"


def clean_label(raw_label: ColumnOrName) -> Column:
    """Trim leading and trailing spaces from a label, then remove its footnote markers."""
    return F.regexp_replace(F.trim(raw_label), NOTE_PATTERN, "")


def is_product(label: ColumnOrName) -> Column:
    """Check whether a cleaned label matches a product name, ignoring ASCII case."""
    return as_column(label).rlike(rf"(?i)^(?:{'|'.join(map(re.escape, PRODUCTS))})\z")


def extract_section(sub_category: ColumnOrName = "sub_category") -> Column:
    """Extract the section name: the part of a sub-category before the first underscore."""
    return F.substring_index(sub_category, "_", 1)


def product_of(sub_category: ColumnOrName = "sub_category") -> Column:
    """Extract the product name: the part of a member's sub-category after the first underscore."""
    return F.substr(sub_category, F.instr(sub_category, "_") + 1)


def starts_with_any(sub_category: ColumnOrName, prefixes: Iterable[str]) -> Column:
    """Check whether a sub-category starts with any of the prefixes. Supports predicate pushdown."""
    return reduce(
        or_, [as_column(sub_category).startswith(prefix) for prefix in prefixes]
    )


def is_section_total(sub_category: ColumnOrName = "sub_category") -> Column:
    """Check whether a sub-category is a section total."""
    return as_column(sub_category).isin(*SECTIONS)


def is_section_member(sub_category: ColumnOrName = "sub_category") -> Column:
    """Check whether a sub-category is a product within a section."""
    return starts_with_any(sub_category, [f"{section}_" for section in SECTIONS])


def is_in_section(sub_category: ColumnOrName = "sub_category") -> Column:
    """Check whether a sub-category is a section total or a section member."""
    return is_section_total(sub_category) | is_section_member(sub_category)
