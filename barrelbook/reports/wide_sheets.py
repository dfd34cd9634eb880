"""Reports on sheets stored in wide format."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from barrelbook.operators.wide import compute_missing_ratios, sum_sections
from barrelbook.sources.tables import read_table


def wide_section_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the member rows of each section in each wide sheet, with one column per quarter."""
    return sum_sections(read_table(spark, data_dir, "wide_rows"))


def wide_missing_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the missing-value ratio of each wide sheet column against the default threshold."""
    return compute_missing_ratios(read_table(spark, data_dir, "wide_rows"))
