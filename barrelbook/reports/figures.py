"""Quality checks on stored and staged figures: duplicates, reconciliation, gaps and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.labels import is_in_section, is_section_total, extract_section
from barrelbook.functions.quantities import nan_to_null, round_quantity
from barrelbook.functions.quarters import key_of_index
from barrelbook.operators.cells import pivot_annual_and_quarters
from barrelbook.operators.series import (
    SERIES_KEY,
    series_window,
    sorted_array_median,
    filter_valid_figures,
)
from barrelbook.operators.skew import reduce_groups
from barrelbook.operators.versions import FIGURE_KEY
from barrelbook.sources.tables import read_table

# Publishers round figures to one or two decimals, so a total may be off by this much.
TOLERANCE = 0.05


def find_duplicate_keys(updates: DataFrame) -> DataFrame:
    """Find and classify duplicate keys in the staged updates.

    ``redelivered`` rows are copies of one update, ``restated`` rows have the same quantity across
    multiple updates, and ``conflicting`` rows have different quantities.
    """
    return reduce_groups(
        updates.select(*FIGURE_KEY, "update_id", "quantity"),
        FIGURE_KEY,
        _count_duplicate_keys,
    )


def _count_duplicate_keys(updates: DataFrame) -> DataFrame:
    duplicate_type = (
        F.when(F.col("update_count") == 1, "redelivered")
        .when(F.col("value_count") == 1, "restated")
        .otherwise("conflicting")
    )
    return (
        updates.groupBy(*FIGURE_KEY, nan_to_null().alias("value"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("update_id").alias("update_count"),
        )
        .groupBy(*FIGURE_KEY)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.sum("update_count").alias("update_count"),
            F.count("*").alias("value_count"),
        )
        .filter("row_count > 1")
        .withColumn("kind", duplicate_type)
    )


def find_unbalanced_sections(
    balances: DataFrame, tolerance: float = TOLERANCE
) -> DataFrame:
    """Find quarters where a section's total or members are missing, or do not reconcile."""
    is_total = is_section_total()
    quantity = F.col("quantity")
    finding = (
        F.when(F.isnull("head_quantity"), "no_head")
        .when(F.isnull("member_sum"), "no_members")
        .when(F.abs("difference") > tolerance, "mismatch")
    )
    return (
        filter_valid_figures(balances.filter(is_in_section()))
        .groupBy("feed_id", extract_section().alias("section_name"), "quarter_key")
        .agg(
            F.max(F.when(is_total, quantity)).alias("head_quantity"),
            F.sum(F.when(~is_total, quantity)).alias("member_sum"),
            F.count_if(~is_total).alias("member_count"),
        )
        .withColumn(
            "difference", round_quantity(F.col("head_quantity") - F.col("member_sum"))
        )
        .withColumn("finding", finding)
        .filter(F.isnotnull("finding"))
    )


def find_unbalanced_years(cells: DataFrame, tolerance: float = TOLERANCE) -> DataFrame:
    """Find sheet rows and years where the annual figure differs from the sum of its quarters."""
    quarter_sum = F.expr("q1 + q2 + q3 + q4")
    return (
        pivot_annual_and_quarters(cells)
        .select(
            "scan_id",
            "row_no",
            "data_year",
            F.col("annual").alias("annual_quantity"),
            round_quantity(quarter_sum).alias("quarter_sum"),
            round_quantity(F.col("annual") - quarter_sum).alias("difference"),
        )
        .filter(F.abs("difference") > tolerance)
    )


def find_gaps(balances: DataFrame) -> DataFrame:
    """Find ranges of missing quarters between consecutive figures in each series."""
    gap_start = F.col("quarter_index") + 1
    next_observed = F.col("resumes")
    return (
        filter_valid_figures(balances)
        .withColumn("resumes", F.lead("quarter_index").over(series_window()))
        .filter(next_observed > gap_start)
        .select(
            *SERIES_KEY,
            key_of_index(gap_start).alias("gap_start"),
            key_of_index(next_observed - 1).alias("gap_end"),
            (next_observed - gap_start).alias("gap_length"),
        )
    )


def find_outliers(
    balances: DataFrame, mad_threshold: float = 10, min_observations: int = 12
) -> DataFrame:
    """Find figures over ``mad_threshold`` median absolute deviations (MAD) from the series median.

    Medians are used because the outliers themselves would distort a mean. Series length is bounded
    by the number of quarters, so each series is collected into one array and both medians are exact.
    """
    median = F.col("series_median")
    mad = F.col("spread")
    deviations = F.transform(
        "figures.quantity", lambda quantity: F.abs(quantity - median)
    )
    outliers = F.filter(
        "figures",
        lambda f: (mad > 0)
        & (round_quantity(F.abs(f.quantity - median) - mad * mad_threshold) > 0),
    )
    return (
        filter_valid_figures(balances)
        .groupBy(*SERIES_KEY)
        .agg(
            F.sort_array(F.collect_list(F.struct("quantity", "quarter_key"))).alias(
                "figures"
            )
        )
        .filter(F.size("figures") >= min_observations)
        .withColumn("series_median", sorted_array_median(F.col("figures.quantity")))
        .withColumn("deviations", F.sort_array(deviations))
        .withColumn("spread", round_quantity(sorted_array_median(F.col("deviations"))))
        .select(*SERIES_KEY, F.inline(outliers), median, mad)
        .withColumn("score", (F.col("quantity") - median) / mad)
        .select(*SERIES_KEY, "quarter_key", "quantity", median, mad, "score")
    )


def duplicate_key_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report duplicate keys in staged updates as redelivered, restated or conflicting."""
    return find_duplicate_keys(read_table(spark, data_dir, "balance_updates"))


def section_total_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report stored quarters where a section total does not match the sum of its products."""
    return find_unbalanced_sections(read_table(spark, data_dir, "balances"))


def annual_sheet_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report scanned rows whose annual figure does not match the sum of their four quarters."""
    return find_unbalanced_years(read_table(spark, data_dir, "sheet_cells"))


def quarter_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing quarters within each stored series."""
    return find_gaps(read_table(spark, data_dir, "balances"))


def quantity_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report outliers in each stored series, such as values with a misplaced decimal point."""
    return find_outliers(read_table(spark, data_dir, "balances"))
