"""Totals and comparisons of sections and products over selected periods.

Each query is a single aggregation over a filter that is pushed down to the file scan. A section
total is never added to its members, since that would double-count them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.functions.labels import (
    CRUDE_PRODUCTION,
    FEEDSTOCKS_PRODUCTION,
    PRODUCTION,
    is_in_section,
    extract_section,
)
from barrelbook.functions.quantities import finite_or_null, percent, round_quantity
from barrelbook.functions.quarters import in_quarters, in_years, parse_key
from barrelbook.operators.series import SERIES_KEY, filter_valid_figures
from barrelbook.sources.tables import read_table


def compare_yearly_totals(
    balances: DataFrame, from_year: int, to_year: int
) -> DataFrame:
    """Sum each section total and member for two years and compute the change between them."""
    predicate = is_in_section() & (
        in_years(from_year, from_year) | in_years(to_year, to_year)
    )
    earlier_col = f"total_{from_year}"
    later_col = f"total_{to_year}"
    return (
        filter_valid_figures(balances.filter(predicate))
        .groupBy(*SERIES_KEY)
        .agg(
            extract_section().alias("section_name"),
            _sum_quantity_where(F.col("data_year") == from_year).alias(earlier_col),
            _sum_quantity_where(F.col("data_year") == to_year).alias(later_col),
        )
        .transform(_with_change_columns, earlier_col, later_col)
    )


def compute_year_over_year(
    balances: DataFrame, sub_category: str, first_year: int, last_year: int
) -> DataFrame:
    """Compute each feed's yearly total and year-over-year change for one series."""
    previous_year_window = (
        Window.partitionBy("feed_id").orderBy("data_year").rangeBetween(-1, -1)
    )
    return (
        filter_valid_figures(
            balances.filter(
                _is_sub_category(sub_category) & in_years(first_year - 1, last_year)
            )
        )
        .groupBy("feed_id", "data_year")
        .agg(F.sum("quantity").alias("total"), F.count("*").alias("quarter_count"))
        .withColumn("previous_total", F.first("total").over(previous_year_window))
        .filter(F.col("data_year") >= first_year)
        .transform(_with_change_columns, "previous_total", "total")
    )


def sum_section_for_quarter(
    balances: DataFrame, section: str, quarter_key: str
) -> DataFrame:
    """Sum a section's products per feed for one quarter, and count missing quantities."""
    is_member = F.col("sub_category").startswith(f"{section}_")
    return (
        balances.filter(is_member & (F.col("quarter_key") == quarter_key))
        .withColumn("quantity", finite_or_null())
        .groupBy("feed_id")
        .agg(
            F.sum("quantity").alias("total"),
            F.count("*").alias("product_count"),
            F.count_if(F.isnull("quantity")).alias("missing_count"),
        )
    )


def sum_crude_and_feedstocks_by_year(
    balances: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Compare crude oil and NGL production with feedstock production per feed and year."""
    is_crude_or_feedstocks = F.col("sub_category").isin(
        CRUDE_PRODUCTION, FEEDSTOCKS_PRODUCTION
    )
    crude_total = _sum_quantity_where(_is_sub_category(CRUDE_PRODUCTION))
    feedstocks_total = _sum_quantity_where(_is_sub_category(FEEDSTOCKS_PRODUCTION))
    return (
        filter_valid_figures(
            balances.filter(is_crude_or_feedstocks & in_years(first_year, last_year))
        )
        .groupBy("feed_id", "data_year")
        .agg(
            crude_total.alias("crude_total"),
            feedstocks_total.alias("feedstocks_total"),
            round_quantity(crude_total - feedstocks_total).alias("difference"),
            F.try_divide(feedstocks_total, crude_total).alias("feedstocks_ratio"),
        )
    )


def sum_all_quarters(balances: DataFrame, sub_category: str) -> DataFrame:
    """Sum one series per feed over all available quarters."""
    return (
        filter_valid_figures(balances.filter(_is_sub_category(sub_category)))
        .groupBy("feed_id")
        .agg(
            F.sum("quantity").alias("total"),
            F.count("*").alias("quarter_count"),
            F.min("quarter_key").alias("first_quarter"),
            F.max("quarter_key").alias("last_quarter"),
        )
    )


def sum_by_quarter(
    balances: DataFrame, sub_category: str, first_year: int, last_year: int
) -> DataFrame:
    """Sum one series across feeds per quarter, counting the feeds with and without a value."""
    return (
        balances.filter(
            _is_sub_category(sub_category) & in_years(first_year, last_year)
        )
        .withColumn("quantity", finite_or_null())
        .groupBy("quarter_key")
        .agg(
            F.sum("quantity").alias("total"),
            F.count("quantity").alias("reporting_feeds"),
            F.count_if(F.isnull("quantity")).alias("missing_feeds"),
        )
    )


def sum_quarter_range(
    balances: DataFrame, sub_category: str, first_key: str, last_key: str
) -> DataFrame:
    """Sum one series per feed over a range of quarters, and flag whether the range is complete."""
    expected_quarter_count = parse_key(last_key) - parse_key(first_key) + 1
    return (
        filter_valid_figures(
            balances.filter(
                _is_sub_category(sub_category) & in_quarters(first_key, last_key)
            )
        )
        .groupBy("feed_id")
        .agg(F.sum("quantity").alias("total"), F.count("*").alias("quarter_count"))
        .withColumn("is_complete", F.col("quarter_count") == expected_quarter_count)
    )


def get_quarterly_values(
    balances: DataFrame, sub_category: str, year: int
) -> DataFrame:
    """Return each feed's values for one series and year, with the source file and yearly total."""
    return (
        balances.filter(_is_sub_category(sub_category) & in_years(year, year))
        .select(
            "feed_id", "quarter_key", finite_or_null().alias("quantity"), "file_name"
        )
        .withColumn("year_total", F.sum("quantity").over(Window.partitionBy("feed_id")))
    )


def _is_sub_category(sub_category: str) -> Column:
    return F.col("sub_category") == sub_category


def _sum_quantity_where(condition: Column) -> Column:
    return F.sum(F.when(condition, F.col("quantity")))


def _with_change_columns(totals: DataFrame, earlier: str, later: str) -> DataFrame:
    change = round_quantity(F.col(later) - F.col(earlier))
    return totals.withColumns(
        {"change_amount": change, "change_pct": percent(change, earlier)}
    )


def section_change_between_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in production, imports, exports and their products from 1999 to 2000."""
    return compare_yearly_totals(read_table(spark, data_dir, "balances"), 1999, 2000)


def production_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each feed's yearly production and year-over-year change from 1999 to 2003."""
    return compute_year_over_year(
        read_table(spark, data_dir, "balances"), PRODUCTION, 1999, 2003
    )


def production_total_in_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each feed's production across all products for Q4 2001."""
    return sum_section_for_quarter(
        read_table(spark, data_dir, "balances"), PRODUCTION, "200104"
    )


def crude_versus_feedstocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare crude oil and NGL production with feedstock production from 1999 to 2003."""
    return sum_crude_and_feedstocks_by_year(
        read_table(spark, data_dir, "balances"), 1999, 2003
    )


def crude_total_all_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each feed's crude oil and NGL production over its full history."""
    return sum_all_quarters(read_table(spark, data_dir, "balances"), CRUDE_PRODUCTION)


def crude_by_quarter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum crude oil and NGL production across feeds for each quarter from 1999 to 2003."""
    return sum_by_quarter(
        read_table(spark, data_dir, "balances"), CRUDE_PRODUCTION, 1999, 2003
    )


def production_range_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each feed's production from Q1 1999 to Q2 2003."""
    return sum_quarter_range(
        read_table(spark, data_dir, "balances"), PRODUCTION, "199901", "200302"
    )


def crude_in_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's quarterly crude oil and NGL production for 2000."""
    return get_quarterly_values(
        read_table(spark, data_dir, "balances"), CRUDE_PRODUCTION, 2000
    )
