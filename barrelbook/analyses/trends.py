"""Time series analyses: period comparisons, rolling totals, interpolation and seasonality.

Window frames are ranges over ``quarter_index`` rather than row offsets, so an older figure is never
used in place of a missing one. Each query shuffles once, by series.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.functions.quantities import (
    finite_or_null,
    percent,
    round_quantity,
    zero_if_negligible,
)
from barrelbook.functions.quarters import QUARTER_NUMBERS, key_of_index
from barrelbook.operators.series import (
    SERIES_KEY,
    series_window,
    quantity_at_offset,
    filter_valid_figures,
    with_calendar_columns,
)
from barrelbook.sources.tables import read_table

INTERPOLATED_DECIMALS = 9


def compare_with_earlier_quarters(balances: DataFrame) -> DataFrame:
    """Compute each figure's quarter-over-quarter and year-over-year percentage change."""
    quantity = F.col("quantity")
    return (
        filter_valid_figures(balances)
        .select(
            *SERIES_KEY,
            "quarter_key",
            "quantity",
            quantity_at_offset(-1).alias("previous_quarter"),
            quantity_at_offset(-4).alias("year_before"),
        )
        .withColumns(
            {
                "qoq_pct": percent(
                    quantity - F.col("previous_quarter"), F.abs("previous_quarter")
                ),
                "yoy_pct": percent(
                    quantity - F.col("year_before"), F.abs("year_before")
                ),
            }
        )
    )


def pivot_by_year(balances: DataFrame) -> DataFrame:
    """Pivot to one row per series and year, with columns ``q1`` to ``q4`` and their total.

    The total is null if any quarter is missing.
    """
    quantity = finite_or_null()
    quarter_no = F.col("quarter_no")
    quarter_cols = [
        F.max(F.when(quarter_no == n, quantity)).alias(f"q{n}") for n in QUARTER_NUMBERS
    ]
    return (
        with_calendar_columns(balances)
        .groupBy(*SERIES_KEY, "data_year")
        .agg(*quarter_cols)
        .withColumn("year_total", round_quantity(F.expr("q1 + q2 + q3 + q4")))
    )


def compute_rolling_totals(balances: DataFrame) -> DataFrame:
    """Compute rolling four-quarter and year-to-date totals for each series.

    The rolling total is null if any of the four quarters is missing.
    """
    rolling_window = series_window().rangeBetween(-3, 0)
    ytd_window = Window.partitionBy(*SERIES_KEY, "data_year").orderBy("quarter_index")
    quarter_count = F.count("*").over(rolling_window)
    rolling_total = F.when(quarter_count == 4, F.sum("quantity").over(rolling_window))
    return filter_valid_figures(balances).select(
        *SERIES_KEY,
        "quarter_key",
        quarter_count.alias("quarter_count"),
        round_quantity(rolling_total).alias("rolling_total"),
        round_quantity(F.sum("quantity").over(ytd_window)).alias("year_to_date"),
    )


def interpolate_gaps(balances: DataFrame) -> DataFrame:
    """Fill the missing quarters within each series by linear interpolation."""
    start = F.col("quarter_index")
    quantity = F.col("quantity")
    step = F.col("step")
    span = F.coalesce(F.lead(start).over(series_window()) - start, F.lit(1))
    delta = F.lead(quantity).over(series_window()) - quantity
    interpolated = F.round(
        quantity + F.col("rise") * step / F.col("span"), INTERPOLATED_DECIMALS
    )
    return (
        filter_valid_figures(balances)
        .select(*SERIES_KEY, start, quantity, span.alias("span"), delta.alias("rise"))
        .withColumn("step", F.explode(F.sequence(F.lit(0), F.col("span") - 1)))
        .select(
            *SERIES_KEY,
            key_of_index(start + step).alias("quarter_key"),
            F.when(step > 0, interpolated).otherwise(quantity).alias("quantity"),
            (step > 0).alias("is_filled"),
        )
    )


def seasonal_decompose(balances: DataFrame) -> DataFrame:
    """Apply classical additive seasonal decomposition to each series.

    The trend is a centred moving average over five quarters, with half weight on the outer two. A
    quarter's seasonal effect is its mean detrended value, and the four effects are centred on zero.
    A series is dropped unless it has a trend value for each of the four quarter numbers.
    """
    window = series_window()
    quantity = F.col("quantity")
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    quarter_span = F.lead("quarter_index", 2).over(window) - F.lag(
        "quarter_index", 2
    ).over(window)
    inner_sum = F.lag(quantity).over(window) + quantity + F.lead(quantity).over(window)
    outer_sum = F.lag(quantity, 2).over(window) + F.lead(quantity, 2).over(window)
    detrended = quantity - F.col("trend")
    effects = [
        F.avg(F.when(F.col("quarter_no") == quarter_no, detrended)).over(
            unbounded_window
        )
        for quarter_no in QUARTER_NUMBERS
    ]
    seasonal = F.element_at(F.array(*effects), F.col("quarter_no")) - sum(effects) / 4
    return (
        filter_valid_figures(balances)
        .withColumn("trend", F.when(quarter_span == 4, inner_sum / 4 + outer_sum / 8))
        .withColumn("seasonal", seasonal)
        .filter(F.isnotnull("seasonal"))
        .select(
            *SERIES_KEY,
            "quarter_key",
            zero_if_negligible("trend").alias("trend"),
            zero_if_negligible("seasonal").alias("seasonal"),
            zero_if_negligible(quantity - F.col("seasonal")).alias("adjusted"),
        )
    )


def quarter_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stored figure with the previous quarter and the same quarter a year earlier."""
    return compare_with_earlier_quarters(read_table(spark, data_dir, "balances"))


def annual_pivot_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the stored balances to one row per series and year, with a column per quarter."""
    return pivot_by_year(read_table(spark, data_dir, "balances"))


def rolling_annual_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling four-quarter totals for each stored series."""
    return compute_rolling_totals(read_table(spark, data_dir, "balances"))


def fill_missing_quarters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate the interior gaps in each stored series."""
    return interpolate_gaps(read_table(spark, data_dir, "balances"))


def seasonal_adjustment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stored series' trend, seasonal component and seasonally adjusted values."""
    return seasonal_decompose(read_table(spark, data_dir, "balances"))
