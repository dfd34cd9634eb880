"""Forecasts of the next four quarters, backtested on a holdout year."""

from __future__ import annotations

import logging
import sys
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.labels import SECTIONS, starts_with_any
from barrelbook.functions.quarters import in_years, key_of_index
from barrelbook.operators.series import (
    SERIES_KEY,
    sorted_array_median,
    filter_valid_figures,
)
from barrelbook.session import get_job_folder
from barrelbook.sources.tables import read_table
from barrelbook.sources.versioned import VersionedTable

log = logging.getLogger(__name__)


def forecast_year(balances: DataFrame, year: int) -> DataFrame:
    """Forecast a year's quarters for the section series that were positive in the prior two years.

    A series' growth rate is the median of its year-over-year log changes. Every historical figure,
    however old, is projected forward at that rate, and each quarter's forecast is the median of the
    projections for that quarter. This smooths noise and is robust to misplaced decimal points. The
    ``baseline`` is the same quarter a year earlier; the forecast never uses the ``actual`` figure.
    """
    is_in_scope = starts_with_any("sub_category", SECTIONS) & in_years(0, year)
    quantity_by_quarter = F.map_from_entries(
        F.collect_list(F.struct("quarter_index", "quantity"))
    )
    target_index = F.col("quarter_index")
    growth = F.col("growth")

    def quantity_at(quarter_index: Column) -> Column:
        return F.try_element_at("figures", quarter_index)

    def median_over_history(value_fn: Callable[[Column], Column]) -> Column:
        past_indices = F.filter(F.map_keys("figures"), lambda index: index < year * 4)
        return sorted_array_median(
            F.sort_array(F.array_compact(F.transform(past_indices, value_fn)))
        )

    def yoy_log_change(past_index: Column) -> Column:
        return F.log(quantity_at(past_index)) - F.log(quantity_at(past_index - 4))

    def project_log_quantity(past_index: Column) -> Column:
        is_same_quarter = (target_index - past_index) % 4 == 0
        return F.when(
            is_same_quarter,
            F.log(quantity_at(past_index)) + growth * (target_index - past_index) / 4,
        )

    forecast = F.least(
        F.exp(median_over_history(project_log_quantity)), F.lit(sys.float_info.max)
    )
    return (
        filter_valid_figures(balances.filter(is_in_scope))
        .groupBy(*SERIES_KEY)
        .agg(quantity_by_quarter.alias("figures"))
        .filter(
            F.forall(
                _int_sequence((year - 2) * 4, 8), lambda index: quantity_at(index) > 0
            )
        )
        .withColumn("growth", median_over_history(yoy_log_change))
        .withColumn("quarter_index", F.explode(_int_sequence(year * 4, 4)))
        .select(
            *SERIES_KEY,
            key_of_index(target_index).alias("quarter_key"),
            forecast.alias("forecast"),
            quantity_at(target_index - 4).alias("baseline"),
            quantity_at(target_index).alias("actual"),
        )
    )


def _int_sequence(start: int, count: int) -> Column:
    return F.sequence(F.lit(start), F.lit(start + count - 1))


def compute_holdout_errors(forecasts: DataFrame) -> dict[str, float | None]:
    """Compute the median relative error of the forecast and the baseline over positive actuals."""

    def median_error(name: str) -> Column:
        error = F.try_divide(F.abs(F.col(name) - F.col("actual")), "actual")
        return F.percentile_approx(error, 0.5).alias(f"{name}_error")

    holdout = forecasts.filter("actual > 0")
    errors = [median_error(name) for name in ("forecast", "baseline")]
    return holdout.agg(F.count("*").alias("tested_rows"), *errors).first().asDict()


def backtest(balances: DataFrame, year: int, output_dir: str) -> DataFrame:
    """Write and return a past year's forecasts, recording their errors in the commit notes."""
    table = VersionedTable(balances.sparkSession, output_dir)
    draft = table.draft(forecast_year(balances, year))
    forecasts = table.read(draft)
    errors = compute_holdout_errors(forecasts)
    table.commit(draft, notes=errors)
    log.info("Backtest on %d: %s", year, errors)
    return forecasts


def quarterly_forecast_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 2006 forecasts of production, imports and exports alongside the actuals."""
    output_dir = get_job_folder(spark, "quarterly_forecast_backtest")
    return backtest(read_table(spark, data_dir, "balances"), 2006, output_dir)
