"""A linear trend with seasonal effects, fitted to each feed's series by least squares."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.functions.labels import PRODUCTION
from barrelbook.functions.quantities import zero_if_negligible
from barrelbook.functions.quarters import QUARTER_NUMBERS, parse_key
from barrelbook.operators.series import filter_valid_figures
from barrelbook.sources.tables import read_table


def fit_trends(
    balances: DataFrame,
    sub_category: str,
    origin: str = "199901",
    min_observations: int = 12,
) -> DataFrame:
    """Fit ``quantity = base_level + slope * t + season``, with ``t`` in quarters since ``origin``.

    The model has a shared slope and one intercept per quarter number, so it has a closed form: the
    slope is estimated from values centered on their quarter's means. Seasonal effects sum to zero.
    A feed's series is bounded by the number of quarters, and all steps share one shuffle by feed.
    """
    feed_window = Window.partitionBy("feed_id")
    season_window = Window.partitionBy("feed_id", "quarter_no")
    time = F.col("quarter_index") - parse_key(origin)
    quantity = F.col("quantity")
    slope = F.col("slope")
    centered_time = F.col("time_off")
    centered_quantity = F.col("quantity_off")
    intercepts = [
        F.avg(F.when(F.col("quarter_no") == number, quantity - slope * time))
        for number in QUARTER_NUMBERS
    ]
    base_level = sum(intercepts) / len(intercepts)
    coefficients = {
        "base_level": base_level,
        "slope": F.first(slope),
        **{
            f"season_{n}": intercept - base_level
            for n, intercept in zip(QUARTER_NUMBERS, intercepts)
        },
        "rmse": F.sqrt(F.avg((centered_quantity - slope * centered_time) ** 2)),
    }
    return (
        filter_valid_figures(balances.filter(F.col("sub_category") == sub_category))
        .repartition("feed_id")
        .withColumns(
            {
                "time_off": time - F.avg(time).over(season_window),
                "quantity_off": quantity - F.avg(quantity).over(season_window),
            }
        )
        .withColumn(
            "slope",
            F.try_divide(
                F.sum(centered_time * centered_quantity).over(feed_window),
                F.sum(centered_time**2).over(feed_window),
            ),
        )
        .groupBy("feed_id")
        .agg(
            F.count("*").alias("quarter_count"),
            *[
                zero_if_negligible(value).alias(name)
                for name, value in coefficients.items()
            ],
        )
        .filter(
            (F.col("quarter_count") >= min_observations) & F.isnotnull("base_level")
        )
    )


def production_trend_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each feed's production trend and seasonality to find growing and declining producers."""
    return fit_trends(read_table(spark, data_dir, "balances"), PRODUCTION)
