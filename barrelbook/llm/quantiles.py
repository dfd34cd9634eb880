"""Compute exact quantiles for groups of any size by iterative histogram refinement, not sorting.

Spark's exact percentile collects each group in a single task, and its approximate percentile
depends on partitioning, so a rerun could filter a document differently. Instead, each pass here
counts a group's values in a fixed number of bins, then narrows the range to the bin that contains
the target rank.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barrelbook.operators.skew import skew_aware_join
from barrelbook.session import reliable_checkpoint

NUM_BINS = 1024


def compute_exact_quantiles(
    df: DataFrame, key_col: str, value_col: str, probability: float
) -> DataFrame:
    """Return the exact ``quantile`` of ``value_col`` for each ``key_col`` group.

    The quantile is the smallest value whose cumulative fraction is at least ``probability``. Null
    keys and null, NaN or infinite values are ignored.
    """
    if not 0 <= probability <= 1:
        raise ValueError("A quantile's share must be from 0 to 1.")
    values = df.select(
        F.col(key_col).alias("key"), F.col(value_col).cast("double").alias("value")
    )
    values = values.filter(F.isnotnull("key") & (F.abs("value") < float("inf")))
    # Use Decimal to avoid floating-point error: 0.07 * 100 must be exactly 7.
    rank = F.greatest(
        F.ceil(F.count("*") * F.lit(Decimal(f"{probability:.15f}"))), F.lit(1)
    )
    bounds = F.min("value").alias("low"), F.max("value").alias("high")
    ranges = reliable_checkpoint(
        values.groupBy("key").agg(rank.cast("bigint").alias("rank"), *bounds)
    )
    while not ranges.filter("low < high").isEmpty():
        in_range = skew_aware_join(values, ranges, "key", ["value"]).filter(
            "value BETWEEN low AND high"
        )
        bin_no = F.width_bucket("value", "low", "high", NUM_BINS).alias("bin_no")
        bins = in_range.groupBy("key", "rank", bin_no).agg(
            F.count("*").alias("count"), *bounds
        )
        preceding_count = F.sum("count").over(
            Window.partitionBy("key").orderBy("bin_no")
        ) - F.col("count")
        bins = bins.withColumn("rank", F.col("rank") - preceding_count)
        ranges = reliable_checkpoint(
            bins.filter("rank BETWEEN 1 AND count").select(ranges.columns)
        )
    return ranges.select(F.col("key").alias(key_col), F.col("low").alias("quantile"))
