"""Approximate aggregations using mergeable sketches.

Each needs a single pass, and its shuffle size does not grow with the row count.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barrelbook.functions.dates import format_year_month
from barrelbook.functions.labels import is_in_section
from barrelbook.operators.series import filter_valid_figures
from barrelbook.operators.versions import FIGURE_KEY, has_valid_key
from barrelbook.sources.tables import read_table

# 2^14 registers give a standard error of about 0.8% on distinct counts.
HLL_REGISTER_BITS = 14
# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
QUANTILE_PROBABILITIES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}
# Tracking this many feeds bounds each estimate's error at 0.2% of the total row count.
MAX_TRACKED_FEEDS = 1000
_MERGE_GROUPS = 256


def estimate_distinct_counts_by_month(updates: DataFrame) -> DataFrame:
    """Estimate distinct figures and feeds per load month, and cumulative distinct figures.

    The cumulative count merges HyperLogLog sketches over a window with only one row per month.
    """
    monthly_sketches = (
        updates.filter(has_valid_key())
        .groupBy(F.trunc(F.col("loaded_at").cast("date"), "month").alias("month"))
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*FIGURE_KEY), HLL_REGISTER_BITS).alias(
                "figure_sketch"
            ),
            F.hll_sketch_agg("feed_id", HLL_REGISTER_BITS).alias("feed_sketch"),
        )
    )
    cumulative_sketch = F.hll_union_agg("figure_sketch").over(Window.orderBy("month"))
    return monthly_sketches.select(
        format_year_month("month").alias("load_month"),
        "row_count",
        F.hll_sketch_estimate("figure_sketch").alias("figures"),
        F.hll_sketch_estimate("feed_sketch").alias("feed_count"),
        F.hll_sketch_estimate(cumulative_sketch).alias("figures_so_far"),
    )


def estimate_quantity_quantiles(balances: DataFrame) -> DataFrame:
    """Estimate quantity quantiles across feeds for each section total or member and year."""
    quantiles = F.percentile_approx(
        "quantity", list(QUANTILE_PROBABILITIES.values()), QUANTILE_ACCURACY
    )
    return (
        filter_valid_figures(balances.filter(is_in_section()))
        .groupBy("sub_category", "data_year")
        .agg(
            F.count("*").alias("figure_count"),
            *[
                quantiles[index].alias(name)
                for index, name in enumerate(QUANTILE_PROBABILITIES)
            ],
        )
    )


def estimate_frequent_feeds(updates: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Estimate which feeds have at least ``min_share`` of the rows, using a frequent-items sketch.

    Partial sketches are merged in two stages, so that no single task has to merge them all.
    """
    top_k = math.ceil(2 / min_share)
    max_items_tracked = F.lit(max(MAX_TRACKED_FEEDS, top_k))
    partial_sketches = updates.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function("approx_top_k_accumulate", "feed_id", max_items_tracked).alias(
            "sketch"
        ),
        F.count("*").alias("row_count"),
    )
    # Group by a constant so that empty input, which has no sketch to merge, produces no rows.
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", "sketch", max_items_tracked).alias(
            "sketch"
        ),
        F.sum("row_count").alias("total_rows"),
    )
    estimates = F.call_function("approx_top_k_estimate", "sketch", F.lit(top_k))
    return merged_sketch.select(
        F.inline(estimates).alias("feed_id", "estimated_rows"), "total_rows"
    ).filter(F.col("estimated_rows") >= F.col("total_rows") * min_share)


def approx_distinct_figures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct figures and feeds per load month, for sizing merges."""
    return estimate_distinct_counts_by_month(
        read_table(spark, data_dir, "balance_updates")
    )


def approx_quantity_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantity quantiles per product and year, for use as plausibility bounds."""
    return estimate_quantity_quantiles(read_table(spark, data_dir, "balances"))


def approx_busiest_feeds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which feeds account for the most staged rows."""
    return estimate_frequent_feeds(read_table(spark, data_dir, "balance_updates"))
