"""Cluster feeds by the seasonal profile of their production."""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.analyses.trends import pivot_by_year
from barrelbook.functions.labels import PRODUCTION
from barrelbook.functions.quarters import QUARTER_NUMBERS
from barrelbook.session import reliable_checkpoint
from barrelbook.sources.tables import read_table

SHARE_COLUMNS = tuple(f"share_{number}" for number in QUARTER_NUMBERS)


def build_seasonal_profiles(
    balances: DataFrame, sub_category: str, min_years: int = 3
) -> DataFrame:
    """Compute each feed's median quarterly shares over its years with four positive quarters."""
    median_shares = [
        F.median(F.expr(f"q{n} / (q1 + q2 + q3 + q4)")) for n in QUARTER_NUMBERS
    ]
    return (
        pivot_by_year(balances.filter(F.col("sub_category") == sub_category))
        .filter("q1 > 0 AND q2 > 0 AND q3 > 0 AND q4 > 0")
        .groupBy("feed_id")
        .agg(F.count("*"), *median_shares)
        .toDF("feed_id", "year_count", *SHARE_COLUMNS)
        .filter(F.col("year_count") >= min_years)
        .drop("year_count")
    )


def cluster_profiles(
    profiles: DataFrame,
    num_clusters: int = 4,
    target_cost_ratio: float = 0.3,
    max_runs: int = 20,
) -> DataFrame:
    """Assign each profile a ``cluster_no`` using k-means.

    K-means can converge to a poor local optimum, so it runs with up to ``max_runs`` seeds, stopping
    early once the cost is at most ``target_cost_ratio`` of the total sum of squares. The model with
    the lowest cost is used.
    """
    profiles = reliable_checkpoint(profiles)
    ((total_sum_squares,),) = profiles.agg(
        sum(F.var_pop(name) for name in SHARE_COLUMNS) * F.count("*")
    ).collect()
    if not total_sum_squares:
        return profiles.withColumn("cluster_no", F.lit(0))
    features_df = profiles.withColumn(
        "features", array_to_vector(F.array(*SHARE_COLUMNS))
    )
    best_model, best_cost = None, float("inf")
    for seed in range(max_runs):
        model = KMeans(
            k=num_clusters, seed=seed, tol=1e-6, predictionCol="cluster_no"
        ).fit(features_df)
        cost = model.summary.trainingCost
        if cost < best_cost:
            best_model, best_cost = model, cost
        if best_cost <= target_cost_ratio * total_sum_squares:
            break
    return best_model.transform(features_df).drop("features")


def seasonal_profile_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each feed's seasonal production profile and cluster assignment."""
    return cluster_profiles(
        build_seasonal_profiles(read_table(spark, data_dir, "balances"), PRODUCTION)
    )
