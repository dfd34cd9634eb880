"""Feed-level reports: coverage, freshness, outages and mirrored feeds."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.dates import REPORTING_DATE, parse_processed_date
from barrelbook.functions.quantities import is_missing
from barrelbook.functions.quarters import (
    date_to_quarter_index,
    index_of_key,
    is_quarter_key,
    key_of_index,
)
from barrelbook.operators.graphs import connected_components
from barrelbook.operators.pages import FETCH_ORDER, is_success
from barrelbook.operators.skew import skew_aware_join
from barrelbook.operators.timeline import Timeline, preceding_max
from barrelbook.session import reliable_checkpoint
from barrelbook.sources.tables import read_table

# Publishers usually lag the last completed quarter by up to this many quarters.
EXPECTED_LAG_QUARTERS = 1


def describe_feeds(balances: DataFrame) -> DataFrame:
    """Summarize each feed's size, coverage, missing values and latest load for a data catalog.

    Rows are pre-aggregated by series and load, so the distinct counts and date parsing run on
    far fewer rows.
    """
    quarter = F.when(is_quarter_key(), index_of_key())
    load_stats = balances.groupBy(
        "feed_id", "sub_category", "file_name", "processed_date"
    ).agg(
        F.count("*").alias("row_count"),
        F.count_if(is_missing()).alias("missing_count"),
        F.count_if(quarter.isNull()).alias("bad_key_count"),
        F.min(quarter).alias("first_quarter"),
        F.max(quarter).alias("last_quarter"),
    )
    last_load = F.max(F.when(F.isnotnull("day"), F.struct("day", "file_name")))
    return (
        load_stats.withColumn("day", parse_processed_date("processed_date"))
        .groupBy("feed_id")
        .agg(
            F.sum("row_count").alias("row_count"),
            F.count_distinct("sub_category").alias("series_count"),
            F.count_distinct("file_name").alias("file_count"),
            F.sum("missing_count").alias("missing_count"),
            F.sum("bad_key_count").alias("bad_key_count"),
            key_of_index(F.min("first_quarter")).alias("first_quarter"),
            key_of_index(F.max("last_quarter")).alias("last_quarter"),
            last_load["day"].alias("last_processed"),
            last_load["file_name"].alias("last_file"),
        )
    )


def freshness(
    feeds: DataFrame,
    balances: DataFrame,
    updates: DataFrame,
    fetches: DataFrame,
    run_date: date,
) -> DataFrame:
    """Return each feed's lag behind the last completed quarter and its last successful fetch."""
    latest_quarters = (
        balances.select("feed_id", "quarter_key")
        .unionByName(updates.select("feed_id", "quarter_key"))
        .filter(is_quarter_key())
        .groupBy("feed_id")
        .agg(F.max(index_of_key()).alias("newest"))
    )
    successes_by_feed = fetches.filter(is_success()).groupBy("feed_id")
    lag_quarters = date_to_quarter_index(F.lit(run_date)) - 1 - F.col("newest")
    status = (
        F.when(F.isnull("newest"), "no_data")
        .when(lag_quarters > EXPECTED_LAG_QUARTERS, "stale")
        .otherwise("fresh")
    )
    return (
        feeds.join(latest_quarters, "feed_id", "left")
        .join(
            successes_by_feed.agg(F.max("fetched_at").alias("last_success")),
            "feed_id",
            "left",
        )
        .select(
            "feed_id",
            key_of_index("newest").alias("newest_quarter"),
            lag_quarters.alias("quarters_behind"),
            "last_success",
            status.alias("freshness"),
        )
    )


def find_outages(fetches: DataFrame) -> DataFrame:
    """Group each feed's consecutive failed fetches into outages, with their recovery times.

    The grouping key is the last preceding success, which is shared by all failures in an outage
    and by the successful fetch that ends it.
    """
    attempts = fetches.select("feed_id", *FETCH_ORDER, "status_code")
    sort_key = F.struct(*FETCH_ORDER)
    is_failure = ~is_success()
    first_failure = F.min(F.when(is_failure, sort_key))
    last_success = preceding_max(F.when(~is_failure, sort_key))
    timeline = Timeline(attempts, ["feed_id"], FETCH_ORDER)
    return (
        timeline.annotate(
            timeline.gathered(attempts).distinct(), last_success=last_success
        )
        .groupBy("feed_id", "last_success")
        .agg(
            first_failure["fetch_id"].alias("first_fetch_id"),
            first_failure["fetched_at"].alias("started_at"),
            F.max(F.when(is_failure, F.col("fetched_at"))).alias("last_failed_at"),
            F.count_if(is_failure).alias("failures"),
            F.count_if(F.isnull("status_code")).alias("timeouts"),
            F.max(F.when(~is_failure, F.col("fetched_at"))).alias("recovered_at"),
        )
        .filter("failures > 0")
        .drop("last_success")
    )


def find_mirror_groups(workbooks: DataFrame) -> DataFrame:
    """Find connected components of feeds that publish identical, non-empty files.

    Files are hashed before the shuffle. Each feed is linked only to the lowest feed ID with the
    same hash, so the edge count grows linearly rather than quadratically with the number of feeds.
    """
    digest = F.when(F.length("file_bytes") > 0, F.unhex(F.sha2("file_bytes", 256)))
    feed_digests = reliable_checkpoint(
        workbooks.select("feed_id", digest.alias("digest")).distinct()
    )
    non_null_digests = feed_digests.filter(F.isnotnull("digest"))
    shared_digests = (
        non_null_digests.groupBy("digest")
        .agg(F.min("feed_id").alias("least_holder"), F.count("*").alias("holders"))
        .filter("holders > 1")
    )
    edges = skew_aware_join(
        non_null_digests, shared_digests, "digest", spread_by=["feed_id"]
    )
    edges = reliable_checkpoint(edges.select("feed_id", "least_holder"))
    members = connected_components(edges).toDF("feed_id", "group_id")
    group_sizes = members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    feeds = (
        feed_digests.select("feed_id")
        .unionByName(members, allowMissingColumns=True)
        .unionByName(edges, allowMissingColumns=True)
        .groupBy("feed_id")
        .agg(
            F.coalesce(F.min("group_id"), "feed_id").alias("group_id"),
            F.count("least_holder").alias("shared_files"),
        )
    )
    return (
        skew_aware_join(
            feeds, group_sizes, "group_id", spread_by=["feed_id"], how="left"
        )
        .fillna({"group_size": 1})
        .select("feed_id", "group_id", "group_size", "shared_files")
    )


def catalog_feed_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the ``balances`` table by feed for a data catalog."""
    return describe_feeds(read_table(spark, data_dir, "balances"))


def feed_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the freshness of each configured feed as of the reporting date."""
    table_names = ("feeds", "balances", "balance_updates", "page_fetches")
    return freshness(
        *(read_table(spark, data_dir, name) for name in table_names), REPORTING_DATE
    )


def feed_outage_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each feed's page outages, for use in failure and recovery alerts."""
    return find_outages(read_table(spark, data_dir, "page_fetches"))


def mirrored_feed_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group feeds that mirror each other, so cross-feed totals can avoid double counting."""
    return find_mirror_groups(read_table(spark, data_dir, "workbooks"))
