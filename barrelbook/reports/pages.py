"""Reports on search term matches and workbook links in fetched pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions import markup
from barrelbook.operators.pages import filter_successful_pages
from barrelbook.operators.skew import skew_aware_join
from barrelbook.session import reliable_checkpoint
from barrelbook.sources.tables import repartition_if_small, read_table


def find_term_matches(feeds: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return fetches that match their feed's search term, with total and visible node counts."""
    terms = feeds.select("feed_id", "search_term")
    visible_count = markup.count_matching_nodes(
        markup.visible_nodes("html"), "search_term"
    )
    hidden_count = markup.count_matching_nodes(
        markup.extract_hidden_nodes("html"), "search_term"
    )
    return (
        skew_aware_join(
            filter_successful_pages(fetches), terms, "feed_id", spread_by=["fetch_id"]
        )
        .groupBy("fetch_id", "feed_id")
        .agg(
            (F.max(visible_count) + F.max(hidden_count))
            .cast("long")
            .alias("matching_nodes"),
            F.max(visible_count).cast("long").alias("visible_nodes"),
        )
        .filter("matching_nodes > 0")
    )


def extract_workbook_links(
    feeds: DataFrame, fetches: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Extract each fetch's workbook links and flag those already stored for the feed.

    Links are extracted before the joins, so each page's HTML is read once and never shuffled.
    """
    hrefs = (
        filter_successful_pages(fetches)
        .select(
            "fetch_id",
            "feed_id",
            F.posexplode(markup.extract_workbook_hrefs("html")).alias("offset", "href"),
        )
        .distinct()
    )
    prefixes = feeds.select("feed_id", "site_prefix")
    links = skew_aware_join(
        reliable_checkpoint(hrefs), prefixes, "feed_id", ["fetch_id"]
    ).withColumn("link", markup.to_absolute_url("href", "site_prefix"))
    stored_links = workbooks.select(
        "feed_id", F.col("url").alias("link"), F.lit(True).alias("stored")
    )
    return skew_aware_join(
        links, stored_links.distinct(), ["feed_id", "link"], ["fetch_id"], "left"
    ).select(
        "fetch_id",
        (F.col("offset") + 1).alias("link_no"),
        "link",
        markup.extract_link_file_name("href").alias("file_name"),
        F.isnotnull("stored").alias("is_stored"),
    )


def page_term_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report fetched pages that contain their feed's search term."""
    feeds = read_table(spark, data_dir, "feeds")
    return find_term_matches(
        feeds, repartition_if_small(read_table(spark, data_dir, "page_fetches"))
    )


def page_workbook_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report all workbook links on fetched pages, to find releases that were never downloaded."""
    return extract_workbook_links(
        read_table(spark, data_dir, "feeds"),
        repartition_if_small(read_table(spark, data_dir, "page_fetches")),
        read_table(spark, data_dir, "workbooks"),
    )
