"""Extract information about each feed's latest release from its fetched pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barrelbook.functions.markup import (
    to_absolute_url,
    contains_term,
    extract_workbook_hrefs,
)
from barrelbook.operators.skew import bloom_prefilter
from barrelbook.operators.versions import newest

HTTP_OK = 200
FETCH_ORDER = ("fetched_at", "fetch_id")


def is_success() -> Column:
    """Return whether a fetch has HTTP status 200. Timeouts have no status and count as failures."""
    return F.col("status_code").eqNullSafe(HTTP_OK)


def filter_successful_pages(fetches: DataFrame) -> DataFrame:
    """Keep successful fetches with non-null ``html``."""
    return fetches.filter(is_success() & F.isnotnull("html"))


def get_latest_fetches(fetches: DataFrame) -> DataFrame:
    """Return each feed's latest fetch, prefiltering by id to avoid sorting most other pages."""
    latest_ids = newest(
        fetches.select("feed_id", *FETCH_ORDER), ["feed_id"], FETCH_ORDER
    )
    return newest(
        bloom_prefilter(fetches, latest_ids, ["fetch_id"]), ["feed_id"], FETCH_ORDER
    )


def with_first_link(pages: DataFrame) -> DataFrame:
    """Replace ``html`` with ``has_term`` and the page's first spreadsheet ``link``.

    Rows must include their feed's ``search_term`` and ``site_prefix``. If the fetch failed or the
    term is missing, the page is not the expected one and ``link`` is null.
    """
    link = to_absolute_url("href", "site_prefix")
    return (
        pages.withColumn(
            "has_term", is_success() & contains_term("html", "search_term")
        )
        .withColumn(
            "href", F.when(F.col("has_term"), F.get(extract_workbook_hrefs("html"), 0))
        )
        .withColumn("link", link)
        .drop("html", "href")
    )
