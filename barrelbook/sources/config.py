"""Reader for the manually maintained JSON feed configuration."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.sources.tables import SCHEMAS


def read_feed_config(spark: SparkSession, path: str) -> DataFrame:
    """Read a JSON object or array of objects as a ``feeds`` table.

    Each entry requires ``page_url`` (or ``url``), ``search_term`` and ``save_path`` (or
    ``excel_save_path``). ``site_prefix`` defaults to the page's scheme and host, and ``feed_id`` to
    a hash of the page URL and search term. Without ``latest_quarter``, any recent release is
    treated as new.
    """
    entries = spark.read.json(
        path,
        schema=f"{SCHEMAS['feeds']}, url string, excel_save_path string",
        multiLine=True,
        mode="FAILFAST",
    )
    page_url = _required_field("page_url", "url")
    default_site_prefix = F.regexp_extract(page_url, r"^https?://[^/?#]+", 0)
    return entries.select(
        F.coalesce("feed_id", F.xxhash64(page_url, "search_term")).alias("feed_id"),
        page_url.alias("page_url"),
        F.coalesce("site_prefix", default_site_prefix).alias("site_prefix"),
        _required_field("search_term").alias("search_term"),
        "latest_quarter",
        _required_field("save_path", "excel_save_path").alias("save_path"),
    )


def _required_field(name: str, *aliases: str) -> Column:
    return F.coalesce(
        name, *aliases, F.raise_error(f"A configured feed has no {name}.")
    )
