"""Download each feed's page and the first spreadsheet it links to."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.dates import timestamp_ntz_literal
from barrelbook.functions.markup import extract_link_file_name
from barrelbook.operators.pages import is_success, with_first_link
from barrelbook.session import reliable_checkpoint, get_parallelism
from barrelbook.sources.tables import SCHEMAS, create_empty_df
from barrelbook.sources.versioned import VersionedTable
from barrelbook.sources.web import Downloader


class Downloads:
    """The pages and files downloaded into a folder, which are the inputs to ingestion."""

    def __init__(
        self, spark: SparkSession, folder: str, downloader: Downloader | None = None
    ):
        self.spark = spark
        self.downloader = downloader or Downloader()
        self.pages = VersionedTable(spark, f"{folder}/pages")
        self.files = VersionedTable(spark, f"{folder}/files")

    def fetch(self, feeds: DataFrame, run_time: datetime) -> DataFrame:
        """Download each feed's page and spreadsheet, and return the outcome for each feed.

        Each stage is written to storage before the next begins, so losing an executor repeats only
        that executor's in-progress downloads.
        """
        num_partitions = get_parallelism(self.spark)
        run_ts = timestamp_ntz_literal(run_time)
        fetch_id = F.xxhash64("feed_id", run_ts)

        page_responses = self.downloader.download(
            feeds.repartition(num_partitions, "feed_id"), "page_url", True
        )
        pages = self.pages.append(
            page_responses.withColumnRenamed("body", "html").withColumns(
                {"fetch_id": fetch_id, "fetched_at": run_ts}
            )
        )
        links = reliable_checkpoint(with_first_link(pages))

        urls = links.select("feed_id", F.col("link").alias("url")).filter(
            F.isnotnull("url")
        )
        file_responses = self.downloader.download(
            urls.repartition(num_partitions, "feed_id"), "url"
        )
        files = self.files.append(
            file_responses.withColumnRenamed("body", "file_bytes").withColumns(
                {
                    "file_id": fetch_id,
                    "file_name": extract_link_file_name("url"),
                    "modified_at": run_ts,
                }
            )
        )
        return _build_download_report(links, files)

    def since(self, start_time: datetime) -> tuple[DataFrame, DataFrame]:
        """Return the ``page_fetches`` and ``workbooks`` downloaded at or after ``start_time``."""
        pages = self.pages.read().filter(
            F.col("fetched_at") >= timestamp_ntz_literal(start_time)
        )
        files = self.files.read().filter(
            F.col("modified_at") >= timestamp_ntz_literal(start_time)
        )
        downloaded = files.filter(F.isnotnull("file_bytes"))
        return self._as_table(pages, "page_fetches"), self._as_table(
            downloaded, "workbooks"
        )

    def _as_table(self, df: DataFrame, table_name: str) -> DataFrame:
        return df.select(*create_empty_df(self.spark, SCHEMAS[table_name]).columns)


def _build_download_report(links: DataFrame, files: DataFrame) -> DataFrame:
    file_results = files.select(
        "feed_id",
        F.col("status_code").alias("file_status"),
        F.col("tries").alias("file_tries"),
        F.col("error").alias("file_error"),
        F.length("file_bytes").cast("long").alias("byte_count"),
    )
    outcome = (
        F.when(~is_success(), "fetch_failed")
        .when(~F.col("has_term"), "no_term")
        .when(F.isnull("link"), "no_link")
        .when(F.isnull("byte_count"), "download_failed")
        .otherwise("downloaded")
    )
    return links.join(file_results, "feed_id", "left").select(
        "feed_id",
        outcome.alias("outcome"),
        F.col("status_code").alias("page_status"),
        F.col("tries").alias("page_tries"),
        "link",
        "file_status",
        "file_tries",
        "byte_count",
        F.coalesce("error", "file_error").alias("error"),
    )
