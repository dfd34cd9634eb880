"""Ingestion: resolve each feed's workbook link and land the file if it has a newer quarter."""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.markup import extract_link_file_name
from barrelbook.functions.quarters import configured_mark
from barrelbook.operators.pages import is_success, get_latest_fetches, with_first_link
from barrelbook.operators.sheets import FILE_ORDER, open_quarter_sheets
from barrelbook.operators.skew import skew_aware_join
from barrelbook.operators.versions import newest
from barrelbook.session import reliable_checkpoint, get_job_folder, get_parallelism
from barrelbook.sources.files import read_files, write_files
from barrelbook.sources.tables import create_empty_df, read_table
from barrelbook.sources.versioned import Version, VersionedTable

log = logging.getLogger(__name__)

LANDED = "landed"
NOT_NEWER = "not_newer"
MAX_FILE_NAME_BYTES = 255

_WATERMARK_SCHEMA = (
    "feed_id bigint, mark string, file_id bigint, file_name string, modified_at timestamp_ntz, "
    "path string, version_no int"
)


class LandingZone:
    """Storage for landed workbooks and ingestion state.

    ``files/`` holds the workbooks under each feed's ``save_path``. ``marks`` has one watermark row
    per workbook with its latest quarter, and ``outcomes`` has one row per feed and run.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.files_folder = f"{folder}/files"
        self.marks = VersionedTable(
            spark, f"{folder}/marks", opening=create_empty_df(spark, _WATERMARK_SCHEMA)
        )
        self.outcomes = VersionedTable(spark, f"{folder}/outcomes")

    def ingest(
        self,
        feeds: DataFrame,
        fetches: DataFrame,
        workbooks: DataFrame,
        withdrawn: DataFrame | None = None,
    ) -> DataFrame:
        """Land every feed's new release and return the run's outcome for each feed.

        Files are written before their watermarks are committed. An interrupted run can leave a file
        without a watermark, which the next run picks up, but never a watermark without a file.
        Watermarks in ``withdrawn``, matched on ``feed_id`` and ``version_no``, are ignored.
        """
        watermark_version = self.marks.current()
        active_watermarks = self.marks.read(watermark_version)
        if withdrawn is not None:
            active_watermarks = active_watermarks.join(
                withdrawn, ["feed_id", "version_no"], "anti"
            )
        inspected = inspect_releases(feeds, fetches, workbooks, active_watermarks)
        outcome = F.when(F.isnull("write_error"), F.col("outcome")).otherwise(
            "landing_failed"
        )
        run_no = self.outcomes.current().number + 1
        write_results = write_files(inspected, self.files_folder).drop("path")
        is_landed = F.col("outcome") == LANDED
        metrics = Observation()
        outcomes = self.outcomes.append(
            write_results.withColumns(
                {"outcome": outcome, "run_no": F.lit(run_no)}
            ).observe(
                metrics,
                F.count("*").alias("feeds"),
                F.count_if(is_landed).alias(LANDED),
            )
        )
        log.info("Ingestion run %d: %s", run_no, metrics.get)
        if metrics.get[LANDED]:
            self._advance_marks(outcomes.filter(is_landed), watermark_version)
        return outcomes

    def _advance_marks(self, landed: DataFrame, base_version: Version) -> None:
        new_watermarks = landed.select(
            "feed_id",
            F.col("newest_quarter").alias("mark"),
            "file_id",
            "file_name",
            "modified_at",
            F.col("stored_path").alias("path"),
            F.lit(base_version.number + 1).alias("version_no"),
        )
        self.marks.commit(
            self.marks.draft(new_watermarks), replacing=(), based_on=base_version
        )

    def files_landed(self, after_version: int, end_version: Version) -> DataFrame:
        """Read each feed's latest file, with its bytes, landed between two watermark versions."""
        watermarks = self.marks.read(end_version).filter(
            F.col("version_no") > after_version
        )
        # Each run adds at most one watermark per feed, so there are few rows per partition key.
        by_feed = watermarks.repartition(
            get_parallelism(watermarks.sparkSession), "feed_id"
        )
        return read_files(newest(by_feed, ["feed_id"], ["mark"]), self.files_folder)


def resolve_workbook_links(
    feeds: DataFrame, fetches: DataFrame, workbooks: DataFrame
) -> DataFrame:
    """Join each feed to its latest page fetch and the ``file_id`` that the page links to.

    Fetches and files are deduplicated to one row per feed or URL before joining, so high-volume
    feeds do not cause skew. File contents are not read.
    """
    pages = feeds.repartition(get_parallelism(feeds.sparkSession), "feed_id").join(
        get_latest_fetches(fetches), "feed_id", "left"
    )
    join_keys = ["feed_id", "link"]
    files = workbooks.select("feed_id", F.col("url").alias("link"), *FILE_ORDER)
    return with_first_link(pages).join(
        newest(files, join_keys, FILE_ORDER), join_keys, "left"
    )


def inspect_releases(
    feeds: DataFrame, fetches: DataFrame, workbooks: DataFrame, watermarks: DataFrame
) -> DataFrame:
    """Return one row per feed with its ``outcome``, and a ``path`` if its workbook should land.

    Only linked workbooks are opened, and they are read only up to the header row.
    """
    stored_watermarks = watermarks.groupBy("feed_id").agg(
        F.max("mark").alias("stored_mark")
    )
    configured_watermark = configured_mark("latest_quarter")
    # An unparseable configured watermark blocks the feed, regardless of the stored watermark.
    watermark = F.when(
        configured_watermark.isNotNull(),
        F.greatest(configured_watermark, "stored_mark"),
    )
    links = reliable_checkpoint(
        resolve_workbook_links(feeds, fetches, workbooks)
        .join(stored_watermarks, "feed_id", "left")
        .withColumn("mark", watermark)
        .drop("modified_at")
    )
    join_keys = ["feed_id", "file_id"]
    contents = skew_aware_join(
        workbooks, links.select(join_keys), join_keys, how="semi"
    )
    linked = links.repartition(get_parallelism(feeds.sparkSession), *join_keys).join(
        contents, join_keys, "left"
    )
    passthrough_columns = [
        "feed_id",
        "link",
        "file_id",
        "file_name",
        "modified_at",
        "file_bytes",
    ]
    sheets = open_quarter_sheets(
        linked,
        [*passthrough_columns, "status_code", "has_term", "mark", "save_path"],
        with_rows=False,
    )
    outcome = (
        F.when(~is_success(), "fetch_failed")
        .when(~F.col("has_term"), "no_term")
        .when(F.isnull("link"), "no_link")
        .when(F.isnull("file_id"), "no_file")
        .when(F.isnull("newest_quarter"), "unreadable")
        .when(F.col("newest_quarter") > F.col("mark"), LANDED)
        .otherwise(NOT_NEWER)
    )
    path = F.when(
        outcome == LANDED, F.concat_ws("/", "save_path", _landing_file_name("link"))
    )
    return (
        sheets.withColumn("newest_quarter", F.array_max("column_keys"))
        .select(
            *passthrough_columns,
            "newest_quarter",
            outcome.alias("outcome"),
            path.alias("path"),
        )
        .withColumn("file_bytes", F.when(F.isnotnull("path"), F.col("file_bytes")))
    )


def _landing_file_name(link_col: str) -> Column:
    """Return the link's file name, or a hash of the link if the name is invalid on disk."""
    name = extract_link_file_name(link_col)
    is_valid = (F.octet_length(name) <= MAX_FILE_NAME_BYTES) & ~name.rlike(
        r"^\.{0,2}\z|\x00"
    )
    return F.when(is_valid, name).otherwise(
        F.concat(F.sha2(link_col, 256), F.lit(".xlsx"))
    )


def ingest_new_releases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land new releases for all feeds and return each feed's outcome."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("feeds", "page_fetches", "workbooks")
    ]
    outcomes = LandingZone(spark, get_job_folder(spark, "ingest_new_releases")).ingest(
        *inputs
    )
    return outcomes.select("feed_id", "outcome", "link", "file_id", "newest_quarter")
