"""Scheduled pipeline for all feeds, from configuration and fetched pages to the published CSV."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barrelbook.functions.dates import REPORTING_DATE
from barrelbook.functions.labels import CRUDE_PRODUCTION
from barrelbook.operators.sheets import (
    LOADED,
    file_summaries,
    open_quarter_sheets,
    tidy_sheets,
)
from barrelbook.operators.validation import USUAL_CHECKS, SheetChecks
from barrelbook.plans.ingestion import NOT_NEWER, LandingZone
from barrelbook.plans.loading import RELEASE_COLUMNS, released_figures
from barrelbook.plans.merging import LongTable
from barrelbook.plans.transformation import review_sheets
from barrelbook.session import computed_once, get_job_folder, run_concurrently
from barrelbook.sources.publication import Publication
from barrelbook.sources.tables import create_empty_df, read_table
from barrelbook.sources.versioned import VersionedTable, get_feed_bucket_count

PUBLISHED = "published"

_REJECTED_SCHEMA = "feed_id bigint, version_no int, status string"


def refresh(
    feeds: DataFrame,
    fetches: DataFrame,
    workbooks: DataFrame,
    folder: str,
    run_date: date,
    checks: SheetChecks = USUAL_CHECKS,
    single_file: str | None = None,
    long_table: LongTable | None = None,
) -> Publication:
    """Land new releases, update ``<folder>/published``, and merge into ``long_table`` if given.

    The ``refused`` table tracks the last processed watermark version. Each run publishes everything
    landed since then, including files from interrupted runs, and publishes nothing if there are no
    new files. Watermarks of rejected files are ignored, so a corrected file for the same quarter
    is still published. Each feed's result is appended to the ``runs`` table.
    """
    spark = feeds.sparkSession
    landing = LandingZone(spark, f"{folder}/landing")
    publication = Publication(
        spark, folder, single_file, parts=get_feed_bucket_count(spark)
    )
    rejected = VersionedTable(
        spark, f"{folder}/refused", opening=create_empty_df(spark, _REJECTED_SCHEMA)
    )
    outcomes = landing.ingest(feeds, fetches, workbooks, withdrawn=rejected.read())

    watermark_version = landing.marks.current()
    last_processed = rejected.current().notes.get("marks_version", 0)
    report = create_empty_df(spark, "feed_id bigint, status string, verdict string")
    if watermark_version.number > last_processed:
        new_files = landing.files_landed(last_processed, watermark_version)
        with computed_once(
            open_quarter_sheets(new_files, [*RELEASE_COLUMNS, "version_no"])
        ) as sheets:
            files = file_summaries(sheets)
            is_loaded = F.col("status") == LOADED
            rows = tidy_sheets(sheets, run_date)
            report, publication_draft, rejected_draft = run_concurrently(
                spark,
                lambda: review_sheets(sheets, folder, checks),
                lambda: publication.prepare_feeds(rows, files.filter(is_loaded)),
                lambda: rejected.draft(
                    files.filter(~is_loaded).select(rejected.opening.columns)
                ),
            )
            if long_table:
                long_table.figures.apply(released_figures(sheets, run_date))
        publication.release(publication_draft)
        rejected.commit(
            rejected_draft,
            replacing=(),
            notes={"marks_version": watermark_version.number},
        )
    VersionedTable(spark, f"{folder}/runs").append(
        _build_feed_results(outcomes, report, run_date)
    )
    return publication


def _build_feed_results(
    outcomes: DataFrame, report: DataFrame, run_date: date
) -> DataFrame:
    result = F.when(F.col("status") == LOADED, PUBLISHED).otherwise(
        F.coalesce("status", "outcome")
    )
    return outcomes.join(
        report.select("feed_id", "status", "verdict"), "feed_id", "left"
    ).select(
        "run_no",
        F.lit(run_date).alias("run_date"),
        "feed_id",
        result.alias("result"),
        result.isin(PUBLISHED, NOT_NEWER).alias("succeeded"),
        "verdict",
    )


def refresh_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the refresh pipeline and return each feed's published crude production series."""
    inputs = [
        read_table(spark, data_dir, name)
        for name in ("feeds", "page_fetches", "workbooks")
    ]
    published = refresh(
        *inputs, get_job_folder(spark, "refresh_end_to_end"), REPORTING_DATE
    ).read()
    crude = published.filter(F.col("sub_category") == CRUDE_PRODUCTION)
    return crude.select("feed_id", "quarter_key", "quantity", "file_name")
