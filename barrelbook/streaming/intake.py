"""Streaming ingestion that unpivots each workbook as it arrives."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barrelbook.operators.sheets import (
    FILE_COLUMNS,
    open_quarter_sheets,
    refused_files,
    sheet_figures,
)
from barrelbook.session import computed_once, get_job_folder, run_concurrently
from barrelbook.sources.tables import (
    create_empty_df,
    repartition_if_small,
    stream_table,
)
from barrelbook.sources.versioned import VersionedTable
from barrelbook.streaming import runner

_ROW_SCHEMA = (
    "file_id bigint, feed_id bigint, file_name string, row_no int, label string, "
    "quarter_key string, quantity double"
)


class WorkbookIntake:
    """Ingest workbooks, writing labelled rows to ``rows`` and rejected files to ``quarantine``."""

    def __init__(self, spark: SparkSession, job_dir: str):
        self.spark, self.folder = spark, job_dir
        self.rows = VersionedTable(
            spark, f"{job_dir}/rows", opening=create_empty_df(spark, _ROW_SCHEMA)
        )
        self.quarantine = VersionedTable(spark, f"{job_dir}/quarantine")

    def start(
        self, workbooks_df: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start or resume ingesting a stream of workbooks."""
        files_df = workbooks_df.select(*FILE_COLUMNS, "file_bytes")
        return runner.for_each_batch(files_df, self._take_in, self.folder, every)

    def _take_in(self, files_df: DataFrame, batch_no: int) -> None:
        with computed_once(
            open_quarter_sheets(repartition_if_small(files_df))
        ) as sheets_df:
            labelled_df = sheet_figures(sheets_df).filter(F.isnotnull("label"))
            output_df = labelled_df.select(self.rows.opening.columns)
            rejected_df = refused_files(sheets_df).hint("rebalance")
            run_concurrently(
                self.spark,
                partial(runner.append_once, self.rows, output_df, batch_no),
                partial(runner.append_once, self.quarantine, rejected_df, batch_no),
            )


def stream_workbook_intake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all available workbooks and return one row per labelled sheet row and quarter."""
    intake = WorkbookIntake(spark, get_job_folder(spark, "stream_workbook_intake"))
    intake.start(stream_table(spark, data_dir, "workbooks")).awaitTermination()
    return intake.rows.read()
