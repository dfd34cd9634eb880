"""Test that streams reach the same final state despite out-of-order micro-batches and crashes."""

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from barrelbook.sources.tables import read_table, stream_table
from barrelbook.streaming import intake, pages, updates
from tests import by_hand
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    day,
    records,
    stopping_before_commit,
    to_sorted_tuples,
)


class MicroBatchSource:
    """File source that delivers each table's rows in random order over three micro-batches."""

    def __init__(self, spark, source_dir: str, folder: Path, *table_names: str):
        self.spark = spark
        self.folder = folder
        self.parts = {}
        for name in table_names:
            table = pq.read_table(f"{source_dir}/{name}.parquet")
            shuffled_indices = random.Random(5).sample(range(len(table)), len(table))
            self.parts[name] = [
                table.take(shuffled_indices[offset::3]) for offset in range(3)
            ]
            (folder / f"{name}.parquet").mkdir()

    def deliver(self) -> None:
        for name, batches in self.parts.items():
            pq.write_table(
                batches.pop(),
                self.folder / f"{name}.parquet" / f"{len(batches)}.parquet",
            )

    def run(self, start_query) -> None:
        streams = [
            stream_table(self.spark, str(self.folder), name) for name in self.parts
        ]
        start_query(*streams).awaitTermination()

    def play(self, start_query, job_folder: str, stopped_at: str) -> None:
        """Run three micro-batches with injected failures.

        The first completes, then is replayed because its checkpoint commit is deleted. The second
        fails partway through and is retried. The third runs normally.
        """
        self.deliver()
        self.run(start_query)
        for commit_file in Path(job_folder, "checkpoint", "commits").iterdir():
            commit_file.unlink()
        self.run(start_query)
        self.deliver()
        with stopping_before_commit(stopped_at):
            self.run(start_query)
        self.run(start_query)
        self.deliver()
        self.run(start_query)


@pytest.fixture
def staged(spark, awkward_dir, tmp_path):
    return MicroBatchSource(spark, awkward_dir, tmp_path, "balance_updates")


def test_streaming_missing_table_raises(spark, tmp_path):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        stream_table(spark, str(tmp_path), "balance_updates")


@pytest.mark.parametrize("stopped_at", ["log", "quarantine"])
def test_validated_update_log(spark, awkward_dir, staged, folder, stopped_at):
    update_log = updates.ValidatedUpdateLog(spark, folder)
    staged.play(update_log.start, folder, stopped_at)
    expected_df = read_table(spark, awkward_dir, "balance_updates").distinct()
    assert_same_rows(
        update_log.log.read().union(update_log.quarantine.read()), expected_df
    )


def test_quarter_watermarks(spark, awkward_dir, staged, folder):
    watermarks = updates.QuarterWatermarks(spark, folder)
    staged.play(watermarks.start, folder, "marks")
    actual_df = watermarks.against(read_table(spark, awkward_dir, "feeds"))
    assert_same_rows(actual_df, updates.stream_quarter_marks(spark, awkward_dir))


@pytest.mark.parametrize("stopped_at", ["days", "counted"])
def test_daily_quality(spark, awkward_dir, staged, folder, stopped_at):
    quality = updates.DailyQuality(spark, folder)
    staged.play(quality.start, folder, stopped_at)
    assert_same_rows(
        quality.read(), updates.stream_daily_load_quality(spark, awkward_dir)
    )


def test_annual_totals(spark, awkward_dir, staged, folder):
    totals = updates.AnnualTotals(folder, read_table(spark, awkward_dir, "balances"))
    staged.play(totals.start, folder, "totals/waiting")
    assert_same_rows(totals.read(), updates.stream_annual_totals(spark, awkward_dir))


def test_workbook_intake(spark, awkward_dir, tmp_path, folder):
    job = intake.WorkbookIntake(spark, folder)
    MicroBatchSource(spark, awkward_dir, tmp_path, "workbooks").play(
        job.start, folder, "quarantine"
    )
    assert_same_rows(job.rows.read(), intake.stream_workbook_intake(spark, awkward_dir))
    workbooks = records(awkward_dir, "workbooks")
    statuses = {
        workbook["file_id"]: by_hand.QuarterSheet(workbook).status
        for workbook in workbooks
    }
    expected_quarantine = [
        (file_id, status) for file_id, status in statuses.items() if status != "loaded"
    ]
    assert_same_rows(
        job.quarantine.read().select("file_id", "status"), expected_quarantine
    )


@pytest.mark.parametrize("stopped_at", ["links", "sightings"])
def test_link_alerts(spark, awkward_dir, tmp_path, folder, stopped_at):
    monitor = pages.LinkMonitor(spark, folder)
    feeds_df = read_table(spark, awkward_dir, "feeds")
    source = MicroBatchSource(spark, awkward_dir, tmp_path, "page_fetches")
    source.play(
        lambda fetches_df: monitor.start(fetches_df, feeds_df), folder, stopped_at
    )
    expected_df = pages.stream_new_link_alerts(spark, awkward_dir)
    assert_same_rows(monitor.read(), expected_df)
    alerts_df = monitor.alerts.read().select("feed_id", "link")
    assert_same_rows(alerts_df, expected_df.select("feed_id", "link"))


def compute_expected_lineage(data_dir):
    fetches = [
        fetch
        for fetch in records(data_dir, "page_fetches")
        if fetch["status_code"] == 200
    ]
    for workbook in records(data_dir, "workbooks"):
        candidates = [
            (
                (workbook["modified_at"] - fetch["fetched_at"]).total_seconds(),
                -fetch["fetch_id"],
            )
            for fetch in fetches
            if fetch["feed_id"] == workbook["feed_id"]
        ]
        closest = min(
            (candidate for candidate in candidates if 0 <= candidate[0] <= 900),
            default=None,
        )
        yield workbook["file_id"], workbook["feed_id"], closest and -closest[
            1
        ], closest and int(closest[0])


def test_lineage_matches_reference(spark, data_dir):
    assert_same_rows(
        pages.stream_fetch_download_match(spark, data_dir),
        compute_expected_lineage(data_dir),
    )


def test_lineage_handles_out_of_order_input(spark, awkward_dir, tmp_path, folder):
    lineage = pages.FileLineage(spark, folder)
    source = MicroBatchSource(spark, awkward_dir, tmp_path, "page_fetches", "workbooks")
    source.play(lineage.start, folder, "lineage")
    assert_same_rows(lineage.read(), compute_expected_lineage(awkward_dir))


def test_running_stream_matches_file_to_late_fetch_from_previous_month(
    spark, tmp_path, folder
):
    def write_and_process(table_name, row):
        pq.write_table(create_arrow_table(table_name, [row]), tmp_path / "unfinished")
        (tmp_path / "unfinished").rename(
            tmp_path / f"{table_name}.parquet" / "0.parquet"
        )
        query.processAllAvailable()

    table_names = ("page_fetches", "workbooks")
    for name in table_names:
        (tmp_path / f"{name}.parquet").mkdir()
    lineage = pages.FileLineage(spark, folder)
    query = lineage.start(
        *(stream_table(spark, str(tmp_path), n) for n in table_names), every="1 second"
    )
    try:
        write_and_process("workbooks", (1, 7, None, "a.xlsx", day(0), b""))
        assert to_sorted_tuples(lineage.read()) == [(1, 7, None, None)]
        write_and_process("page_fetches", (4, 7, day(-0.01), 200, None))
        assert to_sorted_tuples(lineage.read()) == [(1, 7, 4, 864)]
    finally:
        query.stop()
