"""Staged rows are sorted and hashed in bounded-size tasks rather than in whole scan partitions."""

import re
from collections import defaultdict
from datetime import date
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from barrelbook.analyses.revisions import get_latest_versions, build_value_history
from barrelbook.operators.skew import (
    SKEW_THRESHOLD_SETTING,
    TASK_ROWS_SETTING,
    reduce_groups,
)
from barrelbook.operators.versions import (
    FIGURE_KEY,
    DuplicateFiguresError,
    require_unique_figures,
)
from barrelbook.plans.backfill import Backfill
from barrelbook.plans.feed_files import FeedFiles
from barrelbook.plans.incremental import IncrementalLoad
from barrelbook.reports.figures import find_duplicate_keys
from barrelbook.sources.tables import BALANCE_COLUMNS, stream_table
from barrelbook.sources.versioned import VersionedTable
from barrelbook.streaming.updates import QuarterWatermarks
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    write_file,
    session_settings,
    make_sheet,
    xlsx,
)

TASK_ROWS = 1000


@pytest.fixture(autouse=True)
def small_tasks(spark):
    with session_settings(spark, {TASK_ROWS_SETTING: str(TASK_ROWS)}):
        yield


@pytest.fixture
def drafted(monkeypatch, folder):
    """Capture written DataFrames, keyed by table path relative to the job folder."""
    dfs_by_table = defaultdict(list)
    original_draft = VersionedTable.draft

    def draft_spy(table, rows, rebalance=True):
        dfs_by_table[table.uri.rpartition(f"{folder}/")[2]].append(rows)
        return original_draft(table, rows, rebalance)

    monkeypatch.setattr(VersionedTable, "draft", draft_spy)
    return dfs_by_table


@pytest.fixture
def stream(spark, tmp_path):
    create_staged_updates(spark).write.parquet(f"{tmp_path}/balance_updates.parquet")
    return stream_table(spark, str(tmp_path), "balance_updates")


def create_staged_updates(spark, row_count=12_000, crowded_rows=0, partitions=1):
    """Create three updates per figure, plus ``crowded_rows`` for one skewed key in feed -1."""
    figure_id_expr = f"IF(id < {row_count}, id DIV 3, -100)"
    return spark.range(row_count + crowded_rows, numPartitions=partitions).selectExpr(
        "id AS update_id",
        f"{figure_id_expr} DIV 100 AS feed_id",
        "'Imports' AS category",
        f"concat('Product ', pmod({figure_id_expr}, 100)) AS sub_category",
        f"concat('20070', 1 + pmod({figure_id_expr}, 4)) AS quarter_key",
        "double(id) AS quantity",
        "'release.xlsx' AS file_name",
        "'01/02/2008' AS processed_date",
        "timestampadd(SECOND, id, TIMESTAMP_NTZ'2008-01-01') AS published_at",
        "timestampadd(QUARTER, id % 3, TIMESTAMP_NTZ'2008-02-01') AS loaded_at",
    )


def stored(spark):
    """Return each figure from ``create_staged_updates`` with the values of its first update."""
    return (
        create_staged_updates(spark)
        .filter("update_id % 3 = 0")
        .select(*BALANCE_COLUMNS)
    )


def get_initial_shuffle_partition_counts(df):
    """Return the partition count of each input's shuffle by feed, before any sorting or hashing."""
    pattern = r"Exchange hashpartitioning\(feed_id.*?, (\d+)\), .*\n(?:.*(?:Project|Filter) .*\n)*"
    return [
        int(n)
        for n in re.findall(pattern + r".*(?:Range|Scan) ", get_physical_plan(df))
    ]


def get_join_partition_count(df):
    """Return the shuffle partition count for the left side of the first join."""
    return int(
        re.search(r"Join (?s:.*?)Exchange \w+\(.*?, (\d+)\), ", get_physical_plan(df))[
            1
        ]
    )


@pytest.mark.parametrize("row_count", [12_000, 36_000])
def test_task_size_stays_bounded_as_row_count_grows(spark, row_count):
    reduced_df = reduce_groups(
        create_staged_updates(spark, row_count), FIGURE_KEY, lambda df: df
    )
    sizes = (
        reduced_df.selectExpr("spark_partition_id() AS task")
        .groupBy("task")
        .count()
        .collect()
    )
    assert sum(size for _, size in sizes) == row_count
    assert max(size for _, size in sizes) < 1.3 * TASK_ROWS


def test_duplicate_report_keeps_non_skewed_keys_in_small_tasks(spark):
    with session_settings(spark, {SKEW_THRESHOLD_SETTING: str(TASK_ROWS)}):
        report_df = find_duplicate_keys(create_staged_updates(spark, crowded_rows=6000))
    assert get_initial_shuffle_partition_counts(report_df) == [18]
    counts_df = report_df.groupBy(
        "row_count", "update_count", "value_count", "kind"
    ).count()
    assert_same_rows(
        counts_df,
        [(3, 3, 3, "conflicting", 4000), (6000, 6000, 6000, "conflicting", 1)],
    )


def test_backfill_avoids_partition_sort_when_writing_a_batch(spark, folder, tmp_path):
    write_file(
        tmp_path / "archive/1/a.xlsx",
        xlsx({"Quarter": make_sheet(["2001 1st quarter"])}),
    )
    backfill = Backfill(spark, folder)
    original_save = DataFrameWriter.save
    with mock.patch.object(
        DataFrameWriter, "save", autospec=True, side_effect=original_save
    ) as save_spy:
        backfill.load(str(tmp_path / "archive"), date(2008, 1, 1))
    assert [call.kwargs.get("partitionBy") for call in save_spy.call_args_list] == [
        None
    ] * 3
    assert_same_rows(backfill.history.read().groupBy("batch_no").count(), [(1, 10)])
    assert backfill.quarantine.read().count() == 0


def test_latest_versions_shuffles_non_skewed_keys_only_once(spark):
    updates_df = create_staged_updates(spark, crowded_rows=6000, partitions=2)
    # Hide the range's partitioning by id, which Spark would not know for rows read from storage.
    updates_df = updates_df.withColumn("update_id", F.abs("update_id"))
    with session_settings(spark, {SKEW_THRESHOLD_SETTING: str(TASK_ROWS)}):
        latest_df = get_latest_versions(updates_df)
    assert get_initial_shuffle_partition_counts(latest_df) == [18]
    assert get_physical_plan(latest_df).count("Exchange") == 3
    expected = [(17_999, 6000), *((update_id, 3) for update_id in range(2, 12_000, 3))]
    assert_same_rows(latest_df.select("update_id", "versions"), expected)


def test_value_history_is_sliced_only_for_skewed_keys(spark):
    history_df = build_value_history(create_staged_updates(spark, crowded_rows=6000))
    assert get_initial_shuffle_partition_counts(history_df) == [18]
    expected = [
        (float(n), n % 3 + 1 if n < 12_000 else n - 11_999) for n in range(18_000)
    ]
    assert_same_rows(history_df.select("quantity", "version_no"), expected)
    with session_settings(spark, {SKEW_THRESHOLD_SETTING: str(TASK_ROWS)}):
        sliced_df = build_value_history(create_staged_updates(spark, crowded_rows=6000))
    assert (
        "_slice" in get_physical_plan(sliced_df)
        and get_initial_shuffle_partition_counts(sliced_df)[0] == 18
    )
    assert_same_rows(sliced_df.select("quantity", "version_no"), expected)


def test_initial_load_writes_single_large_feed_in_small_tasks(spark, folder):
    single_feed_df = stored(spark).withColumns(
        {
            "feed_id": F.lit(-1).cast("bigint"),
            "sub_category": F.col("quantity").cast("string"),
        }
    )
    load = IncrementalLoad(spark, folder, single_feed_df)
    assert load.append(create_staged_updates(spark, 300)).count() == 100
    sizes = [
        pq.read_metadata(path).num_rows
        for path in Path(folder, "figures").rglob("*.parquet")
    ]
    assert sum(sizes) == 4100 and max(sizes) < 1.5 * TASK_ROWS


def test_watermarks_are_computed_without_sorting_whole_batch(
    spark, folder, stream, drafted
):
    watermarks = QuarterWatermarks(spark, folder)
    watermarks.start(stream).awaitTermination()
    pre_shuffle_plan = get_physical_plan(drafted["marks"][0]).rpartition("Exchange")[2]
    assert "HashAggregate" in pre_shuffle_plan and "Sort" not in pre_shuffle_plan
    first_updates_df = watermarks.table.read().select("feed_id", "update_id")
    assert_same_rows(
        first_updates_df, [(feed_id, 300 * feed_id + 9) for feed_id in range(40)]
    )


def test_feed_files_are_merged_and_written_in_small_tasks(spark, folder):
    df_class = type(stored(spark))
    with mock.patch.object(
        df_class, "mapInArrow", autospec=True, side_effect=df_class.mapInArrow
    ) as map_spy:
        files_df = FeedFiles(spark, folder).maintain(
            stored(spark), create_staged_updates(spark)
        )
    (lines_df,) = [
        call.args[0]
        for call in map_spy.call_args_list
        if "line" in call.args[0].columns
    ]
    assert (
        12 in get_initial_shuffle_partition_counts(lines_df)
        and lines_df.rdd.getNumPartitions() == 16
    )
    totals_df = files_df.groupBy().sum("row_count", "quantity_sum")
    assert_same_rows(totals_df, [(4000, float(sum(range(2, 12_000, 3))))])


def test_uniqueness_check_runs_in_small_tasks(spark):
    df_class = type(create_staged_updates(spark))
    with mock.patch.object(
        df_class, "first", autospec=True, side_effect=df_class.first
    ) as first_spy:
        with pytest.raises(DuplicateFiguresError, match="4001 figures"):
            require_unique_figures(create_staged_updates(spark, crowded_rows=6000))
    assert "REPARTITION_BY_NUM" in get_physical_plan(first_spy.call_args.args[0])
