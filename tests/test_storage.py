"""Test versioned tables, storage layers, compaction and backfill."""

import csv
import io
import itertools
import math
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from barrelbook import session
from barrelbook.plans import compaction
from barrelbook.plans.backfill import Backfill
from barrelbook.plans.layers import CuratedLayer, RawLayer, WorkbookLayers
from barrelbook.sources import publication
from barrelbook.sources.plain import PlainTable
from barrelbook.sources.publication import Publication, PublicationError
from barrelbook.sources.store import FileStore
from barrelbook.sources.tables import read_table
from barrelbook.sources.versioned import (
    FEED_BUCKETS_SETTING,
    RETAINED_VERSIONS,
    FeedTable,
    Partitioning,
    VersionedTable,
    WriteConflictError,
)
from tests import by_hand
from tests.support import (
    NAN,
    assert_same_rows,
    make_balance_row,
    day,
    read_files_recursively,
    create_dataframe,
    get_physical_plan,
    write_file,
    records,
    session_settings,
    stopping_before_commit,
    to_sorted_tuples,
    make_sheet,
    xlsx,
)


def test_concurrent_appends_all_commit(spark, folder):
    drafts = [
        VersionedTable(spark, folder).draft(spark.range(n, n + 1)) for n in range(12)
    ]
    with ThreadPoolExecutor(12) as pool:
        versions = pool.map(
            lambda draft: VersionedTable(spark, folder).commit(draft, ()), drafts
        )
    assert sorted(version.number for version in versions) == list(range(1, 13))
    assert_same_rows(VersionedTable(spark, folder).read(), spark.range(12))


def test_only_writes_to_the_same_partition_conflict(spark, folder):
    table = VersionedTable(spark, folder, Partitioning("parity", F.col("id") % 2))
    table.append(spark.range(2))
    base_version = table.current()
    table.commit(table.draft(spark.range(2, 3)), ["0"], based_on=base_version)
    table.commit(table.draft(spark.range(3, 4)), ["1"], based_on=base_version)
    with pytest.raises(WriteConflictError):
        table.commit(table.draft(spark.range(4, 5)), ["0"], based_on=base_version)
    assert to_sorted_tuples(table.read()) == [(2, 0), (3, 1)]
    assert to_sorted_tuples(table.read(table.version(1))) == [(0, 0), (1, 1)]
    assert len(table.superseded_folders()) == 2


def test_writer_deletes_only_its_own_superseded_folders(spark, folder):
    VersionedTable(spark, folder).overwrite(spark.range(1))
    table = VersionedTable(spark, folder)
    for num_rows in range(2, 9):
        table.overwrite(spark.range(num_rows))
    assert (
        table.current().number == 8
        and len(table.superseded_folders()) == RETAINED_VERSIONS + 1
    )
    assert [
        table.read(table.version(version_no)).count() for version_no in (1, 5, 8)
    ] == [1, 5, 8]


def test_reading_unwritten_table_raises(spark, folder):
    with pytest.raises(FileNotFoundError):
        VersionedTable(spark, folder).read()


def test_feed_table_keeps_bucket_count_from_first_write(spark, folder):
    df = spark.range(50).toDF("feed_id")
    with session_settings(spark, {FEED_BUCKETS_SETTING: "5"}):
        mismatched_table = FeedTable(spark, folder)
    with session_settings(spark, {FEED_BUCKETS_SETTING: "3"}):
        FeedTable(spark, folder).append(df)
    FeedTable(spark, folder).append(df)
    assert sorted(FeedTable(spark, folder).current().folders) == ["0", "1", "2"]
    with pytest.raises(ValueError, match="not laid out"):
        mismatched_table.append(df)


def test_cluster_session_requires_checkpoint_dir():
    mock_spark = mock.Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(mock_spark)
    mock_spark.conf.get = {"spark.checkpoint.dir": "hdfs:///shared/"}.get
    assert session.get_job_folder(mock_spark, "merge").startswith(
        "hdfs:///shared/barrelbook/merge-"
    )


def test_computed_once_materializes_rows_and_cleans_up(spark):
    shared_store = FileStore(spark, session.get_shared_folder(spark))
    names_before = sorted(shared_store.names("*"))
    with session.computed_once(spark.range(5).selectExpr("uuid() AS drawn")) as df:
        assert len(set(df.collect() + df.collect())) == 5
        assert shared_store.count("*") == len(names_before) + 1
    assert sorted(shared_store.names("*")) == names_before


def test_published_values_round_trip_exactly(spark, folder):
    texts = [
        None,
        "",
        " ",
        " a ",
        "a,b",
        '"',
        '""',
        'a"b',
        "a\nb",
        "a\r\nb",
        "\r",
        "\\",
        '\\"',
    ]
    texts += ["#x", "\ufeffx", "\0", "備蓄🛢", "null", "\\N", "Category", "x" * 100_000]
    numbers = [
        None,
        NAN,
        math.inf,
        -math.inf,
        0.1 + 0.2,
        5e-324,
        1.7976931348623157e308,
    ]
    rows = [
        (n, text, text, "0001", numbers[n % 7], text, text)
        for n, text in enumerate(texts)
    ]
    publisher = Publication(spark, folder)
    for _ in range(2):
        assert publisher.publish(
            create_dataframe(spark, "balances", rows).repartition(3)
        ) == len(rows)
    assert_same_rows(publisher.read(), rows, tolerance=0)


def test_single_file_publication_writes_named_csv_and_enforces_row_limit(spark, folder):
    df = create_dataframe(
        spark,
        "balances",
        [make_balance_row(n, 'A "b", c', "200101", 1.5) for n in range(3)],
    )
    publisher = Publication(spark, folder, single_file="oil.csv")
    publisher.publish(df.repartition(3))
    ((file_name, content),) = read_files_recursively(
        publisher.folder().removeprefix("file:"), "*.csv"
    ).items()
    header, *lines = csv.reader(io.StringIO(content.decode()))
    assert file_name == "oil.csv"
    assert (
        header
        == "Category Sub_Category Quarter Quantity FileName ProcessedDate FeedId".split()
    )
    assert [line[1] for line in lines] == ['A "b", c'] * 3
    with mock.patch.object(publication, "ROWS_PER_FILE", 2), pytest.raises(
        PublicationError
    ):
        publisher.publish(df)
    assert_same_rows(publisher.read(), df)


def test_publish_raises_when_no_csv_file_is_written(spark, folder):
    df = create_dataframe(spark, "balances", [make_balance_row(1, "A", "200101", 1.0)])
    with mock.patch.object(FileStore, "names", return_value=[]):
        with pytest.raises(PublicationError, match="No CSV file"):
            Publication(spark, folder).publish(df)


@pytest.mark.parametrize("single_file", [None, "oil.csv"])
def test_published_path_contains_only_latest_committed_publication(
    spark, folder, single_file
):
    def publish(quantity):
        df = create_dataframe(
            spark,
            "balances",
            [make_balance_row(n, "A", "200101", quantity) for n in range(3)],
        )
        Publication(spark, folder, single_file).publish(df)

    publish(1.0)
    publish(2.0)
    with stopping_before_commit("published"):
        publish(3.0)
    csv_df = spark.read.csv(f"{folder}/published/{single_file or ''}", header=True)
    assert to_sorted_tuples(csv_df.select("FeedId", "Quantity")) == [
        (feed_id, "2.0") for feed_id in "012"
    ]


@pytest.mark.parametrize("renames_done", range(6))
def test_commit_interrupted_during_renames_recovers_on_next_access(
    spark, folder, renames_done
):
    def open_table():
        partitioning = Partitioning("rest", F.col("id") % 3)
        return PlainTable(spark, folder, "numbers", "id bigint", partitioning)

    def rename_or_fail(store, *names):
        if next(rename_counter) == renames_done:
            raise RuntimeError("stopped by the test")
        original_rename(store, *names)

    open_table().overwrite_partitions(spark.range(3))
    draft = open_table().draft(spark.range(3, 6))
    original_rename = FileStore.rename
    rename_counter = itertools.count()
    with mock.patch.object(FileStore, "rename", rename_or_fail), pytest.raises(
        RuntimeError
    ):
        open_table().commit(draft, replacing=["0", "1"])
    assert to_sorted_tuples(open_table().read()) == [(2,), (3,), (4,), (5,)]
    assert len(read_files_recursively(f"{folder}/_work", "*.parquet")) == 2


def test_adding_newer_workbook_archives_current_version(spark, folder):
    def create_workbooks_df(*days):
        return create_dataframe(
            spark, "workbooks", [(d, 1, None, "a.xlsx", day(d), b"same") for d in days]
        )

    layers = WorkbookLayers(spark, folder)
    layers.add(create_workbooks_df(2, 3))
    layers.add(create_workbooks_df(3, 4, 1))
    files_before = read_files_recursively(folder)
    layers.add(create_workbooks_df(1, 2, 3, 4))
    assert read_files_recursively(folder) == files_before
    assert to_sorted_tuples(
        layers.manifest().select("file_id", "version_no", "layer")
    ) == [
        (1, 1, "archive"),
        (2, 2, "archive"),
        (3, 3, "archive"),
        (4, 4, "current"),
    ]


def test_raw_reload_overwrites_only_matching_date_partition(spark, folder):
    def create_cells_df(text, *scan_ids):
        return create_dataframe(
            spark, "sheet_cells", [(n, "Quarter", 1, 1, text, None) for n in scan_ids]
        )

    files_df = create_dataframe(
        spark, "scanned_files", [(n, 7, "a.xlsx", day(n)) for n in (1, 2)]
    )
    raw = RawLayer(spark, folder)
    raw.load(files_df, create_cells_df(" old ", 1, 2, 3))
    assert len(read_files_recursively(folder, "*.avro")) == 3
    raw.load(files_df, create_cells_df("new", 2))
    assert to_sorted_tuples(
        raw.table.read().select("scan_id", "cell_text", "feed_id", "ingest_date")
    ) == [
        (1, " old ", 7, date(2008, 1, 2)),
        (2, "new", 7, date(2008, 1, 3)),
        (3, " old ", None, None),
    ]


def test_curated_write_overwrites_only_matching_year_partition(spark, folder):
    def create_balances_df(quantity, *quarter_keys):
        rows = [
            make_balance_row(feed_id, "A", key, quantity)
            for key in quarter_keys
            for feed_id in range(8)
        ]
        return create_dataframe(spark, "balances", rows).repartition(8)

    curated = CuratedLayer(spark, folder)
    curated.write(create_balances_df(1.0, "200001", "200101", "200102", "2000", "2001"))
    assert len(read_files_recursively(folder, "*.orc")) == 2
    CuratedLayer(spark, folder).write(create_balances_df(2.0, "200101", "2001"))
    assert spark.read.orc(f"{folder}/figures").count() == 16

    def get_distinct_quantities(table):
        return to_sorted_tuples(
            table.read().select("quarter_key", "quantity").distinct()
        )

    assert get_distinct_quantities(curated.table) == [("200001", 1.0), ("200101", 2.0)]
    assert get_distinct_quantities(curated.quarantine) == [("2000", 1.0), ("2001", 2.0)]
    single_year_df = curated.table.read().filter("data_year = 2000")
    assert "PartitionFilters: [isnotnull(data_year" in get_physical_plan(single_year_df)


@pytest.fixture
def fragmented(spark, folder, awkward_dir):
    updates_df = read_table(spark, awkward_dir, "balance_updates").filter(
        "year(loaded_at) = 2007"
    )
    table = compaction.get_staging_table(spark, folder)
    table.commit(table.draft(updates_df.repartition(10), rebalance=False))
    return table


def test_compaction_respects_target_file_size_and_preserves_rows(fragmented, folder):
    expected = to_sorted_tuples(fragmented.read())
    file_counts = compaction.compact(fragmented, target_file_bytes=15_000)
    assert all(1 < after < before == 10 for before, after in file_counts.values())
    for _ in range(2):
        assert [after for _, after in compaction.compact(fragmented).values()] == [1, 1]
    assert len(read_files_recursively(folder, "*.parquet")) == 2
    assert_same_rows(fragmented.read(), expected)


def test_interrupted_or_lossy_compaction_leaves_table_unchanged(fragmented, folder):
    files_before = read_files_recursively(f"{folder}/updates")
    original_draft_partition = fragmented.draft_partition
    with stopping_before_commit("updates"):
        compaction.compact(fragmented)
    fragmented.draft_partition = lambda df, *args: original_draft_partition(
        df.distinct(), *args
    )
    with pytest.raises(compaction.CompactionError):
        compaction.compact(fragmented)
    assert read_files_recursively(f"{folder}/updates") == files_before


@pytest.mark.parametrize("stopped_at", ["history", "ledger"])
def test_resumed_backfill_loads_each_file_exactly_once(
    spark, folder, awkward_dir, stopped_at
):
    expected_ledger = []
    expected_history = []
    expected_quarantine = []
    for workbook in records(awkward_dir, "workbooks"):
        file_name = f"{workbook['file_id']}_{workbook['file_name']}"
        path = f"{workbook['feed_id']}/{file_name}"
        write_file(Path(folder, "archive", path), workbook["file_bytes"])
        sheet = by_hand.QuarterSheet(workbook)
        if sheet.status != "loaded":
            expected_quarantine.append((file_name, sheet.status))
        expected_ledger.append((path, *sheet.ledger_entry()))
        expected_history += [
            (workbook["feed_id"], file_name, *row, "02/01/2009")
            for row in sheet.long_rows()
        ]

    backfill = Backfill(spark, folder)
    archive_dir = f"{folder}/archive"
    batch_bytes = sum(map(len, read_files_recursively(archive_dir).values())) // 3
    with stopping_before_commit(stopped_at, nth=2):
        backfill.load(archive_dir, date(2009, 1, 2), batch_bytes=batch_bytes)
    assert 0 < backfill.ledger.read().count() < len(expected_ledger)
    for _ in range(2):
        assert_same_rows(
            backfill.load(archive_dir, date(2009, 1, 2)).drop("file_id"),
            expected_ledger,
        )
    assert_same_rows(
        backfill.history.read().drop("file_id", "batch_no"), expected_history
    )
    assert_same_rows(
        backfill.quarantine.read().select("file_name", "status"), expected_quarantine
    )


def test_ledger_records_every_archived_file_regardless_of_name(spark, folder):
    paths = [
        "2007_01_oil.xlsx",
        "2008_01_oil.xlsx",
        "2008_02_oil.xlsx",
        "a/b/c/2008_01_oil.xlsx",
    ]
    for path in paths:
        write_file(
            Path(folder, "archive", path), xlsx({"Quarter": make_sheet(["2001 1st"])})
        )
    ledger_df = Backfill(spark, folder).load(f"{folder}/archive", date(2009, 1, 2))
    assert to_sorted_tuples(ledger_df.select("path", "value_count")) == [
        (path, 11) for path in paths
    ]
