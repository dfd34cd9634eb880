"""Tests for merges and incremental loads under reruns, failures and concurrent writes."""

import threading
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from barrelbook.plans.incremental import IncrementalLoad, restate_ranges
from barrelbook.sources.tables import read_table
from barrelbook.sources.versioned import WriteConflictError
from tests.support import (
    assert_same_rows,
    make_balance_row,
    create_dataframe,
    stopping_before_commit,
    to_sorted_tuples,
    update,
)


@pytest.fixture
def balances(spark, awkward_dir):
    return read_table(spark, awkward_dir, "balances")


@pytest.fixture
def updates(spark, awkward_dir):
    return read_table(spark, awkward_dir, "balance_updates")


def test_appends_new_quarters_exactly_once_despite_failure(spark, folder):
    balances_df = create_dataframe(
        spark, "balances", [make_balance_row(1, "A", "200602", 1.0)]
    )
    load = IncrementalLoad(spark, folder, balances_df)
    update_rows = [update(1, 1, "A", "200602", 2.0), update(2, 1, "A", "200603", 3.0)]
    appended_df = load.append(create_dataframe(spark, "balance_updates", update_rows))
    (row,) = appended_df.collect()
    assert (row.quantity, row.old_mark, row.new_mark) == (3.0, "200602", "200603")

    update_rows += [update(3, 1, "A", "200604", 4.0), update(4, 2, "A", "199901", 5.0)]
    with stopping_before_commit("marks"):
        load.append(create_dataframe(spark, "balance_updates", update_rows))
    for _ in range(2):
        assert (
            load.append(create_dataframe(spark, "balance_updates", update_rows)).count()
            == 0
        )
    assert to_sorted_tuples(load.figures.read().select("quantity")) == [
        (1.0,),
        (3.0,),
        (4.0,),
        (5.0,),
    ]
    assert to_sorted_tuples(load.marks.read().select("feed_id", "mark")) == [
        (1, "200604"),
        (2, "199901"),
    ]


def test_concurrent_incremental_loads_do_not_duplicate_rows(spark, folder):
    balances_df = create_dataframe(
        spark, "balances", [make_balance_row(1, "A", "200602", 1.0)]
    )
    updates_df = create_dataframe(
        spark, "balance_updates", [update(1, 1, "A", "200603", 2.0)]
    )
    load, concurrent_load = (
        IncrementalLoad(spark, folder, balances_df) for _ in range(2)
    )
    with mock.patch.object(
        load.figures, "create", lambda: concurrent_load.append(updates_df)
    ):
        with pytest.raises(WriteConflictError):
            load.append(updates_df)
    assert to_sorted_tuples(load.figures.read().select("quantity")) == [(1.0,), (2.0,)]


def test_restatement_is_idempotent_after_interrupted_run(
    spark, folder, balances, updates
):
    expected = to_sorted_tuples(restate_ranges(balances, updates, folder))
    with stopping_before_commit("waiting"):
        newer_df = updates.withColumn(
            "published_at", F.expr("published_at + INTERVAL 9 YEARS")
        )
        restate_ranges(balances, newer_df.filter("update_id % 2 = 0"), folder)
    assert_same_rows(restate_ranges(balances, updates, folder), expected)


def test_newer_restatement_replaces_only_its_quarter_range(spark, folder):
    balances_df = create_dataframe(
        spark, "balances", [make_balance_row(1, "A", f"20060{q}", 0.0) for q in "1234"]
    )
    releases = [
        [update(1, 1, "A", "200601", 1.0), update(2, 1, "B", "200603", 1.0)],
        [update(3, 1, "A", "200603", 3.0, published=3)],
        [update(4, 1, "C", "200603", 2.0, published=2)],
    ]
    for release in releases:
        restated_df = restate_ranges(
            balances_df, create_dataframe(spark, "balance_updates", release), folder
        )
    assert to_sorted_tuples(
        restated_df.select("sub_category", "quarter_key", "quantity", "from_release")
    ) == [
        ("A", "200601", 1.0, True),
        ("A", "200603", 3.0, True),
        ("A", "200604", 0.0, False),
    ]
