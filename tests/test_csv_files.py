"""Tests for per-feed CSV files and the export audit. The audited exports are synthetic."""

from pathlib import Path
from unittest import mock

import pytest
from pyarrow.fs import LocalFileSystem

from barrelbook.plans.csv_exchange import audit_exports
from barrelbook.plans.feed_files import FeedFiles
from barrelbook.sources.files import whole_file
from barrelbook.sources.publication import HEADER_LINE, PublicationError
from tests.support import (
    NAN,
    assert_same_rows,
    make_balance_row,
    day,
    create_dataframe,
    to_sorted_tuples,
    update,
)


def test_replaces_files_only_for_updated_feeds(spark, folder):
    def sync_files(*updates):
        summary_df = feed_files.maintain(
            balances_df, create_dataframe(spark, "balance_updates", updates)
        )
        inodes = {
            path.parent.name: path.stat().st_ino for path in Path(folder).glob("*/*")
        }
        return (
            to_sorted_tuples(
                summary_df.select("address", "publish_action", "row_count")
            ),
            inodes,
        )

    feed_files = FeedFiles(spark, folder, "oil +.csv")
    balances_df = create_dataframe(
        spark,
        "balances",
        [make_balance_row(n, ' "A",\nb', "2006", NAN, "") for n in (1, 2)],
    )
    _, inodes_before = sync_files()
    update_rows = update(1, 2, "B", "200601", None), update(2, 3, "B", "200601", 0.5)
    summary, inodes_after = sync_files(*update_rows)
    assert summary == [
        ("1/oil +.csv", "kept", 1),
        ("2/oil +.csv", "replaced", 2),
        ("3/oil +.csv", "created", 1),
    ]
    assert (
        inodes_before["1"] == inodes_after["1"]
        and inodes_before["2"] != inodes_after["2"]
    )
    assert sync_files(*update_rows) == (summary, inodes_after)
    assert Path(folder, "2/oil +.csv").read_text() == (
        "Category,Sub_Category,Quarter,Quantity,FileName,ProcessedDate\n"
        '" ""A"",\nb"," ""A"",\nb",2006,NaN,"",01/02/2007\n'
        "new,B,200601,,u1.xlsx,01/02/2008\n"
    )


def test_interrupted_write_preserves_existing_file(tmp_path):
    (tmp_path / "oil.csv").write_text("earlier")
    with pytest.raises(RuntimeError), whole_file(
        LocalFileSystem(), f"{tmp_path}/oil.csv"
    ) as file:
        file.write(b"half")
        raise RuntimeError("stopped by the test")
    assert [path.read_text() for path in tmp_path.glob("[!.]*")] == ["earlier"]


def test_missing_feed_file_raises_publication_error(spark, folder):
    balances_df = create_dataframe(
        spark, "balances", [make_balance_row(7, "A", "200601", 1.0)]
    )
    with mock.patch.object(FeedFiles, "write"), pytest.raises(
        PublicationError, match="Feed 7"
    ):
        FeedFiles(spark, folder).maintain(
            balances_df, create_dataframe(spark, "balance_updates", [])
        )


def test_audit_reports_first_discrepancy_per_key(spark):
    lines = [
        "c,same,200601,+1.5e0,f,d",
        "c,blank,200601,,f,d",
        '"c,d",stale,200601,1,f,d',
        "c,twice,200601,7,f,d",
        "c,twice,200601,1.5,f,d",
        "c,extra,200601,2,f,d",
        "c,broken,200601,[x],f,d",
    ]
    latest_csv = "\r\n".join([f"\ufeff{HEADER_LINE}", *lines])
    export_rows = [(1, 1, day(1), latest_csv), (2, 1, day(0), "c,older,200601,1,f,d")]
    balance_rows = [
        make_balance_row(1, name, "200601", 1.5)
        for name in ("same", "stale", "twice", "broken")
    ]
    balance_rows += [
        make_balance_row(1, "blank", "200601", NAN),
        make_balance_row(1, "same", "2006", 1.0),
    ]
    update_rows = [
        update(1, 1, "stale", "200601", 3.0),
        update(2, 2, "never exported", "200601", 1.0),
    ]
    findings_df = audit_exports(
        create_dataframe(spark, "csv_exports", export_rows),
        create_dataframe(spark, "balances", balance_rows),
        create_dataframe(spark, "balance_updates", update_rows * 2),
    )
    assert_same_rows(
        findings_df.drop("feed_id", "quarter_key"),
        [
            ("broken", "unpublished", 0, None, 1.5),
            ("extra", "not_stored", 1, 2.0, None),
            ("twice", "repeated", 2, 7.0, 1.5),
            ("stale", "different", 1, 1.0, 3.0),
        ],
    )
