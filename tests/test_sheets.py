"""Test validation, wide-to-long reshaping, label spelling suggestions and CSV reloading."""

import csv
import re
from collections import defaultdict
from datetime import date, datetime

import pytest

from barrelbook.operators import wide
from barrelbook.plans.csv_exchange import (
    HEADER_LINE,
    reload_exports,
    reload_published_csv,
)
from barrelbook.reports.labels import label_spelling_suggestions
from barrelbook.sources.tables import read_table
from tests import by_hand
from tests.support import (
    NAN,
    assert_same_rows,
    day,
    create_dataframe,
    get_physical_plan,
    records,
    to_sorted_tuples,
)


@pytest.fixture
def scan(spark):
    """Return the file and cell DataFrames for a scanned sheet with ten data rows.

    Column B is missing one value, C two and D all of them. E is complete but has no header.
    """
    headers = [
        (5, col_no, text, None) for col_no, text in enumerate(("Category", "B", "C"), 1)
    ]
    values = [
        (row_no, col_no, None, NAN if row_no < 6 + num_missing else 1.0)
        for col_no, num_missing in ((1, 0), (2, 1), (3, 2), (5, 0))
        for row_no in range(6, 16)
    ]
    cells_df = create_dataframe(
        spark, "sheet_cells", [(1, "Quarter", *cell) for cell in headers + values]
    )
    return (
        create_dataframe(spark, "scanned_files", [(1, 1, "a.xlsx", day(0))]),
        cells_df,
    )


def test_wide_to_long_handles_varied_quarter_column_names_and_types(spark):
    columns = (
        "sheet_id",
        "row_pos",
        "Category",
        "2001 \n1st quarter [rev. `a`]",
        "2001_2ND",
        "2001",
    )
    wide_df = spark.createDataFrame([(1, 10, " Stocks [note 2]", 4, "[x]", 9.0)]).toDF(
        *columns
    )
    assert to_sorted_tuples(wide.wide_to_long(wide_df, date(2001, 9, 3))) == [
        (1, "Stocks", "Stocks", "200101", 4.0, "03/09/2001"),
        (1, "Stocks", "Stocks", "200102", None, "03/09/2001"),
    ]


@pytest.mark.parametrize(
    ("names", "message"),
    [
        (("Flow", "2001 1st", "2001 2nd"), "label column"),
        (("Column1", "2001 3rd", "y2001_3nd_quarter"), "both name the quarter 200103"),
        (("Column1", "2001", "2002"), "names a quarter"),
    ],
)
def test_invalid_schema_raises_descriptive_layout_error(spark, names, message):
    wide_df = spark.createDataFrame(
        [(1, 0, "a", 1, 2)], ["sheet_id", "row_pos", *names]
    )
    with pytest.raises(wide.LayoutError, match=message):
        wide.wide_to_long(wide_df, date(2001, 9, 3))


def test_wide_to_long_is_independent_of_partitioning(spark, awkward_dir):
    wide_df = read_table(spark, awkward_dir, "wide_rows")
    single_partition_df, multi_partition_df = (
        wide.wide_to_long(wide_df.repartition(n), date(2001, 9, 3)) for n in (1, 13)
    )
    assert_same_rows(multi_partition_df, single_partition_df)


def test_unpivot_prunes_columns_outside_quarter_range(spark, sample_dir):
    wide_df = read_table(spark, sample_dir, "wide_rows")
    unpivoted_df = wide.unpivot_quarters(wide_df, ["sheet_id"], "200004", "200101")
    assert unpivoted_df.count() == 2 * wide_df.count()
    assert "y1999" not in get_physical_plan(unpivoted_df)


def test_spelling_suggestions_match_reference(spark, data_dir):
    scans_by_label = defaultdict(set)
    for cell in records(data_dir, "sheet_cells"):
        is_label = (cell["sheet_name"], cell["col_no"]) == ("Quarter", 1) and cell[
            "row_no"
        ] >= 6
        if is_label and cell["cell_text"] is not None:
            scans_by_label[by_hand.clean_raw_label(cell["cell_text"])].add(
                cell["scan_id"]
            )
    min_scans = max(2, len(set().union(*scans_by_label.values())) / 10)
    common_labels = {
        label for label in scans_by_label if len(scans_by_label[label]) >= min_scans
    }
    expected = []
    for label in scans_by_label.keys() - common_labels:
        distance, _, suggestion = min(
            (
                by_hand.edit_distance(label.lower(), candidate.lower()),
                -len(scans_by_label[candidate]),
                candidate,
            )
            for candidate in common_labels
        )
        if distance <= 2:
            expected.append((label, suggestion, distance, len(scans_by_label[label])))
    assert_same_rows(label_spelling_suggestions(spark, data_dir), expected)


def split_lines_reference(text: str) -> list[str]:
    return re.split("\r?\n", text.removeprefix("\ufeff"))


def parse_line_reference(line: str) -> tuple:
    try:
        # Mask lone carriage returns, which csv.reader would treat as line terminators.
        (fields,) = csv.reader([line.replace("\r", "\f")], strict=True)
        category, sub_category, quarter_key, quantity, file_name, date_text = (
            f.replace("\f", "\r") for f in fields
        )
    except (csv.Error, ValueError):
        return ("bad_shape",)
    if not re.fullmatch("[0-9]{4}0[1-4]", quarter_key):
        return ("bad_quarter",)
    try:
        number = float(re.sub("[^0-9eE.+-]", "?", quantity)) if quantity else None
    except ValueError:
        return ("bad_quantity",)
    try:
        processed_date = datetime.strptime(
            date_text if len(date_text) == 10 else "", "%d/%m/%Y"
        ).date()
    except ValueError:
        return ("bad_date",)
    return (
        "ok",
        category or None,
        sub_category or None,
        quarter_key,
        number,
        file_name or None,
        processed_date,
    )


def test_reloaded_csv_matches_reference_parser(spark, data_dir):
    expected = [
        (export["export_id"], line_no, *parse_line_reference(line), *[None] * 6)[:9]
        for export in records(data_dir, "csv_exports")
        for line_no, line in enumerate(split_lines_reference(export["csv_text"]), 1)
        if line
        not in ("", "Category,Sub_Category,Quarter,Quantity,FileName,ProcessedDate")
    ]
    assert_same_rows(reload_published_csv(spark, data_dir), expected)


def test_malformed_lines_are_quarantined_with_raw_text(spark, folder):
    text = (
        f'{HEADER_LINE}\r\n\r\nA,A,200101,1,a,01/02/2008\r\nA,"A,200101,1,a,01/02/2008'
    )
    valid_df, quarantine_df = reload_exports(
        create_dataframe(spark, "csv_exports", [(1, 1, day(0), text)]), folder
    )
    assert to_sorted_tuples(valid_df) == [
        (1, 3, "ok", "A", "A", "200101", 1.0, "a", date(2008, 2, 1))
    ]
    assert to_sorted_tuples(quarantine_df) == [
        (1, 4, "bad_shape", 'A,"A,200101,1,a,01/02/2008')
    ]
