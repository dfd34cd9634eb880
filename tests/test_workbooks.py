"""Tests for reading and unpivoting workbooks. All files, including corrupt ones, are synthetic."""

import logging
import random
import tracemalloc
from datetime import date

import pytest
from barrelbook.sources.tables import read_table
from barrelbook.sources.workbooks import explode_blocks_to_cells, read_blocks
from barrelbook.streaming.intake import stream_workbook_intake
from tests import by_hand
from tests.support import assert_same_rows, day, create_dataframe, records, xlsx

RUN_DATE = date(2024, 3, 5)


def create_workbooks_df(spark, *contents):
    rows = [
        (n, n, None, f"{n}.xlsx", day(n), content) for n, content in enumerate(contents)
    ]
    return create_dataframe(spark, "workbooks", rows)


def test_reads_all_cell_types(spark):
    shared_strings_xml = "<si><r><t>a </t></r><r><t>b_x000D_</t></r><rPh><t>hint</t></rPh></si><si><t/></si>"
    rows_xml = (
        '<row r="2"><c r="B2" t="s"><v>0</v></c><c r="C2"/><c r="AA2" t="s"><v>1</v></c></row>'
        '<row><c><f>1+1</f><v>2</v></c><c t="str"><f>A1</f><v>12</v></c><c><f>A2</f></c>'
        '<c t="e"><v>#N/A</v></c><c t="b"><v>1</v></c><c t="n"><v>-1E-2</v></c></row><row r="9"/>'
    )
    content = xlsx({"A & B": rows_xml, "Blank": ""}, shared_strings_xml)
    blocks_df = read_blocks(create_workbooks_df(spark, content), ["file_id"])
    assert_same_rows(
        explode_blocks_to_cells(blocks_df, []),
        [
            ("A & B", 2, 2, "a b\r", None),
            ("A & B", 2, 27, "", None),
            ("A & B", 3, 1, None, 2.0),
            ("A & B", 3, 2, "12", None),
            ("A & B", 3, 4, "#N/A", None),
            ("A & B", 3, 5, "TRUE", None),
            ("A & B", 3, 6, None, -0.01),
        ],
    )


def test_splitting_sheets_into_blocks_preserves_cells(spark, awkward_dir):
    workbooks_df = read_table(spark, awkward_dir, "workbooks")
    unsplit_df, split_df = (
        read_blocks(workbooks_df, ["file_id"], cells_per_block=n) for n in (10**6, 25)
    )
    assert split_df.count() > 3 * unsplit_df.count()
    assert_same_rows(
        explode_blocks_to_cells(split_df, ["file_id"]),
        explode_blocks_to_cells(unsplit_df, ["file_id"]),
    )


def test_every_workbook_in_a_stream_is_unpivoted(spark, data_dir):
    expected = [
        (
            workbook["file_id"],
            workbook["feed_id"],
            workbook["file_name"],
            row_no,
            label,
            quarter_key,
            quantity,
        )
        for workbook in records(data_dir, "workbooks")
        for row_no, label, quarter_key, quantity in by_hand.QuarterSheet(
            workbook
        ).figures
        if label is not None
    ]
    assert_same_rows(stream_workbook_intake(spark, data_dir), expected)
