"""Tests for analyses and reports on small datasets with manually calculated expected values."""

import math

import pyarrow.parquet as pq
import pytest

from barrelbook.analyses import periods, supply, trends
from barrelbook.reports import columns, feeds, figures
from tests.support import (
    NAN,
    create_arrow_table,
    assert_same_rows,
    make_balance_row,
    day,
    update,
)

PRODUCTION = "Indigenous production"
CRUDE = f"{PRODUCTION}_Crude Oil & NGLs"
FEEDSTOCKS = f"{PRODUCTION}_Feedstocks"


def make_series_rows(feed_id, sub_category, quantities):
    return [
        make_balance_row(feed_id, sub_category, str(key), value)
        for key, value in quantities.items()
    ]


# Feed 1 covers a year-only key, NaN, a missing year (2001) and a year that sums to zero.
# Feed 2 has only null and NaN quantities.
BALANCES = [
    *make_series_rows(
        1, PRODUCTION, {199804: 8.0, 199901: 4.0, 199902: 6.0, 2000: 99.0, 200001: 15.0}
    ),
    *make_series_rows(
        1, PRODUCTION, {200002: NAN, 200201: 0.0, 200302: 3.0, 200303: 4.0, 200401: 9.0}
    ),
    *make_series_rows(
        1, CRUDE, {199901: 0.0, 2000: 99.0, 200001: 8.0, 200002: NAN, 200004: 2.0}
    ),
    *make_series_rows(1, CRUDE, {200104: 5.0, 200401: -1.0}),
    *make_series_rows(1, FEEDSTOCKS, {199901: 2.0, 200003: 1.0, 200104: math.inf}),
    *make_series_rows(1, "Imports_Crude Oil & NGLs", {200001: 7.0}),
    *make_series_rows(1, "Importsxtra", {200001: 7.0}),
    *make_series_rows(2, CRUDE, {200001: None, 200104: NAN}),
]
# A series with a year-only key and a gap (a NaN, then a missing quarter) across a year boundary.
SERIES_WITH_GAPS = make_series_rows(
    1, "A", {2001: 99.0, 200002: -2.0, 200003: 0.0, 200004: NAN, 200102: 3.0}
)


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a query on the given tables, defaulting to ``BALANCES``."""

    def run_query(query, **tables):
        for name, rows in (tables or {"balances": BALANCES}).items():
            pq.write_table(create_arrow_table(name, rows), tmp_path / f"{name}.parquet")
        return query(spark, str(tmp_path))

    return run_query


def test_change_between_years(result):
    assert_same_rows(
        result(periods.section_change_between_years),
        [
            (1, PRODUCTION, PRODUCTION, 10.0, 15.0, 5.0, 50.0),
            (1, CRUDE, PRODUCTION, 0.0, 10.0, 10.0, None),
            (1, FEEDSTOCKS, PRODUCTION, 2.0, 1.0, -1.0, -50.0),
            (1, "Imports_Crude Oil & NGLs", "Imports", None, 7.0, None, None),
        ],
    )


def test_year_over_year(result):
    assert_same_rows(
        result(periods.production_year_over_year),
        [
            (1, 1999, 10.0, 2, 8.0, 2.0, 25.0),
            (1, 2000, 15.0, 1, 10.0, 5.0, 50.0),
            (1, 2002, 0.0, 1, None, None, None),
            (1, 2003, 7.0, 2, 0.0, 7.0, None),
        ],
    )


def test_production_total_in_quarter(result):
    assert_same_rows(
        result(periods.production_total_in_quarter), [(1, 5.0, 2, 1), (2, None, 1, 1)]
    )


def test_crude_versus_feedstocks(result):
    assert_same_rows(
        result(periods.crude_versus_feedstocks),
        [
            (1, 1999, 0.0, 2.0, -2.0, None),
            (1, 2000, 10.0, 1.0, 9.0, 0.1),
            (1, 2001, 5.0, None, None, None),
        ],
    )


def test_total_of_all_quarters(result):
    assert_same_rows(
        result(periods.crude_total_all_quarters), [(1, 14.0, 5, "199901", "200401")]
    )


def test_totals_by_quarter(result):
    assert_same_rows(
        result(periods.crude_by_quarter),
        [
            ("199901", 0.0, 1, 0),
            ("200001", 8.0, 1, 1),
            ("200002", None, 0, 1),
            ("200004", 2.0, 1, 0),
            ("200104", 5.0, 1, 1),
        ],
    )


def test_production_total_over_quarter_range(result):
    complete_series = {
        f"{year}0{quarter}": 1.0 for year in range(1998, 2004) for quarter in "1234"
    }
    rows = BALANCES + make_series_rows(3, PRODUCTION, complete_series)
    totals_df = result(periods.production_range_total, balances=rows)
    assert_same_rows(totals_df, [(1, 28.0, 5, False), (3, 18.0, 18, True)])


def test_crude_quarterly_breakdown_for_year(result):
    assert_same_rows(
        result(periods.crude_in_year),
        [
            (1, "200001", 8.0, "old.xlsx", 10.0),
            (1, "200002", None, "old.xlsx", 10.0),
            (1, "200004", 2.0, "old.xlsx", 10.0),
            (2, "200001", None, "old.xlsx", None),
        ],
    )


def test_quarterly_change_is_null_when_comparison_quarter_is_missing(result):
    rows = SERIES_WITH_GAPS + make_series_rows(1, "A", {200103: 6.0})
    assert_same_rows(
        result(trends.quarter_year_over_year, balances=rows).drop(
            "feed_id", "sub_category"
        ),
        [
            ("200002", -2.0, None, None, None, None),
            ("200003", 0.0, -2.0, None, 100.0, None),
            ("200102", 3.0, None, -2.0, None, 250.0),
            ("200103", 6.0, 3.0, 0.0, 100.0, None),
        ],
    )


def test_gap_is_reported_and_linearly_interpolated(result):
    gaps_df = result(figures.quarter_gap_report, balances=SERIES_WITH_GAPS)
    assert_same_rows(gaps_df, [(1, "A", "200004", "200101", 2)])
    assert_same_rows(
        result(trends.fill_missing_quarters, balances=SERIES_WITH_GAPS).drop(
            "feed_id", "sub_category"
        ),
        [
            ("200002", -2.0, False),
            ("200003", 0.0, False),
            ("200004", 1.0, True),
            ("200101", 2.0, True),
            ("200102", 3.0, False),
        ],
    )


def test_rolling_and_annual_totals_require_all_four_quarters(result):
    rows = make_series_rows(
        1, "A", {200003: 9.0, 200101: 1.0, 200102: 2.0, 200103: 3.0, 200104: 4.0}
    )
    rows += make_series_rows(1, "A", {200201: 5.0, 200202: NAN})
    assert_same_rows(
        result(trends.rolling_annual_totals, balances=rows).drop(
            "feed_id", "sub_category"
        ),
        [
            ("200003", 1, None, 9.0),
            ("200101", 2, None, 1.0),
            ("200102", 3, None, 3.0),
            ("200103", 3, None, 6.0),
            ("200104", 4, 10.0, 10.0),
            ("200201", 4, 14.0, 5.0),
        ],
    )
    assert_same_rows(
        result(trends.annual_pivot_report, balances=rows).drop(
            "feed_id", "sub_category"
        ),
        [
            (2000, None, None, 9.0, None, None),
            (2001, 1.0, 2.0, 3.0, 4.0, 10.0),
            (2002, 5.0, None, None, None, None),
        ],
    )


def test_net_imports_do_not_treat_missing_values_as_zero(result):
    rows = make_series_rows(1, PRODUCTION, {200101: 6.0, 200102: 2.0, 200103: 5.0})
    rows += make_series_rows(1, "Imports", {200101: 3.0, 200102: 1.0, 200103: 4.0})
    rows += make_series_rows(1, "Exports", {200101: 1.0, 200102: 3.0, 200103: NAN})
    assert_same_rows(
        result(supply.net_imports_by_quarter, balances=rows),
        [
            (1, "200101", 6.0, 3.0, 1.0, 2.0, 8.0, 0.25),
            (1, "200102", 2.0, 1.0, 3.0, -2.0, 0.0, None),
            (1, "200103", 5.0, 4.0, None, None, None, None),
        ],
    )


def test_shares_and_subtotals_exclude_section_total_row(result):
    rows = make_series_rows(
        1, "Imports_A", {200101: 1.0, 200102: 2.0}
    ) + make_series_rows(1, "Imports", {200101: 9.0})
    rows += make_series_rows(1, "Imports_B_C", {200101: 1.0}) + make_series_rows(
        2, "Imports_A", {200101: 0.0}
    )
    assert_same_rows(
        result(supply.product_share_of_section, balances=rows),
        [
            (1, "Imports", "A", 2001, 3.0, 4.0, 0.75),
            (1, "Imports", "B_C", 2001, 1.0, 4.0, 0.25),
            (2, "Imports", "A", 2001, 0.0, 0.0, None),
        ],
    )
    assert_same_rows(
        result(supply.product_subtotals, balances=rows).drop("section_name"),
        [
            ("product_year", "A", 2001, 3.0, 3, 2),
            ("product_year", "B_C", 2001, 1.0, 1, 1),
            ("product", "A", None, 3.0, 3, 2),
            ("product", "B_C", None, 1.0, 1, 1),
            ("section_year", None, 2001, 4.0, 4, 2),
            ("section", None, None, 4.0, 4, 2),
        ],
    )


def test_reconciliation_reports_section_total_discrepancies(result):
    rows = make_series_rows(
        1, "Exports", {200101: 5.05, 200102: 5.5, 200103: 1.0, 200104: NAN}
    )
    rows += make_series_rows(1, "Exports_A", {200101: 5.0, 200102: 5.0, 200104: 2.0})
    assert_same_rows(
        result(figures.section_total_reconciliation, balances=rows).drop(
            "feed_id", "section_name"
        ),
        [
            ("200102", 5.5, 5.0, 1, 0.5, "mismatch"),
            ("200103", 1.0, None, 0, None, "no_members"),
            ("200104", None, 2.0, 1, None, "no_head"),
        ],
    )


def test_order_of_magnitude_error_is_flagged_as_outlier(result):
    quarter_keys = [
        f"{year}0{quarter}" for year in (2001, 2002, 2003) for quarter in "1234"
    ]
    rows = make_series_rows(
        1,
        "A",
        dict(zip(quarter_keys, [9.0] * 6 + [11.0] * 4 + [20.0, 110.0], strict=True)),
    )
    outliers_df = result(figures.quantity_outliers, balances=rows)
    assert_same_rows(outliers_df, [(1, "A", "200304", 110.0, 10.0, 1.0, 100.0)])


def test_classifies_duplicate_keys(result):
    updates = [update(1, 1, "A", "200101", 1.0)] * 2 + [
        update(6, 1, "D", "200101", 1.0)
    ]
    updates += [update(2, 1, None, "2001", None), update(3, 1, None, "2001", NAN)]
    updates += [update(4, 1, "C", "200101", 1.0), update(5, 1, "C", "200101", 2.0)]
    assert_same_rows(
        result(figures.duplicate_key_report, balance_updates=updates),
        [
            (1, "A", "200101", 2, 1, 1, "redelivered"),
            (1, None, "2001", 2, 2, 1, "restated"),
            (1, "C", "200101", 2, 2, 2, "conflicting"),
        ],
    )


def test_groups_consecutive_failed_fetches_into_outages(result):
    fetches = [
        (n, 1, day(n), status, None)
        for n, status in enumerate([200, 503, None, 200, 404])
    ]
    assert_same_rows(
        result(feeds.feed_outage_spells, page_fetches=fetches * 2),
        [(1, 1, day(1), day(2), 2, 1, day(3)), (1, 4, day(4), day(4), 1, 0, None)],
    )


def test_catalog_reports_exact_column_ranges(result):
    rows = make_series_rows(2**63 - 1, "A", {2001: NAN}) + make_series_rows(
        -1, "A", {199904: 0.5}
    )
    metadata_df = result(columns.catalog_column_metadata, balances=rows)
    assert_same_rows(
        metadata_df.filter("column_name IN ('feed_id', 'quarter_key', 'quantity')"),
        [
            (
                "feed_id",
                "bigint",
                2,
                0,
                -1,
                2**63 - 1,
                None,
                None,
                None,
                None,
                None,
                None,
            ),
            (
                "quarter_key",
                "string",
                2,
                0,
                None,
                None,
                None,
                None,
                "199904",
                "2001",
                4,
                6,
            ),
            ("quantity", "double", 2, 1, None, None, 0.5, 0.5, None, None, None, None),
        ],
    )
