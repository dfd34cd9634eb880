"""Check physical plans for what drives cost at scale: scans, shuffles and predicate pushdown."""

import re

import pytest

from barrelbook.catalog import get_named_queries
from barrelbook.sources.tables import repartition_if_small, read_table
from tests.support import get_physical_plan, session_settings

SELECTIVE_QUERIES = (
    "section_change_between_years",
    "production_total_in_quarter",
    "crude_versus_feedstocks",
    "crude_by_quarter",
    "production_range_total",
    "crude_in_year",
)
SINGLE_PASS_QUERIES = (
    *SELECTIVE_QUERIES,
    "crude_total_all_quarters",
    "net_imports_by_quarter",
    "quarter_year_over_year",
    "annual_pivot_report",
    "rolling_annual_totals",
    "fill_missing_quarters",
    "seasonal_adjustment",
    "quarter_gap_report",
    "quantity_outliers",
    "section_total_reconciliation",
    "production_trend_model",
    "wide_section_sums",
    "wide_missing_ratios",
    "catalog_column_metadata",
)


@pytest.fixture
def plan(spark, sample_dir, name):
    with session_settings(spark, {"spark.sql.maxMetadataStringLength": "10000"}):
        return get_physical_plan(get_named_queries()[name](spark, sample_dir))


@pytest.mark.parametrize("name", SINGLE_PASS_QUERIES)
def test_plan_has_one_scan_one_shuffle_and_no_python_udfs(plan):
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert not re.search("Python|Arrow|Pandas", plan)


@pytest.mark.parametrize("name", SELECTIVE_QUERIES)
def test_scan_uses_predicate_pushdown_and_column_pruning(plan):
    pushed_filters, read_schema = re.search(
        r"PushedFilters: (.*), ReadSchema: (.*)", plan
    ).groups()
    assert re.search(r"\(sub_category,( \[)?Indigenous production", pushed_filters)
    assert re.search(r"(GreaterThanOrEqual|EqualTo)\(quarter_key,", pushed_filters)
    assert "processed_date" not in read_schema


def test_only_small_scans_are_repartitioned(spark, sample_dir):
    parallelism = spark.sparkContext.defaultParallelism
    with session_settings(spark, {"spark.sql.files.openCostInBytes": "1"}):
        small_df = read_table(spark, sample_dir, "workbooks")
        assert small_df.rdd.getNumPartitions() >= parallelism
        assert "RoundRobinPartitioning" in get_physical_plan(
            repartition_if_small(small_df)
        )
    large_df = spark.range(1000, numPartitions=3 * parallelism)
    assert repartition_if_small(large_df) is large_df
