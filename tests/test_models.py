"""Test models and approximate aggregations against exact computations and holdout data."""

import logging
import math
import re
from collections import Counter, defaultdict
from datetime import datetime
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from barrelbook.analyses import estimates
from barrelbook.models import balancing, forecast, profiles, revision_risk, trend
from barrelbook.sources.tables import read_table
from barrelbook.sources.versioned import VersionedTable
from tests import by_hand
from tests.support import (
    assert_same_rows,
    make_balance_row,
    create_dataframe,
    records,
    to_sorted_tuples,
)

PRODUCTION = "Indigenous production"
SECTIONS = (PRODUCTION, "Imports", "Exports")


def has_key(row: dict) -> bool:
    is_quarter = re.fullmatch("[0-9]{4}0[1-4]", row["quarter_key"] or "")
    return bool(is_quarter) and row["sub_category"] is not None


def is_finite(value) -> bool:
    return value is not None and math.isfinite(value)


def get_balance_key(row: dict) -> tuple:
    return row["feed_id"], row["sub_category"], row["quarter_key"]


def load_series(data_dir: str) -> dict[tuple[int, str], dict[tuple[int, int], float]]:
    series = defaultdict(dict)
    for row in records(data_dir, "balances"):
        if has_key(row) and is_finite(row["quantity"]):
            series[get_balance_key(row)[:2]][divmod(int(row["quarter_key"]), 100)] = (
                row["quantity"]
            )
    return series


def test_trends_match_least_squares_fit(spark, data_dir):
    expected = []
    for (feed_id, name), series in load_series(data_dir).items():
        if (
            name == PRODUCTION
            and len(series) >= 12
            and len({q for _, q in series}) == 4
        ):
            design = np.array(
                [[(y - 1999) * 4 + q - 1, *np.eye(4)[q - 1]] for y, q in series]
            )
            observed = np.array(list(series.values()))
            slope, *levels = coefs = np.linalg.lstsq(design, observed)[0]
            intercept = np.mean(levels)
            rmse = np.sqrt(np.mean((design @ coefs - observed) ** 2))
            expected.append(
                (feed_id, len(series), intercept, slope, *(levels - intercept), rmse)
            )
    assert_same_rows(trend.production_trend_model(spark, data_dir), expected)


def test_perfect_fit_has_zero_rmse_for_large_values(spark):
    rows = [
        make_balance_row(
            1, "A", f"{1999 + t // 4}0{t % 4 + 1}", 1e8 + 2.5 * t + (3, -3, 0, 0)[t % 4]
        )
        for t in range(-8, 8)
    ]
    trends_df = trend.fit_trends(create_dataframe(spark, "balances", rows), "A")
    assert to_sorted_tuples(trends_df) == [(1, 16, 1e8, 2.5, 3.0, -3.0, 0.0, 0.0, 0.0)]


def test_forecasts_cover_series_with_two_positive_years(spark, data_dir):
    expected = [
        (feed_id, name, f"20060{q}", series[2005, q], series.get((2006, q)))
        for (feed_id, name), series in load_series(data_dir).items()
        if name.startswith(SECTIONS)
        and all(
            series.get((year, q), 0) > 0 for year in (2004, 2005) for q in (1, 2, 3, 4)
        )
        for q in (1, 2, 3, 4)
    ]
    forecasts_df = forecast.quarterly_forecast_backtest(spark, data_dir)
    assert_same_rows(forecasts_df.drop("forecast"), expected)
    assert all(0 <= row.forecast < math.inf for row in forecasts_df.collect())


def test_forecasts_beat_seasonal_naive_baseline_on_holdout(spark, sample_dir, folder):
    forecasts_df = forecast.backtest(
        read_table(spark, sample_dir, "balances"), 2006, folder
    )
    holdout_rows = forecasts_df.where("actual > 0").collect()
    errors = {
        f"{name}_error": median(abs(row[name] / row.actual - 1) for row in holdout_rows)
        for name in ("forecast", "baseline")
    }
    assert errors["forecast_error"] < 0.9 * errors["baseline_error"]
    metrics = VersionedTable(spark, folder).current().notes
    assert metrics == pytest.approx(
        {"tested_rows": len(holdout_rows), **errors}, rel=0.01
    )


def test_forecasts_train_on_full_history(spark):
    levels = {**dict.fromkeys(range(1972, 1980), 10.0), 2004: 12.0, 2005: 12.0}
    rows = [
        make_balance_row(1, "Imports", f"{y}0{q}", level)
        for y, level in levels.items()
        for q in "1234"
    ]
    forecasts_df = forecast.forecast_year(
        create_dataframe(spark, "balances", rows), 2006
    )
    assert_same_rows(forecasts_df.select("forecast", "baseline"), [(10.0, 12.0)] * 4)


def test_forecasts_have_no_holdout_leakage(spark, sample_dir):
    balances_df = read_table(spark, sample_dir, "balances")
    with_holdout_df, without_holdout_df = (
        forecast.forecast_year(df, 2006).drop("actual")
        for df in (balances_df, balances_df.where("quarter_key < '2006'"))
    )
    assert_same_rows(with_holdout_df, without_holdout_df, tolerance=0)


def test_profiles_are_median_shares_with_low_within_cluster_variance(spark, data_dir):
    expected = []
    for (feed_id, name), series in load_series(data_dir).items():
        years = [
            [series.get((y, q), 0) for q in (1, 2, 3, 4)]
            for y in {y for y, _ in series}
        ]
        shares = [np.array(year) / sum(year) for year in years if min(year) > 0]
        if name == PRODUCTION and len(shares) >= 3:
            expected.append((feed_id, *np.median(shares, axis=0)))
    clustered_df = profiles.seasonal_profile_clusters(spark, data_dir)
    assert_same_rows(clustered_df.drop("cluster_no"), expected)

    clustered_pdf = clustered_df.toArrow().to_pandas()
    assert set(clustered_pdf.cluster_no) <= {0, 1, 2, 3}
    if len(clustered_pdf) >= 40:
        shares = clustered_pdf[list(profiles.SHARE_COLUMNS)]
        residuals = shares - shares.groupby(clustered_pdf.cluster_no).transform("mean")
        assert (residuals**2).sum().sum() <= 0.3 * (
            (shares - shares.mean()) ** 2
        ).sum().sum()


@pytest.mark.parametrize("shapes", [1, 2, 4])
def test_identical_profiles_share_a_cluster(spark, shapes):
    rows = [
        (n, 0.25 + n % shapes / 100, 0.25, 0.25, 0.25 - n % shapes / 100)
        for n in range(40)
    ]
    profiles_df = spark.createDataFrame(rows, ["feed_id", *profiles.SHARE_COLUMNS])
    clustered_df = profiles.cluster_profiles(profiles_df)
    pairs = clustered_df.select("share_1", "cluster_no").distinct().collect()
    assert len(pairs) == len({pair.cluster_no for pair in pairs}) == shapes


def test_revision_labels_distinguish_changed_from_repeated_quantities(spark, data_dir):
    histories = defaultdict(set)
    for row in records(data_dir, "balance_updates"):
        if has_key(row) and is_finite(row["quantity"]):
            histories[get_balance_key(row)].add(
                (row["published_at"], row["update_id"], row["quantity"])
            )
    expected = [
        (update_id, quantity != previous[2])
        for history in map(sorted, histories.values())
        for previous, (published_at, update_id, quantity) in zip(history, history[1:])
        if published_at >= datetime(2008, 7, 1)
    ]
    scored_df = revision_risk.revision_risk_model(spark, data_dir)
    assert_same_rows(scored_df.drop("risk"), expected)
    assert all(0 <= row.risk <= 1 for row in scored_df.collect())


def test_revision_risk_holdout_auc_meets_threshold_and_is_logged(
    spark, sample_dir, caplog
):
    with caplog.at_level(logging.INFO, "barrelbook"):
        scored_pdf = (
            revision_risk.revision_risk_model(spark, sample_dir).toArrow().to_pandas()
        )
    ranks = pd.Series(scored_pdf.risk).rank()
    num_revised = scored_pdf.revised.sum()
    auc = (ranks[scored_pdf.revised].mean() - (num_revised + 1) / 2) / (
        len(scored_pdf) - num_revised
    )
    assert auc >= 0.72
    assert float(re.search(r"ROC curve: (\S+)", caplog.text)[1]) == pytest.approx(auc)


def test_revision_risk_has_no_holdout_leakage(spark, sample_dir):
    updates_df = read_table(spark, sample_dir, "balance_updates")
    masked_quantity = F.expr(
        "IF(published_at >= TIMESTAMP_NTZ '2008-07-01', quantity * 0, quantity)"
    )
    original_scores_df, masked_scores_df = (
        revision_risk.score_holdout(df, datetime(2008, 7, 1)).drop("revised")
        for df in (updates_df, updates_df.withColumn("quantity", masked_quantity))
    )
    assert_same_rows(original_scores_df, masked_scores_df, tolerance=0)


def test_balanced_production_matches_iterative_proportional_fitting(spark, data_dir):
    cell_values, columns = {}, {}
    for cell in sorted(
        records(data_dir, "sheet_cells"), key=lambda cell: -cell["col_no"]
    ):
        scan_id, sheet, row_no, col_no, text, number = cell.values()
        cell_values[scan_id, sheet, row_no, col_no] = number if is_finite(number) else 0
        if (sheet, row_no) == ("Quarter", 5):
            columns[scan_id, sheet, by_hand.parse_quarter_header(text)] = col_no
        elif (sheet, row_no) == ("Annual", 5):
            year = int(text) if re.fullmatch(r"\d{4}", text or "") else number
            columns[scan_id, sheet, year] = col_no

    def build_matrix(scan_id, sheet, row_nos, periods):
        col_nos = [columns.get((scan_id, sheet, period)) for period in periods]
        return np.array(
            [
                [cell_values.get((scan_id, sheet, r, c), 0) for c in col_nos]
                for r in row_nos
            ]
        )

    expected = []
    for scan_id in {scan_id for scan_id, *_ in columns}:
        for year in range(1970, 2010):
            quarter_keys = [f"{year}0{q}" for q in (1, 2, 3, 4)]
            quarterly = build_matrix(scan_id, "Quarter", (6, 7, 8, 9), quarter_keys)
            annual = build_matrix(scan_id, "Annual", (7, 8, 9), [year])
            if min(quarterly.min(), annual.min()) > 0:
                fitted = quarterly[1:].copy()
                for _ in range(300):
                    fitted *= annual / fitted.sum(1, keepdims=True)
                    fitted *= (
                        quarterly[0] * annual.sum() / quarterly[0].sum() / fitted.sum(0)
                    )
                expected += [
                    (scan_id, 7 + r, quarter_keys[q], quarterly[1 + r, q], fitted[r, q])
                    for r, q in np.ndindex(3, 4)
                ]
    assert_same_rows(balancing.balance_to_annual_totals(spark, data_dir), expected)


def test_fit_margins_converges_on_badly_scaled_tables():
    rng = np.random.default_rng(0)
    tables, row_totals, col_totals = (
        10 ** rng.uniform(-6, 6, (500, *s)) for s in ((3, 4), (3,), (4,))
    )
    tables[0], row_totals[0], col_totals[0] = (
        np.triu(np.ones((3, 4))) + 1e-12,
        (1, 1, 2),
        (1, 1, 1, 1),
    )
    fitted = balancing.fit_margins(tables, row_totals, col_totals)
    np.testing.assert_allclose(fitted.sum(2), row_totals, rtol=1e-9)
    scaled_col_totals = col_totals * (row_totals.sum(1) / col_totals.sum(1))[:, None]
    np.testing.assert_allclose(fitted.sum(1), scaled_col_totals, rtol=1e-9)
    factors = fitted / tables
    np.testing.assert_allclose(
        factors, factors[:, :1] * factors[:, :, :1] / factors[:, :1, :1]
    )


@pytest.mark.parametrize("tiny", [1e-15, 1e-100, 1e-300])
def test_fit_margins_converges_with_near_zero_cells(tiny):
    table = np.array([[[1, 1, 1, 1], [tiny, 1, 1, 1], [tiny, 1, 1, 1]]])
    (fitted,) = balancing.fit_margins(table, np.array([[1.0, 1, 2]]), np.ones((1, 4)))
    np.testing.assert_allclose(
        [*fitted.sum(1), *fitted.sum(0)], [1, 1, 2, 1, 1, 1, 1], rtol=1e-11
    )


def test_fit_margins_raises_when_not_converged(monkeypatch):
    monkeypatch.setattr(balancing, "MOST_NEWTON_STEPS", 0)
    table = np.array([[[1, 1, 1, 1], [1e-15, 1, 1, 1], [1e-15, 1, 1, 1]]])
    with pytest.raises(ArithmeticError):
        balancing.fit_margins(table, np.array([[1.0, 1, 2]]), np.ones((1, 4)))


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    keys_by_month = defaultdict(list)
    for row in filter(has_key, records(data_dir, "balance_updates")):
        keys_by_month[f"{row['loaded_at']:%Y-%m}"].append(get_balance_key(row))
    estimated = to_sorted_tuples(estimates.approx_distinct_figures(spark, data_dir))
    seen_keys = set()
    assert [row[0] for row in estimated] == sorted(keys_by_month)
    for month, row_count, *counts in estimated:
        distinct_keys = set(keys_by_month[month])
        seen_keys |= distinct_keys
        exact = [
            len(distinct_keys),
            len({feed_id for feed_id, *_ in distinct_keys}),
            len(seen_keys),
        ]
        assert row_count == len(keys_by_month[month])
        assert counts == pytest.approx(exact, rel=0.05, abs=2)


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    groups = defaultdict(list)
    for (_, name), series in load_series(data_dir).items():
        for (year, _), quantity in series.items():
            if name.partition("_")[0] in SECTIONS:
                groups[name, year].append(quantity)
    estimated = to_sorted_tuples(estimates.approx_quantity_quantiles(spark, data_dir))
    assert sorted(row[:2] for row in estimated) == sorted(groups)
    for name, year, count, *quantiles in estimated:
        values = sorted(groups[name, year])
        assert count == len(values) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.05, 0.5, 0.95), quantiles):
            ranks = [rank for rank, value in enumerate(values, 1) if value == quantile]
            assert (
                min(abs(rank - probability * count) for rank in ranks)
                <= 0.01 * count + 1
            )


def assert_heavy_hitter_estimates(estimates_df, exact_counts: Counter):
    estimates_by_feed = {
        feed_id: (row_count, total)
        for feed_id, row_count, total in estimates_df.collect()
    }
    exact_total = exact_counts.total()
    shares = {feed_id: count / exact_total for feed_id, count in exact_counts.items()}
    assert all(
        feed_id in estimates_by_feed
        for feed_id, share in shares.items()
        if share >= 0.02
    )
    for feed_id, (row_count, total) in estimates_by_feed.items():
        assert total == exact_total and shares[feed_id] >= 0.01
        assert abs(row_count - exact_counts[feed_id]) <= 0.005 * total


def test_heavy_hitter_estimates_are_within_tolerance(spark, data_dir):
    exact_counts = Counter(
        row["feed_id"] for row in records(data_dir, "balance_updates")
    )
    assert_heavy_hitter_estimates(
        estimates.approx_busiest_feeds(spark, data_dir), exact_counts
    )


def test_heavy_hitters_are_found_when_cardinality_exceeds_sketch_capacity(spark):
    feed_id_expr = "IF(id < 6000, -1, IF(id % 45 = 0, -2, IF(id % 101 = 0, -3, id)))"
    df = spark.range(300_000, numPartitions=20).selectExpr(f"{feed_id_expr} AS feed_id")
    assert_heavy_hitter_estimates(
        estimates.estimate_frequent_feeds(df),
        Counter(df.toArrow()["feed_id"].to_pylist()),
    )
