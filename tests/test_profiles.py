"""Tests that compare sketch-based approximations with exact results."""

from collections import Counter, defaultdict
from statistics import fmean

import pytest

from gapwright.plans import estimates
from gapwright.plans.cleaning_sql import CLEAN_PRICES, normalize_ticker
from gapwright.plans.vendor_sql import USABLE_DELIVERIES
from gapwright.schemas import BAR_FIELDS
from tests.support import make_price_bar, collect_rows, run_sql

BARS_WITH_TICKER_SQL = f"""
    FROM (SELECT * REPLACE ({normalize_ticker("ticker")} AS ticker) FROM vendor_bars)
    WHERE ticker <> ''"""


@pytest.fixture(params=["large_sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_quantile(estimate, values, quantile, tolerance):
    assert (
        sum(value < estimate for value in values) / len(values) <= quantile + tolerance
    )
    assert (
        sum(value <= estimate for value in values) / len(values) >= quantile - tolerance
    )


def test_feed_cardinality(spark, folder):
    exact_sql = f"""
        SELECT coalesce(strftime(fetched_at, '%Y-%m'), 'all'), count(*), count(DISTINCT ticker),
               count(DISTINCT (ticker, date))
        {BARS_WITH_TICKER_SQL} AND date IS NOT NULL GROUP BY ROLLUP (strftime(fetched_at, '%Y-%m'))"""
    estimated = sorted(collect_rows(estimates.approx_feed_cardinality(spark, folder)))
    for actual, expected in zip(
        estimated, sorted(collect_rows(run_sql(folder, exact_sql))), strict=True
    ):
        assert actual[:2] == expected[:2]
        assert actual[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)


def test_arrival_lags(spark, folder):
    exact_sql = f"""
        SELECT strftime(date, '%Y-%m'), list(lag) FROM (
            SELECT date, epoch(date_trunc('second', min(fetched_at))) - epoch(date) AS lag
            FROM ({USABLE_DELIVERIES}) GROUP BY ticker, date)
        GROUP BY 1"""
    lags_by_month = dict(collect_rows(run_sql(folder, exact_sql)))
    monthly_stats = collect_rows(estimates.approx_arrival_lag_quantiles(spark, folder))
    assert len(monthly_stats) == len(lags_by_month)
    for month, bar_count, *quantiles, max_lag in monthly_stats:
        assert (bar_count, max_lag) == (
            len(lags_by_month[month]),
            max(lags_by_month[month]),
        )
        for estimate, quantile in zip(quantiles, (0.5, 0.9, 0.99), strict=True):
            assert_quantile(estimate, lags_by_month[month], quantile, 0.005)


def assert_frequent_tickers(spark, folder):
    counts = Counter(run_sql(folder, BARS_WITH_TICKER_SQL)["ticker"].to_pylist())
    total = counts.total()
    reported = collect_rows(estimates.approx_frequent_tickers(spark, folder))
    assert {row[0] for row in reported} >= {
        name for name in counts if counts[name] >= total / 100
    }
    for ticker, estimate, total_rows in reported:
        assert total_rows == total and counts[ticker] >= 0.008 * total
        assert abs(estimate - counts[ticker]) <= 0.002 * total


def test_frequent_tickers(spark, folder):
    assert_frequent_tickers(spark, folder)


def test_frequent_tickers_when_cardinality_exceeds_sketch_capacity(spark, inputs):
    def make_ticker(n):
        return "JUST" if n % 100 == 0 else "SHORT" if n % 130 == 1 else f"T{n}"

    bars = [make_price_bar(n, make_ticker(n), "2025-01-02") for n in range(100_000)]
    assert_frequent_tickers(spark, inputs(vendor_bars=bars))


def test_price_profile(spark, folder):
    exact_values = defaultdict(list)
    for row in run_sql(folder, CLEAN_PRICES).to_pylist():
        for field in BAR_FIELDS:
            exact_values[row["date"].year, field].append(row[field])
    profile = collect_rows(estimates.approx_price_profile(spark, folder))
    assert len(profile) == len(exact_values)
    for (
        year,
        field,
        non_null_count,
        null_count,
        min_value,
        max_value,
        mean,
        *quartiles,
    ) in profile:
        values = [value for value in exact_values[year, field] if value is not None]
        assert (non_null_count, null_count) == (
            len(values),
            exact_values[year, field].count(None),
        )
        assert (min_value, max_value, mean) == pytest.approx(
            (min(values), max(values), fmean(values))
        )
        for estimate, quantile in zip(quartiles, (0.25, 0.5, 0.75), strict=True):
            assert_quantile(estimate, values, quantile, 0.01)
