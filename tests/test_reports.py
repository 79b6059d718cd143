"""Test reports against small price histories with hand-calculated expected results."""

import datetime as dt

import pytest

from gapwright.lookback import Lookback
from gapwright.plans import completeness, market, membership, vendor
from tests.support import (
    make_price_bar,
    day,
    collect_rows,
    parse_timestamp,
    collect_sorted_rows,
)

# The weekdays from 2024 to the end of the default window.
TRADING_DAYS = [
    day("2024-01-01") + dt.timedelta(days=n) for n in range(670) if n % 7 < 5
]


def stored(**closes_by_ticker):
    """Build stock_prices rows from each ticker's closes on ``TRADING_DAYS``; None skips a day."""
    close_records = [
        (ticker, str(date), float(close))
        for ticker, closes in closes_by_ticker.items()
        for date, close in zip(TRADING_DAYS, closes)
        if close is not None
    ]
    return [
        make_price_bar(bar_id, *record) for bar_id, record in enumerate(close_records)
    ]


def test_distinguishes_splits_from_drift_bad_ticks_and_unit_errors(spark, inputs):
    true_splits = {
        "HALF": [30] * 5 + [20] * 5,
        "FIFTY": [1000] * 5 + [20] * 5,
        "ODD": [420] * 5 + [20] * 5,
        "BACK": [20 / 30] * 5 + [20] * 5,
        "TWICE": [120] * 5 + [60] * 5 + [None] * 2 + [20] * 5,
    }
    non_splits = {
        "HOLE": [10] * 5 + [None] * 400 + [20] * 5,
        "LAST": [10] * 9 + [100],
        "FIRST": [100] + [10] * 9,
        "TICK": [10] * 5 + [1000] + [10] * 5,
        "CENTS": [10] * 5 + [1030] * 5,
    }
    input_dir = inputs(stock_prices=stored(**true_splits, **non_splits))
    assert collect_sorted_rows(
        market.detected_splits(spark, input_dir).drop("ratio")
    ) == collect_sorted_rows(
        [
            ("BACK", TRADING_DAYS[5], 1, 30, "reverse_split"),
            ("CENTS", TRADING_DAYS[5], 1, 100, "unit_error"),
            ("FIFTY", TRADING_DAYS[5], 50, 1, "split"),
            ("HALF", TRADING_DAYS[5], 3, 2, "split"),
            ("ODD", TRADING_DAYS[5], 21, 1, "split"),
            ("TWICE", TRADING_DAYS[5], 2, 1, "split"),
            ("TWICE", TRADING_DAYS[12], 3, 1, "split"),
        ]
    )
    for row in market.split_adjusted_prices(spark, input_dir).collect():
        assert (
            row.close == pytest.approx(20)
            if row.ticker in true_splits
            else row.factor == 1
        )


def test_long_outages_are_reported_as_single_ranges(spark, inputs):
    closes = [10] * 100 + [None] * 40 + [10] * (len(TRADING_DAYS) - 180)
    input_dir = inputs(
        index_changes=[
            (n, "January 1, 2024", ticker) for n, ticker in enumerate("ABC")
        ],
        stock_prices=stored(A=closes, B=closes, C=[None] + [10] * len(TRADING_DAYS)),
    )
    assert collect_sorted_rows(completeness.price_outages(spark, input_dir)) == [
        (TRADING_DAYS[100], TRADING_DAYS[139], 40, 80, 1 / 3),
        (TRADING_DAYS[-40], TRADING_DAYS[-1], 40, 80, 1 / 3),
    ]


def test_short_window_does_not_truncate_lookback_periods(spark, inputs):
    input_dir = inputs(index_companies=[("AAA",)])
    report_df = completeness.lookback_completeness(
        spark, input_dir, Lookback(day("2025-11-01"), 12)
    )
    missing_by_lookback = dict(collect_rows(report_df.select("months", "missing")))
    assert missing_by_lookback == {1: 22, 3: 65, 12: 260, 36: 780, 60: 1301}


def test_redundant_requests_count_full_date_range_regardless_of_age(spark, inputs):
    dates = ["2019-12-23", "2019-12-25", "2019-12-28", "2019-12-30"]
    prices = [
        make_price_bar(n, "AAA", date, stamp="2020-01-01")
        for n, date in enumerate(dates)
    ]
    input_dir = inputs(
        stock_prices=[
            *prices,
            make_price_bar(9, "AAA", "2019-12-24", stamp="2020-03-01"),
        ],
        fetch_requests=[
            (
                1,
                parse_timestamp("2020-02-01"),
                ["AAA", "BBB"],
                "2019-12-22",
                "2019-12-30",
            )
        ],
        market_holidays=[(day("2019-12-25"),), (day("2019-12-29"),)],
    )
    report_df = vendor.redundant_requests(spark, input_dir)
    assert collect_rows(report_df) == [(1, parse_timestamp("2020-02-01"), 10, 2, 0.2)]


def test_renamed_history_excludes_other_companies_using_same_tickers(spark, inputs):
    input_dir = inputs(
        index_changes=[
            (1, "January 3, 2024", "NEW", "Acme", "OLD", "Acme"),
            (2, "January 4, 2024", "OLD", "Bolt", "BLT", "Bolt"),
        ],
        stock_prices=stored(
            OLD=[10, 11, 70, 71], NEW=[500, 501, 12, 13], BLT=[67, 68, 69]
        ),
    )
    history_df = membership.renamed_price_history(spark, input_dir).orderBy(
        "ticker", "date"
    )
    assert collect_rows(history_df.select("ticker", "close")) == [
        *(("NEW", close) for close in (10, 11, 12, 13)),
        *(("OLD", close) for close in (67, 68, 69, 71)),
    ]


def test_trade_enters_after_signal_and_stays_open_until_sale_or_index_removal(
    spark, inputs
):
    rising_closes = [100 + n / 10 for n in range(len(TRADING_DAYS))]
    spike_closes = [10] * 210 + [11] + [10] * 99
    additions = [
        (n, "January 1, 2024", ticker)
        for n, ticker in enumerate(["UP", "OUT", "BUMP", "FLAT"])
    ]
    input_dir = inputs(
        index_changes=[
            *additions,
            (9, f"{TRADING_DAYS[300]:%B %d, %Y}", "", "", "OUT"),
        ],
        stock_prices=stored(
            UP=rising_closes, OUT=rising_closes, BUMP=spike_closes, FLAT=[0.1] * 400
        ),
    )
    assert collect_sorted_rows(
        market.member_backtest(spark, input_dir).drop("growth")
    ) == [
        ("BUMP", TRADING_DAYS[211], TRADING_DAYS[261], 50, 10, 10, "sold"),
        ("OUT", TRADING_DAYS[200], TRADING_DAYS[300], 100, 120, 130, "left_index"),
        (
            "UP",
            TRADING_DAYS[200],
            None,
            len(TRADING_DAYS) - 200,
            120,
            rising_closes[-1],
            "open",
        ),
    ]
