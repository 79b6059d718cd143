"""Tests for gap detection on a hand-computed example and for the underlying session bitmasks."""

import datetime as dt
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col, get

from gapwright.lookback import Lookback
from gapwright.operators import fetch_plan, masks
from gapwright.plans import gaps, membership, unpaired
from tests.support import (
    assert_same_rows,
    make_price_bar,
    day,
    create_df,
    collect_rows,
    collect_sorted_rows,
)

# Numbers are days of January 2024. The trading sessions are 8 to 12 and 16 to 19.
WINDOW = Lookback(day("2024-01-20"), months=1)
MARKET_CLOSED_DATES = [
    day("2024-01-15"),
    *(WINDOW.first_day + dt.timedelta(days=n) for n in range(18)),
]
PRICED_DAYS_BY_TICKER = {
    "AAA": [11, 17, 19],
    "BBB": [10, 11, 12, 16, 17],
    "DDD": [11, 12],
    "EEE": [8, 9, 10, 17, 18, 19],
}


@pytest.fixture
def january(inputs):
    keys = [
        (ticker, f"2024-01-{n:02d}")
        for ticker, days in PRICED_DAYS_BY_TICKER.items()
        for n in days
    ]
    return inputs(
        market_holidays=[
            (closed_date, "special") for closed_date in MARKET_CLOSED_DATES
        ],
        index_companies=[("AAA",), ("BBB",), ("EEE",)],
        index_changes=[
            (1, "January 10, 2024", "BBB", "", "CCC"),
            (2, "January 11, 2024", "DDD", "", "EEE"),
            (3, "January 17, 2024", "EEE", "", "DDD"),
        ],
        stock_prices=[make_price_bar(bar_id, *key) for bar_id, key in enumerate(keys)],
    )


def convert_dates_to_day_of_month(rows):
    return [tuple(getattr(value, "day", value) for value in row) for row in rows]


def test_membership_spells_pair_additions_with_removals(spark, january):
    assert sorted(
        convert_dates_to_day_of_month(
            collect_rows(membership.membership_spells(spark, january, WINDOW))
        )
    ) == [
        ("AAA", 8, 20),
        ("BBB", 10, 20),
        ("CCC", 8, 10),
        ("DDD", 11, 17),
        ("EEE", 8, 11),
        ("EEE", 17, 20),
    ]


def test_missing_ranges_span_non_trading_days_and_sort_longest_first(spark, january):
    assert convert_dates_to_day_of_month(
        collect_rows(gaps.missing_price_ranges(spark, january, WINDOW))
    ) == [
        ("AAA", 8, 10, 3),
        ("AAA", 12, 16, 2),
        ("BBB", 18, 19, 2),
        ("CCC", 8, 9, 2),
    ]


def test_min_length_one_includes_single_session_gaps(spark, january):
    ranges = convert_dates_to_day_of_month(
        collect_rows(gaps.missing_price_ranges(spark, january, WINDOW, min_length=1))
    )
    assert ranges[4:] == [("AAA", 18, 18, 1), ("DDD", 16, 16, 1)]


def test_unpaired_query_preserves_legacy_behavior(spark, january):
    assert convert_dates_to_day_of_month(
        collect_rows(unpaired.missing_price_ranges_as_written(spark, january, WINDOW))
    ) == [
        ("DDD", 16, 19, 5),
        ("DDD", 8, 10, 3),
        ("AAA", 9, 10, 2),
        ("BBB", 18, 19, 2),
        ("CCC", 8, 9, 2),
    ]


def test_member_without_prices_is_missing_all_sessions(spark, inputs):
    folder = inputs(
        market_holidays=[(closed_date,) for closed_date in MARKET_CLOSED_DATES],
        index_companies=[("AAA",)],
    )
    paired_df = gaps.missing_price_ranges(spark, folder, WINDOW)
    unpaired_df = unpaired.missing_price_ranges_as_written(spark, folder, WINDOW)
    assert convert_dates_to_day_of_month(collect_rows(paired_df)) == [("AAA", 8, 19, 9)]
    assert convert_dates_to_day_of_month(collect_rows(unpaired_df)) == [
        ("AAA", 8, 19, None)
    ]


def test_sessions_round_trip_through_masks_and_spans(spark):
    rng = random.Random(0)
    sessions = [
        (f"T{density}", session_no)
        for density in (0.02, 0.5, 0.98, 1.0)
        for session_no in range(-2 * masks.BLOCK_SIZE, 4 * masks.BLOCK_SIZE)
        if rng.random() < density
    ]
    runs = groupby(
        enumerate(sessions), lambda entry: (entry[1][0], entry[1][1] - entry[0])
    )
    runs = [[session for _, session in run] for _, run in runs]

    sessions_df = create_df(
        spark, "ticker string, number int", sessions + sessions[::3]
    )
    blocks_df = masks.merge_layers(
        masks.assign_layers(masks.encode_sessions(sessions_df, col("number")), "set")
    )
    spans_df = masks.decode_spans(blocks_df, col("set"))
    assert_same_rows(spans_df, [(*run[0], run[-1][1]) for run in runs])
    decoded_df = masks.decode_sessions(masks.encode_spans(spans_df), col("mask"))
    assert_same_rows(decoded_df.select("ticker", "session_no"), sessions)


def test_tickers_with_same_range_are_split_into_batches_of_fifty(spark):
    start_date = day("2024-01-08")
    end_date = day("2024-01-09")
    schema = "ticker string, first_missing_date date, last_missing_date date, missing_count bigint"
    ranges = [(f"T{i:03d}", start_date, end_date, 2) for i in range(101)]
    ranges.append(("LONG", start_date, day("2024-01-10"), 3))
    batches_df = fetch_plan.plan_fetch_batches(create_df(spark, schema, ranges[::-1]))
    assert collect_sorted_rows(
        batches_df.select("priority", "batch_no", "ticker_count", get("tickers", 0))
    ) == [
        (1, 0, 1, "LONG"),
        (2, 0, 50, "T000"),
        (3, 1, 50, "T050"),
        (4, 2, 1, "T100"),
    ]
