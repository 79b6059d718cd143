import datetime as dt

import pytest
from pyspark.sql.functions import col

from gapwright.lookback import Lookback
from gapwright.operators.calendar import Calendar
from gapwright.operators.holidays import build_exchange_holidays
from gapwright.plans import gaps, membership
from gapwright.sources.inputs import read_input
from tests.support import assert_same_rows, day, create_df, collect_rows

JANUARY_LOOKBACK = Lookback(day("2024-01-31"), months=1)


def test_holiday_rules_match_holiday_table(spark, sample):
    holidays_df = read_input(spark, sample, "market_holidays")
    assert_same_rows(build_exchange_holidays(spark, 1995, 2026), holidays_df)


def test_holiday_rules_reject_unsupported_years(spark):
    with pytest.raises(ValueError, match="1995"):
        build_exchange_holidays(spark, 1980, 2000)


def test_falls_back_to_holiday_rules_when_table_is_missing(spark, sample, tmp_path):
    rule_based_df = membership.trading_calendar(spark, str(tmp_path))
    assert_same_rows(rule_based_df, membership.trading_calendar(spark, sample))


def test_session_lookups_for_trading_non_trading_and_out_of_range_dates(spark):
    calendar = Calendar.load(
        build_exchange_holidays(spark, 2024, 2024), JANUARY_LOOKBACK
    )
    dates = [
        "1900-01-01",
        "2024-01-01",
        "2024-01-02",
        "2024-01-15",
        "2024-01-30",
        "2024-01-31",
    ]
    session_no = calendar.session_no("day")
    result_df = create_df(
        spark, "day date", [(day(date_str),) for date_str in dates]
    ).select(
        session_no,
        calendar.sessions_before("day"),
        calendar.sessions_through("day"),
        calendar.date_of(session_no) == col("day"),
    )
    assert collect_rows(result_df) == [
        (None, 0, 0, None),
        (None, 0, 0, None),
        (1, 0, 1, True),
        (None, 9, 9, None),
        (20, 19, 20, True),
        (None, 20, 20, None),
    ]


def test_handles_lookback_window_without_trading_sessions(spark, inputs):
    holidays = [
        (JANUARY_LOOKBACK.first_day + dt.timedelta(days=offset), "special")
        for offset in range(30)
    ]
    input_dir = inputs(market_holidays=holidays, index_companies=[("AAA",)])
    summary = dict(
        collect_rows(membership.calendar_summary(spark, input_dir, JANUARY_LOOKBACK))
    )
    null_stats = dict.fromkeys(["mean", "min", "25%", "50%", "75%", "max"])
    assert summary == {"count": "0", "null_count": "0", **null_stats}
    assert gaps.missing_price_ranges(spark, input_dir, JANUARY_LOOKBACK).isEmpty()
