import pytest
from pyspark.sql.functions import col, lit

from gapwright.functions import dates, numbers, text
from gapwright.lookback import Lookback
from tests.awkward import EM_SPACE, INFINITY, NAN, NO_BREAK_SPACE
from tests.support import day, create_df, collect_rows, parse_timestamp

CASES = {
    text.strip_whitespace: {
        f"{text.WHITE_SPACE}a b{text.WHITE_SPACE}": "a b",
        "\N{ZERO WIDTH SPACE}a\x1f": "\N{ZERO WIDTH SPACE}a\x1f",
    },
    text.blank_to_null: {"": None, " ": " "},
    text.normal_ticker: {
        f"\tX.B{NO_BREAK_SPACE}": "XB",
        "A.B.C": "AB.C",
        "x-b": "x-b",
        ". A": " A",
    },
    text.names_ticker: {
        "A": True,
        "7": True,
        "..": True,
        " . ": False,
        EM_SPACE: False,
        "": False,
    },
    text.ticker_stem: {"ab.c-d e": "ABCDE", "\N{MICRO SIGN}": "\N{MICRO SIGN}"},
    text.snake_case: {"GICS Sub-Industry No.": "gics_sub_industry_no"},
    text.first_year: {"2013 (1888)": 2013, "12345/1904": 1904, "n/a": None},
    dates.parse_long_date: {
        " JULY  01,  2020\n": day("2020-07-01"),
        "February 29, 2024": day("2024-02-29"),
        **dict.fromkeys(
            ["February 29, 2023", "Jul 1, 2020", "July 1, 2020[4]", "July 1,2020"]
        ),
        **dict.fromkeys(["July 0, 2020", "July 1, 0000", "2020-07-01", ""]),
    },
    dates.parse_iso_date: {
        f"{EM_SPACE}2024-01-31 ": day("2024-01-31"),
        **dict.fromkeys(
            ["2024-02-30", "2024-1-31", "2024", "2024-01-31T00:00", "0000-01-01", ""]
        ),
    },
}


def apply(spark, function, data_type, values):
    df = create_df(spark, f"value {data_type}", [(value,) for value in values])
    return [result for (result,) in collect_rows(df.select(function(col("value"))))]


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_text_function(spark, function):
    cases = {**CASES[function], None: None}
    assert dict(zip(cases, apply(spark, function, "string", cases))) == cases


def test_non_finite_values_become_null(spark):
    values = [-1.5, 0.0, NAN, INFINITY, -INFINITY]
    assert apply(spark, numbers.finite, "double", values) == [
        -1.5,
        0.0,
        None,
        None,
        None,
    ]


def test_whole_number_truncates_toward_zero_within_int64_range(spark):
    values = [-7.9, -(2.0**63), 2.0**63, NAN]
    assert apply(spark, numbers.whole_number, "double", values) == [
        -7,
        -(2**63),
        None,
        None,
    ]


def test_timestamp_arithmetic_ignores_dst_gap(spark):
    def compute_lag_seconds(timestamp):
        return dates.seconds_since(lit(day("2025-03-09")), timestamp)

    timestamps = [
        parse_timestamp("2025-03-09 02:30:01.9"),
        parse_timestamp("2025-03-08 23:59:59.5"),
    ]
    expected_hours = [
        parse_timestamp("2025-03-09 02:00"),
        parse_timestamp("2025-03-08 23:00"),
    ]
    assert apply(spark, dates.hour_start, "timestamp_ntz", timestamps) == expected_hours
    assert apply(spark, compute_lag_seconds, "timestamp_ntz", timestamps) == [9001, -1]


def test_lookback_months_are_rounded_down_to_days():
    assert [Lookback(day("2025-11-01"), months).days for months in (1, 12, 60)] == [
        30,
        364,
        1821,
    ]
    with pytest.raises(ValueError, match="months"):
        Lookback(day("2025-11-01"), 0)
