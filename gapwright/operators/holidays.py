"""Rule-based New York Stock Exchange holidays, for users without a holiday table."""

from __future__ import annotations

from calendar import MONDAY, SATURDAY, SUNDAY, THURSDAY

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    date_add,
    date_sub,
    explode,
    floor,
    lit,
    make_date,
    next_day,
    pmod,
    when,
)

from gapwright.operators.calendar import is_weekend

FIRST_YEAR = 1995

# Weekdays since 1995 on which the exchange closed for an emergency or a day of mourning.
SPECIAL_CLOSURES = [
    "2001-09-11",
    "2001-09-12",
    "2001-09-13",
    "2001-09-14",
    "2004-06-11",
    "2007-01-02",
    "2012-10-29",
    "2012-10-30",
    "2018-12-05",
    "2025-01-09",
]


def build_exchange_holidays(
    spark: SparkSession, first_year: int, last_year: int
) -> DataFrame:
    """Return ``(holiday_date, kind)`` for each weekday closure in the inclusive year range."""
    if first_year < FIRST_YEAR:
        raise ValueError(
            f"The holiday rules start in {FIRST_YEAR}, not in {first_year}"
        )
    year = col("id").cast("int")
    annual_holidays = array(
        _observed_date(year, 1, 1),
        when(year >= 1998, _weekday_on_or_after(year, 1, 15, MONDAY)),
        _weekday_on_or_after(year, 2, 15, MONDAY),
        date_sub(_easter_sunday(year), 2),
        _weekday_on_or_after(year, 5, 25, MONDAY),
        when(year >= 2022, _observed_date(year, 6, 19)),
        _observed_date(year, 7, 4),
        _weekday_on_or_after(year, 9, 1, MONDAY),
        _weekday_on_or_after(year, 11, 22, THURSDAY),
        _observed_date(year, 12, 25),
    )
    special_closures = lit(SPECIAL_CLOSURES).cast("array<date>")
    holiday_date = col("holiday_date")
    # When New Year's Day falls on a Saturday, it is not observed on the preceding December 31.
    return (
        spark.range(first_year, last_year + 1, numPartitions=1)
        .unpivot(
            "id",
            [annual_holidays.alias("annual"), special_closures.alias("special")],
            "kind",
            "days",
        )
        .withColumn("holiday_date", explode("days"))
        .filter((F.year(holiday_date) == year) & ~is_weekend(holiday_date))
        .select(holiday_date, "kind")
    )


def _make_date(year: Column, month: int, day: int) -> Column:
    return make_date(year, lit(month), lit(day))


def _observed_date(year: Column, month: int, day: int) -> Column:
    """Return a fixed holiday's date, shifted to the nearest weekday if it falls on a weekend."""
    date = _make_date(year, month, day)
    weekday = F.weekday(date)
    return date_add(
        date, when(weekday == SATURDAY, -1).when(weekday == SUNDAY, 1).otherwise(0)
    )


def _weekday_on_or_after(year: Column, month: int, day: int, weekday: int) -> Column:
    """Return the first ``weekday`` on or after a date, e.g. the month's third for ``day=15``."""
    date = _make_date(year, month, day)
    return date_add(date, pmod(int(weekday) - F.weekday(date), lit(7)))


def _easter_sunday(year: Column) -> Column:
    """Return the Sunday after the paschal full moon, using the Gauss-Lichtenberg formula."""
    century = floor(year / 100)
    metonic_year = year % 19
    lunar_shift = 15 + floor((3 * century + 3) / 4) - floor((8 * century + 13) / 25)
    full_moon_offset = (19 * metonic_year + lunar_shift) % 30
    days_after_equinox = full_moon_offset - floor(
        (full_moon_offset + floor(metonic_year / 11)) / 29
    )
    return next_day(
        date_add(_make_date(year, 3, 21), days_after_equinox.cast("int")), "Sunday"
    )
