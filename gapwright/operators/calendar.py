"""Trading calendar that numbers sessions so trading-day offsets are integer arithmetic."""

from __future__ import annotations

import datetime as dt
from bisect import bisect_left
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_except,
    col,
    collect_set,
    date_add,
    date_from_unix_date,
    datediff,
    floor,
    get,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    try_divide,
    unix_date,
    weekday,
)

from gapwright.functions.constants import collection_literal
from gapwright.lookback import Lookback

_QUANTILES = {"min": 0.0, "25%": 0.25, "50%": 0.5, "75%": 0.75, "max": 1.0}


def is_weekend(day: Column) -> Column:
    return weekday(day) > 4


def build_trading_sessions(holidays: DataFrame, lookback: Lookback) -> DataFrame:
    """Return ``(date, session_no)`` for each non-holiday weekday in the window, numbered from 1."""
    numbered = _build_session_array(holidays, lookback).select(
        posexplode("dates").alias("no", "date")
    )
    return numbered.select("date", (col("no") + 1).alias("session_no"))


def get_weekday_holidays(holidays: DataFrame) -> DataFrame:
    """Return the distinct holidays that fall on a weekday as ``date``, at most one row per day."""
    holiday_dates = holidays.select(col("holiday_date").alias("date"))
    return holiday_dates.filter(~is_weekend(col("date"))).distinct()


def count_sessions_between(
    start_date: Column, end_date: Column, weekday_holidays: Column
) -> Column:
    """Count the sessions from ``start_date`` to ``end_date``, inclusive.

    ``weekday_holidays`` is an array of the dates returned by ``get_weekday_holidays``.
    """

    def count_weekdays_before(epoch_day: Column) -> Column:
        days_since_monday = epoch_day + 3
        return 5 * floor(days_since_monday / 7) + least(
            pmod(days_since_monday, lit(7)), lit(5)
        )

    weekday_count = count_weekdays_before(
        unix_date(end_date) + 1
    ) - count_weekdays_before(unix_date(start_date))
    return weekday_count - F.size(
        F.filter(weekday_holidays, lambda day: day.between(start_date, end_date))
    )


def summarize_sessions(holidays: DataFrame, lookback: Lookback) -> DataFrame:
    """Return counts, mean, min, max and quartiles of the session dates as ``(statistic, value)``."""
    dates = col("dates")
    count = F.size(dates)
    epoch_day_sum = aggregate(
        dates, lit(0).cast("bigint"), lambda acc, day: acc + unix_date(day)
    )
    statistics = {
        "count": count,
        "null_count": count - F.size(array_compact(dates)),
        "mean": date_from_unix_date(
            floor(try_divide(epoch_day_sum, count)).cast("int")
        ),
    }
    for name, quantile in _QUANTILES.items():
        statistics[name] = get(dates, floor((count - 1) * quantile + 0.5).cast("int"))
    return (
        _build_session_array(holidays, lookback)
        .select(
            *(value.cast("string").alias(name) for name, value in statistics.items())
        )
        .unpivot([], list(statistics), "statistic", "value")
    )


def _build_session_array(holidays: DataFrame, lookback: Lookback) -> DataFrame:
    """Return one row with a sorted array of session ``dates``, bounded by the window's length."""
    days = sequence(lit(lookback.first_day), lit(lookback.last_day))
    weekdays = F.filter(days, lambda day: ~is_weekend(day))
    return holidays.filter(lookback.contains(col("holiday_date"))).agg(
        sort_array(array_except(weekdays, collect_set("holiday_date"))).alias("dates")
    )


@dataclass(frozen=True)
class Calendar:
    """Converts between dates and session numbers in column expressions, without a join.

    The lookup arrays have at most one entry per day of the window, regardless of data volume.
    """

    lookback: Lookback
    dates: tuple[dt.date, ...]

    @classmethod
    def load(cls, holidays: DataFrame, lookback: Lookback) -> Calendar:
        return cls(
            lookback, tuple(_build_session_array(holidays, lookback).first().dates)
        )

    @property
    def size(self) -> int:
        return len(self.dates)

    @property
    def first_session(self) -> dt.date:
        """The first session date, or the run date if there is none, making every period empty."""
        return self.dates[0] if self.dates else self.lookback.run_date

    @property
    def month_ends(self) -> list[int]:
        """The session number of each month's last session."""
        last_session_by_month = {
            (day.year, day.month): number for number, day in enumerate(self.dates, 1)
        }
        return list(last_session_by_month.values())

    def session_no(self, day: Column | str) -> Column:
        """Return the session number, or null for a non-trading day or a day outside the window."""
        return get(self._session_by_day, self._day_offset(day))

    def sessions_before(self, day: Column | str) -> Column:
        """Count the sessions before ``day``, which may be any non-null date."""
        offset = least(greatest(self._day_offset(day), lit(0)), lit(self.lookback.days))
        return get(self._earlier_sessions_by_day, offset)

    def sessions_through(self, day: Column | str) -> Column:
        """Return the number of the last session on or before ``day``, or 0 if there is none."""
        return self.sessions_before(date_add(day, 1))

    def date_of(self, session_no: Column) -> Column:
        offset = get(self._day_by_session, session_no - 1)
        return date_add(lit(self.lookback.first_day), offset)

    def _day_offset(self, day: Column | str) -> Column:
        return datediff(day, lit(self.lookback.first_day))

    @cached_property
    def _offsets(self) -> list[int]:
        return [(day - self.lookback.first_day).days for day in self.dates]

    @cached_property
    def _day_by_session(self) -> Column:
        return collection_literal(self._offsets, "array<int>")

    @cached_property
    def _session_by_day(self) -> Column:
        session_by_offset = {
            offset: number for number, offset in enumerate(self._offsets, 1)
        }
        return collection_literal(
            [session_by_offset.get(day) for day in range(self.lookback.days)],
            "array<int>",
        )

    @cached_property
    def _earlier_sessions_by_day(self) -> Column:
        days = range(self.lookback.days + 1)
        return collection_literal(
            [bisect_left(self._offsets, day) for day in days], "array<int>"
        )
