"""Backtest a trading rule on point-in-time index membership, without look-ahead bias."""

from __future__ import annotations

from math import gcd

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    explode,
    lag,
    last,
    lead,
    least,
    lit,
    max_by,
    min_by,
    row_number,
    sequence,
    struct,
    when,
)

from gapwright.operators.calendar import Calendar
from gapwright.operators.gaps import filter_session_bars
from gapwright.session import get_task_slots

# Prevents floating-point error from triggering a crossover when the price is constant.
_CROSSOVER_TOLERANCE_FACTOR = 1.000000001


def compute_crossover_signals(
    prices: DataFrame, calendar: Calendar, fast_period: int = 50, slow_period: int = 200
) -> DataFrame:
    """Flag each positive session close where the fast moving average exceeds the slow one.

    Periods count available closes and skip gaps. ``signal`` is false until there are enough closes
    for both averages.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("session_no")
    stride = gcd(fast_period, slow_period)

    def moving_average(period: int) -> Column:
        partial_sums = (
            lag("recent", offset).over(ticker_window)
            for offset in range(0, period, stride)
        )
        return sum(partial_sums) / period

    has_enough_history = row_number().over(ticker_window) >= max(
        fast_period, slow_period
    )
    signal = has_enough_history & (
        moving_average(fast_period)
        > _CROSSOVER_TOLERANCE_FACTOR * moving_average(slow_period)
    )
    return (
        filter_session_bars(prices.filter(col("close") > 0), calendar)
        .withColumn(
            "recent", F.sum("close").over(ticker_window.rowsBetween(1 - stride, 0))
        )
        .select("ticker", "session_no", "close", signal.alias("signal"))
    )


def generate_trades(
    signals: DataFrame, spans: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return one trade per run of sessions where a ticker is a member and its prior signal is true.

    A trade enters on its first session and exits on the session after its last, both priced at the
    latest available close. Its status is ``sold``, ``left_index`` or ``open``; open trades are
    valued at their last close.
    """
    session_no = col("session_no")
    last_no = col("last_no")
    is_held = col("held")
    sessions_with_exit = sequence("first_no", least(last_no + 1, lit(calendar.size)))
    member_sessions = (
        spans.repartition(get_task_slots(spans.sparkSession), "ticker")
        .withColumn("session_no", explode(sessions_with_exit))
        .select("ticker", session_no, (session_no <= last_no).alias("member"))
    )
    ticker_window = Window.partitionBy("ticker").orderBy(session_no)
    prior_signal = last("signal", True).over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    trades = (
        member_sessions.unionByName(signals, allowMissingColumns=True)
        .groupBy("ticker", session_no)
        .agg(*(F.max(name).alias(name) for name in ("member", "close", "signal")))
        .withColumns(
            {
                "held": (col("member") & prior_signal).eqNullSafe(True),
                "close": last("close", True).over(ticker_window),
            }
        )
        .withColumns(
            {
                "run": count_if(~is_held).over(ticker_window),
                "exit": lead(struct(session_no, "member", "close")).over(ticker_window),
            }
        )
        .filter(is_held)
        .groupBy("ticker", "run")
        .agg(
            F.min(session_no).alias("entry_no"),
            count("*").alias("sessions"),
            min_by("close", session_no).alias("entry_close"),
            max_by(coalesce("exit.close", "close"), session_no).alias("exit_close"),
            max_by("exit", session_no).alias("exit"),
        )
    )
    status = when(col("exit").isNull(), "open").when(col("exit.member"), "sold")
    return trades.select(
        "ticker",
        calendar.date_of(col("entry_no")).alias("entry_date"),
        calendar.date_of(col("exit.session_no")).alias("exit_date"),
        "sessions",
        "entry_close",
        "exit_close",
        (col("exit_close") / col("entry_close")).alias("growth"),
        status.otherwise("left_index").alias("status"),
    )
