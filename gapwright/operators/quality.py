"""Data quality checks for stored bars: rule violations, price jumps and stale prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    greatest,
    lag,
    lead,
    least,
    lit,
    row_number,
    split,
    when,
)

from gapwright.functions.numbers import is_price_jump, finite
from gapwright.functions.text import blank_to_null, normal_ticker
from gapwright.operators.calendar import Calendar, is_weekend
from gapwright.operators.cleaning import normalize_bars
from gapwright.operators.gaps import filter_session_bars
from gapwright.operators.skew import find_hot_keys_from_counts, salted_join_on_hot_keys
from gapwright.schemas import PRICE_FIELDS
from gapwright.sources.scratch import materialize

MIN_STALE_SESSIONS = 3


def validate_bars(raw_prices: DataFrame, holidays: DataFrame) -> DataFrame:
    """Add a ``rules`` column listing the rules each stored row violates, or null if it is valid."""
    join_keys = ["key_ticker", "date"]
    duplicate_keys = materialize(
        normalize_bars(raw_prices)
        .groupBy(col("ticker").alias("key_ticker"), "date")
        .agg(F.min("id").alias("first_id"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    is_hot = find_hot_keys_from_counts(duplicate_keys, join_keys)
    holiday_dates = holidays.select(
        col("holiday_date").alias("date"), lit(True).alias("holiday")
    )
    bars = raw_prices.withColumn(
        "key_ticker", blank_to_null(normal_ticker(col("ticker")))
    )
    violations = concat_ws(
        ",",
        *(
            when(condition, name)
            for name, condition in _build_validation_rules().items()
        ),
    )
    return (
        salted_join_on_hot_keys(
            is_hot, bars, duplicate_keys, join_keys, "left", spread_by="id"
        )
        .join(broadcast(holiday_dates.distinct()), "date", "left")
        .select(
            *raw_prices.columns,
            when(violations != "", split(violations, ",")).alias("rules"),
        )
    )


def _build_validation_rules() -> dict[str, Column]:
    """Map each rule to its violation condition. A comparison with a null price is not a violation."""
    prices = {name: finite(col(name)) for name in PRICE_FIELDS}
    min_price = least(*prices.values())
    max_price = greatest(*prices.values())
    bar_date, volume = col("date"), col("volume")
    return {
        "no_key": col("key_ticker").isNull() | bar_date.isNull(),
        "duplicate_key": col("id") > col("first_id"),
        "no_price": greatest(*(price.isNull() for price in prices.values())),
        "not_positive": min_price <= 0,
        "bad_range": (prices["high"] < max_price) | (prices["low"] > min_price),
        "bad_volume": volume.isNull() | (volume < 0),
        "closed_day": is_weekend(bar_date) | col("holiday"),
    }


def detect_price_jumps(prices: DataFrame) -> DataFrame:
    """Detect closes that differ sharply from the ticker's previous close.

    A ``spike`` reverts at the next close, a ``recovery`` reverts the previous jump, and a ``shift``
    persists, as after a split.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    close = col("close")
    previous_close = col("previous_close")
    kind = (
        when(~is_price_jump(col("next_close"), previous_close), "spike")
        .when(~is_price_jump(col("close_before"), close), "recovery")
        .otherwise("shift")
    )
    return (
        prices.filter(close > 0)
        .select(
            "ticker",
            "date",
            close,
            lag("date").over(ticker_window).alias("previous_date"),
            lag(close).over(ticker_window).alias("previous_close"),
            lag(close, 2).over(ticker_window).alias("close_before"),
            lead(close).over(ticker_window).alias("next_close"),
        )
        .filter(is_price_jump(close, previous_close))
        .withColumns({"ratio": close / previous_close, "kind": kind})
        .drop("close_before", "next_close")
    )


def detect_stale_runs(
    prices: DataFrame, calendar: Calendar, min_sessions: int = MIN_STALE_SESSIONS
) -> DataFrame:
    """Detect runs of consecutive sessions with the same close, a sign of forward-filled gaps."""
    same_close_window = Window.partitionBy("ticker", "close").orderBy("session_no")
    return (
        filter_session_bars(prices.filter(col("close").isNotNull()), calendar)
        .withColumn("run", col("session_no") - row_number().over(same_close_window))
        .groupBy("ticker", "close", "run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("sessions"),
            count_if(coalesce("volume", lit(0)) == 0).alias("idle_sessions"),
        )
        .filter(col("sessions") >= min_sessions)
        .select(
            "ticker", "first_date", "last_date", "sessions", "close", "idle_sessions"
        )
    )
