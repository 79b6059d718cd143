"""Detect and adjust for stock splits. Stored prices are unadjusted and no table lists the splits."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    desc,
    exp,
    greatest,
    lag,
    lead,
    lit,
    log,
    log10,
    product,
    rint,
    sqrt,
    try_divide,
    when,
)

from gapwright.functions.numbers import whole_number
from gapwright.schemas import BAR_KEY, PRICE_FIELDS

SPLIT = "split"
REVERSE_SPLIT = "reverse_split"
UNIT_ERROR = "unit_error"

# Split ratios are integers, 3/2 or 5/2. The tolerance allows for the day's normal price move.
RATIO_TOLERANCE = 0.08
MIN_JUMP_RATIO = 1.5 * (1 - RATIO_TOLERANCE)
# Over n days, normal trading rarely moves the log price by more than this value times sqrt(n).
DRIFT_ALLOWANCE = 0.1
# Number of closes checked on each side of a jump. A majority must confirm that side's price level.
CONFIRMATION_BARS = 3


def detect_splits(prices: DataFrame) -> DataFrame:
    """Detect persistent jumps matching a ``new_shares``-for-``old_shares`` split, with the price ratio.

    A jump must exceed the normal drift for the time between its two closes, and prices must be
    stable before and after it. Its ``kind`` is ``split`` or ``reverse_split``, except that 100,
    1000 or a higher power of ten is classified as a ``unit_error``, such as cents for dollars.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    log_price, log_return, jump_size, ratio = map(
        col, ("level", "step", "size", "ratio")
    )

    def log_price_at(offset: int) -> Column:
        return lead(log_price, offset).over(ticker_window)

    def is_level_confirmed(offset: int, direction: int) -> Column:
        neighbors = (
            log_price_at(offset + direction * n)
            for n in range(1, CONFIRMATION_BARS + 1)
        )
        near_flags = (
            F.abs(neighbor - log_price_at(offset)) < F.abs(log_return) / 2
            for neighbor in neighbors
        )
        return (
            sum(when(is_near, 1).otherwise(0) for is_near in near_flags)
            > CONFIRMATION_BARS / 2
        )

    min_log_jump = math.log(MIN_JUMP_RATIO)
    is_spike = (F.abs(log_price - log_price_at(-1)) >= min_log_jump) & (
        F.abs(log_price_at(1) - log_price_at(-1))
        < F.abs(log_price - log_price_at(-1)) / 2
    )
    jumps = (
        prices.filter(col("close") > 0)
        .select(*BAR_KEY, "close", log("close").alias("level"))
        .withColumn("is_bad_tick", is_spike.eqNullSafe(True))
        .filter(~col("is_bad_tick"))
        .withColumn("step", log_price - log_price_at(-1))
        .withColumns(
            {
                "ratio": col("close") / lag("close").over(ticker_window),
                "days": datediff("date", lag("date").over(ticker_window)),
                "lasts": is_level_confirmed(-1, -1) & is_level_confirmed(0, 1),
            }
        )
        .filter(
            col("lasts")
            & (
                F.abs(log_return)
                >= greatest(DRIFT_ALLOWANCE * sqrt("days"), lit(min_log_jump))
            )
        )
        .withColumn("size", exp(F.abs(log_return)))
    )

    def is_within_tolerance(multiple: Column) -> Column:
        return F.abs(jump_size / multiple - 1) <= RATIO_TOLERANCE

    power_of_ten = F.pow(lit(10), F.round(log10(jump_size)))
    is_unit_error = (power_of_ten >= 100) & is_within_tolerance(power_of_ten)
    nearest_multiple = when(jump_size < 3, F.round(2 * jump_size) / 2).otherwise(
        F.round(jump_size)
    )
    multiple = when(is_unit_error, power_of_ten).otherwise(nearest_multiple)
    denominator = when(multiple % 1 == 0, 1).otherwise(2)
    numerator = whole_number(multiple * denominator)
    kind = (
        when(is_unit_error, UNIT_ERROR)
        .when(log_return < 0, SPLIT)
        .otherwise(REVERSE_SPLIT)
    )
    return jumps.filter(is_within_tolerance(multiple)).select(
        *BAR_KEY,
        when(log_return < 0, numerator).otherwise(denominator).alias("new_shares"),
        when(log_return < 0, denominator).otherwise(numerator).alias("old_shares"),
        ratio,
        kind.alias("kind"),
    )


def adjust_for_splits(prices: DataFrame, splits: DataFrame) -> DataFrame:
    """Back-adjust each bar to the current share basis; ``factor`` is the price multiplier applied.

    Suspected unit errors do not change the share count, so they are left for manual review.
    """
    latest_first_window = Window.partitionBy("ticker").orderBy(desc("date"))
    adjustment_periods = splits.filter(col("kind") != UNIT_ERROR).select(
        col("ticker").alias("split_ticker"),
        lead("date").over(latest_first_window).alias("since"),
        col("date").alias("until"),
        product(col("old_shares") / col("new_shares"))
        .over(latest_first_window)
        .alias("factor"),
    )
    bar_date, factor = col("date"), col("factor")
    in_period = (bar_date >= coalesce("since", bar_date)) & (bar_date < col("until"))
    return (
        prices.join(
            adjustment_periods,
            (col("ticker") == col("split_ticker")) & in_period,
            "left",
        )
        .fillna(1.0, "factor")
        .select(
            *BAR_KEY,
            *((col(name) * factor).alias(name) for name in PRICE_FIELDS),
            whole_number(rint(try_divide("volume", factor))).alias("volume"),
            factor,
        )
    )
