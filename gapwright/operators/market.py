"""Time series for analysis and backtests, based on point-in-time index membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    covar_pop,
    datediff,
    exp,
    lag,
    last,
    lit,
    log1p,
    max_by,
    min_by,
    trunc,
    try_divide,
    var_pop,
    when,
)

from gapwright.functions.numbers import is_price_jump
from gapwright.operators.calendar import Calendar
from gapwright.operators.gaps import filter_session_bars
from gapwright.operators.membership import build_membership_timeline
from gapwright.operators.spans import filter_within_spans
from gapwright.sources.scratch import materialize

BASE_LEVEL = 100
MIN_OBSERVATIONS = 60


def build_price_panel(
    spans: DataFrame, prices: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each member's latest positive close as of each session, with its date and age.

    Sessions and prices are unioned and forward-filled per ticker, which avoids an as-of join.
    """
    quotes = prices.filter(col("close") > 0).select(
        "ticker",
        "date",
        "close",
        col("date").alias("price_date"),
        lit(False).alias("wanted"),
    )
    sessions = build_membership_timeline(spans, calendar).withColumn(
        "wanted", lit(True)
    )
    fill_window = (
        Window.partitionBy("ticker")
        .orderBy("date", "wanted")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    forward_filled = {
        name: last(name, True).over(fill_window) for name in ("close", "price_date")
    }
    return (
        quotes.unionByName(sessions, allowMissingColumns=True)
        .withColumns(forward_filled)
        .filter("wanted")
        .select(
            "date",
            "ticker",
            *forward_filled,
            datediff("date", "price_date").alias("age_days"),
        )
    )


def compute_session_returns(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Compute returns between positive closes on consecutive sessions, never across a gap."""
    ticker_window = Window.partitionBy("ticker").orderBy("session_no")
    is_consecutive = lag("session_no").over(ticker_window) == col("session_no") - 1
    return (
        filter_session_bars(prices.filter(col("close") > 0), calendar)
        .select("date", "ticker", "session_no", "close")
        .withColumn(
            "previous_close", when(is_consecutive, lag("close").over(ticker_window))
        )
        .filter(col("previous_close").isNotNull())
        .withColumn("daily_return", col("close") / col("previous_close") - 1)
    )


def compute_member_returns(
    spans: DataFrame, prices: DataFrame, calendar: Calendar
) -> DataFrame:
    """Compute session returns for the tickers that were index members on each date."""
    return filter_within_spans(compute_session_returns(prices, calendar), spans)


def exclude_jumps(returns: DataFrame) -> DataFrame:
    """Filter out price jumps, since a single split or bad tick would dominate any average."""
    return returns.filter(~is_price_jump(col("close"), col("previous_close")))


def compute_equal_weight_index(returns: DataFrame, sessions: DataFrame) -> DataFrame:
    """Compute breadth, mean return and compounded index level per session, excluding jumps."""
    close = col("close")
    previous_close = col("previous_close")
    daily_stats = (
        exclude_jumps(returns)
        .groupBy("date")
        .agg(
            count("*").alias("tickers"),
            count_if(close > previous_close).alias("advancers"),
            count_if(close < previous_close).alias("decliners"),
            avg("daily_return").alias("mean_return"),
        )
    )
    # With one row per session, the broadcast and the unpartitioned window both stay small.
    cumulative_log_return = F.sum(log1p(coalesce("mean_return", lit(0.0)))).over(
        Window.orderBy("date")
    )
    return (
        sessions.select("date")
        .join(broadcast(daily_stats), "date", "left")
        .fillna(0, ["tickers", "advancers", "decliners"])
        .withColumn("level", BASE_LEVEL * exp(cumulative_log_return))
    )


def fit_market_model(
    returns: DataFrame, min_observations: int = MIN_OBSERVATIONS
) -> DataFrame:
    """Fit an OLS regression of each ticker's returns on the equal-weight index, excluding jumps."""
    observations = materialize(
        exclude_jumps(returns).select("ticker", "date", "daily_return")
    )
    index_returns = observations.groupBy("date").agg(
        avg("daily_return").alias("mean_return")
    )
    y, x = col("daily_return"), col("mean_return")
    beta = try_divide(covar_pop(y, x), var_pop(x))
    r_squared = try_divide(beta * covar_pop(y, x), var_pop(y))
    return (
        observations.join(broadcast(index_returns), "date")
        .groupBy("ticker")
        .agg(
            count("*").alias("observations"),
            (avg(y) - beta * avg(x)).alias("alpha"),
            beta.alias("beta"),
            when(F.min(y) < F.max(y), r_squared).alias("r_squared"),
            (F.min(x) < F.max(x)).alias("index_moved"),
        )
        .filter((col("observations") >= min_observations) & col("index_moved"))
        .drop("index_moved")
    )


def aggregate_monthly_bars(prices: DataFrame) -> DataFrame:
    """Aggregate daily bars to one per ticker and month, skipping days with a null open or close."""
    return (
        prices.dropna(subset=["open", "close"])
        .groupBy("ticker", trunc("date", "month").alias("month"))
        .agg(
            min_by("open", "date").alias("open"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            max_by("close", "date").alias("close"),
            F.sum(col("volume").cast("decimal(19, 0)"))
            .try_cast("bigint")
            .alias("volume"),
            count("*").alias("bars"),
        )
    )
