"""Time series derived from the stored prices, and price data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode

from gapwright.jobs.quarantine import split_valid_bars
from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.operators import backtest, market, quality, splits
from gapwright.plans.data import MarketData
from gapwright.schemas import BAR_KEY
from gapwright.sources.scratch import materialize
from gapwright.sources.warehouse import Warehouse


def price_bar_validation(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Validate the stored bars, quarantine invalid ones, and return one row per rule violation."""
    data = MarketData(spark, folder)
    target = Warehouse(spark, warehouse)
    _, invalid_bars = split_valid_bars(target, data.raw("stock_prices"), data.holidays)
    return invalid_bars.select("id", explode("rules").alias("rule"))


def price_jump_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Detect jumps in closing prices, distinguishing one-day bad ticks from level shifts."""
    return quality.detect_price_jumps(MarketData(spark, folder).prices)


def detected_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Detect likely stock splits from level shifts in closing prices and estimate their ratios."""
    return splits.detect_splits(MarketData(spark, folder).prices)


def split_adjusted_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Back-adjust the cleaned bars to the current share basis so splits don't distort returns."""
    prices = MarketData(spark, folder).prices
    return splits.adjust_for_splits(prices, materialize(splits.detect_splits(prices)))


def stale_price_runs(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Detect runs of consecutive sessions with an unchanged close, which can mask missing data."""
    data = MarketData(spark, folder, lookback)
    return quality.detect_stale_runs(data.prices, data.calendar)


def monthly_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate daily bars into monthly bars, including the daily bar count for each month."""
    return market.aggregate_monthly_bars(MarketData(spark, folder).prices)


def member_price_panel(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish each member's close for every session, forward-filling gaps."""
    data = MarketData(spark, folder, lookback, warehouse)
    panel = market.build_price_panel(data.spans, data.prices, data.calendar)
    return Warehouse(spark, warehouse).publish("member_price_panel", panel)


def member_daily_returns(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute daily returns for each session's members, excluding returns that span a gap."""
    return _get_member_returns(MarketData(spark, folder, lookback)).drop("session_no")


def equal_weight_index(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Compute the equal-weight index level and market breadth from each session's members."""
    data = MarketData(spark, folder, lookback)
    return market.compute_equal_weight_index(_get_member_returns(data), data.sessions)


def ticker_market_model(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Estimate each member's alpha, beta and R-squared against the equal-weight index."""
    return market.fit_market_model(
        _get_member_returns(MarketData(spark, folder, lookback))
    )


def member_backtest(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Return moving-average crossover trades for point-in-time members at split-adjusted closes."""
    data = MarketData(spark, folder, lookback, warehouse)
    prices = materialize(data.prices)
    adjusted = splits.adjust_for_splits(
        prices, materialize(splits.detect_splits(prices))
    )
    spikes = materialize(
        quality.detect_price_jumps(prices).filter(col("kind") == "spike")
    )
    closes = adjusted.join(spikes, BAR_KEY, "left_anti")
    signals = backtest.compute_crossover_signals(closes, data.calendar)
    return backtest.generate_trades(signals, data.spans, data.calendar)


def _get_member_returns(data: MarketData) -> DataFrame:
    return market.compute_member_returns(data.spans, data.prices, data.calendar)
