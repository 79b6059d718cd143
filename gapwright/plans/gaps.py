"""Queries that detect gaps in the stored prices and plan the backfill requests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_join, col

from gapwright.functions.dates import format_iso_date, start_of_day
from gapwright.jobs.gap_table import GapTable, diff_ranges
from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.operators import fetch_plan, gaps
from gapwright.plans.data import MarketData
from gapwright.sources.warehouse import Warehouse


def missing_price_ranges(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    min_length: int = gaps.MIN_GAP_LENGTH,
    warehouse: str | None = None,
) -> DataFrame:
    """Find ranges of consecutive sessions in which a member has no stored price, longest first."""
    data = MarketData(spark, folder, lookback, warehouse)
    return gaps.order_by_gap_size(
        gaps.missing_ranges(data.gaps, data.calendar, min_length)
    )


def missing_price_days(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Return each member session without a usable price, with the group ID of its gap."""
    data = MarketData(spark, folder, lookback, warehouse)
    return gaps.find_missing_days(data.gaps, data.calendar)


def lead_gaps(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Find gaps between each ticker's consecutive prices, regardless of index membership."""
    data = MarketData(spark, folder, lookback, warehouse)
    return gaps.find_gaps_between_prices(data.prices, data.calendar)


def cold_start_ranges(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Return the ranges an initial load would request: one per member, over all its sessions."""
    data = MarketData(spark, folder, lookback, warehouse)
    return gaps.build_full_history_ranges(data.spans, data.calendar)


def tickers_by_range(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Count the tickers that share each missing range and the requests needed to fetch it."""
    data = MarketData(spark, folder, lookback, warehouse)
    return fetch_plan.group_shared_ranges(gaps.missing_ranges(data.gaps, data.calendar))


def fetch_batches(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    batch_size: int = fetch_plan.BATCH_SIZE,
    warehouse: str | None = None,
) -> DataFrame:
    """Plan the batched download requests that cover the missing ranges, ranked by priority."""
    data = MarketData(spark, folder, lookback, warehouse)
    batches = fetch_plan.plan_fetch_batches(
        gaps.missing_ranges(data.gaps, data.calendar), batch_size
    )
    formatted_dates = {name: format_iso_date(name) for name in gaps.RANGE_COLUMNS}
    return batches.withColumns(
        {**formatted_dates, "tickers": array_join("tickers", ", ")}
    )


def incremental_gap_update(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
    since: dt.date | None = None,
) -> DataFrame:
    """Return the ranges closed, opened or kept by price rows created on or after ``since``.

    ``since`` defaults to the first day of the last month in the lookback window. Also updates the
    stored gap table.
    """
    data = MarketData(spark, folder, lookback)
    raw_prices = data.raw("stock_prices")
    cutoff = start_of_day(since or lookback.last_day.replace(day=1))
    created_at = col("created_at")
    gap_table = GapTable(Warehouse(spark, warehouse), data.spans, data.calendar)
    before = gap_table.rebuild(
        raw_prices.filter(created_at.isNull() | (created_at < cutoff))
    )
    return diff_ranges(
        before, gap_table.apply(raw_prices.filter(created_at >= cutoff), raw_prices)
    )
