"""Trading calendar and point-in-time index membership queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.operators import lineage, membership
from gapwright.operators.calendar import summarize_sessions
from gapwright.plans.data import MarketData
from gapwright.sources.warehouse import Warehouse


def trading_calendar(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the numbered trading sessions in the lookback window."""
    return MarketData(spark, folder, lookback).sessions


def calendar_summary(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the count, mean, min, max and quartiles of the session dates as a sanity check."""
    return summarize_sessions(MarketData(spark, folder, lookback).holidays, lookback)


def changes_in_window(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return cleaned changes that affect membership in the window, including future-dated ones."""
    data = MarketData(spark, folder, lookback)
    return membership.filter_changes_in_window(data.changes, data.calendar)


def change_events(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Split the changes that affect the window into addition and removal events."""
    data = MarketData(spark, folder, lookback)
    return membership.build_change_events(data.changes, data.calendar)


def ticker_universe(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return tickers to track: current members and any added or removed since the window start."""
    data = MarketData(spark, folder, lookback)
    events = membership.build_change_events(data.dated_changes, data.calendar)
    return membership.build_ticker_universe(data.listed, events)


def membership_spells(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the index membership intervals for each ticker."""
    data = MarketData(spark, folder, lookback)
    return membership.build_membership_spells(
        data.listed, data.dated_changes, data.calendar
    )


def membership_timeline(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the index members for each session."""
    data = MarketData(spark, folder, lookback)
    return membership.build_membership_timeline(data.spans, data.calendar)


def month_end_members(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Publish month-end membership snapshots as a universe free of survivorship bias."""
    data = MarketData(spark, folder, lookback, warehouse)
    members = membership.month_end_members(
        data.spans, data.companies, data.changes, data.calendar
    )
    return Warehouse(spark, warehouse).publish("month_end_members", members)


def index_turnover(spark: SparkSession, folder: str) -> DataFrame:
    """Count additions, removals and re-additions per quarter across the full change log."""
    return membership.compute_index_turnover(MarketData(spark, folder).dated_changes)


def ticker_rename_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group the tickers each company has traded under by following renames transitively."""
    return lineage.build_rename_groups(MarketData(spark, folder).changes)


def renamed_price_history(spark: SparkSession, folder: str) -> DataFrame:
    """Combine each renamed company's bars into a single series under its latest ticker."""
    data = MarketData(spark, folder)
    return lineage.map_prices_to_latest_ticker(
        data.prices, lineage.build_ticker_periods(data.changes)
    )


def seat_succession_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Resolve each index replacement to the final ticker in its replacement chain."""
    return lineage.resolve_replacement_chains(MarketData(spark, folder).changes)
