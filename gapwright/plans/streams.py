"""Streaming jobs run against a replay of the archived input. Each returns its final table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from gapwright.jobs.refresh import read_stored_records
from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.plans.data import MarketData
from gapwright.schemas import BAR_FIELDS, BAR_KEY
from gapwright.sources.warehouse import Warehouse
from gapwright.streaming import audit, gap_monitor, pages, prices, requests
from gapwright.streaming.runner import replay_input


def stream_price_ingest(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Stream vendor bars into the price table, deduplicating by key."""
    target = MarketData(spark, folder).seeded_warehouse(warehouse)
    replay_input(folder, "vendor_bars", target, prices.ingest_prices)
    return target.prices.read().select(*BAR_KEY, *BAR_FIELDS, "bar_id")


def stream_latest_quotes(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Track each ticker's latest bar and change from the previous close as deliveries arrive."""
    target = Warehouse(spark, warehouse)
    replay_input(folder, "vendor_bars", target, prices.track_quotes)
    return prices.get_quote_table(target).read().drop("bars")


def stream_gap_monitor(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Count the missing sessions filled by incoming deliveries for each ticker."""
    data = MarketData(spark, folder, lookback)
    target = Warehouse(spark, warehouse)
    job = partial(gap_monitor.monitor_gaps, gaps=data.gaps, calendar=data.calendar)
    replay_input(folder, "vendor_bars", target, job)
    return gap_monitor.get_status_table(target, data.calendar).read()


def stream_page_refresh(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Refresh the member and change tables as page snapshots arrive."""
    target = Warehouse(spark, warehouse)
    replay_input(folder, "page_snapshots", target, pages.refresh_pages)
    return read_stored_records(target).drop("last_modified")


def stream_change_audit(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Maintain each ticker's audit result, updating it as backdated changes arrive."""
    target = Warehouse(spark, warehouse)
    replay_input(folder, "index_changes", target, audit.audit_changes)
    return audit.get_verdict_table(target).read()


def stream_request_rates(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Count download requests by hour and outcome as they are logged."""
    target = Warehouse(spark, warehouse)
    replay_input(folder, "fetch_requests", target, requests.count_requests)
    return requests.get_rate_table(target).read()
