"""Query plans for vendor deliveries and the fetch request log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwright.operators import panels, requests, vendor
from gapwright.plans.data import MarketData
from gapwright.schemas import BAR_FIELDS, BAR_KEY


def latest_vendor_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest vendor bar and the delivery count for each ticker and date."""
    return vendor.get_latest_bars_with_counts(MarketData(spark, folder).deliveries)


def vendor_revision_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return every version of each revised bar, for point-in-time lookups."""
    return vendor.build_revision_history(MarketData(spark, folder).deliveries)


def vendor_store_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored prices against the latest vendor bars, per ticker and year."""
    data = MarketData(spark, folder)
    return vendor.reconcile_prices(data.prices, vendor.latest_bars(data.deliveries))


def bars_wide_to_long(spark: SparkSession, folder: str) -> DataFrame:
    """Unpivot the wide-format downloads to one row per download, date and ticker."""
    return panels.stack_panels(MarketData(spark, folder).raw("vendor_panels")).drop(
        "fetched_at"
    )


def combined_downloads(spark: SparkSession, folder: str) -> DataFrame:
    """Combine all wide-format downloads, keeping the earliest bar for each ticker and date."""
    stacked_df = panels.stack_panels(MarketData(spark, folder).raw("vendor_panels"))
    return panels.get_earliest_panel_bars(stacked_df)


def requested_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Return the request log as one typed date range per request and ticker."""
    return MarketData(spark, folder).requested


def fetch_bars(spark: SparkSession, folder: str) -> DataFrame:
    """Join each logged request to the latest vendor bars in its date range."""
    data = MarketData(spark, folder)
    bounds = requests.get_date_bounds(data.raw("vendor_bars"))
    joined_df = requests.join_requests_to_bars(
        data.requested, vendor.latest_bars(data.deliveries), bounds
    )
    return joined_df.select("request_id", *BAR_KEY, *BAR_FIELDS)


def redundant_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the requests that used vendor quota on bars that were already stored."""
    data = MarketData(spark, folder)
    return requests.find_redundant_requests(
        data.requested, data.raw("stock_prices"), data.holidays
    )


def repeated_failed_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ticker date ranges whose requests keep failing."""
    return requests.find_repeated_failures(MarketData(spark, folder).requested)


def merge_retry_ranges(spark: SparkSession, folder: str) -> DataFrame:
    """Merge each ticker's rate-limited and errored requests into the fewest ranges to retry."""
    return requests.build_retry_ranges(MarketData(spark, folder).requested)
