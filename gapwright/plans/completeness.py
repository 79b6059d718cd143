"""Completeness reports comparing stored prices with the expected price history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.operators import completeness, coverage
from gapwright.plans.data import MarketData
from gapwright.sources.scratch import materialize
from gapwright.sources.warehouse import Warehouse


def overall_date_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last dates in the price table."""
    return coverage.get_overall_date_span(MarketData(spark, folder).raw("stock_prices"))


def ticker_date_span(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first and last dates for each ticker in the price table."""
    return coverage.get_ticker_date_spans(MarketData(spark, folder).raw("stock_prices"))


def coverage_status(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Store as ``missing_dates_range`` whether each ticker reaches both ends of the price table.

    The two spans behind it stay available as the views ``overall_dates`` and ``stock_dates``.
    """
    raw_prices = MarketData(spark, folder, warehouse=warehouse).raw("stock_prices")
    ticker_spans = materialize(coverage.get_ticker_date_spans(raw_prices))
    overall_span = coverage.merge_ticker_spans(ticker_spans)
    overall_span.createOrReplaceTempView("overall_dates")
    ticker_spans.createOrReplaceTempView("stock_dates")
    status = coverage.classify_coverage(ticker_spans, overall_span)
    return Warehouse(spark, warehouse).publish_in_catalog("missing_dates_range", status)


def coverage_totals(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the coverage status table and count its tickers by status."""
    return coverage.count_by_coverage_status(coverage_status(spark, folder, warehouse))


def ticker_completeness(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Report each member's expected and missing sessions, gap count and longest gap."""
    data = MarketData(spark, folder, lookback, warehouse)
    return completeness.summarize_by_ticker(data.spans, data.gaps, data.calendar)


def session_completeness(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Count the members and the members with a missing price for each session."""
    data = MarketData(spark, folder, lookback, warehouse)
    return completeness.summarize_by_session(data.gaps, data.sessions)


def price_outages(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Find periods in which most members are missing a price, such as after a failed load."""
    return completeness.find_outages(
        session_completeness(spark, folder, lookback, warehouse)
    )


def sector_month_completeness(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Report completeness by sector and month, with sector subtotals and a grand total."""
    data = MarketData(spark, folder, lookback, warehouse)
    return completeness.summarize_by_sector_and_month(
        data.gaps, data.companies, data.sessions
    )


def lookback_completeness(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Report the backfill size for several lookback settings.

    A window shorter than the longest setting is widened to match, so every row covers its full
    period.
    """
    max_lookback = Lookback(
        lookback.run_date, max(lookback.months, *completeness.LOOKBACK_MONTHS)
    )
    data = MarketData(spark, folder, max_lookback, warehouse)
    return completeness.summarize_by_lookback(data.gaps, data.calendar)


def gap_causes(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Classify each ticker's missing sessions by cause.

    The causes are ``blocked``, ``fillable``, ``vendor_has_none``, ``asked`` and ``never_asked``.
    """
    data = MarketData(spark, folder, lookback, warehouse)
    return completeness.classify_gap_causes(
        data.gaps, data.deliveries, data.requested, data.calendar
    )


def gaps_under_other_spellings(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Find gaps that remain unfilled only because the vendor spells the ticker differently."""
    data = MarketData(spark, folder, lookback, warehouse)
    return completeness.find_fillable_by_ticker_variant(
        data.gaps, data.deliveries, data.calendar
    )


def unexpected_prices(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Summarize stored bars that fall outside the membership timeline, by ticker and reason."""
    data = MarketData(spark, folder, lookback, warehouse)
    return completeness.find_unexpected_prices(data.bars, data.spans, data.calendar)
