"""Approximate queries based on sketches of the large tables and on fitted models."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.models import anomalies, imputation, reasons, request_failures, sectors
from gapwright.operators import profiles
from gapwright.operators.vendor import latest_bars
from gapwright.plans.data import MarketData
from gapwright.sources.warehouse import Warehouse


def approx_feed_cardinality(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the distinct ticker and bar counts in the vendor feed, per month and overall."""
    return profiles.estimate_feed_cardinality(
        MarketData(spark, folder).raw("vendor_bars")
    )


def approx_arrival_lag_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate vendor arrival lag quantiles, which indicate how long to poll for a missing day."""
    return profiles.estimate_arrival_lags(MarketData(spark, folder).deliveries)


def approx_frequent_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickers that account for at least 1% of vendor deliveries."""
    return profiles.find_frequent_tickers(MarketData(spark, folder).raw("vendor_bars"))


def approx_price_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile price and volume distributions per year to detect drift and unit errors."""
    return profiles.profile_prices(MarketData(spark, folder).prices)


def impute_missing_closes(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Impute and publish closes within gaps, and return them joined with the vendor's closes."""
    data = MarketData(spark, folder, lookback)
    estimates = imputation.estimate_closes(
        data.spans, data.prices, data.companies, data.calendar
    )
    published = Warehouse(spark, warehouse).publish("estimated_closes", estimates)
    return imputation.with_vendor_close(published, latest_bars(data.deliveries))


def request_failure_model(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    scored_days: int = 365,
) -> DataFrame:
    """Predict request failure probability for the last ``scored_days``, trained on earlier data."""
    cutoff = lookback.run_date - dt.timedelta(days=scored_days)
    return request_failures.score_requests(
        MarketData(spark, folder).raw("fetch_requests"), cutoff
    )


def former_member_sectors(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Infer the sector of each ticker absent from the member list, using return correlations."""
    data = MarketData(spark, folder, lookback)
    return sectors.infer_sectors(data.prices, data.companies, data.calendar)


def bar_anomaly_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score and rank every stored bar by how anomalous it is for its ticker."""
    return anomalies.score_bars(MarketData(spark, folder).prices)


def change_reason_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each index change from its reason text, e.g. as a takeover or a size review."""
    return reasons.classify_reasons(MarketData(spark, folder).raw("index_changes"))
