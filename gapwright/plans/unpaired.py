"""Output of the legacy job, which did not pair additions with removals, for migration checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.operators import unpaired
from gapwright.operators.gaps import order_by_gap_size
from gapwright.plans.data import MarketData


def timeline_as_written(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the legacy timeline: one row per session and event, including duplicates."""
    data = MarketData(spark, folder, lookback)
    return unpaired.build_unpaired_timeline(_spans(data), data.calendar)


def missing_price_ranges_as_written(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return missing ranges, longest first, preserving the legacy job's quirks."""
    data = MarketData(spark, folder, lookback)
    ranges = unpaired.find_unpaired_missing_ranges(
        _spans(data), data.raw("stock_prices"), data.calendar
    )
    return order_by_gap_size(ranges)


def timeline_semantics_diff(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Report duplicate, extra and missing sessions in the legacy timeline for each ticker."""
    data = MarketData(spark, folder, lookback)
    return unpaired.compare_timelines(data.spans, _spans(data))


def _spans(data: MarketData) -> DataFrame:
    companies = data.raw("index_companies")
    changes = data.raw("index_changes")
    return unpaired.build_unpaired_spans(companies, changes, data.calendar)
