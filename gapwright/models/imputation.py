"""Impute missing closes in gaps. Estimates are for analysis only and never written to prices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    exp,
    explode,
    lead,
    lit,
    log,
    sequence,
    when,
)

from gapwright.functions.numbers import is_price_jump, finite
from gapwright.models.factors import FactorModel, peer_mean
from gapwright.operators.calendar import Calendar
from gapwright.operators.spans import filter_within_spans
from gapwright.schemas import BAR_KEY
from gapwright.sources.scratch import materialize


def estimate_closes(
    spans: DataFrame, prices: DataFrame, companies: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the forward-filled ``carried_close`` and the ``estimated_close`` for missing bars.

    Covers each session inside a gap that falls within a membership span and has no price row.
    """
    prices = materialize(prices.select(*BAR_KEY, "close"))
    model = FactorModel.fit(prices, companies, calendar)
    session_no = col("session_no")
    estimate = finite(col("estimate"))
    interpolated_df = (
        _find_gap_bounds(prices, calendar)
        .join(model.profiles, "ticker", "left")
        .withColumn("session_no", explode(sequence(col("from_no") + 1, "to_no")))
        .join(broadcast(model.market), "session_no", "left")
        .join(model.sectors, ["sector", "session_no"], "left")
        .withColumn("estimate", _interpolate_close())
        .filter(session_no < col("to_no"))
        .withColumn("date", calendar.date_of(session_no))
    )
    invalid_close_df = prices.filter(~(col("close") > 0).eqNullSafe(True))
    return (
        filter_within_spans(interpolated_df, spans)
        .join(invalid_close_df, BAR_KEY, "left_anti")
        .select(
            *BAR_KEY,
            "carried_close",
            coalesce(when(estimate > 0, estimate), "carried_close").alias(
                "estimated_close"
            ),
        )
    )


def _interpolate_close() -> Column:
    """Interpolate the close, given one row per session in a gap plus the first session after it.

    The estimate starts at the close before the gap and follows the market and sector returns. The
    residual return needed to reach the close after the gap is spread evenly across it, as in a
    Brownian bridge. A jump, such as a stock split, is instead applied in full at the midpoint.
    """
    gap_window = Window.partitionBy("ticker", "from_no")
    expected_return = coalesce("beta", lit(1.0)) * peer_mean("market") + peer_mean(
        "peers"
    )
    cumulative_return = F.sum(expected_return).over(gap_window.orderBy("session_no"))
    residual = (
        log("to_close") - log("from_close") - F.sum(expected_return).over(gap_window)
    )
    progress = (col("session_no") - col("from_no")) / (col("to_no") - col("from_no"))
    weight = when(is_price_jump(exp(residual), lit(1.0)), F.round(progress)).otherwise(
        progress
    )
    return col("from_close") * exp(cumulative_return + weight * residual)


def _find_gap_bounds(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Return each pair of consecutive positive closes with at least one session between them.

    A bad tick at either bound would skew the whole gap, so the next close outward replaces it.
    """
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    close = col("close")
    prev_close, next_close, second_next_close = (
        lead(close, offset).over(ticker_window) for offset in (-1, 1, 2)
    )
    starts_on_spike = (
        is_price_jump(close, prev_close)
        & is_price_jump(close, next_close)
        & ~is_price_jump(prev_close, next_close)
    )
    ends_on_spike = (
        is_price_jump(next_close, close)
        & is_price_jump(next_close, second_next_close)
        & ~is_price_jump(close, second_next_close)
    )
    return (
        prices.filter(close > 0)
        .select(
            "ticker",
            close.alias("carried_close"),
            when(starts_on_spike, prev_close).otherwise(close).alias("from_close"),
            when(ends_on_spike, second_next_close)
            .otherwise(next_close)
            .alias("to_close"),
            calendar.sessions_through("date").alias("from_no"),
            lead(calendar.sessions_before("date") + 1)
            .over(ticker_window)
            .alias("to_no"),
        )
        .filter(col("to_no") > col("from_no") + 1)
    )


def with_vendor_close(estimates: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Left join positive vendor closes to the estimates as ground truth for evaluation."""
    vendor_closes = vendor_bars.filter(col("close") > 0).select(
        *BAR_KEY, col("close").alias("vendor_close")
    )
    return estimates.join(vendor_closes, BAR_KEY, "left").select(
        *BAR_KEY, "carried_close", "vendor_close", "estimated_close"
    )
