"""Decompose daily returns into market, sector and idiosyncratic components.

Each ticker is compared with a leave-one-out mean of its peers. In a small sector, a mean that
included the ticker would mostly measure it against its own noise.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, lit, log1p, struct

from gapwright.operators.calendar import Calendar
from gapwright.operators.cleaning import get_company_attribute
from gapwright.operators.market import exclude_jumps, compute_session_returns
from gapwright.sources.scratch import materialize

# A mean over few tickers is noisy, so shrink it by adding this many zero-return pseudo-observations.
_PEER_PRIOR_COUNT = 2
# Beta is shrunk toward a prior of 1, weighted as about twenty sessions of 1% market moves.
_BETA_PRIOR_WEIGHT = 20 * 0.01**2


def peer_mean(totals_col: str, own: Column | None = None) -> Column:
    """Return the shrunk mean from a ``sum``/``count`` struct, excluding ``own`` where non-null."""
    total = col(f"{totals_col}.sum")
    count = col(f"{totals_col}.count")
    if own is not None:
        total = total - coalesce(own, lit(0.0))
        count = count - own.isNotNull().cast("int")
    return coalesce(total / (count + _PEER_PRIOR_COUNT), lit(0.0))


def _sum_and_count(col_name: str) -> Column:
    return struct(F.sum(col_name).alias("sum"), F.count(col_name).alias("count"))


@dataclass(frozen=True)
class FactorModel:
    """A fitted model of ``log return = beta * market + sector + noise``.

    Attributes:
        market: ``(session_no, market)``, the sum and count of log returns; one row per session.
        profiles: ``(ticker, beta, sector)``, where the sector is null if none is listed.
        residuals: ``(ticker, session_no, sector, residual)``, log returns net of the market factor.
        sectors: ``(sector, session_no, peers)``, the sum and count of each sector's residuals.
    """

    market: DataFrame
    profiles: DataFrame
    residuals: DataFrame
    sectors: DataFrame

    @classmethod
    def fit(
        cls, prices: DataFrame, companies: DataFrame, calendar: Calendar
    ) -> FactorModel:
        log_return = col("move")
        returns_df = materialize(
            exclude_jumps(compute_session_returns(prices, calendar)).select(
                "ticker", "session_no", log1p("daily_return").alias("move")
            )
        )
        market = materialize(
            returns_df.groupBy("session_no").agg(_sum_and_count("move").alias("market"))
        )
        market_return = peer_mean("market", own=log_return)
        returns_with_market = returns_df.join(broadcast(market), "session_no")
        beta = (F.sum(log_return * market_return) + _BETA_PRIOR_WEIGHT) / (
            F.sum(market_return**2) + _BETA_PRIOR_WEIGHT
        )
        profiles = materialize(
            returns_with_market.groupBy("ticker")
            .agg(beta.alias("beta"))
            .join(get_company_attribute(companies, "sector"), "ticker", "left")
        )
        residuals = returns_with_market.join(profiles, "ticker").select(
            "ticker",
            "session_no",
            "sector",
            (log_return - col("beta") * market_return).alias("residual"),
        )
        sectors = materialize(
            residuals.filter(col("sector").isNotNull())
            .groupBy("sector", "session_no")
            .agg(_sum_and_count("residual").alias("peers"))
        )
        return cls(market, profiles, residuals, sectors)
