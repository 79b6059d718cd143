"""Infer the sector of tickers that are no longer on the member list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    covar_pop,
    desc,
    exp,
    greatest,
    least,
    lit,
    log1p,
    row_number,
    stddev_pop,
    try_divide,
)

from gapwright.models.factors import FactorModel, peer_mean
from gapwright.operators.calendar import Calendar

MIN_SHARED_SESSIONS = 5


def infer_sectors(
    prices: DataFrame,
    companies: DataFrame,
    calendar: Calendar,
    min_returns: int = MIN_SHARED_SESSIONS,
) -> DataFrame:
    """Infer the most likely sector of each ticker that has prices but is not on the member list.

    Selects the sector whose listed companies best correlate with the ticker after removing the
    market return from both. ``confidence`` is that sector's likelihood normalized over all sectors,
    so it is low when the history is short or several sectors score similarly. A ticker with fewer
    than ``min_returns`` overlapping returns for every sector is kept with a null sector.
    """
    model = FactorModel.fit(prices, companies, calendar)
    residual = col("residual")
    peer_residual = peer_mean("peers")
    correlation = try_divide(
        covar_pop(residual, peer_residual),
        stddev_pop(residual) * stddev_pop(peer_residual),
    )
    clipped_corr = least(greatest("correlation", lit(0.0)), lit(0.999))
    log_likelihood = -col("observations") / 2 * log1p(-clipped_corr * clipped_corr)
    ticker_window = Window.partitionBy("ticker")
    rank_window = ticker_window.orderBy(desc("evidence"), desc("correlation"), "sector")
    best_matches = (
        model.residuals.filter(col("sector").isNull())
        .drop("sector")
        .join(model.sectors, "session_no")
        .groupBy("ticker", "sector")
        .agg(correlation.alias("correlation"), count("*").alias("observations"))
        .filter(col("correlation").isNotNull() & (col("observations") >= min_returns))
        .withColumn("evidence", log_likelihood)
        .withColumn(
            "odds", exp(col("evidence") - F.max("evidence").over(ticker_window))
        )
        .withColumns(
            {
                "confidence": col("odds") / F.sum("odds").over(ticker_window),
                "place": row_number().over(rank_window),
            }
        )
        .filter(col("place") == 1)
        .select("ticker", "sector", "confidence", "correlation", "observations")
    )
    unlisted = prices.select("ticker").distinct().join(companies, "ticker", "left_anti")
    return unlisted.join(best_matches, "ticker", "left").fillna(0, "observations")
