"""Approximate profiling of large tables using bounded-size sketches."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    struct,
    trunc,
    xxhash64,
    year,
)

from gapwright.functions.dates import format_iso_month, seconds_since
from gapwright.operators.cleaning import normalize_bars, with_normalized_ticker
from gapwright.schemas import BAR_FIELDS, BAR_KEY

# 2^14 HyperLogLog registers give a standard error of 0.8%.
_REGISTER_BITS = 14
# The relative rank error of an approximate quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
# Sketch counters per candidate ticker. Keeps the count error below 4% of the threshold.
_COUNTERS_PER_CANDIDATE = 100


def estimate_feed_cardinality(raw_bars: DataFrame) -> DataFrame:
    """Count rows and approximate distinct tickers and bars, per delivery month and for ``all``.

    The total is the union of the monthly sketches, so the feed is read once.
    """
    monthly_sketches = (
        normalize_bars(raw_bars)
        .groupBy(trunc(col("fetched_at").cast("date"), "month").alias("month"))
        .agg(
            count("*").alias("rows"),
            hll_sketch_agg(xxhash64("ticker"), _REGISTER_BITS).alias("tickers"),
            hll_sketch_agg(xxhash64(*BAR_KEY), _REGISTER_BITS).alias("bars"),
        )
    )
    totals = monthly_sketches.rollup("month").agg(
        F.sum("rows").alias("row_count"),
        hll_sketch_estimate(hll_union_agg("tickers")).alias("approx_tickers"),
        hll_sketch_estimate(hll_union_agg("bars")).alias("approx_bars"),
    )
    period = coalesce(format_iso_month("month"), lit("all"))
    return totals.select(
        period.alias("period"), "row_count", "approx_tickers", "approx_bars"
    )


def estimate_arrival_lags(deliveries: DataFrame) -> DataFrame:
    """Estimate monthly percentiles of seconds from the start of a bar's day to its first delivery."""
    percentiles = (50, 90, 99)
    quantiles = percentile_approx(
        "lag", [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        deliveries.groupBy(BAR_KEY)
        .agg(seconds_since(col("date"), F.min("fetched_at")).alias("lag"))
        .groupBy(trunc("date", "month").alias("month"))
        .agg(
            count("*").alias("bars"),
            *(quantiles[i].alias(f"p{p}_seconds") for i, p in enumerate(percentiles)),
            F.max("lag").alias("max_seconds"),
        )
        .withColumn("month", format_iso_month("month"))
    )


def find_frequent_tickers(raw_bars: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Find tickers with roughly ``min_share`` or more of the rows, without shuffling by ticker.

    The threshold is 10% below ``min_share``, so that sketch error cannot cause false negatives.
    """
    threshold = 0.9 * min_share
    max_candidates = math.ceil(1 / threshold)
    num_counters = max_candidates * _COUNTERS_PER_CANDIDATE
    top_k = call_function(
        "approx_top_k", col("ticker"), lit(max_candidates), lit(num_counters)
    )
    return (
        with_normalized_ticker(raw_bars)
        .agg(top_k.alias("top"), count("*").alias("total_rows"))
        .select(inline("top").alias("ticker", "approx_rows"), "total_rows")
        .filter(col("approx_rows") >= threshold * col("total_rows"))
    )


def profile_prices(prices: DataFrame) -> DataFrame:
    """Compute counts, min, max, mean and approximate quartiles of each bar field, per year."""

    def build_field_stats(field: str) -> Column:
        value = col(field).cast("double")
        quartiles = percentile_approx(value, [0.25, 0.5, 0.75], _QUANTILE_ACCURACY)
        return struct(
            lit(field).alias("field"),
            count(value).alias("value_count"),
            count_if(value.isNull()).alias("null_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            avg(value).alias("mean_value"),
            *(quartiles[i].alias(name) for i, name in enumerate(("p25", "p50", "p75"))),
        )

    return (
        prices.groupBy(year("date").alias("year"))
        .agg(array(*map(build_field_stats, BAR_FIELDS)).alias("fields"))
        .select("year", inline("fields"))
    )
