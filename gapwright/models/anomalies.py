"""Score price bars for anomalies using per-ticker robust z-scores."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    isnull,
    lag,
    least,
    lit,
    log1p,
    percentile_approx,
    row_number,
    signum,
    sqrt,
    struct,
    try_divide,
)

from gapwright.schemas import BAR_FIELDS, BAR_KEY
from gapwright.sources.scratch import materialize

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349
# Prior weight, in bars, for shrinking a ticker's spread toward the median spread across tickers.
_PRIOR_BARS = 20
# Each null field in a bar counts as this many standard deviations.
_MISSING_VALUE_DEVIATIONS = 6
# Keeps logarithms and ratios finite when a measure has zero variance.
_EPSILON = 1e-4


def score_bars(prices: DataFrame) -> DataFrame:
    """Return each clean bar's anomaly ``score``, most extreme measure and rank within its ticker.

    The score is the Euclidean norm of the bar's robust z-scores, measured from the ticker's
    medians. Medians and quartiles are used because the outliers being detected do not skew them.
    """
    measures = _build_measures()
    null_count = sum(isnull(name).cast("double") for name in BAR_FIELDS).alias("absent")
    measures_df = materialize(
        prices.select(
            *BAR_KEY,
            "close",
            null_count,
            *(value.alias(name) for name, value in measures.items()),
        )
    )
    z_scores = {name: _robust_z_score(name) for name in measures}
    z_scores["absent_values"] = col("absent") * _MISSING_VALUE_DEVIATIONS
    z_structs = (
        struct(col(name).alias("z"), lit(name).alias("measure")) for name in z_scores
    )
    rank_window = Window.partitionBy("ticker").orderBy(desc("score"), "date")
    return (
        measures_df.join(_compute_robust_stats(measures_df, list(measures)), "ticker")
        .withColumns(z_scores)
        .select(
            *BAR_KEY,
            "close",
            sqrt(sum(col(name) * col(name) for name in z_scores)).alias("score"),
            greatest(*z_structs).measure.alias("main_measure"),
        )
        .withColumn("rank_in_ticker", row_number().over(rank_window))
    )


def _robust_z_score(name: str) -> Column:
    abs_deviation = F.abs(col(name) - col(f"{name}_median"))
    return coalesce(abs_deviation / col(f"{name}_spread"), lit(0.0))


def _build_measures() -> dict[str, Column]:
    ticker_window = Window.partitionBy("ticker").orderBy("date")
    open_, close = col("open"), col("close")
    # Random walk volatility scales with the square root of time; a weekend counts as one step.
    steps = greatest(
        datediff("date", lag("date").over(ticker_window)) * 5 / 7 - 1, lit(1)
    )
    # Use the closer of the previous open and close, so a bad tick does not also flag the next bar.
    overnight_gap = least(
        *(
            F.abs(_relative_change(lag(price).over(ticker_window), open_))
            for price in (open_, close)
        )
    )
    return {
        "opening_gap": overnight_gap / sqrt(steps),
        "day_move": _relative_change(open_, close),
        "day_range": _signed_log(_relative_change(col("low"), col("high")) / _EPSILON),
        "turnover": _signed_log(col("volume")),
    }


def _signed_log(value: Column) -> Column:
    return signum(value) * log1p(F.abs(value.cast("double")))


def _relative_change(old: Column, new: Column) -> Column:
    """Approximate the log ratio for small changes, while allowing zero and negative prices."""
    return try_divide(new / 2 - old / 2, F.abs(new) / 4 + F.abs(old) / 4)


def _compute_robust_stats(
    measures_df: DataFrame, measure_names: list[str]
) -> DataFrame:
    """Compute ``<name>_median`` and ``<name>_spread`` per ticker for every measure."""

    def normalized_iqr(name: str) -> Column:
        return (col(name)[2] - col(name)[0]) / _NORMAL_IQR

    quartiles = materialize(
        measures_df.groupBy("ticker").agg(
            count("*").alias("bars"),
            *(
                percentile_approx(name, [0.25, 0.5, 0.75]).alias(name)
                for name in measure_names
            ),
        )
    )
    prior_spreads = quartiles.agg(
        struct(
            *(
                percentile_approx(normalized_iqr(name), 0.5).alias(name)
                for name in measure_names
            )
        )
    )
    weight = col("bars") / (col("bars") + _PRIOR_BARS)
    stat_cols = {}
    for name in measure_names:
        shrunk_spread = (
            weight * normalized_iqr(name) + (1 - weight) * col("typical")[name]
        )
        stat_cols[f"{name}_median"] = col(name)[1]
        stat_cols[f"{name}_spread"] = greatest(shrunk_spread, lit(_EPSILON))
    quartiles_with_prior = quartiles.withColumn("typical", prior_spreads.scalar())
    return quartiles_with_prior.withColumns(stat_cols).select("ticker", *stat_cols)
