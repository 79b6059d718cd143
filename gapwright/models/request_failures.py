"""Predict which download requests will fail."""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    explode,
    hour,
    lit,
    month,
    weekday,
    when,
    year,
)

from gapwright.functions.dates import start_of_day
from gapwright.operators.requests import NO_DATA, OK, parse_requests
from gapwright.operators.skew import disable_broadcast, salted_join
from gapwright.sources.scratch import materialize

# Sentinel for missing feature values; real values are never negative.
_UNKNOWN = -1.0
# Pseudo-count of requests that smooths each ticker's refusal rate toward a prior of zero.
_PRIOR_REQUESTS = 2


def score_requests(raw_requests: DataFrame, cutoff: dt.date) -> DataFrame:
    """Train on the finished requests before ``cutoff``, and score all requests from then on.

    Throttling depends on request size and time of day, while refusals depend on the tickers and the
    age of the date range. A random forest can separate these causes, and regressing on binary
    labels yields a probability. The trees use feature subsampling only, because bootstrapping would
    make the result depend on row order.
    """
    requests = parse_requests(raw_requests).withColumns(
        {
            "is_past": col("requested_at") < start_of_day(cutoff),
            "failed": col("outcome") != OK,
        }
    )
    requested_at = col("requested_at")
    features = {
        "size": array_size("tickers"),
        "hour": hour(requested_at),
        "weekday": weekday(requested_at),
        "days": col("days"),
        "age": F.abs(datediff(requested_at, "last_date")),
        "refusal_rate": col("refusal_rate"),
    }
    examples = materialize(
        requests.join(_compute_refusal_rates(requests), "request_id", "left").select(
            "request_id",
            "is_past",
            "failed",
            *(
                coalesce(value, lit(_UNKNOWN)).alias(name)
                for name, value in features.items()
            ),
        )
    )
    examples = VectorAssembler(
        inputCols=list(features), outputCol="features"
    ).transform(examples)
    training = examples.filter(col("is_past") & col("failed").isNotNull())
    scored = examples.filter(~col("is_past"))
    if training.isEmpty():
        scored = scored.withColumn("prediction", lit(0.5))
    else:
        forest = RandomForestRegressor(
            numTrees=40,
            maxDepth=5,
            minInstancesPerNode=10,
            featureSubsetStrategy="2",
            bootstrap=False,
            seed=0,
        )
        labelled = training.withColumn("label", col("failed").cast("double"))
        scored = forest.fit(labelled).transform(scored)
    return scored.select(
        "request_id", "failed", col("prediction").alias("failure_probability")
    )


def _compute_refusal_rates(requests: DataFrame) -> DataFrame:
    """Return the lowest historical refusal (``NO_DATA``) rate among each request's tickers.

    To prevent target leakage, rates for training requests use only earlier months, and rates for
    scored requests use only the training requests.
    """
    month_index = year("requested_at") * 12 + month("requested_at")
    request_tickers = requests.select(
        "request_id",
        explode("tickers").alias("ticker"),
        when(col("is_past"), month_index).otherwise(2**31 - 1).alias("period"),
        when(col("is_past"), col("outcome")).alias("outcome"),
    )
    history_window = (
        Window.partitionBy("ticker")
        .orderBy("period")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rate = F.sum("refused").over(history_window) / (
        F.sum("finished").over(history_window) + _PRIOR_REQUESTS
    )
    history = (
        request_tickers.groupBy("ticker", "period")
        .agg(
            count("outcome").alias("finished"),
            count_if(col("outcome") == NO_DATA).alias("refused"),
        )
        .select("ticker", "period", rate.alias("refusal_rate"))
    )
    return (
        salted_join(
            request_tickers,
            disable_broadcast(history),
            ["ticker", "period"],
            "inner",
            "request_id",
        )
        .groupBy("request_id")
        .agg(F.min("refusal_rate").alias("refusal_rate"))
    )
