"""Reshape wide downloads (one series per field and ticker) into one bar per ticker and date."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_position,
    col,
    first,
    get,
    max_by,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from gapwright.functions.numbers import finite, whole_number
from gapwright.functions.text import snake_case
from gapwright.operators.cleaning import with_normalized_ticker
from gapwright.schemas import BAR_FIELDS, BAR_KEY, PRICE_FIELDS

_PRICE_SERIES = [*PRICE_FIELDS, "adj_close"]


def stack_panels(panels: DataFrame) -> DataFrame:
    """Return one row per download, date and raw ticker, with nulls for missing values.

    Duplicate dates and series keep their last occurrence. Shuffling whole series instead of points
    distributes a large download by ticker and deduplicates downloads that were ingested twice.
    """

    def get_last_series(field: str) -> Column:
        return max_by("points", when(col("field") == field, col("series_no"))).alias(
            field
        )

    series = (
        panels.withColumn("dates", _nullify_earlier_duplicates(col("dates")))
        .select(
            "request_id",
            "fetched_at",
            "dates",
            posexplode("series").alias("series_no", "s"),
        )
        .select("request_id", "fetched_at", "dates", "series_no", "s.*")
        .withColumn("field", snake_case("field"))
        .filter(col("ticker").isNotNull())
    )
    by_ticker = series.groupBy("request_id", "fetched_at", "ticker").agg(
        first("dates").alias("dates"), *map(get_last_series, [*_PRICE_SERIES, "volume"])
    )
    return (
        by_ticker.select("*", posexplode("dates").alias("row", "date"))
        .filter(col("date").isNotNull())
        .select(
            "request_id",
            "date",
            "ticker",
            *(finite(get(name, "row")).alias(name) for name in _PRICE_SERIES),
            whole_number(get("volume", "row")).alias("volume"),
            "fetched_at",
        )
    )


def _nullify_earlier_duplicates(dates: Column) -> Column:
    def keep_if_last(day: Column, index: Column) -> Column:
        remaining_dates = F.slice(dates, index + 2, size(dates))
        return when(array_position(remaining_dates, day) == 0, day)

    has_duplicates = size(array_distinct(dates)) < size(dates)
    return when(has_duplicates, transform(dates, keep_if_last)).otherwise(dates)


def get_earliest_panel_bars(stacked_bars: DataFrame) -> DataFrame:
    """Return the earliest fetched bar with a non-null open for each normalized ticker and date."""
    earliest_bar = F.min(struct("fetched_at", "request_id", "spelling", *BAR_FIELDS))
    return (
        with_normalized_ticker(
            stacked_bars.withColumnRenamed("ticker", "spelling"), "spelling"
        )
        .filter(col("open").isNotNull())
        .groupBy(BAR_KEY)
        .agg(earliest_bar.alias("first"))
        .select(*BAR_KEY, *(f"first.{name}" for name in [*BAR_FIELDS, "request_id"]))
    )
