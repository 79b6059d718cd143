"""Quick check of whether each ticker covers the start and end dates of the raw price table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, struct, when

# The coverage statuses, as they appear in the stored report.
MISSING_BOTH = "Missing start and end dates"
MISSING_START = "Missing start dates"
MISSING_END = "Missing end dates"
COMPLETE = "No missing dates"


def get_ticker_date_spans(raw_prices: DataFrame) -> DataFrame:
    """Return each ticker's first and last date, without normalizing tickers."""
    return raw_prices.groupBy("ticker").agg(
        F.min("date").alias("stock_start_date"), F.max("date").alias("stock_end_date")
    )


def get_overall_date_span(raw_prices: DataFrame) -> DataFrame:
    """Return a single row with the table's first and last date."""
    return raw_prices.agg(
        F.min("date").alias("start_date"), F.max("date").alias("end_date")
    )


def merge_ticker_spans(ticker_spans: DataFrame) -> DataFrame:
    """Derive the ``get_overall_date_span`` result from ticker spans, without rescanning prices."""
    return ticker_spans.agg(
        F.min("stock_start_date").alias("start_date"),
        F.max("stock_end_date").alias("end_date"),
    )


def classify_coverage(ticker_spans: DataFrame, overall_span: DataFrame) -> DataFrame:
    """Compare each ticker's date span with the overall span and assign a coverage status."""
    overall = overall_span.select(struct("start_date", "end_date")).scalar()
    starts_late = col("stock_start_date") > col("start_date")
    ends_early = col("stock_end_date") < col("end_date")
    status = (
        when(starts_late & ends_early, MISSING_BOTH)
        .when(starts_late, MISSING_START)
        .when(ends_early, MISSING_END)
        .otherwise(COMPLETE)
    )
    return (
        ticker_spans.withColumn("overall", overall)
        .select("ticker", "overall.*", "stock_start_date", "stock_end_date")
        .withColumn("missing_dates_status", status)
    )


def count_by_coverage_status(coverage: DataFrame) -> DataFrame:
    """Count the tickers with each coverage status."""
    return coverage.groupBy("missing_dates_status").count()
