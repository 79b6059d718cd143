"""Parse and analyze the download request log, including which date ranges to retry."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    explode_outer,
    floor,
    greatest,
    least,
    lit,
    max_by,
    sequence,
    struct,
    transform,
    unix_date,
    when,
)

from gapwright.functions.dates import hour_start, parse_iso_date
from gapwright.functions.text import normal_ticker
from gapwright.operators.calendar import (
    Calendar,
    get_weekday_holidays,
    is_weekend,
    count_sessions_between,
)
from gapwright.operators.cleaning import deduplicate_stored_bars
from gapwright.operators.skew import disable_broadcast, salted_join
from gapwright.operators.spans import merge_spans, build_session_spans

OK = "ok"
NO_DATA = "no_data"
RATE_LIMITED = "rate_limited"
ERROR = "error"

# Bucket size, in days, for the range join between requests and bars.
_BUCKET_DAYS = 32


def parse_requests(raw_requests: DataFrame) -> DataFrame:
    """Normalize and deduplicate ``tickers``, parse the dates (null if invalid) and add ``days``."""
    tickers = F.filter(transform("tickers", normal_ticker), lambda ticker: ticker != "")
    days = datediff("last_date", "first_date") + 1
    return raw_requests.withColumns(
        {
            "tickers": array_distinct(tickers),
            "first_date": parse_iso_date("first_date"),
            "last_date": parse_iso_date("last_date"),
        }
    ).withColumn("days", when(days < 0, 0).otherwise(days))


def explode_requested_ranges(raw_requests: DataFrame) -> DataFrame:
    """Parse the request log and explode it into one row per request and ticker."""
    return (
        parse_requests(raw_requests)
        .withColumn("ticker", explode_outer("tickers"))
        .filter(col("ticker").isNotNull())
        .select(
            "request_id",
            "ticker",
            "first_date",
            "last_date",
            "days",
            "outcome",
            "requested_at",
        )
    )


def filter_valid_ranges(requested_ranges: DataFrame) -> DataFrame:
    """Keep ranges that cover at least one day: both dates are non-null and in order."""
    return requested_ranges.filter(col("first_date") <= col("last_date"))


def build_requested_spans(requested_ranges: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert ranges to session spans, dropping those with no session in the calendar window."""
    start = col("first_date")
    stop = date_add("last_date", 1)
    return build_session_spans(
        filter_valid_ranges(requested_ranges), calendar, start, stop
    )


def get_date_bounds(raw_bars: DataFrame) -> tuple[int, int]:
    """Return the min and max date of a bar table as epoch days. Reads only the date column."""
    min_day, max_day = raw_bars.agg(
        unix_date(F.min("date")), unix_date(F.max("date"))
    ).first()
    return min_day or 0, max_day or 0


def join_requests_to_bars(
    requested_ranges: DataFrame, bars: DataFrame, date_bounds: tuple[int, int]
) -> DataFrame:
    """Join each requested range to the bars it covers. ``bars`` must have unique keys.

    Ranges are split into buckets of about a month and joined on the bucket, so each bar is compared
    only with nearby ranges. Buckets are clamped to the bars' ``date_bounds`` (see
    ``get_date_bounds``); otherwise a mistyped year would generate thousands of them.
    """
    first_day = greatest(unix_date("first_date"), lit(date_bounds[0]))
    last_day = least(unix_date("last_date"), lit(date_bounds[1]))
    bucketed_ranges = (
        filter_valid_ranges(requested_ranges)
        .filter(first_day <= last_day)
        .withColumn(
            "bucket", explode(sequence(_day_bucket(first_day), _day_bucket(last_day)))
        )
    )
    bars = disable_broadcast(bars.withColumn("bucket", _day_bucket(unix_date("date"))))
    return (
        salted_join(
            bucketed_ranges, bars, ["ticker", "bucket"], "inner", spread_by="request_id"
        )
        .filter(col("date").between(col("first_date"), col("last_date")))
        .drop("bucket")
    )


def _day_bucket(epoch_day: Column) -> Column:
    return floor(epoch_day / _BUCKET_DAYS)


def find_redundant_requests(
    requested_ranges: DataFrame, raw_prices: DataFrame, holidays: DataFrame
) -> DataFrame:
    """Find requests that covered sessions whose price was already stored at request time.

    Each request is evaluated over its full date range, however far back it goes.
    """
    weekday_holidays = get_weekday_holidays(holidays)
    priced_bars = (
        deduplicate_stored_bars(raw_prices.filter(~is_weekend(col("date"))))
        .filter(col("open").isNotNull())
        .join(broadcast(weekday_holidays), "date", "left_anti")
    )
    stored_counts = (
        join_requests_to_bars(
            requested_ranges, priced_bars, get_date_bounds(raw_prices)
        )
        .filter(col("created_at") < col("requested_at"))
        .groupBy("request_id")
        .agg(count("*").alias("bars_stored"))
    )
    session_count = count_sessions_between(
        col("first_date"), col("last_date"), col("closed")
    )
    return (
        requested_ranges.groupBy(
            "request_id", "requested_at", "first_date", "last_date"
        )
        .agg(count("*").alias("tickers"))
        .join(stored_counts, "request_id")
        .withColumn("closed", weekday_holidays.agg(collect_list("date")).scalar())
        .withColumn("bars_asked", col("tickers") * session_count)
        .select("request_id", "requested_at", "bars_asked", "bars_stored")
        .withColumn("redundancy", col("bars_stored") / col("bars_asked"))
    )


def find_repeated_failures(
    requested_ranges: DataFrame, min_failures: int = 2
) -> DataFrame:
    """Find ticker ranges that have failed at least ``min_failures`` times since their last success."""
    range_key = ["ticker", "first_date", "last_date"]
    attempts = requested_ranges.dropna(subset=range_key).withColumn(
        "attempt", struct("requested_at", "request_id")
    )
    is_success = col("outcome").eqNullSafe(OK)
    last_successes = (
        attempts.filter(is_success)
        .groupBy(range_key)
        .agg(F.max("attempt").alias("last_success"))
    )
    failures = disable_broadcast(attempts.filter(~is_success))
    return (
        salted_join(failures, last_successes, range_key, "left", spread_by="request_id")
        .filter(col("last_success").isNull() | (col("attempt") > col("last_success")))
        .groupBy(range_key)
        .agg(
            count("*").alias("failures"),
            F.min("requested_at").alias("first_failed_at"),
            F.max("requested_at").alias("last_failed_at"),
            max_by("outcome", "attempt").alias("last_outcome"),
        )
        .filter(col("failures") >= min_failures)
    )


def build_retry_ranges(requested_ranges: DataFrame) -> DataFrame:
    """Merge each ticker's rate-limited and errored requests into the fewest covering date ranges.

    Ranges are pre-aggregated by start date, which leaves at most one per ticker and day.
    """
    ranges_by_start = (
        filter_valid_ranges(requested_ranges)
        .filter(col("outcome").isin(RATE_LIMITED, ERROR))
        .groupBy("ticker", unix_date("first_date").alias("first_no"))
        .agg(
            F.max(unix_date("last_date")).alias("last_no"), count("*").alias("requests")
        )
    )
    return merge_spans(ranges_by_start, F.sum("requests").alias("requests")).select(
        "ticker",
        date_from_unix_date("first_no").alias("first_date"),
        date_from_unix_date("last_no").alias("last_date"),
        "requests",
    )


def compute_hourly_rates(raw_requests: DataFrame) -> DataFrame:
    """Count requests per clock hour by outcome. Supports both batch and streaming input."""
    outcome = col("outcome")
    tracked_outcomes = (OK, NO_DATA, RATE_LIMITED)
    return raw_requests.groupBy(
        hour_start(col("requested_at")).alias("hour_start")
    ).agg(
        count("*").alias("requests"),
        *(count_if(outcome == name).alias(name) for name in tracked_outcomes),
        count_if(outcome.isNull() | ~outcome.isin(*tracked_outcomes)).alias("other"),
        F.sum(coalesce(array_size("tickers"), lit(0))).alias("tickers_asked"),
    )
