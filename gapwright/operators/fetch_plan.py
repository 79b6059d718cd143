"""Build a prioritized list of download requests from missing date ranges."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    broadcast,
    ceil,
    col,
    collect_list,
    count,
    date_from_unix_date,
    desc,
    explode,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    unix_date,
)

from gapwright.operators import masks
from gapwright.operators.gaps import RANGE_COLUMNS
from gapwright.operators.skew import (
    Sequencer,
    fits_broadcast,
    disable_broadcast,
    scan_groups,
)
from gapwright.operators.vendor import latest_bars
from gapwright.schemas import BAR_KEY
from gapwright.sources.scratch import materialize

# Maximum number of tickers per vendor request.
BATCH_SIZE = 50
_PERIOD_DAYS = 90
_SHORTEST_MONTH_DAYS = 28


def group_shared_ranges(ranges: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Return the ticker count and batch count for each distinct missing range."""
    return ranges.groupBy(*RANGE_COLUMNS, "missing_count").agg(
        count("*").alias("ticker_count"), ceil(count("*") / batch_size).alias("batches")
    )


def plan_fetch_batches(ranges: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Group tickers with the same missing range into batches of at most ``batch_size``.

    ``batch_no`` starts at 0 within each range, in ticker order. ``priority`` ranks all batches from
    1, longest range first. After an outage the data is heavily skewed towards one range, so no step
    requires a whole range to fit in a single task.
    """
    if batch_size < 1:
        raise ValueError(f"batch_size must be at least 1, got {batch_size}")

    def split_into_batches(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        batch_no = floor((col("position") - 1) / batch_size).cast("int")
        return (
            sequencer(df, RANGE_COLUMNS, ["ticker"], carry=["ticker"])
            .groupBy(*RANGE_COLUMNS, batch_no.alias("batch_no"))
            .agg(sort_array(collect_list("ticker")).alias("tickers"))
        )

    ranges = materialize(ranges)
    return (
        scan_groups(ranges, RANGE_COLUMNS, split_into_batches)
        .join(_compute_batch_offsets(ranges, batch_size), RANGE_COLUMNS)
        .select(
            *RANGE_COLUMNS,
            "batch_no",
            "tickers",
            size("tickers").alias("ticker_count"),
            "missing_count",
            (col("ahead") + col("batch_no") + 1).alias("priority"),
        )
    )


def _compute_batch_offsets(ranges: DataFrame, batch_size: int) -> DataFrame:
    """Count the higher-priority batches for each distinct range, as the ``ahead`` column.

    The running total is computed across range lengths and then within each length, so that no
    window partition has more rows than there are sessions.
    """
    batch_count = col("batches")
    range_counts = group_shared_ranges(ranges, batch_size)
    length_offset = (
        F.sum(batch_count).over(Window.orderBy(desc("missing_count"))) - batch_count
    )
    length_offsets = (
        range_counts.groupBy("missing_count")
        .agg(F.sum(batch_count).alias("batches"))
        .select("missing_count", length_offset.alias("longer"))
    )
    length_window = Window.partitionBy("missing_count").orderBy("first_missing_date")
    batch_offset = col("longer") + F.sum(batch_count).over(length_window) - batch_count
    return range_counts.join(broadcast(length_offsets), "missing_count").select(
        *RANGE_COLUMNS, "missing_count", batch_offset.alias("ahead")
    )


def get_bars_for_batches(deliveries: DataFrame, batches: DataFrame) -> DataFrame:
    """Return the latest vendor bars requested by materialized ``batches``, with batch priority.

    A ticker's ranges are disjoint, so a bar matches at most one batch. The range join is bucketed
    by ticker and period, so each bar is compared only with the few ranges near its date. If the
    ranges are too large to broadcast, they are used to prefilter the deliveries, then exploded to
    one row per day and joined to the latest bars.
    """
    ranges = batches.select(
        *RANGE_COLUMNS, "priority", explode("tickers").alias("asked")
    )
    ranges = ranges.withColumn(
        "period", explode(sequence(*map(_period_bucket, RANGE_COLUMNS)))
    )
    in_range = col("date").between(col("first_missing_date"), col("last_missing_date"))
    join_condition = (
        (col("ticker") == col("asked"))
        & (_period_bucket("date") == col("period"))
        & in_range
    )
    if fits_broadcast(ranges):
        matched_bars = deliveries.join(broadcast(ranges), join_condition)
        return latest_bars(matched_bars, priority=F.min("priority"))
    ticker_ranges = batches.select(
        *RANGE_COLUMNS, "priority", explode("tickers").alias("ticker")
    )
    days = ticker_ranges.withColumn(
        "day_no", explode(sequence(*map(unix_date, RANGE_COLUMNS)))
    )
    days = days.select(
        "ticker", date_from_unix_date("day_no").alias("date"), "priority"
    )
    return latest_bars(prefilter_by_batches(deliveries, batches)).join(
        disable_broadcast(days), BAR_KEY
    )


def prefilter_by_batches(bars: DataFrame, batches: DataFrame) -> DataFrame:
    """Return a superset of the bars requested by materialized ``batches``, without shuffling them."""
    first_no, last_no = map(unix_date, RANGE_COLUMNS)
    spans = batches.select(
        explode("tickers").alias("ticker"),
        first_no.alias("first_no"),
        last_no.alias("last_no"),
    )
    candidates = masks.prefilter_by_mask(
        masks.encode_days(bars), masks.encode_spans(spans), col("mask")
    )
    return candidates.select(bars.columns)


def filter_to_batch_dates(bars: DataFrame, batches: DataFrame) -> DataFrame:
    """Filter ``bars`` to the overall date range of materialized ``batches``, allowing pushdown."""
    min_date, max_date = batches.agg(
        F.min("first_missing_date"), F.max("last_missing_date")
    ).first()
    return bars.filter(col("date").between(min_date, max_date))


def get_batch_month_dates(batches: DataFrame) -> DataFrame:
    """Return the endpoints of each batch's range and at least one ``date`` per month between."""
    first_no, last_no = map(unix_date, RANGE_COLUMNS)
    day_numbers = sequence(first_no, last_no, lit(_SHORTEST_MONTH_DAYS))
    days = batches.select(explode(array_append(day_numbers, last_no)).alias("day_no"))
    return days.select(date_from_unix_date("day_no").alias("date"))


def _period_bucket(day: str) -> Column:
    return floor(unix_date(day) / _PERIOD_DAYS)
