"""Detect sessions on which an index member has no usable price."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    datediff,
    desc,
    lag,
    lead,
    lit,
)

from gapwright.operators import masks, skew
from gapwright.operators.calendar import Calendar
from gapwright.operators.spans import span_length
from gapwright.schemas import BAR_KEY
from gapwright.session import get_task_slots

RANGE_COLUMNS = ["first_missing_date", "last_missing_date"]

# Gaps shorter than this many sessions are not reported by default.
MIN_GAP_LENGTH = 2


def filter_session_bars(bars: DataFrame, calendar: Calendar) -> DataFrame:
    """Keep bars dated on a trading session and add ``session_no``, ``block`` and ``mask``.

    The lookback window is also applied as a plain filter so the scan can skip files outside it.
    """
    bars_in_window = bars.filter(calendar.lookback.contains(col("date")))
    return masks.encode_sessions(bars_in_window, calendar.session_no("date"))


def build_price_layers(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Encode cleaned prices as ``priced`` and ``empty`` layers; a bar with a null open is empty."""
    has_open = col("open").isNotNull()
    return masks.assign_layers(
        filter_session_bars(prices, calendar), priced=has_open, empty=~has_open
    )


def build_gap_map(spans: DataFrame, prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Compare the sessions in ``spans`` with cleaned prices to build the input to all gap reports.

    Returns one row per ticker and block with three bitmasks: the ``expected`` sessions, the subset
    that is ``missing``, and the missing sessions ``blocked`` by an empty bar with the same key.
    """
    expected = col("expected")
    return (
        masks.merge_layers(
            masks.assign_layers(masks.encode_spans(spans), "expected"),
            build_price_layers(prices, calendar),
        )
        .filter(expected != 0)
        .select(
            *masks.BLOCK_KEY,
            expected,
            masks.subtract_mask(expected, col("priced")).alias("missing"),
            expected.bitwiseAND(col("empty")).alias("blocked"),
        )
    )


def find_remaining_gaps(
    gaps: DataFrame, prices: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return a gap map's ``missing`` masks, excluding the sessions filled by cleaned ``prices``."""
    merged = masks.merge_layers(
        gaps.select(*masks.BLOCK_KEY, "missing"), build_price_layers(prices, calendar)
    )
    missing = masks.subtract_mask(col("missing"), col("priced"))
    return merged.select(*masks.BLOCK_KEY, missing.alias("missing"))


def restrict_to_spans(gaps: DataFrame, spans: DataFrame) -> DataFrame:
    """Restrict a gap map's missing sessions to ``spans``, which must be a subset of its gaps."""
    blocked = gaps.filter(col("blocked") != 0).select(*masks.BLOCK_KEY, "blocked")
    restricted = masks.merge_layers(
        masks.assign_layers(masks.encode_spans(spans), "missing"), blocked
    )
    return restricted.filter(col("missing") != 0)


def find_missing_spans(gaps: DataFrame, min_length: int = 1) -> DataFrame:
    """Return the spans of at least ``min_length`` consecutive missing sessions in a gap map."""
    return masks.decode_spans(gaps, col("missing")).filter(span_length() >= min_length)


def missing_ranges(
    gaps: DataFrame, calendar: Calendar, min_length: int = MIN_GAP_LENGTH
) -> DataFrame:
    """Return each gap's ticker, date range and length. Non-trading days do not split a gap."""
    return find_missing_spans(gaps, min_length).select(
        "ticker",
        calendar.date_of(col("first_no")).alias("first_missing_date"),
        calendar.date_of(col("last_no")).alias("last_missing_date"),
        span_length().alias("missing_count"),
    )


def order_by_gap_size(ranges: DataFrame) -> DataFrame:
    """Sort ranges longest first, so that an interrupted backfill has filled the largest gaps."""
    return ranges.orderBy(desc("missing_count"), "ticker", "first_missing_date")


def find_missing_sessions(gaps: DataFrame, calendar: Calendar) -> DataFrame:
    """Return ``(ticker, date, session_no, has_row)`` for every missing session in a gap map."""
    session_no = col("session_no")
    return masks.decode_sessions(gaps, col("missing")).select(
        "ticker",
        calendar.date_of(session_no).alias("date"),
        session_no,
        masks.contains_session("blocked", session_no).alias("has_row"),
    )


def find_missing_days(gaps: DataFrame, calendar: Calendar) -> DataFrame:
    """Return missing sessions with the days since the ticker's previous one and a gap group ID."""
    partitioned_gaps = gaps.filter(col("missing") != 0).repartition(
        get_task_slots(gaps.sparkSession), "ticker"
    )
    ticker_window = Window.partitionBy("ticker").orderBy("session_no")
    return (
        find_missing_sessions(partitioned_gaps, calendar)
        .withColumns(
            {
                "date_diff": datediff("date", lag("date").over(ticker_window)),
                "detached": col("session_no")
                > lag("session_no").over(ticker_window) + 1,
            }
        )
        .withColumn(
            "group_id", (count_if("detached").over(ticker_window) + 1).cast("int")
        )
        .drop("session_no", "detached")
    )


def deduplicate_masked_bars(
    bars: DataFrame,
    deduplicate: Callable[[DataFrame], DataFrame],
    blocks: DataFrame,
    mask: Column,
    calendar: Calendar,
) -> DataFrame:
    """Reduce ``bars`` to one row per key with ``deduplicate``, for the sessions in ``mask`` only.

    Only the date ranges covered by the masks are read. ``blocks`` should be materialized. If it is
    small, it is broadcast to filter the bars during the scan, so very little is shuffled. Otherwise
    the bars are prefiltered and then deduplicated, which handles hot keys, and the join reuses that
    shuffle.
    """
    blocks = blocks.filter(mask != 0)
    block_count, date_filter = _extent(blocks, mask, calendar)
    bars = bars.filter(date_filter)
    if block_count <= skew.MAX_BROADCAST_ROWS:
        target_masks = broadcast(blocks.select(*masks.BLOCK_KEY, mask.alias("wanted")))
        candidates = filter_session_bars(bars, calendar).join(
            target_masks, masks.BLOCK_KEY
        )
        matched_bars = candidates.filter(
            masks.contains_session("wanted", col("session_no"))
        )
        return deduplicate(matched_bars.select(bars.columns))
    session_date = calendar.date_of(col("session_no")).alias("date")
    sessions = masks.decode_sessions(blocks, mask).select("ticker", session_date)
    prefiltered = masks.prefilter_by_mask(
        filter_session_bars(bars, calendar), blocks, mask
    )
    return deduplicate(prefiltered.select(bars.columns)).join(
        skew.disable_broadcast(sessions), BAR_KEY
    )


def _extent(blocks: DataFrame, mask: Column, calendar: Calendar) -> tuple[int, Column]:
    """Return the row count of ``blocks`` and a pushdown filter on ``date`` that covers the masks.

    The filter has one date range per calendar block, so that an old gap that is never filled does
    not force every later run to scan all the years since.
    """
    bounds = F.min(masks.first_session(mask)), F.max(masks.last_session(mask))
    block_stats = blocks.groupBy("block").agg(count("*"), *bounds).collect()
    total_rows, date_filter = 0, lit(False)
    for _, row_count, first_no, last_no in sorted(block_stats):
        total_rows += row_count
        if dates := calendar.dates[first_no - 1 : last_no]:
            date_filter |= col("date").between(dates[0], dates[-1])
    return total_rows, date_filter


def build_full_history_ranges(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Return one range per ticker, from its first to its last session, for an initial load."""
    return spans.groupBy("ticker").agg(
        calendar.date_of(F.min("first_no")).alias("first_missing_date"),
        calendar.date_of(F.max("last_no")).alias("last_missing_date"),
    )


def find_gaps_between_prices(prices: DataFrame, calendar: Calendar) -> DataFrame:
    """Return the priced sessions before and after each price gap, regardless of membership."""
    priced_spans = masks.decode_spans(
        masks.merge_layers(build_price_layers(prices, calendar)), col("priced")
    )
    next_span_start = lead("first_no").over(
        Window.partitionBy("ticker").orderBy("first_no")
    )
    return (
        priced_spans.withColumn("next_no", next_span_start)
        .filter(col("next_no").isNotNull())
        .select(
            "ticker",
            calendar.date_of(col("last_no")).alias("date"),
            calendar.date_of(col("next_no")).alias("next_date"),
            (col("next_no") - col("last_no") - 1).cast("bigint").alias("missing_count"),
        )
    )
