"""Backfill gaps in the price table from vendor deliveries and log the unfilled ranges."""

from __future__ import annotations

import datetime as dt
import logging
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gapwright.functions.dates import format_iso_date, start_of_day
from gapwright.jobs.loads import append_new_bars, add_load_metadata
from gapwright.lookback import Lookback
from gapwright.operators import gaps, masks, vendor
from gapwright.operators.calendar import Calendar
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.table import Table
from gapwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

MAX_POLLS = 6
_UNFILLED_SCHEMA = "run_date string, ticker string, start_date string, end_date string"


def get_unfilled_log(warehouse: Warehouse, lookback: Lookback) -> Table:
    """Return the JSON log table of unfilled ranges for one run date."""
    return warehouse.table(
        f"unfilled/{lookback.label}", _UNFILLED_SCHEMA, file_format="json"
    )


def log_unfilled(warehouse: Warehouse, ranges: DataFrame, lookback: Lookback) -> None:
    """Overwrite this run date's log with ``ranges``, leaving other run dates unchanged."""
    log_table = get_unfilled_log(warehouse, lookback)
    log_table.replace(
        ranges.select(
            lit(lookback.label).alias("run_date"),
            "ticker",
            format_iso_date("first_missing_date").alias("start_date"),
            format_iso_date("last_missing_date").alias("end_date"),
        )
    )
    logger.info("Ranges that could not be filled are in %s", log_table.path)


def backfill(
    warehouse: Warehouse, spans: DataFrame, deliveries: DataFrame, calendar: Calendar
) -> None:
    """Append the latest vendor bar for every member session that has no row, in one pass.

    The remaining gaps are then computed from the bars actually written, and logged.
    """
    with ScratchSpace(warehouse.spark) as scratch:
        remaining_gaps = fill_gaps(
            warehouse.prices, spans, deliveries, calendar, scratch
        )
        log_unfilled(
            warehouse,
            gaps.missing_ranges(remaining_gaps, calendar, 1),
            calendar.lookback,
        )


def fill_gaps(
    prices: Table,
    spans: DataFrame,
    deliveries: DataFrame,
    calendar: Calendar,
    scratch: ScratchSpace,
) -> DataFrame:
    """Run one backfill without logging and return the bitmasks of the sessions still missing."""
    gap_map = scratch.keep(_find_gaps(prices, spans, calendar))
    appended = prices.append(_get_backfill_bars(gap_map, deliveries, calendar))
    return gaps.find_remaining_gaps(gap_map, appended, calendar)


def poll_until_filled(
    warehouse: Warehouse,
    spans: DataFrame,
    polls: Iterable[DataFrame],
    calendar: Calendar,
    min_length: int = gaps.MIN_GAP_LENGTH,
) -> None:
    """Backfill from each poll until no missing ranges remain or ``polls`` is exhausted.

    Each poll contains the deliveries since the previous one. Older deliveries need no reprocessing,
    because any session that is still missing was also missing then. Likewise, only newly appended
    bars can change the ranges, so the table is scanned once and then read incrementally.
    """
    prices = warehouse.prices
    with ScratchSpace(warehouse.spark) as scratch:
        gap_map = scratch.keep(_find_gaps(prices, spans, calendar))
        gap_map = scratch.keep(
            gaps.restrict_to_spans(
                gap_map, gaps.find_missing_spans(gap_map, min_length)
            )
        )
        for round_no, deliveries in enumerate(polls, 1):
            if gap_map.isEmpty():
                break
            bars = _get_backfill_bars(gap_map, deliveries, calendar).withColumn(
                "round_no", lit(round_no)
            )
            remaining_gaps = gaps.find_remaining_gaps(
                gap_map, prices.append(bars), calendar
            )
            gap_map = scratch.keep(
                gaps.restrict_to_spans(
                    gap_map, gaps.find_missing_spans(remaining_gaps, min_length)
                )
            )
            logger.info("Poll %d is stored", round_no)
        log_unfilled(
            warehouse,
            gaps.missing_ranges(gap_map, calendar, min_length),
            calendar.lookback,
        )


def iter_daily_polls(
    deliveries: DataFrame, first_day: dt.date, num_polls: int = MAX_POLLS
) -> Iterator[DataFrame]:
    """Yield the new deliveries as of the start of ``first_day`` and of each following day."""
    fetched_at = col("fetched_at")
    pending = deliveries
    for day_offset in range(num_polls):
        cutoff = start_of_day(first_day + dt.timedelta(days=day_offset))
        yield pending.filter(fetched_at < cutoff)
        pending = deliveries.filter(fetched_at >= cutoff)


def _find_gaps(prices: Table, spans: DataFrame, calendar: Calendar) -> DataFrame:
    return gaps.build_gap_map(spans, prices.read(), calendar).filter(
        col("missing") != 0
    )


def _get_backfill_bars(
    gap_map: DataFrame, deliveries: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return bars only for missing sessions that have no stored row, to avoid key conflicts."""
    fillable_mask = masks.subtract_mask(col("missing"), col("blocked"))
    return add_load_metadata(
        gaps.deduplicate_masked_bars(
            deliveries, vendor.latest_bars, gap_map, fillable_mask, calendar
        )
    )


def load_history(
    warehouse: Warehouse, spans: DataFrame, deliveries: DataFrame, calendar: Calendar
) -> DataFrame:
    """Run the initial load of all vendor bars from each member's first session to its last.

    Returns the load plan, with one range per ticker. Tickers with no loaded bars are logged.
    """
    prices = warehouse.prices
    prices.create()
    plan = warehouse.publish(
        "initial_load_plan", gaps.build_full_history_ranges(spans, calendar)
    )
    is_in_range = col("date").between(
        col("first_missing_date"), col("last_missing_date")
    )
    window_deliveries = deliveries.filter(calendar.lookback.contains(col("date")))
    append_new_bars(
        prices,
        vendor.latest_bars(window_deliveries).join(plan, "ticker").filter(is_in_range),
    )
    loaded_tickers = prices.read().select("ticker").distinct()
    log_unfilled(
        warehouse, plan.join(loaded_tickers, "ticker", "left_anti"), calendar.lookback
    )
    return plan
