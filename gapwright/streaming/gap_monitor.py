"""Streaming job that tracks which missing sessions are filled by vendor deliveries, per ticker."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import DataStreamWriter

from gapwright.operators.calendar import Calendar
from gapwright.operators.gaps import find_missing_sessions, deduplicate_masked_bars
from gapwright.operators.vendor import get_usable_deliveries
from gapwright.schemas import BAR_KEY
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.table import Table
from gapwright.sources.warehouse import Warehouse
from gapwright.streaming.runner import for_each_batch

_WATCHED_GAPS_SCHEMA = "ticker string, block int, missing bigint, blocked bigint"
_CLOSED_GAPS_SCHEMA = "ticker string, date date, closed_at timestamp_ntz"
_STATUS_SCHEMA = """
    ticker string, missing bigint, closed bigint, still_open bigint, oldest_open_date date,
    last_closed_at timestamp_ntz"""


def get_status_table(warehouse: Warehouse, calendar: Calendar) -> Table:
    return warehouse.table(f"{_folder(calendar)}/status", _STATUS_SCHEMA)


def monitor_gaps(
    raw_bars: DataFrame, warehouse: Warehouse, gaps: DataFrame, calendar: Calendar
) -> DataStreamWriter:
    """Maintain a per-ticker status of the sessions that were missing in ``gaps`` on the first run.

    Each batch records the sessions that it fills and recomputes only the affected tickers' status.
    """
    watched_table = warehouse.table(
        f"{_folder(calendar)}/watched", _WATCHED_GAPS_SCHEMA
    )
    closings_table = warehouse.table(
        f"{_folder(calendar)}/closings", _CLOSED_GAPS_SCHEMA
    )
    status_table = get_status_table(warehouse, calendar)
    if not status_table.exists():
        watched_df = watched_table.replace(gaps.filter(col("missing") != 0))
        status_table.replace(
            _compute_gap_status(watched_df, closings_table.read(), calendar)
        )

    def process_batch(batch_df: DataFrame, scratch: ScratchSpace) -> None:
        deliveries_df = get_usable_deliveries(batch_df).withColumnRenamed(
            "fetched_at", "closed_at"
        )
        matched_df = deduplicate_masked_bars(
            deliveries_df,
            _get_earliest_closures,
            watched_table.read(),
            col("missing"),
            calendar,
        )
        closed_df = closings_table.append(matched_df)
        watched_df, history_df = (
            table.matching(closed_df, ["ticker"])
            for table in (watched_table, closings_table)
        )
        status_table.upsert(
            scratch.keep(_compute_gap_status(watched_df, history_df, calendar)),
            ["ticker"],
        )

    return for_each_batch(
        raw_bars, warehouse, _folder(calendar), process_batch, [closings_table]
    )


def _folder(calendar: Calendar) -> str:
    """Return a separate folder per lookback window, since bitmasks are calendar-specific."""
    return f"gap_monitor/{calendar.lookback.label}_{calendar.lookback.months}m"


def _get_earliest_closures(closings: DataFrame) -> DataFrame:
    return closings.groupBy(BAR_KEY).agg(F.min("closed_at").alias("closed_at"))


def _compute_gap_status(
    gaps: DataFrame, closings: DataFrame, calendar: Calendar
) -> DataFrame:
    is_open = col("closed_at").isNull()
    missing_sessions_df = find_missing_sessions(gaps, calendar)
    return (
        _get_earliest_closures(
            missing_sessions_df.unionByName(closings, allowMissingColumns=True)
        )
        .groupBy("ticker")
        .agg(
            count("*").alias("missing"),
            count("closed_at").alias("closed"),
            count_if(is_open).alias("still_open"),
            F.min(when(is_open, col("date"))).alias("oldest_open_date"),
            F.max("closed_at").alias("last_closed_at"),
        )
    )
