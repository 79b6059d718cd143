"""Daily job that keeps the price table complete using page snapshots and vendor deliveries."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gapwright.jobs.backfill import backfill
from gapwright.jobs.refresh import refresh_index_tables
from gapwright.operators.calendar import Calendar
from gapwright.operators.cleaning import dated_changes, get_listed_tickers
from gapwright.operators.gaps import build_gap_map, missing_ranges
from gapwright.operators.membership import build_member_spans
from gapwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# Each run adds a folder of small files to the price table. Monthly partitions with more folders
# than this are compacted.
MAX_FOLDERS_PER_MONTH = 10


def run_daily(
    warehouse: Warehouse,
    snapshots: DataFrame,
    deliveries: DataFrame,
    calendar: Calendar,
) -> None:
    """Create the tables, refresh index members and changes, and backfill their missing prices.

    Every step reads its starting state from the warehouse, so the job itself is stateless.
    """
    lookback = calendar.lookback
    logger.info("Daily run for %s to %s", lookback.first_day, lookback.last_day)
    warehouse.prices.create()
    refresh_index_tables(warehouse, snapshots)
    backfill(warehouse, _load_member_spans(warehouse, calendar), deliveries, calendar)
    warehouse.prices.compact(MAX_FOLDERS_PER_MONTH)


def report_gaps(warehouse: Warehouse, calendar: Calendar) -> DataFrame:
    """Publish the warehouse's missing price ranges under the run date and return them."""
    lookback = calendar.lookback
    gap_map = build_gap_map(
        _load_member_spans(warehouse, calendar), warehouse.prices.read(), calendar
    )
    report = missing_ranges(gap_map, calendar).select(
        lit(lookback.run_date).alias("run_date"), "*"
    )
    return warehouse.publish(f"gap_reports/{lookback.label}", report)


def _load_member_spans(warehouse: Warehouse, calendar: Calendar) -> DataFrame:
    listed_tickers = get_listed_tickers(warehouse.members.read())
    return build_member_spans(
        listed_tickers, dated_changes(warehouse.changes.read()), calendar
    )
