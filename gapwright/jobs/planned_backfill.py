"""Resumable backfill that executes a persisted fetch plan over one or more runs."""

from __future__ import annotations

import logging
import math

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count, count_if, lit

from gapwright.jobs.loads import add_load_metadata
from gapwright.operators import gaps
from gapwright.operators.calendar import Calendar
from gapwright.operators.fetch_plan import (
    BATCH_SIZE,
    get_bars_for_batches,
    plan_fetch_batches,
    prefilter_by_batches,
    get_batch_month_dates,
    filter_to_batch_dates,
)
from gapwright.schemas import BAR_KEY
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_BATCH_SCHEMA = """
    first_missing_date date, last_missing_date date, batch_no int, ticker_count int,
    priority bigint"""
_PLAN_SCHEMA = f"{_BATCH_SCHEMA}, tickers array<string>, missing_count bigint"
_LEDGER_SCHEMA = f"{_BATCH_SCHEMA}, bars_found bigint, bars_appended bigint"


class PlannedBackfill:
    """Manage the fetch plan for one run date and the ledger of its completed batches.

    Progress is persisted in the warehouse, so a new instance resumes where the last one stopped.
    Appended bars are tagged with the plan ID, which makes retries idempotent: a batch interrupted
    between its append and its ledger entry counts its existing bars without appending duplicates.
    """

    def __init__(self, warehouse: Warehouse, calendar: Calendar) -> None:
        self._prices = warehouse.prices
        self._calendar = calendar
        self._plan_id = calendar.lookback.label
        self.plan = warehouse.table(f"fetch_plans/{self._plan_id}", _PLAN_SCHEMA)
        self.ledger = warehouse.table(f"fetch_ledgers/{self._plan_id}", _LEDGER_SCHEMA)

    def make_plan(self, spans: DataFrame, batch_size: int = BATCH_SIZE) -> None:
        """Plan batches for the members' missing ranges, unless a plan exists for this run date."""
        if not self.plan.exists():
            gap_map = gaps.build_gap_map(spans, self._prices.read(), self._calendar)
            self.plan.replace(
                plan_fetch_batches(
                    gaps.missing_ranges(gap_map, self._calendar), batch_size
                )
            )

    def run(self, deliveries: DataFrame, share: float = 1.0) -> int:
        """Run the next ``share`` of the plan, longest ranges first; return the pending batch count."""
        if not 0 < share <= 1:
            raise ValueError(f"share must be above 0 and at most 1, got {share}")
        total = self.plan.read().count()
        completed = self.ledger.read().count()
        last_priority = min(total, completed + math.ceil(total * share))
        if completed < last_priority:
            batches = self.plan.read().filter(
                col("priority").between(completed + 1, last_priority)
            )
            self._fetch(batches, deliveries)
        logger.info("%d of %d batches are done", last_priority, total)
        return total - last_priority

    def _fetch(self, batches: DataFrame, deliveries: DataFrame) -> None:
        """Append the new bars for ``batches`` and record the batches in the ledger.

        The plan provides the dates to read, so bars are selected and checked in one shuffle.
        """
        fetched_bars = get_bars_for_batches(
            filter_to_batch_dates(deliveries, batches), batches
        )
        candidate_keys = self._prices.near(get_batch_month_dates(batches), BAR_KEY)
        existing_keys = prefilter_by_batches(candidate_keys, batches).select(
            *BAR_KEY, col("plan_id").eqNullSafe(self._plan_id).alias("by_this_plan")
        )
        with ScratchSpace(self._prices.spark) as scratch:
            joined = scratch.keep(fetched_bars.join(existing_keys, BAR_KEY, "left"))
            new_bars = joined.filter(col("by_this_plan").isNull())
            self._prices.append(
                add_load_metadata(new_bars).withColumn("plan_id", lit(self._plan_id))
            )
            counts = joined.groupBy("priority").agg(
                count("*").alias("bars_found"),
                count_if(coalesce("by_this_plan", lit(True))).alias("bars_appended"),
            )
            self.ledger.append(batches.join(counts, "priority", "left").fillna(0))
