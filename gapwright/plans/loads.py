"""Jobs that write the price table. Each reads back and returns its persisted output."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from gapwright.functions.dates import format_iso_date, start_of_day
from gapwright.jobs import backfill, loads, repair
from gapwright.jobs.daily import report_gaps, run_daily
from gapwright.jobs.planned_backfill import PlannedBackfill
from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.operators import panels, vendor
from gapwright.operators.frames import union_all
from gapwright.operators.gaps import RANGE_COLUMNS
from gapwright.plans.data import MarketData
from gapwright.schemas import BAR_FIELDS, BAR_KEY
from gapwright.sources.scratch import materialize
from gapwright.sources.warehouse import CORRECTED, FETCHED, Warehouse

_BAR = [*BAR_KEY, *BAR_FIELDS]


def daily_etl_run(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Refresh members and changes from the pages, backfill their prices, and return all prices."""
    data = MarketData(spark, folder, lookback)
    target = data.seeded_warehouse(warehouse)
    run_daily(target, data.raw("page_snapshots"), data.deliveries, data.calendar)
    return target.prices.read().select(*_BAR, "origin")


def warehouse_gap_history(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
    delays: Sequence[int] = (-30, 0, 4),
) -> DataFrame:
    """Run the daily job at several day offsets from the run date and return the gaps after each.

    Each run reads only data fetched before its run date and builds on the previous run's output.
    """
    target = MarketData(spark, folder).seeded_warehouse(warehouse)
    reports = []
    for delay_days in delays:
        data = MarketData(spark, folder, lookback.delayed(delay_days))
        fetched_before_run = col("fetched_at") < start_of_day(data.lookback.run_date)
        snapshots = data.raw("page_snapshots").filter(fetched_before_run)
        run_daily(
            target, snapshots, data.deliveries.filter(fetched_before_run), data.calendar
        )
        reports.append(report_gaps(target, data.calendar))
    return union_all(reports)


def backfill_prices(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Backfill missing member sessions from vendor bars and return all prices."""
    target = _run_backfill(MarketData(spark, folder, lookback), warehouse)
    return target.prices.read().select(*_BAR, "origin")


def unfilled_log(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Run the backfill and return the JSON log of ranges that are still missing."""
    target = _run_backfill(MarketData(spark, folder, lookback), warehouse)
    return backfill.get_unfilled_log(target, lookback).read()


def _run_backfill(data: MarketData, warehouse: str | None) -> Warehouse:
    target = data.seeded_warehouse(warehouse)
    backfill.backfill(target, data.spans, data.deliveries, data.calendar)
    return target


def backfill_polling_rounds(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
    max_polls: int = backfill.MAX_POLLS,
) -> DataFrame:
    """Poll the vendor daily, starting on the run date, and return the bars added by each poll."""
    data = MarketData(spark, folder, lookback)
    target = data.seeded_warehouse(warehouse)
    polls = backfill.iter_daily_polls(data.deliveries, lookback.run_date, max_polls)
    backfill.poll_until_filled(target, data.spans, polls, data.calendar)
    return (
        target.prices.read()
        .filter(col("round_no").isNotNull())
        .select(*_BAR, "round_no")
    )


def backfill_resume(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
    share_per_run: float = 0.5,
) -> DataFrame:
    """Execute the fetch plan in runs that each resume from the ledger, and return the ledger."""
    data = MarketData(spark, folder, lookback)
    target = data.seeded_warehouse(warehouse)
    while True:
        job = PlannedBackfill(target, data.calendar)
        job.make_plan(data.spans)
        if job.run(data.deliveries, share_per_run) == 0:
            break
    return (
        job.ledger.read()
        .drop("priority")
        .withColumns({name: format_iso_date(name) for name in RANGE_COLUMNS})
    )


def initial_price_load(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Load each member's full history into a new price table and return bars with fetch ranges."""
    data = MarketData(spark, folder, lookback)
    target = Warehouse(spark, warehouse)
    plan = backfill.load_history(target, data.spans, data.deliveries, data.calendar)
    return target.prices.read().select(_BAR).join(plan, "ticker")


def append_unique(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Append the first delivery of each key not already stored and return all prices."""
    data = MarketData(spark, folder)
    prices = data.seeded_warehouse(warehouse).prices
    loads.append_new_bars(prices, vendor.get_first_deliveries(data.deliveries))
    return prices.read().select(*_BAR, "bar_id")


def load_vendor_panels(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Unpivot the wide-format downloads, append bars with new keys, and return those bars."""
    data = MarketData(spark, folder)
    prices = data.seeded_warehouse(warehouse).prices
    stacked = panels.stack_panels(data.raw("vendor_panels"))
    loads.append_small_batch(prices, panels.get_earliest_panel_bars(stacked))
    return (
        prices.read().filter(col("request_id").isNotNull()).select(*_BAR, "request_id")
    )


def upsert_price_corrections(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the latest vendor bars and return all prices with each row's merge action."""
    data = MarketData(spark, folder)
    prices = data.seeded_warehouse(warehouse).prices
    loads.upsert_corrections(prices, data.deliveries)
    origin = col("origin")
    action = when(origin == FETCHED, "inserted").when(origin == CORRECTED, "updated")
    return prices.read().select(*_BAR, action.otherwise("unchanged").alias("action"))


def replace_price_table(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Prune the price table to usable bars in the lookback window so gaps can be backfilled."""
    prices = MarketData(spark, folder).seeded_warehouse(warehouse).prices
    return loads.prune_prices(prices, lookback).select("id", *_BAR, "created_at")


def repair_price_store(
    spark: SparkSession,
    folder: str,
    lookback: Lookback = DEFAULT_LOOKBACK,
    warehouse: str | None = None,
) -> DataFrame:
    """Delete empty bars, backfill, try alternate ticker spellings, and report results by member."""
    data = MarketData(spark, folder, lookback)
    target = data.seeded_warehouse(warehouse)
    spans = materialize(data.spans)
    repair.repair_prices(target, spans, data.deliveries, data.calendar)
    return repair.build_repair_report(
        data.gaps, target.prices.read(), spans, data.calendar
    )
