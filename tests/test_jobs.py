"""Tests for batch job idempotency, restart recovery and auxiliary tables."""

from concurrent.futures import ThreadPoolExecutor
from functools import partial

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from gapwright.jobs import backfill
from gapwright.jobs.gap_table import GapTable
from gapwright.jobs.quarantine import quarantine_unparseable_changes, split_valid_bars
from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.plans import completeness, gaps, loads, loads_sql
from gapwright.plans.data import MarketData
from gapwright.plans.pages_sql import CHANGED_PAGES
from gapwright.sources.warehouse import Warehouse
from tests.page_model import read_tables
from tests.support import (
    assert_same_rows,
    make_price_bar,
    day,
    read_input_rows,
    parse_timestamp,
    collect_sorted_rows,
    run_sql,
    get_reference_sql,
)

LOAD_QUERIES = [
    loads.backfill_prices,
    loads.backfill_resume,
    loads.initial_price_load,
    loads.append_unique,
    loads.load_vendor_panels,
    loads.upsert_price_corrections,
    loads.replace_price_table,
    loads.repair_price_store,
]

# Makes AAA an index member for October 27 to 31, the last week of the default lookback window.
LAST_WEEK_ROWS = [(1, "October 27, 2025", "AAA")]


def snapshot_warehouse(warehouse):
    tables = (
        warehouse.prices,
        warehouse.members,
        warehouse.changes,
        warehouse.page_markers,
    )
    unfilled_log = backfill.get_unfilled_log(warehouse, DEFAULT_LOOKBACK)
    return [
        collect_sorted_rows(table.read().drop("created_at"))
        for table in (*tables, unfilled_log)
    ]


def unfilled(warehouse, lookback=DEFAULT_LOOKBACK):
    return collect_sorted_rows(
        backfill.get_unfilled_log(warehouse, lookback).read().drop("run_date")
    )


@pytest.mark.parametrize("load", LOAD_QUERIES, ids=lambda load: load.__name__)
def test_load_is_idempotent(spark, awkward, warehouse, load):
    load(spark, awkward, warehouse=warehouse.folder)
    first_run_prices = collect_sorted_rows(warehouse.prices.read())
    rerun_df = load(spark, awkward, warehouse=warehouse.folder)
    assert_same_rows(rerun_df, run_sql(awkward, get_reference_sql(load)))
    assert collect_sorted_rows(warehouse.prices.read()) == first_run_prices
    assert (
        warehouse.prices.read()
        .filter("origin = 'fetched' AND created_at IS NULL")
        .isEmpty()
    )


@pytest.mark.parametrize(
    "job, writes", [(loads.daily_etl_run, 8), (loads.backfill_resume, 6)]
)
def test_restart_after_any_write_matches_uninterrupted_run(
    spark, awkward, stopper, tmp_path, job, writes
):
    def run_scenario(stop_after):
        warehouse = Warehouse(spark, str(tmp_path / f"stop-after-{stop_after}"))
        run_job = partial(job, spark, awkward, warehouse=warehouse.folder)
        if stop_after:
            assert stopper.stops(run_job, warehouse, stop_after) == (
                stop_after <= writes
            )
        return collect_sorted_rows(run_job()), snapshot_warehouse(warehouse)

    with ThreadPoolExecutor(5) as pool:
        uninterrupted, *restarted = pool.map(
            run_scenario, [None, *range(1, writes + 2)]
        )
    assert restarted == [uninterrupted] * (writes + 1)


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_daily_run_backfills_scraped_members(spark, request, inputs, tables):
    folder = request.getfixturevalue(tables)
    snapshots = read_input_rows(folder, "page_snapshots")
    latest_fetch_ids = run_sql(inputs(page_snapshots=snapshots), CHANGED_PAGES)[
        "fetch_id"
    ].to_pylist()
    pages = [
        read_tables(page["html"])
        for page in snapshots
        if page["fetch_id"] in latest_fetch_ids
    ]
    changes = [record for page in pages for record in page["changes"].records.values()]
    scraped_folder = inputs(
        index_companies=[
            row for page in pages for row in page["constituents"].records.values()
        ],
        index_changes=[
            {**row, "id": n, "date_added": None} for n, row in enumerate(changes)
        ],
        **{
            name: read_input_rows(folder, name)
            for name in ("stock_prices", "vendor_bars", "market_holidays")
        },
    )
    expected = run_sql(scraped_folder, loads_sql.BACKFILL_PRICES)
    assert "fetched" in expected["origin"].to_pylist()
    assert_same_rows(loads.daily_etl_run(spark, folder), expected)


def make_additions_page_row(fetch_id, fetched_at, *rows):
    header = "<table id=changes><tr><th>Effective Date<th>Added Ticker"
    markup = header + "".join(f"<tr><td>{date}<td>{ticker}" for date, ticker in rows)
    return (
        fetch_id,
        "page",
        200,
        parse_timestamp(fetched_at),
        markup,
        parse_timestamp(fetched_at),
    )


def test_warehouse_reports_read_daily_run_output(spark, inputs, warehouse):
    folder = inputs(
        page_snapshots=[
            make_additions_page_row(1, "2025-10-01", ("October 27, 2025", "A.B.C"))
        ],
        vendor_bars=[make_price_bar(n, "A.B.C", f"2025-10-{n}") for n in (27, 28, 29)],
    )
    loads.daily_etl_run(spark, folder, warehouse=warehouse.folder)
    ranges_df = gaps.missing_price_ranges(spark, folder, warehouse=warehouse.folder)
    assert collect_sorted_rows(ranges_df) == [
        ("AB.C", day("2025-10-30"), day("2025-10-31"), 2)
    ]
    batches_df = gaps.fetch_batches(spark, folder, warehouse=warehouse.folder)
    assert collect_sorted_rows(batches_df.select("first_missing_date", "tickers")) == [
        ("2025-10-30", "AB.C")
    ]
    report_df = completeness.ticker_completeness(
        spark, folder, warehouse=warehouse.folder
    )
    assert collect_sorted_rows(report_df.select("expected", "missing")) == [(5, 2)]


def test_backfill_fills_null_bar_after_price_table_is_replaced(
    spark, inputs, warehouse
):
    folder = inputs(
        index_changes=LAST_WEEK_ROWS,
        stock_prices=[make_price_bar(1, "AAA", "2025-10-28", price=None)],
        vendor_bars=[make_price_bar(1, "AAA", "2025-10-28", price=12.0)],
    )
    run_backfill = partial(
        loads.backfill_prices, spark, folder, warehouse=warehouse.folder
    )
    assert collect_sorted_rows(run_backfill().select("open", "origin")) == [
        (None, "stored")
    ]
    loads.replace_price_table(spark, folder, warehouse=warehouse.folder)
    assert collect_sorted_rows(run_backfill().select("open", "origin")) == [
        (12.0, "fetched")
    ]


def test_repair_prefers_member_ticker_over_other_spellings(spark, inputs, warehouse):
    variant_bars = [
        ("X.B", 27, 1.0),
        ("X-B", 27, 2.0),
        ("X-B", 28, 3.0),
        ("xb", 28, 4.0),
    ]
    variant_bars += [("X-B", 29, 5.0), ("X-C", 30, 6.0)]
    folder = inputs(
        index_changes=[(1, "October 27, 2025", "X.B")],
        stock_prices=[make_price_bar(1, "XB", "2025-10-29", price=None)],
        vendor_bars=[
            make_price_bar(n, t, f"2025-10-{d}", price)
            for n, (t, d, price) in enumerate(variant_bars)
        ],
    )
    variant_gaps_df = completeness.gaps_under_other_spellings(spark, folder)
    assert collect_sorted_rows(variant_gaps_df) == [
        ("XB", "XB", 1, day("2025-10-28"), day("2025-10-28"))
    ]
    report_df = loads.repair_price_store(spark, folder, warehouse=warehouse.folder)
    assert collect_sorted_rows(report_df) == [("XB", 5, 5, 1, 2, 1, 2, 1, 0.6)]
    stored_df = warehouse.prices.read().select("ticker", F.day("date"), "open")
    assert collect_sorted_rows(stored_df) == [
        ("XB", 27, 1.0),
        ("XB", 28, 4.0),
        ("XB", 29, 5.0),
    ]
    assert unfilled(warehouse) == [("XB", "2025-10-30", "2025-10-31")]


def test_gap_history_uses_only_data_fetched_before_each_run_date(
    spark, inputs, warehouse
):
    first_addition = ("October 27, 2025", "AAA")
    second_addition = ("November 3, 2025", "BBB")
    folder = inputs(
        page_snapshots=[
            make_additions_page_row(1, "2025-10-01", first_addition),
            make_additions_page_row(2, "2025-11-01", first_addition, second_addition),
        ],
        vendor_bars=[
            make_price_bar(1, "AAA", "2025-10-27", stamp="2025-10-30 00:00"),
            make_price_bar(2, "AAA", "2025-10-31", stamp="2025-11-04 23:59"),
        ],
    )
    run_history = partial(
        loads.warehouse_gap_history, spark, folder, warehouse=warehouse.folder
    )
    history_df = run_history(delays=(-2, 0, 4))
    rerun_df = run_history(delays=[4])
    expected = [
        (day("2025-10-30"), "AAA", day("2025-10-27"), day("2025-10-29"), 3),
        (day("2025-11-01"), "AAA", day("2025-10-28"), day("2025-10-31"), 4),
        (day("2025-11-05"), "AAA", day("2025-10-28"), day("2025-10-30"), 3),
        (day("2025-11-05"), "AAA", day("2025-11-03"), day("2025-11-04"), 2),
        (day("2025-11-05"), "BBB", day("2025-11-03"), day("2025-11-04"), 2),
    ]
    assert_same_rows(rerun_df, expected[2:])
    assert_same_rows(history_df, expected)


def test_unfilled_log_overwrites_only_its_own_run_date(spark, inputs, warehouse):
    earlier_lookback = Lookback(day("2025-10-29"))
    loads.unfilled_log(
        spark, inputs(index_changes=LAST_WEEK_ROWS), earlier_lookback, warehouse.folder
    )
    loads.unfilled_log(
        spark, inputs(index_changes=LAST_WEEK_ROWS), warehouse=warehouse.folder
    )
    assert unfilled(warehouse) == [("AAA", "2025-10-27", "2025-10-31")]

    week_bars = [make_price_bar(n, "AAA", f"2025-10-{n}") for n in range(27, 32)]
    folder = inputs(index_changes=LAST_WEEK_ROWS, vendor_bars=week_bars)
    assert loads.unfilled_log(spark, folder, warehouse=warehouse.folder).isEmpty()
    assert unfilled(warehouse, earlier_lookback) == [
        ("AAA", "2025-10-27", "2025-10-28")
    ]


def test_polling_continues_after_idle_days_and_skips_single_session_gaps(
    spark, inputs, warehouse
):
    deliveries = [
        make_price_bar(1, "AAA", "2025-10-28", stamp="2025-11-02 00:00"),
        make_price_bar(2, "AAA", "2025-10-27", stamp="2025-11-03 12:00"),
        make_price_bar(3, "AAA", "2025-10-29", stamp="2025-11-05 12:00"),
        make_price_bar(4, "AAA", "2025-10-30", stamp="2025-11-06 00:00"),
    ]
    folder = inputs(index_changes=LAST_WEEK_ROWS, vendor_bars=deliveries)
    added_df = loads.backfill_polling_rounds(spark, folder, warehouse=warehouse.folder)
    assert collect_sorted_rows(added_df.select(F.day("date"), "round_no")) == [
        (28, 3),
        (29, 6),
    ]
    assert unfilled(warehouse) == [("AAA", "2025-10-30", "2025-10-31")]


def test_polling_stops_when_no_gaps_remain(spark, inputs, warehouse):
    week_bars = [make_price_bar(n, "AAA", f"2025-10-{n}") for n in range(27, 32)]
    data = MarketData(
        spark, inputs(index_changes=LAST_WEEK_ROWS, vendor_bars=week_bars)
    )
    polls = iter([data.deliveries] * 5)
    backfill.poll_until_filled(warehouse, data.spans, polls, data.calendar)
    assert (
        list(polls)
        and warehouse.prices.read().count() == 5
        and unfilled(warehouse) == []
    )


def test_initial_load_logs_tickers_without_vendor_data(spark, inputs, warehouse):
    changes = [*LAST_WEEK_ROWS, (2, "October 30, 2025", "BBB")]
    folder = inputs(
        index_changes=changes, vendor_bars=[make_price_bar(1, "AAA", "2025-10-28")]
    )
    loads.initial_price_load(spark, folder, warehouse=warehouse.folder)
    assert unfilled(warehouse) == [("BBB", "2025-10-30", "2025-10-31")]


def test_gap_table_applies_incremental_loads_idempotently(spark, awkward, warehouse):
    data = MarketData(spark, awkward)
    raw_df = data.raw("stock_prices")
    load_no = pmod("id", lit(3))
    gap_table = GapTable(warehouse, data.spans, data.calendar)
    gap_table.rebuild(raw_df.filter(load_no == 0))
    for current_load in (1, 2, 2):
        ranges_df = gap_table.apply(
            raw_df.filter(load_no == current_load),
            raw_df.filter(load_no <= current_load),
        )
    assert_same_rows(ranges_df, gaps.missing_price_ranges(spark, awkward, min_length=1))


def test_every_bar_is_either_valid_or_quarantined_unchanged(spark, awkward, warehouse):
    data = MarketData(spark, awkward)
    raw_df = data.raw("stock_prices")
    valid_df, quarantined_df = split_valid_bars(warehouse, raw_df, data.holidays)
    combined_df = valid_df.unionByName(quarantined_df.drop("rules"))
    assert (
        not valid_df.isEmpty()
        and combined_df.count() == raw_df.count()
        and raw_df.exceptAll(combined_df).isEmpty()
    )


def test_changes_with_unparseable_dates_are_quarantined(
    spark, inputs, warehouse, caplog
):
    changes = [(1, "July 1, 2020"), (2, "July 1, 2020[4]"), (3, ""), (4, None)]
    raw_df = MarketData(spark, inputs(index_changes=changes)).raw("index_changes")
    assert collect_sorted_rows(
        quarantine_unparseable_changes(warehouse, raw_df).select("id")
    ) == [(2,), (3,)]
    assert "unreadable_changes: 2" in caplog.text
