"""Test how many times the jobs that write the price table scan their inputs.

All tickers and bars are synthetic.
"""

import os
import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import greatest, lit, month

from gapwright.jobs import loads
from gapwright.operators import skew
from gapwright.plans.data import MarketData
from gapwright.plans.loads import (
    backfill_resume,
    repair_price_store,
    upsert_price_corrections,
)
from gapwright.sources import table
from tests.stops import SimulatedCrash
from tests.support import make_price_bar, day, collect_sorted_rows
from tests.test_jobs import LAST_WEEK_ROWS, unfilled
from tests.test_scale import settings

MONDAY = "2025-10-27"
TUESDAY = "2025-10-28"
OLD = "2024-01-02"


@pytest.fixture
def plans(spark, monkeypatch, capsys):
    """Capture the physical plan of every write, collect and count."""
    captured_plans = []

    def patch_action(cls, method_name, get_df):
        action = getattr(cls, method_name)

        def wrapper(self, *args, **kwargs):
            get_df(self).explain()
            captured_plans.append(capsys.readouterr().out)
            return action(self, *args, **kwargs)

        monkeypatch.setattr(cls, method_name, wrapper)

    for method_name in ("save", "parquet"):
        patch_action(DataFrameWriter, method_name, lambda writer: writer._df)
    for method_name in ("collect", "count"):
        patch_action(type(spark.range(0)), method_name, lambda df: df)
    with settings(spark, maxMetadataStringLength=10_000):
        yield captured_plans


def find_file_scans(plans, path_pattern):
    return re.findall(rf"Location: .*{path_pattern}.*", "".join(plans))


def test_upsert_scans_inputs_once_to_count_and_once_to_merge(spark, inputs, plans):
    input_dir = inputs(
        stock_prices=[make_price_bar(1, "A", MONDAY)],
        vendor_bars=[make_price_bar(1, "A", MONDAY, 11.0)],
    )
    upsert_price_corrections(spark, input_dir)
    assert len(find_file_scans(plans, "stock_prices.parquet")) == 2
    assert len(find_file_scans(plans, "vendor_bars.parquet")) == 2
    assert plans[-1].count("partial_max(struct(") == 1


@pytest.mark.parametrize("hot_rows, kept", [(0, 0), (2 * skew.MIN_HOT_ROWS, 1)])
def test_high_volume_day_is_still_checked_for_hot_keys(spark, hot_rows, kept):
    df = spark.range(-hot_rows, 1000).select(greatest("id", lit(-1)).alias("day"))
    daily_counts = [count for _, count in df.groupBy("day").count().collect()]
    preaggregated_df = skew.preaggregate_hot_keys(
        df, ["day"], lambda hot_df: hot_df.distinct(), daily_counts
    )
    assert preaggregated_df.count() == 1000 + kept


def test_upsert_handles_nulls_duplicates_and_empty_vendor_input(
    spark, inputs, warehouse
):
    def run_upsert(**tables):
        prices_df = upsert_price_corrections(spark, inputs(**tables), warehouse.folder)
        return collect_sorted_rows(
            prices_df.select("ticker", "open", "close", "action")
        )

    stored_bars = [
        make_price_bar(1, "A", MONDAY, None),
        make_price_bar(2, "B", OLD),
        make_price_bar(2, "B", OLD),
        make_price_bar(3, None, OLD),
    ]
    assert run_upsert(stock_prices=stored_bars) == [
        ("A", None, None, "unchanged"),
        ("B", 10.0, 10.0, "unchanged"),
    ]
    invalid_bars = [
        make_price_bar(1, None, MONDAY),
        make_price_bar(2, "B", OLD, None),
        (3, "B", None, 3.0),
    ]
    valid_bars = [(None, "A", day(MONDAY), 4.0), make_price_bar(5, "C", TUESDAY, 5.0)]
    assert run_upsert(vendor_bars=invalid_bars + valid_bars * 2) == [
        ("A", 4.0, None, "updated"),
        ("B", 10.0, 10.0, "unchanged"),
        ("C", 5.0, 5.0, "inserted"),
    ]


@pytest.mark.parametrize("moves", [1, 2])
def test_interrupted_upsert_leaves_table_unchanged(
    spark, inputs, warehouse, monkeypatch, moves
):
    input_dir = inputs(
        stock_prices=[
            make_price_bar(1, "A", OLD),
            make_price_bar(2, "A", MONDAY),
            make_price_bar(3, "B", MONDAY),
        ],
        vendor_bars=[
            make_price_bar(1, "A", OLD, 11.0),
            make_price_bar(2, "A", MONDAY, 12.0),
        ],
    )
    data = MarketData(spark, input_dir)
    price_table = data.seeded_warehouse(warehouse.folder).prices
    original_move_into = table.move_into
    completed_moves = []

    def move_or_crash(*args):
        if len(completed_moves) == moves:
            raise SimulatedCrash
        completed_moves.append(original_move_into(*args))

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(table, "move_into", move_or_crash)
        loads.upsert_corrections(price_table, data.deliveries)
    assert collect_sorted_rows(price_table.read().select("id", "open")) == [
        (1, 10.0),
        (2, 10.0),
        (3, 10.0),
    ]

    loads.upsert_corrections(price_table, data.deliveries)
    assert collect_sorted_rows(price_table.read().select("id", "open")) == [
        (1, 11.0),
        (2, 12.0),
        (3, 10.0),
    ]
    assert all(map(table.is_write, os.listdir(price_table.path)))
    files_before_rerun = set(Path(price_table.path).rglob("*"))
    loads.upsert_corrections(price_table, data.deliveries)
    assert set(Path(price_table.path).rglob("*")) == files_before_rerun


def test_repair_scans_replaced_table_once_for_gaps_and_once_for_report(
    spark, inputs, plans
):
    input_dir = inputs(
        index_changes=LAST_WEEK_ROWS,
        stock_prices=[make_price_bar(1, "AAA", MONDAY)],
        vendor_bars=[make_price_bar(1, "aaa", TUESDAY)],
    )
    assert repair_price_store(spark, input_dir).collect() == [
        ("AAA", 5, 4, 0, 1, 0, 3, 1, 0.4)
    ]
    replaced_table_scans = find_file_scans(plans, r"prices/\d+-replace")
    assert (
        len(
            [
                scan
                for scan in replaced_table_scans
                if "EqualTo(origin,respelled)" not in scan
            ]
        )
        == 2
    )


def test_repair_handles_nulls_duplicates_and_members_without_gaps(
    spark, inputs, warehouse
):
    friday = "2025-10-31"
    members = ["FULL", "BARE", "A-B", "AB", None]
    stored_bars = [
        make_price_bar(1, "FULL", friday),
        make_price_bar(2, "A-B", friday, None),
        make_price_bar(3, None, friday),
    ]
    vendor_bars = [
        make_price_bar(1, "AB", friday),
        make_price_bar(2, "BARE", friday, None),
        (3, "BARE", None, 3.0),
    ]
    input_dir = inputs(
        index_changes=[
            (n, "October 31, 2025", ticker) for n, ticker in enumerate(members)
        ]
        * 2,
        stock_prices=stored_bars * 2,
        vendor_bars=vendor_bars * 2,
    )
    assert collect_sorted_rows(
        repair_price_store(spark, input_dir, warehouse=warehouse.folder)
    ) == [
        ("A-B", 1, 1, 0, 1, 1, 0, 0, 1.0),
        ("AB", 1, 1, 1, 0, 0, 0, 0, 1.0),
        ("BARE", 1, 1, 0, 0, 0, 1, 1, 0.0),
        ("FULL", 1, 0, 0, 0, 0, 0, 0, 1.0),
    ]
    assert unfilled(warehouse) == [("BARE", friday, friday)]


def test_planned_backfill_prunes_by_date_and_scans_vendor_bars_once(
    spark, inputs, plans
):
    input_dir = inputs(
        index_changes=LAST_WEEK_ROWS,
        stock_prices=[make_price_bar(1, "AAA", MONDAY), make_price_bar(2, "AAA", OLD)],
        vendor_bars=[make_price_bar(1, "AAA", TUESDAY)],
    )
    assert collect_sorted_rows(backfill_resume(spark, input_dir)) == [
        (TUESDAY, "2025-10-31", 0, 1, 1, 1)
    ]
    (fetch_plan,) = [plan for plan in plans if "vendor_bars.parquet" in plan]
    (vendor_scan,), (price_scan,) = find_file_scans(
        [fetch_plan], "vendor_bars.parquet"
    ), find_file_scans([fetch_plan], "/prices/")
    assert f"GreaterThanOrEqual(date,{TUESDAY})" in vendor_scan
    assert "part=2025-10" in price_scan and "part=2024-01" not in price_scan


@pytest.mark.parametrize("broadcast_rows", [1, 100])
def test_backfill_preserves_stored_bars_in_every_month_of_planned_range(
    spark, inputs, warehouse, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    start_date = "2025-01-31"
    saturday = "2025-02-01"
    end_date = "2025-10-01"
    stored_bars = [
        make_price_bar(1, "A", start_date, None),
        make_price_bar(2, "A", saturday),
        make_price_bar(3, "A", end_date, None),
    ]
    vendor_bars = [
        make_price_bar(n, "A", date, 5.0)
        for n, date in enumerate([start_date, saturday, end_date])
    ]
    vendor_bars += [
        make_price_bar(4, "A", "2025-06-02", 5.0),
        make_price_bar(5, None, start_date),
        (6, "A", None, 5.0),
    ]
    removal = {"id": 2, "effective_date": "October 2, 2025", "removed_ticker": "A"}
    input_dir = inputs(
        index_changes=[(1, "January 31, 2025", "A"), removal],
        stock_prices=stored_bars * 2,
        vendor_bars=vendor_bars * 2,
    )
    ledger_df = backfill_resume(spark, input_dir, warehouse=warehouse.folder)
    assert collect_sorted_rows(ledger_df) == [(start_date, end_date, 0, 1, 4, 1)]
    prices_df = warehouse.prices.read().select(month("date"), "open")
    assert collect_sorted_rows(prices_df) == collect_sorted_rows(
        [(1, None), (2, 10.0), (6, 5.0), (10, None)]
    )
