"""Test the number of shuffles and shuffled rows when loading bars into the price table."""

import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col

from gapwright.jobs import loads
from gapwright.operators import fetch_plan, gaps, masks, skew, vendor
from gapwright.operators.cleaning import deduplicate_stored_bars
from gapwright.plans.data import MarketData
from gapwright.schemas import INPUT_SCHEMAS
from gapwright.sources.inputs import read_input_stream
from gapwright.streaming.prices import ingest_prices
from gapwright.streaming.runner import run_available_now
from tests.support import (
    assert_same_rows,
    make_price_bar,
    day,
    create_df,
    collect_rows,
    collect_sorted_rows,
)

# These tickers and their bars are synthetic test data.
TICKERS = [f"T{number:03d}" for number in range(200)]
WEEK_DATES = [f"2025-10-{day_of_month}" for day_of_month in range(27, 32)]


@pytest.fixture
def price_shuffles(monkeypatch, capsys):
    """Capture every shuffle of price columns in the physical plan of each write."""
    shuffles = []

    def capture_shuffles(write):
        def wrapper(writer, *args, **kwargs):
            writer._df.explain("formatted")
            plan = capsys.readouterr().out
            shuffles.extend(
                re.findall(r"\) Exchange\nInput .*(?:open|max|stored|value).*", plan)
            )
            return write(writer, *args, **kwargs)

        return wrapper

    for method_name in ("save", "parquet"):
        monkeypatch.setattr(
            DataFrameWriter,
            method_name,
            capture_shuffles(getattr(DataFrameWriter, method_name)),
        )
    return shuffles


@pytest.fixture(params=["plain", "hot keys", "many writers"])
def any_layout(request, monkeypatch):
    if request.param == "hot keys":
        monkeypatch.setattr(skew, "find_hot_keys", lambda *_: col("ticker") != "B")
    elif request.param == "many writers":
        monkeypatch.setattr("gapwright.sources.table.ROWS_PER_WRITER", 0.5)
        monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)


@pytest.fixture
def deliveries(spark):
    keys = ((ticker, date) for ticker in TICKERS for date in WEEK_DATES)
    return delivered(
        spark, *(make_price_bar(bar_id, *key) for bar_id, key in enumerate(keys))
    )


def stored(spark, *bars):
    return create_df(spark, INPUT_SCHEMAS["stock_prices"], bars)


def delivered(spark, *bars):
    return create_df(spark, INPUT_SCHEMAS["vendor_bars"], bars)


def make_counting_latest_bars(row_counts):
    """Wrap ``latest_bars`` to record the number of rows entering its shuffle."""

    def counting_latest_bars(bars_df):
        row_counts.append(bars_df.count())
        return vendor.latest_bars(bars_df)

    return counting_latest_bars


def test_migration_shuffles_prices_once_and_writes_sorted_files(
    spark, warehouse, price_shuffles
):
    bars = [
        make_price_bar(n, ticker, WEEK_DATES[n % 5])
        for n, ticker in enumerate(reversed(TICKERS * 2))
    ]
    migrated_df = loads.migrate_legacy_prices(warehouse.prices, stored(spark, *bars))
    assert len(price_shuffles) == 1 and migrated_df.count() == len(TICKERS)
    for file in migrated_df.inputFiles():
        keys = collect_rows(pq.read_table(file, columns=["ticker", "date"]))
        assert keys == sorted(keys)


def test_migration_keeps_first_bar_per_new_key(spark, warehouse, any_layout):
    bars = [
        make_price_bar(2, "A", WEEK_DATES[0]),
        make_price_bar(1, " A", WEEK_DATES[0], None),
        make_price_bar(None, "A", WEEK_DATES[0]),
    ]
    bars += [make_price_bar(3, "B", "2024-01-02")] * 2 + [
        make_price_bar(None, "C", WEEK_DATES[0]),
        make_price_bar(4, None, WEEK_DATES[0]),
    ]
    expected_df = deduplicate_stored_bars(stored(spark, *bars))
    for batch in (bars, [make_price_bar(0, "A", WEEK_DATES[0], 5.0)]):
        loads.migrate_legacy_prices(warehouse.prices, stored(spark, *batch))
    assert_same_rows(warehouse.prices.read().select(expected_df.columns), expected_df)


def test_vendor_bars_are_prefiltered_when_ranges_exceed_broadcast_limit(
    spark, deliveries, monkeypatch
):
    row_counts, missing_date = [], day(WEEK_DATES[1])
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 4)
    monkeypatch.setattr(
        fetch_plan, "latest_bars", make_counting_latest_bars(row_counts)
    )
    schema = "first_missing_date date, last_missing_date date, priority long, tickers array<string>"
    batches_df = create_df(
        spark, schema, [(missing_date, missing_date, 7, TICKERS[:20])]
    )
    matched_df = fetch_plan.get_bars_for_batches(deliveries, batches_df).select(
        "ticker", "date", "priority"
    )
    assert collect_sorted_rows(matched_df) == [
        (ticker, missing_date, 7) for ticker in TICKERS[:20]
    ]
    assert 20 < row_counts[0] < len(TICKERS)


def test_upsert_shuffles_prices_once(spark, warehouse, inputs, monkeypatch, capsys):
    tables = {
        "stock_prices": [make_price_bar(1, "A", WEEK_DATES[0])],
        "vendor_bars": [make_price_bar(1, "A", WEEK_DATES[0], 11.0)],
    }
    data = MarketData(spark, inputs(**tables))
    price_table = data.seeded_warehouse(warehouse.folder).prices
    written_rows = []

    def fake_save(writer, *_, **__):
        written_rows.extend(writer._df.collect())
        writer._df.explain()

    monkeypatch.setattr(DataFrameWriter, "save", fake_save)
    monkeypatch.setattr(
        DataFrameWriter, "parquet", lambda *_: pytest.fail("a copy is written")
    )
    loads.upsert_corrections(price_table, data.deliveries)
    plan = capsys.readouterr().out.partition("Initial Plan")[0]
    assert [row.open for row in written_rows] == [11.0]
    assert len(re.findall(r"- Exchange hashpartitioning.*(?:share|ticker)", plan)) == 1


def test_upsert_rewrites_only_changed_partitions(spark, warehouse, any_layout):
    price_table = warehouse.prices
    old_date = "2024-01-02"
    bars = [
        make_price_bar(1, "A", old_date),
        make_price_bar(2, "A", WEEK_DATES[0], None),
        make_price_bar(3, "B", WEEK_DATES[0]),
    ]
    loads.migrate_legacy_prices(price_table, stored(spark, *bars))
    unchanged_folders = price_table.live_folders(["2024-01"])
    bars = [
        make_price_bar(5, "A", old_date),
        make_price_bar(6, "A", WEEK_DATES[0], 6.0),
        make_price_bar(7, "A", WEEK_DATES[0], 7.0, "2025-10-28"),
    ]
    corrections_df = delivered(spark, *bars, make_price_bar(8, "C", WEEK_DATES[1]))
    loads.upsert_corrections(price_table, corrections_df)
    folders_after_upsert = price_table.live_folders()
    loads.upsert_corrections(price_table, corrections_df)
    assert (
        price_table.live_folders() == folders_after_upsert
        and price_table.live_folders(["2024-01"]) == unchanged_folders
    )
    assert collect_sorted_rows(
        price_table.read().select("ticker", "id", "bar_id", "open", "origin")
    ) == [
        ("A", 1, None, 10.0, "stored"),
        ("A", 2, 6, 6.0, "corrected"),
        ("B", 3, None, 10.0, "stored"),
        ("C", None, 8, 10.0, "fetched"),
    ]


def test_vendor_bars_are_prefiltered_when_gaps_exceed_broadcast_limit(
    spark, empty, deliveries, monkeypatch
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 4)
    row_counts = []
    calendar = MarketData(spark, empty).calendar
    gap_spans = [(ticker, calendar.size, calendar.size) for ticker in TICKERS[:20]]
    gaps_df = masks.encode_spans(
        create_df(spark, "ticker string, first_no int, last_no int", gap_spans)
    )
    matched_df = gaps.deduplicate_masked_bars(
        deliveries,
        make_counting_latest_bars(row_counts),
        gaps_df,
        col("mask"),
        calendar,
    )
    assert collect_sorted_rows(matched_df.select("ticker", "date")) == [
        (t, day(WEEK_DATES[-1])) for t in TICKERS[:20]
    ]
    assert 20 < row_counts[0] < len(TICKERS)


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_micro_batch_is_shuffled_once(
    spark, warehouse, price_shuffles, tmp_path, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    loads.migrate_legacy_prices(
        warehouse.prices, stored(spark, make_price_bar(9, "A", WEEK_DATES[0], None))
    )
    bars = [
        make_price_bar(1, "A", WEEK_DATES[0]),
        make_price_bar(3, "B", WEEK_DATES[0], 3.0),
        make_price_bar(2, "B", WEEK_DATES[0], 2.0),
    ]
    landing_dir = str(tmp_path / "landing")
    delivered(spark, *bars, *bars).write.parquet(landing_dir)
    price_shuffles.clear()
    run_available_now(
        ingest_prices(read_input_stream(spark, landing_dir, "vendor_bars"), warehouse)
    )
    assert len(price_shuffles) == 1
    prices_df = warehouse.prices.read().select("ticker", "bar_id", "open")
    assert collect_sorted_rows(prices_df) == [("A", None, None), ("B", 2, 2.0)]
