"""Test that streaming results are independent of batch boundaries, arrival order and crashes."""

import os
from functools import partial

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, pmod, xxhash64

from gapwright.jobs.refresh import read_stored_records
from gapwright.operators.cleaning import undated_changes
from gapwright.plans import streams, streams_sql
from gapwright.plans.data import MarketData
from gapwright.schemas import INPUT_SCHEMAS
from gapwright.sources.inputs import read_input_stream, read_input
from gapwright.streaming import audit, gap_monitor, pages, prices, requests, runner
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    make_price_bar,
    collect_rows,
    parse_timestamp,
    run_sql,
)


@pytest.fixture
def feed(spark, awkward, warehouse, stopper, tmp_path):
    """Stream an input table in batches, crashing the job once per batch to force a replay."""

    def feed_batches(table_name, job, crash_after, batch_filters=None):
        input_df = read_input(spark, awkward, table_name)
        landing_dir = str(tmp_path / "landing")
        hash_filters = [
            pmod(xxhash64(input_df.columns[0]), lit(3)) == bucket for bucket in range(3)
        ]

        def run_stream():
            runner.run_available_now(
                job(
                    read_input_stream(
                        spark, landing_dir, table_name, files_per_batch=1
                    ),
                    warehouse,
                )
            )

        for batch_filter, num_writes in zip(
            batch_filters or hash_filters, crash_after, strict=True
        ):
            input_df.filter(batch_filter).write.parquet(landing_dir, mode="append")
            assert stopper.stops(run_stream, warehouse, num_writes)
            run_stream()

    return feed_batches


def test_price_ingest(spark, awkward, warehouse, feed):
    MarketData(spark, awkward).seeded_warehouse(warehouse.folder)
    in_order_then_duplicates = ["bar_id < 2000", "bar_id >= 2000", "bar_id % 2 = 0"]
    feed("vendor_bars", prices.ingest_prices, (1, 1, 1), in_order_then_duplicates)
    expected = run_sql(awkward, streams_sql.STREAM_PRICE_INGEST)
    assert_same_rows(warehouse.prices.read().select(expected.column_names), expected)


def test_latest_quotes(awkward, warehouse, feed):
    feed("vendor_bars", prices.track_quotes, crash_after=(1, 1, 1))
    quotes_df = prices.get_quote_table(warehouse).read().drop("bars")
    assert_same_rows(quotes_df, run_sql(awkward, streams_sql.STREAM_LATEST_QUOTES))


def test_gap_monitor(spark, awkward, warehouse, feed):
    data = MarketData(spark, awkward)
    job = partial(gap_monitor.monitor_gaps, gaps=data.gaps, calendar=data.calendar)
    feed("vendor_bars", job, crash_after=(1, 1, 2))
    status_df = gap_monitor.get_status_table(warehouse, data.calendar).read()
    assert_same_rows(status_df, run_sql(awkward, streams_sql.STREAM_GAP_MONITOR))


def test_page_refresh(spark, awkward, warehouse, feed):
    feed("page_snapshots", pages.refresh_pages, crash_after=(1, 2, 1))
    stored_df = read_stored_records(warehouse).drop("last_modified")
    assert_same_rows(stored_df, streams.stream_page_refresh(spark, awkward))


def test_change_audit(spark, awkward, warehouse, feed):
    feed("index_changes", audit.audit_changes, crash_after=(1, 2, 3))
    audit_df = audit.get_verdict_table(warehouse).read()
    assert_same_rows(audit_df, run_sql(awkward, streams_sql.STREAM_CHANGE_AUDIT))
    undated_df = undated_changes(read_input(spark, awkward, "index_changes"))
    assert_same_rows(audit.get_undated_table(warehouse).read(), undated_df)


def test_request_rates(awkward, warehouse, feed):
    feed("fetch_requests", requests.count_requests, crash_after=(1, 1, 1))
    rates_df = requests.get_rate_table(warehouse).read()
    assert_same_rows(rates_df, run_sql(awkward, streams_sql.STREAM_REQUEST_RATES))


def test_replaying_appended_input_counts_only_new_rows(spark, inputs, warehouse):
    for num_requests in (3, 3, 5):
        input_dir = inputs(
            fetch_requests=[
                (n, parse_timestamp("2025-01-02 09:15")) for n in range(num_requests)
            ]
        )
        rates_df = streams.stream_request_rates(spark, input_dir, warehouse.folder)
        assert collect_rows(rates_df.select("requests")) == [(num_requests,)]


def test_long_running_stream_compacts_small_appends(
    spark, inputs, warehouse, monkeypatch
):
    monkeypatch.setattr(runner, "MAX_FOLDERS", 1)
    input_dir = inputs(
        vendor_bars=[make_price_bar(n, "AAA", f"2025-01-0{n}") for n in (2, 3)]
    )
    assert streams.stream_price_ingest(spark, input_dir, warehouse.folder).count() == 2
    assert len(warehouse.prices.live_folders()) == 1


def test_file_with_old_modification_time_is_still_ingested(spark, warehouse, tmp_path):
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()
    for bar_id, modified_date in ((2, "2025-01-02"), (3, "2020-01-02")):
        file = landing_dir / f"{bar_id}.parquet"
        bars = [make_price_bar(bar_id, "AAA", modified_date)]
        pq.write_table(create_arrow_table(INPUT_SCHEMAS["vendor_bars"], bars), file)
        os.utime(file, (parse_timestamp(modified_date).timestamp(),) * 2)
        stream_df = read_input_stream(spark, str(landing_dir), "vendor_bars")
        runner.run_available_now(prices.ingest_prices(stream_df, warehouse))
    assert warehouse.prices.read().filter("created_at IS NOT NULL").count() == 2


def test_late_arriving_removal_resolves_repeated_addition(spark, inputs, warehouse):
    changes = [
        (1, "May 1, 2001", "AAA"),
        (2, "May 1, 2021", "AAA"),
        (3, "May 1, 2011", "", "", "AAA"),
    ]
    for num_changes, expected_invalid in ((2, 1), (3, 0)):
        input_dir = inputs(index_changes=changes[:num_changes])
        audit_df = streams.stream_change_audit(spark, input_dir, warehouse.folder)
        assert collect_rows(audit_df.select("actions", "invalid_actions")) == [
            (num_changes, expected_invalid)
        ]
