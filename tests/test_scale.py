"""Test the query plan properties needed to scale to large, skewed inputs."""

import re
from contextlib import contextmanager

import pytest
from pyspark.sql.functions import col, lit, nullif, spark_partition_id, when, xxhash64

from gapwright.operators import masks, skew
from gapwright.operators.gaps import deduplicate_masked_bars
from gapwright.operators.pages import get_snapshots_for_versions
from gapwright.operators.vendor import latest_bars
from gapwright.plans import (
    audit,
    completeness,
    gaps,
    loads,
    market,
    membership,
    pages,
    streams,
    vendor,
)
from gapwright.plans.data import MarketData
from gapwright.schemas import INPUT_SCHEMAS
from gapwright.sources.inputs import read_input, write_input
from gapwright.sources.scratch import materialize
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    run_sql,
    get_reference_sql,
)

SKEW_AWARE_QUERIES = [
    audit.flag_changes,
    gaps.fetch_batches,
    market.price_bar_validation,
    membership.seat_succession_chains,
    membership.ticker_rename_groups,
    pages.constituent_history,
    vendor.fetch_bars,
    vendor.repeated_failed_requests,
    vendor.vendor_revision_history,
]
SIZE_AWARE_QUERIES = [
    gaps.incremental_gap_update,
    loads.backfill_polling_rounds,
    loads.backfill_prices,
    loads.backfill_resume,
    streams.stream_gap_monitor,
]


@contextmanager
def settings(spark, **values):
    overrides = {f"spark.sql.{key}": value for key, value in values.items()}
    for key, value in overrides.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in overrides:
            spark.conf.unset(key)


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE coalescing, which would merge the small test data into one partition."""
    with settings(spark, **{"adaptive.coalescePartitions.enabled": False}):
        yield


@pytest.fixture
def plan_of(capsys):
    def get_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return get_plan


@pytest.fixture
def lopsided(spark):
    """Return a skewed DataFrame in which a third of the rows have key 0."""
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 1000 + 1)
    return spark.range(6 * skew.MIN_HOT_ROWS).withColumn("key", key)


def test_find_hot_keys_matches_only_the_skewed_key(lopsided):
    is_hot = skew.find_hot_keys(lopsided, ["key"])
    assert collect_rows(lopsided.where(is_hot).select("key").distinct()) == [(0,)]
    assert skew.find_hot_keys(lopsided.where("key > 0"), ["key"]) is None


def test_salted_join_distributes_hot_key_across_partitions(
    spark, lopsided, uncoalesced
):
    lookup_df = spark.range(1001).toDF("key").hint("merge")
    joined_df = skew.salted_join(lopsided, lookup_df, ["key"], "inner", spread_by="id")
    partition_sizes = [
        size
        for _, size in collect_rows(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == lopsided.count()
    assert max(partition_sizes) < 0.3 * sum(partition_sizes)


def test_partitioned_sequencing_matches_single_window(spark, uncoalesced):
    key = when(col("id") % 9 > 0, (col("id") % 100 == 1).cast("int"))
    value = nullif(col("id") % 4, lit(0))
    df = spark.range(2000).withColumns({"key": key, "value": value})
    args = (df, ["key"], ["id"], ["value"])
    assert_same_rows(skew.sequence_in_slices(*args), skew.sequence_in_one_task(*args))


@pytest.mark.parametrize("query", SKEW_AWARE_QUERIES, ids=lambda query: query.__name__)
def test_hot_keys_do_not_change_the_result(
    spark, awkward, monkeypatch, uncoalesced, query
):
    sql = get_reference_sql(query)
    expected = run_sql(awkward, sql) if sql else query(spark, awkward).toArrow()
    monkeypatch.setattr(skew, "find_hot_keys", lambda _, keys: xxhash64(*keys) % 3 != 0)
    monkeypatch.setattr(skew, "MIN_HOT_ROWS", 2)
    assert_same_rows(query(spark, awkward), expected)


@pytest.mark.parametrize("query", SIZE_AWARE_QUERIES, ids=lambda query: query.__name__)
def test_gaps_exceeding_broadcast_limit_do_not_change_the_result(
    spark, awkward, monkeypatch, query
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    with settings(spark, autoBroadcastJoinThreshold=-1):
        assert_same_rows(
            query(spark, awkward), run_sql(awkward, get_reference_sql(query))
        )


def test_vendor_bars_are_shuffled_once_without_broadcast(
    spark, sample, monkeypatch, plan_of
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", 0)
    data = MarketData(spark, sample)
    gaps_df = materialize(data.gaps)
    plan = plan_of(
        deduplicate_masked_bars(
            data.deliveries, latest_bars, gaps_df, col("missing"), data.calendar
        )
    )
    assert "Broadcast" not in plan and "partial_max" in plan
    assert (
        plan.count("hashpartitioning") == 2
    ), "one for the deliveries and one for the holes"


@pytest.mark.parametrize("broadcast_rows", [0, 10])
def test_gap_date_ranges_are_pushed_down_to_vendor_scan(
    spark, sample, monkeypatch, plan_of, broadcast_rows
):
    monkeypatch.setattr(skew, "MAX_BROADCAST_ROWS", broadcast_rows)
    data = MarketData(spark, sample)
    dates = data.calendar.dates
    last_no = data.calendar.size
    gap_spans = [("ZUVO", 3, 4), ("ZUVO", last_no, last_no)]
    gaps_df = masks.encode_spans(
        create_df(spark, "ticker string, first_no int, last_no int", gap_spans)
    )
    bars_df = deduplicate_masked_bars(
        data.deliveries, latest_bars, gaps_df, col("mask"), data.calendar
    )
    early_filter, late_filter = (
        f"And(GreaterThanOrEqual(date,{start}),LessThanOrEqual(date,{end}))"
        for start, end in (dates[2:4], dates[-1:] * 2)
    )
    assert f"Or({early_filter},{late_filter})" in plan_of(bars_df)
    is_in_gap = (col("ticker") == "ZUVO") & col("date").isin(*dates[2:4], dates[-1])
    assert not bars_df.isEmpty()
    assert_same_rows(bars_df, latest_bars(data.deliveries).where(is_in_gap))


def test_min_fetch_id_is_pushed_down_to_snapshot_scan(spark, sample, plan_of):
    snapshots_df = read_input(spark, sample, "page_snapshots")
    requested_ids = sorted(
        collect_rows(snapshots_df.where("status = 200").select("fetch_id"))
    )[-5::2]
    versions_df = create_df(spark, "fetch_id bigint", requested_ids)
    matched_df = get_snapshots_for_versions(versions_df, snapshots_df)
    assert f"GreaterThanOrEqual(fetch_id,{requested_ids[0][0]})" in plan_of(matched_df)
    assert_same_rows(matched_df.select("fetch_id"), requested_ids)
    assert get_snapshots_for_versions(versions_df.limit(0), snapshots_df).isEmpty()


def test_gap_detection_avoids_joins_and_prunes_columns_and_dates(
    spark, sample, plan_of
):
    plan = plan_of(gaps.missing_price_ranges(spark, sample))
    assert not re.search("Join|SinglePartition", plan)
    assert "ReadSchema: struct<id:bigint,ticker:string,date:date,open:double>" in plan
    assert "GreaterThanOrEqual(date,2020-11-06)" in plan


@pytest.mark.parametrize(
    "query",
    [
        completeness.gap_causes,
        completeness.lookback_completeness,
        completeness.unexpected_prices,
        market.member_daily_returns,
        membership.membership_timeline,
        pages.html_table_cells,
        vendor.bars_wide_to_long,
        vendor.fetch_bars,
    ],
    ids=lambda query: query.__name__,
)
def test_plans_have_no_python_udfs_or_nested_loop_joins(spark, sample, plan_of, query):
    plan = plan_of(query(spark, sample))
    assert not re.search("EvalPython|InPandas|InArrow|Cartesian|NestedLoop", plan)


def test_pages_are_parsed_once(spark, sample, plan_of):
    assert plan_of(pages.page_records(spark, sample)).count("(?-i:changes)(?=") == 1


def test_results_are_independent_of_input_partitioning(spark, awkward, tmp_path):
    for table_name in INPUT_SCHEMAS:
        write_input(
            read_input(spark, awkward, table_name).repartition(5),
            str(tmp_path),
            table_name,
        )
    for query in (
        gaps.missing_price_days,
        vendor.bars_wide_to_long,
        streams.stream_price_ingest,
    ):
        assert_same_rows(
            query(spark, str(tmp_path)), run_sql(awkward, get_reference_sql(query))
        )


def test_audit_results_are_sorted(spark, awkward):
    for query in (audit.alternation_audit, audit.suspect_history):
        keys = [row[:2] for row in collect_rows(query(spark, awkward))]
        assert keys == sorted(keys)
