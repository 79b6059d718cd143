import pytest

from gapwright import cli
from gapwright.lookback import Lookback
from gapwright.plans.catalog import get_all_queries
from gapwright.plans.data import MarketData
from gapwright.sources.inputs import read_input
from gapwright.streaming.gap_monitor import get_status_table
from gapwright.streaming.requests import get_rate_table
from tests.support import make_price_bar, day, collect_rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_describes_every_query(capsys):
    cli.main(["list"])
    lines = [line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()]
    assert [name for name, _ in lines] == list(get_all_queries())


def test_run_applies_lookback_options_and_writes_output(spark, inputs, tmp_path):
    input_dir = inputs(index_companies=[("AAA",)])
    output_dir = str(tmp_path / "ranges")
    lookback_args = ["--run-date", "2024-03-04", "--delay", "-3", "--months", "1"]
    cli.main(
        [
            "run",
            "missing_price_ranges",
            "--inputs",
            input_dir,
            "--output",
            output_dir,
            *lookback_args,
        ]
    )
    output_rows = collect_rows(spark.read.parquet(output_dir))
    assert output_rows == [("AAA", day("2024-01-31"), day("2024-02-29"), 22)]


@pytest.mark.parametrize("option", [["--warehouse", "somewhere"], ["--months", "3"]])
def test_run_rejects_options_unsupported_by_query(empty, option):
    with pytest.raises(SystemExit, match=option[0]):
        cli.main(["run", "clean_prices", "--inputs", empty, *option])


def test_superseded_lists_stale_directories_for_all_tables(spark, warehouse, capsys):
    for _ in range(2):
        warehouse.publish("reports/daily", spark.range(1))
    cli.main(["superseded", "--warehouse", warehouse.folder])
    assert (
        capsys.readouterr().out
        == f"{warehouse.folder}/reports/daily/000000001-replace\n"
    )


def test_sql_can_query_input_tables(inputs, tmp_path, capsys):
    sql_file = tmp_path / "members.sql"
    sql_file.write_text("SELECT lower(symbol) FROM index_companies")
    cli.main(["sql", str(sql_file), "--inputs", inputs(index_companies=[("AAA",)])])
    assert "aaa" in capsys.readouterr().out


def test_sync_writes_queryable_snapshot(spark, inputs, warehouse, tmp_path):
    input_dir = inputs(stock_prices=[make_price_bar(1, "AAA", "2025-01-02")])
    MarketData(spark, input_dir).seeded_warehouse(warehouse.folder)
    jdbc_url = f"jdbc:derby:memory:{tmp_path.name};create=true"
    snapshot_dir = str(tmp_path / "copy")
    cli.main(
        [
            "sync",
            "--warehouse",
            warehouse.folder,
            "--url",
            jdbc_url,
            "--output",
            snapshot_dir,
        ]
    )
    assert collect_rows(MarketData(spark, snapshot_dir).prices.select("ticker")) == [
        ("AAA",)
    ]


def test_stream_processes_available_data_and_terminates(
    spark, awkward, warehouse, tmp_path
):
    requests_df = read_input(spark, awkward, "fetch_requests")
    landing_dir = str(tmp_path / "landing")
    requests_df.write.parquet(landing_dir)
    cli.main(
        [
            "stream",
            "request_rates",
            "--landing",
            landing_dir,
            "--warehouse",
            warehouse.folder,
        ]
    )
    assert collect_rows(get_rate_table(warehouse).read().groupBy().sum("requests")) == [
        (requests_df.count(),)
    ]


def test_monitor_counts_gaps_closed_by_incoming_bars(
    spark, inputs, warehouse, tmp_path
):
    input_dir = inputs(
        index_companies=[("AAA",)], vendor_bars=[make_price_bar(1, "AAA", "2024-02-01")]
    )
    landing_dir = str(tmp_path / "landing")
    lookback = Lookback(day("2024-03-01"), 1)
    read_input(spark, input_dir, "vendor_bars").write.parquet(landing_dir)
    path_args = [
        "--inputs",
        input_dir,
        "--landing",
        landing_dir,
        "--warehouse",
        warehouse.folder,
    ]
    cli.main(["monitor", *path_args, "--run-date", "2024-03-01", "--months", "1"])
    status_df = get_status_table(
        warehouse, MarketData(spark, input_dir, lookback).calendar
    ).read()
    assert collect_rows(status_df.select("closed", "still_open")) == [(1, 21)]
