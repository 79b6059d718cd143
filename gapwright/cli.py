"""Keep the daily price history of a stock index complete."""

from __future__ import annotations

import argparse
import datetime as dt
import inspect
import json
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gapwright.jobs.database_sync import TABLES, OperationalTables
from gapwright.lookback import Lookback
from gapwright.plans.catalog import get_all_queries
from gapwright.plans.data import MarketData
from gapwright.schemas import INPUT_SCHEMAS
from gapwright.session import build_session
from gapwright.sources.database import Database
from gapwright.sources.inputs import has_input, read_input_stream, read_input
from gapwright.sources.sql_files import run_sql_file
from gapwright.sources.warehouse import Warehouse
from gapwright.streaming import audit, gap_monitor, pages, prices, requests
from gapwright.streaming.runner import run_available_now

# Maps each stream name to its job and the input table whose schema it expects.
_STREAMS = {
    "price_ingest": (prices.ingest_prices, "vendor_bars"),
    "latest_quotes": (prices.track_quotes, "vendor_bars"),
    "page_refresh": (pages.refresh_pages, "page_snapshots"),
    "change_audit": (audit.audit_changes, "index_changes"),
    "request_rates": (requests.count_requests, "fetch_requests"),
}
# Maps each `run` option to the parameter a query must accept for the option to apply.
_QUERY_OPTIONS = {
    "run_date": "lookback",
    "delay": "lookback",
    "months": "lookback",
    "warehouse": "warehouse",
}


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("gapwright").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="gapwright", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    subparsers.add_parser("list", help="show the queries and jobs").set_defaults(
        command=_list_queries
    )

    query_args = argparse.ArgumentParser(add_help=False)
    query_args.add_argument(
        "--inputs", required=True, help="folder of the input tables"
    )
    query_args.add_argument(
        "--output", help="new folder for the result; default: show its first rows"
    )

    lookback_args = argparse.ArgumentParser(add_help=False)
    lookback_args.add_argument(
        "--run-date", type=dt.date.fromisoformat, help="default: today"
    )
    lookback_args.add_argument(
        "--delay", type=int, help="days to add to the run date; may be negative"
    )
    lookback_args.add_argument("--months", type=int, help=f"default: {Lookback.months}")

    stream_args = argparse.ArgumentParser(add_help=False)
    stream_args.add_argument(
        "--landing", required=True, help="folder in which Parquet files arrive"
    )
    stream_args.add_argument("--warehouse", required=True)
    stream_args.add_argument(
        "--every", help="interval like '5 minutes'; default: catch up and stop"
    )
    stream_args.add_argument(
        "--files-per-batch",
        type=int,
        default=1000,
        help="oldest first; default: %(default)s",
    )

    database_args = argparse.ArgumentParser(add_help=False)
    database_args.add_argument("--url", required=True, help="JDBC url")
    database_args.add_argument(
        "--properties", type=Path, help="JSON file with user, password and so on"
    )
    for table in TABLES:
        option = f"--{table.replace('_', '-')}"
        database_args.add_argument(
            option, default=table, metavar="NAME", help="name of that table"
        )

    run = subparsers.add_parser(
        "run", parents=[query_args, lookback_args], help="run a query or job"
    )
    run.add_argument("name", choices=get_all_queries(), metavar="NAME")
    run.add_argument(
        "--warehouse", help="folder of the tables that jobs keep and reports read"
    )
    run.set_defaults(command=_run)

    sql = subparsers.add_parser(
        "sql", parents=[query_args], help="run a .sql file on the input tables"
    )
    sql.add_argument("file", type=Path)
    sql.set_defaults(command=_sql)

    stream = subparsers.add_parser(
        "stream", parents=[stream_args], help="process files as they arrive"
    )
    stream.add_argument("name", choices=_STREAMS)
    stream.set_defaults(command=_run_stream)

    monitor = subparsers.add_parser(
        "monitor", parents=[stream_args, lookback_args], help="watch gaps close"
    )
    monitor.add_argument(
        "--inputs", required=True, help="the input tables whose gaps to watch"
    )
    monitor.set_defaults(command=_run_monitor)

    setup = subparsers.add_parser(
        "setup", parents=[database_args], help="create the database's tables"
    )
    setup.set_defaults(
        command=lambda options: _build_operational_tables(options).create()
    )

    superseded = subparsers.add_parser(
        "superseded", help="list folders that no table needs any more"
    )
    superseded.add_argument("--warehouse", required=True)
    superseded.set_defaults(command=_list_superseded_folders)

    sync = subparsers.add_parser(
        "sync", parents=[database_args], help="exchange tables with a database"
    )
    sync.add_argument("--warehouse", required=True)
    sync.add_argument(
        "--output", required=True, help="new folder for a copy of the database"
    )
    sync.set_defaults(command=_run_sync)
    return parser


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in get_all_queries().items():
        print(f"{name:33}{inspect.getdoc(query).splitlines()[0]}")


def _build_lookback(options: argparse.Namespace) -> Lookback:
    months = Lookback.months if options.months is None else options.months
    return Lookback(options.run_date or dt.date.today(), months).delayed(
        options.delay or 0
    )


def _run(options: argparse.Namespace) -> None:
    query = get_all_queries()[options.name]
    parameters = inspect.signature(query).parameters
    for option, parameter in _QUERY_OPTIONS.items():
        if getattr(options, option) is not None and parameter not in parameters:
            raise SystemExit(
                f"{options.name} has no use for --{option.replace('_', '-')}"
            )
    available_kwargs = {
        "lookback": _build_lookback(options),
        "warehouse": options.warehouse,
    }
    query_kwargs = {
        name: value for name, value in available_kwargs.items() if name in parameters
    }
    _write_or_show(
        query(build_session(), options.inputs, **query_kwargs), options.output
    )


def _sql(options: argparse.Namespace) -> None:
    spark, input_dir = build_session(), options.inputs
    names = (name for name in INPUT_SCHEMAS if has_input(spark, input_dir, name))
    tables = {name: read_input(spark, input_dir, name) for name in names}
    _write_or_show(run_sql_file(spark, options.file, tables), options.output)


def _write_or_show(result: DataFrame, output: str | None) -> None:
    if output:
        result.write.parquet(output)
    else:
        result.show(truncate=40)


def _run_stream(options: argparse.Namespace) -> None:
    spark = build_session()
    job, table = _STREAMS[options.name]
    input_stream = read_input_stream(
        spark, options.landing, table, options.files_per_batch
    )
    _start(job(input_stream, Warehouse(spark, options.warehouse)), options.every)


def _run_monitor(options: argparse.Namespace) -> None:
    spark = build_session()
    data = MarketData(
        spark, options.inputs, _build_lookback(options), options.warehouse
    )
    bars = read_input_stream(
        spark, options.landing, "vendor_bars", options.files_per_batch
    )
    warehouse = Warehouse(spark, options.warehouse)
    _start(
        gap_monitor.monitor_gaps(bars, warehouse, data.gaps, data.calendar),
        options.every,
    )


def _start(writer: DataStreamWriter, interval: str | None) -> None:
    if interval:
        writer.trigger(processingTime=interval).start().awaitTermination()
    else:
        run_available_now(writer)


def _list_superseded_folders(options: argparse.Namespace) -> None:
    for folder in Warehouse(build_session(), options.warehouse).superseded_folders():
        print(folder)


def _build_operational_tables(options: argparse.Namespace) -> OperationalTables:
    properties = (
        json.loads(options.properties.read_text()) if options.properties else {}
    )
    table_names = {table: getattr(options, table) for table in TABLES}
    return OperationalTables(
        Database(build_session(), options.url, properties), table_names
    )


def _run_sync(options: argparse.Namespace) -> None:
    warehouse = Warehouse(build_session(), options.warehouse)
    tables = (
        table.read()
        for table in (warehouse.members, warehouse.changes, warehouse.prices)
    )
    _build_operational_tables(options).synchronize(*tables, options.output).show()
