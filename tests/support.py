"""Test helpers for building input data and comparing results."""

import datetime as dt
import importlib
import importlib.util
import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gapwright.schemas import INPUT_SCHEMAS

day = dt.date.fromisoformat
parse_timestamp = dt.datetime.fromisoformat


def create_arrow_table(schema: str, rows) -> pa.Table:
    """Build an Arrow table from dicts or tuples in schema order. Omitted values are null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(spark, schema: str, rows):
    return spark.createDataFrame(create_arrow_table(schema, rows), schema)


def write_inputs(folder: Path, **tables) -> str:
    assert tables.keys() <= INPUT_SCHEMAS.keys()
    for name, schema in INPUT_SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def read_input_rows(folder: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


def make_price_bar(row_id, ticker, date, price=10.0, stamp="2025-10-31 22:00"):
    """Build a stock_prices or vendor_bars row with identical OHLC prices."""
    return (
        row_id,
        ticker,
        day(date),
        price,
        price,
        price,
        price,
        100,
        parse_timestamp(stamp),
    )


def get_reference_sql(query) -> str | None:
    """Return the query's reference SQL from its companion ``_sql`` module, or None if absent."""
    module_name = f"{query.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), query.__name__.upper(), None
        )
    return None


def run_sql(folder: str, sql: str) -> pa.Table:
    with duckdb.connect() as conn:
        for name in INPUT_SCHEMAS:
            conn.register(name, pq.read_table(f"{folder}/{name}.parquet"))
        return pa.table(conn.sql(sql))


def collect_rows(result) -> list[tuple]:
    """Return the rows of a DataFrame or Arrow table as tuples, without sorting."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*(column.to_pylist() for column in table.columns)))


def collect_sorted_rows(result) -> list[tuple]:
    """Return the rows of a result or list in deterministic order, using floats only to break ties."""

    def sort_key(row):
        return [repr(value) for value in row if not isinstance(value, float)], repr(row)

    return sorted(
        result if isinstance(result, list) else collect_rows(result), key=sort_key
    )


def assert_same_rows(actual, expected) -> None:
    def values_match(left, right):
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-10, abs_tol=1e-12)
        return left == right

    actual = collect_sorted_rows(actual)
    expected = collect_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
