"""Queries that clean the member list, change log and price tables."""

from __future__ import annotations

from importlib.resources import files

from pyspark.sql import DataFrame, SparkSession

from gapwright.jobs.quarantine import quarantine_unparseable_changes
from gapwright.plans.data import MarketData
from gapwright.sources.sql_files import run_sql_file
from gapwright.sources.warehouse import Warehouse


def clean_companies(spark: SparkSession, folder: str) -> DataFrame:
    """Trim and deduplicate the member list, and parse the founding year as an integer."""
    return MarketData(spark, folder).companies


def clean_changes(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Parse and deduplicate the change log, and quarantine rows with an unparseable date."""
    data = MarketData(spark, folder)
    quarantine_unparseable_changes(
        Warehouse(spark, warehouse), data.raw("index_changes")
    )
    return data.changes


def clean_prices(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate stored bars by ticker and date, and replace non-finite prices with null."""
    return MarketData(spark, folder).prices


def vendor_tickers(spark: SparkSession, folder: str) -> DataFrame:
    """Return current member tickers in the vendor's format, using a packaged SQL file."""
    tables = {"index_companies": MarketData(spark, folder).raw("index_companies")}
    return run_sql_file(spark, files(__package__) / "vendor_tickers.sql", tables)
