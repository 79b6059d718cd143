"""Change detection, HTML table parsing and loading for the index web pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gapwright.jobs import refresh
from gapwright.jobs.quarantine import quarantine
from gapwright.operators import pages
from gapwright.plans.data import MarketData
from gapwright.sources.scratch import materialize
from gapwright.sources.warehouse import Warehouse


def changed_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Return pages whose latest version is newer than their stored last-modified marker."""
    data = MarketData(spark, folder)
    return pages.find_changed_pages(data.raw("page_snapshots"), data.raw("page_state"))


def html_table_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Extract snake_case column names from the member and change tables, resolving cell spans."""
    return pages.extract_table_headers(_load_page_tables(spark, folder))


def html_table_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the text of every data cell in the member and change tables."""
    return pages.extract_table_cells(pages.data_rows(_load_page_tables(spark, folder)))


def html_table_records(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Map cells to their headers as record fields, quarantining rows with the wrong cell count."""
    rows = materialize(pages.data_rows(_load_page_tables(spark, folder)))
    quarantine(Warehouse(spark, warehouse), "page_rows", pages.rejected_rows(rows))
    return pages.extract_record_fields(rows)


def page_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parse every page version into records with the columns of the member and change tables."""
    return pages.parse_records(MarketData(spark, folder).pages)


def page_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report renamed headers, missing tables and rejected rows for each fetched page."""
    return pages.build_parse_report(_load_page_tables(spark, folder))


def constituent_history(spark: SparkSession, folder: str) -> DataFrame:
    """Track changes to each listed company's name, sector and headquarters across page versions."""
    return pages.build_constituent_history(MarketData(spark, folder).pages)


def member_list_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Return tickers that differ between the latest pages and the stored member list."""
    data = MarketData(spark, folder)
    return pages.detect_member_list_drift(data.pages, data.raw("index_companies"))


def refresh_index_tables(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Load the changed pages into the member and change tables, and return both tables.

    If the warehouse has no page marker table, it is seeded from ``page_state``.
    """
    data = MarketData(spark, folder)
    target = Warehouse(spark, warehouse)
    if not target.page_markers.exists():
        target.page_markers.replace(data.raw("page_state"))
    refresh.refresh_index_tables(target, data.raw("page_snapshots"))
    return refresh.read_stored_records(target).drop("fetch_id", "last_modified")


def _load_page_tables(spark: SparkSession, folder: str) -> DataFrame:
    return pages.page_tables(MarketData(spark, folder).pages)
