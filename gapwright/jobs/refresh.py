"""Incrementally load the member list and change log from changed pages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gapwright.operators import pages
from gapwright.operators.frames import union_all
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.warehouse import Warehouse


def refresh_index_tables(warehouse: Warehouse, snapshots: DataFrame) -> None:
    """Load the latest version of every page that is newer than its watermark.

    The watermarks in ``page_markers`` are updated last, so the next run retries an interrupted load.
    """
    for table in warehouse.page_tables.values():
        table.create()
    with ScratchSpace(warehouse.spark) as scratch:
        changed_pages = scratch.keep(
            pages.find_changed_pages(snapshots, warehouse.page_markers.read())
        )
        latest_snapshots = pages.get_snapshots_for_versions(changed_pages, snapshots)
        store_records(warehouse, scratch.keep(pages.parse_records(latest_snapshots)))
        warehouse.page_markers.upsert(changed_pages, ["url"])


def store_records(warehouse: Warehouse, records: DataFrame) -> None:
    """Upsert records by page URL. A table that is no longer on a page keeps its existing rows."""
    for table_id, table in warehouse.page_tables.items():
        table.upsert(records.filter(col("table_id") == table_id), ["url"])


def read_stored_records(warehouse: Warehouse) -> DataFrame:
    """Union both page tables, tagging rows with ``table_id`` and filling missing columns with null."""
    return union_all(
        table.read().select(lit(table_id).alias("table_id"), "*")
        for table_id, table in warehouse.page_tables.items()
    )
