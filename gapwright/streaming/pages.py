"""Streaming job that updates the member and change tables from incoming page snapshots."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gapwright.jobs.refresh import store_records, read_stored_records
from gapwright.operators import pages
from gapwright.operators.skew import repartition_scan
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.warehouse import Warehouse
from gapwright.streaming.runner import for_each_batch


def refresh_pages(snapshots: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """For each URL and table, store the records from the latest snapshot that contains any.

    Stored rows include their page version, so a stale, late-arriving snapshot has no effect.
    """

    def process_batch(batch_df: DataFrame, scratch: ScratchSpace) -> None:
        parsed_df = scratch.keep(
            pages.parse_records(repartition_scan(pages.filter_fetched_pages(batch_df)))
        )
        existing_df = read_stored_records(warehouse).join(
            parsed_df.select("url"), "url", "left_semi"
        )
        latest_df = pages.get_latest_records(
            parsed_df, parsed_df.unionByName(existing_df)
        )
        store_records(warehouse, scratch.keep(latest_df))

    return for_each_batch(snapshots, warehouse, "page_refresh", process_batch)
