"""Streaming job that monitors download requests for throttling and errors."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gapwright.operators.requests import compute_hourly_rates
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.table import Table
from gapwright.sources.warehouse import Warehouse
from gapwright.streaming.runner import for_each_batch

_RATES_SCHEMA = """
    hour_start timestamp_ntz, requests bigint, ok bigint, no_data bigint, rate_limited bigint,
    other bigint, tickers_asked bigint"""


def get_rate_table(warehouse: Warehouse) -> Table:
    return warehouse.table("request_rates", _RATES_SCHEMA)


def count_requests(raw_requests: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain request counts by hour and outcome.

    Spark's state store holds the running totals, one row per hour. Totals are upserted rather than
    increments, so replaying a micro-batch does not double count.
    """
    rate_table = get_rate_table(warehouse)

    def process_batch(totals_df: DataFrame, scratch: ScratchSpace) -> None:
        rate_table.upsert(scratch.keep(totals_df), ["hour_start"])

    writer = for_each_batch(
        compute_hourly_rates(raw_requests), warehouse, "request_rates", process_batch
    )
    return writer.outputMode("update")
