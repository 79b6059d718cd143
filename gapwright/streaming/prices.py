"""Streaming jobs that load vendor deliveries into the price and latest quotes tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    desc,
    get,
    inline,
    row_number,
    sort_array,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from gapwright.jobs.loads import append_first_deliveries
from gapwright.operators.vendor import latest_bars, get_usable_deliveries
from gapwright.schemas import BAR_SCHEMA
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.table import Table
from gapwright.sources.warehouse import Warehouse
from gapwright.streaming.runner import for_each_batch

# `bars` stores the two deliveries a quote was computed from, for comparison with later deliveries.
_QUOTES_SCHEMA = f"""
    ticker string, date date, close double, volume bigint, fetched_at timestamp_ntz,
    previous_date date, previous_close double, change double,
    bars array<struct<{BAR_SCHEMA}, bar_id bigint, fetched_at timestamp_ntz>>"""


def ingest_prices(raw_bars: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Append the first usable delivery of each key not yet in the price table, even if it is late.

    Keys are deduplicated against the table itself, so there is no streaming state to expire.
    """

    def process_batch(batch_df: DataFrame, _: ScratchSpace) -> None:
        append_first_deliveries(warehouse.prices, get_usable_deliveries(batch_df))

    return for_each_batch(
        raw_bars, warehouse, "price_ingest", process_batch, [warehouse.prices]
    )


def get_quote_table(warehouse: Warehouse) -> Table:
    return warehouse.table("latest_quotes", _QUOTES_SCHEMA)


def track_quotes(raw_bars: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Upsert each ticker's latest bar and day-over-day change, regardless of arrival order."""
    quote_table = get_quote_table(warehouse)

    def process_batch(batch_df: DataFrame, scratch: ScratchSpace) -> None:
        incoming_df = scratch.keep(
            _get_latest_two_bars(get_usable_deliveries(batch_df))
        )
        existing_df = quote_table.matching(incoming_df, ["ticker"]).select(
            inline("bars")
        )
        quote_table.upsert(
            scratch.keep(_build_quotes(incoming_df.unionByName(existing_df))),
            ["ticker"],
        )

    return for_each_batch(raw_bars, warehouse, "latest_quotes", process_batch)


def _get_latest_two_bars(deliveries: DataFrame) -> DataFrame:
    recency_rank = row_number().over(Window.partitionBy("ticker").orderBy(desc("date")))
    return (
        latest_bars(deliveries)
        .withColumn("age", recency_rank)
        .filter(col("age") <= 2)
        .drop("age")
    )


def _build_quotes(deliveries: DataFrame) -> DataFrame:
    latest_bar = get("bars", 0)
    previous_bar = get("bars", 1)
    both_positive = (latest_bar["close"] > 0) & (previous_bar["close"] > 0)
    return (
        _get_latest_two_bars(deliveries)
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("*")), asc=False).alias("bars"))
        .select(
            "ticker",
            *(
                latest_bar[name].alias(name)
                for name in ("date", "close", "volume", "fetched_at")
            ),
            previous_bar["date"].alias("previous_date"),
            previous_bar["close"].alias("previous_close"),
            when(both_positive, latest_bar["close"] / previous_bar["close"] - 1).alias(
                "change"
            ),
            "bars",
        )
    )
