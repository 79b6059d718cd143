"""Write operations for the price table. All of them preserve one row per ticker and date."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    any_value,
    asc_nulls_last,
    bool_or,
    broadcast,
    col,
    desc,
    lit,
    localtimestamp,
    nvl2,
    struct,
    when,
)

from gapwright.lookback import Lookback
from gapwright.operators import skew, vendor
from gapwright.operators.cleaning import first_per_key, deduplicate_stored_bars
from gapwright.operators.frames import union_all
from gapwright.schemas import BAR_FIELDS, BAR_KEY
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.table import PART, SHARE, RowCounts, Table
from gapwright.sources.warehouse import CORRECTED, FETCHED, STORED


def add_load_metadata(bars: DataFrame) -> DataFrame:
    """Add the origin and load timestamp columns to vendor bars."""
    return bars.withColumns({"origin": lit(FETCHED), "created_at": localtimestamp()})


def migrate_legacy_prices(prices: Table, raw_prices: DataFrame) -> DataFrame:
    """Migrate the clean rows of a legacy price table, preserving their ids and timestamps."""
    bars = deduplicate_stored_bars(raw_prices, partial(_deduplicate_new_bars, prices))
    return prices.append(bars.withColumn("origin", lit(STORED)))


def append_first_deliveries(prices: Table, deliveries: DataFrame) -> DataFrame:
    """Append the first delivery of each key that is not yet in the table.

    ``deliveries`` should be materialized or cheap to recompute.
    """
    bars = vendor.get_first_deliveries(
        deliveries, partial(_deduplicate_new_bars, prices)
    )
    return prices.append(add_load_metadata(bars))


def _deduplicate_new_bars(
    prices: Table, bars: DataFrame, keys: list[str], order: str
) -> DataFrame:
    """Apply ``first_per_key`` and drop existing keys in the same shuffle used for the write."""
    deduplicate = partial(first_per_key, keys=keys, order=order)
    incoming, partition_counts = _reduce_hot_keys(
        prices, bars, prices.partitions_of(bars), keys, deduplicate
    )
    existing_keys = _get_existing_keys(prices, bars, keys).withColumn(
        "taken", lit(True)
    )
    # This column order lets the writer reuse the window's sort.
    key_window = Window.partitionBy(PART, *keys, SHARE)
    row_number = F.row_number().over(
        key_window.orderBy(desc("taken"), asc_nulls_last(order))
    )
    has_order_value = col(order).isNotNull()
    values = (
        when(has_order_value, col(name)).alias(name)
        for name in bars.drop(*keys).columns
    )
    return (
        prices.dealt(
            union_all([incoming, existing_keys]),
            [partition_counts, prices.partitions_of(existing_keys)],
        )
        .withColumn("place", row_number)
        .filter((col("place") == 1) & col("taken").isNull())
        .select(PART, SHARE, *keys, *values)
    )


def _reduce_hot_keys(
    prices: Table,
    bars: DataFrame,
    partition_counts: RowCounts,
    keys: list[str],
    deduplicate: Callable[[DataFrame], DataFrame],
) -> tuple[DataFrame, RowCounts]:
    """Pre-aggregate any hot keys with ``deduplicate``; return the bars and their partition counts."""
    daily_counts = [count for counts in partition_counts.values() for count in counts]
    reduced = skew.preaggregate_hot_keys(bars, keys, deduplicate, daily_counts)
    return reduced, (
        partition_counts if reduced is bars else prices.partitions_of(reduced)
    )


def _get_existing_keys(prices: Table, bars: DataFrame, keys: list[str]) -> DataFrame:
    """Return stored keys that may conflict with ``bars``; for a small load, only those that do."""
    incoming_keys = bars.select(keys)
    if not prices.exists():
        return incoming_keys.limit(0)
    candidate_keys = prices.near(incoming_keys, keys).select(keys)
    if skew.fits_broadcast(incoming_keys):
        return candidate_keys.join(broadcast(incoming_keys), keys, "left_semi")
    return candidate_keys


def append_new_bars(prices: Table, bars: DataFrame) -> DataFrame:
    """Bulk-append ``bars``, which must have unique keys, and return the appended rows.

    Existing rows take precedence even if empty. A key conflict skips that bar without failing the
    load.
    """
    return prices.append(
        add_load_metadata(bars).join(prices.read(), BAR_KEY, "left_anti")
    )


def append_small_batch(prices: Table, bars: DataFrame) -> DataFrame:
    """Like ``append_new_bars``, but avoid shuffling the table for a comparatively small batch."""
    with ScratchSpace(prices.spark) as scratch:
        return prices.append_new(add_load_metadata(scratch.keep(bars)), BAR_KEY)


def upsert_corrections(prices: Table, deliveries: DataFrame) -> None:
    """Upsert the latest vendor bars: insert new keys and update rows whose values differ.

    The usable ``deliveries`` are merged with the stored bars of the same months in a single shuffle,
    which also partitions them for the write. Only monthly partitions with changes are rewritten.
    """
    values = struct(*BAR_FIELDS)
    stored = col("stored")
    non_key_columns = [name for name in prices.schema.names if name not in BAR_KEY]
    partition_counts = prices.partitions_of(deliveries)
    existing = prices.read(partition_counts).select(
        *BAR_KEY, struct(*non_key_columns).alias("stored")
    )
    incoming = deliveries.select(*BAR_KEY, *BAR_FIELDS, *vendor.DELIVERY_ORDER)
    incoming, partition_counts = _reduce_hot_keys(
        prices, incoming, partition_counts, BAR_KEY, vendor.latest_bars
    )
    combined = vendor.latest_bars(
        prices.dealt(
            union_all([incoming, existing]),
            [partition_counts, prices.partitions_of(existing)],
        ),
        [PART, *BAR_KEY, SHARE],
        stored=any_value(stored, True),
        is_offered=bool_or(stored.isNull()),
    )
    is_unchanged = stored.isNotNull() & (
        struct(*(f"stored.{name}" for name in BAR_FIELDS)) == values
    )
    updates = {
        **{name: col(name) for name in (*BAR_FIELDS, "bar_id")},
        "id": stored["id"],
        "origin": when(stored.isNull(), FETCHED).otherwise(CORRECTED),
        "created_at": nvl2(stored, stored["created_at"], localtimestamp()),
    }
    is_changed = col("changed")
    merged = combined.withColumn(
        "changed", col("is_offered") & ~is_unchanged
    ).withColumns(
        {
            name: when(is_changed, updates.get(name)).otherwise(stored[name])
            for name in non_key_columns
        }
    )
    prices.rewrite(merged, is_changed)


def prune_prices(prices: Table, lookback: Lookback) -> DataFrame:
    """Overwrite the price table, keeping only bars in the lookback window with a non-null open.

    This removes empty bars, whose keys would otherwise block every backfill.
    """
    is_usable = col("open").isNotNull() & lookback.contains(col("date"))
    return prices.load(prices.read().filter(is_usable), mode="replace")
