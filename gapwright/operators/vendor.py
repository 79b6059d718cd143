"""Deduplication, revision history and reconciliation of vendor bar deliveries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, struct, year

from gapwright.operators.cleaning import FirstPerKey, first_per_key, normalize_bars
from gapwright.operators.skew import Sequencer, scan_groups
from gapwright.schemas import BAR_FIELDS, BAR_KEY

DELIVERY_ORDER = ["fetched_at", "bar_id"]


def get_usable_deliveries(raw_bars: DataFrame) -> DataFrame:
    """Return normalized deliveries with a key and an open. The vendor pads gaps with empty bars."""
    return normalize_bars(raw_bars).filter(col("open").isNotNull())


def get_first_deliveries(
    deliveries: DataFrame, dedup_fn: FirstPerKey = first_per_key
) -> DataFrame:
    """Return the first delivery ingested for each ticker and date."""
    return dedup_fn(deliveries, BAR_KEY, "bar_id")


def latest_bars(
    deliveries: DataFrame, keys: Sequence[str] = BAR_KEY, /, **totals: Column
) -> DataFrame:
    """Return the latest bar per ticker and date, with ``totals`` aggregated over its deliveries.

    ``keys`` may include extra columns derived from ticker and date, to reuse a shuffle on them.
    """
    fields = [*BAR_FIELDS, "bar_id", "fetched_at"]
    return (
        deliveries.groupBy(*keys)
        .agg(
            F.max(struct(*DELIVERY_ORDER, *BAR_FIELDS)).alias("latest"),
            *(agg_expr.alias(name) for name, agg_expr in totals.items()),
        )
        .select(*keys, *(f"latest.{name}" for name in fields), *totals)
    )


def get_latest_bars_with_counts(deliveries: DataFrame) -> DataFrame:
    """Return ``latest_bars`` with the number of distinct ``deliveries`` for each bar."""
    return latest_bars(deliveries, deliveries=count_distinct("bar_id"))


def build_revision_history(deliveries: DataFrame) -> DataFrame:
    """Return every version of each revised bar with its validity period (SCD Type 2)."""

    def assign_versions(df: DataFrame, sequencer: Sequencer) -> DataFrame:
        revisions = (
            sequencer(df, BAR_KEY, DELIVERY_ORDER, carry=BAR_FIELDS)
            .filter(~col("previous").eqNullSafe(struct(*BAR_FIELDS)))
            .select(df.columns)
        )
        return (
            sequencer(revisions, BAR_KEY, DELIVERY_ORDER, carry=["fetched_at"])
            .filter((col("position") > 1) | col("following").isNotNull())
            .select(
                *BAR_KEY,
                col("position").cast("int").alias("version"),
                *BAR_FIELDS,
                col("fetched_at").alias("known_from"),
                col("following.fetched_at").alias("known_to"),
            )
        )

    return scan_groups(deliveries, BAR_KEY, assign_versions)


def reconcile_prices(prices: DataFrame, vendor_bars: DataFrame) -> DataFrame:
    """Count the bars that match, differ, or exist in only one source, per ticker and year."""
    stored_df = prices.select(*BAR_KEY, struct(*BAR_FIELDS).alias("stored"))
    vendor_df = vendor_bars.select(*BAR_KEY, struct(*BAR_FIELDS).alias("vendor"))
    stored, vendor = col("stored"), col("vendor")
    return (
        stored_df.join(vendor_df, BAR_KEY, "full")
        .groupBy("ticker", year("date").alias("year"))
        .agg(
            count_if(stored == vendor).alias("equal_bars"),
            count_if(stored != vendor).alias("differing_bars"),
            count_if(vendor.isNull()).alias("only_stored"),
            count_if(stored.isNull()).alias("only_vendor"),
            F.max(F.abs(stored["close"] - vendor["close"])).alias("max_close_diff"),
        )
    )
