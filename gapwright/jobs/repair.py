"""Repair gaps that a regular backfill leaves due to blocked keys and ticker variants."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from gapwright.functions.text import ticker_stem
from gapwright.jobs.backfill import fill_gaps, log_unfilled
from gapwright.jobs.loads import add_load_metadata, prune_prices
from gapwright.operators import completeness, gaps, masks, vendor
from gapwright.operators.calendar import Calendar
from gapwright.sources.scratch import ScratchSpace, materialize
from gapwright.sources.warehouse import RESPELLED, Warehouse


def repair_prices(
    warehouse: Warehouse, spans: DataFrame, deliveries: DataFrame, calendar: Calendar
) -> None:
    """Prune empty and out-of-window bars, backfill, then fill remaining gaps from ticker variants."""
    prices = warehouse.prices
    prune_prices(prices, calendar.lookback)
    with ScratchSpace(warehouse.spark) as scratch:
        open_gaps = scratch.keep(
            _filter_open_gaps(fill_gaps(prices, spans, deliveries, calendar, scratch))
        )
        bars = add_load_metadata(
            _get_ticker_variant_bars(open_gaps, deliveries, calendar)
        )
        appended = prices.append(bars.withColumn("origin", lit(RESPELLED)))
        remaining_gaps = gaps.find_remaining_gaps(open_gaps, appended, calendar)
        log_unfilled(
            warehouse,
            gaps.missing_ranges(remaining_gaps, calendar, 1),
            calendar.lookback,
        )


def _filter_open_gaps(gap_map: DataFrame) -> DataFrame:
    return gap_map.filter(col("missing") != 0).select(*masks.BLOCK_KEY, "missing")


def _get_ticker_variant_bars(
    open_gaps: DataFrame, deliveries: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the latest bar delivered under any ticker variant for each missing session."""
    stem = ticker_stem("ticker")
    missing = col("missing")
    stem_deliveries = deliveries.withColumn("ticker", stem)
    stem_gaps = open_gaps.withColumn("ticker", stem)
    bars = gaps.deduplicate_masked_bars(
        stem_deliveries,
        vendor.latest_bars,
        masks.merge_layers(stem_gaps),
        missing,
        calendar,
    )
    session_bars = gaps.filter_session_bars(bars, calendar).withColumnRenamed(
        "ticker", "stem"
    )
    member_gaps = open_gaps.select(*masks.BLOCK_KEY, stem.alias("stem"), missing)
    fills_gap = masks.contains_session(missing, col("session_no"))
    return (
        member_gaps.join(session_bars, ["stem", "block"])
        .filter(fills_gap)
        .select(bars.columns)
    )


def build_repair_report(
    gap_map_before: DataFrame, prices: DataFrame, spans: DataFrame, calendar: Calendar
) -> DataFrame:
    """Report, per member, how the gaps in ``gap_map_before`` were filled and what is still missing.

    ``gap_map_before`` must be built from the same ``spans``, because a session counts as filled if
    it is no longer missing. The report needs one full table scan, plus one scan that reads only the
    files containing ticker-variant bars.
    """
    open_gaps = materialize(
        _filter_open_gaps(gaps.build_gap_map(spans, prices, calendar))
    )
    is_variant_bar = (col("origin") == RESPELLED) & col("open").isNotNull()
    layers = (
        open_gaps.withColumnRenamed("missing", "unfilled"),
        masks.assign_layers(
            gaps.filter_session_bars(prices.filter(is_variant_bar), calendar),
            "respelled",
        ),
    )
    filled_mask = masks.subtract_mask(col("missing"), col("unfilled"))
    variant_mask = col("respelled")
    metric_masks = {
        "missing_before": col("missing"),
        "fetched": masks.subtract_mask(filled_mask, variant_mask),
        "respelled": filled_mask.bitwiseAND(variant_mask),
        "unblocked": filled_mask.bitwiseAND(col("blocked")),
    }
    totals = (
        F.sum(masks.size(mask)).alias(name) for name, mask in metric_masks.items()
    )
    repair_counts = (
        masks.merge_layers(gap_map_before, *layers).groupBy("ticker").agg(*totals)
    )
    summary_after = completeness.summarize_by_ticker(spans, open_gaps, calendar)
    return summary_after.join(repair_counts, "ticker").select(
        "ticker",
        "expected",
        *metric_masks,
        col("missing").alias("missing_after"),
        col("gaps").alias("gaps_after"),
        "completeness",
    )
