"""A materialized table of missing ranges that is updated incrementally after each load."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, date_add, lit, when

from gapwright.operators import gaps, masks
from gapwright.operators.calendar import Calendar
from gapwright.operators.cleaning import clean_prices, first_per_key, normalize_bars
from gapwright.operators.spans import build_session_spans
from gapwright.schemas import BAR_KEY
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.warehouse import Warehouse

_RANGES_SCHEMA = "ticker string, first_missing_date date, last_missing_date date, missing_count bigint"


class GapTable:
    """The missing ranges for one lookback window and one set of membership spans.

    Single-session gaps are stored too, because a load can merge two of them into a longer range.
    """

    def __init__(
        self, warehouse: Warehouse, spans: DataFrame, calendar: Calendar
    ) -> None:
        self._spans = spans
        self._calendar = calendar
        self.table = warehouse.table(
            f"missing_ranges/{calendar.lookback.label}", _RANGES_SCHEMA
        )

    def rebuild(self, raw_prices: DataFrame) -> DataFrame:
        """Recompute all missing ranges from ``raw_prices``, then store and return them."""
        gap_map = gaps.build_gap_map(
            self._spans, clean_prices(raw_prices), self._calendar
        )
        return self._store(gap_map)

    def apply(self, loaded_bars: DataFrame, raw_prices: DataFrame) -> DataFrame:
        """Update and return the ranges after ``loaded_bars`` has been added to ``raw_prices``.

        Only the member sessions affected by the load are recomputed. Their existing rows are needed
        too, since deduplication may discard a new row or replace a valid price with an empty bar.
        """
        calendar = self._calendar
        bars = normalize_bars(raw_prices)
        deduplicate = partial(first_per_key, keys=BAR_KEY, order="id")
        with ScratchSpace(self.table.spark) as scratch:
            affected_sessions = scratch.keep(self._touched_sessions(loaded_bars))
            deduplicated_bars = gaps.deduplicate_masked_bars(
                bars, deduplicate, affected_sessions, col("missing"), calendar
            )
            gap_map = self._stored_layer().unionByName(affected_sessions)
            return self._store(
                gaps.find_remaining_gaps(gap_map, deduplicated_bars, calendar)
            )

    def _touched_sessions(self, loaded_bars: DataFrame) -> DataFrame:
        """Return the member sessions present in ``loaded_bars``, provisionally marked as missing."""
        layers = masks.merge_layers(
            masks.assign_layers(masks.encode_spans(self._spans), "expected"),
            masks.assign_layers(
                gaps.filter_session_bars(normalize_bars(loaded_bars), self._calendar),
                "loaded",
            ),
        )
        affected_mask = col("expected").bitwiseAND(col("loaded"))
        return layers.filter(affected_mask != 0).select(
            *masks.BLOCK_KEY, affected_mask.alias("missing")
        )

    def _stored_layer(self) -> DataFrame:
        start = col("first_missing_date")
        stop = date_add("last_missing_date", 1)
        spans = build_session_spans(self.table.read(), self._calendar, start, stop)
        return masks.assign_layers(masks.encode_spans(spans), "missing")

    def _store(self, gap_map: DataFrame) -> DataFrame:
        return self.table.replace(
            gaps.missing_ranges(gap_map, self._calendar, min_length=1)
        )


def diff_ranges(
    before: DataFrame, after: DataFrame, min_length: int = gaps.MIN_GAP_LENGTH
) -> DataFrame:
    """Compare two sets of ranges, setting ``change`` to ``closed``, ``opened`` or ``kept``."""
    all_ranges = before.withColumn("change", lit("closed")).unionByName(
        after.withColumn("change", lit("opened"))
    )
    return (
        all_ranges.filter(col("missing_count") >= min_length)
        .groupBy(before.columns)
        .agg(when(count("*") > 1, "kept").otherwise(F.min("change")).alias("change"))
    )
