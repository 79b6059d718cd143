"""Completeness reports for the price history. Most take a gap map as input."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    bitwise_not,
    broadcast,
    col,
    count,
    count_distinct,
    count_if,
    date_from_unix_date,
    get,
    grouping,
    inline,
    lag,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from gapwright.functions.dates import format_iso_month
from gapwright.functions.numbers import completeness_ratio
from gapwright.functions.text import ticker_stem
from gapwright.lookback import Lookback
from gapwright.operators import masks
from gapwright.operators.calendar import Calendar
from gapwright.operators.cleaning import get_company_attribute
from gapwright.operators.gaps import find_missing_spans, filter_session_bars
from gapwright.operators.requests import NO_DATA, build_requested_spans
from gapwright.operators.spans import to_day_spans, span_length

UNKNOWN_SECTOR = "Unknown"
LOOKBACK_MONTHS = (1, 3, 12, 36, 60)

# A session counts as an outage when less than this fraction of members has a price.
OUTAGE_THRESHOLD = 0.5


def summarize_by_ticker(
    spans: DataFrame, gaps: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return each member's expected and missing session counts, gap count and longest gap."""
    length = span_length()
    longest_gap_start = min_by("first_no", struct(-length, "first_no"))
    gap_stats = (
        find_missing_spans(gaps)
        .groupBy("ticker")
        .agg(
            F.sum(length).alias("missing"),
            count("*").alias("gaps"),
            F.max(length).alias("longest_gap"),
            calendar.date_of(longest_gap_start).alias("longest_gap_start"),
        )
    )
    return (
        spans.groupBy("ticker")
        .agg(F.sum(length).alias("expected"))
        .join(gap_stats, "ticker", "left")
        .fillna(0)
        .withColumn("completeness", completeness_ratio("expected", "missing"))
    )


def summarize_by_session(gaps: DataFrame, sessions: DataFrame) -> DataFrame:
    """Count members and missing prices per session, to reveal outages and drift in index size."""
    counts = (
        masks.decode_sessions(gaps, col("expected"))
        .groupBy("session_no")
        .agg(
            count("*").alias("members"),
            count_if(masks.contains_session("missing", col("session_no"))).alias(
                "missing"
            ),
        )
    )
    # One row per session is small enough for the broadcast and the unpartitioned window.
    previous_members = lag("members").over(Window.orderBy("session_no"))
    return (
        sessions.join(broadcast(counts), "session_no", "left")
        .fillna(0)
        .select(
            "date",
            "members",
            "missing",
            (col("members") - previous_members).alias("member_change"),
            completeness_ratio("members", "missing").alias("completeness"),
        )
    )


def find_outages(
    session_report: DataFrame, threshold: float = OUTAGE_THRESHOLD
) -> DataFrame:
    """Find runs of consecutive sessions with completeness below ``threshold``.

    Outages suggest a failed load or an unlisted holiday rather than a problem with one ticker.
    ``session_report`` comes from ``summarize_by_session`` and has one row per session, so an
    unpartitioned window is safe.
    """
    date_window = Window.orderBy("date")
    return (
        session_report.withColumn(
            "is_out", (col("completeness") < threshold).eqNullSafe(True)
        )
        .withColumn("run", count_if(~col("is_out")).over(date_window))
        .filter("is_out")
        .groupBy("run")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("sessions"),
            F.sum("missing").alias("missing"),
            F.min("completeness").alias("lowest_completeness"),
        )
        .drop("run")
    )


def summarize_by_sector_and_month(
    gaps: DataFrame, companies: DataFrame, sessions: DataFrame
) -> DataFrame:
    """Roll up completeness by sector and month, by sector, and overall, labelled by ``level``."""
    month_masks = (
        masks.encode_sessions(sessions, col("session_no"))
        .groupBy("block", format_iso_month("date").alias("month"))
        .agg(bit_or("mask").alias("mask"))
    )
    level = get(
        lit(["month", "sector", "total"]), grouping("sector") + grouping("month")
    )
    return (
        gaps.join(get_company_attribute(companies, "sector"), "ticker", "left")
        .fillna(UNKNOWN_SECTOR, "sector")
        .join(broadcast(month_masks), "block")
        .withColumns(_counts_within(col("mask")))
        .filter(col("expected") > 0)
        .rollup("sector", "month")
        .agg(
            level.alias("level"),
            count_distinct("ticker").alias("tickers"),
            F.sum("expected").alias("expected"),
            F.sum("missing").alias("missing"),
        )
        .select("level", "sector", "month", "tickers", "expected", "missing")
        .withColumn("completeness", completeness_ratio("expected", "missing"))
    )


def summarize_by_lookback(
    gaps: DataFrame, calendar: Calendar, months: Sequence[int] = LOOKBACK_MONTHS
) -> DataFrame:
    """Compute the size of the backfill for each lookback length in ``months``."""
    if max(months) > calendar.lookback.months:
        raise ValueError("The gap map must reach back as far as the longest setting")
    lookbacks = (
        Lookback(calendar.lookback.run_date, month_count)
        for month_count in sorted(set(months))
    )
    settings = array(
        *(
            struct(
                lit(lookback.months).alias("months"),
                lit(lookback.first_day).alias("start_date"),
            )
            for lookback in lookbacks
        )
    )
    lookback_mask = masks.mask_between(
        calendar.sessions_before("start_date") + 1, lit(calendar.size)
    )
    totals = (
        gaps.select("*", inline(settings))
        .withColumns(_counts_within(lookback_mask))
        .filter(col("expected") > 0)
        .groupBy("months", "ticker")
        .agg(F.sum("expected").alias("expected"), F.sum("missing").alias("missing"))
        .groupBy("months")
        .agg(
            count("*").alias("tickers"),
            F.sum("expected").alias("expected"),
            F.sum("missing").alias("missing"),
            count_if(col("missing") > 0).alias("tickers_with_gaps"),
        )
    )
    all_settings = gaps.sparkSession.range(1, numPartitions=1).select(inline(settings))
    return all_settings.join(broadcast(totals), "months", "left").fillna(0)


def _counts_within(mask: Column) -> dict[str, Column]:
    return {
        name: masks.size(col(name).bitwiseAND(mask)) for name in ("expected", "missing")
    }


def classify_gap_causes(
    gaps: DataFrame, deliveries: DataFrame, requests: DataFrame, calendar: Calendar
) -> DataFrame:
    """Group each ticker's missing sessions by the first matching cause.

    In order of precedence: an empty stored bar occupies the key, the vendor has delivered a bar,
    the vendor reported no data, the session was requested with another outcome, or it was never
    requested.
    """
    requested_spans = build_requested_spans(requests, calendar)
    cause_layers = masks.merge_layers(
        gaps.filter(col("missing") != 0).drop("expected"),
        masks.assign_layers(filter_session_bars(deliveries, calendar), "fillable"),
        masks.assign_layers(
            masks.encode_spans(requested_spans),
            "asked",
            vendor_has_none=col("outcome") == NO_DATA,
        ),
    )
    cause_masks = {
        name: col(name) for name in ("blocked", "fillable", "vendor_has_none", "asked")
    }
    return (
        _split_mask_by_label(
            cause_layers, col("missing"), "cause", cause_masks, otherwise="never_asked"
        )
        .groupBy("ticker", "cause")
        .agg(*_extent(col("mask"), "sessions", calendar.date_of))
    )


def find_fillable_by_ticker_variant(
    gaps: DataFrame, deliveries: DataFrame, calendar: Calendar
) -> DataFrame:
    """Summarize each ticker's sessions with no stored row, delivered only under a ticker variant."""
    stem_window = Window.partitionBy(ticker_stem("ticker"), "block")
    no_row_mask = masks.subtract_mask(col("missing"), col("blocked"))
    fillable_mask = masks.subtract_mask(
        no_row_mask.bitwiseAND(col("any_spelling")), col("delivered")
    )
    return (
        masks.merge_layers(
            gaps.filter(no_row_mask != 0).drop("expected"),
            masks.assign_layers(filter_session_bars(deliveries, calendar), "delivered"),
        )
        .withColumn("any_spelling", bit_or("delivered").over(stem_window))
        .filter(fillable_mask != 0)
        .groupBy("ticker", ticker_stem("ticker").alias("stem"))
        .agg(*_extent(fillable_mask, "sessions", calendar.date_of))
    )


def find_unexpected_prices(
    bars: DataFrame, spans: DataFrame, calendar: Calendar
) -> DataFrame:
    """Summarize the bars that fall outside a ticker's membership sessions, by ticker and reason.

    Bars can fall on any date, so these bitmasks index calendar days rather than sessions. The masks
    also collapse duplicate keys, so ``bars`` need not be deduplicated.
    """
    stored = col("stored")
    member = col("member")
    open_days = col("open_days")
    ever_member = F.max(member).over(Window.partitionBy("ticker")) != 0
    day_masks = masks.merge_layers(
        masks.assign_layers(masks.encode_days(bars), "stored"),
        masks.assign_layers(
            masks.encode_spans(to_day_spans(spans, calendar)), "member"
        ),
    ).withColumns({"ever_member": ever_member, "open_days": masks.open_days(calendar)})
    lookback_bounds = (calendar.lookback.first_day, calendar.lookback.last_day)
    lookback_mask = masks.mask_between(
        *(unix_date(lit(day)) for day in lookback_bounds)
    )
    reason_masks = {
        "outside_window": bitwise_not(lookback_mask),
        "closed_day": bitwise_not(open_days),
        "never_member": when(col("ever_member"), 0).otherwise(stored),
    }
    unexpected_mask = masks.subtract_mask(stored, member.bitwiseAND(open_days))
    return (
        _split_mask_by_label(
            day_masks,
            unexpected_mask,
            "reason",
            reason_masks,
            otherwise="not_member_then",
        )
        .groupBy("ticker", "reason")
        .agg(*_extent(col("mask"), "bars", date_from_unix_date))
    )


def _split_mask_by_label(
    blocks: DataFrame,
    source_mask: Column,
    label_column: str,
    masks_by_label: dict[str, Column],
    otherwise: str,
) -> DataFrame:
    """Split ``source_mask`` into one ``mask`` per label, assigning each bit to its first match."""
    mask_columns, remaining = [], source_mask
    for label, label_mask in masks_by_label.items():
        mask_columns.append(remaining.bitwiseAND(label_mask).alias(label))
        remaining = masks.subtract_mask(remaining, label_mask)
    return (
        blocks.select(*masks.BLOCK_KEY, *mask_columns, remaining.alias(otherwise))
        .unpivot(masks.BLOCK_KEY, None, label_column, "mask")
        .filter(col("mask") != 0)
    )


def _extent(
    mask: Column, count_name: str, to_date: Callable[[Column], Column]
) -> list[Column]:
    """Return aggregate expressions for the day count, first date and last date of a group's masks."""
    return [
        F.sum(masks.size(mask)).alias(count_name),
        to_date(F.min(masks.first_session(mask))).alias("first_date"),
        to_date(F.max(masks.last_session(mask))).alias("last_date"),
    ]
