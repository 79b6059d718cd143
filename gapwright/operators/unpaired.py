"""Legacy unpaired membership logic, kept to validate a migration against historical output.

Each addition is treated as membership from that date onward and each removal as membership up to
that date, without pairing the two. A ticker that was added and later removed therefore counts as a
member for the whole window, and is counted twice during its actual membership. Share-class dots are
stripped from the member list but not from the change log or the prices. New code should use
``membership`` and ``gaps``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    date_from_unix_date,
    greatest,
    lead,
    lit,
    stack,
    struct,
    when,
)

from gapwright.functions.text import normal_ticker, strip_whitespace
from gapwright.operators import masks
from gapwright.operators.calendar import Calendar
from gapwright.operators.cleaning import CHANGE_KEY, dated_changes, first_per_key
from gapwright.operators.frames import union_all
from gapwright.operators.gaps import build_full_history_ranges
from gapwright.operators.membership import build_change_events
from gapwright.operators.spans import (
    to_day_spans,
    expand_spans,
    build_session_spans,
    span_length,
)
from gapwright.schemas import BAR_KEY
from gapwright.session import get_task_slots
from gapwright.sources.scratch import materialize


def build_unpaired_spans(
    raw_companies: DataFrame, raw_changes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Build one span per event, plus a full-window span for each listed ticker with no events."""
    changes = dated_changes(raw_changes, strip_whitespace).select(CHANGE_KEY).distinct()
    events = build_change_events(changes, calendar)
    symbols = raw_companies.select(normal_ticker(col("symbol")).alias("ticker"))
    listed = symbols.dropna().distinct()
    listed_without_events = listed.join(
        events.select("ticker").distinct(), "ticker", "left_anti"
    )
    return build_session_spans(
        events.unionByName(listed_without_events, allowMissingColumns=True),
        calendar,
        start=coalesce("added_date", lit(calendar.first_session)),
        stop=coalesce("removed_date", lit(calendar.lookback.run_date)),
    )


def build_unpaired_timeline(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Expand unpaired spans to one row per session, keeping duplicates and the event dates."""
    return expand_spans(spans, calendar).select(
        "date", "ticker", "added_date", "removed_date"
    )


def find_unpaired_missing_ranges(
    spans: DataFrame, raw_prices: DataFrame, calendar: Calendar
) -> DataFrame:
    """Find missing price ranges, reproducing the behavior of the legacy job.

    A session is counted once per span that covers it, any non-trading day ends a run, a NaN open is
    treated as a valid price, and the first missing row overall is dropped. If there are no prices,
    each ticker gets a single range with a null count.
    """
    bars = raw_prices.dropna(subset=BAR_KEY).withColumn(
        "ticker", strip_whitespace("ticker")
    )
    if bars.isEmpty():
        ranges = build_full_history_ranges(spans, calendar)
        return ranges.withColumn("missing_count", lit(None).cast("bigint"))

    gaps = materialize(_build_gap_masks(spans, bars, calendar))
    first_no = col("first_no")
    copies = col("copies")
    min_key = gaps.agg(
        F.min(struct("ticker", masks.first_session(col("missing"))))
    ).first()[0]
    drop_ticker, drop_no = map(lit, min_key or ("", 0))
    is_drop_ticker = col("ticker") == drop_ticker
    # Dropping a unique row removes its day from the run; dropping a duplicate only lowers the count.
    drop_mask = when(
        is_drop_ticker & (copies == 1), masks.mask_between(drop_no, drop_no)
    )
    missing = masks.subtract_mask(col("missing"), drop_mask.otherwise(0))
    row_count = span_length() * copies - (is_drop_ticker & (first_no == drop_no)).cast(
        "bigint"
    )
    by_ticker = gaps.withColumn("missing", missing).repartition(
        get_task_slots(gaps.sparkSession), "ticker"
    )
    return (
        masks.decode_spans(
            by_ticker, col("missing"), F.sum(row_count).alias("missing_count")
        )
        .filter(col("missing_count") >= 2)
        .select(
            "ticker",
            date_from_unix_date(first_no).alias("first_missing_date"),
            date_from_unix_date("last_no").alias("last_missing_date"),
            "missing_count",
        )
    )


def _build_gap_masks(
    spans: DataFrame, bars: DataFrame, calendar: Calendar
) -> DataFrame:
    """Encode ``missing`` sessions as calendar-day bitmasks, with the span count in ``copies``."""
    in_window = bars.filter(calendar.lookback.contains(col("date")))
    prices = first_per_key(in_window, BAR_KEY, "id").filter(col("open").isNotNull())
    price_masks = masks.merge_layers(
        masks.assign_layers(masks.encode_days(prices), "priced")
    )
    covered = to_day_spans(
        _split_at_span_boundaries(copies=spans).filter(col("copies") > 0), calendar
    )
    expected_mask = col("mask").bitwiseAND(masks.open_days(calendar))
    return (
        masks.encode_spans(covered)
        .join(price_masks, masks.BLOCK_KEY, "left")
        .withColumn(
            "missing", masks.subtract_mask(expected_mask, coalesce("priced", lit(0)))
        )
        .filter(col("missing") != 0)
        .select(*masks.BLOCK_KEY, "copies", "missing")
    )


def compare_timelines(member_spans: DataFrame, unpaired_spans: DataFrame) -> DataFrame:
    """Compare ``unpaired_spans`` with actual membership, returning counts per mismatched ticker."""
    member, copies = col("member"), col("copies")
    weights = {
        "member_sessions": member,
        "written_rows": copies,
        "repeated_rows": greatest(copies - 1, lit(0)),
        "extra_sessions": ((copies > 0) & (member == 0)).cast("bigint"),
        "lost_sessions": ((copies == 0) & (member > 0)).cast("bigint"),
    }
    return (
        _split_at_span_boundaries(member=member_spans, copies=unpaired_spans)
        .groupBy("ticker")
        .agg(
            *(
                F.sum(span_length() * weight).alias(name)
                for name, weight in weights.items()
            )
        )
        .filter(greatest("repeated_rows", "extra_sessions", "lost_sessions") > 0)
    )


def _split_at_span_boundaries(**span_sets: DataFrame) -> DataFrame:
    """Split each ticker's history into disjoint intervals at every span start and end.

    Returns one row per interval, with a column per named set counting the spans that cover it.
    """
    deltas = stack(lit(2), "first_no", lit(1), col("last_no") + 1, lit(-1))
    boundaries = union_all(
        spans.select("ticker", deltas.alias("first_no", name))
        for name, spans in span_sets.items()
    )
    ticker_window = Window.partitionBy("ticker").orderBy("first_no")
    return (
        boundaries.groupBy("ticker", "first_no")
        .agg(*(coalesce(F.sum(name), lit(0)).alias(name) for name in span_sets))
        .select(
            "ticker",
            "first_no",
            (lead("first_no").over(ticker_window) - 1).alias("last_no"),
            *(F.sum(name).over(ticker_window).alias(name) for name in span_sets),
        )
        .filter(col("last_no").isNotNull())
    )
