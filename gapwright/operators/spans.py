"""Operations on spans: ``(ticker, first_no, last_no)`` rows representing inclusive session ranges.

A ticker with a thousand sessions has only a few spans, so operators work on spans for as long as
possible and expand them only to produce day-level output.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, sequence, unix_date

from gapwright.operators.calendar import Calendar
from gapwright.session import get_task_slots


def span_length() -> Column:
    return (col("last_no") - col("first_no") + 1).cast("bigint")


def build_session_spans(
    rows: DataFrame, calendar: Calendar, start: Column, stop: Column
) -> DataFrame:
    """Add the session span for ``[start, stop)`` and drop rows whose span is empty."""
    return rows.withColumns(
        {
            "first_no": calendar.sessions_before(start) + 1,
            "last_no": calendar.sessions_before(stop),
        }
    ).filter(col("first_no") <= col("last_no"))


def to_day_spans(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Convert span bounds from session numbers to epoch days."""
    bound_columns = ("first_no", "last_no")
    return spans.withColumns(
        {name: unix_date(calendar.date_of(col(name))) for name in bound_columns}
    )


def merge_spans(spans: DataFrame, *aggregations: Column) -> DataFrame:
    """Merge each ticker's overlapping or adjacent spans, with ``aggregations`` per merged span."""
    ticker_window = Window.partitionBy("ticker").orderBy("first_no")
    max_previous_end = F.max("last_no").over(
        ticker_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn("detached", col("first_no") > max_previous_end + 1)
        .withColumn("stretch", count_if("detached").over(ticker_window))
        .groupBy("ticker", "stretch")
        .agg(
            F.min("first_no").alias("first_no"),
            F.max("last_no").alias("last_no"),
            *aggregations,
        )
        .drop("stretch")
    )


def expand_spans(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Explode each span into one row per session, with its ``date``.

    Spark sizes tasks by their input, which is about a thousandth of the output here, so the spans
    are repartitioned first.
    """
    return (
        spans.repartition(get_task_slots(spans.sparkSession))
        .withColumn("session_no", explode(sequence("first_no", "last_no")))
        .withColumn("date", calendar.date_of(col("session_no")))
    )


def filter_within_spans(rows: DataFrame, spans: DataFrame) -> DataFrame:
    """Keep rows whose ``session_no`` falls within a span of the same ``ticker``."""
    bounds = spans.select(col("ticker").alias("span_ticker"), "first_no", "last_no")
    in_span = col("session_no").between(col("first_no"), col("last_no"))
    return rows.join(
        bounds, (col("ticker") == col("span_ticker")) & in_span, "left_semi"
    )
