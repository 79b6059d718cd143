"""Reconstruct point-in-time index membership."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    desc,
    explode,
    lead,
    least,
    lit,
    quarter,
    row_number,
    sort_array,
    struct,
    try_element_at,
    when,
    year,
)

from gapwright.functions.constants import collection_literal
from gapwright.operators.calendar import Calendar
from gapwright.operators.cleaning import get_company_attribute
from gapwright.operators.spans import expand_spans, merge_spans, build_session_spans

ADDED, REMOVED = "added", "removed"


def action_order_window() -> WindowSpec:
    """Return a window over each ticker's actions, ordered by date.

    Removals sort before additions on the same date, so a ticker with both ends the day as a member.
    """
    return Window.partitionBy("ticker").orderBy(asc_nulls_last("date"), desc("action"))


def split_changes(changes: DataFrame) -> DataFrame:
    """Unpivot dated changes into ``(ticker, date, action)`` rows, dropping null tickers."""
    ticker_columns = [
        col(f"{action}_ticker").alias(action) for action in (ADDED, REMOVED)
    ]
    return (
        changes.unpivot("effective_date", ticker_columns, "action", "ticker")
        .filter(col("ticker").isNotNull())
        .select("ticker", col("effective_date").alias("date"), "action")
    )


def filter_changes_in_window(changes: DataFrame, calendar: Calendar) -> DataFrame:
    """Keep changes effective on or after the first session.

    There is no upper bound, because an announced future removal implies current membership.
    """
    return changes.filter(col("effective_date") >= calendar.first_session)


def build_change_events(changes: DataFrame, calendar: Calendar) -> DataFrame:
    """Return ``(ticker, added_date, removed_date)`` per action in the window, with one date set."""
    return split_changes(filter_changes_in_window(changes, calendar)).select(
        "ticker",
        when(col("action") == ADDED, col("date")).alias("added_date"),
        when(col("action") == REMOVED, col("date")).alias("removed_date"),
    )


def build_ticker_universe(current_members: DataFrame, events: DataFrame) -> DataFrame:
    """Return every ticker to track, flagged by its presence in the member list and the events."""
    all_tickers = current_members.select(
        "ticker", lit(True).alias("listed")
    ).unionByName(events.select("ticker", lit(False).alias("listed")))
    return all_tickers.groupBy("ticker").agg(
        bool_or("listed").alias("is_listed"),
        bool_or(~col("listed")).alias("has_events"),
    )


def build_membership_spells(
    current_members: DataFrame, changes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return ``(ticker, valid_from, valid_to)`` per membership period, with ``valid_to`` exclusive.

    An addition starts a period that lasts until the ticker's next action. A ticker whose history
    does not start with an addition was already a member at the start of the window. Current members
    are added as undated rows that sort last, so they only affect tickers with no actions in the
    window.
    """
    history = (
        split_changes(filter_changes_in_window(changes, calendar))
        .unionByName(current_members.select("ticker"), allowMissingColumns=True)
        .distinct()
    )
    is_addition = col("action") == ADDED
    action_date = col("date")
    is_first = row_number().over(action_order_window()) == 1
    end_date = when(
        is_addition, lead(action_date).over(action_order_window())
    ).otherwise(action_date)
    return history.select(
        "ticker",
        when(is_addition, action_date)
        .when(is_first, calendar.first_session)
        .alias("valid_from"),
        least(end_date, lit(calendar.lookback.run_date)).alias("valid_to"),
    ).filter(col("valid_from") < col("valid_to"))


def build_member_spans(
    current_members: DataFrame, changes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return membership periods as session spans, which may be adjacent but never overlap."""
    periods = build_membership_spells(current_members, changes, calendar)
    spans = build_session_spans(periods, calendar, col("valid_from"), col("valid_to"))
    return spans.select("ticker", "first_no", "last_no")


def build_membership_timeline(spans: DataFrame, calendar: Calendar) -> DataFrame:
    """Return ``(date, ticker)`` for every session on which a ticker was a member."""
    return expand_spans(spans, calendar).select("date", "ticker")


def month_end_members(
    spans: DataFrame, companies: DataFrame, changes: DataFrame, calendar: Calendar
) -> DataFrame:
    """Return the members on each month's last session, with point-in-time name and tenure."""
    first_no = col("first_no")
    last_no = col("last_no")
    session_no = col("session_no")
    names_to_date = F.filter("names", lambda entry: entry.since <= col("date"))
    name_as_of_date = try_element_at(names_to_date, lit(-1))["name"]
    return (
        merge_spans(spans)
        .join(_collect_name_history(changes), "ticker", "left")
        .join(get_company_attribute(companies, "company_name"), "ticker", "left")
        .withColumn(
            "session_no", explode(collection_literal(calendar.month_ends, "array<int>"))
        )
        .filter(session_no.between(first_no, last_no))
        .withColumn("date", calendar.date_of(session_no))
        .select(
            "date",
            "ticker",
            coalesce(name_as_of_date, "company_name").alias("company_name"),
            calendar.date_of(first_no).alias("member_since"),
            (session_no - first_no + 1).alias("tenure"),
        )
    )


def _collect_name_history(changes: DataFrame) -> DataFrame:
    """Collect the ``names`` each ticker was added under, oldest first and at most one per day."""
    return (
        changes.filter(col("added_ticker").isNotNull() & (col("added_security") != ""))
        .groupBy(
            col("added_ticker").alias("ticker"), col("effective_date").alias("since")
        )
        .agg(F.min("added_security").alias("name"))
        .groupBy("ticker")
        .agg(sort_array(collect_list(struct("since", "name"))).alias("names"))
    )


def compute_index_turnover(changes: DataFrame) -> DataFrame:
    """Count additions, removals and re-additions per quarter, with the cumulative net change."""
    action_date = col("date")
    is_addition = col("action") == ADDED
    first_removal_date = F.min(when(~is_addition, action_date)).over(
        Window.partitionBy("ticker")
    )
    quarterly_counts = (
        split_changes(changes)
        .distinct()
        .withColumn("first_exit", first_removal_date)
        .groupBy(year(action_date).alias("year"), quarter(action_date).alias("quarter"))
        .agg(
            count_if(is_addition).alias("additions"),
            count_if(~is_addition).alias("removals"),
            count_if(is_addition & (action_date > col("first_exit"))).alias(
                "comebacks"
            ),
        )
        .withColumn("net_change", col("additions") - col("removals"))
    )
    # With one row per quarter, an unpartitioned window is safe for the running total.
    cumulative_window = Window.orderBy("year", "quarter")
    return quarterly_counts.withColumn(
        "cumulative_change", F.sum("net_change").over(cumulative_window)
    )
