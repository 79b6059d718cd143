"""Validate the change log and check its consistency with the other tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    coalesce,
    col,
    count,
    count_if,
    lead,
    lit,
    max_by,
    struct,
    when,
)

from gapwright.functions.dates import format_iso_date
from gapwright.functions.text import ticker_stem
from gapwright.operators.cleaning import dated_changes
from gapwright.operators.frames import union_all
from gapwright.operators.membership import (
    ADDED,
    REMOVED,
    action_order_window,
    split_changes,
)
from gapwright.operators.skew import salted_join


def extract_actions(raw_changes: DataFrame) -> DataFrame:
    """Return the distinct ``(ticker, date, action)`` rows of the change log.

    Tickers are not normalized, because stray whitespace is one of the errors the audit detects.
    """
    return split_changes(
        dated_changes(raw_changes, spelling=lambda ticker: ticker)
    ).distinct()


def audit_alternation(actions: DataFrame) -> DataFrame:
    """Add ``validate``, which is false when the ticker's next action equals the current one."""
    next_action = lead("action").over(action_order_window())
    return actions.withColumn("validate", ~next_action.eqNullSafe(col("action")))


def count_audit_results(audited: DataFrame) -> DataFrame:
    """Count the valid and invalid actions."""
    return audited.groupBy("validate").agg(count("*").alias("len"))


def summarize_by_ticker(audited: DataFrame) -> DataFrame:
    """Return each ticker's total and invalid action counts, and its latest action."""
    return audited.groupBy("ticker").agg(
        count("*").alias("actions"),
        count_if(~col("validate")).alias("invalid_actions"),
        F.max("date").alias("last_date"),
        max_by("action", struct("date", col("action") == ADDED)).alias("last_action"),
    )


def get_flagged_ticker_history(audited: DataFrame) -> DataFrame:
    """Return all actions of the tickers that have at least one invalid action."""
    all_valid = bool_and("validate").over(Window.partitionBy("ticker"))
    return audited.withColumn("clear", all_valid).filter(~col("clear")).drop("clear")


def flag_changes(raw_changes: DataFrame, audited: DataFrame) -> DataFrame:
    """Add ``target_ticker`` to the raw log: 1 if either ticker failed the audit, otherwise null."""
    invalid_tickers = audited.filter(~col("validate")).select("ticker").distinct()
    flagged = raw_changes
    for action in (ADDED, REMOVED):
        join_key = f"{action}_ticker"
        flags = invalid_tickers.select(
            col("ticker").alias(join_key), lit(1).alias(action)
        )
        flagged = salted_join(flagged, flags, [join_key], "left", spread_by="id")
    return flagged.select(
        *raw_changes.columns, coalesce(ADDED, REMOVED).alias("target_ticker")
    )


def find_snapshot_conflicts(
    companies: DataFrame, changes: DataFrame, run_date: dt.date
) -> DataFrame:
    """Find tickers whose last logged action before ``run_date`` contradicts the member list."""
    last_actions = (
        split_changes(changes.filter(col("effective_date") < run_date))
        .groupBy("ticker")
        .agg(
            F.max(struct("date", (col("action") == ADDED).alias("joined"))).alias(
                "last"
            )
        )
        .select("ticker", col("last.date").alias("last_event_date"), "last.joined")
    )
    listings = companies.select("ticker", "date_added", lit(True).alias("listed"))
    was_added = col("joined")
    is_listed = count("listed") > 0
    dates_match = count_if(col("date_added") == format_iso_date("last_event_date")) > 0
    conflict = (
        when(is_listed & ~was_added, "listed_but_removed")
        .when(~is_listed & was_added, "added_but_unlisted")
        .when(was_added & ~dates_match, "date_differs")
    )
    return (
        last_actions.join(listings, "ticker", "left")
        .groupBy("ticker", "last_event_date", "joined")
        .agg(conflict.alias("conflict"))
        .filter(col("conflict").isNotNull())
        .select("ticker", "conflict", "last_event_date")
    )


def count_spellings(
    sources: Mapping[str, tuple[DataFrame, Sequence[str]]],
) -> DataFrame:
    """Return ``(source, spelling, occurrences)`` for the ticker columns of each source table."""
    spelling_dfs = (
        df.select(lit(source).alias("source"), col(column).alias("spelling"))
        for source, (df, columns) in sources.items()
        for column in columns
    )
    return (
        union_all(spelling_dfs)
        .filter(col("spelling").isNotNull())
        .groupBy("source", "spelling")
        .agg(count("*").alias("occurrences"))
    )


def find_spelling_conflicts(spelling_counts: DataFrame) -> DataFrame:
    """Find the ticker spellings that share their ``stem`` with a different spelling."""
    stem_window = Window.partitionBy("stem")
    has_variants = F.min("spelling").over(stem_window) != F.max("spelling").over(
        stem_window
    )
    return (
        spelling_counts.withColumn("stem", ticker_stem("spelling"))
        .filter(col("stem") != "")
        .withColumn("varies", has_variants)
        .filter("varies")
        .select("stem", "source", "spelling", "occurrences")
    )
