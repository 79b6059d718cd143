"""Trace ticker renames and chains of constituent replacements through the change log."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    desc,
    lag,
    last,
    lit,
    min_by,
    struct,
    unix_date,
    when,
)

from gapwright.operators.cleaning import CHANGE_KEY
from gapwright.operators.graphs import connected_components, resolve_chain_ends
from gapwright.operators.skew import salted_join
from gapwright.schemas import BAR_FIELDS, BAR_KEY
from gapwright.sources.scratch import materialize


def find_ticker_renames(changes: DataFrame) -> DataFrame:
    """Return the cleaned changes that replace a ticker but keep the same company name."""
    company_name = col("added_security")
    return changes.filter(
        (col("added_ticker") != col("removed_ticker"))
        & (company_name == col("removed_security"))
        & (company_name != "")
    ).select(CHANGE_KEY)


def build_rename_groups(changes: DataFrame) -> DataFrame:
    """Return each renamed ticker with its group's minimum ticker, size and newest ticker."""
    renames = materialize(find_ticker_renames(changes))
    groups = connected_components(renames, "added_ticker", "removed_ticker").toDF(
        "ticker", "group_ticker"
    )
    latest_additions = renames.groupBy(col("added_ticker").alias("ticker")).agg(
        F.min(struct(-unix_date("effective_date"), "added_ticker")).alias("recency")
    )
    summaries = (
        groups.join(latest_additions, "ticker", "left")
        .groupBy("group_ticker")
        .agg(
            count("*").alias("group_size"),
            min_by("ticker", "recency").alias("newest_ticker"),
        )
    )
    return salted_join(
        groups, summaries, ["group_ticker"], "inner", spread_by="ticker"
    ).select("ticker", "group_ticker", "group_size", "newest_ticker")


def build_ticker_periods(changes: DataFrame) -> DataFrame:
    """Return the validity period of each ``ticker`` of a renamed company, with ``newest_ticker``.

    Renaming away from a ticker ends its period, which separates it from earlier or later use of the
    same ticker by another company. ``since`` is the date of the rename to the ticker, falling back
    to the end of its previous period. ``until`` is exclusive. Either is null if unknown.
    """
    rename_events = materialize(
        find_ticker_renames(changes).withColumn("rename", struct(*CHANGE_KEY))
    ).unpivot(
        ["rename", "effective_date"],
        ["added_ticker", "removed_ticker"],
        "side",
        "ticker",
    )
    effective_date = col("effective_date")
    is_addition = col("side") == "added_ticker"
    ticker_window = Window.partitionBy("ticker").orderBy(effective_date)
    removal_dates = (
        rename_events.groupBy("ticker", effective_date)
        .agg(F.max(when(~is_addition, effective_date)).alias("freed"))
        .withColumn("freed", F.max("freed").over(ticker_window))
        .withColumn("freed_before", lag("freed").over(ticker_window))
    )
    previous_period_end = when(is_addition, col("freed")).otherwise(col("freed_before"))
    period_events = materialize(
        salted_join(
            rename_events,
            removal_dates,
            ["ticker", "effective_date"],
            "inner",
            spread_by="rename",
        ).select(
            "rename",
            effective_date,
            "side",
            struct("ticker", previous_period_end.alias("free_since")).alias("node"),
        )
    )
    edges = period_events.groupBy("rename").agg(
        F.min("node").alias("one"), F.max("node").alias("other")
    )
    recency = when(is_addition, struct(-unix_date(effective_date), "node.ticker"))
    periods = (
        period_events.groupBy("node")
        .agg(
            coalesce(F.min(when(is_addition, effective_date)), "node.free_since").alias(
                "since"
            ),
            F.max(when(~is_addition, effective_date)).alias("until"),
            F.min(recency).alias("recency"),
        )
        .join(connected_components(edges, "one", "other"), "node")
    )
    latest_tickers = periods.groupBy("root").agg(
        F.min("recency")["ticker"].alias("newest_ticker")
    )
    return salted_join(
        periods, latest_tickers, ["root"], "inner", spread_by="node"
    ).select("node.ticker", "since", "until", "newest_ticker")


def map_prices_to_latest_ticker(prices: DataFrame, periods: DataFrame) -> DataFrame:
    """Build one price series per renamed company, with each bar's original ticker in ``stored_as``.

    Bars outside their ticker's validity period are dropped. If periods overlap because of errors in
    the change log, the bar from the period with the latest start is kept.
    """
    bar_date = col("date")
    in_period = (bar_date >= coalesce("since", bar_date)) & ~(
        bar_date >= col("until")
    ).eqNullSafe(True)
    preferred_bar = F.max(
        struct("since", col("ticker").alias("stored_as"), *BAR_FIELDS)
    )
    return (
        prices.join(periods, "ticker")
        .filter(in_period)
        .groupBy(col("newest_ticker").alias("ticker"), bar_date)
        .agg(preferred_bar.alias("best"))
        .select(*BAR_KEY, *(f"best.{name}" for name in [*BAR_FIELDS, "stored_as"]))
    )


def resolve_replacement_chains(changes: DataFrame) -> DataFrame:
    """Return each replacement with its chain's final ticker and date, and the hops to reach it."""
    replacements = changes.select(CHANGE_KEY).dropna()
    addition_key = struct(
        col("added_ticker").alias("ticker"), col("effective_date").alias("date")
    )
    replacements = materialize(replacements.withColumn("node", addition_key))
    chain_ends = resolve_chain_ends(_link_successors(replacements))
    return salted_join(
        replacements, chain_ends, ["node"], "inner", spread_by="removed_ticker"
    ).select(
        *CHANGE_KEY,
        col("last.ticker").alias("final_ticker"),
        col("last.date").alias("final_date"),
        "hops",
    )


def _link_successors(replacements: DataFrame) -> DataFrame:
    """Link each addition, keyed by ticker and date, to the later addition that replaced it."""
    effective_date = col("effective_date").alias("date")
    additions = replacements.select(
        col("added_ticker").alias("ticker"), effective_date, lit(True).alias("seated")
    )
    removals = replacements.select(
        col("removed_ticker").alias("ticker"), effective_date, col("node").alias("heir")
    )
    later_dates_window = (
        Window.partitionBy("ticker")
        .orderBy(desc("date"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        additions.unionByName(removals, allowMissingColumns=True)
        .groupBy("ticker", "date")
        .agg(bool_or("seated").alias("seated"), F.min("heir").alias("heir"))
        .withColumn("successor", last("heir", True).over(later_dates_window))
        .filter("seated")
        .select(struct("ticker", "date").alias("node"), "successor")
    )
