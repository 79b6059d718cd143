"""Data quality audits of the change log and of the tickers used as join keys across tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc

from gapwright.jobs.quarantine import quarantine
from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.operators import audit
from gapwright.operators.cleaning import undated_changes
from gapwright.plans.data import MarketData
from gapwright.sources.inputs import read_input
from gapwright.sources.warehouse import Warehouse

_TICKER_COLUMNS = {
    "index_companies": ["symbol"],
    "index_changes": ["added_ticker", "removed_ticker"],
    "stock_prices": ["ticker"],
    "vendor_bars": ["ticker"],
}


def change_actions(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct additions and removals in the change log, with tickers as stored."""
    return audit.extract_actions(read_input(spark, folder, "index_changes"))


def alternation_audit(
    spark: SparkSession, folder: str, warehouse: str | None = None
) -> DataFrame:
    """Check that each ticker's additions and removals alternate, and quarantine undated rows."""
    undated = undated_changes(read_input(spark, folder, "index_changes"))
    quarantine(Warehouse(spark, warehouse), "undated_changes", undated)
    return _sort_by_ticker_and_date(_audit_actions(spark, folder))


def audit_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Count the valid and invalid actions in the change log."""
    return audit.count_audit_results(_audit_actions(spark, folder))


def suspect_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return the full history of every ticker that fails the alternation audit."""
    return _sort_by_ticker_and_date(
        audit.get_flagged_ticker_history(_audit_actions(spark, folder))
    )


def recent_anomalies(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Return the actions of flagged tickers since the start of the lookback window."""
    history = audit.get_flagged_ticker_history(_audit_actions(spark, folder))
    return history.filter(col("date") >= lookback.first_day)


def flag_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the raw change log, marking rows that reference a flagged ticker for manual review."""
    return audit.flag_changes(
        read_input(spark, folder, "index_changes"), _audit_actions(spark, folder)
    )


def snapshot_log_conflicts(
    spark: SparkSession, folder: str, lookback: Lookback = DEFAULT_LOOKBACK
) -> DataFrame:
    """Find tickers for which the member list conflicts with the change log."""
    data = MarketData(spark, folder)
    return audit.find_snapshot_conflicts(
        data.companies, data.dated_changes, lookback.run_date
    )


def ticker_spelling_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find tickers spelled inconsistently across tables, which may fail to match in joins."""
    sources = {
        name: (read_input(spark, folder, name), columns)
        for name, columns in _TICKER_COLUMNS.items()
    }
    return audit.find_spelling_conflicts(audit.count_spellings(sources))


def _audit_actions(spark: SparkSession, folder: str) -> DataFrame:
    return audit.audit_alternation(change_actions(spark, folder))


def _sort_by_ticker_and_date(actions: DataFrame) -> DataFrame:
    return actions.orderBy("ticker", "date", desc("action"))
