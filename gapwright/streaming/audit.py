"""Streaming audit of the index change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from gapwright.operators.audit import (
    audit_alternation,
    extract_actions,
    summarize_by_ticker,
)
from gapwright.operators.cleaning import undated_changes
from gapwright.schemas import INPUT_SCHEMAS
from gapwright.sources.scratch import ScratchSpace
from gapwright.sources.table import Table
from gapwright.sources.warehouse import Warehouse
from gapwright.streaming.runner import for_each_batch

_ACTIONS_SCHEMA = "ticker string, date date, action string"
_VERDICTS_SCHEMA = """
    ticker string, actions bigint, invalid_actions bigint, last_date date, last_action string"""


def get_verdict_table(warehouse: Warehouse) -> Table:
    return warehouse.table("change_audit/verdicts", _VERDICTS_SCHEMA)


def get_undated_table(warehouse: Warehouse) -> Table:
    return warehouse.table("change_audit/undated", INPUT_SCHEMAS["index_changes"])


def audit_changes(raw_changes: DataFrame, warehouse: Warehouse) -> DataStreamWriter:
    """Maintain an audit result per ticker and quarantine rows without a parseable date.

    A backdated change can fall anywhere in a ticker's history, so all actions are retained and
    the full history of each ticker in a batch is audited again.
    """
    actions_table = warehouse.table("change_audit/actions", _ACTIONS_SCHEMA)
    undated_table = get_undated_table(warehouse)

    def process_batch(batch_df: DataFrame, scratch: ScratchSpace) -> None:
        undated_table.append_new(undated_changes(batch_df).distinct(), ["id"])
        new_actions_df = actions_table.append(extract_actions(batch_df))
        history_df = actions_table.matching(new_actions_df, ["ticker"]).distinct()
        verdicts_df = scratch.keep(summarize_by_ticker(audit_alternation(history_df)))
        get_verdict_table(warehouse).upsert(verdicts_df, ["ticker"])

    return for_each_batch(
        raw_changes,
        warehouse,
        "change_audit",
        process_batch,
        [actions_table, undated_table],
    )
