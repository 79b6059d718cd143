"""Quarantine invalid rows for inspection instead of failing the job or dropping them."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gapwright.operators.cleaning import undated_changes
from gapwright.operators.quality import validate_bars
from gapwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


def quarantine(warehouse: Warehouse, name: str, df: DataFrame) -> DataFrame:
    """Write ``df`` to ``quarantine/<name>``, warn if it is non-empty, and return the stored rows."""
    quarantined = warehouse.publish(f"quarantine/{name}", df)
    if count := quarantined.count():
        logger.warning(
            "Rows set aside in %s/quarantine/%s: %d", warehouse.folder, name, count
        )
    return quarantined


def quarantine_unparseable_changes(
    warehouse: Warehouse, raw_changes: DataFrame
) -> DataFrame:
    """Quarantine change log rows whose effective date is present but cannot be parsed."""
    unparseable = undated_changes(raw_changes).filter(col("effective_date").isNotNull())
    return quarantine(warehouse, "unreadable_changes", unparseable)


def split_valid_bars(
    warehouse: Warehouse, raw_prices: DataFrame, holidays: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Validate bars, write them to ``checked_prices``, and return the valid and quarantined rows.

    Quarantined bars include the rules they violated. A single write creates both partitions, so
    every bar lands in exactly one of them.
    """
    status = when(col("rules").isNull(), "valid").otherwise("quarantined")
    validated = validate_bars(raw_prices, holidays).withColumn("verdict", status)
    table = warehouse.table("checked_prices", validated.schema, filed_by="verdict")
    table.replace(validated)
    valid, quarantined = (
        table.read([partition]).drop("verdict")
        for partition in ("valid", "quarantined")
    )
    if count := quarantined.count():
        logger.warning("Rows quarantined in %s: %d", table.path, count)
    return valid.drop("rules"), quarantined
