"""Warehouse tables maintained by the jobs, stored under one root folder."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gapwright.schemas import (
    BAR_SCHEMA,
    BAR_KEY,
    CHANGE_TABLE,
    INPUT_SCHEMAS,
    MEMBER_TABLE,
    PAGE_FIELDS,
)
from gapwright.sources.folders import entries, list_subfolders
from gapwright.sources.scratch import new_scratch_path
from gapwright.sources.table import Table, is_write

# Each price row holds a bar and its provenance: the origin and, where applicable, the id of the
# source row, delivery, download, polling round or fetch plan.
PRICES_SCHEMA = f"""
    {BAR_SCHEMA}, created_at timestamp_ntz, origin string,
    id bigint, bar_id bigint, request_id bigint, round_no int, plan_id string"""
STORED = "stored"
FETCHED = "fetched"
RESPELLED = "respelled"
CORRECTED = "corrected"

# Subfolder for streaming checkpoints.
CHECKPOINT_FOLDER = "progress"

_PAGE_ROW_SCHEMA = (
    "url string, fetch_id bigint, last_modified timestamp_ntz, row_no int"
)


class Warehouse:
    """A collection of tables under ``folder``, which defaults to a new folder on shared storage."""

    def __init__(self, spark: SparkSession, folder: str | None = None) -> None:
        self.spark = spark
        self.folder = folder or new_scratch_path(spark, "warehouse")

    def table(self, name: str, schema: StructType | str, **table_options: Any) -> Table:
        if isinstance(schema, str):
            schema = StructType.fromDDL(schema)
        return Table(self.spark, f"{self.folder}/{name}", schema, **table_options)

    def publish(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table ``name`` with ``df`` and return the written rows."""
        return self.table(name, df.schema).replace(df)

    def publish_in_catalog(self, name: str, df: DataFrame) -> DataFrame:
        """Publish ``df`` and point the catalog table ``name`` at the new files for SQL access."""
        table = self.table(name, df.schema)
        table.replace(df)
        (folder,) = table.live_folders()
        for statement in (
            "CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) USING parquet LOCATION :folder",
            "ALTER TABLE IDENTIFIER(:name) SET LOCATION :folder",
        ):
            self.spark.sql(statement, args={"name": name, "folder": folder})
        return self.spark.table(name)

    def superseded_folders(self, prefix: str = "") -> Iterator[str]:
        """Yield all tables' folders that a retention job may delete once no query reads them."""
        for name in list_subfolders(self.spark, f"{self.folder}/{prefix}"):
            path = f"{self.folder}/{prefix}{name}"
            writes = [
                f"{path}/{write}"
                for write in entries(self.spark, path)
                if is_write(write)
            ]
            if writes:
                subfolders = (
                    entry
                    for write in writes
                    for entry in list_subfolders(self.spark, write)
                )
                partition_column = (
                    "part" if any("=" in entry for entry in subfolders) else None
                )
                yield from Table(
                    self.spark, path, StructType(), partition_column
                ).superseded_folders()
            elif name != CHECKPOINT_FOLDER:
                yield from self.superseded_folders(f"{prefix}{name}/")

    @cached_property
    def prices(self) -> Table:
        """The price table, with one row per ticker and date."""
        return self.table(
            "prices", PRICES_SCHEMA, filed_by="date", clustered_by=BAR_KEY
        )

    @cached_property
    def members(self) -> Table:
        """The scraped member list, with each row's source page."""
        return self._page_table("members", MEMBER_TABLE)

    @cached_property
    def changes(self) -> Table:
        """The scraped change log, with each row's source page."""
        return self._page_table("changes", CHANGE_TABLE)

    @property
    def page_tables(self) -> dict[str, Table]:
        """The target table for each HTML table on a page, keyed by table id."""
        return {MEMBER_TABLE: self.members, CHANGE_TABLE: self.changes}

    @cached_property
    def page_markers(self) -> Table:
        """The last loaded version of each page."""
        return self.table("page_markers", INPUT_SCHEMAS["page_state"])

    def _page_table(self, name: str, table_id: str) -> Table:
        fields = (f"{field} string" for field in PAGE_FIELDS[table_id])
        return self.table(name, ", ".join([_PAGE_ROW_SCHEMA, *fields]))
