"""Access to a folder's input tables and the derived DataFrames shared across queries."""

from __future__ import annotations

import logging
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from gapwright.jobs.loads import migrate_legacy_prices
from gapwright.lookback import DEFAULT_LOOKBACK, Lookback
from gapwright.operators import cleaning, gaps, membership, pages, requests, vendor
from gapwright.operators.calendar import Calendar, build_trading_sessions
from gapwright.operators.holidays import FIRST_YEAR, build_exchange_holidays
from gapwright.operators.skew import repartition_scan
from gapwright.schemas import BAR_FIELDS, BAR_KEY
from gapwright.sources.inputs import has_input, read_input
from gapwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)


@dataclass(frozen=True)
class MarketData:
    """Lazy DataFrames over the tables in ``folder``. Only ``calendar`` eagerly runs a Spark job.

    Prices, members and changes are read from the ``warehouse`` folder instead when it has them.
    """

    spark: SparkSession
    folder: str
    lookback: Lookback = DEFAULT_LOOKBACK
    warehouse: str | None = None

    def raw(self, name: str) -> DataFrame:
        warehouse_df = self._maintained.get(name)
        return (
            read_input(self.spark, self.folder, name)
            if warehouse_df is None
            else warehouse_df
        )

    @cached_property
    def _maintained(self) -> dict[str, DataFrame]:
        """Warehouse tables, keyed by the name of the input table each one overrides."""
        if not self.warehouse:
            return {}
        warehouse = Warehouse(self.spark, self.warehouse)
        tables = {}
        if warehouse.prices.exists():
            tables["stock_prices"] = warehouse.prices.read()
        if warehouse.members.exists() or warehouse.changes.exists():
            changes = warehouse.changes.read().withColumn(
                "id", xxhash64("url", "row_no")
            )
            tables |= {
                "index_companies": warehouse.members.read(),
                "index_changes": changes,
            }
        logger.info("Taken from %s: %s", self.warehouse, ", ".join(tables) or "nothing")
        return tables

    def seeded_warehouse(self, folder: str | None) -> Warehouse:
        """Open a warehouse, seeding a missing price table with the cleaned input prices, if any."""
        warehouse = Warehouse(self.spark, folder)
        if not warehouse.prices.exists() and has_input(
            self.spark, self.folder, "stock_prices"
        ):
            migrate_legacy_prices(warehouse.prices, self.raw("stock_prices"))
        return warehouse

    @cached_property
    def holidays(self) -> DataFrame:
        """The holiday table, falling back to rule-based New York Stock Exchange holidays."""
        if has_input(self.spark, self.folder, "market_holidays"):
            return self.raw("market_holidays")
        logger.warning(
            "No market_holidays in %s; using the built-in rules", self.folder
        )
        return build_exchange_holidays(
            self.spark, FIRST_YEAR, self.lookback.run_date.year + 1
        )

    @cached_property
    def calendar(self) -> Calendar:
        return Calendar.load(self.holidays, self.lookback)

    @cached_property
    def sessions(self) -> DataFrame:
        return build_trading_sessions(self.holidays, self.lookback)

    @cached_property
    def companies(self) -> DataFrame:
        return cleaning.clean_companies(self.raw("index_companies"))

    @cached_property
    def listed(self) -> DataFrame:
        return cleaning.get_listed_tickers(self.raw("index_companies"))

    @cached_property
    def changes(self) -> DataFrame:
        return cleaning.clean_changes(self.raw("index_changes"))

    @cached_property
    def dated_changes(self) -> DataFrame:
        """Changes without deduplication, which avoids a shuffle when duplicates are harmless."""
        return cleaning.dated_changes(self.raw("index_changes"))

    @cached_property
    def prices(self) -> DataFrame:
        """Cleaned bars.

        Warehouse prices are already clean; normalizing them again would strip more ticker dots.
        """
        if "stock_prices" in self._maintained:
            return self.raw("stock_prices").select(*BAR_KEY, *BAR_FIELDS)
        return cleaning.clean_prices(self.raw("stock_prices"))

    @cached_property
    def bars(self) -> DataFrame:
        """Prices without deduplication, which avoids a shuffle when duplicates are harmless."""
        if "stock_prices" in self._maintained:
            return self.prices
        return cleaning.normalize_bars(self.raw("stock_prices"))

    @cached_property
    def spans(self) -> DataFrame:
        return membership.build_member_spans(
            self.listed, self.dated_changes, self.calendar
        )

    @cached_property
    def gaps(self) -> DataFrame:
        return gaps.build_gap_map(self.spans, self.prices, self.calendar)

    @cached_property
    def deliveries(self) -> DataFrame:
        return vendor.get_usable_deliveries(self.raw("vendor_bars"))

    @cached_property
    def requested(self) -> DataFrame:
        return requests.explode_requested_ranges(self.raw("fetch_requests"))

    @cached_property
    def pages(self) -> DataFrame:
        return repartition_scan(pages.filter_fetched_pages(self.raw("page_snapshots")))
