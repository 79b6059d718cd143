"""Clean the three raw tables by parsing types, normalizing tickers and deduplicating rows."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, min_by

from gapwright.functions.dates import parse_long_date
from gapwright.functions.numbers import finite
from gapwright.functions.text import (
    blank_to_null,
    first_year,
    names_ticker,
    normal_ticker,
    strip_whitespace,
)
from gapwright.schemas import (
    BAR_FIELDS,
    BAR_KEY,
    CHANGE_TABLE,
    PAGE_FIELDS,
    PRICE_FIELDS,
)

CHANGE_KEY = ["effective_date", "added_ticker", "removed_ticker"]

# Maps cleaned column names to the raw text columns of the member list.
_COMPANY_TEXT_COLUMNS = {
    "company_name": "security",
    "sector": "gics_sector",
    "sub_industry": "gics_sub_industry",
    "headquarters": "headquarters_location",
    "date_added": "date_added",
    "cik": "cik",
}

# A deduplication function: ``first_per_key``, or an equivalent suited to the target table.
FirstPerKey = Callable[[DataFrame, list[str], str], DataFrame]


def first_per_key(rows: DataFrame, keys: list[str], order: str) -> DataFrame:
    """Deduplicate on ``keys``, keeping the row with the lowest ``order``.

    Tied rows must be identical. Unlike a window, an aggregate reduces skewed keys before the
    shuffle. Aggregating each column separately lets Spark use a hash aggregate for numeric rows,
    which avoids a sort.
    """
    value_columns = (name for name in rows.columns if name not in keys)
    return rows.groupBy(keys).agg(
        *(min_by(name, order).alias(name) for name in value_columns)
    )


def with_normalized_ticker(rows: DataFrame, source_column: str = "ticker") -> DataFrame:
    """Set ``ticker`` to the normalized ``source_column``, dropping rows without a ticker."""
    raw_ticker = col(source_column)
    return rows.filter(names_ticker(raw_ticker)).withColumn(
        "ticker", normal_ticker(raw_ticker)
    )


def get_listed_tickers(raw_companies: DataFrame) -> DataFrame:
    """Return the normalized ``ticker`` of each member; spelling variants produce duplicates."""
    return with_normalized_ticker(raw_companies, "symbol").select("ticker")


def clean_companies(raw_companies: DataFrame) -> DataFrame:
    """Trim text and deduplicate on ticker and date added, keeping the row with the lowest symbol."""
    companies = with_normalized_ticker(raw_companies, "symbol").select(
        "symbol",
        "ticker",
        *(
            strip_whitespace(source).alias(name)
            for name, source in _COMPANY_TEXT_COLUMNS.items()
        ),
        first_year("founded").alias("founded_year"),
    )
    deduplicated = first_per_key(companies, ["ticker", "date_added"], "symbol")
    return deduplicated.select("ticker", *_COMPANY_TEXT_COLUMNS, "founded_year")


def get_company_attribute(companies: DataFrame, column: str) -> DataFrame:
    """Return the minimum non-empty value of ``column`` for each cleaned ticker that has one."""
    return (
        companies.filter(col(column) != "")
        .groupBy("ticker")
        .agg(F.min(column).alias(column))
    )


def dated_changes(
    raw_changes: DataFrame, spelling: Callable[[Column], Column] = normal_ticker
) -> DataFrame:
    """Parse the change log's dates, dropping unparseable rows, and set blank tickers to null."""
    return raw_changes.withColumns(
        {
            "effective_date": parse_long_date("effective_date"),
            "added_ticker": blank_to_null(spelling(col("added_ticker"))),
            "removed_ticker": blank_to_null(spelling(col("removed_ticker"))),
        }
    ).filter(col("effective_date").isNotNull())


def undated_changes(raw_changes: DataFrame) -> DataFrame:
    """Return the raw change log rows that ``dated_changes`` drops."""
    return raw_changes.filter(parse_long_date("effective_date").isNull())


def clean_changes(raw_changes: DataFrame) -> DataFrame:
    """Trim text and deduplicate on date and ticker pair, keeping the first row logged."""
    text_columns = ["added_security", "removed_security", "reason"]
    return (
        first_per_key(dated_changes(raw_changes), CHANGE_KEY, "id")
        .withColumns({name: strip_whitespace(name) for name in text_columns})
        .select(PAGE_FIELDS[CHANGE_TABLE])
    )


def normalize_bars(raw_bars: DataFrame) -> DataFrame:
    """Normalize tickers, drop bars without a ticker or date, and set non-finite prices to null."""
    return (
        with_normalized_ticker(raw_bars)
        .filter(col("date").isNotNull())
        .withColumns({name: finite(col(name)) for name in PRICE_FIELDS})
    )


def deduplicate_stored_bars(
    raw_prices: DataFrame, deduplicate: FirstPerKey = first_per_key
) -> DataFrame:
    """Keep the first stored bar for each ticker and date, even if empty, with all its columns."""
    return deduplicate(normalize_bars(raw_prices), BAR_KEY, "id")


def clean_prices(raw_prices: DataFrame) -> DataFrame:
    """Apply ``deduplicate_stored_bars`` and drop the metadata columns."""
    return deduplicate_stored_bars(raw_prices).select(*BAR_KEY, *BAR_FIELDS)
