"""Parse snapshots of the index's web pages into member and change table records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    inline,
    inline_outer,
    least,
    lit,
    max_by,
    posexplode,
    posexplode_outer,
    reverse,
    size,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from gapwright.functions import markup
from gapwright.functions.constants import collection_literal
from gapwright.functions.text import snake_case, strip_whitespace
from gapwright.operators.cleaning import first_per_key, with_normalized_ticker
from gapwright.operators.skew import Sequencer, scan_groups, repartition_scan
from gapwright.schemas import MEMBER_TABLE, PAGE_FIELDS
from gapwright.session import get_task_slots
from gapwright.sources.scratch import materialize

PAGE_VERSION_COLUMNS = ["url", "fetch_id", "last_modified"]
_ROW_KEY = ["fetch_id", "table_id", "row_no"]
_TRACKED_FIELDS = ["security", "gics_sector", "headquarters_location"]
_COLUMNS_PER_CHUNK = 1 << 16


def version() -> Column:
    """Return the sort key for a URL's snapshots. A null modification time sorts as the oldest."""
    return struct("last_modified", "fetch_id")


def filter_fetched_pages(snapshots: DataFrame) -> DataFrame:
    """Keep HTTP 200 snapshots, dropping errors and "not modified" responses."""
    return snapshots.filter(col("status") == 200)


def find_changed_pages(snapshots: DataFrame, markers: DataFrame) -> DataFrame:
    """Return the latest version of each URL, unless its ``marker`` shows it is already loaded."""
    is_up_to_date = col("marker") >= col("last_modified")
    return (
        filter_fetched_pages(snapshots)
        .groupBy("url")
        .agg(F.max(version()).alias("newest"))
        .join(
            markers.select("url", col("last_modified").alias("marker")), "url", "left"
        )
        .select("url", "newest.fetch_id", "newest.last_modified", "marker")
        .filter(~is_up_to_date.eqNullSafe(True))
    )


def get_snapshots_for_versions(versions: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return the fetched pages whose ``fetch_id`` is in ``versions``, which should be materialized.

    Fetches before the oldest version are filtered out at the scan, so their HTML is never shuffled.
    """
    min_fetch_id = lit(versions.agg(F.min("fetch_id")).first()[0])
    recent_pages = filter_fetched_pages(snapshots).filter(
        col("fetch_id") >= min_fetch_id
    )
    return repartition_scan(recent_pages).join(versions, "fetch_id", "left_semi")


def page_tables(
    pages: DataFrame, table_ids: Iterable[str] = tuple(PAGE_FIELDS)
) -> DataFrame:
    """Return one row per page and table ID, treating a missing table as empty.

    ``runs`` holds the column ranges that share a label, ``headers`` holds their snake-case names,
    and ``body`` holds the HTML of the rows after the ``header_rows``.
    """
    table_structs = (
        struct(
            lit(name).alias("table_id"),
            markup.extract_table_content(col("html"), name).alias("table"),
        )
        for name in table_ids
    )
    rows = col("rows")
    header_rows = col("header_rows")
    return (
        pages.select(
            *PAGE_VERSION_COLUMNS,
            markup.sanitize_html(coalesce("html", lit(""))).alias("html"),
        )
        .select(*PAGE_VERSION_COLUMNS, inline(array(*table_structs)))
        .withColumn("rows", markup.extract_table_rows(col("table")))
        .withColumn("header_rows", markup.count_header_rows(rows))
        .select(
            *PAGE_VERSION_COLUMNS,
            "table_id",
            header_rows,
            markup.get_header_column_ranges(F.slice(rows, 1, header_rows)).alias(
                "runs"
            ),
            F.slice(rows, header_rows + 1, size(rows)).alias("body"),
        )
        .withColumn("headers", transform("runs.label", snake_case))
    )


def extract_table_headers(tables: DataFrame) -> DataFrame:
    """Return one row per column of each table, with its label and snake-case header.

    Column ranges are chunked and repartitioned first, so no single task explodes a huge colspan.
    """
    table_key = ["fetch_id", "table_id"]
    first = col("first")
    last = col("last")
    column_numbers = F.sequence(
        first, least(last, first + _COLUMNS_PER_CHUNK - 1)
    ).cast("array<int>")
    return (
        tables.select(*table_key, inline_outer("runs"))
        .withColumn("first", explode(F.sequence(first, last, lit(_COLUMNS_PER_CHUNK))))
        .repartition(get_task_slots(tables.sparkSession), *table_key, first)
        .select(*table_key, explode(column_numbers).alias("col_no"), "label")
        .withColumn("header", snake_case("label"))
    )


def data_rows(tables: DataFrame) -> DataFrame:
    """Return one row per body row with data ``cells``, plus its table's ``runs`` and ``headers``.

    ``row_no`` is 1-based and counts all rows of the table. An outer explode is used because Spark
    adds a filter before a plain explode, which would parse every page a second time.
    """
    cells = posexplode_outer(transform("body", markup.data_cells))
    row_no = col("header_rows") + col("body_row") + 1
    return (
        tables.select("*", cells.alias("body_row", "cells"))
        .filter(size("cells") > 0)
        .select(
            *PAGE_VERSION_COLUMNS,
            "table_id",
            row_no.alias("row_no"),
            "runs",
            "headers",
            "cells",
        )
    )


def extract_table_cells(rows: DataFrame) -> DataFrame:
    """Explode data rows into one row per cell."""
    return rows.select(
        *_ROW_KEY, size("cells").alias("cell_count"), posexplode("cells")
    ).select(
        *_ROW_KEY,
        (col("pos") + 1).alias("cell_no"),
        "cell_count",
        col("col").alias("cell_text"),
    )


def _column_count() -> Column:
    return coalesce(try_element_at("runs.last", lit(-1)), lit(0))


def _is_valid_record() -> Column:
    """Check that a row has one cell per column; otherwise values cannot be mapped to headers."""
    return size("cells") == _column_count()


def _value_for_header(header: Column | str) -> Column:
    """Return the cell in the last column with this header, or null if there is none."""
    position_from_end = array_position(reverse("headers"), header).cast("int")
    col_no = get("runs", size("headers") - position_from_end)["last"]
    return get("cells", (col_no - 1).try_cast("int"))


def rejected_rows(rows: DataFrame) -> DataFrame:
    """Return the data rows that do not have exactly one cell per header."""
    return rows.filter(~_is_valid_record())


def extract_record_fields(rows: DataFrame) -> DataFrame:
    """Unpivot records to one ``(field, value)`` row per distinct header, known or unknown."""
    return (
        rows.filter(_is_valid_record())
        .withColumn("field", explode(array_distinct("headers")))
        .select(*_ROW_KEY, "field", _value_for_header(col("field")).alias("value"))
    )


def parse_records(
    pages: DataFrame, table_ids: Iterable[str] = tuple(PAGE_FIELDS)
) -> DataFrame:
    """Parse pages into one row per record, with a column for every known field of either table."""
    rows = data_rows(page_tables(pages, table_ids))
    field_columns = (
        when(col("table_id") == table_id, _value_for_header(name)).alias(name)
        for table_id, field_names in PAGE_FIELDS.items()
        for name in field_names
    )
    return rows.filter(_is_valid_record()).select(
        "table_id", *PAGE_VERSION_COLUMNS, "row_no", *field_columns
    )


def get_latest_records(records: DataFrame, candidates: DataFrame) -> DataFrame:
    """Keep the ``records`` from the latest version of each URL and table in ``candidates``."""
    latest_versions = candidates.groupBy("table_id", "url").agg(
        F.max(version()).fetch_id.alias("fetch_id")
    )
    return records.join(latest_versions, ["table_id", "fetch_id"], "left_semi")


def detect_member_list_drift(pages: DataFrame, raw_companies: DataFrame) -> DataFrame:
    """Compare the latest member lists on the pages with the stored list.

    Each differing ticker is labeled ``appeared``, ``vanished`` or ``changed``, with the changed
    columns in ``fields``. Only fields that have a column on the ticker's page are compared.
    """
    field_names = [name for name in PAGE_FIELDS[MEMBER_TABLE] if name != "symbol"]

    def aggregate_attributes(members: DataFrame, alias: str) -> DataFrame:
        values = (strip_whitespace(name).alias(name) for name in field_names)
        by_ticker = with_normalized_ticker(members, "symbol").groupBy("ticker")
        return by_ticker.agg(F.max(struct(*values)).alias(alias))

    records = materialize(parse_records(pages, [MEMBER_TABLE]))
    old, new = col("old"), col("new")
    change_type = (
        when(old.isNull(), "appeared")
        .when(new.isNull(), "vanished")
        .otherwise("changed")
    )
    field_diffs = (
        when(coalesce(old[name], lit("")) != new[name], name) for name in field_names
    )
    changed_fields = when(change_type == "changed", concat_ws(",", *field_diffs))
    return (
        aggregate_attributes(raw_companies, "old")
        .join(
            aggregate_attributes(get_latest_records(records, records), "new"),
            "ticker",
            "full",
        )
        .select("ticker", change_type.alias("change"), changed_fields.alias("fields"))
        .filter(~col("fields").eqNullSafe(""))
    )


def build_parse_report(tables: DataFrame) -> DataFrame:
    """Report missing and unknown headers, and read and rejected row counts, per page and table."""
    expected_headers = collection_literal(PAGE_FIELDS, "map<string, array<string>>")[
        col("table_id")
    ]
    headers = col("headers")
    cell_counts = array_remove(transform("body", markup.data_cell_count), 0)

    def format_names(names: Column) -> Column:
        return array_join(sort_array(names), ",")

    return tables.withColumn("widths", cell_counts).select(
        "fetch_id",
        "url",
        "table_id",
        format_names(array_except(expected_headers, headers)).alias("missing_fields"),
        format_names(array_except(headers, expected_headers)).alias("unknown_fields"),
        size("widths").cast("bigint").alias("data_rows"),
        size(array_remove("widths", _column_count()))
        .cast("bigint")
        .alias("rejected_rows"),
    )


def build_constituent_history(pages: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each symbol's attributes per page, with validity periods.

    A page version with no members is treated as malformed and skipped, so that it does not close
    every open period.
    """
    dated_pages = pages.filter(col("last_modified").isNotNull())
    listings = parse_records(dated_pages, [MEMBER_TABLE])
    listings = materialize(
        listings.select(*PAGE_VERSION_COLUMNS, "row_no", "symbol", *_TRACKED_FIELDS)
    )
    return scan_groups(listings, ["url"], _build_description_periods)


def _build_description_periods(listings: DataFrame, sequence: Sequencer) -> DataFrame:
    versions = listings.groupBy("url", "last_modified").agg(
        F.max("fetch_id").alias("fetch_id")
    )
    numbered_versions = sequence(
        versions, ["url"], ["last_modified"], carry=["last_modified"]
    ).select(
        "fetch_id",
        col("position").alias("version_no"),
        col("following.last_modified").alias("replaced_at"),
    )
    valid_listings = listings.filter(col("symbol") != "").join(
        numbered_versions, "fetch_id"
    )
    deduplicated = first_per_key(valid_listings, ["fetch_id", "symbol"], "row_no")
    group_columns = ["url", "symbol", *_TRACKED_FIELDS]
    return (
        sequence(deduplicated, group_columns, ["version_no"], carry=["version_no"])
        .groupBy(*group_columns, (col("version_no") - col("position")).alias("run"))
        .agg(
            F.min("last_modified").alias("valid_from"),
            max_by("replaced_at", "version_no").alias("valid_to"),
        )
        .drop("run")
    )
