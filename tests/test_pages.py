import datetime as dt
import html
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, length

from gapwright.functions.markup import decode_entities
from gapwright.plans import loads, pages, streams
from gapwright.plans.pages_sql import CHANGED_PAGES
from gapwright.schemas import PAGE_FIELDS
from tests.page_model import get_field_values, read_tables
from tests.support import (
    assert_same_rows,
    create_df,
    collect_rows,
    read_input_rows,
    parse_timestamp,
    collect_sorted_rows,
    run_sql,
)


@pytest.fixture(params=["sample", "awkward"])
def folder(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def tables(folder):
    """Return (snapshot, table id, parsed table) for each table on a successfully fetched page."""
    return [
        (page, table_id, table)
        for page in read_input_rows(folder, "page_snapshots")
        if page["status"] == 200
        for table_id, table in read_tables(page["html"]).items()
    ]


@pytest.fixture
def one_page(inputs):
    timestamp = parse_timestamp("2025-01-01")
    return lambda markup: inputs(
        page_snapshots=[(1, "page", 200, timestamp, markup, timestamp)]
    )


def test_cells(spark, folder, tables):
    expected = [
        (page["fetch_id"], table_id, row_no, cell_no, len(cells), text)
        for page, table_id, table in tables
        for row_no, cells in table.data_rows.items()
        for cell_no, text in enumerate(cells, 1)
    ]
    assert_same_rows(pages.html_table_cells(spark, folder), expected)


def test_headers(spark, folder, tables):
    expected = [
        (page["fetch_id"], table_id, col_no, *names)
        for page, table_id, table in tables
        for col_no, names in enumerate(zip(table.labels, table.headers), 1)
    ]
    assert_same_rows(pages.html_table_headers(spark, folder), expected)


def test_parses_records_and_quarantines_rejected_rows(spark, folder, tables, warehouse):
    expected = [
        (page["fetch_id"], table_id, row_no, *pair)
        for page, table_id, table in tables
        for row_no, record in table.records.items()
        for pair in record.items()
    ]
    expected_rejects = [
        (page["fetch_id"], table_id, row_no)
        for page, table_id, table in tables
        for row_no in table.data_rows.keys() - table.records.keys()
    ]
    assert_same_rows(
        pages.html_table_records(spark, folder, warehouse.folder), expected
    )
    quarantine_table = warehouse.table(
        "quarantine/page_rows", "fetch_id bigint, table_id string, row_no int"
    )
    assert_same_rows(quarantine_table.read(), expected_rejects)


def test_page_records_map_fields_to_columns(spark, folder, tables):
    expected = [
        (table_id, page["url"], page["fetch_id"], page["last_modified"], row_no)
        + get_field_values(table_id, record)
        for page, table_id, table in tables
        for row_no, record in table.records.items()
    ]
    assert_same_rows(pages.page_records(spark, folder), expected)


def test_parse_report(spark, folder, tables):
    expected = []
    for page, table_id, table in tables:
        known_fields = set(PAGE_FIELDS[table_id])
        found_fields = set(table.headers)
        field_diffs = (
            ",".join(sorted(known_fields - found_fields)),
            ",".join(sorted(found_fields - known_fields)),
        )
        counts = (len(table.data_rows), len(table.data_rows) - len(table.records))
        expected.append(
            (page["fetch_id"], page["url"], table_id, *field_diffs, *counts)
        )
    assert_same_rows(pages.page_parse_report(spark, folder), expected)


def test_constituent_history(spark, folder, tables):
    versions = defaultdict(dict)
    for page, table_id, table in sorted(tables, key=lambda entry: entry[0]["fetch_id"]):
        if table_id == "constituents" and table.records and page["last_modified"]:
            versions[page["url"]][page["last_modified"]] = table.records.values()
    tracked_fields = ("security", "gics_sector", "headquarters_location")
    expected = []
    for url, history in versions.items():
        valid_from = {}
        for modified_at, records in sorted(history.items()):
            first_by_symbol = {
                record.get("symbol"): record for record in reversed(records)
            }
            current = {
                (symbol, *map(row.get, tracked_fields))
                for symbol, row in first_by_symbol.items()
                if symbol
            }
            expected += [
                (url, *expired, valid_from[expired], modified_at)
                for expired in valid_from.keys() - current
            ]
            valid_from = {
                attributes: valid_from.get(attributes, modified_at)
                for attributes in current
            }
        expected += [
            (url, *attributes, start, None) for attributes, start in valid_from.items()
        ]
    assert_same_rows(pages.constituent_history(spark, folder), expected)


def test_refresh_loads_changed_pages_and_updates_markers(
    spark, folder, tables, warehouse
):
    changed_pages = run_sql(folder, CHANGED_PAGES).to_pylist()
    expected = [
        (table_id, page["url"], row_no, *get_field_values(table_id, record))
        for page, table_id, table in tables
        if page["fetch_id"] in {row["fetch_id"] for row in changed_pages}
        for row_no, record in table.records.items()
    ]
    old_markers = read_input_rows(folder, "page_state")
    expected_markers = {
        row["url"]: row["last_modified"] for row in old_markers + changed_pages
    }
    for _ in range(2):
        assert_same_rows(
            pages.refresh_index_tables(spark, folder, warehouse.folder), expected
        )
        assert_same_rows(warehouse.page_markers.read(), list(expected_markers.items()))


def test_stream_keeps_latest_non_empty_version(spark, folder, tables):
    def get_version_key(entry):
        return entry[0]["last_modified"] or dt.datetime.min, entry[0]["fetch_id"]

    latest_versions = {
        (table_id, page["url"]): (page["fetch_id"], table.records)
        for page, table_id, table in sorted(tables, key=get_version_key)
        if table.records
    }
    expected = [
        (table_id, url, fetch_id, row_no, *get_field_values(table_id, record))
        for (table_id, url), (fetch_id, records) in latest_versions.items()
        for row_no, record in records.items()
    ]
    assert_same_rows(streams.stream_page_refresh(spark, folder), expected)


def test_refresh_retains_rows_when_table_is_missing_from_page(spark, inputs, warehouse):
    members_template = "<table id=constituents><tr><th>Symbol<tr><td>{}</table>"
    changes_html = "<table id=changes><tr><th>Reason<tr><td>Spin-off</table>"
    for month, markup in enumerate(
        [members_template.format("OLD") + changes_html, members_template.format("NEW")],
        1,
    ):
        timestamp = dt.datetime(2025, month, 1)
        folder = inputs(
            page_snapshots=[(month, "page", 200, timestamp, markup, timestamp)]
        )
        stored_df = pages.refresh_index_tables(spark, folder, warehouse.folder)
    assert collect_sorted_rows(stored_df.select("symbol", "reason")) == [
        ("NEW", None),
        (None, "Spin-off"),
    ]


def test_drift_compares_latest_member_list_with_stored_list(spark, inputs):
    def make_snapshot(month, rows_html):
        markup = f"<table id=constituents><tr><th>Symbol<th>Security<th>CIK{rows_html}</table>"
        return (
            month,
            "page",
            200,
            dt.datetime(2025, month, 1),
            markup,
            parse_timestamp("2025-10-01"),
        )

    current_html = (
        "<tr><td>X.B<td>Acme<td><tr><td>NEW<td>Cog<td>3<tr><td>BBB<td>Bolt & Co<td>2"
    )
    folder = inputs(
        page_snapshots=[
            make_snapshot(1, "<tr><td>OLD<td><td>"),
            make_snapshot(2, current_html),
            make_snapshot(3, ""),
        ],
        index_companies=[("XB", " Acme "), ("BBB", "Bolt"), ("OLD",), (" ",)],
    )
    assert collect_sorted_rows(pages.member_list_drift(spark, folder)) == [
        ("BBB", "changed", "security,cik"),
        ("NEW", "appeared", None),
        ("OLD", "vanished", None),
    ]


def test_multi_row_headers_are_flattened_into_field_names(spark, one_page):
    folder = one_page("""
        <table id="changes">
          <tr><th rowspan="2">Effective Date</th><th colspan="2">Added</th>
              <th rowspan="2000000000">Reason</th></tr>
          <tr><th>Ticker</th><th>Security</th></tr>
          <tr><td>January 10, 2024</td><td></td><td><a href="#">B &amp; Co</a></td>
              <td>Spin-off<sup>[1]</sup></td></tr>
          <tr><td>ZZZ</td><td>Too short</td></tr>
        </table>""")
    assert dict(
        collect_rows(pages.html_table_records(spark, folder).select("field", "value"))
    ) == {
        "effective_date": "January 10, 2024",
        "added_ticker": "",
        "added_security": "B & Co",
        "reason": "Spin-off[1]",
    }


def test_large_colspan_expands_to_all_columns(spark, one_page):
    cells_html = "".join(f"<td>{col_no}" for col_no in range(1, 1003))
    folder = one_page(
        f"<table id=changes><tr><th colspan=1001>Wide<th>Reason<tr>{cells_html}"
    )
    headers = dict(
        collect_rows(pages.html_table_headers(spark, folder).select("col_no", "header"))
    )
    assert headers == {**dict.fromkeys(range(1, 1002), "wide"), 1002: "reason"}
    records_df = pages.html_table_records(spark, folder).select("field", "value")
    assert collect_sorted_rows(records_df) == [("reason", "1002"), ("wide", "1001")]
    wide_headers_df = pages.html_table_headers(
        spark, one_page("<table id=changes><tr><th colspan=200000>")
    )
    assert collect_rows(wide_headers_df.agg(count("*"), count_distinct("col_no"))) == [
        (200_000, 200_000)
    ]


def test_oversized_colspan_does_not_fail_daily_run(spark, one_page, warehouse):
    oversized_headers = "".join(
        f"<th colspan={colspan}>Reason" for colspan in (2 * 10**9, 2**63 - 1, 10**30)
    )
    members_html = "<table id=constituents><tr><th>Symbol<tr><td>AAA</table>"
    folder = one_page(
        f"{members_html}<table id=changes><tr>{oversized_headers}<tr><td>a<td>b<td>c"
    )
    loads.daily_etl_run(spark, folder, warehouse=warehouse.folder)
    assert (warehouse.members.read().count(), warehouse.changes.read().count()) == (
        1,
        0,
    )
    report_df = pages.page_parse_report(spark, folder).select(
        "table_id", "rejected_rows"
    )
    assert collect_sorted_rows(report_df) == [("changes", 1), ("constituents", 0)]


def test_cell_text_is_preserved(spark, one_page):
    expected_by_markup = {
        "x <<b>y</b> z": "x <y z",
        "1 <<!-- note -->a": "1 <a",
        "AT&ampT &copy2020 &notit;": "AT&T ©2020 ¬it;",
        "&a<i></i>mp;": "&amp;",
        "a<style>td>b{}</style>c": "atd>b{}c",
        "<script>'<td>&amp;<!--'</script>": "'<td>&amp;<!--'",
    }
    markup = "<table id=changes><tr>" + "".join(
        f"<td>{cell_html}</td>" for cell_html in expected_by_markup
    )
    cells_df = pages.html_table_cells(spark, one_page(markup)).orderBy("cell_no")
    assert cells_df.toArrow()["cell_text"].to_pylist() == list(
        expected_by_markup.values()
    )
    assert read_tables(markup)["changes"].data_rows == {
        1: list(expected_by_markup.values())
    }


def test_nested_tables_do_not_affect_outer_rows(spark, one_page):
    nested_table = "<table><tr><td>note</td></tr></table>"
    folder = one_page(f"<table id=changes><tr><td>a{nested_table}<td>b<tr><td>c")
    cells_df = pages.html_table_cells(spark, folder).select("row_no", "cell_text")
    assert collect_sorted_rows(cells_df) == [(1, "a"), (1, "b"), (2, "c")]


def test_drift_ignores_renamed_or_missing_columns(spark, inputs):
    markup = "<table id=constituents><tr><th>Symbol<th>Company<th>GICS Sector"
    markup += "<tr><td>AAA<td>Acme<td>Energy<tr><td>BBB<td>Bolt<td>"
    folder = inputs(
        page_snapshots=[(1, "page", 200, None, markup, parse_timestamp("2025-10-01"))],
        index_companies=[("AAA", "Acme", "Energy", "Oil"), ("BBB", "Bolt", "Energy")],
    )
    assert collect_rows(pages.member_list_drift(spark, folder)) == [
        ("BBB", "changed", "gics_sector")
    ]


def test_large_page_is_parsed_without_truncation(spark, one_page):
    rows_html = f"<tr><td>{'<b>x</b> < ' * 50_000}y" + "<tr><td>z" * 50_000
    cells_df = pages.html_table_cells(
        spark, one_page(f"<table id=changes>{rows_html}</table>")
    )
    assert collect_rows(cells_df.agg(count("*"), F.max(length("cell_text")))) == [
        (50_001, 200_001)
    ]


def test_entity_decoding_matches_html_unescape(spark):
    texts = [
        *(
            "&amp;amp;",
            "AT&T",
            "&&lt;&",
            "&nosuch; &#; &#x;",
            "&eacute;&Eacute;&rsquo;",
            "&amp b",
        ),
        *(
            "&#65&#x42;&#X43;&#0068;",
            "&#128640;&#28207;",
            "&#150;",
            "&#0;&#55296;&#99999999999;",
        ),
    ]
    texts_df = create_df(spark, "text string", [(text,) for text in texts])
    decoded_df = texts_df.select(decode_entities(col("text")))
    assert collect_rows(decoded_df) == [(html.unescape(text),) for text in texts]
