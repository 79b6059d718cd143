"""Cutting HTML tables into rows, cells and column labels.

A row runs from its start tag to the next row's, and a cell's text to the next table tag, so pages
that omit end tags need no special treatment. Quantifiers are possessive to keep matching linear.
"""

from __future__ import annotations

import html.entities
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_join,
    array_max,
    array_position,
    array_union,
    coalesce,
    concat,
    concat_ws,
    conv,
    decode,
    flatten,
    greatest,
    least,
    length,
    lit,
    lpad,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    sort_array,
    split,
    struct,
    substr,
    transform,
    try_element_at,
    unhex,
    when,
    zip_with,
)

from gapwright.functions.constants import collection_literal
from gapwright.functions.text import blank_to_null, strip_whitespace

# Building blocks: the end of a tag name, the rest of a tag (a quoted value may hold ">"), one
# attribute, and text up to the next tag (a "<" that opens no tag is text).
_NAME_END = r"(?=[\s/>])"
_TAG_REST = r"""(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+>"""
_ATTRIBUTE = r"""\s*+[^\s>=]++(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_TEXT_CONTENT = r"(?:[^<]++|<(?!/?[a-z]))*+"

_DATA_CELL = f"(?i)<td{_NAME_END}{_TAG_REST}({_TEXT_CONTENT})"
_COMMENT_OR_RAW_TEXT = rf"(?is)<(?:!--.*?(?:-->|\z)|(script|style){_NAME_END}{_TAG_REST}(.*?)(?:</\1\s*>|\z))"
# Stands where markup was taken out, so that the text around it cannot join into a tag or an entity.
_EMPTY_COMMENT = "<!>"
_INNER_TABLE = rf"table{_NAME_END}.*?(?:</table\s*>|\z)"
_TABLE_STRUCTURE_TAGS = "td|th|tr|thead|tbody|tfoot|caption"
# Whatever is markup inside a table but not part of its grid: links, footnote tags, inner tables.
_IGNORED_MARKUP = rf"(?is)<(?:{_INNER_TABLE}|/?+(?!(?:{_TABLE_STRUCTURE_TAGS}){_NAME_END})[a-z!?]{_TAG_REST})"

# What follows the ampersand of an entity, and the text it stands for. Browsers read the numbers
# 128 to 159 as Windows-1252. A map is searched in order, so low, common characters come first.
_ENTITIES = {
    **dict(sorted(html.entities.html5.items(), key=lambda entity: entity[1])),
    **{
        f"#{code}": bytes([code]).decode("cp1252", "replace")
        for code in range(128, 160)
    },
}

# The entities that need no semicolon, and so may run into the next word; the longest match counts.
_BARE_ENTITIES = "|".join(
    sorted(filter(str.isalnum, html.entities.html5), key=len, reverse=True)
)

# No array has this many cells or rows, so all spans from here on act alike. Reading them as this
# one keeps their sums within 64 bits.
_MAX_CELL_SPAN = 2**31
_PLACED_CELLS_TYPE = (
    "array<struct<left bigint, width bigint, top bigint, bottom bigint, text string>>"
)


def sanitize_html(page: Column) -> Column:
    """A page without comments, and with the text of scripts and styles escaped.

    All three may hold something that looks like a tag.
    """

    def escaped(raw: Column) -> Column:
        return replace(replace(raw, lit("&"), lit("&amp;")), lit("<"), lit("&lt;"))

    around = split(page, _COMMENT_OR_RAW_TEXT)
    inside = regexp_extract_all(page, lit(_COMMENT_OR_RAW_TEXT), 2)
    pairs = zip_with(
        around,
        inside,
        lambda before, raw: concat_ws(_EMPTY_COMMENT, before, escaped(raw)),
    )
    return array_join(pairs, _EMPTY_COMMENT)


def extract_table_content(page: Column, table_id: str) -> Column:
    """The markup inside the first table with this id of a page in ``plain_markup``, or ''."""
    name = f"(?-i:{re.escape(table_id)})"
    value = rf"""(?:"{name}"|'{name}'|{name}(?=[\s>]))"""
    start = rf"<table(?=\s)(?:{_ATTRIBUTE})*?\s*+id\s*+=\s*+{value}{_TAG_REST}"
    content = rf"(?:[^<]++|<{_INNER_TABLE}|<(?!/table{_NAME_END}))*+"
    return regexp_extract(page, f"(?is){start}({content})", 1)


def extract_table_rows(content: Column) -> Column:
    """The markup of each row, reduced to cell tags and text. Tables inside cells are dropped."""
    grid = regexp_replace(content, _IGNORED_MARKUP, _EMPTY_COMMENT)
    pieces = split(grid, f"(?i)<tr{_NAME_END}{_TAG_REST}")
    return F.filter(pieces, lambda _, position: position > 0)


def count_header_rows(rows: Column) -> Column:
    """How many leading rows hold a ``th``."""
    has_heading = transform(rows, lambda row: row.rlike(f"(?i)<th{_NAME_END}"))
    return (array_position(array_append(has_heading, False), False) - 1).cast("int")


def data_cells(row: Column) -> Column:
    """The text of each ``td`` of a row."""
    cells = regexp_extract_all(row, lit(_DATA_CELL), 1)
    return transform(cells, lambda cell: strip_whitespace(decode_entities(cell)))


def data_cell_count(row: Column) -> Column:
    return regexp_count(row, lit(_DATA_CELL))


def get_header_column_ranges(header_rows: Column) -> Column:
    """The runs of columns under the same header cells: ``first``, ``last`` (from 1) and ``label``.

    A label joins the distinct texts of those cells, top-down. Cells are laid out as rectangles
    instead of slot by slot, so a span costs the same however tall or wide it is.
    """
    cells = flatten(transform(header_rows, _parse_header_cells))
    return aggregate(
        cells, array().cast(_PLACED_CELLS_TYPE), _place_cell, _label_columns
    )


def decode_entities(text: Column) -> Column:
    """Replace named and numeric entities by their characters; unknown ones stay as they are."""
    pieces = transform(split(text, f"{_EMPTY_COMMENT}|(?=&)"), _decode_leading_entity)
    seamless = replace(text, lit(_EMPTY_COMMENT))
    return when(text.contains("&"), array_join(pieces, "")).otherwise(seamless)


def _extract_or_null(text: Column, pattern: str, group: int = 1) -> Column:
    """A group of the first match, or null, which spares the casts and lookups that follow."""
    return blank_to_null(regexp_extract(text, pattern, group))


def _decode_leading_entity(piece: Column) -> Column:
    entity = _extract_or_null(
        piece, r"(?i)^&((?:#[0-9]+|#x[0-9a-f]+|[a-z][a-z0-9]*);?)"
    )
    hexadecimal = conv(_extract_or_null(piece, r"(?i)^&#x0*([0-9a-f]{1,7})"), 16, 10)
    code = coalesce(_extract_or_null(piece, r"^&#0*([0-9]{1,8})"), hexadecimal).cast(
        "int"
    )
    table = collection_literal(_ENTITIES, "map<string, string>")
    known = try_element_at(
        table, coalesce(concat(lit("#"), code.cast("string")), entity)
    )
    character = (
        when(code.isNull() | code.between(128, 159), known)
        .when(~code.between(1, 0x10FFFF) | code.between(0xD800, 0xDFFF), "\ufffd")
        .otherwise(decode(unhex(lpad(F.hex(code), 8, "0")), "UTF-32"))
    )
    bare = _extract_or_null(piece, f"^&({_BARE_ENTITIES})")
    decoded = coalesce(
        concat(character, substr(piece, length(entity) + 2)),
        concat(try_element_at(table, bare), substr(piece, length(bare) + 2)),
    )
    return coalesce(when(piece.startswith("&"), decoded), piece)


def _parse_header_cells(row: Column, top: Column) -> Column:
    def describe(cell: Column) -> Column:
        text = regexp_replace(cell, f"^<{_TAG_REST}", "")
        return struct(
            _parse_cell_span(cell, "colspan").alias("width"),
            top.cast("bigint").alias("top"),
            (top + _parse_cell_span(cell, "rowspan")).alias("bottom"),
            strip_whitespace(decode_entities(text)).alias("text"),
        )

    cells = regexp_extract_all(
        row, lit(f"(?i)<t[dh]{_NAME_END}{_TAG_REST}{_TEXT_CONTENT}"), 0
    )
    return transform(cells, describe)


def _parse_cell_span(cell: Column, name: str) -> Column:
    number = r"""(?:(["'])\s*+(?=[0-9]++\s*+\1)|(?=[0-9]++[\s>]))([0-9]++)"""
    value = _extract_or_null(
        cell, rf"(?i)^<t[dh](?:{_ATTRIBUTE})*?\s*+{name}\s*+=\s*+{number}", 2
    )
    return least(greatest(value.cast("double"), lit(1)), lit(_MAX_CELL_SPAN)).cast(
        "bigint"
    )


def _place_cell(placed: Column, cell: Column) -> Column:
    """Put a cell at the first column of its row that no earlier cell covers."""

    def skip(free: Column, other: Column) -> Column:
        return greatest(free, when(other.left <= free, other.left + other.width))

    in_row = sort_array(F.filter(placed, lambda other: other.bottom > cell.top))
    left = aggregate(in_row, lit(0).cast("bigint"), skip)
    fields = (cell[name].alias(name) for name in ("width", "top", "bottom", "text"))
    return array_append(placed, struct(left.alias("left"), *fields))


def _label_columns(placed: Column) -> Column:
    def with_cells_above(edge: Column) -> Column:
        above = F.filter(
            placed, lambda cell: edge.between(cell.left + 1, cell.left + cell.width)
        )
        return struct(edge.alias("last"), above.alias("cells"))

    def describe(run: Column) -> Column:
        previous_edge = array_max(F.filter(edges, lambda edge: edge < run.last))
        first = coalesce(previous_edge, lit(0)) + 1
        label = _build_column_label(run.cells).alias("label")
        return struct(first.alias("first"), run.last.alias("last"), label)

    # A cell starts at the margin or where another one ends, so the right edges delimit all runs.
    edges = transform(placed, lambda cell: cell.left + cell.width)
    runs = transform(sort_array(array_distinct(edges)), with_cells_above)
    return transform(runs, describe)


def _build_column_label(cells: Column) -> Column:
    """The visible text changes only where a cell starts or ends; later cells hide earlier ones."""

    def visible_text(level: Column) -> Column:
        covering = F.filter(
            cells, lambda cell: level.between(cell.top, cell.bottom - 1)
        )
        return try_element_at(covering, lit(-1)).text

    levels = sort_array(array_union(cells.top, cells.bottom))
    return array_join(array_distinct(transform(levels, visible_text)), " ")
