"""Reference index page parser built on ``html.parser``, used to validate the Spark parser."""

from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import count, takewhile

from gapwright.functions.text import WHITE_SPACE
from gapwright.schemas import PAGE_FIELDS


@dataclass
class Cell:
    tag: str
    attributes: dict
    raw_text: str = ""

    @property
    def text(self):
        return self.raw_text.strip(WHITE_SPACE)

    def span(self, name):
        value = (self.attributes.get(name) or "").strip()
        return max(int(value), 1) if value.isdigit() else 1


@dataclass
class PageTable:
    rows: list = field(default_factory=list)

    @property
    def header_rows(self):
        return list(
            takewhile(lambda row: any(cell.tag == "th" for cell in row), self.rows)
        )

    @property
    def labels(self):
        grid = {}
        for row_index, row in enumerate(self.header_rows):
            for cell in row:
                start_col = next(x for x in count() if (x, row_index) not in grid)
                for x in range(start_col, start_col + cell.span("colspan")):
                    grid.update(
                        {
                            (x, row_index + y): cell.text
                            for y in range(cell.span("rowspan"))
                        }
                    )
        texts_by_column = {}
        for (x, _), text in sorted(grid.items()):
            texts_by_column.setdefault(x, {})[text] = None
        return [" ".join(texts) for texts in texts_by_column.values()]

    @property
    def headers(self):
        return [
            label.lower().translate(str.maketrans(" -", "__", "."))
            for label in self.labels
        ]

    @property
    def data_rows(self):
        body_rows = list(enumerate(self.rows, 1))[len(self.header_rows) :]
        texts_by_row = {
            row_number: [cell.text for cell in row if cell.tag == "td"]
            for row_number, row in body_rows
        }
        return {
            row_number: cells for row_number, cells in texts_by_row.items() if cells
        }

    @property
    def records(self):
        headers = self.headers
        complete_rows = {
            row_number: row
            for row_number, row in self.data_rows.items()
            if len(row) == len(headers)
        }
        return {
            row_number: dict(zip(headers, row))
            for row_number, row in complete_rows.items()
        }


class _TableParser(HTMLParser):
    def __init__(self):
        super().__init__()
        self.tables = {}
        self.table = PageTable()
        self.cell = None

    def handle_starttag(self, tag, attrs):
        if tag == "table":
            self.table = PageTable()
            self.tables.setdefault(dict(attrs).get("id"), self.table)
        elif tag == "tr":
            self.table.rows.append([])
            self.cell = None
        elif tag in ("td", "th"):
            self.cell = Cell(tag, dict(attrs))
            self.table.rows[-1].append(self.cell)

    def handle_endtag(self, tag):
        if tag in ("td", "th", "tr", "thead", "tbody", "table"):
            self.cell = None

    def handle_data(self, data):
        if self.cell:
            self.cell.raw_text += data


def read_tables(html: str | None) -> dict[str, PageTable]:
    parser = _TableParser()
    parser.feed(html or "")
    parser.close()
    return {
        table_id: parser.tables.get(table_id, PageTable()) for table_id in PAGE_FIELDS
    }


def get_field_values(table_id: str, record: dict) -> tuple:
    """Project a record onto the columns of both stored tables, with nulls for the other table's."""
    return tuple(
        record.get(name) if field_table_id == table_id else None
        for field_table_id, field_names in PAGE_FIELDS.items()
        for name in field_names
    )
