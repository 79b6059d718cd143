"""Generators for a small synthetic market dataset in which nearly every row is an edge case."""

import datetime as dt
import random

from tests.support import day, parse_timestamp

NAN, INFINITY = float("nan"), float("inf")
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"
EM_SPACE = "\N{EM SPACE}"

TYPICAL_TICKERS = ["AAA", "BBB", "XB", "CCC", "DD", "E", "FFF", "GG"]
EDGE_CASE_TICKERS = [
    *("X.B", " X.B\t", "X-B", "xb", "A.B.C", "AB.C", ".AAA", "BBB.", "7UP", "C C"),
    *(f"{NO_BREAK_SPACE}AAA", f"CCC{EM_SPACE}", "DD\n", "\N{ANGSTROM SIGN}"),
    *(
        "\N{FULLWIDTH LATIN CAPITAL LETTER Z}",
        "\N{ROCKET}",
        "",
        " ",
        ".",
        " . ",
        "..",
        None,
    ),
]
TYPICAL_PRICES = [10.0, 10.0, 10.0, 11.0, 12.5, 15.0]
EDGE_CASE_PRICES = [None, NAN, INFINITY, -INFINITY, 0.0, -3.0, 1500.0]
HOLIDAYS = [
    "2020-11-06",
    "2020-11-26",
    "2025-07-04",
    "2025-09-01",
    "2025-10-18",
    "2026-01-01",
]


def _date_range(start: str, num_days: int) -> list[dt.date]:
    return [day(start) + dt.timedelta(days=offset) for offset in range(num_days)]


# Dates around the start and end of the default window.
DAYS = _date_range("2020-11-02", 30) + _date_range("2025-05-15", 176)


def generate_edge_case_tables(seed: int) -> dict[str, list]:
    rng = random.Random(seed)
    return {
        "index_companies": _generate_companies(rng),
        "index_changes": _generate_changes(rng),
        "stock_prices": _generate_stored_bars(rng),
        "vendor_bars": _generate_deliveries(rng),
        "fetch_requests": _generate_requests(rng),
        "vendor_panels": _generate_panels(rng),
        "page_snapshots": _generate_snapshots(rng),
        "page_state": [
            (f"page-{i}", _random_page_timestamp(rng)) for i in range(3, 12)
        ],
        "market_holidays": [(day(text), "annual") for text in HOLIDAYS],
    }


def _ticker(rng):
    return rng.choice(TYPICAL_TICKERS if rng.random() < 0.6 else EDGE_CASE_TICKERS)


def _random_name(rng):
    return rng.choice(["Acme", " Acme\t", "acme", "Bolt & Co", "Cog", "", " ", None])


def _generate_companies(rng):
    symbols = [
        "STAY",
        "LONG",
        "QUIET",
        *rng.sample(TYPICAL_TICKERS + EDGE_CASE_TICKERS[:-1], 18),
    ]
    sectors = ["Ores", " Ores", "Medicine", "", None]
    dates_added = ["2025-09-22", " 2025-09-22 ", "1999", "", None]
    founding_years = ["1902", "2013 (1888)", "c. 1900", "12345 1777", "n/a", None]
    return [
        (
            symbol,
            _random_name(rng),
            rng.choice(sectors),
            _random_name(rng),
            _random_name(rng),
        )
        + (rng.choice(dates_added), " 007", rng.choice(founding_years))
        for symbol in symbols
    ]


def _random_long_date(rng):
    date = rng.choice([*DAYS[::4], day("1999-02-01"), *[day("2025-09-22")] * 8])
    text = f"{date:%B} {date.day}, {date.year}"
    parseable = [
        text.upper(),
        text.replace(" ", "  "),
        f"{EM_SPACE}{text}\n",
        f"{date:%B %d, %Y}",
    ]
    unparseable = [
        f"{text}[4]",
        f"{date:%b}. 1, 2025",
        str(date),
        "February 30, 2025",
        "",
        None,
    ]
    return rng.choice([text] * 20 + parseable + unparseable)


def _generate_changes(rng):
    rows = [
        (
            _random_long_date(rng),
            _ticker(rng),
            _random_name(rng),
            _ticker(rng),
            _random_name(rng),
            None,
        )
        + (rng.choice(["Acme was acquired.", " Spun off. ", "???", "", None]),)
        for _ in range(90)
    ]
    return _assign_ids(rng, rows + rng.sample(rows, 15))


def _assign_ids(rng, rows):
    ids = rng.sample(range(-50, 3 * len(rows)), len(rows))
    return [(row_id, *row) for row_id, row in zip(ids, rows)]


def _generate_bars(rng, density):
    keys = [
        (ticker, date)
        for ticker in ["STAY", "LONG", *TYPICAL_TICKERS[:6]]
        for date in DAYS
        if rng.random() < (0.97 if len(ticker) == 4 else density)
    ]
    keys += [
        (_ticker(rng), rng.choice([*DAYS, None, day("1987-10-19")])) for _ in range(500)
    ]
    for key in keys:
        price_pools = (
            EDGE_CASE_PRICES if rng.random() < 0.06 else TYPICAL_PRICES
            for _ in range(4)
        )
        prices = [rng.choice(pool) for pool in price_pools]
        yield (*key, *prices, rng.choice([100, 100, 0, -1, None, 2**40]))
    # A 3-for-1 split, a 1-for-2 reverse split, a price jump that is not a split, and a unit change.
    for i, date in enumerate(DAYS[-50:]):
        yield ("SPLIT", date, *[[60.0, 20.5, 40.0, 100.0, 1.0][i // 10]] * 4, 101)
    # A history long enough for moving averages, with non-trading days and a bad tick.
    for i, date in enumerate(_date_range("2023-01-02", 330)):
        yield ("LONG", date, *[900.0 if i == 100 else 9 + i / 100] * 4, 100)
    # Boundary values for each data type.
    for date, price, volume in zip(
        DAYS[-20:], [1e308, 5e-324, 1.0], [2**63 - 1, 9, -(2**63)]
    ):
        yield ("QUIET", date, *[price] * 4, volume)
    for date in (dt.date.min, day("1582-10-10"), dt.date.max):
        yield ("QUIET", date, *[1.0] * 4, 1)


def _generate_stored_bars(rng):
    timestamps = [
        None,
        *map(
            parse_timestamp, ["2025-09-30 23:59:59.999999", "2025-10-01", "2025-10-20"]
        ),
    ]
    return _assign_ids(
        rng, [(*row, rng.choice(timestamps)) for row in _generate_bars(rng, 0.55)]
    )


def _random_timestamp(rng):
    """Pick a timestamp from values that include both sides of midnight and a New York DST gap."""
    timestamps = [
        "2025-03-09 02:30",
        "2025-10-31 23:59:59.999999",
        "2020-11-02 00:00:00.5",
    ]
    return parse_timestamp(
        rng.choice(timestamps + [f"2025-11-0{i}" for i in range(1, 8)])
    )


def _generate_deliveries(rng):
    bars = list(_generate_bars(rng, 0.7))
    rows = _assign_ids(
        rng, [(*row, _random_timestamp(rng)) for row in bars + rng.sample(bars, 300)]
    )
    return rows + rng.sample(rows, 100)


def _generate_requests(rng):
    dates = [str(date) for date in DAYS[-60::9]] * 3
    dates += ["2019-01-01", " 2025-10-01\n", "2025-02-30", "2025-1-1", "2025", "", None]
    outcomes = ["ok", "OK", "no_data", "rate_limited", "error", "", None]
    rows = [
        (
            _random_timestamp(rng),
            rng.choice([None, *[[_ticker(rng) for _ in range(rng.randrange(6))]] * 9]),
        )
        + (rng.choice(dates), rng.choice(dates), rng.choice(outcomes))
        for _ in range(150)
    ]
    return _assign_ids(rng, rows)


def _generate_panels(rng):
    fields = [
        "Open",
        "OPEN",
        "High",
        "Low",
        "Close",
        "Adj Close",
        "Adj.-Close",
        "Volume",
    ]
    fields += ["X", None]
    points = [1.5, 2.5, 3.5, -7.9, 2.0**63, -(2.0**63), 1e30, *EDGE_CASE_PRICES]

    def random_array(make_element, length_bound):
        return (
            None
            if rng.random() < 0.1
            else [make_element() for _ in range(rng.randrange(length_bound))]
        )

    def random_series():
        values = random_array(lambda: rng.choice(points), 8)
        series = {"field": rng.choice(fields), "ticker": _ticker(rng), "points": values}
        return None if rng.random() < 0.03 else series

    dates = [*DAYS[-8:], None]
    rows = [
        (
            _random_timestamp(rng),
            random_array(lambda: rng.choice(dates), 7),
            random_array(random_series, 60),
        )
        for _ in range(25)
    ]
    rows = _assign_ids(rng, rows)
    return rows + rows[:4]


def _random_page_timestamp(rng):
    return rng.choice(
        [None, *(parse_timestamp(f"2025-0{month}-09 02:30") for month in range(1, 8))]
    )


MEMBER_HEADERS = [
    "<tr><th>Symbol</th><th>Security</th><th><a href='/x>y'>GICS</a> Sector</th></tr>",
    "<TR><TH>Symbol<TH>Security<TH>Headquarters Location\n",
    "<tr><th>Symbol<th>Security<th>Symbol",
    "<tr><th colspan=0>Symbol<td colspan='x'>Security<th colspan=\"-2\">Sub-Industry No.",
    "<tr><th rowspan=9>Symbol<th rowspan=2>Security<th>Date<tr><th>added",
    "<tr><th>A<th rowspan=3>B<th></th><tr><th colspan='3'>C",
    "",
]
CHANGE_HEADERS = [
    '<thead><tr><th ROWSPAN="2">Effective Date<th>Added<th>Removed<tr><th colspan=2>Ticker</thead>',
    "<caption>Log</caption><tr><th>Effective Date<th>Added Ticker<th>Date added",
]


def _generate_html_table(rng, start_tag, headers, make_cells):
    cell_templates = [
        "<td>{}</td>",
        "<td>{}",
        "<TD class=a>&nbsp;<b>{}</b> </TD>",
        "<td>{}<!-- <td> -->",
    ]
    rows = []
    for _ in range(rng.randrange(6)):
        texts = make_cells() + rng.choice([[]] * 9 + [["extra"]])
        row = "".join(rng.choice(cell_templates).format(text or "") for text in texts)
        edge_case_rows = [f"<tr><th>x{row}", "<tr>", "<tr><td>"]
        rows.append(rng.choice([f"<tr>{row}</tr>\n"] * 6 + edge_case_rows))
    return f"{start_tag}{rng.choice(headers)}<tbody>{''.join(rows)}</tbody></table>"


def _generate_html_page(rng):
    def make_member_cells():
        names = [
            "Acme",
            "Acme",
            "A &amp; B<sup>&#91;1&#x5D;</sup>",
            "1 < 2 &lt;td&gt; AT&T &copy",
        ]
        return [rng.choice(["AAA", "X.B", "STAY", ""]), rng.choice(names), "Ores"]

    def make_change_cells():
        return [_random_long_date(rng), _ticker(rng), _ticker(rng)]

    fragments = [
        _generate_html_table(
            rng,
            '<table class="id" id="constituents">',
            MEMBER_HEADERS,
            make_member_cells,
        ),
        _generate_html_table(
            rng, "<TABLE ID = constituents>", MEMBER_HEADERS, make_member_cells
        ),
        _generate_html_table(
            rng, "<table id='changes'>", CHANGE_HEADERS, make_change_cells
        ),
        _generate_html_table(
            rng,
            '<table data-id="changes" id="Changes">',
            CHANGE_HEADERS,
            make_change_cells,
        ),
        '<!-- <table id="changes"><tr><th>Hidden<tr><td>row</table> -->',
    ]
    return "".join(rng.sample(fragments, 4))


def _generate_snapshots(rng):
    rows = [
        (
            f"page-{rng.randrange(9)}",
            rng.choice([200] * 8 + [304, 503, None]),
            _random_page_timestamp(rng),
        )
        + (
            rng.choice([_generate_html_page(rng)] * 12 + [None, ""]),
            _random_timestamp(rng),
        )
        for _ in range(90)
    ]
    return _assign_ids(rng, rows)
