"""DuckDB SQL equivalents of the queries on vendor deliveries, downloads and requests."""

from gapwright.plans.cleaning_sql import (
    CLEAN_PRICES,
    FINITE_PRICE_COLUMNS,
    VALUE_COLUMNS,
    deduplicate_stored_bars,
    normalize_ticker,
    trim_whitespace,
)

USABLE_DELIVERIES = f"""
    SELECT DISTINCT * FROM (
        SELECT {normalize_ticker("ticker")} AS ticker, date, {FINITE_PRICE_COLUMNS}, volume,
               bar_id, fetched_at
        FROM vendor_bars)
    WHERE ticker <> '' AND date IS NOT NULL AND open IS NOT NULL"""


def select_latest_bars(deliveries_sql: str) -> str:
    return f"""
        SELECT *, count(*) OVER (PARTITION BY ticker, date) AS deliveries FROM ({deliveries_sql})
        QUALIFY row_number() OVER (
            PARTITION BY ticker, date ORDER BY fetched_at DESC, bar_id DESC) = 1"""


LATEST_VENDOR_BARS = select_latest_bars(USABLE_DELIVERIES)

VENDOR_REVISION_HISTORY = f"""
    WITH starts AS (
        SELECT * FROM ({USABLE_DELIVERIES})
        QUALIFY struct_pack({VALUE_COLUMNS}) IS DISTINCT FROM lag(struct_pack({VALUE_COLUMNS})) OVER (
            PARTITION BY ticker, date ORDER BY fetched_at, bar_id))
    SELECT ticker, date, row_number() OVER history::INTEGER AS version, {VALUE_COLUMNS},
           fetched_at AS known_from, lead(fetched_at) OVER history AS known_to
    FROM starts
    WINDOW history AS (PARTITION BY ticker, date ORDER BY fetched_at, bar_id)
    QUALIFY count(*) OVER (PARTITION BY ticker, date) > 1"""

VENDOR_STORE_RECONCILIATION = f"""
    SELECT ticker, year(date)::INTEGER AS year,
           count(*) FILTER (ours IS NOT DISTINCT FROM theirs) AS equal_bars,
           count(*) FILTER (ours IS NOT NULL AND theirs IS NOT NULL
                            AND ours IS DISTINCT FROM theirs) AS differing_bars,
           count(*) FILTER (theirs IS NULL) AS only_stored,
           count(*) FILTER (ours IS NULL) AS only_vendor,
           max(abs(ours.close - theirs.close)) AS max_close_diff
    FROM (SELECT ticker, date, struct_pack({VALUE_COLUMNS}) AS ours FROM ({CLEAN_PRICES}))
    FULL JOIN (SELECT ticker, date, struct_pack({VALUE_COLUMNS}) AS theirs FROM ({LATEST_VENDOR_BARS}))
        USING (ticker, date)
    GROUP BY 1, 2"""

_PIVOTED_FIELDS = ", ".join(
    f"max(point) FILTER (field = '{name}' AND isfinite(point)) AS {name}"
    for name in ("open", "high", "low", "close", "adj_close")
)

BARS_WIDE_TO_LONG = f"""
    WITH panels AS (SELECT DISTINCT ON (request_id) * FROM vendor_panels),
    days AS (
        SELECT request_id, date, max(place) AS place
        FROM (SELECT request_id, unnest(dates) AS date, generate_subscripts(dates, 1) AS place
              FROM panels)
        WHERE date IS NOT NULL GROUP BY ALL),
    lines AS (
        SELECT request_id, line.ticker, translate(lower(line.field), ' -.', '__') AS field,
               last(line.points ORDER BY line_no) AS points
        FROM (SELECT request_id, unnest(series) AS line, generate_subscripts(series, 1) AS line_no
              FROM panels)
        WHERE line.ticker IS NOT NULL GROUP BY ALL)
    SELECT request_id, date, ticker, {_PIVOTED_FIELDS},
           try_cast(trunc(max(point) FILTER (field = 'volume')) AS BIGINT) AS volume
    FROM (SELECT *, points[place] AS point FROM days JOIN lines USING (request_id))
    GROUP BY request_id, date, ticker"""

COMBINED_DOWNLOADS = f"""
    SELECT ticker, date, {VALUE_COLUMNS}, request_id FROM (
        SELECT * REPLACE ({normalize_ticker("ticker")} AS ticker), ticker AS spelling
        FROM ({BARS_WIDE_TO_LONG})
        JOIN (SELECT DISTINCT request_id, fetched_at FROM vendor_panels) USING (request_id))
    WHERE ticker <> '' AND open IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY ticker, date ORDER BY fetched_at, request_id, spelling) = 1"""


def _parse_iso_date(expr: str) -> str:
    pattern = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
    return f"try_cast(regexp_extract({trim_whitespace(expr)}, '{pattern}') AS DATE)"


REQUESTED_RANGES = f"""
    SELECT DISTINCT request_id, ticker, first_date, last_date,
           (CASE WHEN first_date > last_date THEN 0 ELSE last_date - first_date + 1 END)::INTEGER
               AS days,
           outcome, requested_at
    FROM (
        SELECT request_id, {normalize_ticker("entry")} AS ticker, outcome, requested_at,
               {_parse_iso_date("first_date")} AS first_date, {_parse_iso_date("last_date")} AS last_date
        FROM (SELECT *, unnest(tickers) AS entry FROM fetch_requests))
    WHERE ticker <> ''"""

FETCH_BARS = f"""
    SELECT request_id, ticker, date, {VALUE_COLUMNS}
    FROM ({REQUESTED_RANGES}) JOIN ({LATEST_VENDOR_BARS}) USING (ticker)
    WHERE date BETWEEN first_date AND last_date"""

_IS_SESSION = (
    "isodow(date) <= 5 AND date NOT IN (SELECT holiday_date FROM market_holidays)"
)

REDUNDANT_REQUESTS = f"""
    WITH asked AS ({REQUESTED_RANGES}),
    had AS (
        SELECT request_id, requested_at, first_date, last_date, count(*) AS bars_stored
        FROM asked JOIN ({deduplicate_stored_bars("stock_prices")}) USING (ticker)
        WHERE date BETWEEN first_date AND last_date AND {_IS_SESSION}
          AND open IS NOT NULL AND created_at < requested_at
        GROUP BY ALL),
    days AS (
        SELECT *, first_date + unnest(generate_series(last_date - first_date))::INTEGER AS date
        FROM had JOIN (SELECT request_id, count(*) AS tickers FROM asked GROUP BY ALL)
        USING (request_id))
    SELECT request_id, requested_at, sum(tickers)::BIGINT AS bars_asked, bars_stored,
           bars_stored / bars_asked AS redundancy
    FROM days WHERE {_IS_SESSION} GROUP BY request_id, requested_at, bars_stored"""

REPEATED_FAILED_REQUESTS = f"""
    SELECT ticker, first_date, last_date, count(*) AS failures,
           min(requested_at) AS first_failed_at, max(requested_at) AS last_failed_at,
           last(outcome ORDER BY requested_at, request_id) AS last_outcome
    FROM (
        SELECT * FROM ({REQUESTED_RANGES}) WHERE days IS NOT NULL
        QUALIFY count(*) FILTER (outcome = 'ok') OVER (
            PARTITION BY ticker, first_date, last_date
            ORDER BY requested_at DESC, request_id DESC) = 0)
    GROUP BY ticker, first_date, last_date HAVING count(*) >= 2"""

MERGE_RETRY_RANGES = f"""
    WITH covered AS (
        SELECT ticker, request_id, first_date + unnest(range(days))::INTEGER AS day
        FROM ({REQUESTED_RANGES}) WHERE outcome IN ('rate_limited', 'error'))
    SELECT ticker, min(day) AS first_date, max(day) AS last_date,
           count(DISTINCT request_id) AS requests
    FROM (SELECT *, day - dense_rank() OVER (PARTITION BY ticker ORDER BY day)::INTEGER AS run
          FROM covered)
    GROUP BY ticker, run"""
