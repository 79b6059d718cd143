"""DuckDB reference SQL for the cleaning queries, plus expressions shared by other SQL modules."""

_WHITESPACE_CHARS = r"\t-\r\x{85}\pZ"

PRICE_COLUMNS = "open, high, low, close"
VALUE_COLUMNS = f"{PRICE_COLUMNS}, volume"
FINITE_PRICE_COLUMNS = ", ".join(
    f"CASE WHEN isfinite({name}) THEN {name} END AS {name}"
    for name in PRICE_COLUMNS.split(", ")
)


def trim_whitespace(expr: str) -> str:
    return f"regexp_replace({expr}, '^[{_WHITESPACE_CHARS}]+|[{_WHITESPACE_CHARS}]+$', '', 'g')"


def normalize_ticker(expr: str) -> str:
    return f"regexp_replace({trim_whitespace(expr)}, '[.]', '')"


def stem(expr: str) -> str:
    letters = "abcdefghijklmnopqrstuvwxyz"
    stripped = f"regexp_replace({expr}, '[{_WHITESPACE_CHARS}.-]', '', 'g')"
    return f"translate({stripped}, '{letters}', '{letters.upper()}')"


def parse_long_date(expr: str) -> str:
    months = "january|february|march|april|may|june|july|august|september|october|november|december"
    return f"""
        CASE WHEN regexp_full_match({trim_whitespace(expr)}, '(?i)({months}) +[0-9][0-9]?, +[0-9]{{4}}')
             THEN try_strptime(regexp_replace({trim_whitespace(expr)}, ' +', ' ', 'g'), '%B %d, %Y')::DATE
        END"""


CLEAN_COMPANIES = f"""
    SELECT * EXCLUDE (symbol) FROM (
        SELECT symbol, {normalize_ticker("symbol")} AS ticker, {trim_whitespace("security")} AS company_name,
               {trim_whitespace("gics_sector")} AS sector, {trim_whitespace("gics_sub_industry")} AS sub_industry,
               {trim_whitespace("headquarters_location")} AS headquarters,
               {trim_whitespace("date_added")} AS date_added, {trim_whitespace("cik")} AS cik,
               try_cast(regexp_extract(founded, '(^|[^0-9])([0-9]{{4}})([^0-9]|$)', 2) AS INTEGER)
                   AS founded_year
        FROM index_companies)
    WHERE ticker <> ''
    QUALIFY row_number() OVER (PARTITION BY ticker, date_added ORDER BY symbol) = 1"""

CLEAN_CHANGES = f"""
    SELECT * EXCLUDE (id) FROM (
        SELECT id, {parse_long_date("effective_date")} AS effective_date,
               nullif({normalize_ticker("added_ticker")}, '') AS added_ticker,
               {trim_whitespace("added_security")} AS added_security,
               nullif({normalize_ticker("removed_ticker")}, '') AS removed_ticker,
               {trim_whitespace("removed_security")} AS removed_security, {trim_whitespace("reason")} AS reason
        FROM index_changes)
    WHERE effective_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY effective_date, added_ticker, removed_ticker ORDER BY id) = 1"""


def deduplicate_stored_bars(source: str) -> str:
    return f"""
        SELECT * FROM (
            SELECT id, {normalize_ticker("ticker")} AS ticker, date, {FINITE_PRICE_COLUMNS}, volume,
                   created_at
            FROM {source})
        WHERE ticker <> '' AND date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY ticker, date ORDER BY id) = 1"""


CLEAN_PRICES = f"SELECT ticker, date, {VALUE_COLUMNS} FROM ({deduplicate_stored_bars('stock_prices')})"

VENDOR_TICKERS = """
    SELECT DISTINCT regexp_replace(symbol, '[.]', '-', 'g') AS ticker
    FROM index_companies WHERE date_added IS NOT NULL"""
