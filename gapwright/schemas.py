"""Input table schemas and the column groups shared by operators."""

BAR_KEY = ["ticker", "date"]
PRICE_FIELDS = ["open", "high", "low", "close"]
BAR_FIELDS = [*PRICE_FIELDS, "volume"]

# Columns of the two HTML tables on an index page, keyed by table id.
MEMBER_TABLE = "constituents"
CHANGE_TABLE = "changes"
PAGE_FIELDS = {
    MEMBER_TABLE: [
        "symbol",
        "security",
        "gics_sector",
        "gics_sub_industry",
        "headquarters_location",
        "date_added",
        "cik",
        "founded",
    ],
    CHANGE_TABLE: [
        "effective_date",
        "added_ticker",
        "added_security",
        "removed_ticker",
        "removed_security",
        "reason",
    ],
}

BAR_SCHEMA = "ticker string, date date, open double, high double, low double, close double, volume bigint"

INPUT_SCHEMAS = {
    "index_companies": """
        symbol string, security string, gics_sector string, gics_sub_industry string,
        headquarters_location string, date_added string, cik string, founded string,
        registry_date date""",
    "index_changes": """
        id bigint, effective_date string, added_ticker string, added_security string,
        removed_ticker string, removed_security string, date_added date, reason string""",
    "stock_prices": f"id bigint, {BAR_SCHEMA}, created_at timestamp_ntz",
    "vendor_bars": f"bar_id bigint, {BAR_SCHEMA}, fetched_at timestamp_ntz",
    "fetch_requests": """
        request_id bigint, requested_at timestamp_ntz, tickers array<string>,
        first_date string, last_date string, outcome string, message string""",
    "vendor_panels": """
        request_id bigint, fetched_at timestamp_ntz, dates array<date>,
        series array<struct<field string, ticker string, points array<double>>>""",
    "page_snapshots": """
        fetch_id bigint, url string, status int, last_modified timestamp_ntz, html string,
        fetched_at timestamp_ntz""",
    "page_state": "url string, last_modified timestamp_ntz",
    "market_holidays": "holiday_date date, kind string",
}
