"""DuckDB reference queries for the expected price load results, using the default lookback."""

from gapwright.plans.cleaning_sql import (
    CLEAN_PRICES,
    VALUE_COLUMNS,
    deduplicate_stored_bars,
    stem,
)
from gapwright.plans.gaps_sql import (
    BATCHED_RANGES,
    COLD_START_RANGES,
    MISSING_SESSIONS,
    select_missing_sessions,
    select_missing_ranges,
    with_run_id,
)
from gapwright.plans.membership_sql import (
    FIRST_DAY,
    LAST_DAY,
    MEMBER_SESSIONS,
    RUN_DATE,
)
from gapwright.plans.vendor_sql import (
    COMBINED_DOWNLOADS,
    LATEST_VENDOR_BARS,
    USABLE_DELIVERIES,
    select_latest_bars,
)

BACKFILL_PRICES = f"""
    SELECT *, 'stored' AS origin FROM ({CLEAN_PRICES})
    UNION ALL
    SELECT ticker, date, {VALUE_COLUMNS}, 'fetched'
    FROM ({LATEST_VENDOR_BARS}) JOIN ({MISSING_SESSIONS}) USING (ticker, date) WHERE NOT has_row"""

UNFILLED_LOG = f"""
    SELECT '2025_11_01' AS run_date, ticker, first_missing_date::VARCHAR AS start_date,
           last_missing_date::VARCHAR AS end_date
    FROM ({select_missing_ranges(select_missing_sessions(BACKFILL_PRICES), 1)})"""


def _build_poll_ctes(number: int) -> str:
    available_deliveries = (
        f"FROM deliveries WHERE fetched_at < {RUN_DATE} + {number - 1}"
    )
    return f"""
        appended_{number} AS MATERIALIZED (
            SELECT ticker, date, {VALUE_COLUMNS}, {number} AS round_no
            FROM (FROM ({with_run_id(f"FROM missing_{number - 1}")})
                  QUALIFY count(*) OVER (PARTITION BY ticker, run) >= 2)
            JOIN ({select_latest_bars(available_deliveries)}) USING (ticker, date) WHERE NOT has_row),
        missing_{number} AS MATERIALIZED (
            FROM missing_{number - 1} ANTI JOIN appended_{number} USING (ticker, date))"""


_POLL_ROUNDS = range(1, 7)

BACKFILL_POLLING_ROUNDS = f"""
    WITH deliveries AS ({USABLE_DELIVERIES}), missing_0 AS ({MISSING_SESSIONS}),
    {", ".join(map(_build_poll_ctes, _POLL_ROUNDS))}
    {" UNION ALL ".join(f"SELECT * FROM appended_{number}" for number in _POLL_ROUNDS)}"""

BACKFILL_RESUME = f"""
    WITH bars AS (
        SELECT v.ticker, v.date, p.date IS NULL AS is_new
        FROM ({LATEST_VENDOR_BARS}) v
        LEFT JOIN ({CLEAN_PRICES}) p ON p.ticker = v.ticker AND p.date = v.date)
    SELECT first_missing_date::VARCHAR AS first_missing_date,
           last_missing_date::VARCHAR AS last_missing_date, batch_no,
           count(DISTINCT r.ticker)::INTEGER AS ticker_count, count(date) AS bars_found,
           count(*) FILTER (is_new) AS bars_appended
    FROM ({BATCHED_RANGES}) r
    LEFT JOIN bars b
        ON b.ticker = r.ticker AND date BETWEEN first_missing_date AND last_missing_date
    GROUP BY 1, 2, 3"""

INITIAL_PRICE_LOAD = f"""
    SELECT ticker, date, {VALUE_COLUMNS}, first_missing_date, last_missing_date
    FROM ({LATEST_VENDOR_BARS}) JOIN ({COLD_START_RANGES}) USING (ticker)
    WHERE date BETWEEN first_missing_date AND last_missing_date"""

APPEND_UNIQUE = f"""
    WITH prices AS ({CLEAN_PRICES})
    SELECT *, NULL::BIGINT AS bar_id FROM prices
    UNION ALL
    (SELECT ticker, date, {VALUE_COLUMNS}, bar_id
     FROM ({USABLE_DELIVERIES}) ANTI JOIN prices USING (ticker, date)
     QUALIFY bar_id = min(bar_id) OVER (PARTITION BY ticker, date))"""

LOAD_VENDOR_PANELS = f"""
    SELECT * FROM ({COMBINED_DOWNLOADS}) ANTI JOIN ({CLEAN_PRICES}) USING (ticker, date)"""

UPSERT_PRICE_CORRECTIONS = f"""
    WITH prices AS ({CLEAN_PRICES}),
         news AS (SELECT ticker, date, {VALUE_COLUMNS} FROM ({LATEST_VENDOR_BARS}) EXCEPT FROM prices)
    SELECT *, 'unchanged' AS action FROM prices ANTI JOIN news USING (ticker, date)
    UNION ALL SELECT *, 'updated' FROM news SEMI JOIN prices USING (ticker, date)
    UNION ALL SELECT *, 'inserted' FROM news ANTI JOIN prices USING (ticker, date)"""

REPLACE_PRICE_TABLE = f"""
    SELECT * FROM ({deduplicate_stored_bars("stock_prices")})
    WHERE open IS NOT NULL AND date BETWEEN {FIRST_DAY} AND {LAST_DAY}"""

REPAIR_PRICE_STORE = f"""
    WITH bars AS (SELECT ticker, date, {stem("ticker")} AS stem FROM ({LATEST_VENDOR_BARS})),
    holes AS (
        SELECT *, CASE
            WHEN EXISTS (FROM bars b WHERE b.ticker = m.ticker AND b.date = m.date) THEN 'fetched'
            WHEN EXISTS (FROM bars b WHERE b.stem = m.stem AND b.date = m.date) THEN 'respelled'
            END AS fate
        FROM (SELECT *, {stem("ticker")} AS stem FROM ({MISSING_SESSIONS})) m),
    left_open AS ({with_run_id("FROM holes WHERE fate IS NULL")})
    SELECT ticker, count(*) AS expected, count(h.has_row) AS missing_before,
           count(*) FILTER (h.fate = 'fetched') AS fetched,
           count(*) FILTER (h.fate = 'respelled') AS respelled,
           count(h.fate) FILTER (h.has_row) AS unblocked,
           count(run) AS missing_after, count(DISTINCT run) AS gaps_after,
           (expected - missing_after) / expected AS completeness
    FROM ({MEMBER_SESSIONS}) LEFT JOIN holes h USING (ticker, date)
    LEFT JOIN left_open USING (ticker, date) GROUP BY ticker"""
