"""DuckDB reference SQL for the gap queries, using the default lookback."""

from gapwright.plans.cleaning_sql import CLEAN_PRICES, deduplicate_stored_bars
from gapwright.plans.membership_sql import MEMBER_SESSIONS, TRADING_CALENDAR


def select_missing_sessions(prices_sql: str) -> str:
    return f"""
        SELECT m.ticker, m.date, m.session_no, p.date IS NOT NULL AS has_row
        FROM ({MEMBER_SESSIONS}) m LEFT JOIN ({prices_sql}) p ON p.ticker = m.ticker AND p.date = m.date
        WHERE p.open IS NULL"""


def with_run_id(sessions_sql: str) -> str:
    return f"""
        SELECT *, session_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
        FROM ({sessions_sql})"""


def select_missing_ranges(sessions_sql: str, min_length: int) -> str:
    return f"""
        SELECT ticker, min(date) AS first_missing_date, max(date) AS last_missing_date,
               count(*) AS missing_count
        FROM ({with_run_id(sessions_sql)}) GROUP BY ticker, run HAVING count(*) >= {min_length}"""


MISSING_SESSIONS = select_missing_sessions(CLEAN_PRICES)

MISSING_PRICE_RANGES = select_missing_ranges(MISSING_SESSIONS, 2)

MISSING_PRICE_DAYS = f"""
    SELECT ticker, date, has_row,
           (date - lag(date) OVER (PARTITION BY ticker ORDER BY date))::INTEGER AS date_diff,
           dense_rank() OVER (PARTITION BY ticker ORDER BY run)::INTEGER AS group_id
    FROM ({with_run_id(MISSING_SESSIONS)})"""

LEAD_GAPS = f"""
    SELECT ticker, date, lead(date) OVER history AS next_date,
           (lead(session_no) OVER history - session_no - 1)::BIGINT AS missing_count
    FROM ({CLEAN_PRICES}) JOIN ({TRADING_CALENDAR}) USING (date)
    WHERE open IS NOT NULL
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
    QUALIFY missing_count > 0"""

COLD_START_RANGES = f"""
    SELECT ticker, min(date) AS first_missing_date, max(date) AS last_missing_date
    FROM ({MEMBER_SESSIONS}) GROUP BY ticker"""

BATCHED_RANGES = f"""
    SELECT *, ((row_number() OVER same_range - 1) // 50)::INTEGER AS batch_no
    FROM ({MISSING_PRICE_RANGES})
    WINDOW same_range AS (PARTITION BY first_missing_date, last_missing_date ORDER BY ticker)"""

TICKERS_BY_RANGE = f"""
    SELECT first_missing_date, last_missing_date, missing_count, count(*) AS ticker_count,
           count(DISTINCT batch_no) AS batches
    FROM ({BATCHED_RANGES}) GROUP BY ALL"""

FETCH_BATCHES = f"""
    SELECT first_missing_date::VARCHAR AS first_missing_date,
           last_missing_date::VARCHAR AS last_missing_date, batch_no,
           string_agg(ticker, ', ' ORDER BY ticker) AS tickers, count(*)::INTEGER AS ticker_count,
           missing_count,
           row_number() OVER (ORDER BY missing_count DESC, r.first_missing_date, batch_no)
               AS priority
    FROM ({BATCHED_RANGES}) r
    GROUP BY r.first_missing_date, r.last_missing_date, batch_no, missing_count"""

_EARLIER_PRICES = deduplicate_stored_bars(
    "(FROM stock_prices WHERE created_at IS NULL OR created_at < TIMESTAMP '2025-10-01')"
)

INCREMENTAL_GAP_UPDATE = f"""
    WITH earlier AS ({select_missing_ranges(select_missing_sessions(_EARLIER_PRICES), 2)}),
         later AS ({MISSING_PRICE_RANGES})
    SELECT *, 'closed' AS change FROM (FROM earlier EXCEPT FROM later)
    UNION ALL SELECT *, 'opened' FROM (FROM later EXCEPT FROM earlier)
    UNION ALL SELECT *, 'kept' FROM (FROM later INTERSECT FROM earlier)"""
