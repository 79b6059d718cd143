"""DuckDB reference queries for each stream's expected final output over the full input."""

from gapwright.plans.audit_sql import ALTERNATION_AUDIT
from gapwright.plans.gaps_sql import MISSING_SESSIONS
from gapwright.plans.loads_sql import APPEND_UNIQUE
from gapwright.plans.vendor_sql import LATEST_VENDOR_BARS, USABLE_DELIVERIES

STREAM_PRICE_INGEST = APPEND_UNIQUE

STREAM_LATEST_QUOTES = f"""
    SELECT ticker, date, close, volume, fetched_at, lag(date) OVER history AS previous_date,
           lag(close) OVER history AS previous_close,
           CASE WHEN close > 0 AND previous_close > 0 THEN close / previous_close - 1 END AS change
    FROM ({LATEST_VENDOR_BARS})
    WINDOW history AS (PARTITION BY ticker ORDER BY date)
    QUALIFY date = max(date) OVER (PARTITION BY ticker)"""

STREAM_GAP_MONITOR = f"""
    SELECT ticker, count(*) AS missing, count(closed_at) AS closed,
           count(*) - count(closed_at) AS still_open,
           min(date) FILTER (closed_at IS NULL) AS oldest_open_date,
           max(closed_at) AS last_closed_at
    FROM ({MISSING_SESSIONS})
    LEFT JOIN (SELECT ticker, date, min(fetched_at) AS closed_at
               FROM ({USABLE_DELIVERIES}) GROUP BY ALL) USING (ticker, date)
    GROUP BY ticker"""

STREAM_CHANGE_AUDIT = f"""
    SELECT ticker, count(*) AS actions, count(*) FILTER (NOT validate) AS invalid_actions,
           max(date) AS last_date, last(action ORDER BY date, action = 'added') AS last_action
    FROM ({ALTERNATION_AUDIT}) GROUP BY ticker"""

STREAM_REQUEST_RATES = """
    SELECT date_trunc('hour', requested_at) AS hour_start, count(*) AS requests,
           count(*) FILTER (outcome = 'ok') AS ok, count(*) FILTER (outcome = 'no_data') AS no_data,
           count(*) FILTER (outcome = 'rate_limited') AS rate_limited,
           requests - ok - no_data - rate_limited AS other,
           coalesce(sum(len(tickers)), 0)::BIGINT AS tickers_asked
    FROM fetch_requests GROUP BY 1"""
