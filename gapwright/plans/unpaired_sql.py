"""DuckDB SQL equivalents of the legacy job's queries, for the default lookback window."""

from gapwright.plans.cleaning_sql import (
    parse_long_date,
    normalize_ticker,
    trim_whitespace,
)
from gapwright.plans.membership_sql import (
    FIRST_SESSION,
    MEMBERSHIP_TIMELINE,
    TRADING_CALENDAR,
    select_events,
)

_DOTTED_CHANGES = f"""
    SELECT DISTINCT * FROM (
        SELECT {parse_long_date("effective_date")} AS effective_date,
               nullif({trim_whitespace("added_ticker")}, '') AS added_ticker,
               nullif({trim_whitespace("removed_ticker")}, '') AS removed_ticker
        FROM index_changes)
    WHERE effective_date >= {FIRST_SESSION}"""

TIMELINE_AS_WRITTEN = f"""
    WITH listed AS (SELECT DISTINCT {normalize_ticker("symbol")} AS ticker FROM index_companies)
    SELECT date, ticker, added_date, removed_date
    FROM (FROM listed FULL JOIN ({select_events(_DOTTED_CHANGES)}) USING (ticker))
    JOIN ({TRADING_CALENDAR})
      ON date >= coalesce(added_date, DATE '-infinity')
     AND date < coalesce(removed_date, DATE 'infinity')"""

MISSING_PRICE_RANGES_AS_WRITTEN = f"""
    WITH timeline AS ({TIMELINE_AS_WRITTEN}),
    prices AS (
        SELECT {trim_whitespace("ticker")} AS ticker, date, first(open ORDER BY id) AS open
        FROM stock_prices WHERE ticker IS NOT NULL AND date IS NOT NULL GROUP BY 1, 2),
    missing AS (
        SELECT ticker, date FROM timeline LEFT JOIN prices USING (ticker, date) WHERE open IS NULL
        QUALIFY row_number() OVER (ORDER BY ticker, date) > 1),
    runs AS (
        SELECT *, date - dense_rank() OVER (PARTITION BY ticker ORDER BY date)::INTEGER AS run
        FROM missing)
    SELECT ticker, min(date) AS first_missing_date, max(date) AS last_missing_date,
           count(*) AS missing_count
    FROM runs WHERE EXISTS (FROM prices) GROUP BY ticker, run HAVING count(*) >= 2
    UNION ALL
    SELECT ticker, min(date), max(date), NULL
    FROM timeline WHERE NOT EXISTS (FROM prices) GROUP BY ticker"""

TIMELINE_SEMANTICS_DIFF = f"""
    WITH written AS (SELECT ticker, date, count(*) AS n FROM ({TIMELINE_AS_WRITTEN}) GROUP BY ALL),
         members AS (SELECT *, true AS member FROM ({MEMBERSHIP_TIMELINE}))
    SELECT ticker, count(member) AS member_sessions, coalesce(sum(n), 0)::BIGINT AS written_rows,
           coalesce(sum(n - 1), 0)::BIGINT AS repeated_rows,
           count(*) FILTER (member IS NULL) AS extra_sessions,
           count(*) FILTER (n IS NULL) AS lost_sessions
    FROM written FULL JOIN members USING (ticker, date)
    GROUP BY ticker HAVING repeated_rows + extra_sessions + lost_sessions > 0"""
