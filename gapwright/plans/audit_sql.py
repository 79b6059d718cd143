"""DuckDB reference SQL for the audit queries, using the default lookback."""

from gapwright.plans.cleaning_sql import (
    CLEAN_CHANGES,
    CLEAN_COMPANIES,
    parse_long_date,
    stem,
)
from gapwright.plans.membership_sql import FIRST_DAY, RUN_DATE, select_actions

_STORED_CHANGES = f"""
    SELECT {parse_long_date("effective_date")} AS effective_date, added_ticker, removed_ticker
    FROM index_changes"""

CHANGE_ACTIONS = f"""
    SELECT ticker, date, if(joins, 'added', 'removed') AS action
    FROM ({select_actions(_STORED_CHANGES)}) WHERE ticker <> '' AND date IS NOT NULL"""

ALTERNATION_AUDIT = f"""
    SELECT *, action IS DISTINCT FROM lead(action) OVER (
               PARTITION BY ticker ORDER BY date, action = 'added') AS validate
    FROM ({CHANGE_ACTIONS})"""

AUDIT_TOTALS = (
    f"SELECT validate, count(*) AS len FROM ({ALTERNATION_AUDIT}) GROUP BY validate"
)

_SUSPECT_TICKERS = f"SELECT ticker FROM ({ALTERNATION_AUDIT}) WHERE NOT validate"

SUSPECT_HISTORY = (
    f"SELECT * FROM ({ALTERNATION_AUDIT}) WHERE ticker IN ({_SUSPECT_TICKERS})"
)

RECENT_ANOMALIES = f"SELECT * FROM ({SUSPECT_HISTORY}) WHERE date >= {FIRST_DAY}"

FLAG_CHANGES = f"""
    WITH suspects AS ({_SUSPECT_TICKERS})
    SELECT *, (SELECT max(1) FROM suspects WHERE ticker IN (c.added_ticker, c.removed_ticker))
               AS target_ticker
    FROM index_changes c"""

SNAPSHOT_LOG_CONFLICTS = f"""
    WITH companies AS ({CLEAN_COMPANIES}),
    last_actions AS (
        SELECT * FROM ({select_actions(CLEAN_CHANGES)}) WHERE date < {RUN_DATE}
        QUALIFY row_number() OVER (PARTITION BY ticker ORDER BY date DESC, joins DESC) = 1),
    judged AS (
        SELECT ticker, CASE
                   WHEN ticker NOT IN (SELECT ticker FROM companies)
                       THEN if(joins, 'added_but_unlisted', NULL)
                   WHEN NOT joins THEN 'listed_but_removed'
                   WHEN NOT EXISTS (FROM companies c WHERE c.ticker = a.ticker
                                    AND c.date_added = a.date::VARCHAR) THEN 'date_differs'
               END AS conflict,
               date AS last_event_date
        FROM last_actions a)
    SELECT * FROM judged WHERE conflict IS NOT NULL"""

TICKER_SPELLING_CONFLICTS = f"""
    WITH mentions AS (
        SELECT 'index_companies' AS source, symbol AS spelling FROM index_companies
        UNION ALL SELECT 'index_changes', unnest([added_ticker, removed_ticker]) FROM index_changes
        UNION ALL SELECT 'stock_prices', ticker FROM stock_prices
        UNION ALL SELECT 'vendor_bars', ticker FROM vendor_bars),
    counted AS (
        SELECT {stem("spelling")} AS stem, source, spelling, count(*) AS occurrences
        FROM mentions GROUP BY source, spelling)
    SELECT * FROM counted WHERE stem <> ''
    QUALIFY count(DISTINCT spelling) OVER (PARTITION BY stem) > 1"""
