"""DuckDB reference SQL for the completeness reports, using the default lookback."""

from gapwright.plans.cleaning_sql import CLEAN_COMPANIES, CLEAN_PRICES, stem
from gapwright.plans.gaps_sql import MISSING_SESSIONS, select_missing_ranges
from gapwright.plans.membership_sql import (
    FIRST_DAY,
    LAST_DAY,
    MEMBERSHIP_TIMELINE,
    RUN_DATE,
    TRADING_CALENDAR,
)
from gapwright.plans.vendor_sql import LATEST_VENDOR_BARS, REQUESTED_RANGES

OVERALL_DATE_SPAN = (
    "SELECT min(date) AS start_date, max(date) AS end_date FROM stock_prices"
)

TICKER_DATE_SPAN = """
    SELECT ticker, min(date) AS stock_start_date, max(date) AS stock_end_date
    FROM stock_prices GROUP BY ALL"""

COVERAGE_STATUS = f"""
    SELECT * EXCLUDE (ends),
           if(ends = '', 'No missing dates', 'Missing ' || ends || ' dates') AS missing_dates_status
    FROM (
        SELECT ticker, min(stock_start_date) OVER () AS start_date,
               max(stock_end_date) OVER () AS end_date, stock_start_date, stock_end_date,
               concat_ws(' and ', if(stock_start_date > start_date, 'start', NULL),
                         if(stock_end_date < end_date, 'end', NULL)) AS ends
        FROM ({TICKER_DATE_SPAN}))"""

COVERAGE_TOTALS = f"""
    SELECT missing_dates_status, count(*) AS count FROM ({COVERAGE_STATUS}) GROUP BY ALL"""

_EXPECTED_SESSIONS = f"""
    SELECT ticker, date, open IS NULL AS is_missing
    FROM ({MEMBERSHIP_TIMELINE}) LEFT JOIN ({CLEAN_PRICES}) USING (ticker, date)"""

TICKER_COMPLETENESS = f"""
    WITH holes AS (
        SELECT ticker, count(*) AS gaps, max(missing_count) AS longest_gap,
               first(first_missing_date ORDER BY missing_count DESC, first_missing_date)
                   AS longest_gap_start
        FROM ({select_missing_ranges(MISSING_SESSIONS, 1)}) GROUP BY ticker)
    SELECT ticker, expected, missing, coalesce(gaps, 0) AS gaps,
           coalesce(longest_gap, 0) AS longest_gap, longest_gap_start,
           (expected - missing) / expected AS completeness
    FROM (SELECT ticker, count(*) AS expected, count(*) FILTER (is_missing) AS missing
          FROM ({_EXPECTED_SESSIONS}) GROUP BY ticker)
    LEFT JOIN holes USING (ticker)"""

SESSION_COMPLETENESS = f"""
    SELECT *, members - lag(members) OVER (ORDER BY date) AS member_change,
           (members - missing) / nullif(members, 0) AS completeness
    FROM (SELECT date, count(ticker) AS members, count(*) FILTER (is_missing) AS missing
          FROM ({TRADING_CALENDAR}) LEFT JOIN ({_EXPECTED_SESSIONS}) USING (date) GROUP BY date)"""

PRICE_OUTAGES = f"""
    SELECT min(date) AS first_date, max(date) AS last_date, count(*) AS sessions,
           sum(missing)::BIGINT AS missing, min(completeness) AS lowest_completeness
    FROM (SELECT *, session_no - row_number() OVER (ORDER BY date) AS run
          FROM ({SESSION_COMPLETENESS}) JOIN ({TRADING_CALENDAR}) USING (date)
          WHERE 2 * missing > members)
    GROUP BY run"""

SECTOR_MONTH_COMPLETENESS = f"""
    WITH sectors AS (
        SELECT ticker, min(nullif(sector, '')) AS sector FROM ({CLEAN_COMPANIES}) GROUP BY ticker),
    filed AS (
        SELECT ticker, is_missing, coalesce(sector, 'Unknown') AS sector,
               strftime(date, '%Y-%m') AS month
        FROM ({_EXPECTED_SESSIONS}) LEFT JOIN sectors USING (ticker))
    SELECT CASE WHEN sector IS NULL THEN 'total' WHEN month IS NULL THEN 'sector' ELSE 'month' END
               AS level,
           sector, month, count(DISTINCT ticker) AS tickers, count(*) AS expected,
           count(*) FILTER (is_missing) AS missing, (expected - missing) / expected AS completeness
    FROM filed GROUP BY ROLLUP (sector, month) HAVING count(*) > 0"""

LOOKBACK_COMPLETENESS = f"""
    SELECT months, start_date, count(DISTINCT ticker) AS tickers, count(ticker) AS expected,
           count(*) FILTER (is_missing) AS missing,
           count(DISTINCT ticker) FILTER (is_missing) AS tickers_with_gaps
    FROM (SELECT months, {RUN_DATE} - floor(months * 30.35416)::INTEGER AS start_date
          FROM (VALUES (1), (3), (12), (36), (60)) AS settings(months))
    LEFT JOIN ({_EXPECTED_SESSIONS}) ON date >= start_date
    GROUP BY months, start_date"""

GAP_CAUSES = f"""
    WITH bars AS ({LATEST_VENDOR_BARS}), asked AS ({REQUESTED_RANGES}),
    explained AS (
        SELECT ticker, date, CASE
            WHEN has_row THEN 'blocked'
            WHEN EXISTS (FROM bars b WHERE b.ticker = m.ticker AND b.date = m.date) THEN 'fillable'
            WHEN EXISTS (FROM asked a WHERE a.ticker = m.ticker AND outcome = 'no_data'
                         AND m.date BETWEEN first_date AND last_date) THEN 'vendor_has_none'
            WHEN EXISTS (FROM asked a WHERE a.ticker = m.ticker
                         AND m.date BETWEEN first_date AND last_date) THEN 'asked'
            ELSE 'never_asked' END AS cause
        FROM ({MISSING_SESSIONS}) m)
    SELECT ticker, cause, count(*) AS sessions, min(date) AS first_date, max(date) AS last_date
    FROM explained GROUP BY ticker, cause"""

GAPS_UNDER_OTHER_SPELLINGS = f"""
    WITH bars AS (SELECT ticker, date, {stem("ticker")} AS stem FROM ({LATEST_VENDOR_BARS})),
    unfillable AS (
        SELECT ticker, date, {stem("ticker")} AS stem
        FROM ({MISSING_SESSIONS}) ANTI JOIN bars USING (ticker, date) WHERE NOT has_row)
    SELECT ticker, stem, count(*) AS sessions, min(date) AS first_date, max(date) AS last_date
    FROM unfillable SEMI JOIN bars USING (stem, date) GROUP BY ticker, stem"""

UNEXPECTED_PRICES = f"""
    WITH timeline AS ({MEMBERSHIP_TIMELINE}),
    explained AS (
        SELECT ticker, date, CASE
            WHEN date NOT BETWEEN {FIRST_DAY} AND {LAST_DAY} THEN 'outside_window'
            WHEN date NOT IN (SELECT date FROM ({TRADING_CALENDAR})) THEN 'closed_day'
            WHEN ticker NOT IN (SELECT ticker FROM timeline) THEN 'never_member'
            ELSE 'not_member_then' END AS reason
        FROM ({CLEAN_PRICES}) ANTI JOIN timeline USING (ticker, date))
    SELECT ticker, reason, count(*) AS bars, min(date) AS first_date, max(date) AS last_date
    FROM explained GROUP BY ticker, reason"""
