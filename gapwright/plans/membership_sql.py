"""DuckDB reference queries for the calendar and index membership, using the default lookback."""

from gapwright.plans.cleaning_sql import (
    CLEAN_CHANGES,
    CLEAN_COMPANIES,
    CLEAN_PRICES,
    VALUE_COLUMNS,
)

RUN_DATE = "DATE '2025-11-01'"
FIRST_DAY = "DATE '2020-11-06'"
LAST_DAY = "DATE '2025-10-31'"

TRADING_CALENDAR = f"""
    SELECT day::DATE AS date, row_number() OVER (ORDER BY day)::INTEGER AS session_no
    FROM generate_series({FIRST_DAY}, {LAST_DAY}, INTERVAL 1 DAY) AS days(day)
    WHERE isodow(day) <= 5 AND day::DATE NOT IN (SELECT holiday_date FROM market_holidays)"""

FIRST_SESSION = f"(SELECT min(date) FROM ({TRADING_CALENDAR}))"

CALENDAR_SUMMARY = f"""
    WITH totals AS (
        SELECT count(*) AS n, list(date ORDER BY date) AS dates,
               floor(avg(date - DATE '1970-01-01'))::INTEGER AS mean
        FROM ({TRADING_CALENDAR}))
    SELECT 'count' AS statistic, n::VARCHAR AS value FROM totals
    UNION ALL SELECT 'null_count', '0'
    UNION ALL SELECT 'mean', (DATE '1970-01-01' + mean)::VARCHAR FROM totals
    UNION ALL
    SELECT name, (SELECT dates[1 + round((n - 1) * q)::INTEGER]::VARCHAR FROM totals)
    FROM (VALUES ('min', 0), ('25%', 0.25), ('50%', 0.5), ('75%', 0.75), ('max', 1))
        AS quantiles(name, q)"""

CHANGES_IN_WINDOW = (
    f"SELECT * FROM ({CLEAN_CHANGES}) WHERE effective_date >= {FIRST_SESSION}"
)


def select_events(changes_sql: str) -> str:
    return f"""
        WITH sides AS ({changes_sql})
        SELECT added_ticker AS ticker, effective_date AS added_date, NULL::DATE AS removed_date
        FROM sides WHERE added_ticker IS NOT NULL
        UNION ALL
        SELECT removed_ticker, NULL, effective_date FROM sides WHERE removed_ticker IS NOT NULL"""


def select_actions(changes_sql: str) -> str:
    return f"""
        SELECT DISTINCT ticker, coalesce(added_date, removed_date) AS date,
               added_date IS NOT NULL AS joins
        FROM ({select_events(changes_sql)})"""


CHANGE_EVENTS = select_events(CHANGES_IN_WINDOW)

TICKER_UNIVERSE = f"""
    WITH listed AS (SELECT ticker FROM ({CLEAN_COMPANIES})),
         moved AS (SELECT ticker FROM ({CHANGE_EVENTS}))
    SELECT ticker, ticker IN (FROM listed) AS is_listed, ticker IN (FROM moved) AS has_events
    FROM (FROM listed UNION FROM moved)"""

MEMBERSHIP_SPELLS = f"""
    WITH actions AS (
        SELECT *, lead(date) OVER history AS next_date, row_number() OVER history AS place
        FROM ({select_actions(CHANGES_IN_WINDOW)})
        WINDOW history AS (PARTITION BY ticker ORDER BY date, joins))
    SELECT ticker, valid_from, least(valid_to, {RUN_DATE}) AS valid_to FROM (
        SELECT ticker, date AS valid_from, coalesce(next_date, {RUN_DATE}) AS valid_to
        FROM actions WHERE joins
        UNION ALL
        SELECT ticker, {FIRST_SESSION}, date FROM actions WHERE place = 1 AND NOT joins
        UNION ALL
        SELECT DISTINCT ticker, {FIRST_SESSION}, {RUN_DATE}
        FROM ({CLEAN_COMPANIES}) ANTI JOIN actions USING (ticker))
    WHERE valid_from < least(valid_to, {RUN_DATE})"""

MEMBER_SESSIONS = f"""
    SELECT date, ticker, session_no
    FROM ({MEMBERSHIP_SPELLS})
    JOIN ({TRADING_CALENDAR}) ON date >= valid_from AND date < valid_to"""

MEMBERSHIP_TIMELINE = f"SELECT date, ticker FROM ({MEMBER_SESSIONS})"

MONTH_END_MEMBERS = f"""
    WITH changes AS ({CLEAN_CHANGES}), companies AS ({CLEAN_COMPANIES}),
    runs AS (
        SELECT *, session_no - row_number() OVER (PARTITION BY ticker ORDER BY date) AS run
        FROM ({MEMBER_SESSIONS})),
    tenures AS (
        SELECT date, ticker, min(date) OVER so_far AS member_since,
               count(*) OVER so_far::INTEGER AS tenure
        FROM runs WINDOW so_far AS (PARTITION BY ticker, run ORDER BY date))
    SELECT date, ticker,
           coalesce(
               (SELECT added_security FROM changes
                WHERE added_ticker = t.ticker AND added_security <> '' AND effective_date <= t.date
                ORDER BY effective_date DESC, added_security LIMIT 1),
               (SELECT min(c.company_name) FROM companies c
                WHERE c.ticker = t.ticker AND c.company_name <> '')) AS company_name,
           member_since, tenure
    FROM tenures t
    WHERE date IN (SELECT max(date) FROM ({TRADING_CALENDAR}) GROUP BY year(date), month(date))"""

INDEX_TURNOVER = f"""
    WITH actions AS ({select_actions(CLEAN_CHANGES)}),
    quarters AS (
        SELECT year(date)::INTEGER AS year, quarter(date)::INTEGER AS quarter,
               count(*) FILTER (joins) AS additions, count(*) FILTER (NOT joins) AS removals,
               count(*) FILTER (joins AND EXISTS (
                   FROM actions b WHERE b.ticker = a.ticker AND NOT b.joins AND b.date < a.date))
                   AS comebacks
        FROM actions a GROUP BY 1, 2)
    SELECT *, additions - removals AS net_change,
           sum(additions - removals) OVER (ORDER BY year, quarter)::BIGINT AS cumulative_change
    FROM quarters"""

RENAMES = f"""
    SELECT * FROM ({CLEAN_CHANGES})
    WHERE added_ticker <> removed_ticker AND added_security = removed_security
      AND added_security <> ''"""

TICKER_RENAME_GROUPS = f"""
    WITH RECURSIVE renames AS ({RENAMES}),
    links AS (
        SELECT unnest([added_ticker, removed_ticker]) AS one,
               unnest([removed_ticker, added_ticker]) AS other
        FROM renames),
    reach(ticker, other) AS (
        SELECT one, one FROM links
        UNION
        SELECT reach.ticker, links.other FROM reach JOIN links ON links.one = reach.other),
    grouped AS (
        SELECT ticker, min(other) AS group_ticker, count(DISTINCT other) AS group_size
        FROM reach GROUP BY ticker),
    newest AS (
        SELECT group_ticker,
               first(added_ticker ORDER BY effective_date DESC, added_ticker) AS newest_ticker
        FROM grouped JOIN renames ON ticker = added_ticker GROUP BY group_ticker)
    SELECT ticker, group_ticker, group_size, newest_ticker
    FROM grouped JOIN newest USING (group_ticker)"""

RENAMED_PRICE_HISTORY = f"""
    WITH RECURSIVE renames AS ({RENAMES}),
    dated AS (
        SELECT *, (SELECT max(e.effective_date) FROM renames e
                   WHERE e.removed_ticker = r.removed_ticker
                     AND e.effective_date < r.effective_date) AS free_since
        FROM renames r),
    numbered AS (
        SELECT *, concat(free_since, '/', removed_ticker) AS old_use,
               concat((SELECT max(e.effective_date) FROM renames e
                       WHERE e.removed_ticker = r.added_ticker
                         AND e.effective_date <= r.effective_date), '/', added_ticker) AS new_use
        FROM dated r),
    links AS (
        SELECT unnest([old_use, new_use]) AS one, unnest([new_use, old_use]) AS other
        FROM numbered),
    reach(one, other) AS (
        SELECT one, one FROM links
        UNION SELECT reach.one, links.other FROM reach JOIN links ON links.one = reach.other),
    periods AS (
        SELECT substr(one, instr(one, '/') + 1) AS stored_as,
               coalesce((SELECT min(effective_date) FROM numbered WHERE new_use = one),
                        (SELECT min(free_since) FROM numbered WHERE old_use = one)) AS since,
               (SELECT min(effective_date) FROM numbered WHERE old_use = one) AS until,
               first(added_ticker ORDER BY effective_date DESC, added_ticker) AS newest_ticker
        FROM reach JOIN numbered ON new_use = other GROUP BY one)
    SELECT newest_ticker AS ticker, date, {VALUE_COLUMNS}, stored_as
    FROM ({CLEAN_PRICES}) p JOIN periods ON stored_as = p.ticker
    WHERE (since IS NULL OR date >= since) AND (until IS NULL OR date < until)
    QUALIFY row_number() OVER (
        PARTITION BY newest_ticker, date ORDER BY since DESC NULLS LAST, stored_as DESC) = 1"""

SEAT_SUCCESSION_CHAINS = f"""
    WITH RECURSIVE swaps AS (
        SELECT effective_date, added_ticker, removed_ticker FROM ({CLEAN_CHANGES})
        WHERE added_ticker IS NOT NULL AND removed_ticker IS NOT NULL),
    successors AS (
        SELECT a.effective_date AS final_date, a.added_ticker AS final_ticker,
               min({{'date': b.effective_date, 'ticker': b.added_ticker}}) AS heir
        FROM swaps a
        JOIN swaps b ON b.removed_ticker = a.added_ticker AND b.effective_date > a.effective_date
        GROUP BY 1, 2),
    walk AS (
        SELECT *, added_ticker AS final_ticker, effective_date AS final_date, 0 AS hops FROM swaps
        UNION ALL
        SELECT effective_date, added_ticker, removed_ticker, heir.ticker, heir.date, hops + 1
        FROM walk JOIN successors USING (final_date, final_ticker))
    SELECT * FROM walk
    QUALIFY hops = max(hops) OVER (PARTITION BY effective_date, added_ticker, removed_ticker)"""
