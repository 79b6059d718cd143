"""DuckDB reference queries for price series and quality checks, using the default lookback."""

from gapwright.plans.cleaning_sql import (
    CLEAN_PRICES,
    FINITE_PRICE_COLUMNS,
    normalize_ticker,
)
from gapwright.plans.membership_sql import (
    MEMBER_SESSIONS,
    MEMBERSHIP_TIMELINE,
    TRADING_CALENDAR,
)

PRICE_BAR_VALIDATION = f"""
    WITH bars AS (
        SELECT id, nullif({normalize_ticker("ticker")}, '') AS ticker, date, {FINITE_PRICE_COLUMNS}, volume
        FROM stock_prices)
    SELECT id, 'no_key' AS rule FROM bars WHERE ticker IS NULL OR date IS NULL
    UNION ALL
    (SELECT id, 'duplicate_key' FROM bars WHERE ticker IS NOT NULL AND date IS NOT NULL
     QUALIFY id > min(id) OVER (PARTITION BY ticker, date))
    UNION ALL
    SELECT id, 'no_price' FROM bars
    WHERE open IS NULL OR high IS NULL OR low IS NULL OR close IS NULL
    UNION ALL
    SELECT id, 'not_positive' FROM bars WHERE open <= 0 OR high <= 0 OR low <= 0 OR close <= 0
    UNION ALL
    SELECT id, 'bad_range' FROM bars
    WHERE high < open OR high < low OR high < close OR low > open OR low > close
    UNION ALL
    SELECT id, 'bad_volume' FROM bars WHERE volume IS NULL OR volume < 0
    UNION ALL
    SELECT id, 'closed_day' FROM bars
    WHERE isodow(date) > 5 OR date IN (SELECT holiday_date FROM market_holidays)"""


def _within_jump_threshold(left: str, right: str) -> str:
    return f"({left} < 1.5::DOUBLE * {right} AND {right} < 1.5::DOUBLE * {left})"


PRICE_JUMP_ALERTS = f"""
    SELECT ticker, date, close, previous_date, previous_close, close / previous_close AS ratio,
           CASE WHEN {_within_jump_threshold("next_close", "previous_close")} THEN 'spike'
                WHEN {_within_jump_threshold("close_before", "close")} THEN 'recovery' ELSE 'shift' END AS kind
    FROM (
        SELECT *, lag(date) OVER history AS previous_date,
               lag(close) OVER history AS previous_close,
               lag(close, 2) OVER history AS close_before, lead(close) OVER history AS next_close
        FROM ({CLEAN_PRICES}) WHERE close > 0 WINDOW history AS (PARTITION BY ticker ORDER BY date))
    WHERE NOT {_within_jump_threshold("close", "previous_close")}"""

DETECTED_SPLITS = f"""
    WITH closes AS (
        SELECT ticker, date, close, ln(close) AS level FROM ({CLEAN_PRICES}) WHERE close > 0
        WINDOW history AS (PARTITION BY ticker ORDER BY date)
        QUALIFY (abs(level - lag(level) OVER history) >= ln(1.38)
                 AND abs(lead(level) OVER history - lag(level) OVER history)
                     < abs(level - lag(level) OVER history) / 2) IS NOT TRUE),
    numbered AS (SELECT *, row_number() OVER (PARTITION BY ticker ORDER BY date) AS n FROM closes),
    jumps AS (
        SELECT b.ticker, b.date, b.close / a.close AS ratio, exp(abs(b.level - a.level)) AS size
        FROM numbered a JOIN numbered b ON b.ticker = a.ticker AND b.n = a.n + 1
        JOIN numbered w ON w.ticker = a.ticker AND w.n BETWEEN a.n - 3 AND b.n + 3
        WHERE abs(b.level - a.level) >= greatest(ln(1.38), 0.1 * sqrt(b.date - a.date))
        GROUP BY ALL
        HAVING count_if(w.n < a.n AND abs(w.level - a.level) < abs(b.level - a.level) / 2) >= 2
           AND count_if(w.n > b.n AND abs(w.level - b.level) < abs(b.level - a.level) / 2) >= 2),
    measured AS (
        SELECT *, pow(10, round(log10(size))) AS tens,
               tens >= 100 AND abs(size / tens - 1) <= 0.08 AS wrong_unit,
               if(wrong_unit, tens, if(size < 3, round(2 * size) / 2, round(size))) AS multiple,
               if(multiple % 1 = 0, 1, 2) AS few, try_cast(multiple * few AS BIGINT) AS many
        FROM jumps)
    SELECT ticker, date, if(ratio < 1, many, few) AS new_shares,
           if(ratio < 1, few, many) AS old_shares, ratio,
           if(wrong_unit, 'unit_error', if(ratio < 1, 'split', 'reverse_split')) AS kind
    FROM measured WHERE abs(size / multiple - 1) <= 0.08"""

SPLIT_ADJUSTED_PRICES = f"""
    WITH splits AS (FROM ({DETECTED_SPLITS}) WHERE kind <> 'unit_error')
    SELECT ticker, date, open * factor AS open, high * factor AS high, low * factor AS low,
           close * factor AS close, try_cast(round_even(volume / factor, 0) AS BIGINT) AS volume,
           factor
    FROM (SELECT *, (SELECT coalesce(product(old_shares / new_shares ORDER BY s.date DESC), 1)
                     FROM splits s WHERE s.ticker = p.ticker AND s.date > p.date) AS factor
          FROM ({CLEAN_PRICES}) p)"""

_SESSION_CLOSES = f"""
    SELECT * FROM ({CLEAN_PRICES}) JOIN ({TRADING_CALENDAR}) USING (date) WHERE close IS NOT NULL"""

STALE_PRICE_RUNS = f"""
    WITH marked AS (
        SELECT *, lag(close) OVER history <> close OR lag(session_no) OVER history <> session_no - 1
                   AS breaks
        FROM ({_SESSION_CLOSES}) WINDOW history AS (PARTITION BY ticker ORDER BY date))
    SELECT ticker, min(date) AS first_date, max(date) AS last_date, count(*) AS sessions,
           min(close) AS close, count(*) FILTER (volume IS NULL OR volume = 0) AS idle_sessions
    FROM (SELECT *, count(*) FILTER (breaks) OVER (PARTITION BY ticker ORDER BY date) AS run
          FROM marked)
    GROUP BY ticker, run HAVING count(*) >= 3"""

MONTHLY_BARS = f"""
    SELECT ticker, date_trunc('month', date)::DATE AS month, first(open ORDER BY date) AS open,
           max(high) AS high, min(low) AS low, last(close ORDER BY date) AS close,
           try_cast(sum(volume) AS BIGINT) AS volume, count(*) AS bars
    FROM ({CLEAN_PRICES}) WHERE open IS NOT NULL AND close IS NOT NULL GROUP BY 1, 2"""

MEMBER_PRICE_PANEL = f"""
    SELECT m.date, m.ticker, p.close, p.date AS price_date, (m.date - p.date)::INTEGER AS age_days
    FROM ({MEMBERSHIP_TIMELINE}) m
    ASOF LEFT JOIN (FROM ({CLEAN_PRICES}) WHERE close > 0) p
        ON p.ticker = m.ticker AND m.date >= p.date"""

MEMBER_DAILY_RETURNS = f"""
    WITH closes AS (FROM ({_SESSION_CLOSES}) WHERE close > 0)
    SELECT m.date, m.ticker, today.close, eve.close AS previous_close,
           today.close / eve.close - 1 AS daily_return
    FROM ({MEMBER_SESSIONS}) m
    JOIN closes today ON today.ticker = m.ticker AND today.session_no = m.session_no
    JOIN closes eve ON eve.ticker = m.ticker AND eve.session_no = m.session_no - 1"""

_NON_JUMP_RETURNS = f"FROM ({MEMBER_DAILY_RETURNS}) WHERE {_within_jump_threshold('close', 'previous_close')}"

EQUAL_WEIGHT_INDEX = f"""
    SELECT *, 100 * product(1 + coalesce(mean_return, 0)) OVER (ORDER BY date) AS level
    FROM (
        SELECT date, count(ticker) AS tickers,
               count(*) FILTER (close > previous_close) AS advancers,
               count(*) FILTER (close < previous_close) AS decliners,
               avg(daily_return) AS mean_return
        FROM ({TRADING_CALENDAR}) LEFT JOIN ({_NON_JUMP_RETURNS}) USING (date) GROUP BY date)"""

TICKER_MARKET_MODEL = f"""
    SELECT ticker, count(*) AS observations, regr_intercept(y, x) AS alpha,
           regr_slope(y, x) AS beta,
           CASE WHEN count(DISTINCT y) > 1 THEN regr_r2(y, x) END AS r_squared
    FROM (SELECT ticker, daily_return AS y, avg(daily_return) OVER (PARTITION BY date) AS x
          FROM ({_NON_JUMP_RETURNS}))
    GROUP BY ticker HAVING count(*) >= 60 AND count(DISTINCT x) > 1"""

MEMBER_BACKTEST = f"""
    WITH calendar AS ({TRADING_CALENDAR}), members AS ({MEMBER_SESSIONS}),
    closes AS (
        SELECT ticker, date, close, row_number() OVER history >= 200
               AND avg(close) OVER (history ROWS 49 PRECEDING)
                   > 1.000000001::DOUBLE * avg(close) OVER (history ROWS 199 PRECEDING) AS signals
        FROM ({SPLIT_ADJUSTED_PRICES}) SEMI JOIN calendar USING (date)
        ANTI JOIN (FROM ({PRICE_JUMP_ALERTS}) WHERE kind = 'spike') USING (ticker, date)
        WHERE close > 0 WINDOW history AS (PARTITION BY ticker ORDER BY date)),
    held AS (
        SELECT m.*, session_no - row_number() OVER (PARTITION BY m.ticker ORDER BY m.date) AS run
        FROM members m ASOF JOIN closes c ON c.ticker = m.ticker AND c.date < m.date WHERE signals),
    runs AS (
        SELECT ticker, min(date) AS entry_date, count(*) AS sessions, max(session_no) + 1 AS exit_no
        FROM held GROUP BY ticker, run),
    priced AS (
        SELECT ticker, entry_date, k.date AS exit_date, sessions,
               arg_max(close, c.date) FILTER (c.date <= entry_date) AS entry_close,
               arg_max(close, c.date) FILTER (c.date <= k.date OR k.date IS NULL) AS exit_close
        FROM runs LEFT JOIN calendar k ON session_no = exit_no JOIN closes c USING (ticker)
        GROUP BY ALL)
    SELECT p.*, exit_close / entry_close AS growth,
           if(exit_date IS NULL, 'open', if(m.date IS NULL, 'left_index', 'sold')) AS status
    FROM priced p LEFT JOIN members m ON m.ticker = p.ticker AND m.date = exit_date"""
