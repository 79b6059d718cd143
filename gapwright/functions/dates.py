"""Reading dates from text, and clock arithmetic that ignores the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat_ws,
    date_format,
    datediff,
    find_in_set,
    hour,
    lit,
    lower,
    make_dt_interval,
    minute,
    regexp_extract,
    second,
)

from gapwright.functions.text import strip_whitespace

MONTH_NAMES = "january,february,march,april,may,june,july,august,september,october,november,december"
_YEAR = "(?!0000)[0-9]{4}"


def parse_long_date(text: Column | str) -> Column:
    """Read ``July 1, 2020`` in any case and spacing. Anything else gives null."""
    trimmed = strip_whitespace(text)
    pattern = rf"^([A-Za-z]+) +([0-9]{{1,2}}), +({_YEAR})\z"
    month, day, year = (regexp_extract(trimmed, pattern, group) for group in (1, 2, 3))
    month_no = find_in_set(lower(month), lit(MONTH_NAMES))
    return concat_ws("-", year, month_no.cast("string"), day).try_cast("date")


def parse_iso_date(text: Column | str) -> Column:
    """Read ``2024-01-31``. Looser forms that a cast would accept, such as ``2024``, give null."""
    pattern = rf"^{_YEAR}-[0-9]{{2}}-[0-9]{{2}}\z"
    return regexp_extract(strip_whitespace(text), pattern, 0).try_cast("date")


def format_iso_date(day: Column | str) -> Column:
    return date_format(day, "yyyy-MM-dd")


def format_iso_month(day: Column | str) -> Column:
    return date_format(day, "yyyy-MM")


def start_of_day(day: dt.date) -> Column:
    """The start of ``day`` as a timestamp without zone."""
    return lit(day).cast("timestamp_ntz")


def hour_start(moment: Column) -> Column:
    """Cut a timestamp without zone to the hour; ``date_trunc`` would shift daylight-saving gaps."""
    return moment.cast("date").cast("timestamp_ntz") + make_dt_interval(
        hours=hour(moment)
    )


def seconds_since(day: Column, moment: Column) -> Column:
    """Whole seconds, rounded down, from the start of ``day`` to a timestamp without zone."""
    days = datediff(moment.cast("date"), day).cast("bigint")
    return ((days * 24 + hour(moment)) * 60 + minute(moment)) * 60 + second(moment)
