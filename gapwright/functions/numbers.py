"""Numeric validation helpers for price bars."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import try_divide, try_subtract, when

# Adjacent closes that differ by this factor indicate a split or a bad tick, not normal trading.
JUMP_FACTOR = 1.5


def finite(value: Column) -> Column:
    """Replace NaN and infinite values with null. Spark orders NaN above infinity."""
    return when(F.abs(value) < float("inf"), value)


def whole_number(value: Column) -> Column:
    """Truncate a double to a bigint. Return null for NaN and values outside the 64-bit range."""
    return when((value >= -(2.0**63)) & (value < 2.0**63), value.cast("bigint"))


def is_price_jump(close: Column, other_close: Column) -> Column:
    """Check whether two positive closes differ by ``JUMP_FACTOR`` or more; null if either is null."""
    return (close >= other_close * JUMP_FACTOR) | (other_close >= close * JUMP_FACTOR)


def completeness_ratio(expected: Column | str, missing: Column | str) -> Column:
    """Return the fraction of ``expected`` that is not missing, or null if ``expected`` is zero."""
    return try_divide(try_subtract(expected, missing), expected)
