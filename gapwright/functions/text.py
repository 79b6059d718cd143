"""Clean scraped text and normalize ticker symbols."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    substring,
    translate,
    when,
)

# The characters that have the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\v\f\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)
_LOWERCASE_LETTERS = "abcdefghijklmnopqrstuvwxyz"


def strip_whitespace(text: Column | str) -> Column:
    """Trim all Unicode whitespace from both ends; ``trim`` alone removes only spaces."""
    return btrim(text, lit(WHITE_SPACE))


def blank_to_null(text: Column | str) -> Column:
    return nullif(text, lit(""))


def drop_first_dot(text: Column | str) -> Column:
    """Remove the first dot: ``A.B.C`` becomes ``AB.C``."""
    return regexp_replace(text, r"^([^.]*)\.", "$1")


def normal_ticker(text: Column) -> Column:
    """Normalize a ticker for use as a join key: trim it and remove the share-class dot.

    This runs on every bar, so a fast path skips the trim and regex for already normalized tickers.
    """
    is_normalized = (
        _starts_with_regular_char(text)
        & _starts_with_regular_char(substring(text, -1, 1))
        & ~text.contains(".")
    )
    return when(is_normalized, text).otherwise(drop_first_dot(strip_whitespace(text)))


def names_ticker(text: Column) -> Column:
    """Check whether ``text`` is non-empty after ticker normalization."""
    return _starts_with_regular_char(text) | ~strip_whitespace(text).isin("", ".")


def _starts_with_regular_char(text: Column) -> Column:
    """Return true only if the first character is neither whitespace nor a dot."""
    return text.between("A", "z")


def ticker_stem(text: Column | str) -> Column:
    """Map ticker variants to one key: ``abc.d``, ``ABC-D`` and ``ABC D`` all become ``ABCD``."""
    return translate(
        text, f"{_LOWERCASE_LETTERS}.-{WHITE_SPACE}", _LOWERCASE_LETTERS.upper()
    )


def snake_case(text: Column | str) -> Column:
    """``GICS Sub-Industry No.`` becomes ``gics_sub_industry_no``."""
    return translate(lower(text), " -.", "__")


def first_year(text: Column | str) -> Column:
    """Extract the first number with exactly four digits, or null: ``2013 (1888)`` returns 2013."""
    return regexp_extract(text, r"(?<![0-9])[0-9]{4}(?![0-9])", 0).try_cast("int")
