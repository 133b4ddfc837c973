"""Parsing of landed text into numbers and dates, null on bad input.

Every parser returns null instead of raising, whatever the session's ANSI
setting, by guarding a ``try_*`` conversion with a pattern check. The
patterns pin the accepted spellings so that Java's more permissive parsers
(``'1.5d'``, ``'0x1p3'``, ``'Infinity'``) never leak through.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions._util import as_col
from chartlake.functions.text import strip_white

# A plain decimal number with an optional sign and exponent: 1, -2.5, .5, 3., 1e-3.
DECIMAL_PATTERN = "^[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?$"
# An integer with an optional sign.
INTEGER_PATTERN = "^[+-]?[0-9]+$"
# Strict ISO day: four-digit year, two-digit month and day.
ISO_DAY_PATTERN = "^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
# Lenient date: yyyy, yyyy-m or yyyy-m-d, optionally followed by ' ' or 'T' and anything.
LENIENT_DATE_PATTERN = "(?s)^[0-9]{4}(?:-[0-9]{1,2}(?:-[0-9]{1,2}(?:[ T].*)?)?)?$"


def is_decimal(col: str | Column) -> Column:
    """True when the text, white space trimmed, is a decimal number."""
    return strip_white(as_col(col)).rlike(DECIMAL_PATTERN)


def parse_decimal(col: str | Column) -> Column:
    """Text to double: surrounding white space trimmed, decimal or exponent
    notation; anything else ('N/A', '-', '1,2', '0.5M', 'TBA') is null."""
    text = strip_white(as_col(col))
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def cast_measure(col: str | Column) -> Column:
    """Force a measure to double whatever its stored type."""
    c = as_col(col)
    return parse_decimal(c.cast("string"))


def is_iso_day(col: str | Column) -> Column:
    """True when the text is exactly yyyy-MM-dd and names a real date."""
    return parse_date_strict(col).isNotNull()


def parse_date_strict(col: str | Column, fmt: str = "yyyy-MM-dd") -> Column:
    """Parse a date by a strict pattern; null on any other spelling.

    With the default pattern, '2011-3-7', '2011', '07/03/2011', '2011-02-30'
    and text with spaces give null.
    """
    c = as_col(col)
    parsed = F.try_to_date(c, fmt)
    if fmt == "yyyy-MM-dd":
        return F.when(c.rlike(ISO_DAY_PATTERN), parsed)
    return parsed


def parse_date_lenient(col: str | Column) -> Column:
    """Lenient date cast: 'yyyy', 'yyyy-m', 'yyyy-m-d' (plus ' ...' or 'T...')
    naming a real date; null otherwise."""
    text = strip_white(as_col(col))
    return F.when(text.rlike(LENIENT_DATE_PATTERN), text.try_cast("date"))


def year_of(col: str | Column) -> Column:
    """Calendar year of a date column."""
    return F.year(as_col(col))


def lenient_year(col: str | Column) -> Column:
    """Calendar year of date text read leniently (see ``parse_date_lenient``)."""
    return F.year(parse_date_lenient(col))


def is_int32(col: str | Column) -> Column:
    text = strip_white(as_col(col))
    return text.rlike(INTEGER_PATTERN) & text.try_cast("int").isNotNull()


def is_int64(col: str | Column) -> Column:
    text = strip_white(as_col(col))
    return text.rlike(INTEGER_PATTERN) & text.try_cast("long").isNotNull()
