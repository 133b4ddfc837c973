"""Text normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions._util import as_col

# Edge characters removed from grouping keys: space, tab and no-break space.
_KEY_EDGE = "^[ \\t\\u00A0]+|[ \\t\\u00A0]+\\z"
# Any Unicode white space at either edge (Java's Unicode-aware \s).
_WHITE_EDGE = "(?U)^\\s+|\\s+\\z"


def normalize_text(col: str | Column) -> Column:
    """Cleaning's normalization: lower case, U+0020 spaces trimmed at both ends.

    Tabs, no-break spaces and inner spaces stay, so ``' ps4 '`` and ``'PS4'``
    merge while ``'ps4\\t'`` stays apart. Idempotent.
    """
    return F.trim(F.lower(as_col(col)))


def key_text(col: str | Column) -> Column:
    """Grouping key for console and genre: lower case, edge spaces, tabs and
    no-break spaces removed. Null stays null."""
    return F.lower(F.regexp_replace(as_col(col), _KEY_EDGE, ""))


def title_key(col: str | Column) -> Column:
    """Grouping key for titles: lower case, any edge white space removed."""
    return F.lower(F.regexp_replace(as_col(col), _WHITE_EDGE, ""))


def strip_white(col: str | Column) -> Column:
    """Remove surrounding white space (Unicode-aware)."""
    return F.regexp_replace(as_col(col), _WHITE_EDGE, "")
