"""Order-independent sums of decimal measures.

Summing doubles gives low bits that depend on the order rows meet in a
partial aggregate, so the same query can differ between runs and cluster
sizes. Sales and amounts carry few decimals; scaling each value to an integer
number of millionths, summing these as decimals and scaling back gives the
exact decimal total, identical on every plan. Values that are no such number,
being too large or too fine, are added as the doubles they are.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions._util import as_col

# Decimal places kept by exact sums: one millionth of a million copies is one copy.
SUM_SCALE = 6


def scaled(col: str | Column, scale: int = SUM_SCALE) -> Column:
    """The value as a whole number of 10^-scale units (null for null/NaN)."""
    c = as_col(col)
    return F.when(~F.isnan(c), F.round(c * F.lit(10.0**scale)).try_cast("long"))


def exact_sum(col: str | Column, scale: int = SUM_SCALE) -> Column:
    """Sum of a double column, exact for values of up to ``scale`` decimals; null when no value.

    NaN values are skipped like nulls; callers that must treat NaN as zero
    fill it first. Values beyond 2**53 units, or with more decimals, still
    count in full, but only as exactly as doubles add up.
    """
    c = as_col(col)
    units = F.round(c * F.lit(10.0**scale))
    whole = (F.abs(units) < F.lit(2.0**53)) & (F.abs(units / F.lit(10.0**scale) - c) <= F.abs(c) * F.lit(1e-12))
    exact = F.sum(F.when(~F.isnan(c) & whole, units.try_cast("decimal(16,0)"))).cast("double") / F.lit(10.0**scale)
    rest = F.sum(F.when(~F.isnan(c) & ~whole, c))
    return F.coalesce(exact + rest, exact, rest)
