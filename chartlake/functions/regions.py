"""Label of a row's largest or smallest measure among several columns."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from chartlake.functions._util import as_col
from chartlake.schema import REGION_COLUMNS, REGION_LABELS


def _extreme_label(labelled: Mapping[str, str | Column], larger: bool) -> Column:
    items = [(label, as_col(c)) for label, c in labelled.items()]
    if len(items) < 2:
        raise ValueError("need at least two labelled columns")
    expr = None
    for i, (label, c) in enumerate(items[:-1]):
        others = [o for j, (_, o) in enumerate(items) if j != i]
        cond = None
        for o in others:
            part = (c >= o) if larger else (c <= o)
            cond = part if cond is None else (cond & part)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(items[-1][0]))


def argmax_label(labelled: Mapping[str, str | Column]) -> Column:
    """Label of the first column whose value is at least every other one.

    Columns are tried in mapping order except the last, whose label is the
    fallback. A comparison with a null is not satisfied, so any null among
    the inputs yields the last label. Spark orders NaN above every number and
    equal to itself, and the comparisons follow that.
    """
    return _extreme_label(labelled, larger=True)


def argmin_label(labelled: Mapping[str, str | Column]) -> Column:
    """Label of the first column whose value is at most every other one;
    same order, fallback and null rule as ``argmax_label``."""
    return _extreme_label(labelled, larger=False)


def _regions() -> dict[str, str]:
    return dict(zip(REGION_LABELS, REGION_COLUMNS))


def strongest_region() -> Column:
    """'NA', 'JP', 'PAL' or 'Other': the chart row's strongest region."""
    return argmax_label(_regions())


def weakest_region() -> Column:
    """'NA', 'JP', 'PAL' or 'Other': the chart row's weakest region."""
    return argmin_label(_regions())
