"""Ordering, top-k and aggregation helpers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartlake.functions.sums import exact_sum


def _order(by: str | Column, ties: Sequence[str | Column]) -> list[Column]:
    return [F.desc_nulls_last(by) if isinstance(by, str) else by] + [
        F.asc_nulls_last(t) if isinstance(t, str) else t for t in ties
    ]


def top_k(
    df: DataFrame,
    by: str,
    k: int,
    keep: Sequence[str] | None = None,
    ties: Sequence[str | Column] = (),
) -> DataFrame:
    """The ``k`` rows with the largest ``by`` (nulls last), ties broken by ``ties``.

    Planned as ``TakeOrderedAndProject``: each task keeps its own best k and
    only those reach the final merge, so no full sort or shuffle of the table.
    """
    out = df.orderBy(*_order(by, ties)).limit(k)
    return out.select(*keep) if keep else out


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    by: str,
    k: int,
    rank_col: str = "rank",
    ties: Sequence[str | Column] = (),
) -> DataFrame:
    """The ``k`` best rows of each group with their rank 1..k.

    ``row_number() <= k`` lets Spark insert a partial group limit before the
    shuffle, so a hot group sends at most k rows per task, not all its rows.
    """
    w = Window.partitionBy(*group).orderBy(*_order(by, ties))
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)


def preview(df: DataFrame, n: int = 5, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """Any ``n`` rows; the first ``n`` in ``order_by`` order when given."""
    if order_by:
        return df.orderBy(*order_by).limit(n)
    return df.limit(n)


def sum_by(df: DataFrame, keys: Sequence[str | Column], measure: str, alias: str | None = None) -> DataFrame:
    """Exact grouped sum of ``measure``, named after it; null keys form a group."""
    return df.groupBy(*keys).agg(exact_sum(measure).alias(alias or measure))


def count_by(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Row count per key combination in column ``count``."""
    return df.groupBy(*keys).count()


def rank_rows(df: DataFrame, by: str, rank_col: str = "rank", ties: Sequence[str | Column] = ()) -> DataFrame:
    """Number the rows of an already small result (e.g. a top-k) 1..n."""
    w = Window.orderBy(*_order(by, ties))
    return df.withColumn(rank_col, F.row_number().over(w))
