"""Table-agnostic cleaning and profiling transforms."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.functions._util import as_col
from chartlake.functions.parse import parse_decimal

_FLOATING = (T.FloatType, T.DoubleType)


def _is_floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, _FLOATING)


def missing(df: DataFrame, name: str) -> Column:
    """True when the cell is null, or NaN in a floating column."""
    c = as_col(name)
    if _is_floating(df, name):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def drop_incomplete(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Keep rows where none of ``required`` is null (or NaN for doubles).

    Blank strings count as present. Written as explicit ``IS NOT NULL``
    conjuncts rather than ``dropna`` so the null checks reach the Parquet
    scan as pushed filters.
    """
    cond = None
    for name in required:
        part = ~missing(df, name)
        cond = part if cond is None else (cond & part)
    return df.where(cond) if cond is not None else df


def fill_missing(
    df: DataFrame,
    value: float | int | str | Mapping[str, object],
    cols: Sequence[str] | None = None,
) -> DataFrame:
    """Replace null (and NaN in floating columns) by a default.

    ``value`` is one default for ``cols`` (all type-compatible columns when
    None) or a per-column mapping. Unknown column names raise.
    """
    if isinstance(value, Mapping):
        unknown = [c for c in value if c not in df.columns]
        if unknown:
            raise ValueError(f"unknown columns: {unknown}")
        return df.na.fill(dict(value))
    if cols is not None:
        unknown = [c for c in cols if c not in df.columns]
        if unknown:
            raise ValueError(f"unknown columns: {unknown}")
        return df.na.fill(value, list(cols))
    return df.na.fill(value)


def cast_columns(df: DataFrame, cols: Sequence[str], dtype: str = "double") -> DataFrame:
    """Force ``cols`` to ``dtype`` in one projection; unreadable values become null.

    Text columns going to double are read as decimal numbers (see
    ``parse_decimal``); other conversions use ``try_cast``.
    """
    mapping = {}
    for name in cols:
        src = df.schema[name].dataType
        if isinstance(src, T.StringType) and dtype in ("double", "float"):
            mapping[name] = parse_decimal(name).cast(dtype)
        else:
            mapping[name] = as_col(name).try_cast(dtype)
    return df.withColumns(mapping)


def null_mask(df: DataFrame) -> DataFrame:
    """One boolean per cell, under the same column names: true when null.

    NaN is not null. This is a per-row mask, not a count.
    """
    return df.select([as_col(c).isNull().alias(c) for c in df.columns])


def null_counts(df: DataFrame) -> DataFrame:
    """Null and NaN cells per column: ``column_name, nulls, nans``.

    One aggregation pass over the table (partial counts per task), then the
    single result row is turned into one row per column.
    """
    aggs = []
    for i, name in enumerate(df.columns):
        c = as_col(name)
        aggs.append(F.count_if(c.isNull()).alias(f"n{i}"))
        if _is_floating(df, name):
            aggs.append(F.count_if(F.isnan(c)).alias(f"x{i}"))
        else:
            aggs.append(F.lit(0).cast("long").alias(f"x{i}"))
    wide = df.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(name).alias("column_name"),
                F.col(f"n{i}").alias("nulls"),
                F.col(f"x{i}").alias("nans"),
            )
            for i, name in enumerate(df.columns)
        ]
    )
    return wide.select(F.inline(rows))


def _row_hash(df: DataFrame) -> Column:
    parts = []
    for name in df.columns:
        c = as_col(name)
        if _is_floating(df, name):
            # -0.0 groups with 0.0, so it must hash with it too
            c = F.when(c == F.lit(0.0), F.lit(0.0)).otherwise(c)
        parts.append(c)
    return F.xxhash64(*parts)


_HASH_GROUPS = 1 << 22


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring two or more times, with their number of copies.

    All columns form the key; null matches null and NaN matches NaN (Spark
    normalizes floating keys). Two phases, so the whole table is never
    shuffled row by row: first a 64-bit hash per row is counted (8 bytes per
    row cross the network, with partial counts per task); then only rows
    whose hash repeats are grouped exactly on all columns. Repeated hashes are
    folded into at most ``_HASH_GROUPS`` numbers, few enough to send to every task,
    so that other rows stay where they are. A collision only adds a candidate,
    which the exact grouping drops again.
    """
    hashed = df.withColumn("_h", _row_hash(df))
    folded = F.pmod("_h", F.lit(_HASH_GROUPS)).alias("_h")
    repeated = hashed.groupBy("_h").count().where(F.col("count") >= 2).select(folded).distinct()
    candidates = hashed.withColumn("_h", folded).join(F.broadcast(repeated), "_h", "left_semi").drop("_h")
    grouped = candidates.groupBy(*[as_col(c) for c in df.columns]).agg(F.count(F.lit(1)).alias(count_col))
    return grouped.where(F.col(count_col) >= 2)
