"""Latest row per key, and merging batches into a latest-per-key table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.functions._util import as_col


def latest_per_key(df: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """One row per ``key``: the row with the greatest ``order`` values.

    ``order`` columns compare left to right with null below any value; rows
    still tied are ordered by their remaining columns, so the winner is the
    same on every plan. The winner is picked by ``max`` over a struct, an
    aggregate with a partial step before the shuffle: a key holding a large
    share of the rows is reduced per task instead of being sorted in one.
    """
    key = list(key)
    order = list(order)
    rest = [c for c in df.columns if c not in key and c not in order]
    packed = F.struct(*[as_col(c) for c in order + rest]).alias("_w")
    winners = df.groupBy(*[as_col(k) for k in key]).agg(F.max(packed).alias("_w"))
    return winners.select(*[as_col(k) for k in key], "_w.*").select(*df.columns)


def merge_latest(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into a latest-per-key ``target``.

    The merge is a max per key, so it is idempotent (re-merging a batch
    changes nothing) and independent of the order and grouping of batches:
    an older row landing later never replaces a newer one.
    """
    return latest_per_key(target.unionByName(batch.select(*target.columns)), key, order)


def merge_latest_into(target: DataFrame, batch: DataFrame, key: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Upsert ``batch`` into a latest-per-key ``target`` with a join.

    The batch is first reduced to its own winners; then each key takes the
    greater of its target row and its batch winner (``greatest`` over the
    same struct ordering as ``latest_per_key``). Unlike ``merge_latest`` this
    never regroups the target: when the target is stored bucketed by the key,
    only the batch's winners are shuffled to meet it. Same result, equally
    idempotent and independent of batch order.
    """
    key = list(key)
    cols = target.columns
    rest = [c for c in cols if c not in key and c not in order]
    packed = list(order) + rest
    winners = latest_per_key(batch.select(*cols), key, order)
    has_key = None
    for k in key:
        part = as_col(k).isNotNull()
        has_key = part if has_key is None else (has_key & part)
    # Plain equality on non-null keys keeps the target's bucketing usable;
    # rows with a null key (normally none) are merged on their own.
    t = target.where(has_key).select(
        *[as_col(k).alias(f"_tk{i}") for i, k in enumerate(key)], F.struct(*packed).alias("_t")
    )
    b = winners.where(has_key).select(
        *[as_col(k).alias(f"_bk{i}") for i, k in enumerate(key)], F.struct(*packed).alias("_b")
    )
    cond = None
    for i in range(len(key)):
        part = F.col(f"_tk{i}") == F.col(f"_bk{i}")
        cond = part if cond is None else (cond & part)
    joined = t.join(b, cond, "full_outer")
    keys = [F.coalesce(F.col(f"_tk{i}"), F.col(f"_bk{i}")).alias(k) for i, k in enumerate(key)]
    merged = joined.select(*keys, F.greatest("_t", "_b").alias("_w")).select(*key, "_w.*").select(*cols)
    keyless = latest_per_key(target.where(~has_key).unionByName(batch.select(*cols).where(~has_key)), key, order)
    return merged.unionByName(keyless)
