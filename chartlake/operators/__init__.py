"""Table-agnostic DataFrame transforms."""

from chartlake.operators.cleaning import (
    cast_columns,
    drop_incomplete,
    duplicate_rows,
    fill_missing,
    missing,
    null_counts,
    null_mask,
)
from chartlake.operators.components import connected_components
from chartlake.operators.ranking import count_by, preview, rank_rows, sum_by, top_k, top_k_per_group
from chartlake.operators.snapshot import latest_per_key, merge_latest

__all__ = [
    "cast_columns",
    "connected_components",
    "count_by",
    "drop_incomplete",
    "duplicate_rows",
    "fill_missing",
    "latest_per_key",
    "merge_latest",
    "missing",
    "null_counts",
    "null_mask",
    "preview",
    "rank_rows",
    "sum_by",
    "top_k",
    "top_k_per_group",
]
