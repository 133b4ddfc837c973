from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_col(col: str | Column) -> Column:
    """Accept a column name or a Column; names are backtick-quoted so dotted
    headers resolve as one column."""
    if isinstance(col, Column):
        return col
    return F.col("`" + col.replace("`", "``") + "`")
