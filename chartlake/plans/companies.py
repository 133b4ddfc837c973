"""Groups of companies linked by publishing or developing the same releases."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.components import connected_components
from chartlake.plans.analyses import chart_rows

# Placeholder publisher/developer name that links nothing.
PLACEHOLDER = "Unknown"


def _name(col: str):
    c = F.col(col)
    return F.when(c.isNotNull() & (c != F.lit(PLACEHOLDER)), c)


def company_components(raw: DataFrame) -> DataFrame:
    """``company, component``: every publisher or developer name (placeholder
    and null left out), labelled with the smallest name connected to it.

    Each row with both names links them; one edge per distinct pair, never
    all pairs within a group.
    """
    pairs = raw.select(_name("publisher").alias("src"), _name("developer").alias("dst"))
    edges = pairs.where(F.col("src").isNotNull() & F.col("dst").isNotNull()).distinct()
    nodes = (
        pairs.select(F.col("src").alias("node"))
        .unionByName(pairs.select(F.col("dst").alias("node")))
        .where(F.col("node").isNotNull())
        .distinct()
    )
    labels = connected_components(edges, nodes=nodes)
    return labels.select(F.col("node").alias("company"), "component")


def publisher_developer_components_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return company_components(chart_rows(spark, tables_dir))
