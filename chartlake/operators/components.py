"""Connected components of an undirected graph held as an edge DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.session import cut_lineage


def connected_components(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    nodes: DataFrame | None = None,
    max_rounds: int = 200,
) -> DataFrame:
    """Label every node with the smallest node of its component.

    Returns ``node, component``. Nodes are the edge endpoints plus any rows of
    ``nodes`` (one column, ``node``). The labels are found by min-label
    propagation with pointer jumping:

    1. every node takes the smallest label among itself and its neighbours;
    2. every node then takes the label of its label (labels are nodes of the
       same component), which halves chains and makes the number of rounds
       grow roughly with the logarithm of the diameter;

    until a round changes nothing. Each round is a few joins and one grouped
    minimum (with partial aggregation, so a hub node does not load one task);
    the labels are checkpointed to the shared folder after each round so the
    plan stays short and a lost executor only repeats the current round.
    """
    pairs = edges.select(F.col(src).alias("a"), F.col(dst).alias("b")).where(
        F.col("a").isNotNull() & F.col("b").isNotNull() & (F.col("a") != F.col("b"))
    )
    sym = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct()
    vertex = sym.select(F.col("a").alias("node"))
    if nodes is not None:
        vertex = vertex.unionByName(nodes.select(F.col(nodes.columns[0]).alias("node")))
    vertex = vertex.where(F.col("node").isNotNull()).distinct()
    sym = cut_lineage(sym)

    labels = cut_lineage(vertex.select("node", F.col("node").alias("label")))
    for _ in range(max_rounds):
        msgs = sym.join(labels, sym["a"] == labels["node"]).select(
            sym["b"].alias("node"), labels["label"]
        )
        best = labels.unionByName(msgs).groupBy("node").agg(F.min("label").alias("label"))
        hop = best.select(F.col("node").alias("h_node"), F.col("label").alias("h_label"))
        jumped = best.join(hop, best["label"] == hop["h_node"]).select(
            best["node"], hop["h_label"].alias("label")
        )
        old = labels.select(F.col("node").alias("o_node"), F.col("label").alias("o_label"))
        flagged = jumped.join(old, jumped["node"] == old["o_node"]).select(
            "node", "label", (F.col("label") != F.col("o_label")).alias("changed")
        )
        flagged = cut_lineage(flagged)
        changed = flagged.where(F.col("changed")).limit(1).count()
        labels = flagged.select("node", "label")
        if changed == 0:
            return labels.select("node", F.col("label").alias("component"))
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
