"""Near duplicates: documents that share most of their word windows, grouped."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.exact_duplicates import join_groups
from chartlake.llm.probminhash import describe
from chartlake.llm.tables import documents, in_parts, map_batches, stored, working_tables
from chartlake.operators.components import connected_components

WINDOW_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_ROWS = 20, 5
#: Random numbers that order a bucket's members anew for each of its pivots.
PIVOT_ORDERS = [int(n) for n in np.random.default_rng(11).integers(-(1 << 63), (1 << 63) - 1, 6)]
#: Sizes of texts count as one class while they differ by less than this factor.
CLASS_RATIO = 1.05


def _described(docs: DataFrame, id_column: str, text_column: str, words: int) -> DataFrame:
    """Each row's id with ``node`` (a hash of its words), distinct word windows and band keys."""
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = describe(batch.column(1), words, BANDS, BAND_ROWS)
        nodes = np.frombuffer(b"".join(digest[:8] for digest in found.digests), np.int64)
        sizes = np.r_[0, np.cumsum([len(w) for w in found.windows], dtype=np.int64)].astype(np.int32)
        flat = np.concatenate([np.zeros(0, np.int32), *found.windows])
        keys = pa.FixedSizeListArray.from_arrays(pa.array(found.keys.view(np.int64).reshape(-1)), BANDS).cast(pa.list_(pa.int64()))
        columns = [batch.column(0), pa.array(nodes), pa.ListArray.from_arrays(pa.array(sizes), pa.array(flat)), keys]
        return pa.record_batch(columns, ["doc_id", "node", "windows", "keys"])

    return map_batches(rows, in_parts(over), f"doc_id {dict(rows.dtypes)['doc_id']}, node long, windows array<int>, keys array<long>")


def _alike(pairs: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Those of the pairs ``a, b`` whose windows have at least this Jaccard similarity."""
    wanted = pairs.select(F.col("a").alias("node")).union(pairs.select("b")).distinct()
    windows = stored(texts.select("node", "windows").join(wanted, "node", "left_semi"), "windows")
    side = lambda name: windows.select(F.col("node").alias(name), F.col("windows").alias(f"windows_{name}"))
    near = lambda x, y: x >= similarity * y
    size_a, size_b = F.size("windows_a"), F.size("windows_b")
    shared = F.size(F.array_intersect("windows_a", "windows_b"))
    return (
        pairs.join(side("a"), "a").join(side("b"), "b")
        .where(near(size_a, size_b) & near(size_b, size_a))
        .where(near(shared, size_a + size_b - shared)).select("a", "b")
    )


def _ordered(a: str, b: str) -> list:
    return [F.least(a, b).alias("a"), F.greatest(a, b).alias("b")]


def bucket_members(rows: DataFrame) -> DataFrame:
    """Every text's buckets that hold others too: ``node, key, n, pivots``.

    Texts that agree in a band of registers share a bucket of ``n`` texts. Its
    pivots are the members that come first in each of ``PIVOT_ORDERS``.
    """
    keyed = stored(rows.where(F.size("windows") > 0).select("node", "keys").dropDuplicates(["node"]), "keys")
    members = keyed.select("node", F.explode("keys").alias("key"))
    pivots = [F.min(F.col("node").bitwiseXOR(F.lit(order))).bitwiseXOR(F.lit(order)) for order in PIVOT_ORDERS]
    buckets = stored(
        members.groupBy("key").agg(F.count("*").alias("n"), *(p.alias(f"p{i}") for i, p in enumerate(pivots))).where("n > 1")
        .select("key", "n", F.array_distinct(F.array(*(f"p{i}" for i in range(len(pivots))))).alias("pivots")),
        "buckets",
    )
    return stored(join_groups(members, buckets, ["key"], "n", members.count()), "members")


def pivot_links(members: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Links between texts and their buckets' pivots: a fixed number of comparisons for each member of a bucket."""
    pairs = members.select("node", F.explode("pivots").alias("pivot")).where("node != pivot").select(*_ordered("node", "pivot"))
    return _alike(stored(pairs.distinct(), "pairs"), texts, similarity)


def _divided(members: DataFrame, labels: DataFrame) -> DataFrame:
    """Texts of buckets that still hold several groups: ``node, component, apart``.

    ``apart`` marks those outside the largest group of some bucket, so any two
    texts of one bucket and different groups have at least one of them.
    """
    inside = stored(
        members.where(F.col("n") > F.size("pivots") + 1).select("node", "key").join(labels, "node", "left")
        .select("node", "key", F.coalesce("component", "node").alias("component")),
        "inside",
    )
    shares = inside.groupBy("key", "component").agg(F.count("*").alias("n"))
    buckets = stored(
        shares.groupBy("key").agg(F.sum("n").alias("n"), F.max_by("component", F.struct("n", "component")).alias("main"), F.count("*").alias("groups"))
        .where("groups > 1").select("key", "n", "main"),
        "divided",
    )
    return (
        join_groups(inside, buckets, ["key"], "n", inside.count())
        .groupBy("node", "component").agg(F.max(F.col("component") != F.col("main")).alias("apart"))
    )


def remaining_links(members: DataFrame, texts: DataFrame, labels: DataFrame, similarity: float) -> DataFrame:
    """Links between texts that share a bucket and that the pivots left in different groups.

    An exact similarity join. Each text's windows are ordered from rare to
    common. Two texts alike enough share one near the start of both, and the
    closer their sizes, the nearer. So the longer text looks up a prefix for each
    class of sizes that the shorter may have, and common windows are rarely met.
    """
    open_texts = stored(texts.select("node", "windows").join(_divided(members, labels), "node"), "open-texts")
    spread = open_texts.select("node", F.explode("windows").alias("window"))
    counts = stored(spread.groupBy("window").agg(F.count("*").alias("n")), "window-counts")
    n_windows = counts.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    ranked = (
        join_groups(spread, counts, ["window"], "n", n_windows)
        .groupBy("node").agg(F.sort_array(F.collect_list(F.struct("n", "window"))).getField("window").alias("ranked"))
        .join(open_texts.select("node", "component", "apart"), "node").withColumn("size", F.size("ranked"))
    )
    ranked = stored(ranked, "ranked")

    # Texts of sizes x and y are alike if they share at least this part of x + y; the last term absorbs rounding.
    least_shared = lambda total: F.ceil(total * (similarity / (1 + similarity)) - 1e-6)
    size_class = lambda size: F.floor(F.log(size) / np.log(CLASS_RATIO)).cast("int")

    def prefix(rows: DataFrame, shared, name: str) -> DataFrame:
        start = F.slice("ranked", 1, (F.col("size") - shared + 1).cast("int"))
        columns = [F.col(c).alias(f"{c}_{name}") for c in ("node", "component", "apart", "size")]
        return rows.select("class", *columns, F.posexplode(start).alias(f"at_{name}", "window"))

    shortest = F.ceil(F.col("size") * similarity - 1e-6)
    classes = ranked.withColumn("class", F.explode(F.sequence(size_class(shortest), size_class(F.col("size")))))
    other = F.greatest(shortest, F.floor(F.pow(F.lit(CLASS_RATIO), F.col("class"))))
    long = prefix(classes, least_shared(F.col("size") + other), "a")
    short = prefix(ranked.withColumn("class", size_class(F.col("size"))), least_shared(2 * F.col("size")), "b")
    possible = (
        (F.col("component_a") != F.col("component_b")) & (F.col("size_a") >= F.col("size_b"))
        & (F.least(F.expr("size_a - at_a"), F.expr("size_b - at_b")) >= least_shared(F.col("size_a") + F.col("size_b")))
    )
    met = long.where("apart_a").join(short, ["class", "window"]).where(possible).unionByName(
        long.where("not apart_a").join(short.where("apart_b"), ["class", "window"]).where(possible)
    )
    return _alike(stored(met.select(*_ordered("node_a", "node_b")).distinct(), "remaining-pairs"), texts, similarity)


def _between(links: DataFrame, labels: DataFrame) -> DataFrame:
    """Links between texts as links ``a, b`` between their groups."""
    for end in ("a", "b"):
        group = labels.select(F.col("node").alias(end), "component")
        links = links.join(group, end, "left").withColumn(end, F.coalesce("component", end)).drop("component")
    return links.distinct()


def _merged(parts: DataFrame, links: DataFrame) -> DataFrame:
    """Each part's ``group_id`` and ``group_size`` once the links between parts are followed."""
    whole = connected_components(links, "a", "b").select(F.col("node").alias("component"), F.col("component").alias("whole"))
    parts = parts.join(whole, "component", "left").withColumn("whole", F.coalesce("whole", "component"))
    groups = stored(
        parts.groupBy("whole").agg(F.min("first_id").alias("group_id"), F.sum("copies").alias("group_size"), F.count("*").alias("n_parts")), "wholes",
    )
    return join_groups(parts.select("component", "n_nodes", "whole"), groups, ["whole"], "n_parts", parts.count()).select(
        "component", "n_nodes", "group_id", "group_size"
    )


def near_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
    words: int = WINDOW_WORDS, similarity: float = SIMILARITY,
) -> DataFrame:
    """Group documents that are linked by near-equal texts.

    Returns ``doc_id, group_id, group_size, kept`` for every row. Two texts are
    linked when the sets of their windows of ``words`` words have a Jaccard
    similarity of at least ``similarity``; groups are what links connect. The
    smallest id of a group is its ``group_id`` and stays.

    Texts with the same words are one node from the start, so copies never meet
    as pairs. Candidates come from ProbMinHash signatures in 20 bands of 5
    registers: a pair at similarity 0.8 shares a bucket with probability 0.9996.
    Members of a bucket are compared with its pivots first. Where that leaves
    several groups in a bucket, an exact join finds the links between them.

    A text of fewer than ``words`` words is one window. Null, empty and wordless
    texts have the same (no) words and form one group. A null id is never a
    ``group_id`` unless its group has no other; rows that repeat an id have the
    same answer.
    """
    rows = stored(_described(docs, id_column, text_column, words), "described")
    with working_tables(docs.sparkSession):
        answers = stored(_answers(rows, similarity), "answers", keep=True)
        n_rows = rows.count()
    return join_groups(rows.select("doc_id", "node"), answers, ["node"], "copies", n_rows).select(
        "doc_id", "group_id", "group_size", F.expr("doc_id <=> group_id").alias("kept")
    )


def _answers(rows: DataFrame, similarity: float) -> DataFrame:
    """The group of every node: ``node, copies, group_id, group_size``."""
    nodes = stored(rows.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("copies")), "nodes")
    members = bucket_members(rows)
    # Only texts that share a bucket are ever compared.
    met = members.select("node").distinct()
    texts = stored(rows.select("node", "windows").join(met, "node", "left_semi").dropDuplicates(["node"]), "texts")
    links = stored(pivot_links(members, texts, similarity), "links")
    labels = connected_components(links, "a", "b")
    more = stored(remaining_links(members, texts, labels, similarity), "more-links")
    nodes = stored(
        nodes.join(labels, "node", "left").select("node", "first_id", "copies", F.coalesce("component", "node").alias("component")), "labelled",
    )
    parts = nodes.groupBy("component").agg(F.min("first_id").alias("first_id"), F.sum("copies").alias("copies"), F.count("*").alias("n_nodes"))
    groups = stored(_merged(stored(parts, "parts"), _between(more, labels)), "groups")
    grouped = join_groups(nodes.select("node", "copies", "component"), groups, ["component"], "n_nodes", nodes.count())
    return grouped.select("node", "copies", "group_id", "group_size")


def near_duplicates_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near-equal documents, by five-word windows and a similarity of 0.8."""
    return near_duplicates(documents(spark, tables_dir))
