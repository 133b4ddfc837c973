"""Exact duplicates of texts, found by content hash and confirmed by their bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, stored

#: A group that holds more than this share of all rows is joined by broadcast; there are fewer than 1 / share of them.
LARGE_GROUP_SHARE = 1 / 2000


def folded_text(column: str):
    """The text with A-Z in lower case and everything else as it is; null counts as empty."""
    return F.translate(F.coalesce(F.col(column), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], size: str, n_rows: int) -> DataFrame:
    """Inner join of ``rows`` with the one row of their group, whatever the groups' sizes.

    Rows of a group beyond ``LARGE_GROUP_SHARE`` of all rows stay where they are
    and meet the few large groups by broadcast. The others are shuffled by key,
    so no task gets more than that share of the rows from one group.
    """
    large = groups.where(F.col(size) > n_rows * LARGE_GROUP_SHARE)
    small = groups.where(F.col(size) <= n_rows * LARGE_GROUP_SHARE)
    if len(keys) == 1:
        known = [row[0] for row in large.select(*keys).collect()]
        if not known:
            return rows.join(groups, keys)
        among = F.col(keys[0]).isin(known)
        return rows.where(among).join(F.broadcast(large), keys).unionByName(rows.where(~among).join(small, keys))
    here = rows.join(F.broadcast(large), keys)
    moved = rows.join(F.broadcast(large.select(*keys)), keys, "left_anti").join(small, keys)
    return here.unionByName(moved)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", keep: str = "largest") -> DataFrame:
    """Say for every row which row of its equal texts stays.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256``. Texts are equal
    when identical after lower-casing A-Z. The row with the ``largest`` (or
    ``smallest``) id stays.

    Rows are grouped by a 128-bit hash of the text and, within it, by the text's
    bytes, so texts that share a hash but differ never meet. Copies are counted
    before the shuffle, which moves each distinct text once from each task. The
    text's SHA-256 then leads each row back to its group.

    Null and empty texts are equal to each other. A null id loses to any other;
    a group of null ids only keeps all of them, with a null ``keep_id``. Rows
    repeated with their id are counted one by one and stay together.
    """
    text = folded_text(text_column)
    rows = docs.select(F.col(id_column).alias("doc_id"), text.alias("text"))
    hashed = rows.select("doc_id", "text", F.md5("text").alias("hash"))
    best = {"largest": F.max, "smallest": F.min}[keep]
    groups = stored(
        hashed.groupBy("hash", "text").agg(best("doc_id").alias("keep_id"), F.count("*").alias("group_size"))
        .select("hash", F.sha2("text", 256).alias("text_sha256"), "keep_id", "group_size"),
        "text-groups",
    )
    keys = stored(hashed.select("doc_id", "hash", F.sha2("text", 256).alias("text_sha256")), "text-keys")
    n_rows = groups.agg(F.coalesce(F.sum("group_size"), F.lit(0))).first()[0]
    return join_groups(keys, groups, ["hash", "text_sha256"], "group_size", n_rows).select(
        "doc_id", "keep_id", "group_size", F.expr("doc_id <=> keep_id").alias("kept"), "text_sha256"
    )


def exact_duplicates_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact duplicates among the documents; of equal texts the row with the largest id stays."""
    return exact_duplicates(documents(spark, tables_dir))


EXACT_DUPLICATES_SQL = """
WITH folded AS (
    SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
)
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id IS NOT DISTINCT FROM max(doc_id) OVER same AS kept,
       sha256(text) AS text_sha256
FROM folded
WINDOW same AS (PARTITION BY text)
"""
