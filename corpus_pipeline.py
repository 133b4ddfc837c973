"""From raw documents to packed training sequences, stage by stage.

Each stage takes what the one before kept. All but the last return documents
with the columns they came with. Where duplicates are removed, exactly one row
of each group stays, also if rows repeat an id or have none.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.exact_duplicates import exact_duplicates
from chartlake.llm.near_duplicates import near_duplicates
from chartlake.llm.packing import packed
from chartlake.llm.passage_quality import good_documents, trained_on
from chartlake.llm.private_spans import redact
from chartlake.llm.tables import documents, labels, stored


def _one_of_each(docs: DataFrame, duplicates: Callable[..., DataFrame], rank: Column) -> DataFrame:
    """Keep the one row of each group that ``duplicates`` chooses by ``rank``, then by id.

    Ids may repeat or be null, so rows are told apart by their place: the file
    that holds them and their number in it. Rows that no file holds are stored first.
    """
    try:
        docs.select("_metadata.row_index")
    except AnalysisException:
        docs = stored(docs, "documents")
    place = F.struct(F.xxhash64("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    rows = docs.select(F.struct(*docs.columns).alias("doc"), place.alias("place"))
    key = F.struct(rank.alias("rank"), F.col("doc_id").alias("id"), place.alias("place"))
    judged = duplicates(docs.select(key.alias("key"), "text"), id_column="key")
    dropped = judged.where("not kept").select(F.col("doc_id.place").alias("place"))
    return rows.join(dropped, "place", "left_anti").select("doc.*")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return good_documents(docs, trained_on(docs, labels(spark, sf_dir)))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of equal texts, the one with the largest id."""
    return _one_of_each(docs, exact_duplicates, F.col("doc_id").isNotNull())


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near-equal texts, the one with the smallest id."""
    return _one_of_each(docs, near_duplicates, F.col("doc_id").isNull())


def without_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind, and count the characters anew where there is a count."""
    redacted = redact(docs)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all tokens into training sequences."""
    return packed(docs)


STAGES = [
    ("quality classifier", good_quality),
    ("exact duplicates", without_copies),
    ("near duplicates", without_near_copies),
    ("personal data", without_personal_data),
    ("packing", sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, each on the stored result of the one before."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
