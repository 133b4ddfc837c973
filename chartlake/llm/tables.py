"""Small helpers that the document operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.session import discard, scratch_path, share_package


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/documents.parquet")


def labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/labels.parquet")


_working: list[list[str]] = []


def stored(df: DataFrame, purpose: str, keep: bool = False) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and return it as read back.

    Later steps then read the written columns they need; a lost executor costs
    a task's share of them, not a new run of everything before. Inside
    ``working_tables`` the table is deleted at the end, unless it is to ``keep``.
    """
    path = scratch_path(df.sparkSession, purpose)
    df.write.parquet(path)
    if _working and not keep:
        _working[-1].append(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def working_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that are ``stored`` inside once the block ends, as nothing may read them any more."""
    _working.append([])
    try:
        yield
    finally:
        for path in _working.pop():
            discard(spark, path)


def map_batches(df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch | Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to every Arrow batch of ``df``; it returns a batch or an iterator of batches."""

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = function(batch)
            if isinstance(out, pa.RecordBatch):
                yield out
            else:
                yield from out

    return map_tasks(df, over, schema)


def in_parts(function: Callable[[pa.RecordBatch], pa.RecordBatch], part_bytes: int = 4 << 20) -> Callable[[pa.RecordBatch], Iterator[pa.RecordBatch]]:
    """Apply ``function`` to a few megabytes of a batch at a time, where it returns about as much as it gets.

    Python and the JVM then never hold a second whole batch of texts beside the first.
    """

    def over(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        rows = max(1, batch.num_rows * part_bytes // max(1, batch.nbytes))
        for first in range(0, batch.num_rows, rows):
            yield function(batch.slice(first, rows))

    return over


def map_tasks(df: DataFrame, function: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str) -> DataFrame:
    """Apply ``function`` to each task's run of Arrow batches."""
    share_package(df.sparkSession)
    return df.mapInArrow(function, schema)


def fold_of(column: str, folds: int):
    """The fold of a document: crc32 of its id as text, modulo ``folds``."""
    return F.crc32(F.coalesce(F.col(column).cast("string"), F.lit(""))) % folds


def labelled_sample(
    docs: DataFrame, marks: DataFrame, label: str, trainable, per_class: int, longest: int,
    id_column: str = "doc_id", text_column: str = "text",
) -> tuple[list[str], list[int]]:
    """Texts and 0/1 labels to train on: at most ``per_class`` documents of each label.

    Only documents that satisfy ``trainable`` (a column over the id) and have at
    most ``longest`` characters take part, which bounds what the driver receives.
    The choice follows a hash of the id, so it is the same on every run. Of
    several labels for one id the largest counts; null ids and labels are left out.
    """
    marks = (
        marks.select(F.col(id_column).alias("id"), F.col(label).cast("int").alias("y"))
        .where("id is not null and y in (0, 1)").groupBy("id").agg(F.max("y").alias("y"))
        .where(trainable("id")).withColumn("h", F.xxhash64("id"))
    )
    chosen = None
    for y in (0, 1):
        part = marks.where(F.col("y") == y).orderBy("h", "id").limit(per_class)
        chosen = part if chosen is None else chosen.unionByName(part)
    rows = (
        docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
        .where(F.col("text").isNotNull() & (F.length("text") <= longest))
        .join(F.broadcast(chosen), "id").orderBy("h", "id", "text").select("text", "y").toArrow()
    )
    return rows["text"].to_pylist(), rows["y"].to_pylist()
