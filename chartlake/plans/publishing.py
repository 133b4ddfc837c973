"""Publishing uploads: allowed CSV files appear whole, under safe names, in the folder that readers use."""

from __future__ import annotations

import re
import unicodedata
import uuid
from collections.abc import Iterator
from dataclasses import dataclass

import pandas as pd
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.session import scratch_path, share_package
from chartlake.sources.landing import _decoded_file_name, screen_uploads


def safe_name(name: str) -> str:
    """A file name of ASCII letters, digits, ``_``, ``.`` and ``-``.

    Letters lose their accents, white space becomes ``_``, everything else is
    dropped, and so are ``.`` and ``_`` at either end.
    """
    plain = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    return re.sub(r"[^A-Za-z0-9_.-]", "", re.sub(r"\s+", "_", plain)).strip("._")


def _safe_names(names: pd.Series) -> pd.Series:
    return names.map(safe_name)


@dataclass
class Publication:
    """``published``: ``file_name, file_id, size_bytes, content`` read back from the folder.
    ``refused``: ``file_id, file_name, reason`` of every other upload."""

    published: DataFrame
    refused: DataFrame


def _opened(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that holds ``folder``, which is created if missing, and its path there."""
    store, root = fs.FileSystem.from_uri(re.sub("^file:/+", "/", folder))
    store.create_dir(root, recursive=True)
    return store, root


def _write_whole(folder: str):
    """Writes each row's content beside its final place and then renames it, from the task that holds the row."""

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = _opened(folder)
        for batch in batches:
            for name, content in zip(batch.column("safe").to_pylist(), batch.column("content")):
                # Readers skip names that begin with a dot.
                draft = f"{root}/.{uuid.uuid4().hex}.temp"
                with store.open_output_stream(draft, compression=None) as out:
                    out.write(content.as_py().encode())
                store.move(draft, f"{root}/{name}")
            yield batch.select(["safe", "file_id", "size_bytes"])

    return write


def publish_uploads(files: DataFrame, folder: str) -> Publication:
    """Write the allowed uploads into ``folder`` and say what became of the others.

    ``files`` has ``file_id, path, landed_at, size_bytes, content``. An upload is
    allowed if the last extension of its name is csv, in any case. It is
    published under its ``safe_name``; where several share one, the latest
    landing stays, then the greatest ``file_id``. The others are reported as
    replaced, refused ones with the reason. Contents stay as they are, empty
    files included.

    Tasks write the files themselves, into a folder that they all reach, and each
    file gets its name only once it is complete. A repeated task or run writes
    the same files again. The choice between uploads moves names only; contents
    go from the task that reads them to their file.
    """
    spark = files.sparkSession
    share_package(spark)
    safe = F.pandas_udf(_safe_names, "string")
    named = screen_uploads(files.select("file_id", "path", "landed_at")).withColumn("safe", F.when(F.col("accepted"), safe("file_name")))
    latest = named.where("accepted").groupBy("safe").agg(F.max(F.struct("landed_at", "file_id")).alias("kept"))
    winners = latest.select("safe", F.col("kept.file_id").alias("file_id"))

    _opened(folder)
    done = scratch_path(spark, "published")
    chosen = files.select("file_id", "size_bytes", "content").join(winners, "file_id").select("safe", "file_id", "size_bytes", "content")
    chosen.mapInArrow(_write_whole(folder), "safe string, file_id long, size_bytes long").write.parquet(done)
    published = spark.read.parquet(done)

    texts = spark.read.format("text").option("wholetext", True).load(folder).select(_decoded_file_name().alias("safe"), F.col("value").alias("content"))
    others = named.join(published.select("file_id"), "file_id", "left_anti")
    return Publication(
        # An empty file has no text to read.
        published.join(texts, "safe", "left").select(F.col("safe").alias("file_name"), "file_id", "size_bytes", F.coalesce("content", F.lit("")).alias("content")),
        others.select("file_id", "file_name", F.coalesce("reason", F.lit("replaced by a later upload")).alias("reason")),
    )


def upload_publish_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the upload table's files in a folder of this run and read them back."""
    files = spark.read.parquet(f"{tables_dir}/upload_files.parquet")
    return publish_uploads(files, scratch_path(spark, "readable")).published
