"""Append each newly landed chart CSV file to a Parquet target exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.schema import CHART_FIELDS
from chartlake.session import few_listing_tasks, in_few_tasks
from chartlake.sources.landing import ACCEPTED_GLOB, file_name_of, records_of_text
from chartlake.streaming.chart_stream import read_output

# How long file names are remembered: a rewrite under a name seen within this
# age is ignored. Spark forgets older names, so it must cover the folder's life.
REMEMBER_NAMES_FOR = "36500d"


def landed_file_stream(
    spark: SparkSession,
    folder: str,
    max_files_per_trigger: int | None = None,
    remember_for: str = REMEMBER_NAMES_FOR,
) -> DataFrame:
    """Streaming rows ``source_file, content``: one per newly landed accepted file.

    Spark's file source lists the folder each trigger and takes every file
    name once; in-flight ``.temp`` names fail the accepted-name glob until
    they are renamed, and a later rewrite under a seen name is ignored.
    """
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("pathGlobFilter", ACCEPTED_GLOB)
        .option("maxFileAge", remember_for)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    raw = reader.load(folder)
    seg = file_name_of(F.col("_metadata.file_path"))
    name = F.try_url_decode(F.regexp_replace(seg, "\\+", "%2B"))
    return raw.select(name.alias("source_file"), F.col("value").alias("content"))


def ingest_new_files(
    spark: SparkSession,
    folder: str,
    target: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    fields: Sequence[str] = CHART_FIELDS,
) -> DataFrame:
    """Parse every file landed since the last run and append its records to
    the Parquet folder ``target``; return the whole target.

    Runs until the files present at start are processed (``availableNow``),
    so it suits a scheduled job as well as a long-running one. Progress (which
    names were taken) and the sink's commit log live under ``checkpoint`` and
    ``target``: a restart resumes where the last one stopped, no record is
    written twice and none is lost. Records keep ``fields`` (by default the
    14 chart fields) as text plus ``source_file``.
    """
    files = landed_file_stream(spark, folder, max_files_per_trigger)
    records = records_of_text(files, keep=["source_file"], fields=fields).select(*fields, "source_file")
    writer = (
        in_few_tasks(records).writeStream.format("parquet")
        .option("path", target)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    with few_listing_tasks(spark):
        writer.start().awaitTermination()
    return read_output(spark, target, records.schema)
