"""The cleaned year table, kept current month by month as uploads arrive or replace earlier ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.plans.chart import clean_sales
from chartlake.plans.snapshots import landing_months, monthly_batches
from chartlake.schema import CHART_SCHEMA
from chartlake.session import discard, scratch_path
from chartlake.sources.landing import latest_uploads, records_of_text
from chartlake.sources.tables import load_table

#: Cleaned rows with the file that brought them; the table is partitioned by the last column.
YEAR_TABLE_SCHEMA = T.StructType(
    CHART_SCHEMA.fields + [T.StructField("source_file", T.StringType()), T.StructField("release_year", T.IntegerType())]
)
CHANGES_SCHEMA = "month date, release_year int, rows_added long, rows_removed long, rows_after long"


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """A Parquet folder, made empty when it doesn't exist yet."""
    spark.createDataFrame([], schema).write.mode("ignore").parquet(path)
    return spark.read.schema(schema).parquet(path)


def _among(years: list[int | None]) -> Column:
    """Whether a row's release year is one of ``years``, null included; only their partitions are read."""
    return F.coalesce(F.col("release_year").isin([y for y in years if y is not None]), F.lit(None in years))


def refresh_year_table(spark: SparkSession, uploads: DataFrame, month: dt.date, table: str, changes: str) -> DataFrame:
    """Bring the year table in folder ``table`` up to date with the uploads of one whole month.

    Only these uploads are cleaned. A file that landed again replaces all rows
    of its earlier content: the years that hold such rows are rewritten, other
    years just get new files. Returns the log in folder ``changes``: for every
    month and release year the rows added and removed, and those there after it.

    Months are applied in order. Repeating one leaves table and log unchanged:
    the log is written first, so a month that is logged but was cut short is
    completed without counting again, and one that later months build upon is
    left alone.
    """
    current, log = _read(spark, table, YEAR_TABLE_SCHEMA), _read(spark, changes, CHANGES_SCHEMA)
    last = log.agg(F.max("month")).first()[0]
    if last is not None and last > month:
        return log

    stage = scratch_path(spark, "uploads")
    files = latest_uploads(uploads)
    clean_sales(records_of_text(files, keep=["source_file"])).select(*YEAR_TABLE_SCHEMA.names).write.parquet(stage)
    fresh = spark.read.schema(YEAR_TABLE_SCHEMA).parquet(stage)
    names = files.select("source_file")

    added = fresh.groupBy("release_year").agg(F.count("*").alias("rows_added"))
    removed = current.join(names, "source_file", "left_semi").groupBy("release_year").agg(F.count("*").alias("rows_removed"))
    before = current.groupBy("release_year").agg(F.count("*").alias("rows_before"))
    parts = added.unionByName(removed, allowMissingColumns=True).unionByName(before, allowMissingColumns=True)
    count = lambda name: F.coalesce(F.sum(name), F.lit(0))
    years = (
        parts.groupBy("release_year").agg(*(count(c).alias(c) for c in ("rows_added", "rows_removed", "rows_before")))
        .where("rows_added > 0 or rows_removed > 0")
        .select("release_year", "rows_added", "rows_removed", F.expr("rows_before + rows_added - rows_removed").alias("rows_after"))
        .collect()
    )
    if last != month:
        entries = [(month, *year) for year in years]
        spark.createDataFrame(entries, CHANGES_SCHEMA).coalesce(1).write.mode("append").parquet(changes)

    rewritten = [y.release_year for y in years if y.rows_removed]
    if rewritten:
        kept = current.where(_among(rewritten)).join(names, "source_file", "left_anti").unionByName(fresh.where(_among(rewritten)))
        _write(kept, table, "overwrite")
    for year in (y.release_year for y in years if not y.rows_after):
        folder = f"{table}/release_year={'__HIVE_DEFAULT_PARTITION__' if year is None else year}"
        current.drop("release_year").limit(0).write.mode("overwrite").parquet(folder)
    _write(fresh.where(~_among(rewritten)), table, "append")
    discard(spark, stage)
    return spark.read.schema(CHANGES_SCHEMA).parquet(changes)


def _write(rows: DataFrame, table: str, mode: str) -> None:
    """Write whole years, or add to them; years without rows here stay as they are."""
    writer = rows.hint("rebalance", "release_year").write.mode(mode).option("partitionOverwriteMode", "dynamic")
    writer.partitionBy("release_year").parquet(table)


def year_table_refresh_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply the uploads month by month to a new year table; returns what each month changed."""
    uploads, folder = load_table(spark, tables_dir, "upload_files"), scratch_path(spark, "year-table")
    table, changes = f"{folder}/table", f"{folder}/changes"
    for month, batch in zip(landing_months(uploads), monthly_batches(uploads)):
        refresh_year_table(spark, batch, month, table, changes)
    return _read(spark, changes, CHANGES_SCHEMA)
