"""Merging landed sightings into a latest-per-release table, batch by batch."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.operators.snapshot import latest_per_key, merge_latest_into
from chartlake.plans.analyses import SIGHTING_ORDER, chart_rows
from chartlake.session import scratch_path
from chartlake.sources.tables import ensure_database


def _version(table_prefix: str, version: int) -> str:
    return f"{table_prefix}_v{version:06d}"


def _version_path(location: str, table_prefix: str, version: int) -> str:
    return f"{location.rstrip('/')}/{_version(table_prefix, version).rsplit('.', 1)[-1]}"


def _register(spark: SparkSession, name: str, path: str) -> None:
    """Re-register a version written by an earlier application over its
    files when the session catalog does not know it. Its bucket count is not
    recorded with the files, so it comes back unbucketed: that one merge
    shuffles the snapshot, and the version it writes is bucketed again."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet LOCATION '{path}'")


def upsert_batch(
    spark: SparkSession,
    table_prefix: str,
    version: int,
    batch: DataFrame,
    location: str,
    buckets: int | None = None,
) -> DataFrame:
    """Merge one landed batch into the snapshot tables ``<table_prefix>_vNNNNNN``.

    Version ``n`` is version ``n - 1`` (nothing for 0) merged with the batch,
    written under ``location`` as a Parquet table bucketed by img. The next
    merge joins the batch's winners to that table bucket by bucket, so the
    snapshot itself is read in place and never shuffled; only the batch is.
    Each version is a complete, committed table; re-running a batch rewrites
    the same version with the same rows, and a later application picks up
    from the files even if its catalog has never seen the tables (see
    ``_register``).
    ``buckets`` defaults to the session's shuffle partitions, which lets the
    join reuse the buckets.
    """
    n = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    if "." in table_prefix:
        ensure_database(spark, table_prefix.rsplit(".", 1)[0], location)
    if version == 0:
        merged = latest_per_key(batch, ["img"], SIGHTING_ORDER)
    else:
        prev = _version(table_prefix, version - 1)
        _register(spark, prev, _version_path(location, table_prefix, version - 1))
        merged = merge_latest_into(spark.table(prev), batch, ["img"], SIGHTING_ORDER)
    name = _version(table_prefix, version)
    writer = merged.write.mode("overwrite").format("parquet").bucketBy(n, "img")
    writer.option("path", _version_path(location, table_prefix, version)).saveAsTable(name)
    return spark.table(name)


def upsert_all(spark: SparkSession, table_prefix: str, batches: Iterable[DataFrame], location: str) -> DataFrame:
    """Merge batches in order; return the final snapshot. The result does not
    depend on the order or grouping of the batches."""
    result = None
    for version, batch in enumerate(batches):
        result = upsert_batch(spark, table_prefix, version, batch, location)
    if result is None:
        raise ValueError("no batches to merge")
    return result


def landing_months(raw: DataFrame) -> list:
    """The distinct landing months, oldest first (one value per month)."""
    months = raw.select(F.trunc("landed_at", "month").alias("m")).distinct().orderBy("m")
    return [r["m"] for r in months.collect()]


def monthly_batches(raw: DataFrame) -> list[DataFrame]:
    """The chart rows cut into batches by landing month.

    Each batch is a half-open ``landed_at`` range, a predicate the Parquet
    scan can use to skip row groups of other months.
    """
    batches = []
    for m in landing_months(raw):
        nxt = (m.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
        start = F.lit(f"{m.year:04d}-{m.month:02d}-01 00:00:00").cast("timestamp_ntz")
        end = F.lit(f"{nxt.year:04d}-{nxt.month:02d}-01 00:00:00").cast("timestamp_ntz")
        batches.append(raw.where((F.col("landed_at") >= start) & (F.col("landed_at") < end)))
    return batches


def chart_snapshot_upsert_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge the chart rows month by month into a latest-sighting snapshot; no rows give an empty one."""
    raw = chart_rows(spark, tables_dir)
    location = scratch_path(spark, "snapshot")
    database = "chartlake_" + location.rsplit("-", 1)[-1]
    return upsert_all(spark, f"{database}.chart_snapshot", monthly_batches(raw) or [raw], location)
