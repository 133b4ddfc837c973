"""Parquet tables: loading by name from a folder, partitioned catalog tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def load_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read ``<tables_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def _quote_ident(name: str) -> str:
    return ".".join("`" + part.replace("`", "``") + "`" for part in name.split("."))


def ensure_database(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database if missing, optionally located in a given folder."""
    sql = f"CREATE DATABASE IF NOT EXISTS {_quote_ident(database)}"
    if location:
        sql += " LOCATION '" + location.replace("'", "\\'") + "'"
    spark.sql(sql)


def write_table(
    df: DataFrame,
    table: str,
    partition_by: Sequence[str] = (),
    database_location: str | None = None,
) -> DataFrame:
    """Replace a Parquet catalog table, partitioned by ``partition_by``.

    The database is created when missing. Overwrite replaces every earlier
    partition. Rows are rebalanced on the partition columns first: with
    adaptive execution a large partition value is split over several tasks,
    so each value gets a few evenly sized files instead of one file per task
    and value, or one giant task for a hot value. Returns the table read back.
    """
    spark = df.sparkSession
    if "." in table:
        ensure_database(spark, table.rsplit(".", 1)[0], database_location)
    out = df.hint("rebalance", *partition_by) if partition_by else df
    writer = out.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(table)
    return read_table(spark, table)


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read a catalog table."""
    return spark.table(table)


def read_partition(spark: SparkSession, table: str, column: str, value) -> DataFrame:
    """Rows of a partitioned table whose partition ``column`` equals ``value``.

    A null ``value`` selects the null partition. The condition is on the
    partition column only, so the scan lists and reads that partition alone
    (``PartitionFilters`` in the plan).
    """
    df = read_table(spark, table)
    cond = F.col(column).isNull() if value is None else (F.col(column) == F.lit(value))
    return df.where(cond)
