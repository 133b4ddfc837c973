"""The whole jobs: clean the landed files into a year table, report, export.

Each job is one Spark application's worth of work composed from the library:
readers, the cleaning or preparing rules, the analyses and a writer. They use
the caller's session and return DataFrames (lazy unless a write forced them).
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from chartlake.operators.cleaning import null_mask
from chartlake.operators.ranking import preview, rank_rows
from chartlake.plans import analyses as A
from chartlake.plans.chart import clean_sales, prepare_sales, quarantine_sales
from chartlake.schema import CHART_FIELDS, CHART_ROWS_SCHEMA
from chartlake.sources.csv_files import read_csv, read_csv_lossless, write_csv
from chartlake.sources.landing import read_landing
from chartlake.session import discard, scratch_path
from chartlake.sources.tables import read_partition, read_table, write_table

YEAR_TABLE_COLUMNS = CHART_FIELDS + ["release_year"]


# --- cleaning into the year table --------------------------------------------


def clean_to_year_table(
    spark: SparkSession, landing_folder: str, table: str, database_location: str | None = None
) -> DataFrame:
    """Read the accepted landed CSV files, clean them, replace ``table``.

    Incomplete records are dropped on the raw text, before parsing; console
    and genre are normalized; measures and dates parsed; the table is
    Parquet, partitioned by ``release_year``, every earlier partition
    replaced; the database is created when missing. Returns the table read
    back. A missing folder raises ``FileNotFoundError`` before any write.
    """
    return _write_year_table(read_landing(spark, landing_folder), table, database_location)


def _write_year_table(records: DataFrame, table: str, database_location: str | None) -> DataFrame:
    cleaned = clean_sales(records).select(*YEAR_TABLE_COLUMNS)
    return write_table(cleaned, table, ["release_year"], database_location)


def year_table_slice(spark: SparkSession, table: str, year: int | None) -> DataFrame:
    """Rows of the year table for one release year (null: the null partition).

    Only that partition is listed and read.
    """
    return read_partition(spark, table, "release_year", year).select(*YEAR_TABLE_COLUMNS)


def clean_with_quarantine(
    raw: DataFrame, table: str, quarantine_table: str, database_location: str | None = None
) -> DataFrame:
    """Clean chart rows into a year-partitioned table and keep every dropped
    row, with the reason, in a separate quarantine table. Returns the
    quarantine read back; cleaned plus quarantined rows equal the input."""
    write_table(clean_sales(raw), table, ["release_year"], database_location)
    return write_table(quarantine_sales(raw), quarantine_table, (), database_location)


# --- the report --------------------------------------------------------------


def describe_schema(df: DataFrame) -> DataFrame:
    """The DataFrame's columns as rows ``position, column_name, data_type``."""
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(df.schema.fields)]
    return df.sparkSession.createDataFrame(rows, "position int, column_name string, data_type string")


@dataclass
class SalesReport:
    """The report's parts, all lazy DataFrames over ``prepared``. Call ``release()``
    when done: it frees what was kept of the input, in memory or in ``stage``."""

    prepared: DataFrame
    parts: dict[str, DataFrame] = field(default_factory=dict)
    stage: str | None = None

    def release(self) -> None:
        self.prepared.unpersist()
        if self.stage:
            discard(self.prepared.sparkSession, self.stage)
            self.stage = None


def sales_report(raw: DataFrame, persist: bool = False) -> SalesReport:
    """Schema and preview of the raw rows, the nine analyses and the null mask
    of the prepared rows.

    Over a Parquet table each result re-reads only the two or three columns
    it needs, which is cheaper than caching every column of a large table, so
    nothing is persisted by default. Over parsed CSV text (``persist=True``)
    the prepared rows are kept once, so the text is parsed once, not once per
    result.
    """
    prepared = prepare_sales(raw)
    if persist:
        prepared = prepared.persist()
    parts = {
        "schema": describe_schema(raw),
        "preview": preview(raw, 5),
        "best_seller": A.best_seller(prepared),
        "best_year": A.best_year(prepared),
        "sales_by_year": A.sales_by_year(prepared),
        "games_by_console_genre": A.games_by_console_genre(prepared),
        "regional_contrast": A.regional_contrast(prepared),
        "top_na": A.top_region(prepared, "na_sales"),
        "top_jp": A.top_region(prepared, "jp_sales"),
        "top_pal": A.top_region(prepared, "pal_sales"),
        "top_other": A.top_region(prepared, "other_sales"),
        "null_mask": null_mask(prepared),
    }
    return SalesReport(prepared, parts)


def _long(df: DataFrame, analysis: str, item, value, rank=None) -> DataFrame:
    return df.select(
        F.lit(analysis).alias("analysis"),
        (rank if rank is not None else F.lit(None)).cast("int").alias("rank"),
        item.cast("string").alias("item"),
        value.cast("double").alias("value"),
    )


def report_summary(report: SalesReport) -> DataFrame:
    """All parts of the report as one long table ``analysis, rank, item, value``.

    Rankings keep their order in ``rank``; the per-row results (regional
    contrast, null mask) are summarized as counts per label pair and per
    column so the summary stays small whatever the input size. The schema has
    one row per column (``name: type``), the preview one JSON object per row.
    """
    p = report.parts
    pieces = [
        _long(p["schema"], "schema", F.concat_ws(": ", "column_name", "data_type"), F.lit(None), F.col("position")),
        _long(p["preview"], "preview", F.to_json(F.struct("*")), F.lit(None)),
        _long(p["best_seller"], "best_seller", F.col("title"), F.col("total_sales"), F.lit(1)),
        _long(p["best_year"], "best_year", F.col("year"), F.col("total_sales"), F.lit(1)),
        _long(p["sales_by_year"], "sales_by_year", F.col("year"), F.col("total_sales")),
        _long(
            p["games_by_console_genre"],
            "games_by_console_genre",
            F.concat_ws(" | ", F.coalesce("console", F.lit("")), F.coalesce("genre", F.lit(""))),
            F.col("count"),
        ),
        _long(
            p["regional_contrast"].groupBy("max_region", "min_region").count(),
            "regional_contrast",
            F.concat_ws(" > ", "max_region", "min_region"),
            F.col("count"),
        ),
    ]
    tops = (("top_na", "na_sales"), ("top_jp", "jp_sales"), ("top_pal", "pal_sales"), ("top_other", "other_sales"))
    for name, measure in tops:
        ranked = rank_rows(p[name], measure, ties=["title"])
        pieces.append(_long(ranked, name, F.col("title"), F.col(measure), F.col("rank")))
    mask = p["null_mask"]
    counts = mask.agg(*[F.count_if(F.col(c)).alias(c) for c in mask.columns])
    stacked = counts.select(
        F.inline(F.array(*[F.struct(F.lit(c).alias("item"), F.col(c).alias("value")) for c in mask.columns]))
    )
    pieces.append(_long(stacked, "null_cells", F.col("item"), F.col("value")))
    out = pieces[0]
    for piece in pieces[1:]:
        out = out.unionByName(piece)
    return out


def sales_report_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report over the chart table, summarized as one long table."""
    return report_summary(sales_report(A.chart_rows(spark, tables_dir)))


# --- export -----------------------------------------------------------------


def export_prepared(raw: DataFrame, path: str, lossless: bool = False) -> str:
    """Write the prepared rows (not the analyses) as a headered CSV folder."""
    return write_csv(prepare_sales(raw), path, lossless=lossless)


PREPARED_SCHEMA = T.StructType(CHART_ROWS_SCHEMA.fields + [T.StructField("year", T.IntegerType())])


def lossless_export(raw: DataFrame, path: str) -> DataFrame:
    """Export the prepared chart rows losslessly and read them back with the
    prepared schema: text keeps edge spaces, quotes, commas and line breaks."""
    export_prepared(raw, path, lossless=True)
    return read_csv_lossless(raw.sparkSession, path, PREPARED_SCHEMA)


def default_export(raw: DataFrame, path: str) -> DataFrame:
    """Export the prepared chart rows with Spark's default CSV writer (edge
    white space trimmed, backslash escapes) and read them back in the
    default dialect with the prepared schema."""
    export_prepared(raw, path, lossless=False)
    return read_csv(raw.sparkSession, path, schema=PREPARED_SCHEMA)


@dataclass
class ExportRun:
    report: SalesReport
    export_path: str
    exported: DataFrame


def report_and_export(spark: SparkSession, landing_folder: str, export_path: str) -> ExportRun:
    """Check the landing folder exists, read its chart records, build the
    report over the prepared rows and export those rows as CSV (default
    writer). The export is read back with the prepared rows' own schema, so
    no inference pass is needed. A missing folder raises
    ``FileNotFoundError`` before any write."""
    records = read_landing(spark, landing_folder)
    report = sales_report(records, persist=True)
    write_csv(report.prepared, export_path)
    exported = read_csv(spark, export_path, schema=report.prepared.schema)
    return ExportRun(report, export_path, exported)


def clean_then_report(
    spark: SparkSession,
    landing_folder: str,
    table: str,
    source: str = "raw",
    database_location: str | None = None,
) -> SalesReport:
    """Clean the landed files into the year table, then report on the raw
    records (``source='raw'``: spelling variants stay apart) or on the cleaned
    table (``source='clean'``).

    The files are parsed once: their records are stored until the report is
    released, and both the table and the report's parts read them from there."""
    if source not in ("raw", "clean"):
        raise ValueError("source must be 'raw' or 'clean'")
    records, stage = read_landing(spark, landing_folder), scratch_path(spark, "records")
    records.write.parquet(stage)
    records = spark.read.schema(records.schema).parquet(stage)
    cleaned = _write_year_table(records, table, database_location)
    report = sales_report(records if source == "raw" else cleaned)
    report.stage = stage
    return report


# --- runners over a folder of tables ----------------------------------------


def _scratch_database(spark: SparkSession) -> tuple[str, str]:
    location = scratch_path(spark, "warehouse")
    name = "chartlake_" + location.rsplit("-", 1)[-1]
    return name, location


def clean_quarantine_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean the chart table into a year table and return its quarantine."""
    db, location = _scratch_database(spark)
    raw = A.chart_rows(spark, tables_dir)
    return clean_with_quarantine(raw, f"{db}.clean_vg_sales", f"{db}.quarantine_vg_sales", location)


def lossless_csv_export_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the prepared chart rows losslessly and read them back."""
    return lossless_export(A.chart_rows(spark, tables_dir), scratch_path(spark, "export") + "/vg_sales.csv")


def csv_export_default_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export the prepared chart rows with the default writer and read them back."""
    return default_export(A.chart_rows(spark, tables_dir), scratch_path(spark, "export") + "/vg_sales.csv")
