"""The whole export job for large CSV input: report, export, and a list of what was delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.sums import exact_sum
from chartlake.plans.jobs import SalesReport, sales_report
from chartlake.session import discard, scratch_path
from chartlake.sources.csv_files import read_csv, write_csv

#: The column that each part of the report is summed up by.
AMOUNTS = {
    "best_seller": "total_sales", "best_year": "total_sales", "sales_by_year": "total_sales", "games_by_console_genre": "count",
    "top_na": "na_sales", "top_jp": "jp_sales", "top_pal": "pal_sales", "top_other": "other_sales", "export": "total_sales",
}


def _amount(part: str, df: DataFrame) -> Column:
    if part == "null_mask":
        return F.sum(sum(F.col(c).cast("long") for c in df.columns)).cast("double")
    if part in AMOUNTS:
        return exact_sum(F.col(AMOUNTS[part]).cast("double"))
    return F.lit(None).cast("double")


def deliver(spark: SparkSession, csv_path: str, report_path: str, export_path: str) -> DataFrame:
    """Report on the chart rows of ``csv_path`` and export them; returns ``part, rows, amount``.

    The input is one CSV file or a folder of them, one record per line, so many
    tasks share a large file. Its types are inferred over all rows. The parsed
    rows are stored once as Parquet, and every part reads the few columns it
    needs from there.

    Each part of the report becomes a Parquet folder under ``report_path``, the
    prepared rows a folder of headered CSV files at ``export_path``; earlier output
    is replaced. Rows and amounts are counted while they are written. A missing
    input raises ``FileNotFoundError`` before anything is written.
    """
    raw = read_csv(spark, csv_path)
    stage = scratch_path(spark, "chart-rows")
    raw.write.parquet(stage)
    report: SalesReport = sales_report(spark.read.schema(raw.schema).parquet(stage))
    delivered = []
    for name, part in [*report.parts.items(), ("export", report.prepared)]:
        counted = Observation()
        observed = part.observe(counted, F.count(F.lit(1)).alias("rows"), _amount(name, part).alias("amount"))
        if name == "export":
            write_csv(observed, export_path)
        else:
            observed.write.mode("overwrite").parquet(f"{report_path.rstrip('/')}/{name}")
        delivered.append((name, counted.get["rows"], counted.get["amount"]))
    discard(spark, stage)
    return spark.createDataFrame(delivered, "part string, rows long, amount double")
