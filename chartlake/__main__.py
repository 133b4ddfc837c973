"""Command line for the whole jobs, for ``spark-submit`` or ``python -m chartlake``.

    python -m chartlake clean  LANDING TABLE [--database-location DIR]
    python -m chartlake report SOURCE OUT [--table]
    python -m chartlake export LANDING OUT
    python -m chartlake ingest LANDING TARGET CHECKPOINT [--max-files N]

``report`` writes each part of the report as a Parquet folder under OUT;
SOURCE is a landing folder, or a catalog table with ``--table``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from chartlake.plans import jobs
from chartlake.sources.landing import read_landing
from chartlake.sources.tables import read_table
from chartlake.streaming.ingest import ingest_new_files


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="chartlake", description="Chart data jobs on Spark")
    sub = p.add_subparsers(dest="command", required=True)
    c = sub.add_parser("clean", help="landed CSV files -> year-partitioned Parquet table")
    c.add_argument("landing")
    c.add_argument("table")
    c.add_argument("--database-location")
    r = sub.add_parser("report", help="the sales report, one Parquet folder per part")
    r.add_argument("source")
    r.add_argument("out")
    r.add_argument("--table", action="store_true", help="SOURCE names a catalog table")
    e = sub.add_parser("export", help="check the folder, report, export prepared rows as CSV")
    e.add_argument("landing")
    e.add_argument("out")
    i = sub.add_parser("ingest", help="append newly landed files to a Parquet target once")
    i.add_argument("landing")
    i.add_argument("target")
    i.add_argument("checkpoint")
    i.add_argument("--max-files", type=int)
    return p


def _write_report(report: jobs.SalesReport, out: str) -> None:
    for name, part in report.parts.items():
        part.write.mode("overwrite").parquet(f"{out.rstrip('/')}/{name}")


def main(argv: list[str] | None = None) -> None:
    args = _parser().parse_args(argv)
    spark = SparkSession.builder.appName(f"chartlake-{args.command}").getOrCreate()
    if args.command == "clean":
        jobs.clean_to_year_table(spark, args.landing, args.table, args.database_location)
    elif args.command == "report":
        if args.table:
            report = jobs.sales_report(read_table(spark, args.source))
        else:
            report = jobs.sales_report(read_landing(spark, args.source), persist=True)
        _write_report(report, args.out)
        report.release()
    elif args.command == "export":
        run = jobs.report_and_export(spark, args.landing, args.out)
        _write_report(run.report, args.out.rstrip("/") + "_report")
        run.report.release()
    elif args.command == "ingest":
        ingest_new_files(spark, args.landing, args.target, args.checkpoint, args.max_files)


if __name__ == "__main__":
    main()
