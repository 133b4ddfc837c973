"""The upload folder: screening names, profiling files, parsing landed records.

Functions on ``upload_files`` (one row per landed file, with its text) work
on the table itself; functions on landed records take the output of
``chartlake.sources.landing.read_landing``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.parse import (
    is_decimal,
    is_int32,
    is_int64,
    is_iso_day,
    lenient_year,
    parse_date_strict,
    parse_decimal,
)
from chartlake.schema import CHART_FIELDS, MEASURES
from chartlake.session import scratch_path
from chartlake.sources.landing import latest_uploads, records_of_text, screen_uploads, split_records
from chartlake.sources.tables import load_table


def upload_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "upload_files")


def field_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "field_dictionary")


def dictionary_fields(dictionary: DataFrame) -> Column:
    """The dictionary's field names in file order, as one array value.

    The order is that of ``CHART_FIELDS``, whatever the table's row order; other
    names follow by name.

    A scalar subquery over the (small, fixed) dictionary: evaluated once and
    used as a constant by every file row, with no join.
    """
    place = F.array_position(F.array(*map(F.lit, CHART_FIELDS)), F.col("field"))
    ordered = dictionary.select("field", F.when(place > 0, place).otherwise(F.lit(len(CHART_FIELDS) + 1)).alias("pos"))
    names = ordered.agg(
        F.transform(F.sort_array(F.collect_list(F.struct("pos", "field"))), lambda s: s["field"])
    )
    return names.scalar()


# --- per landed file ----------------------------------------------------------


def upload_screening(files: DataFrame) -> DataFrame:
    """Per landed file: ``file_id, file_name, accepted, reason``."""
    return screen_uploads(files).select("file_id", "file_name", "accepted", "reason")


UPLOAD_SCREENING_SQL = """
SELECT file_id, file_name,
       COALESCE(strpos(file_name, '.') > 0 AND lower(regexp_extract(file_name, '[^.]*$')) = 'csv', false) AS accepted,
       CASE WHEN strpos(file_name, '.') > 0 AND lower(regexp_extract(file_name, '[^.]*$')) = 'csv' THEN NULL
            WHEN file_name = '' THEN 'no file name' ELSE 'type not allowed' END AS reason
FROM (SELECT file_id, regexp_extract(path, '[^/]*$') AS file_name FROM upload_files)
"""


def upload_screening_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return upload_screening(upload_files(spark, tables_dir))


def landing_daily(files: DataFrame) -> DataFrame:
    """Per landing day: files, bytes and accepted files."""
    screened = screen_uploads(files)
    return screened.groupBy(F.to_date("landed_at").alias("day")).agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("size_bytes").cast("long").alias("bytes"),
        F.count_if("accepted").alias("accepted"),
    )


UPLOAD_LANDING_DAILY_SQL = f"""
SELECT CAST(landed_at AS DATE) AS day, COUNT(*) AS files, CAST(SUM(size_bytes) AS BIGINT) AS bytes,
       COUNT(*) FILTER (WHERE s.accepted) AS accepted
FROM upload_files JOIN ({UPLOAD_SCREENING_SQL}) s USING (file_id) GROUP BY 1
"""


def upload_landing_daily_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landing_daily(upload_files(spark, tables_dir))


def _first_line_names(content: Column) -> Column:
    text = F.regexp_replace(content, "^\\uFEFF", "")
    line = F.regexp_extract(text, "^([^\\n]*)", 1)
    line = F.regexp_replace(line, "\\r$", "")
    return F.when(line == F.lit(""), F.array().cast("array<string>")).otherwise(
        F.transform(F.split(line, ","), lambda h: F.lower(h))
    )


def header_conformance(files: DataFrame, fields: Column) -> DataFrame:
    """Per file: dictionary fields missing from its header (dictionary order),
    extra header names (lower-cased, header order), and whether the
    dictionary fields appear in another order. The header is the first line,
    split at commas, compared case-insensitively."""
    names = _first_line_names(F.col("content"))
    out = files.select("file_id", names.alias("names"), fields.alias("dict"))
    missing = F.filter("dict", lambda f: ~F.array_contains(F.col("names"), f))
    extra = F.filter("names", lambda h: ~F.array_contains(F.col("dict"), h))
    present = F.array_distinct(F.filter("names", lambda h: F.array_contains(F.col("dict"), h)))
    reordered = (F.size(missing) == 0) & (present != F.col("dict"))
    return out.select(
        "file_id", missing.alias("missing"), extra.alias("extra"), reordered.alias("reordered")
    )


HEADER_CONFORMANCE_SQL = f"""
WITH d AS (SELECT list(field ORDER BY list_position({CHART_FIELDS}, field)) AS dict FROM field_dictionary),
""" + r"""
     f AS (SELECT file_id,
                  regexp_replace(regexp_extract(regexp_replace(content, '^\x{FEFF}', ''), '^([^\n]*)', 1),
                                 '\r$', '') AS line
           FROM upload_files),
     n AS (SELECT file_id,
                  CASE WHEN line = '' THEN []::VARCHAR[]
                       ELSE list_transform(string_split(line, ','), lambda x: lower(x)) END AS names
           FROM f),
     p AS (SELECT file_id, names, dict,
                  list_filter(dict, lambda x: NOT list_contains(names, x)) AS missing,
                  list_filter(names, lambda x: NOT list_contains(dict, x)) AS extra,
                  list_filter(names, lambda x: list_contains(dict, x)) AS present
           FROM n, d)
SELECT file_id, missing, extra,
       len(missing) = 0
         AND list_filter(present, lambda x, i: list_position(present, x) = i) <> dict AS reordered
FROM p
"""


def header_conformance_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = dictionary_fields(field_dictionary(spark, tables_dir))
    return header_conformance(upload_files(spark, tables_dir), fields)


def _bad_number(text: Column) -> Column:
    return (F.length(text) > 0) & ~is_decimal(text)


def _bad_date(text: Column) -> Column:
    return (F.length(text) > 0) & ~is_iso_day(text)


def file_profile(files: DataFrame, fields: Column) -> DataFrame:
    """Per file, whatever its name: records after the header, non-empty sales
    fields that are not decimals, non-empty release dates that are not
    yyyy-MM-dd days, and whether the header equals the dictionary.

    Works on each file's record array with higher-order functions: one row in,
    one row out, no explode and no shuffle.
    """
    recs = split_records(F.col("content"))
    staged = files.select("file_id", recs.alias("_recs"), fields.alias("_dict"))
    header = F.transform(F.get(F.col("_recs"), 0), lambda h: F.lower(h))
    body = F.filter(F.col("_recs"), lambda r, i: i > 0)
    staged = staged.select("file_id", "_dict", header.alias("_hdr"), body.alias("_body"))

    def idx(name: str) -> Column:
        return (F.array_position(F.col("_hdr"), F.lit(name)) - 1).cast("int")

    def per_record(rec: Column) -> tuple[Column, Column]:
        bad_num = None
        for m in MEASURES:
            v = F.coalesce(_bad_number(F.get(rec, idx(m))), F.lit(False)).cast("long")
            bad_num = v if bad_num is None else bad_num + v
        bad_day = F.coalesce(_bad_date(F.get(rec, idx("release_date"))), F.lit(False)).cast("long")
        return bad_num, bad_day

    bad_numbers = F.aggregate("_body", F.lit(0).cast("long"), lambda acc, r: acc + per_record(r)[0])
    bad_dates = F.aggregate("_body", F.lit(0).cast("long"), lambda acc, r: acc + per_record(r)[1])
    return staged.select(
        "file_id",
        F.size("_body").cast("long").alias("records"),
        bad_numbers.alias("bad_numbers"),
        bad_dates.alias("bad_dates"),
        F.coalesce(F.col("_hdr") == F.col("_dict"), F.lit(False)).alias("header_ok"),
    )


def upload_file_profile_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    fields = dictionary_fields(field_dictionary(spark, tables_dir))
    return file_profile(upload_files(spark, tables_dir), fields)


# --- landed records -----------------------------------------------------------


def landed_records(files: DataFrame) -> DataFrame:
    """Every record of the latest accepted uploads as text, with its ``source_file``."""
    return records_of_text(latest_uploads(files), keep=["source_file"])


def landed_records_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_records(upload_files(spark, tables_dir))


def landed_measures_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_measures(landed_records_from(spark, tables_dir))


def landed_release_dates_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_release_dates(landed_records_from(spark, tables_dir))


def landed_years_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return landed_years(landed_records_from(spark, tables_dir))


def field_types_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return field_types(landed_records_from(spark, tables_dir))


def quarantine_records_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = scratch_path(spark, "record-quarantine")
    return quarantine_records(landed_records_from(spark, tables_dir), f"{out}/accepted", f"{out}/quarantined")


def landed_measures(records: DataFrame) -> DataFrame:
    """``img`` and the five sales fields read as decimals (null when unreadable)."""
    return records.select("img", *[parse_decimal(m).alias(m) for m in MEASURES])


def landed_release_dates(records: DataFrame) -> DataFrame:
    """``img, release_text, release_date``: the text parsed strictly as yyyy-MM-dd."""
    return records.select(
        "img", F.col("release_date").alias("release_text"), parse_date_strict("release_date").alias("release_date")
    )


def landed_years(records: DataFrame) -> DataFrame:
    """``img, release_text, year``: the year of the text read leniently."""
    return records.select(
        "img", F.col("release_date").alias("release_text"), lenient_year("release_date").alias("year")
    )


def record_problem(records: DataFrame) -> Column:
    """'bad number' when a non-empty sales field is not a decimal, else
    'bad date' when a non-empty release_date is not a yyyy-MM-dd day."""
    bad_num = None
    for m in MEASURES:
        part = F.coalesce(_bad_number(F.col(m)), F.lit(False))
        bad_num = part if bad_num is None else (bad_num | part)
    bad_day = F.coalesce(_bad_date(F.col("release_date")), F.lit(False))
    return F.when(bad_num, F.lit("bad number")).when(bad_day, F.lit("bad date"))


def split_quarantine(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(accepted records, quarantined records with ``reason``)."""
    tagged = records.withColumn("reason", record_problem(records))
    accepted = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantined = tagged.where(F.col("reason").isNotNull())
    return accepted, quarantined


def quarantine_records(records: DataFrame, accepted_path: str, quarantine_path: str) -> DataFrame:
    """Write accepted and quarantined records to separate Parquet folders
    (replacing earlier output) and return ``source_file, img, reason`` of the
    quarantine, read back."""
    accepted, quarantined = split_quarantine(records)
    accepted.write.mode("overwrite").parquet(accepted_path)
    quarantined.write.mode("overwrite").parquet(quarantine_path)
    spark = records.sparkSession
    return spark.read.parquet(quarantine_path).select("source_file", "img", "reason")


def field_types(records: DataFrame, fields: Sequence[str] = CHART_FIELDS) -> DataFrame:
    """Infer each field's type over every non-null value: ``position,
    column_name, data_type`` with data_type 'int', 'bigint', 'double',
    'date' or 'string' (also for a field with no value).

    One aggregation pass with a handful of boolean ANDs per field (partial
    per task), then the single result row is turned into one row per field.
    """
    aggs = []
    for i, name in enumerate(fields):
        c = F.col(name)

        def holds(check: Column, c: Column = c) -> Column:
            return F.bool_and(F.when(c.isNull(), F.lit(True)).otherwise(F.coalesce(check, F.lit(False))))

        aggs += [
            F.count(c).alias(f"n{i}"),
            holds(is_int32(c)).alias(f"i{i}"),
            holds(is_int64(c)).alias(f"l{i}"),
            holds(is_decimal(c)).alias(f"d{i}"),
            holds(is_iso_day(c)).alias(f"t{i}"),
        ]
    wide = records.agg(*aggs)

    def kind(i: int) -> Column:
        return (
            F.when(F.col(f"n{i}") == 0, F.lit("string"))
            .when(F.col(f"i{i}"), F.lit("int"))
            .when(F.col(f"l{i}"), F.lit("bigint"))
            .when(F.col(f"d{i}"), F.lit("double"))
            .when(F.col(f"t{i}"), F.lit("date"))
            .otherwise(F.lit("string"))
        )

    rows = F.array(
        *[
            F.struct(F.lit(i + 1).alias("position"), F.lit(n).alias("column_name"), kind(i).alias("data_type"))
            for i, n in enumerate(fields)
        ]
    )
    return wide.select(F.inline(rows))


def header_variants(files: DataFrame) -> DataFrame:
    """Per distinct header spelling (first line as written, byte-order mark
    removed): files using it, accepted files among them and their records."""
    screened = screen_uploads(files)
    recs = split_records(F.col("content"))
    text = F.regexp_replace(F.col("content"), "^\\uFEFF", "")
    line = F.regexp_replace(F.regexp_extract(text, "^([^\\n]*)", 1), "\\r$", "")
    per_file = screened.select(
        line.alias("header"),
        "accepted",
        F.greatest(F.size(recs) - 1, F.lit(0)).cast("long").alias("records"),
    )
    return per_file.groupBy("header").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if("accepted").alias("accepted_files"),
        F.sum("records").cast("long").alias("records"),
    )


def upload_header_variants_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return header_variants(upload_files(spark, tables_dir))


def repeated_content(files: DataFrame) -> DataFrame:
    """Landed files whose content equals that of an earlier landing, under
    any name: ``file_id, path, first_file_id`` (the earliest landing, by
    landed_at then file_id, with the same content).

    Content is compared by its SHA-256 digest, so only 32-byte digests cross
    the network, never the text. The first landing per digest is an
    aggregate with a partial step: a content landed thousands of times
    (empty files, say) costs one row per task before the shuffle. The digest
    table (one small row per distinct content) is then joined back.
    """
    keyed = files.select("file_id", "path", "landed_at", F.sha2("content", 256).alias("_d"))
    first = keyed.groupBy("_d").agg(F.min(F.struct("landed_at", "file_id")).alias("_f"))
    later = F.struct("landed_at", "file_id") > F.col("_f")
    return keyed.join(first, "_d").where(later).select(
        "file_id", "path", F.col("_f.file_id").alias("first_file_id")
    )


UPLOAD_REPEATED_CONTENT_SQL = """
SELECT file_id, path, first_file_id FROM (
  SELECT file_id, path, landed_at,
         FIRST_VALUE(file_id) OVER (PARTITION BY content ORDER BY landed_at, file_id) AS first_file_id
  FROM upload_files)
WHERE file_id <> first_file_id
"""


def upload_repeated_content_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return repeated_content(upload_files(spark, tables_dir))
