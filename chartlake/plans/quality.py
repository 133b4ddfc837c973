"""Row-level rules and data-quality views of the chart table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.sums import SUM_SCALE, exact_sum, scaled
from chartlake.functions.text import key_text, normalize_text
from chartlake.operators.cleaning import drop_incomplete, duplicate_rows, fill_missing, null_counts, null_mask
from chartlake.operators.ranking import count_by, preview
from chartlake.plans.analyses import PREPARED_SQL, chart_rows, prepared_rows
from chartlake.plans.chart import clean_sales
from chartlake.schema import CHART_ROWS_SCHEMA, REGION_COLUMNS, REQUIRED
from chartlake.streaming.chart_stream import LATE_STATE_SCHEMA, flag_late_batch


def _exact(expr: str) -> str:
    return f"CAST(SUM(CAST(ROUND(({expr}) * 1000000) AS BIGINT)) AS DOUBLE) / 1000000"


# --- cleaning steps on their own ---------------------------------------------


def drop_incomplete_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows having title, total_sales (a number), release_date, console and genre."""
    return drop_incomplete(chart_rows(spark, tables_dir), REQUIRED)


DROP_INCOMPLETE_SQL = """
SELECT * FROM chart_rows
WHERE title IS NOT NULL AND total_sales IS NOT NULL AND NOT isnan(total_sales)
  AND release_date IS NOT NULL AND console IS NOT NULL AND genre IS NOT NULL
"""


def fill_regions_zero(raw: DataFrame) -> DataFrame:
    """Regional sales null or NaN become 0; total_sales and critic_score untouched."""
    return fill_missing(raw, 0.0, REGION_COLUMNS)


FILL_REGIONS_ZERO_SQL = """
SELECT * REPLACE (
  COALESCE(CASE WHEN isnan(na_sales) THEN 0 ELSE na_sales END, 0) AS na_sales,
  COALESCE(CASE WHEN isnan(jp_sales) THEN 0 ELSE jp_sales END, 0) AS jp_sales,
  COALESCE(CASE WHEN isnan(pal_sales) THEN 0 ELSE pal_sales END, 0) AS pal_sales,
  COALESCE(CASE WHEN isnan(other_sales) THEN 0 ELSE other_sales END, 0) AS other_sales)
FROM chart_rows
"""


def fill_regions_zero_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fill_regions_zero(chart_rows(spark, tables_dir))


def normalized_text(raw: DataFrame) -> DataFrame:
    """``img, console, genre`` with console and genre as cleaning normalizes them."""
    return raw.select("img", normalize_text("console").alias("console"), normalize_text("genre").alias("genre"))


NORMALIZE_TEXT_SQL = """
SELECT img, trim(lower(console), ' ') AS console, trim(lower(genre), ' ') AS genre FROM chart_rows
"""


def normalize_text_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return normalized_text(chart_rows(spark, tables_dir))


CLEAN_CHART_ROWS_SQL = """
SELECT * REPLACE (
         COALESCE(CASE WHEN isnan(na_sales) THEN 0 ELSE na_sales END, 0) AS na_sales,
         COALESCE(CASE WHEN isnan(jp_sales) THEN 0 ELSE jp_sales END, 0) AS jp_sales,
         COALESCE(CASE WHEN isnan(pal_sales) THEN 0 ELSE pal_sales END, 0) AS pal_sales,
         COALESCE(CASE WHEN isnan(other_sales) THEN 0 ELSE other_sales END, 0) AS other_sales,
         trim(lower(console), ' ') AS console, trim(lower(genre), ' ') AS genre),
       CAST(year(release_date) AS INTEGER) AS release_year
FROM chart_rows
WHERE title IS NOT NULL AND total_sales IS NOT NULL AND NOT isnan(total_sales)
  AND release_date IS NOT NULL AND console IS NOT NULL AND genre IS NOT NULL
"""


def clean_chart_rows_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The chart table after the cleaning rules, plus ``release_year``."""
    return clean_sales(chart_rows(spark, tables_dir))


def clean_console_genre_counts(cleaned: DataFrame) -> DataFrame:
    """Rows per (console, genre) after cleaning merged spelling variants."""
    return count_by(cleaned, ["console", "genre"]).orderBy(F.desc("count"), "console", "genre")


CLEAN_CONSOLE_GENRE_COUNTS_SQL = f"""
SELECT console, genre, COUNT(*) AS count FROM ({CLEAN_CHART_ROWS_SQL}) GROUP BY ALL
"""


def clean_console_genre_counts_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_console_genre_counts(clean_sales(chart_rows(spark, tables_dir)))


def clean_sales_by_year(cleaned: DataFrame) -> DataFrame:
    """Summed worldwide sales per release year of the cleaned rows, ascending."""
    return (
        cleaned.groupBy("release_year")
        .agg(exact_sum("total_sales").alias("total_sales"))
        .orderBy(F.asc_nulls_first("release_year"))
    )


CLEAN_SALES_BY_YEAR_SQL = f"""
SELECT release_year, {_exact('total_sales')} AS total_sales FROM ({CLEAN_CHART_ROWS_SQL})
GROUP BY release_year
"""


def clean_sales_by_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_sales_by_year(clean_sales(chart_rows(spark, tables_dir)))


def chart_preview_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Five chart rows, unchanged."""
    return preview(chart_rows(spark, tables_dir), 5)


# --- profiles ----------------------------------------------------------------


def null_mask_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-cell null flags of the prepared rows (measures therefore false)."""
    return null_mask(prepared_rows(spark, tables_dir))


NULL_MASK_SQL = f"""
SELECT img IS NULL AS img, title IS NULL AS title, console IS NULL AS console,
       genre IS NULL AS genre, publisher IS NULL AS publisher, developer IS NULL AS developer,
       critic_score IS NULL AS critic_score, total_sales IS NULL AS total_sales,
       na_sales IS NULL AS na_sales, jp_sales IS NULL AS jp_sales, pal_sales IS NULL AS pal_sales,
       other_sales IS NULL AS other_sales, release_date IS NULL AS release_date,
       last_update IS NULL AS last_update, source_file IS NULL AS source_file,
       landed_at IS NULL AS landed_at, year IS NULL AS year
FROM ({PREPARED_SQL})
"""


def _null_counts_sql() -> str:
    parts = []
    for f in CHART_ROWS_SCHEMA.fields:
        nans = f"COUNT(*) FILTER (WHERE isnan({f.name}))" if f.dataType.simpleString() == "double" else "0"
        parts.append(
            f"SELECT '{f.name}' AS column_name, COUNT(*) FILTER (WHERE {f.name} IS NULL) AS nulls, "
            f"CAST({nans} AS BIGINT) AS nans FROM chart_rows"
        )
    return "\nUNION ALL\n".join(parts)


NULL_COUNTS_SQL = _null_counts_sql()


def null_counts_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Null and NaN cells per column of the chart table."""
    return null_counts(chart_rows(spark, tables_dir))


def duplicate_chart_rows_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Chart rows occurring more than once, with their number of copies."""
    return duplicate_rows(chart_rows(spark, tables_dir), "copies")


DUPLICATE_CHART_ROWS_SQL = """
SELECT *, COUNT(*) AS copies FROM chart_rows GROUP BY ALL HAVING COUNT(*) >= 2
"""


def sales_total_mismatch(raw: DataFrame, tolerance: float = 0.05, exact: bool = False) -> DataFrame:
    """Rows whose worldwide total differs from the sum of their regional
    numbers (missing or NaN regions count 0) by more than ``tolerance``.

    Only rows with a numeric total and at least one numeric region count.
    By default the difference is computed in double arithmetic, regions
    added in NA, JP, PAL, Other order. ``exact=True`` compares whole
    millionths instead, so a difference of exactly ``tolerance`` never
    exceeds it.
    """
    def num(c):
        return F.when(~F.isnan(c), F.col(c))

    any_region = None
    region_sum = None
    for c in REGION_COLUMNS:
        has = num(c).isNotNull()
        any_region = has if any_region is None else (any_region | has)
        term = F.coalesce(num(c), F.lit(0.0))
        region_sum = term if region_sum is None else (region_sum + term)
    out = raw.where(num("total_sales").isNotNull() & any_region).select(
        "img", "total_sales", region_sum.alias("region_sum")
    )
    out = out.withColumn("difference", F.col("total_sales") - F.col("region_sum"))
    if not exact:
        return out.where(F.abs(F.col("difference")) > F.lit(tolerance))
    units = scaled("total_sales")
    for c in REGION_COLUMNS:
        units = units - F.coalesce(scaled(F.col(c)), F.lit(0))
    limit = F.round(F.lit(tolerance) * F.lit(10.0**SUM_SCALE)).cast("long")
    checked = raw.where(num("total_sales").isNotNull() & any_region).select(
        "img", "total_sales", region_sum.alias("region_sum"), units.alias("_u")
    )
    return checked.where(F.abs(F.col("_u")) > limit).select(
        "img", "total_sales", "region_sum", (F.col("_u") / F.lit(10.0**SUM_SCALE)).alias("difference")
    )


def _num_sql(c: str) -> str:
    return f"CASE WHEN NOT isnan({c}) THEN {c} END"


SALES_TOTAL_MISMATCH_SQL = f"""
SELECT img, total_sales, region_sum, total_sales - region_sum AS difference FROM (
  SELECT img, total_sales,
         COALESCE({_num_sql('na_sales')}, 0) + COALESCE({_num_sql('jp_sales')}, 0)
           + COALESCE({_num_sql('pal_sales')}, 0) + COALESCE({_num_sql('other_sales')}, 0) AS region_sum
  FROM chart_rows
  WHERE {_num_sql('total_sales')} IS NOT NULL
    AND ({_num_sql('na_sales')} IS NOT NULL OR {_num_sql('jp_sales')} IS NOT NULL
         OR {_num_sql('pal_sales')} IS NOT NULL OR {_num_sql('other_sales')} IS NOT NULL))
WHERE abs(total_sales - region_sum) > 0.05
"""


def sales_total_mismatch_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_total_mismatch(chart_rows(spark, tables_dir))


def release_date_anomalies(raw: DataFrame) -> DataFrame:
    """Rows with an implausible date: 'placeholder' (1970-01-01 release),
    'future' (released after the landing day) or 'update_before_release';
    the first that applies. Null dates trigger nothing."""
    anomaly = (
        F.when(F.col("release_date") == F.lit("1970-01-01").cast("date"), F.lit("placeholder"))
        .when(F.col("release_date") > F.to_date("landed_at"), F.lit("future"))
        .when(F.col("last_update") < F.col("release_date"), F.lit("update_before_release"))
    )
    return raw.select("img", "release_date", "last_update", anomaly.alias("anomaly")).where(
        F.col("anomaly").isNotNull()
    )


RELEASE_DATE_ANOMALIES_SQL = """
SELECT img, release_date, last_update, anomaly FROM (
  SELECT img, release_date, last_update,
         CASE WHEN release_date = DATE '1970-01-01' THEN 'placeholder'
              WHEN release_date > CAST(landed_at AS DATE) THEN 'future'
              WHEN last_update < release_date THEN 'update_before_release' END AS anomaly
  FROM chart_rows)
WHERE anomaly IS NOT NULL
"""


def release_date_anomalies_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return release_date_anomalies(chart_rows(spark, tables_dir))


# --- approximate and sampled views -------------------------------------------


def approx_distinct_titles_by_console(raw: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct titles per console key (HyperLogLog++, one pass).

    Each task keeps a fixed-size sketch per console, so a hot console costs
    no more shuffle than a rare one.
    """
    return (
        raw.select(key_text("console").alias("console"), "title")
        .where(F.col("console").isNotNull())
        .groupBy("console")
        .agg(F.approx_count_distinct("title", rsd).cast("double").alias("distinct_titles"))
    )


def approx_distinct_titles_by_console_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_titles_by_console(chart_rows(spark, tables_dir))


def approx_sales_quantiles_by_genre(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per genre key: rows with a numeric total and approximate p50/p90/p99 of
    total_sales (values of the group, rank error about 1/accuracy)."""
    q = F.percentile_approx("total_sales", F.array(F.lit(0.5), F.lit(0.9), F.lit(0.99)), accuracy)
    return (
        raw.select(key_text("genre").alias("genre"), "total_sales")
        .where(F.col("genre").isNotNull() & F.col("total_sales").isNotNull() & ~F.isnan("total_sales"))
        .groupBy("genre")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("genre", "rows", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def approx_sales_quantiles_by_genre_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_sales_quantiles_by_genre(chart_rows(spark, tables_dir))


def heavy_publishers(raw: DataFrame, share: float = 0.0075) -> DataFrame:
    """Publishers holding at least ``share`` of the rows that have a publisher.

    One grouped count with partial aggregation (so the hot placeholder is
    counted per task, not shuffled row by row); the total is a scalar
    subquery, not a join. Counts are exact, which satisfies any tolerance;
    the default cut sits between the must-list (1%) and must-not-list (0.5%)
    bounds.
    """
    named = raw.where(F.col("publisher").isNotNull())
    total = named.agg(F.count(F.lit(1))).scalar()
    counts = named.groupBy("publisher").agg(F.count(F.lit(1)).alias("rows"))
    return counts.withColumn("share", F.col("rows") / total).where(F.col("share") >= F.lit(share))


APPROX_TOP_PUBLISHERS_SQL = """
SELECT publisher, COUNT(*) AS rows,
       COUNT(*) / (SELECT COUNT(publisher) FROM chart_rows) AS share
FROM chart_rows WHERE publisher IS NOT NULL GROUP BY publisher
HAVING COUNT(*) >= 0.0075 * (SELECT COUNT(publisher) FROM chart_rows)
"""


def approx_top_publishers_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return heavy_publishers(chart_rows(spark, tables_dir))


def sample_rows(raw: DataFrame, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Bernoulli sample of rows read from files: each is kept independently with ``fraction``.

    A row's fate follows from ``seed``, its file's name and its number there, so
    the sample is the same however the input is split over tasks. Repeated rows
    are decided one by one.
    """
    draw = F.pmod(F.xxhash64(F.lit(seed), "_metadata.file_name", "_metadata.row_index"), F.lit(1 << 40))
    return raw.where(draw < F.lit(int(fraction * (1 << 40))))


def sampled_chart_rows_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sample_rows(chart_rows(spark, tables_dir))


def late_sightings(raw: DataFrame) -> DataFrame:
    """Rows landing after an earlier landing of the same release reported a
    newer refresh: ``img, source_file, landed_at, last_update, newer_update``.

    The batch counterpart of the streaming job: the table is reduced to one
    row per (img, landing time) before the window, so a release with many
    sightings costs one row per landing.
    """
    empty = raw.sparkSession.createDataFrame([], LATE_STATE_SCHEMA)
    rows = raw.select("img", "source_file", "landed_at", "last_update")
    return flag_late_batch(rows, empty)[0]


def late_sightings_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return late_sightings(chart_rows(spark, tables_dir))


def refresh_lag_by_console(raw: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per console key: rows having both dates, and the approximate median
    and 90th percentile of days from release_date to last_update (negative
    when the refresh predates the release). Percentiles use a sketch per
    task, so a large console is never gathered into one task."""
    days = F.datediff("last_update", "release_date")
    q = F.percentile_approx(F.col("days"), F.array(F.lit(0.5), F.lit(0.9)), accuracy)
    return (
        raw.select(key_text("console").alias("console"), days.alias("days"))
        .where(F.col("console").isNotNull() & F.col("days").isNotNull())
        .groupBy("console")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("console", "rows", F.col("q")[0].alias("median_days"), F.col("q")[1].alias("p90_days"))
    )


def refresh_lag_by_console_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return refresh_lag_by_console(chart_rows(spark, tables_dir))
