"""Analyses of the prepared chart rows.

Each analysis is a function of a DataFrame; each ``*_from`` function runs it
on the ``chart_rows`` table of a folder of Parquet tables. Where an analysis
has a single right answer, a DuckDB statement of that answer over the same
tables sits beside it (``*_SQL``), for tests.

Sums of sales are exact to the millionth (see ``chartlake.functions.sums``),
so they do not depend on how rows meet in partial aggregates. Rankings break
ties by the other output columns (ascending, nulls last) so every plan returns
the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions.regions import strongest_region, weakest_region
from chartlake.functions.sums import exact_sum
from chartlake.functions.text import key_text, title_key
from chartlake.operators.ranking import count_by, sum_by, top_k, top_k_per_group
from chartlake.operators.snapshot import latest_per_key
from chartlake.plans.chart import prepare_sales
from chartlake.schema import REGION_COLUMNS, REGION_LABELS
from chartlake.sources.tables import load_table

# A sighting's recency: latest refresh first, then latest landing, then file name.
SIGHTING_ORDER = ["last_update", "landed_at", "source_file"]

# The prepared rows in DuckDB terms, shared by the statements below.
PREPARED_SQL = """
  SELECT * REPLACE (
           COALESCE(CASE WHEN isnan(total_sales) THEN 0 ELSE total_sales END, 0) AS total_sales,
           COALESCE(CASE WHEN isnan(na_sales) THEN 0 ELSE na_sales END, 0) AS na_sales,
           COALESCE(CASE WHEN isnan(jp_sales) THEN 0 ELSE jp_sales END, 0) AS jp_sales,
           COALESCE(CASE WHEN isnan(pal_sales) THEN 0 ELSE pal_sales END, 0) AS pal_sales,
           COALESCE(CASE WHEN isnan(other_sales) THEN 0 ELSE other_sales END, 0) AS other_sales),
         CAST(year(release_date) AS INTEGER) AS year
  FROM chart_rows
"""


def _exact(expr: str) -> str:
    """DuckDB: the exact-to-the-millionth sum of ``expr``."""
    return f"CAST(SUM(CAST(ROUND(({expr}) * 1000000) AS BIGINT)) AS DOUBLE) / 1000000"


def chart_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "chart_rows")


def prepared_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepare_sales(chart_rows(spark, tables_dir))


PREPARE_CHART_ROWS_SQL = "SELECT * FROM (" + PREPARED_SQL + ")"


def prepare_chart_rows_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every chart row, measures zero-filled, plus ``year``."""
    return prepared_rows(spark, tables_dir)


def title_sales(prepared: DataFrame) -> DataFrame:
    """``title, total_sales`` of every prepared row (a plain projection)."""
    return prepared.select("title", "total_sales")


TITLE_SALES_SQL = f"SELECT title, total_sales FROM ({PREPARED_SQL})"


def title_sales_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_sales(prepared_rows(spark, tables_dir))


# --- the nine report analyses -------------------------------------------------


def best_seller(prepared: DataFrame) -> DataFrame:
    """The one row with the highest worldwide sales: ``title, total_sales``.

    Rows, not titles, are ranked: one title's consoles are not added up.
    """
    return top_k(prepared, "total_sales", 1, keep=["title", "total_sales"], ties=["title"])


BEST_SELLER_SQL = f"""
SELECT title, total_sales FROM ({PREPARED_SQL})
ORDER BY total_sales DESC, title ASC NULLS LAST LIMIT 1
"""


def best_seller_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_seller(prepared_rows(spark, tables_dir))


def sales_by_year(prepared: DataFrame) -> DataFrame:
    """Summed worldwide sales per release year, ascending, the null year first.

    Years without rows are absent. Partial sums per task, one small shuffle.
    """
    return sum_by(prepared, ["year"], "total_sales").orderBy(F.asc_nulls_first("year"))


SALES_BY_YEAR_SQL = f"""
SELECT year, {_exact('total_sales')} AS total_sales
FROM ({PREPARED_SQL}) GROUP BY year ORDER BY year NULLS FIRST
"""


def sales_by_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_year(prepared_rows(spark, tables_dir))


def best_year(prepared: DataFrame) -> DataFrame:
    """The release year with the highest summed sales (the null year may win)."""
    sums = sum_by(prepared, ["year"], "total_sales")
    return top_k(sums, "total_sales", 1, keep=["year", "total_sales"], ties=["year"])


BEST_YEAR_SQL = f"""
SELECT year, total_sales FROM (
  SELECT year, {_exact('total_sales')} AS total_sales FROM ({PREPARED_SQL}) GROUP BY year)
ORDER BY total_sales DESC, year ASC NULLS LAST LIMIT 1
"""


def best_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_year(prepared_rows(spark, tables_dir))


def games_by_console_genre(prepared: DataFrame) -> DataFrame:
    """Rows per (console, genre) exactly as spelled, largest first."""
    return count_by(prepared, ["console", "genre"]).orderBy(
        F.desc("count"), F.asc_nulls_last("console"), F.asc_nulls_last("genre")
    )


GAMES_BY_CONSOLE_GENRE_SQL = """
SELECT console, genre, COUNT(*) AS count FROM chart_rows GROUP BY console, genre
ORDER BY count DESC
"""


def games_by_console_genre_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return games_by_console_genre(prepared_rows(spark, tables_dir))


def with_region_labels(df: DataFrame) -> DataFrame:
    """Append ``max_region`` and ``min_region`` (NA, JP, PAL, Other)."""
    return df.withColumns({"max_region": strongest_region(), "min_region": weakest_region()})


def regional_contrast(prepared: DataFrame) -> DataFrame:
    """Rows whose strongest and weakest region differ: every row unless all
    four regions are equal. A filter and a projection; no shuffle."""
    return (
        with_region_labels(prepared)
        .where(F.col("max_region") != F.col("min_region"))
        .select("title", "max_region", "min_region")
    )


def _extreme_region_sql(op: str) -> str:
    """DuckDB spelling of the region label rule: the first region whose value
    compares ``op`` against every other region, else the last label."""
    pairs = list(zip(REGION_LABELS, REGION_COLUMNS))
    arms = []
    for label, col in pairs[:-1]:
        cond = " AND ".join(f"{col} {op} {other}" for _, other in pairs if other != col)
        arms.append(f"WHEN {cond} THEN '{label}'")
    return "CASE " + " ".join(arms) + f" ELSE '{pairs[-1][0]}' END"


_MAX_REGION_SQL = _extreme_region_sql(">=")
_MIN_REGION_SQL = _extreme_region_sql("<=")

REGIONAL_CONTRAST_SQL = f"""
SELECT title, max_region, min_region FROM (
  SELECT title, {_MAX_REGION_SQL} AS max_region, {_MIN_REGION_SQL} AS min_region
  FROM ({PREPARED_SQL}))
WHERE max_region <> min_region
"""


def regional_contrast_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_contrast(prepared_rows(spark, tables_dir))


def top_region(prepared: DataFrame, measure: str, k: int = 10) -> DataFrame:
    """The ``k`` rows with the largest ``measure``: ``title, <measure>``."""
    return top_k(prepared, measure, k, keep=["title", measure], ties=["title"])


def _top_region_sql(measure: str) -> str:
    return f"""
SELECT title, {measure} FROM ({PREPARED_SQL})
ORDER BY {measure} DESC, title ASC NULLS LAST LIMIT 10
"""


TOP_NA_SQL = _top_region_sql("na_sales")
TOP_JP_SQL = _top_region_sql("jp_sales")
TOP_PAL_SQL = _top_region_sql("pal_sales")
TOP_OTHER_SQL = _top_region_sql("other_sales")


def top_na_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_region(prepared_rows(spark, tables_dir), "na_sales")


def top_jp_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_region(prepared_rows(spark, tables_dir), "jp_sales")


def top_pal_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_region(prepared_rows(spark, tables_dir), "pal_sales")


def top_other_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_region(prepared_rows(spark, tables_dir), "other_sales")


# --- region labels on raw values ---------------------------------------------


def strongest_region_of(raw: DataFrame) -> DataFrame:
    """``img, max_region`` on raw values: any null region gives 'Other'."""
    return raw.select("img", strongest_region().alias("max_region"))


def weakest_region_of(raw: DataFrame) -> DataFrame:
    """``img, min_region`` on raw values: any null region gives 'Other'."""
    return raw.select("img", weakest_region().alias("min_region"))


STRONGEST_REGION_SQL = f"SELECT img, {_MAX_REGION_SQL} AS max_region FROM chart_rows"
WEAKEST_REGION_SQL = f"SELECT img, {_MIN_REGION_SQL} AS min_region FROM chart_rows"


def strongest_region_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strongest_region_of(chart_rows(spark, tables_dir))


def weakest_region_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weakest_region_of(chart_rows(spark, tables_dir))


def strongest_region_counts_by_year(prepared: DataFrame) -> DataFrame:
    """How many prepared rows each region leads, per release year."""
    return (
        prepared.select("year", strongest_region().alias("max_region"))
        .groupBy("year", "max_region")
        .agg(F.count(F.lit(1)).alias("rows"))
    )


STRONGEST_REGION_COUNTS_BY_YEAR_SQL = f"""
SELECT year, {_MAX_REGION_SQL} AS max_region, COUNT(*) AS rows
FROM ({PREPARED_SQL}) GROUP BY ALL
"""


def strongest_region_counts_by_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return strongest_region_counts_by_year(prepared_rows(spark, tables_dir))


# --- grouped views -----------------------------------------------------------


def console_year_sales(prepared: DataFrame) -> DataFrame:
    """Sales and rows per normalized console and release year (nulls as groups)."""
    return prepared.groupBy(key_text("console").alias("console"), "year").agg(
        exact_sum("total_sales").alias("total_sales"), F.count(F.lit(1)).alias("rows")
    )


# DuckDB spelling of the console and genre keys: space, tab and no-break space trimmed.
_KEY_EDGE_CHARS = " \t\u00a0"
_CONSOLE_KEY_SQL = f"lower(trim(console, '{_KEY_EDGE_CHARS}'))"
_GENRE_KEY_SQL = f"lower(trim(genre, '{_KEY_EDGE_CHARS}'))"

CONSOLE_YEAR_SALES_SQL = f"""
SELECT {_CONSOLE_KEY_SQL} AS console, year, {_exact('total_sales')} AS total_sales,
       COUNT(*) AS rows
FROM ({PREPARED_SQL}) GROUP BY ALL
"""


def console_year_sales_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return console_year_sales(prepared_rows(spark, tables_dir))


def publisher_leaderboard(prepared: DataFrame) -> DataFrame:
    """Per publisher (exact text, null a group): sales, rows, distinct titles.

    The distinct count is planned as a grouping on (publisher, title) first,
    so the hot placeholder publisher is spread over its titles.
    """
    return (
        prepared.groupBy("publisher")
        .agg(
            exact_sum("total_sales").alias("total_sales"),
            F.count(F.lit(1)).alias("rows"),
            F.countDistinct("title").alias("titles"),
        )
        .orderBy(F.desc("total_sales"), F.asc_nulls_last("publisher"))
    )


PUBLISHER_LEADERBOARD_SQL = f"""
SELECT publisher, {_exact('total_sales')} AS total_sales, COUNT(*) AS rows,
       COUNT(DISTINCT title) AS titles
FROM ({PREPARED_SQL}) GROUP BY publisher
"""


def publisher_leaderboard_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return publisher_leaderboard(prepared_rows(spark, tables_dir))


def title_totals_across_consoles(prepared: DataFrame) -> DataFrame:
    """Worldwide sales of each title (case and edge white space ignored)
    summed over its consoles, with its distinct console keys and rows."""
    return (
        prepared.where(F.col("title").isNotNull())
        .groupBy(title_key("title").alias("title_key"))
        .agg(
            exact_sum("total_sales").alias("total_sales"),
            F.countDistinct(key_text("console")).alias("consoles"),
            F.count(F.lit(1)).alias("rows"),
        )
    )


# Unicode white space at a title's edges, in DuckDB's regular-expression syntax.
_TITLE_EDGE_SQL = "'^[\\s\\pZ\\x{0B}\\x{85}]+|[\\s\\pZ\\x{0B}\\x{85}]+$'"

TITLE_TOTALS_ACROSS_CONSOLES_SQL = f"""
SELECT lower(regexp_replace(title, {_TITLE_EDGE_SQL}, '', 'g')) AS title_key,
       {_exact('total_sales')} AS total_sales,
       COUNT(DISTINCT {_CONSOLE_KEY_SQL}) AS consoles, COUNT(*) AS rows
FROM ({PREPARED_SQL}) WHERE title IS NOT NULL GROUP BY 1
"""


def title_totals_across_consoles_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return title_totals_across_consoles(prepared_rows(spark, tables_dir))


def best_seller_per_year(prepared: DataFrame) -> DataFrame:
    """The best-selling row of each release year (null year included).

    An aggregate, not a window: ``min_by`` over (-sales, title) has a partial
    step, so a year with many rows is reduced per task. Ties go to the
    smallest title.
    """
    key = F.struct(-F.col("total_sales"), F.col("title"))
    return prepared.groupBy("year").agg(
        F.min_by("title", key).alias("title"), F.max("total_sales").alias("total_sales")
    )


BEST_SELLER_PER_YEAR_SQL = f"""
SELECT year, title, total_sales FROM (
  SELECT year, title, total_sales,
         ROW_NUMBER() OVER (PARTITION BY year ORDER BY total_sales DESC, title ASC NULLS FIRST) AS rn
  FROM ({PREPARED_SQL}))
WHERE rn = 1
"""


def best_seller_per_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return best_seller_per_year(prepared_rows(spark, tables_dir))


def top_titles_per_console(prepared: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best-selling rows on each normalized console, ranked 1..k."""
    keyed = prepared.select(key_text("console").alias("console"), "title", "total_sales").where(
        F.col("console").isNotNull()
    )
    ranked = top_k_per_group(keyed, ["console"], "total_sales", k, ties=["title"])
    return ranked.select("console", F.col("rank").cast("int"), "title", "total_sales")


TOP_TITLES_PER_CONSOLE_SQL = f"""
SELECT console, CAST(rank AS INTEGER) AS rank, title, total_sales FROM (
  SELECT {_CONSOLE_KEY_SQL} AS console, title, total_sales,
         ROW_NUMBER() OVER (PARTITION BY {_CONSOLE_KEY_SQL}
                            ORDER BY total_sales DESC, title ASC NULLS LAST) AS rank
  FROM ({PREPARED_SQL}) WHERE console IS NOT NULL)
WHERE rank <= 3
"""


def top_titles_per_console_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_titles_per_console(prepared_rows(spark, tables_dir))


def regional_share_by_year(prepared: DataFrame) -> DataFrame:
    """Per release year: summed regional sales and each region's share."""
    sums = prepared.groupBy("year").agg(
        exact_sum("na_sales").alias("na"),
        exact_sum("jp_sales").alias("jp"),
        exact_sum("pal_sales").alias("pal"),
        exact_sum("other_sales").alias("other"),
    )
    whole = F.col("na") + F.col("jp") + F.col("pal") + F.col("other")
    shares = {f"{r}_share": F.when(whole != 0, F.col(r) / whole) for r in ("na", "jp", "pal", "other")}
    return sums.withColumns(shares)


REGIONAL_SHARE_BY_YEAR_SQL = f"""
SELECT year, na, jp, pal, other,
       CASE WHEN na + jp + pal + other <> 0 THEN na / (na + jp + pal + other) END AS na_share,
       CASE WHEN na + jp + pal + other <> 0 THEN jp / (na + jp + pal + other) END AS jp_share,
       CASE WHEN na + jp + pal + other <> 0 THEN pal / (na + jp + pal + other) END AS pal_share,
       CASE WHEN na + jp + pal + other <> 0 THEN other / (na + jp + pal + other) END AS other_share
FROM (SELECT year, {_exact('na_sales')} AS na, {_exact('jp_sales')} AS jp,
             {_exact('pal_sales')} AS pal, {_exact('other_sales')} AS other
      FROM ({PREPARED_SQL}) GROUP BY year)
"""


def regional_share_by_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return regional_share_by_year(prepared_rows(spark, tables_dir))


def console_lifecycle(prepared: DataFrame) -> DataFrame:
    """Per normalized console: first and last release year, peak sales year
    (earliest on ties) and distinct releases (img)."""
    rows = prepared.select(key_text("console").alias("console"), "year", "total_sales", "img").where(
        F.col("console").isNotNull() & F.col("year").isNotNull()
    )
    yearly = rows.groupBy("console", "year").agg(exact_sum("total_sales").alias("sales"))
    span = yearly.groupBy("console").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.min_by("year", F.struct(-F.col("sales"), F.col("year"))).alias("peak_year"),
    )
    releases = rows.groupBy("console").agg(F.countDistinct("img").alias("releases"))
    return span.join(releases, "console").select(
        "console", "first_year", "last_year", "peak_year", "releases"
    )


CONSOLE_LIFECYCLE_SQL = f"""
WITH r AS (SELECT {_CONSOLE_KEY_SQL} AS console, year, total_sales, img FROM ({PREPARED_SQL})
           WHERE console IS NOT NULL AND year IS NOT NULL),
     y AS (SELECT console, year, {_exact('total_sales')} AS sales FROM r GROUP BY ALL),
     p AS (SELECT console, year AS peak_year, ROW_NUMBER() OVER (
             PARTITION BY console ORDER BY sales DESC, year ASC) AS rn FROM y)
SELECT console, MIN(year) AS first_year, MAX(year) AS last_year,
       (SELECT peak_year FROM p WHERE p.console = r.console AND rn = 1) AS peak_year,
       COUNT(DISTINCT img) AS releases
FROM r GROUP BY console
"""


def console_lifecycle_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return console_lifecycle(prepared_rows(spark, tables_dir))


def critic_score_bands(raw: DataFrame) -> DataFrame:
    """Per whole-point critic score band: rows, rows with sales and their
    mean worldwide sales. Missing sales are not treated as 0."""
    scored = raw.where(F.col("critic_score").isNotNull() & ~F.isnan("critic_score"))
    has_sales = F.col("total_sales").isNotNull() & ~F.isnan("total_sales")
    return scored.groupBy(F.floor("critic_score").try_cast("int").alias("band")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(has_sales).alias("rows_with_sales"),
        (exact_sum(F.when(has_sales, F.col("total_sales"))) / F.count_if(has_sales)).alias(
            "avg_total_sales"
        ),
    )


CRITIC_SCORE_BANDS_SQL = f"""
SELECT CAST(floor(critic_score) AS INTEGER) AS band, COUNT(*) AS rows,
       COUNT(*) FILTER (WHERE total_sales IS NOT NULL AND NOT isnan(total_sales)) AS rows_with_sales,
       {_exact("CASE WHEN NOT isnan(total_sales) THEN total_sales END")}
         / NULLIF(COUNT(*) FILTER (WHERE total_sales IS NOT NULL AND NOT isnan(total_sales)), 0)
         AS avg_total_sales
FROM chart_rows WHERE critic_score IS NOT NULL AND NOT isnan(critic_score) GROUP BY 1
"""


def critic_score_bands_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return critic_score_bands(chart_rows(spark, tables_dir))


def genre_year_growth(prepared: DataFrame) -> DataFrame:
    """Year-over-year change of summed sales per normalized genre.

    ``prev_total_sales`` is the same genre's sum for the year before (null
    when that year has no rows); ``growth`` is null when prev is null or 0.
    The window runs over the aggregated (genre, year) rows only.
    """
    yearly = (
        prepared.select(key_text("genre").alias("genre"), "year", "total_sales")
        .where(F.col("genre").isNotNull() & F.col("year").isNotNull())
        .groupBy("genre", "year")
        .agg(exact_sum("total_sales").alias("total_sales"))
    )
    w = Window.partitionBy("genre").orderBy("year")
    prev = F.when(F.lag("year").over(w) == F.col("year") - 1, F.lag("total_sales").over(w))
    out = yearly.withColumn("prev_total_sales", prev)
    growth = F.when(
        F.col("prev_total_sales").isNotNull() & (F.col("prev_total_sales") != 0),
        F.col("total_sales") / F.col("prev_total_sales") - 1,
    )
    return out.withColumn("growth", growth)


GENRE_YEAR_GROWTH_SQL = f"""
WITH y AS (SELECT {_GENRE_KEY_SQL} AS genre, year, {_exact('total_sales')} AS total_sales
           FROM ({PREPARED_SQL}) WHERE genre IS NOT NULL AND year IS NOT NULL GROUP BY ALL)
SELECT a.genre, a.year, a.total_sales, b.total_sales AS prev_total_sales,
       CASE WHEN b.total_sales <> 0 THEN a.total_sales / b.total_sales - 1 END AS growth
FROM y a LEFT JOIN y b ON a.genre = b.genre AND b.year = a.year - 1
"""


def genre_year_growth_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return genre_year_growth(prepared_rows(spark, tables_dir))


# --- sightings and the latest snapshot ---------------------------------------


def latest_sightings(raw: DataFrame) -> DataFrame:
    """One row per img: its latest sighting (see ``SIGHTING_ORDER``)."""
    return latest_per_key(raw, ["img"], SIGHTING_ORDER)


def snapshot_sales_by_year(raw: DataFrame) -> DataFrame:
    """Sales per release year counting each release once, by its latest sighting."""
    prepared = prepare_sales(latest_sightings(raw))
    return prepared.groupBy("year").agg(
        exact_sum("total_sales").alias("total_sales"), F.count(F.lit(1)).alias("releases")
    )


_WINNER_ORDER_SQL = (
    "last_update DESC NULLS LAST, landed_at DESC, source_file DESC, "
    + ", ".join(
        f"{c} DESC NULLS LAST"
        for c in [
            "title", "console", "genre", "publisher", "developer", "critic_score", "total_sales",
            "na_sales", "jp_sales", "pal_sales", "other_sales", "release_date",
        ]
    )
)

# The latest sighting of each img in DuckDB terms.
LATEST_SIGHTINGS_SQL = f"""
SELECT * EXCLUDE (rn) FROM (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY img ORDER BY {_WINNER_ORDER_SQL}) AS rn FROM chart_rows)
WHERE rn = 1
"""

SNAPSHOT_SALES_BY_YEAR_SQL = f"""
SELECT CAST(year(release_date) AS INTEGER) AS year,
       {_exact("COALESCE(CASE WHEN isnan(total_sales) THEN 0 ELSE total_sales END, 0)")} AS total_sales,
       COUNT(*) AS releases
FROM ({LATEST_SIGHTINGS_SQL}) GROUP BY 1
"""


def snapshot_sales_by_year_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return snapshot_sales_by_year(chart_rows(spark, tables_dir))


def sighting_history(raw: DataFrame) -> DataFrame:
    """Per release: sightings, distinct refresh dates, first and last landing,
    and the best reported worldwide sales (NaN ignored)."""
    number = F.when(~F.isnan("total_sales"), F.col("total_sales"))
    return raw.groupBy("img").agg(
        F.count(F.lit(1)).alias("sightings"),
        F.countDistinct("last_update").alias("updates"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
        F.max(number).alias("max_total_sales"),
    )


SIGHTING_HISTORY_SQL = """
SELECT img, COUNT(*) AS sightings, COUNT(DISTINCT last_update) AS updates,
       MIN(landed_at) AS first_landed, MAX(landed_at) AS last_landed,
       MAX(CASE WHEN NOT isnan(total_sales) THEN total_sales END) AS max_total_sales
FROM chart_rows GROUP BY img
"""


def sighting_history_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sighting_history(chart_rows(spark, tables_dir))
