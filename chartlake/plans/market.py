"""The market as a whole: sales with every subtotal, and titles against their regions' average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.functions.sums import exact_sum
from chartlake.functions.text import key_text
from chartlake.plans.analyses import _CONSOLE_KEY_SQL, _GENRE_KEY_SQL, _KEY_EDGE_CHARS, PREPARED_SQL, _exact, prepared_rows
from chartlake.schema import REGION_COLUMNS, REGION_LABELS

DIMENSIONS = ["console", "genre", "year"]


def sales_cube(prepared: DataFrame) -> DataFrame:
    """Sales, rows and distinct releases by console, genre and year, in all eight combinations.

    ``by_console``, ``by_genre`` and ``by_year`` tell whether a combination
    includes the dimension. So a null console is a value of its own where
    ``by_console`` is true, and stands for all consoles elsewhere. Spelling
    variants of console and genre merge.

    Sales and rows are added up by all three dimensions before they are repeated
    for the eight combinations. Releases that occur with the same values are
    counted together first, so that no release is repeated.
    """
    keyed = prepared.withColumns({"console": key_text("console"), "genre": key_text("genre")})
    flags = [(F.grouping(d) == 0).alias(f"by_{d}") for d in DIMENSIONS]
    group = [f"by_{d}" for d in DIMENSIONS] + DIMENSIONS
    finest = keyed.groupBy(*DIMENSIONS).agg(exact_sum("total_sales").alias("total_sales"), F.count("*").alias("rows"))
    sums = finest.cube(*DIMENSIONS).agg(*flags, exact_sum("total_sales").alias("total_sales"), F.sum("rows").alias("rows"))

    places = keyed.where("img is not null").groupBy("img").agg(F.sort_array(F.collect_set(F.struct(*DIMENSIONS))).alias("places"))
    alike = places.withColumn("id", F.monotonically_increasing_id()).groupBy("places").agg(F.min("id").alias("id"), F.count("*").alias("n"))
    spread = alike.select("id", "n", F.inline("places"))
    levels = [[d for i, d in enumerate(DIMENSIONS) if kept >> i & 1] for kept in range(8)]
    once = spread.groupingSets([[*level, "id", "n"] for level in levels], *DIMENSIONS, "id", "n").agg(*flags)
    releases = once.groupBy(*group).agg(F.sum("n").alias("releases"))
    both = sums.unionByName(releases, allowMissingColumns=True).groupBy(*group)
    return both.agg(F.max("total_sales").alias("total_sales"), F.max("rows").alias("rows"), F.coalesce(F.max("releases"), F.lit(0)).alias("releases"))


SALES_CUBE_SQL = f"""
WITH keyed AS (SELECT {_CONSOLE_KEY_SQL} AS console, {_GENRE_KEY_SQL} AS genre, year, total_sales, img FROM ({PREPARED_SQL}))
SELECT grouping(console) = 0 AS by_console, grouping(genre) = 0 AS by_genre, grouping(year) = 0 AS by_year,
       console, genre, year, {_exact('total_sales')} AS total_sales, count(*) AS rows, count(DISTINCT img) AS releases
FROM keyed GROUP BY CUBE (console, genre, year)
"""


def sales_cube_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_cube(prepared_rows(spark, tables_dir))


def hits_and_misses(prepared: DataFrame) -> DataFrame:
    """The region where each title does best and worst, measured against what the regions buy overall.

    A title's index in a region is the region's share of the title's sales
    divided by its share of all sales: 1 is average. Consoles are added up and
    spelling variants merge; titles without regional sales are left out, and so
    are regions where nothing was sold. Ties go to the first of NA, JP, PAL, Other.
    """
    titles = (
        prepared.where("title is not null").groupBy(key_text("title").alias("title_key"))
        .agg(*(exact_sum(c).alias(c) for c in REGION_COLUMNS)).withColumn("sales", sum(F.col(c) for c in REGION_COLUMNS))
    )
    market = titles.agg(F.struct(*(exact_sum(c).alias(c) for c in REGION_COLUMNS)).alias("market")).scalar()
    titles = titles.where("sales > 0").withColumn("market", market)
    everywhere = sum(F.col(f"market.{c}") for c in REGION_COLUMNS)
    indexes = [
        F.when(F.col(f"market.{c}") != 0, F.struct(
            (F.col(c) / F.col("sales") / (F.col(f"market.{c}") / everywhere)).alias("index"), F.lit(-i).alias("order"), F.lit(label).alias("region")
        ))
        for i, (c, label) in enumerate(zip(REGION_COLUMNS, REGION_LABELS))
    ]
    hit = F.greatest(*indexes)
    lowest = F.array_min(F.transform(F.array_compact(F.array(*indexes)), lambda r: F.struct(r["index"], (-r["order"]).alias("order"), r["region"])))
    return titles.select("title_key", "sales", hit.alias("hit"), lowest.alias("miss")).select(
        "title_key", "sales", F.col("hit.region").alias("hit_region"), F.col("hit.index").alias("hit_index"),
        F.col("miss.region").alias("miss_region"), F.col("miss.index").alias("miss_index"),
    )


_INDEXES_SQL = ", ".join(
    f"{{'index': {c} / sales / (sum({c}) OVER () / sum(sales) OVER ()), 'order': {i}, 'region': '{label}', 'sold': sum({c}) OVER ()}}"
    for i, (c, label) in enumerate(zip(REGION_COLUMNS, REGION_LABELS))
)
REGIONAL_HITS_AND_MISSES_SQL = f"""
WITH titles AS (
    SELECT lower(trim(title, '{_KEY_EDGE_CHARS}')) AS title_key, {', '.join(f'{_exact(c)} AS {c}' for c in REGION_COLUMNS)}
    FROM ({PREPARED_SQL}) WHERE title IS NOT NULL GROUP BY 1
), summed AS (SELECT *, {' + '.join(REGION_COLUMNS)} AS sales FROM titles
), indexed AS (SELECT title_key, sales, list_filter([{_INDEXES_SQL}], lambda r: r.sold <> 0) AS regions FROM summed WHERE sales <> 0)
SELECT title_key, sales,
       list_sort(list_transform(regions, lambda r: (-r.index, r.order, r.region)))[1][3] AS hit_region,
       list_max(list_transform(regions, lambda r: r.index)) AS hit_index,
       list_sort(list_transform(regions, lambda r: (r.index, r.order, r.region)))[1][3] AS miss_region,
       list_min(list_transform(regions, lambda r: r.index)) AS miss_index
FROM indexed WHERE sales > 0
"""


def regional_hits_and_misses_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return hits_and_misses(prepared_rows(spark, tables_dir))


def console_exclusives(prepared: DataFrame) -> DataFrame:
    """Per console: its games, those on no other console, and how much of its sales these bring.

    Titles and consoles merge by their keys; rows without either are left out.
    Rows are first added up by title and console, so a title's consoles are counted
    over few rows. The share is null where nothing was sold.
    """
    both = prepared.where("title is not null and console is not null")
    games = both.groupBy(key_text("title").alias("title"), key_text("console").alias("console")).agg(exact_sum("total_sales").alias("sales"))
    alone = games.groupBy("title").agg(F.count("*").alias("consoles"), F.min("console").alias("console"), exact_sum("sales").alias("sales")).where("consoles = 1")
    count = lambda flag: F.count(F.when(F.col("exclusive") == flag, 1))
    sales = lambda flag: F.coalesce(exact_sum(F.when(F.col("exclusive") == flag, F.col("sales"))), F.lit(0.0))
    parts = games.select("console", "sales", F.lit(False).alias("exclusive")).unionByName(alone.select("console", "sales", F.lit(True).alias("exclusive")))
    return parts.groupBy("console").agg(
        count(False).alias("games"), count(True).alias("exclusive_games"), sales(False).alias("total_sales"), sales(True).alias("exclusive_sales")
    ).withColumn("exclusive_share", F.col("exclusive_sales") / F.nullif("total_sales", F.lit(0.0)))


CONSOLE_EXCLUSIVES_SQL = f"""
WITH keyed AS (
    SELECT lower(trim(title, '{_KEY_EDGE_CHARS}')) AS title, {_CONSOLE_KEY_SQL} AS console, total_sales
    FROM ({PREPARED_SQL}) WHERE title IS NOT NULL AND console IS NOT NULL
), alone AS (SELECT title FROM keyed GROUP BY title HAVING count(DISTINCT console) = 1)
SELECT console, count(DISTINCT k.title) AS games, count(DISTINCT alone.title) AS exclusive_games, {_exact('total_sales')} AS total_sales,
       {_exact('CASE WHEN alone.title IS NULL THEN 0 ELSE total_sales END')} AS exclusive_sales,
       {_exact('CASE WHEN alone.title IS NULL THEN 0 ELSE total_sales END')} / nullif({_exact('total_sales')}, 0) AS exclusive_share
FROM keyed k LEFT JOIN alone ON alone.title = k.title GROUP BY console
"""


def console_exclusives_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return console_exclusives(prepared_rows(spark, tables_dir))
