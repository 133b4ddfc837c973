"""The analyses on a chart-shaped view derived from the orders table, with
nulls, mixed case, padding, repeated titles and ties, against known answers."""

import pytest

from chartlake.plans import analyses as A
from chartlake.plans.chart import clean_sales

GAMES_SQL = """
WITH k AS (
  SELECT o_orderkey AS id, o_custkey AS c, CAST(o_orderdate AS DATE) AS d,
         CASE WHEN o_orderkey % 7 <> 0 THEN (o_orderkey * 37 + o_custkey) % 401 END AS na,
         CASE WHEN o_orderkey % 3 <> 0 THEN (o_orderkey * 53 + o_custkey) % 211 END AS jp,
         CASE WHEN o_orderkey % 5 <> 0 THEN (o_orderkey * 71 + o_custkey) % 307 END AS pal,
         CASE WHEN o_orderkey % 4 <> 0 THEN (o_orderkey * 89 + o_custkey) % 101 END AS oth
  FROM orders)
SELECT '/box/' || CAST(id AS STRING) || '.jpg' AS img,
       CASE WHEN id % 97 <> 1 THEN 'Game ' || CAST(id - id % 2 AS STRING) END AS title,
       CASE WHEN id % 89 <> 2 THEN CASE c % 6 WHEN 0 THEN 'PS4' WHEN 1 THEN ' ps4 '
            WHEN 2 THEN 'X360' WHEN 3 THEN 'Wii' WHEN 4 THEN 'DS' ELSE 'PC' END END AS console,
       CASE WHEN id % 83 <> 3 THEN CASE (id + c) % 5 WHEN 0 THEN 'Action' WHEN 1 THEN 'ACTION '
            WHEN 2 THEN 'Sports' WHEN 3 THEN 'Puzzle' ELSE 'Role-Playing' END END AS genre,
       'Pub ' || CAST(c % 40 AS STRING) AS publisher,
       'Dev ' || CAST(c % 90 AS STRING) AS developer,
       CASE WHEN id % 10 = 0 THEN CAST(c % 91 + 10 AS DOUBLE) / 10 END AS critic_score,
       CASE WHEN id % 11 <> 4 THEN CAST(COALESCE(na, 0) + COALESCE(jp, 0)
            + COALESCE(pal, 0) + COALESCE(oth, 0) AS DOUBLE) / 100 END AS total_sales,
       CAST(na AS DOUBLE) / 100 AS na_sales,
       CAST(jp AS DOUBLE) / 100 AS jp_sales,
       CAST(pal AS DOUBLE) / 100 AS pal_sales,
       CAST(oth AS DOUBLE) / 100 AS other_sales,
       CASE WHEN id % 13 <> 5 THEN d END AS release_date,
       CASE WHEN id % 4 = 1 THEN d + 400 END AS last_update
FROM k
"""

# scale: (rows, cleaned rows, best seller, best year, years, console/genre pairs, contrast rows)
EXPECTED = {
    "sf0.001": (1500, 1219, ("Game 1006", 9.26), (1998, 790.53), 8, 42, 1496),
    "sf0.01": (15000, 12170, ("Game 11842", 9.41), (2000, 7957.98), 8, 42, 14960),
}


@pytest.mark.parametrize("scale", sorted(EXPECTED))
def test_known_answers(spark, data_root, scale):
    spark.read.parquet(f"{data_root}/{scale}/orders.parquet").createOrReplaceTempView("orders")
    games = spark.sql(GAMES_SQL)
    rows, cleaned, seller, year, years, pairs, contrast = EXPECTED[scale]
    prepared = A.prepare_sales(games)
    assert prepared.count() == rows
    assert clean_sales(games).count() == cleaned
    best = A.best_seller(prepared).collect()[0]
    assert (best.title, best.total_sales) == seller
    top_year = A.best_year(prepared).collect()[0]
    assert (top_year.year, round(top_year.total_sales, 2)) == year
    assert A.sales_by_year(prepared).count() == years
    assert A.games_by_console_genre(prepared).count() == pairs
    assert A.regional_contrast(prepared).count() == contrast
