"""Analyses of the game shop's order lines (``store_orders``).

Amount sums are exact to the millionth, so tie-breaking on sums (region
extremes, top lists) is the same on every plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.functions.sums import exact_sum
from chartlake.operators.ranking import rank_rows, top_k
from chartlake.schema import STORE_REGIONS
from chartlake.sources.tables import load_table


def _exact(expr: str) -> str:
    return f"CAST(SUM(CAST(ROUND(({expr}) * 1000000) AS BIGINT)) AS DOUBLE) / 1000000"


def store_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_table(spark, tables_dir, "store_orders")


def sales_by_region_category(orders: DataFrame) -> DataFrame:
    """Summed line amounts per (region, category) exactly as stored; null when
    every amount of the group is null."""
    return orders.groupBy("region", "category").agg(exact_sum("total_sales").alias("total_sales"))


STORE_SALES_BY_REGION_CATEGORY_SQL = f"""
SELECT region, category, {_exact('total_sales')} AS total_sales FROM store_orders GROUP BY ALL
"""


def store_sales_by_region_category_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales_by_region_category(store_orders(spark, tables_dir))


def lines_by_product(orders: DataFrame) -> DataFrame:
    """Order lines per product, largest first."""
    return orders.groupBy("product").count().orderBy(F.desc("count"), "product")


STORE_LINES_BY_PRODUCT_SQL = "SELECT product, COUNT(*) AS count FROM store_orders GROUP BY product"


def store_lines_by_product_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lines_by_product(store_orders(spark, tables_dir))


def top_products_by_revenue(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` products with the largest summed amounts, ranked 1..k.

    Products are summed with partial aggregation, the top k taken without a
    full sort, and only those k rows are numbered.
    """
    revenue = orders.groupBy("product").agg(exact_sum("total_sales").alias("revenue"))
    best = top_k(revenue, "revenue", k, ties=["product"])
    return rank_rows(best, "revenue", ties=["product"]).select(
        "product", "revenue", F.col("rank").cast("int")
    )


TOP_PRODUCTS_BY_REVENUE_SQL = f"""
SELECT product, revenue, CAST(ROW_NUMBER() OVER (ORDER BY revenue DESC NULLS LAST, product) AS INTEGER) AS rank
FROM (SELECT product, {_exact('total_sales')} AS revenue FROM store_orders GROUP BY product)
ORDER BY revenue DESC NULLS LAST, product LIMIT 10
"""


def top_products_by_revenue_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_products_by_revenue(store_orders(spark, tables_dir))


def region_label(col: str = "region"):
    """Shop region as one of North, South, East, West, Central (case and edge
    spaces ignored); null for anything else."""
    key = F.lower(F.trim(F.col(col)))
    expr = None
    for name in STORE_REGIONS:
        cond = key == F.lit(name.lower())
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def region_extremes(orders: DataFrame) -> DataFrame:
    """Each product's strongest and weakest region by summed amounts.

    Only regions where the product has an amount count; ties go to the first
    of North, South, East, West, Central. Two small aggregations: per
    (product, region), then per product with ``max_by``/``min_by``.
    """
    order = F.array_position(F.array(*[F.lit(r) for r in STORE_REGIONS]), F.col("region"))
    sums = (
        orders.select("product", region_label().alias("region"), "total_sales")
        .where(F.col("region").isNotNull() & F.col("total_sales").isNotNull())
        .groupBy("product", "region")
        .agg(exact_sum("total_sales").alias("amount"))
        .withColumn("pos", order)
    )
    return sums.groupBy("product").agg(
        F.min_by("region", F.struct(-F.col("amount"), F.col("pos"))).alias("max_region"),
        F.min_by("region", F.struct(F.col("amount"), F.col("pos"))).alias("min_region"),
    )


STORE_REGION_EXTREMES_SQL = f"""
WITH s AS (
  SELECT product, r AS region, {_exact('total_sales')} AS amount,
         list_position(['North','South','East','West','Central'], r) AS pos
  FROM (SELECT product, total_sales,
          CASE lower(trim(region)) WHEN 'north' THEN 'North' WHEN 'south' THEN 'South'
            WHEN 'east' THEN 'East' WHEN 'west' THEN 'West' WHEN 'central' THEN 'Central' END AS r
        FROM store_orders)
  WHERE r IS NOT NULL AND total_sales IS NOT NULL GROUP BY product, r)
SELECT product, arg_min(region, (-amount, pos)) AS max_region, arg_min(region, (amount, pos)) AS min_region
FROM s GROUP BY product
"""


def store_region_extremes_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return region_extremes(store_orders(spark, tables_dir))


def monthly_revenue(orders: DataFrame) -> DataFrame:
    """Revenue, units and lines per calendar month (first day); null month
    for lines without a date."""
    return orders.groupBy(F.trunc("date", "month").alias("month")).agg(
        exact_sum("total_sales").alias("revenue"),
        F.sum("quantity").cast("long").alias("units"),
        F.count(F.lit(1)).alias("lines"),
    )


STORE_MONTHLY_REVENUE_SQL = f"""
SELECT CAST(date_trunc('month', date) AS DATE) AS month, {_exact('total_sales')} AS revenue,
       CAST(SUM(quantity) AS BIGINT) AS units, COUNT(*) AS lines
FROM store_orders GROUP BY 1
"""


def store_monthly_revenue_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return monthly_revenue(store_orders(spark, tables_dir))


def line_total_check(orders: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Lines whose amount differs from quantity x unit price by more than
    ``tolerance``, with ``expected`` and ``difference``."""
    expected = F.col("quantity") * F.col("unit_price")
    out = orders.where(
        F.col("quantity").isNotNull() & F.col("unit_price").isNotNull() & F.col("total_sales").isNotNull()
    ).withColumns({"expected": expected, "difference": F.col("total_sales") - expected})
    return out.where(F.abs(F.col("difference")) > F.lit(tolerance))


STORE_LINE_TOTAL_CHECK_SQL = """
SELECT *, quantity * unit_price AS expected, total_sales - quantity * unit_price AS difference
FROM store_orders
WHERE quantity IS NOT NULL AND unit_price IS NOT NULL AND total_sales IS NOT NULL
  AND abs(total_sales - quantity * unit_price) > 0.005
"""


def store_line_total_check_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return line_total_check(store_orders(spark, tables_dir))


def top_customers(orders: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest net spend (returns included)."""
    spend = (
        orders.where(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(exact_sum("total_sales").alias("spend"), F.count(F.lit(1)).alias("lines"))
    )
    return top_k(spend, "spend", k, ties=["customer_id"])


STORE_TOP_CUSTOMERS_SQL = f"""
SELECT customer_id, {_exact('total_sales')} AS spend, COUNT(*) AS lines
FROM store_orders WHERE customer_id IS NOT NULL GROUP BY customer_id
ORDER BY spend DESC NULLS LAST, customer_id LIMIT 10
"""


def store_top_customers_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_customers(store_orders(spark, tables_dir))


def returns_by_product(orders: DataFrame) -> DataFrame:
    """Return lines (quantity below 0) per product: lines, units returned and
    refunded amount (null when no amount)."""
    returns = orders.where(F.col("quantity") < 0)
    return returns.groupBy("product").agg(
        F.count(F.lit(1)).alias("return_lines"),
        F.sum(-F.col("quantity")).cast("long").alias("units_returned"),
        exact_sum(-F.col("total_sales")).alias("refunded"),
    )


STORE_RETURNS_BY_PRODUCT_SQL = f"""
SELECT product, COUNT(*) AS return_lines, CAST(SUM(-quantity) AS BIGINT) AS units_returned,
       {_exact('-total_sales')} AS refunded
FROM store_orders WHERE quantity < 0 GROUP BY product
"""


def store_returns_by_product_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return returns_by_product(store_orders(spark, tables_dir))


#: Products of one basket that are paired at a time. Larger baskets are dealt to several tasks.
BASKET_PART = 128


def bought_together(orders: DataFrame) -> DataFrame:
    """Ordered pairs of products that share a basket, with support, confidence and lift.

    A basket is what one customer bought on one day: distinct products of lines
    with a quantity above 0. Lines without customer, date or quantity are left out.

    Each pair is counted once, in its alphabetical direction, and counts are added
    up within each task before the shuffle. A basket of more than ``BASKET_PART``
    products is cut into parts, and different tasks pair different parts.
    """
    bought = orders.where("customer_id is not null and date is not null and quantity > 0").select("customer_id", "date", "product")
    baskets = bought.groupBy("customer_id", "date").agg(F.array_sort(F.collect_set("product")).alias("products"))
    parts = F.ceil(F.size("products") / BASKET_PART).cast("int")
    part = lambda i: F.slice("products", i * BASKET_PART + 1, BASKET_PART)
    small = baskets.where(F.size("products") <= BASKET_PART).select(F.col("products").alias("a"), F.col("products").alias("b"))
    large = (
        baskets.where(F.size("products") > BASKET_PART).select("products", F.explode(F.sequence(F.lit(0), parts - 1)).alias("i"))
        .select("i", part(F.col("i")).alias("a"), F.explode(F.sequence(F.col("i"), parts - 1)).alias("j"), "products")
        .select("a", part(F.col("j")).alias("b")).repartition(F.col("a"), F.col("b"))
    )
    pairs = (
        small.unionByName(large).select(F.explode("a").alias("a"), "b").select("a", F.explode("b").alias("b"))
        .where("a < b").groupBy("a", "b").agg(F.count("*").alias("baskets"))
    )
    pairs = pairs.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))).alias("p"), "baskets")
    pairs = pairs.select(F.col("p.a").alias("product"), F.col("p.b").alias("with_product"), "baskets")

    held = baskets.select(F.explode("products").alias("product")).groupBy("product").agg(F.count("*").alias("held"))
    n_baskets = baskets.agg(F.count("*")).scalar()
    other = held.select(F.col("product").alias("with_product"), F.col("held").alias("other_held"))
    confidence = F.col("baskets") / F.col("held")
    return pairs.join(held, "product").join(other, "with_product").withColumn("n", n_baskets).select(
        "product", "with_product", "baskets", (F.col("baskets") / F.col("n")).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("other_held") / F.col("n"))).alias("lift"),
    )


STORE_BOUGHT_TOGETHER_SQL = """
WITH bought AS (
    SELECT DISTINCT customer_id, date, product FROM store_orders
    WHERE customer_id IS NOT NULL AND date IS NOT NULL AND quantity > 0
), held AS (SELECT product, count(*) AS n FROM bought GROUP BY product),
total AS (SELECT count(*) AS n FROM (SELECT DISTINCT customer_id, date FROM bought)),
pairs AS (
    SELECT a.product, b.product AS with_product, count(*) AS baskets
    FROM bought a JOIN bought b ON a.customer_id = b.customer_id AND a.date = b.date AND a.product <> b.product GROUP BY ALL
)
SELECT pairs.product, with_product, baskets, baskets / total.n AS support, baskets / held.n AS confidence,
       baskets / held.n / (other.n / total.n) AS lift
FROM pairs JOIN held ON held.product = pairs.product JOIN held other ON other.product = with_product, total
"""


def store_bought_together_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return bought_together(store_orders(spark, tables_dir))


def customer_retention(orders: DataFrame) -> DataFrame:
    """Of the customers who first bought in a month, how many bought again in each later month.

    A purchase has a customer, a date and a quantity above 0. Each customer is
    reduced to the months of their purchases before cohorts are counted. Months
    in which no one of a cohort bought have no row.
    """
    bought = orders.where("customer_id is not null and date is not null and quantity > 0")
    months = bought.groupBy("customer_id").agg(F.collect_set(F.trunc("date", "month")).alias("months"))
    active = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    later = F.months_between("month", "cohort").cast("int")
    counts = active.groupBy("cohort", later.alias("months_later")).agg(F.count("*").alias("customers"))
    everyone = F.first("customers").over(Window.partitionBy("cohort").orderBy("months_later"))
    return counts.withColumn("share", F.col("customers") / everyone)


STORE_CUSTOMER_RETENTION_SQL = """
WITH active AS (
    SELECT DISTINCT customer_id, CAST(date_trunc('month', date) AS DATE) AS month FROM store_orders
    WHERE customer_id IS NOT NULL AND date IS NOT NULL AND quantity > 0
), dated AS (SELECT *, min(month) OVER (PARTITION BY customer_id) AS cohort FROM active),
sizes AS (SELECT cohort, count(DISTINCT customer_id) AS n FROM dated GROUP BY cohort)
SELECT cohort, CAST(date_diff('month', cohort, month) AS INTEGER) AS months_later, count(*) AS customers, count(*) / any_value(n) AS share
FROM dated JOIN sizes USING (cohort) GROUP BY cohort, month
"""


def store_customer_retention_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customer_retention(store_orders(spark, tables_dir))
