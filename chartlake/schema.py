"""Column names, types and fixed labels of the chart data."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 chart fields in dictionary (file) order.
CHART_FIELDS = [
    "img",
    "title",
    "console",
    "genre",
    "publisher",
    "developer",
    "critic_score",
    "total_sales",
    "na_sales",
    "jp_sales",
    "pal_sales",
    "other_sales",
    "release_date",
    "last_update",
]

# The five sales measures, worldwide first.
MEASURES = ["total_sales", "na_sales", "jp_sales", "pal_sales", "other_sales"]

# Regional measures in tie-break order, with the label each one reports.
REGION_COLUMNS = ["na_sales", "jp_sales", "pal_sales", "other_sales"]
REGION_LABELS = ["NA", "JP", "PAL", "Other"]

# Columns a chart row needs to survive cleaning.
REQUIRED = ["title", "total_sales", "release_date", "console", "genre"]

CHART_SCHEMA = T.StructType(
    [
        T.StructField("img", T.StringType()),
        T.StructField("title", T.StringType()),
        T.StructField("console", T.StringType()),
        T.StructField("genre", T.StringType()),
        T.StructField("publisher", T.StringType()),
        T.StructField("developer", T.StringType()),
        T.StructField("critic_score", T.DoubleType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("na_sales", T.DoubleType()),
        T.StructField("jp_sales", T.DoubleType()),
        T.StructField("pal_sales", T.DoubleType()),
        T.StructField("other_sales", T.DoubleType()),
        T.StructField("release_date", T.DateType()),
        T.StructField("last_update", T.DateType()),
    ]
)

# Landed chart rows: the 14 fields plus where and when they landed.
CHART_ROWS_SCHEMA = T.StructType(
    CHART_SCHEMA.fields
    + [
        T.StructField("source_file", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
    ]
)

# Shop order lines.
STORE_ORDERS_SCHEMA = T.StructType(
    [
        T.StructField("date", T.DateType()),
        T.StructField("product", T.StringType()),
        T.StructField("category", T.StringType()),
        T.StructField("quantity", T.IntegerType()),
        T.StructField("unit_price", T.DoubleType()),
        T.StructField("total_sales", T.DoubleType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("region", T.StringType()),
    ]
)

# Shop regions in tie-break order.
STORE_REGIONS = ["North", "South", "East", "West", "Central"]
