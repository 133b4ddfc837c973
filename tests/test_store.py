"""Shop analyses on small invented order lines: ties, returns and nulls."""

import datetime as dt

from chartlake.plans import store
from chartlake.schema import STORE_ORDERS_SCHEMA


def lines(spark):
    # Invented order lines.
    d = dt.date(2024, 3, 5)
    rows = [
        (d, "Pad", "Accessories", 2, 10.0, 20.0, "C0000001", "North"),
        (d, "Pad", "Accessories", 1, 20.0, 20.0, "C0000002", " south "),
        (d, "Pad", "Accessories", -1, 10.0, -10.0, "C0000001", "EAST"),
        (None, "Pad", None, None, None, None, None, "Nowhere"),
        (dt.date(2024, 4, 1), "Box", "Consoles", 1, 300.0, 299.99, "C0000003", "West"),
        (dt.date(2024, 4, 2), "Box", "Consoles", 1, 300.0, 300.0, None, "Central"),
        (dt.date(2024, 4, 2), "Box", "Consoles", -2, 300.0, None, "C0000003", "West"),
        (dt.date(2024, 4, 3), "Card", "Gift Cards", 1, 25.0, 25.0, "C0000002", None),
    ]
    return spark.createDataFrame(rows, STORE_ORDERS_SCHEMA)


def test_region_extremes_break_ties_in_region_order(spark):
    got = {r.product: (r.max_region, r.min_region) for r in store.region_extremes(lines(spark)).collect()}
    assert got == {"Pad": ("North", "East"), "Box": ("Central", "West")}


def test_returns_and_revenue(spark):
    df = lines(spark)
    ret = {r.product: (r.return_lines, r.units_returned, r.refunded) for r in store.returns_by_product(df).collect()}
    assert ret == {"Pad": (1, 1, 10.0), "Box": (1, 2, None)}
    top = [(r.product, r.revenue, r.rank) for r in store.top_products_by_revenue(df).collect()]
    assert top == [("Box", 599.99, 1), ("Pad", 30.0, 2), ("Card", 25.0, 3)]
    months = {r.month: (r.revenue, r.units, r.lines) for r in store.monthly_revenue(df).collect()}
    assert months[None] == (None, None, 1)
    assert months[dt.date(2024, 3, 1)] == (30.0, 2, 3)
    off = [(r.product, round(r.difference, 2)) for r in store.line_total_check(df).collect()]
    assert off == [("Box", -0.01)]
    spend = {r.customer_id: (r.spend, r.lines) for r in store.top_customers(df).collect()}
    assert spend == {"C0000003": (299.99, 2), "C0000001": (10.0, 2), "C0000002": (45.0, 2)}
