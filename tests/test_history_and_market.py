"""Histories, audits and baskets on small tables with nulls, ties and repeats, made up for the tests."""

import datetime as dt
import random
from collections import Counter

import pytest
from chartlake.plans import history, market, store
from chartlake.plans.analyses import latest_sightings
from chartlake.schema import CHART_ROWS_SCHEMA, STORE_ORDERS_SCHEMA

NAN = float("nan")


def sightings(seed=1, n=400):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        img = rng.choice(["hot"] * 4 + ["b", "c", "d", None])
        figures = [rng.choice([None, NAN, 0.0, 1.5, 2.0]) for _ in range(5)]
        updated = rng.choice([None, dt.date(2024, rng.randrange(1, 13), 1)])
        landed = dt.datetime(2024, rng.randrange(1, 13), rng.randrange(1, 4), 12)
        rows.append((img, rng.choice(["t", None, ""]), "PC", "Action", None, None, None, *figures, dt.date(2020, 1, 1), updated, rng.choice(["x.csv", "y.csv"]), landed))
    return rows + rows[:50]


def known(value):
    """Orders null first and NaN last."""
    return (0, 0) if value is None else (2, 0) if value != value else (1, value)


def rank(row):
    return tuple(map(known, (row.last_update, row.landed_at, row.source_file, row.total_sales, row.na_sales, row.jp_sales, row.pal_sales, row.other_sales)))


def test_figures_are_dated_without_gaps(spark):
    raw = spark.createDataFrame(sightings(), CHART_ROWS_SCHEMA)
    found = history.figures_history(raw.repartition(5)).collect()
    rows, want = raw.collect(), {}
    for row in rows:
        if all(rank(other) <= rank(row) for other in rows if other.img == row.img and other.landed_at <= row.landed_at):
            want[row.img, row.landed_at] = rank(row)
    assert {(r.img, r.valid_from): tuple(map(known, (r.last_update, r.valid_from, r.source_file, *r[5:]))) for r in found} == want
    for img in {r.img for r in found}:
        periods = sorted((r.valid_from, r.valid_to) for r in found if r.img == img)
        assert [end for _, end in periods] == [start for start, _ in periods[1:]] + [None]
    latest = {r.img: (r.landed_at, r.last_update) for r in latest_sightings(raw).collect()}
    assert {r.img: (r.valid_from, r.last_update) for r in found if r.valid_to is None} == latest


def test_audit_adds_up(spark):
    raw = spark.createDataFrame(sightings(3), CHART_ROWS_SCHEMA)
    rows = raw.collect()
    late = Counter(
        r.source_file for r in rows
        if any(o.img == r.img and o.landed_at < r.landed_at and o.last_update is not None and (r.last_update is None or o.last_update > r.last_update) for o in rows)
    )
    found = {r.source_file: r for r in history.load_audit(raw.repartition(3)).collect()}
    assert {name: r.late_rows for name, r in found.items()} == late
    assert sum(r.rows for r in found.values()) == len(rows)
    for name, r in found.items():
        own = [row for row in rows if row.source_file == name]
        assert r.new_releases + r.refreshed_releases == len({row.img for row in own})
        assert r.repeats == len(own) - len({tuple(map(known, row)) for row in own})
    assert history.load_audit(raw.limit(0)).count() == history.figures_history(raw.limit(0)).count() == 0


def test_a_null_is_not_all(spark):
    rows = [("a", None, "Action", 2020, 1.0), ("a", " PC", "ACTION ", 2020, 2.0), ("b", "pc", "action", None, 4.0), ("b", "pc", "action", None, 4.0)]
    cube = market.sales_cube(spark.createDataFrame(rows, "img string, console string, genre string, year int, total_sales double")).collect()
    by_console = {r.console: tuple(r)[6:] for r in cube if (r.by_console, r.by_genre, r.by_year) == (True, False, False)}
    assert by_console == {None: (1.0, 1, 1), "pc": (10.0, 3, 2)}
    assert len({tuple(r)[:3] for r in cube}) == 8
    for flags in {tuple(r)[:3] for r in cube}:
        assert sum(r.total_sales for r in cube if tuple(r)[:3] == flags) == 11.0


@pytest.mark.parametrize("part", [2, 128])
def test_products_of_large_baskets_are_paired(spark, monkeypatch, part):
    monkeypatch.setattr(store, "BASKET_PART", part)
    rng = random.Random(4)
    day = dt.date(2024, 1, 1)
    lines = [("C1", day, f"p{i}", 1) for i in range(9)] + [(f"C{rng.randrange(2, 6)}", day, f"p{rng.randrange(9)}", rng.choice([1, 2, 0, -1, None])) for _ in range(40)]
    lines += lines[:5] + [(None, day, "p1", 1), ("C1", None, "p2", 1), ("C9", day, "alone", 1)]
    rows = [(date, product, None, quantity, None, None, customer, None) for customer, date, product, quantity in lines]
    baskets = {}
    for customer, date, product, quantity in lines:
        if customer and date and (quantity or 0) > 0:
            baskets.setdefault((customer, date), set()).add(product)
    want = Counter((a, b) for basket in baskets.values() for a in basket for b in basket if a != b)
    held = Counter(p for basket in baskets.values() for p in basket)
    found = store.bought_together(spark.createDataFrame(rows, STORE_ORDERS_SCHEMA)).collect()
    assert {(r.product, r.with_product): r.baskets for r in found} == want and len(found) == len(want)
    for r in found:
        assert r.lift == pytest.approx(r.baskets * len(baskets) / held[r.product] / held[r.with_product])


def test_gaps_in_a_release_are_filled_from_older_sightings(spark):
    day = lambda month: dt.datetime(2024, month, 1)
    rows = [
        ("a", None, " PS4 ", "Action", None, None, None, 2.0, None, NAN, None, None, None, dt.date(2024, 3, 1), "x", day(3)),
        ("a", "Old name", "PS3", None, None, None, 8.0, 1.0, 0.5, 0.25, None, None, dt.date(2020, 1, 1), None, "x", day(4)),
        ("a", "", None, None, None, None, None, None, None, None, None, None, None, dt.date(2023, 1, 1), "x", day(5)),
        ("b", "Never complete", "PC", None, None, None, None, 1.0, None, None, None, None, dt.date(2020, 1, 1), None, "x", day(1)),
    ]
    merged = history.merged_releases(spark.createDataFrame(rows, CHART_ROWS_SCHEMA)).where("img = 'a'").first()
    assert tuple(merged) == ("a", "", " PS4 ", "Action", None, None, 8.0, 2.0, 0.5, 0.25, None, None, dt.date(2020, 1, 1), dt.date(2024, 3, 1))


def test_a_month_without_landings_keeps_its_chart(spark):
    row = lambda img, total, month: (img, img, "PC", "Action", None, None, None, total, None, None, None, None, None, dt.date(2024, month, 1), "x", dt.datetime(2024, month, 2))
    rows = [row("a", 3.0, 1), row("b", 3.0, 1), row("c", 1.0, 1), row("c", 5.0, 4), row("b", None, 4)]
    chart = history.monthly_best_sellers(spark.createDataFrame(rows, CHART_ROWS_SCHEMA), places=2).collect()
    found = sorted((r.month.month, r.rank, r.img, r.previous_rank) for r in chart)
    assert found == [(1, 1, "a", None), (1, 1, "b", None), (2, 1, "a", 1), (2, 1, "b", 1), (3, 1, "a", 1), (3, 1, "b", 1), (4, 1, "c", 3), (4, 2, "a", 1)]
