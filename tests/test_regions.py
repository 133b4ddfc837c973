"""Region labels: every combination of null and four values."""

import itertools



from chartlake.functions.regions import strongest_region, weakest_region

VALUES = [None, 0.0, 1.0, 2.0, 3.0]
LABELS = ["NA", "JP", "PAL", "Other"]


def expected_label(values, larger):
    """The first of NA, JP, PAL at least (at most) every other value; else
    Other. A comparison with null is not satisfied."""
    for i in range(3):
        ok = True
        for j in range(4):
            if i == j:
                continue
            a, b = values[i], values[j]
            if a is None or b is None or not ((a >= b) if larger else (a <= b)):
                ok = False
                break
        if ok:
            return LABELS[i]
    return "Other"


def test_all_625_combinations(spark):
    combos = list(itertools.product(VALUES, repeat=4))
    df = spark.createDataFrame(combos, "na_sales double, jp_sales double, pal_sales double, other_sales double")
    rows = df.select("*", strongest_region().alias("mx"), weakest_region().alias("mn")).collect()
    assert len(rows) == 625
    for r in rows:
        vals = [r.na_sales, r.jp_sales, r.pal_sales, r.other_sales]
        assert r.mx == expected_label(vals, True), vals
        assert r.mn == expected_label(vals, False), vals


def test_nan_is_largest_and_equal_to_itself(spark):
    nan = float("nan")
    df = spark.createDataFrame(
        [(nan, 1.0, 2.0, 3.0), (1.0, nan, nan, 0.0), (nan, nan, nan, nan)],
        "na_sales double, jp_sales double, pal_sales double, other_sales double",
    )
    got = [(r.mx, r.mn) for r in df.select(strongest_region().alias("mx"), weakest_region().alias("mn")).collect()]
    assert got == [("NA", "JP"), ("JP", "Other"), ("NA", "NA")]

