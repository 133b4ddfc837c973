"""Exact sums: the same bits whatever the partitioning or row order."""

import random
from decimal import Decimal

from pyspark.sql import functions as F

from chartlake.functions.sums import exact_sum


def test_exact_sum_is_independent_of_partitioning(spark):
    rng = random.Random(7)
    # Invented sales figures with two decimals, some missing or NaN.
    values = [round(rng.uniform(0, 50), 2) for _ in range(5000)] + [None, float("nan"), 0.0]
    rng.shuffle(values)
    df = spark.createDataFrame([(i % 7, v) for i, v in enumerate(values)], "k int, v double")
    results = set()
    for parts in (1, 3, 8, 17):
        shuffled = df.repartition(parts).orderBy(F.rand(parts))
        results.add(shuffled.agg(exact_sum("v")).collect()[0][0])
    assert len(results) == 1
    want = sum(Decimal(str(v)) for v in values if v is not None and v == v)
    assert results.pop() == float(want)
    grouped = {r.k: r.s for r in df.groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    again = {r.k: r.s for r in df.repartition(5).groupBy("k").agg(exact_sum("v").alias("s")).collect()}
    assert grouped == again


def test_values_outside_the_exact_range_still_count(spark):
    total = lambda *values: spark.createDataFrame([(v,) for v in values], "v double").agg(exact_sum("v")).first()[0]
    assert total(1e13, 1.0) == 1e13 + 1
    assert abs(total(*[1e-7] * 1000) - 1e-4) < 1e-15
    assert total(9e9, 9e9, 9e9) == 2.7e10
    assert total(*[9e12] * 3) == 2.7e13
    assert total(0.1, 0.2) == 0.3 and total(None, float("nan")) is None
