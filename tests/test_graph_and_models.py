"""Connected components, the score estimator and snapshot merges."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from chartlake.operators.components import connected_components
from chartlake.operators.snapshot import latest_per_key
from chartlake.plans import analyses as A
from chartlake.plans import companies, estimate, snapshots
from chartlake.schema import CHART_ROWS_SCHEMA, REGION_COLUMNS
from compare import rows_of, same_multiset


def union_find(nodes, edges):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    return {n: min(g) for g in groups.values() for n in g}


@pytest.mark.parametrize("seed", [1, 2])
def test_components_match_union_find(spark, seed):
    rng = random.Random(seed)
    names = [f"c{i:03d}" for i in range(120)]
    edges = [(rng.choice(names), rng.choice(names)) for _ in range(90)]
    # a long chain, the slow case for plain label propagation
    edges += [(f"k{i:03d}", f"k{i + 1:03d}") for i in range(40)]
    nodes = sorted({n for e in edges for n in e} | set(names))
    df = spark.createDataFrame(edges, "src string, dst string")
    extra = spark.createDataFrame([(n,) for n in names], "node string")
    got = {r.node: r.component for r in connected_components(df, nodes=extra).collect()}
    assert got == union_find(nodes, edges)


def test_company_components_leave_out_placeholder(spark):
    # Invented publisher/developer pairs.
    rows = [("A", "B"), ("B", "C"), ("Unknown", "D"), ("E", None), (None, "F"), ("G", "G"), ("D", "Unknown")]
    df = spark.createDataFrame(rows, "publisher string, developer string")
    got = {r.company: r.component for r in companies.company_components(df).collect()}
    assert got == {"A": "A", "B": "A", "C": "A", "D": "D", "E": "E", "F": "F", "G": "G"}


def test_estimates_beat_the_overall_mean(spark, sf001):
    raw = A.chart_rows(spark, sf001)
    err = estimate.holdout_error(raw).collect()[0]
    assert err.rows > 100
    assert err.model_mae < err.baseline_mae
    missing = estimate.estimate_missing_scores(raw)
    unknown = raw.where(F.col("critic_score").isNull() | F.isnan("critic_score")).count()
    assert missing.count() == unknown
    assert missing.where(F.col("critic_score_estimate").isNull()).count() == 0


def test_snapshot_merges_are_order_free_and_idempotent(spark, sf0001, scratch_dir):
    raw = A.chart_rows(spark, sf0001)
    whole = rows_of(latest_per_key(raw, ["img"], A.SIGHTING_ORDER))
    batches = snapshots.monthly_batches(raw)
    forward = snapshots.upsert_all(spark, "chartlake_snap_f.snap", batches, f"{scratch_dir}/f")
    backward = snapshots.upsert_all(spark, "chartlake_snap_b.snap", list(reversed(batches)), f"{scratch_dir}/b")
    assert same_multiset(rows_of(forward), whole)
    assert same_multiset(rows_of(backward), whole)
    again = snapshots.upsert_batch(spark, "chartlake_snap_f.snap", len(batches), batches[-1], f"{scratch_dir}/f")
    assert same_multiset(rows_of(again), whole)
    # a later application: the catalog has forgotten the tables, the files remain
    spark.sql(f"DROP TABLE chartlake_snap_f.snap_v{len(batches):06d}")
    resumed = snapshots.upsert_batch(spark, "chartlake_snap_f.snap", len(batches) + 1, batches[0], f"{scratch_dir}/f")
    assert same_multiset(rows_of(resumed), whole)


def test_merge_into_keeps_null_keys_and_matches_union_merge(spark):
    from chartlake.operators.snapshot import merge_latest, merge_latest_into

    # Invented keyed rows, including a null key and an older row landing later.
    target = spark.createDataFrame(
        [("a", 2, "x"), ("b", 1, "y"), (None, 1, "n1")], "k string, v int, p string"
    )
    batch = spark.createDataFrame(
        [("a", 1, "old"), ("b", 3, "new"), ("c", 1, "z"), (None, 5, "n2"), ("c", 1, "a")], "k string, v int, p string"
    )
    joined = rows_of(merge_latest_into(target, batch, ["k"], ["v"]))
    unioned = rows_of(merge_latest(target, batch, ["k"], ["v"]))
    assert same_multiset(joined, unioned)
    assert same_multiset(joined, [("a", 2, "x"), ("b", 3, "new"), ("c", 1, "z"), (None, 5, "n2")])


def test_sales_estimates_are_close_and_blind_to_the_own_total(spark, sf001):
    rows = A.chart_rows(spark, sf001)
    found = estimate.estimate_sales(rows).toPandas()
    assert found["img"].is_unique and len(found) == rows.select("img").distinct().count()
    assert np.isfinite(found["estimate"]).all() and (found["estimate"] >= 0).all()
    known = found.dropna(subset="known")
    error = (known["estimate"] - known["known"]).abs().mean()
    assert error <= 0.5 * (known["known"] - known["known"].median()).abs().mean()
    assert abs(known["estimate"].sum() / known["known"].sum() - 1) < 0.1
    silent = rows.groupBy("img").agg(F.count_if(sum((F.coalesce(F.nanvl(c, F.lit(None)), F.lit(0.0)) for c in REGION_COLUMNS), F.lit(0.0)) > 0).alias("n"))
    silent = set(silent.where("n = 0").toPandas()["img"])
    unknown = found[found["known"].isna() & found["img"].isin(silent)]["estimate"].mean()
    assert 0.5 < unknown / known["known"].mean() < 2

    fold = F.pmod(F.xxhash64("img"), F.lit(20)) == 3
    changed = rows.withColumn("total_sales", F.when(fold, F.rand(1) * 50).otherwise(F.col("total_sales")))
    after = estimate.estimate_sales(changed).where(fold).toPandas().set_index("img")["estimate"]
    assert len(after) and (found.set_index("img")["estimate"].reindex(after.index) == after).all()


def test_sales_estimates_without_any_total(spark):
    rows = spark.createDataFrame([], CHART_ROWS_SCHEMA)
    assert estimate.estimate_sales(rows).count() == 0
    row = {"img": "a", "na_sales": 1.0, "source_file": "x.csv"}
    one = spark.createDataFrame([tuple(row.get(c) for c in CHART_ROWS_SCHEMA.names)], CHART_ROWS_SCHEMA)
    assert [tuple(r) for r in estimate.estimate_sales(one.unionByName(one)).collect()] == [("a", None, 0.0)]
