"""Physical plans: pruning, pushdown, skew-safe top-k, no Python in the hot path."""

import re

from chartlake.plans import analyses as A
from chartlake.plans import quality as Q


def plan(df) -> str:
    spark = df.sparkSession
    before = spark.conf.get("spark.sql.maxMetadataStringLength")
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().explainString(
            spark._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
        )
    finally:
        spark.conf.set("spark.sql.maxMetadataStringLength", before)


def test_top_k_reads_two_columns_and_takes_ordered(spark, sf001):
    p = plan(A.top_na_from(spark, sf001))
    assert "TakeOrderedAndProject" in p
    assert "ReadSchema: struct<title:string,na_sales:double>" in p


def test_drop_incomplete_pushes_null_checks(spark, sf001):
    p = plan(Q.drop_incomplete_from(spark, sf001))
    for c in ("title", "total_sales", "release_date", "console", "genre"):
        assert f"IsNotNull({c})" in p


def test_aggregates_are_partial_before_the_shuffle(spark, sf001):
    p = plan(A.sales_by_year_from(spark, sf001))
    assert "partial_sum" in p and "hashpartitioning(year" in p
    assert "ReadSchema: struct<total_sales:double,release_date:date>" in p


def test_top_per_group_limits_before_the_shuffle(spark, sf001):
    p = plan(A.top_titles_per_console_from(spark, sf001))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_no_python_evaluation_in_chart_queries(spark, sf001):
    for fn in (A.regional_contrast_from, A.best_seller_per_year_from, A.console_lifecycle_from, Q.null_counts_from):
        p = plan(fn(spark, sf001))
        assert "EvalPython" not in p and "ArrowEvalPython" not in p and "FlatMapGroupsInPandas" not in p


def test_properties_on_the_chart_table(spark, sf001):
    raw = A.chart_rows(spark, sf001)
    n = raw.count()
    prepared = A.prepare_sales(raw)
    assert prepared.count() == n
    assert sum(r["count"] for r in A.games_by_console_genre(prepared).collect()) == n
    total = sum(r.total_sales for r in A.sales_by_year(prepared).collect())
    grand = prepared.agg({"total_sales": "sum"}).collect()[0][0]
    assert abs(total - grand) < 1e-6
    equal = prepared.where("na_sales = jp_sales and jp_sales = pal_sales and pal_sales = other_sales").count()
    assert A.regional_contrast(prepared).count() == n - equal


def test_approximate_views_within_their_bounds(spark, sf001):
    from pyspark.sql import functions as F

    from chartlake.functions.text import key_text

    raw = A.chart_rows(spark, sf001)
    approx = {r.console: r.distinct_titles for r in Q.approx_distinct_titles_by_console(raw).collect()}
    exact = {
        r.c: r.n
        for r in raw.select(key_text("console").alias("c"), "title")
        .where("c is not null")
        .groupBy("c")
        .agg(F.countDistinct("title").alias("n"))
        .collect()
    }
    assert set(approx) == set(exact)
    assert all(abs(approx[k] - v) <= 0.05 * v for k, v in exact.items())
    top = {r.publisher: (r.rows, r.share) for r in Q.heavy_publishers(raw).collect()}
    named = raw.where("publisher is not null")
    n = named.count()
    counts = {r.publisher: r["count"] for r in named.groupBy("publisher").count().collect()}
    assert all(p in top for p, c in counts.items() if c >= 0.01 * n)
    assert all(counts[p] >= 0.005 * n for p in top)


def test_bucketed_snapshot_merge_shuffles_only_the_batch(spark, sf0001, scratch_dir):
    from chartlake.operators.snapshot import merge_latest_into
    from chartlake.plans import snapshots

    raw = A.chart_rows(spark, sf0001)
    batches = snapshots.monthly_batches(raw)
    snapshots.upsert_batch(spark, "chartlake_plan.snap", 0, batches[0], f"{scratch_dir}/snap")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        merged = merge_latest_into(spark.table("chartlake_plan.snap_v000000"), batches[1], ["img"], A.SIGHTING_ORDER)
        p = plan(merged)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" in p
    # one exchange for the batch's winners, one for rows without a key; none for the snapshot
    assert len(re.findall(r"^\(\d+\) Exchange$", p, flags=re.M)) == 2


def test_duplicates_count_row_hashes_first(spark, sf001):
    p = plan(Q.duplicate_chart_rows_from(spark, sf001))
    assert "xxhash64" in p and "LeftSemi" in p
