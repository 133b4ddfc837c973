"""The table-agnostic operators on shapes other than chart rows."""

from chartlake.operators import (
    cast_columns,
    count_by,
    drop_incomplete,
    duplicate_rows,
    fill_missing,
    latest_per_key,
    null_counts,
    null_mask,
    preview,
    sum_by,
    top_k,
    top_k_per_group,
)
from chartlake.plans import analyses, quality


def people(spark):
    # Invented people rows, with a missing name, a missing age and a repeat.
    rows = [(1, "Ada", 36), (2, "Linus", None), (3, None, 29), (1, "Ada", 36), (4, "Grace", 45)]
    return spark.createDataFrame(rows, "id long, name string, age long")


def test_people_shape(spark):
    df = people(spark)
    assert drop_incomplete(df, ["name", "age"]).count() == 3
    assert [r.age for r in fill_missing(df, {"age": 0}).orderBy("id", "name").collect()] == [36, 36, 0, 29, 45]
    assert null_mask(df).columns == ["id", "name", "age"]
    assert {r.column_name: r.nulls for r in null_counts(df).collect()} == {"id": 0, "name": 1, "age": 1}
    assert [(r.name, r.age) for r in top_k(df, "age", 2, keep=["name", "age"], ties=["name"]).collect()] == [
        ("Grace", 45), ("Ada", 36)
    ]
    assert [tuple(r) for r in duplicate_rows(df, "n").collect()] == [(1, "Ada", 36, 2)]
    assert preview(df, 2, order_by=["id"]).count() == 2
    assert {r.id: r["count"] for r in count_by(df, ["id"]).collect()}[1] == 2


def test_dictionary_and_retail_shapes(spark):
    # Invented dictionary and retail rows.
    fields = spark.createDataFrame([("img", "Box art"), ("title", None)], "Field string, Description string")
    assert drop_incomplete(fields, ["Description"]).count() == 1
    sales = spark.createDataFrame(
        [("2024-01-02", "Pad", "North", "2", 10.0), ("2024-01-03", "Pad", "North", "x", 5.5), ("2024-01-03", "Box", "West", "1", 300.0)],
        "date string, product string, region string, quantity string, total_sales double",
    )
    typed = cast_columns(sales, ["quantity"], "int")
    assert [r.quantity for r in typed.orderBy("total_sales").collect()] == [None, 2, 1]
    sums = {r.product: r.total_sales for r in sum_by(sales, ["product"], "total_sales").collect()}
    assert sums == {"Pad": 15.5, "Box": 300.0}
    best = top_k_per_group(sales, ["region"], "total_sales", 1).collect()
    assert sorted((r.region, r.product) for r in best) == [("North", "Pad"), ("West", "Box")]
    latest = latest_per_key(sales, ["product"], ["date"]).collect()
    assert sorted((r.product, r.date) for r in latest) == [("Box", "2024-01-03"), ("Pad", "2024-01-03")]


def test_a_sample_does_not_depend_on_the_tasks(spark, sf001):
    rows = analyses.chart_rows(spark, sf001)
    samples = []
    for size in ("128m", "200k"):
        before = spark.conf.get("spark.sql.files.maxPartitionBytes")
        spark.conf.set("spark.sql.files.maxPartitionBytes", size)
        samples.append(sorted(map(str, quality.sample_rows(analyses.chart_rows(spark, sf001), 0.05).collect())))
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    n = rows.count()
    assert samples[0] == samples[1] and abs(len(samples[0]) - 0.05 * n) < 5 * (0.05 * n) ** 0.5
    assert quality.sample_rows(rows, 0.05, seed=7).exceptAll(quality.sample_rows(rows, 0.05)).count() > 0
