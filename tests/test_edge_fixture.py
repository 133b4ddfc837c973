"""The edge fixture: nulls, ties, spelling variants and a quoted comma."""

import json
import math

import pytest
from pyspark.sql import functions as F

from chartlake.operators.cleaning import null_mask
from chartlake.plans import analyses as A
from chartlake.plans.chart import clean_sales, prepare_sales
from chartlake.schema import CHART_SCHEMA
from chartlake.sources.csv_files import read_csv
from fixtures import EDGE_CSV, write


@pytest.fixture(scope="module")
def raw(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("edge"))
    write(folder, "edge.csv", EDGE_CSV)
    return read_csv(spark, folder, multiline=True)


def test_inferred_schema_is_the_sales_schema(raw):
    assert [(f.name, f.dataType) for f in raw.schema] == [(f.name, f.dataType) for f in CHART_SCHEMA]


def test_cleaning_keeps_complete_rows_and_normalizes(raw):
    cleaned = clean_sales(raw).orderBy(F.expr("int(regexp_extract(img, '[0-9]+', 0))"))
    rows = cleaned.collect()
    assert [r.img for r in rows] == [f"/b/{i}.jpg" for i in (1, 2, 3, 4, 5, 9, 12)]
    third = rows[2]
    assert (third.console, third.genre) == ("ds", "role-playing")
    assert sorted({r.release_year for r in rows}) == [2013, 2014, 2015, 2016]
    assert all(r.jp_sales is not None for r in rows)


def test_report_values(raw):
    p = prepare_sales(raw)
    assert A.best_seller(p).collect()[0].asDict() == {"title": "Amber Road", "total_sales": 10.0}
    assert A.best_year(p).collect()[0].asDict() == {"year": 2013, "total_sales": 14.0}
    by_year = [(r.year, r.total_sales) for r in A.sales_by_year(p).collect()]
    assert by_year == [(None, 1.5), (2013, 14.0), (2014, 13.0), (2015, 2.0), (2016, 3.25)]
    groups = {(r.console, r.genre): r["count"] for r in A.games_by_console_genre(p).collect()}
    assert len(groups) == 9
    assert groups[("PC", "Racing")] == groups[("PS4", "Action")] == groups[("Wii", "Sports")] == 2
    assert groups[("ps4", "ACTION")] == 1


def test_region_labels_and_contrast(raw):
    p = A.with_region_labels(prepare_sales(raw)).orderBy(F.expr("int(regexp_extract(img, '[0-9]+', 0))"))
    labels = [(r.max_region, r.min_region) for r in p.collect()]
    assert labels == [
        ("NA", "JP"), ("NA", "JP"), ("JP", "Other"), ("PAL", "JP"), ("NA", "NA"), ("NA", "NA"),
        ("Other", "NA"), ("NA", "JP"), ("NA", "PAL"), ("JP", "NA"), ("PAL", "NA"), ("NA", "NA"),
    ]
    assert A.regional_contrast(prepare_sales(raw)).count() == 9


def test_top_lists(raw):
    p = prepare_sales(raw)
    def head(measure):
        return [(r.title, r[measure]) for r in A.top_region(p, measure).collect()][:3]
    assert head("na_sales") == [("Amber Road", 6.0), ("Amber Road", 5.0), ("Go, Go, Golf", 1.0)]
    assert head("jp_sales") == [("Blue Lantern", 3.5), ("Go, Go, Golf", 1.0), ("Amber Road", 0.5)]
    assert head("pal_sales") == [("Amber Road", 3.5), ("Amber Road", 3.0), ("Corner Kick", 2.0)]
    assert head("other_sales") == [("Amber Road", 1.0), ("Amber Road", 1.0), ("Far Shore", 1.0)]


def test_null_mask_counts(raw):
    mask = null_mask(prepare_sales(raw))
    counts = mask.agg(*[F.count_if(c).alias(c) for c in mask.columns]).collect()[0].asDict()
    assert counts["last_update"] == 11 and counts["critic_score"] == 9
    for c in ("title", "console", "genre", "developer", "release_date", "year"):
        assert counts[c] == 1
    for c in ("img", "publisher", "total_sales", "na_sales", "jp_sales", "pal_sales", "other_sales"):
        assert counts[c] == 0


def test_results_do_not_depend_on_partitioning(raw):
    p = prepare_sales(raw)
    a = sorted(A.sales_by_year(p).collect(), key=repr)
    b = sorted(A.sales_by_year(prepare_sales(raw.repartition(7))).collect(), key=repr)
    assert a == b
    assert not math.isnan(a[0].total_sales)


def test_report_summary_long_table(raw):
    from chartlake.plans import jobs

    report = jobs.sales_report(raw)
    rows = jobs.report_summary(report).collect()
    by = {}
    for r in rows:
        by.setdefault(r.analysis, []).append((r.rank, r.item, r.value))
    assert set(by) == set(report.parts) - {"null_mask"} | {"null_cells"}
    assert [item for _, item, _ in sorted(by["schema"])] == [f"{name}: {kind}" for name, kind in raw.dtypes]
    titles = {row.title for row in raw.select("title").collect()}
    assert len(by["preview"]) == 5 and {json.loads(item).get("title") for _, item, _ in by["preview"]} <= titles
    assert by["best_seller"] == [(1, "Amber Road", 10.0)]
    assert by["best_year"] == [(1, "2013", 14.0)]
    assert sorted(by["sales_by_year"], key=lambda x: (x[1] is not None, x[1])) == [
        (None, None, 1.5), (None, "2013", 14.0), (None, "2014", 13.0), (None, "2015", 2.0), (None, "2016", 3.25)
    ]
    assert [x[0] for x in sorted(by["top_na"])] == list(range(1, 11))
    nulls = {item: value for _, item, value in by["null_cells"]}
    assert nulls["last_update"] == 11 and nulls["total_sales"] == 0
    assert sum(v for _, _, v in by["regional_contrast"]) == 9
