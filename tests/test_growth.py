"""Jobs over large tables: how often rows are shuffled, and how much one task or batch has to take."""

import os

import pyarrow.parquet as pq
import pytest

from chartlake.operators.cleaning import duplicate_rows
from chartlake.plans import history, market
from chartlake.plans.chart import prepare_sales
from chartlake.schema import CHART_ROWS_SCHEMA
from chartlake.sources import csv_files
from test_streaming import sightings, stage


@pytest.fixture()
def rows(spark):
    return spark.createDataFrame([row for batch in sightings() for row in batch], CHART_ROWS_SCHEMA)


def plan(df, kind="optimizedPlan"):
    return getattr(df._jdf.queryExecution(), kind)().toString()


@pytest.mark.parametrize("multiline", [False, True])
def test_files_with_different_headers_are_read_as_one_input(spark, scratch_dir, multiline):
    for i, header in enumerate(["a,b", "b,a", "a,b,c", "c,a"]):
        with open(f"{scratch_dir}/{i}.csv", "w") as out:
            out.write(f"{header}\n1,2,3\n"[: None if header == "a,b,c" else -3] + "\n")
    read = csv_files.read_csv(spark, scratch_dir, multiline=multiline)
    assert sorted(map(tuple, read.select("a", "b", "c").collect()), key=str) == [(1, 2, 3), (1, 2, None), (2, 1, None), (2, None, 1)]
    assert dict(read.dtypes) == {"a": "int", "b": "int", "c": "int"}
    assert plan(read).count(" csv") == 1


@pytest.mark.parametrize("job, most", [(history.figures_history, 2), (history.load_audit, 5), (history.monthly_best_sellers, 12)])
def test_histories_shuffle_rows_a_few_times(rows, job, most):
    assert plan(job(rows), "executedPlan").count("Exchange hashpartitioning") <= most


def test_sales_cube_does_not_repeat_releases(rows):
    expands = [line for line in plan(market.sales_cube(prepare_sales(rows))).splitlines() if "Expand" in line]
    assert expands and not any("img#" in line for line in expands)


def test_rows_are_not_shuffled_to_find_their_hash(rows):
    assert "SortMergeJoin" not in plan(duplicate_rows(rows), "executedPlan")


def test_lossless_files_hold_a_bounded_number_of_records(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(csv_files, "LOSSLESS_RECORDS", 10)
    csv_files.write_csv(spark.range(0, 35, 1, 1), f"{scratch_dir}/out", lossless=True)
    assert len([name for name in os.listdir(f"{scratch_dir}/out") if name.endswith(".csv")]) == 4
