"""The export job over large CSV input."""

import os

import pytest

from chartlake.plans.delivery import deliver
from chartlake.sources.csv_files import read_csv
from fixtures import EDGE_CSV, write


def test_every_part_is_delivered_in_full(spark, scratch_dir):
    path = write(scratch_dir, "chart.csv", EDGE_CSV)
    for _ in range(2):
        listed = {r.part: (r.rows, r.amount) for r in deliver(spark, path, f"{scratch_dir}/report", f"{scratch_dir}/export").collect()}
    assert listed == {
        "schema": (14, None), "preview": (5, None), "best_seller": (1, 10.0), "best_year": (1, 14.0), "sales_by_year": (5, 33.75),
        "games_by_console_genre": (9, 12.0), "regional_contrast": (9, None),
        "top_na": (10, 13.75), "top_jp": (10, 6.25), "top_pal": (10, 9.75), "top_other": (10, 4.0), "null_mask": (12, 26.0), "export": (12, 33.75),
    }
    for part, (rows, _) in listed.items():
        if part != "export":
            assert spark.read.parquet(f"{scratch_dir}/report/{part}").count() == rows
    exported = read_csv(spark, f"{scratch_dir}/export")
    assert exported.count() == 12 and exported.columns[-1] == "year"


def test_a_missing_input_writes_nothing(spark, scratch_dir):
    with pytest.raises(FileNotFoundError):
        deliver(spark, f"{scratch_dir}/none.csv", f"{scratch_dir}/report", f"{scratch_dir}/export")
    assert os.listdir(scratch_dir) == []


def test_many_tasks_share_one_file(spark, scratch_dir):
    header, row = EDGE_CSV.splitlines()[:2]
    path = write(scratch_dir, "large.csv", "\n".join([header, *[row] * 20_000]) + "\n")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "300000")
    try:
        assert read_csv(spark, path).rdd.getNumPartitions() > 4
        listed = {r.part: r.rows for r in deliver(spark, path, f"{scratch_dir}/report", f"{scratch_dir}/export").collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    assert listed["export"] == listed["null_mask"] == 20_000
