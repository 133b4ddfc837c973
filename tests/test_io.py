"""Round trips, partitioned tables and their pruning."""

import datetime as dt
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from chartlake.plans import jobs
from chartlake.schema import CHART_ROWS_SCHEMA
from chartlake.sources.csv_files import read_csv, read_csv_lossless, write_csv
from chartlake.sources.tables import read_partition, write_table


def odd_rows(spark):
    # Invented rows with awkward text: edge spaces, tabs, quotes, commas,
    # line breaks, backslashes, non-ASCII script and empty strings.
    base = dict(
        img=None, title=None, console="PS4", genre="Action", publisher="P", developer="D",
        critic_score=None, total_sales=1.25, na_sales=0.5, jp_sales=None, pal_sales=0.25,
        other_sales=float("nan"), release_date=dt.date(2011, 3, 7), last_update=None,
        source_file="f.csv", landed_at=dt.datetime(2024, 1, 5, 11, 50, 48, 671433),
    )
    titles = [
        "  padded  ", "tab\tinside\t", 'say "hi", twice', "two\nlines", "back\\slash\\\"q",
        "東京 Drift", "", "x,y,z", " ", None,
    ]
    rows = []
    for i, t in enumerate(titles):
        r = dict(base, img=f"/b/{i}.jpg", title=t)
        rows.append(tuple(r[f.name] for f in CHART_ROWS_SCHEMA))
    return spark.createDataFrame(rows, CHART_ROWS_SCHEMA)


def test_lossless_round_trip(spark, scratch_dir):
    raw = odd_rows(spark)
    back = jobs.lossless_export(raw, f"{scratch_dir}/out.csv")
    want = {r.img: r for r in jobs.prepare_sales(raw).collect()}
    got = {r.img: r for r in back.collect()}
    assert set(got) == set(want)
    for img, w in want.items():
        g = got[img]
        for name in w.asDict():
            a, b = g[name], w[name]
            if name == "title" and b == "":
                assert a in ("", None)
            else:
                assert a == b, (img, name, a, b)


def test_second_overwrite_replaces(spark, scratch_dir):
    df = spark.range(5).withColumn("y", F.col("id") % 2)
    write_csv(df, f"{scratch_dir}/o")
    write_csv(df.limit(2), f"{scratch_dir}/o")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/o").count() == 2


def test_partitioned_table_and_pruning(spark, scratch_dir):
    rows = [(i, 2000 + i % 3 if i % 5 else None) for i in range(30)]
    df = spark.createDataFrame(rows, "id long, release_year int")
    table = "chartlake_io_test.years"
    write_table(df, table, ["release_year"], f"{scratch_dir}/db")
    write_table(df.where("id < 20"), table, ["release_year"], f"{scratch_dir}/db")
    assert spark.table(table).count() == 20
    assert spark.table(table).columns[-1] == "release_year"
    one = read_partition(spark, table, "release_year", 2001)
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(release_year" in plan
    assert sorted(r.id for r in one.collect()) == sorted(i for i, y in rows if y == 2001 and i < 20)
    nulls = read_partition(spark, table, "release_year", None)
    assert "PartitionFilters: [isnull(release_year" in nulls._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.id for r in nulls.collect()) == [0, 5, 10, 15]


def test_lossless_reader_checks_header(spark, scratch_dir):
    raw = odd_rows(spark)
    jobs.export_prepared(raw, f"{scratch_dir}/e", lossless=True)
    assert read_csv_lossless(spark, f"{scratch_dir}/e", jobs.PREPARED_SCHEMA).count() == raw.count()


@pytest.mark.parametrize("multiline", [False, True])
def test_csv_files_bind_by_their_own_header(spark, scratch_dir, multiline):
    folder = Path(scratch_dir) / "mixed headers"
    folder.mkdir()
    # Invented files: two orders of columns, another spelling, a column missing, one more and an empty file.
    (folder / "a.csv").write_text("title,sold,day,note\nOne,1.5,2011-03-07,\n")
    (folder / "b.csv").write_text("title,sold,day,note\nTwo,,2012-03-07,\n")
    (folder / "c 1%.csv").write_text('day, Sold ,"TITLE",rank\n2013-03-07,2,"Three, again",7\n,3,Four,8\n')
    (folder / "d.csv").write_text("sold,title\n4,Five\n")
    (folder / "e.csv").write_text("")
    read = read_csv(spark, str(folder), multiline=multiline)
    assert read.dtypes == [("title", "string"), ("sold", "double"), ("day", "date"), ("note", "string"), ("rank", "int")]
    assert sorted(map(tuple, read.collect())) == [
        ("Five", 4.0, None, None, None),
        ("Four", 3.0, None, None, 8),
        ("One", 1.5, dt.date(2011, 3, 7), None, None),
        ("Three, again", 2.0, dt.date(2013, 3, 7), None, 7),
        ("Two", None, dt.date(2012, 3, 7), None, None),
    ]


def test_many_files_of_one_header_beside_another(spark, scratch_dir):
    folder = Path(scratch_dir) / "many [1]"
    folder.mkdir()
    for i in range(40):
        (folder / f"part, {{{i}}}*.csv").write_text(f"n,v\n{i},1\n")
    (folder / "other.csv").write_text("v,n\n2.50,40\nx,41\n")
    read = read_csv(spark, str(folder).replace("[", "\\[").replace("]", "\\]"))
    assert read.dtypes == [("n", "int"), ("v", "string")]
    assert sorted(map(tuple, read.collect())) == [(i, "1") for i in range(40)] + [(40, "2.50"), (41, "x")]


@pytest.mark.parametrize("multiline", [False, True])
def test_reading_takes_as_many_jobs_for_many_headers(spark, scratch_dir, multiline):
    # Invented files: each has a column of its own order, a name that repeats and one that is empty.
    def jobs_of(n: int) -> int:
        folder = Path(scratch_dir) / f"headers {n}"
        folder.mkdir()
        for i in range(n):
            names = ["a", "b", "c", "d"]
            names = names[i % 4 :] + names[: i % 4]
            (folder / f"{i:03}.csv").write_text(",".join([*names, "x", "X", "", f"own{i % 3}"]) + "\n" + ",".join([*names, "1", "2", "3", str(i)]) + "\n")
        spark.sparkContext.setJobGroup(f"headers {n}", "")
        try:
            read = read_csv(spark, str(folder), multiline=multiline)
            assert sorted(read.columns) == ["X5", "_c6", "a", "b", "c", "d", *(f"own{i}" for i in range(min(n, 3))), "x4"]
            assert read.select("a", "b", "c", "d", "x4", "X5", "_c6").distinct().collect() == [("a", "b", "c", "d", 1, 2, 3)]
        finally:
            spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        return len(spark.sparkContext.statusTracker().getJobIdsForGroup(f"headers {n}"))

    assert jobs_of(24) <= jobs_of(3) + 2


def test_multiline_names_may_hold_line_breaks(spark, scratch_dir):
    folder = Path(scratch_dir) / "broken names"
    folder.mkdir()
    # Invented files.
    (folder / "a.csv").write_text('"sold\nabroad",title\n1,One\n')
    (folder / "b.csv").write_text('title,"sold\nabroad"\nTwo,2\n')
    read = read_csv(spark, str(folder), multiline=True)
    assert read.columns == ["sold\nabroad", "title"]
    assert sorted(map(tuple, read.collect())) == [(1, "One"), (2, "Two")]


def test_headers_of_many_files_are_kept_by_few_tasks(spark, scratch_dir):
    folder, few = Path(scratch_dir) / "many files", 4 * spark.sparkContext.defaultParallelism
    folder.mkdir()
    for i in range(few + 20):
        (folder / f"{i}.csv").write_text("a,b\n1,x\n" if i % 2 else "b,a\nx,1\n")
    size = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "4b")
    spark.sparkContext.setJobGroup("many files", "")
    try:
        read = read_csv(spark, str(folder), multiline=True)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set(size, before)
    tracker = spark.sparkContext.statusTracker()
    stages = {stage for job in tracker.getJobIdsForGroup("many files") for stage in tracker.getJobInfo(job).stageIds}
    # Only the types are inferred by as many tasks as there are files.
    assert sum(tracker.getStageInfo(stage).numTasks > few for stage in stages if tracker.getStageInfo(stage)) <= 1
    assert [tuple(row) for row in read.distinct().select("a", "b").collect()] == [(1, "x")]
