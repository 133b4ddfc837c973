"""Golden checks of the cleaning, export and profiling decisions."""



from chartlake.operators.cleaning import null_counts, null_mask
from chartlake.plans import jobs
from chartlake.plans.chart import clean_sales
from chartlake.sources.landing import read_landing
from chartlake.sources.tables import read_partition
from fixtures import write

HEADER = "img,title,console,genre,publisher,developer,critic_score,total_sales,na_sales,jp_sales,pal_sales,other_sales,release_date,last_update"


def test_bad_values_pass_the_drop_and_become_null(spark, scratch_dir):
    # Invented landed records: a date and a total that fail to parse after the drop.
    text = HEADER + "\n" + "\n".join([
        "/b/1.jpg,A, PS4 ,ACTION ,P,D,,1.5,,0.5,,,2011-03-07,2012-01-01",
        "/b/2.jpg,B,Wii,Sports,P,D,,N/A,1,,,,2011-3-7,",
        "/b/3.jpg,C,Wii,Sports,P,D,,2.0,,,,,,",
        "/b/4.jpg, ,PC\t,Puzzle,P,D,,0.25,-,,,,2012-12-31,",
    ]) + "\n"
    write(scratch_dir, "in.csv", text)
    cleaned = {r.img: r for r in clean_sales(read_landing(spark, scratch_dir)).collect()}
    assert set(cleaned) == {"/b/1.jpg", "/b/2.jpg", "/b/4.jpg"}
    a, b, d = cleaned["/b/1.jpg"], cleaned["/b/2.jpg"], cleaned["/b/4.jpg"]
    assert (a.console, a.genre, a.na_sales, a.jp_sales, a.release_year) == ("ps4", "action", 0.0, 0.5, 2011)
    assert (b.total_sales, b.release_date, b.release_year, b.na_sales) == (None, None, None, 1.0)
    assert (d.title, d.console, d.na_sales) == (" ", "pc\t", None)


def test_null_year_lands_in_its_own_partition(spark, scratch_dir):
    text = HEADER + "\n/b/1.jpg,A,PS4,Action,P,D,,1.0,,,,,2011-03-07,\n/b/2.jpg,B,PS4,Action,P,D,,1.0,,,,,TBA,\n"
    write(f"{scratch_dir}/in", "a.csv", text)
    table = "chartlake_decisions.years"
    out = jobs.clean_to_year_table(spark, f"{scratch_dir}/in", table, f"{scratch_dir}/db")
    assert out.count() == 2
    assert [r.img for r in read_partition(spark, table, "release_year", None).collect()] == ["/b/2.jpg"]
    assert [r.img for r in jobs.year_table_slice(spark, table, 2011).collect()] == ["/b/1.jpg"]


def test_default_export_trims_and_lossless_keeps(spark, scratch_dir):
    df = spark.createDataFrame([("  spaced  ",)], "title string")
    df.write.mode("overwrite").option("header", True).csv(f"{scratch_dir}/d")
    assert spark.read.option("header", True).csv(f"{scratch_dir}/d").collect()[0].title == "spaced"
    from chartlake.sources.csv_files import write_csv

    write_csv(df, f"{scratch_dir}/l", lossless=True)
    back = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch_dir}/l")
    assert back.collect()[0].title == "  spaced  "


def test_dotted_names_and_nan_in_profiles(spark):
    df = spark.createDataFrame([(1.0, None), (float("nan"), "x")], "`a.b` double, c string")
    assert null_mask(df).columns == ["a.b", "c"]
    assert [tuple(r) for r in null_mask(df).collect()] == [(False, True), (False, False)]
    counts = {r.column_name: (r.nulls, r.nans) for r in null_counts(df).collect()}
    assert counts == {"a.b": (0, 1), "c": (1, 0)}



def test_quarantine_and_clean_rows_add_up(spark, sf0001, scratch_dir):
    from chartlake.plans import analyses

    raw = analyses.chart_rows(spark, sf0001)
    quarantine = jobs.clean_with_quarantine(
        raw, "chartlake_q.clean_vg_sales", "chartlake_q.quarantine_vg_sales", f"{scratch_dir}/db"
    )
    cleaned = spark.table("chartlake_q.clean_vg_sales")
    assert cleaned.count() + quarantine.count() == raw.count()
    reasons = {r.reason for r in quarantine.select("reason").distinct().collect()}
    assert reasons <= {"title", "total_sales", "release_date", "console", "genre"}
    assert quarantine.columns[-1] == "reason" and len(quarantine.columns) == 17


def test_refresh_lag_percentiles(spark):
    import datetime as dt

    from chartlake.plans.quality import refresh_lag_by_console

    # Invented releases: lags of 0..9 days on ' PC ', one refresh before release, one without dates.
    base = dt.date(2020, 1, 1)
    rows = [(" PC ", base, base + dt.timedelta(days=d)) for d in range(10)]
    rows += [("pc", base, base - dt.timedelta(days=3)), ("Wii", None, base), (None, base, base)]
    df = spark.createDataFrame(rows, "console string, release_date date, last_update date")
    got = {r.console: (r.rows, r.median_days, r.p90_days) for r in refresh_lag_by_console(df).collect()}
    assert got == {"pc": (11, 4, 8)}


def test_total_mismatch_boundary(spark):
    from chartlake.plans.quality import sales_total_mismatch

    # Invented rows: differences of 0.05 exactly (in decimal), 0.06 and 0.
    df = spark.createDataFrame(
        [("a", 0.2, 0.15, None, None, None), ("b", 0.31, 0.25, None, None, None), ("c", 1.0, 0.5, 0.5, None, float("nan"))],
        "img string, total_sales double, na_sales double, jp_sales double, pal_sales double, other_sales double",
    )
    exact = {r.img: round(r.difference, 6) for r in sales_total_mismatch(df, exact=True).collect()}
    assert exact == {"b": 0.06}
    floating = {r.img for r in sales_total_mismatch(df).collect()}
    assert "b" in floating and "c" not in floating
