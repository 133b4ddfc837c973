"""The year table after every month against cleaning all uploads so far. Uploads are made up for the tests."""

import datetime as dt
from collections import Counter

from chartlake.plans.chart import clean_sales
from chartlake.plans.year_table import CHANGES_SCHEMA, YEAR_TABLE_SCHEMA, refresh_year_table, year_table_refresh_from
from chartlake.sources.landing import latest_uploads, records_of_text

HEADER = "img,title,total_sales,release_date,console,genre\n"
ROW = "{0},Game {0},1.5,{1},PS4,Action\n"


def csv(*rows):
    return HEADER + "".join(ROW.format(*row) for row in rows)


UPLOADS = [
    (1, "in/a.csv", dt.datetime(2024, 1, 3), csv((1, "2001-02-03"), (1, "2001-02-03"), (2, "2002-01-01"))),
    (2, "in/b.csv", dt.datetime(2024, 1, 4), csv((3, "2001-05-05"), (4, "no date"))),
    (3, "in/note.txt", dt.datetime(2024, 1, 4), csv((5, "2001-05-05"))),
    # The year 2002 and the rows without a year empty; one name lands twice at the same moment.
    (4, "other/a.csv", dt.datetime(2024, 2, 1), csv((1, "2001-02-03"))),
    (6, "in/b.csv", dt.datetime(2024, 2, 2), csv((6, "2003-01-01"))),
    (5, "in/b.csv", dt.datetime(2024, 2, 2), csv((7, "2004-01-01"))),
    # A file that brings nothing but takes its rows back, and one with incomplete rows only.
    (7, "in/a.csv", dt.datetime(2024, 4, 1), ""),
    (8, "in/c.csv", dt.datetime(2024, 4, 1), HEADER + "8,,1.0,2001-01-01,PS4,Action\n"),
]
SCHEMA = "file_id long, path string, landed_at timestamp_ntz, content string"


def rows(df):
    return Counter(map(tuple, df.select(*YEAR_TABLE_SCHEMA.names).collect()))


def test_table_equals_cleaning_everything_after_each_month(spark, scratch_dir):
    table, changes = f"{scratch_dir}/table", f"{scratch_dir}/changes"
    after = Counter()
    for month in (1, 2, 4, 4):
        batch = spark.createDataFrame([u for u in UPLOADS if u[2].month == month], SCHEMA)
        log = refresh_year_table(spark, batch, dt.date(2024, month, 1), table, changes).collect()
        so_far = spark.createDataFrame([u for u in UPLOADS if u[2].month <= month], SCHEMA)
        want = rows(clean_sales(records_of_text(latest_uploads(so_far), keep=["source_file"])))
        found = spark.read.schema(YEAR_TABLE_SCHEMA).parquet(table)
        assert rows(found) == want
        years = Counter(row[-1] for row in want.elements())
        after = {r.release_year: r.rows_after for r in sorted(log, key=lambda r: r.month)}
        assert {y: n for y, n in after.items() if n} == years
    assert sorted(map(tuple, log), key=str) == sorted([
        (dt.date(2024, 1, 1), 2001, 3, 0, 3), (dt.date(2024, 1, 1), 2002, 1, 0, 1), (dt.date(2024, 1, 1), None, 1, 0, 1),
        (dt.date(2024, 2, 1), 2001, 1, 3, 1), (dt.date(2024, 2, 1), 2002, 0, 1, 0), (dt.date(2024, 2, 1), None, 0, 1, 0),
        (dt.date(2024, 2, 1), 2003, 1, 0, 1), (dt.date(2024, 4, 1), 2001, 0, 1, 0),
    ], key=str)

    # An older month that runs again must not bring back what was replaced since.
    refresh_year_table(spark, spark.createDataFrame(UPLOADS[:3], SCHEMA), dt.date(2024, 1, 1), table, changes)
    assert rows(spark.read.schema(YEAR_TABLE_SCHEMA).parquet(table)) == want


def test_a_month_cut_short_is_completed(spark, scratch_dir):
    table, changes, month = f"{scratch_dir}/table", f"{scratch_dir}/changes", dt.date(2024, 1, 1)
    logged = [(month, 2001, 3, 0, 3), (month, 2002, 1, 0, 1), (month, None, 1, 0, 1)]
    spark.createDataFrame(logged, CHANGES_SCHEMA).write.parquet(changes)
    batch = spark.createDataFrame(UPLOADS[:3], SCHEMA)
    assert sorted(map(tuple, refresh_year_table(spark, batch, month, table, changes).collect()), key=str) == sorted(logged, key=str)
    assert sum(rows(spark.read.schema(YEAR_TABLE_SCHEMA).parquet(table)).values()) == 5


def test_log_adds_up(spark, sf0001):
    log = sorted(map(tuple, year_table_refresh_from(spark, sf0001).collect()), key=lambda row: row[0])
    held = Counter()
    for _, year, added, removed, after in log:
        held[year] += added - removed
        assert held[year] == after and added + removed > 0
    assert log
