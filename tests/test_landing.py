"""The landing folder: accepted names, per-file headers, CSV record rules."""

import os

import pytest
from pyspark.sql import functions as F

from chartlake.plans import uploads
from chartlake.schema import CHART_FIELDS
from chartlake.sources.landing import read_landing, read_landing_files, records_of_text, split_records
from fixtures import write

HEADER = "img,title,console,genre,publisher,developer,critic_score,total_sales,na_sales,jp_sales,pal_sales,other_sales,release_date,last_update"


def one_row(i: int) -> str:
    return f"i\n{i}\n"


def test_accepted_names(spark, scratch_dir):
    names = ["a.csv", "B.CSV", "f.tar.csv", "my file.csv", "c.csv.temp", "d.txt", "csv", "_e.csv", ".csv"]
    for i, name in enumerate(names):
        write(scratch_dir, name, one_row(i))
    files = read_landing_files(spark, scratch_dir)
    assert sorted(r.source_file for r in files.collect()) == ["B.CSV", "a.csv", "f.tar.csv", "my file.csv"]


def test_records_bind_by_each_files_header(spark, scratch_dir):
    # Made-up upload files with differing headers and CSV quirks.
    write(scratch_dir, "plain.csv", HEADER + "\n/b/1.jpg,Alpha,PS4,Action,P,D,8.0,1.0,0.5,0.2,0.2,0.1,2010-01-02,\n")
    reordered = "TITLE,Img,Total_Sales,notes\r\n" + '"Beta, the ""Sequel""",/b/2.jpg, 0.30 ,"multi\r\nline"\r\n'
    write(scratch_dir, "reordered.CSV", reordered)
    write(scratch_dir, "bom.csv", "﻿" + HEADER + "\n" + '/b/3.jpg,"Two\nLines",PC,,,,,,,,,,2011,')
    write(scratch_dir, "empty.csv", "")
    write(scratch_dir, "header_only.csv", HEADER + "\n")
    rows = {r.img: r for r in read_landing(spark, scratch_dir).collect()}
    assert set(rows) == {"/b/1.jpg", "/b/2.jpg", "/b/3.jpg"}
    assert rows["/b/1.jpg"].last_update is None and rows["/b/1.jpg"].title == "Alpha"
    beta = rows["/b/2.jpg"]
    assert beta.title == 'Beta, the "Sequel"' and beta.total_sales == " 0.30 " and beta.console is None
    assert beta.source_file == "reordered.CSV"
    third = rows["/b/3.jpg"]
    assert third.title == "Two\nLines" and third.genre is None and third.release_date == "2011"
    assert third.source_file == "bom.csv"


def test_split_records_rules(spark):
    # Made-up file text.
    text = '﻿a,b\r\n"x, y",""""\n\n,"q\nr"\n'
    got = spark.createDataFrame([(text,)], "c string").select(split_records(F.col("c")).alias("r")).collect()[0].r
    assert got == [["a", "b"], ["x, y", '"'], ["", "q\nr"]]


def test_missing_folder_raises(spark, scratch_dir):
    with pytest.raises(FileNotFoundError, match="absent"):
        read_landing(spark, os.path.join(scratch_dir, "absent"))


def test_upload_checks_on_file_rows(spark):
    # Made-up landed files.
    rows = [
        (1, "/uploads/a.csv", HEADER + "\n/b/1.jpg,A,PS4,Action,P,D,,N/A,1,0.5M,,,2011-3-7,\n/b/2.jpg,B,PS4,Action,P,D,,1,,,,,2011-03-07,\n"),
        (2, "/uploads/b.CSV", "TITLE,IMG,extra\nx,y,z\n"),
        (3, "/uploads/c.csv.temp", ""),
        (4, "/uploads/", HEADER + "\n"),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, content string")
    screen = {r.file_id: (r.file_name, r.accepted, r.reason) for r in uploads.upload_screening(files).collect()}
    assert screen == {
        1: ("a.csv", True, None), 2: ("b.CSV", True, None),
        3: ("c.csv.temp", False, "type not allowed"), 4: ("", False, "no file name"),
    }
    fields = spark.createDataFrame([(h,) for h in HEADER.split(",")], "field string")
    fields = uploads.dictionary_fields(fields)
    conf = {r.file_id: (r.missing, r.extra, r.reordered) for r in uploads.header_conformance(files, fields).collect()}
    assert conf[1] == ([], [], False)
    assert conf[2][0] == [h for h in HEADER.split(",") if h not in ("img", "title")]
    assert conf[2][1] == ["extra"] and conf[2][2] is False
    assert conf[3] == (HEADER.split(","), [], False)
    prof = {r.file_id: (r.records, r.bad_numbers, r.bad_dates, r.header_ok) for r in uploads.file_profile(files, fields).collect()}
    assert prof == {1: (2, 2, 1, True), 2: (1, 0, 0, False), 3: (0, 0, 0, False), 4: (0, 0, 0, True)}


def test_field_types(spark):
    # Made-up landed records, all text.
    recs = spark.createDataFrame(
        [("1", "2147483648", "1.5", "2011-01-02", None), ("-3", "7", "2", "2011-01-03", None), (None, None, "x", None, None)],
        "a string, b string, c string, d string, e string",
    )
    got = [(r.column_name, r.data_type) for r in uploads.field_types(recs, ["a", "b", "c", "d", "e"]).collect()]
    assert got == [("a", "int"), ("b", "bigint"), ("c", "string"), ("d", "date"), ("e", "string")]


def test_landing_reader_binds_any_header(spark, scratch_dir):
    # Invented shop order files with the columns in two different orders.
    write(scratch_dir, "jan.csv", "date,product,quantity,region\n2024-01-02,Pad,2,North\n")
    write(scratch_dir, "feb.csv", "REGION,Quantity,Product,Date,notes\nWest,-1,Box,2024-02-03,refund\n")
    rows = read_landing(spark, scratch_dir, fields=["date", "product", "quantity", "region"]).collect()
    got = sorted((r.date, r.product, r.quantity, r.region, r.source_file) for r in rows)
    assert got == [("2024-01-02", "Pad", "2", "North", "jan.csv"), ("2024-02-03", "Box", "-1", "West", "feb.csv")]


def test_repeated_content_finds_resent_uploads(spark):
    import datetime as dt

    # Invented landings: two re-sends of one file under other names, two empty files.
    t = [dt.datetime(2024, 1, d) for d in range(1, 7)]
    rows = [
        (1, "/uploads/a.csv", t[0], "img\n1\n"),
        (2, "/uploads/b.csv", t[1], "img\n2\n"),
        (3, "/uploads/a_again.csv", t[2], "img\n1\n"),
        (4, "/uploads/empty1.csv", t[3], ""),
        (5, "/uploads/empty2.csv", t[4], ""),
        (6, "/uploads/a.csv", t[5], "img\n1\n"),
    ]
    files = spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp_ntz, content string")
    got = sorted(tuple(r) for r in uploads.repeated_content(files).collect())
    assert got == [(3, "/uploads/a_again.csv", 1), (5, "/uploads/empty2.csv", 4), (6, "/uploads/a.csv", 1)]


def test_source_file_names_are_plain_text(spark, scratch_dir):
    # Invented upload names with characters that paths encode.
    names = ["50%off.csv", "a+b.csv", "x#1.csv", "Łódź run.csv", "東京.csv", "semi;colon.CSV"]
    for i, name in enumerate(names):
        write(scratch_dir, name, f"img\n/b/{i}.jpg\n")
    got = sorted(r.source_file for r in read_landing(spark, scratch_dir).collect())
    assert got == sorted(names)


def test_record_quarantine_reasons(spark, scratch_dir):
    # Invented landed records: clean, bad number, bad date, both, blank-only and empty fields.
    text = HEADER + "\n" + "\n".join([
        "/b/1.jpg,A,PS4,Action,P,D,,1.5,,,,,2011-03-07,",
        "/b/2.jpg,B,PS4,Action,P,D,,0.5M,,,,,2011-03-07,",
        "/b/3.jpg,C,PS4,Action,P,D,,1,,,,,2011-3-7,",
        "/b/4.jpg,D,PS4,Action,P,D,,N/A,,,,,TBA,",
        "/b/5.jpg,E,PS4,Action,P,D,,1,  ,,,,,",
        "/b/6.jpg,F,PS4,Action,P,D,,,,,,,,",
    ]) + "\n"
    write(scratch_dir, "q.csv", text)
    accepted, quarantined = uploads.split_quarantine(read_landing(spark, scratch_dir))
    got = {r.img: r.reason for r in quarantined.collect()}
    assert got == {"/b/2.jpg": "bad number", "/b/3.jpg": "bad date", "/b/4.jpg": "bad number", "/b/5.jpg": "bad number"}
    assert sorted(r.img for r in accepted.collect()) == ["/b/1.jpg", "/b/6.jpg"]


def test_a_lone_carriage_return_is_text(spark):
    # Made-up file: a CR inside a field, then CRLF and LF record ends.
    files = spark.createDataFrame([("a.csv", "img,title\r\nx\ry,1\r\nz,2\n")], "source_file string, content string")
    rows = records_of_text(files, fields=["img", "title"]).collect()
    assert [tuple(row) for row in rows] == [("x\ry", "1"), ("z", "2")]


def test_dictionary_order_does_not_follow_the_table(spark):
    shuffled = spark.createDataFrame([(name,) for name in ["extra", *reversed(CHART_FIELDS)]], "field string")
    assert spark.range(1).select(uploads.dictionary_fields(shuffled).alias("f")).first()["f"] == [*CHART_FIELDS, "extra"]
