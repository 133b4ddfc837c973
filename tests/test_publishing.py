"""Publishing uploads. The uploads are made up for the tests."""

import datetime as dt
import os
from types import SimpleNamespace

import pytest

from chartlake.plans.publishing import _write_whole, publish_uploads, safe_name

UPLOADS = [
    (1, "/uploads/_été 1.CSV", 1, "a,b\r\n1,\"x\ny\"\n"), (2, "/uploads/ete  1.CSV", 2, "﻿a\n"), (3, "/uploads/ete_1.CSV", 2, ""),
    (4, "/uploads/ete_1.csv", 1, "lower"), (5, "/uploads/a.csv.temp", 1, "x"), (6, "/uploads/", 1, "x"), (7, "/uploads/csv", 1, "x"),
    (8, "/uploads/.csv", 1, "bare"), (9, "/uploads/日本.csv", 3, "日本\r"), (10, "/uploads/tab\there (2).Csv", 1, " \n\n "), (11, "plain.csv", 1, ""),
]


@pytest.mark.parametrize("name, safe", [
    ("_été 1.CSV", "ete_1.CSV"), ("a.tar.csv", "a.tar.csv"), (" a \t b!.csv ", "a_b.csv"), ("ﬁle²-x.csv", "file2-x.csv"), ("..__.csv", "csv"),
])
def test_safe_names(name, safe):
    assert safe_name(name) == safe


def test_allowed_uploads_are_published_whole(spark, scratch_dir):
    rows = [(i, path, dt.datetime(2024, 1, day), len(text.encode()), text) for i, path, day, text in UPLOADS]
    files = spark.createDataFrame(rows, "file_id long, path string, landed_at timestamp_ntz, size_bytes long, content string").repartition(4)
    folder = f"{scratch_dir}/readable"
    for _ in range(2):
        publication = publish_uploads(files, folder)
        found = {r.file_name: (r.file_id, r.content) for r in publication.published.collect()}
        assert found == {
            "ete_1.CSV": (3, ""), "ete_1.csv": (4, "lower"), "csv": (9, "日本\r"), "tab_here_2.Csv": (10, " \n\n "), "plain.csv": (11, ""),
        }
        for name, (_, content) in found.items():
            with open(f"{folder}/{name}", encoding="utf-8", newline="") as file:
                assert file.read() == content
        assert not [name for name in os.listdir(folder) if name.endswith(".temp")]
    reasons = {r.file_id: r.reason for r in publication.refused.collect()}
    assert reasons == {
        1: "replaced by a later upload", 2: "replaced by a later upload", 8: "replaced by a later upload",
        5: "type not allowed", 7: "type not allowed", 6: "no file name",
    }


def test_no_uploads_publish_nothing(spark, scratch_dir):
    files = spark.createDataFrame([], "file_id long, path string, landed_at timestamp_ntz, size_bytes long, content string")
    publication = publish_uploads(files, f"{scratch_dir}/readable")
    assert publication.published.count() == publication.refused.count() == 0


def test_a_broken_write_leaves_no_readable_file(scratch_dir):
    folder = f"{scratch_dir}/out"
    # A lone surrogate can't be written as UTF-8; the second file fails after its draft was opened.
    column = SimpleNamespace(to_pylist=lambda: ["a.csv", "b.csv"])
    contents = [SimpleNamespace(as_py=lambda: "whole"), SimpleNamespace(as_py=lambda: "\ud800")]
    batch = SimpleNamespace(column=lambda name: column if name == "safe" else contents)
    with pytest.raises(UnicodeEncodeError):
        list(_write_whole(f"file:{folder}")(iter([batch])))
    assert [name for name in os.listdir(folder) if not name.startswith(".")] == ["a.csv"]
