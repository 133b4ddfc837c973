"""The record splitter against Python's csv module on generated files."""

import csv
import io
import random

from pyspark.sql import functions as F

from chartlake.sources.landing import split_records

# Pieces of made-up field text, chosen to stress quoting.
PIECES = ["a", "Zelda", " ", ",", '"', '""', "\n", "\r\n", "é", "東京", "\t", "x y", "1.5", "-", "N/A"]


def random_file(rng: random.Random) -> str:
    width = rng.randint(1, 6)
    out = io.StringIO()
    writer = csv.writer(out, lineterminator=rng.choice(["\n", "\r\n"]), quoting=csv.QUOTE_MINIMAL)
    for _ in range(rng.randint(0, 6)):
        row = ["".join(rng.choice(PIECES) for _ in range(rng.randint(0, 4))) for _ in range(width)]
        if all(v == "" for v in row) and width == 1:
            row = ["k"]
        writer.writerow(row)
    text = out.getvalue()
    if text and rng.random() < 0.3:
        text = text.rstrip("\r\n")
    if rng.random() < 0.2:
        text = "﻿" + text
    return text


def python_records(text: str) -> list[list[str]]:
    if text.startswith("﻿"):
        text = text[1:]
    return [r for r in csv.reader(io.StringIO(text, newline="")) if r != []]


def test_generated_files_split_like_python_csv(spark):
    rng = random.Random(20240105)
    files = [random_file(rng) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(files)], "i int, content string")
    got = {r.i: [list(x) for x in r.recs] for r in df.select("i", split_records(F.col("content")).alias("recs")).collect()}
    for i, text in enumerate(files):
        assert got[i] == python_records(text), repr(text)
