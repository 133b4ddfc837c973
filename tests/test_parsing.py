"""Parsing of dirty text: one answer whatever the session's ANSI setting."""

import pytest

from chartlake.functions.parse import lenient_year, parse_date_strict, parse_decimal
from chartlake.functions.text import key_text, normalize_text, title_key
from chartlake.sources.csv_files import read_csv
from fixtures import DIALECT_CSV, DIRTY_CSV, write


@pytest.mark.parametrize("ansi", ["true", "false"])
def test_dirty_fixture(spark, scratch_dir, ansi):
    write(scratch_dir, "dirty.csv", DIRTY_CSV)
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        df = read_csv(spark, scratch_dir)
        kinds = {f.name: f.dataType.simpleString() for f in df.schema}
        assert kinds["total_sales"] == kinds["release_date"] == "string"
        rows = df.select(
            "id",
            parse_decimal("total_sales").alias("t"),
            parse_date_strict("release_date").alias("d"),
            lenient_year("release_date").alias("y"),
        ).orderBy("id").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)
    got = [(r.t, None if r.d is None else r.d.isoformat(), r.y) for r in rows]
    assert got == [
        (1.5, "2020-01-05", 2020), (None, None, 2020), (None, None, 2020), (2.0, None, None), (2.5, None, None)
    ]


def test_decimal_spellings(spark):
    # Made-up spellings of landed numbers.
    cases = {
        "1.5": 1.5, " 0.30 ": 0.3, "-2": -2.0, ".5": 0.5, "3.": 3.0, "1e3": 1000.0, "2E-2": 0.02,
        "N/A": None, "n/a": None, "-": None, "1,2": None, "0.5M": None, "TBA": None, "": None,
        "1.5d": None, "Infinity": None, "NaN": None, "0x10": None,
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    got = {r.s: r.v for r in df.select("s", parse_decimal("s").alias("v")).collect()}
    assert got == cases


def test_date_spellings(spark):
    cases = {
        "2011-03-07": ("2011-03-07", 2011), "2011": (None, 2011), "2011-3-7": (None, 2011),
        "2011-3": (None, 2011), "2011-03-07T10:00": (None, 2011), "2011-03-07 x": (None, 2011),
        "07/03/2011": (None, None), "2011-02-30": (None, None), "TBA": (None, None),
        " 2011-03-07": (None, 2011),
    }
    df = spark.createDataFrame([(k,) for k in cases], "s string")
    rows = df.select("s", parse_date_strict("s").alias("d"), lenient_year("s").alias("y")).collect()
    got = {r.s: (None if r.d is None else r.d.isoformat(), r.y) for r in rows}
    assert got == cases


def test_text_keys(spark):
    nbsp = "\u00a0"
    df = spark.createDataFrame([(" PS4 ",), ("ps4\t",), (f"{nbsp}Wii{nbsp}",), (None,)], "s string")
    rows = df.select(normalize_text("s").alias("n"), key_text("s").alias("k"), title_key("s").alias("t")).collect()
    assert [r.n for r in rows] == ["ps4", "ps4\t", f"{nbsp}wii{nbsp}", None]
    assert [r.k for r in rows] == ["ps4", "ps4", "wii", None]
    assert [r.t for r in rows] == ["ps4", "ps4", "wii", None]
    once = df.select(normalize_text("s").alias("s"))
    assert once.collect() == once.select(normalize_text("s").alias("s")).collect()


def test_two_dialects(spark, scratch_dir):
    write(scratch_dir, "dialect.csv", DIALECT_CSV)
    strict = read_csv(spark, scratch_dir, multiline=True)
    assert [f.dataType.simpleString() for f in strict.schema] == ["int", "string", "double"]
    assert [r.title for r in strict.orderBy("id").collect()] == ["Plain, with comma", 'The "Big", Bad One', "Two\nLines"]
    plain = read_csv(spark, scratch_dir)
    assert plain.count() == 4


def test_missing_path_raises_with_or_without_schema(spark, scratch_dir):
    missing = f"{scratch_dir}/nothing-here"
    with pytest.raises(FileNotFoundError, match="nothing-here"):
        read_csv(spark, missing)
    with pytest.raises(FileNotFoundError):
        read_csv(spark, missing, schema="a string")


def test_discover_schema_lists_spark_inferred_types(spark, scratch_dir):
    from chartlake.sources.csv_files import discover_schema

    write(scratch_dir, "dialect.csv", DIALECT_CSV)
    rows = [(r.position, r.column_name, r.data_type) for r in discover_schema(spark, scratch_dir, multiline=True).collect()]
    assert rows == [(1, "id", "int"), (2, "title", "string"), (3, "total_sales", "double")]


def test_decimal_parsing_matches_the_rule_on_random_text(spark):
    import random
    import re

    rule = re.compile(r"[+-]?(?:[0-9]+\.?[0-9]*|\.[0-9]+)(?:[eE][+-]?[0-9]+)?")
    rng = random.Random(11)
    alphabet = "0123456789..eE+-, NA/\t"
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 7))) for _ in range(2000)]

    def expected(t):
        s = t.strip()
        return float(s) if rule.fullmatch(s) else None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.v for r in df.select("i", parse_decimal("t").alias("v")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected(t), repr(t)


def test_lenient_years_match_the_rule_on_random_text(spark):
    import datetime as dt
    import random
    import re

    rule = re.compile(r"([0-9]{4})(?:-([0-9]{1,2})(?:-([0-9]{1,2})(?:[ T].*)?)?)?", re.S)
    rng = random.Random(5)
    pieces = ["2011", "1999", "0001", "-", "-", "1", "02", "3", "12", "13", "29", "30", "31", "T", " ", "x", "/"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 5))) for _ in range(2000)]

    def expected(t):
        m = rule.fullmatch(t.strip())
        if not m:
            return None
        y, mo, d = int(m.group(1)), int(m.group(2) or 1), int(m.group(3) or 1)
        try:
            return dt.date(y, mo, d).year
        except ValueError:
            return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.y for r in df.select("i", lenient_year("t").alias("y")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected(t), repr(t)


def test_strict_dates_match_the_rule_on_random_text(spark):
    import datetime as dt
    import random
    import re

    rule = re.compile(r"([0-9]{4})-([0-9]{2})-([0-9]{2})")
    rng = random.Random(9)
    pieces = ["2011", "0001", "-", "-", "01", "02", "2", "12", "13", "28", "29", "30", "31", " ", "T"]
    texts = ["".join(rng.choice(pieces) for _ in range(rng.randint(1, 6))) for _ in range(2000)]

    def expected(t):
        m = rule.fullmatch(t)
        if not m:
            return None
        try:
            return dt.date(int(m.group(1)), int(m.group(2)), int(m.group(3)))
        except ValueError:
            return None

    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    got = {r.i: r.d for r in df.select("i", parse_date_strict("t").alias("d")).collect()}
    for i, t in enumerate(texts):
        assert got[i] == expected(t), repr(t)
