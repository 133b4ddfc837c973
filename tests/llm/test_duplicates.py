"""Exact and near duplicates against brute force."""

import random
import re

import duckdb
from pyspark.sql import functions as F

import corpus_pipeline
from chartlake.llm.exact_duplicates import EXACT_DUPLICATES_SQL, exact_duplicates
from chartlake.llm.near_duplicates import _described, bucket_members, near_duplicates, pivot_links, remaining_links
from chartlake.operators.components import connected_components


def test_exact_duplicates_match_the_statement(odd_docs, no_docs):
    documents = odd_docs.select("doc_id", "text").toPandas()
    con = duckdb.connect()
    con.register("documents", documents)
    assert sorted(map(tuple, exact_duplicates(odd_docs).collect())) == sorted(con.sql(EXACT_DUPLICATES_SQL).fetchall())
    kept = exact_duplicates(odd_docs, keep="smallest").where("kept").select("doc_id")
    assert {row.doc_id for row in kept.collect()} == {1, 4, 6, 7, 8, 9, 10, 11}
    assert exact_duplicates(no_docs).count() == 0


def test_null_ids_and_repeated_rows(spark):
    docs = spark.createDataFrame([(None, "a"), (1, "A"), (1, "a"), (None, "b")], "doc_id long, text string")
    found = sorted((row[:4] for row in exact_duplicates(docs).collect()), key=str)
    assert found == sorted([(None, 1, 3, False), (1, 1, 3, True), (1, 1, 3, True), (None, None, 1, True)], key=str)


def _brute_force(texts):
    """Groups by all pairs of five-word window sets at a similarity of 0.8."""
    sets = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[0-9a-z\x80-\U0010ffff]+", (text or "").lower())
        sets[doc_id] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))}
    group = {doc_id: doc_id for doc_id in texts}
    for a in texts:
        for b in texts:
            if a < b and group[a] != group[b] and len(sets[a] & sets[b]) >= 0.8 * len(sets[a] | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = {k: low if v == high else v for k, v in group.items()}
    return group


def test_near_duplicates_match_all_pairs(spark, odd_docs, no_docs):
    random.seed(4)
    texts = dict(odd_docs.select("doc_id", "text").collect())
    for family in range(12):
        base = [f"w{random.randrange(3000)}" for _ in range(random.randint(60, 300))]
        for copy in range(8):
            words = list(base)
            for _ in range(random.randint(0, len(base) // 30)):
                words[random.randrange(len(words))] = "changed"
            texts[100 + 10 * family + copy] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("node", F.lit("x"))
    found = near_duplicates(docs).collect()
    assert {row.doc_id: row.group_id for row in found} == _brute_force(texts)
    assert all(row.kept == (row.doc_id == row.group_id) for row in found)
    assert near_duplicates(no_docs).count() == 0


def test_members_that_resemble_few_others_join_their_group(spark):
    """Copies at about the threshold: most pairs are below it, and pivots alone leave links out."""
    random.seed(8)
    texts = {}
    for family in range(4):
        base = [f"w{random.randrange(3000)}" for _ in range(200)]
        for copy in range(50):
            words = list(base)
            for place in random.sample(range(200), random.randint(2, 6)):
                words[place] = f"new{random.randrange(10**6)}"
            texts[50 * family + copy] = " ".join(words)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    rows = _described(docs, "doc_id", "text", 5)
    members = bucket_members(rows)
    links = pivot_links(members, rows, 0.8)
    labels = connected_components(links, "a", "b")
    assert remaining_links(members, rows, labels, 0.8).count() > 0
    assert {row.doc_id: row.group_id for row in near_duplicates(docs).collect()} == _brute_force(texts)


def test_articles_with_their_own_repeated_lines_are_linked(spark):
    """One article on two sites, each of which repeats a line of its own: 90 of 112 windows are shared."""
    random.seed(12)
    texts = {}
    for article in range(40):
        shared = [f"w{random.randrange(10**6)}" for _ in range(94)]
        for site in range(2):
            line = [f"menu{random.randrange(10**6)}" for _ in range(7)]
            texts[2 * article + site] = " ".join(shared + 20 * line)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    expected = _brute_force(texts)
    assert len(set(expected.values())) == 40
    assert {row.doc_id: row.group_id for row in near_duplicates(docs).collect()} == expected


def test_one_row_of_each_group_stays_whatever_the_ids(spark):
    rows = [(1, "a copy"), (1, "a copy"), (2, "a copy"), (None, "a copy"), (None, "no id"), (None, "no id"), (1, "unique"), (2, "another")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for stage, copy in ((corpus_pipeline.without_copies, (2, "a copy")), (corpus_pipeline.without_near_copies, (1, "a copy"))):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert sorted(map(tuple, kept.collect()), key=str) == sorted([copy, (None, "no id"), (1, "unique"), (2, "another")], key=str)
