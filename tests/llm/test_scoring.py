"""Classifiers, rules, personal data and licenses on made-up texts."""

import random
import re

import pyarrow as pa
import pytest

from chartlake.llm import licenses, line_quality, passage_quality, private_spans, toxicity

random.seed(9)
WORDS = ["river", "stone", "morning", "window", "garden", "paper", "winter", "yellow", "silver", "bridge", "engine", "market"]
INSULTS = ["blorgface", "snarkwit", "grumblehead"]


def prose(n=80):
    return "\n".join(" ".join(random.choices(WORDS, k=10)) + "." for _ in range(n // 10))


def junk(n=80):
    return "\n".join(" ".join(w.upper() + "!!" for w in random.choices(WORDS, k=10)) for _ in range(n // 10))


def test_toxicity_knows_unseen_misspellings(odd_docs, no_docs):
    toxic = lambda insult: f"{prose()} {insult} {prose()}"
    texts = [toxic(random.choice(INSULTS)) if k % 3 == 0 else prose(160) for k in range(360)]
    model = toxicity.train(texts, [int(k % 3 == 0) for k in range(360)])
    batch = pa.table({"doc_id": range(60), "text": [toxic(random.choice(["blorgfaces", "snarkwitt", "grumbleheadd"])) if k % 2 else prose(160) for k in range(60)]})
    scored = toxicity.toxicity(odd_docs.sparkSession.createDataFrame(batch.to_pandas()), model).collect()
    assert sum(row.predicted == row.doc_id % 2 for row in scored) >= 57
    assert all(0 <= row.score <= 1 for row in toxicity.toxicity(odd_docs, model).collect())
    assert toxicity.toxicity(no_docs, model).count() == 0
    assert toxicity.toxicity(odd_docs, toxicity.train([], [])).where("predicted = 1").count() == 0


def test_quality_of_passages(odd_docs, no_docs):
    texts = [prose() if k % 2 else prose(40) + "\n" + junk() for k in range(200)]
    model = passage_quality.train(texts, [k % 2 for k in range(200)])
    new = model.scores(pa.array([prose(), prose(40) + "\n" + junk(), prose(400), junk(400)]))
    assert [score >= 0.3 for score in new] == [True, False, True, False]
    assert passage_quality.passage_quality(odd_docs, model).count() == odd_docs.count()
    assert passage_quality.good_documents(odd_docs, model).columns == odd_docs.columns
    assert passage_quality.good_documents(no_docs, model).count() == 0


def test_lines_of_content_and_boilerplate(odd_docs, no_docs):
    texts = [prose() if k % 2 else junk() for k in range(100)]
    model = line_quality.train_on_documents(texts, [k % 2 for k in range(100)])
    spark = odd_docs.sparkSession
    docs = spark.createDataFrame([(1, prose()), (2, junk()), (3, prose() + "\n" + junk(20)), (4, "too short")], "doc_id long, text string")
    assert [row.kept for row in line_quality.line_quality(docs, model).orderBy("doc_id").collect()] == [True, False, True, False]
    for row in line_quality.line_quality(odd_docs.unionByName(no_docs), model).join(odd_docs.select("doc_id", "text"), "doc_id").collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", row.text or "")
        places = {}
        for k in range(len(words) - 7):
            places.setdefault(tuple(words[k : k + 8]), []).append(k)
        repeated = {k + j for found in places.values() if len(found) > 1 for k in found for j in range(8)}
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(repeated))
    assert line_quality.line_quality(no_docs, model).count() == 0


@pytest.mark.parametrize("text, spans", [
    ("a@b.c_d@e.fg", ["a@b.c", "_d@e.fg"]),
    ("call +1 (212) 555-0147.", ["+1 (212) 555-0147"]),
    ("host 1.2.3.400 and 10.0.0.1", ["10.0.0.1"]),
    ("card 4111-1111-1111-1111", ["4111-1111-1111-1111"]),
    ("1" * 30_000 + "@", []),
])
def test_fixed_patterns(text, spans):
    assert [text[a:b] for a, b, _ in private_spans.pattern_spans(text)] == spans


def test_the_model_adds_other_notations(odd_docs, no_docs):
    model = private_spans.trained_model()
    assert private_spans.redacted("Ring (212) 555-0147 on 2024-05-17, room 1204.", model) == "Ring [phone] on 2024-05-17, room 1204."
    found = {row.doc_id: row for row in private_spans.private_spans(odd_docs).collect()}
    assert found[11][1:5] == (1, 0, 1, 1) and found[4].spans == found[1].spans == ""
    assert private_spans.redact(odd_docs).columns == odd_docs.columns
    assert private_spans.private_spans(no_docs).count() == 0


def test_licenses_by_phrase_and_template(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([
        (1, "Copyright. Under the MIT License; under the mit license"), (2, "This work, here, is licensed under the GNU general public license (version 3)"),
        (3, "general license of the public"), (4, None),
    ], "doc_id long, text string")
    found = {row.doc_id: row for row in licenses.license_scan(docs).collect()}
    assert tuple(found[1])[1:7] == (9, 2, 1, 5, "mit", "mit")
    assert (found[2].base_labels, found[2].labels) == ("", "gpl-3")
    assert (found[3].labels, found[4].n_words, found[4].first_word) == ("", 0, None)
    assert licenses.license_scan(odd_docs).count() == odd_docs.count() and licenses.license_scan(no_docs).count() == 0


def test_every_license_block_is_found(spark):
    """The first notice lacks a word; the second, far behind it, is whole."""
    notice = "this work is licensed under the gnu general public license version 3"
    text = f"{notice.removeprefix('this ')} {'river ' * 50}{notice}"
    docs = spark.createDataFrame([(1, text), (2, "river"), (1, text)], "doc_id long, text string")
    template = set(notice.split())
    words, expected = text.split(), []
    for first in range(len(words)):
        held = [len(template & set(words[first : first + n])) for n in range(1, 16)]
        if words[first] in template and max(held) >= 10:
            expected.append((0, "gpl-3", first, held.index(max(held)) + 1, max(held) / 12, True))
    assert {block[2] for block in expected} >= {0, 61}
    rows = licenses.license_blocks(docs, templates=[("gpl-3", notice, "version 3")]).collect()
    assert [[tuple(block) for block in row.blocks] for row in sorted(rows, key=lambda row: row.doc_id)] == [expected, expected, []]
    assert {(row.doc_id, row.labels, row.score) for row in licenses.license_scan(docs).collect()} == {(1, "gpl-3", 1.0), (2, "", 0.0)}


def test_nearly_equal_notices_of_other_licenses(spark):
    by = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."
    labels = {
        "released under the GPL license": "", "released under the Apache license": "", "Released under the MIT license": "mit",
        by.format(""): "cc-by", by.format("-NonCommercial"): "cc-by-nc", by.format("-ShareAlike"): "",
        "This work is licensed under the GNU General Public License version 2": "",
        "This work is licensed under the GNU General Public License, version 2. See page 3": "",
        "This work is licensed under the GNU General Public License, version 3": "gpl-3",
        "Licensed under the Apache License, Version 1.0": "", "Licensed under the Apache License 2.0": "apache-2",
    }
    docs = spark.createDataFrame(list(enumerate(labels)), "doc_id long, text string")
    found = {row.doc_id: row.labels for row in licenses.license_scan(docs).collect()}
    assert {text: found[k] for k, text in enumerate(labels)} == labels
