"""Collocations against a plain count of every phrase. The texts are made up for the tests."""

import random
import re
from collections import Counter

import pytest

from chartlake.llm import collocations as module
from chartlake.llm.collocations import collocations

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
COLUMNS = ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]


def plainly(rows, least, top):
    counts, words = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(LOWER)):
            found = re.findall(r"[^\x20\x09]+", piece)
            words[lang] += len(found)
            for size in range(1, 5):
                for i in range(len(found) - size + 1):
                    counts.setdefault(lang, Counter())[tuple(found[i : i + size])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        ranked = []
        for p, a in frequent.items():
            spaced = f" {' '.join(p)} "
            if any(len(q) > len(p) and 100 * b >= 80 * a and spaced in f" {' '.join(q)} " for q, b in frequent.items()):
                continue
            cuts = [(2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p))]
            score, _, left, right = min(cuts)
            ranked.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, p, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


def made_up_texts():
    rng = random.Random(5)
    vocabulary = ["New", "york", "CITY", "hall", "is", "the", "a", "ß", "日本", "x-1", "\x00"]
    gaps = [" ", " ", " ", " ", "  ", "\t", ", ", ".\n", "\r\n", "\v", "!"]
    texts = ["".join(rng.choice(vocabulary) + rng.choice(gaps) for _ in range(rng.randrange(60))) for _ in range(120)]
    rows = [(rng.choice(["en", "EN", "", None, "und"]), text) for text in texts]
    return rows + rows[:20] + [("en", None), (None, ""), ("en", " ,\t. "), ("en", "the the the " * 3000), ("de", "y" * 20_000)]


@pytest.mark.parametrize("least, top", [(2, 2000), (5, 7)])
def test_collocations_match_a_plain_count(spark, least, top):
    rows = made_up_texts()
    docs = spark.createDataFrame([(*row, "other", 1) for row in rows], "lang string, text string, phrase string, n int")
    assert sorted(map(tuple, collocations(docs.repartition(3), least, top=top).select(COLUMNS).collect())) == plainly(rows, least, top)


def test_a_crowded_key_set_changes_nothing(spark, monkeypatch):
    monkeypatch.setattr(module, "FILTER_BITS", 1 << 15)
    monkeypatch.setattr(module, "_key_set", lambda keys: module.np.full(1 << 12, 255, module.np.uint8))
    rows = made_up_texts()[:60]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, collocations(docs, 3).select(COLUMNS).collect())) == plainly(rows, 3, 2000)


def test_no_texts_and_none_frequent_give_no_rows(spark):
    docs = spark.createDataFrame([("en", "one two three")], "lang string, text string")
    assert collocations(docs).count() == collocations(docs.limit(0)).count() == 0
