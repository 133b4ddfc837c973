"""Fingerprints against the sets of word windows that they stand for. The texts are made up for the tests."""

import random
import re

from pyspark.sql import functions as F

from chartlake.llm.fingerprints import _HIGHEST, containment, fingerprints, merged


def windows_of(text):
    words = re.findall(r"[a-z0-9\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_every_hash_below_the_limit_is_kept(odd_docs, no_docs):
    full = {r.doc_id: r.text for r in fingerprints(odd_docs, fraction=1.0).collect()}
    part = {r.doc_id: r.text for r in fingerprints(odd_docs, fraction=0.25, least=3).collect()}
    for doc_id, text in odd_docs.select("doc_id", "text").collect():
        whole, (limit, *kept) = full[doc_id][1:], part[doc_id]
        assert len(whole) == len(windows_of(text))
        assert kept == [h for h in whole if h < limit]
        assert len(kept) >= min(3, len(whole)) and limit >= int(0.25 * _HIGHEST)
    assert full[1] == full[2] == full[3] and full[4] == full[5] == full[6]
    assert fingerprints(no_docs).count() == 0


def test_containment_of_a_passage_in_a_long_text(spark):
    rng = random.Random(3)
    words = [f"w{rng.randrange(5000)}" for _ in range(12_000)]
    other = [f"v{rng.randrange(5000)}" for _ in range(3000)]
    rows = [(" ".join(words), " ".join(words[4000:7000])), (" ".join(words), " ".join(words[:1500] + other[:1500])), (" ".join(words), " ".join(other)), ("a b", "A, b!"), ("", None), ("", "a b"), ("a b", "b a")]
    texts = spark.createDataFrame([(i, *row) for i, row in enumerate(rows)], "doc_id int, a string, b string")
    found = fingerprints(texts, ["a", "b"]).orderBy("doc_id").select(containment("a", "b")).collect()
    inside, half, apart, *exact = [r[0] for r in found]
    assert inside == 1 and abs(half - 0.5) < 0.12 and apart == 0
    assert exact == [1, 1, 0, 0]


def test_merged_fingerprints_are_those_of_all_windows(spark):
    a, b = " ".join(f"a{i}" for i in range(3000)), " ".join(f"b{i}" for i in range(1000))
    texts = spark.createDataFrame([(a, b, f"{a} {b}")], "a string, b string, both string").withColumn("doc_id", F.lit(1))
    both, parts = fingerprints(texts, ["a", "b", "both"]).select("both", merged("a", "b")).first()
    # The four windows across the seam stand in neither part.
    assert parts[0] == both[0] and set(parts) <= set(both) and len(both) - len(parts) <= 4
