"""Small document tables with odd rows, made up for the tests."""

import pytest
from pyspark.sql import functions as F

ROWS = [
    (1, "The quick brown fox jumps over the lazy dog near the old river bank."),
    (2, "the quick brown fox jumps over the lazy dog near the old river bank."),
    (3, "The quick brown fox jumps over the lazy dog near the old river bank."),
    (4, None), (5, ""), (6, " \n\t "), (7, "ÄÖ ß x  y\n\n z  ... don't 日本語 🙂"),
    (8, "word " * 3000), (9, "x" * 20_000), (10, "<|endoftext|> a  b\r\nc"),
    (11, "Mail ann.b@mail.example.com or +1 (212) 555-0147, card 4111 1111 1111 1111."),
]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, very long and repeated texts, with columns named like the operators' own."""
    docs = spark.createDataFrame(ROWS, "doc_id long, text string")
    extra = {name: F.lit(None).cast("string") for name in ("id", "node", "hash", "part", "kept", "length", "rank", "n", "h", "y")}
    return docs.withColumns(extra)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
