"""Byte-level BPE by a local rank file: exact ids of whole texts, and back to bytes."""

from __future__ import annotations

import base64
import hashlib
import re
from functools import lru_cache

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, map_batches
from chartlake.llm.token_ids import read_vocabulary, vocabulary_path

#: The public split pattern of byte-level BPE vocabularies: contractions, words, numbers, symbols, white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_TEXT = 1 << 16
#: A single space or line break between two other characters begins a new match of the pattern.
_SAFE = re.compile(r"(?<=\S)[ \n](?=\S)")


@lru_cache(maxsize=2)
def encoding(ranks: str) -> tiktoken.Encoding:
    """The encoding of a rank file's text: on each line a base64 token and its rank."""
    pairs = (line.split() for line in ranks.splitlines() if line)
    return tiktoken.Encoding("local", pat_str=SPLIT_PATTERN, mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs}, special_tokens={})


def encode(bpe: tiktoken.Encoding, text: str, part: int = LONG_TEXT) -> list[int]:
    """Ids of the whole text, without special tokens.

    A text longer than ``part`` characters is cut at the first safe boundary
    after each ``part`` characters, which keeps the library's working memory
    small and changes no id. Without such a boundary the rest stays whole.
    """
    ids, start = [], 0
    while len(text) - start > part and (cut := _SAFE.search(text, start + part)):
        ids += bpe.encode_ordinary(text[start : cut.start()])
        start = cut.start()
    return ids + bpe.encode_ordinary(text[start:])


def encoded(docs: DataFrame, ranks: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc_id``, ``ids`` (array) and ``decoded`` (the bytes that the ids stand for) of every row.

    Null and empty texts have no ids. Repeated rows stay; other columns are not read.
    """
    return _by_text(docs, ranks, id_column, text_column, "ids array<int>, decoded binary", lambda ids, back: (ids, back))


def encoding_digests(docs: DataFrame, ranks: str | None = None, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """As ``encoded``, with the count and SHA-256 of the ids and the SHA-256 of the decoded bytes instead of them."""
    digest = lambda ids, back: (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(back).hexdigest())
    return _by_text(docs, ranks, id_column, text_column, "n_tokens long, ids_sha256 string, decoded_sha256 string", digest)


def _by_text(docs: DataFrame, ranks: str | None, id_column: str, text_column: str, schema: str, result) -> DataFrame:
    content = read_vocabulary(vocabulary_path("byte_bpe_multi_50k.tiktoken", ranks))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    names = [column.split()[0] for column in schema.split(", ")]

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        bpe = encoding(content)
        found = []
        for text in batch.column(1):
            ids = encode(bpe, text.as_py())
            found.append(result(ids, bpe.decode_bytes(ids)))
        columns = zip(*found) if found else [[] for _ in names]
        types = [_ARROW[column.split()[1]] for column in schema.split(", ")]
        return pa.record_batch([batch.column(0), *(pa.array(list(c), t) for c, t in zip(columns, types))], ["doc_id", *names])

    return map_batches(rows, over, f"doc_id {dict(rows.dtypes)['doc_id']}, {schema}")


_ARROW = {"array<int>": pa.list_(pa.int32()), "binary": pa.binary(), "long": pa.int64(), "string": pa.string()}


def encoding_digests_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document by the multilingual ranks and prove the round trip by digests."""
    return encoding_digests(documents(spark, tables_dir))
