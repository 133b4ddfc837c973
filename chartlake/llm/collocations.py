"""Collocations: phrases whose words stand together far more often than apart.

Phrases are mined length by length over persisted occurrence relations. The
relation of length k keeps, for every text in its order, the words of frequent
k-word phrases. Occurrences of one length at adjacent positions of a piece merge
into candidates of the next, which are grouped and counted; only the frequent
groups' occurrences are stored and extended further.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, map_batches, stored
from chartlake.llm.words import ASCII_LOWER, hash_word, mix, run_hashes, runs, text_slices

LONGEST = 4
LEAST_COUNT = 30
#: A phrase is dropped if a longer one around it has at least this percentage of its occurrences.
ABSORBED_PERCENT = 80
TOP = 2000
#: Size of the set of frequent groups that every task gets, whatever the input: 8 MB.
FILTER_BITS = 1 << 26

_PIECE_ENDS = np.zeros(256, bool)
_PIECE_ENDS[[ord(c) for c in ".,;:!?\n\v\f\r"]] = True
_IN_WORD = ~_PIECE_ENDS
_IN_WORD[[ord(" "), ord("\t")]] = False
_ANY_BYTE = np.ones(256, bool)


class _Windows:
    """All phrases of ``size`` words in a slice of texts: where each begins and the hash of its language and words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, size: int) -> None:
        self.data, self.size = ASCII_LOWER[data], size
        self.words = words = runs(self.data, offsets, _IN_WORD)
        hashes = run_hashes(self.data, words, _IN_WORD) ^ languages[words.text]
        piece = np.cumsum(_PIECE_ENDS[self.data])[words.start] if len(words) else words.start
        #: Whether the next word stands in the same piece.
        self.joined = (words.text[:-1] == words.text[1:]) & (piece[:-1] == piece[1:])
        n = max(0, len(words) - size + 1)
        whole = np.ones(n, bool)
        keys = np.zeros(n, np.uint64)
        for k in range(size):
            keys = keys * np.uint64(0x9E3779B97F4A7C15) + hashes[k : k + n]
            if k:
                whole &= self.joined[k - 1 : k - 1 + n]
        self.first = np.flatnonzero(whole)
        self.keys = mix(keys[self.first])

    def phrases(self, nth: np.ndarray) -> pa.Array:
        """The text of the windows with these numbers."""
        start, end = self.words.start[self.first[nth]], self.words.end[self.first[nth] + self.size - 1]
        return _strings(*_gathered(self.data, start, end))


def _gathered(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all spans one after another, and where each span begins among them."""
    at = np.r_[0, np.cumsum(end - start)]
    return data[np.repeat(start - at[:-1], end - start) + np.arange(at[-1])], at


def _strings(data: np.ndarray, at: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data)]).cast(pa.string())


def _slices(batch: pa.RecordBatch, size: int) -> Iterator[tuple[pa.Array, np.ndarray, int, _Windows]]:
    """Slices of a batch of ``lang, text``: their languages' names and codes, number of texts and windows."""
    coded = batch.column(0).dictionary_encode()
    seeds = np.array([hash_word(f"={name}", _ANY_BYTE) for name in coded.dictionary.to_pylist()], np.uint64)
    codes = coded.indices.to_numpy()
    for first, last, data, offsets in text_slices(batch.column(1)):
        yield coded.dictionary, codes[first:last], last - first, _Windows(data, offsets, seeds[codes[first:last]], size)


def _group_counts(relation: DataFrame, size: int) -> DataFrame:
    """``key, n``: occurrences of every phrase of ``size`` words, by the phrase's hash."""

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys = np.concatenate([np.zeros(0, np.uint64), *(windows.keys for *_, windows in _slices(batch, size))])
        found, n = np.unique(keys, return_counts=True)
        return pa.record_batch([pa.array(found.view(np.int64)), pa.array(n)], ["key", "n"])

    return map_batches(relation, over, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _phrase_counts(relation: DataFrame, size: int) -> DataFrame:
    """``lang, phrase, key, n``: occurrences of every phrase of ``size`` words, by its language and text."""

    def over(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        parts = []
        for names, codes, _, windows in _slices(batch, size):
            keys, at, n = np.unique(windows.keys, return_index=True, return_counts=True)
            spoken = names.take(pa.array(codes[windows.words.text[windows.first[at]]]))
            parts.append(pa.table([spoken, windows.phrases(at), pa.array(keys), pa.array(n)], ["lang", "phrase", "key", "n"]))
        if not parts:
            return
        rows = pa.concat_tables(parts)
        keys, at, same = np.unique(rows["key"].to_numpy(), return_index=True, return_inverse=True)
        n = np.bincount(same, rows["n"].to_numpy(), len(keys)).astype(np.int64)
        rows = rows.take(pa.array(at)).combine_chunks()
        if len(keys):
            columns = [rows["lang"], rows["phrase"], pa.chunked_array([keys.view(np.int64)]), pa.chunked_array([n])]
            yield from pa.table(columns, ["lang", "phrase", "key", "n"]).to_batches()

    counted = map_batches(relation, over, "lang string, phrase string, key long, n long")
    return counted.groupBy("lang", "phrase", "key").agg(F.sum("n").alias("n"))


def _key_set(keys: DataFrame) -> np.ndarray:
    """A bitmap of ``FILTER_BITS`` bits in which each key's bit is set."""
    bit = F.col("key").bitwiseAND(F.lit(FILTER_BITS - 1)) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(bit).alias("part")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(bit)).alias("bits"))
    found = np.zeros(FILTER_BITS // 8, np.uint8)
    for part, bits in parts.toLocalIterator():
        at = (part - 1) * len(bits)
        found[at : at + len(bits)] = np.frombuffer(bits, np.uint8)
    return found


def _frequent_occurrences(relation: DataFrame, size: int, frequent: DataFrame) -> DataFrame:
    """The words of ``relation`` that stand in a phrase of ``size`` words among the ``frequent`` keys.

    Each text keeps its row and order; words that no such phrase joins are put in
    pieces of their own. The set of keys has a fixed size and may let a few
    others pass, which the exact counts that follow leave out again.
    """
    bits = relation.sparkSession.sparkContext.broadcast(_key_set(frequent))

    def over(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        for names, codes, n_texts, windows in _slices(batch, size):
            slot = windows.keys & np.uint64(FILTER_BITS - 1)
            known = bits.value[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1
            first = windows.first[known.astype(bool)]
            words, kept = windows.words, np.zeros(len(windows.words), bool)
            linked = np.zeros(len(words), bool)
            for k in range(size):
                kept[first + k] = True
                linked[first + k] |= k < size - 1
            if size == 1:
                linked[:-1] = windows.joined & kept[:-1] & kept[1:]
            start, end = words.start[kept], words.end[kept] + 1
            data, at = _gathered(np.append(windows.data, np.uint8(0)), start, end)
            data[at[1:] - 1] = np.where(linked[kept], ord(" "), ord("\n"))
            length = np.bincount(words.text[kept], end - start, n_texts).astype(np.int64)
            texts = _strings(data, np.r_[0, np.cumsum(length)])
            some = pa.array(length > 0)
            yield pa.record_batch([names.take(pa.array(codes)).filter(some), texts.filter(some)], ["lang", "text"])

    return map_batches(relation, over, "lang string, text string")


def phrase_counts(docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, lang_column: str = "lang", text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Count words and frequent phrases by language.

    Returns two tables ``lang, phrase, size, n``: every word, and the phrases of 2
    to ``longest`` words with at least ``least`` occurrences. A-Z is lower-cased.
    ``.,;:!?`` and line breaks end a piece, spaces and tabs separate its words,
    and phrases lie within pieces. All occurrences count, overlapping ones and
    those in repeated rows too. A null text is empty, a null language ``und``.
    """
    relation = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.coalesce(text_column, F.lit("")).alias("text"))
    words = stored(_phrase_counts(relation, 1), "word-counts")
    frequent, phrases = words.where(F.col("n") >= least), None
    for size in range(1, longest + 1):
        if size > 1:
            frequent = _group_counts(relation, size).where(F.col("n") >= least)
        relation = stored(_frequent_occurrences(relation, size, frequent), f"occurrences-{size}")
        if size > 1:
            counted = _phrase_counts(relation, size).where(F.col("n") >= least).select("lang", "phrase", F.lit(size).alias("size"), "n")
            phrases = counted if phrases is None else phrases.unionByName(counted)
    return words.select("lang", "phrase", F.lit(1).alias("size"), "n"), stored(phrases, "phrase-counts")


def collocations(
    docs: DataFrame, least: int = LEAST_COUNT, longest: int = LONGEST, top: int = TOP,
    lang_column: str = "lang", text_column: str = "text",
) -> DataFrame:
    """Each language's ``top`` collocations: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase with ``a`` occurrences is cut in two after each of its words but the
    last. With ``l`` and ``r`` occurrences of the parts, a cut scores
    ``2000000 * a / (l + r)``, rounded down; the lowest cut counts, the earliest
    among equals. Phrases that mostly occur within one longer phrase are left out.
    ``n`` counts the language's words. Ties in the score go to the more frequent
    phrase, then to the first in byte order. ``phrase_counts`` says what counts as
    a phrase; no text, or none frequent enough, gives no rows.
    """
    words, phrases = phrase_counts(docs, least, longest, lang_column, text_column)
    known = stored(words.where(F.col("n") >= least).unionByName(phrases), "known-phrases")
    exact = lambda column: F.col(column).cast("decimal(20,0)")
    split = F.split("phrase", " ")
    part = lambda start, length: F.array_join(F.slice(split, start, length), " ")

    cuts = phrases.select("lang", "phrase", "size", F.col("n").alias("a"), F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("first"), part(F.col("k") + 1, F.col("size") - F.col("k")).alias("rest"))
    counts = lambda text, n: known.select("lang", F.col("phrase").alias(text), F.col("n").alias(n))
    score = F.expr("(cast(a as decimal(20,0)) * 2000000) div (cast(l as decimal(20,0)) + r)")
    scored = (
        cuts.join(counts("first", "l"), ["lang", "first"]).join(counts("rest", "r"), ["lang", "rest"])
        .groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    )

    inner = phrases.where("size > 2").select("lang", "n", "phrase", "size", F.explode(F.sequence(F.lit(2), F.col("size") - 1)).alias("length"))
    inner = inner.select("lang", "n", "phrase", "length", F.explode(F.sequence(F.lit(1), F.col("size") - F.col("length") + 1)).alias("start"))
    around = inner.groupBy("lang", part(F.col("start"), F.col("length")).alias("phrase")).agg(F.max("n").alias("around"))
    absorbed = F.coalesce(exact("around") * 100 >= exact("a") * ABSORBED_PERCENT, F.lit(False))

    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    kept = scored.join(around, ["lang", "phrase"], "left").where(~absorbed).select("lang", "phrase", "a", "cut.*")
    ranked = kept.selectExpr("*", "row_number() over (partition by lang order by score desc, a desc, phrase) as rank").where(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", F.col("total").alias("n"), "score")


def collocations_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The strongest collocations of each language in all documents."""
    return collocations(documents(spark, tables_dir))
