"""Document fingerprints: a fixed share of all word windows, to tell how much of one text another holds.

A fingerprint keeps the hashes of a text's windows that lie below a fixed
fraction of the hash range. Any two texts thus keep or drop a shared window
together, whatever their lengths, and fingerprints of parts merge into that of
the whole.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chartlake.functions._util import as_col
from chartlake.llm.tables import map_batches
from chartlake.llm.words import ASCII_LOWER, LETTERS_DIGITS, mix, run_hashes, runs, text_slices, windows

WINDOW_WORDS = 5
FRACTION = 1 / 16
#: A text with fewer windows below the fraction keeps this many of its lowest ones.
LEAST_HASHES = 32
_HIGHEST = (1 << 63) - 1


def _window_hashes(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """63-bit hashes of all word windows, and their texts. The words of a text with fewer than ``size`` are one window."""
    data = ASCII_LOWER[data]
    words = runs(data, offsets, LETTERS_DIGITS)
    hashes = run_hashes(data, words, LETTERS_DIGITS)
    found, first = windows(hashes, words.text, size)
    n_words = np.bincount(words.text, minlength=len(offsets) - 1)
    place = np.arange(len(words)) - (np.cumsum(n_words) - n_words)[words.text]
    short = n_words[words.text] < size
    whole = np.zeros(len(offsets) - 1, np.uint64)
    np.add.at(whole, words.text[short], mix(hashes[short] + place[short].astype(np.uint64)))
    few = np.flatnonzero((n_words > 0) & (n_words < size))
    return np.r_[found, mix(whole[few])] >> np.uint64(1), np.r_[words.text[first], few]


def _fingerprints(texts: pa.Array, size: int, fraction: float, least: int) -> pa.Array:
    """For each text a limit and, ascending, all its distinct window hashes below that limit."""
    values, counts = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    bound = int(fraction * _HIGHEST)
    for first, last, data, offsets in text_slices(texts):
        hashes, text = _window_hashes(data, offsets, size)
        order = np.argsort(hashes)
        order = order[np.argsort(text[order], kind="stable")]
        hashes, text = hashes[order].astype(np.int64), text[order]
        new = np.r_[True, (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])][: len(text)]
        hashes, text = hashes[new], text[new]
        n = np.bincount(text, minlength=last - first)
        start = np.cumsum(n) - n
        below = np.bincount(text[hashes < bound], minlength=last - first)
        # The limit of a text that keeps its lowest hashes only is the first one left out.
        limit = np.where(n > least, np.append(hashes, 0)[np.minimum(start + least, len(hashes))], _HIGHEST)
        limit = np.where(below >= least, bound, limit)
        kept = hashes < limit[text]
        held = np.bincount(text[kept], minlength=last - first)
        values.append(np.insert(hashes[kept], np.cumsum(held) - held, limit))
        counts.append(held + 1)
    at = np.r_[0, np.cumsum(np.concatenate(counts))].astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(at), pa.array(np.concatenate(values)))


def fingerprints(
    docs: DataFrame, text_columns: Sequence[str] = ("text",), keep: Sequence[str] = ("doc_id",),
    words: int = WINDOW_WORDS, fraction: float = FRACTION, least: int = LEAST_HASHES,
) -> DataFrame:
    """The ``keep`` columns of every row, and in place of each text its fingerprint, an ``array<long>``.

    Its first number is the limit below which it holds all the text's window
    hashes, which follow in ascending order. The limit is ``fraction`` of the
    range. A text with under ``least`` hashes there has a higher limit and keeps
    that many, or all it has, so that short texts can be told apart.

    Texts that are equal, or differ only in case of A-Z, punctuation and spaces,
    have equal fingerprints. Null, empty and blank texts have no hashes. Repeated
    rows stay; other columns are not read. Work grows with the text's length,
    and a very long text is fingerprinted whole.
    """
    rows = docs.select(*(as_col(c) for c in (*keep, *text_columns)))
    first_text, names = len(keep), rows.columns

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        columns = batch.columns
        return pa.record_batch(columns[:first_text] + [_fingerprints(c, words, fraction, least) for c in columns[first_text:]], names)

    kinds = [f.dataType.simpleString() for f in rows.schema.fields[:first_text]] + ["array<bigint>"] * len(text_columns)
    return map_batches(rows, over, ", ".join(f"`{name}` {kind}" for name, kind in zip(names, kinds)))


def _common(a: Column, b: Column) -> tuple[Column, Column, Column]:
    """The limit that holds for both fingerprints, and the hashes of each below it."""
    limit = F.least(F.get(a, F.lit(0)), F.get(b, F.lit(0)))
    return limit, F.filter(a, lambda h: h < limit), F.filter(b, lambda h: h < limit)


def merged(a: str | Column, b: str | Column) -> Column:
    """The fingerprint of two texts taken together."""
    limit, in_a, in_b = _common(as_col(a), as_col(b))
    return F.concat(F.array(limit), F.array_sort(F.array_union(in_a, in_b)))


def containment(a: str | Column, b: str | Column) -> Column:
    """The estimated share of the smaller text's windows that the other one holds, 0 to 1.

    Equal fingerprints give 1, also those of two empty texts; a text without
    hashes and one with some give 0.
    """
    a, b = as_col(a), as_col(b)
    _, in_a, in_b = _common(a, b)
    smaller = F.least(F.size(in_a), F.size(in_b))
    share = F.size(F.array_intersect(in_a, in_b)) / F.nullif(smaller, F.lit(0))
    return F.when(a == b, F.lit(1.0)).otherwise(F.coalesce(share, F.lit(0.0)))
