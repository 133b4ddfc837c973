"""Words, lines and word windows of many texts at once, as numpy arrays.

Texts arrive as Arrow string arrays. Everything here works on their UTF-8 bytes
directly, so no Python string is made per word and a slice of texts costs a
fixed number of passes over its bytes. Words are identified by 64-bit hashes
that depend on the word's bytes alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

SLICE_BYTES = 512 << 10
_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(7).integers(1, 1 << 63, 256, dtype=np.uint64)

_upper = np.arange(256, dtype=np.uint8)
_upper[65:91] += 32
#: Maps A-Z to a-z and leaves every other byte.
ASCII_LOWER = _upper

#: Bytes of words that white space (tab to carriage return, space) separates.
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[9, 10, 11, 12, 13, 32]] = False

#: Bytes of lower-cased words of letters and digits; all non-ASCII text counts as letters.
LETTERS_DIGITS = np.zeros(256, bool)
LETTERS_DIGITS[48:58] = LETTERS_DIGITS[97:123] = LETTERS_DIGITS[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every output bit depends on every input bit."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class _Powers:
    """Powers of an odd base modulo 2**64 and their inverses, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, np.uint64)

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, SLICE_BYTES)
            self.up, self.down = (
                np.multiply.accumulate(np.r_[np.uint64(1), np.full(size - 1, base, np.uint64)])
                for base in (_BASE, pow(_BASE, -1, 1 << 64))
            )
        return self.up, self.down


_powers = _Powers()


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut an Arrow string array into runs of whole texts of about ``slice_bytes``.

    Yields ``(first, last, data, offsets)``: rows ``first`` to ``last`` (exclusive),
    their UTF-8 bytes, and where each row begins in them (one more entry than
    rows). A null text counts as empty. A single longer text is a slice of its own.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    buffers = texts.buffers()
    offsets = np.frombuffer(buffers[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None and buffers[2].size else np.zeros(0, np.uint8)
    first = 0
    while first < len(texts):
        last = int(np.searchsorted(offsets, offsets[first] + slice_bytes, "right")) - 1
        last = min(max(last, first + 1), len(texts))
        yield first, last, data[offsets[first] : offsets[last]], offsets[first : last + 1] - offsets[first]
        first = last


@dataclass
class Runs:
    """Maximal runs of bytes of one kind (words, or lines) in a slice of texts."""

    start: np.ndarray
    end: np.ndarray
    text: np.ndarray

    def __len__(self) -> int:
        return len(self.start)


def runs(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> Runs:
    """Runs of bytes whose entry in the 256-entry table ``inside`` is true, cut where a text ends."""
    member = inside[data]
    first, last = np.empty_like(member), np.empty_like(member)
    if len(data):
        first[0], first[1:] = True, ~member[:-1]
        last[-1], last[:-1] = True, ~member[1:]
        filled = offsets[:-1][offsets[1:] > offsets[:-1]]
        first[filled] = True
        last[filled[1:] - 1] = True
    start = np.flatnonzero(member & first)
    return Runs(start, np.flatnonzero(member & last) + 1, np.searchsorted(offsets, start, "right") - 1)


def run_hashes(data: np.ndarray, found: Runs, inside: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each run's bytes, the same wherever the run stands."""
    if not len(found):
        return np.zeros(0, np.uint64)
    up, down = _powers.get(len(data))
    codes = np.where(inside, _BYTE_CODES, np.uint64(0))[data]
    codes *= up[: len(data)]
    return mix(np.add.reduceat(codes, found.start) * down[found.start])


def hash_word(word: str, inside: np.ndarray = LETTERS_DIGITS) -> int:
    """The hash that ``run_hashes`` gives this word."""
    data = np.frombuffer(word.encode(), np.uint8)
    return int(run_hashes(data, Runs(np.zeros(1, np.int64), np.array([len(data)]), np.zeros(1, np.int64)), inside)[0])


def windows(hashes: np.ndarray, text: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all windows of ``size`` consecutive words within one text, and each window's first word."""
    n = len(hashes) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    total = np.zeros(n, np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + hashes[k : k + n]
    first = np.flatnonzero(text[:n] == text[size - 1 :])
    return mix(total[first]), first


def per_text(values: np.ndarray, text: np.ndarray, n_texts: int) -> np.ndarray:
    """Whole-number sums of ``values`` by text."""
    return np.bincount(text, values, n_texts).astype(np.int64)
