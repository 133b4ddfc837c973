"""ProbMinHash signatures: samples of word windows that agree as often as texts are alike.

Every distinct window of a text sends arrivals of a Poisson process; each
arrival falls on a random register, and a register keeps the window that
arrived first. All random numbers come from the window's own hash, so equal
windows behave alike in every text. All windows have the same rate, however
often they occur, so two texts agree in a register with the Jaccard similarity
of their sets of windows. A window stops once its next arrival would be later
than all registers of its text, so most windows stop after one.
"""

from __future__ import annotations

import hashlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from chartlake.llm.words import ASCII_LOWER, LETTERS_DIGITS, mix, run_hashes, runs, text_slices, windows

_STEP = np.uint64(0xD1342543DE82EF95)


def distinct(hashes: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct values of each text, ascending within it, with their text."""
    order = np.lexsort((hashes, text))
    hashes, text = hashes[order], text[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (text[1:] != text[:-1])
    return hashes[new], text[new]


def word_windows(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, list[bytes]]:
    """Hashes of each text's windows of ``size`` words, their text, and a digest of each text's words.

    Words are runs of letters and digits with A-Z in lower case. A text with
    fewer words has one window of them all; a text without words has none.
    """
    data = ASCII_LOWER[data]
    words = runs(data, offsets, LETTERS_DIGITS)
    hashes = run_hashes(data, words, LETTERS_DIGITS)
    found, first = windows(hashes, words.text, size)
    ends = np.searchsorted(words.text, np.arange(len(offsets)))
    digests = [hashlib.blake2b(hashes[a:b], digest_size=16).digest() for a, b in zip(ends[:-1], ends[1:])]
    short = np.flatnonzero((np.diff(ends) > 0) & (np.diff(ends) < size))
    whole = np.array([int.from_bytes(digests[i][:8], "little") for i in short], np.uint64)
    return np.r_[found, whole], np.r_[words.text[first], short], digests


def signatures(hashes: np.ndarray, text: np.ndarray, n_texts: int, registers: int) -> np.ndarray:
    """One row of registers for each text; zeros for a text without windows. Windows must be distinct within a text."""
    time = np.full((n_texts, registers), np.inf)
    kept = np.zeros((n_texts, registers), np.uint64)
    arrival, seed = np.zeros(len(hashes)), hashes.copy()
    while len(hashes):
        seed += _STEP
        draw = mix(seed)
        arrival = arrival - np.log(((draw >> np.uint64(11)).astype(float) + 1) * 2.0**-53)
        slot = text * registers + (mix(draw) >> np.uint64(32)).astype(np.int64) % registers
        np.minimum.at(time.reshape(-1), slot, arrival)
        won = arrival == time.reshape(-1)[slot]
        kept.reshape(-1)[slot[won]] = hashes[won]
        going = arrival < time.max(axis=1)[text]
        hashes, text, arrival, seed = (a[going] for a in (hashes, text, arrival, seed))
    return kept


def band_keys(kept: np.ndarray, bands: int) -> np.ndarray:
    """A 64-bit key for each text and band of registers."""
    rows = kept.reshape(len(kept), bands, -1)
    key = np.zeros(rows.shape[:2], np.uint64) + np.arange(bands, dtype=np.uint64)
    for register in range(rows.shape[2]):
        key = mix(key * _STEP + rows[:, :, register])
    return key


@dataclass
class Described:
    """What near-duplicate search needs of each text of a batch."""

    digests: list[bytes]
    windows: list[np.ndarray]
    keys: np.ndarray


def describe(texts: pa.Array, size: int, bands: int, rows: int) -> Described:
    """Each text's digest of its words, its distinct windows (32-bit hashes) and its band keys."""
    digests, sets, keys = [], [], [np.zeros((0, bands), np.uint64)]
    for _, _, data, offsets in text_slices(texts):
        hashes, text, found = word_windows(data, offsets, size)
        hashes, text = distinct(hashes, text)
        kept = signatures(hashes, text, len(found), bands * rows)
        digests += found
        ends = np.searchsorted(text, np.arange(len(found) + 1))
        short = (hashes >> np.uint64(32)).astype(np.uint32).view(np.int32)
        sets += [short[a:b] for a, b in zip(ends[:-1], ends[1:])]
        keys.append(band_keys(kept, bands))
    return Described(digests, sets, np.concatenate(keys))
