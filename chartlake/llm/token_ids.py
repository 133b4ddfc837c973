"""Token ids of whole texts by a byte-level BPE vocabulary of the tokenizers library.

Byte-level BPE first splits a text into words with their leading space, so a
text may be cut before any single space or line break that stands between two
other characters: the parts then have the same ids as the whole. The parts
repeat a lot: a column of texts looks each different one up once for half a
megabyte, and each worker process remembers the ids of the first ones it
meets, which are mostly the frequent ones.
"""

from __future__ import annotations

import os
import re
import sys
from array import array
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

REMEMBERED_PIECES = 500_000
#: Remembered words that came back with symbols after them, such as a comma; room that rare words can't take.
REMEMBERED_MARKED = 250_000
LONGEST_REMEMBERED = 64
#: Bytes of text in which ``encode_all`` looks for equal pieces at a time.
PART_BYTES = 512 << 10
_SPACE_RUN = re.compile(r"\s\s")
#: The same for Arrow, whose own \s knows ASCII only.
_ARROW_SPACE_RUN = r"[\t-\r\x1c-\x1f\x{85}\pZ]{2}"
_SYMBOLS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: Byte-level vocabularies write printable bytes as they are and number the others from 256.
_PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
_BYTE_LETTERS = dict(zip(sorted(set(range(256)) - _PRINTABLE), range(256, 512)))
_SPACE_LETTER = chr(_BYTE_LETTERS[ord(" ")])
_CUT = re.compile(r"(?<=\S)(?=[ \n]\S)")


def vocabulary_path(file: str, path: str | None = None) -> str:
    """``path`` itself, or ``file`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], file)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, to be sent to the executors with the job."""
    with open(path, encoding="utf-8") as file:
        return file.read()


def _packed(ids: list[int]) -> bytes:
    values = array("I", ids)
    if sys.byteorder == "big":
        values.byteswap()
    return values.tobytes()


def _is_latin(word: str) -> bool:
    return word.isalpha() and (word.isascii() or max(word) < "\u0250")


class TextEncoder(dict):
    """Encodes texts to little-endian 32-bit ids; as a dict it maps pieces after a space to their ids."""

    def __init__(self, vocabulary: str) -> None:
        super().__init__()
        self._tokenizer = Tokenizer.from_str(vocabulary)
        self._tokenizer.encode_special_tokens = True
        self._model = self._tokenizer.model
        self._runs: dict[str, bytes] = {}
        self._marked = 0

    def _ids(self, piece: str) -> bytes:
        return _packed(self._tokenizer.encode(piece, add_special_tokens=False).ids)

    def _word_ids(self, word: str, before: str = _SPACE_LETTER) -> bytes:
        """Ids of a Latin word, after a space or nothing. It is one match of the split, so the vocabulary's model suffices."""
        letters = before + (word if word.isascii() else word.encode().decode("latin-1").translate(_BYTE_LETTERS))
        return _packed([token.id for token in self._model.tokenize(letters)])

    def __missing__(self, piece: str) -> bytes:
        word = piece.rstrip(_SYMBOLS)
        if word != piece and word and word[-1].isalnum():
            # Symbols after a letter or digit begin a match of their own.
            known = word in self
            ids = self[word] + self._symbols(piece[len(word) :])
            if known and self._marked < REMEMBERED_MARKED and len(piece) <= LONGEST_REMEMBERED:
                self[piece] = ids
                self._marked += 1
            return ids
        if _is_latin(piece):
            ids = self._word_ids(piece)
        elif piece[:1] == "\n" and _is_latin(piece[1:]):
            ids = self._symbols("\n") + self._word_ids(piece[1:], "")
        else:
            ids = self._ids(piece if piece[:1] == "\n" else " " + piece)
        if len(piece) <= LONGEST_REMEMBERED and len(self) - self._marked < REMEMBERED_PIECES:
            self[piece] = ids
        return ids

    def _symbols(self, run: str) -> bytes:
        if run not in self._runs:
            if len(self._runs) >= 10_000:
                self._runs.clear()
            self._runs[run] = self._ids(run)
        return self._runs[run]

    def encode(self, text: str | None) -> bytes:
        """The ids of the whole text, four bytes each. Null and empty texts have none."""
        if not text:
            return b""
        if not _SPACE_RUN.search(text):
            first, *rest = text.replace("\n", " \n").split(" ")
            return b"".join([self._ids(first) if first else b"", *map(self.__getitem__, rest)])
        known = lambda p: p[0] in " \n" and len(p) > 1 and not p[1].isspace()
        return b"".join(
            self[p[1:] if p[0] == " " else p] if known(p) and not _SPACE_RUN.search(p) else self._ids(p)
            for p in _CUT.split(text) if p
        )

    def encode_all(self, texts: pa.Array) -> Iterator[bytes]:
        """What ``encode`` gives for each text of a string column, in order."""
        rows = max(1, len(texts) * PART_BYTES // max(1, texts.nbytes))
        for first in range(0, len(texts), rows):
            part = texts.slice(first, rows).cast(pa.large_string()).fill_null("")
            spaced = pc.match_substring_regex(part, _ARROW_SPACE_RUN)
            plain = self._encode_plain(part.filter(pc.invert(spaced)))
            for row, alone in enumerate(spaced.to_pylist()):
                yield self.encode(part[row].as_py()) if alone else next(plain)

    def _encode_plain(self, texts: pa.LargeStringArray) -> Iterator[bytes]:
        """Ids of texts without runs of spaces: each different piece is looked up once for all of them."""
        split = pc.split_pattern(pc.replace_substring(texts, "\n", " \n"), " ")
        pieces, counts = split.flatten(), pc.list_value_length(split).to_numpy()
        ends = np.cumsum(counts, dtype=np.int64)
        # A text's first piece has no space before it.
        first = np.zeros(len(pieces), bool)
        first[ends - counts] = True
        starts, others = pieces.filter(pa.array(first)), pieces.filter(pa.array(~first)).dictionary_encode()
        ids = [self[piece] for piece in others.dictionary.to_numpy(zero_copy_only=False)]
        ids += [self._ids(piece) if piece else b"" for piece in starts.to_numpy(zero_copy_only=False)]
        places = np.empty(len(pieces), np.int64)
        places[~first] = others.indices
        places[first] = np.arange(len(ids) - len(starts), len(ids))
        joined = pa.array(ids, pa.large_binary()).take(pa.array(places))
        offsets = np.frombuffer(joined.buffers()[1], np.int64)
        data, start = memoryview(joined.buffers()[2] or b""), 0
        for end in offsets[ends].tolist():
            yield bytes(data[start:end])
            start = end


@lru_cache(maxsize=2)
def encoder(vocabulary: str) -> TextEncoder:
    """The process's encoder for a vocabulary, with the pieces it remembers."""
    return TextEncoder(vocabulary)
