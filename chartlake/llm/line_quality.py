"""Quality rules: word statistics of whole texts, and content lines told from boilerplate.

Lines are labelled as a sequence by a linear-chain conditional random field
(CRF): a line counts as content or boilerplate by its own look and by its
neighbours' labels. A document stays when enough of its words are in content.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, fold_of, labelled_sample, labels, map_batches
from chartlake.llm.words import NOT_SPACE, Runs, per_text, run_hashes, runs, text_slices, windows

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 8
CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 1500
TRAINING_CHARACTERS = 20_000

_NOT_BREAK = np.arange(256) != 10


def _table(characters: bytes) -> np.ndarray:
    return np.isin(np.arange(256), np.frombuffer(characters, np.uint8))


_CLASSES = {
    "symbols": _table(SYMBOLS),
    "upper": _table(bytes(range(65, 91))),
    "digits": _table(bytes(range(48, 58))),
    "stops": _table(b"!?.,;:"),
    "words": NOT_SPACE,
    "code_points": (np.arange(256) & 0xC0) != 0x80,
}


@dataclass
class Statistics:
    """Counts for each text, and its lines that hold a word with their features."""

    counts: np.ndarray
    lines: Runs
    line_words: np.ndarray
    features: np.ndarray


COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _repeats(hashes: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each hash, whether its group holds it twice or more, and whether it stood there before."""
    order = np.lexsort((hashes, group))
    same = (hashes[order][1:] == hashes[order][:-1]) & (group[order][1:] == group[order][:-1])
    twice, before = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    before[order[1:][same]] = True
    return twice, before


def statistics(data: np.ndarray, offsets: np.ndarray) -> Statistics:
    """Word and line statistics of a slice of texts."""
    n_texts = len(offsets) - 1
    words = runs(data, offsets, NOT_SPACE)
    hashes = run_hashes(data, words, NOT_SPACE)
    sums = {name: np.r_[0, np.cumsum(table[data], dtype=np.int64)] for name, table in _CLASSES.items()}
    points = np.r_[0, np.cumsum(_CLASSES["code_points"][data] & NOT_SPACE[data], dtype=np.int64)]

    seen, first = windows(hashes, words.text, REPEAT_WINDOW)
    twice, _ = _repeats(seen, words.text[first])
    cover = np.zeros(len(words) + 1, np.int64)
    np.add.at(cover, first[twice], 1)
    np.add.at(cover, first[twice] + REPEAT_WINDOW, -1)
    repeated = np.cumsum(cover)[:-1] > 0

    lines = runs(data, offsets, _NOT_BREAK)
    line_hashes = run_hashes(data, lines, _NOT_BREAK)
    word_at = np.searchsorted(words.start, np.r_[lines.start, len(data)])
    held = np.searchsorted(words.start, lines.end) - word_at[:-1] > 0
    lines, line_hashes = Runs(lines.start[held], lines.end[held], lines.text[held]), line_hashes[held]
    _, earlier = _repeats(line_hashes, lines.text)

    counts = np.stack([
        np.bincount(words.text, minlength=n_texts), points[offsets[1:]] - points[offsets[:-1]],
        sums["symbols"][offsets[1:]] - sums["symbols"][offsets[:-1]],
        per_text(earlier, lines.text, n_texts), per_text(repeated, words.text, n_texts),
    ])
    begin, end = np.searchsorted(words.start, lines.start), np.searchsorted(words.start, lines.end)
    n = end - begin
    inside = {name: (total[lines.end] - total[lines.start]).astype(float) for name, total in sums.items()}
    again = np.r_[0, np.cumsum(np.r_[False, hashes[1:] == hashes[:-1]][: len(hashes)], dtype=np.int64)]
    share = lambda name, of: np.minimum(inside[name] / np.maximum(of, 1), 2.0)
    features = np.stack([
        np.ones(len(lines)), np.log1p(n) / 5, share("symbols", n), share("upper", inside["words"]), share("digits", inside["words"]),
        share("stops", n), np.minimum(inside["words"] / n / 10, 3), (again[end] - again[begin]) / n, earlier.astype(float),
        (repeated_words := np.r_[0, np.cumsum(repeated)])[end] / n - repeated_words[begin] / n,
    ], axis=1)
    return Statistics(counts, lines, n, features)


@dataclass
class LineModel:
    """Log scores of content against boilerplate, and of a line's label after its predecessor's."""

    weights: np.ndarray
    moves: np.ndarray


def _by_position(text: np.ndarray) -> list[np.ndarray]:
    """Line numbers of the texts' first lines, second lines and so on. Longer texts come first in each."""
    starts = np.flatnonzero(np.r_[True, text[1:] != text[:-1]]) if len(text) else np.zeros(0, np.int64)
    sizes = np.diff(np.r_[starts, len(text)])
    order = np.argsort(-sizes, kind="stable")
    starts, sizes = starts[order], sizes[order]
    active = np.searchsorted(-sizes, -np.arange(sizes.max(initial=0)), "left")
    return [starts[:n] + k for k, n in enumerate(active)]


def viterbi(model: LineModel, features: np.ndarray, text: np.ndarray) -> np.ndarray:
    """The most likely labels of all lines of each text together; true is content."""
    emit = features @ model.weights
    steps = _by_position(text)
    choice, label = np.zeros((len(text), 2), bool), np.zeros(len(text), bool)
    best = np.zeros((0, 2))
    ends = []
    for k, lines in enumerate(steps):
        if k:
            ends.append(best[len(lines) :])
            ways = best[: len(lines), :, None] + model.moves
            choice[lines] = ways[:, 1] > ways[:, 0]
            best = ways.max(axis=1)
        else:
            best = np.zeros((len(lines), 2))
        best[:, 1] += emit[lines]
    ends.append(best)
    for k in reversed(range(len(steps))):
        lines = steps[k]
        following = len(steps[k + 1]) if k + 1 < len(steps) else 0
        last = ends[k]
        label[lines[following:]] = last[:, 1] > last[:, 0]
        after = lines[:following] + 1
        label[lines[:following]] = choice[after, label[after].astype(int)]
    return label


def train(features: np.ndarray, text: np.ndarray, content: np.ndarray, rounds: int = 150) -> LineModel:
    """Fit the CRF to labelled lines by maximum likelihood, with a small penalty on large weights."""
    steps = _by_position(text)
    weights, moves = np.zeros(features.shape[1]), np.zeros((2, 2))
    size = [np.zeros_like(weights), np.zeros_like(moves)]
    normal = lambda a: a - a.max(axis=1, keepdims=True)
    for _ in range(rounds if len(text) else 0):
        emit = np.stack([np.zeros(len(text)), features @ weights], axis=1)
        ahead, back = np.zeros((len(text), 2)), np.zeros((len(text), 2))
        for k, lines in enumerate(steps):
            before = np.log(np.exp(ahead[lines - 1]) @ np.exp(moves)) if k else 0.0
            ahead[lines] = normal(emit[lines] + before)
        for lines in reversed(steps[1:]):
            back[lines - 1] = normal(np.log(np.exp(normal(emit[lines] + back[lines])) @ np.exp(moves).T))
        chance = np.exp(normal(ahead + back))
        chance /= chance.sum(axis=1, keepdims=True)
        slope = features.T @ (content - chance[:, 1]) / len(text) - 1e-4 * weights
        turn = np.zeros((2, 2))
        if len(steps) > 1:
            later = np.concatenate(steps[1:])
            joint = np.exp(normal((ahead[later - 1, :, None] + moves + (emit + back)[later, None, :]).reshape(-1, 4)))
            turn -= (joint / joint.sum(axis=1, keepdims=True)).sum(axis=0).reshape(2, 2) / len(text)
            np.add.at(turn, (content[later - 1].astype(int), content[later].astype(int)), 1 / len(text))
        for value, gradient, squares in ((weights, slope, size[0]), (moves, turn, size[1])):
            squares += gradient**2
            value += 0.5 * gradient / np.sqrt(squares + 1e-12)
    return LineModel(weights, moves)


def train_on_documents(texts: list[str], good: list[int]) -> LineModel:
    """Learn line labels from document labels.

    Lines of good documents are content. Lines of bad ones start as boilerplate;
    those that the first model finds likelier to be content change sides before
    the final fit, as bad documents hold good lines too.
    """
    features, text, first = [np.zeros((0, 10))], [np.zeros(0, np.int64)], 0
    for begin, end, data, offsets in text_slices(pa.array(texts, pa.string())):
        found = statistics(data, offsets)
        features.append(found.features)
        text.append(found.lines.text + begin)
    features, text = np.concatenate(features), np.concatenate(text)
    of_good = np.asarray(good, float)[text] if len(text) else np.zeros(0)
    alone = train(features, np.arange(len(text)), of_good)
    content = np.maximum(of_good, features @ alone.weights > 0)
    return train(features, text, content)


def line_quality(
    docs: DataFrame, model: LineModel, content_share: float = CONTENT_SHARE, id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Statistics of every whole text and whether it is fit to keep.

    Returns ``doc_id, n_words, word_chars, n_symbols, n_dup_lines,
    n_repeat_words, base_failed, kept, content_share``. A text of under 20
    words, or with over 30% of its words in repeated windows of 8, fails at
    once. Others are kept when the model finds at least ``content_share`` of
    their words in content lines. Null and empty texts count nothing and fail.
    """
    rows = docs.select(F.col(id_column).alias("doc_id"), F.col(text_column).alias("text"))

    def judge(batch: pa.RecordBatch) -> pa.RecordBatch:
        counts, shares = [np.zeros((5, 0), np.int64)], [np.zeros(0)]
        for _, _, data, offsets in text_slices(batch.column(1)):
            found = statistics(data, offsets)
            content = viterbi(model, found.features, found.lines.text)
            n_texts = len(offsets) - 1
            counts.append(found.counts)
            shares.append(np.bincount(found.lines.text, found.line_words * content, n_texts) / np.maximum(found.counts[0], 1))
        counts, share = np.concatenate(counts, axis=1), np.concatenate(shares)
        failed = (counts[0] < 20) | (100 * counts[4] > 30 * counts[0])
        columns = [batch.column(0), *map(pa.array, counts.astype(np.int64)), pa.array(failed), pa.array(~failed & (share >= content_share)), pa.array(share)]
        return pa.record_batch(columns, ["doc_id", *COUNTS, "base_failed", "kept", "content_share"])

    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, {', '.join(f'{name} long' for name in COUNTS)}, base_failed boolean, kept boolean, content_share double"
    return map_batches(rows, judge, schema)


def line_quality_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train on a bounded sample of labelled documents, then judge all documents."""
    docs = documents(spark, tables_dir)
    texts, good = labelled_sample(docs, labels(spark, tables_dir), "quality", lambda i: fold_of(i, 5) != 0, TRAINING_DOCUMENTS, TRAINING_CHARACTERS)
    return line_quality(docs, train_on_documents(texts, good))
