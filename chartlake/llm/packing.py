"""Packing documents into training sequences of a fixed length with little padding.

Long documents are cut into full sequences and one rest. The rests are a
cutting-stock problem: few distinct lengths, each needed many times. A linear
program over patterns (which lengths share one sequence) is solved by column
generation: a knapsack program finds the pattern that the current prices make
most worthwhile until none improves the plan. The plan depends on the
histogram of lengths only, so its size is bounded by the sequence length,
whatever the number of documents.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chartlake.llm.tables import documents, map_batches, map_tasks, stored
from chartlake.llm.token_ids import encoder, read_vocabulary, vocabulary_path

SEQUENCE_TOKENS = 1024


def _best_patterns(lengths: np.ndarray, prices: np.ndarray, size: int, most: int) -> list[np.ndarray]:
    """Knapsack by dynamic programming: the most valuable patterns of total length up to ``size``.

    Each of the up to ``most`` patterns holds another length for certain. They
    come as counts by length, best first, and are worth more than one sequence.
    """
    value = np.full(size + 1, -np.inf)
    value[lengths] = prices
    best, choice = np.zeros(size + 1), np.zeros(size + 1, np.int64)
    for room in range(1, size + 1):
        gain = value[1 : room + 1] + best[room - 1 :: -1]
        item = int(gain.argmax())
        if gain[item] > best[room - 1]:
            best[room], choice[room] = gain[item], item + 1
        else:
            best[room] = best[room - 1]
    worth = prices + best[size - lengths]
    index = np.full(size + 1, -1)
    index[lengths] = np.arange(len(lengths))
    found = []
    for first in np.argsort(-worth, kind="stable")[:most]:
        if worth[first] <= 1 + 1e-9:
            break
        counts = np.zeros(len(lengths))
        counts[first], room = 1, size - int(lengths[first])
        while room > 0:
            if choice[room]:
                counts[index[choice[room]]] += 1
                room -= int(choice[room])
            else:
                room -= 1
        found.append(counts)
    return found


def _greedy_patterns(lengths: np.ndarray, demand: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """One pattern for each length, filled from the longest piece still needed, and how often it is used.

    Each pattern uses up one length, which no later one holds, so the patterns
    are a basis of the linear program.
    """
    left, alive = demand.astype(float), np.ones(len(lengths), bool)
    patterns, used = np.zeros((len(lengths), len(lengths))), np.zeros(len(lengths))
    while alive.any():
        counts, room = np.zeros(len(lengths)), size
        for item in np.flatnonzero(alive)[::-1]:
            counts[item], room = divmod(room, int(lengths[item]))
        held = np.flatnonzero(counts)
        spent = held[np.argmin(left[held] / counts[held])]
        patterns[spent], used[spent] = counts, left[spent] / counts[spent]
        left = np.maximum(left - used[spent] * counts, 0)
        alive[spent] = False
    return patterns, used


def cutting_plan(
    lengths: np.ndarray, demand: np.ndarray, size: int, gap: float = 0.002, rounds: int = 200, most: int = 10,
) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (rows of counts by length) and how often the linear program uses each.

    Column generation starts from greedy patterns. It ends when no pattern
    improves the plan, when the plan needs at most ``gap`` more sequences than
    any other can (by the tokens to place, or by the best pattern's value), or
    after ``rounds`` knapsack programs. ``lengths`` ascend.
    """
    patterns, used = _greedy_patterns(lengths, demand, size)
    inverse = np.linalg.inv(patterns.T)
    bound = lengths @ demand / size
    for _ in range(rounds):
        if used.sum() <= (1 + gap) * bound:
            break
        columns = _best_patterns(lengths, inverse.sum(axis=0), size, most)
        if not columns:
            break
        bound = max(bound, inverse.sum(axis=0) @ demand / (inverse.sum(axis=0) @ columns[0]))
        for column in columns:
            if inverse.sum(axis=0) @ column <= 1 + 1e-9:
                continue
            change = inverse @ column
            steps = np.where(change > 1e-9, np.maximum(used, 0) / np.where(change > 1e-9, change, 1), np.inf)
            out = int(steps.argmin())
            used = used - steps[out] * change
            used[out] = steps[out]
            row = inverse[out] / change[out]
            inverse -= np.outer(change, row)
            inverse[out] = row
            patterns[out] = column
    return patterns, used


def packing_plan(histogram: dict[int, int], size: int) -> list[tuple[Counter, int]]:
    """Patterns of piece lengths and the number of sequences that follow each; all pieces are placed.

    The linear plan is rounded down. What is left, a few pieces for each
    pattern, goes into sequences one by one, the longest first, each into the
    fullest sequence with room.
    """
    left = Counter({length: n for length, n in histogram.items() if n})
    plan = []
    if left:
        lengths = np.array(sorted(left))
        patterns, used = cutting_plan(lengths, np.array([left[n] for n in lengths.tolist()], float), size)
        for counts, times in zip(patterns, np.floor(used + 1e-6).astype(int)):
            pattern = Counter({int(n): int(c) for n, c in zip(lengths, counts) if c})
            times = min([int(times), *(left[n] // c for n, c in pattern.items())])
            if times > 0:
                plan.append((pattern, times))
                left.subtract({n: c * times for n, c in pattern.items()})
    by_room: list[list[Counter]] = [[] for _ in range(size + 1)]
    for length in sorted(left, reverse=True):
        for _ in range(left[length]):
            room = next((r for r in range(length, size + 1) if by_room[r]), None)
            sequence = by_room[room].pop() if room is not None else Counter()
            sequence[length] += 1
            by_room[(size if room is None else room) - length].append(sequence)
    return plan + [(sequence, 1) for sequences in by_room for sequence in sequences]


def pieces(
    docs: DataFrame, size: int, vocabulary: str | None = None, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Token pieces of every whole document: full sequences, then the rest.

    ``part`` and ``nth`` number the pieces of one length within the task that
    made them. A null text counts as empty and leaves its end id.
    """
    words = read_vocabulary(vocabulary_path("byte_bpe_50k.json", vocabulary))
    rows = docs.select(F.col(id_column).alias("doc_id"), F.coalesce(F.col(text_column), F.lit("")).alias("text"))
    end = np.array([end_id], "<u4").tobytes()
    names = ["start", "length", "ids_crc32", "doc_tokens", "nth"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, seen, part = encoder(words).encode, Counter(), TaskContext.get().partitionId()
        for batch in batches:
            owner, out = [], []
            for row, text in enumerate(batch.column(1)):
                ids = encode(text.as_py()) + end
                for at in range(0, len(ids), 4 * size):
                    piece = ids[at : at + 4 * size]
                    length = len(piece) // 4
                    owner.append(row)
                    out.append((at // 4, length, zlib.crc32(piece), len(ids) // 4, seen[length]))
                    seen[length] += 1
            columns = np.array(out, np.int64).reshape(-1, len(names)).T
            yield pa.record_batch(
                [batch.column(0).take(pa.array(owner, pa.int64())), *map(pa.array, columns), pa.array(np.full(len(out), part, np.int32))],
                ["doc_id", *names, "part"],
            )

    schema = f"doc_id {dict(rows.dtypes)['doc_id']}, {', '.join(f'{n} long' for n in names)}, part int"
    return map_tasks(rows, cut, schema)


def packed(
    docs: DataFrame, size: int = SEQUENCE_TOKENS, vocabulary: str | None = None, end_id: int = 0,
    id_column: str = "doc_id", text_column: str = "text",
) -> DataFrame:
    """Place every token of ``docs`` in exactly one sequence of at most ``size`` tokens.

    Returns one row per piece: ``doc_id, start, length, ids_crc32, doc_tokens,
    sequence_id, offset``. Sequences are filled from offset 0 without gaps.

    Pieces of one length are ranked: by the task that cut them, then by their
    order in it. Patterns take them in rank order, so no piece is sorted or
    moved to be placed. Repeated ids and texts are placed one by one. An empty
    table gives no rows.
    """
    cut = stored(pieces(docs, size, vocabulary, end_id, id_column, text_column), "pieces")
    counts = cut.groupBy("length", "part").agg(F.count("*").alias("n"))
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    ranks = counts.select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    histogram = {row["length"]: row["n"] for row in cut.groupBy("length").agg(F.count("*").alias("n")).collect()}

    slots, sequence = [], 0
    placed: Counter = Counter()
    for pattern, times in packing_plan(histogram, size):
        offset = 0
        for length, each in pattern.items():
            slots.append((length, placed[length], each, sequence, offset))
            placed[length] += each * times
            offset += length * each
        sequence += times
    slots = np.array(sorted(slots), np.int64).reshape(-1, 5)
    span = max(histogram.values(), default=0) + 1
    if span * (size + 1) >= 1 << 63:
        raise ValueError("too many pieces of one length to number")
    starts = slots[:, 0] * span + slots[:, 1]

    def place(batch: pa.RecordBatch) -> pa.RecordBatch:
        length, nth = (np.asarray(batch.column(name), np.int64) for name in ("length", "rank"))
        _, first, each, sequence, offset = slots[np.searchsorted(starts, length * span + nth, "right") - 1].T
        row, copy = np.divmod(nth - first, each)
        columns = [*(batch.column(name) for name in kept), pa.array(sequence + row), pa.array(offset + copy * length)]
        return pa.record_batch(columns, [*kept, "sequence_id", "offset"])

    kept = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    ranked = cut.join(ranks, ["length", "part"]).select(*kept, (F.col("before") + F.col("nth")).alias("rank"))
    schema = ", ".join(f"{name} {kind}" for name, kind in ranked.dtypes if name != "rank")
    return map_batches(ranked, place, f"{schema}, sequence_id long, offset long")


def packed_from(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack all documents into sequences of at most 1024 tokens."""
    return packed(documents(spark, tables_dir))
