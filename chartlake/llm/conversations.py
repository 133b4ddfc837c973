"""Repairing the structure of conversations with the fewest edits.

A well-formed conversation has an optional system turn, then user and assistant
turns in alternation, ending with the assistant. Turns may be kept, deleted,
given the other role, or inserted without text. What a run of turns costs
depends only on the state before and after it, one of four. So a conversation is
halved again and again: cost vectors from its start and from its end meet in the
middle, and the cheapest crossing splits it into two smaller repairs. Memory
stays linear in the number of turns, and long conversations are repaired in
blocks by separate tasks, each block standing for a single step in the middle.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chartlake.llm.tables import map_batches, map_tasks, stored

#: Turns of one conversation that one task repairs at a time.
BLOCK_TURNS = 1 << 14
COSTS = {"K": 0, "R": 2, "D": 3, "I": 2}
TRUNCATED_COST = 1
FAULTS = ["none", "blank", "duplicate", "truncated"]
_NEVER = 1 << 60

# States: nothing yet (0), after a system turn (1), a user turn (2), an assistant turn (3).
_AFTER = {"s": {0: 1}, "u": {0: 2, 1: 2, 3: 2}, "a": {2: 3}}
#: The only role that can be added in a state, and the state that follows.
_ADDED = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}
#: Turns to add at the end of a conversation, by state.
_MISSING_AT_END = [0, 2, 1, 0]
_GOAL = tuple(n * COSTS["I"] for n in _MISSING_AT_END)

#: A step's costs by state before and after it, and for each state before it the order of its edits by state after it.
Step = tuple[tuple[tuple[int, ...], ...], tuple[tuple[int, ...], ...]]


@lru_cache(maxsize=None)
def _turn(code: str) -> tuple[Step, dict[tuple[int, int], str]]:
    """One turn's step, and the cheapest edits between each two states, the first in ASCII order among equals.

    ``code`` is a letter for the initial of the turn's role (s, u, a, other) and its fault.
    """
    role, fault = divmod(ord(code) - ord("A"), 4)
    edits: dict[tuple[int, int], tuple[int, str]] = {}
    for before in range(4):
        state, added = before, ""
        for _ in range(3):
            options = {"D": state}
            if FAULTS[fault] not in ("blank", "duplicate"):
                options |= {"K": _AFTER["sua"[role]].get(state) if role < 3 else None, "R": _ADDED[state][1]}
            for edit, after in options.items():
                if after is not None:
                    kept = edit != "D" and FAULTS[fault] == "truncated"
                    found = (len(added) * COSTS["I"] + COSTS[edit] + kept * TRUNCATED_COST, added + edit)
                    edits[before, after] = min(found, edits.get((before, after), found))
            state, added = _ADDED[state][1], added + "I"
    cost = tuple(tuple(edits.get((s, t), (_NEVER,))[0] for t in range(4)) for s in range(4))
    order = tuple(_places([edits.get((s, t), (0, "~"))[1] for t in range(4)]) for s in range(4))
    return (cost, order), {between: edit for between, (_, edit) in edits.items()}


def _places(values: list) -> tuple[int, ...]:
    ranked = sorted(range(len(values)), key=values.__getitem__)
    return tuple(ranked.index(i) for i in range(len(values)))


@lru_cache(maxsize=1 << 16)
def _onward(costs: tuple[int, ...], order: tuple[int, ...], step: Step) -> tuple[tuple[int, ...], tuple[int, ...]]:
    """Costs and order of the cheapest, then first, edits that lead to each state, one step further."""
    found = [min((min(costs[s] + step[0][s][t], _NEVER), order[s], step[1][s][t]) for s in range(4)) for t in range(4)]
    return tuple(f[0] for f in found), _places([f[1:] if f[0] < _NEVER else (4, 4) for f in found])


def _forward(steps: Sequence[Step], start: int) -> tuple[list[int], tuple[int, ...]]:
    """For each state after all steps, the cost from ``start`` and the order of the edits that lead there."""
    costs, order, spent = tuple(0 if s == start else _NEVER for s in range(4)), (0, 1, 2, 3), 0
    for step in steps:
        costs, order = _onward(costs, order, step)
        least = min(costs)
        costs, spent = tuple(c - least if c < _NEVER else c for c in costs), spent + least
    return [c + spent if c < _NEVER else c for c in costs], order


@lru_cache(maxsize=1 << 16)
def _back(costs: tuple[int, ...], step: Step) -> tuple[int, ...]:
    found = [min(min(step[0][s][t] + costs[t] for t in range(4)), _NEVER) for s in range(4)]
    least = min(found)
    return tuple(c - least if c < _NEVER else c for c in found)


def _backward(steps: Sequence[Step], goal: tuple[int, ...]) -> tuple[int, ...]:
    """For each state before all steps, the cost of reaching the goal, less the cheapest."""
    for step in reversed(steps):
        goal = _back(goal, step)
    return goal


def crossings(steps: Sequence[Step], start: int = 0, goal: tuple[int, ...] = _GOAL) -> list[int]:
    """The state after each step on the cheapest way from ``start`` to the ``goal``.

    ``goal`` holds what each final state still costs. Of equally cheap ways the
    one whose edits come first in ASCII order is taken.
    """
    middle = max(1, len(steps) // 2)
    costs, order = _forward(steps[:middle], start)
    rest = _backward(steps[middle:], goal)
    state = min(range(4), key=lambda s: (costs[s] + rest[s], order[s]))
    if len(steps) == 1:
        return [state]
    left = crossings(steps[:middle], start, _only(state))
    return left + crossings(steps[middle:], state, goal)


def _only(state: int) -> tuple[int, ...]:
    return tuple(0 if s == state else _NEVER for s in range(4))


def block_step(codes: str) -> Step:
    """A run of turns as a single step."""
    steps = [_turn(code)[0] for code in codes]
    found = [_forward(steps, start) for start in range(4)]
    return tuple(tuple(costs) for costs, _ in found), tuple(order for _, order in found)


def block_edits(codes: str, start: int, end: int) -> list[str]:
    """Each turn's edits on the way between two states: added turns before it, then its own."""
    after = crossings([_turn(code)[0] for code in codes], start, _only(end))
    return [_turn(code)[1][between] for code, between in zip(codes, zip([start, *after], after))]


def _in_order(turns: DataFrame) -> DataFrame:
    """``conv_id, turn, role, text, at``: ``at`` ascends with conversation and turn, and is contiguous within a task."""
    spoken = [F.coalesce(name, F.lit(" ")).alias(name) for name in ("role", "text")]
    columns = ["conv_id", "turn", "role", "text"]
    ordered = turns.select("conv_id", "turn", *spoken).repartitionByRange(*columns).sortWithinPartitions(*columns)
    return stored(ordered.withColumn("at", F.monotonically_increasing_id()), "turns")


def _coded_blocks(turns: DataFrame) -> DataFrame:
    """``conv_id, first, codes``: runs of at most ``BLOCK_TURNS`` turns, a letter for each turn."""
    ended = F.col("text").rlike(r"[.!?][\x20\x09-\x0D]*\z")
    seen = turns.select("at", "conv_id", "role", F.md5("text").alias("said"), (~F.col("text").rlike(r"[^\x20\x09-\x0D]")).alias("blank"), ended.alias("ended"))
    new = seen.where("not blank").groupBy("conv_id", "role", "said").agg(F.min("at").alias("at")).select("at", F.lit(True).alias("new"))
    role = F.coalesce(F.nullif(F.instr(F.lit("sua"), F.substring("role", 1, 1)), F.lit(0)), F.lit(4)) - 1
    role = F.when(F.col("role") == "", F.lit(3)).otherwise(role)
    fault = F.when(F.col("blank"), 1).when(F.col("new").isNull(), 2).when(~F.col("ended"), 3).otherwise(0)
    letter = F.char(F.lit(ord("A")) + role * 4 + fault)
    ordered = F.array_sort(F.collect_list(F.struct("at", letter.alias("code"))))
    return (
        seen.join(new, "at", "left").groupBy("conv_id", F.floor(F.col("at") / BLOCK_TURNS).alias("block"))
        .agg(F.min("at").alias("first"), F.array_join(F.transform(ordered, lambda t: t["code"]), "").alias("codes"))
        .select("conv_id", "first", "codes")
    )


def _block_ends(blocks: DataFrame) -> DataFrame:
    """``first, start, end, last``: the states between which each block leads, and whether its conversation ends there."""

    def steps(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [[n for table in block_step(codes) for row in table for n in row] for codes in batch.column(2).to_pylist()]
        return pa.record_batch([*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))], ["conv_id", "first", "step"])

    def ends(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for members in batch.column(0).to_pylist():
            tables = [tuple(tuple(tuple(m["step"][i + k : i + k + 4]) for k in range(0, 16, 4)) for i in (0, 16)) for m in members]
            states = crossings(tables)
            rows += [(m["first"], *between, m is members[-1]) for m, between in zip(members, zip([0, *states], states))]
        columns = list(zip(*rows)) or [[]] * 4
        kinds = [pa.int64(), pa.int32(), pa.int32(), pa.bool_()]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["first", "start", "end", "last"])

    stepped = map_batches(blocks, steps, f"conv_id {dict(blocks.dtypes)['conv_id']}, first long, step array<long>")
    members = stepped.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "step"))).alias("members"))
    return map_batches(members.select("members"), ends, "first long, start int, end int, last boolean")


def _edits(blocks: DataFrame) -> DataFrame:
    """``at, nth, edit, new_role, fault``: every edit in order, beside the turn that it belongs to."""

    def over(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows = []
        for first, codes, start, end, last in zip(*(column.to_pylist() for column in batch.columns)):
            state, edits = start, block_edits(codes, start, end)
            if last:
                edits[-1] += "I" * _MISSING_AT_END[end]
            for i, (code, each) in enumerate(zip(codes, edits)):
                role, fault = divmod(ord(code) - ord("A"), 4)
                for nth, edit in enumerate(each):
                    new = _ADDED[state][0] if edit in "IR" else None
                    rows.append((first + i, nth, edit, new, FAULTS[fault]))
                    if edit != "D":
                        state = _ADDED[state][1] if new else _AFTER["sua"[role]][state]
        columns = list(zip(*rows)) or [[]] * 5
        kinds = [pa.int64(), pa.int32(), pa.string(), pa.string(), pa.string()]
        return pa.record_batch([pa.array(c, kind) for c, kind in zip(columns, kinds)], ["at", "nth", "edit", "new_role", "fault"])

    placed = blocks.join(_block_ends(blocks), "first").select("first", "codes", "start", "end", "last")
    return map_batches(placed, over, "at long, nth int, edit string, new_role string, fault string")


def repaired_turns(turns: DataFrame) -> DataFrame:
    """Every edit of the cheapest repair of each conversation, in order.

    ``turns`` has ``conv_id, turn, role, text``; other columns are not read. A
    conversation's turns are taken by ``turn``, null first, then by role and text.
    A null role or text counts as one space. Returns ``conv_id``, ``at`` and
    ``nth`` (which order the edits), ``edit``, ``fault``, ``turn`` and ``old_role``
    (of the turn edited), ``role`` and ``text`` (as repaired).

    - ``K`` keeps a turn, ``R`` makes it a user or assistant turn, ``D`` deletes
      it (its role and text are then null), ``I`` adds a turn without text.
    - Faults: a blank turn, or a duplicate of an earlier turn's role and text, has
      to be deleted. A truncated one, without a final ``.``, ``!`` or ``?``, costs
      more to leave.
    - Of equally cheap repairs, the one whose edits come first in ASCII order.

    Repeated rows are duplicates. An empty table gives no rows.
    """
    ordered = _in_order(turns)
    edits = _edits(stored(_coded_blocks(ordered), "turn-codes"))
    added, gone = F.col("edit") == "I", F.col("edit") == "D"
    return ordered.join(edits, "at").select(
        "conv_id", "at", "nth", "edit", "fault", "turn", F.col("role").alias("old_role"),
        F.when(~gone, F.coalesce("new_role", "role")).alias("role"), F.when(added, F.lit("")).when(~gone, F.col("text")).alias("text"),
    )


def repair_report(repaired: DataFrame) -> DataFrame:
    """One row for each conversation of ``repaired_turns``: its faults, the repair's cost and edits, and a digest of the result.

    Returns ``conv_id, gaps, blank, duplicate, truncated, illegal, cost, audit,
    repaired_sha256``. ``gaps`` counts the numbers missing between a conversation's
    turns, ``illegal`` the neighbouring turns whose roles may not follow each other.
    ``audit`` joins the edits. The digest covers ``role:text`` lines.

    A digest has to pass over a conversation's text in order, so one task reads
    each conversation, a batch of turns at a time.
    """
    ordered = repaired.select("conv_id", "at", "nth", "edit", "fault", "turn", F.substring("old_role", 1, 1).alias("initial"), F.encode(F.concat("role", F.lit(":"), "text"), "UTF-8").alias("line"))
    ordered = ordered.repartition("conv_id").sortWithinPartitions("conv_id", "at", "nth")
    names = ["conv_id", "gaps", *FAULTS[1:], "illegal", "cost", "audit", "repaired_sha256"]

    def over(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        report, kind = None, None
        for batch in batches:
            kind, done = batch.column(0).type, []
            for conv_id, _, _, *edit in zip(*(column.to_pylist() for column in batch.columns)):
                if report is None or report.conv_id != conv_id:
                    if report is not None:
                        done.append(report.row())
                    report = _Report(conv_id)
                report.add(*edit)
            yield _report_rows(done, kind, names)
        if report is not None:
            yield _report_rows([report.row()], kind, names)

    counts = ", ".join(f"{name} long" for name in names[1:7])
    return map_tasks(ordered, over, f"conv_id {dict(repaired.dtypes)['conv_id']}, {counts}, audit string, repaired_sha256 string")


def _report_rows(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [[]] * len(names)
    kinds = [kind] + [pa.int64()] * 6 + [pa.string()] * 2
    return pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


class _Report:
    """What is known of a conversation after some of its edits."""

    def __init__(self, conv_id) -> None:
        self.conv_id, self.faults, self.illegal, self.cost = conv_id, dict.fromkeys(FAULTS, 0), 0, 0
        self.first_turn = self.last_turn = self.before = None
        self.turns, self.edits, self.digest, self.lines = 0, [], hashlib.sha256(), 0

    def add(self, edit: str, fault: str, turn: int | None, initial: str, line: bytes | None) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit]
        if edit != "I":
            self.faults[fault] += 1
            self.cost += TRUNCATED_COST * (fault == "truncated" and edit != "D")
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
            if turn is not None and turn != self.last_turn:
                self.first_turn = turn if self.first_turn is None else self.first_turn
                self.last_turn, self.turns = turn, self.turns + 1
        if line is not None:
            self.digest.update(b"\n" * (self.lines > 0) + line)
            self.lines += 1

    def row(self) -> tuple:
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return self.conv_id, gaps, *(self.faults[f] for f in FAULTS[1:]), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()
