"""Conversation repair against a search that holds every state's whole edits. All turns are made up for the tests."""

import hashlib
import random

import pytest

from chartlake.llm import conversations as module
from chartlake.llm.conversations import repair_report, repaired_turns

FOLLOWS = {(0, "s"): 1, (0, "u"): 2, (1, "u"): 2, (3, "u"): 2, (2, "a"): 3}
ADDED = {0: ("user", 2), 1: ("user", 2), 2: ("assistant", 3), 3: ("user", 2)}


def plainly(turns):
    """Faults, cost, edits and repaired lines of turns that are in order."""
    seen, faults = set(), []
    for role, text in turns:
        ending = text.strip(" \t\n\v\f\r")[-1:]
        faults.append("blank" if not ending else "duplicate" if (role, text) in seen else "none" if ending in ".!?" else "truncated")
        seen.add((role, text))

    def with_added(best):
        for _ in range(3):
            for state, (cost, edits, lines) in list(best.items()):
                role, after = ADDED[state]
                found = (cost + 2, edits + "I", [*lines, f"{role}:"])
                best[after] = min(found, best.get(after, found))
        return best

    best = {0: (0, "", [])}
    for (role, text), fault in zip(turns, faults):
        after = {}
        for state, (cost, edits, lines) in with_added(best).items():
            options = [(state, 3, "D", [])]
            if fault in ("none", "truncated"):
                more = fault == "truncated"
                options.append((ADDED[state][1], 2 + more, "R", [f"{ADDED[state][0]}:{text}"]))
                if (state, role[:1]) in FOLLOWS:
                    options.append((FOLLOWS[state, role[:1]], more, "K", [f"{role}:{text}"]))
            for new, price, edit, line in options:
                found = (cost + price, edits + edit, lines + line)
                after[new] = min(found, after.get(new, found))
        best = after
    return faults, *min(found for state, found in with_added(best).items() if state in (0, 3))


def report_of(conv_id, rows):
    rows = sorted(((turn, " " if role is None else role, " " if text is None else text) for turn, role, text in rows), key=lambda r: (r[0] is not None, r[0] or 0, r[1].encode(), r[2].encode()))
    faults, cost, audit, lines = plainly([row[1:] for row in rows])
    numbers = [row[0] for row in rows if row[0] is not None]
    gaps = max(numbers) - min(numbers) + 1 - len(set(numbers)) if numbers else 0
    illegal = sum(a[1][:1] + b[1][:1] not in ("su", "ua", "au") for a, b in zip(rows, rows[1:]))
    counts = [faults.count(fault) for fault in ("blank", "duplicate", "truncated")]
    return (conv_id, gaps, *counts, illegal, cost, audit, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def made_up_conversations():
    rng = random.Random(8)
    roles, texts = ["system", "user", "assistant", "user", "assistant", "tool", "", "Users", None], ["Yes.", "no", "Why? ", "", " \t", None, "日本!", "ok\n"]
    made = {n: [(rng.choice([None, i, i, i, i // 2]), rng.choice(roles), rng.choice(texts) if rng.random() < 0.4 else f"{i}.") for i in range(n % 23)] for n in range(1, 90)}
    made[None] = [(0, "user", "Hi."), (1, "assistant", "Hello.")]
    made[100] = [(0, "user", "Again.")] * 50
    made[101] = [(i, "assistant", "x" * 20_000 + str(i)) for i in range(12)]
    return {conv_id: rows for conv_id, rows in made.items() if rows}


@pytest.mark.parametrize("block", [1, 4, 1 << 14])
def test_repairs_are_cheapest_and_first_in_order(spark, monkeypatch, block):
    monkeypatch.setattr(module, "BLOCK_TURNS", block)
    made = made_up_conversations()
    rows = [(conv_id, *row, "other", 0) for conv_id, turns in made.items() for row in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, edit string, at int")
    found = {row[0]: tuple(row) for row in repair_report(repaired_turns(turns.repartition(3))).collect()}
    assert found == {conv_id: report_of(conv_id, turns) for conv_id, turns in made.items()}


def test_repaired_turns_and_empty_table(spark):
    turns = spark.createDataFrame([(1, 0, "assistant", "Sure."), (1, 1, "user", "Thanks!"), (1, 2, "user", "")], "conv_id int, turn int, role string, text string")
    repaired = repaired_turns(turns).orderBy("at", "nth").select("edit", "role", "text").collect()
    assert [tuple(r) for r in repaired] == [
        ("I", "user", ""), ("K", "assistant", "Sure."), ("K", "user", "Thanks!"), ("D", None, None), ("I", "assistant", ""),
    ]
    assert repair_report(repaired_turns(turns.limit(0))).count() == 0
