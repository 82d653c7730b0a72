"""Conversation repair against a search over all edits in order of cost."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from textloom.llm import repair

COLUMNS = "conv_id long, turn long, role string, text string, cost int"
LEGAL = re.compile("(s?(ua)+)?")


def plain_repair(initials, faults):
    """Takes partial repairs by cost, then alphabet, so the first whole one is the answer."""
    heap, seen = [(0, "", 0, "")], set()
    while True:
        cost, audit, row, out = heapq.heappop(heap)
        if row == len(faults) and LEGAL.fullmatch(out):
            return cost, audit
        state = (row, "" if not out else "s" if out == "s" else out[-1])
        if state in seen or not LEGAL.fullmatch(out) and not LEGAL.fullmatch(out + "a") and out != "s":
            continue
        seen.add(state)
        for initial in "ua":
            heapq.heappush(heap, (cost + 5, audit + "I", row, out + initial))
        if row < len(faults):
            heapq.heappush(heap, (cost + 2, audit + "D", row + 1, out))
            if faults[row] != 1:
                extra = 5 if faults[row] else 0
                if initials[row] in "sua":
                    heapq.heappush(heap, (cost + extra, audit + "K", row + 1, out + initials[row]))
                for initial in "ua":
                    heapq.heappush(heap, (cost + extra + 1, audit + "R", row + 1, out + initial))


@settings(max_examples=400, deadline=None)
@given(st.lists(st.tuples(st.sampled_from("suuaat "), st.sampled_from([0, 0, 0, 1, 2])), max_size=40))
def test_auction_finds_the_first_cheapest_repair(rows):
    initials, faults = "".join(r[0] for r in rows), bytes(r[1] for r in rows)
    assert repair.Lattice(initials, faults).cheapest() == plain_repair(initials, faults)


def test_long_conversation_takes_time_in_proportion():
    rng = random.Random(3)
    n = 60_000
    initials, faults = "".join(rng.choices("suat", k=n)), bytes(rng.choices([0, 1, 2], [8, 1, 1], k=n))
    cost, audit = repair.Lattice(initials, faults).cheapest()
    assert len(audit) - audit.count("I") == n and cost > 0


def plain_report(rows):
    """``rows`` are (turn, role, text) in order."""
    seen, faults = set(), []
    for _, role, text in rows:
        kept = text.strip(" \t\n\x0b\x0c\r")
        faults.append("blank" if not kept else "duplicate" if (role, text) in seen else "" if kept[-1] in ".!?" else "truncated")
        seen.add((role, text))
    initials = "".join(r[1][:1] or " " for r in rows)
    cost, audit = plain_repair(initials, bytes({"": 0, "truncated": 2}.get(f, 1) for f in faults))
    out, i = [], 0
    for edit in audit:
        role = "assistant" if out and out[-1][0] == "u" else "user"
        if edit == "I":
            out.append(f"{role}:")
            continue
        if edit != "D":
            out.append(f"{rows[i][1] if edit == 'K' else role}:{rows[i][2]}")
        i += 1
    turns = {r[0] for r in rows} - {None}
    gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
    illegal = sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
    return gaps, *(faults.count(f) for f in ("blank", "duplicate", "truncated")), illegal, cost, audit, hashlib.sha256("\n".join(out).encode()).hexdigest()


@pytest.fixture(scope="module")
def conversations():
    """Made-up turns with every kind of fault; each turn number stands for one text at most."""
    rng = random.Random(8)
    said = ["Hello.", "How so?", "Cut off", "Why", " \n", "", "Fine! \x0b", "Ünicode…", "Yes.\x1c"]
    convs = {c: [(t, rng.choice(["system", "user", "assistant", "user", "assistant", "tool", ""]), rng.choice(said)) for t in sorted(rng.sample(range(30), rng.randrange(1, 9)))] for c in range(150)}
    convs[200] = [(None, "user", "No turn.")]
    convs[201] = [(1, "user", "Hi."), (1, "user", "Hi."), (2, "assistant", "long " * 300_000 + ".")]
    convs[202] = [(t, "user" if t % 2 else "assistant", f"Turn {t}.") for t in range(3, 5000)]
    return convs


def test_reports_equal_plain_version(spark, conversations, monkeypatch):
    rows = [(c, *r, 7) for c, rs in conversations.items() for r in rs]
    random.Random(1).shuffle(rows)
    df = spark.createDataFrame(rows, COLUMNS)
    got = {r[0]: tuple(r[1:]) for r in repair.repair_reports(df).collect()}
    assert got == {c: plain_report(rs) for c, rs in conversations.items()}


def test_repaired_turns(spark):
    rows = [(1, 0, "assistant", "Hi.", 0), (1, 1, None, "Hello.", 0), (1, 2, "user", None, 0), (None, 0, "user", "Alone.", 0)]
    got = repair.repair_conversations(spark.createDataFrame(rows, COLUMNS)).orderBy("conv_id", "position").collect()
    assert [(r.conv_id, r.edit, r.cost, r.fault, r.role, r.text) for r in got] == [
        (None, "D", 2, "", None, None),
        (1, "R", 1, "", "user", "Hi."),
        (1, "R", 1, "", "assistant", "Hello."),
        (1, "D", 2, "blank", None, None),
    ]


def test_conversations_without_rows(spark):
    df = spark.createDataFrame([(1, 0, "user", "Hi.", 0)], COLUMNS)
    assert repair.repair_conversations(df.limit(0)).count() == 0
    row = repair.reports_of_all(df.limit(0), df).first()
    assert tuple(row) == (1, 0, 0, 0, 0, 0, 0, "", hashlib.sha256().hexdigest())
