"""Repair the structure of conversations at the least cost.

A conversation should read: an optional system turn, then user and
assistant in turns. Its rows may be kept, given another role, deleted, or
empty turns put between them, each at a price. All choices together form a
lattice of (rows done, what the output may go on with), and a repair is a
path through it.

The cheapest path is found by an auction. Every node has a price, a lower
bound of the cost from there to the end. A path grows from a start node
along arcs whose price difference covers their cost. Where there is none,
the price of its last node rises and the path gives that node up. Starts
are taken from the last rows to the first, so each path soon meets nodes
whose price is final. At the end, the arcs that the prices cover exactly
are the cheapest repairs, and the first in the alphabet is followed.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
REROLE_COST, DELETE_COST, INSERT_COST, TRUNCATED_COST = 1, 2, 5, 5
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# What the output may go on with: nothing said yet, after the system turn, a user
# turn is open, a pair is complete.
START, SYSTEM, OPEN, DONE = range(4)
# The state after a role, by the initial of the role.
NEXT = {START: {"s": SYSTEM, "u": OPEN}, SYSTEM: {"u": OPEN}, OPEN: {"a": DONE}, DONE: {"u": OPEN}}
ROLES = {"u": "user", "a": "assistant"}
KINDS = {"": 0, BLANK: 1, DUPLICATE: 1, TRUNCATED: 2}
# Rows between two starts of the auction, and conversations whose repair is remembered.
STRIDE = 4
REMEMBERED = 1 << 14
SHORT = 64


class Lattice:
    """The repairs of one conversation, given as initials of roles and kinds of fault (0 none, 1 must go, 2 truncated)."""

    def __init__(self, initials: str, faults: bytes):
        self.initials, self.faults, self.n = initials, faults, len(faults)
        self.price = [0] * (4 * self.n + 4)
        self.final = bytearray(4 * self.n + 4)
        for state in (START, DONE):
            self.final[4 * self.n + state] = 1

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """(edit, cost, next node) in alphabetical order of the edits."""
        row, state = divmod(node, 4)
        follow, found = NEXT[state], []
        role = "a" if state == OPEN else "u"
        if row < self.n:
            found.append((DELETE, DELETE_COST, node + 4))
        found.append((INSERT, INSERT_COST, 4 * row + follow[role]))
        if row < self.n and self.faults[row] != 1:
            extra = TRUNCATED_COST if self.faults[row] else 0
            kept = follow.get(self.initials[row])
            if kept is not None:
                found.append((KEEP, extra, 4 * row + 4 + kept))
            found.append((REROLE, extra + REROLE_COST, 4 * row + 4 + follow[role]))
        return found

    def settle(self, start: int) -> None:
        """Raise prices until that of ``start`` is its exact cost to the end."""
        price, path = self.price, [start]
        while not self.final[path[-1]]:
            node = path[-1]
            least, best = min((cost + price[to], to) for _, cost, to in self.arcs(node))
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            else:
                path.append(best)
        for node in path:
            self.final[node] = 1

    def cheapest(self) -> tuple[int, str]:
        """Cost and edits of the cheapest repair; of several, the first in the alphabet."""
        for row in (*range(self.n, 0, -STRIDE), 0):
            for node in range(4 * row, 4 * row + 4):
                self.settle(node)
            # No node before these can cost less than the cheapest of them.
            before = range(4 * max(row - STRIDE, 0), 4 * row)
            self.price[before.start : before.stop] = [min(self.price[4 * row : 4 * row + 4])] * len(before)
        node, edits = START, []
        while True:
            if node >= 4 * self.n and self.price[node] == 0:
                return self.price[START], "".join(edits)
            for edit, cost, to in self.arcs(node):
                # Only an exact price tells whether the arc is on a cheapest path.
                self.settle(to)
                if self.price[node] == cost + self.price[to]:
                    edits.append(edit)
                    node = to
                    break


@lru_cache(REMEMBERED)
def _short_repair(initials: str, faults: bytes) -> tuple[int, str]:
    return Lattice(initials, faults).cheapest()


def cheapest_repair(initials: str, faults: bytes) -> tuple[int, str]:
    """Cost and edits for rows with these initials of roles (a blank for none) and kinds of fault."""
    return _short_repair(initials, faults) if len(faults) <= SHORT else Lattice(initials, faults).cheapest()


def first_fault(copy: Column) -> Column:
    """The first fault of a row: blank, duplicate (``copy``), truncated, or an empty string."""
    last = F.substring(F.rtrim(F.translate("text", "\t\n\x0b\x0c\r", "     ")), -1, 1)
    return F.when(last == "", BLANK).when(copy, DUPLICATE).when(~last.isin(".", "!", "?"), TRUNCATED).otherwise("")


EDITED = "conv_id long, position long, edit string, cost long, turn long, given_role string, fault string, role string, text string"
REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"
BATCH_ROWS = 2000


def _batches(rows: Iterable[tuple], names: list[str], types: list[pa.DataType]) -> Iterator[pa.RecordBatch]:
    held: list[tuple] = []

    def batch() -> pa.RecordBatch:
        columns = list(zip(*held)) or [[] for _ in names]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    for row in rows:
        held.append(row)
        if len(held) == BATCH_ROWS:
            yield batch()
            held = []
    yield batch()


def _arrow(schema: str) -> tuple[list[str], list[pa.DataType]]:
    fields = [f.split() for f in schema.split(", ")]
    return [f[0] for f in fields], [{"long": pa.int64(), "string": pa.string()}[f[1]] for f in fields]


def _edited(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """Edits in order. Of each conversation, all rows come once without and then once with their texts."""
    current: object = _edited  # no conversation yet
    initials: list[str] = []
    faults = bytearray()
    edits, place, state = "", 0, START

    def inserts() -> Iterator[tuple]:
        nonlocal place, state
        while place < len(edits) and edits[place] == INSERT:
            initial = "a" if state == OPEN else "u"
            state = NEXT[state][initial]
            yield current, place, INSERT, INSERT_COST, None, None, None, ROLES[initial], ""
            place += 1

    for batch in batches:
        for conv_id, with_text, turn, role, fault, text in zip(*(c.to_pylist() for c in batch.columns)):
            if not with_text:
                if conv_id != current or edits:
                    if edits:
                        yield from inserts()
                    current, edits, place, state = conv_id, "", 0, START
                    initials, faults = [], bytearray()
                initials.append(role[:1] or " ")
                faults.append(KINDS[fault])
                continue
            if not edits:
                edits = cheapest_repair("".join(initials), bytes(faults))[1]
            yield from inserts()
            edit = edits[place]
            if edit == DELETE:
                yield conv_id, place, edit, DELETE_COST, turn, role, fault, None, None
            else:
                initial = role[:1] if edit == KEEP else "a" if state == OPEN else "u"
                state = NEXT[state][initial]
                cost = (TRUNCATED_COST if fault == TRUNCATED else 0) + (REROLE_COST if edit == REROLE else 0)
                yield conv_id, place, edit, cost, turn, role, fault, role if edit == KEEP else ROLES[initial], text
            place += 1
    yield from inserts()


def _reports(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    """One row for each conversation, from its edits in order."""
    current: object = _reports
    for batch in batches:
        for conv_id, _, edit, cost, turn, given, fault, role, text in zip(*(c.to_pylist() for c in batch.columns)):
            if conv_id != current:
                if current is not _reports:
                    yield current, *gaps(turns), *found.values(), illegal, total, "".join(edits), digest.hexdigest()
                current, turns, found, illegal, total, edits = conv_id, [], {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}, 0, 0, []
                digest, before, first = hashlib.sha256(), None, True
            edits.append(edit)
            total += cost
            if edit != INSERT:
                if turn is not None and (not turns or turns[1] != turn):
                    turns = [turns[0], turn, turns[2] + 1] if turns else [turn, turn, 1]
                if fault:
                    found[fault] += 1
                if before is not None and before[:1] + given[:1] not in ("su", "ua", "au"):
                    illegal += 1
                before = given
            if edit != DELETE:
                digest.update(f"{'' if first else chr(10)}{role}:{text}".encode())
                first = False
    if current is not _reports:
        yield current, *gaps(turns), *found.values(), illegal, total, "".join(edits), digest.hexdigest()


def gaps(turns: list[int]) -> tuple[int]:
    """Turns missing between the first and the last, from [first, last, different ones]."""
    return (turns[1] - turns[0] + 1 - turns[2] if turns else 0,)


def _repaired(rows: DataFrame) -> DataFrame:
    """``EDITED`` rows; each conversation lies whole and in order in one partition."""
    given = rows.select("conv_id", F.col("turn").cast("long").alias("turn"), *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])
    given = given.withColumn("said", F.xxhash64("role", "text"))
    earlier = Window.partitionBy("conv_id", "said").orderBy(F.col("turn").asc_nulls_first())
    marked = given.withColumn("copy", F.row_number().over(earlier)).withColumn("fault", first_fault(F.col("copy") > 1))
    twice = marked.withColumn("with_text", F.explode(F.array(F.lit(False), F.lit(True))))
    order = ["conv_id", "with_text", F.col("turn").asc_nulls_first(), "role", "said", "copy"]
    read = twice.repartition("conv_id").sortWithinPartitions(*order).select(
        F.col("conv_id").cast("long"), "with_text", "turn", "role", "fault", F.when(F.col("with_text"), F.col("text")))
    return read.mapInArrow(lambda batches: _batches(_edited(batches), *_arrow(EDITED)), EDITED)


def repair_conversations(rows: DataFrame) -> DataFrame:
    """The edits that repair each conversation, with the turns that they leave.

    ``rows`` has ``conv_id``, ``turn``, ``role`` and ``text``. Each row
    comes back once, with its ``given_role`` and first ``fault``; inserted
    turns are added. ``position`` counts the edits of a conversation, and
    ``role`` and ``text`` are those after the repair, null where a row is
    deleted.

    Rows are taken by turn, a null turn first; those of one turn by role.
    A null role or text counts as one space, so such a text is blank and
    such a role must change. Blank rows and rows that say again what the
    same role said before are always deleted. Texts are read as a stream,
    so a conversation may be larger than a task's memory. An empty table
    gives no edits.
    """
    return _repaired(rows)


def repair_reports(rows: DataFrame) -> DataFrame:
    """Faults, cost, edits and a digest of the repaired turns of each conversation in ``rows``.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbouring rows
    whose roles can't follow each other. ``audit`` has the initials of all
    edits. The digest covers ``role:text`` of the repaired turns, a line each.
    """
    return _repaired(rows).mapInArrow(lambda batches: _batches(_reports(batches), *_arrow(REPORT)), REPORT)


def reports_of_all(rows: DataFrame, conversations: DataFrame) -> DataFrame:
    """``repair_reports`` with a row for each ``conv_id`` in ``conversations``, also if ``rows`` has none of it."""
    asked = conversations.select(F.col("conv_id").cast("long").alias("asked")).distinct()
    found = repair_reports(rows)
    nothing = {"audit": "", "repaired_sha256": hashlib.sha256().hexdigest()}
    both = asked.join(found, asked.asked.eqNullSafe(found.conv_id), "left")
    return both.select(F.col("asked").alias("conv_id"), *[F.coalesce(c, F.lit(nothing.get(c, 0))).alias(c) for c in found.columns[1:]])
