"""Repair of conversations whose turns are missing, empty, repeated, cut off or in the wrong role.

A sound conversation has turns of user and assistant in strict alternation, begins with the user, ends
with the assistant, and may have one system turn in front; one without any turn is sound too.  Rows are
kept (K), given the other role (R) or deleted (D), and empty turns are inserted (I), each at a price.
The edits of a conversation are a path through a lattice of rows and states, searched from both ends at
once.  Where several sets of edits cost the same, the alphabetically first one counts.

Rows are ordered by turn (NULL first), then by role and text.  A NULL role or text is an empty one, and
rows without a conversation id are one conversation.  A conversation's text passes through its task as a
stream; only a few bytes a row stay in memory.  An empty table gives no conversations.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from heapq import heappop, heappush
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fathom.llm.tables import stored

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COSTS = {KEEP: 0, REROLE: 3, DELETE: 4, INSERT: 3}
#: What a row that stays costs more if its text is cut off.
CUT_OFF = 3
#: States by what came last: nothing yet, the system turn, a user turn, an assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
SOUND_ENDS = (START, ASSISTANT)
ROLES = {USER: "user", ASSISTANT: "assistant"}
WHITE = "' \\t\\n\\u000b\\f\\r'"


def turn_due(state: int) -> int:
    """The state after the turn that may always come next."""
    return ASSISTANT if state == USER else USER


def _after(state: int, initial: str) -> int | None:
    """The state after a row with this role's initial, or None if it may not stand here."""
    if initial == "s":
        return SYSTEM if state == START else None
    due = turn_due(state)
    return due if initial == ("a" if due == ASSISTANT else "u") else None


@dataclass
class Row:
    """What the search needs to know of a row."""

    initial: str
    must_go: bool
    cut_off: bool


class Lattice:
    """Nodes ``(rows done, state)`` and the edits between them."""

    def __init__(self, rows: Sequence[Row]) -> None:
        self.rows = rows

    def _edits(self, at: int, state: int) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Edits of row ``at`` in a state: letter, cost and the node they lead to."""
        row = self.rows[at]
        yield DELETE, COSTS[DELETE], (at + 1, state)
        if not row.must_go:
            more = CUT_OFF * row.cut_off
            if (kept := _after(state, row.initial)) is not None:
                yield KEEP, COSTS[KEEP] + more, (at + 1, kept)
            yield REROLE, COSTS[REROLE] + more, (at + 1, turn_due(state))

    def onward(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Edits that begin at a node."""
        at, state = node
        yield INSERT, COSTS[INSERT], (at, turn_due(state))
        if at < len(self.rows):
            yield from self._edits(at, state)

    def back(self, node: tuple[int, int]) -> Iterator[tuple[str, int, tuple[int, int]]]:
        """Edits that end at a node, with the node where they begin."""
        at, state = node
        for before in range(4):
            if turn_due(before) == state:
                yield INSERT, COSTS[INSERT], (at, before)
            if at:
                yield from ((letter, cost, (at - 1, before)) for letter, cost, end in self._edits(at - 1, before) if end == node)


class _Search:
    """One direction of the search: settled distances and the heap of open nodes."""

    def __init__(self, steps: Callable, begin: Sequence[tuple[int, int]]) -> None:
        self.steps, self.settled, self.open, self.heap = steps, dict.fromkeys(begin, 0), {}, []
        for node in begin:
            self._reach(node, 0)

    def _reach(self, node: tuple[int, int], cost: int) -> None:
        """Open the nodes behind a settled one."""
        for _, more, to in self.steps(node):
            if to not in self.settled and cost + more < self.open.get(to, cost + more + 1):
                self.open[to] = cost + more
                heappush(self.heap, (cost + more, to))

    def least(self) -> float:
        """Cost of the cheapest open node."""
        while self.heap and self.heap[0][1] in self.settled:
            heappop(self.heap)
        return self.heap[0][0] if self.heap else float("inf")

    def settle(self) -> tuple[tuple[int, int], int]:
        """Settle the cheapest open node."""
        cost, node = heappop(self.heap)
        self.settled[node] = cost
        self._reach(node, cost)
        return node, cost


def cheapest_edits(rows: Sequence[Row]) -> tuple[int, str]:
    """Cost and letters of the cheapest edits that make a conversation sound."""
    if not rows:
        return 0, ""
    lattice = Lattice(rows)
    ahead = _Search(lattice.onward, [(0, START)])
    behind = _Search(lattice.back, [(len(rows), s) for s in SOUND_ENDS])
    best = min([float("inf"), *(more for _, more, to in lattice.onward((0, START)) if to in behind.settled)])
    while ahead.least() + behind.least() <= best:  # also finishes the crossings that cost the same
        one, other = (ahead, behind) if ahead.least() <= behind.least() else (behind, ahead)
        node, cost = one.settle()
        best = min([best, *(cost + more + other.settled[to] for _, more, to in one.steps(node) if to in other.settled)])

    crossing = [u for u, cost in ahead.settled.items()
                if any(cost + more + behind.settled[w] == best for _, more, w in lattice.onward(u) if w in behind.settled)]
    leading = set(crossing)  # settled from the front, on a path of the best cost
    while crossing:
        node = crossing.pop()
        for _, more, u in lattice.back(node):
            if u not in leading and u in ahead.settled and ahead.settled[u] + more == ahead.settled[node]:
                leading.add(u)
                crossing.append(u)

    node, cost, letters = (0, START), 0, []
    while cost < best or node[0] < len(rows):
        letter, more, node = min((letter, more, w) for letter, more, w in lattice.onward(node)
                                 if (w in behind.settled and cost + more + behind.settled[w] == best)
                                 or (w in leading and cost + more == ahead.settled[w]))
        cost += more
        letters.append(letter)
    return int(best), "".join(letters)


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[tuple]]]:
    """Rows of sorted batches by the value of their first column, one row in memory at a time."""
    rows = (row for batch in batches for part in range(0, batch.num_rows, 512)
            for row in zip(*(c.to_pylist() for c in batch.slice(part, 512).columns), strict=True))
    return groupby(rows, key=lambda row: row[0])


def _plans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Faults and cheapest edits of each conversation."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit"]
    out: list[tuple] = []
    for key, run in _runs(batches):
        rows, seen, turns, counts, illegal, before = [], set(), set(), [0, 0, 0], 0, None
        for _, _, turn, initial, digest, blank, cut_off in run:
            faults = [blank, digest in seen, cut_off]
            if any(faults):
                counts[faults.index(True)] += 1
            seen.add(digest)
            if turn is not None:
                turns.add(turn)
            illegal += before is not None and before + initial not in ("su", "ua", "au")
            before = initial
            rows.append(Row(initial, faults[0] or faults[1], cut_off))
        gaps = max(turns) - min(turns) + 1 - len(turns) if turns else 0
        out.append((key, gaps, *counts, illegal, *cheapest_edits(rows)))
        if len(out) >= 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)
            out = []
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)


def _apply(audit: str, run: Iterator[tuple]) -> Iterator[tuple[str, str, str]]:
    """Edit, role and text of each row that a conversation has after its repair."""
    state = START
    for letter in audit:
        _, _, role, text = (None, None, None, "") if letter == INSERT else next(run)
        if letter == DELETE:
            continue
        if letter == KEEP:
            state = _after(state, role[:1])
        else:
            state = turn_due(state)
            role = ROLES[state]
        yield letter, role, text


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of each repaired conversation; its edits come as a first row before its own."""
    names = ["conv_id", "place", "edit", "role", "text"]
    out: list[tuple] = []
    size = 0
    for key, run in _runs(batches):
        for place, row in enumerate(_apply(next(run)[2], run)):
            out.append((key, place, *row))
            size += len(row[2])
            if len(out) >= 1000 or size > 1 << 20:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)
                out, size = [], 0
    if out:
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*out, strict=True)], names)


def _digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for each conversation, over ``role:text`` of its rows, joined by line breaks."""
    keys, found = [], []
    for key, run in _runs(batches):
        total = hashlib.sha256()
        for _, place, _, role, text in run:
            total.update(f"{chr(10) if place else ''}{role}:{text}".encode())
        keys.append(key)
        found.append(total.hexdigest())
    if keys:
        yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(found)], ["conv_id", "digest"])


@dataclass
class Repair:
    """``plans``: faults, cost and edits of each conversation; ``rows``: the repaired conversations."""

    plans: DataFrame
    rows: DataFrame

    def digests(self) -> DataFrame:
        """``conv_id`` and the ``digest`` of each repaired conversation that has rows left.

        Reads the rows as they leave the repair, ordered within each task, so they are not moved again.
        """
        return self.rows.mapInArrow(_digests, f"conv_id {self.rows.schema['conv_id'].dataType.simpleString()}, digest string")


def repair(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> Repair:
    """Find the faults of every conversation, and the cheapest edits that make it sound.

    ``plans`` has the missing turn numbers (``gaps``), the rows whose first fault is ``blank``, ``duplicate``
    or ``truncated`` (no full stop, question or exclamation mark at the end), neighbouring rows whose roles
    don't follow each other (``illegal``), and ``cost`` and ``audit`` of the edits.
    """
    empty = lambda c: F.coalesce(F.col(c), F.lit(""))
    rows = turns.select(F.col(conv_col).alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), empty(role_col).alias("role"), empty(text_col).alias("text"))
    keys = ["conv_id", "turn", "role", "text"]
    ranged = rows.repartitionByRange(*keys).sortWithinPartitions(*keys).withColumn("at", F.monotonically_increasing_id())
    end = F.expr(f"right(trim(TRAILING {WHITE} FROM text), 1)")
    ordered = stored(ranged.withColumns({"digest": F.md5(F.concat(F.length("role"), F.lit(":"), "role", "text")), "blank": end == "",
                                         "cut_off": ~end.isin(".", "!", "?")}), "turns")
    kind = ordered.schema["conv_id"].dataType.simpleString()
    narrow = ordered.select("conv_id", "at", "turn", F.left("role", F.lit(1)).alias("initial"), "digest", "blank", "cut_off")
    plans = stored(narrow.repartition("conv_id").sortWithinPartitions("conv_id", "at").mapInArrow(
        _plans, f"conv_id {kind}, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"), "edits")
    first = plans.select("conv_id", F.lit(-1).cast("long").alias("at"), F.col("audit").alias("role"), F.lit("").alias("text"))
    led = ordered.select("conv_id", "at", "role", "text").unionByName(first).repartition("conv_id").sortWithinPartitions("conv_id", "at")
    return Repair(plans, led.mapInArrow(_repaired, f"conv_id {kind}, place long, edit string, role string, text string"))
