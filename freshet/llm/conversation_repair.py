"""Repair conversations whose turns are missing, repeated, cut off or out of order.

A well-formed conversation is an optional system turn followed by user and assistant turns
in alternation, ending with the assistant; no turns at all are fine too. Each broken
conversation gets the cheapest list of edits that makes it well-formed:

* ``K`` keep a turn, free;
* ``R`` give it the role user or assistant, 3;
* ``D`` delete it, 4; blank and repeated turns must be deleted;
* ``I`` insert an empty user or assistant turn, 3.

A truncated turn that is not deleted costs 3 more. Of equally cheap lists the first in
ASCII order wins.

The search is iterative-deepening A*: a depth-first search tries the edits in ASCII order
within a cost bound, and the bound grows to the least cost that was out of reach. What is
known to fail is remembered per turn and state, so no dead end is explored twice. The first
list that fits is the answer.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from freshet.llm.common import WHITESPACE, map_arrow

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 3, 4, 3, 3
ROLE_OF = {"u": "user", "a": "assistant"}
#: What may follow the last role initial; the second entry is what insertions and new roles take.
FOLLOWERS = {"": ("su", "u"), "s": ("u", "u"), "u": ("a", "a"), "a": ("u", "u")}
COMPLETE = ("", "a")
#: Longer conversations are first searched from later turns on, this many turns apart.
STRETCH = 24


class EditSearch:
    """The cheapest edits for turns given by their role initials and faults."""

    def __init__(self, initials: list[str], faults: list[str | None]):
        self.initials, self.faults, self.end = initials, faults, len(initials)
        #: Per turn, what it and all later turns cost at least.
        self.least = [0] * (self.end + 1)
        #: Per (turn, last initial), a cost below which the search is known to fail.
        self.failed: dict[tuple[int, str], int] = {}
        self.solved: set[tuple[int, str]] = set()

    def bound(self, turn: int, last: str) -> int:
        return self.failed.get((turn, last), self.least[turn])

    def edits(self, turn: int, last: str) -> Iterator[tuple[str, int, int, str]]:
        """Possible edits in ASCII order: letter, cost, next turn, last initial after it."""
        allowed, given = FOLLOWERS[last]
        if turn < self.end:
            yield "D", DELETE, turn + 1, last
        yield "I", INSERT, turn, given
        if turn < self.end and self.faults[turn] not in ("blank", "duplicate"):
            extra = TRUNCATED if self.faults[turn] else 0
            initial = self.initials[turn]
            if initial and initial in allowed:
                yield "K", KEEP + extra, turn + 1, initial
            yield "R", REROLE + extra, turn + 1, given

    def dive(self, turn: int, last: str, budget: int, whole: bool) -> str | None:
        """The first edits in ASCII order that cost at most ``budget``, or None.

        Unless ``whole``, edits may stop where a solved state is reached.
        """
        path, stack, entered = [], [], (turn, last, budget)
        while True:
            if entered:
                turn, last, _ = entered
                if turn == self.end and last in COMPLETE or not whole and (turn, last) in self.solved:
                    return "".join(path)
                stack.append((*entered, self.edits(turn, last)))
            turn, last, left, options = stack[-1]
            entered = None
            for letter, cost, following, initial in options:
                if cost + self.bound(following, initial) <= left:
                    path.append(letter)
                    entered = following, initial, left - cost
                    break
            else:
                stack.pop()
                self.failed[turn, last] = min(cost + self.bound(t, i) for _, cost, t, i in self.edits(turn, last))
                if not stack:
                    return None
                path.pop()

    def deepen(self, turn: int, last: str, whole: bool = False) -> tuple[int, str]:
        """Cost and edits from one state on."""
        while True:
            budget = self.bound(turn, last)
            path = self.dive(turn, last, budget, whole)
            if path is not None:
                self.failed[turn, last] = budget
                self.solved.add((turn, last))
                return budget, path

    def run(self) -> tuple[int, str]:
        later, known = self.end, 0
        for turn in [*range(self.end - STRETCH, 0, -STRETCH), 0]:
            must = [DELETE if f in ("blank", "duplicate") else TRUNCATED if f else 0 for f in self.faults[turn:later]]
            self.least[turn:later] = list(accumulate(reversed(must), initial=known))[:0:-1]
            if turn:
                later, known = turn, min(self.deepen(turn, last)[0] for last in FOLLOWERS)
        return self.deepen(0, "", whole=True)


def find_faults(turns: list[tuple[str, str]]) -> list[str | None]:
    """The first fault of each (role, text): blank, duplicate, truncated or None."""
    seen, faults = set(), []
    for turn in turns:
        text = turn[1].rstrip(WHITESPACE)
        faults.append("blank" if not text else "duplicate" if turn in seen
                      else None if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return faults


def apply_edits(turns: list[tuple[str, str]], edits: str) -> list[dict]:
    """The turns after the edits."""
    repaired, last, rest = [], "", iter(turns)
    for letter in edits:
        role, text = (None, "") if letter == "I" else next(rest)
        if letter != "D":
            role = role if letter == "K" else ROLE_OF[FOLLOWERS[last][1]]
            repaired.append({"role": role, "text": text})
            last = role[0]
    return repaired


def repair(turns: list[dict]) -> dict:
    """Report and repaired turns of one conversation, given in order."""
    rows = [(t["role"] or " ", " " if t["text"] is None else t["text"]) for t in turns]
    numbers = {t["turn"] for t in turns} - {None}
    faults, initials = find_faults(rows), [role[0] for role, _ in rows]
    cost, edits = EditSearch(initials, faults).run()
    return {"gaps": max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
            **{fault: faults.count(fault) for fault in ("blank", "duplicate", "truncated")},
            "illegal": sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
            "cost": cost, "audit": edits, "turns": apply_edits(rows, edits)}


_REPORT = ["gaps", "blank", "duplicate", "truncated", "illegal", "cost"]
_TURNS = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per conversation of ``turns`` (``conv_id, turn, role, text``; other columns are ignored).

    ``gaps`` counts missing turn numbers; ``blank``, ``duplicate`` and ``truncated`` count
    turns by their first fault, ``illegal`` neighbouring roles that may not follow each
    other. ``cost`` and ``audit`` (one letter per edit) describe the repair, ``turns`` is
    its result. Turns are taken by number, nulls first, then by role and text. Null roles,
    null texts and empty roles count as one space. An empty table gives an empty one.
    """
    row = F.struct("turn", F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text"))
    listed = turns.groupBy("conv_id").agg(F.sort_array(F.collect_list(row)).alias("turns"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                done = [repair(t.as_py()) for t in batch.column("turns")]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("conv_id"), *[pa.array([d[c] for d in done], pa.int64()) for c in _REPORT],
                     pa.array([d["audit"] for d in done], pa.string()), pa.array([d["turns"] for d in done], _TURNS)],
                    ["conv_id", *_REPORT, "audit", "turns"])

    kind = turns.schema["conv_id"].dataType.simpleString()
    return map_arrow(listed, run, f"conv_id {kind}, {', '.join(f'{c} long' for c in _REPORT)}, audit string, "
                                  "turns array<struct<role: string, text: string>>")
