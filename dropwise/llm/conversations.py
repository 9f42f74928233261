"""Repair of conversations whose turns were lost, repeated, emptied or given to the wrong speaker.

A sound conversation may open with a system turn, then user and assistant take
turns, the assistant last; it may also be empty. The cheapest edits that lead
there are found by a generalised LR parse over the initials of the roles.
"""

from __future__ import annotations

import hashlib
import os
from collections import deque
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dropwise.llm.store import BATCH_ROWS, keep
from dropwise.session import conf

REROLE, DELETE, INSERT, TRUNCATED = 3, 4, 3, 3
SPACE = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
LEGAL = {"su", "ua", "au"}

# The grammar's states: Conversation = [system] [Exchanges], Exchanges = [Exchanges] user assistant.
START, SYSTEM, EXCHANGES, SYSTEM_EXCHANGES, USER = range(5)
SHIFT = {(START, "s"): SYSTEM, **{(state, "u"): USER for state in (START, SYSTEM, EXCHANGES, SYSTEM_EXCHANGES)}}
REDUCED = {START: EXCHANGES, EXCHANGES: EXCHANGES, SYSTEM: SYSTEM_EXCHANGES, SYSTEM_EXCHANGES: SYSTEM_EXCHANGES}
SOUND = {START, EXCHANGES, SYSTEM_EXCHANGES}
# What a stack can need at most to go on like any other: an assistant inserted and a system turn deleted.
CATCH_UP = INSERT + DELETE

_REPAIRED = "at long, turn long, role string, text string, fault string, edit string, cost long, illegal boolean"


class Stack(NamedTuple):
    """A parse stack with the cheapest edits that lead to it.

    ``top`` is a state and the node below it. Stacks share the nodes below their
    tops, so that together they form a graph.
    """

    cost: int
    edits: str
    top: tuple

    def take(self, initial: str, edit: str, cost: int) -> Stack | None:
        """The stack behind one more turn, or None where the grammar allows no such turn."""
        cost, edits, (state, below) = self.cost + cost, self.edits + edit, self.top
        if state == USER and initial == "a":
            return Stack(cost, edits, (REDUCED[below[0]], below[1]))
        return Stack(cost, edits, (SHIFT[state, initial], self.top)) if (state, initial) in SHIFT else None

    @property
    def wanted(self) -> str:
        """The initial of the role that can follow here, besides a system turn at the start."""
        return "a" if self.top[0] == USER else "u"


def _merged(stacks: Iterator[Stack | None]) -> dict[int, Stack]:
    """One stack for each top, the cheapest and of these the one with the least edits as text.

    Insertions follow, of one turn and of two. All stacks have read the same
    turns, so edits of equal cost differ before one of them ends, and what comes
    later cannot turn their order around.
    """
    tops: dict[int, Stack] = {}

    def add(stack: Stack | None) -> None:
        if stack and (stack.top[0] not in tops or stack[:2] < tops[stack.top[0]][:2]):
            tops[stack.top[0]] = stack

    for stack in stacks:
        add(stack)
    for _ in range(2):
        for stack in list(tops.values()):
            add(stack.take(stack.wanted, "I", INSERT))
    limit = min(s.cost for s in tops.values()) + CATCH_UP
    return {state: s for state, s in tops.items() if s.cost <= limit}


def _edited(stacks: dict[int, Stack], role: str, fault: str | None) -> dict[int, Stack]:
    """All stacks behind one more turn that is kept, given another role or deleted."""
    late = TRUNCATED if fault == "truncated" else 0

    def edits() -> Iterator[Stack | None]:
        for stack in stacks.values():
            yield stack._replace(cost=stack.cost + DELETE, edits=stack.edits + "D")
            if fault not in ("blank", "duplicate"):
                yield stack.take(role[:1], "K", late)
                yield stack.take(stack.wanted, "R", REROLE + late)

    return _merged(edits())


class _Conversation:
    """Reads one conversation's turns in order and gives out repaired ones as soon as all stacks agree on them."""

    def __init__(self, key: object) -> None:
        self.key, self.at, self.last, self.role_before = key, 0, "", None
        self.stacks = _merged(iter([Stack(0, "", (START, None))]))
        self.waiting: deque[tuple] = deque()
        self.look_at = 64

    def read(self, turn: int | None, role: str, text: str, repeated: bool) -> Iterator[tuple]:
        said = text.strip(SPACE)
        fault = "blank" if not said else "duplicate" if repeated else "truncated" if said[-1] not in ".!?" else None
        illegal = self.role_before is not None and self.role_before + role[:1] not in LEGAL
        self.role_before = role[:1]
        self.stacks = _edited(self.stacks, role, fault)
        self.waiting.append((turn, role, text, fault, illegal))
        if len(self.waiting) >= self.look_at:
            yield from self._settle(os.path.commonprefix([s.edits for s in self.stacks.values()]))
            self.look_at = 64 + 2 * len(self.waiting)

    def end(self) -> Iterator[tuple]:
        best = min(s[:2] for state, s in self.stacks.items() if state in SOUND)
        yield from self._settle(best[1])

    def _settle(self, edits: str) -> Iterator[tuple]:
        for edit in edits:
            turn, role, text, fault, illegal = (None, "", "", None, False) if edit == "I" else self.waiting.popleft()
            cost = {"I": INSERT, "D": DELETE, "R": REROLE, "K": 0}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
            if edit in "IR":
                role = ROLES["a" if self.last == "u" else "u"]
            if edit != "D":
                self.last = role[:1]
            yield self.key, self.at, turn, role, text, fault, edit, cost, illegal
            self.at += 1
        self.stacks = {state: s._replace(edits=s.edits[len(edits) :]) for state, s in self.stacks.items()}


def _batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == 1000:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)
            some = []
    if some:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*some), schema)], schema=schema)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*[c.to_pylist() for c in batch.columns])


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([
        ("conv_id", pa.string()), ("at", pa.int64()), ("turn", pa.int64()), ("role", pa.string()), ("text", pa.string()), ("fault", pa.string()),
        ("edit", pa.string()), ("cost", pa.int64()), ("illegal", pa.bool_())])

    def repaired() -> Iterator[tuple]:
        now = None
        for key, turn, role, text, repeated in _rows(batches):
            if now is None or now.key != key:
                if now:
                    yield from now.end()
                now = _Conversation(key)
            yield from now.read(turn, role, text, repeated)
        if now:
            yield from now.end()

    yield from _batches(repaired(), schema)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text"
) -> DataFrame:
    """The cheapest edits that make every conversation sound, one row per edit in order (``at``).

    A turn is blank, or a duplicate of an earlier one with its role and text, or
    truncated if it ends without ``.``, ``!`` or ``?``; the first that holds is its ``fault``. Turns are
    kept (K), get the role user or assistant (R), or are deleted (D), as blank
    ones and duplicates always are; empty turns are inserted (I) where one is
    missing. Of equally cheap repairs, that whose letters sort first is taken.
    ``role`` and ``text`` are those after the repair (of deleted turns, those
    before), ``cost`` is the edit's own, and ``illegal`` tells whether the role could not follow the one before it.

    Turns are read by number, without one first, equal numbers by role and text.
    Null roles and texts count as a blank; rows without a conversation id form
    one conversation. ``conv_id`` is returned as text; other columns are ignored. A task
    reads a conversation as a stream, so its length is not bound by memory.
    """
    value = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(" "))
    rows = turns.select(
        F.col(id_col).cast("string").alias("conv_id"), F.col(turn_col).cast("long").alias("turn"), value(role_col).alias("role"), value(text_col).alias("text"))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    with conf(turns.sparkSession, BATCH_ROWS, "1000"):  # each row may hold a long text
        return keep(
            rows.repartition("conv_id").withColumn("repeated", again).sortWithinPartitions("conv_id", "turn", "role", "text", "repeated")
            .mapInArrow(_repair, f"conv_id string, {_REPAIRED}"),
            "repaired-turns")


def _summaries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.string()), ("audit", pa.string()), ("repaired_sha256", pa.string())])

    def digests() -> Iterator[tuple]:
        key, audit, text = None, None, None
        for row_key, role, said, edit in _rows(batches):
            if audit is None or row_key != key:
                if audit is not None:
                    yield key, "".join(audit), text.hexdigest()
                key, audit, text, parted = row_key, [], hashlib.sha256(), ""
            audit.append(edit)
            if edit != "D":
                text.update(f"{parted}{role}:{said}".encode())
                parted = "\n"
        if audit is not None:
            yield key, "".join(audit), text.hexdigest()

    yield from _batches(digests(), schema)


def summarise_repairs(repaired: DataFrame) -> DataFrame:
    """One row per repaired conversation: its faults, the cost and letters of its edits, and a checksum of its new text.

    ``gaps`` counts the turn numbers missing between the first and the last, and
    ``illegal`` the roles that could not follow the one before. The checksum is
    that of ``role:text`` of all turns, parted by line feeds.
    """
    fault = lambda name: F.count_if(F.col("fault") == name).alias(name)
    gaps = F.coalesce(F.max("turn") - F.min("turn") + 1 - F.countDistinct("turn"), F.lit(0))
    counts = repaired.groupBy("conv_id").agg(
        gaps.alias("gaps"), fault("blank"), fault("duplicate"), fault("truncated"), F.count_if("illegal").alias("illegal"), F.sum("cost").alias("cost"))
    with conf(repaired.sparkSession, BATCH_ROWS, "1000"):
        digests = keep(
            repaired.repartition("conv_id").sortWithinPartitions("conv_id", "at").select("conv_id", "role", "text", "edit")
            .mapInArrow(_summaries, "conv_id string, audit string, repaired_sha256 string"),
            "repair-digests")
    return counts.join(digests, counts["conv_id"].eqNullSafe(digests["conv_id"])).drop(digests["conv_id"])
