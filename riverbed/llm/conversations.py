"""Repair of chats whose turns are missing, repeated, cut off or under the wrong role.

A good chat may start with a system message; then user and assistant take turns,
and the assistant has the last word. The cheapest edits that give such a chat are
found by dynamic programming over the messages in order, with one state for each
role that may have spoken last. The edits that lead to a state are its audit.

Audits share their beginnings: each is a linked list of steps from the last edit
back. Among equally cheap audits the first in ASCII order wins. To compare two,
their first difference is searched over hashes of their beginnings, along links to
the steps 1, 2, 4, ... before; the beginnings that should be equal are then walked
back to their common step, so that equal hashes of different audits do no harm.

Messages stream through a task in order. What all states' audits have in common is
settled and leaves the task, so that it holds only the texts still undecided.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What a message that was cut off costs if it stays.
TRUNCATED_COST = 1
WHITE_SPACE = " \t\n\x0b\x0c\r"
PRIME, BASE = (1 << 61) - 1, 1_000_003
#: Messages after which settled edits leave the task.
SETTLE = 256

EDITS = "conv_id long, step long, edit string, fault string, turn long, old_role string, role string, text string"
AUDITS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None


class Edit(NamedTuple):
    #: None for an inserted message.
    message: Message | None
    edit: str
    role: str


class Step:
    """The last edit of an audit, linked with the steps before it."""

    __slots__ = ("before", "depth", "edit", "hashed", "message", "role", "up")

    def __init__(self, before: Step | None = None, edit: str = "", message: Message | None = None, role: str = "") -> None:
        self.before, self.edit, self.message, self.role = before, edit, message, role
        self.depth = before.depth + 1 if before else 0
        self.hashed = (before.hashed * BASE + ord(edit)) % PRIME if before else 0
        self.link()

    def link(self) -> None:
        """Finds the steps 1, 2, 4, ... before this one."""
        self.up = [self.before] if self.before else []
        while self.up and len(self.up[-1].up) >= len(self.up):
            self.up.append(self.up[-1].up[len(self.up) - 1])

    def at(self, depth: int) -> Step:
        step = self
        while step.depth > depth:
            step = step.up[(step.depth - depth).bit_length() - 1]
        return step


def precedes(a: Step, b: Step) -> bool:
    """Whether audit ``a`` comes before audit ``b`` in ASCII order."""
    x, y = a.at(b.depth), b.at(a.depth)
    if x.hashed != y.hashed:
        for k in range(len(x.up) - 1, -1, -1):
            if k < len(x.up) and x.up[k].hashed != y.up[k].hashed:
                x, y = x.up[k], y.up[k]
    first = None
    while x is not y:
        if x.edit != y.edit:
            first = x.edit < y.edit
        x, y = x.before, y.before
    return a.depth < b.depth if first is None else first


def common(a: Step, b: Step) -> Step:
    """The last step that two audits share."""
    a, b = a.at(b.depth), b.at(a.depth)
    while a is not b:
        k = max((k for k in range(len(a.up)) if a.up[k] is not b.up[k]), default=0)
        a, b = a.up[k], b.up[k]
    return a


class Repair:
    """The cheapest audit for each role initial that may have spoken last ("" for none)."""

    def __init__(self) -> None:
        self.settled = Step()
        self.states: dict[str, tuple[int, Step]] = {"": (0, self.settled)}
        self.seen: set[bytes] = set()

    @staticmethod
    def offer(states: dict, state: str, cost: int, before: Step, edit: str, message: Message | None, role: str) -> None:
        held = states.get(state)
        if held and held[0] < cost:
            return
        step = Step(before, edit, message, role)
        if not held or cost < held[0] or precedes(step, held[1]):
            states[state] = cost, step

    def insert(self) -> None:
        """Lets empty messages come in at this place."""
        for state in ("", "s", "a"):
            if state in self.states:
                cost, before = self.states[state]
                self.offer(self.states, "u", cost + COST[INSERT], before, INSERT, None, "user")
        cost, before = self.states["u"]
        self.offer(self.states, "a", cost + COST[INSERT], before, INSERT, None, "assistant")

    def read(self, turn: int | None, role: str | None, text: str | None) -> None:
        role, text = role or "", text or ""
        said = text.rstrip(WHITE_SPACE)
        key = hashlib.blake2b(f"{len(role)}:{role}{text}".encode(), digest_size=16).digest()
        fault = BLANK if not said else DUPLICATE if key in self.seen else None if said[-1] in ".!?" else TRUNCATED
        self.seen.add(key)
        message = Message(turn, role, text, fault)
        self.insert()
        states: dict[str, tuple[int, Step]] = {}
        for state, (cost, before) in self.states.items():
            self.offer(states, state, cost + COST[DELETE], before, DELETE, message, role)
            if fault in (BLANK, DUPLICATE):
                continue
            cost += TRUNCATED_COST * (fault == TRUNCATED)
            if state + (role[:1] or "?") in ("s", "u", "su", "au", "ua"):
                self.offer(states, role[0], cost, before, KEEP, message, role)
            other = "assistant" if state == "u" else "user"
            self.offer(states, other[0], cost + COST[REROLE], before, REROLE, message, other)
        # After an answer all can follow that may follow nothing or a system message, but for that message itself.
        answered = states["a"][0]
        if states.get("", (0,))[0] > answered + COST[DELETE]:
            del states[""]
        if states.get("s", (0,))[0] > answered:
            del states["s"]
        self.states = states

    def settle(self) -> list[Edit]:
        """The edits that all audits now agree on; they are forgotten here."""
        tips = [step for _, step in self.states.values()]
        shared = tips[0]
        for tip in tips[1:]:
            shared = common(shared, tip)
        found = self.edits(shared)
        later = {step.depth: [] for tip in tips for step in self.back(tip, shared)}
        for tip in tips:
            for step in self.back(tip, shared):
                later[step.depth].append(step)
        self.settled, shared.before, shared.message = shared, None, None
        for step in [shared, *(step for depth in sorted(later) for step in later[depth])]:
            step.link()
        return found

    @staticmethod
    def back(step: Step, until: Step) -> Iterator[Step]:
        while step is not until:
            yield step
            step = step.before

    def edits(self, step: Step) -> list[Edit]:
        return [Edit(s.message, s.edit, s.role) for s in self.back(step, self.settled)][::-1]

    def end(self) -> list[Edit]:
        """The remaining edits of the best audit."""
        self.insert()
        cost, best = self.states["a"]
        if "" in self.states:
            other, step = self.states[""]
            if other < cost or other == cost and precedes(step, best):
                best = step
        return self.edits(best)


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows(steps: list[Edit]) -> pa.RecordBatch:
        nonlocal number
        own = [s.message or Message(None, None, "", None) for s in steps]
        first, number = number, number + len(steps)
        return pa.record_batch(
            {
                "conv_id": pa.array([conversation] * len(steps), pa.int64()),
                "step": pa.array(range(first, number), pa.int64()),
                "edit": pa.array([s.edit for s in steps], pa.string()),
                "fault": pa.array([m.fault for m in own], pa.string()),
                "turn": pa.array([m.turn for m in own], pa.int64()),
                "old_role": pa.array([m.role for m in own], pa.string()),
                "role": pa.array([s.role for s in steps], pa.string()),
                "text": pa.array([m.text for m in own], pa.string()),
            }
        )

    conversation, repair, number, waiting = None, None, 0, 0
    for batch in batches:
        for conv_id, turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "turn", "role", "text"))):
            if repair is None or conv_id != conversation:
                if repair:
                    yield rows(repair.end())
                conversation, repair, number, waiting = conv_id, Repair(), 0, 0
            repair.read(turn, role, text)
            waiting += 1
            if waiting == SETTLE:
                yield rows(repair.settle())
                waiting = 0
    if repair:
        yield rows(repair.end())


def repaired(messages: DataFrame) -> DataFrame:
    """All edits of ``messages`` (conv_id, turn, role, text), in order within each conversation.

    One row each: the edit (K keeps the message, R changes its role, D deletes it, I inserts an
    empty one), the fault found (blank, duplicate, truncated), the message's turn and old role,
    its role and text now. Rows that are not deleted are the repaired conversation.

    Messages go by turn, those without one first, equal turns by role and text. A null role
    counts as an empty one, which no chat may have; a null text is blank. Rows with no
    conv_id are one conversation. Other columns are ignored.
    """
    own = messages.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"), "role", "text")
    return own.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text").mapInArrow(_repaired, EDITS)


def _audits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = {"long": pa.int64(), "string": pa.string()}
    schema = pa.schema([(name, kinds[kind]) for name, kind in map(str.split, AUDITS.split(", "))])
    found: list[tuple] = []
    started = False

    def row() -> tuple:
        gaps = turns[1] - turns[0] + 1 - distinct if turns else 0
        return conversation, gaps, *faults.values(), illegal, cost, audit.decode(), digest.hexdigest()

    for batch in batches:
        columns = (batch.column(c).to_pylist() for c in ("conv_id", "edit", "fault", "turn", "old_role", "role", "text"))
        for conv_id, edit, fault, turn, old_role, role, text in zip(*columns):
            if not started or conv_id != conversation:
                if started:
                    found.append(row())
                started, conversation, audit, digest = True, conv_id, bytearray(), hashlib.sha256()
                turns, distinct, illegal, cost, last, empty = None, 0, 0, 0, None, True
                faults = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
            audit += edit.encode()
            cost += COST[edit]
            if edit != INSERT:
                illegal += last is not None and last + old_role[:1] not in ("su", "ua", "au")
                last = old_role[:1]
                if turn is not None:
                    distinct += not turns or turn != turns[1]
                    turns = (turns[0] if turns else turn, turn)
                if fault:
                    faults[fault] += 1
            if edit != DELETE:
                cost += TRUNCATED_COST * (fault == TRUNCATED)
                digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
                empty = False
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, x)) for x in found], schema)
        found = []
    if started:
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row()))], schema)


def audits(messages: DataFrame) -> DataFrame:
    """One row for each conversation in ``messages``: what was wrong, the cheapest edits and the repaired chat's hash.

    ``gaps`` counts turns missing between the first and the last, ``illegal`` neighbours whose roles
    may not follow each other, ``cost`` the edits' costs and one for each truncated message that stays.
    The hash is that of the lines ``role:text``. For other columns and odd rows see :func:`repaired`.
    """
    return repaired(messages).mapInArrow(_audits, AUDITS)
