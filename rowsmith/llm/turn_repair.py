"""Cheapest repair of conversations whose turns are missing, repeated, empty, cut off or under the wrong role.

A sound conversation is an optional system turn, then one or more pairs of a user and an assistant turn, or nothing
at all. Four edits lead there, written by their initials:

* K keeps a turn, at no cost.
* R gives a turn the role that is due, user or assistant, for 2.
* D deletes a turn, for 3. Blank and repeated turns have to go.
* I inserts an empty turn of the role that is due, for 2.

A turn that stays although it is cut off adds 1. Of equally cheap repairs, that with the first audit (the initials in
order) in ASCII order is taken.

Turns are shuffled by conversation and sorted, and each task reads them as a stream. What it carries from one Arrow
batch to the next does not grow with a conversation: for each of four states (nothing yet, after a system, user or
assistant turn) the cost of the best repair so far and the running digest of its text. How each state was reached is
four bytes a turn; beyond a bound these go to a file of the task's own, which is gone when the conversation ends.
A lost executor costs no more than the repetition of its tasks.
"""

from __future__ import annotations

import hashlib
import tempfile
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# The role that is due in each state, and the state after it.
DUE = {NOTHING: ("user", USER), SYSTEM: ("user", USER), USER: ("assistant", ASSISTANT), ASSISTANT: ("user", USER)}
COMPLETE = (NOTHING, ASSISTANT)
RIGHT_PAIRS = ("su", "ua", "au")

RETYPE_COST, DELETE_COST, INSERT_COST, CUT_OFF_COST = 2, 3, 2, 1
# More inserted turns in a row than two lead back to a state passed before.
MOST_INSERTS = 2

SOUND, BLANK, REPEATED, CUT_OFF = range(4)
SPACE = r"\x20\x09-\x0D"

# Bytes of steps that a task holds for one conversation before it writes them to a file.
STEP_BYTES = 1 << 20

REPAIRS = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class Best(NamedTuple):
    """The best repairs so far that end in each state (None: there is none).

    ``places`` orders their audits. None of these begins another, as each ends with an edit of the latest turn, so
    their order stays the same whatever follows.
    """

    costs: tuple[int | None, ...]
    places: tuple[int, ...]


class Step(NamedTuple):
    """How a state is reached with the next turn: from which one, with how many inserted turns, by which edit."""

    before: int
    inserts: int
    edit: str


START = Best((0, None, None, None), (0, 0, 0, 0))


def _kept(state: int, initial: str) -> int | None:
    """The state after a turn that keeps its role; None if the role is not due."""
    if initial == "s":
        return SYSTEM if state == NOTHING else None
    role, after = DUE[state]
    return after if role[0] == initial else None


@lru_cache(maxsize=1 << 16)
def next_best(best: Best, initial: str, fault: int) -> tuple[int, Best, tuple[Step | None, ...]]:
    """What the next turn makes of ``best``: a cost common to all states, the rest, and the step to each state."""
    found: dict[int, tuple] = {}
    for before, cost in enumerate(best.costs):
        state = before
        for inserts in range(MOST_INSERTS + 1 if cost is not None else 0):
            options = [("D", state, DELETE_COST)]
            if fault not in (BLANK, REPEATED):
                extra = CUT_OFF_COST if fault == CUT_OFF else 0
                options += [("K", _kept(state, initial), extra), ("R", DUE[state][1], RETYPE_COST + extra)]
            for edit, after, more in options:
                option = (cost + inserts * INSERT_COST + more, best.places[before], "I" * inserts + edit, before, inserts)
                if after is not None and (after not in found or option < found[after]):
                    found[after] = option
            state = DUE[state][1]
    least = min(option[0] for option in found.values())
    order = sorted(found, key=lambda state: found[state][1:3])
    new = Best(tuple(found[s][0] - least if s in found else None for s in range(4)),
               tuple(order.index(s) if s in found else 0 for s in range(4)))
    return least, new, tuple(Step(found[s][3], found[s][4], found[s][2][-1]) if s in found else None for s in range(4))


def _added(state: int, inserts: int) -> tuple[list[str], int]:
    """The lines of turns inserted in ``state``, and the state after them."""
    lines = []
    for _ in range(inserts):
        role, state = DUE[state]
        lines.append(f"{role}:")
    return lines, state


class _Text:
    """Digest of the lines of one repair. Repairs that begin alike share it until they differ."""

    def __init__(self, digest=None, empty: bool = True) -> None:
        self.digest, self.empty = digest or hashlib.sha256(), empty

    def with_lines(self, lines: list[str]) -> _Text:
        if not lines:
            return self
        digest = self.digest.copy()
        digest.update(("" if self.empty else "\n").encode() + "\n".join(lines).encode("utf-8", "surrogatepass"))
        return _Text(digest, False)


class _Steps:
    """The steps of one conversation, a byte for each turn and state."""

    def __init__(self) -> None:
        self.held, self.file, self.written = bytearray(), None, 0

    def add(self, steps: tuple[Step | None, ...]) -> None:
        self.held += bytes(0 if s is None else s.before | s.inserts << 2 | "DKR".index(s.edit) << 4 for s in steps)
        if len(self.held) >= STEP_BYTES:
            self.file = self.file or tempfile.TemporaryFile()
            self.file.write(self.held)
            self.written += len(self.held)
            self.held = bytearray()

    def _blocks_from_end(self) -> Iterator[bytes]:
        yield bytes(self.held)
        end = self.written
        while end:
            begin = max(0, end - STEP_BYTES)
            self.file.seek(begin)
            yield self.file.read(end - begin)
            end = begin

    def audit(self, state: int) -> str:
        """The edits that lead to ``state``."""
        edits = []
        for block in self._blocks_from_end():
            part = bytearray()
            for at in range(len(block) - 4, -1, -4):
                step = block[at + state]
                part += b"DKR"[step >> 4 : (step >> 4) + 1] + b"I" * (step >> 2 & 3)
                state = step & 3
            edits.append(part[::-1].decode())
        if self.file:
            self.file.close()
        return "".join(reversed(edits))


class _Conversation:
    """What is known of a conversation after the turns read so far."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id = conv_id
        self.faults = [0, 0, 0, 0]
        self.illegal = self.cost = self.turns = 0
        self.first_turn = self.last_turn = self.last_initial = None
        self.best, self.steps = START, _Steps()
        self.texts: list[_Text | None] = [_Text(), None, None, None]

    def read(self, turn: int | None, role: str, text: str, fault: int) -> None:
        initial = role[:1]
        self.faults[fault] += 1
        if turn is not None and turn != self.last_turn:
            self.first_turn, self.last_turn, self.turns = turn if self.first_turn is None else self.first_turn, turn, self.turns + 1
        if self.last_initial is not None:
            self.illegal += self.last_initial + initial not in RIGHT_PAIRS
        self.last_initial = initial

        cost, self.best, steps = next_best(self.best, initial if initial in ("s", "u", "a") else "", fault)
        self.cost += cost
        self.steps.add(steps)
        texts: list[_Text | None] = []
        for step in steps:
            if step is None:
                texts.append(None)
                continue
            lines, state = _added(step.before, step.inserts)
            if step.edit != "D":
                lines.append(f"{role if step.edit == 'K' else DUE[state][0]}:{text}")
            texts.append(self.texts[step.before].with_lines(lines))
        self.texts = texts

    def result(self) -> tuple:
        ends = []
        for state, cost in enumerate(self.best.costs):
            for inserts in range(MOST_INSERTS + 1 if cost is not None else 0):
                lines, end = _added(state, inserts)
                if end in COMPLETE:
                    ends.append((cost + inserts * INSERT_COST, self.best.places[state], inserts, state, lines))
        cost, _, inserts, state, lines = min(ends)
        gaps = self.last_turn - self.first_turn + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.faults[BLANK], self.faults[REPEATED], self.faults[CUT_OFF], self.illegal,
                self.cost + cost, self.steps.audit(state) + "I" * inserts, self.texts[state].with_lines(lines).digest.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = REPAIRS.replace(" long", "").replace(" string", "").split(", ")
    out = lambda found: pa.RecordBatch.from_pylist([dict(zip(names, row)) for row in found], pa.schema(
        [(name, pa.string() if name in ("audit", "repaired_sha256") else pa.int64()) for name in names]))
    now, done = None, []
    for batch in batches:
        for conv_id, *turn, is_turn in zip(*(column.to_pylist() for column in batch.columns)):
            if now is None or now.conv_id != conv_id:
                if now is not None:
                    done.append(now.result())
                now = _Conversation(conv_id)
            if is_turn:
                now.read(*turn)
        if done:
            yield out(done)
            done = []
    if now is not None:
        yield out([now.result()])


def _turns(rows: DataFrame) -> DataFrame:
    return rows.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                       F.coalesce(F.col("role").cast("string"), F.lit("")).alias("role"),
                       F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _order() -> list[Column]:
    """The order of a conversation's turns; those of the same number go by role and digest of the text."""
    return [F.asc_nulls_first("turn"), F.asc("role"), F.asc(F.sha2("text", 256))]


def repair_conversations(rows: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each conv_id of ``rows`` (conv_id, turn, role, text, other columns), with its faults and cheapest repair.

    * gaps: turn numbers missing between the first and the last; turns without a number come first and don't count.
    * blank, duplicate, truncated: turns by their first fault. They are blank without a character other than white
      space, duplicate if an earlier turn has the same role and text, and truncated if the last such character is
      none of ``.!?``.
    * illegal: neighbouring turns other than system-user, user-assistant and assistant-user, by initials.
    * cost, audit: the cheapest edits. ``apply_repairs`` gives the repaired turns.
    * repaired_sha256: digest of the repaired turns, written ``role:text`` and joined by line feeds.

    A missing role or text counts as empty, a missing conv_id is a conversation of its own. Each conv_id of
    ``conversations`` gets a row too if no turn of it is left, with zeros, an empty audit and the digest of nothing.
    """
    turns = _turns(rows).withColumn("is_turn", F.lit(True))
    if conversations is not None:
        listed = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).distinct()
        turns = turns.unionByName(listed.withColumns({"is_turn": F.lit(False), "role": F.lit(""), "text": F.lit("")}), allowMissingColumns=True)
    # The window and the sort both find each conversation in one partition, so texts are shuffled once.
    same = Window.partitionBy("conv_id", "is_turn", "role", F.sha2("text", 256)).orderBy(F.asc_nulls_first("turn"))
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK).when(F.col("_nth") > 1, REPEATED)
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*+\z"), CUT_OFF).otherwise(SOUND))
    ordered = (turns.repartition("conv_id").withColumn("_nth", F.row_number().over(same))
               .sortWithinPartitions("conv_id", *_order(), "_nth")
               .select("conv_id", "turn", "role", "text", fault.alias("fault"), "is_turn"))
    return ordered.mapInArrow(_repair, REPAIRS)


def _apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("role", pa.string()), ("text", pa.string())])
    edits, at, state, position, now = "", 0, NOTHING, 0, None

    for batch in batches:
        out: list[tuple] = []

        def insert() -> None:
            nonlocal at, state, position
            while edits[at : at + 1] == "I":
                role, state = DUE[state]
                at, position = at + 1, position + 1
                out.append((now, position, role, ""))

        for conv_id, audit, role, text in zip(*(column.to_pylist() for column in batch.columns)):
            if audit is not None:
                edits, at, state, position, now = audit, 0, NOTHING, 0, conv_id
                insert()
                continue
            edit, at = edits[at], at + 1
            if edit != "D":
                role, state = (role, _kept(state, role[:1])) if edit == "K" else DUE[state]
                position += 1
                out.append((conv_id, position, role, text))
            insert()
        yield pa.RecordBatch.from_pylist([dict(zip(schema.names, row)) for row in out], schema)


def apply_repairs(rows: DataFrame, repairs: DataFrame) -> DataFrame:
    """(conv_id, position, role, text) of the repaired conversations.

    ``repairs`` is what ``repair_conversations`` returned for the same ``rows``. Positions count from 1.
    """
    # Each audit travels once, ahead of the turns that it is about.
    audits = repairs.select("conv_id", "audit", F.lit("").alias("role"), F.lit("").alias("text"))
    ordered = (_turns(rows).unionByName(audits, allowMissingColumns=True).repartition("conv_id")
               .sortWithinPartitions("conv_id", F.desc_nulls_last("audit"), *_order()))
    return ordered.select("conv_id", "audit", "role", "text").mapInArrow(_apply, "conv_id long, position long, role string, text string")
