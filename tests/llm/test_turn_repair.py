"""Conversation repair against a search through all edits, and its texts against its digests."""

from __future__ import annotations

import hashlib
import heapq
import random
import re

import pytest

from rowsmith.llm import turn_repair
from rowsmith.llm.turn_repair import apply_repairs, repair_conversations

DDL = "conv_id long, turn long, role string, text string"


def _faults(turns):
    seen, out = set(), []
    for role, text in turns:
        bare = text.strip(" \t\n\x0b\f\r")
        out.append("blank" if not bare else "duplicate" if (role, text) in seen else "truncated" if bare[-1] not in ".!?" else "")
        seen.add((role, text))
    return out


def _cheapest(turns):
    """(cost, audit, repaired turns), found by trying edits in order of their cost and audit."""
    faults, heap, seen = _faults(turns), [(0, "", 0, ())], set()
    sound = re.compile("(s?(ua)+)?")
    fits = lambda roles: any(sound.fullmatch("".join(r[:1] for r in roles) + rest) for rest in ("", "a", "ua"))
    while heap:
        cost, audit, k, kept = heapq.heappop(heap)
        roles = [r for r, _ in kept]
        if k == len(turns) and sound.fullmatch("".join(r[:1] or "?" for r in roles)):
            return cost, audit, kept
        if (k, audit) in seen or not fits([r or "?" for r in roles]):
            continue
        seen.add((k, audit))
        for role in ("user", "assistant"):
            heapq.heappush(heap, (cost + 2, audit + "I", k, kept + ((role, ""),)))
        if k < len(turns):
            role, text = turns[k]
            heapq.heappush(heap, (cost + 3, audit + "D", k + 1, kept))
            if faults[k] in ("", "truncated"):
                more = faults[k] == "truncated"
                heapq.heappush(heap, (cost + more, audit + "K", k + 1, kept + ((role, text),)))
                for new in ("user", "assistant"):
                    heapq.heappush(heap, (cost + 2 + more, audit + "R", k + 1, kept + ((new, text),)))


def _digest(turns):
    return hashlib.sha256("\n".join(f"{r}:{t}" for r, t in turns).encode()).hexdigest()


def test_equals_a_search_through_all_edits(spark):
    draw = random.Random(5)
    # Made up: short turns with every fault, and a role that no conversation has.
    conversations = {k: [(draw.choice(["system", "user", "user", "assistant", "assistant", "tool", ""]),
                          draw.choice(["Yes.", "No!", "so", "", " \n", "Ünd? ", f"{k}.", "a.b"]))
                         for _ in range(draw.randrange(1, 7))] for k in range(150)}
    rows = [(k, 2 * t, role, text) for k, turns in conversations.items() for t, (role, text) in enumerate(turns)]
    draw.shuffle(rows)
    rows = spark.createDataFrame(rows, DDL).repartition(5)
    repairs = repair_conversations(rows).persist()
    texts = {}
    for row in sorted(apply_repairs(rows, repairs).collect()):
        texts.setdefault(row.conv_id, []).append((row.role, row.text))
    got = {row.conv_id: row for row in repairs.collect()}
    assert got.keys() == conversations.keys()
    for k, turns in conversations.items():
        cost, audit, repaired = _cheapest(turns)
        initials = [r[:1] for r, _ in turns]
        faults = _faults(turns)
        assert (got[k].cost, got[k].audit) == (cost, audit), turns
        assert got[k].repaired_sha256 == _digest(repaired)
        assert texts.get(k, []) == list(repaired)
        assert [got[k].blank, got[k].duplicate, got[k].truncated] == [faults.count(f) for f in ("blank", "duplicate", "truncated")]
        assert got[k].illegal == sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:]))
        assert got[k].gaps == len(turns) - 1


def test_odd_rows(spark):
    rows = spark.createDataFrame(
        [(1, None, "user", "Hi."), (1, 5, "assistant", "Yes."), (1, 9, None, None),  # no number, no role, no text
         (None, 0, "user", "Alone."), (2, 3, "user", "Same."), (2, 3, "user", "Same.")], DDL).selectExpr("*", "1 as fault", "2 as is_turn", "'x' as audit")
    listed = spark.createDataFrame([(1,), (7,), (7,)], "conv_id long")
    got = {row.conv_id: tuple(row)[1:8] for row in repair_conversations(rows, listed).collect()}
    assert got == {1: (3, 1, 0, 0, 1, 3, "KKD"), None: (0, 0, 0, 0, 0, 2, "KI"), 2: (0, 0, 1, 0, 1, 5, "KDI"), 7: (0, 0, 0, 0, 0, 0, "")}
    assert repair_conversations(rows.limit(0)).count() == 0
    assert apply_repairs(rows.limit(0), repair_conversations(rows.limit(0))).count() == 0


@pytest.mark.parametrize("step_bytes", [64, 1 << 20])
def test_long_conversation_written_to_a_file(monkeypatch, step_bytes):
    monkeypatch.setattr(turn_repair, "STEP_BYTES", step_bytes)
    talk, turns = turn_repair._Conversation(1), []
    for k in range(2000):
        role, text = ("user", "assistant")[k % 2], f"Number {k}." if k % 10 else ""
        talk.read(k, role, text, turn_repair.BLANK if k % 10 == 0 else turn_repair.SOUND)
        turns.append((role, text))
    row = talk.result()
    # Every tenth turn is an empty one of a user; it is replaced by an inserted one.
    assert row[7] == "DIKKKKKKKKK" * 200 and row[6] == 200 * 5
    assert row[8] == _digest(turns)
