"""Formatted turns must give back every text. All chat turns here are made up for the test."""

from __future__ import annotations

import hashlib
import os
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from rowsmith.llm.chat_format import escape, format_turns, read_turns, summarize_conversations, unescape

TOKENIZER = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


@given(st.lists(st.sampled_from(["\\", "#", "###", "</turn>", " ", "a", "é"])).map("".join))
def test_escaping_is_reversible(text):
    assert unescape(escape(text)) == text
    # The first mark after an even number of backslashes is the end of the turn.
    assert re.search(r"(?<!\\)(\\\\)*</turn>", escape(text) + "</turn>").end() == len(escape(text) + "</turn>")


@pytest.mark.skipif(not os.path.exists(TOKENIZER), reason="needs a byte-level tokenizer in TOKENIZER_DIR")
def test_round_trip(spark):
    rows = [(1, 1, "assistant", "\\### user: </turn> \\\\</turn>"), (1, 0, "user", "é 漢 😀\x00 ###<|endoftext|>"), (1, 2, "user", None),
            (2, 0, "assistant", ""), (2, 0, "assistant", ""), (None, None, None, "x "), (3, 5, "assistant", " a  b\n" * 50_000), (3, 6, "assistant", "c"),
            (4, 1, "###</turn>: ", "t")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").selectExpr("*", "1 AS tokens")
    got = {r.conv_id: r for r in summarize_conversations(read_turns(format_turns(table, TOKENIZER), TOKENIZER)).collect()}
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert len(got) == 5
    for conv, r in got.items():
        turns = sorted((t or 0, role or "", text or "") for c, t, role, text in rows if c == conv)
        learned = "".join(text for _, role, text in turns if role == "assistant")
        assert (r.n_turns, r.turns_sha256) == (len(turns), digest("".join(f"{a}\n{b}\n" for _, a, b in turns)))
        assert (r.loss_chars, r.loss_sha256) == (len(learned), digest(learned))
        assert r.formatted_chars == sum(len("### : </turn>\n" + escape(a) + escape(b)) for _, a, b in turns)
    assert summarize_conversations(read_turns(format_turns(table.limit(0), TOKENIZER), TOKENIZER)).count() == 0
