"""Word splitting and hashing against a regular expression."""

from __future__ import annotations

import re

import numpy as np
from hypothesis import given
from hypothesis import strategies as st

from rowsmith.llm import words
from rowsmith.llm.words import find_words, text_chunks, window_hashes


@given(st.lists(st.one_of(st.none(), st.text(alphabet="aBz09 -\né漢_😀", max_size=30)), max_size=8))
def test_words_match_the_pattern(texts):
    raws = [raw for part in text_chunks(texts) for raw in part]
    found = find_words(raws)
    want = [re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) for t in texts]
    assert found.counts.tolist() == [len(w) for w in want]
    flat = [w for ws in want for w in ws]
    assert len(set(zip(flat, found.hashes.tolist()))) == len(set(flat)) == len(set(found.hashes.tolist()))
    _, windows = window_hashes(found.hashes, found.counts, 3)
    assert windows.tolist() == [max(len(w) - 2, min(len(w), 1)) for w in want]


def test_long_texts_are_done_in_pieces(monkeypatch):
    text = ("Some words, é " * 5_000).encode() + b"y" * 9_000 + b" end"
    whole = find_words([text])
    monkeypatch.setattr(words, "CHUNK_BYTES", 1_000)
    pieces = find_words([text])
    assert np.array_equal(whole.starts, pieces.starts) and np.array_equal(whole.ends, pieces.ends)
    assert np.array_equal(np.delete(whole.hashes, -2), np.delete(pieces.hashes, -2))
