"""Words of many texts at once, as 64-bit hashes in flat numpy arrays.

A word is a run of ASCII digits, ASCII letters (compared without case) and any
characters beyond ASCII. In UTF-8 that is a property of single bytes, so a whole
batch of texts is split and hashed with array operations instead of a Python loop
over words. Equal words always have equal hashes; with 64 bits, different words
of one corpus practically never do.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np

_U = np.uint64
_BASE = _U(0x9E3779B97F4A7C15)
_BASE_INVERSE = _U(pow(int(_BASE), -1, 1 << 64))

_BYTES = np.arange(256, dtype=np.uint8)
_UPPER = (_BYTES >= 0x41) & (_BYTES <= 0x5A)
_LOWERED = np.where(_UPPER, _BYTES + 0x20, _BYTES).astype(np.uint8)
_IN_WORD = (
    _UPPER | ((_BYTES >= 0x61) & (_BYTES <= 0x7A)) | ((_BYTES >= 0x30) & (_BYTES <= 0x39)) | (_BYTES >= 0x80)
)

# Bytes handled by one round of array operations; longer texts go in a round of their own.
CHUNK_BYTES = 1 << 20


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection, so distinct values stay distinct)."""
    x = values ^ (values >> _U(33))
    x = x * _U(0xFF51AFD7ED558CCD)
    x ^= x >> _U(33)
    x = x * _U(0xC4CEB9FE1A85EC53)
    return x ^ (x >> _U(33))


def _powers(base: np.uint64, n: int) -> np.ndarray:
    out = np.full(n, base, dtype=_U)
    if n:
        out[0] = _U(1)
    return np.cumprod(out, dtype=_U)


class _PowerTable:
    """Powers of the hash base and of its inverse, grown on demand."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(0, dtype=_U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, CHUNK_BYTES + 1)
            self.up, self.down = _powers(_BASE, size), _powers(_BASE_INVERSE, size)
        return self.up, self.down


_TABLE = _PowerTable()


def text_chunks(texts: Iterable[str | None], chunk_bytes: int = CHUNK_BYTES) -> Iterator[list[bytes]]:
    """The texts in UTF-8, in order, in lists of about ``chunk_bytes``; null counts as empty."""
    part: list[bytes] = []
    size = 0
    for text in texts:
        raw = text.encode("utf-8", "surrogatepass") if isinstance(text, str) else b""
        if part and size + len(raw) > chunk_bytes:
            yield part
            part, size = [], 0
        part.append(raw)
        size += len(raw)
    if part:
        yield part


class Words(NamedTuple):
    """The words of several texts, one text after the other."""

    hashes: np.ndarray
    starts: np.ndarray  # byte offset of each word in its own text
    ends: np.ndarray
    counts: np.ndarray  # words in each text


def find_words(raws: list[bytes]) -> Words:
    """All words of the texts. A text far over the chunk size is cut between words and done in pieces."""
    if len(raws) == 1 and len(raws[0]) > 2 * CHUNK_BYTES:
        return _in_pieces(raws[0])
    data = np.frombuffer(b"\n".join([*raws, b""]), dtype=np.uint8)
    inside = _IN_WORD[data]
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    if len(data) and inside[0]:
        edges = np.concatenate([[0], edges])
    starts, ends = edges[0::2], edges[1::2]
    up, down = _TABLE.upto(len(data) + 1)
    sums = np.cumsum((_LOWERED[data].astype(_U) + _U(1)) * up[: len(data)], dtype=_U)
    before = np.where(starts > 0, sums[starts - 1], _U(0))
    hashes = mix((sums[ends - 1] - before) * down[starts])
    text_ends = np.cumsum([len(raw) + 1 for raw in raws])
    counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    begins = np.repeat(np.concatenate([[0], text_ends[:-1]]), counts) if raws else 0
    return Words(hashes, starts - begins, ends - begins, counts)


def _in_pieces(raw: bytes) -> Words:
    parts, at = [], 0
    while at < len(raw):
        end = min(at + CHUNK_BYTES, len(raw))
        while end < len(raw) and _IN_WORD[raw[end]]:
            end += 1
        found = find_words([raw[at:end]]) if end - at <= 2 * CHUNK_BYTES else _one_long_word(raw, at, end)
        parts.append((found.hashes, found.starts + at, found.ends + at))
        at = end
    hashes, starts, ends = (np.concatenate(x) for x in zip(*parts))
    return Words(hashes, starts, ends, np.array([len(hashes)]))


def _one_long_word(raw: bytes, at: int, end: int) -> Words:
    """A stretch that ends in a word of over a chunk: that word is hashed as bytes."""
    start = end
    while start > at and _IN_WORD[raw[start - 1]]:
        start -= 1
    head = find_words([raw[at:start]])
    digest = hashlib.blake2b(raw[start:end].lower(), digest_size=8).digest()
    return Words(np.append(head.hashes, np.frombuffer(digest, dtype=_U)), np.append(head.starts, start - at),
                 np.append(head.ends, end - at), head.counts + 1)


def hash_words(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """``(hashes, counts)``: the word hashes of all texts one after the other, and the words in each text."""
    words = find_words(raws)
    return words.hashes, words.counts


def window_hashes(hashes: np.ndarray, counts: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every run of ``n`` consecutive words within a text, and how many each text has.

    A text with fewer than ``n`` words, but not none, has one window of all its words.
    """
    total = len(hashes)
    firsts = np.cumsum(counts) - counts
    windows = np.where(counts >= n, counts - n + 1, np.minimum(counts, 1))
    owner_first = np.repeat(firsts, windows)
    place = np.arange(int(windows.sum())) - np.repeat(np.cumsum(windows) - windows, windows)
    begin = owner_first + place
    length = np.repeat(np.minimum(counts, n), windows)
    out = np.zeros(len(begin), dtype=_U)
    for k in range(n):
        at = np.minimum(begin + k, max(total - 1, 0))
        step = mix(out * _U(3) + hashes[at] + _U(k + 1)) if total else out
        out = np.where(k < length, step, out)
    return out, windows
