"""Benchmark decontamination: find test phrases in a corpus with an FM-index per shard.

Each task cuts its documents into shards and indexes the words of a shard: suffixes are sorted, the word
before each suffix goes into a wavelet matrix, and the positions of some suffixes are sampled. All phrases
are then searched backwards at once, word by word. Only the found ones are located, by walking back to a
sampled position, and the places are merged into spans to remove.

A phrase is every run of 13 words of a test item, or the whole item if it is shorter. Documents stay in
place: nothing is shuffled, and a task holds one shard at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.words import find_words, hash_words, text_chunks

WINDOW_WORDS = 13
SHARD_BYTES = 4 << 20
SHARD_WORDS = 1 << 20
SAMPLE_EVERY = 8
# Words of test items that are held in memory at once; more items are searched in further parts.
PART_WORDS = 1_000_000


class FmIndex:
    """Backward search over a sequence of symbols; symbol 0 separates stretches and is never searched."""

    def __init__(self, symbols: np.ndarray, n_symbols: int) -> None:
        self.symbols = np.concatenate([[0], symbols, [0]]).astype(np.int64)
        order = _sort_suffixes(self.symbols, n_symbols)
        self.first_row = np.concatenate([[0], np.cumsum(np.bincount(self.symbols, minlength=n_symbols))])
        previous = self.symbols[order - 1]
        # A walk back ends at a sampled suffix, at the latest where its stretch begins.
        sampled = (order % SAMPLE_EVERY == 0) | (previous == 0)
        self.sampled = np.concatenate([[0], np.cumsum(sampled)])
        self.positions = order[sampled]
        self._build_wavelet(previous, max(1, int(n_symbols - 1).bit_length()))

    def _build_wavelet(self, values: np.ndarray, levels: int) -> None:
        self.ones, self.zeros = [], []
        start = np.arange(1 << levels)
        for level in reversed(range(levels)):
            bits = (values >> level) & 1
            self.ones.append(np.concatenate([[0], np.cumsum(bits)]).astype(np.int32))
            self.zeros.append(len(bits) - int(self.ones[-1][-1]))
            values = np.concatenate([values[bits == 0], values[bits == 1]])
        changes = np.flatnonzero(np.diff(values, prepend=-1))
        self.block_start = np.zeros(len(start), dtype=np.int64)
        self.block_start[values[changes]] = changes
        self.levels = levels

    def rank(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        """How often ``symbol`` stands before the rows above ``row``."""
        for level, (ones, zeros) in enumerate(zip(self.ones, self.zeros)):
            above = ones[row]
            row = np.where((symbol >> (self.levels - 1 - level)) & 1, zeros + above, row - above)
        return row - self.block_start[symbol]

    def _step_back(self, row: np.ndarray) -> np.ndarray:
        """The row of the suffix that starts one symbol earlier."""
        symbol = np.zeros_like(row)
        at = row
        for ones, zeros in zip(self.ones, self.zeros):
            above = ones[at]
            bit = ones[at + 1] - above
            symbol = symbol * 2 + bit
            at = np.where(bit == 1, zeros + above, at - above)
        return self.first_row[symbol] + at - self.block_start[symbol]

    def search(self, words: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(phrase, position)`` of every occurrence of the phrases ``words[start : start + length]``."""
        low = np.zeros(len(starts), dtype=np.int64)
        high = np.full(len(starts), len(self.symbols), dtype=np.int64)
        live = np.arange(len(starts))
        for back in range(1, int(lengths.max(initial=0)) + 1):
            active = live[lengths[live] >= back]
            symbol = words[starts[active] + lengths[active] - back]
            low[active] = self.first_row[symbol] + self.rank(symbol, low[active])
            high[active] = self.first_row[symbol] + self.rank(symbol, high[active])
            high[active] = np.where(symbol == 0, low[active], high[active])
            live = live[high[live] > low[live]]
        found = high[live] - low[live]
        phrase = np.repeat(live, found)
        row = np.repeat(low[live] - np.cumsum(found) + found, found) + np.arange(int(found.sum()))
        return phrase, self.locate(row) - 1

    def locate(self, row: np.ndarray) -> np.ndarray:
        position = np.zeros(len(row), dtype=np.int64)
        todo, steps = np.arange(len(row)), 0
        while len(todo):
            ready = self.sampled[row + 1] > self.sampled[row]
            position[todo[ready]] = self.positions[self.sampled[row[ready]]] + steps
            todo, row = todo[~ready], self._step_back(row[~ready])
            steps += 1
        return position


def _sort_suffixes(symbols: np.ndarray, n_symbols: int) -> np.ndarray:
    """Start positions in the order of their suffixes. Separators differ, so comparisons end at the next one."""
    n = len(symbols)
    apart = np.flatnonzero(symbols == 0)
    rank = symbols + len(apart)
    rank[apart] = np.arange(len(apart))
    order = np.argsort(rank, kind="stable")
    step = 1
    rank, unsorted = _renumber(rank, order, np.arange(n))
    while len(unsorted):
        # Only places whose rank is still shared are sorted again, within the rows they already hold.
        places = order[unsorted]
        key = rank[places] * (n + 1) + rank[places + step]
        by_key = np.argsort(key, kind="stable")
        order[unsorted] = places[by_key]
        rank, unsorted = _renumber_some(rank, order, unsorted, key[by_key])
        step *= 2
    return order


def _renumber(rank: np.ndarray, order: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return _renumber_some(rank.copy(), order, rows, rank[order])


def _renumber_some(rank: np.ndarray, order: np.ndarray, rows: np.ndarray, key: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rank the places of ``rows`` by the first row of equal keys; also the rows whose rank is shared."""
    new = np.diff(key, prepend=key[0] - 1) != 0
    group = np.cumsum(new) - 1
    rank[order[rows]] = rows[new][group]
    return rank, rows[np.bincount(group)[group] > 1]


class _Phrases:
    """The phrases of a part of the test items, in symbols of their own vocabulary."""

    def __init__(self, items: list[tuple[str | None, np.ndarray]], window: int) -> None:
        self.names = [name for name, _ in items]
        hashes = np.concatenate([words for _, words in items])
        self.vocabulary, symbols = np.unique(hashes, return_inverse=True)
        self.words = symbols + 1
        counts = np.array([len(words) for _, words in items])
        windows = np.maximum(counts - window + 1, 1)
        self.item = np.repeat(np.arange(len(items)), windows)
        inside = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.starts = np.repeat(np.cumsum(counts) - counts, windows) + inside
        self.lengths = np.minimum(counts, window)[self.item]

    def symbols_of(self, hashes: np.ndarray) -> np.ndarray:
        """0 for a word in no test item: it ends every phrase."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)


def _occurrences(phrases: _Phrases, hashes: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """``(phrase, first word)`` of all occurrences in a shard whose texts end at the word counts ``ends``."""
    found = []
    for begin in range(0, max(len(hashes), 1), SHARD_WORDS):
        stop = min(begin + SHARD_WORDS + window - 1, len(hashes))
        symbols = phrases.symbols_of(hashes[begin:stop])
        inner = ends[(ends > begin) & (ends < stop)] - begin
        symbols = np.insert(symbols, inner, 0)
        origin = np.insert(np.arange(begin, stop), inner, -1)
        # Neighbouring separators count as one.
        kept = (symbols != 0) | (np.concatenate([[1], symbols[:-1]]) != 0)
        symbols, origin = symbols[kept], origin[kept]
        if symbols.any():
            phrase, place = FmIndex(symbols, len(phrases.vocabulary) + 1).search(phrases.words, phrases.starts, phrases.lengths)
            found.append((phrase, origin[place]))
    if not found:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate([p for p, _ in found]), np.concatenate([w for _, w in found])


def _scan_shard(raws: list[bytes], parts: list, window: int) -> dict[str, list]:
    words = find_words(raws)
    ends = np.cumsum(words.counts)
    change = np.zeros(len(words.hashes) + 1, dtype=np.int64)
    items: list[set[str]] = [set() for _ in raws]
    for part in parts:
        phrases = part.value
        phrase, first = _occurrences(phrases, words.hashes, ends, window)
        np.add.at(change, first, 1)
        np.add.at(change, first + phrases.lengths[phrase], -1)
        owner = np.searchsorted(ends, first, side="right")
        for pair in np.unique(owner * len(phrases.names) + phrases.item[phrase]):
            if (name := phrases.names[pair % len(phrases.names)]) is not None:
                items[pair // len(phrases.names)].add(name)
    hit = np.cumsum(change[:-1]) > 0
    n_hit = np.diff(np.concatenate([[0], np.cumsum(hit)])[np.concatenate([[0], ends])])
    spans: list[list[tuple[int, int]]] = [[] for _ in raws]
    for doc in np.flatnonzero(n_hit):
        own = slice(ends[doc] - words.counts[doc], ends[doc])
        spans[doc] = _spans(raws[doc], hit[own], words.starts[own], words.ends[own])
    return {"n_words": words.counts, "n_hit": n_hit, "items": [sorted(x) for x in items], "spans": spans}


def _spans(raw: bytes, hit: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """Merged stretches of hit words as character offsets."""
    edge = np.diff(np.concatenate([[0], hit.astype(np.int8), [0]]))
    chars = np.concatenate([[0], np.cumsum((np.frombuffer(raw, dtype=np.uint8) & 0xC0) != 0x80)])
    begin, end = chars[starts[edge[:-1] == 1]], chars[ends[edge[1:] == -1]]
    return list(zip(begin.tolist(), end.tolist()))


def _parts(benchmark: DataFrame, window: int, part_words: int) -> list:
    """The test items, broadcast in parts of a bounded number of words."""
    spark, parts = benchmark.sparkSession, []
    items: list[tuple[str | None, np.ndarray]] = []
    size = 0
    rows = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    for row in rows.toLocalIterator():
        words = hash_words(next(text_chunks([row["text"]])))[0]
        if items and size + len(words) > part_words:
            parts.append(spark.sparkContext.broadcast(_Phrases(items, window)))
            items, size = [], 0
        if len(words):
            items.append((row["item_id"], words))
            size += len(words)
    if items:
        parts.append(spark.sparkContext.broadcast(_Phrases(items, window)))
    return parts


def phrase_finder(benchmark: DataFrame, window: int = WINDOW_WORDS, part_words: int = PART_WORDS) -> Callable[[Column], Column]:
    """A function from a text column to what is found in it: n_words, n_hit, items, spans and contaminated.

    See ``find_contamination`` for the fields.
    """
    parts = _parts(benchmark, window, part_words)

    @F.pandas_udf("n_words long, n_hit long, items array<string>, spans array<struct<begin: int, end: int>>, contaminated boolean")
    def scan(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            shards = [pd.DataFrame(_scan_shard(raws, parts, window)) for raws in text_chunks(batch, SHARD_BYTES)]
            found = pd.concat(shards, ignore_index=True)
            yield found.assign(contaminated=(found["n_hit"] > 0) & (20 * found["n_hit"] >= found["n_words"]))

    return lambda text: scan(text.cast("string"))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS, part_words: int = PART_WORDS
) -> DataFrame:
    """Words of test items found in each document.

    ``docs`` needs doc_id and text, ``benchmark`` item_id and text; other columns are ignored. Returns for
    every row of ``docs``: doc_id, n_words, n_hit (words inside any phrase found), items (ids of the items
    with such phrases, sorted as text), spans (merged stretches to remove, as character offsets) and
    contaminated: at least a twentieth of the words are hit. Null and empty texts have no words and are clean,
    and so is every text if the benchmark is empty. Phrases of items
    without an id count too, but no item is listed for them.
    """
    found = phrase_finder(benchmark, window, part_words)(F.col("text"))
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), found.alias("found")).select("doc_id", "found.*")
