"""Exact search for the vectors of largest inner product, by a bit-sliced index.

The index holds, for each pack of rows, one bitmap per component and bit: slice j of a component has a 1 for every row
whose value has bit j. A query's scores are then sums of slices. For each 1 in the binary form of a query's component,
the slices of that component are added, shifted to the weight of the bit, and full adders made of bitwise operations
sum them for 64 rows at a time. The scores come out as slices too. The best rows are found from the most significant
slice downward: rows with a 1 are ahead of all others, until so many are left that only some of them fit. Rows still
level after the last slice have the same score, and those of smallest id are taken.

Components may be negative: slices hold the distance from the smallest value of the pack, and for a negative component
of the query the complements are added. Both shift all scores of a pack alike, which is taken back at the end.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from rowsmith.llm.vectors import best, each_pair, matrix, packed, whole_vectors

SCALE = 64
ROWS_PER_PACK = 1 << 14
QUERIES_PER_PACK = 1 << 10
_INDEX = "ids, lowest, widths, slices"


def _slices(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """The part of the index for one pack of rows."""
    values = matrix(rows["vector"]).astype(np.int64)
    lowest = values.min(axis=0)
    values -= lowest
    widths = np.array([int(most).bit_length() for most in values.max(axis=0)], dtype=np.int64)
    padded = np.zeros((-(-len(values) // 64) * 64, values.shape[1]), dtype=np.int64)
    padded[: len(values)] = values
    bits = [padded[:, c] >> bit & 1 for c, width in enumerate(widths) for bit in range(width)]
    slices = np.packbits(np.array(bits, dtype=np.uint8).reshape(len(bits), len(padded)), axis=1, bitorder="little")
    return {"ids": rows["vec_id"].to_numpy(np.int64), "lowest": lowest, "widths": widths, "slices": slices.view(np.uint64)}


def build_index(rows: DataFrame, scale: int = SCALE, rows_per_pack: int = ROWS_PER_PACK) -> DataFrame:
    """The index of all ``rows`` (vec_id, embedding, other columns), a written table that any number of searches can use.

    Components become floor(scale * x); ``whole_vectors`` says which rows take no part.
    """
    return packed(whole_vectors(rows, scale), rows_per_pack, _slices, _INDEX)


def add_slices(by_weight: list[np.ndarray]) -> np.ndarray:
    """The sum of bitmaps as slices, least significant first; ``by_weight[w]`` has those that count 2**w, one a row."""
    total, carried, weight = [], [], 0
    while weight < len(by_weight) or carried:
        level = np.concatenate(carried + by_weight[weight : weight + 1])
        carried = []
        while len(level) > 2:
            third = len(level) // 3
            a, b, c = level[:third], level[third : 2 * third], level[2 * third : 3 * third]
            either = a ^ b
            odd = either ^ c
            # The carry, a & b | either & c, in place: these arrays are used no more.
            either &= c
            a &= b
            either |= a
            carried.append(either)
            level = np.concatenate([odd, level[3 * third :]]) if len(level) % 3 else odd
        if len(level) == 2:
            carried.append(level[:1] & level[1:])
            level = level[:1] ^ level[1:]
        total.append(level[0] if len(level) else np.zeros(level.shape[1], np.uint64))
        weight += 1
    return np.array(total)


def top_rows(slices: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Positions of the ``count`` highest numbers in ``slices`` among the bitmap ``rows``; ties go to the first positions."""
    chosen, level, free = np.zeros_like(rows), rows, count
    for bits in slices[::-1]:
        ahead = level & bits
        size = int(np.bitwise_count(ahead).sum())
        if size > free:
            level = ahead
        else:
            chosen, level, free = chosen | ahead, level & ~bits, free - size
    positions = lambda bitmap: np.flatnonzero(np.unpackbits(bitmap.view(np.uint8), bitorder="little"))
    return np.concatenate([positions(chosen), positions(level)[:free]])


class _Pack:
    """One pack of the index, ready for queries."""

    def __init__(self, ids: np.ndarray, lowest: np.ndarray, widths: np.ndarray, slices: np.ndarray) -> None:
        self.ids, self.lowest, self.highest = ids, lowest, (1 << widths) - 1
        self.slices, self.complements = np.concatenate([slices, ~slices]), len(slices)
        self.component = np.repeat(np.arange(len(widths)), widths)
        self.bit = np.arange(len(slices)) - np.repeat(np.cumsum(widths) - widths, widths)
        whole = np.zeros(slices.shape[1] * 64, np.uint8)
        whole[: len(ids)] = 1
        self.rows = np.packbits(whole, bitorder="little").view(np.uint64)

    def search(self, query: np.ndarray, own_id: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the best rows for ``query``, without the row ``own_id``."""
        width = len(self.lowest)
        query = np.pad(query[:width].astype(np.int64), (0, max(0, width - len(query))))
        size, below = np.abs(query), query < 0
        rows, weights = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
        for bit in range(int(size.max(initial=0)).bit_length()):
            used = np.flatnonzero((size >> bit & 1)[self.component])
            rows.append(used + self.complements * below[self.component[used]])
            weights.append(self.bit[used] + bit)
        rows, weights = np.concatenate(rows), np.concatenate(weights)
        total = add_slices([self.slices[rows[weights == w]] for w in range(weights.max(initial=0) + 1)])

        allowed = self.rows
        at = np.searchsorted(self.ids, own_id)
        if at < len(self.ids) and self.ids[at] == own_id:
            allowed = allowed.copy()
            allowed[at >> 6] &= ~(np.uint64(1) << np.uint64(at & 63))
        top = top_rows(total, allowed, count)
        bits = (total[:, top >> 6] >> (top & 63).astype(np.uint64) & np.uint64(1)).astype(np.int64)
        shift = int(query @ self.lowest) - int(size[below] @ self.highest[below])
        return self.ids[top], (bits << np.arange(len(total))[:, None]).sum(axis=0) + shift


def search(index: DataFrame, queries: DataFrame, count: int, scale: int = SCALE, queries_per_pack: int = QUERIES_PER_PACK) -> DataFrame:
    """(query_id, rank, vec_id, score): the ``count`` rows of the index with the largest inner product for each query.

    ``queries`` has the columns vec_id and embedding, read as for ``build_index``. A query's own row, by vec_id, is not
    among its results. Ties go to the smaller vec_id. If there are fewer rows, all are returned. Where vectors differ in
    length, missing components count as 0.
    """
    def compare(asked: dict, pack: dict) -> Iterator[dict]:
        rows = _Pack(**pack)
        for own_id, query in zip(asked["ids"], asked["vectors"]):
            ids, scores = rows.search(query, own_id, count)
            yield {"query_id": own_id, "vec_id": ids, "score": scores}

    arrays = lambda rows: {"ids": rows["vec_id"].to_numpy(np.int64), "vectors": matrix(rows["vector"])}
    asked = packed(whole_vectors(queries, scale), queries_per_pack, arrays, "ids, vectors")
    # Every pack of rows has its own best; the best of these are the best of all.
    found = each_pair(asked, index, compare, "query_id long, vec_id long, score long")
    return best(found, count, ["query_id"], "vec_id").select("query_id", "rank", "vec_id", "score")
