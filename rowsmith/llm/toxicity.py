"""Toxicity scores from a factorization machine over hashed terms.

A document is the set of its words and word beginnings, hashed. Besides a weight, each term has a short
vector; the dot product of two vectors is the weight of both terms occurring together, so an insult that
meets the mention of a group can count for more than the two alone.

The machine is fitted to a bounded sample of labelled documents and then scores all documents in place.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.words import find_words, text_chunks
from rowsmith.workdir import materialize

# Labelled documents used for fitting at most.
MAX_TRAINING_DOCS = 10_000
TERM_BITS = 22
BEGINNINGS = (4, 5)  # bytes
MIN_DOCS = 4  # with a term, for it to have weights
FACTORS = 4
LEAST_SHARE = 1e-3  # of toxic documents, taken where fewer or none are labelled


def held_out(doc_id: Column) -> Column:
    """A fifth of the documents, by a checksum of the id; their labels are never used."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % 5 == 0


def _terms(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashed terms of each text, one text after the other, and their number per text."""
    words = find_words(raws)
    doc = np.repeat(np.arange(len(raws)), words.counts)
    data = np.frombuffer(b"".join(raws) + bytes(8), dtype=np.uint8)
    data = np.where((data >= 0x41) & (data <= 0x5A), data + 32, data).astype(np.uint64)
    begin = np.cumsum([0, *map(len, raws)])[doc] + words.starts
    mask = np.uint64((1 << TERM_BITS) - 1)
    found = [(doc.astype(np.uint64) << np.uint64(TERM_BITS)) | (words.hashes & mask)]
    packed = np.zeros(len(begin), dtype=np.uint64)
    for k in range(max(BEGINNINGS)):
        packed = (packed << np.uint64(8)) | data[begin + k]
        if k + 1 in BEGINNINGS:
            long = words.ends - words.starts > k
            mixed = (packed[long] * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)) * np.uint64(0xC4CEB9FE1A85EC53) >> np.uint64(64 - TERM_BITS)
            found.append((doc[long].astype(np.uint64) << np.uint64(TERM_BITS)) | mixed)
    pairs = np.unique(np.concatenate(found))
    return (pairs & mask).astype(np.int32), np.bincount((pairs >> np.uint64(TERM_BITS)).astype(np.int64), minlength=len(raws))


class FactorizationMachine:
    """Logistic second-order factorization machine over sets of terms."""

    def __init__(self, terms: np.ndarray, factors: int = FACTORS, seed: int = 1) -> None:
        self.column = np.zeros(1 << TERM_BITS, dtype=np.int32)  # 0: no weights
        self.column[terms] = np.arange(1, len(terms) + 1)
        self.weights = np.zeros((len(terms) + 1, factors + 1))
        self.weights[1:, 1:] = np.random.default_rng(seed).normal(0, 0.01, (len(terms), factors))
        self.bias = 0.0

    def _sums(self, columns: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        taken = self.weights[columns]
        sums = np.stack([np.bincount(doc, taken[:, k], minlength=n) for k in range(taken.shape[1])], axis=1)
        squares = np.bincount(doc, (taken[:, 1:] ** 2).sum(axis=1), minlength=n)
        return self.bias + sums[:, 0] + 0.5 * ((sums[:, 1:] ** 2).sum(axis=1) - squares), sums

    def score(self, terms: np.ndarray, counts: np.ndarray) -> np.ndarray:
        columns = self.column[terms]
        known = columns > 0
        doc = np.repeat(np.arange(len(counts)), counts)[known]
        return _logistic(self._sums(columns[known], doc, len(counts))[0])

    def fit(self, terms: np.ndarray, counts: np.ndarray, labels: np.ndarray, epochs: int = 8, rate: float = 0.1,
            penalty: float = 5e-3, batch: int = 128, toxic_weight: float = 3.0) -> None:
        """Adagrad with a penalty that returns weights to zero, so that terms of no use keep none.

        Toxic documents are rare, so each counts as several.
        """
        weight = np.where(labels > 0, toxic_weight, 1.0)
        ends = np.cumsum(counts)
        columns = self.column[terms]
        share = np.clip(labels.mean(), LEAST_SHARE, 1 - LEAST_SHARE)
        self.bias = float(np.log(share / (1 - share)))
        seen = np.full_like(self.weights, 1e-2)
        rng = np.random.default_rng(0)
        for _ in range(epochs):
            order = rng.permutation(len(counts))
            for at in range(0, len(order), batch):
                docs = order[at : at + batch]
                doc = np.repeat(np.arange(len(docs)), counts[docs])
                own = np.concatenate([columns[ends[d] - counts[d] : ends[d]] for d in docs])
                doc, own = doc[own > 0], own[own > 0]
                raw, sums = self._sums(own, doc, len(docs))
                error = (weight[docs] * (_logistic(raw) - labels[docs]))[doc] / len(docs)
                used, place = np.unique(own, return_inverse=True)
                slope = np.empty((len(used), self.weights.shape[1]))
                slope[:, 0] = np.bincount(place, error, minlength=len(used))
                total = np.bincount(place, error, minlength=len(used))
                for k in range(1, slope.shape[1]):
                    slope[:, k] = np.bincount(place, error * sums[doc, k], minlength=len(used)) - total * self.weights[used, k]
                seen[used] += slope**2
                step = rate / np.sqrt(seen[used])
                moved = self.weights[used] - step * slope
                self.weights[used] = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)


def _logistic(raw: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(raw, -30, 30)))


def _fit(docs: DataFrame, labels: DataFrame, max_docs: int) -> FactorizationMachine:
    chosen = (labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
              .where(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out(F.col("doc_id")))
              .groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_docs))

    def terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for raws in text_chunks(batch["text"]):
                found, counts = _terms(raws)
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[done : done + len(raws)].array, "toxic": batch["toxic"].iloc[done : done + len(raws)].array,
                                    "terms": [part.tobytes() for part in np.split(found, np.cumsum(counts)[:-1])]})
                done += len(raws)

    # The sample has at most ``max_docs`` rows, so it can be broadcast and its terms can be gathered.
    sample = docs.join(F.broadcast(materialize(chosen)), "doc_id").mapInPandas(terms, "doc_id long, toxic int, terms binary").toPandas()
    sample = sample.sort_values(["doc_id", "terms"])
    sets = [np.frombuffer(x, dtype=np.int32) for x in sample["terms"]]
    found = np.concatenate([np.zeros(0, np.int32), *sets])
    held = np.bincount(found, minlength=1 << TERM_BITS)
    machine = FactorizationMachine(np.flatnonzero(held >= MIN_DOCS))
    if sets:
        machine.fit(found, np.array([len(s) for s in sets]), sample["toxic"].to_numpy(dtype=np.float64))
    else:
        machine.bias = float(np.log(LEAST_SHARE / (1 - LEAST_SHARE)))
    return machine


def score_toxicity(docs: DataFrame, labels: DataFrame, max_docs: int = MAX_TRAINING_DOCS) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of ``docs`` (doc_id, text, other columns).

    ``labels`` has doc_id and toxic (0 or 1); those of held-out ids, and missing ones, are not used. Only the
    text decides a score. Null and empty texts get the share of toxic documents in the sample, and so does
    every text if nothing is labelled (0.001 then).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    machine = docs.sparkSession.sparkContext.broadcast(_fit(docs, labels, max_docs))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            done = 0
            for raws in text_chunks(batch["text"]):
                ids = batch["doc_id"].iloc[done : done + len(raws)].array
                done += len(raws)
                yield pd.DataFrame({"doc_id": ids, "score": machine.value.score(*_terms(raws))})

    return docs.mapInPandas(score, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
