"""Text quality by the perplexity of a modified Kneser-Ney n-gram model of trusted text.

The n-grams are of bytes, so that junk such as shouting, symbol noise and word lists looks unlike prose in any
language, however rare its words are. Tasks count the n-grams of their trusted texts, and joins of the counts of each
length with those of the next give interpolated probabilities.

The log-probability of a text is a sum of one weight for each n-gram and context that the model knows, so documents
are scored by a join with the table of weights, which grows with the corpus. Two things of fixed size go to every
task first: the weights of the most frequent entries, which would be hot keys of the join, and a bit map of the
others, so that little is shuffled for n-grams that the model doesn't know.

There are two models, each from half of the trusted texts, and a text is scored by the one that has not seen it.
A language's threshold is a high quantile of the perplexities of its trusted documents. Where there are none, the models
say nothing about the language, and its texts are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rowsmith.llm.words import mix, text_chunks
from rowsmith.workdir import materialize, release

ORDER = 5  # bytes of the longest n-grams
# A document is rejected if its perplexity is above this quantile of its language's trusted documents ...
TRUSTED_QUANTILE = 0.99
# ... by more than this factor, which leaves room for documents unlike any trusted one but clean.
TOLERANCE = 1.25
# Size of what every task holds: weights of frequent entries, and bits that tell which others may exist.
FREQUENT_ENTRIES = 1 << 21
FILTER_BITS = 1 << 26
# Most ids of trusted documents that are broadcast; more are merged with the texts.
TRUSTED_BROADCAST_ROWS = 4_000_000
# Bytes of text scored at once; the more there are, the more n-grams they share.
SCORED_BYTES = 1 << 21


def _grams(raws: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of the texts, zeros standing before a text, and the bytes of each text."""
    lead = ORDER - 1
    lengths = np.array([len(raw) for raw in raws], dtype=np.int64)
    data = np.frombuffer(b"".join(bytes(lead) + raw for raw in raws), dtype=np.uint8).astype(np.int64)
    inside = np.ones(len(data), dtype=bool)
    begins = np.cumsum(lengths + lead) - lengths - lead
    inside[(begins[:, None] + np.arange(lead)).ravel()] = False
    grams = data.copy()
    for back in range(1, ORDER):
        grams[back:] |= data[:-back] << 8 * back
    return grams[inside], lengths


def _last(gram: Column, size: int) -> Column:
    return gram.bitwiseAND((1 << 8 * size) - 1)


def _label(half: int, size: int, is_context: bool) -> int:
    """Set above the bytes of an n-gram, it tells the model's entries apart."""
    return (half * 2 + is_context) * 8 + size << 8 * ORDER


@F.pandas_udf(LongType())
def _spread(keys: pd.Series) -> pd.Series:
    return pd.Series(mix(keys.to_numpy(np.int64).view(np.uint64)).view(np.int64))


def _tag() -> Column:
    """Tells texts of the same doc_id apart."""
    return F.xxhash64(F.coalesce(F.col("text"), F.lit("")))


def _half(tag: Column) -> Column:
    return F.pmod(tag, F.lit(2)).cast("int")


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    totals = [(np.zeros(0, np.int64), np.zeros(0, np.int64))] * 2
    for batch in batches:
        for half in (0, 1):
            parts = [totals[half]]
            for raws in text_chunks(batch["text"][batch["half"] == half]):
                parts.append(np.unique(_grams(raws)[0], return_counts=True))
            grams, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
            totals[half] = grams, np.bincount(at, np.concatenate([p[1] for p in parts]), len(grams)).astype(np.int64)
    for half, (grams, counts) in enumerate(totals):
        yield pd.DataFrame({"half": half, "gram": grams, "n": counts})


def _discounted(counts: DataFrame) -> DataFrame:
    """``counts`` with the modified Kneser-Ney discount of each row, from its half's counts of counts."""
    of = lambda k: F.sum((F.col("n") == k).cast("double"))
    totals = counts.groupBy("half").agg(*[of(k).alias(f"n{k}") for k in (1, 2, 3, 4)])
    base = F.try_divide(F.col("n1"), F.col("n1") + 2 * F.col("n2"))
    cut = lambda k: F.greatest(F.lit(0.1), F.least(F.lit(float(k)), F.coalesce(
        k - (k + 1) * base * F.try_divide(F.col(f"n{k + 1}"), F.col(f"n{k}")), F.lit(0.5 * k))))
    # One row for each half.
    found = {row["half"]: row for row in totals.select("half", *[cut(k).alias(f"d{k}") for k in (1, 2, 3)]).collect()}
    of_half = lambda half: F.when(F.col("n") == 1, found[half]["d1"]).when(F.col("n") == 2, found[half]["d2"]).otherwise(found[half]["d3"])
    column = F.lit(None).cast("double")
    for half in found:
        column = F.when(F.col("half") == half, of_half(half)).otherwise(column)
    return counts.withColumn("cut", column)


def _weights(counts: DataFrame) -> DataFrame:
    """(key, weight, n) of all n-grams and contexts.

    A context's weight is the log of the share that it leaves to shorter n-grams. An n-gram's weight is the log of how
    much likelier it is than by that share of the shorter one.
    """
    levels, tables = {ORDER: _discounted(counts)}, []
    for size in range(ORDER - 1, 0, -1):
        # Below the top, an n-gram counts once for each byte seen before it.
        tables.append(materialize(
            levels[size + 1].groupBy("half", _last(F.col("gram"), size).alias("gram")).agg(F.count("*").alias("n"))))
        levels[size] = _discounted(tables[-1])
    key = lambda size, is_context: F.col("gram").bitwiseOR(
        F.when(F.col("half") == 0, F.lit(_label(0, size, is_context))).otherwise(F.lit(_label(1, size, is_context)))).alias("key")
    shorter, entries = None, []
    for size in range(1, ORDER + 1):
        grams = levels[size].withColumn("context", F.shiftright("gram", 8))
        contexts = materialize(grams.groupBy("half", "context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest")))
        # Both sides grow with the corpus.
        grams = grams.join(contexts.hint("merge"), ["half", "context"])
        if shorter is None:
            grams = grams.withColumn("p_shorter", F.lit(1 / 256))
        else:
            grams = grams.withColumn("tail", _last(F.col("gram"), size - 1)).join(
                shorter.select("half", F.col("gram").alias("tail"), F.col("p").alias("p_shorter")).hint("merge"), ["half", "tail"])
        left = F.col("rest") * F.col("p_shorter")
        shorter = materialize(grams.withColumn("p", (F.col("n") - F.col("cut")) / F.col("total") + left).select(
            "half", "gram", "n", "p", F.log(F.col("p") / left).alias("weight")))
        tables += [contexts, shorter]
        entries += [shorter.select(key(size, False), "weight", "n"),
                    contexts.withColumnRenamed("context", "gram").select(key(size - 1, True), F.log("rest").alias("weight"), F.col("total").alias("n"))]
    weights = entries[0]
    for more in entries[1:]:
        weights = weights.unionByName(more)
    spread = materialize(weights.withColumn("key", _spread("key")))
    for table in tables:
        release(table)
    return spread


class _Known:
    """What every task holds of the model."""

    def __init__(self, frequent: pd.DataFrame, bits: pd.DataFrame, filter_bits: int) -> None:
        keys = frequent["key"].to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        # A last entry that no key exceeds keeps every search inside the table.
        self.keys = np.append(keys[order], np.uint64(0xFFFFFFFFFFFFFFFF))
        self.weights = np.append(frequent["weight"].to_numpy(np.float64)[order], 0.0)
        self.bits = np.zeros(filter_bits // 64, dtype=np.int64)
        self.bits[bits["place"].to_numpy(np.int64)] = bits["mask"].to_numpy(np.int64)

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Weight of each key (0 if it is not a frequent one), and which keys the rest of the model may have."""
        at = np.searchsorted(self.keys, keys)
        found = self.keys[at] == keys
        place = (keys & np.uint64(len(self.bits) * 64 - 1)).astype(np.int64)
        return np.where(found, self.weights[at], 0.0), ~found & ((self.bits[place >> 6] >> (place & 63)) & 1 == 1)


def _known(weights: DataFrame, entries: int, filter_bits: int) -> tuple[_Known, DataFrame]:
    """What tasks hold, and the other weights."""
    level = F.floor(4 * F.log2("n")).cast("int")
    total, least = 0, 1 << 30
    # At most four levels for each bit of a count.
    for row in weights.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():
        total += row["count"]
        if total > entries:
            break
        least = row["level"]
    rare = weights.where(level < least).select("key", "weight")
    place = F.col("key").bitwiseAND(filter_bits - 1)
    bits = rare.groupBy(F.shiftright(place, 6).alias("place")).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 as int)))").alias("mask"))
    # As Arrow: rows fetched one by one would fill the driver with a million Python objects.
    held = [table.toArrow().to_pandas() for table in (weights.where(level >= least).select("key", "weight"), bits)]
    return _Known(*held, filter_bits), rare


def _ask(batches: Iterator[pd.DataFrame], known: _Known) -> Iterator[pd.DataFrame]:
    """A row per document with what is known of it here, then a row per key to look up in the rest of the model."""
    for batch in batches:
        for half in (0, 1):
            part = batch[batch["half"] == half]
            other, done = 1 - half, 0
            for raws in text_chunks(part["text"], SCORED_BYTES):
                ids, tags = (part[c].iloc[done : done + len(raws)] for c in ("doc_id", "tag"))
                done += len(raws)
                grams, size = _grams(raws)
                owner = np.repeat(np.arange(len(raws)), size)
                at, grams = pd.factorize(grams)
                log_p = np.full(len(grams), -np.log(256.0))
                asked = [(np.zeros(0, np.int64), np.zeros(0, np.uint64))]
                for length in range(1, ORDER + 1):
                    for is_context in (False, True):
                        part_of = grams >> 8 & (1 << 8 * (length - 1)) - 1 if is_context else grams & (1 << 8 * length) - 1
                        # Many n-grams end alike, so each different part is looked up once.
                        part_at, parts = pd.factorize(part_of)
                        keys = mix((parts | _label(other, length - is_context, is_context)).view(np.uint64))
                        weights, open_ = known.look_up(keys)
                        log_p += weights[part_at]
                        if open_.any():
                            part_at = part_at[at]
                            places = np.flatnonzero(open_[part_at])
                            asked.append((owner[places], keys[part_at[places]]))
                sums = np.bincount(owner, log_p[at], minlength=len(raws))
                owners, keys = (np.concatenate(x) for x in zip(*asked))
                order = np.lexsort((keys, owners))
                owners, keys = owners[order], keys[order]
                new = np.ones(len(keys), dtype=bool)
                new[1:] = (owners[1:] != owners[:-1]) | (keys[1:] != keys[:-1])
                starts = np.flatnonzero(new)
                none = np.zeros(len(starts))
                row = np.concatenate([np.arange(len(raws)), owners[starts]])
                yield pd.DataFrame({
                    "doc_id": ids.array[row], "tag": tags.to_numpy()[row],
                    # A document's own row needs no weight; its tag spreads such rows over the join.
                    "key": np.concatenate([tags.to_numpy(), keys[starts].view(np.int64)]),
                    "times": np.concatenate([np.zeros(len(raws), np.int64), np.diff(np.append(starts, len(keys)))]),
                    "known": np.concatenate([sums, none]), "size": np.concatenate([size, none.astype(np.int64)])})


def _found_by_id(trusted: DataFrame) -> DataFrame:
    """Trusted ids grow with the corpus, so they are broadcast only if a count shows that they are few."""
    few = trusted.limit(TRUSTED_BROADCAST_ROWS + 1).count() <= TRUSTED_BROADCAST_ROWS
    return F.broadcast(trusted) if few else trusted.hint("merge")


def _perplexities(docs: DataFrame, trusted: DataFrame, entries: int, filter_bits: int) -> DataFrame:
    """(doc_id, tag, perplexity) of every different document; null for an empty text."""
    texts = docs.select("doc_id", "text").join(_found_by_id(trusted), "doc_id", "left_semi").select(_half(_tag()).alias("half"), "text")
    counts = materialize(texts.mapInPandas(_count, "half int, gram long, n long").groupBy("half", "gram").agg(F.sum("n").alias("n")))
    weights = _weights(counts)
    release(counts)
    held, rare = _known(weights, entries, filter_bits)
    known = docs.sparkSession.sparkContext.broadcast(held)
    asked = docs.select("doc_id", _tag().alias("tag"), _half(_tag()).alias("half"), "text").mapInPandas(
        lambda batches: _ask(batches, known.value), "doc_id long, tag long, key long, times long, known double, size long")
    # Repeated rows add to both sums alike, so the mean stays that of one.
    log_p = F.sum(F.col("known") + F.col("times") * F.coalesce("weight", F.lit(0.0)))
    scored = materialize(asked.join(rare.hint("merge"), "key", "left").groupBy("doc_id", "tag").agg(
        F.exp(-F.try_divide(log_p, F.sum("size"))).alias("perplexity")))
    release(weights)
    return scored


def score_quality(
    docs: DataFrame, trusted: DataFrame, quantile: float = TRUSTED_QUANTILE, tolerance: float = TOLERANCE,
    frequent_entries: int = FREQUENT_ENTRIES, filter_bits: int = FILTER_BITS,
) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, rejected) for every row of ``docs`` (doc_id, text, lang, other columns).

    ``trusted`` lists the doc_id of documents known to be good. ``threshold`` is the quantile of their
    perplexities in the same language (a missing language is one of its own), times the tolerance. It is null for a
    language without trusted documents, of which only empty texts are rejected. An empty or missing text has no
    perplexity and is always rejected.
    ``frequent_entries`` and ``filter_bits`` (a power of two) bound the memory of a task and change no result.
    """
    return _judged(docs, trusted, quantile, tolerance, frequent_entries, filter_bits).drop("tag")


def _judged(docs: DataFrame, trusted: DataFrame, quantile: float, tolerance: float, entries: int, filter_bits: int) -> DataFrame:
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"), F.col("lang").cast("string").alias("lang"))
    trusted = trusted.select(F.col("doc_id").cast("long").alias("doc_id")).where("doc_id is not null").distinct()
    scores = _perplexities(docs, trusted, entries, filter_bits).select(F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), "perplexity")
    scored = materialize(docs.select("doc_id", "lang", _tag().alias("tag")).join(
        scores.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("tag") == F.col("_tag")), "left").drop("_id", "_tag"))
    thresholds = materialize(scored.join(trusted.hint("merge"), "doc_id", "left_semi").groupBy(F.col("lang").alias("_lang")).agg(
        (F.percentile_approx("perplexity", quantile, 10_000) * tolerance).alias("limit")))
    return scored.join(F.broadcast(thresholds), F.col("lang").eqNullSafe(F.col("_lang")), "left").select(
        "doc_id", "tag", "lang", "perplexity", F.col("limit").alias("threshold"),
        F.coalesce(F.col("perplexity") > F.col("limit"), F.col("perplexity").isNull()).alias("rejected"))


def drop_low_quality(docs: DataFrame, trusted: DataFrame, quantile: float = TRUSTED_QUANTILE, tolerance: float = TOLERANCE) -> DataFrame:
    """The rows of ``docs`` that ``score_quality`` does not reject."""
    bad = _judged(docs, trusted, quantile, tolerance, FREQUENT_ENTRIES, FILTER_BITS).where("rejected").select(
        F.col("doc_id").alias("_id"), F.col("tag").alias("_tag"), F.col("lang").alias("_lang")).distinct()
    same = (F.col("doc_id").cast("long").eqNullSafe(F.col("_id")) & (_tag() == F.col("_tag"))
            & F.col("lang").cast("string").eqNullSafe(F.col("_lang")))
    return docs.join(bad.hint("merge"), same, "left_anti")
