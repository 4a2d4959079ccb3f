"""Near-duplicate documents: a Jaccard self-join on word n-grams.

1. Each text becomes the set of its five-word windows. Texts with the same set are one *node*.
2. Every node gets MinHash values, cut into bands. The rows per band and the number of bands are
   chosen so that a pair at the similarity threshold shares a band with the target recall. Nodes are
   shuffled by band hash and tied to the smallest node of their band, so a band of any size costs one
   edge per node, never all pairs.
3. Connected bands bring everything that may be similar into one candidate group. Each group is
   compared exactly, on the full sets, inside tasks of bounded size: a large group is cut into blocks
   and each pair of blocks is one task. Tasks return one row per node, not per pair.

The result has one row per document: its class (documents connected by links) and its number of links.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.words import hash_words, mix, text_chunks, window_hashes
from rowsmith.operators.clusters import connected_components
from rowsmith.workdir import materialize, release

# Windows that one comparison task holds of each of its two blocks.
BLOCK_WINDOWS = 500_000


def choose_bands(threshold: float, recall: float, rows: int = 5) -> int:
    """Bands of ``rows`` MinHash values needed for a pair at ``threshold`` to share one with ``recall``."""
    return math.ceil(math.log(1 - recall) / math.log(1 - threshold**rows))


def _signed(batches: Iterator[pd.DataFrame], n: int, rows: int, bands: int) -> Iterator[pd.DataFrame]:
    seeds = mix(np.arange(1, rows * bands + 1, dtype=np.uint64)) | np.uint64(1)
    for batch in batches:
        done = 0
        for raws in text_chunks(batch["text"]):
            ids = batch["doc_id"].iloc[done : done + len(raws)]
            done += len(raws)
            windows, counts = window_hashes(*hash_words(raws), n)
            full = np.flatnonzero(counts)
            firsts = (np.cumsum(counts) - counts)[full]
            keys = np.zeros((len(full), bands), dtype=np.uint64)
            for k, seed in enumerate(seeds if len(full) else []):
                band = k // rows
                keys[:, band] = mix(keys[:, band] + np.minimum.reduceat(mix(windows * seed), firsts) + np.uint64(band + 1))
            nodes: list[bytes | None] = [None] * len(raws)
            sizes = np.zeros(len(raws), dtype=np.int64)
            found: list[np.ndarray | None] = [None] * len(raws)
            for at, first, key in zip(full, firsts, keys):
                own = np.unique(windows[first : first + counts[at]])
                nodes[at], sizes[at], found[at] = _node(own), len(own), key.view(np.int64)
            yield pd.DataFrame({"doc_id": ids.array, "node": nodes, "windows": sizes, "bands": found})


def _node(windows: np.ndarray) -> bytes:
    return hashlib.blake2b(windows.tobytes(), digest_size=16).digest()


def _compare(cell: pd.DataFrame, n: int, threshold: float) -> pd.DataFrame:
    """Exact comparison of one block, or of two blocks with each other: a row per node with its links."""
    nodes, sets, kept, seen = [], [], [], set()
    done = 0
    for raws in text_chunks(cell["text"]):
        windows, counts = window_hashes(*hash_words(raws), n)
        for k, own in enumerate(np.split(windows, np.cumsum(counts)[:-1])):
            own = np.unique(own)
            node = _node(own)
            # Rows that repeat a document's id may bring other texts along; only the node's own text counts.
            if node == bytes(cell["node"].iat[done + k]) and node not in seen:
                seen.add(node)
                nodes.append(node), sets.append(own), kept.append(done + k)
        done += len(raws)
    rows = cell.iloc[kept]
    size = np.array([len(s) for s in sets], dtype=np.int64)
    copies, block = rows["copies"].to_numpy(), rows["block"].to_numpy()
    group = pd.factorize(rows["component"].map(bytes))[0]
    two_blocks = (rows["low"] != rows["high"]).to_numpy()

    m = len(sets)
    owner = np.repeat(np.arange(m), size)
    _, window = np.unique(np.concatenate(sets) if sets else np.zeros(0, np.uint64), return_inverse=True)
    order = np.argsort(window, kind="stable")
    holders = owner[order]
    held = np.bincount(window)
    first = np.cumsum(held) - held
    ends = np.cumsum(size)
    links, label = np.zeros(m, dtype=np.int64), np.arange(m)
    for x in range(m):
        own = window[ends[x] - size[x] : ends[x]]
        own = own[held[own] > 1]
        length = held[own]
        at = np.repeat(first[own] - np.cumsum(length) + length, length) + np.arange(length.sum())
        shared = np.bincount(holders[at], minlength=m)
        near = shared >= threshold * (size[x] + size - shared)
        near &= (group == group[x]) & (~two_blocks | (block != block[x]))
        near[: x + 1] = False
        others = np.flatnonzero(near)
        if len(others):
            links[x] += copies[others].sum()
            links[others] += copies[x]
            joined = np.unique(np.append(label[others], label[x]))
            if len(joined) > 1:
                label[np.isin(label, joined)] = joined[0]
    return pd.DataFrame({"node": nodes, "hub": [nodes[k] for k in label], "links": links, "split": rows["alone"].notna().to_numpy()})


def near_duplicates(
    docs: DataFrame, threshold: float = 0.8, n: int = 5, recall: float = 0.999, rows: int = 5,
    block_windows: int = BLOCK_WINDOWS,
) -> DataFrame:
    """(doc_id, class_id, n_links, class_size) for every row of ``docs`` (doc_id, text, any other columns).

    Two documents are linked when the Jaccard similarity of their sets of ``n``-word windows is at least
    ``threshold``; a text of fewer words has one window. ``class_id`` is the smallest doc_id connected by
    links, ``n_links`` counts the other documents linked directly, copies included, and ``class_size`` the
    documents of the class. A text without words (null, empty, only punctuation) links to nothing and is
    its own class. Rows without a doc_id are returned, and are compared when an equal text has an id.
    """
    bands = choose_bands(threshold, recall, rows)
    signed = materialize(docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInPandas(
        lambda batches: _signed(batches, n, rows, bands),
        "doc_id long, node binary, windows long, bands array<long>",
    ))
    nodes = materialize(signed.where("node is not null").groupBy("node").agg(
        F.count("*").alias("copies"), F.min("doc_id").alias("first_id"), F.first("windows").alias("windows"),
        F.first("bands").alias("bands")))

    in_band = nodes.select("node", F.explode("bands").alias("band"))
    hubs = materialize(in_band.groupBy("band").agg(F.min("node").alias("hub"), F.count("*").alias("members"))
                       .where("members > 1").select("band", "hub"))
    ties = materialize(in_band.join(hubs, "band").select(F.col("node").alias("src"), F.col("hub").alias("dst")).distinct())
    release(hubs)
    candidates = connected_components(
        ties.select(F.col("src").alias("id")).distinct(),
        ties.where("src != dst").unionByName(ties.where("src != dst").select(F.col("dst").alias("src"), F.col("src").alias("dst"))))
    release(ties)

    linked = _linked(docs, nodes, candidates, threshold, n, block_windows)
    # A group compared in one task has its classes already; only those of cut groups are put together.
    cut = linked.where("split")
    ties = cut.where("node != hub").select(F.col("node").alias("src"), F.col("hub").alias("dst"))
    joined = connected_components(
        cut.select(F.col("node").alias("id")).distinct(),
        ties.unionByName(ties.select(F.col("dst").alias("src"), F.col("src").alias("dst"))).distinct())
    per_node = linked.groupBy("node").agg(F.sum("links").alias("links"), F.min("hub").alias("hub"))
    classed = materialize(
        nodes.select("node", "copies", "first_id")
        .join(per_node, "node", "left").join(joined.withColumnRenamed("id", "node"), "node", "left")
        .select("node", "copies", "first_id", F.coalesce("component", "hub", "node").alias("component"),
                (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    totals = materialize(classed.groupBy("component").agg(
        F.min("first_id").alias("class_id"), F.sum("copies").alias("class_size")))
    of_node = materialize(classed.join(totals, "component").select("node", "class_id", "n_links", "class_size"))
    for table in (linked, nodes, classed, totals):
        release(table)
    return signed.select("doc_id", "node").join(of_node, "node", "left").select(
        "doc_id", F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
        F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("class_size", F.lit(1)).alias("class_size"))


def _linked(docs: DataFrame, nodes: DataFrame, candidates: DataFrame, threshold: float, n: int, block_windows: int) -> DataFrame:
    """(node, hub, links, split) of every comparison task: the node's links there, the node that names its
    class there, and whether other tasks compare it too."""
    members = candidates.withColumnRenamed("id", "node").join(nodes.drop("bands"), "node").where("first_id is not null")
    weights = materialize(members.groupBy("component").agg(
        F.ceil(F.sum("windows") / F.lit(block_windows)).cast("int").alias("blocks"), F.sum("windows").alias("weight")))
    packs = max(1, math.ceil((weights.agg(F.sum("weight")).first()[0] or 0) / block_windows))
    # Groups of one block share tasks; a larger group has a task for each pair of its blocks.
    pack = F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("component"), F.lit(packs))).otherwise(F.lit(-1))
    alone = F.when(F.col("blocks") == 1, F.lit(None)).otherwise(F.col("component"))
    placed = materialize(members.join(weights, "component").select(
        F.col("first_id").alias("doc_id"), "node", "component", "copies", "blocks", pack.alias("pack"), alone.alias("alone"),
        F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int").alias("block")))
    release(weights)
    # The candidates grow with the corpus, so they are merged with the texts and never broadcast.
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(
        placed.hint("merge"), "doc_id")
    cells = (texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))
             .drop("doc_id", "blocks", "other"))
    linked = materialize(cells.groupBy("pack", "alone", "low", "high").applyInPandas(
        lambda cell: _compare(cell, n, threshold), "node binary, hub binary, links long, split boolean"))
    release(placed)
    return linked
