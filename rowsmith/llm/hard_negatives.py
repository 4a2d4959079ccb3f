"""Hard negatives: rows of another label that score just below an anchor's positives.

An anchor's positives are the best-scoring other rows of its label. Each has a window of scores, from a share of its own
score up to that score, and wants the best rows of other labels in it. These windows overlap, so the upper limits of an
anchor's positives cut the scores into slots that don't: each slot reaches from one limit down to the next. Tasks keep
the best rows of each slot, and so do the steps that combine their results. As slots follow each other downward, the best
rows below a limit are those of its slot followed by those of the lower ones. Every window is answered from this list,
and no row is compared or kept once for each window that it is in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rowsmith.llm.vectors import best, each_pair, matrix, packed, whole_vectors
from rowsmith.workdir import materialize

SCALE = 256
ROWS_PER_PACK = 1 << 14
ANCHORS_PER_PACK = 1 << 8
# Up to here, whole numbers are exact as floating-point numbers, which multiply much faster.
EXACT_FLOAT = 1 << 53


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of the rows of ``a`` with those of ``b``; missing components count as 0."""
    width = min(a.shape[1], b.shape[1])
    a, b = a[:, :width].astype(np.int64), b[:, :width].astype(np.int64)
    if width and int(np.abs(a).max()) * int(np.abs(b).max()) * width < EXACT_FLOAT:
        return (a.astype(np.float64) @ b.T.astype(np.float64)).astype(np.int64)
    return a @ b.T


def _top(scores: np.ndarray, rows: np.ndarray, count: int) -> np.ndarray:
    """Those of the positions ``rows`` with the ``count`` highest scores; ties go to the first positions."""
    if len(rows) <= count:
        return rows
    values = scores[rows]
    last = np.partition(values, len(rows) - count)[len(rows) - count]
    ahead = rows[values > last]
    return np.concatenate([ahead, rows[values == last][: count - len(ahead)]])


def _arrays(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    return {"ids": rows["vec_id"].to_numpy(np.int64), "labels": rows["label"].to_numpy(np.int64), "vectors": matrix(rows["vector"])}


def _with_limits(rows: pd.DataFrame) -> dict[str, np.ndarray]:
    """Anchors have from one to ``positives`` limits, highest first; the last one is repeated to fill the array."""
    most = rows["limits"].map(len).max()
    limits = np.array([[*limits, *[limits[-1]] * (most - len(limits))] for limits in rows["limits"]], dtype=np.int64)
    return _arrays(rows) | {"limits": limits}


def mine_hard_negatives(
    rows: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, least_percent: int = 80, scale: int = SCALE,
    rows_per_pack: int = ROWS_PER_PACK, anchors_per_pack: int = ANCHORS_PER_PACK,
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score) for every anchor and positive.

    ``rows`` and ``anchors``, some of them, have the columns vec_id, embedding and label (and others). Scores are inner
    products of the components floor(scale * x); higher ones come first, and ties go to the smaller vec_id. The positives
    of an anchor are its first ``positives`` other rows of the same label. For each of them, the first ``negatives`` rows
    of other labels are returned that score at most as much as the positive and at least ``least_percent`` of that. So a
    positive of negative score has none. Rows without a label take no part, nor those that ``whole_vectors`` leaves out.
    """
    labelled = lambda table: whole_vectors(table.where("label is not null").withColumn("label", F.col("label").cast("long")), scale, "label")
    all_rows = packed(labelled(rows), rows_per_pack, _arrays, "ids, labels, vectors")
    chosen = materialize(labelled(anchors))

    def same_label(anchor: dict, pack: dict) -> Iterator[dict]:
        for own_id, label, scores in zip(anchor["ids"], anchor["labels"], _products(anchor["vectors"], pack["vectors"])):
            top = _top(scores, np.flatnonzero((pack["labels"] == label) & (pack["ids"] != own_id)), positives)
            yield {"anchor_id": own_id, "positive_id": pack["ids"][top], "positive_score": scores[top]}

    found = each_pair(packed(chosen, anchors_per_pack, _arrays, "ids, labels, vectors"), all_rows, same_label,
                      "anchor_id long, positive_id long, positive_score long")
    pairs = materialize(best(found, positives, ["anchor_id"], "positive_id", "positive_score").drop("rank"))

    # At most ``positives`` numbers for each anchor.
    limits = materialize(pairs.groupBy("anchor_id").agg(F.sort_array(F.collect_set("positive_score"), asc=False).alias("limits")))

    def in_slots(anchor: dict, pack: dict) -> Iterator[dict]:
        for own_id, label, limits_, scores in zip(anchor["ids"], anchor["labels"], anchor["limits"], _products(anchor["vectors"], pack["vectors"])):
            # No window reaches below the share of the lowest limit.
            inside = np.flatnonzero((pack["labels"] != label) & (scores <= limits_[0]) & (100 * scores >= least_percent * limits_[-1]))
            slots = np.searchsorted(-limits_, -scores[inside], side="right") - 1
            for slot in np.unique(slots):
                top = _top(scores, inside[slots == slot], negatives)
                # A limit that fills the array stands for its first place.
                yield {"anchor_id": own_id, "limit": limits_[slot], "negative_id": pack["ids"][top], "negative_score": scores[top]}

    with_limits = chosen.join(limits.withColumnRenamed("anchor_id", "vec_id"), "vec_id")
    found = each_pair(packed(with_limits, anchors_per_pack, _with_limits, "ids, labels, vectors, limits"), all_rows, in_slots,
                      "anchor_id long, limit long, negative_id long, negative_score long")
    slots = best(found, negatives, ["anchor_id", "limit"], "negative_id", "negative_score").groupBy("anchor_id").agg(
        # At most ``positives`` times ``negatives`` rows, best first.
        F.sort_array(F.collect_list(F.struct((-F.col("limit")).alias("slot"), "rank", "negative_id", "negative_score"))).alias("downward"))
    below = F.filter("downward", lambda x: -x["slot"] <= F.col("positive_score"))
    wanted = F.filter(F.slice(below, 1, negatives), lambda x: 100 * x["negative_score"] >= least_percent * F.col("positive_score"))
    return pairs.join(slots, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(wanted).alias("at", "row")).select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("row.negative_id").alias("negative_id"), "positive_score",
        F.col("row.negative_score").alias("negative_score"))
