"""Vectors of whole numbers in packs, and work on every pair of a pack of queries and a pack of rows.

A pack is one row of a table that holds some thousand vectors as arrays. To compare queries with all vectors, each
pack of queries meets each pack of vectors in a task of its own. So memory is bounded by the size of two packs, every
task does about the same work, and a lost one is repeated alone. The comparisons, and what is shuffled for them, grow
with the number of queries times the number of vectors, as for any exact search.
"""

from __future__ import annotations

import io
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rowsmith.workdir import materialize

# Inner products of vectors of up to 8,192 components below this size fit 63 bits.
COMPONENT_LIMIT = 1 << 25
# Most tasks that pairs of packs are dealt to.
MOST_TASKS = 1 << 14


def whole_vectors(rows: DataFrame, scale: int, *columns: str) -> DataFrame:
    """(vec_id, vector, *columns) with each component x of ``embedding`` as floor(scale * x), x read as double.

    Rows without vec_id, without vector or with a component that is missing, not finite, or beyond ``COMPONENT_LIMIT``
    once scaled are left out. Of rows with the same vec_id, the least in the order of vector and ``columns`` stays.
    """
    scaled = lambda x: x.cast("double") * scale
    usable = F.col("vec_id").isNotNull() & F.coalesce(
        F.forall("embedding", lambda x: x.isNotNull() & (F.abs(scaled(x)) < COMPONENT_LIMIT)), F.lit(False))
    vectors = rows.where(usable).select(F.col("vec_id").cast("long").alias("vec_id"), F.struct(
        F.transform("embedding", lambda x: F.floor(scaled(x)).cast("int")).alias("vector"), *columns).alias("_row"))
    return vectors.groupBy("vec_id").agg(F.min("_row").alias("_row")).select("vec_id", "_row.*")


def store(array: np.ndarray) -> bytes:
    out = io.BytesIO()
    np.save(out, array)
    return out.getvalue()


def load(stored: bytes) -> np.ndarray:
    return np.load(io.BytesIO(stored))


def matrix(rows: pd.Series, dtype: type = np.int32) -> np.ndarray:
    """A row for each array of ``rows``; shorter ones end in zeros, which add nothing to an inner product."""
    lengths = rows.map(len).to_numpy()
    out = np.zeros((len(rows), lengths.max(initial=0)), dtype=dtype)
    out[np.arange(out.shape[1]) < lengths[:, None]] = np.concatenate([*rows, np.zeros(0, dtype)])
    return out


def packed(vectors: DataFrame, size: int, pack: Callable[[pd.DataFrame], dict[str, np.ndarray]], columns: str) -> DataFrame:
    """A written table with a row for about ``size`` vectors: ``pack``, its number from 0, and the binary ``columns``.

    ``pack`` makes these arrays from the rows of a pack, given in the order of vec_id.
    """
    vectors = materialize(vectors)
    packs = max(1, -(-vectors.count() // size))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        arrays = pack(rows.sort_values("vec_id", ignore_index=True))
        return pd.DataFrame({"pack": rows["_pack"].iloc[:1], **{name: [store(array)] for name, array in arrays.items()}})

    # A fixed number of partitions, as Spark would join small ones although each is a lot of work.
    numbered = vectors.withColumn("_pack", F.pmod(F.xxhash64("vec_id"), F.lit(packs)).cast("int")).repartition(min(packs, MOST_TASKS), "_pack")
    return materialize(numbered.groupBy("_pack").applyInPandas(build, "pack int, " + ", ".join(f"{c.strip()} binary" for c in columns.split(","))))


def each_pair(queries: DataFrame, rows: DataFrame, compare: Callable[[dict, dict], Iterator[dict]], schema: str) -> DataFrame:
    """What ``compare`` yields, as columns, for the arrays of each pack of ``queries`` with each pack of ``rows``."""
    counts = [max(1, table.agg(F.coalesce(F.max("pack") + 1, F.lit(0))).first()[0]) for table in (queries, rows)]
    tasks = min(2 * counts[0] * counts[1], MOST_TASKS)
    names = [part.split()[0] for part in schema.split(", ")]

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame(columns=names)]
        if len(left) and len(right):
            arrays = [{c: load(side[c].iloc[0]) for c in side.columns if c not in ("_query", "_row", "pack")} for side in (left, right)]
            found = [pd.DataFrame(part) for part in compare(*arrays)] or found
        return pd.concat(found, ignore_index=True)

    facing = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    left = queries.withColumns({"_query": F.col("pack"), "_row": facing(counts[1])})
    right = rows.withColumns({"_row": F.col("pack"), "_query": facing(counts[0])})
    left, right = (side.repartition(tasks, "_query", "_row").groupBy("_query", "_row") for side in (left, right))
    return left.cogroup(right).applyInPandas(run, schema)


def best(found: DataFrame, count: int, by: list[str], ident: str, score: str = "score", rank: str = "rank") -> DataFrame:
    """The ``count`` rows of highest ``score`` for each value of ``by``, ranked from 1; ties go to the smaller ``ident``."""
    order = Window.partitionBy(*by).orderBy(F.desc(score), F.asc(ident))
    return found.withColumn(rank, F.row_number().over(order)).where(F.col(rank) <= count)
