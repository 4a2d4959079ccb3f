"""Where jobs keep intermediate and output tables.

Everything is placed under the shared folder the cluster names as its checkpoint
directory, never under a machine-local temporary folder, so that lost executors
or a restarted driver find the same files.
"""

from __future__ import annotations

import hashlib
import posixpath
import re
import uuid
import weakref
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession


_CONTEXT_FOLDER = re.compile(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}")


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder (``spark.checkpoint.dir``).

    When the session has none, one is set inside the session's warehouse folder,
    which clusters configure on shared storage, never a machine-local temporary
    folder.
    """
    found = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not found:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        spark.sparkContext.setCheckpointDir(posixpath.join(warehouse, "_rowsmith_checkpoints"))
        found = spark.sparkContext.getCheckpointDir()
    return found


def job_dir(spark: SparkSession, job: str, *keys: str) -> str:
    """A stable folder for ``job`` under the checkpoint folder, keyed by ``keys`` (e.g. input paths)."""
    digest = hashlib.sha1("\x00".join(keys).encode("utf-8")).hexdigest()[:16]
    base = (spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir(spark)).rstrip("/")
    # SparkContext.setCheckpointDir adds a random sub-folder per context; keep job
    # output beside it so that a new session with the same setting finds it again.
    if _CONTEXT_FOLDER.fullmatch(posixpath.basename(base)):
        base = posixpath.dirname(base)
    return posixpath.join(base, "rowsmith-jobs", job, digest)


def scratch_dir(spark: SparkSession) -> str:
    """A new folder under the shared checkpoint folder for tables written by this process."""
    base = checkpoint_dir(spark).rstrip("/")
    return posixpath.join(base, "rowsmith-tables", uuid.uuid4().hex)


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df`` by writing it once as a Parquet table in the shared folder.

    Unlike an eager ``checkpoint()``, which computes the plan once to count it and
    again to save it, the write computes the plan once; the table is then read
    back with column pruning and predicate pushdown. Being on the shared file
    system, it survives the loss of the executors that wrote it.
    """
    spark = df.sparkSession
    path = scratch_dir(spark)
    df.write.parquet(path)
    table = spark.read.schema(df.schema).parquet(path)
    _TABLES[id(table)] = (weakref.ref(table), path)
    return table


# Folders written by materialize() in this process, by the frame that reads them.
_TABLES: dict[int, tuple[weakref.ref, str]] = {}


def release(table: DataFrame) -> None:
    """Delete the files behind a frame that ``materialize`` returned, once nothing reads it any more.

    Frames from elsewhere are left alone: only folders made by this process are ever removed.
    """
    known, path = _TABLES.pop(id(table), (None, ""))
    if known is not None and known() is table:
        _delete(table.sparkSession, path)


def _delete(spark: SparkSession, path: str) -> None:
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


@contextmanager
def scratch_tables(spark: SparkSession) -> Iterator[None]:
    """Delete the tables that ``materialize`` wrote within the block when it ends.

    For jobs that have written their results by then, so that no copy of the data stays behind.
    """
    before = {path for _, path in _TABLES.values()}
    try:
        yield
    finally:
        for at, (_, path) in list(_TABLES.items()):
            if path not in before:
                del _TABLES[at]
                _delete(spark, path)
