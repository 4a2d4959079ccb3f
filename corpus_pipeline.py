"""Prepare a document corpus for training: drop junk, copies and test data, then encode what is left.

Each stage takes ``(spark, docs, data_dir)`` and works on all rows that the one before kept. ``data_dir`` is
the folder with the tables documents, labels and benchmark.

Rows without text are dropped as bad text. Rows without a doc_id are treated as documents of their own, and further columns
pass through all stages but the last. An empty table stays empty.
"""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm.decontaminate import phrase_finder
from rowsmith.llm.exact_dedup import drop_exact_duplicates
from rowsmith.llm.ngram_join import near_duplicates
from rowsmith.llm.quality import drop_low_quality
from rowsmith.llm.queries import tokenizer_file
from rowsmith.llm.sentencepieces import encode_documents
from rowsmith.workdir import materialize, release


def keep_good_text(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that look unlike those labelled good."""
    trusted = spark.read.parquet(posixpath.join(data_dir, "labels.parquet")).where("quality = 1")
    return drop_low_quality(docs, trusted)


def keep_one_of_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of the documents that differ only in white space."""
    return drop_exact_duplicates(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the first document of each group linked by a similarity of four fifths."""
    stay = near_duplicates(docs).where("doc_id <=> class_id").select(F.col("doc_id").alias("_id")).distinct()
    return docs.join(stay.hint("merge"), F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def drop_test_data(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents of which a twentieth or more are phrases of benchmark items."""
    find = phrase_finder(spark.read.parquet(posixpath.join(data_dir, "benchmark.parquet")))
    return docs.withColumn("_found", find(F.col("text"))).where("not _found.contaminated").drop("_found")


def encode(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The tokens of each document."""
    return encode_documents(docs, tokenizer_file("piece_bpe_32k.model"))


STAGES = [
    ("quality", keep_good_text),
    ("exact copies", keep_one_of_copies),
    ("near copies", keep_one_of_near_copies),
    ("test data", drop_test_data),
    ("tokens", encode),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``; each result is written and read again by the next."""
    docs = spark.read.parquet(posixpath.join(data_dir, "documents.parquet"))
    for _, stage in STAGES:
        before, docs = docs, materialize(stage(spark, docs, data_dir))
        release(before)
    return docs
