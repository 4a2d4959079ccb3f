"""Corpus jobs over a folder of Parquet tables: each takes (spark, data_dir) and reads whole tables."""

from __future__ import annotations

import os
import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rowsmith.llm import chat_format, decontaminate, exact_dedup, main_text, ngram_join, personal_data, quality, sentencepieces, sliced_search, toxicity, warc
from rowsmith.workdir import scratch_dir


def tokenizer_file(name: str) -> str:
    """A file of the folder that the environment variable TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def archive_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive all pages as WARC files that store repeated payloads once, and list what the archives hold."""
    path = posixpath.join(scratch_dir(spark), "warc")
    warc.write_archives(_table(spark, data_dir, "pages"), path, created="2026-12-31T00:00:00Z")
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class and number of links of every document: texts that share four fifths of their five-word windows."""
    return ngram_join.near_duplicates(_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document consists of phrases of benchmark items, and of which items."""
    found = decontaminate.find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"), "contaminated", "spans")


def exact_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which one of those with the same text stays."""
    return exact_dedup.exact_duplicates(_table(spark, data_dir, "documents"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of the documents labelled good, and which ones to reject."""
    trusted = _table(spark, data_dir, "labels").where("quality = 1")
    return quality.score_quality(_table(spark, data_dir, "documents"), trusted)


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article of every page, without menus, adverts and comments."""
    return main_text.extract_pages(_table(spark, data_dir, "pages"))


def encoded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The tokens of every document under a SentencePiece model, and whether they decode to the same text."""
    return sentencepieces.encode_documents(_table(spark, data_dir, "documents"), tokenizer_file("piece_bpe_32k.model"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic, learned from labelled ones."""
    return toxicity.score_toxicity(_table(spark, data_dir, "documents"), _table(spark, data_dir, "labels"))


def conversation_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations for training, read them back from their tokens, and give digests of what was read."""
    path = tokenizer_file("byte_bpe_50k.json")
    turns = chat_format.read_turns(chat_format.format_turns(conversations, path), path)
    return chat_format.summarize_conversations(turns)


def documents_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emails, addresses, card and telephone numbers in every document, counted by the rules and listed with all found."""
    found = personal_data.find_personal_data(_table(spark, data_dir, "documents"))
    text = lambda spans: F.concat_ws(",", F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"].cast("string"), x["end"].cast("string"))))
    count = lambda kind: F.size(F.filter("sure_spans", lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(kind) for kind in personal_data.KINDS],
                        F.sha2(text("sure_spans"), 256).alias("base_sha256"), text("spans").alias("spans"))


def nearest_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 vectors of largest inner product for every twentieth of the embeddings, among all of them."""
    rows = _table(spark, data_dir, "embeddings")
    return sliced_search.search(sliced_search.build_index(rows), rows.where("vec_id % 20 = 0"), 20)
