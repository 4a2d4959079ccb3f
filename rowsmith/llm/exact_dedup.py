"""Exact deduplication by a tree merge of digest runs.

Every partition of the corpus is a run of (digest, best row) entries. Runs are merged in rounds: in each
round, groups of neighbouring runs exchange their entries by digest and keep one per digest, the one whose
row is to stay, so a text that fills a third of the corpus shrinks to one entry per run before it meets the
others. After the last round one run holds every digest once. All steps are DataFrame aggregations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rowsmith.workdir import materialize

# Runs that one merge takes in.
FAN_IN = 16


def bare_text(text: Column) -> Column:
    """The text without spaces, tabs and line breaks of any kind; null counts as empty."""
    return F.regexp_replace(F.coalesce(text.cast("string"), F.lit("")), "[\\x20\\x09-\\x0D]+", "")


def _merge_round(runs: DataFrame, fan_in: int) -> DataFrame:
    """Merge each group of ``fan_in`` runs, keeping the first entry of every digest.

    A digest stands for one text only if all its entries agree on length and second hash; the job stops
    if two differ.
    """
    merged = runs.groupBy("digest", F.floor(F.col("run") / fan_in).cast("int").alias("run")).agg(
        F.min("best").alias("best"), F.sum("rows").alias("rows"), F.min("proof").alias("proof"), F.max("proof").alias("_other"))
    agree = F.when(F.col("proof") == F.col("_other"), F.col("proof")).otherwise(
        F.raise_error(F.lit("two different texts have the same SHA-256 digest")).cast(runs.schema["proof"].dataType))
    return merged.select("digest", "run", "best", "rows", agree.alias("proof"))


def exact_duplicates(docs: DataFrame, fan_in: int = FAN_IN) -> DataFrame:
    """(doc_id, keep_id, group_size, kept, text_sha256) for every row of ``docs`` (doc_id, text, other columns).

    Texts are equal if they are once white space is deleted; null counts as empty. The row with the longest
    original text stays, then the smallest doc_id; a missing id comes last, and of rows that tie in both,
    exactly one has ``kept`` set. ``text_sha256`` is the digest of the text without white space.
    """
    bare = bare_text(F.col("text"))
    # The written table fixes which run and place each row has.
    entries = materialize(
        docs.select(F.col("doc_id").cast("long").alias("doc_id"), bare.alias("bare"),
                    F.coalesce(F.char_length(F.col("text").cast("string")), F.lit(0)).alias("length"))
        .select("doc_id", F.unhex(F.sha2("bare", 256)).alias("digest"),
                F.struct(F.octet_length("bare").alias("bytes"), F.xxhash64("bare").alias("hash")).alias("proof"),
                F.struct((-F.col("length")).alias("shorter"), F.col("doc_id").isNull().alias("no_id"), "doc_id",
                         F.monotonically_increasing_id().alias("place")).alias("best")))
    run = F.shiftright(F.col("best.place"), 33).cast("int")
    runs = entries.select("digest", "proof", "best", run.alias("run"), F.lit(1).cast("long").alias("rows"))
    last_run = entries.agg(F.max(run)).first()[0] or 0
    while True:
        runs = _merge_round(runs, fan_in)
        last_run //= fan_in
        if last_run == 0:
            break
    groups = materialize(runs.select("digest", F.col("best").alias("stays"), "rows"))
    return entries.join(groups, "digest").select(
        "doc_id", F.col("stays.doc_id").alias("keep_id"), F.col("rows").alias("group_size"),
        (F.col("best.place") == F.col("stays.place")).alias("kept"), F.lower(F.hex("digest")).alias("text_sha256"))


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``exact_duplicates`` keeps, with all their columns."""
    digest = F.sha2(bare_text(F.col("text")), 256)
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("text_sha256").alias("_sha"))
    rows = docs.withColumn("_digest", digest).withColumn("_length", F.coalesce(F.char_length("text"), F.lit(0)))
    met = rows.join(kept, rows["doc_id"].eqNullSafe(kept["_id"]) & (rows["_digest"] == kept["_sha"]))
    # Rows that share both id and text are one document; the longest of them stays, as above.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return met.groupBy("_digest", "_id").agg(F.max_by(whole, "_length").alias("_row")).select("_row.*")
