"""Passages that documents share, and where they lie in each, with DataFrame functions only.

Closed syncmers of ``K`` words are chosen by their own words alone, so a copied passage has the
same anchors in every document, at the same distances. Every anchor is traced to the document
where it first occurs. Anchors of one document that lead to the same earlier document with the
same shift are one passage, as long as none is more than ``GAP`` words from the next.

An anchor is compared with its first occurrence only, never with all others, so a passage
that thousands of documents share costs one row per anchor and document.

Defined results: null and empty texts have no passages. Words are those of the fingerprints. Rows that repeat a
doc_id are read as one document. A passage that repeats within its own document is not reported, and
a document without an id takes no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sellscope.llm.fingerprints import anchors
from sellscope.session import scratch_path

K, S = 8, 4
GAP = 2 * K


def shared_passages(documents: DataFrame, min_words: int = 50) -> DataFrame:
    """doc_id, start and words of each passage, and source_id and source_start of where it first occurs.

    Positions count words from 0. Passages of fewer than ``min_words`` words are left out.
    """
    spark = documents.sparkSession
    path = scratch_path(spark, "anchors")
    documents.where("doc_id is not null").select("doc_id", F.explode(anchors(F.col("text"), K, S)).alias("anchor")).select(
        F.col("doc_id").cast("long").alias("doc_id"), F.col("anchor.position").alias("position"), F.col("anchor.hash").alias("hash")
    ).write.parquet(path)
    found = spark.read.parquet(path)
    place = F.struct("doc_id", "position")
    first = found.groupBy("hash").agg(F.min(place).alias("first"), F.max("doc_id").alias("last")).where("first.doc_id < last").select("hash", "first")
    traced = found.join(first, "hash").where("doc_id != first.doc_id").select(
        "doc_id", "position", F.col("first.doc_id").alias("source_id"), (F.col("position") - F.col("first.position")).alias("shift")
    )
    passage = ["doc_id", "source_id", "shift"]
    in_order = Window.partitionBy(*passage).orderBy("position")
    begins = F.coalesce(F.col("position") - F.lag("position").over(in_order) > GAP, F.lit(True))
    runs = traced.withColumn("begins", begins.cast("int")).withColumn("run", F.sum("begins").over(in_order))
    return (
        runs.groupBy(*passage, "run").agg(F.min("position").alias("start"), (F.max("position") - F.min("position") + K).alias("words"))
        .where(F.col("words") >= min_words).select("doc_id", "start", "words", "source_id", (F.col("start") - F.col("shift")).alias("source_start"))
    )
