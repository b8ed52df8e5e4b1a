"""A training corpus from raw documents: five stages, each on all that the one before has kept.

Every stage is written as Parquet to the shared checkpoint folder and read again, so a lost
executor repeats part of one stage at most. All but the last stage return the columns of their input,
whatever their names. The last one returns token ids.

Defined results: empty and null texts are documents too, unless the classifier rejects them. An id that repeats
with another text is another document; rows that repeat both id and text count once from the third stage on.
Without documents there are no sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.llm.lines import without_repeated_lines
from sellscope.llm.mixing import mixed_documents
from sellscope.llm.near_duplicates import without_near_duplicates
from sellscope.llm.packing import training_sequences
from sellscope.llm.quality import accepted_documents
from sellscope.session import scratch_path
from sellscope.sources.tables import read_table


def accept_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the documents that the quality classifier accepts."""
    return accepted_documents(docs, read_table(spark, sf_dir, "labels"))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes out lines that occur earlier; a document of which nothing is left goes."""
    given = docs.withColumnRenamed("removed_lines", "given_removed_lines")
    cleaned = without_repeated_lines(given).where((F.size("removed_lines") == 0) | (F.trim("text") != ""))
    sized = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned
    return sized.select(*given.columns).toDF(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group of near duplicates."""
    return without_near_duplicates(docs)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Draws kinds of text, languages and sources by weight; scarce ones may come twice."""
    given = docs.withColumnRenamed("epoch", "given_epoch")
    return mixed_documents(given).select(*given.columns).toDF(*docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Builds training sequences of at most 1024 tokens from all documents."""
    return training_sequences(docs)


STAGES = [
    ("quality classifier", accept_quality),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", drop_near_duplicates),
    ("source mixing", mix),
    ("best-fit packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; the result has the token ids and doc_ids of every training sequence."""
    root = scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{root}/stage={number}")
        docs = spark.read.parquet(f"{root}/stage={number}")
    return docs
