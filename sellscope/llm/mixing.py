"""Mixing sources to target weights along a tree such as domain, language, source.

A token budget is passed down the tree: at every node the children share it by weight. A
child that cannot supply its share (all its documents, ``max_epochs`` times) gives what is left
to its siblings, by their weights; only what a whole subtree lacks goes back to the level
above. Each leaf then takes its budget from seeded epochs: full passes over its documents,
and of the next pass, in an order drawn anew for that epoch, the prefix that still fits.

Budgets are worked out on one row per leaf. The prefix becomes a single hash limit per leaf, so
the documents themselves are only filtered, never sorted or moved.

Defined results: null values of a level form a node of their own. Values without a weight
weigh 1; a weight of 0 leaves a subtree out. Documents without words are never chosen.
Rows that repeat a doc_id within a leaf are taken together. A prefix never exceeds its budget.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.session import scratch_path
from sellscope.sources.tables import read_table

LEVELS = ("domain", "lang", "source")
# Tables and lists teach less per token than running text; English is the main language.
WEIGHTS = {"domain": {"prose": 9.0, "table": 1.0}, "lang": {"en": 4.0, "de": 2.0, "fr": 2.0, "es": 2.0}}


def count_words(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def text_domain(text: Column) -> Column:
    """The kind of text: ``table`` if cells are divided by bars, else ``prose``."""
    return F.when(F.contains(text, F.lit(" | ")), "table").otherwise("prose")


def _weight(level: str, weights: dict) -> Column:
    given = weights.get(level, {})
    out = F.lit(1.0)
    for value, weight in given.items():
        out = F.when(F.col(level) == value, float(weight)).otherwise(out)
    return out


def share_budget(nodes: DataFrame, parents: list[str]) -> DataFrame:
    """Adds ``budget`` to siblings (``weight``, ``capacity``) that share ``available``.

    In the order in which siblings run dry, the fill level after each one is what remains
    over the weights that remain; the highest such level is the one that uses everything up.
    """
    # siblings are tree nodes, one row each, so a window never holds documents
    drying = Window.partitionBy(*parents, F.lit(0)).orderBy(F.col("capacity") / F.col("weight"), F.col("node"))
    everyone = Window.partitionBy(*parents, F.lit(0))
    dry = F.coalesce(F.sum("capacity").over(drying.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(drying.rowsBetween(0, Window.unboundedFollowing))
    return (
        nodes.withColumn("level_here", (F.col("available") - dry) / open_weight)
        .withColumn("fill", F.max("level_here").over(everyone))
        .withColumn("budget", F.least("capacity", F.greatest(F.lit(0.0), F.col("weight") * F.col("fill"))))
        .drop("level_here", "fill")
    )


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict, target_tokens: int | None, max_epochs: int) -> DataFrame:
    """Adds ``budget`` (tokens) to one row per leaf with its ``supply``."""
    weighed = leaves.where("supply > 0")
    for level in levels:
        weighed = weighed.where(_weight(level, weights) > 0)
    supply = weighed.agg(F.sum("supply")).first()[0] or 0
    target = float(min(supply if target_tokens is None else target_tokens, supply * max_epochs))
    above = None
    for depth in range(1, len(levels) + 1):
        path = levels[:depth]
        nodes = weighed.groupBy(*path).agg((F.sum("supply") * float(max_epochs)).alias("capacity")).withColumns(
            {"weight": _weight(path[-1], weights), "node": F.col(path[-1]).cast("string")}
        )
        if above is None:
            nodes = nodes.withColumn("available", F.lit(target))
        else:
            nodes = nodes.join(above, path[:-1])
        above = share_budget(nodes, path[:-1]).select(*path, F.col("budget").alias("available"))
    return weighed.join(above.withColumnRenamed("available", "budget"), levels)


def mix_sources(
    documents: DataFrame, tokens: Column, levels=LEVELS, weights: dict | None = None, target_tokens: int | None = None, max_epochs: int = 2, seed: int = 17
) -> DataFrame:
    """The chosen documents with their columns and ``epoch`` (from 1), one row per pass.

    ``levels`` maps or lists the tree's levels from the top: a list of column names, or a dict of
    level names to columns. ``target_tokens`` defaults to all tokens of the weighed leaves.
    """
    spark = documents.sparkSession
    root = scratch_path(spark, "mixing")
    columns = levels if isinstance(levels, dict) else {name: F.col(name) for name in levels}
    names = [f"level_{name}" for name in columns]
    weights = {f"level_{name}": w for name, w in (WEIGHTS if weights is None else weights).items()}
    values = {f"level_{name}": F.coalesce(c.cast("string"), F.lit("\0")) for name, c in columns.items()}
    documents_in = F.struct(*documents.columns).alias("document")

    documents.select(*[c.alias(n) for n, c in values.items()], "doc_id", tokens.alias("tokens")).where("tokens > 0").write.parquet(f"{root}/sizes")
    sizes = spark.read.parquet(f"{root}/sizes")
    leaves = sizes.groupBy(*names).agg(F.sum("tokens").alias("supply"), F.count("*").alias("rows"))
    leaf_budgets(leaves, names, weights, target_tokens, max_epochs).select(
        *names,
        F.floor(F.col("budget") / F.col("supply") + 1e-9).alias("full"),
        F.ceil(F.sqrt("rows")).alias("buckets"),
        "budget", "supply",
    ).withColumn("rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("full") * F.col("supply"))).write.parquet(f"{root}/leaves")
    plan = spark.read.parquet(f"{root}/leaves")

    # A leaf's prefix: whole buckets of the hash range first, then single rows of the bucket where it ends.
    # With as many buckets as rows in a bucket, neither step sorts more than the square root of a leaf's rows.
    draw = F.xxhash64(F.lit(seed), F.col("full"), F.col("doc_id"))
    bucket = F.floor((F.shiftrightunsigned(draw, 11) / F.lit(float(1 << 53))) * F.col("buckets"))
    place = F.shiftrightunsigned(draw, 11)
    drawn = sizes.join(plan, names).select(*names, "tokens", "rest", bucket.alias("bucket"), place.alias("place"))
    so_far = Window.partitionBy(*names).orderBy("bucket")
    filled = drawn.groupBy(*names, "rest", "bucket").agg(F.sum("tokens").alias("tokens")).withColumn("upto", F.sum("tokens").over(so_far))
    # written, as the join would otherwise gather all rows of a leaf where the window left this one
    filled.where("upto > rest and upto - tokens <= rest").select(*names, "bucket", (F.col("upto") - F.col("tokens")).alias("before")).write.parquet(f"{root}/last")
    last = spark.read.parquet(f"{root}/last")
    within = Window.partitionBy(*names).orderBy("place")
    cut = (
        drawn.join(last, [*names, "bucket"]).withColumn("upto", F.col("before") + F.sum("tokens").over(within))
        .where("upto > rest").groupBy(*names).agg(F.min("place").alias("limit"))
    )
    plan.join(cut, names, "left").select(*names, "full", F.coalesce("limit", F.lit(0)).alias("limit")).write.parquet(f"{root}/chosen")
    # read back, its size is known: while it is small, Spark sends it to the documents instead of moving them by leaf
    chosen = spark.read.parquet(f"{root}/chosen")
    passes = F.col("full") + (place < F.col("limit")).cast("long")
    return (
        documents.select(*[c.alias(n) for n, c in values.items()], "doc_id", tokens.alias("tokens"), documents_in)
        .where("tokens > 0").join(chosen, names)
        .withColumn("passes", passes).where("passes > 0")
        .select("document.*", F.explode(F.sequence(F.lit(1).cast("long"), F.col("passes"))).alias("epoch"))
    )


def mixed_documents(documents: DataFrame) -> DataFrame:
    """``documents`` mixed by the default tree and weights, counting words as tokens."""
    levels = {"domain": text_domain(F.col("text")), "lang": F.col("lang"), "source": F.col("source")}
    return mix_sources(documents, count_words(F.col("text")), levels)


def mixed_sources_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Which documents enter the training mixture, and how often: one row per document and epoch."""
    documents = read_table(spark, base_dir, "documents")
    return mixed_documents(documents).select("doc_id", text_domain(F.col("text")).alias("domain"), "lang", "source", count_words(F.col("text")).alias("tokens"), "epoch")
