"""Connected components by alternating large-star and small-star.

Large-star joins every larger neighbour of a node to the least node around it;
small-star joins the smaller neighbours, and the node itself, to their least. Repeated,
they turn every component into a star around its least node. Each pass is a grouped
minimum and one join, so no task ever holds a component. Every round is written to the
shared checkpoint folder, which keeps plans short and survives lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellscope.session import scratch_path


def _least_around(pairs: DataFrame) -> DataFrame:
    """(v, m) for pairs (u, v): m is the least node among u and all v paired with it."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select((-F.col("u")).alias("key"), F.least("u", "m").alias("m"))
    # with a key of its own the join shuffles both sides, so Spark can split the many edges of a busy node
    return pairs.withColumn("key", -F.col("u")).join(least, "key").drop("key")


def _round(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    large = _least_around(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))  # here v < u again
    small = _least_around(large)
    out = small.select(F.col("v").alias("u"), F.col("m").alias("v")).union(small.select("u", F.col("m").alias("v")))
    return out.where("u != v").distinct()


def star_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (u, v); the component is its least node."""
    spark = edges.sparkSession
    root = scratch_path(spark, "stars")

    def write(df: DataFrame, k: int) -> tuple[DataFrame, tuple]:
        df.write.parquet(f"{root}/round={k}")
        back = spark.read.parquet(f"{root}/round={k}")
        return back, tuple(back.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())

    ordered = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).where("u != v").distinct()
    current, mark = write(ordered, 0)
    k = 0
    while mark[0]:
        k += 1
        current, new = write(_round(current), k)
        if new == mark:
            break
        mark = new
    leaves = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return leaves.union(current.select("v", "v")).distinct()
