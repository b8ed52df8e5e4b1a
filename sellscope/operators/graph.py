"""Graph operators on DataFrames: connected components and pointer doubling.

Both iterate joins until a fixed point. Each round's result is written to the shared
checkpoint folder and read back, which cuts the lineage (plans stay small however many
rounds run) and lets a lost executor re-read the last round instead of recomputing all.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellscope.session import scratch_path


def _materialize(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def connected_components(vertices: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label each vertex with the least vertex of its connected component.

    ``vertices`` has one column ``v``; ``edges`` has ``src`` and ``dst`` (direction is
    ignored). Min-label propagation with pointer jumping: each round a vertex takes the
    least label among itself, its neighbours and its label's label, so labels travel
    along paths and jump along label chains; rounds stop when no label changes.
    """
    spark = vertices.sparkSession
    root = scratch_path(spark, "components")
    und = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    und = _materialize(und.where(F.col("src") != F.col("dst")).distinct(), f"{root}/edges")
    labels = _materialize(vertices.select("v").distinct().withColumn("label", F.col("v")), f"{root}/round=0")
    for i in range(1, max_rounds + 1):
        neighbour = und.join(labels.select(F.col("v").alias("dst"), F.col("label").alias("_nl")), "dst").groupBy("src").agg(
            F.min("_nl").alias("_nl")
        )
        step = labels.join(neighbour, labels["v"] == neighbour["src"], "left").select(
            "v", F.least("label", F.coalesce("_nl", "label")).alias("label")
        )
        jumped = step.join(step.select(F.col("v").alias("label"), F.col("label").alias("_ll")), "label", "left").select(
            "v", F.least("label", F.coalesce("_ll", "label")).alias("label")
        )
        new = _materialize(jumped, f"{root}/round={i}")
        changed = new.join(labels.withColumnRenamed("label", "_old"), "v").where(F.col("label") != F.col("_old")).limit(1).count()
        labels = new
        if changed == 0:
            return labels
    raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")


def follow_parents(nodes: DataFrame, rounds: int) -> DataFrame:
    """Pointer doubling on a parent function.

    ``nodes`` has ``v``, ``parent`` (never null: a root points to itself) and ``dist``
    (steps to the parent: 0 for a root's self-loop, else 1). After ``rounds`` rounds each
    row holds the ancestor 2**rounds steps up (stopping at roots) and the distance to it.
    """
    spark = nodes.sparkSession
    root = scratch_path(spark, "doubling")
    cur = _materialize(nodes.select("v", "parent", "dist"), f"{root}/round=0")
    for i in range(1, rounds + 1):
        up = cur.select(F.col("v").alias("parent"), F.col("parent").alias("_pp"), F.col("dist").alias("_pd"))
        nxt = cur.join(up, "parent").select("v", F.col("_pp").alias("parent"), (F.col("dist") + F.col("_pd")).alias("dist"))
        cur = _materialize(nxt, f"{root}/round={i}")
    return cur


def doubling_rounds(max_steps: int) -> int:
    """Rounds of doubling that cover ``max_steps`` steps."""
    return max(1, math.ceil(math.log2(max(2, max_steps))) + 1)
