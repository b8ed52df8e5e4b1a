"""Exact nearest vectors by inner product, for a set of query vectors against all vectors.

Vectors are rounded to whole numbers, so scores are exact and the same on every machine.
The candidates are dealt into shards of at most ``shard_rows`` vectors. Each shard is held
as one matrix while the queries stream past it in blocks; every tile (query block x
shard) is one matrix product, of which only the best ``k`` per query leave the task. These
short lists are then merged in a tree, ``FAN_IN`` lists at a time. No pair of vectors
becomes a row.

Defined results: vectors that are null, empty, or hold a null or non-finite component take no
part. If an id repeats, the vector that is least in array order stands for it. A query is
never its own neighbour. Equal scores rank by the smaller id. Vectors of different lengths
are compared only with their own length. With fewer than ``k`` candidates, all are returned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.session import scratch_path
from sellscope.sources.tables import read_table

SHARD_ROWS = 65_536
BLOCK = 512  # queries in one tile
STRIP = 8_192  # candidates in one tile
FAN_IN = 16


def whole_numbers(vector: Column, factor: int = 256) -> Column:
    """floor(factor * x) of every component, as long; null for a vector that can't take part."""
    usable = (F.size(vector) > 0) & F.forall(
        vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) != F.lit(float("inf")))
    )
    return F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * factor).cast("long")))


def tile_scores(queries: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products as whole numbers; floating-point products serve where they are exact."""
    reach = float(np.abs(queries).max(initial=0)) * float(np.abs(candidates).max(initial=0)) * queries.shape[1]
    if reach < 2**24:
        return (queries.astype(np.float32) @ candidates.T.astype(np.float32)).astype(np.int64)
    if reach < 2**53:
        return (queries.astype(np.float64) @ candidates.T.astype(np.float64)).astype(np.int64)
    if reach < 2**63:
        return queries @ candidates.T
    return (queries.astype(object) @ candidates.T.astype(object)).astype(np.int64)  # raises if a score needs more than 64 bits


def best_of_tile(scores: np.ndarray, query_ids: np.ndarray, ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query position, id, score) of the k best per row; ``ids`` ascend, which settles ties."""
    scores = np.where(query_ids[:, None] == ids[None, :], np.iinfo(np.int64).min + 1, scores)  # the least number that can be negated
    k = min(k, len(ids))
    edge = -np.partition(-scores, k - 1, axis=1)[:, k - 1 : k]
    above, level = scores > edge, scores == edge
    level &= np.cumsum(level, axis=1) <= k - above.sum(1, keepdims=True)
    rows, columns = np.nonzero((above | level) & (query_ids[:, None] != ids[None, :]))
    return rows, ids[columns], scores[rows, columns]


def _search(k: int):
    """Streams the rows of each shard: its candidates first, then all queries."""

    def answer(shard, ids, matrix, query_ids, queries):
        for i in range(0, len(ids), STRIP):
            rows, found, scores = best_of_tile(tile_scores(queries, matrix[i : i + STRIP]), query_ids, ids[i : i + STRIP], k)
            yield pd.DataFrame({"shard": shard, "query_id": query_ids[rows], "vec_id": found, "score": scores})

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, ids, parts = None, [], []
        matrix = None
        for batch in batches:
            for key, rows in batch.groupby("shard", sort=False):
                if key != shard:
                    shard, ids, parts, matrix = key, [], [], None
                own = rows[~rows["is_query"]]
                if len(own):
                    ids.append(own["vec_id"].to_numpy())
                    parts.append(np.stack(own["v"].to_numpy()))
                asked = rows[rows["is_query"]]
                if len(asked) and ids:
                    if matrix is None:
                        all_ids, matrix = np.concatenate(ids), np.concatenate(parts)
                    for i in range(0, len(asked), BLOCK):
                        block = asked.iloc[i : i + BLOCK]
                        yield from answer(key, all_ids, matrix, block["vec_id"].to_numpy(), np.stack(block["v"].to_numpy()))

    return search


def top_neighbours(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """query_id, rank, vec_id and score of the ``k`` best neighbours of every query vector.

    ``vectors`` has vec_id and v (an array of whole numbers); ``is_query`` tells which of
    them ask.
    """
    spark = vectors.sparkSession
    path = scratch_path(spark, "vectors")
    (
        vectors.where("vec_id is not null and v is not null")
        .groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("v").alias("v"))
        .withColumn("width", F.size("v"))
        .write.parquet(path)
    )
    stored = spark.read.parquet(path)
    counts = {r["width"]: r["n"] for r in stored.groupBy("width").agg(F.count("*").alias("n")).collect()}
    spread = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = max(spread, -(-max(counts.values(), default=1) // shard_rows))
    own = stored.select("width", F.pmod(F.xxhash64("vec_id"), F.lit(shards)).alias("part"), F.lit(False).alias("is_query"), "vec_id", "v")
    asked = stored.where(is_query).select(
        "width", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(shards - 1).cast("long"))).alias("part"), F.lit(True).alias("is_query"), "vec_id", "v"
    )
    lists = (
        own.union(asked)
        .select((F.col("width") * F.lit(shards) + F.col("part")).alias("shard"), "is_query", "vec_id", "v")
        .repartition(shards, "shard").sortWithinPartitions("shard", "is_query", "vec_id")
        .mapInPandas(_search(k), "shard long, query_id long, vec_id long, score long")
        .select("query_id", F.pmod("shard", F.lit(shards)).alias("part"), F.struct((-F.col("score")).alias("below"), "vec_id").alias("hit"))
    )
    while True:
        shards = -(-shards // FAN_IN)
        lists = (
            lists.groupBy("query_id", F.floor(F.col("part") / FAN_IN).alias("part"))
            .agg(F.slice(F.array_sort(F.collect_list("hit")), 1, k).alias("hits"))
        )
        if shards == 1:
            break
        lists = lists.select("query_id", "part", F.explode("hits").alias("hit"))
    ranked = lists.select("query_id", F.posexplode("hits").alias("rank", "hit"))
    return ranked.select("query_id", (F.col("rank") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.below")).alias("score"))


def top_neighbours_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector in ``embeddings``."""
    vectors = read_table(spark, base_dir, "embeddings").select("vec_id", whole_numbers(F.col("embedding")).alias("v"))
    return top_neighbours(vectors, F.col("vec_id") % 50 == 0)
