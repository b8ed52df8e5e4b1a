"""Ranked lexical search: the best documents for many queries at once.

Queries share words, so they share work. From the queries of a block a plan of sums is mined: the pair
of words that most queries have in common becomes one shared sum, which can itself pair up with
further words or sums, until no pair occurs in two queries. The result is a directed graph
in which every shared set of words is added up once per document and then used by all
queries above it.

1. One pass over the documents counts, in each, all words and those of the queries.
2. From these counts come the statistics of the corpus and the weight of every word.
3. Each task scores blocks of documents along the plan and keeps the best ``k`` for each query;
   these short lists are merged in two steps. No pair of query and document becomes a row
   unless it is among the best of its task.

Words are runs of ASCII letters, digits and all characters beyond ASCII; only A-Z are
lowered. Scores are whole numbers: for every word of the query, repeats included, its weight times a
saturating share of its count in the document, which long documents need more of.

Defined results: queries and documents without words match nothing. Queries that repeat as a whole
are answered once. Documents without an id count in the statistics but are never returned. Rows
that repeat a doc_id are ranked one by one. Equal scores rank by the smaller id.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.session import scratch_path
from sellscope.sources.tables import read_table

QUERIES = 500  # queries planned and answered together; each block reads the documents once
DOCUMENTS = 512  # documents scored at once
LISTS = 64  # lists per query after the first merge
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def words(text: str | None) -> list[bytes]:
    """All words of a text in order, in UTF-8."""
    return (text or "").encode("utf-8", "replace").translate(_WORD_BYTES).split()


def plan_sums(queries: list[list[int]]) -> tuple[list[tuple[int, int]], list[list[int]]]:
    """Shared sums of the queries (lists of distinct numbers from 0 up), and what is left to add for each query.

    Sum i gets the next free number after the numbers in use and adds the two numbers given for it. It pays
    as soon as two queries need it.
    """
    holders: dict[int, set[int]] = defaultdict(set)
    for q, members in enumerate(queries):
        for x in members:
            holders[x].add(q)
    fresh = max(holders, default=-1) + 1
    shared = Counter(pair for members in queries for pair in combinations(sorted(x for x in members if len(holders[x]) > 1), 2))
    heap = [(-n, pair) for pair, n in shared.items() if n > 1]
    heapq.heapify(heap)
    needs, sums = [set(members) for members in queries], []
    while heap:
        n, (x, y) = heapq.heappop(heap)
        both = holders[x] & holders[y]
        if len(both) < 2:
            continue
        if len(both) < -n:  # some queries have put x or y into another sum since
            heapq.heappush(heap, (-len(both), (x, y)))
            continue
        new = fresh + len(sums)
        sums.append((x, y))
        holders[x] -= both
        holders[y] -= both
        holders[new] = both
        beside = Counter()
        for q in both:
            needs[q] -= {x, y}
            beside.update(needs[q])
            needs[q].add(new)
        for z, m in beside.items():
            if m > 1:
                heapq.heappush(heap, (-m, (z, new)))
    return sums, [sorted(x) for x in needs]


def _counted(vocabulary: dict[bytes, int]):
    """Per document: its number of words, and the numbers and counts of those in the vocabulary."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                found = words(text)
                own = Counter(filter(vocabulary.__contains__, found))
                rows.append((doc_id, len(found), [vocabulary[w] for w in own], list(own.values())))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "words", "counts"]).astype({"doc_id": "Int64"})

    return count


def weight(documents: int, holding: int) -> int:
    """The weight of a word that ``holding`` of the documents have."""
    return math.floor(1000 * math.log((2 * documents + 2) / (2 * holding + 1)))


def score_block(found: np.ndarray, counts: np.ndarray, sizes: np.ndarray, n: np.ndarray, weights: np.ndarray, documents: int, length: int,
                owners: np.ndarray, sums: list[tuple[int, int]], needs: list[list[int]]) -> np.ndarray:
    """Scores (query x document) of a block.

    ``found`` and ``counts`` hold the words of all documents in a row, ``sizes`` how many belong to
    each. ``owners`` names the word behind every number of the plan.
    """
    at = np.repeat(np.arange(len(n)), sizes)
    norm = 75 + (25 * n * documents) // length
    parts = np.zeros((len(weights), len(n)), np.int64)
    parts[found, at] = weights[found] * ((1_000_000_000 * counts) // (1000 * counts + 12 * norm[at]))
    values = np.empty((len(owners) + len(sums), len(n)), np.int64)
    values[: len(owners)] = parts[owners]
    for i, (x, y) in enumerate(sums, len(owners)):
        np.add(values[x], values[y], out=values[i])
    return np.stack([values[np.array(own, np.int64)].sum(0) for own in needs])


def _best(hits: pd.DataFrame, k: int) -> pd.DataFrame:
    """The k best rows of every query."""
    hits = hits.sort_values(["query", "score", "doc_id"], ascending=[True, False, True])
    return hits[hits.groupby("query").cumcount() < k]


def _scored(k: int, queries: int, *plan):
    """The best ``k`` documents of a task for every query."""

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = pd.DataFrame({"query": [], "doc_id": [], "score": []}, dtype="int64")
        least = np.zeros(queries, np.int64)  # a score has to reach this
        for batch in batches:
            for i in range(0, len(batch), DOCUMENTS):
                rows = batch.iloc[i : i + DOCUMENTS]
                found, counts = (np.concatenate(rows[c].to_numpy()).astype(np.int64) for c in ("words", "counts"))
                scores = score_block(found, counts, rows["words"].map(len).to_numpy(), rows["n"].to_numpy(), *plan)
                query, at = np.nonzero((scores > 0) & (scores >= least[:, None]))
                if len(query):
                    new = pd.DataFrame({"query": query, "doc_id": rows["doc_id"].to_numpy()[at], "score": scores[query, at]})
                    kept = _best(pd.concat([kept, new]), k)
                    full = kept.groupby("query")["score"].agg(["size", "min"]).query("size == @k")
                    least[full.index] = full["min"]
        yield kept

    return score


def _merged(lists: DataFrame, k: int, *groups) -> DataFrame:
    """Rows with their ``rank`` among the best k of each group."""
    order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "doc_id")
    return lists.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def rank_documents(documents: DataFrame, queries: DataFrame, k: int = 20, block: int = QUERIES) -> DataFrame:
    """item_id, rank, doc_id and score of the ``k`` best ``documents`` (doc_id, text) for each of ``queries`` (item_id, text)."""
    spark = documents.sparkSession
    root = scratch_path(spark, "ranking")
    result = f"item_id {queries.schema['item_id'].dataType.simpleString()}, rank int, doc_id long, score long"
    spark.createDataFrame([], result).write.parquet(f"{root}/answers/block=-1")
    documents = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    asked = queries.select("item_id", "text").distinct()
    blocks = -(-asked.count() // block)
    for b in range(blocks):
        own = asked.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b).orderBy("item_id", "text").select("item_id", "text").collect()
        items = [Counter(words(r["text"])) for r in own]
        vocabulary = {w: i for i, w in enumerate(sorted({w for item in items for w in item}))}
        # a word that a query repeats enters the plan once for each time
        places = {p: i for i, p in enumerate(sorted({(vocabulary[w], j) for item in items for w, n in item.items() for j in range(n)}))}
        sums, needs = plan_sums([[places[vocabulary[w], j] for w, n in item.items() for j in range(n)] for item in items])

        documents.mapInPandas(_counted(vocabulary), "doc_id long, n long, words array<int>, counts array<int>").where("n > 0").write.parquet(f"{root}/counts={b}")
        counted = spark.read.parquet(f"{root}/counts={b}")
        n_documents, length = counted.agg(F.count("*"), F.sum("n")).first()
        if not n_documents or not vocabulary:
            continue
        holding = dict(counted.select(F.explode("words").alias("word")).groupBy("word").count().collect())
        weights = np.array([weight(n_documents, holding.get(i, 0)) for i in range(len(vocabulary))], np.int64)

        plan = (weights, n_documents, length, np.array([word for word, _ in places]), sums, needs)
        lists = counted.where("doc_id is not null and size(words) > 0").mapInPandas(_scored(k, len(items), *plan), "query int, doc_id long, score long")
        lists = _merged(lists.withColumn("list", F.pmod(F.spark_partition_id(), F.lit(LISTS))), k, "query", "list").drop("rank", "list")
        names = spark.createDataFrame(list(enumerate(r["item_id"] for r in own)), f"query int, {result}".split(", rank")[0])
        _merged(lists, k, "query").join(names, "query").select("item_id", "rank", "doc_id", "score").write.parquet(f"{root}/answers/block={b}")
    return spark.read.schema(result).parquet(f"{root}/answers").select("item_id", "rank", "doc_id", "score")


def ranked_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 best ``documents`` for every item of ``benchmark``."""
    return rank_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "benchmark"))
