"""Ranked search against scoring every document for every query."""

import math
import random
import re
from collections import Counter

import pytest

from sellscope.llm import ranking
from sellscope.llm.ranking import plan_sums, rank_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return WORD.findall("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))


def expected(documents, queries, k):
    found = {i: Counter(terms(t)) for i, t in documents if terms(t)}
    n_all, length = len(found), sum(sum(c.values()) for c in found.values())
    out = []
    for item, text in queries:
        scores = []
        for doc_id, own in found.items():
            m = 75 + (25 * sum(own.values()) * n_all) // length
            score = 0
            for w in terms(text):
                df = sum(w in c for c in found.values())
                score += math.floor(1000 * math.log((2 * n_all + 2) / (2 * df + 1))) * ((1_000_000_000 * own[w]) // (1000 * own[w] + 12 * m))
            scores.append((-score, doc_id))
        out += [(item, rank, doc_id, -s) for rank, (s, doc_id) in enumerate(sorted(x for x in scores if x[0])[:k], 1)]
    return out


@pytest.mark.parametrize("block", [500, 3])
def test_matches_scoring_every_pair(spark, monkeypatch, block):
    monkeypatch.setattr(ranking, "DOCUMENTS", 7)
    rng = random.Random(block)
    vocabulary = [f"w{i}" for i in range(30)] + ["Ünï", "É", "x1y2", "日本"]

    def text(n):
        return rng.choice([" ", ", ", "_", "-\n"]).join(rng.choice(vocabulary).replace("w", rng.choice("wW")) for _ in range(n))

    twin = text(12)
    documents = [(i, text(rng.randint(0, 40))) for i in range(150)] + [(200, None), (201, "..."), (202, twin), (203, twin)]
    queries = [(i, text(rng.randint(1, 15))) for i in range(12)] + [(20, None), (21, "!?"), (22, "unheard"), (23, "w1 w1 W1 w2")]
    got = rank_documents(spark.createDataFrame([(*d, 1) for d in documents], "doc_id long, text string, score int").repartition(6),
                         spark.createDataFrame(queries + queries[:1], "item_id long, text string"), k=5, block=block)
    assert sorted(map(tuple, got.collect())) == expected(documents, queries, 5)


def test_shared_sums_give_back_every_query():
    rng = random.Random(1)
    queries = [rng.sample(range(25), rng.randint(0, 12)) for _ in range(40)]
    sums, needs = plan_sums(queries)
    fresh = max(map(max, filter(None, queries))) + 1

    def leaves(x):
        return [x] if x < fresh else [leaf for part in sums[x - fresh] for leaf in leaves(part)]

    assert [sorted(leaf for x in need for leaf in leaves(x)) for need in needs] == [sorted(q) for q in queries]
    assert len(sums) + sum(map(len, needs)) < sum(map(len, queries)) * 0.8


def test_nothing_to_search(spark):
    empty, some = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "doc_id long, text string")
    assert rank_documents(empty, some.withColumnRenamed("doc_id", "item_id")).count() == 0
    assert rank_documents(some, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
    unnamed = spark.createDataFrame([(None, "a"), (1, "a b")], "doc_id long, text string")
    assert [r["doc_id"] for r in rank_documents(unnamed, some.withColumnRenamed("doc_id", "item_id")).collect()] == [1]
