"""Copied passages are found with their places in both documents."""

import random

from sellscope.llm.passages import K, S, shared_passages


def test_a_copied_passage_is_found_in_a_long_document(spark):
    # random words made up for the test
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    short, long = rng.choices(words, k=200), rng.choices(words, k=20_000)
    long[12_000:12_060] = short[100:160]
    third = rng.choices(words, k=300) + short[100:160]
    texts = [(1, " ".join(short)), (2, " ".join(long)), (3, " ".join(third)), (4, None), (5, ""), (None, " ".join(short)), (6, "too short")]
    got = shared_passages(spark.createDataFrame(texts, "doc_id long, text string"), min_words=40).orderBy("doc_id").collect()
    slack = K - S  # the first and the last anchor lie at most so far from the passage's ends
    assert [(r["doc_id"], r["source_id"]) for r in got] == [(2, 1), (3, 1)]
    for row, start in zip(got, (12_000, 300), strict=True):
        assert row["start"] - row["source_start"] == start - 100
        assert start <= row["start"] <= start + slack and start + 60 - slack <= row["start"] + row["words"] <= start + 60


def test_no_documents_no_passages(spark):
    assert shared_passages(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
