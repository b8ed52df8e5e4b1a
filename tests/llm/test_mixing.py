"""Budgets worked out by hand, and prefixes that respect them."""

from pyspark.sql import functions as F

from sellscope.llm.mixing import leaf_budgets, mix_sources


def test_siblings_make_up_for_a_scarce_source_before_others_do(spark):
    leaves = spark.createDataFrame([("p", "en", 10), ("p", "de", 500), ("q", "en", 500), ("q", "none", 500), ("r", "en", 500)], "d string, l string, supply long")
    budgets = leaf_budgets(leaves, ["d", "l"], {"d": {"p": 3, "q": 1, "r": 0}, "l": {"en": 1, "de": 1}}, 400, 1)
    # p gets 300 of 400: its English source has only 10, so the German one takes 290 and q stays at 100
    assert {(r["d"], r["l"]): round(r["budget"]) for r in budgets.collect()} == {("p", "en"): 10, ("p", "de"): 290, ("q", "en"): 50, ("q", "none"): 50}


def test_prefixes_fit_their_budget_and_epochs_are_whole(spark):
    rows = [(i, "scarce" if i < 20 else "ample", 5) for i in range(420)] + [(None, None, 0)]
    documents = spark.createDataFrame(rows, "doc_id long, source string, n long")
    args = {"levels": ["source"], "weights": {"source": {"scarce": 1, "ample": 7}}, "target_tokens": 1200}
    got = mix_sources(documents, F.col("n"), **args).cache()
    count = {(r["source"], r["epoch"]): r["count"] for r in got.groupBy("source", "epoch").count().collect()}
    # scarce: 150 of 1200 tokens, that is one pass of 100 and half of another; ample: 1050 of its 2000
    assert count == {("scarce", 1): 20, ("scarce", 2): 10, ("ample", 1): 210}
    again = mix_sources(documents.repartition(7), F.col("n"), **args)
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, got.collect()))
    assert mix_sources(documents.limit(0), F.col("n"), **args).isEmpty()
