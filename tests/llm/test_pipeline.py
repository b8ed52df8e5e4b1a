"""Stages of the corpus pipeline keep the columns of the documents, also those named like their own."""

from corpus_pipeline import drop_near_duplicates, drop_repeated_lines, mix


def test_columns_named_like_those_of_a_stage_pass_through(spark):
    schema = "doc_id long, text string, lang string, source string, n_chars long, epoch string, removed_lines string"
    rows = [(1, "first line\nshared", "en", "a", 17, "x", "y"), (2, "shared", "en", "a", 6, "x", "y"), (3, None, None, None, None, "x", "y")]
    documents = spark.createDataFrame(rows, schema)
    cleaned = drop_repeated_lines(spark, documents, "")
    assert cleaned.schema.names == documents.schema.names
    assert sorted(map(tuple, cleaned.collect())) == [rows[0], rows[2]]
    mixed = mix(spark, documents, "")
    assert mixed.schema.names == documents.schema.names
    assert {(r["epoch"], r["removed_lines"]) for r in mixed.collect()} == {("x", "y")}


def test_repeated_ids_lose_no_clean_text(spark):
    words = " ".join(f"w{i}" for i in range(60))  # made-up texts
    rows = [(3, words, "a"), (7, words + " end", "b"), (7, "a clean text of its own with some more words", "c"), (8, "twice the same row and nothing else here", "d"),
            (8, "twice the same row and nothing else here", "d"), (None, words, "e"), (9, None, "f"), (10, "", "g")]
    got = drop_near_duplicates(spark, spark.createDataFrame(rows, "doc_id long, text string, key string"), "")
    assert got.columns == ["doc_id", "text", "key"]
    assert sorted(r["key"] for r in got.collect()) == ["a", "c", "d", "f", "g"]
    assert drop_near_duplicates(spark, got.limit(0), "").isEmpty()
