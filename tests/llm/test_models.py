"""Quality and language models on texts made up for the test."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from sellscope.llm.language import UNKNOWN, label_documents
from sellscope.llm.language import held_out as language_held_out
from sellscope.llm.quality import ACCEPT, score_documents

WORDS = {
    "en": "the house is near the river and we walk there with our friends when the weather is good".split(),
    "de": "das Haus steht nahe am Fluss und wir gehen dort mit unseren Freunden wenn das Wetter schön ist".split(),
    "ru": "дом стоит у реки и мы ходим туда с друзьями когда хорошая погода".split(),
}


def _text(words, rng, n=40):
    return " ".join(rng.choices(words, k=n))


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(6)
    rows = [(i, _text(WORDS[lang], rng), lang, "x") for i in range(300) for lang in [("en", "de", "ru")[i % 3]]]
    odd = [(900, None, "en", "x"), (901, "", None, "x"), (902, "12 + 34", "de", None), (5, rows[5][1], "ru", "x"), (None, rows[0][1], None, "x")]
    return spark.createDataFrame(rows + odd, "doc_id long, text string, lang string, score string")


def test_languages_of_texts_that_were_not_learned_from(documents):
    got = label_documents(documents)
    assert got.count() == documents.count()
    rows = {r["doc_id"]: r for r in got.collect()}
    assert all(rows[i]["lang_pred"] == ("en", "de", "ru")[i % 3] for i in range(300))
    assert any(rows[i]["held_out"] for i in range(300)) and 0 < rows[1]["score"] <= 1
    assert [(rows[i]["lang_pred"], rows[i]["score"]) for i in (900, 901, 902)] == [(UNKNOWN, 0.0)] * 3


def test_spans_of_a_mixed_text(spark, documents):
    rng = random.Random(7)
    first, second = _text(WORDS["en"], rng), _text(WORDS["ru"], rng, 20)
    mixed = spark.createDataFrame([(1001, f"{first} {second}", None, None)], documents.schema)
    row = label_documents(documents.union(mixed)).where("doc_id = 1001").first()
    assert (row["lang_pred"], row["span_langs"], row["span_starts"]) == ("en", ["en", "ru"], [0, len(first) + 1])


def test_nothing_to_learn_from(spark, documents):
    unlabelled = documents.where(language_held_out(F.col("doc_id")))
    assert {r["lang_pred"] for r in label_documents(unlabelled).collect()} == {UNKNOWN}
    none = spark.createDataFrame([], "doc_id long, quality int")
    assert {(r["score"], r["predicted"]) for r in score_documents(documents, none).collect()} == {(ACCEPT, 1)}
    assert score_documents(documents.limit(0), none).isEmpty() and label_documents(documents.limit(0)).isEmpty()


def test_quality_follows_the_labels(spark, documents):
    rng = random.Random(8)
    bad = [(2000 + i, "$$$ CLICK " + _text(["BUY", "now!!!", "$$", "FREE", ">>>"], rng), "en", "x") for i in range(300)]
    whole = documents.unionByName(spark.createDataFrame(bad, documents.schema))
    labels = [(i, 1) for i in range(300)] + [(2000 + i, 0) for i in range(300)] + [(7, None), (None, 1), (8, 5), (9, 1)]
    got = score_documents(whole, spark.createDataFrame(labels, "doc_id long, quality int")).toPandas()
    assert len(got) == whole.count() and got["score"].between(0, 1).all()
    judged = got[got["held_out"] & got["doc_id"].notna() & ((got["doc_id"] < 300) | (got["doc_id"] >= 2000))]
    assert np.mean(judged["predicted"] == (judged["doc_id"] < 300)) > 0.97
