"""Document quality scores learned from preferences between documents.

A Bradley-Terry model gives every document a strength ``w . x`` from text statistics
``x``: which characters it has, how its words and lines run, and its wording, that is whether its pairs of
neighbouring words are rather found in good or in bad documents. A document labelled good should beat one labelled bad with
probability ``sigmoid(w . (x_good - x_bad))``. The weights are fitted by logistic loss
on feature differences. The acceptance threshold is a quantile of the strengths: the
share of bad labels among all labels is the share of documents to reject. Scores are
scaled so that this threshold is always ``ACCEPT``.

Only a bounded sample of labelled documents is used for fitting
(``max_per_class`` of each label, chosen by a hash of the id); every document is scored
over its whole text. One half of the sample teaches the wording, the other half the weights, so that no
document is judged by its own words. If a half lacks one of the labels, the wording is left out.

Defined results: a null or empty text is scored like any other (all its statistics are
zero). Labels that are null or not 0/1 are ignored; a document labelled twice counts
twice. If one of the two labels never occurs there is nothing to learn, and every
document gets exactly ``ACCEPT``, so nothing is rejected.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.llm.sampling import among_least_hashes
from sellscope.session import scratch_path
from sellscope.sources.tables import read_table

ACCEPT = 0.7
PAIRS = 1 << 18  # rows of the hashed table of word pairs
WINDOW = 100  # words per window when measuring how often words repeat
_PUNCTUATION = b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"


def _byte_classes() -> np.ndarray:
    """One column per class of bytes; a text's byte counts times this gives class counts."""
    single = [bytes([c]) for c in _PUNCTUATION]
    groups = [b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t", b"\n", bytes(range(128, 256))]
    table = np.zeros((256, len(single) + len(groups)))
    for column, members in enumerate(single + groups):
        table[list(members), column] = 1.0
    return table


_CLASSES = _byte_classes()


def word_pairs(words: list[str]) -> np.ndarray:
    """Table rows of all pairs of neighbouring words."""
    hashes = np.fromiter((zlib.crc32(w.encode("utf-8", "replace")) for w in words), np.uint32, len(words))
    mixed = hashes[:-1] * np.uint32(2654435761) ^ hashes[1:]
    return (mixed ^ (mixed >> np.uint32(15))) & np.uint32(PAIRS - 1)


def text_features(text: str | None, wording: np.ndarray) -> np.ndarray:
    """Statistics of one whole text: byte class shares, word lengths, repetition, size and wording.

    ``wording`` has a value for each row of word pairs: above 0 if good documents have them more often.
    """
    text = text or ""
    raw = np.frombuffer(text.encode("utf-8", "replace"), dtype=np.uint8)
    shares = (np.bincount(raw, minlength=256) @ _CLASSES) / max(1, len(raw))
    words = text.split()
    n = len(words)
    distinct = sum(len(set(words[i : i + WINDOW])) for i in range(0, n, WINDOW)) / max(1, n)
    lines = text.split("\n")
    rest = [distinct, min(len(text) / max(1, n), 50.0) / 10, len(set(lines)) / len(lines), np.log1p(n) / 10, np.log1p(n / len(lines)) / 10]
    rest.append(float(wording[word_pairs(words)].mean()) if n > 1 else 0.0)
    return np.concatenate([np.sqrt(shares), rest])


@dataclass(frozen=True)
class QualityModel:
    """Fitted weights on standardised features, and the strength that a document must reach."""

    mean: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    threshold: float
    wording: np.ndarray

    def strength(self, features: np.ndarray) -> np.ndarray:
        return np.clip((features - self.mean) / self.scale, -8, 8) @ self.weights

    def score(self, features: np.ndarray) -> np.ndarray:
        """Between 0 and 1; ``ACCEPT`` exactly at the threshold."""
        z = self.strength(features) - self.threshold + np.log(ACCEPT / (1 - ACCEPT))
        return np.where(z == np.log(ACCEPT / (1 - ACCEPT)), ACCEPT, 1 / (1 + np.exp(-np.clip(z, -500, 500))))


def fit_preferences(good: np.ndarray, bad: np.ndarray, bad_share: float, wording: np.ndarray, pairs: int = 40_000, ridge: float = 1e-3, steps: int = 25, seed: int = 7) -> QualityModel:
    """Fit on ``pairs`` random (good, bad) pairs by Newton steps on the logistic loss."""
    width = len(text_features("", wording))
    if not len(good) or not len(bad):
        return QualityModel(np.zeros(width), np.ones(width), np.zeros(width), 0.0, wording)
    both = np.vstack([good, bad])
    mean, scale = both.mean(0), both.std(0) + 1e-3
    good, bad = (np.clip((x - mean) / scale, -8, 8) for x in (good, bad))
    rng = np.random.default_rng(seed)
    diff = good[rng.integers(len(good), size=pairs)] - bad[rng.integers(len(bad), size=pairs)]
    w = np.zeros(diff.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(diff @ w, -30, 30)))
        gradient = diff.T @ (1 - p) / pairs - ridge * w
        curvature = (diff * (p * (1 - p))[:, None]).T @ diff / pairs + ridge * np.eye(len(w))
        step = np.linalg.solve(curvature, gradient)
        w = w + step
        if np.abs(step).max() < 1e-6:
            break
    strengths = np.concatenate([good @ w, bad @ w])
    mass = np.concatenate([np.full(len(good), (1 - bad_share) / len(good)), np.full(len(bad), bad_share / len(bad))])
    order = np.argsort(strengths, kind="stable")
    cut = int(np.searchsorted(np.cumsum(mass[order]), bad_share - 1e-12)) + 1
    around = strengths[order][cut - 1 : cut + 1]
    return QualityModel(mean, scale, w, float(around.mean()), wording)


def features_column(text: Column, wording: np.ndarray) -> Column:
    @F.pandas_udf("array<double>")
    def features(texts: pd.Series) -> pd.Series:
        return texts.map(lambda text: text_features(text, wording))

    return features(text)


def score_column(model: QualityModel, text: Column) -> Column:
    """The quality score of a text column, computed in batches on the executors."""

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        if texts.empty:
            return pd.Series([], dtype="float64")
        return pd.Series(model.score(np.stack([text_features(t, model.wording) for t in texts])))

    return score(text)


def fit_wording(sample: DataFrame) -> np.ndarray:
    """For each row of word pairs, the log of how much more often good documents of ``sample`` (label, text) have it."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros((2, PAIRS), np.int32)
        for batch in batches:
            for label, text in zip(batch["label"], batch["text"], strict=True):
                counts[label, np.unique(word_pairs((text or "").split()))] += 1
        used = np.flatnonzero(counts.any(0))
        yield pd.DataFrame({"row": used, "bad": counts[0, used], "good": counts[1, used]})

    # at most one row for each of the table's rows
    found = sample.select("label", "text").mapInPandas(count, "row long, bad long, good long").groupBy("row").agg(F.sum("bad").alias("bad"), F.sum("good").alias("good")).toPandas()
    wording = np.zeros(PAIRS, np.float32)
    wording[found["row"].to_numpy(int)] = np.log((found["good"] + 0.5) / (found["bad"] + 0.5))
    return wording


def fit_quality(documents: DataFrame, labels: DataFrame, max_per_class: int = 5_000) -> QualityModel:
    """Fit on at most ``max_per_class`` documents of each label (0 bad, 1 good)."""
    spark = documents.sparkSession
    path = scratch_path(spark, "quality-sample")
    marked = labels.select("doc_id", F.col("quality").cast("int").alias("label")).where("doc_id is not null and label in (0, 1)")
    counts = {r["label"]: r["n"] for r in marked.groupBy("label").agg(F.count("*").alias("n")).collect()}
    bad, good = (
        marked.where((F.col("label") == k) & among_least_hashes(F.col("doc_id"), max_per_class, F.lit(counts.get(k, 1))))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_per_class)
        for k in (0, 1)
    )
    # at most 2 * max_per_class rows of two numbers, so small enough to broadcast
    (
        documents.select("doc_id", "text").join(F.broadcast(bad.union(good)), "doc_id")
        .select("label", "text", F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2)).alias("half")).write.parquet(path)
    )
    sample = spark.read.parquet(path)
    split = sample.select("half", "label").distinct().count() == 4
    wording = fit_wording(sample.where("half = 0")) if split else np.zeros(PAIRS, np.float32)
    rows = (sample.where("half = 1") if split else sample).select("label", features_column(F.col("text"), wording).alias("x")).toPandas()
    strong, weak = (np.array(rows.loc[rows["label"] == k, "x"].tolist()) for k in (1, 0))
    return fit_preferences(strong, weak, counts.get(0, 0) / max(1, sum(counts.values())), wording)


def held_out(doc_id: Column) -> Column:
    """Documents whose labels are never learned from, so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def score_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """doc_id, held_out, score and predicted (1 from ``ACCEPT`` on) for every document."""
    model = fit_quality(documents, labels.where(~held_out(F.col("doc_id"))))
    return documents.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), score_column(model, F.col("text")).alias("score")).withColumn(
        "predicted", (F.col("score") >= ACCEPT).cast("int")
    )


def quality_scores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document in ``documents``, learned from ``labels``."""
    return score_documents(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def accepted_documents(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents, with all their columns, that the classifier accepts."""
    model = fit_quality(documents, labels)
    return documents.where(score_column(model, F.col("text")) >= ACCEPT)
