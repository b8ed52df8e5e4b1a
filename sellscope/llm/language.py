"""Language of whole texts, and of the spans inside mixed-language texts.

A word is a run of letters. Its script (from ranges of code points) narrows the
candidate languages to those whose training texts use that script; letter trigrams then
give each candidate a log-likelihood. A Viterbi pass over the words, with a penalty for
every switch of language, labels spans, so single odd words do not break a span. The
language of the document is the one that labels most letters; the score is its share.

The trigram table is learned from a bounded sample of labelled texts (``max_per_language``
per language, chosen by a hash of the id). Every text is labelled in full.

Defined results: a text that is null or holds no letters is ``und`` with score 0 and no
spans. With no labelled text at all, every document is ``und``. Ties go to the language
that sorts first.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.llm.sampling import among_least_hashes
from sellscope.sources.tables import read_table

UNKNOWN = "und"
BUCKETS = 1 << 16  # rows of the hashed trigram table
CHUNK = 1 << 20  # letters handled at once, which bounds memory on long texts

# First and last code point of the main ranges of each script.
SCRIPTS = {
    "latin": [(0x41, 0x24F), (0x1E00, 0x1EFF)],
    "greek": [(0x370, 0x3FF), (0x1F00, 0x1FFF)],
    "cyrillic": [(0x400, 0x52F)],
    "armenian": [(0x530, 0x58F)],
    "hebrew": [(0x590, 0x5FF)],
    "arabic": [(0x600, 0x6FF), (0x750, 0x77F)],
    "devanagari": [(0x900, 0x97F)],
    "bengali": [(0x980, 0x9FF)],
    "tamil": [(0xB80, 0xBFF)],
    "thai": [(0xE00, 0xE7F)],
    "georgian": [(0x10A0, 0x10FF)],
    "hangul": [(0x1100, 0x11FF), (0xAC00, 0xD7AF)],
    "kana": [(0x3040, 0x30FF)],
    "han": [(0x3400, 0x4DBF), (0x4E00, 0x9FFF), (0x20000, 0x2FA1F)],
}


@lru_cache(maxsize=1)
def _letter_tables() -> tuple[np.ndarray, np.ndarray]:
    """Per code point: its lower-case letter (0 if it is no letter) and the number of its script."""
    lower = np.fromiter((ord(chr(i).lower()[0]) if chr(i).isalpha() else 0 for i in range(0x110000)), dtype=np.uint32, count=0x110000)
    script = np.zeros(0x110000, dtype=np.uint8)
    for number, ranges in enumerate(SCRIPTS.values(), 1):
        for first, last in ranges:
            script[first : last + 1] = number
    return lower, script


def _trigrams(letters: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Table rows of the trigrams centred at the positions ``at``; non-letters count as 0."""
    a, b, c = (letters[at + d].astype(np.uint32) for d in (-1, 0, 1))
    mixed = a * np.uint32(2654435761) ^ b * np.uint32(2246822519) ^ c * np.uint32(3266489917)
    return (mixed ^ (mixed >> np.uint32(15))) & np.uint32(BUCKETS - 1)


def _letter_chunks(text: str):
    """(offset, letters with a 0 on both sides) of a text, cut between words where it is long."""
    lower, _ = _letter_tables()
    points = lower[np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)]
    start = 0
    while start < len(points):
        end = min(start + CHUNK, len(points))
        if end < len(points) and len(gap := np.flatnonzero(points[start:end] == 0)):
            end = start + int(gap[-1]) + 1
        yield start, np.concatenate([[0], points[start:end], [0]]).astype(np.uint32)
        start = end


@dataclass(frozen=True)
class LanguageModel:
    """Log-likelihoods by trigram row and language, and which scripts each language uses."""

    languages: list[str]
    table: np.ndarray
    scripts: np.ndarray
    switch_penalty: float = 12.0

    def words(self, text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Start, length and per-language scores of every word of one text."""
        lower_script = _letter_tables()[1]
        starts, lengths, scores = [], [], []
        for offset, letters in _letter_chunks(text):
            at = np.flatnonzero(letters)
            if not len(at):
                continue
            first = np.flatnonzero(np.diff(at, prepend=-1) > 1)
            words = np.add.reduceat(self.table[_trigrams(letters, at)], first, axis=0)
            allowed = self.scripts[lower_script[letters[at[first]]]]
            narrowed = np.where(allowed | ~allowed.any(1, keepdims=True), words, words.min(1, keepdims=True) - 20)
            starts.append(at[first] - 1 + offset)
            lengths.append(np.diff(first, append=len(at)))
            scores.append(narrowed)
        if not starts:
            return np.zeros(0, int), np.zeros(0, int), np.zeros((0, len(self.languages)))
        return np.concatenate(starts), np.concatenate(lengths), np.concatenate(scores)


def best_paths(scores: list[np.ndarray], penalty: float) -> list[np.ndarray]:
    """The most likely language of every word of many texts, side by side.

    Step t handles word t of all texts that have one, so the work per step is a few array
    operations, however many texts there are.
    """
    order = np.argsort([-len(s) for s in scores], kind="stable")
    sizes = np.array([len(scores[i]) for i in order])
    if not len(sizes) or not sizes[0]:
        return [np.zeros(0, np.int64) for _ in scores]
    active = np.searchsorted(-sizes, -np.arange(sizes[0]), side="left")  # texts longer than t
    base = np.concatenate([[0], np.cumsum(active)])
    flat = np.empty((base[-1], scores[0].shape[1]), np.float64)  # word t of text k lies at base[t] + k
    for k, i in enumerate(order):
        flat[base[: sizes[k]] + k] = scores[i]
    stay = np.ones(flat.shape, bool)
    best = np.zeros(len(flat), np.int64)
    state = flat[: active[0]].copy()
    final = np.empty((active[0], flat.shape[1]))
    for t in range(1, sizes[0] + 1):
        n = active[t] if t < sizes[0] else 0
        final[n : len(state)] = state[n:]
        if not n:
            break
        state = state[:n]
        top = state.argmax(1)
        moved = state[np.arange(n), top][:, None] - penalty
        here = slice(base[t], base[t] + n)
        stay[here] = state >= moved
        best[here] = top
        state = np.maximum(state, moved) + flat[here]
    label = final.argmax(1)
    path = np.empty(len(flat), np.int64)
    for t in range(sizes[0] - 1, -1, -1):
        n = active[t]
        here = slice(base[t], base[t] + n)
        path[here] = label[:n]
        label[:n] = np.where(stay[here][np.arange(n), label[:n]], label[:n], best[here])
    out: list = [None] * len(scores)
    for k, i in enumerate(order):
        out[i] = path[base[: sizes[k]] + k]
    return out


def label_texts(texts: list[str | None], model: LanguageModel) -> pd.DataFrame:
    """lang, score, span_langs and span_starts (code points) for each text."""
    rows = [(UNKNOWN, 0.0, [], [])] * len(texts)
    pending, size = [], 0

    def flush():
        for (i, starts, lengths, _), path in zip(pending, best_paths([p[3] for p in pending], model.switch_penalty), strict=True):
            share = np.bincount(path, weights=lengths, minlength=len(model.languages)) / lengths.sum()
            turns = np.flatnonzero(np.diff(path, prepend=-1))
            top = int(share.argmax())
            rows[i] = (model.languages[top], float(share[top]), [model.languages[x] for x in path[turns]], starts[turns].tolist())
        pending.clear()

    for i, text in enumerate(texts):
        if not text or not model.languages:
            continue
        starts, lengths, scores = model.words(text)
        if len(starts):
            pending.append((i, starts, lengths, scores))
            size += len(starts)
        if size > CHUNK:
            flush()
            size = 0
    flush()
    return pd.DataFrame(rows, columns=["lang", "score", "span_langs", "span_starts"])


def label_column(model: LanguageModel, text: Column) -> Column:
    @F.pandas_udf("lang string, score double, span_langs array<string>, span_starts array<long>")
    def label(part: pd.Series) -> pd.DataFrame:
        return label_texts(part.tolist(), model)

    return label(text)


def fit_languages(documents: DataFrame, max_per_language: int = 1_000, script_share: float = 0.01) -> LanguageModel:
    """Learn from the text and lang of at most ``max_per_language`` documents of each language."""
    known = documents.where("doc_id is not null and lang is not null and text is not null")
    by_hash = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    sizes = known.groupBy("lang").agg(F.count("*").alias("given"))
    sample = (
        known.select("doc_id", "lang").join(sizes, "lang").where(among_least_hashes(F.col("doc_id"), max_per_language, F.col("given")))
        .withColumn("_rank", F.row_number().over(by_hash)).where(F.col("_rank") <= max_per_language).select("doc_id").distinct()
    )

    def count(batches):
        script = _letter_tables()[1]
        for batch in batches:
            for lang, texts in batch.groupby("lang")["text"]:
                rows, scripts = np.zeros(BUCKETS), np.zeros(256)
                for _, letters in (chunk for text in texts for chunk in _letter_chunks(text)):
                    at = np.flatnonzero(letters)
                    rows += np.bincount(_trigrams(letters, at), minlength=BUCKETS)
                    scripts += np.bincount(script[letters[at]], minlength=256)
                both = np.concatenate([rows, scripts])
                used = np.flatnonzero(both)
                yield pd.DataFrame({"lang": lang, "row": used, "n": both[used]})

    # the sample has at most max_per_language ids per language, so it is small enough to broadcast
    counted = (
        known.select("doc_id", "lang", "text").join(F.broadcast(sample), "doc_id").select("lang", "text")
        .mapInPandas(count, "lang string, row long, n double")
        .groupBy("lang", "row").agg(F.sum("n").alias("n")).toPandas()
    )
    languages = sorted(counted["lang"].unique())
    sums = np.zeros((BUCKETS + 256, len(languages)))
    sums[counted["row"].to_numpy(int), [languages.index(x) for x in counted["lang"]]] = counted["n"]
    trigrams, scripts = sums[:BUCKETS] + 0.1, sums[BUCKETS:]
    return LanguageModel(
        languages,
        np.log(trigrams / trigrams.sum(0)).astype(np.float32),
        scripts >= script_share * np.maximum(scripts.sum(0), 1),
    )


def held_out(doc_id: Column) -> Column:
    """Documents that are never learned from, so that accuracy can be measured on them."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def label_documents(documents: DataFrame) -> DataFrame:
    """doc_id, held_out, lang_pred, score and the labelled spans of every document."""
    model = fit_languages(documents.where(~held_out(F.col("doc_id"))))
    labelled = documents.select("doc_id", label_column(model, F.col("text")).alias("_l"))
    return labelled.select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), F.col("_l.lang").alias("lang_pred"), "_l.score", "_l.span_langs", "_l.span_starts"
    )


def language_labels_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language of every document in ``documents``."""
    return label_documents(read_table(spark, base_dir, "documents"))
