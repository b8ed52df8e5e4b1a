"""Aligning the tokens of two vocabularies over the same texts.

Both vocabularies cut a text into tokens that cover its bytes. Where tokens of both end at the
same byte, the text falls into groups; within a group, every pair of overlapping tokens is a link. How
often two ids are linked over the whole corpus tells which ids correspond.

A document is read in byte ranges. Tokens depend on their word, so a range is encoded with the whole
words at its edges, and each token belongs to the range in which it ends. What a range yields
is a ``Fragment``: an open head up to its first common end, closed groups, and an open tail. Joining
two neighbours closes the group between them and is associative, so the fragments of a very
long document, made by many tasks, are joined in a tree. A shorter document is a single fragment.

Link counts of the most frequent pairs, at most ``FREQUENT``, are sent to the tasks that sum them up
per document; rarer pairs are joined by a shuffle.

Defined results: a text that is null, empty, or not given back byte for byte by both vocabularies has
no tokens, and all its counts are 0. Repeated rows and ids count and are returned one by one.
"""

from __future__ import annotations

import hashlib
import os
import pickle
import re
from collections.abc import Iterator
from functools import lru_cache, reduce
from typing import NamedTuple

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.llm.tokens import fast_encoding, text_ids
from sellscope.session import scratch_path
from sellscope.sources.tables import read_table

RANGE = 1 << 16  # characters
FAN_IN = 8  # fragments joined at once
FREQUENT = 1 << 20  # pairs of ids whose counts are sent to all tasks: 24 MB
LINKS = 1 << 20  # links counted at once
_ID = "<u2"  # both vocabularies have fewer than 65,536 ids
_CUT = re.compile(r"(?<=\w) (?=\w)")  # neither vocabulary has tokens that reach over such a space from the left
_ALIGNED = "row long, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, a binary, b binary"


class Tokens(NamedTuple):
    ids: np.ndarray
    ends: np.ndarray  # byte at which each token ends

    def between(self, start: int, stop: int) -> Tokens:
        """Tokens that end after ``start`` and up to ``stop``."""
        i, j = np.searchsorted(self.ends, (start, stop), "right")
        return Tokens(self.ids[i:j], self.ends[i:j])

    def __add__(self, other: Tokens) -> Tokens:
        return Tokens(np.concatenate([self.ids, other.ids]), np.concatenate([self.ends, other.ends]))


class Vocabulary(NamedTuple):
    pieces: list[bytes]  # of every id
    sizes: np.ndarray

    def tokens(self, ids: np.ndarray, text: bytes) -> Tokens | None:
        """The tokens, if they give the text back."""
        same = b"".join(map(self.pieces.__getitem__, ids.tolist())) == text
        return Tokens(ids.astype(np.int64), np.cumsum(self.sizes[ids])) if same else None


@lru_cache(maxsize=2)
def _vocabularies(folder: str) -> tuple[Vocabulary, Vocabulary, sentencepiece.SentencePieceProcessor]:
    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    names = [model.id_to_piece(i) for i in range(model.get_piece_size())]
    pieces = [bytes([int(p[3:-1], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(names)]
    bytewise = fast_encoding(folder, False)
    own = [bytewise.decode_single_token_bytes(i) for i in range(bytewise.max_token_value + 1)]
    return *(Vocabulary(p, np.array([len(x) for x in p])) for p in (own, pieces)), model


def encode_both(piece: str, folder: str) -> tuple[Tokens, Tokens] | None:
    """Tokens of a piece that begins with a space, by both vocabularies; None if one of them changes it."""
    a, b, model = _vocabularies(folder)
    text = piece.encode()
    first = a.tokens(text_ids(piece, folder, marks=False), text)
    second = b.tokens(np.array(model.encode(piece[1:]), np.int64), text)  # this one puts a space before every text
    return (first, second) if first and second else None


class Groups(NamedTuple):
    """Closed groups: their text form, how many groups and tokens there are, and the ids of both sides of every link."""

    text: str = ""
    n: int = 0
    n_a: int = 0
    n_b: int = 0
    a: np.ndarray = np.zeros(0, np.int64)
    b: np.ndarray = np.zeros(0, np.int64)

    def __add__(self, other: Groups) -> Groups:
        text = ";".join(filter(None, (self.text, other.text)))
        return Groups(text, self.n + other.n, self.n_a + other.n_a, self.n_b + other.n_b, np.append(self.a, other.a), np.append(self.b, other.b))


@lru_cache(maxsize=2)
def _written(size: int) -> list[str]:
    """Every id behind the three marks that can stand before it."""
    return [f"{mark}{i}" for mark in ",;|" for i in range(size)]


def closed(a: Tokens, b: Tokens, common: np.ndarray) -> Groups:
    """The groups of tokens that end at the ``common`` places, the last of which ends them all."""
    ends = np.sort(np.concatenate([a.ends, b.ends]), kind="stable")
    ends = ends[np.append(ends[1:] > ends[:-1], True)]  # each stretch between two ends lies in one token of either side
    links = a.ids[np.searchsorted(a.ends, ends)], b.ids[np.searchsorted(b.ends, ends)]
    group_a, group_b = np.searchsorted(common, a.ends), np.searchsorted(common, b.ends)
    size = max(16, int(max(a.ids.max(), b.ids.max())).bit_length())
    marked_a = a.ids + (np.diff(group_a, prepend=-1) > 0) * (1 << size)
    marked_b = b.ids + (np.diff(group_b, prepend=-1) > 0) * (2 << size)
    order = np.argsort(np.concatenate([2 * group_a, 2 * group_b + 1]), kind="stable")
    text = "".join(map(_written(1 << size).__getitem__, np.concatenate([marked_a, marked_b])[order].tolist()))
    return Groups(text[1:], len(common), len(a.ids), len(b.ids), *links)


class Fragment(NamedTuple):
    """The alignment of a byte range. Without a common end in it, all tokens are in the head."""

    head: tuple[Tokens, Tokens]
    groups: Groups
    tail: tuple[Tokens, Tokens] | None  # None without a common end

    def __add__(self, other: Fragment) -> Fragment:
        if self.tail is None:
            return Fragment(_joined(self.head, other.head), other.groups, other.tail)
        middle = _joined(self.tail, other.head)
        if other.tail is None:
            return Fragment(self.head, self.groups, middle)
        return Fragment(self.head, self.groups + closed(*middle, middle[0].ends[-1:]) + other.groups, other.tail)


def _joined(left: tuple[Tokens, Tokens], right: tuple[Tokens, Tokens]) -> tuple[Tokens, Tokens]:
    return left[0] + right[0], left[1] + right[1]


def fragment(a: Tokens, b: Tokens) -> Fragment:
    """The fragment of all tokens that end in one range."""
    common = np.intersect1d(a.ends, b.ends, assume_unique=True)
    if not len(common):
        return Fragment((a, b), Groups(), None)
    first, last = common[0], common[-1]
    inner = closed(a.between(first, last), b.between(first, last), common[1:]) if first < last else Groups()
    end = max(a.ends[-1], b.ends[-1])
    return Fragment((a.between(-1, first), b.between(-1, first)), inner, (a.between(last, end), b.between(last, end)))


def whole(part: Fragment) -> Groups:
    """The groups of a document; its start is a common end, which closes the head."""
    return closed(*part.head, part.head[0].ends[-1:]) + part.groups


def byte_ranges(text: str, size: int) -> Iterator[tuple[str, int, int, int]]:
    """(piece, offset, start, stop) of ranges of about ``size`` characters of a text behind a space.

    The piece has the whole words around the range and begins at byte ``offset``; the range's tokens end
    after byte ``start`` and up to ``stop``. A word longer than ``size`` is never divided.
    """
    text = f" {text}"
    cuts = np.array([0, *(m.start() for m in _CUT.finditer(text)), len(text)])
    edges = [(0, 0, 0)]  # with the start of the word before it and the end of the word after it
    for at in range(size, len(text), size):
        low, high = int(cuts[np.searchsorted(cuts, at, "right") - 1]), int(cuts[np.searchsorted(cuts, at)])
        if high - low <= size:
            edges.append((at, low, high))
    edges.append((len(text), len(text), len(text)))
    start = 0
    for (at, low, _), (stop, _, high) in zip(edges, edges[1:]):
        length = len(text[at:stop].encode())
        yield text[low:high], start - len(text[low:at].encode()), start, start + length
        start += length


def _row(row: int, doc_id: int | None, groups: Groups) -> tuple:
    digest = hashlib.sha256(groups.text.encode()).hexdigest() if groups.n else ""
    return row, doc_id, groups.n_a, groups.n_b, groups.n, len(groups.a), digest, groups.a.astype(_ID).tobytes(), groups.b.astype(_ID).tobytes()


def _frame(rows: list[tuple]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=[c.split()[0] for c in _ALIGNED.split(", ")]).astype({"doc_id": "Int64"})


def _align_whole(folder: str):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for low in range(0, len(batch), 500):
                rows = []
                for row, doc_id, text in batch.iloc[low : low + 500][["row", "doc_id", "text"]].itertuples(index=False, name=None):
                    both = encode_both(f" {text}", folder) if text else None
                    rows.append(_row(row, doc_id, whole(fragment(*both)) if both else Groups()))
                yield _frame(rows)

    return align


def _cut(size: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row, doc_id, text in batch[["row", "doc_id", "text"]].itertuples(index=False, name=None):
                for part, found in enumerate(byte_ranges(text, size)):
                    yield pd.DataFrame([(row, doc_id, part, *found)], columns=["row", "doc_id", "part", "piece", "offset", "start", "stop"]).astype({"doc_id": "Int64"})

    return cut


def _align_ranges(folder: str):
    """Pickled fragments; null if the piece has no tokens."""

    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = []
            for piece, offset, start, stop in batch[["piece", "offset", "start", "stop"]].itertuples(index=False, name=None):
                both = encode_both(piece, folder)
                found.append(both and pickle.dumps(fragment(*(Tokens(t.ids, t.ends + offset).between(start, stop) for t in both))))
            yield batch[["row", "doc_id", "part"]].assign(fragment=found)

    return align


def _join_neighbours(rows: pd.DataFrame) -> pd.DataFrame:
    found = rows.sort_values("part")["fragment"]
    joined = None if found.isna().any() else pickle.dumps(reduce(lambda x, y: x + y, map(pickle.loads, found)))
    return rows.iloc[:1][["row", "doc_id"]].assign(part=rows["part"].iloc[0] // FAN_IN, fragment=[joined])


def _finish(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for row, doc_id, found in batch[["row", "doc_id", "fragment"]].itertuples(index=False, name=None):
            yield _frame([_row(row, doc_id, whole(pickle.loads(found)) if found else Groups())])


def align_documents(documents: DataFrame, path: str, folder: str, size: int = RANGE) -> DataFrame:
    """Write the alignment of every document to the new folder ``path``: counts, digest, and both ids of every link."""
    spark = documents.sparkSession
    rows = documents.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    is_long = F.coalesce(F.length("text") > size, F.lit(False))
    rows.where(~is_long).mapInPandas(_align_whole(folder), _ALIGNED).write.option("compression", "zstd").parquet(f"{path}/aligned")

    keys = "row long, doc_id long, part int"
    pieces = rows.where(is_long).mapInPandas(_cut(size), f"{keys}, piece string, offset long, start long, stop long")
    pieces.repartition(int(spark.conf.get("spark.sql.shuffle.partitions"))).mapInPandas(_align_ranges(folder), f"{keys}, fragment binary").write.parquet(f"{path}/level=0")
    level, last = 0, spark.read.parquet(f"{path}/level=0").agg(F.max("part")).first()[0]
    while last:
        below = spark.read.parquet(f"{path}/level={level}")
        below.groupBy("row", F.floor(F.col("part") / FAN_IN)).applyInPandas(_join_neighbours, f"{keys}, fragment binary").write.parquet(f"{path}/level={level + 1}")
        level, last = level + 1, last // FAN_IN
    if last is not None:
        spark.read.parquet(f"{path}/level={level}").mapInPandas(_finish, _ALIGNED).write.mode("append").option("compression", "zstd").parquet(f"{path}/aligned")
    return spark.read.parquet(f"{path}/aligned")


def _links(batch: pd.DataFrame) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(position in the batch, key) of all links, some documents at a time, and those documents' positions."""
    upto = np.cumsum(batch["n_links"].to_numpy()) // LINKS
    for k in np.unique(upto):
        at = np.flatnonzero(upto == k)
        a, b = (np.frombuffer(b"".join(batch[c].iloc[at]), _ID).astype(np.int64) for c in ("a", "b"))
        yield at, np.repeat(at, batch["n_links"].to_numpy()[at]), a << 32 | b


def _count_pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        for _, _, keys in _links(batch):
            pair, n = np.unique(keys, return_counts=True)
            yield pd.DataFrame({"pair": pair, "n": n})


def _sum_counts(pairs: np.ndarray, counts: np.ndarray, best: np.ndarray):
    """Per document: links whose pair is the best of its b, and the counts of all its links, as far as the pairs are given."""

    def add_up(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            n_best, total = np.zeros(len(batch), np.int64), np.zeros(len(batch), np.int64)
            for _, at, keys in _links(batch):
                found = np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)
                known = pairs[found] == keys
                np.add.at(n_best, at[known], best[found[known]])
                np.add.at(total, at[known], counts[found[known]])
            yield batch.drop(columns=["a", "b"]).assign(n_best=n_best, count_sum=total).astype({"doc_id": "Int64"})

    return add_up


def _rare_links(pairs: np.ndarray):
    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = batch["row"].to_numpy()
            for _, at, keys in _links(batch):
                rare = pairs[np.minimum(np.searchsorted(pairs, keys), len(pairs) - 1)] != keys
                yield pd.DataFrame({"row": rows[at[rare]], "pair": keys[rare]})

    return find


def align_tokens(documents: DataFrame, folder: str | None = None, size: int = RANGE, frequent: int = FREQUENT) -> DataFrame:
    """Per document: doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum and groups_sha256.

    ``n_best`` counts the links whose pair of ids is linked as often in the corpus as any pair of the same
    second id; ``count_sum`` adds up the corpus counts of all links. ``folder`` holds the tokenizer files
    and defaults to the environment variable TOKENIZER_DIR.
    """
    spark = documents.sparkSession
    root = scratch_path(spark, "alignment")
    aligned = align_documents(documents, root, folder or os.environ["TOKENIZER_DIR"], size)
    counted = aligned.select("n_links", "a", "b").mapInPandas(_count_pairs, "pair long, n long").groupBy("pair").agg(F.sum("n").alias("n"))
    counted.write.parquet(f"{root}/counts")
    counts = spark.read.parquet(f"{root}/counts")
    second = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = counts.groupBy(second.alias("b")).agg(F.max("n").alias("highest"))  # one row per id of the vocabulary
    ranked = counts.withColumn("b", second).join(F.broadcast(highest), "b").select("pair", "n", (F.col("n") == F.col("highest")).cast("long").alias("best"))

    # the least power of two from which on the pairs are few enough to send
    sizes = counts.groupBy(F.floor(F.log2("n")).alias("power")).count().orderBy(F.desc("power")).collect()
    upto = np.cumsum([r["count"] for r in sizes])
    fits = [r["power"] for r, n in zip(sizes, upto) if n <= frequent]
    least = 0 if len(fits) == len(sizes) else 2 ** (fits[-1] if fits else 62)
    sent = ranked.where(F.col("n") >= least).orderBy("pair").toPandas()
    pairs, n, best = (np.append(sent[c].to_numpy(np.int64), -1 if c == "pair" else 0) for c in ("pair", "n", "best"))
    order = np.argsort(pairs)
    pairs, n, best = pairs[order], n[order], best[order]

    summed = aligned.mapInPandas(_sum_counts(pairs, n, best), _ALIGNED.replace("a binary, b binary", "n_best long, count_sum long"))
    if least:
        rare = aligned.mapInPandas(_rare_links(pairs), "row long, pair long").groupBy("row", "pair").agg(F.count("*").alias("times"))
        more = rare.join(ranked, "pair").groupBy("row").agg(F.sum(F.col("times") * F.col("best")).alias("more_best"), F.sum(F.col("times") * F.col("n")).alias("more"))
        summed = summed.join(more, "row", "left").withColumns({
            "n_best": F.col("n_best") + F.coalesce("more_best", F.lit(0)), "count_sum": F.col("count_sum") + F.coalesce("more", F.lit(0)),
        })
    return summed.select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")


def aligned_tokens_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond, for every one of ``documents``."""
    return align_tokens(read_table(spark, base_dir, "documents"))
