"""Packing tokenised documents into as few fixed-length training sequences as possible.

Every document becomes token ids with an end mark. Only documents longer than a sequence
are cut: into full pieces, the first of which may be shorter. Packing then works on piece
lengths alone:

1. Pieces are dealt to partitions of at most ``rows_per_partition`` and packed best-fit
   decreasing.
2. Dual feasible functions give each partition a lower bound on its number of sequences.
   Where the packing meets the bound it is certified and final.
3. The other partitions keep their full sequences and exchange the rest of their pieces:
   these are dealt anew to fewer partitions and packed again, until all partitions are certified
   or an exchange no longer saves a sequence.

Every round is written to the shared checkpoint folder, and packing is deterministic, so lost
executors change nothing.

``training_sequences`` goes one step further and returns the token ids of every sequence.

Defined results: a null text is an empty document and still gets its end mark. Rows that
repeat a doc_id are packed separately; ``row`` tells them apart. Other columns of the documents are not read.
"""

from __future__ import annotations

import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.llm.tokens import text_ids
from sellscope.session import scratch_path
from sellscope.sources.tables import read_table

END_ID = 2
ROWS_PER_PARTITION = 20_000
MOST_ROWS = 1 << 31  # above any number of sequences in one partition


def document_ids(text: str | None, folder: str) -> np.ndarray:
    """Token ids of a whole text and the end mark, as little-endian 32-bit numbers.

    An added token that is written out in the text gets its own id.
    """
    return np.append(text_ids(text or "", folder), END_ID).astype("<u4")


def cut(n: int, capacity: int) -> list[tuple[int, int]]:
    """(start, length) of the pieces of a document of ``n`` ids; only the first may be short."""
    first = n % capacity or capacity
    return [(0, first), *((s, capacity) for s in range(first, n, capacity))]


def tokenised_pieces(documents: DataFrame, folder: str, capacity: int = 1024, with_ids: bool = False) -> DataFrame:
    """doc_id, row, piece, start, length and ids_crc32 of every piece of every document; its ``ids`` too if asked for."""
    names = ["doc_id", "row", "piece", "start", "length", "ids_crc32", *(["ids"] if with_ids else [])]

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, row, text in zip(batch["doc_id"], batch["row"], batch["text"], strict=True):
                ids = document_ids(text, folder)
                for piece, (start, length) in enumerate(cut(len(ids), capacity)):
                    own = ids[start : start + length]
                    rows.append((doc_id, row, piece, start, length, zlib.crc32(own.tobytes()), *([own.astype(np.int32)] if with_ids else [])))
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    return documents.select("doc_id", F.monotonically_increasing_id().alias("row"), "text").mapInPandas(
        pieces, "doc_id long, row long, piece int, start long, length long, ids_crc32 long" + (", ids array<int>" if with_ids else "")
    )


def best_fit_decreasing(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sequence and offset of every piece, and the fill of every sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    rooms: list[int] = []  # distinct amounts of free room, ascending
    by_room: dict[int, list[int]] = {}
    fill: list[int] = []
    for i in np.argsort(-lengths, kind="stable"):
        length = int(lengths[i])
        at = bisect_left(rooms, length)
        if at < len(rooms):
            room = rooms[at]
            bin_ = by_room[room].pop()
            if not by_room[room]:
                del by_room[room], rooms[at]
        else:
            room, bin_ = capacity, len(fill)
            fill.append(0)
        sequence[i], offset[i] = bin_, fill[bin_]
        fill[bin_] += length
        left = room - length
        if left:
            if left not in by_room:
                by_room[left] = []
                insort(rooms, left)
            by_room[left].append(bin_)
    return sequence, offset, np.array(fill, np.int64)


def least_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A proven lower bound on the number of sequences, from two families of dual feasible functions.

    For a threshold t up to half the capacity, a length over capacity - t counts as a full
    sequence, one under t as nothing and the rest as it is. For a whole number k, a length x counts as
    floor((k + 1) x / capacity) / k, or x / capacity where that is a whole number of parts.
    """
    if not len(lengths):
        return 0
    counts = np.bincount(lengths, minlength=capacity + 1)
    x = np.arange(capacity + 1)
    bound = -(-int(counts @ x) // capacity)
    for t in range(1, capacity // 2 + 1):
        value = np.where(x > capacity - t, capacity, np.where(x < t, 0, x))
        bound = max(bound, -(-int(counts @ value) // capacity))
    for k in range(1, 21):
        parts = (k + 1) * x
        value = np.where(parts % capacity == 0, x * k, (parts // capacity) * capacity)  # in units of 1 / (k * capacity)
        bound = max(bound, -(-int(counts @ value) // (k * capacity)))
    return bound


def _pack(capacity: int):
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        part, rows = None, []

        def close():
            whole = pd.concat(rows, ignore_index=True)
            lengths = whole["length"].to_numpy()
            sequence, offset, fill = best_fit_decreasing(lengths, capacity)
            certified = len(fill) == least_sequences(lengths, capacity)
            return whole.assign(bin=sequence, offset=offset, final=certified | (fill[sequence] == capacity))

        for batch in batches:
            for key, own in batch.groupby("part", sort=False):
                if key != part and rows:
                    yield close()
                    rows = []
                part = key
                rows.append(own)
        if rows:
            yield close()

    return pack


def pack_pieces(pieces: DataFrame, capacity: int = 1024, rows_per_partition: int = ROWS_PER_PARTITION) -> DataFrame:
    """Adds sequence_id and offset to ``pieces`` (length, and any other columns but ``number``)."""
    full, shared = full_and_shared(pieces, capacity, rows_per_partition)
    return full.unionByName(shared)


def full_and_shared(pieces: DataFrame, capacity: int = 1024, rows_per_partition: int = ROWS_PER_PARTITION) -> tuple[DataFrame, DataFrame]:
    """The ``pieces`` that fill a sequence alone, which are never shuffled, and all others, with sequence_id and offset.

    A sequence's id holds its partition, counted over all rounds, and its place there; a piece that fills a sequence alone gives it its
    own number, below zero.
    """
    spark = pieces.sparkSession
    root = scratch_path(spark, "packing")
    pieces.withColumn("number", F.monotonically_increasing_id()).write.parquet(f"{root}/pieces")
    pieces = spark.read.parquet(f"{root}/pieces")
    small = pieces.where(F.col("length") < capacity).select("number", "length")
    full = pieces.where(F.col("length") == capacity).withColumns({"sequence_id": -1 - F.col("number"), "offset": F.lit(0).cast("long")}).drop("number")
    placed, waiting, rest, used, k, first = [], small, small.count(), None, 0, 0
    while rest:
        parts = -(-rest // rows_per_partition)
        packed = (
            waiting.select(F.pmod(F.xxhash64("number", F.lit(k)), F.lit(parts)).alias("part"), "number", "length")
            .repartition("part").sortWithinPartitions("part", "number")
            .mapInPandas(_pack(capacity), "part long, number long, length long, bin long, offset long, final boolean")
        )
        packed.write.parquet(f"{root}/round={k}")
        sequence = (first + F.col("part")) * MOST_ROWS + F.col("bin")
        packed = spark.read.parquet(f"{root}/round={k}").withColumn("sequence_id", sequence)
        first += parts
        named = packed.select("number", "sequence_id", "offset", "final")
        total, open_, open_rows = packed.agg(
            F.count_if(F.col("offset") == 0), F.count_if((F.col("offset") == 0) & ~F.col("final")), F.count_if(~F.col("final"))
        ).first()
        if used is not None and total >= used:  # the exchange saved nothing: the earlier places stand
            placed.append(before.where("not final").drop("final"))
            break
        if parts == 1 or not open_:
            placed.append(named.drop("final"))
            break
        placed.append(named.where("final").drop("final"))
        before, waiting, rest, used, k = named, packed.where("not final"), open_rows, open_, k + 1
    if not placed:
        return full, full.limit(0)
    places = reduce(DataFrame.union, placed)
    return full, pieces.where(F.col("length") < capacity).join(places, "number").drop("number")


def training_sequences(documents: DataFrame, folder: str | None = None, capacity: int = 1024) -> DataFrame:
    """One row per packed sequence: sequence_id, its token ``ids``, and the doc_ids and lengths of its pieces in order.

    A document that is given twice is in the sequences twice.
    """
    full, shared = full_and_shared(tokenised_pieces(documents, folder or os.environ["TOKENIZER_DIR"], capacity, with_ids=True), capacity)
    # a sequence has at most ``capacity`` pieces and ids
    in_order = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "length", "ids")))
    joined = shared.groupBy("sequence_id").agg(in_order.alias("pieces")).select(
        "sequence_id", F.flatten("pieces.ids").alias("ids"), F.col("pieces.doc_id").alias("doc_ids"), F.col("pieces.length").alias("lengths")
    )
    return joined.union(full.select("sequence_id", "ids", F.array("doc_id"), F.array("length")))


def pack_documents(documents: DataFrame, folder: str | None = None, capacity: int = 1024) -> DataFrame:
    """One row per piece: doc_id, piece, start, length, ids_crc32, sequence_id, offset and row.

    ``folder`` holds the tokenizer files and defaults to the environment variable TOKENIZER_DIR.
    """
    pieces = tokenised_pieces(documents, folder or os.environ["TOKENIZER_DIR"], capacity)
    return pack_pieces(pieces, capacity).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset", "row")


def packed_documents_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All ``documents`` packed into sequences of 1024 tokens."""
    return pack_documents(read_table(spark, base_dir, "documents"))
