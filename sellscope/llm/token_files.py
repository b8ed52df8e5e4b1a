"""Token ids of a corpus in binary files, each id in as few bits as the vocabulary needs.

A file holds the ids of consecutive documents, in blocks of ``BLOCK_IDS`` ids packed at a fixed
width, then a table of its documents (id, ids before it in the file), the offset of every
block, and a footer of fixed size. Any id can therefore be found by arithmetic: ``TokenFile``
unpacks single documents or ranges without reading what lies before them.

Documents are sorted by doc_id over many tasks. Each task writes its files through Spark's text
writer, which reaches any storage that Spark knows and leaves one line feed behind the footer.
The footer also names the file's place in the order, so the number of ids before a file needs no
more than one row per file.

Defined results: a null text is an empty document and still gets its end mark. Documents without an
id come first. Rows that repeat a doc_id follow each other. An empty table gives no files.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.llm.tokens import text_ids
from sellscope.session import scratch_path
from sellscope.sources.tables import read_table

END_ID = 0
VOCABULARY = 50_257
BLOCK_IDS = 1 << 16  # a multiple of 8, so that blocks end on whole bytes
FILE_IDS = 1 << 24  # a file is closed after the document that reaches this many ids
TEXT_BYTES = 64 << 20  # text that one task sorts and encodes, about
NO_ID = -(2**63)
_FOOTER = struct.Struct("<4sBiiqqq")  # magic, bits, task, number of the file in its task, ids, documents, offset of the document table
_MAGIC = b"TOKB"


def bits_for(vocabulary: int) -> int:
    """Bits that hold every id below ``vocabulary``."""
    return max(1, (vocabulary - 1).bit_length())


def pack_ids(ids: np.ndarray, bits: int) -> bytes:
    """The ids one after the other, ``bits`` bits each, least bit first."""
    if len(ids) and int(ids.max()) >> bits:
        raise ValueError(f"an id needs more than {bits} bits")
    spread = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=bits, bitorder="little")
    return np.packbits(spread, bitorder="little").tobytes()


def unpack_ids(packed: np.ndarray, bits: int, start: int, stop: int) -> np.ndarray:
    """Ids ``start`` to ``stop`` of a packed block: each is cut from the few bytes that it touches."""
    at = np.arange(start, stop, dtype=np.int64) * bits
    first, out = at >> 3, np.zeros(stop - start, np.uint64)
    for i in range((bits + 14) // 8):
        out |= packed[np.minimum(first + i, len(packed) - 1)].astype(np.uint64) << np.uint64(8 * i)
    return ((out >> (at & 7).astype(np.uint64)) & np.uint64((1 << bits) - 1)).astype("<u4")


def write_file(documents: list[tuple[int, np.ndarray]], bits: int, task: int = 0, number: int = 0) -> bytes:
    """One file of (doc_id, ids) in the given order."""
    sizes = np.array([len(ids) for _, ids in documents], np.int64)
    ids = np.concatenate([ids for _, ids in documents])
    blocks = [pack_ids(ids[i : i + BLOCK_IDS], bits) for i in range(0, len(ids), BLOCK_IDS)]
    offsets = np.cumsum([0, *map(len, blocks)])
    table = np.stack([np.array([doc_id for doc_id, _ in documents], np.int64), np.cumsum(sizes) - sizes])
    footer = _FOOTER.pack(_MAGIC, bits, task, number, len(ids), len(documents), offsets[-1])
    return b"".join([*blocks, table.astype("<i8").tobytes(), offsets[:-1].astype("<i8").tobytes(), footer])


def read_footer(content: bytes) -> tuple:
    """The fields of the footer, after its mark, from a file or its end; a line feed may follow it."""
    tail = content[-_FOOTER.size - 1 :]
    found = _FOOTER.unpack(tail[:-1] if tail.startswith(_MAGIC) else tail[-_FOOTER.size :])
    if found[0] != _MAGIC:
        raise ValueError("not a file of token ids")
    return found[1:]


class TokenFile:
    """Random access to the documents and ids of one file."""

    def __init__(self, content: bytes):
        self.bits, self.task, self.number, self.n_ids, n, table = read_footer(content)
        self._content = np.frombuffer(content, np.uint8)
        self.doc_ids, starts = np.frombuffer(content, "<i8", 2 * n, table).reshape(2, n)
        self.starts = np.append(starts, self.n_ids)
        self._blocks = np.frombuffer(content, "<i8", -(-self.n_ids // BLOCK_IDS), table + 16 * n)

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Ids ``start`` to ``stop`` of the file."""
        parts = [np.zeros(0, "<u4")]
        for k in range(start // BLOCK_IDS, -(-stop // BLOCK_IDS)):
            low = k * BLOCK_IDS
            parts.append(unpack_ids(self._content[self._blocks[k] :], self.bits, max(start - low, 0), min(stop - low, BLOCK_IDS)))
        return np.concatenate(parts)

    def document(self, k: int) -> np.ndarray:
        """All ids of the k-th document."""
        return self.ids(int(self.starts[k]), int(self.starts[k + 1]))


def write_tokens(documents: DataFrame, path: str, folder: str | None = None, end_id: int = END_ID, vocabulary: int = VOCABULARY) -> None:
    """Write the ids of all ``documents`` (doc_id, text) to the new folder ``path``, by ascending doc_id.

    ``folder`` holds the tokenizer files and defaults to the environment variable TOKENIZER_DIR.
    """
    folder, bits = folder or os.environ["TOKENIZER_DIR"], bits_for(vocabulary)

    def files(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        task, number, waiting, size = TaskContext.get().partitionId(), 0, [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids = np.append(text_ids(text, folder), end_id).astype("<u4")
                waiting.append((doc_id, ids))
                size += len(ids)
                if size >= FILE_IDS:
                    yield pd.DataFrame({"value": [write_file(waiting, bits, task, number)]})
                    number, waiting, size = number + 1, [], 0
        if waiting:
            yield pd.DataFrame({"value": [write_file(waiting, bits, task, number)]})

    whole = documents.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NO_ID)).alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    tasks = -(-(whole.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // TEXT_BYTES)
    spread = int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    (
        whole.withColumn("tie", F.xxhash64("text"))
        .repartitionByRange(max(tasks, spread), "doc_id", "tie").sortWithinPartitions("doc_id", "tie")
        .mapInPandas(files, "value binary").select(F.col("value").cast("string"))
        .write.option("maxRecordsPerFile", 1).option("compression", "none").option("lineSep", "\n").text(path)
    )


def read_tokens(spark: SparkSession, path: str, with_ids: bool = False) -> DataFrame:
    """One row per document of the files in a folder: doc_id, start, n_tokens, ids_crc32 and, if wanted, ids.

    ``start`` counts the ids of all documents before it, over all files.
    """

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for content in batch["content"]:
                file = TokenFile(content)
                for low in range(0, len(file.doc_ids), 1000):
                    rows = range(low, min(low + 1000, len(file.doc_ids)))
                    ids = [file.document(k) for k in rows]
                    yield pd.DataFrame({
                        "task": file.task, "number": file.number, "doc_id": pd.array(file.doc_ids[rows], "Int64"), "start": file.starts[rows],
                        "n_tokens": [len(x) for x in ids], "ids_crc32": [zlib.crc32(x.tobytes()) for x in ids],
                        "ids": [x.astype(np.int32) if with_ids else None for x in ids],
                    })

    def sizes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame([read_footer(tail)[1:4] for tail in batch["tail"]], columns=["task", "number", "n_ids"])

    contents = spark.read.format("binaryFile").option("pathGlobFilter", "part-*").load(path).where("length > 0").select("content")
    # one row per file, so one task can sum them up
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("task", "number").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    tails = contents.select(F.substring("content", -_FOOTER.size - 1, _FOOTER.size + 1).alias("tail"))
    files = tails.mapInPandas(sizes, "task int, number int, n_ids long").select("task", "number", before.alias("before"))
    rows = contents.mapInPandas(read, "task int, number int, doc_id long, start long, n_tokens long, ids_crc32 long, ids array<int>")
    found = rows.join(files, ["task", "number"]).select(
        F.nullif("doc_id", F.lit(NO_ID)).alias("doc_id"), (F.col("before") + F.col("start")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )
    return found if with_ids else found.drop("ids")


def token_files_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Writes the token ids of all ``documents`` and reports, from the files, where each document lies."""
    path = scratch_path(spark, "tokens")
    write_tokens(read_table(spark, base_dir, "documents"), path)
    return read_tokens(spark, path)
