"""Packed documents against the tokenizers library, on texts made up for the test."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sellscope.llm import packing
from sellscope.llm.packing import document_ids, pack_pieces, tokenised_pieces, training_sequences

SCHEMA = "doc_id long, text string, row string"


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


@pytest.fixture(scope="module")
def documents():
    long = " ".join(f"word{i}" for i in range(1500))
    return [(1, "a short text", "x"), (2, None, "x"), (3, "", None), (4, long, "x"), (4, "the same id again", "x"), (1, "a short text", "x"), (None, "no id", "x")]


def _expected(tokenizer, documents):
    return sorted(([*tokenizer.encode(t or "", add_special_tokens=False).ids, 2] for _, t, _ in documents), key=len)


@pytest.mark.parametrize("rows_per_partition", [2, packing.ROWS_PER_PARTITION])
def test_every_piece_has_its_place(spark, tokenizer, documents, rows_per_partition):
    given = tokenised_pieces(spark.createDataFrame(documents, SCHEMA), os.environ["TOKENIZER_DIR"])
    rows = pack_pieces(given, rows_per_partition=rows_per_partition).collect()
    sequences, whole = {}, {}
    for r in rows:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
        whole.setdefault(r["row"], []).append(r)
    for pieces in map(sorted, sequences.values()):
        assert [o for o, _ in pieces] == [sum(n for _, n in pieces[:i]) for i in range(len(pieces))]
        assert sum(n for _, n in pieces) <= 1024
    total = sum(map(len, _expected(tokenizer, documents)))
    assert len(sequences) == -(-total // 1024) or rows_per_partition == 2
    for ids, pieces in zip(_expected(tokenizer, documents), sorted(whole.values(), key=lambda p: sum(r["length"] for r in p)), strict=True):
        pieces.sort(key=lambda r: r["piece"])
        assert [r["piece"] for r in pieces] == list(range(len(pieces))) and sum(r["length"] for r in pieces) == len(ids)
        assert all(r["length"] == 1024 for r in pieces[1:])
    crcs = {zlib.crc32(np.array(ids, "<u4").tobytes()) for ids in _expected(tokenizer, documents) if len(ids) <= 1024}
    assert crcs <= {r["ids_crc32"] for r in rows}


def test_sequences_hold_the_ids_of_all_documents(spark, tokenizer, documents):
    got = training_sequences(spark.createDataFrame(documents, SCHEMA)).collect()
    assert all(len(r["ids"]) == sum(r["lengths"]) <= 1024 and len(r["doc_ids"]) == len(r["lengths"]) for r in got)
    pieces = [tuple(r["ids"][sum(r["lengths"][:i]) : sum(r["lengths"][: i + 1])]) for r in got for i in range(len(r["lengths"]))]
    expected = _expected(tokenizer, documents)
    assert sorted(pieces) == sorted(tuple(ids[s : s + n]) for ids in expected for s, n in packing.cut(len(ids), 1024))
    assert training_sequences(spark.createDataFrame([], SCHEMA)).isEmpty()


def test_a_million_spaces_give_the_ids_of_the_tokenizers_library(tokenizer):
    text = "a" + " " * 1_000_000 + "b"
    assert document_ids(text, os.environ["TOKENIZER_DIR"]).tolist() == [*tokenizer.encode(text, add_special_tokens=False).ids, 2]


def test_pieces_that_fill_a_sequence_are_not_shuffled(spark):
    pieces = spark.createDataFrame([(i, n) for i, n in enumerate([1024, 5, 1024, 1000, 24])], "row long, length long")
    full, shared = packing.full_and_shared(pieces)
    assert sorted(r["row"] for r in full.collect()) == [0, 2] and sorted(r["row"] for r in shared.collect()) == [1, 3, 4]
    assert "Exchange" not in full._jdf.queryExecution().executedPlan().toString()
