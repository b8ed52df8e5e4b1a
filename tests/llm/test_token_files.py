"""Binary token files: exact round trips, random access, and the place of every document."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from sellscope.llm import token_files
from sellscope.llm.packing import document_ids, tokenised_pieces
from sellscope.llm.token_files import TokenFile, bits_for, pack_ids, read_tokens, write_file, write_tokens
from sellscope.session import scratch_path

FOLDER = os.environ.get("TOKENIZER_DIR", "")


@pytest.mark.parametrize("vocabulary", [2, 3, 300, 50_257, 65_537, 2**25, 2**32])
def test_round_trip_at_every_width(vocabulary):
    bits = bits_for(vocabulary)
    rng = np.random.default_rng(bits)
    documents = [(int(i), rng.integers(0, vocabulary, n).astype("<u4")) for i, n in enumerate([5, 0, 1, 70_000, 65_536, 3])]
    documents.append((9, np.array([vocabulary - 1, 0], "<u4")))
    file = TokenFile(write_file(documents, bits) + b"\n")
    every = np.concatenate([ids for _, ids in documents])
    assert file.doc_ids.tolist() == [i for i, _ in documents]
    assert all((file.document(k) == ids).all() and len(file.document(k)) == len(ids) for k, (_, ids) in enumerate(documents))
    assert (file.ids(65_530, 65_545) == every[65_530:65_545]).all() and (file.ids(0, len(every)) == every).all()
    assert len(pack_ids(every[:64], bits)) == 8 * bits


def test_too_large_an_id_is_refused():
    with pytest.raises(ValueError):
        pack_ids(np.array([8], "<u4"), 3)


@pytest.mark.parametrize("file_ids", [1 << 24, 20])
def test_documents_lie_in_order_over_all_files(spark, monkeypatch, file_ids):
    monkeypatch.setattr(token_files, "FILE_IDS", file_ids)
    # made-up texts, one with the vocabulary's own end mark and one with a very long run of spaces
    rows = [(7, "a<|endoftext|>b"), (3, None), (5, ""), (-2, "x" + " " * 1_000_000 + "y"), (3, "again"), (10, "\n\x0a\x00"), (None, "no id")]
    rows += [(i, f"text number {i} " * (i % 9)) for i in range(20, 60)]
    path = scratch_path(spark, "test-tokens")
    write_tokens(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, start int").repartition(5), path, FOLDER)
    got = read_tokens(spark, path, with_ids=True).orderBy("start").collect()
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    texts = {(i, len(t or "")): [*library.encode(t or "", add_special_tokens=False).ids, 0] for i, t in rows}
    assert [r["doc_id"] for r in got] == sorted((i for i, _ in rows), key=lambda i: (i is not None, i or 0))
    start = 0
    for r in got:
        assert r["start"] == start and r["n_tokens"] == len(r["ids"]) and r["ids_crc32"] == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        start += r["n_tokens"]
    assert sorted(r["ids"] for r in got) == sorted(texts.values())


def test_no_documents(spark):
    path = scratch_path(spark, "test-tokens")
    write_tokens(spark.createDataFrame([], "doc_id long, text string"), path, FOLDER)
    assert read_tokens(spark, path).count() == 0


def test_a_text_of_spaces_can_be_packed(spark):
    text = "a" + " " * 1_000_000 + "b"
    library = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    assert document_ids(text, FOLDER).tolist() == [*library.encode(text, add_special_tokens=False).ids, 2]
    assert tokenised_pieces(spark.createDataFrame([(1, text)], "doc_id long, text string"), FOLDER).count() == 977
