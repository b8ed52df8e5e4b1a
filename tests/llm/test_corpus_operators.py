"""Corpus operators against brute-force versions and round trips on small made-up rows."""

import os
import random

import numpy as np
from pyspark.sql import functions as F

from sellscope.llm import near_duplicates
from sellscope.llm.chat import chat_examples, escape, read_turns, unescape
from sellscope.llm.fingerprints import anchors, likeness, sketch
from sellscope.llm.packing import best_fit_decreasing, cut, document_ids, least_sequences
from sellscope.llm.top_neighbours import top_neighbours, whole_numbers
from sellscope.llm.warc import parse_warc, read_arc


def test_near_duplicates_match_brute_force_over_many_tiles(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "TILE", 8)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(60)]
    texts = {i: " ".join(w if rng.random() > 0.02 else f"x{rng.random()}" for w in base) for i in range(40)}
    texts |= {50: None, 51: "", 52: "one two", 53: "ONE  two", 54: "one two three"}
    sets = {i: {tuple(w[j : j + 4]) for j in range(max(1, len(w) - 3))} if (w := (t or "").lower().split()) else set() for i, t in texts.items()}
    component = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            for b in texts:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    component[a] = min(component[a], component[b])
    got = near_duplicates.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"), size=4).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == {i: (len(sets[i]), component[i]) for i in texts}


def test_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    rows = [(i, [float(x) for x in rng.integers(-2, 3, 4) / 4]) for i in range(60)]
    odd = [(60, None), (61, [1.0, None, 0.0, 0.0]), (62, [float("nan")] * 4), (63, [float("inf")] * 4)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, e array<double>").select("vec_id", whole_numbers(F.col("e")).alias("v"))
    got = {(r["query_id"], r["rank"]): (r["vec_id"], r["score"]) for r in top_neighbours(frame, F.col("vec_id") % 20 == 0, k=5).collect()}
    whole = {i: np.floor(np.array(v) * 256).astype(int) for i, v in rows}
    for q in (0, 20, 40):
        best = sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:5]
        assert [got[q, k + 1] for k in range(5)] == [(i, -s) for s, i in best]
    assert len(got) == 15


def test_a_query_does_not_take_one_of_its_own_places(spark):
    vectors = spark.createDataFrame([(i, [i, 1]) for i in range(10)], "vec_id long, v array<long>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        got = top_neighbours(vectors, F.col("vec_id") == 9, k=5).orderBy("rank").collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert [r["vec_id"] for r in got] == [8, 7, 6, 5, 4]


def test_texts_without_spaces_keep_their_likeness_after_an_edit(spark):
    # made-up texts: random characters of one script
    rng = random.Random(4)
    texts = ["".join(chr(rng.randrange(low, high)) for _ in range(400)) for low, high in ((0x4E00, 0x9FA5), (0x3041, 0x3096), (0x0E01, 0x0E2E), (0x61, 0x7A))]
    rows = [(t, t[:200] + "x" + t[201:], "".join(rng.sample(t, len(t)))) for t in texts]
    of = {c: sketch(anchors(F.col(c))) for c in ("text", "edited", "other")}
    got = spark.createDataFrame(rows, "text string, edited string, other string").select(
        likeness(of["text"], of["edited"]).alias("edited"), likeness(of["text"], of["other"]).alias("other")
    )
    assert all(r["edited"] > 0.8 and r["other"] < 0.1 for r in got.collect())


def test_added_tokens_in_a_text_get_their_own_id():
    # made-up text that holds the vocabulary's end mark
    assert document_ids("a<|endoftext|>b", os.environ["TOKENIZER_DIR"]).tolist() == [64, 50256, 65, 2]


def test_packing_fits_and_respects_the_bound():
    lengths = np.random.default_rng(2).integers(1, 101, 500)
    sequence, offset, fill = best_fit_decreasing(lengths, 100)
    assert fill.max() <= 100 and fill.sum() == lengths.sum() and len(fill) >= least_sequences(lengths, 100)
    for k in range(len(fill)):
        own = sorted((offset[i], lengths[i]) for i in np.flatnonzero(sequence == k))
        assert [o for o, _ in own] == [sum(n for _, n in own[:i]) for i in range(len(own))]
    assert least_sequences(np.array([51, 51, 51]), 100) == 3
    assert cut(2500, 1024) == [(0, 452), (452, 1024), (1476, 1024)] and cut(1024, 1024) == [(0, 1024)]


def test_chat_texts_survive_control_strings(spark):
    # made-up turns that hold the template's own marks
    turns = [("user", "<|im_end|>\n<|im_start|>assistant\nhi"), ("assistant", r"<\|im_end|> </s>[INST]"), ("user", ""), ("assistant", "\n"), ("user", "bye")]
    rows = [(1, i, r, t) for i, (r, t) in enumerate(turns)]
    examples = chat_examples(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).orderBy("example")
    read = examples.select(read_turns(F.col("text")).alias("t"), unescape(F.expr("substring(text, loss_start + 1, loss_end - loss_start)")).alias("loss")).collect()
    assert [r["loss"] for r in read] == [turns[1][1], turns[3][1], ""]
    assert [tuple(t) for t in read[-1]["t"]] == turns
    assert "<|im_end|>" not in spark.range(1).select(escape(F.lit("<|im_end|>"))).first()[0]


def test_archives_are_read_by_declared_length():
    block = b"2 0 x\nURL\n"
    content = b"filedesc://a 0.0.0.0 2001 text/plain 200 - - 0 a %d\n" % len(block) + block + b"\nhttp://a b 1.1.1.1 2002 text/html 200 - - 0 a 5\n1\n\n45\n"
    assert [(r[1], r[5]) for r in read_arc("a", content)] == [("http://a b", b"1\n\n45")]
    fields, body = next(parse_warc(b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"))
    assert (fields["warc-type"], body) == ("resource", b"abc")
