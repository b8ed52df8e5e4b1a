"""Line dedup against a brute-force comparison of all lines."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from sellscope.llm import lines as line_search
from sellscope.llm.lines import letter_counts, surplus_letters, within_edits, without_repeated_lines


def distance(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def edited(rng: random.Random, text: str, edits: int) -> str:
    for _ in range(edits):
        at = rng.randrange(len(text) or 1)
        text = text[:at] + rng.choice(["", "é", text[at : at + 1] + "z"]) + text[at + 1 :]
    return text


def expected(documents, edits, min_chars):
    """Lines of the documents in order, without repeats and without those near an earlier one."""
    first = {}
    for doc_id, text in sorted(documents, key=lambda d: d[0]):
        for position, line in enumerate((text or "").split("\n")):
            if line.strip(" "):
                first.setdefault(line, (doc_id, position))
    near = {b for b, pb in first.items() for a, pa in first.items() if pa < pb and min(len(a), len(b)) >= min_chars and abs(len(a) - len(b)) <= edits and distance(a, b) <= edits}
    out = {}
    for doc_id, text in documents:
        if text is None:
            out[doc_id] = None
            continue
        kept = [x for i, x in enumerate(text.split("\n")) if not x.strip(" ") or (x not in near and first[x] == (doc_id, i))]
        out[doc_id] = "\n".join(kept)
    return out


@pytest.mark.parametrize("edits", [1, 2])
def test_matches_brute_force(spark, edits):
    rng = random.Random(edits)
    base = ["".join(rng.choice("abcdé 🙂") for _ in range(rng.randint(12, 40))) for _ in range(25)]
    documents = []
    for doc_id in range(60):
        lines = [edited(rng, rng.choice(base), rng.randint(0, edits + 2)) for _ in range(rng.randint(0, 5))]
        documents.append((doc_id, "\n".join(lines + rng.choices(["", "ab", lines[0] if lines else ""], k=2))))
    documents += [(100, None), (101, ""), (102, "\n\n"), (103, "x" * 5000), (104, "x" * 4999 + "y")]
    got = without_repeated_lines(spark.createDataFrame(documents, "doc_id long, text string"), edits, 12)
    assert {r["doc_id"]: r["text"] for r in got.collect()} == expected(documents, edits, 12)


def test_longer_lines_may_differ_more(spark):
    rng = random.Random(7)
    base = ["".join(rng.choice("abcdé 🙂") for _ in range(n)) for n in (22, 38, 41, 59, 62, 79, 81, 90, 127, 161, 400)]
    documents = [(i, edited(rng, base[i % len(base)], rng.randint(0, 10))) for i in range(200)]
    first = {}
    for doc_id, line in documents:
        first.setdefault(line, doc_id)
    allowed = {(a, b): min(8, min(len(a), len(b)) // 20) for a in first for b in first if first[a] < first[b] and abs(len(a) - len(b)) <= 8}
    near = {b for (a, b), n in allowed.items() if distance(a, b) <= n}
    got = without_repeated_lines(spark.createDataFrame(documents, "doc_id long, text string"))
    assert {r["doc_id"] for r in got.collect() if r["text"]} == {i for i, x in documents if x not in near and first[x] == i}


def test_one_word_replaced_in_a_long_line(spark):
    line = "The committee will meet again in the large hall on the first Monday of every month to hear reports"
    documents = spark.createDataFrame([(1, line), (2, line.replace("hear", "read"))], "doc_id long, text string")
    assert [r["text"] for r in without_repeated_lines(documents).orderBy("doc_id").collect()] == [line, ""]


def test_keeps_other_columns_and_whole_repeated_rows(spark):
    rows = [(1, "a line that is long enough", 5, 7), (1, "a line that is long enough", 5, 7), (None, "a line that is long enough", 5, 7)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, position int, line_key long")
    got = without_repeated_lines(documents)
    assert got.columns == [*documents.columns, "removed_lines"]
    assert sorted((r["text"], r["line_key"]) for r in got.collect()) == [("", 7), (rows[0][1], 7), (rows[0][1], 7)]


def test_short_lines_are_only_compared_for_equality(spark):
    documents = spark.createDataFrame([(1, "Notes\n\nYes"), (2, "Note\n\nYes\nNo"), (3, "Notes\n ")], "doc_id long, text string")
    assert [r["text"] for r in without_repeated_lines(documents).orderBy("doc_id").collect()] == ["Notes\n\nYes", "Note\n\nNo", " "]


def test_empty_table(spark):
    assert without_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_band_agrees_with_edit_distance(spark):
    rng = random.Random(5)
    pairs = [(a := "".join(rng.choices("ab", k=rng.randint(0, 12))), edited(rng, a, rng.randint(0, 4)) if a else "b") for _ in range(400)]
    frame = spark.createDataFrame(pairs, "a string, b string")
    for edits in (1, 3):
        got = frame.select("a", "b", within_edits(F.col("a"), F.col("b"), edits).alias("near")).collect()
        assert all(r["near"] == (distance(r["a"], r["b"]) <= edits) for r in got)


def test_long_lines_are_compared_by_the_band(spark, monkeypatch):
    monkeypatch.setattr(line_search, "LONG", 0)
    test_band_agrees_with_edit_distance(spark)


def test_surplus_letters_are_counted_seven_at_once(spark):
    rng = random.Random(3)
    letters = ("abcdefg", "hé ")
    pairs = [["".join(rng.choices("abcdefghé x", k=rng.choice([0, 5, 60, 700]))) for _ in range(2)] for _ in range(200)] + [["a" * 300, "g" * 126]]
    counts = [[letter_counts(F.col(side), F.lit(8), some) for some in letters] for side in ("a", "b")]
    got = spark.createDataFrame(pairs, "a string, b string").select("a", "b", surplus_letters(*counts).alias("surplus")).collect()
    for row in got:
        a, b = (Counter({c: min(row[side].count(c), 127) for c in "".join(letters)}) for side in ("a", "b"))
        assert row["surplus"] == max((a - b).total(), (b - a).total())


def test_a_changed_word_in_a_very_long_line_is_compared_alone(spark, monkeypatch):
    def unexpected(*_):
        return F.raise_error(F.lit("the whole line was compared")).cast("boolean")

    monkeypatch.setattr(line_search, "_band_reaches", unexpected)
    line = " ".join(str(n) for n in range(1000))
    documents = spark.createDataFrame([(1, line), (2, line.replace(" 500 ", " 5x0 "))], "doc_id long, text string")
    assert [r["text"] for r in without_repeated_lines(documents).orderBy("doc_id").collect()] == [line, ""]
