"""Token alignment against a direct count over byte ranges, with the tokenizer libraries themselves."""

import hashlib
import os
from collections import Counter, defaultdict

import pytest
import sentencepiece
from tokenizers import Tokenizer

from sellscope.llm.alignment import align_tokens, encode_both, fragment, whole

FOLDER = os.environ.get("TOKENIZER_DIR", "")
# made-up texts: marks of the vocabularies, odd spaces, scripts without spaces, characters of several bytes
TEXTS = [
    "The cat sat on the mat. The dog didn't.", "Größe: 12,5 m² — naïve façade!", "a<|endoftext|>b </s> <s>", "  two  spaces\n\n\tand a tab ", "東京都は日本の首都です。大阪も大きい。",
    "🙂🙃 x👩‍👩‍👧y", "line ▁ bar", "", None, " ", "\x00\x01", "word " * 300, "über " * 40 + "z" * 500 + " end of it", "no spaces" * 60, "The cat sat on the mat. The dog didn't.",
]


@pytest.fixture(scope="module")
def direct():
    """Tokens as (id, start, end) in bytes, or None."""
    bytewise = Tokenizer.from_file(os.path.join(FOLDER, "byte_bpe_50k.json"))
    bytewise.encode_special_tokens = True
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(b for b in range(256) if b not in plain)}
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(FOLDER, "piece_bpe_32k.model"))

    def spans(tokens, text):
        out, at = [], 0
        for i, piece in tokens:
            out.append((i, at, at + len(piece)))
            at += len(piece)
        return out if b"".join(p for _, p in tokens) == text else None

    def encode(text):
        if not text:
            return None
        a = [(i, bytes(byte_of[c] for c in bytewise.id_to_token(i))) for i in bytewise.encode(" " + text, add_special_tokens=False).ids]
        b = [(i, bytes([int(p[3:5], 16)]) if pieces.is_byte(i) else p.replace("▁", " ").encode()) for i in pieces.encode(text) for p in [pieces.id_to_piece(i)]]
        both = spans(a, (" " + text).encode()), spans(b, (" " + text).encode())
        return both if all(both) else None

    return encode


def expected(texts, encode):
    rows, links, counts = [], [], Counter()
    for text in texts:
        both = encode(text)
        if not both:
            rows.append((0, 0, 0, 0, ""))
            links.append([])
            continue
        a, b = both
        own = [(x[0], y[0]) for x in a for y in b if x[1] < y[2] and y[1] < x[2]]
        groups, start = [], 0
        for end in sorted({x[2] for x in a} & {y[2] for y in b}):
            groups.append("|".join(",".join(str(i) for i, s, e in side if start <= s and e <= end) for side in both))
            start = end
        rows.append((len(a), len(b), len(groups), len(own), hashlib.sha256(";".join(groups).encode()).hexdigest()))
        links.append(own)
        counts.update(own)
    best = defaultdict(int)
    for (_, b), n in counts.items():
        best[b] = max(best[b], n)
    return [(*row[:4], sum(counts[p] == best[p[1]] for p in own), sum(counts[p] for p in own), row[4]) for row, own in zip(rows, links, strict=True)]


@pytest.mark.parametrize(("size", "frequent"), [(1 << 16, 1 << 20), (7, 5), (64, 0)])
def test_matches_a_direct_count(spark, direct, size, frequent):
    documents = spark.createDataFrame([(i, t, 1) for i, t in enumerate(TEXTS)], "doc_id long, text string, row int")
    got = {r[0]: tuple(r[1:]) for r in align_tokens(documents, FOLDER, size, frequent).collect()}
    assert [got[i] for i in range(len(TEXTS))] == expected(TEXTS, direct)


def test_joining_fragments_is_associative():
    a, b = encode_both(" The naïve façade of the größte house", FOLDER)
    cuts = [0, 3, 9, 10, 17, 30, a.ends[-1]]
    parts = [fragment(a.between(i, j), b.between(i, j)) for i, j in zip(cuts, cuts[1:])]
    left = parts[0]
    for part in parts[1:]:
        left = left + part
    right = parts[-1]
    for part in reversed(parts[:-1]):
        right = part + right
    assert whole(left)[:4] == whole(right)[:4] == whole(fragment(a, b))[:4]
    assert whole(left).a.tolist() == whole(right).a.tolist()


def test_repeated_rows_and_empty_table(spark):
    documents = spark.createDataFrame([(1, "a b"), (1, "a b"), (None, "a b")], "doc_id long, text string")
    assert sorted((str(r["doc_id"]), r["count_sum"]) for r in align_tokens(documents, FOLDER).collect()) == [("1", 6), ("1", 6), ("None", 6)]
    assert align_tokens(documents.limit(0), FOLDER).count() == 0
