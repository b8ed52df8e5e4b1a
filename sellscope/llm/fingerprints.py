"""Document fingerprints from closed syncmers, with DataFrame functions only.

A k-mer here is a run of ``K`` words. It is chosen if the least hash among its inner runs
of ``S`` words lies at its first or last place. The choice looks at nothing but the k-mer
itself, so the same passage yields the same anchors in every document, whatever stands
around it; the anchors' positions align passages between documents. The fingerprint keeps
the ``SIZE`` least anchor hashes, and the likeness of two fingerprints estimates how much of
their anchors two documents share.

Words end at white space. Scripts that are written without spaces, and runs of more than ``LONGEST``
characters, have no such words; there every character counts as a word, read together with the
``AHEAD`` characters after it. One edit then changes a few k-mers, not a whole sentence.

Defined results: a null text is an empty text, and its fingerprint is the empty string. A
text with fewer than ``K`` words has one anchor, its whole word sequence. Two empty
fingerprints have likeness 1, an empty and another one 0. Equal texts have equal
fingerprints.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

K, S = 3, 1
SIZE = 64
LONGEST = 32
AHEAD = 5
# Thai, Lao, Tibetan and Burmese; Khmer; Japanese and Chinese
UNSPACED = r"\x{0E00}-\x{109F}\x{1780}-\x{17FF}\x{3040}-\x{9FFF}\x{F900}-\x{FAFF}\x{20000}-\x{3FFFF}"
_SINGLE = rf"(?:[{UNSPACED}]|\S(?=\S{{{LONGEST}}}))"
_SPACED = rf"[^\s{UNSPACED}]+"
WORD = rf"(?=({_SINGLE}\S{{0,{AHEAD}}}|{_SPACED}))(?:{_SINGLE}|{_SPACED})"  # group 1 may reach beyond the match


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once per row, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def anchors(text: Column, k: int = K, s: int = S) -> Column:
    """Chosen k-mers of a text, in order: an array of (position, hash); positions count words from 0."""
    hashes = F.transform(F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD), F.lit(1)), lambda w: F.xxhash64(w))

    def inner(h: Column, i: Column, j: int) -> Column:
        return h[i + j] if s == 1 else F.xxhash64(*[h[i + j + x] for x in range(s)])

    def chosen(h: Column, i: Column) -> Column:
        middle = [inner(h, i, j) for j in range(1, k - s)]
        edge = F.least(inner(h, i, 0), inner(h, i, k - s))
        return edge <= (F.least(*middle) if len(middle) > 1 else middle[0])

    def pick(h: Column) -> Column:
        starts = F.filter(F.sequence(F.lit(0), F.size(h) - k), lambda i: chosen(h, i))
        kmers = F.transform(starts, lambda i: F.struct(i.alias("position"), F.xxhash64(*[h[i + j] for j in range(k)]).alias("hash")))
        whole = F.array(F.struct(F.lit(0).alias("position"), F.xxhash64(h).alias("hash")))
        return F.when(F.size(h) >= k, kmers).when(F.size(h) > 0, whole).otherwise(F.slice(whole, 1, 0))

    return bind(hashes, pick)


def sketch(chosen: Column, size: int = SIZE) -> Column:
    """The least distinct anchor hashes, ascending."""
    return F.slice(F.sort_array(F.array_distinct(F.transform(chosen, lambda a: a["hash"]))), 1, size)


def fingerprint(least: Column) -> Column:
    """A sketch as text: 16 hex digits for each hash."""
    return F.array_join(F.transform(least, lambda x: F.lower(F.lpad(F.hex(x), 16, "0"))), "")


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """Share of common hashes among the least of two sketches together: 0 to 1."""
    together = F.slice(F.sort_array(F.array_union(a, b)), 1, size)
    shared = F.size(F.array_intersect(F.array_intersect(a, b), together))
    return F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).otherwise(shared / F.size(together))
