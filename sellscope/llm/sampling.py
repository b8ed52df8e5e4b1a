"""Bounded samples by hash, for fitting models."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def among_least_hashes(doc_id: Column, wanted: int, given: Column) -> Column:
    """True for about three times ``wanted`` of ``given`` rows, those whose ids have the least hashes.

    The ``wanted`` least ones are among them, so whatever sorts the rest sees a bounded number of rows.
    """
    place = F.xxhash64(doc_id) / F.lit(float(1 << 64)) + 0.5  # 0 to 1, in the order of the hashes
    return place <= F.lit(3.0 * wanted) / given
