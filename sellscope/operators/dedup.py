"""Picking one row per key.

``first_per_key`` suits keys with many rows: it filters on ``row_number() = 1``, for which
each map task sorts its rows and keeps only its best row per key before the shuffle.
``latest_per_key`` and ``one_per_copy`` suit keys with few rows, such as the versions of a
sales line: nothing is sorted before the shuffle, where a sort would spill and remove next to nothing.
Most such keys have a single row, which needs no comparison and stays where it is (``single_and_repeated``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(c) -> Column:
    if isinstance(c, Column):
        return c
    return F.col(c).asc_nulls_last()


def first_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Keep, per key, the row that sorts first by ``order`` (ascending, nulls last)."""
    w = Window.partitionBy(*keys).orderBy(*[_order(c) for c in order])
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


WORDS = 1 << 20  # 64 marks each: some 50 MB in memory at most, whatever the number of keys


def single_and_repeated(df: DataFrame, keys, among: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """The rows whose key surely has one row in ``among`` (``df`` if not given), and all others.

    Only hashed keys are shuffled, to count them. A table of marks of bounded size then tells each row
    where it belongs. Keys can share a mark, so that a few single rows are among the others.
    """
    key = F.xxhash64(*keys)
    word, bit = F.pmod(key, F.lit(WORDS)), F.shiftrightunsigned(key, 58).cast("int")
    repeated = (among or df).select(key.alias("_key")).groupBy("_key").agg(F.count("*").alias("_n")).where("_n > 1")
    marks = repeated.select(
        F.pmod("_key", F.lit(WORDS)).alias("_word"), F.call_function("shiftleft", F.lit(1).cast("long"), F.shiftrightunsigned("_key", 58).cast("int")).alias("_mark")
    ).groupBy("_word").agg(F.bit_or("_mark").alias("_marks"))
    marked = df.withColumns({"_word": word, "_bit": bit}).join(F.broadcast(marks), "_word", "left")
    is_marked = F.coalesce(F.getbit("_marks", "_bit") == 1, F.lit(False))
    return tuple(marked.where(c).drop("_word", "_bit", "_marks") for c in (~is_marked, is_marked))


def latest_per_key(df: DataFrame, keys, ts_col: str) -> DataFrame:
    """Keep, per key, the row with the greatest ``ts_col``: the one that no other row follows."""
    single, repeated = single_and_repeated(df, keys)
    in_order = Window.partitionBy(*keys).orderBy(F.col(ts_col).asc_nulls_first())
    latest = repeated.withColumn("_followed", F.lead(F.lit(True)).over(in_order)).where(F.col("_followed").isNull()).drop("_followed")
    return single.unionByName(latest)


def one_per_copy(df: DataFrame, keys) -> DataFrame:
    """Keep one row per key, where rows with equal ``keys`` are copies of each other."""
    return latest_per_key(df, keys, keys[-1])
