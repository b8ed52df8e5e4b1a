"""Gap-free row numbers in a global order, without moving all rows to one task.

A plain ``row_number()`` over an unpartitioned window sends every row to a single
task. Instead the rows are range-partitioned on the (nearly unique) order key, sorted
inside each partition and tagged with ``monotonically_increasing_id`` (which encodes
the partition index in its upper bits). The tagged rows are written once to a staging
table in the shared checkpoint folder, which fixes the tags even if executors are lost
later; a tiny table of per-partition counts then gives each partition its offset.
Range partitioning samples the full composite key, so a hot leading key (one buyer
with a third of the rows) is still spread over many partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sellscope.session import scratch_path

_PART_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits
ROWS_PER_PARTITION = 1_000_000  # keeps a range partition of a wide detail row set to a few hundred MB


def _order(c) -> Column:
    return c if isinstance(c, Column) else F.col(c).asc_nulls_last()


def partitions_for(spark, row_estimate: int | None, rows_per_partition: int = ROWS_PER_PARTITION) -> int:
    """Range partitions for about ``row_estimate`` rows: never fewer than the shuffle setting.

    Adaptive execution can merge small partitions but never splits an explicit range
    partitioning, so the count has to grow with the data.
    """
    base = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if not row_estimate:
        return base
    return max(base, -(-int(row_estimate) // rows_per_partition))


def with_gapless_id(df: DataFrame, order, id_col: str = "ID", num_partitions: int | None = None, staging_dir: str | None = None,
                    row_estimate: int | None = None) -> DataFrame:
    """Add ``id_col`` = 1..n following ``order`` (columns ascend with nulls last).

    ``row_estimate`` (a cheap upper-bound guess of the row count) sizes the range
    partitioning when ``num_partitions`` is not given.
    """
    spark = df.sparkSession
    keys = [_order(c) for c in order]
    n = num_partitions or partitions_for(spark, row_estimate)
    staging = staging_dir or scratch_path(spark, "ordered")
    (
        df.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("__pos", F.monotonically_increasing_id())
        .write.mode("overwrite")
        .option("compression", "zstd")
        .parquet(staging)
    )
    ranked = spark.read.parquet(staging)
    part = F.shiftright(F.col("__pos"), _PART_BITS)
    counts = ranked.groupBy(part.alias("__part")).agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition: bounded by the partition count, so safe to broadcast.
    offsets = counts.select("__part", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__offset"))
    within = F.col("__pos") - F.shiftleft(F.col("__part"), _PART_BITS)
    return (
        ranked.withColumn("__part", part)
        .join(F.broadcast(offsets), "__part")
        .withColumn(id_col, (F.col("__offset") + within + 1).cast("long"))
        .drop("__part", "__offset", "__pos")
    )
