"""Fast estimates and samples over the sales lines.

* distinct buyers per BU and month with HyperLogLog++ (``approx_count_distinct``),
  well inside a 5% error budget;
* median and 90th percentile of line value with ``percentile_approx`` (Greenwald-Khanna
  summaries merged across tasks), rank error below 1/accuracy;
* heavy-hitter barcodes per month, counted exactly with map-side partial aggregation
  (the (month, barcode) key space is bounded by the catalog, so exact is cheap);
* a reproducible Bernoulli sample per supervisor for manual audits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions import cents
from sellscope.operators.dedup import first_per_key
from sellscope.plans.lines import bu_lines, current_lines, in_calendar
from sellscope.sources.tables import read_table

DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10_000


def approx_distinct_buyers(lines: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct non-null buyers per BU and month."""
    return lines.groupBy("BU", "ANO", "MES_NUM").agg(
        F.approx_count_distinct("CNPJ", rsd).cast("double").alias("ESTIMATIVA")
    )


def approx_ticket_quantiles(lines: DataFrame, store_registry: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median and 90th percentile of VLR_VENDA per store class and BU."""
    classes = first_per_key(store_registry.where(F.col("CNPJ").isNotNull()), ["CNPJ"], ["SOURCE_ROW"]).select(
        "CNPJ", "CLASSIFICACAO_PDV"
    )
    valued = lines.where(F.col("VLR_VENDA").isNotNull()).join(classes, "CNPJ", "left")
    q = F.percentile_approx(cents("VLR_VENDA"), [0.5, 0.9], accuracy)
    agg = valued.groupBy("CLASSIFICACAO_PDV", "BU").agg(F.count(F.lit(1)).alias("N"), q.alias("_q"))
    return agg.select(
        "CLASSIFICACAO_PDV", "BU", "N",
        F.col("_q")[0].cast("double").alias("P50"), F.col("_q")[1].cast("double").alias("P90"),
    )


def heavy_hitter_eans(sell_out: DataFrame, share: float = 0.01) -> DataFrame:
    """Barcodes with at least ``share`` of a month's current lines, with their line counts."""
    lines = in_calendar(current_lines(sell_out)).where(F.col("EAN_REGULAR").isNotNull())
    counts = lines.groupBy("ANO", "MES_NUM", "EAN_REGULAR").agg(F.count(F.lit(1)).alias("CONTAGEM"))
    totals = counts.groupBy("ANO", "MES_NUM").agg(F.sum("CONTAGEM").alias("_t"))
    return (
        counts.join(totals, ["ANO", "MES_NUM"])
        .where(F.col("CONTAGEM") >= F.col("_t") * share)
        .select("ANO", "MES_NUM", "EAN_REGULAR", F.col("CONTAGEM").cast("long").alias("CONTAGEM"))
    )


def audit_sample(sell_out: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """Each current line kept with probability ``fraction``; empty groups keep their first line.

    The draw hashes LINE_ID with a seed instead of calling rand(), so recomputing a lost
    partition selects exactly the same lines.
    """
    lines = current_lines(sell_out).select(
        "LINE_ID", "CODIGO_SUPERVISOR", "CNPJ", "EAN_REGULAR", "VLR_VENDA", "VLR_FATURAMENTO", "LOADED_AT"
    )
    u = F.xxhash64(F.col("LINE_ID"), F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)) / F.lit(float(1 << 53))
    drawn = lines.withColumn("_pick", u < fraction)
    groups = drawn.groupBy("CODIGO_SUPERVISOR").agg(F.count_if("_pick").alias("_k"), F.min("LINE_ID").alias("_first"))
    fallback = groups.where(F.col("_k") == 0).select(F.col("_first").alias("LINE_ID"))
    extra = drawn.join(fallback, "LINE_ID", "left_semi")
    return drawn.where("_pick").unionByName(extra).drop("_pick")


def approx_distinct_buyers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return approx_distinct_buyers(bu_lines(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "product_catalog")))


def approx_ticket_quantiles_job(spark: SparkSession, base_dir: str) -> DataFrame:
    lines = bu_lines(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "product_catalog"))
    return approx_ticket_quantiles(lines, read_table(spark, base_dir, "store_registry"))


def heavy_hitter_eans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return heavy_hitter_eans(read_table(spark, base_dir, "sell_out"))


def audit_sample_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return audit_sample(read_table(spark, base_dir, "sell_out"))
