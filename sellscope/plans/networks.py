"""Links between barcodes and between stores.

* ``ean_alias_groups``: the focus list declares alternate barcodes for a product. Links
  are followed to any depth, so every barcode gets the least barcode of its group.
* ``chain_roots``: a store's CNPJ_REDE names its chain's head store, which may itself
  belong to a chain. Every store is resolved to the top of its chain; a loop of chain ids
  resolves to its least member.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions import strip_ws
from sellscope.operators.graph import connected_components, doubling_rounds, follow_parents
from sellscope.plans.stores import registered_stores
from sellscope.sources.tables import read_table


def _clean(c):
    v = strip_ws(c)
    return F.when(v != "", v)


def ean_alias_groups(product_catalog: DataFrame, focus_skus: DataFrame) -> DataFrame:
    """EAN, GRUPO (least barcode of its group) and TAMANHO (barcodes in the group)."""
    links = focus_skus.select(
        _clean("EAN_REGULAR").alias("src"),
        F.explode_outer(F.split(F.coalesce(F.col("OUTROS_EANS_VALIDOS"), F.lit("")), ";")).alias("_alt"),
    ).select("src", _clean("_alt").alias("dst"))
    vertices = (
        product_catalog.select(_clean("EAN_REGULAR").alias("v"))
        .unionByName(links.select(F.col("src").alias("v")))
        .unionByName(links.select(F.col("dst").alias("v")))
        .where(F.col("v").isNotNull())
        .distinct()
    )
    edges = links.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("TAMANHO"))
    return labels.join(sizes, "label").select(F.col("v").alias("EAN"), F.col("label").alias("GRUPO"), "TAMANHO")


def chain_roots(store_registry: DataFrame) -> DataFrame:
    """CNPJ, RAIZ (top of its chain) and NIVEL (steps to it) for every registered store."""
    stores = registered_stores(store_registry).select("CNPJ", "CNPJ_REDE")
    ids = stores.select(F.col("CNPJ").alias("_p"))
    with_parent = stores.join(ids, stores["CNPJ_REDE"] == ids["_p"], "left").select(
        F.col("CNPJ").alias("v"),
        F.when(F.col("_p").isNotNull() & (F.col("_p") != F.col("CNPJ")), F.col("_p")).alias("_parent"),
    )
    nodes = with_parent.select(
        "v", F.coalesce("_parent", "v").alias("parent"), F.when(F.col("_parent").isNull(), 0).otherwise(1).alias("dist")
    )
    labels = connected_components(nodes.select("v"), with_parent.where(F.col("_parent").isNotNull()).select(F.col("v").alias("src"), F.col("_parent").alias("dst")))
    largest = labels.groupBy("label").count().agg(F.max("count")).collect()[0][0] or 1
    rounds = doubling_rounds(int(largest))
    # After enough doubling every node sits on its component's root or cycle; the least
    # such node of a cycle becomes that component's root by cutting its parent link.
    landed = follow_parents(nodes, rounds).join(labels, "v")
    tops = landed.groupBy("label").agg(F.min("parent").alias("_top"))
    cut = nodes.join(labels, "v").join(tops, "label").select(
        "v",
        F.when(F.col("v") == F.col("_top"), F.col("v")).otherwise(F.col("parent")).alias("parent"),
        F.when(F.col("v") == F.col("_top"), 0).otherwise(F.col("dist")).alias("dist"),
    )
    resolved = follow_parents(cut, rounds)
    return resolved.select(F.col("v").alias("CNPJ"), F.col("parent").alias("RAIZ"), F.col("dist").cast("long").alias("NIVEL"))


def chain_coverage(act: DataFrame, roots: DataFrame) -> DataFrame:
    """Activated weighted-track customers per BU, month and value type, a chain counting once.

    N resolves each store to the top of its chain (``chain_roots``), so stores of
    sub-chains count with their top chain; N_REDE_DIRETA counts by the store's own
    CNPJ_REDE, as weighted coverage does, to show what multi-level chains change.
    """
    qualifies = F.col("POSITIVADO") & (F.col("TIPO") == "PONDERADA")
    joined = act.join(roots.select("CNPJ", "RAIZ"), "CNPJ", "left")
    return joined.groupBy("BU", "ANO", "MES_NUM", "TIPO_VLR").agg(
        F.count_distinct(F.when(qualifies, F.coalesce("RAIZ", "CNPJ"))).alias("N"),
        F.count_distinct(F.when(qualifies, F.coalesce("CNPJ_REDE", "CNPJ"))).alias("N_REDE_DIRETA"),
    )


def chain_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    from sellscope.plans.kpis import _activation

    return chain_coverage(_activation(spark, base_dir), chain_roots(read_table(spark, base_dir, "store_registry")))


def ean_alias_groups_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return ean_alias_groups(read_table(spark, base_dir, "product_catalog"), read_table(spark, base_dir, "focus_skus"))


def chain_roots_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return chain_roots(read_table(spark, base_dir, "store_registry"))
