"""The store registry as the KPIs see it.

A store is one distinct non-null CNPJ, described by its first registry row (lowest
SOURCE_ROW); repeated registry rows never double a KPI. Flags enable business units:
HC -> HC, FR -> FR, BPC -> BW and PC; a null or other flag value enables nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions import strip_ws
from sellscope.operators.dedup import first_per_key
from sellscope.sources.tables import read_table


def registered_stores(store_registry: DataFrame, scope=()) -> DataFrame:
    """One row per non-null CNPJ, from its lowest SOURCE_ROW row.

    ``scope`` columns (such as a delivery folder) keep separate registries apart.
    """
    return first_per_key(store_registry.where(F.col("CNPJ").isNotNull()), [*scope, "CNPJ"], ["SOURCE_ROW"])


def expand_store_bus(store_registry: DataFrame, scope=()) -> DataFrame:
    """One row per store and business unit it takes part in."""
    stores = registered_stores(store_registry, scope)
    units = F.array_compact(
        F.array(
            F.when(F.col("HC") == 1, F.lit("HC")),
            F.when(F.col("FR") == 1, F.lit("FR")),
            F.when(F.col("BPC") == 1, F.lit("BW")),
            F.when(F.col("BPC") == 1, F.lit("PC")),
        )
    )
    return stores.select(
        *scope, "CNPJ", F.explode(units).alias("BU"), "CNPJ_REDE", "TIPO", "CLASSIFICACAO_PDV", "GRUPO"
    )


def programme_stores(store_registry: DataFrame, scope=()) -> DataFrame:
    """expand_store_bus with TIPO trimmed and upper-cased (the track of the store)."""
    return expand_store_bus(store_registry, scope).withColumn("TIPO", F.upper(strip_ws("TIPO")))


REGISTRY_FIELDS = ("CNPJ_REDE", "HC", "FR", "BPC", "TIPO", "CLASSIFICACAO_PDV", "GRUPO")


def registry_history(snapshots: DataFrame, rows: DataFrame) -> DataFrame:
    """Periods in which a store was listed unchanged, from successive copies of the registry.

    ``snapshots`` has SERIE, PASTA and MODIFIED_AT, one row per copy; ``rows`` has each copy's stores by PASTA.
    Within a series, copies follow each other by date, then by folder. A store's period ends with the
    first copy that changes any of its fields or leaves it out.
    """
    def padded(c: str) -> Column:
        return F.when(F.col(c).rlike(r"\A[0-9]{1,13}\z"), F.lpad(c, 14, "0")).otherwise(F.col(c)).alias(c)

    order = Window.partitionBy("SERIE").orderBy("MODIFIED_AT", "PASTA")  # one row per copy
    dated = snapshots.withColumns({"N": F.row_number().over(order), "DEPOIS": F.lead("MODIFIED_AT").over(order)})
    listed = rows.where(F.col("CNPJ").isNotNull()).select("PASTA", "LINHA", padded("CNPJ"), padded("CNPJ_REDE"), *REGISTRY_FIELDS[1:])
    stores = first_per_key(listed, ["PASTA", "CNPJ"], ["LINHA"]).join(dated, "PASTA")
    own = Window.partitionBy("SERIE", "CNPJ").orderBy("N")
    fields = F.struct(*REGISTRY_FIELDS)
    same = (F.lag("N").over(own) == F.col("N") - 1) & F.lag(fields).over(own).eqNullSafe(fields)
    versions = stores.withColumn("NEW", F.when(same, 0).otherwise(1)).withColumn("VERSAO", F.sum("NEW").over(own).cast("long"))
    return versions.groupBy("SERIE", "CNPJ", "VERSAO", *REGISTRY_FIELDS).agg(
        F.min_by("MODIFIED_AT", "N").alias("VALIDO_DE"), F.max_by("DEPOIS", "N").alias("VALIDO_ATE")
    ).select("SERIE", "CNPJ", "VERSAO", "VALIDO_DE", "VALIDO_ATE", *REGISTRY_FIELDS)


def expand_store_bus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return expand_store_bus(read_table(spark, base_dir, "store_registry"))
