"""Catalog enrichment, focus lists and activation minimums.

* ``first_threshold``: the activation minimum of each business unit is the first
  value listed for it in sheet order, after casting (blank -> 0, truncated).
* ``stack_focus_eans``: the barcodes that count for the weighted assortment, main and
  alternate, trimmed; a cell is one value even if it holds two barcodes.
* ``enrich_catalog``: marks each catalog row as a focus product (SORTIMENTO) and as a
  numeric-assortment category (NUMERICA). Matching is on trimmed exact text and a null
  catalog value matches a null list value, as in the original workbook process.
* ``catalog_first``: one row per barcode, taken from its first catalog row
  (lowest SOURCE_FILE, SOURCE_ROW); this is how sales lines get their business unit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sellscope.functions import BUSINESS_UNITS, int_or_zero, strip_ws
from sellscope.operators.dedup import first_per_key
from sellscope.sources.tables import read_table


def first_threshold(activation_minimums: DataFrame, scope=()) -> DataFrame:
    """BU, META_POSITIVADA: value of the BU's lowest SOURCE_ROW row (null BUs dropped).

    ``scope`` columns (such as a delivery folder) keep separate lists apart.
    """
    scope = list(scope)
    cast = activation_minimums.where(F.col("BU").isNotNull()).select(
        *scope,
        "BU",
        int_or_zero("VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA").alias("META_POSITIVADA"),
        "SOURCE_ROW",
    )
    return first_per_key(cast, [*scope, "BU"], ["SOURCE_ROW"]).select(*scope, "BU", "META_POSITIVADA")


def focus_values(focus_skus: DataFrame, scope=()) -> DataFrame:
    """Every trimmed main and alternate barcode cell of the focus list (nulls kept)."""
    return focus_skus.select(
        *scope, F.explode(F.array(strip_ws("EAN_REGULAR"), strip_ws("OUTROS_EANS_VALIDOS"))).alias("EAN")
    )


def stack_focus_eans(focus_skus: DataFrame, scope=()) -> DataFrame:
    """Distinct trimmed barcodes of the focus list; null appears once if present."""
    return focus_values(focus_skus, scope).distinct()


def _mark(df: DataFrame, value, keys: DataFrame, flag: str, scope=()) -> DataFrame:
    """flag = 1 when trimmed ``value`` equals (null-safe) one of ``keys`` of the same scope, else 0."""
    marked = keys.select(*[F.col(c).alias(f"_m_{c}") for c in scope], F.col("_key"), F.lit(1).cast("long").alias(flag)).distinct()
    cond = F.col("_probe").eqNullSafe(marked["_key"])
    for c in scope:
        cond = cond & (F.col(c) == F.col(f"_m_{c}"))
    joined = df.withColumn("_probe", strip_ws(value)).join(marked, cond, "left")
    extra = ["_probe", "_key", *[f"_m_{c}" for c in scope]]
    return joined.withColumn(flag, F.coalesce(F.col(flag), F.lit(0).cast("long"))).drop(*extra)


def enrich_catalog(product_catalog: DataFrame, focus_skus: DataFrame, focus_categories: DataFrame, scope=()) -> DataFrame:
    """Catalog rows with SORTIMENTO and NUMERICA marks; one row out per row in."""
    scope = list(scope)
    focus = stack_focus_eans(focus_skus, scope).select(*scope, F.col("EAN").alias("_key"))
    cats = focus_categories.select(*scope, strip_ws("PPA").alias("_key")).distinct()
    out = _mark(product_catalog, F.col("EAN_REGULAR"), focus, "SORTIMENTO", scope)
    out = _mark(out, F.col("PPA"), cats, "NUMERICA", scope)
    return out.select(*scope, "EAN_REGULAR", "PPA", "BU", "SOURCE_FILE", "SOURCE_ROW", "SORTIMENTO", "NUMERICA")


def catalog_first(catalog: DataFrame, scope=()) -> DataFrame:
    """One row per non-null barcode: its first catalog row by (SOURCE_FILE, SOURCE_ROW)."""
    return first_per_key(catalog.where(F.col("EAN_REGULAR").isNotNull()), [*scope, "EAN_REGULAR"], ["SOURCE_FILE", "SOURCE_ROW"])


def barcode_units(catalog: DataFrame, scope=()) -> DataFrame:
    """EAN_REGULAR -> BU for barcodes whose first catalog row has a programme BU."""
    first = catalog_first(catalog, scope)
    return first.where(F.col("BU").isin(*BUSINESS_UNITS))


def first_threshold_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return first_threshold(read_table(spark, base_dir, "activation_minimums"))


def stack_focus_eans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return stack_focus_eans(read_table(spark, base_dir, "focus_skus"))


def enrich_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return enrich_catalog(
        read_table(spark, base_dir, "product_catalog"),
        read_table(spark, base_dir, "focus_skus"),
        read_table(spark, base_dir, "focus_categories"),
    )
