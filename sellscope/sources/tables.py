"""Loading the programme tables.

Every query takes DataFrames, so Parquet tables, tables landed from spreadsheets
(see sources.workbooks) and any other DataFrame share one code path. The jobs read the
standard layout: one ``<name>.parquet`` per table under a base folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = (
    "sell_out",
    "store_registry",
    "product_catalog",
    "focus_skus",
    "focus_categories",
    "activation_minimums",
    "kpi_targets",
    "workbook_files",
)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one table stored as ``<base_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")
