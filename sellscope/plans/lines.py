"""Sales lines as the KPIs see them.

The distributor re-sends lines: exact repeats, and corrected versions of a LINE_ID
with a later LOADED_AT. KPIs use *current* lines, the latest version per LINE_ID,
with a real calendar month. A line's business unit comes from the first catalog row
of its exact barcode, and only the programme units count. Amounts are rounded to
cents (see functions.values).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sellscope.functions import cents
from sellscope.operators.dedup import latest_per_key
from sellscope.plans.catalog import barcode_units


def current_lines(sell_out: DataFrame) -> DataFrame:
    """Per LINE_ID the row with the greatest LOADED_AT (versions sharing it are copies)."""
    return latest_per_key(sell_out, ["LINE_ID"], "LOADED_AT")


def in_calendar(df: DataFrame) -> DataFrame:
    """Lines with MES_NUM 1 to 12."""
    return df.where(F.col("MES_NUM").between(1, 12))


def with_amounts(df: DataFrame) -> DataFrame:
    """Add VENDA and FATURAMENTO in cents (null counts 0)."""
    return df.withColumn("VENDA", cents("VLR_VENDA")).withColumn("FATURAMENTO", cents("VLR_FATURAMENTO"))


def bu_lines(sell_out: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Current calendar lines with a programme BU, plus VENDA and FATURAMENTO in cents.

    Columns a query does not use are pruned by the optimizer down to the Parquet scan.
    """
    lines = in_calendar(current_lines(sell_out))
    units = barcode_units(product_catalog).select("EAN_REGULAR", "BU")
    return with_amounts(lines.join(units, "EAN_REGULAR", "inner"))
