"""Time travel over the sales extract: late lines, as-of revenue and restatements.

Every sell_out row carries LOADED_AT, the time it reached the programme. A sale month
is considered closed 40 days after its end: at 00:00 UTC on the first day of the next
month plus 40 days. These queries measure how much arrives after that close and how
the invoiced revenue known at a cutoff differs from today's.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions import cents
from sellscope.operators.dedup import one_per_copy
from sellscope.plans.catalog import barcode_units
from sellscope.plans.kpis import MONEY, buyer_months, revenue_ytd
from sellscope.plans.lines import current_lines, in_calendar, with_amounts
from sellscope.sources.tables import read_table

CLOSE_DAYS = 40
DEFAULT_CUTOFF = dt.datetime(2026, 1, 1, tzinfo=dt.timezone.utc)


def month_close(ano="ANO", mes="MES_NUM", days: int = CLOSE_DAYS) -> Column:
    """00:00 UTC of the first day of the month after (ano, mes), plus ``days`` days."""
    # plain arithmetic, as adding months or days would follow the session's time zone
    year, month = (F.col(ano) + F.floor(F.col(mes) / 12)).cast("int"), (F.col(mes) % 12 + 1).cast("int")
    after = F.make_timestamp(year, month, F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    return F.timestamp_micros(F.unix_micros(after) + days * 86_400_000_000)


def whole_days_after(ts: Column, deadline: Column) -> Column:
    """Whole days from ``deadline`` to ``ts``, rounded down."""
    micros = F.unix_micros(ts) - F.unix_micros(deadline)
    return F.floor(micros / F.lit(86_400_000_000)).cast("long")


def distinct_versions(sell_out: DataFrame) -> DataFrame:
    """One row per (LINE_ID, LOADED_AT): rows sharing both are exact copies."""
    return one_per_copy(sell_out, ["LINE_ID", "LOADED_AT"])


def late_arrivals(sell_out: DataFrame, days: int = CLOSE_DAYS) -> DataFrame:
    """Per sale month: rows, rows that arrived after the close, their value and worst delay."""
    rows = in_calendar(distinct_versions(sell_out)).withColumn("_deadline", month_close(days=days))
    late = F.col("LOADED_AT") >= F.col("_deadline")
    agg = rows.groupBy("ANO", "MES_NUM").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        F.count_if(late).alias("ATRASADAS"),
        F.coalesce(F.sum(F.when(late, cents("VLR_VENDA"))), F.lit(0)).cast(MONEY).alias("VENDA_ATRASADA"),
        F.max(F.when(late, whole_days_after(F.col("LOADED_AT"), F.col("_deadline")))).alias("ATRASO_MAX"),
    )
    return agg.select("ANO", "MES_NUM", "LINHAS", F.col("ATRASADAS").cast("long").alias("ATRASADAS"), "VENDA_ATRASADA", "ATRASO_MAX")


def _lines_known_at(sell_out: DataFrame, product_catalog: DataFrame, cutoff) -> DataFrame:
    known = sell_out.where(F.col("LOADED_AT") < F.lit(cutoff))
    lines = in_calendar(current_lines(known))
    units = barcode_units(product_catalog).select("EAN_REGULAR", "BU")
    return with_amounts(lines.join(units, "EAN_REGULAR"))


def kpi_as_of(sell_out: DataFrame, product_catalog: DataFrame, cutoff=DEFAULT_CUTOFF) -> DataFrame:
    """Monthly and year-to-date invoiced revenue per BU as known before ``cutoff``."""
    ytd = revenue_ytd(buyer_months(_lines_known_at(sell_out, product_catalog, cutoff)))
    return ytd.where(F.col("TIPO_VLR") == "FATURAMENTO").select("BU", "ANO", "MES_NUM", "VALOR", "YTD")


def restated_months(sell_out: DataFrame, product_catalog: DataFrame, days: int = CLOSE_DAYS) -> DataFrame:
    """Invoiced revenue per BU and month at its close against today's value.

    A version of a line is the one known at a month's close when it arrived before the
    close and its next version (if any) arrived at or after it. Checking each version
    against the close of its own sale month gives every month's snapshot in one pass,
    with a window over the few versions of each LINE_ID.
    """
    # partitioned by LINE_ID once: the copy removal and the version window share it
    versions = distinct_versions(sell_out.repartition("LINE_ID"))
    nxt = F.lead("LOADED_AT").over(Window.partitionBy("LINE_ID").orderBy("LOADED_AT"))
    versions = versions.withColumn("_next", nxt)
    units = barcode_units(product_catalog).select("EAN_REGULAR", "BU")
    close = month_close(days=days)
    at_close = in_calendar(versions).where(
        (F.col("LOADED_AT") < close) & (F.col("_next").isNull() | (F.col("_next") >= close))
    )
    closed = with_amounts(at_close.join(units, "EAN_REGULAR")).groupBy("BU", "ANO", "MES_NUM").agg(
        F.sum("FATURAMENTO").cast(MONEY).alias("NO_FECHAMENTO")
    )
    current = with_amounts(in_calendar(current_lines(sell_out)).join(units, "EAN_REGULAR")).groupBy("BU", "ANO", "MES_NUM").agg(
        F.sum("FATURAMENTO").cast(MONEY).alias("ATUAL")
    )
    out = closed.join(current, ["BU", "ANO", "MES_NUM"], "full")
    zero = F.lit(0).cast(MONEY)
    return out.select(
        "BU", "ANO", "MES_NUM",
        F.coalesce("NO_FECHAMENTO", zero).alias("NO_FECHAMENTO"),
        F.coalesce("ATUAL", zero).alias("ATUAL"),
        (F.coalesce("ATUAL", zero) - F.coalesce("NO_FECHAMENTO", zero)).cast(MONEY).alias("DIFERENCA"),
    )


def late_arrivals_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return late_arrivals(read_table(spark, base_dir, "sell_out"))


def kpi_as_of_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_as_of(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "product_catalog"))


def restated_months_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return restated_months(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "product_catalog"))
