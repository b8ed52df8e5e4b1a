"""Reports that steer the sales force: who drives each KPI, which stores come and go, and what each target still needs.

All three build on the KPIs of ``plans.kpis`` and ``plans.rules``, so their figures add up to
those of the scorecard.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions import month_index
from sellscope.operators.dedup import first_per_key
from sellscope.plans.catalog import barcode_units
from sellscope.plans.kpis import MONEY, activation, buyer_months, month_list, revenue_ytd, target_tiers, with_attainment, with_months
from sellscope.plans.lines import bu_lines
from sellscope.plans.recovery import with_coordinator
from sellscope.plans.rules import ASSORTMENT, count_kpis, item_months, kpi_facts
from sellscope.session import scratch_path
from sellscope.sources.tables import read_table

COORDINATOR, SUPERVISOR = "CODIGO_COORDENADOR", "CODIGO_SUPERVISOR"
PERIODS = {"MES": 1, "TRIMESTRE": 3, "ANO": 12}  # months covered


def _at_every_level(facts: DataFrame, levels: list[str]) -> DataFrame:
    """Each row once for every NIVEL, which keeps the first NIVEL ``levels``; the deeper ones are null."""
    places = [
        F.struct(F.lit(depth).cast("long").alias("NIVEL"), *[
            (F.col(c) if i < depth else F.lit(None).cast(facts.schema[c].dataType)).alias(c) for i, c in enumerate(levels)
        ])
        for depth in range(len(levels) + 1)
    ]
    rest = [c for c in facts.columns if c not in levels]
    return facts.select(*rest, F.inline(F.array(*places)))


def kpi_drilldown(sell_out: DataFrame, tables: dict, levels=(COORDINATOR, SUPERVISOR, "CODIGO_RCA")) -> DataFrame:
    """All five KPIs overall (NIVEL 0) and for every group of sales by the first one, two, ... ``levels``.

    Levels are columns of ``sell_out``, or the coordinator that ``tables["sales_teams"]`` gives. A group's
    KPIs come from its own lines alone: a store must reach its minimum on them. Rows where nothing
    counts are left out.
    """
    levels = list(levels)
    given = [c for c in levels if c != COORDINATOR]
    if COORDINATOR in levels and SUPERVISOR not in given:
        given.append(SUPERVISOR)
    items = item_months(sell_out, given)
    months = month_list(items.join(barcode_units(tables["product_catalog"]).select("EAN_REGULAR"), "EAN_REGULAR", "left_semi"))
    if COORDINATOR in levels:
        items = with_coordinator(items, tables["sales_teams"])
    # what the KPIs count is far less than the sales: it is written once, and every level sums it up
    spark = sell_out.sparkSession
    root = scratch_path(spark, "drilldown")
    facts = []
    values, bought = kpi_facts(items, tables, levels)
    buyers = values.groupBy(*levels, "CNPJ", "BU", "MES").agg(F.sum("VALOR").cast(MONEY).alias("VALOR"))
    for name, df in (("values", buyers), ("bought", bought)):
        df.write.parquet(f"{root}/{name}")
        facts.append(spark.read.parquet(f"{root}/{name}"))
    values, bought = (_at_every_level(df, levels) for df in facts)
    bought = bought.groupBy("NIVEL", *levels, "CNPJ", "BU", "MES", *ASSORTMENT).agg(F.sum("UNIDADES").alias("UNIDADES"))
    month = F.col("MES")
    known = month.isin([12 * year + number - 1 for year, number in months])
    return count_kpis(values, bought, tables, ["NIVEL", *levels]).where(known & (F.col("REALIZADO") != 0)).select(
        "NIVEL", *levels, "KPI", "BU", F.floor(month / 12).cast("long").alias("ANO"), (month % 12 + 1).cast("long").alias("MES_NUM"), "REALIZADO"
    )


def coverage_movements(act: DataFrame) -> DataFrame:
    """Stores kept, won, won back and lost against the month before, per track, unit and month.

    ``act`` is :func:`sellscope.plans.kpis.activation`. A lost store either bought nothing (SEM_COMPRA) or less
    than its minimum (ABAIXO_DO_MINIMO).
    """
    paid = act.where((F.col("TIPO_VLR") == "FATURAMENTO") & F.col("TIPO").isin("PONDERADA", "NUMERICA"))
    # a store has one row for every month, so the row before is the month before
    months = Window.partitionBy("CNPJ", "BU").orderBy("ANO", "MES_NUM")
    now, before = F.col("POSITIVADO"), F.col("ANTES")
    earlier = F.coalesce(F.max("POSITIVADO").over(months.rowsBetween(Window.unboundedPreceding, -1)), F.lit(False))
    compared = paid.withColumns({"ANTES": F.lag("POSITIVADO").over(months), "VALOR_ANTES": F.lag("VALOR").over(months), "JA": earlier})
    movement = (
        F.when(now & before, "MANTIDA").when(now & F.col("JA"), "RECUPERADA").when(now, "NOVA")
        .when(before & (F.col("VALOR") <= 0), "SEM_COMPRA").when(before, "ABAIXO_DO_MINIMO")
    )
    return compared.where(before.isNotNull()).withColumn("MOVIMENTO", movement).where("MOVIMENTO is not null").groupBy(
        "TIPO", "BU", "ANO", "MES_NUM", "MOVIMENTO"
    ).agg(F.count("*").alias("LOJAS"), F.sum("VALOR").cast(MONEY).alias("VALOR"), F.sum("VALOR_ANTES").cast(MONEY).alias("VALOR_ANTERIOR"))


def revenue_target_pace(ytd: DataFrame, kpi_targets: DataFrame, kpi_target_periods: DataFrame) -> DataFrame:
    """Every revenue target against what its month, quarter or year has brought so far, and what each month left must bring."""
    revenue = F.col("KPI") == "FATURAMENTO"
    paid = ytd.where(F.col("TIPO_VLR") == "FATURAMENTO")
    months = month_list(ytd)
    targets = kpi_targets.where(revenue & F.col("BU").isNotNull()).distinct().select("BU", *target_tiers())
    stated = kpi_target_periods.where(revenue & F.col("BU").isNotNull() & F.col("PERIODO").isin(*PERIODS))
    periods = first_per_key(stated, ["BU"], [F.col("SOURCE_ROW").desc()]).select("BU", "PERIODO")

    # one row per unit and month, whatever the number of sales
    values = with_months(targets.select("BU").distinct(), months).join(paid.select("BU", "ANO", "MES_NUM", "VALOR"), ["BU", "ANO", "MES_NUM"], "left")
    length = F.coalesce(*[F.when(F.col("PERIODO") == name, F.lit(n)) for name, n in PERIODS.items()])
    placed = values.join(periods, "BU", "left").withColumn("PERIODO", F.coalesce("PERIODO", F.lit("MES"))).withColumns(
        {"COBRE": length, "INICIO": F.floor(month_index() / length)}
    )
    so_far = Window.partitionBy("BU", "INICIO").orderBy("ANO", "MES_NUM").rowsBetween(Window.unboundedPreceding, 0)
    reached = placed.select(
        "BU", "ANO", "MES_NUM", "PERIODO", F.coalesce(F.sum("VALOR").over(so_far), F.lit(0)).cast(MONEY).alias("REALIZADO"),
        (F.col("COBRE") - 1 - month_index() % F.col("COBRE")).cast("long").alias("MESES_RESTANTES"),
    )
    keys = ["BU", "ANO", "MES_NUM", "PERIODO"]
    judged = with_attainment(reached.join(targets, "BU"), [*keys, "MESES_RESTANTES"])
    missing = F.when(F.col("META").isNotNull(), F.greatest(F.col("META") - F.col("REALIZADO"), F.lit(0))).cast(MONEY)
    return judged.withColumn("FALTA", missing).select(
        *keys, "META", F.col("REALIZADO").alias("ACUMULADO"), "PCT", "ATINGIDO", "FAIXA", "FALTA", "MESES_RESTANTES",
        F.when(F.col("MESES_RESTANTES") > 0, F.col("FALTA").cast("double") / F.col("MESES_RESTANTES")).alias("POR_MES"),
    )


def _values(spark: SparkSession, base_dir: str) -> DataFrame:
    return buyer_months(bu_lines(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "product_catalog")))


def kpi_drilldown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All KPIs down to the single representative."""
    names = ("product_catalog", "focus_skus", "focus_categories", "store_registry", "activation_minimums", "sales_teams")
    return kpi_drilldown(read_table(spark, base_dir, "sell_out"), {n: read_table(spark, base_dir, n) for n in names})


def coverage_movements_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Movements of every month but the first."""
    return coverage_movements(activation(_values(spark, base_dir), *[read_table(spark, base_dir, n) for n in ("store_registry", "activation_minimums")]))


def revenue_target_pace_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All revenue targets in every month with sales."""
    return revenue_target_pace(revenue_ytd(_values(spark, base_dir)), *[read_table(spark, base_dir, n) for n in ("kpi_targets", "kpi_target_periods")])
