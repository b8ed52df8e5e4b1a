"""The KPI actuals under adjustable business rules and for any part of the sales.

``kpi_actuals`` computes all five programme KPIs from one table of buyers, barcodes and
months. Its rules are parameters, so readings of the programme's contract can be compared, and
``scope`` columns (such as the supervisor) give every part of the sales force its own KPIs
from its own lines.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions import BUSINESS_UNITS, month_index
from sellscope.operators.dedup import first_per_key
from sellscope.plans.catalog import barcode_units, first_threshold
from sellscope.plans.kpis import KPI_SOURCES, MONEY, assortment_inputs, month_list, target_tiers, with_attainment, with_months
from sellscope.plans.lines import current_lines, in_calendar, with_amounts
from sellscope.plans.stores import programme_stores
from sellscope.session import scratch_path
from sellscope.sources.tables import read_table


@dataclass(frozen=True)
class KpiRules:
    """Units that activate an item in a month, months in a rolling window, and whether minimums apply."""

    units: int = 3
    window: int = 2
    minimums: bool = True


ASSORTMENT = ("EAN_REGULAR", "PPA", "SORTIMENTO", "NUMERICA")

# The first scenario is the one that the others are compared with.
SCENARIOS = {
    "PADRAO": KpiRules(),
    "UNIDADE_1": KpiRules(units=1),
    "JANELA_1": KpiRules(window=1),
    "JANELA_3": KpiRules(window=3),
    "SEM_MINIMO": KpiRules(minimums=False),
}


def item_months(sell_out: DataFrame, scope=(), resent: bool = True) -> DataFrame:
    """Invoiced value and units per buyer, barcode and month (and ``scope``), written once and read by all KPIs.

    With ``resent``, only the latest version of a LINE_ID counts; without it every row is a line of its own.
    """
    spark = sell_out.sparkSession
    path = scratch_path(spark, "item-months")
    lines = current_lines(sell_out) if resent else sell_out
    with_amounts(in_calendar(lines)).groupBy(*scope, "CNPJ", "EAN_REGULAR", "ANO", "MES_NUM").agg(
        F.sum("FATURAMENTO").cast(MONEY).alias("FATURAMENTO"),
        F.sum(F.coalesce("QUANTIDADE", F.lit(0))).cast("long").alias("UNIDADES"),
    ).write.parquet(path)
    return spark.read.parquet(path)


def kpi_facts(items: DataFrame, tables: dict, scope=(), apart=()) -> tuple[DataFrame, DataFrame]:
    """What the KPIs count: invoiced VALOR of buyers by unit and month (MES, its index), and UNIDADES per store and assortment barcode.

    Parameters are those of :func:`kpi_actuals`.
    """
    items = items.withColumn("MES", month_index())
    units = barcode_units(tables["product_catalog"], apart).select(*apart, "EAN_REGULAR", "BU")
    values = items.join(units, [*apart, "EAN_REGULAR"]).select(*apart, *scope, "CNPJ", "BU", "MES", F.col("FATURAMENTO").alias("VALOR"))
    barcodes, stores = assortment_inputs(*[tables[t] for t in ("product_catalog", "focus_skus", "focus_categories", "store_registry")], apart)
    listed = barcodes.where("SORTIMENTO = 1 or NUMERICA = 1")
    bought = items.join(listed, [*apart, "EAN_REGULAR"]).join(stores, [*apart, "CNPJ", "BU"], "left_semi")
    return values, bought.select(*apart, *scope, "CNPJ", "BU", "MES", *ASSORTMENT, "UNIDADES")


def kpi_actuals(items: DataFrame, tables: dict, scope=(), rules: KpiRules = KpiRules(), apart=()) -> DataFrame:
    """KPI, ``apart``, ``scope``, BU, MES (month index) and REALIZADO, where anything counts.

    ``items`` is :func:`item_months`; ``tables`` holds the programme tables by name. Columns of ``apart`` (such
    as a delivery folder) are in the tables too: each of their values has its own sales, stores and products.
    """
    return count_kpis(*kpi_facts(items, tables, scope, apart), tables, scope, rules, apart)


def count_kpis(values: DataFrame, bought: DataFrame, tables: dict, scope=(), rules: KpiRules = KpiRules(), apart=()) -> DataFrame:
    """:func:`kpi_actuals` from the two tables of :func:`kpi_facts`."""
    keys = [*apart, *scope, "BU", "MES"]

    def counted(df: DataFrame, *what) -> DataFrame:
        return df.groupBy(*keys).agg(F.count_distinct(*what).cast(MONEY).alias("REALIZADO"))

    def rolling(df: DataFrame) -> DataFrame:
        return df.withColumn("MES", F.explode(F.sequence(F.col("MES"), F.col("MES") + rules.window - 1)))

    minimum = F.coalesce("META_POSITIVADA", F.lit(0)) if rules.minimums else F.lit(0)
    per_buyer = values.groupBy(*keys, "CNPJ").agg(F.sum("VALOR").cast(MONEY).alias("VALOR"))
    activated = (
        per_buyer.where("VALOR > 0").join(programme_stores(tables["store_registry"], apart), [*apart, "CNPJ", "BU"])
        .join(first_threshold(tables["activation_minimums"], apart), [*apart, "BU"], "left").where(F.col("VALOR") >= minimum)
    )
    active = bought.where(F.col("UNIDADES") >= rules.units)
    parts = {
        "FATURAMENTO": values.groupBy(*keys).agg(F.sum("VALOR").cast(MONEY).alias("REALIZADO")),
        "COBERTURA PONDERADA": counted(activated.where("TIPO = 'PONDERADA'"), F.coalesce("CNPJ_REDE", "CNPJ")),
        "COBERTURA NUMERICA": counted(rolling(activated.where("TIPO = 'NUMERICA'")), "CNPJ"),
        "SORTIMENTO PONDERADO": counted(active.where("SORTIMENTO = 1"), "CNPJ", "EAN_REGULAR"),
        "SORTIMENTO NUMERICO": counted(rolling(active.where("NUMERICA = 1")), "CNPJ", "PPA"),
    }
    return reduce(DataFrame.unionByName, [df.select(F.lit(kpi).alias("KPI"), *keys, "REALIZADO") for kpi, df in parts.items()])


def kpi_rule_scenarios(items: DataFrame, tables: dict, scenarios: dict[str, KpiRules] | None = None) -> DataFrame:
    """Coverage and assortment KPIs under every scenario, and their difference from the first one.

    Coverages have a row for each enabled unit and month with sales of the programme's units, assortments for
    each unit and month with sales to known buyers; N is 0 where nothing counts.
    """
    scenarios = SCENARIOS if scenarios is None else scenarios
    spark = items.sparkSession
    sold = items.join(barcode_units(tables["product_catalog"]).select("EAN_REGULAR"), "EAN_REGULAR", "left_semi")
    covered = with_months(programme_stores(tables["store_registry"]).select("BU").distinct(), month_list(sold))
    units = spark.createDataFrame([(b,) for b in BUSINESS_UNITS], "BU string")
    stocked = with_months(units, month_list(items.where("CNPJ is not null and EAN_REGULAR is not null")))
    kinds = {"COBERTURA PONDERADA": covered, "COBERTURA NUMERICA": covered, "SORTIMENTO PONDERADO": stocked, "SORTIMENTO NUMERICO": stocked}
    grid = reduce(DataFrame.unionByName, [df.select(F.lit(kpi).alias("KPI"), "BU", "ANO", "MES_NUM") for kpi, df in kinds.items()])
    named = grid.select(F.explode(F.array(*[F.lit(name) for name in scenarios])).alias("CENARIO"), "*", month_index().alias("MES"))
    actuals = reduce(
        DataFrame.unionByName, [kpi_actuals(items, tables, rules=rules).select(F.lit(name).alias("CENARIO"), "*") for name, rules in scenarios.items()]
    )
    # a handful of scenarios for each KPI, unit and month
    same = Window.partitionBy("KPI", "BU", "ANO", "MES_NUM")
    counts = named.join(actuals, ["CENARIO", "KPI", "BU", "MES"], "left").withColumn("N", F.coalesce("REALIZADO", F.lit(0)).cast("long"))
    first = F.max(F.when(F.col("CENARIO") == next(iter(scenarios)), F.col("N"))).over(same)
    return counts.select("CENARIO", "KPI", "BU", "ANO", "MES_NUM", "N", (F.col("N") - first).alias("DIFERENCA"))


def supervisor_attainment(items: DataFrame, tables: dict, sales_force_targets: DataFrame) -> DataFrame:
    """Every supervisor's targets against the KPIs of the supervisor's own lines.

    ``items`` is :func:`item_months` with the scope CODIGO_SUPERVISOR.
    """
    keys = ["CODIGO_SUPERVISOR", "KPI", "BU", "ANO", "MES_NUM"]
    given = sales_force_targets.withColumnRenamed("CODIGO", "CODIGO_SUPERVISOR").where(
        (F.col("NIVEL") == "SUPERVISOR") & F.col("BU").isNotNull() & F.col("MES_NUM").between(1, 12) & F.col("KPI").isin(*KPI_SOURCES)
    )
    targets = first_per_key(given, keys, [F.col("SOURCE_ROW").desc_nulls_last()]).select(*keys, month_index().alias("MES"), *target_tiers())
    actuals = kpi_actuals(items, tables, ["CODIGO_SUPERVISOR"])
    joined = targets.join(actuals, ["CODIGO_SUPERVISOR", "KPI", "BU", "MES"], "left")
    return with_attainment(joined.withColumn("REALIZADO", F.coalesce("REALIZADO", F.lit(0)).cast(MONEY)), keys)


def _tables(spark: SparkSession, base_dir: str) -> dict:
    names = ("product_catalog", "focus_skus", "focus_categories", "store_registry", "activation_minimums")
    return {n: read_table(spark, base_dir, n) for n in names}


def kpi_rule_scenarios_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The default scenarios over all sales."""
    return kpi_rule_scenarios(item_months(read_table(spark, base_dir, "sell_out")), _tables(spark, base_dir))


def supervisor_attainment_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All supervisor targets in ``sales_force_targets`` against ``sell_out``."""
    items = item_months(read_table(spark, base_dir, "sell_out"), ["CODIGO_SUPERVISOR"])
    return supervisor_attainment(items, _tables(spark, base_dir), read_table(spark, base_dir, "sales_force_targets"))
