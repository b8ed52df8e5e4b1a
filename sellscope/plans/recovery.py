"""Where revenue is lost between the raw extract and the KPIs, and how to win it back.

* ``repair_sell_out`` repairs ids that only their formatting keeps from matching.
* ``programme_sales_base`` gives every current line its store's programme data and its product's unit, by barcode or product code.
* ``revenue_waterfall`` gives every row of the extract the first reason why the KPIs leave it out.
* ``assortment_opportunities`` suggests focus products that a store lacks and its peers have.
* ``coordinator_breakdown`` credits sales to whoever led the supervisor in that month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions import BUSINESS_UNITS, cents, month_index, strip_ws
from sellscope.operators.dedup import first_per_key
from sellscope.plans.catalog import catalog_first, first_threshold
from sellscope.plans.kpis import MONEY, assortment_inputs, item_activation, store_item_months, target_tiers
from sellscope.plans.lines import bu_lines, current_lines
from sellscope.plans.stores import programme_stores, registered_stores
from sellscope.session import scratch_path
from sellscope.sources.tables import read_table


STORE_DATA = ("CNPJ_REDE", "HC", "FR", "BPC", "TIPO", "CLASSIFICACAO_PDV", "GRUPO")


def repaired_id(c: Column) -> Column:
    """A buyer id as 14 digits, without white space and punctuation; null if that is no id."""
    bare = F.regexp_replace(c, r"(?U)[\s./-]", "")
    return F.when(bare.rlike(r"\A[0-9]{1,14}\z"), F.lpad(bare, 14, "0"))


def repaired_barcode(c: Column) -> Column:
    """A barcode without white space at its ends; null if nothing remains."""
    return F.nullif(strip_ws(c), F.lit(""))


def repair_sell_out(sell_out: DataFrame, store_registry: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Current lines with CNPJ and EAN_REGULAR repaired, CADASTRADO, NA_BASE and RECUPERADA.

    Both reference tables become one row per repaired value, with the spellings that they list.
    """

    def listed(df: DataFrame, column: str, repair, forms: str) -> DataFrame:
        return df.select(repair(F.col(column)).alias(f"_{column}"), column).dropna().groupBy(f"_{column}").agg(F.collect_set(column).alias(forms))

    lines = current_lines(sell_out).withColumns({"_CNPJ": repaired_id(F.col("CNPJ")), "_EAN_REGULAR": repaired_barcode(F.col("EAN_REGULAR"))})
    joined = lines.join(listed(store_registry, "CNPJ", repaired_id, "_stores"), "_CNPJ", "left").join(
        listed(product_catalog, "EAN_REGULAR", repaired_barcode, "_products"), "_EAN_REGULAR", "left"
    )
    known, sold = F.col("_stores").isNotNull(), F.col("_products").isNotNull()
    as_given = F.array_contains("_stores", F.col("CNPJ")) & F.array_contains("_products", F.col("EAN_REGULAR"))
    columns = [F.col(f"_{c}").alias(c) if c in ("CNPJ", "EAN_REGULAR") else F.col(c) for c in sell_out.columns]
    return joined.select(*columns, known.alias("CADASTRADO"), sold.alias("NA_BASE"), (known & sold & ~F.coalesce(as_given, F.lit(False))).alias("RECUPERADA"))


def code_barcodes(lines: DataFrame) -> DataFrame:
    """The catalog barcode that each product code is sold under most often (on equal counts the least).

    ``lines`` is the result of :func:`repair_sell_out`. Codes without a line in the catalog are left out.
    """
    counts = lines.where(F.col("NA_BASE") & F.col("CODIGO").isNotNull()).groupBy("CODIGO", "EAN_REGULAR").agg(F.count("*").alias("N"))
    return counts.groupBy("CODIGO").agg(F.min(F.struct((-F.col("N")).alias("N"), "EAN_REGULAR"))["EAN_REGULAR"].alias("EAN_DO_CODIGO"))


def programme_sales_base(lines: DataFrame, store_registry: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Repaired lines with the unit and category of their product and the programme data of their store.

    ``lines`` is the result of :func:`repair_sell_out`. ORIGEM tells whether the product was found by its
    barcode (EAN) or by its product code (CODIGO); EAN_REGULAR is null if neither leads to the catalog. A
    barcode or store that is listed more than once counts with its first row.
    """
    products = first_per_key(
        product_catalog.withColumn("EAN_REGULAR", repaired_barcode(F.col("EAN_REGULAR"))).where("EAN_REGULAR is not null"), ["EAN_REGULAR"], ["SOURCE_FILE", "SOURCE_ROW"]
    ).select("EAN_REGULAR", "PPA", "BU")
    stores = first_per_key(
        store_registry.withColumn("CNPJ", repaired_id(F.col("CNPJ"))).where("CNPJ is not null"), ["CNPJ"], ["SOURCE_ROW"]
    ).select("CNPJ", *STORE_DATA)
    listed, coded = F.col("NA_BASE"), F.col("EAN_DO_CODIGO")
    found = (
        lines.join(F.broadcast(code_barcodes(lines)), "CODIGO", "left")  # one row per product code
        .withColumn("EAN_REGULAR", F.when(listed, F.col("EAN_REGULAR")).otherwise(coded))
        .withColumn("ORIGEM", F.when(listed, "EAN").when(coded.isNotNull(), "CODIGO"))
    )
    return found.join(products, "EAN_REGULAR", "left").join(stores, "CNPJ", "left").select(
        "LINE_ID", "CNPJ", "EAN_REGULAR", "ORIGEM", "PPA", "BU", *STORE_DATA,
        "ANO", "MES", "MES_NUM", "CODIGO", cents("VLR_VENDA").alias("VLR_VENDA"), cents("VLR_FATURAMENTO").alias("VLR_FATURAMENTO"), "QUANTIDADE",
        "CODIGO_RCA", "NOME_RCA", "CODIGO_SUPERVISOR", "NOME_SUPERVISOR",
    )


def revenue_waterfall(sell_out: DataFrame, product_catalog: DataFrame, store_registry: DataFrame, activation_minimums: DataFrame) -> DataFrame:
    """Rows and invoiced value per month and ETAPA, the first reason why a row does not count.

    Rows are summed per buyer, barcode and month before they meet the registry and the catalog.
    """
    versions = Window.partitionBy("LINE_ID").orderBy(F.col("LOADED_AT").desc_nulls_last())
    rows = (
        sell_out.select("CNPJ", "EAN_REGULAR", "ANO", "MES_NUM", cents("VLR_FATURAMENTO").alias("F"), (F.row_number().over(versions) > 1).alias("RESENT"))
        .groupBy("RESENT", "CNPJ", "EAN_REGULAR", "ANO", "MES_NUM").agg(F.count("*").alias("LINHAS"), F.sum("F").alias("F"))
    )
    catalog = catalog_first(product_catalog).select("EAN_REGULAR", F.lit(True).alias("LISTED"), F.when(F.col("BU").isin(*BUSINESS_UNITS), F.col("BU")).alias("BU"))
    buyers = (
        rows.join(catalog, "EAN_REGULAR", "left")
        .groupBy("RESENT", "LISTED", "CNPJ", "BU", "ANO", "MES_NUM").agg(F.sum("LINHAS").alias("LINHAS"), F.sum("F").alias("F"))
    )
    stores = registered_stores(store_registry).select("CNPJ", F.lit(True).alias("REGISTERED"))
    enabled = programme_stores(store_registry).select("CNPJ", "BU", "TIPO", F.lit(True).alias("ENABLED"))
    joined = buyers.join(stores, "CNPJ", "left").join(enabled, ["CNPJ", "BU"], "left").join(first_threshold(activation_minimums), "BU", "left")
    # a row here holds all current lines of its store, unit and month, so F is what activation looks at
    activated = (F.col("F") > 0) & (F.col("F") >= F.coalesce("META_POSITIVADA", F.lit(0)))
    stage = (
        F.when(F.col("RESENT"), "REENVIO")
        .when(~F.coalesce(F.col("MES_NUM").between(1, 12), F.lit(False)), "MES_INVALIDO")
        .when(F.col("LISTED").isNull(), "FORA_DO_CATALOGO")
        .when(F.col("BU").isNull(), "SEM_BU")
        .when(F.col("REGISTERED").isNull(), "NAO_CADASTRADO")
        .when(F.col("ENABLED").isNull(), "BU_NAO_HABILITADA")
        .when(F.col("TIPO") == "ATACADO", "ATACADO")
        .when(F.col("TIPO").isNull() | ~F.col("TIPO").isin("PONDERADA", "NUMERICA"), "SEM_TRILHA")
        .when(activated, "CONTADO").otherwise("NAO_POSITIVADO")
    )
    return joined.groupBy("ANO", "MES_NUM", stage.alias("ETAPA")).agg(F.sum("LINHAS").cast("long").alias("LINHAS"), F.sum("F").cast(MONEY).alias("FATURAMENTO"))


def assortment_opportunities(items: DataFrame, product_catalog, focus_skus, focus_categories, store_registry, k: int = 10) -> DataFrame:
    """Per store and unit, the ``k`` focus products that most peers of its class have and it never activated.

    ``items`` is item_activation. A store that has n products finds its suggestions among the first n + k of its class,
    so it is compared with no more than those.
    """
    barcodes, _ = assortment_inputs(product_catalog, focus_skus, focus_categories, store_registry)
    group = F.struct("BU", "CLASSIFICACAO_PDV")
    stores = (
        programme_stores(store_registry).where(~F.col("TIPO").eqNullSafe(F.lit("ATACADO")))
        .select("CNPJ", "BU", F.xxhash64(F.to_json(group)).alias("PEERS"))
    )
    focus = barcodes.where("SORTIMENTO = 1").select("EAN_REGULAR", "BU")
    has = items.where("ATIVADO").select("CNPJ", "EAN_REGULAR").distinct().join(focus, "EAN_REGULAR")
    owned = stores.join(has, ["CNPJ", "BU"])
    # focus products of one class and unit: no more than the focus list
    by_popularity = Window.partitionBy("PEERS").orderBy(F.col("PARES_COM").desc(), "EAN_REGULAR")
    popular = owned.groupBy("PEERS", "EAN_REGULAR").agg(F.count("*").alias("PARES_COM")).withColumn("PLACE", F.row_number().over(by_popularity))
    sizes = stores.groupBy("PEERS").agg(F.count("*").alias("N"))
    held = owned.groupBy("CNPJ", "BU").agg(F.count("*").alias("HELD"))
    asking = stores.join(held, ["CNPJ", "BU"], "left").withColumn("REACH", F.coalesce("HELD", F.lit(0)) + k)
    lacking = asking.join(popular.join(sizes, "PEERS"), "PEERS").where("PLACE <= REACH").join(has, ["CNPJ", "BU", "EAN_REGULAR"], "left_anti")
    position = F.row_number().over(Window.partitionBy("CNPJ", "BU").orderBy("PLACE")).cast("long")
    return lacking.withColumn("POSICAO", position).where(F.col("POSICAO") <= k).select(
        "CNPJ", "BU", "POSICAO", "EAN_REGULAR", "PARES_COM", (F.col("PARES_COM") / F.col("N")).alias("ADESAO")
    )


def with_coordinator(sales: DataFrame, sales_teams: DataFrame) -> DataFrame:
    """Adds CODIGO_COORDENADOR, who led the supervisor on the first day of the month; null if nobody did."""
    start = F.col("DESDE")
    dated = sales_teams.where(start.isNotNull()).select(
        "CODIGO_SUPERVISOR", "CODIGO_COORDENADOR", "DESDE", "SOURCE_ROW",
        (F.year(start) * 12 + F.month(start) - 1 + (F.dayofmonth(start) > 1).cast("int")).alias("FROM"),
    )
    latest = first_per_key(dated, ["CODIGO_SUPERVISOR", "FROM"], [F.col("DESDE").desc(), F.col("SOURCE_ROW").desc_nulls_last()])
    until = F.lead("FROM").over(Window.partitionBy("CODIGO_SUPERVISOR").orderBy("FROM"))
    terms = latest.select(F.col("CODIGO_SUPERVISOR").alias("LED"), "CODIGO_COORDENADOR", "FROM", until.alias("UNTIL"))
    month = month_index()
    led = (F.col("CODIGO_SUPERVISOR") == F.col("LED")) & (month >= F.col("FROM")) & (F.col("UNTIL").isNull() | (month < F.col("UNTIL")))
    return sales.join(terms, led, "left").drop("LED", "FROM", "UNTIL")


def coordinator_breakdown(lines: DataFrame, sales_teams: DataFrame, sales_force_targets: DataFrame) -> DataFrame:
    """Sales, buyers and invoiced-revenue attainment per coordinator, unit and month; ``lines`` is bu_lines."""
    buyers = lines.groupBy("CODIGO_SUPERVISOR", "CNPJ", "BU", "ANO", "MES_NUM").agg(F.sum("VENDA").alias("VENDA"), F.sum("FATURAMENTO").alias("FATURAMENTO"))
    keys = ["CODIGO_COORDENADOR", "BU", "ANO", "MES_NUM"]
    sums = with_coordinator(buyers, sales_teams).groupBy(*keys).agg(
        F.count_distinct("CODIGO_SUPERVISOR").alias("SUPERVISORES"), F.count_distinct("CNPJ").alias("CLIENTES"),
        F.sum("VENDA").cast(MONEY).alias("VENDA"), F.sum("FATURAMENTO").cast(MONEY).alias("FATURAMENTO"),
    )
    given = sales_force_targets.where("NIVEL = 'COORDENADOR' and KPI = 'FATURAMENTO'").withColumnRenamed("CODIGO", "CODIGO_COORDENADOR")
    targets = first_per_key(given, keys, [F.col("SOURCE_ROW").desc_nulls_last()]).select(*keys, target_tiers()[0].alias("META"))
    share = F.when(F.col("META") != 0, F.col("FATURAMENTO").cast("double") / F.col("META").cast("double"))
    return sums.join(targets, keys, "left").select(*keys, "SUPERVISORES", "CLIENTES", "VENDA", "FATURAMENTO", "META", share.alias("PCT"))


def _read(spark: SparkSession, base_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base_dir, n) for n in names]


def repair_sell_out_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the repaired current lines; return the repaired keys and marks of every line."""
    path = scratch_path(spark, "repaired-sell-out")
    repair_sell_out(*_read(spark, base_dir, "sell_out", "store_registry", "product_catalog")).write.parquet(path)
    return spark.read.parquet(path).select(
        "LINE_ID", F.col("CNPJ").alias("CNPJ_LIMPO"), F.col("EAN_REGULAR").alias("EAN_LIMPO"), "CADASTRADO", "NA_BASE", "RECUPERADA"
    )


def programme_sales_base_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the sales base; return the product and store of every line."""
    root = scratch_path(spark, "sales-base")
    sell_out, stores, catalog = _read(spark, base_dir, "sell_out", "store_registry", "product_catalog")
    repair_sell_out(sell_out, stores, catalog).write.parquet(f"{root}/repaired")
    programme_sales_base(spark.read.parquet(f"{root}/repaired"), stores, catalog).write.parquet(f"{root}/base")
    return spark.read.parquet(f"{root}/base").select("LINE_ID", "CNPJ", "EAN_REGULAR", "ORIGEM", "PPA", "BU", *STORE_DATA)


def revenue_waterfall_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """The waterfall of all ``sell_out`` rows."""
    return revenue_waterfall(*_read(spark, base_dir, "sell_out", "product_catalog", "store_registry", "activation_minimums"))


def assortment_opportunities_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Up to ten suggestions for every registered store and unit."""
    items = item_activation(store_item_months(read_table(spark, base_dir, "sell_out"), measures=("UNIDADES",)))
    return assortment_opportunities(items, *_read(spark, base_dir, "product_catalog", "focus_skus", "focus_categories", "store_registry"))


def coordinator_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """All sales by coordinator."""
    sell_out, catalog, teams, targets = _read(spark, base_dir, "sell_out", "product_catalog", "sales_teams", "sales_force_targets")
    return coordinator_breakdown(bu_lines(sell_out, catalog), teams, targets)
