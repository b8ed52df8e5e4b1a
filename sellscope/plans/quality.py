"""Data-quality checks on the programme's inputs.

These queries tell the data team what to fix at the source: sales outside the
catalog, buyers outside the registry, malformed ids, duplicated catalog and registry
entries, conflicting activation minimums, focus barcodes the catalog does not know,
representatives under several supervisors, implausible unit prices and re-sent lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions import strip_ws
from sellscope.operators.ids import with_gapless_id
from sellscope.plans.catalog import first_threshold
from sellscope.plans.kpis import month_list, with_months
from sellscope.plans.lines import current_lines, in_calendar, with_amounts
from sellscope.session import scratch_path, unsorted_partitions
from sellscope.sources.tables import read_table

MONEY = "decimal(38,2)"


def _present(keys: DataFrame, key: str, flag: str) -> DataFrame:
    return keys.select(F.col(key).alias("_k")).where(F.col("_k").isNotNull()).distinct().withColumn(flag, F.lit(True))


def _flag_membership(df: DataFrame, key: str, keys: DataFrame, flag: str) -> DataFrame:
    """Add boolean ``flag``: ``df[key]`` equals (exact text) some non-null key in ``keys``."""
    marks = _present(keys, key, flag)
    out = df.join(marks, df[key] == marks["_k"], "left").drop("_k")
    return out.withColumn(flag, F.coalesce(F.col(flag), F.lit(False)))


def split_by_catalog(sell_out: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Every current line once, with NA_BASE = its exact barcode is in the catalog."""
    return _flag_membership(current_lines(sell_out), "EAN_REGULAR", product_catalog.select("EAN_REGULAR"), "NA_BASE")


def validate_customers(sell_out: DataFrame, store_registry: DataFrame) -> DataFrame:
    """Per buyer id of current lines: registered?, lines and amounts."""
    per_buyer = with_amounts(current_lines(sell_out)).groupBy("CNPJ").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        F.sum("VENDA").cast(MONEY).alias("VENDA"),
        F.sum("FATURAMENTO").cast(MONEY).alias("FATURAMENTO"),
    )
    out = _flag_membership(per_buyer, "CNPJ", store_registry.select("CNPJ"), "CADASTRADO")
    return out.select("CNPJ", "CADASTRADO", "LINHAS", "VENDA", "FATURAMENTO")


def top_unregistered_buyers(customers: DataFrame, k: int = 50) -> DataFrame:
    """The k unregistered buyer ids with the largest invoiced value."""
    order = [F.col("FATURAMENTO").desc(), F.col("CNPJ").asc()]
    # orderBy + limit keeps the top k per task before merging: no full sort
    top = customers.where(~F.col("CADASTRADO") & F.col("CNPJ").isNotNull()).orderBy(*order).limit(k)
    ranked = top.withColumn("RANK", F.row_number().over(Window.orderBy(*order)).cast("long"))
    return ranked.select("RANK", "CNPJ", "LINHAS", "VENDA", "FATURAMENTO")


_DIGITS14 = r"^[0-9]{14}$"
_DIGITS13 = r"^[0-9]{13}$"


def validate_sell_out(sell_out: DataFrame) -> DataFrame:
    """Per current line: VALIDO and MOTIVO, the first rule it breaks."""
    lines = current_lines(sell_out)
    motivo = (
        F.when(F.col("CNPJ").isNull(), "CNPJ_NULO")
        .when(~strip_ws("CNPJ").rlike(_DIGITS14), "CNPJ_INVALIDO")
        .when(F.col("EAN_REGULAR").isNull(), "EAN_NULO")
        .when(~strip_ws("EAN_REGULAR").rlike(_DIGITS13), "EAN_INVALIDO")
        .when(F.col("MES_NUM").isNull() | ~F.col("MES_NUM").between(1, 12), "MES_INVALIDO")
        .when(F.col("VLR_VENDA").isNull(), "VALOR_NULO")
    )
    return lines.withColumn("MOTIVO", motivo).withColumn("VALIDO", F.col("MOTIVO").isNull())


def cnpj_problem(c) -> F.Column:
    """NULO, ESPACO, PONTUACAO, CURTO or OUTRO for ids that are not 14 ASCII digits; else null."""
    col = F.col(c) if isinstance(c, str) else c
    return (
        F.when(col.isNull(), "NULO")
        .when(col != strip_ws(col), "ESPACO")
        .when(col.contains(".") | col.contains("/") | col.contains("-"), "PONTUACAO")
        .when(col.rlike(r"^[0-9]*$") & (F.length(col) < 14), "CURTO")
        .when(~col.rlike(_DIGITS14), "OUTRO")
    )


def cnpj_format_issues(sell_out: DataFrame, store_registry: DataFrame) -> DataFrame:
    """Malformed buyer ids (current lines) and store ids (registry rows), with counts."""
    sales = current_lines(sell_out).groupBy("CNPJ").agg(F.count(F.lit(1)).alias("LINHAS")).withColumn("ORIGEM", F.lit("VENDAS"))
    stores = store_registry.groupBy("CNPJ").agg(F.count(F.lit(1)).alias("LINHAS")).withColumn("ORIGEM", F.lit("LOJAS"))
    both = sales.unionByName(stores).withColumn("PROBLEMA", cnpj_problem("CNPJ"))
    return both.where(F.col("PROBLEMA").isNotNull()).select("ORIGEM", "CNPJ", "PROBLEMA", "LINHAS")


def duplicate_catalog_eans(product_catalog: DataFrame) -> DataFrame:
    """Barcodes listed in two or more catalog rows, and whether the copies conflict."""
    agg = product_catalog.where(F.col("EAN_REGULAR").isNotNull()).groupBy("EAN_REGULAR").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        F.count_distinct("SOURCE_FILE").alias("ARQUIVOS"),
        F.count_distinct("BU").alias("BUS"),
        F.count_distinct("PPA").alias("PPAS"),
    )
    return agg.where(F.col("LINHAS") >= 2).withColumn("CONFLITO", (F.col("BUS") > 1) | (F.col("PPAS") > 1))


STORE_ATTRIBUTES = ("CNPJ_REDE", "HC", "FR", "BPC", "TIPO", "CLASSIFICACAO_PDV", "GRUPO")


def duplicate_store_cnpjs(store_registry: DataFrame) -> DataFrame:
    """Store ids listed twice or more, with the number of distinct versions."""
    agg = store_registry.where(F.col("CNPJ").isNotNull()).groupBy("CNPJ").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        # a struct is never null, so null attributes compare equal inside it
        F.count_distinct(F.struct(*STORE_ATTRIBUTES)).alias("VERSOES"),
        F.min("SOURCE_ROW").alias("PRIMEIRA_LINHA"),
    )
    return agg.where(F.col("LINHAS") >= 2)


def threshold_conflicts(activation_minimums: DataFrame) -> DataFrame:
    """All minimums listed per BU, and the one applied (the first in sheet order)."""
    v = F.col("VALO_MINIMO_PARA_CONSIDERAR_POSITIVADA")
    valid = F.when(~F.isnan(v), v)
    agg = activation_minimums.groupBy("BU").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        F.count_distinct(valid).alias("VALORES"),
        F.min(valid).alias("MINIMO"),
        F.max(valid).alias("MAXIMO"),
    )
    applied = first_threshold(activation_minimums).withColumnRenamed("META_POSITIVADA", "APLICADO")
    return agg.join(applied, "BU", "left").select("BU", "LINHAS", "VALORES", "MINIMO", "MAXIMO", "APLICADO")


def orphan_focus_skus(focus_skus: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Focus barcodes (main or alternate cell) that no catalog row lists."""
    cands = focus_skus.select(
        "BU",
        F.explode(
            F.array(
                F.struct(F.lit("PRINCIPAL").alias("PAPEL"), strip_ws("EAN_REGULAR").alias("EAN")),
                F.struct(F.lit("ALTERNATIVO").alias("PAPEL"), strip_ws("OUTROS_EANS_VALIDOS").alias("EAN")),
            )
        ).alias("_c"),
    ).select("BU", "_c.PAPEL", "_c.EAN").where(F.col("EAN").isNotNull()).distinct()
    known = product_catalog.select(strip_ws("EAN_REGULAR").alias("EAN")).where(F.col("EAN").isNotNull()).distinct()
    return cands.join(known, "EAN", "left_anti").select("BU", "PAPEL", "EAN")


def unsold_focus_skus(sell_out: DataFrame, focus_skus: DataFrame) -> DataFrame:
    """Focus items (BU, barcode) with no current line of the barcode or its alternates in a month."""
    rows = focus_skus.select("BU", strip_ws("EAN_REGULAR").alias("EAN_REGULAR"), strip_ws("OUTROS_EANS_VALIDOS").alias("_alt"))
    rows = rows.where(F.col("BU").isNotNull() & F.col("EAN_REGULAR").isNotNull())
    items = rows.select("BU", "EAN_REGULAR").distinct()
    codes = rows.select("BU", "EAN_REGULAR", F.explode(F.array("EAN_REGULAR", "_alt")).alias("_code")).where(
        F.col("_code").isNotNull()
    ).distinct()
    lines = in_calendar(current_lines(sell_out))
    sold_codes = lines.select(strip_ws("EAN_REGULAR").alias("_code"), "ANO", "MES_NUM").where(F.col("_code").isNotNull()).distinct()
    sold_items = codes.join(sold_codes, "_code").select("BU", "EAN_REGULAR", "ANO", "MES_NUM").distinct()
    grid = with_months(items, month_list(lines))
    return grid.join(sold_items, ["BU", "EAN_REGULAR", "ANO", "MES_NUM"], "left_anti")


def uncatalogued_sales_by_month(sell_out: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """Per month: lines, value and barcodes outside the catalog, and their share of value."""
    lines = with_amounts(in_calendar(current_lines(sell_out)))
    flagged = _flag_membership(lines, "EAN_REGULAR", product_catalog.select("EAN_REGULAR"), "NA_BASE")
    outside = ~F.col("NA_BASE")
    agg = flagged.groupBy("ANO", "MES_NUM").agg(
        F.count_if(outside).alias("LINHAS_FORA"),
        F.coalesce(F.sum(F.when(outside, F.col("VENDA"))), F.lit(0)).cast(MONEY).alias("VENDA_FORA"),
        F.count_distinct(F.when(outside, F.col("EAN_REGULAR"))).alias("EANS_FORA"),
        F.sum("VENDA").alias("_total"),
    )
    share = F.when(F.col("_total") != 0, F.col("VENDA_FORA").cast("double") / F.col("_total").cast("double"))
    return agg.select("ANO", "MES_NUM", F.col("LINHAS_FORA").cast("long").alias("LINHAS_FORA"), "VENDA_FORA", "EANS_FORA", share.alias("PARTICIPACAO"))


def rca_supervisor_conflicts(sell_out: DataFrame) -> DataFrame:
    """Representatives with lines under two or more supervisor codes in one month."""
    lines = in_calendar(current_lines(sell_out)).where(F.col("CODIGO_RCA").isNotNull() & F.col("CODIGO_SUPERVISOR").isNotNull())
    per = lines.groupBy("CODIGO_RCA", "ANO", "MES_NUM", "CODIGO_SUPERVISOR").agg(F.count(F.lit(1)).alias("LINHAS"))
    sups = F.count(F.lit(1)).over(Window.partitionBy("CODIGO_RCA", "ANO", "MES_NUM"))
    return per.withColumn("_n", sups).where(F.col("_n") >= 2).drop("_n")


def exact_medians(values: DataFrame, key: str, value: str, row_estimate: int | None = None) -> DataFrame:
    """Exact median of ``value`` per ``key`` (mean of the two middle values for even counts).

    Instead of gathering each key's values in one task, the rows are globally numbered
    in (key, value) order with range partitioning; each key's middle ranks are then
    picked by arithmetic. A key holding a third of all rows is spread over many tasks.
    """
    numbered = with_gapless_id(values.select(key, value), [key, value], id_col="_pos", row_estimate=row_estimate)
    bounds = numbered.groupBy(key).agg(F.min("_pos").alias("_first"), F.count(F.lit(1)).alias("_n"))
    lo = F.col("_first") + F.floor((F.col("_n") - 1) / 2)
    hi = F.col("_first") + F.ceil((F.col("_n") - 1) / 2)
    mids = numbered.join(bounds, key).where((F.col("_pos") == lo) | (F.col("_pos") == hi))
    return mids.groupBy(key, "_n").agg(F.avg(value).alias("MEDIANA")).withColumnRenamed("_n", "N")


def price_outliers(sell_out: DataFrame, min_lines: int = 5, factor: float = 3.0) -> DataFrame:
    """Current lines whose unit price is over ``factor`` times or under 1/``factor`` of the barcode median."""
    lines = current_lines(sell_out).where(
        F.col("EAN_REGULAR").isNotNull() & (F.col("VLR_VENDA") > 0) & (F.col("QUANTIDADE") > 0)
    ).select("LINE_ID", "EAN_REGULAR", (F.col("VLR_VENDA") / F.col("QUANTIDADE")).cast("double").alias("PRECO"))
    medians = exact_medians(lines, "EAN_REGULAR", "PRECO", row_estimate=sell_out.count()).where(F.col("N") >= min_lines)
    out = lines.join(medians, "EAN_REGULAR")
    far = (F.col("PRECO") > factor * F.col("MEDIANA")) | (F.col("PRECO") < F.col("MEDIANA") / factor)
    return out.where(far).select("LINE_ID", "EAN_REGULAR", "PRECO", "MEDIANA")


def resend_report(sell_out: DataFrame) -> DataFrame:
    """LINE_IDs sent in two or more versions, with first and last invoiced value and units.

    Rows sharing LINE_ID and LOADED_AT are exact copies, so a version is one
    (LINE_ID, LOADED_AT) pair. Sorting each line's rows by arrival finds the lines with
    several versions, so that only those are held in memory to be summed up.
    """
    in_order = Window.partitionBy("LINE_ID").orderBy("LOADED_AT")
    whole = in_order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    rows = sell_out.select("LINE_ID", "LOADED_AT", "VLR_FATURAMENTO", "QUANTIDADE").withColumns({
        "_copy": F.coalesce(F.lag("LOADED_AT").over(in_order) == F.col("LOADED_AT"), F.lit(False)),
        "_first": F.first("LOADED_AT").over(whole),
        "_last": F.last("LOADED_AT").over(whole),
    })
    return rows.where(F.col("_first") < F.col("_last")).groupBy("LINE_ID").agg(
        F.count_if(~F.col("_copy")).alias("VERSOES"),
        F.count_if(F.col("_copy")).alias("REPETICOES"),
        F.min("LOADED_AT").alias("PRIMEIRO"),
        F.max("LOADED_AT").alias("ULTIMO"),
        F.min_by("VLR_FATURAMENTO", "LOADED_AT").alias("FAT_INICIAL"),
        F.max_by("VLR_FATURAMENTO", "LOADED_AT").alias("FAT_FINAL"),
        F.min_by("QUANTIDADE", "LOADED_AT").alias("QTD_INICIAL"),
        F.max_by("QUANTIDADE", "LOADED_AT").alias("QTD_FINAL"),
    )


# ---------------------------------------------------------------- jobs (spark, base_dir)

def _written_by(rows: DataFrame, flag: str, path: str) -> DataFrame:
    """Write rows once, in one folder per value of ``flag``, and read them back."""
    with unsorted_partitions(rows.sparkSession, 2):
        rows.write.partitionBy(flag).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def split_by_catalog_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the lines inside and outside the catalog to a folder each; return both, flagged."""
    flagged = split_by_catalog(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "product_catalog"))
    return _written_by(flagged, "NA_BASE", scratch_path(spark, "split-by-catalog")).select("LINE_ID", "EAN_REGULAR", "NA_BASE")


def validate_customers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return validate_customers(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "store_registry"))


def top_unregistered_buyers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_unregistered_buyers(validate_customers_job(spark, base_dir))


def validate_sell_out_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write valid lines (``VALIDO=true``) and a quarantine with the reasons (``VALIDO=false``)."""
    checked = validate_sell_out(read_table(spark, base_dir, "sell_out"))
    return _written_by(checked, "VALIDO", scratch_path(spark, "validate-sell-out")).select("LINE_ID", "LOADED_AT", "VALIDO", "MOTIVO")


def cnpj_format_issues_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return cnpj_format_issues(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "store_registry"))


def duplicate_catalog_eans_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_catalog_eans(read_table(spark, base_dir, "product_catalog"))


def duplicate_store_cnpjs_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return duplicate_store_cnpjs(read_table(spark, base_dir, "store_registry"))


def threshold_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return threshold_conflicts(read_table(spark, base_dir, "activation_minimums"))


def orphan_focus_skus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return orphan_focus_skus(read_table(spark, base_dir, "focus_skus"), read_table(spark, base_dir, "product_catalog"))


def unsold_focus_skus_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return unsold_focus_skus(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "focus_skus"))


def uncatalogued_sales_by_month_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return uncatalogued_sales_by_month(read_table(spark, base_dir, "sell_out"), read_table(spark, base_dir, "product_catalog"))


def rca_supervisor_conflicts_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rca_supervisor_conflicts(read_table(spark, base_dir, "sell_out"))


def price_outliers_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return price_outliers(read_table(spark, base_dir, "sell_out"))


def resend_report_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return resend_report(read_table(spark, base_dir, "sell_out"))
