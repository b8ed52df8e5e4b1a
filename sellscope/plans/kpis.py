"""Programme KPIs: revenue, activation, coverage, assortment and target attainment.

Everything starts from current calendar sales lines with a programme business unit
(plans.lines.bu_lines) and from the registered stores with their enabled units
(plans.stores). Line-level data is always aggregated per buyer, unit and month before
it meets the store registry, so a buyer holding a large share of all lines costs one
row per unit and month in every join.

Months are identified by (ANO, MES_NUM); ``month_index`` turns them into consecutive
integers, so "the month before" crosses year ends (January looks back to December).
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions import BUSINESS_UNITS, cents, month_index
from sellscope.operators.dedup import first_per_key
from sellscope.plans.catalog import barcode_units, enrich_catalog, first_threshold
from sellscope.plans.lines import bu_lines, current_lines, in_calendar, with_amounts
from sellscope.plans.stores import programme_stores
from sellscope.session import scratch_path
from sellscope.sinks.exports import export_tables
from sellscope.sources.tables import read_table

VALUE_TYPES = ("VENDA", "FATURAMENTO")
MONEY = "decimal(38,2)"


def _money_sum(c: str):
    return F.sum(c).cast(MONEY)


def month_list(df: DataFrame) -> list[tuple[int, int]]:
    """Distinct (ANO, MES_NUM) of ``df``, collected to the driver.

    Bounded by the calendar (twelve per year), so the list is tiny whatever the data
    size; it lets a zero-filled month grid be generated per row without a join.
    """
    rows = df.select("ANO", "MES_NUM").distinct().collect()
    return sorted((int(r["ANO"]), int(r["MES_NUM"])) for r in rows)


def _months_array(months):
    return F.array(*[F.struct(F.lit(a).cast("long").alias("ANO"), F.lit(m).cast("long").alias("MES_NUM")) for a, m in months])


def with_months(df: DataFrame, months) -> DataFrame:
    """Repeat each row once per month of ``months`` (adds ANO, MES_NUM)."""
    if not months:
        return df.select("*", F.lit(None).cast("long").alias("ANO"), F.lit(None).cast("long").alias("MES_NUM")).limit(0)
    return df.select("*", F.inline(_months_array(months)))


def buyer_months(lines: DataFrame) -> DataFrame:
    """Lines, sold and invoiced value per buyer, unit and month (persisted).

    This pre-aggregate is orders of magnitude smaller than the lines and feeds every
    KPI below, so it is computed once per job and kept (memory, spilling to disk; a
    lost block is recomputed from its lineage).
    """
    return lines.groupBy("CNPJ", "BU", "ANO", "MES_NUM").agg(
        F.count(F.lit(1)).alias("LINHAS"),
        _money_sum("VENDA").alias("VENDA"),
        _money_sum("FATURAMENTO").alias("FATURAMENTO"),
    ).persist(StorageLevel.MEMORY_AND_DISK)


FACT_MEASURES = ("LINHAS", "VENDA", "FATURAMENTO", "UNIDADES")


def store_item_months(sell_out: DataFrame, measures=FACT_MEASURES, keep: bool = True) -> DataFrame:
    """Lines, amounts and units per buyer, barcode and month of current calendar lines (persisted if ``keep``).

    The finest grain any KPI needs: buyer values (rolled up through the barcode's unit)
    and item activation both derive from it, so the re-sent lines are deduplicated and
    the sales scanned once per job. ``measures`` limits what is computed, and so the
    columns the scan reads (persisting stops the optimizer from pruning them later).
    """
    lines = with_amounts(in_calendar(current_lines(sell_out)))
    aggs = {
        "LINHAS": F.count(F.lit(1)).alias("LINHAS"),
        "VENDA": _money_sum("VENDA").alias("VENDA"),
        "FATURAMENTO": _money_sum("FATURAMENTO").alias("FATURAMENTO"),
        "UNIDADES": F.sum(F.coalesce(F.col("QUANTIDADE"), F.lit(0))).cast("long").alias("UNIDADES"),
    }
    facts = lines.groupBy("CNPJ", "EAN_REGULAR", "ANO", "MES_NUM").agg(*[aggs[m] for m in measures])
    return facts.persist(StorageLevel.MEMORY_AND_DISK) if keep else facts


def buyer_months_from_items(facts: DataFrame, product_catalog: DataFrame) -> DataFrame:
    """:func:`buyer_months` rolled up from :func:`store_item_months` (persisted)."""
    units = barcode_units(product_catalog).select("EAN_REGULAR", "BU")
    return facts.join(units, "EAN_REGULAR").groupBy("CNPJ", "BU", "ANO", "MES_NUM").agg(
        F.sum("LINHAS").cast("long").alias("LINHAS"),
        _money_sum("VENDA").alias("VENDA"),
        _money_sum("FATURAMENTO").alias("FATURAMENTO"),
    ).persist(StorageLevel.MEMORY_AND_DISK)


def long_values(values: DataFrame) -> DataFrame:
    """Sold and invoiced value per buyer, unit and month, one row per value type."""
    wide = values.select("CNPJ", "BU", "ANO", "MES_NUM", "VENDA", "FATURAMENTO")
    return wide.unpivot(["CNPJ", "BU", "ANO", "MES_NUM"], list(VALUE_TYPES), "TIPO_VLR", "VALOR")


def activation(values: DataFrame, store_registry: DataFrame, activation_minimums: DataFrame, months=None) -> DataFrame:
    """Per store, enabled unit, month and value type: VALOR, META and POSITIVADO.

    ``values`` is :func:`buyer_months`. The month grid is every month with lines. A
    store is activated when it bought a positive value of at least the unit's minimum
    (a unit without minimum needs > 0). ``months`` may pass the already collected list.
    """
    months = months if months is not None else month_list(values)
    stores = programme_stores(store_registry).select("CNPJ", "CNPJ_REDE", "TIPO", "CLASSIFICACAO_PDV", "BU")
    grid = with_months(stores, months)
    keys = ["CNPJ", "BU", "ANO", "MES_NUM"]
    # join the wide pre-aggregate first and unpivot after: half the rows on both sides
    wide = grid.join(values.select(*keys, "VENDA", "FATURAMENTO"), keys, "left")
    zero = F.lit(0).cast(MONEY)
    pairs = F.array(*[
        F.struct(F.lit(t).alias("TIPO_VLR"), F.coalesce(F.col(t), zero).cast(MONEY).alias("VALOR")) for t in VALUE_TYPES
    ])
    long = wide.select("CNPJ", "CNPJ_REDE", "TIPO", "CLASSIFICACAO_PDV", "BU", "ANO", "MES_NUM", F.inline(pairs))
    minimums = first_threshold(activation_minimums).withColumnRenamed("META_POSITIVADA", "META")
    # one row per distinct BU text of a fixed-size sheet: proven small
    out = long.join(minimums, "BU", "left")
    positive = (F.col("VALOR") > 0) & (F.col("VALOR") >= F.coalesce(F.col("META"), F.lit(0)))
    return out.select(
        "CNPJ", "CNPJ_REDE", "TIPO", "CLASSIFICACAO_PDV", "BU", "ANO", "MES_NUM", "TIPO_VLR", "VALOR", "META",
        positive.alias("POSITIVADO"),
    )


def revenue_ytd(values: DataFrame) -> DataFrame:
    """Monthly and year-to-date value per BU and value type (every buyer counts)."""
    monthly = values.groupBy("BU", "ANO", "MES_NUM").agg(
        _money_sum("VENDA").alias("VENDA"), _money_sum("FATURAMENTO").alias("FATURAMENTO")
    ).unpivot(["BU", "ANO", "MES_NUM"], list(VALUE_TYPES), "TIPO_VLR", "VALOR")
    ytd = Window.partitionBy("BU", "TIPO_VLR", "ANO").orderBy("MES_NUM").rowsBetween(Window.unboundedPreceding, 0)
    return monthly.select("BU", "TIPO_VLR", "ANO", "MES_NUM", "VALOR", F.sum("VALOR").over(ytd).cast(MONEY).alias("YTD"))


def _coverage(act: DataFrame, track: str, customer) -> DataFrame:
    qualifies = F.col("POSITIVADO") & (F.col("TIPO") == track)
    return act.groupBy("BU", "ANO", "MES_NUM", "TIPO_VLR").agg(
        F.count_distinct(F.when(qualifies, customer)).alias("N")
    )


def weighted_coverage(act: DataFrame) -> DataFrame:
    """Activated weighted-track customers; a chain (CNPJ_REDE) counts once."""
    return _coverage(act, "PONDERADA", F.coalesce("CNPJ_REDE", "CNPJ"))


def numeric_coverage(act: DataFrame) -> DataFrame:
    """Distinct activated numeric-track stores."""
    return _coverage(act, "NUMERICA", F.col("CNPJ"))


def rolling_coverage(act: DataFrame) -> DataFrame:
    """Numeric-track stores activated in the month or the calendar month before."""
    present = act.select("BU", "TIPO_VLR", "ANO", "MES_NUM").distinct().withColumn("_m", month_index())
    hits = (
        act.where(F.col("POSITIVADO") & (F.col("TIPO") == "NUMERICA"))
        .select("BU", "TIPO_VLR", "CNPJ", month_index().alias("_src"))
        .select("BU", "TIPO_VLR", "CNPJ", F.explode(F.array(F.col("_src"), F.col("_src") + 1)).alias("_m"))
        .groupBy("BU", "TIPO_VLR", "_m")
        .agg(F.count_distinct("CNPJ").alias("N"))
    )
    return (
        present.join(hits, ["BU", "TIPO_VLR", "_m"], "left")
        .select("BU", "TIPO_VLR", "ANO", "MES_NUM", F.coalesce("N", F.lit(0)).cast("long").alias("N"))
    )


def kpi_by_store_class(act: DataFrame) -> DataFrame:
    """Value, enabled stores and activated stores per store class, BU, month and type."""
    agg = act.groupBy("CLASSIFICACAO_PDV", "BU", "ANO", "MES_NUM", "TIPO_VLR").agg(
        _money_sum("VALOR").alias("VALOR"),
        F.count(F.lit(1)).alias("LOJAS"),
        F.count_if(F.col("POSITIVADO")).alias("POSITIVADAS"),
    )
    return agg.withColumn("TAXA", (F.col("POSITIVADAS") / F.col("LOJAS")).cast("double"))


def kpi_by_bu(ytd: DataFrame, act: DataFrame) -> DataFrame:
    """FATURAMENTO, FATURAMENTO YTD and both coverages per BU and month, long form."""
    fat = ytd.where(F.col("TIPO_VLR") == "FATURAMENTO")
    parts = [
        fat.select(F.lit("FATURAMENTO").alias("KPI"), "BU", "ANO", "MES_NUM", F.col("VALOR").alias("REALIZADO")),
        fat.select(F.lit("FATURAMENTO YTD").alias("KPI"), "BU", "ANO", "MES_NUM", F.col("YTD").alias("REALIZADO")),
    ]
    for name, frame in (("COBERTURA PONDERADA", weighted_coverage(act)), ("COBERTURA NUMERICA", numeric_coverage(act))):
        parts.append(
            frame.where(F.col("TIPO_VLR") == "FATURAMENTO").select(
                F.lit(name).alias("KPI"), "BU", "ANO", "MES_NUM", F.col("N").cast(MONEY).alias("REALIZADO")
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("REALIZADO", F.col("REALIZADO").cast(MONEY))


def item_activation(facts: DataFrame) -> DataFrame:
    """Units per store, barcode and month; ATIVADO once at least three units were sold.

    ``facts`` is :func:`store_item_months` (persisted, so the month list and the counts
    of the assortment KPIs read it without recomputing).
    """
    known = facts.where(F.col("CNPJ").isNotNull() & F.col("EAN_REGULAR").isNotNull())
    return known.select("CNPJ", "EAN_REGULAR", "ANO", "MES_NUM", "UNIDADES", (F.col("UNIDADES") >= 3).alias("ATIVADO"))


def assortment_inputs(product_catalog, focus_skus, focus_categories, store_registry, scope=()):
    """Barcode attributes from its first enriched catalog row, and non-wholesale store units."""
    units = barcode_units(enrich_catalog(product_catalog, focus_skus, focus_categories, scope), scope)
    barcodes = units.select(*scope, "EAN_REGULAR", "BU", "PPA", "SORTIMENTO", "NUMERICA")
    stores = programme_stores(store_registry, scope).where(~F.col("TIPO").eqNullSafe(F.lit("ATACADO"))).select(*scope, "CNPJ", "BU")
    return barcodes, stores


def _zero_fill(counts: DataFrame, items: DataFrame, months) -> DataFrame:
    """Every programme BU x month of ``months``, with N from ``counts`` or 0."""
    spark = items.sparkSession
    bus = spark.createDataFrame([(b,) for b in BUSINESS_UNITS], "BU string")
    grid = with_months(bus, months)
    return grid.join(counts, ["BU", "ANO", "MES_NUM"], "left").select(
        "BU", "ANO", "MES_NUM", F.coalesce("N", F.lit(0)).cast("long").alias("N")
    )


def weighted_assortment_kpi(items: DataFrame, product_catalog, focus_skus, focus_categories, store_registry,
                            months=None, inputs=None) -> DataFrame:
    """Distinct activated (store, focus barcode) pairs per BU and month."""
    barcodes, stores = inputs or assortment_inputs(product_catalog, focus_skus, focus_categories, store_registry)
    months = months if months is not None else month_list(items)
    pairs = (
        items.where("ATIVADO")
        .join(barcodes.where(F.col("SORTIMENTO") == 1), "EAN_REGULAR")
        .join(stores, ["CNPJ", "BU"], "left_semi")
        .groupBy("BU", "ANO", "MES_NUM")
        .agg(F.count_distinct("CNPJ", "EAN_REGULAR").alias("N"))
    )
    return _zero_fill(pairs, items, months)


def numeric_assortment_kpi(items: DataFrame, product_catalog, focus_skus, focus_categories, store_registry,
                           months=None, inputs=None) -> DataFrame:
    """Distinct (store, category) pairs activated in the month or the month before."""
    barcodes, stores = inputs or assortment_inputs(product_catalog, focus_skus, focus_categories, store_registry)
    months = months if months is not None else month_list(items)
    hits = (
        items.where("ATIVADO")
        .join(barcodes.where(F.col("NUMERICA") == 1), "EAN_REGULAR")
        .join(stores, ["CNPJ", "BU"], "left_semi")
        .select("BU", "CNPJ", "PPA", month_index().alias("_src"))
        .distinct()
        .select("BU", "CNPJ", "PPA", F.explode(F.array(F.col("_src"), F.col("_src") + 1)).alias("_m"))
        .groupBy("BU", "_m")
        .agg(F.count_distinct("CNPJ", "PPA").alias("N"))
        .select("BU", (F.floor(F.col("_m") / 12)).cast("long").alias("ANO"), (F.col("_m") % 12 + 1).cast("long").alias("MES_NUM"), "N")
    )
    return _zero_fill(hits, items, months)


KPI_SOURCES = ("FATURAMENTO", "COBERTURA PONDERADA", "COBERTURA NUMERICA", "SORTIMENTO PONDERADO", "SORTIMENTO NUMERICO")


def target_tiers() -> list:
    """T100, T50 and T30: the payout tiers of a target row in cents (null stays null)."""

    def tier(c):
        x = F.col(c).cast("double")
        return F.when(x.isNotNull() & ~F.isnan(x), cents(x))

    return [tier(f"GANHO_{share}").alias(f"T{share}") for share in (100, 50, 30)]


def with_attainment(df: DataFrame, keys: list[str]) -> DataFrame:
    """``keys``, target, REALIZADO, percent attained, met flag and payout tier reached."""
    real, meta = F.col("REALIZADO"), F.col("T100")

    def reached(t):
        return F.col(t).isNotNull() & (F.col(t) != 0) & (real >= F.col(t))

    faixa = F.when(reached("T100"), 100).when(reached("T50"), 50).when(reached("T30"), 30).otherwise(0)
    return df.select(
        *keys,
        meta.cast("decimal(18,2)").alias("META"),
        "REALIZADO",
        F.when(meta.isNotNull() & (meta != 0), real.cast("double") / meta.cast("double")).alias("PCT"),
        F.coalesce(meta.isNotNull() & (meta > 0) & (real >= meta), F.lit(False)).alias("ATINGIDO"),
        faixa.cast("long").alias("FAIXA"),
    )


def attainment_scorecard(kpi_targets: DataFrame, ytd: DataFrame, act: DataFrame, weighted_sku: DataFrame, numeric_ppa: DataFrame,
                         months=None) -> DataFrame:
    """Target, actual, percent attained, met flag and payout tier per KPI, BU and month.

    ``months`` (the months of ``ytd``) may pass the already collected list.
    """
    fat = ytd.where(F.col("TIPO_VLR") == "FATURAMENTO")
    actual = (
        fat.select(F.lit("FATURAMENTO").alias("KPI"), "BU", "ANO", "MES_NUM", F.col("VALOR").cast(MONEY).alias("REALIZADO"))
        .unionByName(weighted_coverage(act).where(F.col("TIPO_VLR") == "FATURAMENTO")
                     .select(F.lit("COBERTURA PONDERADA").alias("KPI"), "BU", "ANO", "MES_NUM", F.col("N").cast(MONEY).alias("REALIZADO")))
        .unionByName(rolling_coverage(act).where(F.col("TIPO_VLR") == "FATURAMENTO")
                     .select(F.lit("COBERTURA NUMERICA").alias("KPI"), "BU", "ANO", "MES_NUM", F.col("N").cast(MONEY).alias("REALIZADO")))
        .unionByName(weighted_sku.select(F.lit("SORTIMENTO PONDERADO").alias("KPI"), "BU", "ANO", "MES_NUM", F.col("N").cast(MONEY).alias("REALIZADO")))
        .unionByName(numeric_ppa.select(F.lit("SORTIMENTO NUMERICO").alias("KPI"), "BU", "ANO", "MES_NUM", F.col("N").cast(MONEY).alias("REALIZADO")))
    )
    months = months if months is not None else month_list(ytd)

    # exact repeats of a target row count once; rounding comes after
    targets = kpi_targets.where(F.col("BU").isNotNull() & F.col("KPI").isin(*KPI_SOURCES)).distinct().select(
        "KPI", "BU", *target_tiers()
    )
    grid = with_months(targets, months)
    joined = grid.join(actual, ["KPI", "BU", "ANO", "MES_NUM"], "left").withColumn(
        "REALIZADO", F.coalesce(F.col("REALIZADO"), F.lit(0)).cast(MONEY)
    )
    return with_attainment(joined, ["KPI", "BU", "ANO", "MES_NUM"])


def sales_force_breakdown(lines: DataFrame, levels: dict[str, str] | None = None) -> DataFrame:
    """Value, lines and buyers by every level of the sales force and overall.

    ``levels`` names the columns from the top level down, each with the NIVEL of its rows; by default
    supervisors and their representatives. Any column of ``lines`` can be a level.

    Lines are first summed per group, unit, month and buyer, so the grouping levels (and the
    distinct-buyer count) work on that much smaller table instead of expanding every line for each level.
    """
    levels = {"CODIGO_SUPERVISOR": "SUPERVISOR", "CODIGO_RCA": "RCA"} if levels is None else levels
    columns, keys = list(levels), ["BU", "ANO", "MES_NUM"]
    per_buyer = lines.groupBy(*columns, *keys, "CNPJ").agg(
        F.sum("VENDA").alias("_v"), F.sum("FATURAMENTO").alias("_f"), F.count(F.lit(1)).alias("_n")
    )
    depth = sum((F.lit(1) - F.grouping(c) for c in columns), F.lit(0))
    agg = per_buyer.groupingSets([[*columns[:n], *keys] for n in range(len(columns) + 1)], *columns, *keys).agg(
        depth.alias("_depth"),
        F.sum("_v").cast(MONEY).alias("VENDA"),
        F.sum("_f").cast(MONEY).alias("FATURAMENTO"),
        F.sum("_n").cast("long").alias("LINHAS"),
        F.count_distinct("CNPJ").alias("CLIENTES"),
    )
    nivel = F.array(*map(F.lit, ["TOTAL", *levels.values()]))[F.col("_depth")]
    return agg.select(nivel.alias("NIVEL"), *columns, *keys, "VENDA", "FATURAMENTO", "LINHAS", "CLIENTES")


def month_over_month_revenue(ytd: DataFrame) -> DataFrame:
    """Invoiced value against the month before and the same month a year before."""
    fat = ytd.where(F.col("TIPO_VLR") == "FATURAMENTO").select("BU", "ANO", "MES_NUM", "VALOR", month_index().alias("_m"))
    prev = fat.select("BU", (F.col("_m") + 1).alias("_m"), F.col("VALOR").alias("ANTERIOR"))
    year = fat.select("BU", (F.col("_m") + 12).alias("_m"), F.col("VALOR").alias("ANO_ANTERIOR"))
    out = fat.join(prev, ["BU", "_m"], "left").join(year, ["BU", "_m"], "left")

    def change(base):
        return F.when(F.col(base).isNotNull() & (F.col(base) != 0), F.col("VALOR").cast("double") / F.col(base).cast("double") - 1)

    return out.select(
        "BU", "ANO", "MES_NUM", "VALOR", "ANTERIOR", "ANO_ANTERIOR",
        change("ANTERIOR").alias("VAR_MES"), change("ANO_ANTERIOR").alias("VAR_ANO"),
    )


def top_stores_by_bu(act: DataFrame, k: int = 10) -> DataFrame:
    """The k stores with the highest invoiced value per BU and month, with their share."""
    paid = act.where((F.col("TIPO_VLR") == "FATURAMENTO") & (F.col("VALOR") > 0))
    w = Window.partitionBy("BU", "ANO", "MES_NUM").orderBy(F.col("VALOR").desc(), F.col("CNPJ").asc())
    # row_number <= k is planned with a partial group limit before the shuffle
    top = paid.withColumn("POSICAO", F.row_number().over(w)).where(F.col("POSICAO") <= k)
    totals = paid.groupBy("BU", "ANO", "MES_NUM").agg(F.sum("VALOR").alias("_total"))
    return top.join(totals, ["BU", "ANO", "MES_NUM"]).select(
        "BU", "ANO", "MES_NUM", F.col("POSICAO").cast("long").alias("POSICAO"), "CNPJ", "VALOR",
        (F.col("VALOR").cast("double") / F.col("_total").cast("double")).alias("PARTICIPACAO"),
    )


def idle_stores(act: DataFrame, values: DataFrame) -> DataFrame:
    """Enabled store, BU and month combinations without a single line."""
    bought = values.select("CNPJ", "BU", "ANO", "MES_NUM")
    return (
        act.where(F.col("TIPO_VLR") == "VENDA")
        .join(bought, ["CNPJ", "BU", "ANO", "MES_NUM"], "left_anti")
        .select("CNPJ", "BU", "ANO", "MES_NUM", "CNPJ_REDE", "TIPO")
    )


def store_activation_streaks(act: DataFrame) -> DataFrame:
    """Longest and current run of consecutive activated months per store and BU."""
    fat = act.where(F.col("TIPO_VLR") == "FATURAMENTO").select("CNPJ", "BU", "POSITIVADO", month_index().alias("_m"))
    last = fat.agg(F.max("_m").alias("_last"))
    pos = fat.where("POSITIVADO")
    w = Window.partitionBy("CNPJ", "BU").orderBy("_m")
    runs = (
        pos.withColumn("_grp", F.col("_m") - F.row_number().over(w))
        .groupBy("CNPJ", "BU", "_grp")
        .agg(F.count(F.lit(1)).alias("_len"), F.min("_m").alias("_start"), F.max("_m").alias("_end"))
    )
    best = first_per_key(runs, ["CNPJ", "BU"], [F.col("_len").desc(), F.col("_start").asc()])
    # a single-row aggregate: broadcasting it is bounded
    current = runs.join(F.broadcast(last), F.col("_end") == F.col("_last")).select("CNPJ", "BU", F.col("_len").alias("_cur"))
    pairs = fat.select("CNPJ", "BU").distinct()
    out = pairs.join(best, ["CNPJ", "BU"], "left").join(current, ["CNPJ", "BU"], "left")
    return out.select(
        "CNPJ", "BU",
        F.coalesce("_len", F.lit(0)).cast("long").alias("MAIOR_SEQUENCIA"),
        F.floor(F.col("_start") / 12).cast("long").alias("INICIO_ANO"),
        (F.col("_start") % 12 + 1).cast("long").alias("INICIO_MES"),
        F.coalesce("_cur", F.lit(0)).cast("long").alias("SEQUENCIA_ATUAL"),
    )


def focus_sku_penetration(act: DataFrame, facts: DataFrame, product_catalog, focus_skus, focus_categories) -> DataFrame:
    """Share of activated weighted-track stores that bought each focus barcode, per month.

    ``facts`` is :func:`store_item_months`: one row per buyer, barcode and month bought.
    """
    base = act.where(F.col("POSITIVADO") & (F.col("TIPO") == "PONDERADA") & (F.col("TIPO_VLR") == "FATURAMENTO")).select(
        "CNPJ", "BU", "ANO", "MES_NUM"
    )
    base_size = base.groupBy("BU", "ANO", "MES_NUM").agg(F.count(F.lit(1)).alias("BASE"))
    enriched = enrich_catalog(product_catalog, focus_skus, focus_categories)
    focus = (
        first_per_key(enriched.where(F.col("EAN_REGULAR").isNotNull()), ["EAN_REGULAR"], ["SOURCE_FILE", "SOURCE_ROW"])
        .where(F.col("SORTIMENTO") == 1)
        .select("EAN_REGULAR", "BU")
    )
    bought = (
        facts.select("CNPJ", "EAN_REGULAR", "ANO", "MES_NUM")
        .join(focus, "EAN_REGULAR")
        .join(base, ["CNPJ", "BU", "ANO", "MES_NUM"], "left_semi")
        .groupBy("EAN_REGULAR", "ANO", "MES_NUM")
        .agg(F.count(F.lit(1)).alias("COMPRADORAS"))
    )
    # base_size has one row per programme BU and month: bounded by the calendar
    grid = focus.join(F.broadcast(base_size), "BU")
    out = grid.join(bought, ["EAN_REGULAR", "ANO", "MES_NUM"], "left")
    return out.select(
        "EAN_REGULAR", "BU", "ANO", "MES_NUM",
        F.coalesce("COMPRADORAS", F.lit(0)).cast("long").alias("COMPRADORAS"),
        F.col("BASE").cast("long").alias("BASE"),
        (F.coalesce("COMPRADORAS", F.lit(0)) / F.col("BASE")).cast("double").alias("PENETRACAO"),
    )


def bu_not_enabled_sales(values: DataFrame, store_registry: DataFrame) -> DataFrame:
    """Sales of a unit to registered stores that do not take part in that unit."""
    units = programme_stores(store_registry).select("CNPJ", "BU")
    per_store = values.select("CNPJ", "BU", "ANO", "MES_NUM", F.col("LINHAS").alias("_n"), F.col("VENDA").alias("_v"))
    outside = (
        per_store.join(units.select("CNPJ").distinct(), "CNPJ", "left_semi")
        .join(units, ["CNPJ", "BU"], "left_anti")
    )
    return outside.groupBy("BU", "ANO", "MES_NUM").agg(
        F.sum("_n").cast("long").alias("LINHAS"),
        F.count_distinct("CNPJ").alias("LOJAS"),
        F.sum("_v").cast(MONEY).alias("VENDA"),
    )


def invoice_gap_by_bu(lines: DataFrame) -> DataFrame:
    """Sold against invoiced value per BU and month, and lines sold but not invoiced."""
    uninvoiced = (F.col("VLR_VENDA") > 0) & (F.col("VLR_FATURAMENTO").isNull() | (F.col("VLR_FATURAMENTO") == 0))
    agg = lines.groupBy("BU", "ANO", "MES_NUM").agg(
        _money_sum("VENDA").alias("VENDA"), _money_sum("FATURAMENTO").alias("FATURAMENTO"),
        F.count_if(uninvoiced).alias("SEM_FATURA"),
    )
    return agg.select(
        "BU", "ANO", "MES_NUM", "VENDA", "FATURAMENTO",
        (F.col("VENDA") - F.col("FATURAMENTO")).cast(MONEY).alias("GAP"),
        F.when(F.col("VENDA") != 0, F.col("FATURAMENTO").cast("double") / F.col("VENDA").cast("double")).alias("TAXA"),
        F.col("SEM_FATURA").cast("long").alias("SEM_FATURA"),
    )


# ---------------------------------------------------------------- jobs (spark, base_dir)

def _t(spark, base_dir, *names):
    return [read_table(spark, base_dir, n) for n in names]


def _lines(spark, base_dir):
    sell_out, catalog = _t(spark, base_dir, "sell_out", "product_catalog")
    return bu_lines(sell_out, catalog)


def _facts(spark, base_dir):
    return store_item_months(read_table(spark, base_dir, "sell_out"))


def _values(spark, base_dir, facts=None):
    """Buyer-month values; rolled up from ``facts`` when a job also needs item activation."""
    if facts is None:
        return buyer_months(_lines(spark, base_dir))
    return buyer_months_from_items(facts, read_table(spark, base_dir, "product_catalog"))


def _activation(spark, base_dir, values=None):
    stores, minimums = _t(spark, base_dir, "store_registry", "activation_minimums")
    return activation(values if values is not None else _values(spark, base_dir), stores, minimums)


def _items(spark, base_dir, facts=None):
    if facts is None:
        facts = store_item_months(read_table(spark, base_dir, "sell_out"), measures=("UNIDADES",))
    return item_activation(facts)


def _assortment_tables(spark, base_dir):
    return _t(spark, base_dir, "product_catalog", "focus_skus", "focus_categories", "store_registry")


def long_values_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return long_values(_values(spark, base_dir))


def activation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the consolidated activation table and return it."""
    path = scratch_path(spark, "activation")
    _activation(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def export_kpi_tables_job(spark: SparkSession, base_dir: str) -> DataFrame:
    """Write the three KPI result tables under their documented names; report rows written per table."""
    root = scratch_path(spark, "kpi-tables")
    values = _values(spark, base_dir)
    general = export_tables({"base_df_geral": _activation(spark, base_dir, values)}, root)
    act = spark.read.parquet(f"{root}/base_df_geral")
    return general.unionByName(export_tables({"dataframe_KIP_final": kpi_by_store_class(act), "principal_kpi": kpi_by_bu(revenue_ytd(values), act)}, root))


def revenue_ytd_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_ytd(_values(spark, base_dir))


def weighted_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weighted_coverage(_activation(spark, base_dir))


def numeric_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_coverage(_activation(spark, base_dir))


def rolling_coverage_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return rolling_coverage(_activation(spark, base_dir))


def kpi_by_store_class_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return kpi_by_store_class(_activation(spark, base_dir))


def kpi_by_bu_job(spark: SparkSession, base_dir: str) -> DataFrame:
    values = _values(spark, base_dir)
    return kpi_by_bu(revenue_ytd(values), _activation(spark, base_dir, values))


def item_activation_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return item_activation(store_item_months(read_table(spark, base_dir, "sell_out"), measures=("UNIDADES",), keep=False))


def weighted_assortment_kpi_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return weighted_assortment_kpi(_items(spark, base_dir), *_assortment_tables(spark, base_dir))


def numeric_assortment_kpi_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return numeric_assortment_kpi(_items(spark, base_dir), *_assortment_tables(spark, base_dir))


def attainment_scorecard_job(spark: SparkSession, base_dir: str) -> DataFrame:
    facts = _facts(spark, base_dir)
    items = _items(spark, base_dir, facts)
    tables = _assortment_tables(spark, base_dir)
    values = _values(spark, base_dir, facts)
    stores, minimums = _t(spark, base_dir, "store_registry", "activation_minimums")
    # revenue and activation share the months with lines; both assortments share the item months
    months, item_months = month_list(values), month_list(items)
    inputs = assortment_inputs(*tables)
    return attainment_scorecard(
        read_table(spark, base_dir, "kpi_targets"),
        revenue_ytd(values),
        activation(values, stores, minimums, months),
        weighted_assortment_kpi(items, *tables, months=item_months, inputs=inputs),
        numeric_assortment_kpi(items, *tables, months=item_months, inputs=inputs),
        months=months,
    )


def sales_force_breakdown_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return sales_force_breakdown(_lines(spark, base_dir))


def month_over_month_revenue_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return month_over_month_revenue(revenue_ytd(_values(spark, base_dir)))


def top_stores_by_bu_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return top_stores_by_bu(_activation(spark, base_dir))


def idle_stores_job(spark: SparkSession, base_dir: str) -> DataFrame:
    values = _values(spark, base_dir)
    return idle_stores(_activation(spark, base_dir, values), values)


def store_activation_streaks_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return store_activation_streaks(_activation(spark, base_dir))


def focus_sku_penetration_job(spark: SparkSession, base_dir: str) -> DataFrame:
    catalog, focus, cats = _t(spark, base_dir, "product_catalog", "focus_skus", "focus_categories")
    facts = store_item_months(read_table(spark, base_dir, "sell_out"), measures=("LINHAS", "VENDA", "FATURAMENTO"))
    return focus_sku_penetration(_activation(spark, base_dir, _values(spark, base_dir, facts)), facts, catalog, focus, cats)


def bu_not_enabled_sales_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return bu_not_enabled_sales(_values(spark, base_dir), read_table(spark, base_dir, "store_registry"))


def invoice_gap_by_bu_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return invoice_gap_by_bu(_lines(spark, base_dir))
