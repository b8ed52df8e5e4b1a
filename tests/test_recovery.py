"""Scenario, recovery and sales-force reports against the other KPIs and against small cases worked out by hand."""

import datetime

import pytest
from pyspark.sql import functions as F

from sellscope.plans import kpis, recovery, rules


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


def test_first_scenario_equals_the_kpis(spark, base):
    got = rules.kpi_rule_scenarios_job(spark, base).where("CENARIO = 'PADRAO'").cache()
    assert got.where("DIFERENCA != 0").isEmpty()
    paid = F.col("TIPO_VLR") == "FATURAMENTO"
    for kpi, job, condition in (
        ("COBERTURA PONDERADA", kpis.weighted_coverage_job, paid), ("COBERTURA NUMERICA", kpis.rolling_coverage_job, paid),
        ("SORTIMENTO PONDERADO", kpis.weighted_assortment_kpi_job, F.lit(True)), ("SORTIMENTO NUMERICO", kpis.numeric_assortment_kpi_job, F.lit(True)),
    ):
        columns = ("BU", "ANO", "MES_NUM", "N")
        assert _rows(got.where(F.col("KPI") == kpi), *columns) == _rows(job(spark, base).where(condition), *columns), kpi


def test_waterfall_keeps_every_row_and_breakdown_every_cent(spark, base):
    fall = recovery.revenue_waterfall_job(spark, base)
    assert fall.agg(F.sum("LINHAS")).first()[0] == spark.read.parquet(f"{base}/sell_out.parquet").count()
    by_coordinator = recovery.coordinator_breakdown_job(spark, base).groupBy("BU", "ANO", "MES_NUM").agg(F.sum("FATURAMENTO").alias("VALOR"))
    ytd = kpis.revenue_ytd_job(spark, base).where("TIPO_VLR = 'FATURAMENTO'")
    assert _rows(by_coordinator, "BU", "ANO", "MES_NUM", "VALOR") == _rows(ytd, "BU", "ANO", "MES_NUM", "VALOR")


def test_supervisor_targets_keep_their_rows(spark, sf001):
    got = rules.supervisor_attainment_job(spark, sf001).cache()
    assert got.count() == got.select("CODIGO_SUPERVISOR", "KPI", "BU", "ANO", "MES_NUM").distinct().count() > 0
    assert not got.where("REALIZADO > 0").isEmpty()


def test_kpi_tables_are_written_whole(spark, sf001):
    written = {r["TABELA"]: r["LINHAS"] for r in kpis.export_kpi_tables_job(spark, sf001).collect()}
    assert written == {"base_df_geral": kpis.activation_job(spark, sf001).count(), "dataframe_KIP_final": kpis.kpi_by_store_class_job(spark, sf001).count(),
                       "principal_kpi": kpis.kpi_by_bu_job(spark, sf001).count()}


def test_repaired_keys(spark):
    # ids and barcodes made up for the test
    sales = [(1, "123.450/019-\u00a0", " 78 "), (2, "000001234500190", "78"), (3, "00000123450019", "78"), (4, None, ""), (5, "1a", "78")]
    sell_out = spark.createDataFrame(sales, "LINE_ID long, CNPJ string, EAN_REGULAR string").withColumn("LOADED_AT", F.lit(1))
    stores = spark.createDataFrame([("00000123450019",), ("1a",), (None,)], "CNPJ string")
    got = recovery.repair_sell_out(sell_out, stores, spark.createDataFrame([("78",)], "EAN_REGULAR string"))
    assert _rows(got, "LINE_ID", "CNPJ", "EAN_REGULAR", "CADASTRADO", "NA_BASE", "RECUPERADA") == [
        (1, "00000123450019", "78", True, True, True),
        (2, None, "78", False, True, False), (3, "00000123450019", "78", True, True, False), (4, None, None, False, False, False), (5, None, "78", False, True, False),
    ]


def test_coordinator_of_the_month(spark):
    lines = spark.createDataFrame([("s", "c1", "HC", 2024, 12, 1, 2), ("s", "c1", "HC", 2025, 1, 1, 3), ("s", "c2", "HC", 2025, 2, 1, 5)],
                                  "CODIGO_SUPERVISOR string, CNPJ string, BU string, ANO long, MES_NUM long, VENDA long, FATURAMENTO long")
    day = datetime.date
    teams = spark.createDataFrame([("s", "a", day(2025, 1, 1), 1), ("s", "b", day(2025, 1, 2), 2), ("s", None, day(2025, 2, 1), 3), ("s", "d", day(2025, 2, 1), 4)],
                                  "CODIGO_SUPERVISOR string, CODIGO_COORDENADOR string, DESDE date, SOURCE_ROW long")
    targets = spark.createDataFrame([("COORDENADOR", "a", "FATURAMENTO", "HC", 2025, 1, 6.0, 1.0, 1.0, 1)],
                                    "NIVEL string, CODIGO string, KPI string, BU string, ANO long, MES_NUM long, GANHO_100 double, GANHO_50 double, GANHO_30 double, SOURCE_ROW long")
    got = recovery.coordinator_breakdown(lines, teams, targets)
    assert _rows(got, "MES_NUM", "CODIGO_COORDENADOR", "PCT") == [(1, "a", 0.5), (12, None, None), (2, "d", None)]


def test_suggestions_come_from_peers(spark):
    items = spark.createDataFrame([("1", "x"), ("2", "x"), ("2", "y"), ("3", "z")], "CNPJ string, EAN_REGULAR string").withColumn("ATIVADO", F.lit(True))
    stores = spark.createDataFrame([("1", None, "NUMERICA"), ("2", None, None), ("3", "A", "NUMERICA"), ("4", None, " atacado")], "CNPJ string, CLASSIFICACAO_PDV string, TIPO string")
    stores = stores.selectExpr("*", "1L HC", "0L FR", "0L BPC", "CNPJ CNPJ_REDE", "'' GRUPO", "1L SOURCE_ROW")
    catalog = spark.createDataFrame([(e, "p", "HC", "f", i) for i, e in enumerate("xyz")], "EAN_REGULAR string, PPA string, BU string, SOURCE_FILE string, SOURCE_ROW long")
    focus = catalog.selectExpr("EAN_REGULAR", "cast(null as string) OUTROS_EANS_VALIDOS")
    got = recovery.assortment_opportunities(items, catalog, focus, catalog.select("PPA"), stores)
    assert [tuple(r) for r in got.collect()] == [("1", "HC", 1, "y", 1, 0.5)]


def test_sales_base_finds_products_by_barcode_or_code(spark):
    # ids, barcodes and codes made up for the test
    sales = [(1, "1", "A ", 7), (2, "1", "A", 7), (3, "2", "B", 7), (4, "9", "lost", 7), (5, None, None, 8), (6, "1", "B", 9), (7, "1", "A", 9), (8, "1", None, 9), (9, "1", "x", None)]
    rest = "2025L ANO", "'MAI' MES", "5L MES_NUM", "1.0D VLR_VENDA", "1.0D VLR_FATURAMENTO", "1L QUANTIDADE", "'r' CODIGO_RCA", "'r' NOME_RCA", "'s' CODIGO_SUPERVISOR", "'s' NOME_SUPERVISOR"
    sell_out = spark.createDataFrame(sales, "LINE_ID long, CNPJ string, EAN_REGULAR string, CODIGO long").selectExpr("*", *rest, "1 LOADED_AT")
    stores = spark.createDataFrame([("1", "late", 2), ("00000000000001", "first", 1), (None, "none", 0)], "CNPJ string, GRUPO string, SOURCE_ROW long").selectExpr(
        "CNPJ", "'n' CNPJ_REDE", "1L HC", "0L FR", "0L BPC", "'NUMERICA' TIPO", "'c' CLASSIFICACAO_PDV", "GRUPO", "SOURCE_ROW")
    catalog = spark.createDataFrame([("A", "p2", "f", 2), (" A", "p1", "f", 1), ("B", "q", "f", 3), (None, "none", "a", 0)], "EAN_REGULAR string, PPA string, SOURCE_FILE string, SOURCE_ROW long").withColumn("BU", F.lit("HC"))
    lines = recovery.repair_sell_out(sell_out, stores, catalog)
    got = recovery.programme_sales_base(lines, stores, catalog).withColumn("CNPJ", F.col("CNPJ").substr(14, 1))
    assert _rows(got, "LINE_ID", "CNPJ", "EAN_REGULAR", "ORIGEM", "PPA", "GRUPO") == [
        (1, "1", "A", "EAN", "p1", "first"), (2, "1", "A", "EAN", "p1", "first"), (3, "2", "B", "EAN", "q", None), (4, "9", "A", "CODIGO", "p1", None),
        (5, None, None, None, None, None), (6, "1", "B", "EAN", "q", "first"), (7, "1", "A", "EAN", "p1", "first"), (8, "1", "A", "CODIGO", "p1", "first"),
        (9, "1", None, None, None, "first"),
    ]


def test_sales_base_keeps_every_line_once(spark, base):
    got = recovery.programme_sales_base_job(spark, base).cache()
    repaired = recovery.repair_sell_out_job(spark, base)
    assert _rows(got, "LINE_ID", "CNPJ") == _rows(repaired, "LINE_ID", "CNPJ_LIMPO")
    assert _rows(got.where("ORIGEM = 'EAN'"), "LINE_ID", "EAN_REGULAR") == _rows(repaired.where("NA_BASE"), "LINE_ID", "EAN_LIMPO")
