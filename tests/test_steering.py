"""Steering reports against the scorecard and against small cases worked out by hand (made-up values)."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from sellscope.plans import kpis, steering
from sellscope.plans.stores import registry_history
from sellscope.sources.tables import read_table


def _rows(df, *columns):
    return sorted(map(tuple, df.select(*columns).collect()), key=str)


@pytest.fixture(params=["sf001", "odd"])
def base(request):
    return request.getfixturevalue(request.param)


def test_drilldown_starts_from_the_scorecard_and_loses_no_revenue(spark, base):
    names = ("product_catalog", "focus_skus", "focus_categories", "store_registry", "activation_minimums", "sales_teams")
    levels = ["CODIGO_COORDENADOR", "CODIGO_RCA"]
    got = steering.kpi_drilldown(read_table(spark, base, "sell_out"), {n: read_table(spark, base, n) for n in names}, levels).cache()
    assert got.columns == ["NIVEL", *levels, "KPI", "BU", "ANO", "MES_NUM", "REALIZADO"]
    columns = ["KPI", "BU", "ANO", "MES_NUM", "REALIZADO"]
    total = got.where("NIVEL = 0")
    card = kpis.attainment_scorecard_job(spark, base).where("REALIZADO != 0").select(*columns).distinct()
    assert _rows(total.join(card.select("KPI", "BU").distinct(), ["KPI", "BU"], "left_semi"), *columns) == _rows(card, *columns)
    revenue = got.where("KPI = 'FATURAMENTO'").groupBy("NIVEL").agg(F.sum("REALIZADO").alias("S")).collect()
    assert len(revenue) == 3 and len({r["S"] for r in revenue}) == 1
    assert got.where("NIVEL = 0 and CODIGO_COORDENADOR is not null or NIVEL = 1 and CODIGO_RCA is not null").isEmpty()


def test_movements_add_up_to_the_coverage(spark, base):
    got = steering.coverage_movements_job(spark, base).cache()
    active = got.where("TIPO = 'NUMERICA' and MOVIMENTO in ('MANTIDA', 'NOVA', 'RECUPERADA')").groupBy("BU", "ANO", "MES_NUM").agg(F.sum("LOJAS").alias("N"))
    coverage = kpis.numeric_coverage_job(spark, base).where("TIPO_VLR = 'FATURAMENTO' and N > 0")
    first = min((r["ANO"], r["MES_NUM"]) for r in coverage.select("ANO", "MES_NUM").distinct().collect())
    after = coverage.where((F.col("ANO") != first[0]) | (F.col("MES_NUM") != first[1]))
    assert _rows(active, "BU", "ANO", "MES_NUM", "N") == _rows(after, "BU", "ANO", "MES_NUM", "N")


def test_every_kind_of_movement(spark):
    history = {"A": [9, 9, 9, 9], "B": [0, 9, 0, 9], "C": [9, 3, 9, 0], "D": [0, 0, 3, 0]}
    rows = [(c, "NUMERICA", "HC", 2025, m, "FATURAMENTO", v, v >= 5) for c, values in history.items() for m, v in enumerate(values, 1)]
    act = spark.createDataFrame(rows, "CNPJ string, TIPO string, BU string, ANO long, MES_NUM long, TIPO_VLR string, VALOR int, POSITIVADO boolean")
    got = {(r["MES_NUM"], r["MOVIMENTO"]): (r["LOJAS"], int(r["VALOR"]), int(r["VALOR_ANTERIOR"])) for r in steering.coverage_movements(act).collect()}
    assert got == {
        (2, "MANTIDA"): (1, 9, 9), (2, "NOVA"): (1, 9, 0), (2, "ABAIXO_DO_MINIMO"): (1, 3, 9),
        (3, "MANTIDA"): (1, 9, 9), (3, "SEM_COMPRA"): (1, 0, 9), (3, "RECUPERADA"): (1, 9, 3),
        (4, "MANTIDA"): (1, 9, 9), (4, "RECUPERADA"): (1, 9, 0), (4, "SEM_COMPRA"): (1, 0, 9),
    }


def test_pace_of_month_quarter_and_year(spark):
    months = [(2024, 12), (2025, 1), (2025, 2), (2025, 4)]
    ytd = spark.createDataFrame([(bu, "FATURAMENTO", a, m, 10) for bu in ("HC", "FR", "BW") for a, m in months if (bu, m) != ("FR", 2)],
                                "BU string, TIPO_VLR string, ANO long, MES_NUM long, VALOR int")
    targets = spark.createDataFrame([("FATURAMENTO", bu, 25.0, 10.0, None) for bu in ("HC", "FR", "BW")], "KPI string, BU string, GANHO_100 double, GANHO_50 double, GANHO_30 double")
    periods = spark.createDataFrame([("FATURAMENTO", "HC", "MES", 1), ("FATURAMENTO", "HC", "TRIMESTRE", 2), ("FATURAMENTO", "FR", "ANO", 3), ("FATURAMENTO", "BW", "SEMANA", 4)],
                                    "KPI string, BU string, PERIODO string, SOURCE_ROW long")
    got = {(r["BU"], r["ANO"], r["MES_NUM"]): (r["PERIODO"], int(r["ACUMULADO"]), int(r["FALTA"]), r["MESES_RESTANTES"], r["POR_MES"], r["FAIXA"])
           for r in steering.revenue_target_pace(ytd, targets, periods).collect()}
    assert [got["HC", a, m] for a, m in months] == [
        ("TRIMESTRE", 10, 15, 0, None, 50), ("TRIMESTRE", 10, 15, 2, 7.5, 50), ("TRIMESTRE", 20, 5, 1, 5.0, 50), ("TRIMESTRE", 10, 15, 2, 7.5, 50)]
    assert [got["FR", 2025, m][1:4] for m in (1, 2, 4)] == [(10, 15, 11), (10, 15, 10), (20, 5, 8)]
    assert got["BW", 2025, 4] == ("MES", 10, 15, 0, None, 50)


def test_breakdown_by_any_levels(spark, sf001):
    lines = kpis._lines(spark, sf001)
    got = kpis.sales_force_breakdown(lines, {"CODIGO_RCA": "RCA"})
    assert {r["NIVEL"] for r in got.select("NIVEL").distinct().collect()} == {"TOTAL", "RCA"}
    totals = got.groupBy("NIVEL").agg(F.sum("VENDA").alias("V"), F.sum("LINHAS").alias("N")).collect()
    assert len({(r["V"], r["N"]) for r in totals}) == 1


def test_registry_history_follows_every_store(spark):
    day = [dt.datetime(2025, 1, d) for d in range(1, 6)]
    copies = [("s/", f"s/{i}/", day[i]) for i in range(4)] + [("t/", "t/0/", day[4])]
    listed = {"s/0/": [("11", "G1", 5), ("11", "G9", 6), ("22", None, 7), (None, "G1", 8)], "s/1/": [("00000000000011", "G1", 5), ("22", None, 6)],
              "s/2/": [("11", "G2", 5)], "s/3/": [("11", "G2", 5), ("22", None, 6)], "t/0/": [("11", "G1", 5)]}
    rows = [(folder, n, cnpj, "7", 1, 1, 0, "NUMERICA", None, group) for folder, stores in listed.items() for cnpj, group, n in stores]
    schema = "PASTA string, LINHA long, CNPJ string, CNPJ_REDE string, HC long, FR long, BPC long, TIPO string, CLASSIFICACAO_PDV string, GRUPO string"
    got = registry_history(spark.createDataFrame(copies, "SERIE string, PASTA string, MODIFIED_AT timestamp"), spark.createDataFrame(rows, schema))
    a, b = "00000000000011", "00000000000022"
    assert _rows(got, "SERIE", "CNPJ", "VERSAO", "VALIDO_DE", "VALIDO_ATE", "GRUPO") == sorted([
        ("s/", a, 1, day[0], day[2], "G1"), ("s/", a, 2, day[2], None, "G2"), ("s/", b, 1, day[0], day[2], None), ("s/", b, 2, day[3], None, None),
        ("t/", a, 1, day[4], None, "G1"),
    ], key=str)
    assert got.first()["CNPJ_REDE"] == "00000000000007"
