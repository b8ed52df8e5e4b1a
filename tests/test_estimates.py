"""Approximate and learned queries, checked against exact answers and held-out months."""

import math

import pytest
from pyspark.sql import functions as F

from sellscope.functions import month_index
from sellscope.plans import approx, outlook
from sellscope.plans.kpis import _activation, _lines
from sellscope.plans.lines import current_lines
from sellscope.sources.tables import read_table


def test_distinct_buyers_within_five_percent(spark, sf001):
    lines = _lines(spark, sf001)
    est = approx.approx_distinct_buyers(lines)
    exact = lines.groupBy("BU", "ANO", "MES_NUM").agg(F.count_distinct("CNPJ").alias("n"))
    worst = est.join(exact, ["BU", "ANO", "MES_NUM"]).select(F.max(F.abs(F.col("ESTIMATIVA") - F.col("n")) / F.col("n"))).collect()[0][0]
    assert worst <= 0.05


def test_ticket_quantiles_rank_error(spark, sf001):
    lines = _lines(spark, sf001)
    q = approx.approx_ticket_quantiles(lines, read_table(spark, sf001, "store_registry")).collect()
    reg = read_table(spark, sf001, "store_registry").toPandas().sort_values("SOURCE_ROW").dropna(subset=["CNPJ"]).drop_duplicates("CNPJ")
    pdf = lines.where(F.col("VLR_VENDA").isNotNull()).select("CNPJ", "BU", "VLR_VENDA").toPandas().merge(
        reg[["CNPJ", "CLASSIFICACAO_PDV"]], on="CNPJ", how="left")
    for r in q:
        cls = pdf["CLASSIFICACAO_PDV"].isna() if r["CLASSIFICACAO_PDV"] is None else pdf["CLASSIFICACAO_PDV"] == r["CLASSIFICACAO_PDV"]
        vals = sorted(pdf[cls & (pdf["BU"] == r["BU"])]["VLR_VENDA"])
        n = len(vals)
        assert n == r["N"]
        for p, got in ((0.5, r["P50"]), (0.9, r["P90"])):
            lo = sum(v < got for v in vals)
            hi = sum(v <= got for v in vals)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_heavy_hitters_are_exact(spark, sf001):
    hh = {(r["ANO"], r["MES_NUM"], r["EAN_REGULAR"]): r["CONTAGEM"] for r in approx.heavy_hitter_eans(read_table(spark, sf001, "sell_out")).collect()}
    lines = current_lines(read_table(spark, sf001, "sell_out")).where(F.col("MES_NUM").between(1, 12) & F.col("EAN_REGULAR").isNotNull())
    counts = lines.groupBy("ANO", "MES_NUM", "EAN_REGULAR").count().toPandas()
    totals = counts.groupby(["ANO", "MES_NUM"])["count"].transform("sum")
    must = counts[counts["count"] >= 0.01 * totals]
    never = counts[counts["count"] < 0.005 * totals]
    assert all((r.ANO, r.MES_NUM, r.EAN_REGULAR) in hh for r in must.itertuples())
    assert not any((r.ANO, r.MES_NUM, r.EAN_REGULAR) in hh for r in never.itertuples())


def test_audit_sample_sizes(spark, sf001):
    sell_out = read_table(spark, sf001, "sell_out")
    sample = approx.audit_sample(sell_out)
    cur = current_lines(sell_out)
    assert sample.join(cur.select("LINE_ID", "LOADED_AT"), ["LINE_ID", "LOADED_AT"], "left_anti").count() == 0
    sizes = cur.groupBy("CODIGO_SUPERVISOR").count().toPandas()
    got = sample.groupBy("CODIGO_SUPERVISOR").count().toPandas().rename(columns={"count": "k"})
    merged = sizes.merge(got, on="CODIGO_SUPERVISOR", how="left").fillna(0)
    for r in merged.itertuples():
        mean, sd = 0.01 * r.count, math.sqrt(r.count * 0.01 * 0.99)
        assert r.k == 1 or abs(r.k - mean) <= 3.3 * sd + 1
    assert sample.count() == sample.select("LINE_ID").distinct().count()


def test_propensity_beats_base_rate_on_held_out_month(spark, sf001):
    act = _activation(spark, sf001)
    last = act.agg(F.max(month_index())).collect()[0][0]
    pred = outlook.activation_propensity(act, until=last - 1)
    truth = act.where("TIPO_VLR = 'FATURAMENTO'").where(month_index() == last).select("CNPJ", "BU", F.col("POSITIVADO").cast("int").alias("y"))
    j = pred.join(truth, ["CNPJ", "BU"]).toPandas()
    assert len(j) > 0
    brier = ((j.PROBABILIDADE - j.y) ** 2).mean()
    base = ((j.y.mean() - j.y) ** 2).mean()
    assert brier < base


def test_forecast_recovers_a_linear_trend(spark):
    rows = [(bu, "FATURAMENTO", 2025, m, 1000.0 * (1 if bu == "HC" else 2) + 50.0 * m, 0.0) for bu in ("HC", "FR") for m in range(1, 13)]
    ytd = spark.createDataFrame(rows, "BU string, TIPO_VLR string, ANO long, MES_NUM long, VALOR double, YTD double")
    targets = spark.createDataFrame([("FATURAMENTO", "HC", "R$", 2000.0, 1000.0, 500.0)],
                                    "KPI string, BU string, UNIDADE_DE_MEDIDA string, GANHO_100 double, GANHO_50 double, GANHO_30 double")
    got = {(r["BU"], r["ANO"], r["MES_NUM"]): float(r["PREVISAO"]) for r in outlook.revenue_forecast(ytd, targets).collect()}
    assert got[("HC", 2026, 1)] == pytest.approx(1650.0) and got[("FR", 2026, 3)] == pytest.approx(2750.0)


def test_price_outliers_against_brute_force(spark):
    import statistics

    from sellscope.plans.quality import price_outliers
    from tests.tables import SELL_OUT_SCHEMA, sale

    # made-up lines: a hot barcode with an even count and planted outliers, a small barcode, a re-sent line
    rows = [sale(i, "1", "HOT", 10.0 + (i % 7), 1) for i in range(1, 401)]
    rows += [sale(1000, "1", "HOT", 500.0, 1), sale(1001, "1", "HOT", 1.0, 1), sale(1002, "1", "HOT", 30.0, 1)]
    rows += [sale(2000 + i, "2", "FEW", 5.0, 1) for i in range(4)] + [sale(2100, "2", "FEW", 99.0, 1)]
    rows += [sale(3000, "3", "ODD", 9.0, 3), sale(3001, "3", "ODD", 0.0, 3), sale(3002, "3", None, 9.0, 1)]
    rows += [sale(5, "1", "HOT", 900.0, 1, loaded=__import__("datetime").datetime(2026, 1, 1))]  # newer version of line 5
    df = spark.createDataFrame(rows, SELL_OUT_SCHEMA)
    got = {r["LINE_ID"]: (r["PRECO"], r["MEDIANA"]) for r in price_outliers(df).collect()}

    latest = {}
    for r in rows:
        if r[0] not in latest or r[14] > latest[r[0]][14]:
            latest[r[0]] = r
    by_ean = {}
    for r in latest.values():
        if r[6] is not None and r[7] > 0 and r[9] > 0:
            by_ean.setdefault(r[6], []).append((r[0], r[7] / r[9]))
    expected = {}
    for ean, items in by_ean.items():
        if len(items) < 5:
            continue
        med = statistics.median(p for _, p in items)
        for line, p in items:
            if p > 3 * med or p < med / 3:
                expected[line] = (p, med)
    assert set(got) == set(expected)
    for line, (price, median) in expected.items():
        assert got[line] == pytest.approx((price, median))
    assert {1000, 1001, 2100, 5} <= set(got)


def test_propensity_is_a_probability_per_enabled_store(spark, sf001):
    act = _activation(spark, sf001)
    scored = outlook.activation_propensity(act)
    assert scored.where((F.col("PROBABILIDADE") < 0) | (F.col("PROBABILIDADE") > 1)).count() == 0
    pairs = act.where("TIPO_VLR = 'FATURAMENTO'").select("CNPJ", "BU").distinct().count()
    assert scored.count() == pairs == scored.select("CNPJ", "BU").distinct().count()


def test_forecast_falls_back_to_the_mean_with_little_history(spark):
    rows = [("HC", "FATURAMENTO", 2025, 11, 100.0, 0.0), ("HC", "FATURAMENTO", 2025, 12, 300.0, 0.0)]
    ytd = spark.createDataFrame(rows, "BU string, TIPO_VLR string, ANO long, MES_NUM long, VALOR double, YTD double")
    targets = spark.createDataFrame([], "KPI string, BU string, UNIDADE_DE_MEDIDA string, GANHO_100 double, GANHO_50 double, GANHO_30 double")
    got = outlook.revenue_forecast(ytd, targets, horizon=2).orderBy("HORIZONTE").collect()
    assert [(r["ANO"], r["MES_NUM"], float(r["PREVISAO"])) for r in got] == [(2026, 1, 200.0), (2026, 2, 200.0)]
    assert all(r["META"] is None and r["PCT_META"] is None for r in got)
