"""Forward-looking views: revenue forecast and activation propensity.

Both are learned with Spark aggregates over the KPI history, so they scale with the
data and stay explainable to the sales team.

* ``revenue_forecast``: per BU, a least-squares trend of monthly invoiced revenue over
  the last ``window`` months (``regr_slope``/``regr_intercept``), projected ``horizon``
  months ahead and compared with the BU's FATURAMENTO target.
* ``activation_propensity``: per registered store and enabled BU, the probability of
  being activated next month. The BU-wide chance of activation after each pattern of
  the last two months (activated or not) is learned from all stores' history; it is
  blended with the store's own activation rate, weighted by how many months it has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sellscope.functions import cents, month_index
from sellscope.plans.kpis import _activation, _values, revenue_ytd
from sellscope.sources.tables import read_table

MONEY = "decimal(38,2)"


def _from_index(m):
    return F.floor(m / 12).cast("long"), (m % 12 + 1).cast("long")


def revenue_forecast(ytd: DataFrame, kpi_targets: DataFrame, horizon: int = 3) -> DataFrame:
    """BU, ANO, MES_NUM, HORIZONTE, PREVISAO, META, PCT_META for the next ``horizon`` months."""
    fat = ytd.where(F.col("TIPO_VLR") == "FATURAMENTO").select("BU", month_index().alias("_m"), F.col("VALOR").cast("double").alias("_y"))
    last = fat.groupBy("BU").agg(F.max("_m").alias("_last"))
    fit = fat.join(last, "BU").groupBy("BU", "_last").agg(
        F.regr_slope("_y", "_m").alias("_slope"), F.regr_intercept("_y", "_m").alias("_icpt"),
        F.avg("_y").alias("_mean"), F.count(F.lit(1)).alias("_n"),
    )
    ahead = fit.select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("HORIZONTE"))
    target_m = F.col("_last") + F.col("HORIZONTE")
    trend = F.col("_icpt") + F.col("_slope") * target_m
    pred = F.when(F.col("_n") >= 3, trend).otherwise(F.col("_mean"))  # two points are no trend
    targets = kpi_targets.where((F.col("KPI") == "FATURAMENTO") & F.col("BU").isNotNull()).groupBy("BU").agg(
        F.max(F.when(~F.isnan("GANHO_100"), F.col("GANHO_100"))).alias("_t")
    )
    ano, mes = _from_index(target_m)
    out = ahead.join(targets, "BU", "left").select(
        "BU", ano.alias("ANO"), mes.alias("MES_NUM"), F.col("HORIZONTE").cast("long").alias("HORIZONTE"),
        cents(F.greatest(pred, F.lit(0.0))).cast(MONEY).alias("PREVISAO"),
        F.when(F.col("_t").isNotNull(), cents("_t")).alias("META"),
    )
    return out.withColumn(
        "PCT_META", F.when(F.col("META") > 0, F.col("PREVISAO").cast("double") / F.col("META").cast("double"))
    )


def activation_propensity(act: DataFrame, prior_weight: float = 6.0, until=None) -> DataFrame:
    """CNPJ, BU, ANO, MES_NUM (the month scored), PROBABILIDADE and the evidence used.

    ``until`` (a month index) scores the month after it using only history up to it,
    which is how the model is validated on held-out months.
    """
    fat = act.where(F.col("TIPO_VLR") == "FATURAMENTO").select("CNPJ", "BU", month_index().alias("_m"), F.col("POSITIVADO").cast("int").alias("_a"))
    if until is not None:
        fat = fat.where(F.col("_m") <= until)
    w = Window.partitionBy("CNPJ", "BU").orderBy("_m")
    hist = fat.select(
        "*",
        F.lag("_a", 1).over(w).alias("_a1"), F.lag("_m", 1).over(w).alias("_m1"),
        F.lag("_a", 2).over(w).alias("_a2"), F.lag("_m", 2).over(w).alias("_m2"),
    )
    consecutive = (F.col("_m1") == F.col("_m") - 1) & (F.col("_m2") == F.col("_m") - 2)
    # BU-wide chance of activation after each two-month pattern
    trans = hist.where(consecutive).groupBy("BU", F.col("_a1").alias("_p1"), F.col("_a2").alias("_p2")).agg(
        F.avg("_a").alias("_p_state")
    )
    base = fat.groupBy("BU").agg(F.avg("_a").alias("_p_bu"))
    last_m = fat.agg(F.max("_m").alias("_last"))
    per_store = fat.groupBy("CNPJ", "BU").agg(
        F.sum("_a").alias("_hits"), F.count(F.lit(1)).alias("_months"),
        F.max_by("_a", "_m").alias("_p1"), F.max("_m").alias("_seen"),
    )
    prev = fat.select("CNPJ", "BU", F.col("_m").alias("_pm"), F.col("_a").alias("_p2"))
    # one aggregate row: broadcasting it is bounded
    cur = per_store.join(F.broadcast(last_m), F.col("_seen") == F.col("_last"))
    prev = prev.withColumnRenamed("_pm", "_last").withColumn("_last", F.col("_last") + 1)
    cur = cur.join(prev, ["CNPJ", "BU", "_last"], "left")
    cur = cur.groupBy("CNPJ", "BU", "_hits", "_months", "_p1", "_last").agg(F.max("_p2").alias("_p2"))
    scored = cur.join(base, "BU", "left").join(trans, ["BU", "_p1", "_p2"], "left")
    prior = F.coalesce("_p_state", "_p_bu", F.lit(0.0))
    prob = (F.col("_hits") + F.lit(prior_weight) * prior) / (F.col("_months") + F.lit(prior_weight))
    ano, mes = _from_index(F.col("_last") + 1)
    return scored.select(
        "CNPJ", "BU", ano.alias("ANO"), mes.alias("MES_NUM"), prob.cast("double").alias("PROBABILIDADE"),
        F.col("_p1").cast("boolean").alias("ATIVADA_ULTIMO_MES"), F.col("_hits").cast("long").alias("MESES_ATIVADA"),
        F.col("_months").cast("long").alias("MESES_OBSERVADOS"),
    )


def revenue_forecast_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return revenue_forecast(revenue_ytd(_values(spark, base_dir)), read_table(spark, base_dir, "kpi_targets"))


def activation_propensity_job(spark: SparkSession, base_dir: str) -> DataFrame:
    return activation_propensity(_activation(spark, base_dir))
