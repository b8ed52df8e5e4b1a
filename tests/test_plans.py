"""Plan shapes: filters and columns reach the scan, no Python in KPI plans, no pair blow-ups."""

import contextlib
import io

import pytest

from sellscope.plans import history, kpis, quality


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.mark.parametrize("job", [kpis._activation, kpis.kpi_by_bu_job, kpis.attainment_scorecard_job, quality.price_outliers_job,
                                 history.restated_months_job])
def test_no_python_and_no_cartesian(spark, sf001, job):
    plan = _plan(job(spark, sf001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in plan


def test_scan_reads_only_needed_columns(spark, sf001):
    plan = _plan(kpis.item_activation_job(spark, sf001))
    scan = [line for line in plan.splitlines() if "sell_out.parquet" in line][0]
    assert "VLR_VENDA" not in scan and "NOME_RCA" not in scan


def test_cutoff_filter_is_pushed_to_the_scan(spark, sf001):
    plan = _plan(history.kpi_as_of_job(spark, sf001))
    assert "PushedFilters: [IsNotNull(LOADED_AT), LessThan(LOADED_AT," in plan
