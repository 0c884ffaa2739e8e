"""Plan checks: the physical plans keep the properties the jobs rely on at scale."""

from __future__ import annotations

import contextlib
import io

import pytest

from tillwright.operators.cleaning import dedup_feed
from tillwright.operators.reports import customer_rfm, monthly_kpis
from tillwright.plans import jobs
from tillwright.plans.clean import clean_sales_feed, clean_stages
from tillwright.sources import warehouse
from tillwright.sources.warehouse import Stages

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue()


@pytest.fixture(scope="module")
def inputs(spark, small_dir):
    return jobs.feed(spark, small_dir), jobs.regions(spark, small_dir)


def test_dedup_limits_each_key_before_the_shuffle(inputs):
    plan = plan_of(dedup_feed(inputs[0]))
    lines = plan.splitlines()
    partial = [i for i, line in enumerate(lines) if "WindowGroupLimit" in line and "Partial" in line]
    exchange = [i for i, line in enumerate(lines) if "Exchange hashpartitioning(transaction_id" in line]
    assert partial and exchange and min(partial) > min(exchange)


def test_cleaning_runs_without_python(inputs):
    plan = plan_of(clean_sales_feed(*inputs))
    assert not any(node in plan for node in PYTHON_NODES)


def test_transactions_are_not_sorted_to_meet_many_customers(spark, inputs, monkeypatch):
    monkeypatch.setattr(warehouse, "BROADCAST_MAX_ROWS", 5)
    clean = clean_stages(*inputs, stored=Stages(spark)).clean
    joins = [line for line in plan_of(clean).splitlines() if "Join" in line and "[customer_id" in line]
    assert any("ShuffledHashJoin" in line for line in joins)
    want = clean_sales_feed(*inputs)
    assert clean.exceptAll(want).count() == 0 and want.exceptAll(clean).count() == 0


def test_reports_run_without_python_and_prune_columns(spark, small_dir):
    star = jobs.warehouse(spark, small_dir).star
    for df in (monthly_kpis(star.fact_sales, star.dim_date), customer_rfm(star.fact_sales, star.dim_date, star.dim_customer)):
        plan = plan_of(df)
        assert not any(node in plan for node in PYTHON_NODES)
    kpi_plan = plan_of(monthly_kpis(star.fact_sales, star.dim_date))
    fact_scan = [line for line in kpi_plan.splitlines() if "ReadSchema" in line and "sales_amount" in line]
    assert fact_scan and all("promotion_code" not in line for line in fact_scan)
