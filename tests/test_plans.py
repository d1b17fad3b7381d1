"""Physical plans of the core jobs stay JVM-side and scale-friendly."""

from __future__ import annotations

import os

from marketlens import jobs
from marketlens.plans import customers, marts
from marketlens.plans.pipeline import Pipeline
from tests.conftest import data_dir


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_core_plans_have_no_python_or_cartesian(spark):
    p = Pipeline.from_folder(spark, os.path.join(data_dir(), "sf0.001"))
    for df in [p.clean_sales, p.fact, p.dim, marts.mart_regional_performance(p.fact),
               marts.mart_retention_metrics(p.dim)]:
        plan = _plan(df)
        for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
            assert bad not in plan, bad


def test_dedupe_limits_before_the_shuffle(spark):
    p = Pipeline.from_folder(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(p.clean_sales)
    assert "WindowGroupLimit" in plan


def test_scan_reads_only_needed_columns(spark):
    p = Pipeline.from_folder(spark, os.path.join(data_dir(), "sf0.001"))
    plan = p.staged_sales.select("region").where("region = 'Europe'")._jdf.queryExecution() \
        .executedPlan().toString()
    assert "PushedFilters: [IsNotNull(region), EqualTo(region,Europe)]" in plan
    assert "ReadSchema: struct<region:string>" in plan


def test_mart_aggregates_partially_before_shuffle(spark):
    p = Pipeline.from_folder(spark, os.path.join(data_dir(), "sf0.001"))
    plan = _plan(marts.mart_discount_impact(p.fact))
    assert plan.count("HashAggregate") >= 2


def test_large_customers_are_added_up_before_the_shuffle(spark, small_folder):
    plan = _plan(customers.customer_metrics(jobs.fact_sales(spark, small_folder)))
    assert "ObjectHashAggregate" not in plan
    # Read upwards from each scan, an aggregate comes before the first exchange.
    for part in plan.split("FileScan")[:-1]:
        assert "Aggregate" in part[part.rindex("Exchange"):]
