"""Versions of stored tables: what a change rebuilds, jobs and readers side by side, stops and expiry."""

from __future__ import annotations

import dataclasses
import datetime as dt
import glob
import os
from concurrent.futures import ThreadPoolExecutor

import pytest

from marketlens import jobs
from marketlens.settings import DEFAULT_SETTINGS
from marketlens.sources.landing import table_path
from marketlens.sources.warehouse import Warehouse

BANDS = dataclasses.replace(DEFAULT_SETTINGS, discount_edges=(0.01, 0.02, 0.03))


@pytest.fixture
def folder(spark, small_folder, tmp_path):
    for name in ("sales_orders", "customers", "products"):
        spark.read.parquet(table_path(small_folder, name)).write.parquet(table_path(str(tmp_path), name))
    return str(tmp_path)


def rebuilt(spark, folder, settings=DEFAULT_SETTINGS):
    return {f"{r['layer']}.{r['table_name']}" for r in
            jobs.refresh_changed_tables(spark, folder, settings).where("rebuilt").collect()}


def test_a_change_rebuilds_only_what_depends_on_it(spark, folder):
    assert len(rebuilt(spark, folder)) == 13
    assert rebuilt(spark, folder) == set()
    assert rebuilt(spark, folder, BANDS) == {"mart.MART_DISCOUNT_IMPACT"}
    customers = table_path(folder, "customers")
    added = spark.read.parquet(customers).limit(1).collect()
    spark.createDataFrame(added, spark.read.parquet(customers).schema).write.mode("append").parquet(customers)
    assert rebuilt(spark, folder, BANDS) == {
        "staging.CUSTOMERS", "clean.CUSTOMERS", "analytics.FACT_SALES", "analytics.DIM_CUSTOMER_SEGMENTS",
        "mart.MART_REGIONAL_PERFORMANCE", "mart.MART_PRODUCT_PERFORMANCE", "mart.MART_DISCOUNT_IMPACT",
        "mart.MART_CUSTOMER_SEGMENTS", "mart.MART_RETENTION_METRICS"}


def test_other_settings_give_other_tables(spark, folder):
    usual = jobs.mart_discount_impact(spark, folder).collect()
    assert jobs.mart_discount_impact(spark, folder, BANDS).collect() != usual
    assert jobs.mart_discount_impact(spark, folder).collect() == usual


def test_jobs_started_together_all_succeed(spark, folder):
    together = [jobs.headline_kpis, jobs.brand_performance, jobs.mart_regional_performance, jobs.headline_kpis]
    with ThreadPoolExecutor(len(together)) as pool:
        found = list(pool.map(lambda job: job(spark, folder).collect(), together))
        refreshed = list(pool.map(lambda _: jobs.refresh_warehouse(spark, folder).collect(), range(2)))
    assert found[0] == found[3] == jobs.headline_kpis(spark, folder).collect()
    assert len(refreshed[0]) == 13 and sorted(refreshed[0]) == sorted(refreshed[1])


def test_readers_keep_the_version_they_opened(spark, folder):
    jobs.refresh_warehouse(spark, folder)
    opened = jobs.clean_sales(spark, folder)
    rows = opened.count()
    sales = table_path(folder, "sales_orders")
    again = spark.read.parquet(sales).limit(5).selectExpr("* except (order_id)", "uuid() as order_id")
    again.select(*spark.read.parquet(sales).columns).write.mode("append").parquet(sales)
    jobs.refresh_warehouse(spark, folder)
    assert opened.count() == rows
    assert jobs.clean_sales(spark, folder).count() > rows


def test_unfinished_versions_count_as_missing(spark, folder):
    first = jobs.refresh_warehouse(spark, folder).collect()
    warehouse = Warehouse.for_source(spark, folder)
    fact = warehouse.version("analytics", "FACT_SALES").removeprefix("file:")
    os.remove(f"{fact}/_SUCCESS")  # as if the run had stopped before
    os.remove(glob.glob(f"{fact}/part-*")[0])
    assert rebuilt(spark, folder) == {"analytics.FACT_SALES"}
    assert jobs.refresh_warehouse(spark, folder).collect() == first


def test_old_versions_expire(spark, folder):
    jobs.refresh_warehouse(spark, folder)
    old = Warehouse.for_source(spark, folder).version("mart", "MART_DISCOUNT_IMPACT")
    jobs.refresh_warehouse(spark, folder, BANDS)
    warehouse = Warehouse.for_source(spark, folder, BANDS)
    assert warehouse.expire(dt.timedelta(hours=1)) == []
    assert os.path.exists(old.removeprefix("file:"))
    left = warehouse.expire(dt.timedelta(0))
    assert not os.path.exists(old.removeprefix("file:")) and left == []
    assert jobs.mart_discount_impact(spark, folder, BANDS).count() > 0
    foreign = old.removeprefix("file:") + "-of-another-process"
    os.makedirs(foreign)
    assert [path.removeprefix("file:") for path in warehouse.expire(dt.timedelta(0))] == [foreign]
    assert os.path.exists(foreign)
