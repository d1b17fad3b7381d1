"""The delivery gate against a count by hand, and marts that a bad delivery leaves as they were."""

from __future__ import annotations

import dataclasses
import random

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.analysis import utc_date
from marketlens.plans.delivery_gate import check_deliveries
from marketlens.plans.quality import audit_staged_sales
from marketlens.settings import DEFAULT_SETTINGS
from marketlens.sources.landing import table_path
from marketlens.sources.warehouse import Warehouse

COLUMNS = ("order_id string, order_date string, customer_id string, product_id string, quantity int, "
           "discount_pct double, unit_price_local double, loaded_at timestamp")


def test_checks_equal_a_count_by_hand(spark):
    rng, rows = random.Random(1), []
    for day in range(1, 13):
        bad = rng.choice((0.02, 0.02, 0.4))
        rows += [(rng.choice((None, f"O{rng.randrange(600)}", f"N{day}-{n}")), "2024-01-01", "C", "P",
                  None if rng.random() < bad else 1, 0.1, 2.0, f"2024-03-{day:02d} 23:59:59") for n in range(60)]
    staged = spark.createDataFrame(rows, COLUMNS.replace("timestamp", "string")).withColumn(
        "loaded_at", F.col("loaded_at").cast("timestamp"))
    found = {(r["delivery_date"].day, r["check_name"]): r for r in check_deliveries(staged).collect()}
    assert len(found) == 12 * 9

    known, totals = set(), {"duplicate_order_ids": [], "null_quantities": []}
    for day in range(1, 13):
        delivery = [r for r in rows if r[-1][8:10] == f"{day:02d}"]
        new = {r[0] for r in delivery} - known - {None}
        known |= new
        failed = False
        for check, defects in (("duplicate_order_ids", len(delivery) - len(new)),
                               ("null_quantities", sum(r[4] is None for r in delivery))):
            before, seen = sum(totals[check]), 60 * (day - 1)
            row = found[day, check]
            assert row["defect_rows"] == defects and row["delivery_rows"] == 60
            assert row["usual_share"] == (pytest.approx(before / seen) if seen else None)
            assert row["passed"] == (not seen or defects < 10 or defects * seen <= 3 * before * 60)
            failed |= not row["passed"]
            totals[check].append(defects)
        assert found[day, "zero_prices"]["published"] == (not failed)
    assert 0 < sum(not r["passed"] for r in found.values())
    audit = audit_staged_sales(staged).first()
    assert {c: sum(t) for c, t in totals.items()} == {c: audit[c] for c in totals}


def test_a_bad_delivery_leaves_the_marts_as_they_were(spark, small_folder, tmp_path):
    gated = dataclasses.replace(DEFAULT_SETTINGS, hold_back_deliveries=True)
    sales = spark.read.parquet(table_path(small_folder, "sales_orders"))
    last = sales.select(F.max(utc_date("loaded_at"))).first()[0]
    for name in ("customers", "products"):
        spark.read.parquet(table_path(small_folder, name)).write.parquet(table_path(str(tmp_path), name))
    sales.write.parquet(table_path(str(tmp_path), "sales_orders"))
    jobs.refresh_warehouse(spark, str(tmp_path), gated)
    before = {name: getattr(jobs, name)(spark, str(tmp_path), gated).collect()
              for name in ("mart_regional_performance", "mart_retention_metrics")}

    later = F.lit(last).cast("timestamp") + F.expr("interval 30 hours")  # the next day brings old rows again
    sales.limit(300).withColumn("loaded_at", later).write.mode("append").parquet(table_path(str(tmp_path), "sales_orders"))
    checks = jobs.delivery_quality_gate(spark, str(tmp_path), gated).where("not published and not passed").collect()
    assert "duplicate_order_ids" in {r["check_name"] for r in checks if r["delivery_date"] > last}
    for name, rows in before.items():
        assert getattr(jobs, name)(spark, str(tmp_path), gated).collect() == rows
    held = Warehouse.for_source(spark, str(tmp_path), gated).read("staging", "HELD_BACK_SALES_ORDERS")
    assert held.where("loaded_at > current_date() or array_contains(failed_checks, 'duplicate_order_ids')").count() >= 300
    published = Warehouse.for_source(spark, str(tmp_path), gated).read("staging", "PUBLISHED_SALES_ORDERS")
    assert published.count() + held.count() == sales.count() + 300
