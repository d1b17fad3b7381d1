"""Forecasts are at least as good as repeating the last period, and clusters are stable."""

from __future__ import annotations

import datetime as dt
import math
import os

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans.modeling import RFM_FEATURES, rfm_features, settle
from marketlens.settings import DEFAULT_SETTINGS
from tests.conftest import data_dir


def _sums(sales, key, value, days_from, days_to):
    """Sum per key over the days from ``days_from`` to ``days_to`` before the run date."""
    first, end = (DEFAULT_SETTINGS.as_of - dt.timedelta(days=d) for d in (days_from, days_to))
    rows = sales.where((F.col("order_date") >= F.lit(first)) & (F.col("order_date") < F.lit(end)))
    return {r[0]: float(r[1] or 0) for r in rows.groupBy(key).agg(F.sum(value)).collect()}


def _mean_errors(forecast, before, after):
    keys = list(forecast)
    return (sum(abs(forecast[k] - after.get(k, 0)) for k in keys) / len(keys),
            sum(abs(before.get(k, 0) - after.get(k, 0)) for k in keys) / len(keys))


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_demand_forecast_beats_the_last_period(spark, size):
    folder = os.path.join(data_dir(), size)
    sales = jobs.clean_sales(spark, folder)
    forecast = dict(jobs.demand_forecast(spark, folder).collect())
    sold_before = sales.where((F.col("order_date") < F.lit(DEFAULT_SETTINGS.as_of - dt.timedelta(days=90)))
                              & F.col("product_id").isNotNull())
    assert len(forecast) == sold_before.select("product_id").distinct().count()
    ours, naive = _mean_errors(forecast, _sums(sales, "product_id", "quantity", 180, 90),
                               _sums(sales, "product_id", "quantity", 90, 0))
    assert ours <= naive


@pytest.mark.parametrize("size", ["sf0.001", "sf0.01"])
def test_revenue_forecast_is_no_worse_than_the_last_period(spark, size):
    folder = os.path.join(data_dir(), size)
    sales = jobs.clean_sales(spark, folder)
    net = F.coalesce(F.col("quantity") * F.col("unit_price_local") * (1 - F.col("discount_pct")), F.lit(0))
    ours, naive = _mean_errors(dict(jobs.clv_forecast(spark, folder).collect()),
                               _sums(sales, "customer_id", net, 360, 180), _sums(sales, "customer_id", net, 180, 0))
    assert ours <= naive + 1e-6


def _centres(rows):
    """Mean features of each cluster's members."""
    members = {}
    for r in rows:
        members.setdefault(r["cluster"], []).append([r[f] for f in RFM_FEATURES])
    return {c: [sum(x) / len(x) for x in zip(*m, strict=True)] for c, m in members.items()}


def _assert_stable(rows, k):
    centres = _centres(rows)
    assert set(centres) == set(range(k))
    for r in rows:
        distance = {c: math.dist([r[f] for f in RFM_FEATURES], centre) for c, centre in centres.items()}
        assert math.isclose(r["distance"], distance[r["cluster"]], rel_tol=1e-6, abs_tol=1e-9)
        assert distance[r["cluster"]] <= min(distance.values()) * (1 + 1e-6) + 1e-9


def test_clusters_are_stable(spark, small_folder):
    features = rfm_features(jobs.dim_customer_segments(spark, small_folder))
    _assert_stable(jobs.customer_kmeans_segments(spark, small_folder).join(features, "customer_id").collect(), 4)


def test_empty_clusters_start_again(spark):
    rows = [(str(n), float(x), 0.0, 0.0, 0) for n, x in enumerate([0, 0, 1, 1, 50, 51, 90, 91])]
    assigned = spark.createDataFrame(rows, f"customer_id string, {' double, '.join(RFM_FEATURES)} double, cluster int")
    _assert_stable(settle(assigned, 4).join(assigned.drop("cluster"), "customer_id").collect(), 4)
    alike = assigned.withColumn("f_recency", F.lit(1.0))
    assert {r["distance"] for r in settle(alike, 4).collect()} == {0.0}
    assert settle(assigned.limit(0), 4).count() == 0


def test_churn_scores_tell_who_stays_away(spark, medium_folder):
    scores = {r["customer_id"]: r["churn_probability"] for r in jobs.churn_prediction(spark, medium_folder).collect()}
    cutoff = DEFAULT_SETTINGS.as_of - dt.timedelta(days=90)
    later = jobs.clean_sales(spark, medium_folder).where(
        (F.col("order_date") >= F.lit(cutoff)) & (F.col("order_date") < F.lit(DEFAULT_SETTINGS.as_of)))
    stayed = {r[0] for r in later.select("customer_id").distinct().collect()}
    gone, came = ([s for c, s in scores.items() if (c in stayed) == back] for back in (False, True))
    wins = sum((a > b) + 0.5 * (a == b) for a in gone for b in came)
    assert wins / (len(gone) * len(came)) >= 0.70
