"""Approximate results stay within their stated error; profiles and previews of small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from marketlens import jobs
from marketlens.plans.pipeline import Pipeline
from marketlens.plans.quality import date_format_profile
from marketlens.settings import DEFAULT_SETTINGS


@pytest.fixture(scope="module")
def pipeline(spark, small_folder):
    return Pipeline.from_folder(spark, small_folder)


def _assert_near_rank(value, share, values):
    """At most one percent of all values lie between ``value`` and the true percentile."""
    known = [v for v in values if v is not None]
    assert sum(v < value for v in known) <= (share + 0.01) * len(known)
    assert sum(v <= value for v in known) >= (share - 0.01) * len(known)


def test_sketched_thresholds(spark, small_folder, pipeline):
    customers = pipeline.metrics.collect()
    got = jobs.approx_rfm_thresholds(spark, small_folder).first()
    for column, measure, share in [("revenue_p33", "total_revenue", 0.33), ("revenue_p67", "total_revenue", 0.67),
                                   ("orders_p33", "total_orders", 0.33), ("orders_p67", "total_orders", 0.67),
                                   ("recency_median", "days_since_last_order", 0.5)]:
        _assert_near_rank(got[column], share, [c[measure] for c in customers])


def test_sketched_order_values_and_buyers(spark, small_folder, pipeline):
    values, buyers, rows = defaultdict(list), defaultdict(set), Counter()
    for row in pipeline.fact.select("region", "net_revenue_local").collect():
        values[row.region].append(row.net_revenue_local)
    for row in pipeline.clean_sales.select("region", "customer_id").collect():
        rows[row.region] += 1
        buyers[row.region].update({row.customer_id} - {None})

    quantiles = jobs.approx_order_value_quantiles_by_region(spark, small_folder).collect()
    assert {q.region for q in quantiles} == set(values)
    for q in quantiles:
        for name, share in [("p25", 0.25), ("p50", 0.5), ("p75", 0.75), ("p90", 0.9)]:
            _assert_near_rank(q[name], share, values[q.region])

    distinct = {r["region"]: r for r in jobs.approx_distinct_customers_by_region(spark, small_folder).collect()}
    assert {region: r["rows"] for region, r in distinct.items()} == rows
    for region, r in distinct.items():
        assert r["approx_customers"] == pytest.approx(len(buyers[region]), rel=0.05)


def test_top_products_have_the_most_lines(spark, small_folder, pipeline):
    lines = Counter(r.product_id for r in pipeline.clean_sales.select("product_id").collect() if r.product_id is not None)
    got = {r.product_id: r.estimated_lines for r in jobs.approx_top_products(spark, small_folder).collect()}
    assert got == {product: lines[product] for product in got}
    assert sorted(got.values(), reverse=True) == sorted(lines.values(), reverse=True)[:20]


def test_segment_moves_add_up_and_follow_the_run_date(spark, small_folder, pipeline):
    known = {r.customer_id for r in pipeline.dim.select("customer_id").collect()} - {None}
    moves = jobs.segment_migration(spark, small_folder).collect()
    assert sum(r.customers for r in moves) == len(known)
    assert sum(r.customers for r in moves if r.segment_before == "New") < len(known)

    later = DEFAULT_SETTINGS.with_as_of(dt.date(2030, 1, 1))
    segments = Counter(r.customer_segment for r in jobs.dim_customer_segments(spark, small_folder, later).collect()
                       if r.customer_id is not None)
    after = Counter()
    for r in jobs.segment_migration(spark, small_folder, later).collect():
        after[r.segment_after] += r.customers
    assert after == segments


def test_date_spellings(spark):
    spellings = {"iso": ["2024-02-29"], "us": ["02/29/2024", "12/31/2024"], "eu": ["31/12/2024", "01/02/2024"],
                 "invalid": ["2023-02-29", "31/31/2024"], "other": ["", " 2024-01-01", "2024-1-1", "soon"], "null": [None]}
    table = spark.createDataFrame([(d,) for dates in spellings.values() for d in dates], "day string")
    got = {r["format"]: r["row_count"] for r in date_format_profile([("T", table, "day")]).collect()}
    assert got == {name: len(dates) for name, dates in spellings.items()}


def test_preview_shows_staged_rows(spark, small_folder, pipeline):
    staged = Counter(map(repr, pipeline.staged_sales.collect()))
    shown = Counter(map(repr, jobs.preview_table(spark, small_folder, n=7).collect()))
    assert shown.total() == 7 and shown <= staged
