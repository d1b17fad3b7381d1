"""Report datasets from small marts, with expected rows worked out by hand."""

from __future__ import annotations

from pyspark.sql import functions as F

from marketlens.plans import reports


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_regions_are_numbered_by_profit_with_unknown_profit_first(spark):
    mart = spark.createDataFrame(
        [("Asia", 10.0, 5.0, 50.0, 3, 2), (None, 8.0, 5.0, 62.5, 1, 1), ("Africa", 9.0, 5.0, 55.56, 2, 2),
         ("Europe", 1.0, None, None, 1, 1), ("Oceania", 4.0, -2.0, -50.0, 1, 1)],
        "region string, net_revenue double, gross_profit double, overall_profit_margin_pct double,"
        "total_orders bigint, unique_customers bigint")
    got = _rows(reports.report_regions(mart).orderBy("display_order"))
    assert [(r[0], r[1]) for r in got] == [(1, "Europe"), (2, "Africa"), (3, "Asia"), (4, None), (5, "Oceania")]
    assert got[1] == (2, "Africa", 9.0, 5.0, 55.56, 2, 2)


def test_categories_follow_revenue_and_name_their_driver(spark):
    mart = spark.createDataFrame(
        [("Home", 60.0, 1, 60.0, 40.0, 10.0), ("Toys", 30.0, 2, 30.0, 50.0, 11.0),
         ("Books", 30.0, 3, 10.0, 10.0, 12.0), (None, None, 4, None, 0.0, None)],
        "product_category string, net_revenue double, total_units_sold bigint, revenue_contribution_pct double,"
        "volume_contribution_pct double, avg_profit_margin_pct double")
    order = _rows(reports.report_categories(mart).select("display_order", "product_category").orderBy("display_order"))
    assert order == [(1, None), (2, "Home"), (3, "Books"), (4, "Toys")]
    drivers = {r[0]: r[3:] for r in _rows(reports.category_drivers(mart))}
    assert drivers == {"Home": (20.0, "Revenue-driven"), "Toys": (-20.0, "Volume-driven"),
                       "Books": (0.0, "Balanced"), None: (None, None)}


def test_discount_bands_keep_their_fixed_place(spark):
    mart = spark.createDataFrame(
        [(band, 1, 2.0, 1.0, 50.0, 2.0) for band in ("30%+ Discount", "No Discount", "11-20% Discount")],
        "discount_bucket string, total_orders bigint, net_revenue double, gross_profit double,"
        "avg_profit_margin_pct double, avg_order_value double")
    got = {r["discount_bucket"]: r["display_order"] for r in reports.report_discounts(mart).collect()}
    assert got == {"No Discount": 1, "11-20% Discount": 3, "30%+ Discount": 5}


def test_segments_compare_size_with_value(spark):
    mart = spark.createDataFrame(
        [("Premium", 1, 70.0, 70.0, 5.0, 70.0), ("Budget", 2, 15.0, 30.0, 1.0, 30.0)],
        "customer_segment string, total_customers bigint, avg_clv_per_customer double, clv_contribution_pct double,"
        "avg_orders_per_customer double, total_clv double")
    assert _rows(reports.report_segments(mart).select("display_order", "customer_segment").orderBy("display_order")) == [
        (1, "Premium"), (2, "Budget")]
    assert sorted(_rows(reports.segment_size_vs_value(mart))) == [("Budget", 2, 66.67, 30.0), ("Premium", 1, 33.33, 70.0)]
    none = mart.withColumn("total_customers", F.lit(0).cast("bigint"))
    assert {r["customer_share_pct"] for r in reports.segment_size_vs_value(none).collect()} == {None}


def test_churn_levels_leave_gaps_and_split_by_segment(spark):
    mart = spark.createDataFrame(
        [("Low Risk", 3, 60.0, 9.0, 0, 1, 2), ("High Risk", 1, 20.0, 5.0, 1, 0, 0), (None, 1, 20.0, 1.0, 0, 0, 1)],
        "churn_risk string, total_customers bigint, pct_of_customer_base double, total_clv_at_risk double,"
        "premium_customers bigint, regular_customers bigint, budget_customers bigint")
    order = {r["churn_risk"]: r["display_order"] for r in reports.report_churn(mart).collect()}
    assert order == {"High Risk": 1, "Low Risk": 3, None: 4}
    split = _rows(reports.churn_by_segment(mart))
    assert len(split) == 9
    assert {r[1:] for r in split if r[0] == "Low Risk"} == {("Premium", 0), ("Regular", 1), ("Budget", 2)}


def test_kpi_labels_round_half_away_from_zero(spark):
    report = spark.createDataFrame(
        [("a", 1_250_000.0, 35.0), ("b", -1_250_000.0, 12.25), ("c", 0.0, -0.25), ("d", None, None)],
        "region string, net_revenue double, overall_profit_margin_pct double")
    got = {r["region"]: (r["revenue_label"], r["margin_label"]) for r in reports.kpi_labels(report).collect()}
    assert got == {"a": ("$1.3M", "35.0%"), "b": ("$-1.3M", "12.3%"), "c": ("$0.0M", "-0.3%"), "d": (None, None)}
