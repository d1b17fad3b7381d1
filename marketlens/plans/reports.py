"""Report datasets behind the dashboard charts, read from the stored marts.

Marts are small (one row per region, category, band, segment or risk level),
so these are projections and windows over a handful of rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.functions.numbers import round_half_up
from marketlens.functions.text import money_label, percent_label
from marketlens.operators.ranking import position_by, share_of_total


def report_regions(mart: DataFrame) -> DataFrame:
    order = position_by([F.col("gross_profit").desc_nulls_first(), F.col("region").asc_nulls_last()])
    return mart.select(order.alias("display_order"), "region", "net_revenue", "gross_profit",
                       "overall_profit_margin_pct", "total_orders", "unique_customers")


def report_categories(mart: DataFrame) -> DataFrame:
    order = position_by([F.col("net_revenue").desc_nulls_first(),
                         F.col("product_category").asc_nulls_last()])
    return mart.select(order.alias("display_order"), "product_category", "net_revenue",
                       "total_units_sold", "revenue_contribution_pct", "volume_contribution_pct",
                       "avg_profit_margin_pct")


def report_discounts(mart: DataFrame) -> DataFrame:
    return mart.select(labels.label_order("discount_bucket", labels.DISCOUNT_BANDS).alias("display_order"),
                       "discount_bucket", "total_orders", "net_revenue", "gross_profit",
                       "avg_profit_margin_pct", "avg_order_value")


def report_segments(mart: DataFrame) -> DataFrame:
    order = position_by([F.col("total_clv").desc_nulls_first(), F.col("customer_segment").asc_nulls_last()])
    return mart.select(order.alias("display_order"), "customer_segment", "total_customers",
                       "avg_clv_per_customer", "clv_contribution_pct", "avg_orders_per_customer",
                       "total_clv")


def report_churn(mart: DataFrame) -> DataFrame:
    return mart.select(labels.label_order("churn_risk", labels.CHURN_LEVELS, 4).alias("display_order"),
                       "churn_risk", "total_customers", "pct_of_customer_base", "total_clv_at_risk",
                       "premium_customers", "regular_customers", "budget_customers")


def category_drivers(mart: DataFrame) -> DataFrame:
    rev, vol = F.col("revenue_contribution_pct"), F.col("volume_contribution_pct")
    driver = (F.when(rev > vol, F.lit("Revenue-driven"))
              .when(rev < vol, F.lit("Volume-driven"))
              .when(rev == vol, F.lit("Balanced")))
    return mart.select("product_category", rev, vol,
                       round_half_up(rev - vol, 2).alias("share_gap_pct"), driver.alias("driver"))


def segment_size_vs_value(mart: DataFrame) -> DataFrame:
    return mart.select("customer_segment", "total_customers",
                       round_half_up(share_of_total("total_customers"), 2).alias("customer_share_pct"),
                       F.col("clv_contribution_pct").alias("clv_share_pct"))


def churn_by_segment(mart: DataFrame) -> DataFrame:
    return mart.select("churn_risk", F.explode(F.array(
        F.struct(F.lit("Premium").alias("customer_segment"), F.col("premium_customers").alias("customers")),
        F.struct(F.lit("Regular").alias("customer_segment"), F.col("regular_customers").alias("customers")),
        F.struct(F.lit("Budget").alias("customer_segment"), F.col("budget_customers").alias("customers")),
    )).alias("s")).select("churn_risk", "s.customer_segment", F.col("s.customers").cast("bigint").alias("customers"))


def kpi_labels(report: DataFrame) -> DataFrame:
    return report.select("region", "net_revenue", "overall_profit_margin_pct",
                         money_label("net_revenue").alias("revenue_label"),
                         percent_label("overall_profit_margin_pct").alias("margin_label"))

