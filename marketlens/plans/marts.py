"""The five answer marts: regions, categories, discount bands, segments, churn risk.

Each mart is one ``groupBy`` with partial (map-side) aggregation followed by
ranks and shares over its handful of output rows. Money sums are exact
decimal sums, so a mart is identical however the fact is partitioned; ranks
and shares use the unrounded sums and only the published values are rounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.functions.numbers import exact_avg, exact_sum, pct, round_half_up, safe_ratio
from marketlens.operators.ranking import rank_desc, share_of_total
from marketlens.settings import DEFAULT_SETTINGS, RunSettings


def _stamp(settings: RunSettings):
    return F.lit(settings.run_ts).cast("timestamp").alias("created_at")


def _r2(c):
    return round_half_up(c, 2)


def _r1(c):
    return round_half_up(c, 1)


def mart_regional_performance(fact: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    agg = fact.groupBy("region").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        F.count_distinct("product_id").alias("unique_products_sold"),
        exact_sum("gross_revenue_local").alias("_gross"),
        exact_sum("discount_amount_local").alias("_disc"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("total_cost_local").alias("_cost"),
        exact_sum("gross_profit_local").alias("_profit"),
        F.avg("profit_margin_pct").alias("_margin"),
        exact_avg("net_revenue_local").alias("_aov"),
        F.avg(F.col("discount_pct").cast("decimal(20,8)")).alias("_disc_rate"),
    )
    return agg.select(
        "region", "total_orders", "unique_customers", "unique_products_sold",
        _r2("_gross").alias("gross_revenue"),
        _r2("_disc").alias("total_discounts_given"),
        _r2("_net").alias("net_revenue"),
        _r2("_cost").alias("total_cost"),
        _r2("_profit").alias("gross_profit"),
        _r2(F.col("_margin") * 100).alias("avg_profit_margin_pct"),
        _r2(pct("_profit", "_net")).alias("overall_profit_margin_pct"),
        _r2("_aov").alias("avg_order_value"),
        _r2(F.col("_disc_rate") * 100).alias("avg_discount_rate_pct"),
        rank_desc("_profit").alias("profit_rank"),
        _stamp(settings),
    ).orderBy(F.col("gross_profit").desc_nulls_first(), F.col("region").asc_nulls_last())


def mart_product_performance(fact: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    agg = fact.groupBy("product_category").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
        F.count_distinct("customer_id").alias("unique_customers"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("gross_profit_local").alias("_profit"),
        F.avg("unit_price_local").alias("_price"),
        F.avg("cost_per_unit_local").alias("_unit_cost"),
        F.avg("profit_margin_pct").alias("_margin"),
    )
    return agg.select(
        "product_category", "total_orders", "total_units_sold", "unique_customers",
        _r2("_net").alias("net_revenue"),
        _r2("_profit").alias("gross_profit"),
        _r2("_price").alias("avg_unit_price"),
        _r2("_unit_cost").alias("avg_unit_cost"),
        _r2(F.col("_margin") * 100).alias("avg_profit_margin_pct"),
        _r2(share_of_total("_net")).alias("revenue_contribution_pct"),
        _r2(share_of_total("total_units_sold")).alias("volume_contribution_pct"),
        _r2(safe_ratio("_net", "total_units_sold")).alias("revenue_per_unit"),
        rank_desc("_net").alias("revenue_rank"),
        rank_desc("total_units_sold").alias("volume_rank"),
        _stamp(settings),
    ).orderBy(F.col("net_revenue").desc_nulls_first(), F.col("product_category").asc_nulls_last())


def mart_discount_impact(fact: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    banded = fact.withColumn("discount_bucket", labels.discount_bucket("discount_pct", settings))
    agg = banded.groupBy("discount_bucket").agg(
        F.count_distinct("order_id").alias("total_orders"),
        exact_sum("gross_revenue_local").alias("_gross"),
        exact_sum("discount_amount_local").alias("_disc"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("gross_profit_local").alias("_profit"),
        F.avg("profit_margin_pct").alias("_margin"),
        F.avg(F.col("discount_pct").cast("decimal(20,8)")).alias("_disc_rate"),
        exact_avg("net_revenue_local").alias("_aov"),
        F.sum("quantity").cast("bigint").alias("total_units_sold"),
    )
    return agg.select(
        "discount_bucket", "total_orders",
        _r2("_gross").alias("gross_revenue"),
        _r2("_disc").alias("total_discount_amount"),
        _r2("_net").alias("net_revenue"),
        _r2("_profit").alias("gross_profit"),
        _r2(F.col("_margin") * 100).alias("avg_profit_margin_pct"),
        _r2(F.col("_disc_rate") * 100).alias("avg_discount_pct"),
        _r2("_aov").alias("avg_order_value"),
        "total_units_sold",
        _r2(safe_ratio("_net", "total_orders")).alias("revenue_per_order"),
        _stamp(settings),
    ).orderBy(labels.label_order("discount_bucket", labels.DISCOUNT_BANDS, 99))


def mart_customer_segments(dim: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    agg = dim.groupBy("customer_segment").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.avg("age").alias("_age"),
        F.avg("tenure_months").alias("_tenure"),
        F.avg("total_orders").alias("_orders"),
        F.avg("categories_purchased").alias("_categories"),
        exact_sum("customer_lifetime_value").alias("_clv"),
        exact_avg("customer_lifetime_value").alias("_avg_clv"),
        F.avg("avg_order_value").alias("_aov"),
        exact_sum("total_profit").alias("_profit"),
        F.avg("avg_profit_per_order").alias("_ppo"),
        F.avg("days_since_last_order").alias("_recency"),
        F.mode("preferred_channel", True).alias("most_common_channel"),
        F.mode("preferred_payment", True).alias("most_common_payment"),
    )
    return agg.select(
        "customer_segment", "total_customers",
        _r1("_age").alias("avg_age"),
        _r1("_tenure").alias("avg_tenure_months"),
        _r1("_orders").alias("avg_orders_per_customer"),
        _r1("_categories").alias("avg_categories_purchased"),
        _r2("_clv").alias("total_clv"),
        _r2("_avg_clv").alias("avg_clv_per_customer"),
        _r2("_aov").alias("avg_order_value"),
        _r2("_profit").alias("total_profit"),
        _r2("_ppo").alias("avg_profit_per_order"),
        _r1("_recency").alias("avg_days_since_last_order"),
        _r2(share_of_total("_clv")).alias("clv_contribution_pct"),
        "most_common_channel", "most_common_payment",
        _stamp(settings),
    ).orderBy(F.col("total_clv").desc_nulls_first(), F.col("customer_segment").asc_nulls_last())


def mart_retention_metrics(dim: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    seg = F.col("customer_segment")
    agg = dim.groupBy("churn_risk").agg(
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_if(seg == "Premium").alias("premium_customers"),
        F.count_if(seg == "Regular").alias("regular_customers"),
        F.count_if(seg == "Budget").alias("budget_customers"),
        exact_sum("customer_lifetime_value").alias("_clv"),
        exact_avg("customer_lifetime_value").alias("_avg_clv"),
        F.avg("days_since_last_order").alias("_recency"),
        F.min("days_since_last_order").alias("min_days_since_last_order"),
        F.max("days_since_last_order").alias("max_days_since_last_order"),
        F.avg("total_orders").alias("_orders"),
        F.avg("avg_order_value").alias("_aov"),
    )
    return agg.select(
        "churn_risk", "total_customers",
        _r2(share_of_total("total_customers")).alias("pct_of_customer_base"),
        "premium_customers", "regular_customers", "budget_customers",
        _r2("_clv").alias("total_clv_at_risk"),
        _r2("_avg_clv").alias("avg_clv"),
        _r1("_recency").alias("avg_days_since_last_order"),
        "min_days_since_last_order", "max_days_since_last_order",
        _r1("_orders").alias("avg_lifetime_orders"),
        _r2("_aov").alias("avg_order_value"),
        _stamp(settings),
    ).orderBy(labels.label_order("churn_risk", labels.CHURN_LEVELS[:2], 3))
