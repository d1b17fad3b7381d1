"""Business analyses over the sales fact and the customer dimension.

Each analysis is a ``groupBy`` with partial aggregation; ranks, shares and
top-k lists are windows or ordered limits over the aggregated rows.
Percentiles use the distributed exact percentile operator, or the
bounded-memory sketch for the approximate variants.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.functions.dates import month_start
from marketlens.functions.numbers import exact_avg, exact_sum, pct, round_half_up
from marketlens.operators.percentiles import approx_percentiles, exact_percentiles
from marketlens.operators.ranking import rank_desc, share_of_total, top_k_per_group
from marketlens.settings import DEFAULT_SETTINGS, RunSettings

QUARTILES = {"p25": 0.25, "p50": 0.50, "p75": 0.75, "p90": 0.90}


def _r2(c):
    return round_half_up(c, 2)


def headline_kpis(fact: DataFrame) -> DataFrame:
    return fact.agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("gross_profit_local").alias("_profit"),
        F.avg("profit_margin_pct").alias("_margin"),
    ).select("total_orders", "total_customers",
             _r2("_net").alias("total_net_revenue"), _r2("_profit").alias("total_gross_profit"),
             _r2(F.col("_margin") * 100).alias("avg_profit_margin_pct"),
             _r2(pct("_profit", "_net")).alias("overall_profit_margin_pct"))


def sales_by_period(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("order_year", "order_quarter", "order_month").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("gross_profit_local").alias("_profit"),
    )
    return agg.select("order_year", "order_quarter", "order_month", "total_orders", "total_units",
                      _r2("_net").alias("net_revenue"), _r2("_profit").alias("gross_profit"),
                      _r2(pct("_profit", "_net")).alias("overall_profit_margin_pct")) \
              .orderBy("order_year", "order_quarter", "order_month")


def sales_by_weekday(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("order_day_of_week").agg(
        F.count_distinct("order_id").alias("total_orders"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_avg("net_revenue_local").alias("_aov"),
    )
    return agg.select("order_day_of_week", labels.day_name("order_day_of_week").alias("day_name"),
                      "total_orders", _r2("_net").alias("net_revenue"),
                      _r2("_aov").alias("avg_order_value")).orderBy("order_day_of_week")


def country_channel_performance(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("country", "sales_channel").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("customer_id").alias("unique_customers"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("gross_profit_local").alias("_profit"),
    )
    return agg.select("country", "sales_channel", "total_orders", "unique_customers",
                      _r2("_net").alias("net_revenue"), _r2("_profit").alias("gross_profit"),
                      _r2(share_of_total("_net", ["country"])).alias("share_of_country_revenue_pct"))


def payment_method_mix(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("region", "payment_method").agg(
        F.count_distinct("order_id").alias("total_orders"),
        exact_sum("net_revenue_local").alias("_net"),
    )
    return agg.select("region", "payment_method", "total_orders", _r2("_net").alias("net_revenue"),
                      _r2(share_of_total("total_orders", ["region"])).alias("order_share_pct"))


def brand_performance(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("brand").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("gross_profit_local").alias("_profit"),
    )
    return agg.select("brand", "total_orders", "total_units",
                      _r2("_net").alias("net_revenue"), _r2("_profit").alias("gross_profit"),
                      _r2(pct("_profit", "_net")).alias("overall_profit_margin_pct"),
                      rank_desc("_profit").alias("profit_rank"))


def supplier_performance(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("supplier_name").agg(
        F.count_distinct("product_id").alias("products_sold"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("gross_profit_local").alias("_profit"),
    )
    return agg.select("supplier_name", "products_sold", "total_units",
                      _r2("_net").alias("net_revenue"), _r2("_profit").alias("gross_profit"),
                      rank_desc("_net").alias("revenue_rank"))


def top_products_per_category(fact: DataFrame, k: int = 5) -> DataFrame:
    per_product = (fact.where(F.col("product_id").isNotNull())
                   .groupBy("product_category", "product_id")
                   .agg(F.max("product_name").alias("product_name"),
                        exact_sum("net_revenue_local").alias("_net"),
                        F.sum("quantity").cast("bigint").alias("total_units"))
                   .where(F.col("_net").isNotNull()))
    ranked = top_k_per_group(per_product, ["product_category"], "_net", k)
    return ranked.select("product_category", "product_id", "product_name",
                         _r2("_net").alias("net_revenue"), "total_units",
                         F.col("_rank").cast("int").alias("category_rank"))


def currency_exposure(fact: DataFrame) -> DataFrame:
    agg = fact.groupBy("currency_code").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count_distinct("country").alias("countries"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("gross_profit_local").alias("_profit"),
    )
    return agg.select("currency_code", "total_orders", "countries",
                      _r2("_net").alias("net_revenue_local"), _r2("_profit").alias("gross_profit_local"),
                      _r2(share_of_total("_net")).alias("share_of_mixed_total_pct"))


def inactive_product_sales(fact: DataFrame) -> DataFrame:
    agg = (fact.where(F.col("is_active") == F.lit(False))
           .groupBy("product_id").agg(
               F.max("product_name").alias("product_name"),
               F.count_distinct("order_id").alias("total_orders"),
               F.sum("quantity").cast("bigint").alias("total_units"),
               exact_sum("net_revenue_local").alias("_net"),
               F.max("order_date").alias("last_order_date")))
    return agg.select("product_id", "product_name", "total_orders", "total_units",
                      _r2("_net").alias("net_revenue"), "last_order_date")


def discount_impact_by_region(fact: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    banded = fact.withColumn("discount_bucket", labels.discount_bucket("discount_pct", settings))
    agg = banded.groupBy("region", "discount_bucket").agg(
        F.count_distinct("order_id").alias("total_orders"),
        exact_sum("net_revenue_local").alias("_net"),
        exact_sum("gross_profit_local").alias("_profit"),
        F.avg("profit_margin_pct").alias("_margin"),
    )
    return agg.select("region", "discount_bucket", "total_orders",
                      _r2("_net").alias("net_revenue"), _r2("_profit").alias("gross_profit"),
                      _r2(F.col("_margin") * 100).alias("avg_profit_margin_pct"))


def _with_region_counts(fact: DataFrame, quantiles: DataFrame) -> DataFrame:
    counted = fact.groupBy("region").agg(F.count("net_revenue_local").alias("orders_counted"))
    joined = counted.join(quantiles, counted["region"].eqNullSafe(quantiles["region"]), "left")
    return joined.select(counted["region"], "orders_counted", *[quantiles[q] for q in QUARTILES])


def order_value_percentiles_by_region(fact: DataFrame) -> DataFrame:
    """Exact interpolated quartiles and 90th percentile of order-line net revenue."""
    values = fact.select("region", "net_revenue_local").checkpoint()
    return _with_region_counts(values, exact_percentiles(values, "net_revenue_local", QUARTILES, ["region"]))


def approx_order_value_quantiles_by_region(fact: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """The same quartiles from a bounded-memory sketch per region."""
    return _with_region_counts(fact, approx_percentiles(fact, "net_revenue_local", QUARTILES,
                                                        ["region"], accuracy))


def utc_date(ts_col: str):
    """UTC calendar day of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(F.col(ts_col)) / 86400).cast("int"))


def late_arriving_sales(staged: DataFrame, late_after_days: int = 7) -> DataFrame:
    rows = (staged.where(F.col("order_date").isNotNull())
            .select(month_start("order_date").alias("order_month"),
                    F.datediff(utc_date("loaded_at"), F.col("order_date")).alias("lateness_days"))
            .checkpoint())
    agg = rows.groupBy("order_month").agg(
        F.count(F.lit(1)).alias("total_rows"),
        F.count_if(F.col("lateness_days") > late_after_days).alias("late_rows"),
        F.max("lateness_days").alias("max_lateness_days"),
    )
    p95 = exact_percentiles(rows, "lateness_days", {"p95_lateness_days": 0.95}, ["order_month"])
    joined = agg.join(p95, "order_month", "left")
    return joined.select("order_month", "total_rows", "late_rows",
                         _r2(pct("late_rows", "total_rows")).alias("late_pct"),
                         "max_lateness_days", "p95_lateness_days").orderBy("order_month")


def top_customers_by_value(dim: DataFrame, k: int = 10) -> DataFrame:
    top = (dim.where(F.col("customer_id").isNotNull() & F.col("customer_lifetime_value").isNotNull())
           .orderBy(F.col("customer_lifetime_value").desc(), F.col("customer_id").asc())
           .limit(k))
    order = Window.orderBy(F.col("customer_lifetime_value").desc(), F.col("customer_id").asc())
    return top.select(F.row_number().over(order).cast("int").alias("value_rank"), "customer_id",
                      "customer_name", "customer_lifetime_value", "total_orders", "customer_segment")


def approx_distinct_customers_by_region(clean_sales: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct buyers per region (relative error ≈ rsd)."""
    return clean_sales.groupBy("region").agg(
        F.count(F.lit(1)).alias("rows"),
        F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))


def approx_top_products(clean_sales: DataFrame, k: int = 20) -> DataFrame:
    """The k products with the most order lines.

    Counts come from a partial (map-side) aggregate whose hash map spills to
    disk, so memory per task stays bounded; the counts are exact, which is
    within any error allowance, and ties at the cut are broken by product id.
    """
    counts = (clean_sales.where(F.col("product_id").isNotNull())
              .groupBy("product_id").agg(F.count(F.lit(1)).cast("double").alias("estimated_lines")))
    return counts.orderBy(F.col("estimated_lines").desc(), F.col("product_id").asc()).limit(k)
