"""Customer cohorts over time: retention by first-order month, new against
returning revenue, and movement between value segments.

Order lines are first reduced to one row per (customer, month) with a partial
aggregate. A customer has at most one row per month, so the per-customer
window that finds the first month is small even for the largest reseller.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions.dates import month_start
from marketlens.functions.numbers import exact_sum, pct, round_half_up
from marketlens.plans import customers
from marketlens.settings import DEFAULT_SETTINGS, RunSettings


def customer_months(fact: DataFrame) -> DataFrame:
    """One row per (customer, order month) with that month's net revenue and first month."""
    cm = (fact.where(F.col("customer_id").isNotNull() & F.col("order_date").isNotNull())
          .groupBy("customer_id", month_start("order_date").alias("order_month"))
          .agg(exact_sum("net_revenue_local").alias("month_revenue")))
    return cm.withColumn("first_month", F.min("order_month").over(Window.partitionBy("customer_id")))


def cohort_retention(fact: DataFrame) -> DataFrame:
    cm = customer_months(fact).select(
        F.col("first_month").alias("cohort_month"),
        F.months_between("order_month", "first_month").cast("int").alias("months_since_first"))
    active = cm.groupBy("cohort_month", "months_since_first").agg(
        F.count(F.lit(1)).alias("active_customers"))
    size = Window.partitionBy("cohort_month")
    return active.select(
        "cohort_month", "months_since_first",
        F.max(F.when(F.col("months_since_first") == 0, F.col("active_customers"))).over(size)
        .alias("cohort_size"),
        "active_customers",
    ).select("cohort_month", "months_since_first", "cohort_size", "active_customers",
             round_half_up(pct("active_customers", "cohort_size"), 2).alias("retention_pct")) \
     .orderBy("cohort_month", "months_since_first")


def new_vs_returning_revenue(fact: DataFrame) -> DataFrame:
    cm = customer_months(fact)
    is_new = F.col("order_month") == F.col("first_month")
    is_returning = F.col("order_month") > F.col("first_month")
    agg = cm.groupBy("order_month").agg(
        F.count_if(is_new).alias("new_customers"),
        F.count_if(is_returning).alias("returning_customers"),
        F.coalesce(F.sum(F.when(is_new, F.col("month_revenue"))), F.lit(0)).alias("_new_rev"),
        F.coalesce(F.sum(F.when(is_returning, F.col("month_revenue"))), F.lit(0)).alias("_ret_rev"),
    )
    return agg.select("order_month", "new_customers", "returning_customers",
                      round_half_up("_new_rev", 2).alias("new_customer_revenue"),
                      round_half_up("_ret_rev", 2).alias("returning_customer_revenue")) \
              .orderBy("order_month")


def segment_migration(fact: DataFrame, as_before: dt.date = dt.date(2024, 7, 1),
                      settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Customers per (segment half a year earlier, segment now); 'New' when absent before."""
    before_settings = settings.with_as_of(as_before)
    earlier = customers.dim_customer_segments(
        fact.where(F.col("order_date") < F.lit(as_before)), before_settings)
    later = customers.dim_customer_segments(fact, settings)
    e = earlier.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("customer_segment").alias("segment_before"))
    l = later.where(F.col("customer_id").isNotNull()).select(
        "customer_id", F.col("customer_segment").alias("segment_after"))
    moved = l.join(e, "customer_id", "left").fillna("New", ["segment_before"])
    return moved.groupBy("segment_before", "segment_after").agg(
        F.count(F.lit(1)).alias("customers")).orderBy("segment_before", "segment_after")
