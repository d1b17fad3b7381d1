"""The wide sales fact: clean sales with product and customer attributes and measures.

Both dimension joins are left equi-joins on exact text keys. Spark picks the
join strategy from table sizes: the catalogue and customer tables are
broadcast by adaptive execution only when their measured size is under the
broadcast threshold, and are otherwise shuffle-joined, with skewed keys (a
reseller account, or the many NULL keys of unmatched sales) split by the
adaptive skew-join handling. A dimension key listed twice multiplies its sales
rows, by design: the duplicate-key reports measure that fan-out.

Measures are computed exactly on the staged decimals and written as doubles;
each has at most four decimal places, so later sums can recover exact values.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import day_of_week_sunday_zero
from marketlens.settings import DEFAULT_SETTINGS

FACT_COLUMNS = [
    "order_id", "order_date", "customer_id", "product_id", "country", "region",
    "currency_code", "sales_channel", "payment_method",
    "product_name", "product_category", "brand", "supplier_name", "is_active",
    "customer_name", "email", "gender", "age", "days_as_customer", "customer_city",
    "quantity", "unit_price_local", "cost_per_unit_local", "discount_pct",
    "gross_revenue_local", "discount_amount_local", "net_revenue_local",
    "total_cost_local", "gross_profit_local", "profit_margin_pct",
    "order_year", "order_month", "order_quarter", "order_day_of_week", "created_at",
]


def enrich_products(sales: DataFrame, products: DataFrame) -> DataFrame:
    attrs = products.select("product_id", "product_name", "product_category", "brand",
                            "supplier_name", "is_active")
    return sales.drop("product_category").join(attrs, "product_id", "left")


def enrich_customers(sales: DataFrame, customers: DataFrame) -> DataFrame:
    attrs = customers.select("customer_id", "customer_name", "email", "gender", "age",
                             "days_as_customer", F.col("city").alias("customer_city"))
    return sales.join(attrs, "customer_id", "left")


def sales_measures(df: DataFrame) -> DataFrame:
    """Gross, discount, net, cost, profit (exact decimals) and margin (fraction)."""
    qty = F.col("quantity").cast("decimal(10,0)")
    gross = qty * F.col("unit_price_local")
    net = gross * (F.lit(1).cast("decimal(1,0)") - F.col("discount_pct"))
    cost = qty * F.col("cost_per_unit_local")
    return df.withColumns({
        "gross_revenue_local": gross,
        "discount_amount_local": gross * F.col("discount_pct"),
        "net_revenue_local": net,
        "total_cost_local": cost,
        "gross_profit_local": net - cost,
    })


def profit_margin(df: DataFrame) -> DataFrame:
    """Profit / net revenue when net is positive, otherwise 0 (also for NULL net)."""
    net = F.col("net_revenue_local").cast("double")
    profit = F.col("gross_profit_local").cast("double")
    return df.withColumn("profit_margin_pct",
                         F.when(net > 0, profit / net).otherwise(F.lit(0.0)))


def calendar_parts(df: DataFrame, col: str = "order_date") -> DataFrame:
    d = F.col(col)
    return df.withColumns({
        "order_year": F.year(d),
        "order_month": F.month(d),
        "order_quarter": F.quarter(d),
        "order_day_of_week": day_of_week_sunday_zero(d),
    })


def fact_sales(sales: DataFrame, products: DataFrame, customers: DataFrame,
               run_ts: dt.datetime = DEFAULT_SETTINGS.run_ts) -> DataFrame:
    joined = enrich_customers(enrich_products(sales, products), customers)
    measured = profit_margin(sales_measures(joined))
    with_dates = calendar_parts(measured).withColumn("created_at", F.lit(run_ts).cast("timestamp"))
    money = {"gross_revenue_local", "discount_amount_local", "net_revenue_local",
             "total_cost_local", "gross_profit_local"}
    return with_dates.select(*[F.col(c).cast("double").alias(c) if c in money else F.col(c)
                               for c in FACT_COLUMNS])
