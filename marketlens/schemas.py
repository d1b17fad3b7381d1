"""Declared schemas of the three raw landing tables and their staged forms."""

from __future__ import annotations

from pyspark.sql import types as T

RAW_SALES_ORDERS = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("order_date", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("region", T.StringType()),
    T.StructField("currency_code", T.StringType()),
    T.StructField("sales_channel", T.StringType()),
    T.StructField("payment_method", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price_local", T.DoubleType()),
    T.StructField("cost_per_unit_local", T.DoubleType()),
    T.StructField("discount_pct", T.DoubleType()),
    T.StructField("loaded_at", T.TimestampType()),
    T.StructField("source_file", T.StringType()),
])

RAW_CUSTOMERS = T.StructType([
    T.StructField(name, T.StringType())
    for name in ("customer_id", "customer_name", "email", "gender",
                 "date_of_birth", "signup_date", "country", "city")
])

RAW_PRODUCTS = T.StructType([
    T.StructField("product_id", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_category", T.StringType()),
    T.StructField("brand", T.StringType()),
    T.StructField("supplier_name", T.StringType()),
    T.StructField("base_cost_usd", T.DoubleType()),
    T.StructField("launch_date", T.DateType()),
    T.StructField("is_active", T.StringType()),
])

# Money is staged as an exact decimal so sums do not depend on partition order.
MONEY = T.DecimalType(14, 2)
FRACTION = T.DecimalType(5, 2)

# Column order of the staged sales table; de-duplication breaks ties in this order.
STAGED_SALES_COLUMNS = [f.name for f in RAW_SALES_ORDERS.fields] + ["staged_at"]
