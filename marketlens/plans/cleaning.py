"""Clean layer: one row per order, required fields, derived ages, and quarantines.

Sales are de-duplicated first and filtered second: the first-landed copy of an
order is chosen before its quantity is checked, so an order whose surviving
copy has a bad quantity is dropped even if another copy was valid. Customers
and products are only filtered on required fields; they are not de-duplicated.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import age_in_years, elapsed_days
from marketlens.functions.text import trim_spaces
from marketlens.operators.dedupe import ascending_nulls_last, first_per_key, mark_first_copies
from marketlens.schemas import FRACTION, STAGED_SALES_COLUMNS
from marketlens.settings import DEFAULT_SETTINGS
from marketlens.sources.landing import is_header_row

# Tie-break order for copies of one order: earliest landing, then every other column.
FIRST_LANDED_COLUMNS = ["loaded_at"] + [c for c in STAGED_SALES_COLUMNS if c not in ("order_id", "loaded_at")]


def _stamp(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp")


def first_landed_orders(staged: DataFrame) -> DataFrame:
    """The first-landed copy of each order_id (all NULL ids are one order)."""
    return first_per_key(staged.select(*STAGED_SALES_COLUMNS), ["order_id"],
                         ascending_nulls_last(FIRST_LANDED_COLUMNS))


def finish_clean_sales(survivors: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Drop non-positive quantities and treat a missing discount as none."""
    return (survivors.where(F.col("quantity") > 0)
            .withColumn("discount_pct", F.coalesce(F.col("discount_pct"), F.lit(0).cast(FRACTION)))
            .withColumn("cleaned_at", _stamp(run_ts)))


def clean_sales(staged: DataFrame, run_ts: dt.datetime = DEFAULT_SETTINGS.run_ts) -> DataFrame:
    return finish_clean_sales(first_landed_orders(staged), run_ts)


def decide_orders(staged: DataFrame, decided_ids: DataFrame | None = None) -> DataFrame:
    """Every staged row with its reject_reason, NULL for the rows that clean_sales keeps.

    All copies of orders in ``decided_ids`` count as duplicates.
    """
    marked = mark_first_copies(staged.select(*STAGED_SALES_COLUMNS), "order_id",
                               ascending_nulls_last(FIRST_LANDED_COLUMNS), decided_ids)
    reason = (F.when(~F.col("is_first"), F.lit("duplicate_order_id"))
              .when(F.coalesce(F.col("quantity"), F.lit(0)) <= 0, F.lit("non_positive_quantity")))
    return marked.select(*STAGED_SALES_COLUMNS, reason.alias("reject_reason"))


def quarantine_rejected_sales(staged: DataFrame) -> DataFrame:
    """Every staged row that clean_sales drops, with the reason."""
    return decide_orders(staged).where(F.col("reject_reason").isNotNull())


def clean_customers(staged: DataFrame, as_of: dt.date = DEFAULT_SETTINGS.as_of,
                    run_ts: dt.datetime = DEFAULT_SETTINGS.run_ts) -> DataFrame:
    """Require id, name and e-mail; trim the e-mail; add age and tenure in days."""
    return (staged.dropna(subset=["customer_id", "customer_name", "email"])
            .select("customer_id", "customer_name",
                    trim_spaces("email").alias("email"),
                    "gender", "date_of_birth", "signup_date", "country", "city",
                    age_in_years("date_of_birth", as_of).alias("age"),
                    elapsed_days("signup_date", as_of).alias("days_as_customer"),
                    "staged_at", _stamp(run_ts).alias("cleaned_at")))


def clean_products(staged: DataFrame, as_of: dt.date = DEFAULT_SETTINGS.as_of,
                   run_ts: dt.datetime = DEFAULT_SETTINGS.run_ts) -> DataFrame:
    """Require id and name; trim the name; add days since launch. Inactive products stay."""
    return (staged.dropna(subset=["product_id", "product_name"])
            .select("product_id", trim_spaces("product_name").alias("product_name"),
                    "product_category", "brand", "supplier_name", "base_cost_usd",
                    "launch_date", "is_active",
                    elapsed_days("launch_date", as_of).alias("days_since_launch"),
                    "staged_at", _stamp(run_ts).alias("cleaned_at")))


def quarantine_rejected_dimensions(customers: DataFrame, products: DataFrame) -> DataFrame:
    """Customer and product records that landing or cleaning drops, with the reason."""
    c_reason = (F.when(is_header_row(customers), F.lit("header_row"))
                .when(F.col("customer_id").isNull(), F.lit("missing_customer_id"))
                .when(F.col("customer_name").isNull(), F.lit("missing_name"))
                .when(F.col("email").isNull(), F.lit("missing_email")))
    p_text = [f.name for f in products.schema.fields if f.dataType.simpleString() == "string"]
    p_reason = (F.when(is_header_row(products, p_text), F.lit("header_row"))
                .when(F.col("product_id").isNull(), F.lit("missing_product_id"))
                .when(F.col("product_name").isNull(), F.lit("missing_name")))
    c = customers.select(F.lit("CUSTOMERS").alias("table_name"),
                         F.col("customer_id").alias("record_id"),
                         F.col("customer_name").alias("record_name"),
                         c_reason.alias("reject_reason"))
    p = products.select(F.lit("PRODUCTS").alias("table_name"),
                        F.col("product_id").alias("record_id"),
                        F.col("product_name").alias("record_name"),
                        p_reason.alias("reject_reason"))
    return c.unionByName(p).where(F.col("reject_reason").isNotNull())
