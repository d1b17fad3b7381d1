"""Staging: type the raw tables without dropping a single row.

Each job is one projection over the raw table, so staging is a narrow map
stage with no shuffle; its output row count always equals its input's.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.dates import parse_mixed_date
from marketlens.functions.numbers import to_fraction, to_money
from marketlens.functions.text import text_to_boolean
from marketlens.settings import DEFAULT_SETTINGS


def _stamp(run_ts: dt.datetime):
    return F.lit(run_ts).cast("timestamp")


def stage_sales(raw: DataFrame, run_ts: dt.datetime = DEFAULT_SETTINGS.run_ts, also: Sequence[str] = ()) -> DataFrame:
    """Parse mixed-format order dates; round prices, costs and discounts to 2 places.

    ``also`` names raw columns, as SQL expressions, to carry along.
    """
    return raw.select(
        "order_id",
        parse_mixed_date("order_date").alias("order_date"),
        "customer_id", "product_id", "product_category", "country", "region",
        "currency_code", "sales_channel", "payment_method",
        F.col("quantity").cast("int").alias("quantity"),
        to_money("unit_price_local").alias("unit_price_local"),
        to_money("cost_per_unit_local").alias("cost_per_unit_local"),
        to_fraction("discount_pct").alias("discount_pct"),
        F.col("loaded_at").cast("timestamp").alias("loaded_at"),
        "source_file",
        _stamp(run_ts).alias("staged_at"),
        *map(F.expr, also),
    )


def stage_customers(landed: DataFrame, run_ts: dt.datetime = DEFAULT_SETTINGS.run_ts) -> DataFrame:
    """Lower-case e-mail (not trimmed) and parse birth and signup dates."""
    return landed.select(
        "customer_id", "customer_name",
        F.lower("email").alias("email"),
        "gender",
        parse_mixed_date("date_of_birth").alias("date_of_birth"),
        parse_mixed_date("signup_date").alias("signup_date"),
        "country", "city",
        _stamp(run_ts).alias("staged_at"),
    )


def stage_products(landed: DataFrame, run_ts: dt.datetime = DEFAULT_SETTINGS.run_ts) -> DataFrame:
    """Round cost to cents and read the active flag as a nullable boolean."""
    return landed.select(
        "product_id", "product_name", "product_category", "brand", "supplier_name",
        to_money("base_cost_usd").alias("base_cost_usd"),
        F.col("launch_date").cast("date").alias("launch_date"),
        text_to_boolean("is_active").alias("is_active"),
        _stamp(run_ts).alias("staged_at"),
    )
