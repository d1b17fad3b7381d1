"""Sales whose customer or product is in no record, with the record probably meant."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import trim_spaces


def _spelling(key: str) -> Column:
    return F.lower(trim_spaces(key))


def _orphans(sales: DataFrame, records: DataFrame, key: str, key_type: str) -> DataFrame:
    used = (sales.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("sales_key"))
            .agg(F.count("*").alias("sales_rows"), F.min("order_date").alias("first_order_date"),
                 F.max("order_date").alias("last_order_date")))
    known = records.select(F.col(key).alias("known_key")).distinct()
    alike = known.groupBy(_spelling("known_key").alias("spelling")).agg(F.min("known_key").alias("suggested_key"))
    lost = used.join(known, used["sales_key"] == known["known_key"], "left_anti")
    return lost.withColumn("spelling", _spelling("sales_key")).join(alike, "spelling", "left").select(
        F.lit(key_type).alias("key_type"), "sales_key", "sales_rows", "first_order_date", "last_order_date",
        "suggested_key")


def orphan_sales_keys(sales: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Each id in clean sales that equals no record's id, and the smallest id that differs only in case or outer spaces.

    Sales are counted per id before anything is joined, so an id with very many sales is one row.
    """
    return _orphans(sales, customers, "customer_id", "customer").unionByName(
        _orphans(sales, products, "product_id", "product"))
