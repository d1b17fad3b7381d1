"""Refresh of the warehouse, layer by layer, and the checks that read it.

Each table is written whole and read back before the next layer is built from
it, so every layer depends only on the stored layer before it, and the lineage
Spark keeps never spans more than one layer. Tables that no change reaches stay as they are.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.plans import cleaning, customers, delivery_gate, marts, staging
from marketlens.plans import fact as fact_plan
from marketlens.plans.pipeline import Pipeline
from marketlens.plans.quality import empty_count_row
from marketlens.sources.warehouse import Warehouse

RAW_TABLES = [("raw", "SALES_ORDERS"), ("raw", "CUSTOMERS"), ("raw", "PRODUCTS")]
DERIVED_TABLES = [
    ("staging", "SALES_ORDERS"), ("staging", "CUSTOMERS"), ("staging", "PRODUCTS"),
    ("clean", "SALES_ORDERS"), ("clean", "CUSTOMERS"), ("clean", "PRODUCTS"),
    ("analytics", "FACT_SALES"), ("analytics", "DIM_CUSTOMER_SEGMENTS"),
    ("mart", "MART_REGIONAL_PERFORMANCE"), ("mart", "MART_PRODUCT_PERFORMANCE"),
    ("mart", "MART_DISCOUNT_IMPACT"), ("mart", "MART_CUSTOMER_SEGMENTS"),
    ("mart", "MART_RETENTION_METRICS"),
]
MARTS = {
    "mart_regional_performance": marts.mart_regional_performance,
    "mart_product_performance": marts.mart_product_performance,
    "mart_discount_impact": marts.mart_discount_impact,
    "mart_customer_segments": marts.mart_customer_segments,
    "mart_retention_metrics": marts.mart_retention_metrics,
}


#: Marts built from the customer dimension; the others come from the fact.
CUSTOMER_MARTS = ("mart_customer_segments", "mart_retention_metrics")


def _store_together(wh: Warehouse, tables: list[tuple[str, str, Callable[[], DataFrame]]]) -> list[DataFrame]:
    """Store independent tables as concurrent Spark jobs, so small jobs share the cluster."""
    with ThreadPoolExecutor(max_workers=len(tables)) as pool:
        return list(pool.map(lambda table: wh.store(*table), tables))


def refresh_warehouse(p: Pipeline) -> DataFrame:
    """Bring the raw layer and the 13 derived tables up to date, then publish them together.

    A table whose files, settings and inputs are those of its stored version is not touched. Returns for
    each derived table whether another version was current before (``rebuilt``), and its rows.
    """
    wh, s = p.warehouse, p.settings
    before = wh.published()
    raw_sales, raw_customers, raw_products = _store_together(wh, [
        ("raw", "SALES_ORDERS", lambda: p.sources.sales_orders),
        ("raw", "CUSTOMERS", lambda: p.raw_customers),
        ("raw", "PRODUCTS", lambda: p.raw_products),
    ])
    st_sales, st_customers, st_products = _store_together(wh, [
        ("staging", "SALES_ORDERS", lambda: staging.stage_sales(raw_sales, s.run_ts)),
        ("staging", "CUSTOMERS", lambda: staging.stage_customers(raw_customers, s.run_ts)),
        ("staging", "PRODUCTS", lambda: staging.stage_products(raw_products, s.run_ts)),
    ])
    cl_sales, cl_customers, cl_products = _store_together(wh, [
        ("clean", "SALES_ORDERS", lambda: cleaning.clean_sales(
            delivery_gate.published_sales(st_sales, p.delivery_checks) if s.hold_back_deliveries else st_sales, s.run_ts)),
        ("clean", "CUSTOMERS", lambda: cleaning.clean_customers(st_customers, s.as_of, s.run_ts)),
        ("clean", "PRODUCTS", lambda: cleaning.clean_products(st_products, s.as_of, s.run_ts)),
    ])
    fact = wh.store("analytics", "FACT_SALES",
                    lambda: fact_plan.fact_sales(cl_sales, cl_products, cl_customers, s.run_ts))
    dim = wh.store("analytics", "DIM_CUSTOMER_SEGMENTS", lambda: customers.dim_customer_segments(fact, s))
    _store_together(wh, [
        ("mart", name.upper(), partial(build, dim if name in CUSTOMER_MARTS else fact, s))
        for name, build in MARTS.items()])
    wh.publish(RAW_TABLES + DERIVED_TABLES)
    changed = [f"{layer}.{name}" for layer, name in DERIVED_TABLES
               if before.get(f"{layer}.{name}") != wh.version(layer, name)]
    return table_counts(wh, DERIVED_TABLES).select(
        "layer", "table_name", F.concat_ws(".", "layer", "table_name").isin(changed).alias("rebuilt"), "row_count")


def table_counts(wh: Warehouse, tables) -> DataFrame:
    """Presence and row count of each table, as one small distributed union."""
    frames = []
    for layer, name in tables:
        if wh.is_complete(layer, name):
            frames.append(wh.read(layer, name).agg(F.count(F.lit(1)).alias("row_count"))
                          .select(F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
                                  F.lit(True).alias("present"), "row_count"))
        else:
            frames.append(empty_count_row(wh.spark, layer, name))
    return reduce(DataFrame.unionByName, frames)


def layer_row_counts(wh: Warehouse) -> DataFrame:
    return table_counts(wh, RAW_TABLES + DERIVED_TABLES)


def export_mart_csv(wh: Warehouse) -> DataFrame:
    """Write each mart as a headed CSV folder and count the rows read back.

    Every export gets a folder of its own, ``<root>/export/<mart>/<time>-<writer>``; the last in order is the newest.
    """
    frames = []
    for name in MARTS:
        target = wh.export_path(name)
        wh.read("mart", name.upper()).write.csv(target, header=True)
        back = wh.spark.read.csv(target, header=True)
        frames.append(back.agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("mart_name"), "row_count"))
    return reduce(DataFrame.unionByName, frames)
