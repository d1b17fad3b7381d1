"""Runnable jobs: each takes a Spark session and the folder of delivered tables.

Every job reads ``sales_orders``, ``customers`` and ``products`` from the
folder (``<folder>/<name>.parquet``), builds what it needs as DataFrames and
returns its result. Jobs that maintain a table write it into the warehouse
kept under the session's checkpoint folder (``spark.checkpoint.dir``) and
return the table as written.

``settings`` names the day that recency, age and tenure are measured to, and the
time stamped on written rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    analysis, attribution, cleaning, cohorts, conversion, currency, customers, delivery_gate, history, order_dates,
    quality, refresh, reports)
from marketlens.plans.pipeline import Pipeline
from marketlens.schemas import RAW_CUSTOMERS, RAW_PRODUCTS, RAW_SALES_ORDERS
from marketlens.settings import DEFAULT_SETTINGS, RunSettings
from marketlens.sources import deliveries, inference, storage
from marketlens.sources.landing import land_customers, land_products, table_path
from marketlens.sources.warehouse import Warehouse


def _p(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> Pipeline:
    return Pipeline.from_folder(spark, folder, settings, _wh(spark, folder, settings))


def _wh(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> Warehouse:
    return Warehouse.for_source(spark, folder, settings)


# Landing and staging -------------------------------------------------------

def load_raw_sales_orders(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Land every sales file that has the declared schema; the raw table of sales files names the refused ones."""
    p = _p(spark, folder, settings)
    return p.warehouse.store("raw", "SALES_ORDERS", lambda: p.sources.sales_orders)


def load_raw_customers(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("raw", "CUSTOMERS", lambda: p.raw_customers)


def load_raw_products(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("raw", "PRODUCTS", lambda: p.raw_products)


def load_csv_deliveries(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Land the CSV files below ``<folder>/sales_orders``, ``customers`` and ``products``; return the sales.

    Files with wrong columns are left out and listed, with the reason, in the raw table of refused files.
    """
    wh = _wh(spark, folder, settings)
    refused = []
    for name, schema, land in [("customers", RAW_CUSTOMERS, land_customers), ("products", RAW_PRODUCTS, land_products),
                               ("sales_orders", RAW_SALES_ORDERS, lambda sales: sales)]:
        files = deliveries.sort_files(spark, f"{folder.rstrip('/')}/{name}", schema)
        landed = wh.replace(land(deliveries.read_files(spark, files, schema)), "raw", name.upper())
        refused += [(name.upper(), file, reason) for file, reason in files.refused]
    wh.replace(spark.createDataFrame(refused, "table_name string, file string, reason string"), "raw", "REFUSED_FILES")
    return landed


def load_undeclared_csv(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Land the CSV files of every folder in ``folder`` as one raw table each, and report the types found.

    The tables are named after their folders, with ``INFERRED_`` before.
    """
    wh, report = _wh(spark, folder, settings), []
    for name in sorted(storage.list_names(spark, folder)):
        table = inference.read_text(spark, f"{folder.rstrip('/')}/{name}")
        types = inference.infer_types(table)
        if types:
            wh.replace(inference.typed(table, types), "raw", f"INFERRED_{name.upper()}")
        report += [(name, column, kind, values) for column, (kind, values) in types.items()]
    return spark.createDataFrame(
        report, "table_name string, column_name string, inferred_type string, filled_values bigint")


def detect_header_rows(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return quality.detect_header_rows(p.sources.sales_orders, p.sources.customers, p.sources.products)


def date_format_profile(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return quality.date_format_profile([
        ("sales_orders", p.sources.sales_orders, "order_date"),
        ("customers", p.sources.customers, "date_of_birth"),
        ("customers", p.sources.customers, "signup_date"),
    ])


def stage_sales(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("staging", "SALES_ORDERS", lambda: p.staged_sales)


def stage_customers(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("staging", "CUSTOMERS", lambda: p.staged_customers)


def stage_products(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("staging", "PRODUCTS", lambda: p.staged_products)


def preview_table(spark: SparkSession, folder: str, n: int = 10,
                  settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """A handful of staged sales rows, in no particular order."""
    return _p(spark, folder, settings).staged_sales.limit(n)


def delivery_quality_gate(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Check every day's sales against earlier days; sort rows into published and held-back tables.

    Set ``hold_back_deliveries`` in the settings to keep held-back days out of clean sales and all that follows.
    """
    p = _p(spark, folder, settings)
    p.warehouse.store("staging", "PUBLISHED_SALES_ORDERS", lambda: delivery_gate.published_sales(
        p.staged_sales, p.delivery_checks))
    p.warehouse.store("staging", "HELD_BACK_SALES_ORDERS", lambda: delivery_gate.held_back_sales(
        p.staged_sales, p.delivery_checks))
    return p.delivery_checks


# Cleaning ------------------------------------------------------------------

def audit_staged_sales(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return quality.audit_staged_sales(_p(spark, folder, settings).staged_sales)


def clean_sales(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _p(spark, folder, settings).clean_sales


def clean_customers(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("clean", "CUSTOMERS", lambda: p.clean_customers)


def clean_products(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("clean", "PRODUCTS", lambda: p.clean_products)


def quarantine_rejected_sales(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("clean", "REJECTED_SALES_ORDERS", lambda: cleaning.quarantine_rejected_sales(p.staged_sales))


def quarantine_rejected_dimensions(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("clean", "REJECTED_DIMENSIONS", lambda: cleaning.quarantine_rejected_dimensions(
        p.sources.customers, p.sources.products))


def verify_clean_sales(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return quality.verify_clean_sales(_p(spark, folder, settings).clean_sales)


# Analytics -----------------------------------------------------------------

def fact_sales(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _p(spark, folder, settings).fact


def verify_fact_sales(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return quality.verify_fact_sales(_p(spark, folder, settings).fact)


def customer_metrics(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _p(spark, folder, settings).metrics


def rfm_percentile_thresholds(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _p(spark, folder, settings).thresholds


def approx_rfm_thresholds(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return customers.approx_rfm_thresholds(_p(spark, folder, settings).metrics, settings)


def dim_customer_segments(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("analytics", "DIM_CUSTOMER_SEGMENTS", lambda: p.dim)


def verify_customer_segments(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return quality.verify_customer_segments(_p(spark, folder, settings).dim)


def duplicate_key_report(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return quality.duplicate_key_report({
        "CLEAN_CUSTOMERS": (p.clean_customers, "customer_id"),
        "CLEAN_PRODUCTS": (p.clean_products, "product_id"),
        "DIM_CUSTOMER_SEGMENTS": (p.dim, "customer_id"),
    })


def dimension_key_fanout(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return quality.dimension_key_fanout(p.clean_sales, p.clean_customers, p.clean_products)


# Marts ---------------------------------------------------------------------

def _mart(spark: SparkSession, folder: str, name: str, settings: RunSettings) -> DataFrame:
    p = _p(spark, folder, settings)
    return p.warehouse.store("mart", name.upper(), lambda: refresh.MARTS[name](
        p.dim if name in refresh.CUSTOMER_MARTS else p.fact, p.settings))


def mart_regional_performance(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _mart(spark, folder, "mart_regional_performance", settings)


def mart_product_performance(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _mart(spark, folder, "mart_product_performance", settings)


def mart_discount_impact(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _mart(spark, folder, "mart_discount_impact", settings)


def mart_customer_segments(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _mart(spark, folder, "mart_customer_segments", settings)


def mart_retention_metrics(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return _mart(spark, folder, "mart_retention_metrics", settings)


# Reports -------------------------------------------------------------------

def report_regions(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.report_regions(mart_regional_performance(spark, folder, settings))


def report_categories(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.report_categories(mart_product_performance(spark, folder, settings))


def report_discounts(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.report_discounts(mart_discount_impact(spark, folder, settings))


def report_segments(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.report_segments(mart_customer_segments(spark, folder, settings))


def report_churn(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.report_churn(mart_retention_metrics(spark, folder, settings))


def category_drivers(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.category_drivers(mart_product_performance(spark, folder, settings))


def segment_size_vs_value(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.segment_size_vs_value(mart_customer_segments(spark, folder, settings))


def churn_by_segment(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.churn_by_segment(mart_retention_metrics(spark, folder, settings))


def kpi_labels(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return reports.kpi_labels(report_regions(spark, folder, settings))


# Analyses ------------------------------------------------------------------

def headline_kpis(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.headline_kpis(_p(spark, folder, settings).fact)


def sales_by_period(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.sales_by_period(_p(spark, folder, settings).fact)


def sales_by_weekday(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.sales_by_weekday(_p(spark, folder, settings).fact)


def country_channel_performance(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.country_channel_performance(_p(spark, folder, settings).fact)


def payment_method_mix(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.payment_method_mix(_p(spark, folder, settings).fact)


def brand_performance(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.brand_performance(_p(spark, folder, settings).fact)


def supplier_performance(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.supplier_performance(_p(spark, folder, settings).fact)


def top_products_per_category(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.top_products_per_category(_p(spark, folder, settings).fact)


def currency_exposure(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.currency_exposure(_p(spark, folder, settings).fact)


def inactive_product_sales(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.inactive_product_sales(_p(spark, folder, settings).fact)


def discount_impact_by_region(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.discount_impact_by_region(_p(spark, folder, settings).fact, settings)


def order_value_percentiles_by_region(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.order_value_percentiles_by_region(_p(spark, folder, settings).fact)


def approx_order_value_quantiles_by_region(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.approx_order_value_quantiles_by_region(_p(spark, folder, settings).fact)


def approx_distinct_customers_by_region(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.approx_distinct_customers_by_region(_p(spark, folder, settings).clean_sales)


def late_arriving_sales(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.late_arriving_sales(_p(spark, folder, settings).staged_sales)


def top_customers_by_value(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.top_customers_by_value(_p(spark, folder, settings).dim)


def cohort_retention(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return cohorts.cohort_retention(_p(spark, folder, settings).fact)


def new_vs_returning_revenue(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return cohorts.new_vs_returning_revenue(_p(spark, folder, settings).fact)


def customer_reorder_rhythm(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return history.customer_reorder_rhythm(_p(spark, folder, settings).clean_sales, settings.as_of)


def customer_segment_history(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return history.customer_segment_history(_p(spark, folder, settings).fact, settings)


def rolling_active_customers(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return history.rolling_active_customers(_p(spark, folder, settings).clean_sales, as_of=settings.as_of)


def revenue_as_known(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return history.revenue_as_known(_p(spark, folder, settings).staged_sales)


def repair_order_dates(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Write clean sales with repaired dates, and a table that counts the repairs; return the dates."""
    p = _p(spark, folder, settings)
    repaired = p.warehouse.store("clean", "REPAIRED_SALES_ORDERS", lambda: order_dates.repair_order_dates(
        p.raw_sales, settings.run_ts))
    p.warehouse.store("clean", "REPAIR_REPORT", lambda: order_dates.repair_report(repaired))
    return repaired.select("order_id", "order_date", "landed_date", "repaired_date")


def product_view_conversion(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    views = spark.read.parquet(table_path(folder, "product_views"))
    return conversion.product_view_conversion(views, _p(spark, folder, settings).clean_sales)


def discount_effect_like_for_like(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return conversion.discount_effect_like_for_like(
        _p(spark, folder, settings).clean_sales, _rates(spark, folder), settings)


def orphan_sales_keys(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    return attribution.orphan_sales_keys(p.clean_sales, p.clean_customers, p.clean_products)


def _rates(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, "exchange_rates"))


def sales_in_usd(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Clean sales in US dollars; sales without a rate are counted per currency in a table beside it."""
    p = _p(spark, folder, settings)
    converted = p.warehouse.store("analytics", "SALES_IN_USD", lambda: currency.sales_in_usd(
        p.clean_sales, _rates(spark, folder)))
    p.warehouse.store("analytics", "SALES_WITHOUT_RATE", lambda: currency.sales_without_rate(converted))
    return converted


def constant_currency_growth(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return currency.constant_currency_growth(_p(spark, folder, settings).clean_sales, _rates(spark, folder))


def segment_migration(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return cohorts.segment_migration(_p(spark, folder, settings).fact, settings=settings)


# Warehouse -----------------------------------------------------------------

def refresh_warehouse(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Bring every table up to date and publish them together; return their row counts."""
    return refresh.refresh_warehouse(_p(spark, folder, settings)).drop("rebuilt")


def refresh_changed_tables(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Like ``refresh_warehouse``, and tell which tables a change since the last refresh reached.

    Replaced versions that this process wrote are removed an hour after they were written.
    """
    p = _p(spark, folder, settings)
    refreshed = refresh.refresh_warehouse(p)
    p.warehouse.expire(dt.timedelta(hours=1))
    return refreshed


def layer_row_counts(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Which tables the last refresh left and how many rows each has; only reads."""
    return refresh.layer_row_counts(_wh(spark, folder, settings))


def export_mart_csv(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    p = _p(spark, folder, settings)
    refresh.refresh_warehouse(p)
    return refresh.export_mart_csv(p.warehouse)


# Incremental ---------------------------------------------------------------

def _incremental_root(spark: SparkSession, folder: str, kind: str, settings: RunSettings) -> str:
    return f"{_wh(spark, folder, settings).root}/incremental/{kind}"


def merge_sales_increment(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Merge every landed day not merged yet into the clean table; return the table."""
    from marketlens.plans.incremental import IncrementalSales
    inc = IncrementalSales(spark, _incremental_root(spark, folder, "clean_sales", settings), settings)
    for _ in inc.catch_up(_p(spark, folder, settings).staged_sales):
        pass
    return inc.clean_table()


def incremental_dimension_refresh(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Refresh the customer dimension after each merged sales step; return the latest one."""
    from marketlens.plans.incremental import IncrementalDimension
    p = _p(spark, folder, settings)
    inc = IncrementalDimension(spark, _incremental_root(spark, folder, "customer_dimension", settings), p.settings)
    return inc.refresh(p.staged_sales, p.clean_products, p.clean_customers)


def approx_top_products(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    return analysis.approx_top_products(_p(spark, folder, settings).clean_sales)


# Models --------------------------------------------------------------------

def customer_kmeans_segments(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    from marketlens.plans import modeling
    return modeling.customer_kmeans_segments(_p(spark, folder, settings).dim)


def churn_prediction(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    from marketlens.plans import modeling
    p = _p(spark, folder, settings)
    return modeling.churn_prediction(p.clean_sales, p.clean_customers, p.settings.as_of)


def demand_forecast(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    from marketlens.plans import forecasting
    return forecasting.demand_forecast(_p(spark, folder, settings).clean_sales, settings.as_of)


def clv_forecast(spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    from marketlens.plans import modeling
    p = _p(spark, folder, settings)
    return modeling.clv_forecast(p.clean_sales, p.clean_customers, p.settings.as_of)
