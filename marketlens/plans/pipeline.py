"""The layers of one run, built lazily from the three delivered tables.

``Pipeline`` composes DataFrames; little runs until a caller writes or collects a
result. Given a warehouse, it stores clean sales and the fact there and reads them
back, so that everything built on them starts from a table and not from the raw
files. ``refresh`` in ``plans.refresh`` writes every layer.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import cleaning, customers, delivery_gate, fact, staging
from marketlens.schemas import RAW_SALES_ORDERS
from marketlens.settings import DEFAULT_SETTINGS, RunSettings
from marketlens.sources.landing import (SourceTables, check_sales_files, land_customers, land_products,
                                        land_sales_orders, table_path)
from marketlens.sources.warehouse import Warehouse


def delivered_sales(spark: SparkSession, folder: str, warehouse: Warehouse | None = None) -> DataFrame:
    """Raw sales rows of every delivered file with the declared schema.

    With a warehouse, files are checked once per delivery. Its raw table of sales files also tells which
    ones were refused.
    """
    def check() -> DataFrame:
        return check_sales_files(spark, table_path(folder, "sales_orders"))

    checked = warehouse.store("raw", "SALES_FILES", check) if warehouse else check()
    accepted = [row["file"] for row in checked.where("accepted").select("file").collect()]
    return land_sales_orders(spark, accepted)


class DeliveredTables:
    """The delivered tables of a folder, each opened when it is first used."""

    def __init__(self, spark: SparkSession, folder: str, warehouse: Warehouse | None = None):
        self.spark, self.folder, self.warehouse = spark, folder, warehouse

    @cached_property
    def sales_orders(self) -> DataFrame:
        return delivered_sales(self.spark, self.folder, self.warehouse)

    @cached_property
    def customers(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, "customers"))

    @cached_property
    def products(self) -> DataFrame:
        return self.spark.read.parquet(table_path(self.folder, "products"))


class Pipeline:
    def __init__(self, sources: SourceTables | DeliveredTables, settings: RunSettings = DEFAULT_SETTINGS,
                 warehouse: Warehouse | None = None):
        self.sources = sources
        self.settings = settings
        self.warehouse = warehouse

    def _stored(self, layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.warehouse.store(layer, name, build) if self.warehouse else build()

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, settings: RunSettings = DEFAULT_SETTINGS,
                    warehouse: Warehouse | None = None) -> "Pipeline":
        return cls(DeliveredTables(spark, folder, warehouse), settings, warehouse)

    def with_sales(self, sales: DataFrame, settings: RunSettings | None = None) -> "Pipeline":
        return Pipeline(SourceTables(sales, self.sources.customers, self.sources.products),
                        settings or self.settings)

    # raw
    @cached_property
    def raw_sales(self) -> DataFrame:
        return self.sources.sales_orders.select(
            *[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_SALES_ORDERS.fields])

    @cached_property
    def raw_customers(self) -> DataFrame:
        return land_customers(self.sources.customers)

    @cached_property
    def raw_products(self) -> DataFrame:
        return land_products(self.sources.products)

    # staging
    @cached_property
    def staged_sales(self) -> DataFrame:
        return staging.stage_sales(self.raw_sales, self.settings.run_ts)

    @cached_property
    def staged_customers(self) -> DataFrame:
        return staging.stage_customers(self.raw_customers, self.settings.run_ts)

    @cached_property
    def staged_products(self) -> DataFrame:
        return staging.stage_products(self.raw_products, self.settings.run_ts)

    @cached_property
    def delivery_checks(self) -> DataFrame:
        return self._stored("staging", "DELIVERY_CHECKS", lambda: delivery_gate.check_deliveries(self.staged_sales))

    def _clean_sales(self) -> DataFrame:
        staged = self.staged_sales
        if self.settings.hold_back_deliveries:
            staged = delivery_gate.published_sales(staged, self.delivery_checks)
        return cleaning.clean_sales(staged, self.settings.run_ts)

    # clean
    @cached_property
    def clean_sales(self) -> DataFrame:
        return self._stored("clean", "SALES_ORDERS", self._clean_sales)

    @cached_property
    def clean_customers(self) -> DataFrame:
        return cleaning.clean_customers(self.staged_customers, self.settings.as_of, self.settings.run_ts)

    @cached_property
    def clean_products(self) -> DataFrame:
        return cleaning.clean_products(self.staged_products, self.settings.as_of, self.settings.run_ts)

    # analytics
    def _build_fact(self) -> DataFrame:
        # Clean sales are read if they are stored. They are not written on the way, since the fact holds them all.
        stored = self.warehouse and self.warehouse.is_complete("clean", "SALES_ORDERS")
        sales = self.clean_sales if stored else self._clean_sales()
        return fact.fact_sales(sales, self.clean_products, self.clean_customers, self.settings.run_ts)

    @cached_property
    def fact(self) -> DataFrame:
        return self._stored("analytics", "FACT_SALES", self._build_fact)

    @cached_property
    def metrics(self) -> DataFrame:
        # Read by both the thresholds and the labels: computed once, kept in the checkpoint folder.
        return customers.customer_metrics(self.fact, self.settings.as_of).checkpoint()

    @cached_property
    def thresholds(self) -> DataFrame:
        return customers.rfm_percentile_thresholds(self.metrics, self.settings)

    @cached_property
    def dim(self) -> DataFrame:
        return customers.label_customers(self.metrics, self.thresholds, self.settings)
