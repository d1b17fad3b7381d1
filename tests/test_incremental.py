"""Incremental merges equal a full rebuild, also when a run comes within a landing day."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens.plans.cleaning import clean_sales
from marketlens.plans.customers import dim_customer_segments
from marketlens.plans.fact import fact_sales
from marketlens.plans.incremental import DIM_COLUMNS, IncrementalDimension, IncrementalSales
from marketlens.plans.pipeline import Pipeline
from marketlens.plans.staging import stage_sales
from marketlens.schemas import RAW_SALES_ORDERS
from marketlens.settings import DEFAULT_SETTINGS


def _row(order_id, quantity, day, hour):
    landed = dt.datetime(2024, 1, day, hour, tzinfo=dt.timezone.utc)
    return (order_id, "2024-01-01", "C1", "P1", "Home", "USA", "North America", "USD", "Online", "Card",
            quantity, 10.0, 5.0, 0.1, landed, "landing/made-up.csv")


def _rows(df):
    return sorted(map(repr, df.drop("staged_at", "cleaned_at").collect()))


def test_each_day_gives_the_clean_table_so_far(spark, tmp_path):
    rows = [_row("A", -1, 1, 9), _row(None, 1, 1, 9), _row("B", 1, 1, 9),
            _row("C", 2, 1, 23), _row("B", 5, 1, 23),        # lands later on a day that was merged already
            _row("A", 3, 2, 0), _row(None, 4, 2, 0), _row("D", 1, 2, 0), _row("E", 1, 5, 8)]
    merged = IncrementalSales(spark, str(tmp_path))
    for landed in (3, 5, 5, 9):
        staged = stage_sales(spark.createDataFrame(rows[:landed], RAW_SALES_ORDERS))
        for _ in merged.catch_up(staged, days_per_step=1):
            pass
        assert _rows(merged.clean_table()) == _rows(clean_sales(staged))


def test_dimension_follows_new_sales(spark, small_folder, tmp_path):
    pipeline = Pipeline.from_folder(spark, small_folder)
    staged = pipeline.staged_sales
    dimension = IncrementalDimension(spark, str(tmp_path), DEFAULT_SETTINGS)
    half_way = dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)
    for landed in (staged.where(F.col("loaded_at") < F.lit(half_way)), staged):
        got = dimension.refresh(landed, pipeline.clean_products, pipeline.clean_customers, days_per_step=1000)
    expected = pipeline.dim.select(*DIM_COLUMNS)
    assert _rows(got) == _rows(expected)


def test_new_records_correct_old_sales(spark, small_folder, tmp_path):
    pipeline = Pipeline.from_folder(spark, small_folder)
    dimension = IncrementalDimension(spark, str(tmp_path), DEFAULT_SETTINGS)
    dimension.refresh(pipeline.staged_sales, pipeline.clean_products, pipeline.clean_customers, days_per_step=1000)
    best = pipeline.dim.where("customer_id is not null").orderBy(F.desc("total_revenue")).first()["customer_id"]
    again = pipeline.clean_customers.where(F.col("customer_id") == best).limit(1)
    customers = pipeline.clean_customers.union(again).checkpoint()
    products = pipeline.clean_products.where("product_id not like '%7'").union(pipeline.clean_products.limit(3)).checkpoint()
    got = dimension.refresh(pipeline.staged_sales, products, customers, days_per_step=1000)
    rebuilt = dim_customer_segments(fact_sales(pipeline.clean_sales, products, customers))
    assert _rows(got) == _rows(rebuilt.select(*DIM_COLUMNS))
    assert _rows(got) != _rows(pipeline.dim.select(*DIM_COLUMNS))
