"""Warehouse refresh, row counts, CSV export and CSV ingestion."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from marketlens import jobs, session
from marketlens.plans.quality import detect_header_rows
from marketlens.schemas import RAW_CUSTOMERS
from marketlens.settings import DEFAULT_SETTINGS
from marketlens.sources import storage
from marketlens.sources.landing import read_csv_declared, read_csv_inferred
from marketlens.sources.warehouse import Warehouse


def test_refresh_twice_gives_same_tables(spark, small_folder):
    first = {(r["layer"], r["table_name"]): r["row_count"]
             for r in jobs.refresh_warehouse(spark, small_folder).collect()}
    assert len(first) == 13 and all(v is not None for v in first.values())
    again = {(r["layer"], r["table_name"]): r["row_count"]
             for r in jobs.refresh_warehouse(spark, small_folder).collect()}
    assert again == first
    fact = jobs.fact_sales(spark, small_folder)
    assert fact.count() == first[("analytics", "FACT_SALES")]


def test_layer_counts_cover_all_layers(spark, small_folder, tmp_path):
    assert not any(r["present"] for r in jobs.layer_row_counts(spark, str(tmp_path)).collect())
    jobs.refresh_warehouse(spark, small_folder)
    rows = jobs.layer_row_counts(spark, small_folder).collect()
    assert len(rows) == 16 and all(r["present"] for r in rows)
    counts = {(r["layer"], r["table_name"]): r["row_count"] for r in rows}
    assert counts[("raw", "SALES_ORDERS")] == counts[("staging", "SALES_ORDERS")]
    assert counts[("raw", "CUSTOMERS")] == counts[("staging", "CUSTOMERS")]


def test_export_reads_back_every_row(spark, small_folder):
    exported = {r["mart_name"]: r["row_count"] for r in jobs.export_mart_csv(spark, small_folder).collect()}
    assert exported["mart_regional_performance"] == jobs.mart_regional_performance(spark, small_folder).count()
    assert len(exported) == 5


def test_csv_header_kept_out_of_declared_read(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = os.path.join(folder, "customers.csv")
    # Made-up customer rows for the test.
    with open(path, "w") as f:
        f.write("customer_id,customer_name,email,gender,date_of_birth,signup_date,country,city\n")
        f.write("CUST000000001,Ann Lee, ann@example.test ,F,1990-01-02,05/03/2024,UK,Leeds\n")
        f.write("CUST000000002,Bo Chen,,M,03/25/1990,,USA,\n")
    declared = read_csv_declared(spark, path, RAW_CUSTOMERS)
    assert declared.count() == 2
    raw_no_header = spark.read.schema(RAW_CUSTOMERS).csv(path, header=False)
    found = detect_header_rows(raw_no_header.limit(0).select(
        *[F.lit(None).cast("string").alias(c) for c in [
            "order_id", "order_date", "customer_id", "product_id", "product_category", "country",
            "region", "currency_code", "sales_channel", "payment_method", "source_file"]]),
        raw_no_header, raw_no_header.limit(0)).collect()
    assert {r["table_name"]: r["header_rows"] for r in found}["CUSTOMERS"] == 1
    inferred = read_csv_inferred(spark, path)
    assert inferred.columns[0] == "customer_id"


def test_tables_follow_new_deliveries(spark, small_folder, tmp_path):
    folder = str(tmp_path)
    for name in ("customers", "products"):
        spark.read.parquet(f"{small_folder}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    sales = spark.read.parquet(f"{small_folder}/sales_orders.parquet")
    # The first delivery stops in the middle of a landing day.
    stop = sales.select(F.timestamp_seconds(F.percentile(F.unix_seconds("loaded_at"), 0.5)).alias("stop")).first()["stop"]
    sales.where(F.col("loaded_at") <= stop).write.parquet(f"{folder}/sales_orders.parquet")
    half = jobs.clean_sales(spark, folder).count()
    merged = jobs.merge_sales_increment(spark, folder).count()
    assert merged == half
    sales.where(F.col("loaded_at") > stop).write.mode("append").parquet(f"{folder}/sales_orders.parquet")
    whole = jobs.clean_sales(spark, small_folder).count()
    assert half < whole
    assert jobs.clean_sales(spark, folder).count() == whole
    assert jobs.merge_sales_increment(spark, folder).count() == whole
    assert jobs.mart_regional_performance(spark, folder).collect() == jobs.mart_regional_performance(spark, small_folder).collect()


def test_recency_is_measured_to_the_given_day(spark, small_folder):
    later = DEFAULT_SETTINGS.with_as_of(DEFAULT_SETTINGS.as_of + dt.timedelta(days=100))
    now = {r["customer_id"]: r["days_since_last_order"] for r in jobs.customer_metrics(spark, small_folder).collect()}
    then = {r["customer_id"]: r["days_since_last_order"] for r in jobs.customer_metrics(spark, small_folder, later).collect()}
    assert then == {c: None if d is None else d + 100 for c, d in now.items()}



def test_shuffles_are_fitted_to_the_delivered_sales(spark, tmp_path, monkeypatch):
    usual = session.shuffle_partitions(spark)
    spark.range(1000).write.parquet(f"{tmp_path}/sales_orders.parquet")
    size = storage.stored_bytes(spark, f"{tmp_path}/sales_orders.parquet")
    try:
        Warehouse.for_source(spark, str(tmp_path))
        assert session.shuffle_partitions(spark) == usual
        monkeypatch.setattr(session, "PARTITION_BYTES", size // 50)
        Warehouse.for_source(spark, str(tmp_path))
        assert 50 <= session.shuffle_partitions(spark) <= 52
        session.fit_shuffles(spark, 1)
        assert 50 <= session.shuffle_partitions(spark) <= 52
    finally:
        spark.conf.unset(session.FIRST_PARTITIONS)
