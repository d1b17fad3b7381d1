"""Deliveries land value for value, file by file."""

from __future__ import annotations

import datetime as dt

from marketlens import jobs
from marketlens.schemas import RAW_CUSTOMERS, RAW_PRODUCTS, RAW_SALES_ORDERS
from marketlens.sources import deliveries
from marketlens.sources.deliveries import WRITE_OPTIONS
from marketlens.sources.warehouse import Warehouse

# Made-up texts that are hard to carry in CSV.
ODD_TEXTS = [None, "", " ", " x ", 'say "hi"', '"', '""', "a,b", "one\ntwo", "one\r\ntwo", "\r", "\\", '\\"', "\\N",
             "null", "#1", " é漢😀", "\ttab\t", "'", "x" * 5000]


def _sale(text, n):
    at = dt.datetime(2024, 5, 2, 3, 4, 5, 678901 + n, dt.timezone.utc)
    return (text, "2024-05-02", *[text] * 8, n, 0.1 + 0.2, 1e-7 * n, None if n % 2 else 1 / 3, at, "made-up.csv")


def test_values_survive_and_bad_files_are_refused(spark, tmp_path):
    sales = spark.createDataFrame([_sale(t, n) for n, t in enumerate(ODD_TEXTS * 2)], RAW_SALES_ORDERS).coalesce(1)
    target = f"{tmp_path}/sales_orders"
    sales.write.options(**WRITE_OPTIONS).csv(f"{target}/good")
    sales.select(*reversed(sales.columns)).write.options(**WRITE_OPTIONS).csv(f"{target}/reordered")
    sales.drop("discount_pct").write.options(**WRITE_OPTIONS).csv(f"{target}/short")
    spark.createDataFrame([("C1", *[None] * 7), tuple(RAW_CUSTOMERS.names)], RAW_CUSTOMERS).write.options(
        **WRITE_OPTIONS).csv(f"{tmp_path}/customers")
    spark.createDataFrame([("P1", *[None] * 5, dt.date(2024, 1, 2), "Yes")], RAW_PRODUCTS).write.options(
        **WRITE_OPTIONS).csv(f"{tmp_path}/products")

    landed = jobs.load_csv_deliveries(spark, str(tmp_path))
    assert sorted(map(repr, landed.collect())) == sorted(map(repr, sales.collect() * 2))
    assert sorted(map(repr, jobs.load_csv_deliveries(spark, str(tmp_path)).collect())) == sorted(map(repr, landed.collect()))


def test_a_folder_without_files_lands_empty_tables(spark, tmp_path):
    landed = jobs.load_csv_deliveries(spark, str(tmp_path))
    assert landed.columns == RAW_SALES_ORDERS.names and landed.count() == 0


def test_parquet_files_land_one_by_one(spark, tmp_path):
    sales = spark.createDataFrame([_sale(t, n) for n, t in enumerate(ODD_TEXTS)], RAW_SALES_ORDERS).coalesce(1)
    target = f"{tmp_path}/sales_orders.parquet"
    sales.write.parquet(f"{target}/good")
    sales.write.parquet(f"{target}/more")
    sales.withColumn("quantity", sales.quantity.cast("string")).write.parquet(f"{target}/text-quantity")
    sales.drop("discount_pct").write.parquet(f"{target}/short")

    landed = jobs.load_raw_sales_orders(spark, str(tmp_path))
    assert sorted(map(repr, landed.collect())) == sorted(map(repr, sales.collect() * 2))
    files = Warehouse.for_source(spark, str(tmp_path)).read("raw", "SALES_FILES").collect()
    assert {row.file.split("/")[-2]: row.accepted for row in files} == {
        "good": True, "more": True, "text-quantity": False, "short": False}


def test_types_are_inferred_from_every_value(spark, tmp_path):
    columns = {
        "count": (["0", "-12", None, "9223372036854775807"], "bigint"),
        "code": (["7", "007", "8", "9"], "string"),
        "beyond": (["9223372036854775808", "1", "2", "3"], "string"),
        "share": (["1", "-0.5", "1.0E-7", None], "double"),
        "special": (["NaN", "Infinity", "-Infinity", "0.1"], "double"),
        "day": (["2024-02-29", "2023-01-01", None, None], "date"),
        "no_day": (["2023-02-29", "2023-01-01", None, None], "string"),
        "moment": (["2024-02-29T23:59:59.123456Z", "2024-01-01 10:00", None, None], "timestamp"),
        "mixed": (["2024-02-29", "2024-01-01 10:00:00", None, None], "string"),
        "flag": (["true", "FALSE", None, "True"], "boolean"),
        "padded": ([" 1", "2", "3", "4"], "string"),
        "line": (["1\n", "2", "3", "4"], "string"),
        "blank": (["", "1", "2", "3"], "string"),
        "nothing": ([None] * 4, "string"),
        "dotted.name": (["1", "2", "3", "4"], "bigint"),
    }
    rows = list(zip(*[values for values, _ in columns.values()], strict=True))
    schema = ", ".join(f"`{name}` string" for name in columns)
    table = spark.createDataFrame(rows, schema)
    table.limit(2).coalesce(1).write.options(**WRITE_OPTIONS).csv(f"{tmp_path}/things/first")
    table.offset(2).select(*[f"`{c}`" for c in reversed(table.columns)]).coalesce(1).write.options(**WRITE_OPTIONS).csv(
        f"{tmp_path}/things/second")
    found = {r["column_name"]: (r["inferred_type"], r["filled_values"])
             for r in jobs.load_undeclared_csv(spark, str(tmp_path)).collect()}
    assert found == {name: (kind, sum(v is not None for v in values)) for name, (values, kind) in columns.items()}
    landed = Warehouse.for_source(spark, str(tmp_path)).read("raw", "INFERRED_THINGS")
    assert sorted(r["count"] for r in landed.collect() if r["count"] is not None) == [-12, 0, 9223372036854775807]
    assert {r["line"] for r in landed.collect()} == {"1\n", "2", "3", "4"}


def test_many_files_are_checked_on_executors(spark, tmp_path):
    target = f"{tmp_path}/sales_orders.parquet"
    sales = spark.createDataFrame([_sale("x", n) for n in range(90)], RAW_SALES_ORDERS).repartition(90, "quantity")
    sales.repartitionByRange(90, "quantity").write.parquet(f"{target}/good")
    sales.limit(1).withColumn("quantity", sales.quantity.cast("string")).write.parquet(f"{target}/text-quantity")
    spark.conf.set("spark.sql.parquet.outputTimestampType", "INT96")
    sales.limit(1).write.parquet(f"{target}/old-times")
    spark.conf.unset("spark.sql.parquet.outputTimestampType")
    assert jobs.load_raw_sales_orders(spark, str(tmp_path)).count() == 91
    files = Warehouse.for_source(spark, str(tmp_path)).read("raw", "SALES_FILES").collect()
    assert len(files) > 64 and [r["file"].split("/")[-2] for r in files if not r["accepted"]] == ["text-quantity"]


def test_large_files_are_read_in_parts_unless_values_hold_line_breaks(spark, tmp_path, monkeypatch):
    """Made-up texts, as in the other tests; files count as large from 1 kB on."""
    monkeypatch.setattr(deliveries, "SMALL_FILE", 1000)
    on_one_line = [text for text in ODD_TEXTS if not text or not set(text) & {"\n", "\r"}]
    for name, texts, blank in [("one line", on_one_line, b""), ("breaks", ODD_TEXTS, b""), ("blank", on_one_line, b" \n")]:
        sales = spark.createDataFrame([_sale(t, n) for n, t in enumerate(texts * 3)], RAW_SALES_ORDERS).coalesce(1)
        sales.write.options(**WRITE_OPTIONS).csv(f"{tmp_path}/written/{name}")
        [file] = (tmp_path / "written" / name).glob("*.csv")
        (tmp_path / name).mkdir()
        (tmp_path / name / "sales.csv").write_bytes(file.read_bytes() + blank)
        files = deliveries.sort_files(spark, f"{tmp_path}/{name}", RAW_SALES_ORDERS)
        [paths] = files.accepted.values()
        whole = spark.read.options(**deliveries.READ_OPTIONS).schema(RAW_SALES_ORDERS).csv(paths)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
        try:
            read = deliveries.read_files(spark, files, RAW_SALES_ORDERS)
            assert (read.rdd.getNumPartitions() > 1) == (name == "one line")
            assert sorted(map(repr, read.collect())) == sorted(map(repr, whole.collect()))
            assert blank or sorted(map(repr, read.collect())) == sorted(map(repr, sales.collect()))
        finally:
            spark.conf.unset("spark.sql.files.maxPartitionBytes")
