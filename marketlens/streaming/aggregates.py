"""Running aggregates over the cleaner's output stream.

Each aggregate is a streaming ``groupBy`` whose partial results live in
Spark's state store under the query's checkpoint, so a restart continues from
the last committed micro-batch without double counting.

Daily revenue needs no such state: each micro-batch adds its own share per day
and region, and a day whose lateness limit has passed gets no further revenue.

Results are published with ``foreachBatch``:

* small global or per-region results use complete mode and replace their
  table on every micro-batch;
* per-customer results use update mode: each micro-batch writes
  only its changed keys to ``updates/batch_id=<n>`` (rewritten whole if the
  batch is replayed), and the current table is the latest update per key;
* daily shares go to ``shares/batch_id=<n>`` likewise, and the current table is
  their sum.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import EXACT_MONEY
from marketlens.schemas import FRACTION

AUDIT_COLUMNS = ["total_records", "duplicate_order_ids", "null_dates", "null_customers",
                 "null_products", "null_quantities", "null_discounts", "null_prices",
                 "negative_quantities", "zero_prices"]


def net_revenue() -> Column:
    """quantity × unit price × (1 − discount) on the staged decimals."""
    return (F.col("quantity").cast("decimal(10,0)") * F.col("unit_price_local")
            * (F.lit(1).cast("decimal(1,0)") - F.col("discount_pct"))).cast(EXACT_MONEY)


def _clean(stream: DataFrame) -> DataFrame:
    """Kept orders, with a missing discount read as none."""
    return (stream.where(F.col("outcome") == "clean")
            .withColumn("discount_pct", F.coalesce(F.col("discount_pct"), F.lit(0).cast(FRACTION))))


def regional_totals(stream: DataFrame) -> DataFrame:
    return _clean(stream).groupBy("region").agg(
        F.count(F.lit(1)).alias("total_orders"),
        F.sum("quantity").cast("bigint").alias("total_units"),
        F.sum(net_revenue()).alias("_net"),
    ).select("region", "total_orders", "total_units", F.col("_net").cast("double").alias("net_revenue_local"))


def customer_activity(stream: DataFrame) -> DataFrame:
    return _clean(stream).where(F.col("customer_id").isNotNull()).groupBy("customer_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
        F.sum(net_revenue()).alias("_net"),
    ).select("customer_id", "orders", "first_order_date", "last_order_date",
             F.col("_net").cast("double").alias("net_revenue_local"))


def on_time(landed: Column, late_after_days: int = 30) -> Column:
    """Landed before the end of the 30th day after the order day (00:00 UTC of day 31)."""
    deadline_day = F.unix_date(F.date_add(F.col("order_date"), late_after_days + 1))
    return F.unix_seconds(landed) < deadline_day.cast("bigint") * 86400


def daily_region_shares(rows: DataFrame, late_after_days: int = 30) -> DataFrame:
    """What the rows of one micro-batch add to each order day and region, and when the last of them landed."""
    dated = (_clean(rows).where(F.col("order_date").isNotNull())
             .withColumn("_on_time", on_time(F.col("loaded_at"), late_after_days)))
    return dated.groupBy("order_date", "region").agg(
        F.count_if("_on_time").alias("orders"),
        F.sum(F.when(F.col("_on_time"), net_revenue())).alias("net"),
        F.count_if(~F.col("_on_time")).alias("late_dropped"),
        F.max("loaded_at").alias("landed_until"),
    )


def daily_region_revenue(spark: SparkSession, table_folder: str, late_after_days: int = 30) -> DataFrame:
    """Revenue per order day and region so far.

    ``is_final`` tells that landing has passed the day's limit: only ``late_dropped`` can still grow. Only
    landing times count for it, so an order dated in the future closes no day.
    """
    shares = spark.read.parquet(f"{table_folder}/shares")
    landed_until = shares.select(F.max("landed_until")).scalar()
    return shares.groupBy("order_date", "region").agg(
        F.sum("orders").alias("orders"),
        F.sum("net").cast("double").alias("net_revenue_local"),
        F.sum("late_dropped").alias("late_dropped"),
    ).withColumn("is_final", ~on_time(landed_until, late_after_days))


def audit_counts(stream: DataFrame) -> DataFrame:
    """Defect counts over every landed row; a row decided first with an id is one distinct id."""
    first_with_id = (F.col("reject_reason").isNull() | (F.col("reject_reason") == "non_positive_quantity")) \
        & F.col("order_id").isNotNull()

    def count_if(c):
        return F.sum(F.when(c, 1).otherwise(0)).cast("bigint")
    return stream.groupBy().agg(
        F.count(F.lit(1)).alias("total_records"),
        (F.count(F.lit(1)) - count_if(first_with_id)).alias("duplicate_order_ids"),
        count_if(F.col("order_date").isNull()).alias("null_dates"),
        count_if(F.col("customer_id").isNull()).alias("null_customers"),
        count_if(F.col("product_id").isNull()).alias("null_products"),
        count_if(F.col("quantity").isNull()).alias("null_quantities"),
        count_if(F.col("discount_pct").isNull()).alias("null_discounts"),
        count_if(F.col("unit_price_local").isNull()).alias("null_prices"),
        count_if(F.col("quantity") < 0).alias("negative_quantities"),
        count_if(F.col("unit_price_local") == 0).alias("zero_prices"),
    )


def publish_complete(result: DataFrame, table_folder: str, checkpoint_folder: str):
    """Replace the published table with the full result after each micro-batch."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(table_folder)
    return (result.writeStream.outputMode("complete").foreachBatch(write)
            .option("checkpointLocation", checkpoint_folder).trigger(availableNow=True).start())


def publish_updates(result: DataFrame, table_folder: str, checkpoint_folder: str):
    """Write each micro-batch's changed keys to its own folder (idempotent on replay)."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).write.mode("overwrite") \
             .parquet(f"{table_folder}/updates/batch_id={batch_id}")
    return (result.writeStream.outputMode("update").foreachBatch(write)
            .option("checkpointLocation", checkpoint_folder).trigger(availableNow=True).start())


def publish_shares(stream: DataFrame, build: Callable[[DataFrame], DataFrame], table_folder: str,
                   checkpoint_folder: str):
    """Write what each micro-batch adds to the table, as ``build`` finds it, to a folder of its own."""
    def write(batch: DataFrame, batch_id: int) -> None:
        build(batch).write.mode("overwrite").parquet(f"{table_folder}/shares/batch_id={batch_id}")
    return (stream.writeStream.foreachBatch(write)
            .option("checkpointLocation", checkpoint_folder).trigger(availableNow=True).start())


def latest_per_key(spark: SparkSession, table_folder: str, keys: Sequence[str]) -> DataFrame:
    """The current table behind ``publish_updates``: the newest update of each key."""
    updates = spark.read.parquet(f"{table_folder}/updates")
    newest = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
    return (updates.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1)
            .drop("_n", "batch_id"))
