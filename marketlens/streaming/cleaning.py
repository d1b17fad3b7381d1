"""Clean sales continuously as delivery files land.

The landing folder is read with Structured Streaming's file source under the
declared raw schema. Each micro-batch is staged with the batch staging
projection, and every order (NULL ids are one order) is decided exactly once:

* the first time an order appears, the first-landed copy of that micro-batch
  wins; it is kept when its quantity is positive and quarantined otherwise;
* every other copy, in that batch or any later one, is quarantined as a
  duplicate.

Kept and quarantined rows go to ``batch_id=<n>/outcome=<clean|quarantine>``.
The orders decided so far are read from there, so the checkpoint only holds
the progress of the source. A restarted query repeats at most its last
micro-batch, which has the same rows again: a finished folder is left as it is
and an unfinished one is written anew, so no row is lost or repeated.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans.cleaning import decide_orders
from marketlens.plans.staging import stage_sales
from marketlens.schemas import FRACTION, RAW_SALES_ORDERS, STAGED_SALES_COLUMNS
from marketlens.settings import DEFAULT_SETTINGS, RunSettings
from marketlens.sources import storage


def landed_sales_stream(spark: SparkSession, landing_folder: str, files_per_trigger: int = 1) -> DataFrame:
    """Delivered sales files as a stream, oldest file first."""
    return (spark.readStream.schema(RAW_SALES_ORDERS)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(landing_folder))


def decided_ids(spark: SparkSession, output_folder: str, before_batch: int) -> DataFrame | None:
    """The order ids decided in earlier micro-batches, each once; None when there are none."""
    if before_batch == 0 or not storage.exists(spark, output_folder):
        return None
    rows = (spark.read.schema("order_id string, reject_reason string, batch_id bigint, outcome string")
            .parquet(output_folder))
    decided_first = ~F.col("reject_reason").eqNullSafe("duplicate_order_id")
    return rows.where((F.col("batch_id") < before_batch) & decided_first).select("order_id")


def with_outcome(decided: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Stamp cleaned_at and name the outcome; staged values are stored unchanged."""
    kept = F.col("reject_reason").isNull()
    return decided.select(
        *STAGED_SALES_COLUMNS,
        F.lit(settings.run_ts).cast("timestamp").alias("cleaned_at"),
        "reject_reason",
        F.when(kept, F.lit("clean")).otherwise(F.lit("quarantine")).alias("outcome"),
    )


def start_clean_sales(spark: SparkSession, landing_folder: str, output_folder: str,
                      checkpoint_folder: str, settings: RunSettings = DEFAULT_SETTINGS,
                      files_per_trigger: int = 1, available_now: bool = True):
    """Start the cleaning stream; returns the running ``StreamingQuery``."""
    def decide(batch: DataFrame, batch_id: int) -> None:
        target = f"{output_folder}/batch_id={batch_id}"
        if storage.exists(spark, f"{target}/_SUCCESS"):
            return
        decided = decide_orders(batch, decided_ids(batch.sparkSession, output_folder, batch_id))
        with_outcome(decided, settings).write.mode("overwrite").partitionBy("outcome").parquet(target)

    staged = stage_sales(landed_sales_stream(spark, landing_folder, files_per_trigger), settings.run_ts)
    writer = staged.writeStream.foreachBatch(decide).option("checkpointLocation", checkpoint_folder)
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def clean_rows(spark: SparkSession, output_folder: str) -> DataFrame:
    """The kept orders written so far, in the clean table's columns."""
    rows = spark.read.parquet(output_folder).where(F.col("outcome") == "clean")
    return (rows.withColumn("discount_pct", F.coalesce(F.col("discount_pct"), F.lit(0).cast(FRACTION)))
            .select(*STAGED_SALES_COLUMNS, "cleaned_at"))


def quarantined_rows(spark: SparkSession, output_folder: str) -> DataFrame:
    return (spark.read.parquet(output_folder).where(F.col("outcome") == "quarantine")
            .select(*STAGED_SALES_COLUMNS, "reject_reason"))


def decided_stream(spark: SparkSession, output_folder: str, files_per_trigger: int = 2000) -> DataFrame:
    """The cleaner's output as a stream, for downstream running aggregates.

    The cleaner writes many files per micro-batch. A reader that is behind takes many at once, since each of its
    own micro-batches reads and writes the state of every partition, however few rows it has.
    """
    schema = spark.read.parquet(output_folder).schema
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_trigger)
            .parquet(output_folder))
