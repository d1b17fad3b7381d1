"""A Spark session configured the way the warehouse jobs expect.

Use it when you start a session yourself; jobs also run on any session you
already have, as long as its time zone is UTC.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

#: Stored bytes for each partition of a shuffle. Sorted rows take some 25 times as much memory.
PARTITION_BYTES = 8 * 1024 * 1024
FIRST_PARTITIONS = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"


def shuffle_partitions(spark: SparkSession) -> int:
    """How many partitions shuffles start with."""
    usual = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    return int(spark.conf.get(FIRST_PARTITIONS, None) or usual)


def fit_shuffles(spark: SparkSession, stored_bytes: int) -> None:
    """Let shuffles start with enough partitions for a table of this size, so that no task has to spill.

    Adaptive execution merges those that turn out small. A session that has more partitions keeps them.
    """
    needed = -(-stored_bytes // PARTITION_BYTES)
    if needed > shuffle_partitions(spark):
        spark.conf.set(FIRST_PARTITIONS, str(needed))


def build_session(app_name: str = "marketlens", master: str | None = None,
                  shuffle_partitions: int | None = None) -> SparkSession:
    builder = (SparkSession.builder.appName(app_name)
               .config("spark.sql.session.timeZone", "UTC")
               # Adaptive execution: coalesce small shuffle partitions, split skewed join
               # partitions (the reseller account, NULL keys) and switch to a broadcast
               # join only when a side's measured size is under the threshold.
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
               .config("spark.sql.adaptive.skewJoin.enabled", "true")
               # Streaming state (decided order ids, per-customer totals) can grow large.
               .config("spark.sql.streaming.stateStore.providerClass",
                       "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")
               .config("spark.sql.execution.arrow.pyspark.enabled", "true"))
    if master:
        builder = builder.master(master)
    if shuffle_partitions:
        builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()
