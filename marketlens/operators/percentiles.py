"""Exact and approximate continuous percentiles that scale past one task's memory.

Spark's ``percentile`` aggregate keeps every value of a group in one buffer.
``exact_percentiles`` instead computes ranks with a distributed sort:

1. collapse repeated values to (value, weight) pairs with a partial aggregate,
   so a value shared by a third of all rows becomes one row;
2. range-partition those pairs by (group, value) and take running weight sums
   inside each range partition;
3. add the total weight of the earlier range partitions of the same group
   (a table with one row per partition and group); the running sums are
   checkpointed so both uses read one materialised copy;
4. pick the values at positions floor(p·(n−1)) and ceil(p·(n−1)) and
   interpolate linearly between them.

Every step is a shuffle or a narrow projection; no step needs all values of a
group in one place.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import shuffle_partitions


def _group_struct(group: Sequence[str]):
    return F.struct(*[F.col(g) for g in group]) if group else F.struct(F.lit(0).alias("_all"))


def exact_percentiles(df: DataFrame, value: str, probs: Mapping[str, float],
                      group: Sequence[str] = (), partitions: int | None = None) -> DataFrame:
    """Continuous (linearly interpolated) percentiles of ``value``, NULLs ignored.

    Returns one row per group that has a non-NULL value, with the group columns
    and one double column per entry of ``probs``. Without groups it returns
    exactly one row, NULL when there is no value.
    """
    parts = partitions or shuffle_partitions(df.sparkSession)
    pairs = (df.select(_group_struct(group).alias("_g"), F.col(value).cast("double").alias("_v"))
               .where(F.col("_v").isNotNull())
               .groupBy("_g", "_v").agg(F.count(F.lit(1)).alias("_w")))
    ranged = (pairs.repartitionByRange(parts, "_g", "_v")
                   .withColumn("_part", F.spark_partition_id()))
    running = Window.partitionBy("_part", "_g").orderBy("_v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    # Materialised once: both the partition totals and the final pick read it, and
    # the partition ids it carries must be the same for both.
    within = ranged.withColumn("_cum", F.sum("_w").over(running)).checkpoint()

    chunk_totals = within.groupBy("_part", "_g").agg(F.sum("_w").alias("_chunk"))
    earlier = Window.partitionBy("_g").orderBy("_part").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    offsets = (chunk_totals
               .withColumn("_offset", F.sum("_chunk").over(earlier) - F.col("_chunk"))
               .withColumn("_n", F.sum("_chunk").over(Window.partitionBy("_g")))
               .select(F.col("_part").alias("_opart"), F.col("_g").alias("_og"), "_offset", "_n"))

    located = (within.join(offsets, (within["_part"] == offsets["_opart"]) & (within["_g"] == offsets["_og"]))
                     .select("_g", "_v", "_n",
                             (F.col("_offset") + F.col("_cum") - F.col("_w")).alias("_first"),
                             (F.col("_offset") + F.col("_cum") - 1).alias("_last")))

    aggs = []
    picks = None
    for name, p in probs.items():
        pos = F.lit(float(p)) * (F.col("_n") - 1)
        lo, hi = F.floor(pos), F.ceil(pos)
        covers_lo = (F.col("_first") <= lo) & (lo <= F.col("_last"))
        covers_hi = (F.col("_first") <= hi) & (hi <= F.col("_last"))
        picks = (covers_lo | covers_hi) if picks is None else (picks | covers_lo | covers_hi)
        v_lo = F.max(F.when(covers_lo, F.col("_v")))
        v_hi = F.max(F.when(covers_hi, F.col("_v")))
        frac = F.max(pos - lo)
        aggs.append((v_lo + frac * (v_hi - v_lo)).alias(name))

    selected = located.where(picks)
    if not group:
        return selected.agg(*aggs)
    out = selected.groupBy("_g").agg(*aggs)
    return out.select(*[F.col(f"_g.{g}").alias(g) for g in group], *probs.keys())


def approx_percentiles(df: DataFrame, value: str, probs: Mapping[str, float],
                       group: Sequence[str] = (), accuracy: int = 10_000) -> DataFrame:
    """Percentiles from a mergeable sketch; rank error at most n / ``accuracy``.

    Memory per group is bounded by ``accuracy``, independent of the data size.
    """
    names = list(probs.keys())
    sketch = F.percentile_approx(F.col(value).cast("double"), [float(probs[n]) for n in names], accuracy)
    agg = (df.groupBy(*group).agg(sketch.alias("_q")) if group else df.agg(sketch.alias("_q")))
    return agg.select(*group, *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
