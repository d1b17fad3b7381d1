"""A gate for sales deliveries: days with unusually many defects are held back from cleaning.

A delivery is all rows that landed on one UTC day. Each defect's share of the rows is compared with its
share over all earlier deliveries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.plans.analysis import utc_date
from marketlens.plans.quality import DEFECTS

LEAST_ROWS, FACTOR = 10, 3


def check_deliveries(staged: DataFrame, least_rows: int = LEAST_ROWS, factor: int = FACTOR) -> DataFrame:
    """One row per delivery and defect, with the verdict on the defect and on the delivery.

    A check fails if there is an earlier delivery and at least ``least_rows`` rows have the defect, at over
    ``factor`` times its usual share. Repeated order ids count where they repeat: an id is new only in
    the first delivery that has it. ``published`` is true if no check of the delivery failed.
    """
    rows = staged.withColumn("delivery_date", utc_date("loaded_at"))
    counts = rows.groupBy("delivery_date").agg(
        F.count("*").alias("delivery_rows"), *[F.count_if(found()).alias(name) for name, found in DEFECTS.items()])
    new_orders = (rows.where(F.col("order_id").isNotNull()).groupBy("order_id")
                  .agg(F.min("delivery_date").alias("delivery_date"))
                  .groupBy("delivery_date").agg(F.count("*").alias("new_orders")))
    repeated = F.col("delivery_rows") - F.coalesce("new_orders", F.lit(0))
    checks = [F.struct(F.lit(name).alias("check_name"), found.alias("defect_rows")) for name, found in
              {"duplicate_order_ids": repeated, **{name: F.col(name) for name in DEFECTS}}.items()]
    earlier = Window.partitionBy("check_name").orderBy("delivery_date").rowsBetween(Window.unboundedPreceding, -1)
    usual, seen = F.sum("defect_rows").over(earlier), F.sum("delivery_rows").over(earlier)
    exact = "decimal(38,0)"  # products of counts, compared without rounding
    unusual = (F.col("defect_rows") >= least_rows) & (
        F.col("defect_rows").cast(exact) * F.col("seen") > F.lit(factor) * F.col("usual").cast(exact) * F.col("delivery_rows"))
    return (counts.join(new_orders, "delivery_date", "left")
            .select("delivery_date", "delivery_rows", F.inline(F.array(*checks)))
            .withColumn("usual", usual).withColumn("seen", seen)
            .withColumn("passed", ~F.coalesce(unusual, F.lit(False)))
            .select("delivery_date", "check_name", "delivery_rows", "defect_rows",
                    (F.col("usual") / F.col("seen")).alias("usual_share"), "passed",
                    F.min("passed").over(Window.partitionBy("delivery_date")).alias("published")))


def published_sales(staged: DataFrame, checks: DataFrame) -> DataFrame:
    """Staged rows of deliveries that were not held back."""
    held = checks.where(~F.col("published")).select(F.col("delivery_date").alias("held")).distinct()
    return staged.join(held, utc_date("loaded_at") == held["held"], "left_anti")


def held_back_sales(staged: DataFrame, checks: DataFrame) -> DataFrame:
    """Staged rows of held-back deliveries, with the names of the checks that failed."""
    failed = checks.where(~F.col("passed")).groupBy(F.col("delivery_date").alias("held")).agg(
        F.sort_array(F.collect_list("check_name")).alias("failed_checks"))  # nine names at most
    return staged.join(failed, utc_date("loaded_at") == failed["held"]).drop("held")
