"""Incremental maintenance of clean sales and the customer dimension.

Sales land in daily batches (by the UTC day of ``loaded_at``). Because every
batch lands after the ones before it, merging batches one at a time gives the
same clean table as cleaning everything at once:

* an order id seen in an earlier batch (kept or dropped) is never changed;
* a new order keeps its first-landed copy within the batch, then the quantity
  and discount rules apply.

Applying several pending batches together is the same as applying them one by
one, so a step may cover a run of days. Each step writes its own output
folders and only then a marker naming the days it covered; a step without a
marker is simply written again, so a stopped run resumes from the first
unapplied day and re-applying a day changes nothing.

The customer dimension comes from running totals per customer and product, which
merge exactly and know nothing of customer and product records. After each step
the totals are weighed by the records of that moment, the global percentile
thresholds are recomputed and every customer is relabelled, since a new batch or
record can move the thresholds for everyone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.functions.dates import elapsed_days
from marketlens.functions.numbers import EXACT_MONEY
from marketlens.plans import cleaning, customers
from marketlens.plans import fact as fact_plan
from marketlens.plans.analysis import utc_date
from marketlens.settings import DEFAULT_SETTINGS, RunSettings
from marketlens.sources import storage
from marketlens.sources.warehouse import new_moment

DIM_COLUMNS = ["customer_id", "total_orders", "total_revenue", "days_since_last_order",
               "customer_lifetime_value", "monetary_segment", "frequency_segment",
               "recency_segment", "customer_segment", "churn_risk"]


def new_orders(staged_batch: DataFrame, seen_ids: DataFrame | None) -> DataFrame:
    """Rows of the batch whose order id (NULL included) was never seen before."""
    if seen_ids is None:
        return staged_batch
    seen = seen_ids.select(F.col("order_id").alias("_seen_id"))
    return staged_batch.join(seen, staged_batch["order_id"].eqNullSafe(seen["_seen_id"]), "left_anti")


def merge_batch(staged_batch: DataFrame, seen_ids: DataFrame | None,
                run_ts: dt.datetime) -> tuple[DataFrame, DataFrame]:
    """(clean rows to append, order ids to remember) for one batch."""
    fresh = new_orders(staged_batch, seen_ids)
    clean = cleaning.clean_sales(fresh, run_ts)
    ids = fresh.select("order_id").distinct()
    return clean, ids


def batch_days(staged: DataFrame) -> list[dt.date]:
    """The landing days present, in order (one value per day, not per row)."""
    return [r[0] for r in staged.select(utc_date("loaded_at").alias("d")).distinct().orderBy("d").collect()]


def group_days(days: Sequence[dt.date], per_step: int) -> list[list[dt.date]]:
    return [list(days[i:i + per_step]) for i in range(0, len(days), per_step)]


class IncrementalSales:
    """Clean sales kept up to date batch by batch under ``root``."""

    def __init__(self, spark: SparkSession, root: str, settings: RunSettings = DEFAULT_SETTINGS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings

    def _step_name(self, days: Sequence[dt.date]) -> str:
        """Numbered, so that steps sort by age and a day applied again gets a folder of its own."""
        return f"{len(self.applied_steps()):06d}_{days[0].isoformat()}_{days[-1].isoformat()}"

    def applied_steps(self) -> list[str]:
        return sorted(n for n in storage.list_names(self.spark, f"{self.root}/_applied") if not n.startswith("."))

    def applied_days(self) -> set[dt.date]:
        out: set[dt.date] = set()
        for step in self.applied_steps():
            text = storage.first_lines(self.spark, [f"{self.root}/_applied/{step}"])[0]
            out.update(dt.date.fromisoformat(d) for d in text.split(",") if d)
        return out

    def _read_steps(self, kind: str, steps: Sequence[str]) -> DataFrame | None:
        paths = [f"{self.root}/{kind}/step={s}" for s in steps]
        return self.spark.read.parquet(*paths) if paths else None

    def clean_table(self) -> DataFrame | None:
        return self._read_steps("clean", self.applied_steps())

    def seen_ids(self) -> DataFrame | None:
        return self._read_steps("seen", self.applied_steps())

    def apply(self, staged: DataFrame, days: Sequence[dt.date]) -> DataFrame:
        """Merge the rows landed on ``days`` (none before the applied ones); returns new clean rows."""
        step = self._step_name(days)
        lo, hi = min(days), max(days)
        day = utc_date("loaded_at")
        first = dt.datetime.combine(lo, dt.time(), dt.timezone.utc)
        end = dt.datetime.combine(hi, dt.time(), dt.timezone.utc) + dt.timedelta(days=1)
        batch = staged.where(F.col("loaded_at").between(F.lit(first), F.lit(end)) & day.isin(list(days)))
        clean, ids = merge_batch(batch, self.seen_ids(), self.settings.run_ts)
        clean.write.mode("overwrite").parquet(f"{self.root}/clean/step={step}")
        ids.write.mode("overwrite").parquet(f"{self.root}/seen/step={step}")
        storage.write_marker(self.spark, f"{self.root}/_applied/{step}",
                             ",".join(d.isoformat() for d in days))
        return self.spark.read.parquet(f"{self.root}/clean/step={step}")

    def catch_up(self, staged: DataFrame, days_per_step: int = 366):
        """Apply every landing day not applied yet, oldest first; yields each step's new rows.

        The last applied day is applied again: rows may have landed since. Orders seen before don't change.
        """
        done = self.applied_days()
        pending = [d for d in batch_days(staged) if d not in done or d == max(done)]
        for days in group_days(pending, days_per_step):
            yield self.apply(staged, days)


def sales_state(sales: DataFrame) -> DataFrame:
    """Mergeable totals of clean sales for each customer and product, free of any customer or product record."""
    revenue = F.col("net_revenue_local").cast("double").cast(EXACT_MONEY)  # in the fact's precision
    return fact_plan.sales_measures(sales).groupBy("customer_id", "product_id").agg(
        F.count("order_id").alias("orders"), F.sum(revenue).alias("revenue"), F.max("order_date").alias("last_order_date"))


def merge_state(state: DataFrame | None, delta: DataFrame) -> DataFrame:
    """Combine running totals; order ids never repeat across batches, so counts add."""
    if state is None:
        return delta
    return state.unionByName(delta).groupBy("customer_id", "product_id").agg(
        F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
        F.max("last_order_date").alias("last_order_date"))


def customer_totals(state: DataFrame, products: DataFrame, customers_clean: DataFrame) -> DataFrame:
    """Each customer's totals as the fact has them under the given records.

    A sale counts once for every record of its customer and of its product, since the fact repeats it so,
    and once if there is none. Records that were added, changed or removed thereby correct old sales too.
    """
    def records(table: DataFrame, key: str) -> DataFrame:
        return table.groupBy(key).agg(F.count("*").cast("decimal(6,0)").alias(f"{key}_records"))

    times = [F.coalesce(f"{key}_records", F.lit(1).cast("decimal(6,0)")) for key in ("product_id", "customer_id")]
    return (state.join(records(products, "product_id"), "product_id", "left")
            .join(records(customers_clean, "customer_id"), "customer_id", "left")
            .withColumn("revenue", (F.col("revenue") * times[0] * times[1]).cast(EXACT_MONEY))
            .groupBy("customer_id").agg(F.sum("orders").alias("orders"), F.sum("revenue").alias("revenue"),
                                        F.max("last_order_date").alias("last_order_date")))


def label_state(state: DataFrame, settings: RunSettings) -> DataFrame:
    """Dimension columns from the running state, with thresholds over all customers."""
    metrics = state.select(
        "customer_id",
        F.col("orders").cast("bigint").alias("total_orders"),
        F.col("revenue").cast("double").alias("total_revenue"),
        elapsed_days("last_order_date", settings.as_of).alias("days_since_last_order"),
    )
    t = customers.attach_thresholds(customers.rfm_percentile_thresholds(metrics, settings))
    m, f, r = F.col("total_revenue"), F.col("total_orders"), F.col("days_since_last_order")
    return metrics.select(
        "customer_id", "total_orders", "total_revenue", "days_since_last_order",
        F.col("total_revenue").alias("customer_lifetime_value"),
        labels.monetary_segment(m, t["revenue_p33"], t["revenue_p67"]).alias("monetary_segment"),
        labels.frequency_segment(f, t["orders_p33"], t["orders_p67"]).alias("frequency_segment"),
        labels.recency_segment(r, settings).alias("recency_segment"),
        labels.customer_segment(m, f, r, t, settings).alias("customer_segment"),
        labels.churn_risk(r, settings).alias("churn_risk"),
    )


class IncrementalDimension:
    """Customer dimension refreshed after each merged sales step."""

    def __init__(self, spark: SparkSession, root: str, settings: RunSettings = DEFAULT_SETTINGS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self.sales = IncrementalSales(spark, f"{self.root}/sales", settings)

    def _state_path(self, step: str) -> str:
        return f"{self.root}/totals/step={step}"

    def _latest_state(self) -> DataFrame | None:
        steps = [s for s in self.sales.applied_steps()
                 if storage.exists(self.spark, self._state_path(s) + "/_SUCCESS")]
        return self.spark.read.parquet(self._state_path(steps[-1])) if steps else None

    def refresh(self, staged: DataFrame, products: DataFrame, customers_clean: DataFrame,
                days_per_step: int = 366) -> DataFrame:
        """Merge what landed since the last run; the dimension follows after every step.

        The last landing day is always merged again, so the dimension follows changed records even if no
        sales are new. Each dimension has a folder of its own, so readers of the last one are not disturbed.
        """
        # Steps merged before a stop but whose totals were not saved are folded in first.
        for step in self.sales.applied_steps():
            if not storage.exists(self.spark, self._state_path(step) + "/_SUCCESS"):
                self._fold(step, self.spark.read.parquet(f"{self.sales.root}/clean/step={step}"))
        for new_rows in self.sales.catch_up(staged, days_per_step):
            self._fold(self.sales.applied_steps()[-1], new_rows)
            self._write_dimension(products, customers_clean)
        return self.dimension()

    def dimension(self) -> DataFrame:
        """The dimension as last written."""
        done = [name for name in storage.list_names(self.spark, f"{self.root}/dimension")
                if storage.exists(self.spark, f"{self.root}/dimension/{name}/_SUCCESS")]
        return self.spark.read.parquet(f"{self.root}/dimension/{max(done)}")

    def _fold(self, step: str, new_rows: DataFrame) -> None:
        merge_state(self._latest_state(), sales_state(new_rows)).write.mode("overwrite").parquet(self._state_path(step))

    def _write_dimension(self, products: DataFrame, customers_clean: DataFrame) -> None:
        totals = customer_totals(self._latest_state(), products, customers_clean).checkpoint()
        label_state(totals, self.settings).write.parquet(f"{self.root}/dimension/{new_moment()}")
