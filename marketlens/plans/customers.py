"""Customer dimension: per-customer RFM metrics, global thresholds and labels.

``customer_metrics`` adds up the fact in each task before anything is shuffled by
customer, so a reseller with a tenth of all sales rows is never gathered into one
task. That needs a stored fact: read straight from its joins, the fact is already
shuffled by customer.

The thresholds are exact continuous percentiles over all customer rows,
computed with the distributed rank of ``operators.percentiles``; the three
measures are stacked into one column so a single distributed pass serves all
five thresholds. They are attached to each customer as one scalar subquery
(a one-row struct), not as a cross join.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions import labels
from marketlens.functions.dates import elapsed_days
from marketlens.functions.numbers import exact_avg, exact_sum, round_half_up, safe_ratio
from marketlens.operators.percentiles import approx_percentiles, exact_percentiles
from marketlens.settings import DEFAULT_SETTINGS, RunSettings

THRESHOLD_COLUMNS = ["revenue_p33", "revenue_p67", "orders_p33", "orders_p67", "recency_median"]


def customer_habits(fact: DataFrame) -> DataFrame:
    """Per customer: orders, categories and countries bought, and the channel and payment used most.

    Fact rows are first counted per customer and value, which spreads even the largest customer's
    rows over all tasks. Ties go to the value that sorts first; NULL values don't count.
    """
    kinds = {"order": "order_id", "category": "product_category", "country": "country",
             "channel": "sales_channel", "payment": "payment_method"}
    values = fact.select("customer_id", F.explode(F.array(*[
        F.struct(F.lit(kind).alias("kind"), F.col(column).alias("value")) for kind, column in kinds.items()
    ])).alias("v")).select("customer_id", "v.*").where("value is not null")
    counted = values.groupBy("customer_id", "kind", "value").count()

    def distinct(kind: str) -> Column:
        return F.count_if(F.col("kind") == kind)

    def commonest(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.struct(-F.col("count"), "value")))["value"]

    return counted.groupBy(F.col("customer_id").alias("habit_id")).agg(
        distinct("order").alias("total_orders"),
        distinct("category").alias("categories_purchased"),
        distinct("country").alias("countries_purchased_from"),
        commonest("channel").alias("preferred_channel"),
        commonest("payment").alias("preferred_payment"),
    )


def customer_metrics(fact: DataFrame, as_of: dt.date = DEFAULT_SETTINGS.as_of) -> DataFrame:
    totals = fact.groupBy("customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.max("email").alias("email"),
        F.max("gender").alias("gender"),
        F.max("age").alias("age"),
        F.max("country").alias("primary_country"),
        F.max("customer_city").alias("primary_city"),
        F.max("days_as_customer").alias("days_as_customer"),
        F.max("order_date").alias("last_order_date"),
        exact_sum("net_revenue_local").cast("double").alias("total_revenue"),
        exact_sum("gross_profit_local").cast("double").alias("total_profit"),
        exact_avg("net_revenue_local").cast("double").alias("avg_order_value"),
        F.min("order_date").alias("first_order_date"),
    )
    habits = customer_habits(fact)
    counts = ["total_orders", "categories_purchased", "countries_purchased_from"]
    return totals.join(habits, totals["customer_id"].eqNullSafe(habits["habit_id"]), "left").fillna(0, counts).select(
        "customer_id", "customer_name", "email", "gender", "age", "primary_country",
        "primary_city", "days_as_customer", "last_order_date",
        elapsed_days("last_order_date", as_of).alias("days_since_last_order"),
        "total_orders", "total_revenue", "total_profit", "avg_order_value",
        "first_order_date", "categories_purchased", "countries_purchased_from",
        "preferred_channel", "preferred_payment",
    )


def _stacked_measures(metrics: DataFrame) -> DataFrame:
    return metrics.select(F.explode(F.array(
        F.struct(F.lit("revenue").alias("measure"), F.col("total_revenue").cast("double").alias("value")),
        F.struct(F.lit("orders").alias("measure"), F.col("total_orders").cast("double").alias("value")),
        F.struct(F.lit("recency").alias("measure"),
                 F.col("days_since_last_order").cast("double").alias("value")),
    )).alias("m")).select("m.measure", "m.value")


def _one_row(per_measure: DataFrame, settings: RunSettings) -> DataFrame:
    def pick(measure: str, col: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(col)))
    return per_measure.agg(
        pick("revenue", "p_low").alias("revenue_p33"),
        pick("revenue", "p_high").alias("revenue_p67"),
        pick("orders", "p_low").alias("orders_p33"),
        pick("orders", "p_high").alias("orders_p67"),
        pick("recency", "p_mid").alias("recency_median"),
    )


def _probs(settings: RunSettings) -> dict[str, float]:
    low, high = settings.spend_percentiles
    return {"p_low": low, "p_high": high, "p_mid": 0.5}


def rfm_percentile_thresholds(metrics: DataFrame, settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    """Exact interpolated percentiles of revenue and orders, and the median recency."""
    per_measure = exact_percentiles(_stacked_measures(metrics), "value", _probs(settings), ["measure"])
    return _one_row(per_measure, settings)


def approx_rfm_thresholds(metrics: DataFrame, settings: RunSettings = DEFAULT_SETTINGS,
                          accuracy: int = 10_000) -> DataFrame:
    """The same thresholds from a bounded-memory sketch (rank error ≤ n / accuracy)."""
    per_measure = approx_percentiles(_stacked_measures(metrics), "value", _probs(settings),
                                     ["measure"], accuracy)
    return _one_row(per_measure, settings)


def attach_thresholds(thresholds: DataFrame) -> dict[str, Column]:
    """The one-row thresholds as scalar-subquery columns usable in any expression."""
    row = thresholds.select(F.struct(*THRESHOLD_COLUMNS).alias("t")).scalar()
    return {c: row.getField(c) for c in THRESHOLD_COLUMNS}


def label_customers(metrics: DataFrame, thresholds: DataFrame,
                    settings: RunSettings = DEFAULT_SETTINGS) -> DataFrame:
    t = attach_thresholds(thresholds)
    m, f, r = F.col("total_revenue"), F.col("total_orders"), F.col("days_since_last_order")
    return metrics.select(
        *metrics.columns,
        F.col("total_revenue").alias("customer_lifetime_value"),
        safe_ratio("total_profit", "total_orders").alias("avg_profit_per_order"),
        round_half_up(F.col("days_as_customer") / 30.0, 1).alias("tenure_months"),
        labels.monetary_segment(m, t["revenue_p33"], t["revenue_p67"]).alias("monetary_segment"),
        labels.frequency_segment(f, t["orders_p33"], t["orders_p67"]).alias("frequency_segment"),
        labels.recency_segment(r, settings).alias("recency_segment"),
        labels.customer_segment(m, f, r, t, settings).alias("customer_segment"),
        labels.churn_risk(r, settings).alias("churn_risk"),
        F.lit(settings.run_ts).cast("timestamp").alias("created_at"),
    )


def dim_customer_segments(fact: DataFrame, settings: RunSettings = DEFAULT_SETTINGS,
                          metrics: DataFrame | None = None) -> DataFrame:
    """Customer metrics plus lifetime value and recency-frequency-monetary labels."""
    if metrics is None:
        # Thresholds and labels both read the metrics; checkpointing computes them once
        # and keeps them in the shared checkpoint folder if an executor is lost.
        metrics = customer_metrics(fact, settings.as_of).checkpoint()
    return label_customers(metrics, rfm_percentile_thresholds(metrics, settings), settings)
