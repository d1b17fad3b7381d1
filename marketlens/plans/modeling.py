"""Model-based customer analytics on Spark ML: RFM clusters, churn risk and value forecast.

Features are per-customer aggregates computed with ``groupBy`` before a cutoff
date; models train on an earlier window whose outcome is already known and
then score the present window, so no feature ever sees the period it predicts.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline as MLPipeline
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import EXACT_MONEY
from marketlens.settings import DEFAULT_SETTINGS

RFM_FEATURES = ["f_recency", "f_frequency", "f_monetary"]


# RFM clusters -----------------------------------------------------------------

def rfm_features(dim: DataFrame) -> DataFrame:
    """Standardised recency, log frequency and log monetary value per customer."""
    rows = (dim.where(F.col("customer_id").isNotNull() & F.col("days_since_last_order").isNotNull()
                      & F.col("total_orders").isNotNull() & F.col("total_revenue").isNotNull())
            .select("customer_id",
                    F.col("days_since_last_order").cast("double").alias("r"),
                    F.log1p(F.col("total_orders").cast("double")).alias("f"),
                    F.log1p(F.greatest(F.col("total_revenue"), F.lit(0.0))).alias("m")))
    stats = rows.agg(*[F.struct(F.avg(c).alias("mean"), F.stddev_pop(c).alias("sd")).alias(c)
                       for c in ("r", "f", "m")]).select(F.struct("r", "f", "m").alias("s")).scalar()

    def z(c: str) -> Column:
        sd = stats.getField(c).getField("sd")
        return F.when(sd > 0, (F.col(c) - stats.getField(c).getField("mean")) / sd).otherwise(F.lit(0.0))
    return rows.select("customer_id", z("r").alias("f_recency"), z("f").alias("f_frequency"),
                       z("m").alias("f_monetary"))


def _sq_distance(centroid: list[float]) -> Column:
    return sum(((F.col(f) - F.lit(c)) ** 2 for f, c in zip(RFM_FEATURES, centroid)), F.lit(0.0))


def _own_distance(centroids: dict[int, list[float]]) -> Column:
    """Squared distance to the centroid of a customer's own cluster."""
    return F.coalesce(*[F.when(F.col("cluster") == i, _sq_distance(c)) for i, c in centroids.items()])


def _next_cluster(centroids: dict[int, list[float]], tolerance: float) -> Column:
    """The cluster with the nearest centroid; customers stay unless it is nearer than their own by ``tolerance``."""
    nearest = F.array_min(F.array(*[
        F.struct(_sq_distance(c).alias("distance"), F.lit(i).alias("cluster")) for i, c in sorted(centroids.items())]))
    own = F.coalesce(_own_distance(centroids), F.lit(float("inf")))
    return F.when(nearest["distance"] < own * (1 - tolerance) ** 2, nearest["cluster"]).otherwise(F.col("cluster"))


def _centroids(assigned: DataFrame) -> dict[int, list[float]]:
    """Mean feature vector of each cluster that has customers: a few small rows brought to the driver."""
    rows = assigned.groupBy("cluster").agg(*[F.avg(f).alias(f) for f in RFM_FEATURES]).collect()
    return {r["cluster"]: [r[f] for f in RFM_FEATURES] for r in rows}


def settle(assigned: DataFrame, k: int, tolerance: float = 1e-9) -> DataFrame:
    """Move customers to nearer centroids until all stay; ``customer_id``, ``cluster`` and ``distance``.

    An empty cluster starts again at the customer farthest from its own centroid. Clusters stay empty only
    if there are fewer than ``k`` different customers. Every move brings customers nearer to their
    centroids by at least ``tolerance``, so the rounds end.
    """
    while True:
        centroids = _centroids(assigned)
        if not centroids:  # no customers
            return assigned.select("customer_id", "cluster", F.lit(0.0).alias("distance"))
        empty = [i for i in range(k) if i not in centroids]
        if empty:
            far = assigned.select(*RFM_FEATURES, _own_distance(centroids).alias("distance")).orderBy(
                F.desc("distance"), *RFM_FEATURES).first()
            if far["distance"] > 0:
                centroids[empty[0]] = [far[f] for f in RFM_FEATURES]
        moved = assigned.withColumn("next", _next_cluster(centroids, tolerance))
        if moved.where("next != cluster").isEmpty():
            return assigned.select("customer_id", "cluster", F.sqrt(_own_distance(centroids)).alias("distance"))
        assigned = moved.select("customer_id", *RFM_FEATURES, F.col("next").alias("cluster")).checkpoint()


def customer_kmeans_segments(dim: DataFrame, k: int = 4, seed: int = 7) -> DataFrame:
    """Four RFM clusters: Spark ML k-means, then rounds until no customer is nearer to another centroid."""
    features = rfm_features(dim).checkpoint()
    vectors = VectorAssembler(inputCols=RFM_FEATURES, outputCol="features").transform(features)
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-9, featuresCol="features").fit(vectors)
    assigned = model.transform(vectors).select("customer_id", *RFM_FEATURES,
                                               F.col("prediction").cast("int").alias("cluster")).checkpoint()
    return settle(assigned, k)


# Windows of purchase history ------------------------------------------------------

def _net(sales: DataFrame) -> Column:
    price = F.coalesce(F.col("unit_price_local"), F.lit(0).cast("decimal(14,2)"))
    disc = F.coalesce(F.col("discount_pct"), F.lit(0).cast("decimal(5,2)"))
    qty = F.coalesce(F.col("quantity"), F.lit(0)).cast("decimal(10,0)")
    return (qty * price * (F.lit(1).cast("decimal(1,0)") - disc)).cast(EXACT_MONEY)


def history_features(sales: DataFrame, customers: DataFrame, as_of: dt.date) -> DataFrame:
    """Per-customer features from clean sales dated strictly before ``as_of``."""
    day = F.lit(as_of).cast("date")
    before = sales.where(F.col("customer_id").isNotNull() & (F.col("order_date") < day)) \
                  .withColumn("_net", _net(sales)) \
                  .withColumn("_age", F.datediff(day, F.col("order_date")))
    feats = before.groupBy("customer_id").agg(
        F.min("_age").cast("double").alias("recency_days"),
        F.max("_age").cast("double").alias("tenure_days"),
        F.count(F.lit(1)).cast("double").alias("orders"),
        F.count_if(F.col("_age") <= 90).cast("double").alias("orders_90"),
        F.count_if(F.col("_age") <= 180).cast("double").alias("orders_180"),
        F.count_if(F.col("_age") <= 365).cast("double").alias("orders_365"),
        F.sum("_net").cast("double").alias("revenue"),
        F.sum(F.when(F.col("_age") <= 180, F.col("_net"))).cast("double").alias("revenue_180"),
        F.sum(F.when(F.col("_age") <= 365, F.col("_net"))).cast("double").alias("revenue_365"),
    ).fillna(0.0, ["revenue", "revenue_180", "revenue_365"])
    ages = customers.groupBy("customer_id").agg(F.max("days_as_customer").cast("double").alias("signup_days"))
    return feats.join(ages, "customer_id", "left").fillna(0.0, ["signup_days"]) \
                .withColumn("orders_per_month", F.col("orders") / (F.col("tenure_days") / 30.0 + 1.0)) \
                .withColumn("log_revenue", F.log1p(F.greatest(F.col("revenue"), F.lit(0.0)))) \
                .withColumn("log_revenue_180", F.log1p(F.greatest(F.col("revenue_180"), F.lit(0.0))))


HISTORY_FEATURES = ["recency_days", "tenure_days", "orders", "orders_90", "orders_180", "orders_365",
                    "log_revenue", "log_revenue_180", "orders_per_month", "signup_days"]


def window_outcome(sales: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """Per customer: number of sales and net revenue dated in [start, end)."""
    rows = sales.where(F.col("customer_id").isNotNull()
                       & (F.col("order_date") >= F.lit(start)) & (F.col("order_date") < F.lit(end)))
    return rows.groupBy("customer_id").agg(F.count(F.lit(1)).alias("future_orders"),
                                           F.sum(_net(rows)).cast("double").alias("future_revenue"))


def _labelled(sales, customers, cutoff: dt.date, horizon: int) -> DataFrame:
    feats = history_features(sales, customers, cutoff)
    outcome = window_outcome(sales, cutoff, cutoff + dt.timedelta(days=horizon))
    return feats.join(outcome, "customer_id", "left").fillna(0, ["future_orders"]) \
                .fillna(0.0, ["future_revenue"])


def churn_prediction(clean_sales: DataFrame, clean_customers: DataFrame,
                     as_of: dt.date = DEFAULT_SETTINGS.as_of, horizon: int = 90) -> DataFrame:
    """Probability of no order in the ``horizon`` days after the cutoff (as_of − horizon)."""
    cutoff = as_of - dt.timedelta(days=horizon)
    train = _labelled(clean_sales, clean_customers, cutoff - dt.timedelta(days=horizon), horizon) \
        .withColumn("label", (F.col("future_orders") == 0).cast("double"))
    model = MLPipeline(stages=[
        VectorAssembler(inputCols=HISTORY_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]).fit(train)
    scored = model.transform(history_features(clean_sales, clean_customers, cutoff))
    return scored.select("customer_id",
                         vector_to_array("probability")[1].alias("churn_probability"))


def _revenue_trees(train: DataFrame) -> PipelineModel:
    """Boosted trees with absolute-error loss, which predict the median outcome."""
    return MLPipeline(stages=[
        VectorAssembler(inputCols=HISTORY_FEATURES + ["revenue_180", "revenue_365"], outputCol="features"),
        GBTRegressor(featuresCol="features", labelCol="future_revenue", lossType="absolute",
                     maxIter=100, stepSize=0.2, maxDepth=6, seed=11),
    ]).fit(train)


def clv_forecast(clean_sales: DataFrame, clean_customers: DataFrame,
                 as_of: dt.date = DEFAULT_SETTINGS.as_of, horizon: int = 180) -> DataFrame:
    """Net revenue expected in the ``horizon`` days after the cutoff (as_of − horizon).

    Trees are tried on the last period before the cutoff. Unless they clearly beat repeating each
    customer's last revenue there (by two standard errors), that simpler forecast is used. With few
    customers a better result of the trees is mostly chance.
    """
    cutoff = as_of - dt.timedelta(days=horizon)
    earlier = cutoff - dt.timedelta(days=horizon)
    latest = _labelled(clean_sales, clean_customers, earlier, horizon).checkpoint()
    trial = _labelled(clean_sales, clean_customers, earlier - dt.timedelta(days=horizon), horizon).checkpoint()
    present = history_features(clean_sales, clean_customers, cutoff)
    repeated = window_outcome(clean_sales, earlier, cutoff).select(
        "customer_id", F.col("future_revenue").alias("last_revenue"))
    naive = present.join(repeated, "customer_id", "left").select(
        "customer_id", F.greatest(F.coalesce("last_revenue", F.lit(0.0)), F.lit(0.0)).alias("predicted_revenue"))
    if trial.isEmpty():
        return naive
    before = trial.select("customer_id", F.col("future_revenue").alias("last_revenue"))
    tried = _revenue_trees(trial).transform(latest).join(before, "customer_id", "left").fillna(0.0, ["last_revenue"])
    gain = (F.abs(F.col("last_revenue") - F.col("future_revenue"))
            - F.abs(F.greatest("prediction", F.lit(0.0)) - F.col("future_revenue")))
    mean, spread, n = tried.agg(F.avg(gain), F.stddev(gain), F.count("*")).first()
    if n < 2 or mean <= 2 * spread / math.sqrt(n):
        return naive
    return _revenue_trees(latest).transform(present).select(
        "customer_id", F.greatest(F.col("prediction"), F.lit(0.0)).alias("predicted_revenue"))
