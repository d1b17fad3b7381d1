"""Demand forecast: how many units each product will sell.

The forecast is a product's mean sales over its last few periods. How many periods to average is chosen
by a backtest: each choice forecasts recent periods from those before them, and the one with the
smallest error wins. Averaging one period, the naive forecast, is among the choices.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.settings import DEFAULT_SETTINGS


def demand_forecast(sales: DataFrame, as_of: dt.date = DEFAULT_SETTINGS.as_of, horizon: int = 90,
                    longest: int = 8, tested: int = 3) -> DataFrame:
    """Units expected in the ``horizon`` days before ``as_of``, from earlier sales only.

    Every product sold before that time gets a row. ``longest`` is the most periods averaged, and
    ``tested`` how many past periods the choices are tested on.
    """
    cutoff = F.lit(as_of - dt.timedelta(days=horizon))
    ago = F.floor((F.date_diff(cutoff, "order_date") - 1) / horizon)
    units = F.coalesce(F.col("quantity"), F.lit(0)).cast("long")
    periods = (sales.where(F.col("product_id").isNotNull() & (F.col("order_date") < cutoff))
               .withColumn("ago", ago).groupBy("product_id")
               .agg(F.max("ago").alias("oldest"), *[
                   F.coalesce(F.sum(F.when(F.col("ago") == n, units)), F.lit(0)).alias(f"units_{n}")
                   for n in range(longest + tested)])).checkpoint()

    def mean(first: int, n: int) -> Column:
        return sum((F.col(f"units_{k}") for k in range(first, first + n)), F.lit(0)) / F.lit(float(n))

    def error(n: int) -> Column:
        known = [F.avg(F.when(F.col("oldest") > t, F.abs(mean(t + 1, n) - F.col(f"units_{t}"))))
                 for t in range(tested)]
        return sum((F.coalesce(e, F.lit(0.0)) for e in known), F.lit(0.0))

    errors = periods.agg(*[error(n).alias(str(n)) for n in range(1, longest + 1)]).first()
    best = min(range(1, longest + 1), key=lambda n: errors[str(n)] or 0.0)
    return periods.select("product_id", F.greatest(mean(0, best), F.lit(0.0)).alias("predicted_units"))
