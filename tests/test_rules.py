"""Column rules and operators on small rows built here, including odd ones."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
from pyspark.sql import functions as F

from marketlens.functions.dates import date_format_of, parse_mixed_date
from marketlens.functions.labels import churn_risk, discount_bucket, recency_segment
from marketlens.functions.text import money_label, percent_label, text_to_boolean, trim_spaces
from marketlens.operators.percentiles import exact_percentiles
from marketlens.operators.ranking import rank_desc


def test_mixed_dates(spark):
    rows = [("2024-02-29", dt.date(2024, 2, 29)), ("29/02/2024", dt.date(2024, 2, 29)),
            ("03/25/2024", dt.date(2024, 3, 25)), ("05/03/2024", dt.date(2024, 3, 5)),
            ("2023-02-29", None), ("13/13/2024", None), ("3/5/2024", None), ("2024/03/05", None),
            ("aa/bb/cccc", None), ("", None), (None, None), (" 2024-01-01", None), ("31/02/2023", None)]
    df = spark.createDataFrame([(r[0],) for r in rows], "s string")
    got = [r[0] for r in df.select(parse_mixed_date("s")).collect()]
    assert got == [r[1] for r in rows]


def test_date_format_names(spark):
    df = spark.createDataFrame([("2024-01-02",), ("12/25/2024",), ("05/03/2024",), ("31/02/2023",),
                                ("n/a",), (None,)], "s string")
    got = [r[0] for r in df.select(date_format_of("s")).collect()]
    assert got == ["iso", "us", "eu", "invalid", "other", "null"]


def test_booleans_and_trim(spark):
    df = spark.createDataFrame([("True",), ("false",), ("yes",), ("1",), (" TRUE",), (None,)], "s string")
    assert [r[0] for r in df.select(text_to_boolean("s")).collect()] == [True, False, None, None, None, None]
    # The tab is made up for the test: only spaces are trimmed.
    t = spark.createDataFrame([("  a@b.c ",), ("\ta@b.c",)], "s string")
    assert [r[0] for r in t.select(trim_spaces("s")).collect()] == ["a@b.c", "\ta@b.c"]


def test_discount_bands(spark):
    vals = [-0.05, 0.0, 0.10, 0.11, 0.30, 0.31]
    df = spark.createDataFrame([(v,) for v in vals], "d double").select(F.col("d").cast("decimal(5,2)").alias("d"))
    got = [r[0] for r in df.select(discount_bucket("d")).collect()]
    assert got == ["1-10% Discount", "No Discount", "1-10% Discount", "11-20% Discount",
                   "21-30% Discount", "30%+ Discount"]


def test_recency_and_churn(spark):
    df = spark.createDataFrame([(v,) for v in [30, 31, 90, 91, 180, 181, None]], "r int")
    assert [r[0] for r in df.select(recency_segment("r")).collect()] == [
        "Active", "Cooling", "Cooling", "At Risk", "At Risk", "Churned", "Churned"]
    assert [r[0] for r in df.select(churn_risk("r")).collect()] == [
        "Low Risk", "Low Risk", "Low Risk", "Medium Risk", "Medium Risk", "High Risk", "Low Risk"]


def test_rank_ties_leave_gaps(spark):
    df = spark.createDataFrame([("a", 10.0), ("b", 10.0), ("c", 5.0), ("d", None)], "k string, v double")
    got = {r["k"]: r["rk"] for r in df.select("k", rank_desc("v").alias("rk")).collect()}
    assert got == {"d": 1, "a": 2, "b": 2, "c": 4}


def test_labels(spark):
    df = spark.createDataFrame([(1_250_000.0, 35.0), (-2_000_000.0, None), (None, 12.345)], "n double, p double")
    got = df.select(money_label("n"), percent_label("p")).collect()
    assert [tuple(r) for r in got] == [("$1.3M", "35.0%"), ("$-2.0M", None), (None, "12.3%")]


def test_exact_percentiles_match_brute_force(spark):
    rng = random.Random(3)
    rows = []
    for g in ["a", "b", None]:
        n = {"a": 1, "b": 200, None: 57}[g]
        for _ in range(n):
            # Repeated values and NULLs on purpose.
            rows.append((g, rng.choice([None, 1.0, 1.0, 2.5, round(rng.uniform(-50, 900), 2)])))
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    probs = {"p33": 0.33, "p50": 0.5, "p95": 0.95}
    got = {r["g"]: r for r in exact_percentiles(df, "v", probs, ["g"], partitions=4).collect()}
    for g in ["a", "b", None]:
        vals = np.array([v for gg, v in rows if gg == g and v is not None])
        for name, p in probs.items():
            assert abs(got[g][name] - float(np.quantile(vals, p))) < 1e-9
    overall = exact_percentiles(df, "v", probs).collect()[0]
    allv = np.array([v for _, v in rows if v is not None])
    assert abs(overall["p33"] - float(np.quantile(allv, 0.33))) < 1e-9


def test_percentile_of_nothing_is_null(spark):
    df = spark.createDataFrame([(None,)], "v double")
    assert exact_percentiles(df, "v", {"p": 0.5}).collect()[0]["p"] is None
