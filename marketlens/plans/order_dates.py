"""Recovering order dates that staging misreads or loses.

Staging knows one reading of each spelling. Here every possible reading counts, and the landing time
decides: an order lands after it is made and mostly within days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.dedupe import ascending_nulls_last, first_per_key
from marketlens.plans.analysis import utc_date
from marketlens.plans.cleaning import FIRST_LANDED_COLUMNS, finish_clean_sales
from marketlens.plans.staging import stage_sales
from marketlens.schemas import STAGED_SALES_COLUMNS

_YEAR_FIRST = r"\A([0-9]{4})([-/])([0-9]{1,2})\2([0-9]{1,2})\z"
_YEAR_LAST = r"\A([0-9]{1,2})([-/])([0-9]{1,2})\2([0-9]{4})\z"


def readings(text: str) -> Column:
    """Every real date of the years 1 to 9999 that a text can mean; NULL stands for a reading that is none."""
    bare = F.trim(F.col(text))

    def date(pattern: str, year: int, month: int, day: int) -> Column:
        part = [F.lpad(F.regexp_extract(bare, pattern, group), width, "0")
                for group, width in ((year, 4), (month, 2), (day, 2))]
        return F.when(bare.rlike(pattern) & (part[0] != "0000"), F.concat_ws("-", *part).try_cast("date"))

    return F.array(date(_YEAR_FIRST, 1, 3, 4), date(_YEAR_LAST, 4, 3, 1), date(_YEAR_LAST, 4, 1, 3))


def repair_order_dates(raw: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Clean sales with ``landed_date`` and ``repaired_date``, the latest reading not after it, if there is any."""
    with_text = stage_sales(raw, run_ts, also=["order_date AS date_text"])
    kept = first_per_key(with_text, ["order_id"], ascending_nulls_last([*FIRST_LANDED_COLUMNS, "date_text"]))
    landed = finish_clean_sales(kept, run_ts).withColumn("landed_date", utc_date("loaded_at"))
    possible = F.filter(readings("date_text"), lambda day: day <= F.col("landed_date"))
    return landed.select(*STAGED_SALES_COLUMNS, "cleaned_at", "landed_date", F.array_max(possible).alias("repaired_date"))


def repair_report(repaired: DataFrame) -> DataFrame:
    """How many sales changed their date, gained one, lost a date after the landing, or still lack one."""
    before, after = F.col("order_date"), F.col("repaired_date")
    return repaired.agg(
        F.count("*").alias("sales"), F.count_if(before != after).alias("changed"),
        F.count_if(before.isNull() & after.isNotNull()).alias("gained"),
        F.count_if(before.isNotNull() & after.isNull()).alias("lost"), F.count_if(after.isNull()).alias("without_date"))
