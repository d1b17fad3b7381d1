"""Streaming cleaner and daily revenue over small delivery files made here, with stops in between."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

from marketlens.plans.cleaning import clean_sales, quarantine_rejected_sales
from marketlens.plans.staging import stage_sales
from marketlens.schemas import RAW_SALES_ORDERS
from marketlens.streaming import aggregates, cleaning

JANUARY = dt.datetime(2024, 1, 1, 9, 0, tzinfo=dt.timezone.utc)
MARCH = dt.datetime(2024, 3, 1, 9, 0, tzinfo=dt.timezone.utc)


def _row(order_id, quantity, loaded, ordered="2024-01-01"):
    return (order_id, ordered, "C1", "P1", "Home", "USA", "North America", "USD", "Online", "Card",
            quantity, 10.0, 5.0, 0.1, loaded, "landing/made-up.csv")


FIRST = [_row("A", -1, JANUARY), _row("B", 1, JANUARY), _row("B", 1, JANUARY), _row(None, 1, JANUARY),
         _row(None, 2, JANUARY)]
SECOND = [_row("A", 2, MARCH), _row(None, 5, MARCH), _row("C", 3, MARCH), _row("D", 1, MARCH, "2024-03-01"),
          _row("E", 1, MARCH, "2031-01-01")]


def _same(one, other):
    columns = [c for c in one.columns if c not in ("staged_at", "cleaned_at")]
    return sorted(map(repr, one.select(columns).collect())) == sorted(map(repr, other.select(columns).collect()))


def test_stops_and_late_files_give_the_batch_result(spark, tmp_path):
    landing, out, progress = f"{tmp_path}/landing", f"{tmp_path}/decided", f"{tmp_path}/progress"

    def land_and_run(rows):
        if rows:
            spark.createDataFrame(rows, RAW_SALES_ORDERS).coalesce(1).write.mode("append").parquet(landing)
        cleaning.start_clean_sales(spark, landing, out, f"{progress}/clean").awaitTermination()
        stream = cleaning.decided_stream(spark, out)
        aggregates.publish_shares(stream, aggregates.daily_region_shares, f"{tmp_path}/daily",
                                  f"{progress}/daily").awaitTermination()
        return {str(r["order_date"]): tuple(r)[2:] for r in
                aggregates.daily_region_revenue(spark, f"{tmp_path}/daily").collect()}

    assert land_and_run(FIRST) == {"2024-01-01": (2, 18.0, 0, False)}
    expected = {"2024-01-01": (2, 18.0, 1, True), "2024-03-01": (1, 9.0, 0, False), "2031-01-01": (1, 9.0, 0, False)}
    assert land_and_run(SECOND) == expected

    # As if the run had stopped after writing its last micro-batch but before noting that.
    for name in ("clean", "daily"):
        for note in Path(progress, name, "commits").glob("*1*"):
            note.unlink()
    assert land_and_run([]) == expected

    staged = stage_sales(spark.createDataFrame(FIRST + SECOND, RAW_SALES_ORDERS))
    assert _same(cleaning.clean_rows(spark, out), clean_sales(staged))
    assert _same(cleaning.quarantined_rows(spark, out), quarantine_rejected_sales(staged))
