"""Cleaning rules and the quarantine law on small staged rows built here."""

from __future__ import annotations

import datetime as dt

from marketlens.plans.cleaning import clean_sales, quarantine_rejected_sales
from marketlens.plans.staging import stage_sales
from marketlens.schemas import RAW_SALES_ORDERS

T0 = dt.datetime(2024, 1, 1, 9, 0, tzinfo=dt.timezone.utc)
T1 = dt.datetime(2024, 2, 1, 9, 0, tzinfo=dt.timezone.utc)


def _row(order_id, qty, discount=0.1, loaded=T0, price=10.0):
    return (order_id, "2024-01-01", "C1", "P1", "Home", "USA", "North America", "USD", "Online",
            "Card", qty, price, 5.0, discount, loaded, "landing/test.csv")


def _staged(spark, rows):
    return stage_sales(spark.createDataFrame(rows, RAW_SALES_ORDERS))


def test_first_landed_copy_decides(spark):
    rows = [
        _row("A", -1, loaded=T0), _row("A", 2, loaded=T1),      # surviving copy is bad: order lost
        _row("B", 3, loaded=T1), _row("B", 1, loaded=T0),       # earliest landing wins
        _row(None, 1), _row(None, 2),                           # NULL ids form one order
        _row("C", 1, discount=None), _row("C", 1, discount=None),  # identical copies
        _row("D", 0), _row("E", None),
    ]
    staged = _staged(spark, rows)
    clean = {r["order_id"]: r for r in clean_sales(staged).collect()}
    assert set(clean) == {"B", None, "C"}
    assert clean["B"]["quantity"] == 1
    assert clean[None]["quantity"] == 1
    assert float(clean["C"]["discount_pct"]) == 0.0

    rejected = quarantine_rejected_sales(staged).collect()
    assert len(rejected) + len(clean) == len(rows)
    reasons = sorted((r["order_id"] or "", r["reject_reason"]) for r in rejected)
    assert reasons == sorted([("A", "duplicate_order_id"), ("A", "non_positive_quantity"),
                              ("B", "duplicate_order_id"), ("", "duplicate_order_id"),
                              ("C", "duplicate_order_id"), ("D", "non_positive_quantity"),
                              ("E", "non_positive_quantity")])


def test_staging_rounds_half_away_from_zero(spark):
    staged = _staged(spark, [_row("A", 1, discount=0.125, price=12.345)]).collect()[0]
    assert float(staged["unit_price_local"]) == 12.35
    assert float(staged["discount_pct"]) == 0.13
