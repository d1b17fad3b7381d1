"""Business labels: discount bands, RFM segments, churn risk and their display order.

Every rule is a first-match ``CASE`` chain; a comparison with NULL never
matches, so a NULL input falls through to the last label.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from marketlens.settings import DEFAULT_SETTINGS, RunSettings

# Discount bands in business order.
DISCOUNT_BANDS = ["No Discount", "1-10% Discount", "11-20% Discount",
                  "21-30% Discount", "30%+ Discount"]
# Churn-risk levels, highest risk first.
CHURN_LEVELS = ["High Risk", "Medium Risk", "Low Risk"]
# Value segments, most valuable first.
SEGMENTS = ["Premium", "Regular", "Budget"]
# Day names for order_day_of_week 0..6.
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def discount_bucket(c, settings: RunSettings = DEFAULT_SETTINGS) -> Column:
    """Discount band; upper edges are inclusive, negative discounts land in 1-10%."""
    c = _col(c)
    e1, e2, e3 = settings.discount_edges
    return (
        F.when(c == 0, F.lit(DISCOUNT_BANDS[0]))
        .when(c <= e1, F.lit(DISCOUNT_BANDS[1]))
        .when(c <= e2, F.lit(DISCOUNT_BANDS[2]))
        .when(c <= e3, F.lit(DISCOUNT_BANDS[3]))
        .otherwise(F.lit(DISCOUNT_BANDS[4]))
    )


def label_order(c, labels: list[str], other: int | None = None) -> Column:
    """Fixed display position (1-based) of a label; ``other`` for unlisted labels."""
    c = _col(c)
    expr = None
    for i, label in enumerate(labels, start=1):
        expr = F.when(c == label, F.lit(i)) if expr is None else expr.when(c == label, F.lit(i))
    return expr.otherwise(F.lit(other)) if other is not None else expr


def three_bands(c, low: Column, high: Column, names: tuple[str, str, str]) -> Column:
    c = _col(c)
    return (F.when(c >= high, F.lit(names[0]))
            .when(c >= low, F.lit(names[1]))
            .otherwise(F.lit(names[2])))


def monetary_segment(m, p33: Column, p67: Column) -> Column:
    return three_bands(m, p33, p67, ("High Spender", "Medium Spender", "Low Spender"))


def frequency_segment(f, p33: Column, p67: Column) -> Column:
    return three_bands(f, p33, p67, ("Frequent Buyer", "Regular Buyer", "Occasional Buyer"))


def recency_segment(r, settings: RunSettings = DEFAULT_SETTINGS) -> Column:
    r = _col(r)
    d1, d2, d3 = settings.recency_days
    return (F.when(r <= d1, F.lit("Active"))
            .when(r <= d2, F.lit("Cooling"))
            .when(r <= d3, F.lit("At Risk"))
            .otherwise(F.lit("Churned")))


def customer_segment(m, f, r, thresholds: dict[str, Column],
                     settings: RunSettings = DEFAULT_SETTINGS) -> Column:
    m, f, r = _col(m), _col(f), _col(r)
    _, d2, d3 = settings.recency_days
    return (
        F.when((m >= thresholds["revenue_p67"]) & (f >= thresholds["orders_p67"]) & (r <= d2),
               F.lit("Premium"))
        .when((m >= thresholds["revenue_p33"]) & (f >= thresholds["orders_p33"]) & (r <= d3),
              F.lit("Regular"))
        .otherwise(F.lit("Budget"))
    )


def churn_risk(r, settings: RunSettings = DEFAULT_SETTINGS) -> Column:
    r = _col(r)
    _, d2, d3 = settings.recency_days
    return (F.when(r > d3, F.lit("High Risk"))
            .when(r > d2, F.lit("Medium Risk"))
            .otherwise(F.lit("Low Risk")))


def day_name(c) -> Column:
    """'Sunday' for 0 through 'Saturday' for 6; NULL otherwise."""
    return label_of(c, dict(enumerate(DAY_NAMES)))


def label_of(c, mapping: dict) -> Column:
    """Look a value up in a fixed mapping; NULL when it is not listed."""
    c = _col(c)
    expr = None
    for key, label in mapping.items():
        expr = F.when(c == key, F.lit(label)) if expr is None else expr.when(c == key, F.lit(label))
    return expr
