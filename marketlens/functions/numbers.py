"""Numeric rules: staging precision, exact money sums and half-away-from-zero rounding.

Money is held as exact decimals so that totals are the same whatever order the
partitions are summed in. A fact measure is written as a double, but every
measure has at most four decimal places, so casting it back to ``EXACT_MONEY``
recovers the exact value before it is summed.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.schemas import FRACTION, MONEY

# Wide enough for 100 TB of order lines in any local currency.
EXACT_MONEY = T.DecimalType(30, 4)


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def to_money(c) -> Column:
    """A double's shortest decimal form rounded half away from zero to cents."""
    return _col(c).cast(MONEY)


def to_fraction(c) -> Column:
    """A fraction of 1 rounded half away from zero to 2 places."""
    return _col(c).cast(FRACTION)


def exact_sum(c) -> Column:
    """Order-independent sum of a money column (double or decimal)."""
    return F.sum(_col(c).cast(EXACT_MONEY))


def exact_avg(c) -> Column:
    """Order-independent mean of a money column."""
    return F.avg(_col(c).cast(EXACT_MONEY))


def round_half_up(c, places: int) -> Column:
    """Round half away from zero, returned as a double.

    Decimals round exactly. Doubles round their shortest decimal form, so the
    double 1.005 gives 1.01 as a person reading it would expect.
    """
    return F.round(_col(c), places).cast("double")


def pct(num, den) -> Column:
    """num / den × 100 as a double; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double")) * 100.0


def safe_ratio(num, den) -> Column:
    """num / den as a double; NULL when den is 0 or NULL."""
    return F.try_divide(_col(num).cast("double"), _col(den).cast("double"))
