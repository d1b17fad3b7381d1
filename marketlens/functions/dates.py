"""Date rules for text dates written in ISO, US or EU form.

Uploads mix three spellings of a day. The rule below is decided by the shape of
the text alone, and a failed parse never falls back to another spelling:

* ``dddd-dd-dd`` is read year-month-day;
* ``dd/dd/dddd`` is read month/day/year when the second field is above 12,
  otherwise day/month/year (so a US date whose day is 12 or less is read as EU);
* anything else, including padded text, is NULL, as is an impossible day.

All functions return Spark ``Column`` expressions, so the rule runs inside
whole-stage code generation with no Python in the row path.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_SHAPE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
SLASH_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}$"

# Names of the text-date spellings, as reported by the format profile.
DATE_FORMATS = ["null", "iso", "us", "eu", "invalid", "other"]


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _second_field(c: Column) -> Column:
    return F.substring(c, 4, 2).try_cast("int")


def is_iso_shape(c) -> Column:
    return _col(c).rlike(ISO_SHAPE)


def is_slash_shape(c) -> Column:
    return _col(c).rlike(SLASH_SHAPE)


def parse_mixed_date(c) -> Column:
    """Text date in ISO, US or EU form to a ``DateType`` column; NULL when unreadable."""
    c = _col(c)
    return (
        F.when(is_iso_shape(c), F.try_to_date(c, "yyyy-MM-dd"))
        .when(is_slash_shape(c) & (_second_field(c) > 12), F.try_to_date(c, "MM/dd/yyyy"))
        .when(is_slash_shape(c), F.try_to_date(c, "dd/MM/yyyy"))
    )


def date_format_of(c) -> Column:
    """Which spelling a text date uses: null, iso, us, eu, invalid or other."""
    c = _col(c)
    parsed = parse_mixed_date(c)
    us = is_slash_shape(c) & (_second_field(c) > 12)
    return (
        F.when(c.isNull(), F.lit("null"))
        .when(is_iso_shape(c) & parsed.isNotNull(), F.lit("iso"))
        .when(us & parsed.isNotNull(), F.lit("us"))
        .when(is_slash_shape(c) & parsed.isNotNull(), F.lit("eu"))
        .when(is_iso_shape(c) | is_slash_shape(c), F.lit("invalid"))
        .otherwise(F.lit("other"))
    )


def as_of_literal(as_of: dt.date) -> Column:
    return F.lit(as_of).cast("date")


def elapsed_days(c, as_of: dt.date) -> Column:
    """Days from a date to ``as_of``; negative when the date lies after it."""
    return F.datediff(as_of_literal(as_of), _col(c))


def age_in_years(c, as_of: dt.date) -> Column:
    """Calendar-year difference: 2000-12-31 is 25 at 2025-01-01."""
    return (F.lit(as_of.year) - F.year(_col(c))).cast("int")


def day_of_week_sunday_zero(c) -> Column:
    """0 for Sunday through 6 for Saturday."""
    return F.dayofweek(_col(c)) - 1


def month_start(c) -> Column:
    return F.trunc(_col(c), "month")
