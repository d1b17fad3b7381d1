"""Text rules: booleans spelled as text, space trimming and display labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def text_to_boolean(c) -> Column:
    """TRUE/FALSE in any case become booleans; anything else (yes, 1, padded) is NULL."""
    up = F.upper(_col(c).cast("string"))
    return F.when(up == "TRUE", F.lit(True)).when(up == "FALSE", F.lit(False))


def trim_spaces(c) -> Column:
    """Remove leading and trailing space characters only; tabs stay."""
    return F.btrim(_col(c), F.lit(" "))


def money_label(c) -> Column:
    """'$1.3M' style label for an amount; NULL stays NULL."""
    millions = F.round(F.try_divide(_col(c), F.lit(1_000_000.0)), 1)
    return F.when(millions.isNotNull(),
                  F.concat(F.lit("$"), F.format_string("%.1f", millions), F.lit("M")))


def percent_label(c) -> Column:
    """'35.0%' style label for a percentage; NULL stays NULL."""
    rounded = F.round(_col(c), 1)
    return F.when(rounded.isNotNull(), F.concat(F.format_string("%.1f", rounded), F.lit("%")))
