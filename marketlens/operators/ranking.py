"""Ranks, shares of a total, business-order sorts and top-k over aggregated rows.

The unpartitioned windows here run on the output of a ``groupBy`` (a handful
of regions, categories or bands), never on a fact table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def rank_desc(c) -> Column:
    """Descending rank with gaps for ties; a NULL value ranks first."""
    return F.rank().over(Window.orderBy(_col(c).desc_nulls_first())).cast("int")


def share_of_total(c, within: Sequence[str] = ()) -> Column:
    """Value as a percentage of its sum over all rows (or over ``within`` groups)."""
    total = F.sum(_col(c)).over(Window.partitionBy(*within))
    return F.try_divide(_col(c).cast("double"), total.cast("double")) * 100.0


def position_by(order_by: Sequence[Column]) -> Column:
    """1-based display position in the given order."""
    return F.row_number().over(Window.orderBy(*order_by)).cast("int")


def top_k_per_group(df: DataFrame, group: Sequence[str], measure: str, k: int) -> DataFrame:
    """Rows whose competition rank (1 + count of strictly greater values) is at most k.

    ``rank() <= k`` is planned as a ``WindowGroupLimit``, so every map task
    keeps only its local top k per group before the shuffle.
    """
    w = Window.partitionBy(*group).orderBy(F.col(measure).desc())
    return (df.withColumn("_rank", F.rank().over(w))
              .where(F.col("_rank") <= k))


def top_k(df: DataFrame, order_by: Sequence[Column], k: int) -> DataFrame:
    """The first k rows in a total order; planned as ``TakeOrderedAndProject``."""
    return df.orderBy(*order_by).limit(k)
