"""Keep the first row per key, or mark it among its copies.

Rows are brought together by key and sorted there, so they are shuffled and sorted once and no task
sorts more than its share. That would put all copies of a very frequent key (for example every NULL
order id) into one task, so crowded keys, found by a count beforehand, take another way:

* ``first_per_key`` leaves them to a ``row_number() = 1`` filter, which Spark plans as a
  ``WindowGroupLimit`` on both sides of the shuffle: each map task keeps only its local best row per key;
* ``mark_first_copies`` keeps every row, so it numbers and stores theirs. The winners are then joined back by
  that number, which no two rows share, so the join has no hot key however many copies a row has.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.window import WindowSpec


def ascending_nulls_last(columns: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_last() for c in columns]


#: Rows that one task may well sort. Keys are counted in ``KEY_GROUPS`` groups by hash; those of a larger group are crowded.
CROWD, KEY_GROUPS = 1_000_000, 1 << 16


def _split_crowded(df: DataFrame, keys: Sequence[str]) -> tuple[DataFrame, DataFrame | None]:
    """The rows of ordinary keys, and those of crowded ones if there are any."""
    group = F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS)).cast("int")
    large = df.groupBy(group.alias("_group")).count().where(F.col("count") > CROWD).select("_group").collect()
    if not large:
        return df, None
    crowded = group.isin([row["_group"] for row in large])
    return df.where(~crowded), df.where(crowded)


def _by_key(keys: Sequence[str], order_by: Sequence[Column]) -> WindowSpec:
    # Sorts compare the first 8 bytes before whole values. Those of ids are often all alike, those of a hash are not.
    return Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)


def _first_rows(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    return (df.withColumn("_first_rank", F.row_number().over(_by_key(keys, order_by)))
              .where(F.col("_first_rank") == 1)
              .drop("_first_rank"))


def first_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """One row per key value (NULL is one value): the smallest by ``order_by``."""
    ordinary, crowded = _split_crowded(df, keys)
    # Moved before they are sorted: otherwise each map task would sort all its rows only to find few copies.
    first = _first_rows(ordinary.repartition(*keys), keys, order_by)
    return first if crowded is None else first.union(_first_rows(crowded, keys, order_by))


def _mark_crowded(df: DataFrame, key: str, order_by: Sequence[Column], taken: DataFrame | None) -> DataFrame:
    numbered = df.withColumn("_row", F.monotonically_increasing_id()).checkpoint()
    first = _first_rows(numbered, [key], [*order_by, F.col("_row").asc()]).select(key, "_row")
    if taken is not None:
        known = taken.select(F.col(key).alias("_taken"), F.xxhash64(key).alias("_taken_hash"))
        same_key = (F.xxhash64(first[key]) == known["_taken_hash"]) & first[key].eqNullSafe(known["_taken"])
        first = first.join(known, same_key, "left_anti")
    marks = first.select("_row", F.lit(True).alias("is_first"))
    return (numbered.join(marks, "_row", "left")
            .withColumn("is_first", F.col("is_first").isNotNull())
            .drop("_row"))


def mark_first_copies(df: DataFrame, key: str, order_by: Sequence[Column],
                      taken: DataFrame | None = None) -> DataFrame:
    """All rows of ``df`` with ``is_first``: true for one row per key value, the smallest by ``order_by``.

    Key values in ``taken`` (NULL is one value) had their first row earlier, so none of theirs is marked.
    """
    ordinary, crowded = _split_crowded(df, [key])
    rows = ordinary.withColumn("_taken", F.lit(False))
    if taken is not None:  # a taken key comes before all rows that have it
        rows = rows.unionByName(taken.select(key, F.lit(True).alias("_taken")), allowMissingColumns=True)
    place = F.row_number().over(_by_key([key], [F.col("_taken").desc(), *order_by]))
    marked = rows.withColumn("is_first", place == 1).where(~F.col("_taken")).drop("_taken")
    return marked if crowded is None else marked.union(_mark_crowded(crowded, key, order_by, taken))
