"""CSV files that come without a declared schema: column types that fit every value.

All values are looked at, so neither the order of rows nor a sample decides. A type is chosen only if it
keeps what the text says: codes with leading zeros, padded numbers and numbers beyond 64 bits stay text.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources import deliveries

_WHOLE = r"-?(0|[1-9][0-9]*)"
_DAY = r"[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = r"[T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?( ?(Z|UTC|[+-][0-9]{2}(:?[0-9]{2})?))?"

#: One bit for each kind of value; text that is nothing else has the last.
KINDS = ("bigint", "double", "date", "timestamp", "boolean", "string")


def _kind(name: str) -> Column:
    """The bit of a value's kind; NULL has none."""
    c = F.col(f"`{name}`")

    def whole(pattern: str) -> Column:
        return c.rlike(rf"\A({pattern})\z")

    fits = (whole(_WHOLE) & c.try_cast("bigint").isNotNull(),
            whole(_WHOLE + r"\.[0-9]+([eE][+-]?[0-9]+)?|NaN|-?Infinity"),
            whole(_DAY) & c.try_cast("date").isNotNull(),
            whole(_DAY + _TIME) & c.try_cast("timestamp").isNotNull(),
            F.lower(c).isin("true", "false"))
    kind = F.when(c.isNull(), F.lit(None).cast("int"))
    for bit, fit in enumerate(fits):
        kind = kind.when(fit, F.lit(1 << bit))
    return kind.otherwise(F.lit(1 << len(fits)))


def _type_of(kinds: int | None) -> str:
    """The first type that all kinds found fit; whole numbers are also doubles."""
    if kinds == 3:
        return "double"
    return next((name for bit, name in enumerate(KINDS) if kinds == 1 << bit), "string")


def read_text(spark: SparkSession, folder: str) -> DataFrame:
    """All CSV files at or below ``folder`` with every column as text; files may order or lack columns as they like."""
    groups: dict[tuple[str, ...], list[str]] = {}
    for path, names in deliveries.headers(spark, folder).items():
        if names:
            groups.setdefault(names, []).append(path)
    parts = [deliveries.read_csv(spark, paths, T.StructType([T.StructField(name, T.StringType()) for name in names]))
             for names, paths in groups.items()]
    if not parts:
        return spark.createDataFrame([], T.StructType([]))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def infer_types(table: DataFrame) -> dict[str, tuple[str, int]]:
    """Type and number of values, NULL left out, of each text column, from one pass over the table."""
    if not table.columns:
        return {}
    found = table.agg(*[F.struct(F.bit_or(_kind(name)), F.count(f"`{name}`")) for name in table.columns]).first()
    return {name: (_type_of(kinds), values) for name, (kinds, values) in zip(table.columns, found, strict=True)}


def typed(table: DataFrame, types: dict[str, tuple[str, int]]) -> DataFrame:
    return table.select(*[F.col(f"`{name}`").cast(kind).alias(name) for name, (kind, _) in types.items()])
