"""Landing: delivered files into the raw layer, unchanged apart from typing.

* Sales order files must match the declared raw schema; a file that does not
  is rejected whole and none of its rows land.
* The customer file is read as eight text columns; a header line that an
  upload stored as a data row is dropped.
* The product catalogue keeps inferred types (cost double, launch date date)
  but the active flag stays text, because its spellings are not uniform.
"""

from __future__ import annotations

import io
from collections.abc import Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pandas as pd
from pyarrow import parquet
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import from_arrow_schema

from marketlens.schemas import RAW_CUSTOMERS, RAW_PRODUCTS, RAW_SALES_ORDERS


#: From how many files on executors check them, and up to which size in bytes.
FEW_FILES, SMALL_FILE = 64, 16 * 1024 * 1024


class SourceTables(NamedTuple):
    sales_orders: DataFrame
    customers: DataFrame
    products: DataFrame


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def _same_shape(actual: T.StructType, declared: T.StructType) -> bool:
    return [(f.name, f.dataType) for f in actual.fields] == [(f.name, f.dataType) for f in declared.fields]


def _file_schema(content: bytes) -> T.StructType:
    """Schema of a Parquet file as Spark reads it."""
    file = parquet.ParquetFile(io.BytesIO(content))
    fields = from_arrow_schema(file.schema_arrow, prefer_timestamp_ntz=True).fields
    # Old writers store times of the UTC calendar as INT96, without saying that they are UTC.
    old = {c.name for c in map(file.schema.column, range(len(file.schema))) if c.physical_type == "INT96"}
    return T.StructType([T.StructField(f.name, T.TimestampType() if f.name in old else f.dataType) for f in fields])


def _check_small_files(files: DataFrame) -> DataFrame:
    """``file`` and ``accepted`` for files that executors read whole."""
    def check(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield pd.DataFrame({"file": frame["path"], "accepted": [
                _same_shape(_file_schema(content), RAW_SALES_ORDERS) for content in frame["content"]]})

    return files.select("path", "content").mapInPandas(check, "file string, accepted boolean")


def check_sales_files(spark: SparkSession, path: str) -> DataFrame:
    """``file`` and ``accepted``: whether each Parquet file at or below ``path`` has the declared raw sales schema.

    Many small files are checked on the executors. For large files and for those that seem wrong, of
    which there are few, Spark reads the footers, of several files at a time.
    """
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.parquet").load(path))
    if len(files.select("path").take(FEW_FILES + 1)) > FEW_FILES:
        good = _check_small_files(files.where(F.col("length") <= SMALL_FILE)).where("accepted").checkpoint()
        files = files.join(good, files["path"] == good["file"], "left_anti")
    else:
        good = spark.createDataFrame([], "file string, accepted boolean")
    names = [row["path"] for row in files.select("path").collect()]
    with ThreadPoolExecutor(max_workers=16) as pool:
        fits = pool.map(lambda file: _same_shape(spark.read.parquet(file).schema, RAW_SALES_ORDERS), names)
        rest = spark.createDataFrame(list(zip(names, fits, strict=True)), good.schema)
    return good.union(rest).coalesce(1)


def land_sales_orders(spark: SparkSession, accepted: Sequence[str]) -> DataFrame:
    """Raw sales rows of the accepted files, exactly as delivered."""
    if not accepted:
        return spark.createDataFrame([], RAW_SALES_ORDERS)
    return spark.read.schema(RAW_SALES_ORDERS).parquet(*accepted)


def is_header_row(df: DataFrame, columns: Iterable[str] | None = None) -> Column:
    """True when every text column holds exactly its own name (NULL never matches)."""
    names = list(columns) if columns is not None else [
        f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    cond = F.lit(True)
    for name in names:
        cond = cond & F.col(name).eqNullSafe(F.lit(name))
    return cond


def land_customers(customers: DataFrame) -> DataFrame:
    """All eight columns as text, header rows dropped, repeats kept."""
    typed = customers.select(*[F.col(f.name).cast("string").alias(f.name) for f in RAW_CUSTOMERS.fields])
    return typed.where(~is_header_row(typed))


def land_products(products: DataFrame) -> DataFrame:
    """Catalogue with cost as double, launch date as date, active flag as text."""
    typed = products.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_PRODUCTS.fields])
    return typed.where(~is_header_row(typed))


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """A headed CSV with numbers and dates detected from the data."""
    return spark.read.csv(path, header=True, inferSchema=True)


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A headed CSV read into declared columns; the header never becomes a row."""
    return spark.read.schema(schema).csv(path, header=True, enforceSchema=False)
