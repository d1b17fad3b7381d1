"""Feeding document texts to Python in small Arrow batches, and storing intermediate tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from marketlens.sources.storage import checkpoint_root

#: Rows a task hands back to Spark at once.
OUTPUT_ROWS = 20_000
#: Whether Spark deletes a query's shuffle files when the query ends.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def map_columns(df: DataFrame, schema: T.StructType | str,
                columns_of: Callable[[Iterator[tuple]], Iterable[Iterable]]) -> DataFrame:
    """Stream a partition's rows, as tuples, through ``columns_of`` and return the rows of the columns it yields.

    ``columns_of`` sees one partition as an iterator, so it can keep a bounded cache across rows. It yields
    one list or array for each field of ``schema``, any number of times.
    Input and output move in Arrow batches; neither side ever holds a partition whole.
    """
    schema = T.StructType.fromDDL(schema) if isinstance(schema, str) else schema
    arrow = to_arrow_schema(schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def inputs():
            for batch in batches:
                for start in range(0, batch.num_rows, 500):
                    part = batch.slice(start, 500)
                    yield from zip(*(c.to_pylist() for c in part.columns), strict=True)

        for columns in columns_of(inputs()):
            rows = pa.RecordBatch.from_arrays(
                [pa.array(c, type=f.type) for c, f in zip(columns, arrow, strict=True)], schema=arrow)
            for start in range(0, rows.num_rows, OUTPUT_ROWS):
                yield rows.slice(start, OUTPUT_ROWS)

    return df.mapInArrow(run, schema)


def map_rows(df: DataFrame, schema: T.StructType | str,
             rows_of: Callable[[Iterator[tuple]], Iterable[tuple]]) -> DataFrame:
    """Like ``map_columns``, for a function that yields single rows as tuples."""
    def columns_of(rows):
        held: list[tuple] = []
        for row in rows_of(rows):
            held.append(row)
            if len(held) >= OUTPUT_ROWS:
                yield zip(*held, strict=True)
                held = []
        if held:
            yield zip(*held, strict=True)

    return map_columns(df, schema, columns_of)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it back.

    This cuts the lineage, so that a lost executor costs a reread and not a recomputation, and
    several later steps can use the table. The shuffle files behind it are of no more use and go at once.
    """
    return stored_at(df, name)[0]


def stored_at(df: DataFrame, name: str) -> tuple[DataFrame, str]:
    """Like ``stored``, with the table's folder, for callers that remove what they need no more."""
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/marketlens-llm/{name}-{uuid.uuid4().hex}"
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path), path


def texts(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Just the id and the text (NULL: empty), so no other column can clash with what operators add."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def row_key(id_col: str = "doc_id", text_col: str = "text") -> Column:
    """A number that tells rows apart where ids are missing or shared; never NULL, and equal for a repeated row."""
    return F.xxhash64(id_col, text_col)


def keyed(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The texts of ``docs`` under their row keys: ``doc_id`` and ``text``."""
    return docs.select(row_key(id_col, text_col).alias("doc_id"), F.col(text_col).alias("text"))


def without_rows(docs: DataFrame, keys: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` less the rows whose key is among the ``row_key`` of ``keys``."""
    return docs.join(keys, row_key(id_col, text_col) == keys["row_key"], "left_anti")
