"""CSV deliveries: any number of headed files per table, each accepted or refused on its own.

A file lands if its header names exactly the table's columns, in any order. Only headers are read to
decide that. In the files, NULL is an empty field and an empty text is a pair of quotes; quotes within
a text are doubled.

A value may hold line breaks, so Spark reads such a file from start to end in one task. Large files are looked
through first: if each of their lines is a record of its own, tasks share them in parts.
"""

from __future__ import annotations

import csv
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.sources import storage
from marketlens.sources.landing import SMALL_FILE

_FORMAT = {"header": True, "quote": '"', "escape": '"', "encoding": "UTF-8", "lineSep": "\n",
           "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False,
           "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
WRITE_OPTIONS = _FORMAT | {"nullValue": "", "emptyValue": '""'}
#: Stands for an empty field while a file is read; the noncharacter keeps it apart from any text.
_NO_VALUE = "￿no value"
READ_OPTIONS = _FORMAT | {"nullValue": _NO_VALUE, "emptyValue": "", "multiLine": True, "maxCharsPerColumn": -1}

#: A line that is a whole record: quotes stand only around values, and doubled within them. Carriage returns, which
#: may belong to a line break, are left to the reader of whole files.
_VALUE = r'(?:"[^"\r]*+(?:""[^"\r]*+)*+"|[^",\r]*+)'
_RECORD = rf"\A{_VALUE}(?:,{_VALUE})*+\z"


@dataclass(frozen=True)
class SortedFiles:
    """Accepted files by the order of their columns, and (file, reason) of each refused one."""

    accepted: dict[tuple[str, ...], list[str]]
    refused: list[tuple[str, str]]


def headers(spark: SparkSession, folder: str) -> dict[str, tuple[str, ...]]:
    """Column names of every CSV file at or below ``folder``, by path; none for an empty file.

    Executors read the small files; of large ones, which are few for their volume, only the start is read.
    """
    if not storage.exists(spark, folder):
        return {}
    files = (spark.read.format("binaryFile").option("recursiveFileLookup", True)
             .option("pathGlobFilter", "*.csv").load(folder))
    line = F.substring_index(F.substring("content", 1, 1_000_000).cast("string"), "\n", 1)
    found = {row["path"]: row["line"] for row in
             files.where(F.col("length") <= SMALL_FILE).select("path", line.alias("line")).collect()}
    large = [row["path"] for row in files.where(F.col("length") > SMALL_FILE).select("path").collect()]
    found.update(zip(large, storage.first_lines(spark, large), strict=True))
    return {path: tuple(next(csv.reader([text.removeprefix("\ufeff").rstrip("\r")]), ()))
            for path, text in sorted(found.items())}


def sort_files(spark: SparkSession, folder: str, schema: T.StructType) -> SortedFiles:
    """Compare the header of every CSV file at or below ``folder`` with the columns of ``schema``."""
    accepted: dict[tuple[str, ...], list[str]] = {}
    refused = []
    for file, names in headers(spark, folder).items():
        if sorted(names) == sorted(schema.names):
            accepted.setdefault(names, []).append(file)
            continue
        missing = [n for n in schema.names if n not in names]
        unknown = [n for n in names if n not in schema.names]
        refused.append((file, "; ".join(
            [f"missing {n}" for n in missing] + [f"unknown {n}" for n in unknown]) or "repeated column"))
    return SortedFiles(accepted, refused)


def _in_parts(spark: SparkSession, paths: list[str]) -> set[str]:
    """The large files that can be read in parts, since no record goes over several lines."""
    listed = spark.read.format("binaryFile").load(paths).where(F.col("length") > SMALL_FILE)
    large = {row["file_path"]: row["path"] for row in listed.select("path", "_metadata.file_path").collect()}
    if not large:
        return set()
    line = F.col("value")
    # The reader of parts leaves out lines of blanks, which may be records.
    whole = line.rlike(_RECORD) & line.rlike(r"[^\x00-\x20]")
    lines = spark.read.option("lineSep", "\n").text(list(large.values()))
    broken = lines.where(~whole).select("_metadata.file_path").distinct().collect()
    return set(large.values()) - {large[row["file_path"]] for row in broken}


def read_csv(spark: SparkSession, paths: list[str], schema: T.StructType) -> DataFrame:
    """The rows of headed CSV files that all have the columns of ``schema`` in this order."""
    parts = _in_parts(spark, paths)
    reads = [(False, [path for path in paths if path in parts]), (True, [path for path in paths if path not in parts])]
    return reduce(DataFrame.union, [spark.read.options(**READ_OPTIONS | {"multiLine": over_lines}).schema(schema).csv(some)
                                    for over_lines, some in reads if some])


def read_files(spark: SparkSession, files: SortedFiles, schema: T.StructType) -> DataFrame:
    """The rows of all accepted files, in the columns of ``schema``."""
    parts = [read_csv(spark, paths, T.StructType([schema[n] for n in names])).select(*schema.names)
             for names, paths in files.accepted.items()]
    return reduce(DataFrame.union, parts) if parts else spark.createDataFrame([], schema)
