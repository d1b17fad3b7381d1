"""Small file-system helpers over Hadoop's FileSystem API.

Paths may live on any file system the cluster's Hadoop configuration knows
(HDFS, object stores, local disk in tests); only metadata and tiny marker files
go through these helpers, never table data.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession
from pyspark.sql import functions as F


def _fs_and_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs_and_path(spark, path)
    return bool(fs.exists(hpath))


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of a file or of all files below a folder; 0 when there is none."""
    fs, hpath = _fs_and_path(spark, path)
    return int(fs.getContentSummary(hpath).getLength()) if fs.exists(hpath) else 0


def write_marker(spark: SparkSession, path: str, text: str) -> None:
    """Create (or rewrite) a small marker file owned by this library."""
    fs, hpath = _fs_and_path(spark, path)
    out = fs.create(hpath, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def rename(spark: SparkSession, path: str, new: str) -> None:
    """Give a file or folder another name, which must be new, on the same file system."""
    fs, hpath = _fs_and_path(spark, path)
    target = _fs_and_path(spark, new)[1]
    fs.mkdirs(target.getParent())
    if not fs.rename(hpath, target):
        raise OSError(f"{path} could not be renamed to {new}")


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Create a small text file that readers see either whole or not at all. Its name must be new."""
    folder, _, name = path.rpartition("/")
    write_marker(spark, f"{folder}/_{name}", text)
    rename(spark, f"{folder}/_{name}", path)


def read_text(spark: SparkSession, path: str) -> str:
    return "\n".join(row["value"] for row in spark.read.text(path).collect())


def folders(spark: SparkSession, folder: str) -> list[tuple[str, dt.datetime]]:
    """Path and time of the last change of each folder within ``folder``."""
    fs, hpath = _fs_and_path(spark, folder)
    return [(f"{folder}/{status.getPath().getName()}",
             dt.datetime.fromtimestamp(status.getModificationTime() / 1000, dt.timezone.utc))
            for status in fs.listStatus(hpath) if status.isDirectory()]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder. Callers pass only what they wrote themselves."""
    fs, hpath = _fs_and_path(spark, path)
    fs.delete(hpath, True)


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Names of the entries of a folder; empty when it does not exist."""
    fs, hpath = _fs_and_path(spark, folder)
    if not fs.exists(hpath):
        return []
    return [str(st.getPath().getName()) for st in fs.listStatus(hpath)]


def contents(spark: SparkSession, paths: list[str]) -> str:
    """A text that changes when a file at or below one of the paths is added, removed or written again.

    Spark lists folders, in parallel where there are many; names, sizes and times are read, not data.
    """
    seen = []
    for path in paths:
        fs, hpath = _fs_and_path(spark, path)
        if not fs.exists(hpath):
            continue
        status = fs.getFileStatus(hpath)
        if status.isFile():
            seen.append(f"{hpath.getName()}|{status.getLen()}|{status.getModificationTime()}")
            continue
        listed = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path).select(
            F.xxhash64("path", "length", "modificationTime").alias("file"))
        row = listed.agg(F.count("*"), F.bit_xor("file"), F.sum(F.col("file").cast("decimal(38,0)"))).first()
        seen.append(f"{hpath.getName()}|" + "|".join(map(str, row)))
    return "\n".join(seen)


def first_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """The first line of each text file, empty for an empty file. All files are on one file system."""
    if not paths:
        return []
    jvm = spark.sparkContext._jvm
    # Looked up once: each lookup by name asks the JVM several times.
    path_of, reader_of, stream_of = (
        jvm.org.apache.hadoop.fs.Path, jvm.java.io.BufferedReader, jvm.java.io.InputStreamReader)
    fs, _ = _fs_and_path(spark, paths[0])
    lines = []
    for path in paths:
        reader = reader_of(stream_of(fs.open(path_of(path)), "UTF-8"))
        try:
            lines.append(reader.readLine() or "")
        finally:
            reader.close()
    return lines


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names for checkpoints and written tables."""
    root = spark.sparkContext.getCheckpointDir()
    if not root:
        root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set; set it to a shared folder")
    return str(root).rstrip("/")
