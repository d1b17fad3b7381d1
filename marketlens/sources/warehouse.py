"""Layered Parquet warehouse: raw, staging, clean, analytics and mart tables in versions.

Each version of a table has a folder of its own, ``<root>/<layer>/<table>/<fingerprint>-<writer>``. The
fingerprint tells what the version was built from (``sources.lineage``), so a job finds the version
that belongs to its files and settings and builds it only if there is none. Nothing is ever written
over: jobs that build the same version at once each finish their own copy, all then read the one that sorts first,
and readers keep the version they opened. Spark writes ``_SUCCESS`` last, and a folder without it is
no version, so a stopped run leaves nothing half-written to readers and a rerun completes what is missing.

A finished refresh publishes its versions of all tables together, in one small file.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, SparkSession

from marketlens.session import fit_shuffles
from marketlens.settings import DEFAULT_SETTINGS, RunSettings
from marketlens.sources import lineage, storage
from marketlens.sources.landing import table_path

#: When each version folder written by this process was begun; only these may be removed.
_written: dict[str, dt.datetime] = {}


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc)


def new_moment() -> str:
    """A new name; later ones sort last."""
    return f"{_now():%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:12]}"


class Warehouse:
    """The stored tables as one set of delivered files and settings has them."""

    def __init__(self, spark: SparkSession, root: str, settings: RunSettings = DEFAULT_SETTINGS,
                 delivered: Callable[[str], str] = lambda name: ""):
        self.spark = spark
        self.root = root.rstrip("/")
        self.settings = settings
        self._delivered = delivered
        self._files: dict[str, str] = {}
        self._opened: dict[str, str] = {}

    @classmethod
    def for_source(cls, spark: SparkSession, source_folder: str,
                   settings: RunSettings = DEFAULT_SETTINGS) -> "Warehouse":
        """A warehouse under the session's checkpoint folder, one per source folder.

        Shuffles of the session are fitted to the delivered sales, by far the largest table.
        """
        folder = source_folder.rstrip("/")
        fit_shuffles(spark, storage.stored_bytes(spark, table_path(folder, "sales_orders")))
        tag = hashlib.sha1(folder.encode()).hexdigest()[:12]
        return cls(spark, f"{storage.checkpoint_root(spark)}/marketlens-warehouse/{tag}", settings,
                   lambda name: storage.contents(
                       spark, [folder] if name == lineage.ALL_FILES else [table_path(folder, name), f"{folder}/{name}"]))

    def _files_of(self, name: str) -> str:
        if name not in self._files:  # listed once, so that one job sees one state of the files
            self._files[name] = self._delivered(name)
        return self._files[name]

    def _table_folder(self, layer: str, name: str) -> str:
        return f"{self.root}/{layer}/{name.lower()}"

    def fingerprint(self, layer: str, name: str) -> str:
        return lineage.fingerprint(f"{layer}.{name}", self.settings, self._files_of)

    def version(self, layer: str, name: str) -> str | None:
        """Folder of the finished version for these files and settings, if there is one."""
        table = f"{layer}.{name}"
        if table not in self._opened:
            folder, own = self._table_folder(layer, name), self.fingerprint(layer, name)
            found = (f"{folder}/{entry}" for entry in sorted(storage.list_names(self.spark, folder))
                     if entry.startswith(f"{own}-"))
            finished = next((path for path in found if storage.exists(self.spark, f"{path}/_SUCCESS")), None)
            if finished is None:
                return None
            self._opened[table] = finished
        return self._opened[table]

    def is_complete(self, layer: str, name: str) -> bool:
        return self.version(layer, name) is not None

    def store(self, layer: str, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        """The stored table; ``build`` is called only if this version is missing."""
        if not self.is_complete(layer, name):
            folder = f"{self._table_folder(layer, name)}/{self.fingerprint(layer, name)}-{uuid.uuid4().hex[:12]}"
            _written[folder] = _now()
            build().write.parquet(folder)
        return self.read(layer, name)

    def replace(self, df: DataFrame, layer: str, name: str) -> DataFrame:
        return self.store(layer, name, lambda: df)

    def read(self, layer: str, name: str) -> DataFrame:
        path = self.version(layer, name)
        if path is None:
            raise FileNotFoundError(f"{layer}.{name} has not been written for these files and settings")
        return self.spark.read.parquet(path)

    def publish(self, tables: Iterable[tuple[str, str]]) -> None:
        """Make this run's versions of ``tables`` the current ones, all at once."""
        lines = [f"{layer}.{name} {self.version(layer, name)}" for layer, name in tables]
        storage.write_text(self.spark, f"{self.root}/_published/{new_moment()}", "\n".join(lines))

    def published(self) -> dict[str, str]:
        """Folder of each table's current version, by ``layer.NAME``; empty before the first refresh."""
        moments = [name for name in storage.list_names(self.spark, f"{self.root}/_published") if name[0] not in "._"]
        if not moments:
            return {}
        text = storage.read_text(self.spark, f"{self.root}/_published/{max(moments)}")
        return dict(line.split(" ", 1) for line in text.splitlines())

    def export_path(self, name: str) -> str:
        """A new folder for an export of a mart."""
        return f"{self.root}/export/{name.lower()}/{new_moment()}"

    def expire(self, keep: dt.timedelta) -> list[str]:
        """Remove versions that are neither current nor younger than ``keep``.

        Only folders that this process wrote are deleted. Those that earlier ones left are returned, for
        whoever looks after the storage. Give readers of a replaced version ``keep`` to finish.
        """
        current, left = set(self.published().values()), []
        for layer in storage.list_names(self.spark, self.root):
            if layer not in ("raw", "staging", "clean", "analytics", "mart"):
                continue
            for table in storage.list_names(self.spark, f"{self.root}/{layer}"):
                for folder, begun in storage.folders(self.spark, f"{self.root}/{layer}/{table}"):
                    if folder in current or _now() - begun < keep:
                        continue
                    if folder in _written:
                        storage.remove_folder(self.spark, folder)
                        del _written[folder]
                        self._opened = {t: path for t, path in self._opened.items() if path != folder}
                    else:
                        left.append(folder)
        return left
