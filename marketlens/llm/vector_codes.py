"""Vector compression: each part of a vector becomes the number of its nearest codebook entry.

Vectors are rounded down to a grid of whole numbers, so distances, ties and codebooks are exact and don't
depend on how rows are spread over tasks. Near parts share a coarse cell. For each cell met, a task works
out once which entries can be nearest to a point within it: an entry is out if its least distance to the
cell exceeds another one's greatest. Only the others are measured for the parts in that cell.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import stored

#: Cells whose entries a task remembers for each part before it starts afresh, about 10 MB.
CACHED_CELLS = 50_000
#: Rows measured at once.
ROWS = 4_000


class NearestEntries:
    """Finds the nearest entry of one codebook, with a memory of coarse cells."""

    def __init__(self, entries: np.ndarray):
        self.entries = entries
        # Cells are about two standard deviations wide, so that most parts meet one seen before.
        self.shift = int(math.log2(max(1.0, 2 * float(entries.std()))))
        self.known: dict[bytes, int] = {}
        self.possible = np.zeros((CACHED_CELLS + ROWS, len(entries)), dtype=bool)

    def undominated(self, cells: np.ndarray) -> np.ndarray:
        """For each cell, which entries are nearest to some point of it as far as distances to the cell tell."""
        low = (cells << self.shift)[:, None, :]
        high = low + (1 << self.shift) - 1
        outside = np.maximum(np.maximum(low - self.entries, self.entries - high), 0)
        across = np.maximum(np.abs(self.entries - low), np.abs(high - self.entries))
        return (outside ** 2).sum(axis=2) <= (across ** 2).sum(axis=2).min(axis=1, keepdims=True)

    def __call__(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest entry (ties: the lowest) and squared distance to it, for up to ``ROWS`` parts."""
        if len(self.known) > CACHED_CELLS:
            self.known.clear()
        cells = np.ascontiguousarray(parts >> self.shift)
        keys = cells.view(f"V{cells.itemsize * cells.shape[1]}").ravel().tolist()
        new = {key: row for row, key in enumerate(keys) if key not in self.known}
        if new:
            first = len(self.known)
            self.possible[first:first + len(new)] = self.undominated(cells[list(new.values())])
            self.known.update(zip(new, range(first, first + len(new)), strict=True))
        row, entry = np.nonzero(self.possible[[self.known[key] for key in keys]])
        distances = np.full((len(parts), len(self.entries)), np.iinfo(np.int64).max)
        distances[row, entry] = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        codes = distances.argmin(axis=1)
        return codes, distances[np.arange(len(parts)), codes]


def on_grid(vectors: DataFrame, scale: int, id_col: str, vector_col: str, label_col: str) -> tuple[DataFrame, int]:
    """``vec_id``, ``label`` and ``grid``, the vector in whole steps of ``1 / scale``, and the vectors' length."""
    value = F.col(vector_col).cast("array<double>")
    found = vectors.select(F.col(id_col).alias("vec_id"), F.col(label_col).alias("label"), value.alias("vector")).where(
        F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & (F.size("vector") > 0))
    usual = found.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), F.desc("n")).first()
    length = usual["n"] if usual else 0
    # Beyond this, a squared distance might not fit 64 bits.
    largest = math.isqrt((2 ** 63 - 1) // max(1, length)) // 2 // scale
    kept = found.where((F.size("vector") == length) & F.forall("vector", lambda x: F.abs(x) < largest))
    grid = F.transform("vector", lambda x: F.floor(x * scale).cast("int"))
    return stored(kept.select("vec_id", "label", grid.alias("grid")), "vector-grid"), length


def compress_vectors(vectors: DataFrame, parts: int = 8, entries: int = 16, rounds: int = 6, scale: int = 4096,
                     id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label") -> tuple[list[np.ndarray], DataFrame]:
    """Codebooks, one for each of ``parts`` consecutive parts, and the coded vectors.

    The vectors come as ``vec_id``, ``label``, ``codes`` (an entry for each part) and ``error``, the squared
    distance to those entries in steps of ``1 / scale``. Codebooks start as the vectors with the smallest
    ids and are then moved ``rounds`` times to the rounded-down mean of their parts; unused entries stay.
    With fewer vectors than ``entries``, codebooks are shorter. If the length can't be divided evenly, the
    first parts are longer by one; vectors shorter than ``parts`` get a code for each component.

    Left out are vectors that are NULL, empty or hold a NULL or non-finite component, those of another
    length than most, and those so large that distances might not fit 64 bits (components over 46,000 with
    64 of them at the default scale). Repeated rows and ids are coded like all others.
    """
    grid, length = on_grid(vectors, scale, id_col, vector_col, label_col)
    cuts = np.cumsum([len(part) for part in np.array_split(np.arange(length), min(parts, length) or 1)])[:-1]

    def split(column: pa.Array) -> Iterator[list[np.ndarray]]:
        for start in range(0, len(column), ROWS):
            rows = column.slice(start, ROWS).flatten().to_numpy().astype(np.int64).reshape(-1, length)
            yield np.split(rows, cuts, axis=1)

    first = grid.orderBy(F.asc_nulls_last("vec_id"), "grid").limit(entries).collect()
    start = np.array([row["grid"] for row in first], dtype=np.int64).reshape(len(first), length)
    books = np.split(start, cuts, axis=1)

    def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(book) for book in books]
        sums, counts = [np.zeros_like(book) for book in books], np.zeros((len(books), len(first)), dtype=np.int64)
        for batch in batches:
            for pieces in split(batch.column(0)):
                for n, piece in enumerate(pieces):
                    codes = nearest[n](piece)[0]
                    np.add.at(sums[n], codes, piece)
                    counts[n] += np.bincount(codes, minlength=len(first))
        for n, total in enumerate(sums):
            entry, at = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_pydict({
                "part": np.full(total.size, n, dtype=np.int32), "entry": entry.astype(np.int32),
                "at": at.astype(np.int32), "total": total.ravel(), "n": counts[n][entry]})

    for _ in range(rounds if first else 0):
        means = (grid.select("grid").mapInArrow(totals, "part int, entry int, at int, total long, n long")
                 .groupBy("part", "entry", "at").agg(F.sum("total").alias("total"), F.sum("n").alias("n")))
        books = [book.copy() for book in books]
        for row in means.where("n > 0").collect():  # one row for each component of the codebooks
            books[row["part"]][row["entry"], row["at"]] = row["total"] // row["n"]

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        nearest = [NearestEntries(book) for book in books]
        for batch in batches:
            found = [[find(piece) for find, piece in zip(nearest, pieces, strict=True)]
                     for pieces in split(batch.column("grid"))]
            if not found:
                continue
            codes = np.concatenate([np.stack([c for c, _ in part], axis=1) for part in found]).astype(np.int32)
            error = np.concatenate([sum(d for _, d in part) for part in found])
            offsets = np.arange(0, codes.size + 1, codes.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"), pa.ListArray.from_arrays(offsets, codes.ravel()),
                 pa.array(error)], names=["vec_id", "label", "codes", "error"])

    kinds = dict(grid.dtypes)
    return books, grid.mapInArrow(
        coded, f"vec_id {kinds['vec_id']}, label {kinds['label']}, codes array<int>, error long")


def digest(codebooks: list[np.ndarray]) -> str:
    """SHA-256 of all components in order of part, entry and position, joined by commas."""
    return hashlib.sha256(",".join(str(x) for book in codebooks for x in book.ravel().tolist()).encode()).hexdigest()
