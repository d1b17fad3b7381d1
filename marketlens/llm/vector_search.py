"""Approximate nearest neighbours by cosine, with an adaptive scan over dimensions.

Vectors are scaled to length 1 and dealt to the list of their nearest centre. A query visits the
nearest lists. Within a list, vectors are rotated at random and read in blocks of columns: after each
block, a hypothesis test on the partial distance abandons candidates that are very unlikely to
enter the query's best. Survivors are scored exactly on the original vectors.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import stored

#: Vectors that centres and the number of visited lists are fitted on, whatever the table's size.
SAMPLE = 16_000
#: Vectors of a list that one task scans at once, and queries that visit them.
CHUNK, QUERY_CHUNK = 20_000, 50_000

RESULT = "query_id long, rank int, vec_id long, score double"


def _unit(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length 1; scaling by the largest part first keeps tiny and huge vectors exact."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def usable(vectors: DataFrame, id_col: str, vector_col: str) -> DataFrame:
    """``vec_id`` and ``vector`` of rows that have a direction: no NULL, non-finite or all-zero ones."""
    value = F.col(vector_col).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return vectors.select(F.col(id_col).alias("vec_id"), value.alias("vector")).where(
        F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


@dataclass(frozen=True)
class Lists:
    """Centres of the lists, a random rotation and how many lists a query visits."""

    centres: np.ndarray
    rotation: np.ndarray
    visits: int

    def nearest(self, rows: np.ndarray, n: int) -> np.ndarray:
        return np.argsort(-(_unit(rows) @ self.centres.T), axis=1, kind="stable")[:, :n]


def fit_lists(sample: np.ndarray, lists: int, k: int, recall: float, seed: int = 5) -> Lists:
    """Centres by k-means on a sample, and enough visits to reach ``recall`` there against brute force."""
    rng = np.random.default_rng(seed)
    rows = _unit(sample)
    rotation = np.linalg.qr(rng.standard_normal((rows.shape[1], rows.shape[1])))[0]
    centres = rows[rng.choice(len(rows), min(lists, len(rows)), replace=False)]
    for _ in range(8):
        own = np.argmax(rows @ centres.T, axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, own, rows)
        moved = np.abs(sums).max(axis=1) > 1e-9
        centres[moved] = _unit(sums[moved])
    own = np.argmax(rows @ centres.T, axis=1)
    tried = rng.choice(len(rows), min(400, len(rows)), replace=False)
    near = rows[tried] @ rows.T
    near[np.arange(len(tried)), tried] = -np.inf
    best = np.argsort(-near, axis=1, kind="stable")[:, :k]
    order = np.argsort(np.argsort(-(rows[tried] @ centres.T), axis=1, kind="stable"), axis=1)
    needed = np.sort(np.take_along_axis(order, own[best], axis=1).ravel())
    visits = int(needed[min(len(needed) - 1, int(recall * len(needed)))]) + 1
    return Lists(centres, rotation, visits)


def scan(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray,
         k: int, columns: int = 16, doubt: float = 2.1) -> list[tuple[int, int, float]]:
    """The ``k`` best candidates of each query among ``vectors``: (query, vector, cosine).

    After ``d`` of ``D`` rotated columns, the partial squared distance times ``D/d`` estimates the
    whole. A candidate goes if its estimate exceeds the query's bound by a factor of over
    ``(1 + doubt / sqrt(d)) ** 2``; larger ``doubt`` abandons fewer. The bound is the ``k``-th smallest
    distance among a first few candidates that are measured in full; those ``k`` are never abandoned.
    """
    order = np.argsort(ids, kind="stable")
    ids, vectors = ids[order], vectors[order]
    units = _unit(vectors)
    turned, wanted = np.ascontiguousarray((units @ rotation).T), _unit(queries) @ rotation
    width, found = turned.shape[0], []
    first = np.linspace(0, len(ids) - 1, min(len(ids), 64 * k), dtype=np.int64)
    for query_id, query, goal in zip(query_ids.tolist(), _unit(queries), wanted, strict=True):
        start, sure = first[ids[first] != query_id], np.zeros(len(ids), dtype=bool)
        if len(start) >= k:
            gaps = turned[:, start] - goal[:, None]
            whole = (gaps * gaps).sum(axis=0)
            nearest = np.argpartition(whole, k - 1)[:k]
            bound, sure[start[nearest]] = whole[nearest].max() + 1e-9, True
        else:
            bound = np.inf
        alive, partial = np.flatnonzero(ids != query_id), 0.0
        for at in range(0, width, columns):
            block = turned[at:at + columns]
            gaps = (block if len(alive) == len(ids) else block[:, alive]) - goal[at:at + columns, None]
            partial = partial + np.einsum("ij,ij->j", gaps, gaps)
            seen = min(width, at + columns)
            slack = (1 + doubt / seen ** 0.5) ** 2 if seen < width else 1 + 1e-9
            stay = (partial * (width / seen) <= bound * slack) | sure[alive]
            alive, partial = alive[stay], partial[stay]
        # The same sum for equal vectors, so that ties are exact and go to the smaller id.
        score = (units[alive] * query).sum(axis=1)
        best = np.lexsort((ids[alive], -score))[:k]
        found += zip([query_id] * len(best), ids[alive[best]].tolist(), score[best].tolist(), strict=True)
    return found


def nearest_neighbours(vectors: DataFrame, query_filter: str, k: int = 5, lists: int | None = None,
                       recall: float = 0.97, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` from 1, ``vec_id`` and ``score`` for each query's ``k`` nearest other rows.

    ``query_filter`` is a condition on ``vec_id`` that picks the queries; all rows are candidates.
    Vectors that are NULL, all zero, or hold a NULL or non-finite part take no part. Ties go to the
    smaller id; a repeated id is one vector. With no more than ``k`` candidates all are returned.

    ``lists`` grows as the square root of the table unless given. Centres and visits are fitted on a
    bounded sample. Large lists are scanned in chunks, so a list of any size is spread over tasks.
    """
    vectors = stored(usable(vectors, id_col, vector_col).dropDuplicates(["vec_id"]), "vectors")
    total = vectors.count()
    if total < 2:
        return vectors.sparkSession.createDataFrame([], RESULT)
    share = int(1_050_000 * SAMPLE / total)
    sample = vectors.where(F.pmod(F.xxhash64("vec_id"), F.lit(1_000_000)) < share).limit(SAMPLE).toPandas()
    sample = sample if len(sample) else vectors.limit(SAMPLE).toPandas()
    index = fit_lists(np.stack(sample["vector"].to_numpy()), lists or min(4096, 1 + int(total ** 0.5 / 4)), k, recall)

    def dealt(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            yield frame.assign(list=index.nearest(np.stack(frame["vector"].to_numpy()), 1)[:, 0])

    kept = stored(vectors.mapInPandas(dealt, "vec_id long, vector array<double>, list int"), "vector-lists")
    sizes = np.zeros(len(index.centres), dtype=np.int64)
    for row in kept.groupBy("list").count().collect():
        sizes[row["list"]] = row["count"]

    def visiting(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            near = index.nearest(np.stack(frame["vector"].to_numpy()), len(sizes))
            met = np.cumsum(sizes[near], axis=1) - sizes[near]
            visited = (np.arange(len(sizes)) < index.visits) | (met <= k)  # on until there are enough candidates
            row, nth = np.nonzero(visited)
            yield frame.iloc[row].assign(list=near[row, nth])

    queries = stored(vectors.where(query_filter).mapInPandas(
        visiting, "vec_id long, vector array<double>, list int"), "vector-queries")
    asked = {row["list"]: row["count"] for row in queries.groupBy("list").count().collect()}
    grid = vectors.sparkSession.createDataFrame(
        [(place, -(-int(sizes[place]) // CHUNK), -(-n // QUERY_CHUNK)) for place, n in asked.items() if sizes[place]],
        "list int, chunks int, parts int")

    def spread(table: DataFrame, own: str, own_n: str, other: str, other_n: str) -> DataFrame:
        """Each row once for every chunk of the other side, and in one chunk of its own."""
        return table.join(F.broadcast(grid), "list").select(
            "vec_id", "vector", "list", F.pmod(F.xxhash64("vec_id"), F.col(own_n)).cast("int").alias(own),
            F.explode(F.sequence(F.lit(0), F.col(other_n) - 1)).alias(other))

    def scanned(candidates: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        rows = scan(wanted["vec_id"].to_numpy(), np.stack(wanted["vector"].to_numpy()),
                    candidates["vec_id"].to_numpy(), np.stack(candidates["vector"].to_numpy()),
                    index.rotation, k) if len(candidates) and len(wanted) else []
        return pd.DataFrame(rows, columns=["query_id", "vec_id", "score"])

    key = ["list", "chunk", "part"]
    found = (spread(kept, "chunk", "chunks", "part", "parts").groupBy(*key)
             .cogroup(spread(queries, "part", "parts", "chunk", "chunks").groupBy(*key))
             .applyInPandas(scanned, "query_id long, vec_id long, score double"))
    best = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", best).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
