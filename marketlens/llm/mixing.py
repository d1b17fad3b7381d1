"""Mixing sources to target weights by Sainte-Laguë apportionment.

A mix consists of blocks of equally many words. Each block goes to the source with the highest quotient
of its target and ``2 * blocks + 1``, which comes as near to the targets as whole blocks can. A source's
documents are dealt to shards and its blocks are shared out among these in the same way. Within a shard,
documents lie end to end in an order drawn by ``seed``, over and over; its blocks are taken from the start.
"""

from __future__ import annotations

import heapq
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import stored


class Source(NamedTuple):
    words: int
    documents: int


def apportion(votes: Sequence[float], seats: int, limits: Sequence[int]) -> np.ndarray:
    """Seats by highest quotients ``vote / (2 * seats so far + 1)``, none beyond its limit; ties go to the first.

    Rounded shares are already the result for some number of seats near the one asked for, so only the
    difference is dealt out one by one.
    """
    votes, limits = np.asarray(votes, dtype=float), np.asarray(limits, dtype=np.int64)
    if not votes.sum() > 0:
        return np.zeros(len(votes), dtype=np.int64)
    won = np.minimum(np.floor(votes * (seats / votes.sum()) + 0.5).astype(np.int64), limits)
    missing = seats - int(won.sum())
    if missing > 0:
        queue = [(-votes[i] / (2 * won[i] + 1), i) for i in np.flatnonzero((won < limits) & (votes > 0)).tolist()]
    else:
        queue = [(votes[i] / (2 * won[i] - 1), -i) for i in np.flatnonzero(won).tolist()]
    heapq.heapify(queue)
    for _ in range(abs(missing)):
        if not queue:
            break
        i = abs(heapq.heappop(queue)[1])
        won[i] += 1 if missing > 0 else -1
        if missing > 0 and won[i] < limits[i]:
            heapq.heappush(queue, (-votes[i] / (2 * won[i] + 1), i))
        elif missing < 0 and won[i]:
            heapq.heappush(queue, (votes[i] / (2 * won[i] - 1), -i))
    return won


def targets(sizes: Mapping[str | None, int], weights: Mapping[str | None, float], most: float) -> dict:
    """Words wanted of each source: the total of ``sizes``, shared by weight, but at most ``most`` times its size.

    What a source can't take is shared again among the others, until none is above its limit. Sources
    without a weight get nothing.
    """
    wanted = {source: 0.0 for source in sizes}
    still = {source for source in sizes if weights.get(source, 0) > 0}
    left = float(sum(sizes.values()))
    while still:
        share = left / sum(weights[source] for source in still)
        full = {source for source in still if share * weights[source] > most * sizes[source]}
        for source in full or still:
            wanted[source] = most * sizes[source] if full else share * weights[source]
        left -= sum(most * sizes[source] for source in full)
        still = still - full if full else set()
    return wanted


def count_words(docs: DataFrame, seed: int = 1, id_col: str = "doc_id", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """``doc_id``, ``source``, ``size`` in words (NULL text: 0) and ``draw``, a random number made from ``seed``.

    Written once, since a mix needs totals first. Texts are read here only.
    """
    return stored(docs.select(
        F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), id_col, text_col).alias("draw")), "word-counts")


def source_sizes(counted: DataFrame) -> dict[str | None, Source]:
    """Words and documents of each source, by name in code point order, NULL last.

    A mix gives every source a weight by name, so there are few enough of them to list.
    """
    rows = counted.groupBy("source").agg(F.sum("size").alias("words"), F.count("*").alias("documents")).collect()
    rows.sort(key=lambda row: (row["source"] is None, row["source"] or ""))
    return {row["source"]: Source(row["words"], row["documents"]) for row in rows}


def mix_sources(counted: DataFrame, weights: Mapping[str | None, float], most: int = 3,
                block_words: int = 16) -> DataFrame:
    """How much of each document of ``count_words`` goes into a mix as large as all of them.

    Returns ``doc_id``, ``size``, its source's ``source_size`` and ``target``, and the words ``taken``: the
    document ``passes`` times whole, and then its first ``extra`` words. No document is taken more than
    ``most`` times. A source misses its target by half a block, and by up to a block a shard where it is
    taken ``most`` times. The same documents and seed give the same mix. Rows that share an id are
    documents of their own.

    A source has about as many shards as a shard has documents, so that both stay small.
    """
    sources = source_sizes(counted)
    sizes = {name: source.words for name, source in sources.items()}
    wanted = targets(sizes, weights, most)
    blocks = apportion(list(wanted.values()), round(sum(sizes.values()) / block_words),
                       [most * words // block_words for words in sizes.values()])
    recipe = counted.sparkSession.createDataFrame(
        [(n, name, source.words, float(wanted[name]), int(blocks[n]), int(source.documents ** 0.5) + 1)
         for n, (name, source) in enumerate(sources.items())],
        "nth int, name string, source_size long, target double, blocks long, shards int")
    dealt = (counted.join(F.broadcast(recipe), F.col("source").eqNullSafe(F.col("name")))
             .withColumn("shard", F.pmod("draw", "shards").cast("int")))

    def share_out(shards: pd.DataFrame) -> pd.DataFrame:
        shards = shards.sort_values("shard")
        words = shards["shard_size"].to_numpy()
        won = apportion(words, int(shards["blocks"].iloc[0]), most * words // block_words)
        return shards[["nth", "shard", "shard_size"]].assign(quota=won * block_words)

    quotas = (dealt.groupBy("nth", "shard", "blocks").agg(F.sum("size").alias("shard_size"))
              .groupBy("nth").applyInPandas(share_out, "nth int, shard int, shard_size long, quota long"))
    before = Window.partitionBy("nth", "shard").orderBy("draw", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    passes = F.coalesce(F.expr("quota div nullif(shard_size, 0)"), F.lit(0))
    left = F.col("quota") - F.col("passes") * F.col("shard_size") - F.coalesce(F.sum("size").over(before), F.lit(0))
    return (dealt.join(quotas, ["nth", "shard"])
            .withColumn("passes", passes)
            .withColumn("extra", F.greatest(F.lit(0), F.least("size", left)))
            .select("doc_id", "size", "source_size", "target",
                    (F.col("passes") * F.col("size") + F.col("extra")).alias("taken"), "passes", "extra"))
