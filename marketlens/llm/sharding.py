"""Even, stable placement of documents on shards by a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a table of prime size, and the shards
take turns claiming their next free slot until the table is full. A document belongs to the shard
that holds the slot its key hashes to. Shards get equal shares of the slots, give or take one, and
when a shard is added or removed, few other slots change hands.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A prime, over a hundred times the number of shards it is meant for.
SLOTS = 65_537


def lookup_table(shards: Sequence[str], slots: int = SLOTS) -> np.ndarray:
    """The index of the shard that owns each slot. ``slots`` must be prime and no fewer than the shards."""
    if not 0 < len(shards) <= slots or len(set(shards)) != len(shards):
        raise ValueError("need distinct shards, at least one and no more than slots")
    if slots < 2 or any(slots % k == 0 for k in range(2, int(slots ** 0.5) + 1)):
        raise ValueError("slots must be prime, or a shard's steps would not reach every slot")
    start = [xxhash.xxh64_intdigest(name, 1) % slots for name in shards]
    step = [xxhash.xxh64_intdigest(name, 2) % (slots - 1) + 1 for name in shards]
    owner = np.full(slots, -1, dtype=np.int32)
    at, free = list(start), slots
    while free:
        for shard in range(len(shards)):
            while owner[at[shard]] >= 0:
                at[shard] = (at[shard] + step[shard]) % slots
            owner[at[shard]] = shard
            free -= 1
            if not free:
                break
    return owner


def assign_shards(docs: DataFrame, shards: Sequence[str], slots: int = SLOTS, key_col: str = "doc_id",
                  shard_col: str = "shard") -> DataFrame:
    """``docs`` with the name of each row's shard in ``shard_col``, which replaces a column of that name.

    The table has ``slots`` entries whatever the number of documents, so it is broadcast. Equal keys
    share a shard; rows without a key are spread by their other columns' content.
    """
    columns = [c for c in docs.columns if c != shard_col]
    table = docs.sparkSession.createDataFrame(
        [(slot, shards[shard]) for slot, shard in enumerate(lookup_table(shards, slots).tolist())],
        "`__slot` int, `__shard` string")
    hashable = [c for c, kind in docs.dtypes if "map<" not in kind and "variant" not in kind]
    key = F.when(F.col(key_col).isNotNull(), F.xxhash64(key_col)).otherwise(F.xxhash64(*hashable))
    return (docs.withColumn("__slot", F.pmod(key, F.lit(slots)).cast("int"))
            .join(F.broadcast(table), "__slot")
            .select(*columns, F.col("__shard").alias(shard_col)))


def write_shards(docs: DataFrame, path: str, shards: Sequence[str], slots: int = SLOTS,
                 key_col: str = "doc_id", files_per_shard: int = 1) -> None:
    """Write one folder per shard under ``path``, which must not exist yet.

    Raise ``files_per_shard`` with the volume, so that no task has to write a whole shard.
    """
    placed = assign_shards(docs, shards, slots, key_col)
    part = F.pmod(F.xxhash64(key_col, F.lit("file")), F.lit(files_per_shard))
    placed.repartition(len(shards) * files_per_shard, "shard", part).write.partitionBy("shard").parquet(path)
