"""SimHash near-duplicates by meet-in-the-middle ball hashing.

Each document gets a 64-bit fingerprint: every word shingle is hashed, and a bit is 1 if it is set in
over half of the hashes. Two fingerprints at most ``max_distance`` bits apart always share a value
that is at most half that distance from both. So every distinct fingerprint emits all values within
half the distance, fingerprints that share a value are linked, and groups of linked fingerprints
are found by distributed connected components.

Copies with equal fingerprints collapse before anything is emitted, and a value can be shared by no
more fingerprints than lie within half the distance of it (65 for a distance of 2), so no group grows
with the number of copies.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import keyed, map_rows, row_key, stored, texts, without_rows
from marketlens.llm.components import smallest_reachable

#: Shingles hashed at once, so that a very long text needs no more memory than this.
SLICE = 100_000


def simhash(text: str, shingle: int = 3, seed: int = 42) -> int:
    """Fingerprint of a text as a signed 64-bit integer.

    Words are runs of anything but ASCII white space, with A-Z lower-cased. Repeated shingles count
    each time. A text with fewer words than a shingle is hashed as a whole; one without words is 0.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, dtype=np.int64)
    digest = xxhash.xxh64_intdigest
    for at in range(0, n, SLICE):
        part = words[at:at + SLICE + shingle - 1]
        runs = zip(*(part[k:] for k in range(shingle)), strict=False) if len(words) >= shingle else [part]
        hashes = np.array([digest(b" ".join(run), seed) for run in runs], dtype="<u8")
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, seed: int = 42,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint as a long) for every row; a NULL text counts as empty."""
    return map_rows(texts(docs, id_col, text_col), "doc_id long, bits long",
                    lambda rows: ((doc_id, simhash(text, shingle, seed)) for doc_id, text in rows))


def fingerprint_links(distinct_bits: DataFrame, max_distance: int = 2) -> DataFrame:
    """Links (``a``, ``b``) that connect all fingerprints at most ``max_distance`` bits apart.

    ``distinct_bits`` has one column, ``bits``, without repeats. Fingerprints that share a value
    are linked in a chain: each of them is within the distance of the next, so every link is real
    and no indirect connection is lost. That holds because ``max_distance`` is even.
    """
    if max_distance % 2:
        raise ValueError("max_distance must be even: both fingerprints emit values within half of it")
    masks = [sum(1 << bit for bit in bits) for n in range(max_distance // 2 + 1)
             for bits in combinations(range(64), n)]
    signed = [mask - (1 << 64) if mask >> 63 else mask for mask in masks]
    balls = distinct_bits.select(
        "bits", F.explode(F.array(*map(F.lit, signed))).alias("mask")).select(
        "bits", F.col("bits").bitwiseXOR(F.col("mask")).alias("value"))
    before = F.lag("bits").over(Window.partitionBy("value").orderBy("bits"))
    pairs = balls.select(before.alias("a"), F.col("bits").alias("b")).where("a is not null").distinct()
    return pairs.where(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance)


def near_duplicates(docs: DataFrame, shingle: int = 3, max_distance: int = 2, seed: int = 42,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over links, the row's own included; it is NULL only
    if no row of the group has an id. Repeated rows stay repeated.
    """
    prints = stored(fingerprints(docs, shingle, seed, id_col, text_col), "fingerprints")
    groups = stored(prints.groupBy("bits").agg(F.min("doc_id").alias("first_id")), "fingerprint-groups")
    reach = smallest_reachable(fingerprint_links(groups.select("bits"), max_distance))
    labelled = groups.join(reach, groups["bits"] == reach["node"], "left").select(
        "bits", "first_id", F.coalesce("root", "bits").alias("root"))
    roots = labelled.groupBy("root").agg(F.min("first_id").alias("component_id"))
    components = labelled.join(roots, "root").select("bits", "component_id")
    return prints.join(components, "bits").select(
        "doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"), "component_id")


def keep_one_of_each_group(docs: DataFrame, shingle: int = 3, max_distance: int = 2) -> DataFrame:
    """Exactly one row of each near-duplicate group, with all its columns: the one with the smallest id.

    A row without an id stays only if no row of its group has one.
    """
    groups = near_duplicates(keyed(docs), shingle, max_distance).groupBy(F.col("doc_id").alias("row_key")).agg(
        F.min("component_id").alias("component"), F.count("*").alias("n"))
    ids = docs.select(row_key().alias("row_key"), "doc_id").distinct()
    rows = stored(groups.join(ids, "row_key"), "grouped-rows")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key", "n")).alias("first")
    kept = stored(rows.groupBy("component").agg(first).select("component", "first.row_key", "first.n"), "kept-rows")
    copies = rows.join(kept.select("component", F.col("row_key").alias("kept")), "component").where("row_key != kept")
    # A row that was delivered more than once is its own copy.
    repeated = kept.where("n > 1").select("row_key")
    once = docs.join(repeated, row_key() == repeated["row_key"], "left_semi").withColumn("_row_key", row_key())
    return (without_rows(docs, copies.select("row_key").union(repeated))
            .union(once.dropDuplicates(["_row_key"]).drop("_row_key")))
