"""Benchmark decontamination: rare n-gram seeds, then Smith-Waterman alignment.

1. Test items are cut into parts of bounded length. Each part's n-grams are its seeds, as long as few
   parts and few documents share them. A common one ("which of the following") is lengthened by its next
   words until it is rare, so it never joins every item that has it with every document that has it.
2. Seeds are joined with their occurrences in the documents, which carry the words around them.
3. Each candidate passage is aligned with its part. The alignment tolerates replaced, added and
   dropped words, so edited and paraphrased copies score high and chance matches score low.

The filter that keeps other n-grams out of the join lets some through by chance; the join is exact.
"""

from __future__ import annotations

import string
from collections.abc import Collection, Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import keyed, map_rows, stored, texts, without_rows

#: The filter has 16 to 32 bits for each seed, but no more than 2^28 (32 MB): beyond 16 million seeds it fills up
#: slowly and lets more n-grams through to the join.
LEAST_BITS, MOST_BITS = 15, 28
#: Bits that Spark's bitmap functions put into one row.
BITMAP_ROW = 1 << 15
#: Longer test items are scored in parts of this many words.
PART_WORDS = 64
#: Words that a copy may be longer than its item on either side.
SLACK = 8

_SPACES = bytes.maketrans(string.punctuation.encode(), b" " * len(string.punctuation))


def word_codes(text: str) -> np.ndarray:
    """A number for each word, in lower case and without punctuation."""
    words = text.lower().encode().translate(_SPACES).split()
    return np.fromiter(map(crc32, words), dtype=np.uint32, count=len(words))


def run_codes(words: np.ndarray, lengths: Collection[int]) -> Iterator[tuple[int, np.ndarray]]:
    """For each of ``lengths``, from the shortest: the length and a 64-bit number for every run of so many words."""
    codes = np.zeros(len(words), dtype=np.uint64)
    for k in range(min(len(words), max(lengths, default=0))):
        codes = (codes[:len(words) - k] ^ words[k:]) * np.uint64(0x9E3779B97F4A7C15)
        codes ^= codes >> np.uint64(29)
        if k + 1 in lengths:
            yield k + 1, codes.view(np.int64)


class SeedFilter:
    """A bit for every slot that the top bits of some code fall into."""

    def __init__(self, codes: DataFrame):
        self.bits = min(MOST_BITS, max(LEAST_BITS, (16 * codes.count()).bit_length()))
        slot = F.shiftrightunsigned("code", 64 - self.bits) + 1  # the bitmap functions count from 1
        rows = codes.groupBy(F.bitmap_bucket_number(slot)).agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)))
        self.packed = np.zeros((1 << self.bits) // 8, dtype=np.uint8)
        for row, bitmap in rows.collect():
            self.packed.reshape(-1, BITMAP_ROW // 8)[row - 1] = np.frombuffer(bitmap, np.uint8)

    def passing(self, codes: np.ndarray) -> np.ndarray:
        """Positions of the codes that may be among the filter's."""
        slot = codes.view(np.uint64) >> np.uint64(64 - self.bits)
        return np.flatnonzero(self.packed[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1)


def item_parts(items: DataFrame, n: int) -> DataFrame:
    """``item_id``, ``part_id`` (equal for equal words), ``share`` of the item's words, and ``words``."""
    def rows_of(rows):
        for item_id, text in rows:
            words = word_codes(text)
            for start in range(0, len(words), PART_WORDS):
                # A short rest joins the part before it.
                if start and len(words) - start < PART_WORDS // 2:
                    break
                end = start + PART_WORDS if len(words) - start >= PART_WORDS * 3 // 2 else len(words)
                own = words[start:end]
                if len(own) >= n:
                    (_, whole), = run_codes(own, {len(own)})
                    yield item_id, int(whole[0]), len(own) / len(words), own.tobytes()

    return map_rows(items, "item_id long, part_id long, share double, words binary", rows_of)


def part_runs(parts: DataFrame, n: int) -> DataFrame:
    """Every run of n, 2n, 4n ... words of each part: ``part_id``, ``at``, ``length`` and ``code``."""
    lengths = {n << k for k in range((PART_WORDS * 3 // 2 // n).bit_length())}

    def rows_of(rows):
        for part_id, packed in rows:
            for length, codes in run_codes(np.frombuffer(packed, np.uint32), lengths):
                for at, code in enumerate(codes.tolist()):
                    yield part_id, at, length, code

    return map_rows(parts.select("part_id", "words"), "part_id long, at int, length int, code long", rows_of)


def document_counts(docs: DataFrame, codes: DataFrame, n: int) -> DataFrame:
    """``code`` and the number of ``documents`` with it, for n-grams that pass the filter of ``codes``."""
    kept = docs.sparkSession.sparkContext.broadcast(SeedFilter(codes))

    def rows_of(rows):
        for _, text in rows:
            for _, found in run_codes(word_codes(text), {n}):
                for code in np.unique(found[kept.value.passing(found)]).tolist():
                    yield code,

    return map_rows(docs, "code long", rows_of).groupBy("code").agg(F.count("*").alias("documents"))


def rare_seeds(docs: DataFrame, parts: DataFrame, n: int, most_parts: int, most_docs: int) -> DataFrame:
    """The shortest rare run from each word of each part: ``part_id``, ``words``, ``at``, ``length`` and ``code``.

    Runs in more than ``most_parts`` parts are common. So are n-grams in more than ``most_docs`` documents, unless
    that holds for most of their part: then the part itself has leaked into so many. A part without any rare run is
    its own seed, whole.
    """
    runs = stored(part_runs(parts, n), "runs")
    shared = runs.groupBy("code").agg(F.count_distinct("part_id").alias("parts")).where(F.col("parts") > most_parts)
    rare = stored(runs.join(shared, "code", "left_anti"), "rare-runs")
    short = F.col("length") == n
    often = document_counts(docs, rare.where(short).select("code"), n).where(F.col("documents") > most_docs)
    common = short & F.col("documents").isNotNull()
    leaked = F.avg(F.when(short, common.cast("int"))).over(Window.partitionBy("part_id")) > 0.5
    seeds = (rare.join(often, "code", "left").select("*", common.alias("common"), leaked.alias("leaked"))
             .where(~F.col("common") | F.col("leaked"))
             .groupBy("part_id", "at").agg(F.min(F.struct("length", "code")).alias("run")))
    return parts.join(seeds, "part_id", "left").select(
        "part_id", "words", F.coalesce("at", F.lit(0)).alias("at"),
        F.coalesce("run.length", (F.length("words") / 4).cast("int")).alias("length"),
        F.coalesce("run.code", "part_id").alias("code"))


def seed_occurrences(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Where the documents hold a seed, with the words around it: ``around`` starts at word ``start``."""
    kept = docs.sparkSession.sparkContext.broadcast(SeedFilter(seeds))
    lengths = {row[0] for row in seeds.select("length").distinct().collect()}  # at most one for each length of a part
    reach = PART_WORDS * 3 // 2 + SLACK

    def rows_of(rows):
        for doc_id, text in rows:
            words = word_codes(text)
            for _, codes in run_codes(words, lengths):
                for at in kept.value.passing(codes).tolist():
                    start = max(0, at - reach)
                    yield int(codes[at]), doc_id, at, start, words[start:at + reach].tobytes()

    return map_rows(docs, "code long, doc_id long, found long, start long, around binary", rows_of)


def candidate_passages(docs: DataFrame, seeds: DataFrame) -> DataFrame:
    """Passages to align: ``doc_id``, ``part_id``, ``words`` of the part, ``begin`` and the words ``around`` it."""
    begin = F.col("found") - F.col("at")
    return (seed_occurrences(docs, seeds).join(seeds.drop("length"), "code")
            .withColumn("begin", begin)
            # Seeds of one copy point to about the same beginning.
            .groupBy("doc_id", "part_id", "words", F.floor(begin / SLACK).alias("near"))
            .agg(F.min(F.struct("begin", "start", "around")).alias("first"))
            .select("doc_id", "part_id", "words", "first.*"))


def align(passages: list[np.ndarray], items: list[np.ndarray]) -> np.ndarray:
    """Smith-Waterman scores of many pairs at once, as a share of the item's perfect score.

    A matching word gains 2; a replaced, added or missing one costs 1.
    """
    if not items:
        return np.zeros(0)
    long, wide = max(map(len, items)), max(map(len, passages))
    item = np.full((len(items), long), -1, dtype=np.int64)
    passage = np.full((len(items), wide), -2, dtype=np.int64)
    for k, (words, other) in enumerate(zip(items, passages, strict=True)):
        item[k, :len(words)] = words
        passage[k, :len(other)] = other
    column = np.arange(wide + 1, dtype=np.int32)
    above = np.zeros((len(items), wide + 1), dtype=np.int32)
    best = np.zeros(len(items), dtype=np.int32)
    for row in range(long):
        here = np.zeros_like(above)
        step = np.where(passage == item[:, row:row + 1], 2, -1)
        np.maximum(above[:, :-1] + step, above[:, 1:] - 1, out=here[:, 1:])
        np.maximum(here, 0, out=here)
        # Added words: the best start to the left, less one for each word since.
        above = np.maximum.accumulate(here + column, axis=1) - column
        best = np.maximum(best, above.max(axis=1))
    return best / np.array([2 * len(words) for words in items])


def contaminated(docs: DataFrame, items: DataFrame, ngram: int = 4, threshold: float = 0.5,
                 id_col: str = "doc_id", text_col: str = "text", item_id_col: str = "item_id",
                 item_text_col: str = "text", most_parts: int = 10, most_docs: int = 1000) -> DataFrame:
    """Documents that hold a test item or a large part of it: ``doc_id``, ``item_id``, ``score``, ``position``.

    Items of up to 95 words are one part, longer ones several. A pair is returned, once, if the document holds some
    part with an alignment of at least ``threshold``. ``score`` is 1 for a full copy; parts that are not there count 0.
    ``position`` is the word at which the best passage's part would start. ``most_parts`` and ``most_docs`` say what
    a rare seed is (see ``rare_seeds``). Items with fewer words than an n-gram are too short to recognise and
    match nothing, like NULL and empty texts. Repeated documents or items count once.
    """
    docs = texts(docs, id_col, text_col)
    items = texts(items, item_id_col, item_text_col).distinct()
    members = stored(item_parts(items, ngram), "item-parts")
    parts = members.select("part_id", "words").distinct()
    seeds = stored(rare_seeds(docs, parts, ngram, most_parts, most_docs), "seeds")

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for at in range(0, len(frame), 500):
                rows = frame.iloc[at:at + 500]
                parts = [np.frombuffer(x, np.uint32) for x in rows["words"]]
                passages = []
                for around, start, begin, part in zip(rows["around"], rows["start"], rows["begin"], parts,
                                                      strict=True):
                    first = begin - start
                    passages.append(np.frombuffer(around, np.uint32)[
                        max(0, first - SLACK):max(0, first + len(part) + SLACK)])
                yield rows[["doc_id", "part_id"]].assign(score=align(passages, parts), position=rows["begin"])

    scored = candidate_passages(docs, seeds).mapInPandas(
        score, "doc_id long, part_id long, score double, position long")
    best = F.max(F.struct("score", (-F.col("position")).alias("back"))).alias("best")
    found = scored.where(F.col("score") >= threshold).groupBy("doc_id", "part_id").agg(best)
    return (found.join(members.drop("words"), "part_id").groupBy("doc_id", "item_id")
            .agg(F.sum(F.col("best.score") * F.col("share")).alias("score"), F.max("best").alias("best"))
            .select("doc_id", "item_id", F.least("score", F.lit(1.0)).alias("score"),
                    (-F.col("best.back")).alias("position")))


def without_contaminated(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         **options) -> DataFrame:
    """The documents that hold no test item, with all their columns. Each row is judged by its own text."""
    found = contaminated(keyed(docs, id_col, text_col), items, **options)
    return without_rows(docs, found.select(F.col("doc_id").alias("row_key")).distinct(), id_col, text_col)
