"""Language-model scores from a weighted backoff automaton.

The model is an n-gram model with absolute discounting. Contexts are the states of an automaton: an
arc reads a word and carries the word's log-probability there; a state without an arc for the next word
fails over to the state of its shorter context at the cost of a backoff weight. One traversal from
left to right scores a text.

Every word of the training texts has an arc, and so has every longer n-gram seen ``NGRAM_COUNT`` times or
more, however many there are. The automaton is a Spark table that grows with the corpus. Texts are
scored in batches. All tasks share a fixed number of the most frequent n-grams, and each batch is joined with
just those of the others that it can use.

N-grams are known by 64-bit numbers: a word by its hash, a longer one by the hash of the numbers of its two
parts, which are the n-gram without its last and without its first word. Filters of fixed size keep most
n-grams that can't matter out of shuffles. They let some through by chance; counts and joins are exact.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import map_columns, stored, stored_at
from marketlens.sources.storage import remove_folder

#: Rarer n-grams say more about chance than about language, however large the corpus.
NGRAM_COUNT = 5
#: What an n-gram's count is lowered by in favour of words not seen after its context.
DISCOUNT = 0.75
#: Words that a task counts at once, that share one copy of their arcs, and that are scored at once. A longer
#: text is taken whole.
COUNTED_WORDS, BATCH_WORDS, SCORED_WORDS = 1_000_000, 4_000_000, 500_000
#: N-grams that every task holds, 24 megabytes.
SHARED_NGRAMS = 1_000_000
#: Words of a text that are read one after the other; longer texts are read in several places at once.
PIECE_WORDS = 64
#: Bits of a filter's index: 134 million bits, 16 megabytes.
FILTER_BITS = 27

#: The end of a text counts as a word, which no real word equals. It is also the context at the start.
END = b""
_SEED = 42
_P1, _P2, _P3, _P4, _P5 = (np.uint64(p) for p in (
    0x9E3779B185EBCA87, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x85EBCA77C2B2AE63, 0x27D4EB2F165667C5))


def words_of(text: str) -> list[bytes]:
    """The words of a text with A-Z lower-cased; only ASCII white space separates them."""
    return text.encode().lower().split()


def _hash_long(value: np.ndarray, seed: np.ndarray | np.uint64) -> np.ndarray:
    def rotated(x, bits):
        return x << np.uint64(bits) | x >> np.uint64(64 - bits)

    code = rotated(rotated(value * _P2, 31) * _P1 ^ (seed + (_P5 + np.uint64(8))), 27) * _P1 + _P4
    code = (code ^ code >> np.uint64(33)) * _P2
    code = (code ^ code >> np.uint64(29)) * _P3
    return code ^ code >> np.uint64(32)


def joined_numbers(first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """Numbers of the n-grams with these parts, equal to Spark's ``xxhash64(first, last)``."""
    return _hash_long(last.view(np.uint64), _hash_long(first.view(np.uint64), np.array([_SEED], np.uint64))).view(np.int64)


def _packed(ids: list, words: np.ndarray, lengths: list[int]) -> bytes:
    """Texts as the numbers of their words, compressed.

    Each word is stored as its rank by frequency, byte by byte, so that most bytes are zeros.
    """
    kinds, at, n = np.unique(words, return_inverse=True, return_counts=True)
    order = np.argsort(-n, kind="stable")
    rank = np.empty(len(kinds), dtype="<u4")
    rank[order] = np.arange(len(kinds))
    ranks = rank[at].view(np.uint8).reshape(-1, 4).T.tobytes()
    return pickle.dumps((ids, lengths, kinds[order].tobytes(), len(ranks), pa.compress(ranks, "zstd", asbytes=True)))


def _unpacked(data: bytes) -> tuple[list, np.ndarray, np.ndarray]:
    """Ids of the texts, the numbers of their words with an end before and after each text, and their lengths."""
    ids, lengths, kinds, size, ranks = pickle.loads(data)
    ranks = np.frombuffer(pa.decompress(ranks, size, "zstd"), np.uint8)
    at = np.ascontiguousarray(ranks.reshape(4, -1).T).view("<u4").reshape(-1)
    return ids, np.frombuffer(kinds, np.int64)[at], np.array(lengths)


def packed_texts(texts: DataFrame, n_words: int) -> DataFrame:
    """``batch``, a number, and ``texts``, about ``n_words`` words of whole texts; a longer text is taken whole.

    ``texts`` holds ids and texts. Words are hashed here only. Store the result, so that a batch keeps its texts.
    """
    def columns_of(rows):
        batch, ids, held, size = TaskContext.get().partitionId() << 32, [], [], 0
        for doc_id, text in rows:
            ids.append(doc_id)
            words = [END, *words_of(text), END]
            held.append(np.fromiter(map(xxhash.xxh64_intdigest, words, repeat(_SEED)), dtype=np.uint64, count=len(words)))
            size += len(words)
            if size >= n_words:
                yield [batch], [_packed(ids, np.concatenate(held).view(np.int64), [len(x) for x in held])]
                batch, ids, held, size = batch + 1, [], [], 0
        if held:
            yield [batch], [_packed(ids, np.concatenate(held).view(np.int64), [len(x) for x in held])]

    return map_columns(texts, "batch long, texts binary", columns_of)


def _slices(words: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Words and lengths of a few texts at a time."""
    ends = np.cumsum(lengths)
    cuts = [0, *(np.flatnonzero(np.diff(ends // SCORED_WORDS)) + 1).tolist(), len(lengths)]
    for a, b in pairwise(cuts):
        yield words[ends[a] - lengths[a]:ends[b - 1]], lengths[a:b]


def ngrams(words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Numbers of the pairs and triples that end at each word, and whether there is one.

    None reaches over the start of a text. ``words`` and ``lengths`` are those of ``_unpacked``.
    """
    starts = np.cumsum(lengths) - lengths
    has_pair = np.ones(len(words), dtype=bool)
    has_pair[starts] = False
    has_triple = has_pair.copy()
    has_triple[starts + 1] = False
    pairs = joined_numbers(np.roll(words, 1), words)
    return pairs, has_pair, joined_numbers(np.roll(pairs, 1), pairs), has_triple


def number_filter(numbers: DataFrame) -> np.ndarray:
    """A bit map with the two slots of each number in ``gram``: its upper bits and its lower ones."""
    slots = F.array(F.shiftrightunsigned("gram", 64 - FILTER_BITS), F.col("gram").bitwiseAND(F.lit((1 << FILTER_BITS) - 1)))
    pages = (numbers.select(F.explode(slots).alias("slot"))
             .select(F.shiftright("slot", 15).alias("page"), F.col("slot").bitwiseAND(F.lit(32767)).alias("bit"))
             .repartition("page").groupBy("page").agg(F.bitmap_construct_agg("bit").alias("bits")))
    bits = np.zeros((1 << FILTER_BITS - 15, 4096), dtype=np.uint8)
    for page, found in stored(pages, "number-filter").toLocalIterator():
        bits[page] = np.frombuffer(found, np.uint8)
    return bits.reshape(-1)


def _passes(bits: np.ndarray, numbers: np.ndarray) -> np.ndarray:
    """Whether both slots of each number are taken."""
    def taken(slot: np.ndarray) -> np.ndarray:
        return (bits[slot >> np.uint64(3)] >> (slot & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

    numbers = numbers.view(np.uint64)
    passed = taken(numbers >> np.uint64(64 - FILTER_BITS))
    passed[passed] = taken(numbers[passed] & np.uint64((1 << FILTER_BITS) - 1))
    return passed


def word_counts(batches: DataFrame) -> DataFrame:
    """``gram`` and ``count`` for every word of the texts and for their ends."""
    def columns_of(rows):
        for _, words, lengths in (_unpacked(texts) for _, texts in rows):
            after_start = np.ones(len(words), dtype=bool)
            after_start[np.cumsum(lengths) - lengths] = False
            yield np.unique(words[after_start], return_counts=True)

    return map_columns(batches, "gram long, n long", columns_of).groupBy("gram").agg(F.sum("n").alias("count"))


def frequent_pairs(batches: DataFrame, frequent_words: np.ndarray) -> DataFrame:
    """``gram`` of every pair of words seen ``NGRAM_COUNT`` times or more; both its words must be, too."""
    shared = batches.sparkSession.sparkContext.broadcast(frequent_words)

    def columns_of(rows):
        for _, words, lengths in (_unpacked(texts) for _, texts in rows):
            frequent = _passes(shared.value, words)
            frequent[1:] &= frequent[:-1]
            frequent[np.cumsum(lengths) - lengths] = False
            ends = np.flatnonzero(frequent)
            yield np.unique(joined_numbers(words[ends - 1], words[ends]), return_counts=True)

    counts = map_columns(batches, "gram long, n long", columns_of).groupBy("gram").agg(F.sum("n").alias("count"))
    return counts.where(F.col("count") >= NGRAM_COUNT).select("gram")


def ngram_counts(batches: DataFrame, pairs_seen: np.ndarray, order: int) -> DataFrame:
    """``size`` (2 up to ``order``), ``first``, ``last`` (the parts) and ``count`` of every frequent n-gram."""
    shared = batches.sparkSession.sparkContext.broadcast(pairs_seen)

    def columns_of(rows):
        for _, words, lengths in (_unpacked(texts) for _, texts in rows):
            pairs, has_pair, triples, has_triple = ngrams(words, lengths)
            frequent = has_pair & _passes(shared.value, pairs)
            kinds = [(2, words, pairs, frequent), (3, pairs, triples, frequent & np.roll(frequent, 1) & has_triple)]
            for size, parts, numbers, kept in kinds[:order - 1]:
                ends = np.flatnonzero(kept)
                _, at, n = np.unique(numbers[ends], return_index=True, return_counts=True)
                yield np.full(len(at), size), parts[ends[at] - 1], parts[ends[at]], n

    return (map_columns(batches, "size int, first long, last long, n long", columns_of)
            .groupBy("size", "first", "last").agg(F.sum("n").alias("count")).where(F.col("count") >= NGRAM_COUNT))


@dataclass(frozen=True)
class Unigrams:
    """Tokens ``n``, distinct ones ``kinds`` and the ``discount`` of single words.

    All words never seen share one place, which gets what the discount takes from the others.
    """

    n: int
    kinds: int
    discount: float

    def log_probability(self, count: np.ndarray) -> np.ndarray:
        unseen = self.discount * self.kinds / self.n if self.n else 1.0
        return np.log10(np.where(count > 0, (count - self.discount) / max(1, self.n), unseen))

    def add_one(self, count: np.ndarray) -> np.ndarray:
        return np.log10((count + 1) / (self.n + self.kinds + 1))


def _with_weights(lower: DataFrame, longer: DataFrame) -> DataFrame:
    """``lower`` (``gram``, ``count``, ``p``) with the backoff ``weight`` of each n-gram as a context.

    The arcs of a context share its count less the discounts. The rest goes to the shorter context,
    spread over the words without an arc, so the probabilities after each context add up to 1.
    """
    arcs = (longer.join(lower.select(F.col("gram").alias("last"), "p"), "last")
            .groupBy(F.col("first").alias("gram"))
            .agg(F.sum(F.col("count") - DISCOUNT).alias("taken"), F.sum("p").alias("shorter")))

    def left(share: Column) -> Column:
        return F.greatest(1 - share, F.lit(1e-12))

    return lower.join(arcs, "gram", "left").select(
        "gram", "count", "p",
        F.log10(left(F.col("taken") / F.col("count")) / left(F.col("shorter"))).alias("weight"))


def build_model(training: DataFrame, order: int = 3) -> tuple[Unigrams, DataFrame]:
    """The automaton of the texts in ``training``: ``gram``, ``count`` and ``weight`` (NULL: no arcs lead on)."""
    training, folder = stored_at(packed_texts(
        training.select(F.lit(None).cast("long").alias("doc_id"), "text"), COUNTED_WORDS), "training-texts")
    words = stored(word_counts(training), "word-counts")
    n, kinds, once, twice = words.agg(
        F.coalesce(F.sum("count"), F.lit(0)), F.count("*"), F.count_if(F.col("count") == 1),
        F.count_if(F.col("count") == 2)).first()
    unigrams = Unigrams(n, kinds, once / (once + 2 * twice) if once and twice else 0.5)

    frequent = number_filter(words.where(F.col("count") >= NGRAM_COUNT))
    pairs_seen = number_filter(stored(frequent_pairs(training, frequent), "frequent-pairs"))
    counts = stored(ngram_counts(training, pairs_seen, order), "ngram-counts")
    remove_folder(training.sparkSession, folder)
    lower = words.withColumn("p", (F.col("count") - unigrams.discount) / float(max(1, n)))
    levels = []
    for size in range(2, order + 1):
        longer = counts.where(F.col("size") == size)
        levels.append(_with_weights(lower, longer).drop("p"))
        total = lower.select(F.col("gram").alias("first"), F.col("count").alias("total"))
        lower = longer.join(total, "first").select(
            F.xxhash64("first", "last").alias("gram"), "count", ((F.col("count") - DISCOUNT) / F.col("total")).alias("p"))
    model = lower.select("gram", "count", F.lit(None).cast("double").alias("weight"))
    for level in levels:
        model = model.union(level)
    return unigrams, stored(model, "language-model")


@dataclass(frozen=True)
class Automaton:
    """Known n-grams by ascending number. Each is an arc to itself and, where longer ones begin with it, a state."""

    unigrams: Unigrams
    grams: np.ndarray
    counts: np.ndarray
    weights: np.ndarray

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """Where each n-gram is, or -1."""
        if not len(self.grams):
            return np.full(len(numbers), -1)
        at = np.minimum(np.searchsorted(self.grams, numbers), len(self.grams) - 1)
        return np.where(self.grams[at] == numbers, at, -1)

    def read(self, longer: np.ndarray, state: np.ndarray, arc: np.ndarray) -> np.ndarray:
        """Log-probability on ``arc`` from ``state``; without an arc, ``longer`` goes on at the failure arc's cost.

        The state -1 is the shorter context itself, so failing from it costs nothing.
        """
        if not len(self.grams):
            return longer
        taken = np.log10(np.maximum(self.counts[arc] - DISCOUNT, DISCOUNT) / np.maximum(self.counts[state], 1))
        return np.where(arc >= 0, taken, longer + np.where(state >= 0, self.weights[state], 0.0))


def traverse(model: Automaton, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each word's count and its log-probability after the words before it; 0 for the start of a text.

    Texts are read from left to right, many at a time: every reader is in the state of the longest known
    context, tries the arc for its next word, and fails over to shorter contexts. A state depends on the
    last two words only, so a long text has a reader for each ``PIECE_WORDS`` words, which reads the two words
    before them to get into its state.
    """
    kinds, place = np.unique(words, return_inverse=True)
    single = model.find(kinds)[place]
    count = np.where(single >= 0, model.counts[single], 0) if len(model.grams) else np.zeros(len(words), np.int64)
    alone, score = model.unigrams.log_probability(count), np.zeros(len(words))

    starts = np.cumsum(lengths) - lengths
    pieces = -(-(lengths - 1) // PIECE_WORDS)
    nth = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    start, end = np.repeat(starts, pieces), np.repeat(starts + lengths, pieces)
    first = start + 1 + nth * PIECE_WORDS
    at, last = np.maximum(start, first - 2), np.minimum(first + PIECE_WORDS, end)

    context, pair_number = single[at], np.zeros(len(at), np.int64)  # the last word, and the last two
    pair = np.full(len(at), -1)
    while len(at := at + 1):
        going = at < last
        if not going.all():
            at, last, first, context, pair, pair_number = (
                x[going] for x in (at, last, first, context, pair, pair_number))
        number = joined_numbers(words[at - 1], words[at])
        arc = model.find(number)
        longer_arc = np.full(len(at), -1)
        inside = np.flatnonzero((pair >= 0) & (arc >= 0))
        longer_arc[inside] = model.find(joined_numbers(pair_number[inside], number[inside]))
        found = model.read(model.read(alone[at], context, arc), pair, longer_arc)
        score[at[at >= first]] = found[at >= first]
        context, pair, pair_number = single[at], arc, number
    return count, score


def frequent_ngrams(model: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Numbers, counts and weights of the most frequent n-grams, at most ``SHARED_NGRAMS``, by number."""
    level = F.floor(F.log2("count") * 16).cast("int")
    total, least = 0, None
    for row in model.groupBy(level.alias("level")).count().orderBy(F.desc("level")).collect():  # a few hundred levels
        total += row["count"]
        if total > SHARED_NGRAMS:
            break
        least = row["level"]
    chosen = model.where(level >= least) if least is not None else model.limit(0)
    table = chosen.select("gram", "count", F.coalesce("weight", F.lit(0.0)).alias("weight")).toArrow().sort_by("gram")
    return tuple(column.to_numpy() for column in table.columns)


def score_texts(docs: DataFrame, training: DataFrame, order: int = 3, id_col: str = "doc_id",
                text_col: str = "text") -> DataFrame:
    """Log10 probability of each text of ``docs`` under a model of the texts of ``training``.

    Returns for every row ``doc_id``, ``n_tokens`` (words and one end), ``n_known`` (those seen in
    training), ``train_tokens``, ``base_score`` (add-one unigrams) and ``score``. NULL texts count as
    empty. Without training texts every probability is 1. ``order`` is 2 or 3.
    """
    if order not in (2, 3):
        raise ValueError("order must be 2 or 3")
    text = F.coalesce(F.col(text_col), F.lit("")).alias("text")
    unigrams, model = build_model(training.select(text), order)
    context = docs.sparkSession.sparkContext
    known, frequent = context.broadcast(number_filter(model)), context.broadcast(frequent_ngrams(model))

    def needed(rows):
        shared = Automaton(unigrams, *frequent.value)
        for batch, texts in rows:
            found, (_, all_words, all_lengths) = [], _unpacked(texts)
            for words, lengths in _slices(all_words, all_lengths):
                pairs, has_pair, triples, has_triple = ngrams(words, lengths)
                for part in (words, pairs[has_pair], triples[has_triple]):
                    part = np.unique(part[_passes(known.value, part)])
                    found.append(part[shared.find(part) < 0])
            grams = np.unique(np.concatenate(found))
            yield np.full(len(grams), batch), grams

    batches = stored(packed_texts(docs.select(F.col(id_col).cast("long").alias("doc_id"), text), BATCH_WORDS), "texts")
    arcs = map_columns(batches, "batch long, gram long", needed).join(model, "gram").select(
        "batch", "gram", "count", F.coalesce("weight", F.lit(0.0)).alias("weight"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[list[np.ndarray]] = []
        for rows in batches:
            start, columns = 0, [rows[name] for name in ("gram", "count", "weight")]
            # A batch's texts follow its n-grams.
            for end in np.flatnonzero(rows["texts"].is_valid().to_numpy(zero_copy_only=False)).tolist():
                held.append([c.slice(start, end - start).to_numpy() for c in columns])
                parts = [np.concatenate(x) for x in zip(frequent.value, *held, strict=True)]
                order = np.argsort(parts[0], kind="stable")
                automaton = Automaton(unigrams, *(x[order] for x in parts))
                held, start = [], end + 1
                ids, all_words, all_lengths = _unpacked(rows["texts"][end].as_py())
                done = 0
                for words, lengths in _slices(all_words, all_lengths):
                    count, found = traverse(automaton, words, lengths)
                    starts = np.cumsum(lengths) - lengths
                    base, seen = unigrams.add_one(count), (count > 0).astype(np.int64)
                    base[starts] = seen[starts] = 0
                    own = ids[done:done + len(lengths)]
                    done += len(lengths)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(own, pa.int64()), pa.array(lengths - 1), pa.array(np.add.reduceat(seen, starts)),
                        pa.array(np.full(len(own), unigrams.n)), pa.array(np.add.reduceat(base, starts)),
                        pa.array(np.add.reduceat(found, starts))],
                        ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
            held.append([c.slice(start).to_numpy(zero_copy_only=False) for c in columns])

    return (arcs.unionByName(batches, allowMissingColumns=True).repartition("batch")
            .sortWithinPartitions("batch", F.col("gram").asc_nulls_last())
            .mapInArrow(score, "doc_id long, n_tokens long, n_known long, train_tokens long, base_score double, score double"))
