"""Best-fit packing of tokenized documents into training sequences.

Documents become token pieces of at most ``capacity`` tokens; pieces are then packed into as few
sequences as possible. Which lengths share a sequence depends only on how many pieces of each
length there are, so the search works on that count per length: a table of at most ``capacity``
rows whatever the size of the corpus. Spark counts the lengths, ranks the pieces within each length
and looks up each piece's place in the plan.

The search is bin completion: it takes the largest length left, enumerates the undominated
fillings of the room beside it, and applies the best one as often as the counts allow. A branch is
cut when its waste exceeds what a plan better than the best known one may waste; the best-fit
plan is the first one known.
"""

from __future__ import annotations

import os
import zlib
from array import array
from bisect import bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.batches import map_rows, stored, texts
from marketlens.llm.tokens import WordTokens

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"

#: Pieces of one length that are ranked together in one window group.
RANKED_TOGETHER = 100_000


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 4096, end_id: int = 1,
                 id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize each document, add ``end_id`` and cut what is longer than ``capacity``.

    A NULL or empty text is one piece holding only ``end_id``. ``ids_crc32`` is the CRC-32 of the
    piece's ids as little-endian unsigned 32-bit integers.
    """
    def pieces(rows):
        tokens = WordTokens(tokenizer_path)
        end = array("I", [end_id]).tobytes()
        for doc_id, text in rows:
            ids = tokens.encode(text) + end
            for k, at in enumerate(range(0, len(ids), 4 * capacity)):
                part = ids[at:at + 4 * capacity]
                yield doc_id, k, at // 4, len(part) // 4, zlib.crc32(part)

    return map_rows(texts(docs, id_col, text_col), PIECES, pieces)


@dataclass(frozen=True)
class Run:
    """``repeats`` equal sequences, each holding ``items``: (length, how many) from longest to shortest."""

    repeats: int
    items: tuple[tuple[int, int], ...]

    @property
    def used(self) -> int:
        return sum(length * n for length, n in self.items)


class _Stock:
    """Counts per length, with the lengths still in stock in ascending order."""

    def __init__(self, counts: dict[int, int]):
        self.counts = {length: n for length, n in counts.items() if n > 0}
        self.lengths = sorted(self.counts)

    def fitting(self, room: int) -> int:
        """How many of the lengths fit into ``room``."""
        return bisect_right(self.lengths, room)

    def take(self, run: Run) -> None:
        for length, n in run.items:
            self.counts[length] -= n * run.repeats
            if not self.counts[length]:
                del self.counts[length]
                self.lengths.remove(length)

    def put_back(self, run: Run) -> None:
        for length, n in run.items:
            if length not in self.counts:
                insort(self.lengths, length)
                self.counts[length] = 0
            self.counts[length] += n * run.repeats

    def run_of(self, filling: dict[int, int]) -> Run:
        items = tuple(sorted(filling.items(), reverse=True))
        return Run(min(self.counts[length] // n for length, n in items), items)


def _fillings(stock: _Stock, first: int, room: int, keep: int, effort: int,
              until_full: bool = True) -> list[dict[int, int]]:
    """The best undominated fillings of ``room`` beside a piece of length ``first``, least waste first.

    With ``until_full``, the first one without waste ends the search. Each is pieces by length. The first one met takes the largest length that fits each time, which
    is the best fit. A filling is dominated if one of its pieces could give way to a longer one in
    stock.
    """
    found: list[tuple[int, int, dict[int, int]]] = []
    chosen = Counter([first])
    left = effort

    def spare(length: int) -> int:
        return stock.counts[length] - chosen[length]

    def dominated(waste: int) -> bool:
        for length in [x for x in chosen if x != first and chosen[x]]:
            for at in range(stock.fitting(length + waste) - 1, stock.fitting(length) - 1, -1):
                if spare(stock.lengths[at]) > 0:
                    return True
        return False

    def search(room: int, longest: int) -> bool:
        """True when the search can end: the filling found is good enough, or the effort is spent."""
        nonlocal left
        left -= 1
        full = True
        for at in range(stock.fitting(min(room, longest)) - 1, -1, -1):
            length = stock.lengths[at]
            for n in range(min(room // length, spare(length)), 0, -1):
                full = False
                chosen[length] += n
                ended = search(room - n * length, length - 1)
                chosen[length] -= n
                if ended or left <= 0:
                    return True
        if full and (not found or room < found[-1][0] or len(found) < keep) and not (found and dominated(room)):
            found.append((room, len(found), {x: n for x, n in chosen.items() if n}))
            found.sort(key=lambda f: f[:2])
            del found[keep:]
        return full and not room and until_full

    search(room, room)
    return [filling for _, _, filling in found]


def best_fit_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """Fill each sequence from the largest length down, always with the largest piece that fits."""
    stock, plan = _Stock(counts), []
    while stock.lengths:
        run = stock.run_of(_fillings(stock, stock.lengths[-1], capacity - stock.lengths[-1], 1, 1)[0])
        stock.take(run)
        plan.append(run)
    return plan


@dataclass(frozen=True)
class Thoroughness:
    """``fillings`` alternatives tried at each step, ``effort`` for listing them, and ``steps`` in all.

    An exhaustive search doesn't stop at a full sequence, since other fillings may leave better pieces over, and
    also tries to use a filling just once. These numbers bound the search, never the pieces packed.
    """

    fillings: int
    effort: int
    steps: int
    exhaustive: bool


#: A quick search, which is enough for most tables, and a complete one for those with few pieces.
SEARCHES = (Thoroughness(3, 200, 20_000, False), Thoroughness(1_000, 1_000, 4_000, True))


def completion_plan(counts: dict[int, int], capacity: int) -> list[Run]:
    """The fewest sequences found for so many pieces of each length.

    The plan is optimal whenever it meets the lower bound or a search came to its end.
    """
    total = sum(length * n for length, n in counts.items())
    large = sum(n for length, n in counts.items() if 2 * length > capacity)
    least = max(-(-total // capacity), large)
    best = best_fit_plan(counts, capacity)
    for search in SEARCHES:
        best = _improved(best, counts, capacity, least, search)
    return best


def _improved(best: list[Run], counts: dict[int, int], capacity: int, least: int, search: Thoroughness) -> list[Run]:
    """A plan with fewer sequences than ``best``, if the search finds one; it ends at ``least`` sequences."""
    total, size = sum(length * n for length, n in counts.items()), sum(run.repeats for run in best)
    stock, wasted, steps = _Stock(counts), 0, search.steps
    taken: list[tuple[Run, list[Run]]] = []  # each step with its alternatives not yet tried
    while size > least and steps > 0:
        steps -= 1
        options: list[Run] = []
        if wasted <= (size - 1) * capacity - total:
            if stock.lengths:
                first = stock.lengths[-1]
                options = [stock.run_of(f) for f in _fillings(
                    stock, first, capacity - first, search.fillings, search.effort, not search.exhaustive)]
                if search.exhaustive:
                    options += [Run(1, run.items) for run in options if run.repeats > 1]
            else:
                best = [run for run, _ in taken]
                size = sum(run.repeats for run in best)
        while not options:
            if not taken:
                return best
            run, options = taken.pop()
            stock.put_back(run)
            wasted -= run.repeats * (capacity - run.used)
        run = options.pop(0)
        stock.take(run)
        wasted += run.repeats * (capacity - run.used)
        taken.append((run, options))
    return best


class _Places:
    """Where the piece of a given length and rank within that length goes."""

    def __init__(self, plan: list[Run]):
        rows, next_rank, first_sequence = [], Counter(), 0
        for run in plan:
            offset = 0
            for length, n in run.items:
                rows.append((length, next_rank[length], n, first_sequence, offset))
                next_rank[length] += n * run.repeats
                offset += n * length
            first_sequence += run.repeats
        self.length, self.rank, self.each, self.sequence, self.offset = (
            np.array(sorted(rows), dtype=np.int64).reshape(-1, 5).T)
        self.start = np.searchsorted(self.length, np.arange(self.length.max(initial=0) + 2))

    def of(self, length: np.ndarray, rank: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of each piece; within a length, ranks ascend with the rows."""
        sequence, offset = np.empty_like(rank), np.empty_like(rank)
        for one in np.unique(length):
            mine = length == one
            rows = slice(self.start[one], self.start[one + 1])
            at = np.searchsorted(self.rank[rows], rank[mine], side="right") - 1 + self.start[one]
            nth = rank[mine] - self.rank[at]
            sequence[mine] = self.sequence[at] + nth // self.each[at]
            offset[mine] = self.offset[at] + nth % self.each[at] * one
        return sequence, offset


def _ranked(pieces: DataFrame, ranked_together: int) -> DataFrame:
    """Number the pieces of each length from 0, in groups of bounded size that are then lined up."""
    groups = 1 + pieces.count() // ranked_together
    dealt = pieces.withColumn("part", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    before = (dealt.groupBy("length", "part").count()
              .withColumn("before", F.coalesce(F.sum("count").over(
                  Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)),
                  F.lit(0)))
              .drop("count"))
    within = F.row_number().over(
        Window.partitionBy("length", "part").orderBy("doc_id", "piece", "start", "ids_crc32"))
    return (dealt.withColumn("within", within).join(before, ["length", "part"])
            .withColumn("rank", F.col("within") - 1 + F.col("before")).drop("part", "within", "before"))


def pack(pieces: DataFrame, capacity: int = 4096, ranked_together: int = RANKED_TOGETHER) -> DataFrame:
    """Give every piece its ``sequence_id`` and its ``offset`` there, gapless from 0.

    ``pieces`` has the columns of ``token_pieces`` with lengths from 1 to ``capacity``. Every row is
    placed, also rows that repeat; an empty table stays empty.
    """
    pieces = stored(pieces, "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    places = _Places(completion_plan(counts, capacity))

    def place(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            sequence, offset = places.of(frame["length"].to_numpy(), frame.pop("rank").to_numpy())
            yield frame.assign(sequence_id=sequence, offset=offset)

    columns = ["doc_id", "piece", "start", "length", "ids_crc32"]
    return _ranked(pieces, ranked_together).select(*columns, "rank").mapInPandas(
        place, PIECES + ", sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_path: str | None = None, capacity: int = 4096,
                     id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Tokenize and pack whole documents: one row per piece with its place.

    NULL ids are allowed and stay NULL; a repeated document is packed as often as it occurs.
    """
    return pack(token_pieces(docs, tokenizer_path or default_tokenizer(), capacity,
                             id_col=id_col, text_col=text_col), capacity)
