"""Stretches of text that repeat with a fixed period, found by seeds and extension along diagonals.

A run is a longest possible stretch of words whose smallest period fits into it ``MIN_REPEATS`` times or
more. Words that lie one period apart are equal, so the run meets itself, moved by its period, over a
guaranteed number of words. K-grams of that length are the seeds: within a run, a k-gram's next occurrence
lies exactly one period on. Each such pair is extended as far as the words agree, and a table of the word
reached per distance keeps later pairs of the same run from being extended again.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.sql import DataFrame

from marketlens.llm.batches import map_rows, texts

MIN_REPEATS, MIN_WORDS = 4, 6

_WORD = re.compile(r"[^\x20\x09-\x0D]+")

RUNS = "runs array<struct<start: long, length: long, period: long>>"


def _named(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """A number for each pair of ``left`` and ``right``, the same for equal pairs only."""
    return np.unique(left * (int(right.max()) + 1) + right, return_inverse=True)[1]


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many elements of ``a`` and ``b`` are equal before the first difference or end."""
    at, step, end = 0, 64, min(len(a), len(b))
    while at < end:
        stop = min(end, at + step)
        differ = a[at:stop] != b[at:stop]
        if differ.any():
            return at + int(differ.argmax())
        at, step = stop, 2 * step
    return end


def find_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """Start, length and period of every run in a text given as word numbers, by start and period.

    Periods are searched in bands that grow by a factor of three. A band's k-gram is at least as long as
    its largest period, so that no occurrence within a run comes in between, and no longer than the
    overlap of its smallest period. Work grows as ``n log(n) ** 2``, however often the text repeats.
    """
    words = words.astype(np.int64)
    runs, names, width, low = [], words, 1, 1
    while max(MIN_WORDS, MIN_REPEATS * low) <= len(words):
        high = max(MIN_WORDS - low, (MIN_REPEATS - 1) * low)  # the k-gram's length, and the band's largest period
        while 2 * width <= high:
            names, width = _named(names[:-width], names[width:]), 2 * width
        grams = _named(names[:len(names) - (high - width)], names[high - width:])
        order = np.argsort(grams, kind="stable")
        again = grams[order[1:]] == grams[order[:-1]]
        if not again.any():
            break  # no longer k-gram repeats either
        starts, periods = order[:-1][again], np.diff(order)[again]
        inside = (periods >= low) & (periods <= high)
        reached: dict[int, int] = {}
        for start, period in sorted(zip(starts[inside].tolist(), periods[inside].tolist(), strict=True)):
            if start < reached.get(period, 0):
                continue
            overlap = high + _agreeing(words[start + high:], words[start + high + period:])
            reached[period] = start + overlap
            length = overlap + period
            if length >= max(MIN_WORDS, MIN_REPEATS * period):
                runs.append((start, length, period))
        low = high + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``runs`` (word number, words, period) and ``collapsed``, the text with each run cut to one period.

    Words are what white space separates; ``collapsed`` joins them by single spaces. A NULL or empty text
    has no runs and collapses to an empty one. Each row is worked on alone, so repeated rows and ids are no
    matter, and other columns are not read.
    """
    def rows_of(rows):
        for doc_id, text in rows:
            words, numbers = _WORD.findall(text), {}
            runs = find_runs(np.array([numbers.setdefault(word, len(numbers)) for word in words]))
            if runs:
                kept = np.ones(len(words), dtype=bool)
                for start, length, period in runs:
                    kept[start + period:start + length] = False
                words = [words[at] for at in np.flatnonzero(kept).tolist()]
            yield doc_id, [dict(start=s, length=n, period=p) for s, n, p in runs], " ".join(words)

    ids = docs.schema[id_col].dataType.simpleString()
    return map_rows(texts(docs, id_col, text_col), f"doc_id {ids}, {RUNS}, collapsed string", rows_of)
