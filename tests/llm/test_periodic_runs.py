"""Periodic runs against a search over all stretches."""

from __future__ import annotations

import random

import numpy as np

from marketlens.llm import queries
from marketlens.llm.periodic_runs import find_runs, periodic_runs


def every_run(words: list[int]) -> list[tuple[int, int, int]]:
    """Tries each stretch and each period."""
    found = []
    for start in range(len(words)):
        for end in range(start + 6, len(words) + 1):
            period = next(p for p in range(1, end - start + 1)
                          if all(words[i] == words[i + p] for i in range(start, end - p)))
            longer = (start > 0 and words[start - 1] == words[start - 1 + period]) or (
                end < len(words) and words[end] == words[end - period])
            if end - start >= 4 * period and not longer:
                found.append((start, end - start, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def test_runs_equal_a_search_over_all_stretches():
    rng, total = random.Random(3), 0
    for _ in range(1500):
        words = [rng.randrange(rng.choice((1, 2, 3))) for _ in range(rng.randint(0, 40))]
        if len(words) > 8 and rng.random() < 0.7:  # go round in circles from some word on, with one slip
            at = rng.randrange(len(words))
            period = 1 + rng.randrange(1 + (len(words) - at) // 4)
            words = [words[i] if i < at else words[at + (i - at) % period] for i in range(len(words))]
            words[rng.randrange(len(words))] = 1
        expected = every_run(words)
        assert find_runs(np.array(words)) == expected, words
        total += len(expected)
    assert total > 500


def test_long_periods_and_long_texts():
    block = list(range(700))
    assert find_runs(np.array([9999, *block * 4, 3, 4])) == [(1, 2800, 700)]
    assert find_runs(np.array([*block * 4][:-1])) == []
    assert find_runs(np.zeros(200_000)) == [(0, 200_000, 1)]


def test_texts_collapse_to_one_period(documents, odd, nothing):
    rows = {r["doc_id"]: r for r in periodic_runs(documents(
        [(1, "go " + "la di da " * 5 + "end"), (2, "no repeats here")])).collect()}
    assert [tuple(r) for r in rows[1]["runs"]] == [(1, 15, 3)]
    assert rows[1]["collapsed"] == "go la di da end"
    assert rows[2]["runs"] == [] and rows[2]["collapsed"] == "no repeats here"
    found = periodic_runs(odd).collect()
    assert len(found) == odd.count()
    assert {r["doc_id"]: r["collapsed"] for r in found}[4] == "word"
    assert periodic_runs(nothing).count() == 0


def test_report_names_the_strongest_run(documents):
    text = "a a a a a a a x " + "b c " * 8 + "y " + "d d d d d d d d"
    row = queries.repeating_stretches(documents([(1, text), (2, None)])).orderBy("doc_id").collect()
    assert tuple(row[0])[1:6] == (3, 8, 16, 2, 8000)  # as strong as the last one, but earlier
    assert tuple(row[1])[1:6] == (0, None, None, None, None)
    assert row[1]["runs_sha256"] == row[1]["collapsed_sha256"]  # of an empty text
