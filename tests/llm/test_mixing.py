"""Mixing sources: apportionment against picking quotients one by one, and mixes of small corpora."""

from __future__ import annotations

import random

import pytest

from marketlens.llm import mixing


def one_by_one(votes, seats, limits):
    won = [0] * len(votes)
    for _ in range(seats):
        free = [i for i in range(len(votes)) if won[i] < limits[i] and votes[i] > 0]
        if not free:
            break
        won[max(free, key=lambda i: (votes[i] / (2 * won[i] + 1), -i))] += 1
    return won


def test_apportionment_gives_blocks_to_the_highest_quotients():
    rng = random.Random(5)
    for _ in range(3000):
        n = rng.randint(1, 8)
        votes = [rng.choice((0, rng.randint(1, 60), rng.random() * 50)) for _ in range(n)]
        limits = [rng.choice((0, 2, 100)) for _ in range(n)]
        seats = rng.randint(0, 60)
        assert mixing.apportion(votes, seats, limits).tolist() == one_by_one(votes, seats, limits), (votes, seats, limits)


def test_targets_share_what_small_sources_cannot_take():
    assert mixing.targets({"a": 10, "b": 500, None: 490}, {"a": 5, "b": 2, None: 3}, 3) == pytest.approx(
        {"a": 30, "b": 388, None: 582})
    assert mixing.targets({"a": 10, "b": 0}, {"a": 1, "b": 1}, 3) == pytest.approx({"a": 10, "b": 0})
    assert mixing.targets({"a": 10, "b": 10}, {"a": 1}, 3) == pytest.approx({"a": 20, "b": 0})


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(2)
    rows = [(n, "w " * rng.choice((0, 3, 50, 200, 900)), rng.choice(("big", "big", "big", "small", None)))
            for n in range(1200)]
    return spark.createDataFrame([*rows, (None, "no id", "big"), (7, None, "small")],
                                 "doc_id long, text string, source string")


def test_sources_meet_their_targets(corpus):
    weights = {"big": 1, "small": 5, None: 2}
    rows = mixing.mix_sources(mixing.count_words(corpus), weights).collect()
    assert len(rows) == corpus.count()
    wanted, taken = {}, {}
    for row in rows:
        assert 0 <= row["taken"] == row["passes"] * row["size"] + row["extra"] <= 3 * row["size"]
        assert 0 <= row["extra"] <= row["size"]
        wanted[row["source_size"]] = row["target"]
        taken[row["source_size"]] = taken.get(row["source_size"], 0) + row["taken"]
    assert len(wanted) == 3
    assert sum(wanted.values()) == pytest.approx(sum(row["size"] for row in rows))
    assert taken == pytest.approx(wanted, rel=0.005)


def test_reruns_agree_and_seeds_differ(corpus):
    def mix(seed, docs=corpus):
        return sorted(map(str, mixing.mix_sources(mixing.count_words(docs, seed), {"big": 1, "small": 3}).collect()))
    assert mix(1) == mix(1, corpus.repartition(7))
    assert mix(1) != mix(2)


def test_odd_rows(odd, nothing):
    rows = mixing.mix_sources(mixing.count_words(odd), {"s": 1}).collect()
    assert len(rows) == odd.count()
    assert sum(row["taken"] for row in rows) == pytest.approx(rows[0]["target"], abs=8)
    assert mixing.mix_sources(mixing.count_words(nothing), {}).count() == 0
