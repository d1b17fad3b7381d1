"""Vector compression against plain exact clustering of every part."""

from __future__ import annotations

import random

import numpy as np

from marketlens.llm.vector_codes import NearestEntries, compress_vectors

SCHEMA = "vec_id long, embedding array<float>, label int, codes string, grid int"


def plain(vectors: list[list[float]], parts: int, entries: int, rounds: int):
    grid = np.floor(np.array(vectors, dtype=np.float32).astype(float) * 4096).astype(int)
    codes, errors, books = [], 0, []
    for part in np.split(grid, parts, axis=1):
        book = part[:entries].copy()
        for step in range(rounds + 1):
            distance = ((part[:, None] - book) ** 2).sum(axis=2)
            own = distance.argmin(axis=1)
            for entry in set(own.tolist()) if step < rounds else ():
                book[entry] = part[own == entry].sum(axis=0) // (own == entry).sum()
        codes.append(own)
        errors = errors + distance.min(axis=1)
        books.append(book)
    return books, np.array(codes).T.tolist(), errors.tolist()


def test_codes_equal_plain_clustering(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.standard_normal((700, 16)) * 0.2).round(1).tolist()  # rounded, so that distances tie
    vectors[5] = vectors[3]
    rows = [(n, v, n % 3 or None, "x", 1) for n, v in enumerate(vectors)]
    random.Random(1).shuffle(rows)
    books, coded = compress_vectors(spark.createDataFrame(rows, SCHEMA).repartition(5), parts=4, entries=8, rounds=5)
    expected_books, codes, errors = plain(vectors, 4, 8, 5)
    assert [b.tolist() for b in books] == [b.tolist() for b in expected_books]
    assert [(r["codes"], r["error"], r["label"]) for r in coded.orderBy("vec_id").collect()] == [
        (c, e, n % 3 or None) for n, (c, e) in enumerate(zip(codes, errors, strict=True))]


def test_cells_keep_every_entry_that_can_be_nearest():
    rng = np.random.default_rng(7)
    for spread in (1, 30, 3000):
        book = np.floor(rng.standard_normal((16, 3)) * spread).astype(np.int64)
        nearest = NearestEntries(book)
        for _ in range(3):
            parts = np.floor(rng.standard_normal((2000, 3)) * 2 * spread).astype(np.int64)
            distance = ((parts[:, None] - book) ** 2).sum(axis=2)
            codes, least = nearest(parts)
            assert codes.tolist() == distance.argmin(axis=1).tolist()
            assert least.tolist() == distance.min(axis=1).tolist()
        assert not nearest.possible[:len(nearest.known)].all()


def test_odd_vectors(spark):
    nan, big = float("nan"), 3e38
    rows = [(3, [1.0, 2.0], 1), (1, None, 1), (2, [], 1), (4, [None, 1.0], 1), (5, [nan, 1.0], 1),
            (6, [float("inf"), 1.0], 1), (7, [1.0], 1), (8, [big, 1.0], 1), (9, [-0.0001, 0.0], None),
            (None, [0.5, 0.5], 2), (3, [1.0, 2.0], 1)]
    odd = spark.createDataFrame([(*row, "x", 1) for row in rows], SCHEMA)
    books, coded = compress_vectors(odd, parts=2, entries=16)
    found = coded.collect()
    assert sorted(str(r["vec_id"]) for r in found) == ["3", "3", "9", "None"]
    assert all(r["error"] == 0 for r in found)
    assert {row[0] for row in books[0].tolist()} == {4096, -1, 2048}
    books, coded = compress_vectors(odd.limit(0))
    assert coded.count() == 0 and coded.columns == ["vec_id", "label", "codes", "error"]
