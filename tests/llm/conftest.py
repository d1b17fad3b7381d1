"""Small document tables that the corpus tests build themselves."""

from __future__ import annotations

import random

import pytest

#: Columns of the corpus, with two more whose names the operators use themselves.
COLUMNS = "doc_id long, text string, lang string, source string, n_chars long, word string, key int"


@pytest.fixture(scope="session")
def documents(spark):
    def build(rows: list[tuple]):
        return spark.createDataFrame(
            [(doc_id, text, None, "s", None if text is None else len(text), "x", 1) for doc_id, text in rows], COLUMNS)
    return build


@pytest.fixture(scope="session")
def prose():
    """Invented sentences; the same seed gives the same ones."""
    def build(seed: int, n_sentences: int, vocabulary: int = 3000) -> str:
        rng = random.Random(seed)
        words = [f"{a}{b}{c}" for a in "bdfgklmnprst" for b in ("a", "e", "io", "ou") for c in
                 ("n", "r", "st", "l", "mak", "tel", "vor", "rin")]
        return " ".join(
            " ".join(rng.choice(words) for _ in range(rng.randint(6, 14))).capitalize() + "."
            for _ in range(n_sentences))
    return build


#: Rows that no operator may stumble over: missing values, empty and very long texts, repeats.
ODD = [(1, None), (2, ""), (3, " \n\t "), (None, "A text without an id. It stays. Really."), (4, "word " * 60_000),
       (5, "Twice. The same row. Delivered again."), (5, "Twice. The same row. Delivered again."),
       (6, "é" * 5000), (7, "  \x1c odd \x00 spaces　here")]


@pytest.fixture(scope="session")
def odd(documents):
    return documents(ODD)


@pytest.fixture(scope="session")
def nothing(documents):
    return documents([])
