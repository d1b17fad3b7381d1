"""Removal of passages that repeat across documents, by sliding sentence spans.

Every run of ``run`` consecutive sentences is hashed, and so is a shorter run that is
long enough in words to be removed by itself.
Equal spans are joined over the whole corpus; the first in order of document and position stays, and
sentences covered by any other one go.
"""

from __future__ import annotations

import re

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.batches import map_rows, stored

_BREAK = re.compile(r"(?<=[.!?])\s+|\n+")
_ODD = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F], dtype=np.uint64)


def sentences(text: str) -> list[tuple[int, int]]:
    """Start and end of each sentence; white space between them belongs to none."""
    spans, start = [], 0
    for gap in _BREAK.finditer(text):
        if gap.start() > start:
            spans.append((start, gap.start()))
        start = gap.end()
    return [*spans, (start, len(text))] if start < len(text) else spans


def span_hashes(parts: list[str], run: int, long_words: int) -> list[tuple[int, int, int, int]]:
    """First sentence, number of sentences and 128-bit hash (as two longs) of every span.

    Letter case and white space make no difference.
    """
    words = [part.lower().split() for part in parts]
    single = np.frombuffer(b"".join(xxhash.xxh3_128_digest(" ".join(w)) for w in words), "<u8").reshape(-1, 2)
    length = np.array([len(w) for w in words])
    hashes, total, spans = np.zeros_like(single), np.zeros_like(length), []
    for n in range(1, run + 1):
        count = len(parts) - n + 1
        if count <= 0:
            break
        hashes = (hashes[:count] ^ single[n - 1:]) * _ODD + np.uint64(n)
        total = total[:count] + length[n - 1:]
        at = np.arange(count) if n == run else np.flatnonzero(total >= long_words)
        signed = hashes[at].view(np.int64)
        spans += zip(at.tolist(), [n] * len(at), signed[:, 0].tolist(), signed[:, 1].tolist(), strict=True)
    return spans


def repeated_spans(docs: DataFrame, run: int = 3, long_words: int = 25) -> DataFrame:
    """Every span that is not the first of its kind: ``doc_id``, ``at``, ``n``, ``h1``, ``h2``."""
    def rows_of(rows):
        for doc_id, text in rows:
            for at, n, h1, h2 in span_hashes([text[a:b] for a, b in sentences(text)], run, long_words):
                yield doc_id, at * 4 + n, h1, h2

    if run > 3:
        raise ValueError("runs of up to three sentences")
    spans = map_rows(docs.where("doc_id is not null and text is not null").select("doc_id", "text"),
                     "doc_id long, place int, h1 long, h2 long", rows_of)
    # Stored, so that the join's two sides are plain tables and Spark can split a span that very many texts share.
    first = stored(spans.groupBy("h1", "h2").agg(F.min(F.struct("doc_id", "place")).alias("first"),
                                                 F.count("*").alias("n")).where("n > 1").drop("n"), "repeated-spans")
    return (spans.join(first, ["h1", "h2"])
            .where(F.struct("doc_id", "place") != F.col("first")).select("doc_id", "place", "h1", "h2"))


def remove_repeated_passages(docs: DataFrame, run: int = 3, min_words: int = 25,
                             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, the ``text`` that stays, ``n_sentences`` and ``removed``, the numbers of removed sentences.

    A stretch of covered sentences goes only if it has at least ``min_words`` words, so a common short
    line stays. One row comes back for each row of ``docs``: a NULL text stays NULL, and rows without an
    id are left as they are. Rows that share an id count as the same place, so a row delivered twice
    doesn't remove itself.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marks = (repeated_spans(docs, run, min_words).groupBy("doc_id")
             .agg(F.collect_set(F.struct("place", "h1")).alias("marks")))  # bounded by one document's length

    def rows_of(rows):
        for doc_id, text, marked in rows:
            if text is None:
                yield doc_id, None, 0, []
                continue
            spans = sentences(text)
            covered = np.zeros(len(spans) + 1, dtype=bool)
            if marked:
                parts = [text[a:b] for a, b in spans]
                own = {(at * 4 + n, h1) for at, n, h1, _ in span_hashes(parts, run, min_words)}
                for mark in marked:
                    if (mark["place"], mark["h1"]) in own:  # not of another text with the same id
                        covered[mark["place"] // 4:mark["place"] // 4 + mark["place"] % 4] = True
            edges = np.flatnonzero(np.diff(covered, prepend=False)).reshape(-1, 2).tolist()
            gone, kept, at = [], [], 0
            for a, b in edges:
                if sum(len(text[s:e].split()) for s, e in spans[a:b]) >= min_words:
                    gone += range(a, b)
                    kept.append(text[at:spans[a][0]])
                    at = spans[b][0] if b < len(spans) else len(text)
            yield doc_id, "".join(kept) + text[at:], len(spans), gone

    return map_rows(docs.join(marks, "doc_id", "left").select("doc_id", "text", "marks"),
                    "doc_id long, text string, n_sentences int, removed array<int>", rows_of)
