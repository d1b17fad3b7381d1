import random

import numpy as np

from marketlens.llm.batches import texts
from marketlens.llm.decontamination import (
    align, candidate_passages, contaminated, item_parts, rare_seeds, without_contaminated)


def slow_align(passage: list[int], item: list[int]) -> float:
    table = [[0] * (len(passage) + 1) for _ in range(len(item) + 1)]
    for i, a in enumerate(item, 1):
        for j, b in enumerate(passage, 1):
            table[i][j] = max(0, table[i - 1][j - 1] + (2 if a == b else -1), table[i - 1][j] - 1, table[i][j - 1] - 1)
    return max(map(max, table)) / (2 * len(item))


def test_alignment_equals_the_full_table():
    rng = np.random.default_rng(1)
    items = [rng.integers(0, 5, rng.integers(1, 12)) for _ in range(80)]
    passages = [rng.integers(0, 5, rng.integers(0, 20)) for _ in range(80)]
    expected = [slow_align(p.tolist(), i.tolist()) for p, i in zip(passages, items, strict=True)]
    assert np.allclose(align(passages, items), expected)


def test_finds_exact_and_edited_copies_only(spark, documents, prose):
    rng = random.Random(4)
    items = [(n, prose(1000 + n, 4)) for n in range(20)] + [(50, prose(77, 60)), (51, None), (52, "Too short")]
    edited = prose(1003, 4).lower().split()
    for k in range(4, len(edited), 8):
        edited[k] = "changed"
    del edited[10]
    edited.insert(20, "added")
    rows = [(n, prose(n, 30)) for n in range(40)]
    rows += [(100, prose(100, 10) + "\n" + items[2][1] + " " + prose(101, 10)), (101, items[2][1].upper()),
             (102, prose(102, 5) + " " + " ".join(edited) + prose(103, 5)), (103, prose(104, 9) + prose(77, 60))]
    # One item that leaked into very many documents is still found in all of them.
    rows += [(1000 + n, f"{prose(2000 + n, 2)} {items[7][1]}") for n in range(300)]
    rng.shuffle(rows)
    found = contaminated(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    pairs = {(r["doc_id"], r["item_id"]): r["score"] for r in found}
    assert set(pairs) == {(100, 2), (101, 2), (102, 3), (103, 50), *((1000 + n, 7) for n in range(300))}
    assert pairs[100, 2] == 1 and 0.6 < pairs[102, 3] < 1


def test_finds_copies_with_a_change_every_few_words(spark, documents, prose):
    items = [(n, prose(1000 + n, 4)) for n in range(3)]
    rows = [(n, prose(n, 30)) for n in range(20)] + [(50, items[0][1])]  # a full copy makes no edited one harder to find
    for item_id, text in items:
        for every in (5, 6, 7):
            words = text.split()
            for k in [*range(every - 1, len(words), every), len(words) - 2]:
                words[k] = "changed"
            rows.append((100 * every + item_id, f"{prose(2000 + every, 3)} {' '.join(words)} {prose(3000 + every, 3)}"))
    found = contaminated(documents(rows), spark.createDataFrame(items, "item_id long, text string")).collect()
    assert {(r["doc_id"], r["item_id"]) for r in found} == {
        (50, 0), *((100 * every + n, n) for every in (5, 6, 7) for n in range(3))}


def test_common_phrases_join_few_rows(spark, documents, prose):
    phrase = "which of the following statements is correct"
    items = spark.createDataFrame([(n, f"{prose(n, 2)} {phrase} {prose(500 + n, 1)}") for n in range(100)] + [(100, phrase)],
                                  "item_id long, text string")
    docs = documents([(n, f"{prose(1000 + n, 3)} {phrase} {prose(2000 + n, 3)}") for n in range(100)]
                     + [(500, f"{prose(7, 2)} {phrase} {prose(507, 1)}")])
    parts = item_parts(texts(items, "item_id", "text"), 4).select("part_id", "words")
    seeds = rare_seeds(texts(docs, "doc_id", "text"), parts, 4, most_parts=10, most_docs=1000)
    # 101 for the item that is the phrase alone, and some where the word beside it is the same by chance; not 100 x 100.
    assert candidate_passages(texts(docs, "doc_id", "text"), seeds).count() < 200
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items).collect()}
    assert found == {(500, 7), (500, 100), *((n, 100) for n in range(100))}


def test_phrases_of_many_documents_are_lengthened_but_leaks_are_not(spark, documents, prose):
    phrase = "at the end of the day"
    items = spark.createDataFrame([(1, f"{prose(1, 1)} {phrase} {prose(2, 2)}"), (2, prose(3, 2))], "item_id long, text string")
    docs = documents([(n, f"{prose(1000 + n, 2)} {phrase} {prose(2000 + n, 2)}") for n in range(50)]
                     + [(100 + n, f"{prose(3000 + n, 2)} {prose(3, 2)}") for n in range(50)]
                     + [(500, f"{prose(1, 1)} {phrase} {prose(2, 2)}")])
    parts = item_parts(texts(items, "item_id", "text"), 4).select("part_id", "words")
    seeds = rare_seeds(texts(docs, "doc_id", "text"), parts, 4, most_parts=10, most_docs=20)
    assert candidate_passages(texts(docs, "doc_id", "text"), seeds).count() < 60
    found = {(r["doc_id"], r["item_id"]) for r in contaminated(docs, items, most_docs=20).collect()}
    assert found == {(500, 1), *((100 + n, 2) for n in range(50))}


def test_long_items_are_scored_whole(spark, documents, prose):
    words = prose(1, 90).split()[:600]
    docs = documents([(1, " ".join(words)), (2, f"{prose(2, 3)} {' '.join(words[64:128])} {prose(3, 3)}"), (3, prose(4, 50))])
    items = spark.createDataFrame([(1, " ".join(words))], "item_id long, text string")
    found = {r["doc_id"]: r["score"] for r in contaminated(docs, items).collect()}
    assert set(found) == {1, 2} and found[1] > 0.999 and 0.1 < found[2] < 0.12


def test_rows_are_dropped_by_their_own_text(spark, documents, prose):
    item = prose(1, 4)
    docs = documents([(None, item), (1, item), (1, prose(2, 9)), (None, prose(3, 9))])
    kept = without_contaminated(docs, spark.createDataFrame([(1, item)], "item_id long, text string")).collect()
    assert {(r["doc_id"], r["text"]) for r in kept} == {(1, prose(2, 9)), (None, prose(3, 9))}


def test_odd_rows(spark, odd, nothing):
    items = spark.createDataFrame([(1, "Twice. The same row. Delivered again."), (None, "word word word word word")],
                                  "item_id long, text string")
    assert {(r["doc_id"], r["item_id"]) for r in contaminated(odd, items).collect()} == {(5, 1), (4, None)}
    kept = without_contaminated(odd, items)
    assert kept.columns == odd.columns and kept.count() == odd.count() - 3
    assert contaminated(nothing, items).count() == 0
    assert contaminated(odd, items.where("false")).count() == 0
