import math
import random
from collections import Counter

import numpy as np
import xxhash

from marketlens.llm import language_model
from marketlens.llm.language_model import (
    DISCOUNT, NGRAM_COUNT, Automaton, build_model, joined_numbers, score_texts, traverse, words_of)


def number(word: str) -> int:
    return int(np.uint64(xxhash.xxh64_intdigest(word.encode(), 42)).view(np.int64))


def test_probabilities_after_each_context_add_up_to_one(documents):
    texts = ["a b c a b", "a b d", "c c c a", "b a b c"] * 3
    unigrams, model = build_model(documents(list(enumerate(texts))).select("text"))
    rows = sorted(model.collect(), key=lambda r: r["gram"])
    grams, counts = (np.array([r[c] for r in rows]) for c in ("gram", "count"))
    weights = np.array([r["weight"] or 0.0 for r in rows])
    assert len(rows) > 5 + 5  # words, pairs and triples
    words = ["", "a", "b", "c", "d"]
    for context in [[""], *([x, y] for x in words for y in words[1:])]:
        total = 0.0
        for word in [*words, "unseen"]:
            ids = np.array([number(w) for w in [*context, word]])
            total += 10 ** traverse(Automaton(unigrams, grams, counts, weights), ids, np.array([len(ids)]))[1][-1]
        assert math.isclose(total, 1, rel_tol=1e-9)


def test_numbers_equal_those_of_spark(spark):
    pairs = [(1, 2), (-5, 2**62), (0, 0), (-(2**63), -1)]
    found = spark.createDataFrame(pairs, "a long, b long").selectExpr("a", "b", "xxhash64(a, b) AS n").collect()
    for a, b, n in found:
        assert joined_numbers(np.array([a]), np.array([b]))[0] == n


def test_context_seen_a_few_times_counts_in_a_large_corpus(documents):
    rows = [(n, "filler " * 50_000) for n in range(10)] + [(100 + n, "salt and pepper") for n in range(6)]
    score = score_texts(documents([(1, "salt and pepper")]), documents(rows)).first()["score"]
    # After the start, 6 of 16 texts go on with "salt"; each later word always follows the two before it.
    assert math.isclose(score, math.log10(5.25 / 16) + 3 * math.log10(5.25 / 6))


def chained(seed: int) -> str:
    """Text in which each word allows only four next ones, so that context tells something."""
    rng, word, words = random.Random(seed), 0, []
    for _ in range(rng.randint(40, 160)):
        word = (word * 7 + rng.choice((1, 2, 5, 11))) % 300
        words.append(f"Word{word}")
    return " ".join(words)


def test_counts_base_and_gain_on_held_out_texts(documents, odd, nothing):
    rows = [(n, chained(n)) for n in range(200)] + [(900, "entirely unseen words"), (901, None)]
    train = documents(rows[:150])
    found = {r["doc_id"]: r for r in score_texts(documents(rows), train).collect()}
    counts = Counter(w for _, t in rows[:150] for w in [*words_of(t), b""])
    n = sum(counts.values())
    for doc_id, text in rows:
        words, row = [*words_of(text or ""), b""], found[doc_id]
        assert (row["n_tokens"], row["n_known"], row["train_tokens"]) == (len(words), sum(w in counts for w in words), n)
        assert math.isclose(row["base_score"], sum(math.log10((counts[w] + 1) / (n + len(counts) + 1)) for w in words))
        assert row["score"] < 0
    unseen = range(150, 200)
    assert sum(found[d]["score"] for d in unseen) > 0.5 * sum(found[d]["base_score"] for d in unseen)
    assert score_texts(odd, train).count() == odd.count()
    assert {r["score"] for r in score_texts(odd, nothing).collect()} == {0.0}
    assert score_texts(nothing, train).count() == 0


def plain_backoff(training: list[str], discount: float):
    """The same model from nested dictionaries, asked recursively."""
    texts = [["", *(w.decode() for w in words_of(t)), ""] for t in training]
    grams = Counter(tuple(t[i - n + 1:i + 1]) for t in texts for n in (1, 2, 3) for i in range(n - 1 if n > 1 else 1, len(t)))
    grams = Counter({g: c for g, c in grams.items() if len(g) == 1 or c >= NGRAM_COUNT})
    total, kinds = sum(c for g, c in grams.items() if len(g) == 1), sum(len(g) == 1 for g in grams)

    def probability(context: tuple, word: str) -> float:
        if not context:
            count = grams[(word,)]
            return (count - discount) / total if count else discount * kinds / total
        if grams[(*context, word)]:
            return (grams[(*context, word)] - DISCOUNT) / grams[context]
        arcs = [g[-1] for g in grams if len(g) == len(context) + 1 and g[:-1] == context]
        taken = sum((grams[(*context, w)] - DISCOUNT) / grams[context] for w in arcs)
        left = (1 - taken) / (1 - sum(probability(context[1:], w) for w in arcs)) if arcs else 1
        return left * probability(context[1:], word)

    def score(text: str) -> float:
        words = ["", *(w.decode() for w in words_of(text)), ""]
        return sum(math.log10(probability(tuple(words[max(0, i - 2):i]), words[i])) for i in range(1, len(words)))
    return score


def test_scores_equal_a_plain_backoff_model(documents, monkeypatch):
    rng = random.Random(8)
    texts = [" ".join(rng.choice("aaabbcde") for _ in range(rng.choice((0, 1, 5, 90, 300)))) for _ in range(60)]
    texts += ["a b unseen c " * 40, "unseen"]
    training = documents(list(enumerate(texts[:50])))
    discount = build_model(training.select("text"))[0].discount
    expected = plain_backoff(texts[:50], discount)
    for shared in (1_000_000, 3):  # n-grams of all tasks, or nearly all joined to their batch
        monkeypatch.setattr(language_model, "SHARED_NGRAMS", shared)
        found = {r["doc_id"]: r["score"] for r in score_texts(documents(list(enumerate(texts))), training).collect()}
        for doc_id, text in enumerate(texts):
            assert math.isclose(found[doc_id], expected(text), rel_tol=1e-9), text[:50]
