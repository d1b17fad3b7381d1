import os
import random
import zlib
from collections import Counter

import numpy as np
from tokenizers import Tokenizer

from marketlens.llm.packing import best_fit_plan, completion_plan, default_tokenizer, packed_documents
from marketlens.llm.tokens import WordTokens


def test_word_by_word_equals_whole_text():
    tokens = WordTokens(default_tokenizer())
    rng = random.Random(3)
    pieces = [*"abAB  \n\t'.,!1éÉßª\x1c\x85ΣσİKſ中́", "'s", "'ll", "<|endoftext|>", "<|ENDOFTEXT|>", "don't", "\r\n"]
    for _ in range(5000):
        text = "".join(rng.choices(pieces, k=rng.randint(0, 12)))
        whole = tokens.tokenizer.encode(text, add_special_tokens=False).ids
        assert np.frombuffer(tokens.encode(text), "<u4").tolist() == whole, repr(text)


def fewest(items: list[int], capacity: int) -> int:
    """Brute force: the smallest number of bins over all ways to place the items."""
    best = len(items)

    def place(at: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(items):
            best = len(bins)
            return
        for k in range(len(bins)):
            if bins[k] + items[at] <= capacity:
                bins[k] += items[at]
                place(at + 1, bins)
                bins[k] -= items[at]
        place(at + 1, [*bins, items[at]])

    place(0, [])
    return best


def test_plan_is_as_small_as_brute_force():
    rng = random.Random(1)
    beaten = 0
    for _ in range(60):
        items = sorted((rng.randint(1, 20) for _ in range(rng.randint(1, 9))), reverse=True)
        plan = completion_plan(Counter(items), 20)
        assert sum(run.repeats for run in plan) == fewest(items, 20), items
        placed = Counter()
        for run in plan:
            assert run.used <= 20
            placed.update({length: n * run.repeats for length, n in run.items})
        assert placed == Counter(items)
    hard = Counter([6, 6, 5, 5, 5, 4, 3, 3, 3])  # best fit needs one sequence more
    beaten += sum(r.repeats for r in completion_plan(hard, 10)) <= sum(r.repeats for r in best_fit_plan(hard, 10))
    assert beaten


def test_a_full_sequence_does_not_end_the_search():
    assert sum(r.repeats for r in completion_plan(Counter([10, 10, 10, 9, 8, 8, 6, 5, 5, 5, 4]), 20)) == 4
    rng = random.Random(9)
    for _ in range(3000):
        capacity = rng.choice((10, 20, 30))
        items = [rng.randint(1, rng.choice((capacity, capacity // 2))) for _ in range(rng.randint(4, 10))]
        # Fewest sequences, and then the most room in the last one, for every subset of the items.
        best = {0: (0, 0)}
        for subset in range(1, 1 << len(items)):
            options = []
            for i, item in enumerate(items):
                if subset >> i & 1:
                    sequences, room = best[subset ^ 1 << i]
                    options.append((sequences, room + item) if room + item <= 0 else (sequences + 1, item - capacity))
            best[subset] = min(options)
        assert sum(r.repeats for r in completion_plan(Counter(items), capacity)) == best[max(best)][0], items


def test_every_token_is_placed_once(spark, documents, odd, prose):
    docs = documents([(100 + n, prose(n, 1 + n % 40)) for n in range(60)]).union(odd)
    rows = packed_documents(docs, capacity=256).collect()
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    by_sequence, by_doc = {}, {}
    for row in rows:
        by_sequence.setdefault(row["sequence_id"], []).append((row["offset"], row["length"]))
        by_doc.setdefault(row["doc_id"], []).append(row)
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 256
    for doc in docs.collect():
        ids = [*tokenizer.encode(doc["text"] or "", add_special_tokens=False).ids, 1]
        pieces = {(r["piece"], r["start"], r["length"], r["ids_crc32"]) for r in by_doc[doc["doc_id"]]}
        assert pieces == {(k, at, len(ids[at:at + 256]), zlib.crc32(np.array(ids[at:at + 256], "<u4").tobytes()))
                          for k, at in enumerate(range(0, len(ids), 256))}
    assert len(by_doc[5]) == 2


def test_no_documents(nothing):
    assert packed_documents(nothing).count() == 0
