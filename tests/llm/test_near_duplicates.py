import random

import pytest
import xxhash

from marketlens.llm.components import smallest_reachable
from marketlens.llm.simhash import fingerprint_links, keep_one_of_each_group, near_duplicates, simhash


def slow_simhash(text: str) -> int:
    words = text.encode().lower().split()
    runs = [b" ".join(words[k:k + 3]) for k in range(len(words) - 2)] or ([b" ".join(words)] if words else [])
    hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def groups(bits: dict[int, int], distance: int) -> dict[int, int]:
    """Smallest id reachable, by comparing all pairs."""
    label = {i: i for i in bits}
    changed = True
    while changed:
        changed = False
        for a in bits:
            for b in bits:
                if label[b] < label[a] and ((bits[a] ^ bits[b]) & (1 << 64) - 1).bit_count() <= distance:
                    label[a] = label[b]
                    changed = True
    return label


def test_groups_equal_all_pairs(documents, prose):
    rng = random.Random(2)
    rows = []
    for n in range(25):
        words = prose(n, 30).split()
        for copy in range(4):
            changed = list(words)
            for _ in range(copy):
                changed[rng.randrange(len(changed))] = "other"
            rows.append((n * 10 + copy, " ".join(changed)))
    rows += [(900, ""), (901, None), (902, "Two words"), (903, "two words"), (904, "TWO\twords")]
    rng.shuffle(rows)
    bits = {i: slow_simhash(t or "") for i, t in rows}
    expected = groups(bits, 2)
    found = near_duplicates(documents(rows)).collect()
    assert {r["doc_id"]: (int(r["fingerprint"], 16), r["component_id"]) for r in found} == {
        i: (bits[i], expected[i]) for i in bits}
    assert len(set(expected.values())) < len(rows)


@pytest.mark.parametrize("distance", [0, 2, 4])
def test_links_lose_no_connection(spark, distance):
    rng = random.Random(distance)
    bits = {rng.getrandbits(64) for _ in range(5)}
    for value in list(bits):
        for _ in range(12):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            bits.add(value)
    signed = sorted(b - (1 << 64) if b >> 63 else b for b in bits)
    reach = smallest_reachable(fingerprint_links(spark.createDataFrame([(b,) for b in signed], "bits long"), distance))
    smallest = groups({b: b for b in signed}, distance)
    found = {b: b for b in signed} | {r["node"]: r["root"] for r in reach.collect()}
    assert found == {b: smallest[b] for b in signed}


def test_long_chain(spark):
    links = spark.range(1, 300).selectExpr("id as a", "id - 1 as b")
    assert {r["root"] for r in smallest_reachable(links).collect()} == {0}


def test_odd_rows(odd, nothing):
    found = near_duplicates(odd).collect()
    assert len(found) == odd.count()
    by_id = {r["doc_id"]: r for r in found}
    assert {by_id[i]["component_id"] for i in (1, 2, 3)} == {1}
    assert by_id[1]["fingerprint"] == "0" * 16
    assert by_id[None]["component_id"] is None
    kept = keep_one_of_each_group(odd)
    assert kept.columns == odd.columns
    assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["1", "4", "5", "6", "7", "None"]
    assert near_duplicates(nothing).count() == 0


def test_one_row_of_each_group_stays_whatever_its_ids(documents, prose):
    a, b, c = (prose(n, 20) for n in range(3))
    rows = [(None, a), (None, a), (3, a), (7, b), (7, c), (8, c), (None, "no other text is like this one")]
    kept = keep_one_of_each_group(documents(rows)).collect()
    assert sorted((str(r["doc_id"]), r["text"]) for r in kept) == sorted(
        [("3", a), ("7", b), ("7", c), ("None", rows[-1][1])])


def test_slices_change_nothing(monkeypatch, prose):
    text = prose(1, 50)
    whole = simhash(text)
    monkeypatch.setattr("marketlens.llm.simhash.SLICE", 7)
    assert simhash(text) == whole
