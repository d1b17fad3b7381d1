import numpy as np

from marketlens.llm.vector_search import nearest_neighbours, scan


def brute(vectors: dict[int, list[float]], query: int, k: int) -> list[int]:
    def cosine(a, b):
        a, b = np.array(a, float), np.array(b, float)
        return float(a @ b / np.sqrt(a @ a) / np.sqrt(b @ b))
    others = [(-round(cosine(vectors[query], v), 12), i) for i, v in vectors.items() if i != query]
    return [i for _, i in sorted(others)[:k]]


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = {n: rng.standard_normal(32).tolist() for n in range(3000)}
    vectors |= {3000 + n: vectors[7] for n in range(800)}  # one vector that very many rows share
    rows = spark.createDataFrame(list(vectors.items()), "vec_id long, embedding array<double>")
    found = {}
    for r in sorted(nearest_neighbours(rows, "vec_id % 50 = 0").collect(), key=lambda r: r["rank"]):
        found.setdefault(r["query_id"], []).append(r["vec_id"])
    queries = [n for n in vectors if n % 50 == 0]
    assert set(found) == set(queries) and all(len(v) == 5 for v in found.values())
    assert sum(len(set(found[q]) & set(brute(vectors, q, 5))) for q in queries) >= 0.9 * 5 * len(queries)
    assert found[3050] == [7, 3000, 3001, 3002, 3003]


def test_odd_vectors(spark):
    rows = spark.createDataFrame([
        (0, [1.0, 0.0]), (1, [2e-300, 0.0]), (2, [0.0, 0.0]), (3, [float("nan"), 1.0]), (4, None), (5, [None, 1.0]), (None, [1.0, 1.0]),
        (6, [1e300, 1e300]), (7, [float("inf"), 1.0]), (0, [1.0, 0.0]), (8, [-1.0, 0.0])], "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, "vec_id = 0").orderBy("rank").collect()
    assert [(r["rank"], r["vec_id"]) for r in found] == [(1, 1), (2, 6), (3, 8)]
    assert np.allclose([r["score"] for r in found], [1, 0.5 ** 0.5, -1])
    assert nearest_neighbours(rows.where("false"), "vec_id = 0").count() == 0


def test_candidates_that_set_the_bound_stay():
    axes = np.eye(64)  # all of the distance lies in the first columns, so early estimates are far too high
    found = scan(np.array([0]), axes[:1], np.array([1, 2]), axes[1:3], axes, k=2)
    assert [row[:2] for row in found] == [(0, 1), (0, 2)]
