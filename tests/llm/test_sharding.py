from collections import Counter

import pytest

from marketlens.llm.queries import document_shards
from marketlens.llm.sharding import assign_shards, lookup_table, write_shards

SHARDS = [f"s{n}" for n in range(10)]


def test_shares_are_even_and_stable():
    table = lookup_table(SHARDS, 1009)
    assert set(Counter(table.tolist()).values()) <= {100, 101}
    fewer = lookup_table(SHARDS[:-1], 1009)
    moved = sum(a != b for a, b in zip(table, fewer, strict=True) if a != 9)
    assert moved < 0.2 * 1009
    with pytest.raises(ValueError):
        lookup_table(SHARDS, 1000)


def test_every_row_gets_a_shard(documents, odd, nothing, tmp_path):
    placed = assign_shards(documents([(n, "x") for n in range(5000)]), SHARDS, 1009)
    sizes = Counter(r["shard"] for r in placed.collect())
    assert set(sizes) == set(SHARDS) and min(sizes.values()) > 350
    assert assign_shards(odd, SHARDS).columns == [*odd.columns, "shard"]
    assert assign_shards(odd, SHARDS).count() == odd.count()
    assert assign_shards(nothing, SHARDS).count() == 0
    write_shards(odd, str(tmp_path / "out"), SHARDS, files_per_shard=2)
    assert odd.sparkSession.read.parquet(str(tmp_path / "out")).count() == odd.count()


def test_rows_without_an_id_are_spread(spark, documents, tmp_path):
    documents([(None, f"text {n}") for n in range(200)]).write.parquet(str(tmp_path / "documents.parquet"))
    assert document_shards(spark, str(tmp_path)).select("shard").distinct().count() > 50
