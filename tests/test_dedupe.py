"""First copies per key: the same rows whether keys are crowded or not, and one shuffle and sort of the rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens.operators import dedupe


def _copies(spark):
    """Made-up rows: ids of one to three copies, and many rows without an id."""
    return spark.range(400).select(
        F.when(F.col("id") % 4 > 0, F.concat(F.lit("K"), F.col("id") % 150)).alias("key"),
        (F.col("id") * 7 % 400).alias("at"))


@pytest.mark.parametrize("crowd", [1_000_000, 20, 0])
def test_first_copies_do_not_depend_on_crowding(spark, monkeypatch, crowd):
    monkeypatch.setattr(dedupe, "CROWD", crowd)
    rows, first = _copies(spark), {}
    for key, at in rows.collect():
        first[key] = min(at, first.get(key, at))
    order = dedupe.ascending_nulls_last(["at"])
    kept = dedupe.first_per_key(rows, ["key"], order).collect()
    assert len(kept) == len(first) and dict(map(tuple, kept)) == first

    taken = spark.createDataFrame([("K1",), (None,), ("not among the rows",)], "key string")
    for earlier, left_out in [(None, set()), (taken, {"K1", None})]:
        marked = dedupe.mark_first_copies(rows, "key", order, earlier).collect()
        assert sorted(r["at"] for r in marked) == list(range(400))
        firsts = [(r["key"], r["at"]) for r in marked if r["is_first"]]
        assert len(firsts) == len(set(firsts)) and dict(firsts) == {k: v for k, v in first.items() if k not in left_out}


def test_rows_are_sorted_after_they_are_shuffled_and_only_once(spark):
    rows, order = _copies(spark), dedupe.ascending_nulls_last(["at"])
    for result in (dedupe.first_per_key(rows, ["key"], order), dedupe.mark_first_copies(rows, "key", order)):
        plan = result._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange ") == plan.count("Sort ") == 1
        assert plan.index("Sort ") < plan.index("Exchange ")  # a plan is printed from its last step to its first
