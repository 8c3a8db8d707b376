"""Rows kept and rejected by a declared key."""

from __future__ import annotations

from shipscope.operators.loading import part_by_key, split_by_key


def test_each_row_is_kept_or_rejected_once(spark):
    rows = [("a", 1, "x"), ("b", 1, "x"), ("b", 1, "x"), ("b", 1, "x"), ("c", 1, "x"), ("c", 1, None), ("c", 1, None), ("a", 2, None), (None, 1, "x"), (None, 1, "x")]
    kept, rejected = split_by_key(spark.createDataFrame(rows, "k string, n int, v string"), ["n", "k"])
    assert kept.columns == ["k", "n", "v"] and {tuple(r) for r in kept.collect()} == {("a", 1, "x"), ("a", 2, None), ("b", 1, "x")} and kept.count() == 3
    found = sorted((r["reason"], r["k"] or "", r["v"] or "") for r in rejected.collect())
    assert found == [("conflicting_key", "c", "")] * 2 + [("conflicting_key", "c", "x")] + [("null_key", "", "x")] * 2 + [("repeated_row", "b", "x")] * 2


def test_rows_with_a_key_of_their_own_are_not_shuffled(spark):
    rows = spark.range(1000).selectExpr("id as k", "repeat('x', 100) as v")
    alone, shared = part_by_key(rows, ["k"])
    assert alone.count() == 1000 and shared.isEmpty()
    assert "hashpartitioning" not in alone._jdf.queryExecution().executedPlan().toString()
