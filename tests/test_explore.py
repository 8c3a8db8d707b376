"""Exploration helpers and the key-hash row sample, against plain Python on small rows."""

from __future__ import annotations

import json

import numpy as np
import pytest
from pyspark.sql.types import DoubleType, IntegerType, StringType, StructType

from shipscope.operators.quality import distinct_counts, lookup, one_to_many, preview, rows_missing
from shipscope.operators.stats import summarize
from shipscope.plans.sampling import sample_rows
from shipscope.sources.extracts import read_json_records

ROWS = [
    ("a", "x", 1),
    ("a", "y", 2),
    ("a", "y", None),
    ("b", "x", 3),
    (None, "z", 4),
    (None, "w", None),
    ("c", None, 5),
]
SCHEMA = "k string, v string, n int"


def test_distinct_counts_with_and_without_null(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    for count_null in (False, True):
        got = {r["column_name"]: r["distinct_values"] for r in distinct_counts(df, ["k", "v", "n"], count_null).collect()}
        for i, c in enumerate(["k", "v", "n"]):
            values = {r[i] for r in ROWS}
            expected = len(values) if count_null else len(values - {None})
            assert got[c] == expected


def test_one_to_many_ignores_null_keys_and_values(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    got = {r["k"]: r["values"] for r in one_to_many(df, "k", "v").collect()}
    assert got == {"a": 2}


def test_preview_lookup_and_missing(spark):
    df = spark.createDataFrame(ROWS, SCHEMA)
    assert [r["n"] for r in preview(df, "n", n=3).collect()] == [1, 2, 3]
    assert sorted(r["n"] or 0 for r in lookup(df, k="a", v="y").collect()) == [0, 2]
    assert rows_missing(df, "n").count() == 2
    assert rows_missing(df, "n", negate=True).count() == 5


def test_sample_rows_is_stable_and_near_the_fraction(spark):
    df = spark.range(20000).withColumnRenamed("id", "key")
    a = {r["key"] for r in sample_rows(df, ["key"], 0.1, seed=3).collect()}
    b = {r["key"] for r in sample_rows(df.repartition(7), ["key"], 0.1, seed=3).collect()}
    assert a == b
    assert 1700 <= len(a) <= 2300


@pytest.mark.parametrize("values", [[1, 2, 3, 4, 100], [5], [-50, 1, 2, 2, 2, 3, 60, None], [7, 7, 7]])
def test_summary_of_each_group(spark, values):
    rows = spark.createDataFrame([(g, v) for g in (None, "a") for v in values], "g string, v int")
    known = np.array([v for v in values if v is not None], float)
    q1, median, q3 = np.quantile(known, [0.25, 0.5, 0.75])
    inside = known[(known >= q1 - 1.5 * (q3 - q1)) & (known <= q3 + 1.5 * (q3 - q1))]
    spread = pytest.approx(known.std(ddof=1)) if len(known) > 1 else None
    figures = (len(known), pytest.approx(known.mean()), spread, known.min(), q1, median, q3, known.max())
    figures += (min(inside.min(), q1), max(inside.max(), q3), len(known) - len(inside))
    assert {r["g"]: tuple(r)[1:] for r in summarize(rows, "v", ["g"]).collect()} == {None: figures, "a": figures}
    assert [tuple(r) for r in summarize(rows.where("g = 'a'"), "v").collect()] == [figures]
    assert summarize(rows.limit(0), "v").count() == 0


def test_text_records_become_typed(spark, tmp_path):
    records = [{"n": "5", "x": "1.5", "t": "a"}, {"n": "five", "x": "", "t": ""}, {"n": None, "t": "2"}]
    (tmp_path / "records.json").write_text("\n".join(map(json.dumps, records)))
    schema = StructType().add("n", IntegerType()).add("x", DoubleType()).add("t", StringType())
    found = read_json_records(spark, str(tmp_path / "records.json"), schema)
    assert [tuple(r) for r in found.collect()] == [(5, 1.5, "a"), (None, None, ""), (None, None, "2")]
