"""Interpolated report cells, probability histograms and risk-cohort delay histograms against
plain Python versions of the same definitions, on small hand-made rows."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from shipscope.operators.stats import (
    equal_width_histogram,
    gaussian_kde,
    interpolate_by_position,
    quantile_bucket,
    quantile_edges,
    share_and_cdf,
)

SCORED_SCHEMA = "order_id string, order_item_id int, late int, probability_late double, predicted int, delay_time int, estimate_length int"


def test_interpolation_matches_pandas_linear_fill(spark):
    # Gaps at the start, in the middle (two wide), at the end, and a column with no values.
    rows = [
        (1, None, 1.0, None),
        (2, 10.0, None, None),
        (5, None, None, None),
        (6, None, 4.0, None),
        (9, 40.0, None, None),
        (12, None, None, None),
    ]
    df = spark.createDataFrame(rows, "k int, a double, b double, c double")
    got = {r["k"]: r for r in interpolate_by_position(df, "k", ["a", "b", "c"]).collect()}
    expected = pd.DataFrame(rows, columns=["k", "a", "b", "c"]).sort_values("k")
    for col in ["a", "b", "c"]:
        expected[col] = expected[col].astype("float64").interpolate(method="linear")
    for _, e in expected.iterrows():
        for col in ["a", "b", "c"]:
            g = got[int(e["k"])][col]
            if math.isnan(e[col]):
                assert g is None
            else:
                assert math.isclose(g, e[col])


def _scored(spark, rows):
    return spark.createDataFrame(rows, SCORED_SCHEMA)


def test_interpolation_within_groups_over_many_partitions(spark):
    rows = [(g, i, None if (i * 7 + len(g)) % 5 or 100 < i < 400 else float(i * i % 97)) for g in ("a", "bb") for i in range(600)]
    rows += [(None, i, 1.0 * i if i in (3, 9) else None) for i in range(12)] + [("empty", i, None) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, k int, v double").repartition(7)
    got = {(r["g"], r["k"]): r["v"] for r in interpolate_by_position(df, "k", ["v"], by=["g"]).collect()}
    expected = pd.DataFrame(rows, columns=["g", "k", "v"]).astype({"v": "float64"})
    expected["v"] = expected.groupby("g", dropna=False)["v"].transform(lambda v: v.interpolate(method="linear"))
    assert len(got) == len(rows)
    for g, k, v in expected.itertuples(index=False):
        found = got[None if pd.isna(g) else g, k]
        assert found is None if math.isnan(v) else math.isclose(found, v)


@pytest.mark.parametrize("span", [14, 28, 34, 55])
def test_histogram_bins_begin_at_whole_days(spark, span):
    df = spark.createDataFrame([(float(d),) for d in range(span + 1)], "v double")
    found = equal_width_histogram(df, "v", 50).orderBy("bin").collect()
    expected = [0] * 50
    for day in range(span + 1):
        expected[min(day * 50 // span, 49)] += 1
    assert [r["count"] for r in found] == expected
    for r in found:
        inside = [d for d in range(span + 1) if r["lower"] <= d < r["upper"] or r["bin"] == 49 and d == span]
        assert len(inside) == r["count"]


def test_shares_of_nothing_are_null(spark):
    df = spark.createDataFrame([("a", 1, 0), ("a", 2, 0), ("b", 1, 3)], "g string, day int, n int")
    found = {tuple(r) for r in share_and_cdf(df, ["g"], "day", "n", "share", "cdf").collect()}
    assert found == {("a", 1, 0, None, None), ("a", 2, 0, None, None), ("b", 1, 3, 1.0, 1.0)}


def test_density_equals_the_full_sum(spark):
    random = np.random.default_rng(1)
    values = {"wide": np.concatenate([random.normal(0, 1, 4000), [60.0, 61.0]]).round(2), "few": np.array([1.0, 2.0, 4.0]), "one": np.array([5.0]), "flat": np.array([3.0, 3.0])}
    df = spark.createDataFrame([(g, float(v)) for g, vs in values.items() for v in vs], "g string, v double")
    found = gaussian_kde(df, "v", ["g"]).toPandas()
    assert set(found["g"]) == {"wide", "few"} and len(found) == 400
    for g, rows in found.groupby("g"):
        vs, rows = values[g], rows.sort_values("grid_index")
        h, x = vs.std(ddof=1) * len(vs) ** -0.2, np.linspace(vs.min(), vs.max(), 200)
        full = np.exp(-(((x[:, None] - vs) / h) ** 2) / 2).sum(1) / (len(vs) * h * math.sqrt(2 * math.pi))
        assert np.allclose(rows["x"], x) and np.allclose(rows["density"], full, rtol=1e-12, atol=1e-13 * full.max())


def test_quantile_buckets(spark):
    values = [0.0, 0.0, 0.0, 0.0, 1.0, 2.0, 3.0, 4.0, 5.0, 10.0]
    df = spark.createDataFrame([("x", v) for v in values] + [("x", None)], "g string, v double")
    edges = quantile_edges(df, "v", 4, ["g"])
    found = df.join(edges, "g").select("v", quantile_bucket("v").alias("b")).collect()
    expected = pd.qcut(pd.Series(values), 4, labels=False, duplicates="drop")
    assert sorted((r["v"], r["b"]) for r in found if r["v"] is not None) == sorted(zip(values, expected))
    assert [r["b"] for r in found if r["v"] is None] == [None]
