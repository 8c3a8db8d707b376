"""Distributed exact quantiles against Spark's own ``percentile`` on the same rows: continuous
values, repeated values, a hot group, a NULL group key, single-row and constant groups."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from shipscope.operators.stats import exact_quantiles

PROBS = [0.0, 0.05, 0.25, 0.5, 0.75, 0.9, 1.0]


def _check(spark, rows, buckets):
    df = spark.createDataFrame(rows, "g string, v double")
    got = {(r["g"], r["p"]): r["quantile"] for r in exact_quantiles(df, "v", PROBS, ["g"], buckets=buckets).collect()}
    ref = df.where(F.col("v").isNotNull()).groupBy("g").agg(F.percentile("v", PROBS).alias("q")).collect()
    assert len(got) == len(ref) * len(PROBS)
    for r in ref:
        for p, q in zip(PROBS, r["q"]):
            assert math.isclose(got[(r["g"], p)], q, rel_tol=1e-12, abs_tol=1e-12), (r["g"], p)


def test_matches_percentile_per_group(spark):
    rnd = random.Random(11)
    rows = [("hot", rnd.lognormvariate(0, 2)) for _ in range(3000)]
    rows += [("hot", 5.0)] * 400 + [("hot", None)] * 10
    rows += [("flat", 2.5)] * 17
    rows += [("one", -3.0)]
    rows += [(None, float(rnd.randint(-5, 5))) for _ in range(50)]
    rows += [("ints", float(i % 7)) for i in range(101)]
    for buckets in (4, 1 << 16):
        _check(spark, rows, buckets)


def test_global_quantiles_without_group(spark):
    rnd = random.Random(5)
    vals = [rnd.uniform(-100, 100) for _ in range(999)]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    got = {r["p"]: r["quantile"] for r in exact_quantiles(df, "v", [0.5, 0.1], buckets=8).collect()}
    s = sorted(vals)
    for p in (0.5, 0.1):
        pos = p * (len(s) - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        expected = s[lo] + (pos - lo) * (s[hi] - s[lo])
        assert math.isclose(got[p], expected, rel_tol=1e-12)
