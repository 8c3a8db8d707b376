"""The random forest against splits tried one by one, and on rows with a known rule."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from shipscope.plans import forest
from shipscope.plans.models import Preset, fit_forest


def gini(late):
    return 2 * late.mean() * (1 - late.mean()) * len(late) if len(late) else 0.0


def test_sums_of_parts_give_the_best_split():
    random = np.random.default_rng(5)
    coding = forest.Coding(["a"], [[1.0, 2.0, 5.0]], ["t"], [["x", "y", "z"]])
    a, t = random.integers(0, 8, 900).astype(float), random.integers(0, 3, 900)
    late = (random.random(900) < np.where((a > 2) & (t != 1), 0.7, 0.2)).astype("u1")
    slot = random.integers(0, 2, 900)
    mask = np.ones((2, 6), bool)
    codes, weight = coding.encode([a, t]), np.ones(900)
    sums = sum(forest.side_weights(codes[:, p], late[p], weight[p], slot[p], mask, coding) for p in (slice(300), slice(300, 900)))
    total, best, gain, right = forest.best_splits(sums.astype("f8"), mask)
    for node in (0, 1):
        here = slot == node
        sides = [a > 1, a > 2, a > 5, t == 0, t == 1, t == 2]
        gains = [gini(late[here]) - gini(late[here & s]) - gini(late[here & ~s]) for s in sides]
        assert best[node] == np.argmax(gains) and gain[node] == pytest.approx(max(gains), rel=1e-5)
        assert total[:, node].sum() == here.sum() and right[1, node] == late[here & sides[best[node]]].sum()


@pytest.mark.parametrize("depth", [0, 3, forest.TOP_LEVELS + 3])
def test_drawn_rows_reach_the_node_that_single_steps_lead_to(depth):
    random = np.random.default_rng(depth)
    codes = random.integers(0, 20, (3, 500)).astype("u1")
    tree = np.zeros(2 ** (depth + 1) - 1, forest.NODE)
    for i in range(len(tree)):
        if i < 2**depth - 1 and random.random() < 0.9:
            first, number = random.integers(1, 20), random.random() < 0.7
            tree[i] = (random.integers(3), first, 254 - first if number else 0, 2 * i + 1, 0, 0, 0)
        else:
            tree[i] = (0, 255, 0, i, 0, 0, 0)  # no row has this code, so all stay
    rows = random.choice(500, 200, replace=False)
    expected = []
    for row in rows:
        at = 0
        for _ in range(depth):
            column, first, span, left = tree[at].item()[:4]
            at = left + (first <= codes[column, row] <= first + span)
        expected.append(at)
    assert forest.walk(tree, codes, depth, rows).tolist() == expected


def test_rows_are_drawn_as_with_replacement():
    key = np.random.default_rng(1).integers(0, 1 << 32, 100_000, "u4")
    one, other = (forest.DRAWS[forest.mixed(key, t)] for t in (0, 1))
    assert np.bincount(one)[:4] / len(key) == pytest.approx([0.368, 0.368, 0.184, 0.061], abs=0.01)
    assert one.mean() == pytest.approx(1, abs=0.02) and abs(np.corrcoef(one, other)[0, 1]) < 0.02


@pytest.mark.parametrize("at_once", [forest.NODES_AT_ONCE, 3])
def test_a_stored_forest_knows_the_rule(spark, tmp_path, monkeypatch, at_once):
    monkeypatch.setattr(forest, "NODES_AT_ONCE", at_once)
    rows = spark.range(3000, numPartitions=5).select(
        (F.xxhash64("id") % 50).cast("double").alias("a"), F.element_at(F.array(*map(F.lit, "xyz")), (F.col("id") % 3 + 1).cast("int")).alias("t")
    )
    rows = rows.withColumn("late", ((F.col("a") > 10) != (F.col("t") == "y")).cast("int"))
    model = fit_forest(rows, Preset(("a",), ("t",)), trees=15, max_depth=6)
    assert model.stages[-1].names == ["a", "t=x", "t=y", "t=z"] and model.stages[-1].featureImportances.sum() == pytest.approx(1)
    model.write().save(f"{tmp_path}/model")
    found = PipelineModel.load(f"{tmp_path}/model").transform(rows)
    assert found.where("prediction = late").count() == 3000
    assert found.exceptAll(model.transform(rows)).isEmpty()
    new = spark.createDataFrame([(30.0, "new")], "a double, t string")  # a level that no tree has seen
    assert 0 <= model.transform(new).first()["probability"] <= 1
