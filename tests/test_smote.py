"""Near rows against comparing all pairs, and the synthetic rows built between them."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from shipscope.plans.models import PRESETS, model_rows, prepare, smote_rows
from shipscope.plans.near_rows import LEVEL_GAP, near_rows
from shipscope.sources.tables import Tables


def all_pairs(numbers, levels, k):
    """The k nearest other rows of each row."""
    distance = ((numbers[:, None] - numbers) ** 2).sum(2) + LEVEL_GAP * (levels[:, None] != levels).sum(2)
    np.fill_diagonal(distance, np.inf)
    return distance, np.sort(distance, axis=1)[:, :k]


def recall(spark, numbers, levels, k=5, **options):
    """The share of found neighbours that are as near as the k-th nearest row, or nearer."""
    rows = [(i, n.tolist(), l.tolist()) for i, (n, l) in enumerate(zip(numbers, levels))]
    frame = spark.createDataFrame(rows, "id long, numbers array<double>, levels array<long>").repartition(4)
    distance, nearest = all_pairs(numbers, levels, k)
    found = {r["id"]: r["near"] for r in near_rows(frame, k, **options).collect()}
    assert set(found) == set(range(len(rows))) and all(i not in near and len(set(near)) == k for i, near in found.items())
    return np.mean([distance[i, near] <= nearest[i, -1] + 1e-9 for i, near in found.items()])


def test_few_rows_get_exact_neighbours(spark):
    random = np.random.default_rng(1)
    assert recall(spark, random.normal(size=(300, 4)), random.integers(0, 3, (300, 2))) == 1


@pytest.mark.parametrize("kind", ["spread", "clusters", "hot"])
def test_most_true_neighbours_are_found(spark, kind):
    random = np.random.default_rng(2)
    numbers, levels = random.normal(size=(6000, 8)), random.integers(0, 12, (6000, 3))
    if kind == "clusters":
        numbers = random.normal(size=(50, 8))[random.integers(0, 50, 6000)] * 3 + numbers * 0.3
    if kind == "hot":  # a third of all rows is the same
        numbers[:2000], levels[:2000] = numbers[0], levels[0]
    assert recall(spark, numbers, levels) >= 0.9


def test_late_items_find_their_true_neighbours(spark, data_root):
    preset = PRESETS["smote"]
    rows = prepare(model_rows(Tables.at(spark, os.path.join(data_root, "sf0.1"))), preset)[0].where("late = 1")
    found = rows.select(*preset.numeric, *(F.xxhash64(c).alias(c) for c in preset.categorical)).toPandas()
    numbers = found[list(preset.numeric)].to_numpy(float)
    numbers = (numbers - numbers.mean(0)) / np.where(numbers.std(0) > 0, numbers.std(0), 1)
    assert len(numbers) > 2000 and recall(spark, numbers, found[list(preset.categorical)].to_numpy()) >= 0.9


def test_synthetic_rows_fill_the_gap_and_lie_between_late_rows(spark):
    # Made-up model rows: 12 late and 40 on time, two numeric features and a text one.
    late = [(f"L{i}", 1, 1, float(i), float(i % 3), "ab"[i > 5]) for i in range(12)]
    on_time = [(f"N{i}", 1, 0, float(i) / 2, 1.0, "c") for i in range(40)]
    train = spark.createDataFrame(late + on_time, "order_id string, order_item_id int, late int, a double, b double, t string")
    synth = smote_rows(train, ["a", "b"], k=3, text_cols=("t",)).collect()
    # Copies per late row are floor(ratio + u): the total is near 40 - 12 = 28.
    assert 20 <= len(synth) <= 36
    for r in synth:
        assert r["late"] == 1 and r["t"] in "ab"
        assert 0.0 <= r["a"] <= 11.0 and 0.0 <= r["b"] <= 2.0


def test_a_single_late_row_is_repeated(spark):
    rows = [("L", 1, 1, 5.0)] + [(f"N{i}", 1, 0, 1.0) for i in range(6)]
    train = spark.createDataFrame(rows, "order_id string, order_item_id int, late int, a double")
    assert [r["a"] for r in smote_rows(train, ["a"]).collect()] == [5.0] * 5
