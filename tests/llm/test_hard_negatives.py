"""Hard negatives equal those of comparing every anchor with every row."""

from __future__ import annotations

import math
import os
from collections import defaultdict

import numpy as np
import pytest

from shipscope.llm import hard_negatives
from shipscope.llm.hard_negatives import embedding_negatives, mine

SCHEMA = "id long, label int, vector array<long>, anchor boolean, rank string"


def compare_all(rows, positives=5, negatives=3):
    """(anchor, positive, rank, negative, positive score, negative score) from all pairs of an anchor and a row."""
    out = set()
    ids, labels = np.array([r[0] for r in rows]), np.array([r[1] for r in rows])
    matrix = np.array([r[2] for r in rows], dtype=object)
    for i, (anchor, label, vector, asked) in enumerate(rows):
        if not asked:
            continue
        scores = matrix @ np.array(vector, dtype=object)
        order = [j for j in sorted(range(len(rows)), key=lambda j: (-scores[j], ids[j])) if ids[j] != anchor]
        for p in [j for j in order if labels[j] == label][:positives]:
            fits = [j for j in order if labels[j] != label and 50 * scores[p] <= 100 * scores[j] <= 95 * scores[p]]
            for rank, n in enumerate(fits[:negatives], 1):
                out.add((anchor, int(ids[p]), rank, int(ids[n]), scores[p], scores[n]))
    return out


@pytest.mark.parametrize("scale", [40, 1 << 23])
def test_negatives_equal_comparing_all(spark, monkeypatch, scale):
    for name, value in (("BLOCK", 64), ("GROUP", 16), ("PAGE", 8)):
        monkeypatch.setattr(hard_negatives, name, value)
    random = np.random.default_rng(2)
    centers = random.normal(0, 2, (6, 10))
    rows = []
    for i in range(1500):
        group = int(random.integers(6))
        vector = np.round((centers[group] + random.normal(0, 0.5, 10)) * scale).astype(int).tolist()
        rows.append((i, int(random.integers(6)) if i % 5 == 0 else group, vector, i % 25 == 0))
    rows += [(2000 + i, i % 3, rows[25][2], i == 7) for i in range(300)] + [(3000, 0, [0] * 10, True), (3001, 9, rows[0][2], True)]
    odd = [(None, 1, [1] * 10, True), (4000, None, [1] * 10, True), (4001, 1, None, True), (4002, 1, [1] * 9 + [None], True), (4003, 1, [1], True), (4004, 1, [], True)]
    frame = spark.createDataFrame([(*r, "x") for r in rows + odd], SCHEMA).repartition(4)
    found = [tuple(r) for r in mine(frame).collect()]
    assert len(found) == len(set(found)) and set(found) == compare_all(rows)


def test_no_rows_or_no_anchors(spark):
    frame = spark.createDataFrame([(i, i % 2, [i, 1], False, "x") for i in range(9)], SCHEMA)
    assert mine(frame).count() == 0
    assert mine(frame.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_embeddings(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"no {folder} tables")
    rows, seen = [], defaultdict(int)
    for vec_id, vector, label in spark.read.parquet(f"{path}/embeddings.parquet").select("vec_id", "embedding", "label").collect():
        if vec_id is None or label is None or not vector or not all(x is not None and math.isfinite(x) for x in vector):
            continue
        seen[vec_id] += 1
        label = (label + 1) % 10 if vec_id % 7 == 0 else label
        rows.append((vec_id, label, [math.floor(256 * x) for x in vector], vec_id % 50 == 0))
    assert max(seen.values()) == 1
    found = [tuple(r) for r in embedding_negatives(spark, path).collect()]
    assert len(found) == len(set(found)) and set(found) == compare_all(rows)
