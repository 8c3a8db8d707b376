"""Reports on scored items and promise sweeps against their plain definitions, on made-up scores."""

from __future__ import annotations

import random

import numpy as np
import pytest

from shipscope.operators.stats import gaussian_kde
from shipscope.plans import promises

SCORED = "late int, probability_late double, predicted int, delay_time int, estimate_length int"


@pytest.fixture(scope="module")
def items():
    """Scores on a coarse grid, so that many tie, with both cut-offs of 0.5 and 0.9 among them."""
    random.seed(7)
    rows = []
    for _ in range(400):
        p = random.choice([0.0, 0.001, 0.004, 0.009, 0.2, 0.4, 0.5, 0.7, 0.9, 0.95, 1.0])
        late = int(random.random() < 0.1 + 0.7 * p)
        delay = random.randint(0, 30) if late else random.randint(-20, 0)
        rows.append((late, p, int(p > 0.5), None if random.random() < 0.05 else delay, random.randint(0, 40)))
    return rows


@pytest.fixture(scope="module")
def scored(spark, items):
    return spark.createDataFrame(items, SCORED).repartition(5).cache()


def test_longer_promises(scored, items):
    risky = [r for r in items if r[1] > 0.9]
    late = sum(r[0] for r in risky)
    days = sorted(promises.extension_sweep_frame(scored).collect())
    still = [sum(r[3] is not None and r[3] - d > 0 for r in risky) for d in range(51)]
    assert [tuple(r) for r in days] == [
        (d, len(risky), late, still[d], pytest.approx(100 * (late - still[d]) / late)) for d in range(51)
    ]
    lengths = [r[4] for r in risky]
    by_share = sorted(promises.extension_by_percent_frame(scored).collect())
    assert [r["pct"] for r in by_share] == list(range(0, 200, 5))
    for row in by_share:
        shift = lambda length: length * row["pct"] / 100
        left = sum(r[3] is not None and r[3] - shift(r[4]) > 0 for r in risky)
        assert tuple(row)[1:4] == (late, left, pytest.approx(100 * (late - left) / late))
        assert row["mean_shift"] == pytest.approx(np.mean([shift(n) for n in lengths]))
        assert row["median_shift"] == pytest.approx(np.median([shift(n) for n in lengths]))


def test_shorter_promises(scored, items):
    safe = [r for r in items if r[1] < 0.01]
    late = sum(r[0] for r in safe)
    after = [sum(r[3] is not None and r[3] + d > 0 for r in safe) for d in range(20)]
    assert [tuple(r) for r in sorted(promises.shortening_sweep_frame(scored).collect())] == [
        (d, len(safe), late, after[d], pytest.approx(100 * (after[d] - late) / len(safe))) for d in range(20)
    ]


def test_sweeps_without_such_items_keep_their_rows(scored):
    middle = scored.where("probability_late between 0.1 and 0.8")
    assert {tuple(r)[1:] for r in promises.extension_sweep_frame(middle).collect()} == {(0, 0, 0, None)}
    assert {tuple(r)[1:4] for r in promises.extension_by_percent_frame(middle).collect()} == {(0, 0, None)}
    assert {tuple(r)[1:] for r in promises.shortening_sweep_frame(middle).collect()} == {(0, 0, 0, None)}


def test_density_of_the_late_probability(scored, items):
    curve = sorted((r["x"], r["density"]) for r in gaussian_kde(scored, "probability_late", ["predicted"], 5).where("predicted = 1").collect())
    ours = np.array([r[1] for r in items if r[2]])
    width = ours.std(ddof=1) * len(ours) ** -0.2
    grid = np.linspace(ours.min(), ours.max(), 5)
    expected = [np.exp(-(((x - ours) / width) ** 2) / 2).sum() / (len(ours) * width * np.sqrt(2 * np.pi)) for x in grid]
    assert [x for x, _ in curve] == pytest.approx(grid) and [d for _, d in curve] == pytest.approx(expected)
