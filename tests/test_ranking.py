"""Sequence numbers, forward as-of lookups and prefix sums per key against brute force: many
rows in one hour slot, rows either side of hour and midnight boundaries, equal times, NULL keys
and NULL times."""

from __future__ import annotations

import datetime as dt
import random

from shipscope.operators.ranking import next_event_time, prefix_totals, sequence_number

BASE = dt.datetime(2018, 3, 4, 22, 0, 0)


def _times(rnd, n):
    # Minutes around two boundaries (23:00 and midnight), with repeats.
    return [BASE + dt.timedelta(minutes=rnd.choice([0, 5, 59, 60, 61, 119, 120, 121, 600, 1500])) for _ in range(n)]


def _rows(rnd, n):
    keys = ["hot"] * (n // 2) + [rnd.choice(["a", "b", None]) for _ in range(n - n // 2)]
    times = _times(rnd, n)
    out = []
    for i, (k, t) in enumerate(zip(keys, times)):
        out.append((f"id{i:03d}", k, None if i % 17 == 5 else t, float(i % 7)))
    return out


def test_sequence_number_matches_sorting_per_key(spark):
    rows = _rows(random.Random(1), 120)
    df = spark.createDataFrame(rows, "id string, k string, t timestamp_ntz, v double")
    got = {r["id"]: r["n"] for r in sequence_number(df, ["k"], "t", ["id"], "n").collect()}
    for key in {r[1] for r in rows}:
        members = [r for r in rows if r[1] == key]
        ordered = sorted(members, key=lambda r: (r[2] is None, r[2] or BASE, r[0]))
        for i, r in enumerate(ordered, start=1):
            assert got[r[0]] == i


def test_next_event_time_is_first_strictly_later_event(spark):
    rnd = random.Random(2)
    points = _rows(rnd, 80)
    events = [(f"e{i}", rnd.choice(["hot", "a", "b", None]), t, 0.0) for i, t in enumerate(_times(rnd, 60))]
    schema = "id string, k string, t timestamp_ntz, v double"
    p = spark.createDataFrame(points, schema)
    e = spark.createDataFrame(events, schema).withColumnRenamed("t", "et")
    got = {r["id"]: r["nxt"] for r in next_event_time(p, e, "k", "t", "et", "nxt").collect()}
    for pid, k, t, _ in points:
        later = [et for _, ek, et, _ in events if k is not None and t is not None and ek == k and et > t]
        assert got[pid] == (min(later) if later else None), pid


def test_prefix_totals_sum_earlier_events(spark):
    rnd = random.Random(3)
    points = _rows(rnd, 80)
    events = [(f"e{i}", rnd.choice(["hot", "a", None]), t, float(rnd.randint(1, 9))) for i, t in enumerate(_times(rnd, 70))]
    schema = "id string, k string, t timestamp_ntz, v double"
    p = spark.createDataFrame(points, schema)
    e = spark.createDataFrame(events, schema).withColumnRenamed("t", "et")
    for inclusive in (False, True):
        got = {r["id"]: r["s"] for r in prefix_totals(p, e, "k", "t", "et", {"v": "s"}, inclusive).collect()}
        for pid, k, t, _ in points:
            if k is None or t is None:
                assert got[pid] is None
                continue
            expected = sum(v for _, ek, et, v in events if ek == k and (et <= t if inclusive else et < t))
            assert got[pid] == expected, (pid, inclusive)
