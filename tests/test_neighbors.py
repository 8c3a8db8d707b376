"""Exact k-nearest remoteness against a brute-force computation over every pair of rows."""

from __future__ import annotations

import math

import numpy as np
import pytest

from shipscope.operators.neighbors import _unit_vectors, neighbor_remoteness, places_around, weighted_knn_mean

R = 6371.0


def _hav(a, b):
    la1, lo1 = map(math.radians, a)
    la2, lo2 = map(math.radians, b)
    h = math.sin((la2 - la1) / 2) ** 2 + math.cos(la1) * math.cos(la2) * math.sin((lo2 - lo1) / 2) ** 2
    return 2 * R * math.asin(math.sqrt(min(1.0, h)))


def _median(values):
    v = sorted(values)
    n = len(v)
    return v[n // 2] if n % 2 else (v[n // 2 - 1] + v[n // 2]) / 2


def _tables():
    # Made-up places: zip points spread over a few hundred km, some zips with several raw points
    # (exact repeats included), one zip with no point, one customer with a NULL zip.
    geo = []
    for z in range(1, 13):
        base_lat, base_lng = -23.0 + 0.35 * (z % 5), -46.0 - 0.5 * (z // 3)
        for j in range(1 + z % 3):
            geo.append((z, base_lat + 0.01 * j, base_lng - 0.02 * j, f"city{z}", "SP"))
        if z % 4 == 0:
            geo.append(geo[-1])
    customers = []
    for i in range(40):
        zip_code = None if i == 7 else (99 if i == 11 else 1 + (i * 7) % 12)
        customers.append((f"c{i:02d}", f"u{i % 29:02d}", zip_code, "x", "SP"))
    return customers, geo


def _brute(customers, geo, k):
    pts = {}
    for z in {g[0] for g in geo}:
        rows = [g for g in geo if g[0] == z]
        pts[z] = (_median([r[1] for r in rows]), _median([r[2] for r in rows]))
    kept = [(c[0], pts[c[2]]) for c in customers if c[2] in pts]
    out = {}
    for i, (cid, p) in enumerate(kept):
        d = sorted(_hav(p, q) for j, (_, q) in enumerate(kept) if j != i)
        out[cid] = sum(d[:k]) / k
    return out


@pytest.mark.parametrize("k,start_side", [(3, None), (5, 1e-4), (20, None)])
def test_remoteness_matches_brute_force(spark, tmp_tables, k, start_side):
    customers, geo = _tables()
    path = tmp_tables(customers=customers, geolocation=geo)
    got = {r["customer_id"]: r["remoteness"] for r in neighbor_remoteness(spark, path, k=k, start_side=start_side).collect()}
    want = _brute(customers, geo, k)
    assert set(got) == set(want)
    for cid, v in want.items():
        assert math.isclose(got[cid], v, rel_tol=1e-9, abs_tol=1e-6), cid


def test_remoteness_needs_more_than_k_rows(spark, tmp_tables):
    customers, geo = _tables()
    path = tmp_tables(customers=customers[:4], geolocation=geo)
    with pytest.raises(ValueError):
        neighbor_remoteness(spark, path, k=20)


def test_a_place_meets_few_others_in_a_city_as_in_the_country(spark):
    # Made-up places: 3000 in a city of 20 km and 300 over the whole country.
    random = np.random.default_rng(3)
    spots = np.concatenate([random.normal(-23.5, 0.1, (3000, 2)), random.uniform(-30, -5, (300, 2))])
    places = spark.createDataFrame([(*map(float, s), 1) for s in spots], "latitude double, longitude double, w long")
    assert places_around(_unit_vectors(places), 5).count() < 600 * len(spots)  # all in the city would be 2700 each
    found = {(r[0], r[1]): r[2] for r in weighted_knn_mean(places, 5).collect()}
    assert len(found) == len(spots)
    for i in (0, 1500, 3000, 3200):
        distances = sorted(_hav(spots[i], s) for s in spots)
        assert found[tuple(spots[i])] == pytest.approx(sum(distances[1:6]) / 5)
