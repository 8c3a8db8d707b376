"""Measures of items, months, sellers and columns against pandas and numpy, on made-up orders."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import random

import numpy as np
import pandas as pd
import pytest

from shipscope.operators import delivery, geo, quality, reviews, sellers
from shipscope.plans import models
from shipscope.sources.tables import SCHEMAS, TABLE_NAMES
from shipscope.streaming import feeds

START = dt.datetime(2018, 1, 1)


def kilometres(a, b):
    (lat1, lng1), (lat2, lng2) = (tuple(map(math.radians, p)) for p in (a, b))
    h = math.sin((lat2 - lat1) / 2) ** 2 + math.cos(lat1) * math.cos(lat2) * math.sin((lng2 - lng1) / 2) ** 2
    return 2 * 6371 * math.asin(math.sqrt(h))


@pytest.fixture(scope="module")
def market(spark, tmp_path_factory):
    """A folder of tables and the same items as a pandas table. Slow carriers and long ways make items
    late; some products have no weight and some zips no point."""
    random.seed(3)
    points = {z: (random.uniform(-30, 0), random.uniform(-60, -40)) for z in range(1, 31)}
    customers = [(f"c{i}", f"p{i}", random.randint(1, 31), "x", random.choice(["SP", "RJ", "MG"])) for i in range(600)]
    shops = [(f"s{i}", 1 + i, "x", random.choice(["SP", "RJ"])) for i in range(12)]
    goods = [(f"g{i}", f"k{i % 3}", None, None, None, None if i == 9 else 100.0 * (i + 1), None, None, None) for i in range(10)]
    orders, items, rows = [], [], []
    for i, customer in enumerate(customers):
        bought = START + dt.timedelta(hours=random.randint(0, 24 * 80))
        shop, good = random.choice(shops), random.choice(goods)
        way = kilometres(points[shop[1]], points[customer[2]]) if customer[2] in points else None
        handed = bought + dt.timedelta(hours=random.randint(1, 150))
        arrived = handed + dt.timedelta(hours=24 + int((way or 800) / 12) + random.randint(0, 200))
        promised = bought.replace(hour=0) + dt.timedelta(days=random.randint(8, 20))
        price, freight = (decimal.Decimal(random.randint(5, n)) for n in (300, 60))
        orders.append((f"o{i}", customer[0], "delivered", bought, bought, handed, arrived, promised))
        items.append((f"o{i}", 1, good[0], shop[0], handed, price, freight))
        day = dt.timedelta(days=1)
        rows.append(
            dict(order_id=f"o{i}", seller=shop[0], month=bought.date().replace(day=1), late=int(arrived > promised),
                 price=float(price), freight_value=float(freight), distance=way, product_weight_g=good[5],
                 seller_days=(handed - bought) / day, carrier_days=(arrived - handed) / day,
                 delivery_days=(arrived - bought) / day, vs_estimate_days=(arrived - promised) / day)
        )
    folder = tmp_path_factory.mktemp("market")
    given = dict(order_headers=orders, order_items=items, customers=customers, sellers=shops, products=goods,
                 geolocation=[(z, *p, "x", "SP") for z, p in points.items()])
    for name in TABLE_NAMES:
        spark.createDataFrame(given.get(name, []), SCHEMAS[name]).coalesce(2).write.parquet(f"{folder}/{name}.parquet")
    return str(folder), pd.DataFrame(rows)


def test_seller_cohorts(spark, market):
    folder, items = market
    rates = items.groupby("seller")["late"].mean() * 100
    threshold = float(rates.median())
    metrics = ["price", "distance", "freight_value", "product_weight_g"]
    means = items.groupby("seller")[metrics].mean()
    found = {(r["cohort"], r["metric"]): tuple(r)[2:] for r in sellers.seller_cohort_profiles(spark, folder, threshold).collect()}
    assert len(found) == 8
    for (cohort, metric), figures in found.items():
        v = means.loc[(rates > threshold) == (cohort == "high_late"), metric]
        assert figures == pytest.approx((len(v), v.mean(), v.std(), v.min(), v.median(), v.max()))


def test_approximate_quantiles_are_near_in_rank(spark, market):
    folder, items = market
    rows = delivery.approx_delivery_quantiles(spark, folder).collect()
    assert len(rows) == 12
    for r in rows:
        values = items[r["measure"]].sort_values(ignore_index=True)
        at = np.flatnonzero(np.isclose(values, r["value"], rtol=0, atol=1e-9)) + 1
        assert r["n"] == len(values) and min(abs(at - math.ceil(r["p"] * len(values)))) <= 0.01 * len(values)


def test_logit_coefficients_maximise_the_likelihood(spark, market):
    folder, items = market
    known = items.assign(seller_days=items["seller_days"] // 1, carrier_days=items["carrier_days"] // 1)
    known = known[known["carrier_days"] <= 51].dropna()
    for form, days in {
        "days": known[["seller_days", "carrier_days"]],
        "flags": pd.DataFrame({"seller_over_4": known["seller_days"] > 4, "carrier_over_11": known["carrier_days"] > 11}),
    }.items():
        rest = known[["freight_value", "distance", "product_weight_g", "price"]]
        inputs = np.column_stack([np.ones(len(known)), days.astype(float), rest])
        scale, weights = inputs.max(0), np.zeros(7)
        for _ in range(40):  # Newton's method on inputs of like size
            chance = 1 / (1 + np.exp(-(inputs / scale) @ weights))
            bend = (inputs / scale).T @ ((inputs / scale) * (chance * (1 - chance))[:, None])
            weights += np.linalg.solve(bend, (inputs / scale).T @ (known["late"] - chance))
        errors = np.sqrt(np.diag(np.linalg.inv(bend))) / scale
        found = {r["term"]: r for r in models.late_logit(spark, folder).where(f"form = '{form}'").collect()}
        terms = ["intercept", *days.columns, *rest.columns]
        assert [found[t]["coefficient"] for t in terms] == pytest.approx(weights / scale, rel=1e-4, abs=1e-7)
        assert [found[t]["std_error"] for t in terms] == pytest.approx(errors, rel=1e-3)
        assert all(r["p_value"] == pytest.approx(math.erfc(abs(r["z"]) / math.sqrt(2))) for r in found.values())


def test_models_learn_from_long_ways(spark, market):
    folder, items = market
    fit = models.delay_regression(spark, folder).first()
    assert 60 < fit["rows"] < 140 and fit["rmse"] == pytest.approx(math.sqrt(fit["mse"])) and fit["r2"] > 0.2
    fitted = models.fit_late_classifier(spark, folder, trees=20)
    scored = fitted.scored.toPandas().merge(items, on="order_id", suffixes=("", "_true"))
    assert (scored["late"] == scored["late_true"]).all() and scored["probability_late"].between(0, 1).all()
    late, on_time = (scored.loc[scored["late"] == c, "probability_late"].to_numpy() for c in (1, 0))
    assert np.mean(late[:, None] > on_time) > 0.6
    assert len(fitted.vector_names) == fitted.model.stages[-1].numFeatures and "distance" in fitted.vector_names


def test_review_scores_and_delays_in_bins(spark, tmp_tables):
    after = lambda days: START + dt.timedelta(days=days)
    delays = {1: [0, 3, 100], 5: [-10, -10, 0], 3: [7]}
    orders, found = [], []
    for score, days in delays.items():
        for late in days:
            key = f"o{len(orders)}"
            orders.append((key, f"c{key}", "delivered", START, START, START, after(200 + late), after(200)))
            found.append((f"r{key}", key, score, None, None, START, START))
    folder = tmp_tables(order_headers=orders, order_reviews=found)
    rows = {(r["series"], r["bin"]): r for r in reviews.review_distributions(spark, folder).collect()}
    assert len(rows) == 10 + 50 + 50
    filled = {k: r["count"] for k, r in rows.items() if r["count"]}
    # Scores from 1 to 5 in steps of 0.4, long delays in steps of 2 days, early arrivals in steps of 0.2.
    assert filled == {
        ("score", 0): 3, ("score", 5): 1, ("score", 9): 3,
        ("delay_low", 0): 1, ("delay_low", 1): 1, ("delay_low", 49): 1,
        ("delay_high", 0): 2, ("delay_high", 49): 1,
    }
    assert (rows["delay_low", 1]["lower"], rows["delay_low", 49]["upper"]) == (2.0, 100.0)


def test_column_figures_and_city_forms(spark, tmp_tables):
    folder = tmp_tables(
        customers=[("a", "p", 1, "São Paulo", "SP"), ("b", "p", None, "SAO  PAULO ", "SP"), ("c", None, 1, None, "sp")],
        sellers=[("s", 1, "São Paulo", "SP")],
        geolocation=[(1, 1.0, 1.0, "Pau d'Alho", "SP")],
    )
    rows = {tuple(r)[:2]: tuple(r)[2:] for r in quality.column_profile(spark, folder).collect()}
    of = lambda column: rows["customers", column]
    assert of("customer_id") == ("string", 3, 3, 3, False) and of("customer_unique_id") == ("string", 3, 2, 1, True)
    assert of("customer_zip_code_prefix") == ("int", 3, 2, 1, True) and of("customer_state") == ("string", 3, 3, 2, False)
    assert rows["order_reviews", "review_score"] == ("int", 0, 0, 0, False)
    cities = {tuple(r) for r in quality.standardized_cities(spark, folder).collect()}
    assert cities == {("São Paulo", "sao paulo", 2), ("SAO  PAULO ", "sao paulo", 1), ("Pau d'Alho", "pau d'alho", 1)}


def test_review_feed_ignores_rows_sent_again(spark, tmp_tables):
    row = lambda score, comment: ("r", "o1", score, None, comment, START, START)
    folder = tmp_tables(order_reviews=[row(5, "good"), row(5, "good"), row(2, None), ("r", None, 1, None, None, START, START)])
    scores = lambda: [tuple(r) for r in feeds.streaming_review_scores(spark, folder).collect()]
    assert scores() == [("o1", 2, 3.5)]
    table = spark.read.parquet(f"{folder}/order_reviews.parquet")
    again = spark.createDataFrame([row(5, "good"), row(5, "better"), row(None, "?")], table.schema)
    again.write.mode("append").parquet(f"{folder}/order_reviews.parquet")
    assert scores() == scores() == [("o1", 4, 4.0)]


def test_matrix_with_a_column_per_state_equals_the_long_form(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    for least in (1, 20):
        long = {(r["transit_month"], r["customer_state"]): r["late_rate"] for r in geo.state_transit_matrix(spark, folder, least).collect()}
        wide = geo.state_transit_columns(spark, folder, least)
        assert len(wide.columns) == 28
        cells = {(r["transit_month"], state): r[state] for r in wide.collect() for state in wide.columns[1:]}
        assert {cell: rate for cell, rate in cells.items() if rate is not None} == long
