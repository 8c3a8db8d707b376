"""Results worked out by hand for the cases that are easy to get wrong. All rows are made up."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from shipscope.functions.conform import standardize_city
from shipscope.operators import customers, facts, geo, neighbors, reviews, sellers
from shipscope.operators.stats import exact_quantiles
from shipscope.plans import models, sampling
from shipscope.sources.raw import read_raw
from shipscope.sources.tables import Tables
from shipscope.streaming import feeds

DAY = dt.datetime(2018, 1, 1)


def order(i, days=5, promise=10, status="delivered", customer=None):
    after = lambda n: DAY + dt.timedelta(days=n)
    return (f"o{i}", customer or f"c{i}", status, DAY, DAY, after(1), after(days), after(promise))


def test_reviews_that_differ_in_a_comment_both_count(spark, tmp_tables):
    one = ("r", "o1", 5, None, "good", DAY, DAY)
    folder = tmp_tables(order_headers=[order(1)], order_reviews=[one, one, (*one[:4], "better", *one[5:])])
    assert [r["reviews"] for r in reviews.review_by_delivery_days(spark, folder).collect()] == [2]


def test_every_delivery_day_stays_in_the_filled_matrix(spark, tmp_tables):
    orders = [order(i, days=i, promise=i) for i in range(2, 50)]
    found = [(f"r{i}", f"o{i}", 1, None, None, DAY, DAY) for i in range(2, 50)]
    folder = tmp_tables(order_headers=orders, order_reviews=found)
    assert reviews.one_star_matrix_interpolated(spark, folder, min_n=1).count() == 48


def test_zips_without_a_point_have_no_remoteness(spark, tmp_tables):
    people = [(f"c{i}", f"p{i}", 1 + i % 3, "x", "SP") for i in range(12)]
    points = [(1, 1.0, 1.0, "x", "SP"), (2, 1.1, 1.0, "x", "SP"), (3, None, 1.0, "x", "SP")]
    folder = tmp_tables(customers=people, geolocation=points)
    rows = neighbors.neighbor_remoteness(spark, folder, k=5).collect()
    assert {r["customer_id"] for r in rows} == {f"c{i}" for i in range(12) if i % 3 < 2}


def test_changed_tables_are_seen(spark, tmp_tables):
    folder = tmp_tables(geolocation=[(1, 1.0, 1.0, "x", "SP")])
    assert Tables.at(spark, folder).zip_points.count() == 1
    more = spark.createDataFrame([(2, 1.0, 1.0, "x", "SP")], Tables.at(spark, folder).geolocation.schema)
    more.write.mode("append").parquet(f"{folder}/geolocation.parquet")
    assert Tables.at(spark, folder).zip_points.count() == 2


def test_reviews_without_an_id_count_by_score(spark, tmp_tables):
    folder = tmp_tables(order_headers=[order(1)], order_reviews=[(None, "o1", 4, None, None, DAY, DAY), ("r", None, 4, None, None, DAY, DAY)])
    assert [r["reviews"] for r in customers.time_to_next_purchase_by_score(spark, folder).collect()] == [2]


def test_items_without_a_limit_count_in_their_cohort(spark, tmp_tables):
    items = [("o1", i, "p", "s", DAY if i == 1 else None, None, None) for i in (1, 2, 3)]
    folder = tmp_tables(order_headers=[order(1)], order_items=items)
    assert [(r["items"], r["mean"]) for r in sellers.seller_cohort_slack(spark, folder).collect()] == [(3, -1.0)]


def test_csv_columns_are_found_by_name(spark, tmp_tables, tmp_path):
    folder = tmp_tables(order_reviews=[("r", "o", 5, 'a "quoted", title', " line\r\nbreak \\ ", DAY, None), ("", None, 1, None, "", DAY, DAY)])
    table = Tables.at(spark, folder).reviews
    table.select(*reversed(table.columns)).write.option("header", True).option("escape", '"').option(
        "ignoreLeadingWhiteSpace", False
    ).option("ignoreTrailingWhiteSpace", False).csv(f"{tmp_path}/csv/order_reviews.csv")
    loaded = read_raw(spark, f"{tmp_path}/csv", "order_reviews", "csv")
    assert loaded.schema == table.schema
    assert sorted(map(str, loaded.collect())) == sorted(map(str, table.collect()))


def test_city_spellings_merge(spark):
    words = ["São Paulo", "SAO  PAULO ", "são paulo", "são paulo\n"]
    rows = spark.createDataFrame([(w,) for w in words], "city string").select(standardize_city("city").alias("c"))
    assert {r["c"] for r in rows.collect()} == {"sao paulo"}


def test_quantiles_survive_an_extreme_value(spark):
    random.seed(1)
    values = [random.random() for _ in range(4000)] + [1e15]
    rows = spark.createDataFrame([(v,) for v in values], "v double")
    found = {r["p"]: r["quantile"] for r in exact_quantiles(rows, "v", [0.0, 0.5, 1.0]).collect()}
    assert found == {0.0: min(values), 0.5: sorted(values)[2000], 1.0: 1e15}


def test_late_rows_are_drawn_with_replacement(spark):
    rows = spark.createDataFrame([(f"o{i}", 1, int(i < 100)) for i in range(2100)], "order_id string, order_item_id int, late int")
    copies = [r["copies"] for r in sampling.oversample_copies(rows).where("late = 1").collect()]
    assert sum(copies) == 2000 and len(copies) == 100 and min(copies) < 14 and max(copies) > 26


def test_missing_values_become_zero_before_the_log(spark):
    rows = spark.createDataFrame([(None, 1.0), (5.0, None)], "price double, distance double")
    kept, _ = models.prepare(rows, models.Preset(("price", "distance"), log=("price",)))
    assert [tuple(r) for r in kept.collect()] == [(0.0, 1.0)]


@pytest.mark.parametrize("parts", [True, False])
def test_order_feed_survives_a_restart(spark, tmp_tables, tmp_path, parts):
    folder = tmp_tables(order_headers=[order(1), order(2, days=3)])
    table = Tables.at(spark, folder).orders
    later = spark.createDataFrame([order(2, days=7), order(3)], table.schema).coalesce(1)
    assert feeds.streaming_order_upsert(spark, folder).count() == 2
    if parts:
        later.write.mode("append").parquet(f"{folder}/order_headers.parquet")
    else:
        later.write.parquet(f"{tmp_path}/new")
        written = next(f for f in os.listdir(tmp_path / "new") if f.endswith(".parquet"))
        os.link(tmp_path / "new" / written, f"{folder}/order_headers-2.parquet")
    rows = {r["order_id"]: r for r in feeds.streaming_order_upsert(spark, folder).collect()}
    assert set(rows) == {"o1", "o2", "o3"} and rows["o2"]["order_delivered_customer_date"] == DAY + dt.timedelta(days=7)
    assert [(r["orders"], r["otd"]) for r in feeds.streaming_monthly_otd(spark, folder).collect()] == [(4, 100.0)]


def test_seller_rates_spread_over_bins(spark, tmp_tables):
    """Ten sellers with 0 to 9 late items of ten: 0 %, 10 %, ... 90 %."""
    orders = [order(0, days=5), order(1, days=15)]
    items = [(f"o{int(i < s)}", 100 * s + i, "p", f"s{s}", None, None, None) for s in range(10) for i in range(10)]
    folder = tmp_tables(order_headers=orders, order_items=items)
    rows = sorted(sellers.seller_late_rate_distribution(spark, folder).collect())
    assert [r["sellers"] for r in rows] == [sum(1 for s in range(10) if min(29, s * 30 // 9) == b) for b in range(30)]
    assert {(r["min"], r["q1"], r["median"], r["q3"], r["max"], r["whisker_low"], r["whisker_high"], r["outliers"]) for r in rows} == {
        (0.0, 22.5, 45.0, 67.5, 90.0, 0.0, 90.0, 0)
    }
    assert sellers.seller_late_rate_distribution(spark, tmp_tables_empty(folder, spark)).count() == 0


def tmp_tables_empty(folder, spark):
    for name in ("order_headers", "order_items"):
        spark.read.parquet(f"{folder}/{name}.parquet").limit(0).write.parquet(f"{folder}/none/{name}.parquet")
    return f"{folder}/none"


def test_freight_by_lane_and_product_measures(spark, tmp_tables):
    items = [("o1", 1, "p", "s", None, 30, 10), ("o1", 2, "q", None, None, 10, 10), ("o1", 3, "p", "s", None, None, 5)]
    folder = tmp_tables(
        order_headers=[order(1, days=5), order(2)],
        order_items=[(*i[:5], *(None if x is None else decimal.Decimal(x) for x in i[5:])) for i in items],
        products=[("p", "x", None, None, None, 500.0, 10.0, 0.0, None)],
        sellers=[("s", 1, "x", "SP")],
        customers=[("c1", "p1", 2, "x", "RJ")],
    )
    lanes = {r["route"]: tuple(r)[1:] for r in geo.freight_share_by_lane(spark, folder).collect()}
    assert lanes == {"SPRJ": (None, 1, 30, 10, pytest.approx(100 / 3), 5.0), "RJ": (None, 1, 10, 10, 100.0, 5.0)}
    rows = {(r["order_id"], r["order_item_id"]): tuple(r)[2:6] for r in facts.freight_facts(spark, folder).collect()}
    nothing = (None,) * 4
    assert rows == {("o1", 1): (500, 10, 0, None), ("o1", 2): nothing, ("o1", 3): (500, 10, 0, None), ("o2", None): nothing}
