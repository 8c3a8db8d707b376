"""Calendar ages, and the reports that count in them, equal DuckDB's ``age``."""

from __future__ import annotations

import math
import os
import random
from datetime import datetime, timedelta

import duckdb
import pytest

from shipscope.functions.time import age_seconds, calendar_age
from shipscope.operators.delivery import delivery_medians, delivery_time_histogram, stage_bottlenecks
from shipscope.operators.reviews import one_star_by_delivery_days, reviews_at_days_late
from tests.duck import duck_over

AGE_DAYS = "(extract(year from {0}) * 12 + extract(month from {0})) * 30 + extract(day from {0}) + (extract(hour from {0}) * 3600 + extract(minute from {0}) * 60 + extract(microsecond from {0}) / 1e6) / 86400"


def age_days(end: str, start: str) -> str:
    return "(" + AGE_DAYS.format(f"age({end}, {start})") + ")"


DELIVERY, PROMISE = age_days("order_delivered_customer_date", "order_purchase_timestamp"), age_days("order_delivered_customer_date", "order_estimated_delivery_date")


def same(found, expected):
    key = lambda r: str(r[0])
    found, expected = sorted(map(tuple, found), key=key), sorted(expected, key=key)
    assert len(found) == len(expected)
    for a, b in zip(found, expected):
        assert len(a) == len(b)
        for x, y in zip(a, b):
            assert x == y or math.isclose(float(x), float(y), rel_tol=1e-9, abs_tol=1e-9)


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def test_ages_of_random_and_awkward_times(spark):
    random.seed(4)
    moment = lambda: datetime(2015, 12, 20) + timedelta(microseconds=random.randrange(1800 * 86400 * 10**6))
    pairs = [(moment(), moment()) for _ in range(3000)] + [(moment(), None), (None, moment()), (None, None)]
    days = [datetime(2016, 1, 31), datetime(2016, 2, 29), datetime(2017, 2, 28, 23), datetime(2017, 3, 1), datetime(2016, 3, 31, 1), datetime(2017, 1, 1)]
    pairs += [(a, b) for a in days for b in days]
    frame = spark.createDataFrame([(i, *p) for i, p in enumerate(pairs)], "i int, a timestamp_ntz, b timestamp_ntz")
    found = frame.select("i", calendar_age("a", "b").alias("age"), age_seconds("a", "b").alias("s")).orderBy("i").collect()
    for row, (a, b) in zip(found, pairs):
        months, rest, clock, total = duckdb.execute(
            f"select extract(year from g) * 12 + extract(month from g), extract(day from g), extract(hour from g) * 3600 + extract(minute from g) * 60 + extract(microsecond from g) / 1e6, {AGE_DAYS.format('g')} from (select age(?::timestamp, ?::timestamp) g)",
            [a, b],
        ).fetchone()
        if months is None:
            assert row["age"] is None and row["s"] is None
        else:
            assert (row["age"]["months"], row["age"]["days"]) == (months, rest)
            assert math.isclose(row["age"]["seconds"], clock, abs_tol=1e-6) and math.isclose(row["s"], total * 86400, abs_tol=1e-3)


def test_medians(spark, sample):
    expected = duck_over(sample).execute(
        f"select median({DELIVERY}), median({PROMISE}), median({PROMISE}) filter (order_delivered_customer_date > order_estimated_delivery_date) from order_headers where order_status = 'delivered'"
    ).fetchall()
    same(delivery_medians(spark, sample, calendar=True).collect(), expected)


def test_histogram_and_stages(spark, sample):
    duck = duck_over(sample)
    bucket = f"case when {DELIVERY} < 3 then '1-3 days' when {DELIVERY} < 7 then '3-7 days' when {DELIVERY} < 14 then '7-14 days' when {DELIVERY} < 30 then '14-30 days' else '30+ days' end"
    expected = duck.execute(f"select {bucket}, count(*) from order_headers where order_status = 'delivered' group by 1").fetchall()
    same(delivery_time_histogram(spark, sample, calendar=True).select("bucket", "orders").collect(), expected)
    bucket = bucket.replace("< 3 then '1-3 days'", "< 1 then '0-1 days' when " + DELIVERY + " < 3 then '1-3 days'")
    expected = duck.execute(
        f"select {bucket}, count(*), avg({DELIVERY}) * 24 from order_headers where order_status = 'delivered' and order_delivered_customer_date > order_estimated_delivery_date and order_delivered_carrier_date is not null and order_approved_at is not null group by 1"
    ).fetchall()
    same(stage_bottlenecks(spark, sample, calendar=True).select("bucket", "orders", "total_hours").collect(), expected)


def test_reviews_by_day_field(spark, sample):
    duck = duck_over(sample)
    rows = "from order_headers o join (select distinct * from order_reviews) r using (order_id) where order_status = 'delivered' and order_delivered_customer_date is not null and order_purchase_timestamp is not null group by 1"
    day = "extract(day from age(order_delivered_customer_date, order_purchase_timestamp))"
    expected = duck.execute(f"select {day}, count(*), count(*) filter (review_score = 1) {rows}").fetchall()
    same(one_star_by_delivery_days(spark, sample, calendar=True).select("delivery_time", "reviews", "one_star").collect(), expected)
    late = "extract(day from age(order_delivered_customer_date, order_estimated_delivery_date)) = 5"
    expected = duck.execute(f"select {day}, count(*), count(*) filter ({late}) {rows}").fetchall()
    same(reviews_at_days_late(spark, sample, calendar=True).collect(), expected)
