"""Small made-up cases for outliers, model figures, missed limits and CSV loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.errors import PySparkException
from shipscope.operators.loading import column_figures
from shipscope.plans.models import Preset, fit_forest, prepare
from shipscope.sources.raw import read_raw
from shipscope.sources.tables import SCHEMAS
from shipscope.streaming import feeds

DAY = dt.datetime(2018, 1, 1)
ITEM = "delivery_days double, distance double, product_weight_g int"


def test_an_empty_route_is_a_level_of_its_own(spark):
    rows = spark.createDataFrame([(i % 2, ("", "SPRJ")[i % 2], float(i)) for i in range(20)], "late int, route string, price double")
    preset = Preset(("price",), ("route",), weighted=False)
    model = fit_forest(prepare(rows, preset)[0], preset, trees=3)
    assert model.transform(prepare(rows, preset)[0]).where("prediction = late").count() == 20


def header(i, handed):
    return (f"o{i}", "c", "shipped", DAY, None, handed, None, None)


@pytest.mark.parametrize("first", ["order_headers", "order_items"])
def test_alerts_come_once_whichever_feed_is_first(spark, tmp_tables, first):
    hours = lambda n: DAY + dt.timedelta(hours=n)
    rows = {
        "order_headers": [header(1, hours(36)), header(2, hours(24)), header(3, None)],
        "order_items": [("o1", 1, "p", "s", DAY, None, None), ("o1", 2, "p", None, hours(36), None, None)]
        + [(o, 1, "p", "s", hours(24), None, None) for o in ("o2", "o3", "o4")],
    }
    folder = tmp_tables(**{first: rows[first]})
    assert feeds.streaming_missed_shipping_limits(spark, folder).count() == 0
    for name in rows.keys() - {first}:
        spark.createDataFrame(rows[name], SCHEMAS[name]).write.mode("append").parquet(f"{folder}/{name}.parquet")
    for _ in range(2):
        found = feeds.streaming_missed_shipping_limits(spark, folder).collect()
        assert [tuple(r) for r in found] == [("o1", 1, "s", DAY, hours(36), 36.0)]


def test_csv_texts_survive(spark, tmp_path):
    texts = [None, "", " ", 'say "hi"', "a,b", "back\\slash", '\\"', "one\rtwo", "one\r\ntwo\n", " ção 😀 ", "\t", "-", '"']
    rows = [(str(i), "o", i, t, t, None, None) for i, t in enumerate(texts)]
    table = spark.createDataFrame(rows, SCHEMAS["order_reviews"])
    quoted = lambda t: "" if t is None else '"' + str(t).replace('"', '""') + '"'
    lines = [",".join(table.columns)] + [",".join(map(quoted, r)) for r in rows]
    with open(tmp_path / "order_reviews.csv", "w", newline="") as out:
        out.write("\n".join(lines) + "\n")
    loaded = read_raw(spark, str(tmp_path), "order_reviews", "csv")
    assert sorted(map(tuple, loaded.collect()), key=lambda r: r[2]) == rows
    figures = {r["column_name"]: tuple(r)[2:] for r in column_figures(loaded, "order_reviews").collect()}
    assert figures["review_comment_title"] == (13, 12, 12, sum(len(t) for t in texts if t))
    assert figures["review_score"] == (13, 13, 13, None) and figures["review_creation_date"] == (13, 0, 0, None)
    empty = {tuple(r)[2:] for r in column_figures(loaded.limit(0), "order_reviews").collect()}
    assert empty == {(0, 0, 0, 0), (0, 0, 0, None)}


@pytest.mark.parametrize("price", ["ten", "1.005", ""])
def test_a_value_that_does_not_fit_fails_the_load(spark, tmp_path, price):
    os.makedirs(tmp_path, exist_ok=True)
    (tmp_path / "order_items.csv").write_text(
        f'price,order_id,order_item_id,product_id,seller_id,shipping_limit_date,freight_value\n"{price}",o,1,p,s,,2.50\n'
    )
    with pytest.raises(PySparkException):
        read_raw(spark, str(tmp_path), "order_items", "csv").collect()
