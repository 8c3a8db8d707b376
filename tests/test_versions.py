"""Loads replace earlier ones as a whole, and kept extracts serve later queries until a table changes."""

from __future__ import annotations

import datetime as dt

import pytest

from shipscope.operators import customers, facts, loading
from shipscope.sources import versions
from shipscope.sources.tables import SCHEMAS, Tables

DAY = dt.datetime(2018, 1, 1)


def order(n, days=3):
    return (f"o{n}", f"c{n}", "delivered", DAY, DAY, DAY, DAY + dt.timedelta(days=days), DAY + dt.timedelta(days=9))


def customer(n):
    return (f"c{n}", f"p{n % 2}", 1, "x", "SP")


def test_a_load_replaces_the_one_before(spark, tmp_tables, tmp_path, monkeypatch):
    folder, target = tmp_tables(order_headers=[order(1)]), f"{tmp_path}/warehouse"
    with pytest.raises(ValueError, match="no load"):
        loading.loaded_table(spark, "typed/orders", target)
    loading.load_typed_tables(spark, folder, target)
    before = loading.loaded_table(spark, "typed/orders", target)
    assert before.count() == 1
    more = spark.createDataFrame([order(2), order(3)], SCHEMAS["order_headers"])
    more.write.mode("append").parquet(f"{folder}/order_headers.parquet")

    def stop(name, *_):
        if name == "sellers":
            raise RuntimeError("stopped half-way")
        return conform(name, *_)

    conform = loading.conform_table
    monkeypatch.setattr(loading, "conform_table", stop)
    with pytest.raises(RuntimeError):
        loading.load_typed_tables(spark, folder, target)
    assert loading.loaded_table(spark, "typed/orders", target).count() == 1
    monkeypatch.setattr(loading, "conform_table", conform)
    for _ in range(2):
        report = {r["table_name"]: r["rows_written"] for r in loading.load_typed_tables(spark, folder, target).collect()}
        assert report["orders"] == loading.loaded_table(spark, "typed/orders", target).count() == 3
    assert loading.loaded_table(spark, "staging/order_headers", target).count() == 3
    assert before.count() == 1  # who still reads the first load keeps it
    assert versions.versions(spark, target).count() == 3


def test_order_facts_are_read_again_until_a_table_changes(spark, tmp_tables, monkeypatch):
    folder = tmp_tables(order_headers=[order(1), order(2)], customers=[customer(1), customer(2), customer(3)])
    fresh = sorted(customers.score_by_order_count(spark, folder).collect())
    assert facts.order_facts(spark, folder).count() == 2

    def joined(t):
        raise AssertionError("the kept extract should have been read")

    with monkeypatch.context() as patch:
        patch.setattr(facts, "order_measures_frame", joined)
        assert sorted(customers.score_by_order_count(spark, folder).collect()) == fresh
    spark.createDataFrame([order(3)], SCHEMAS["order_headers"]).write.mode("append").parquet(f"{folder}/order_headers.parquet")
    found = customers.score_by_order_count(spark, folder).collect()
    assert sorted((r["total_orders"], r["orders"]) for r in found) == [(1, 1), (2, 2)]
    t = Tables.at(spark, folder)
    assert facts.order_facts(spark, folder).count() == facts.known_order_facts(t).count() == 3


def test_an_extract_whose_files_are_gone_is_passed_over(spark, tmp_tables):
    t = Tables.at(spark, tmp_tables(order_headers=[order(1)]))
    shelf = f"{spark.conf.get('spark.checkpoint.dir')}/extracts/order-facts"
    versions.publish(spark, shelf, f"{shelf}/never-written", repr(t.version(*facts.ORDER_FACT_TABLES)[1:]))
    assert facts.known_order_facts(t).count() == 1
