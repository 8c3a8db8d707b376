"""Splits and rebalancing: exact sizes, determinism under repartitioning, and brute-force
class weights."""

from __future__ import annotations

import math
import os

import pytest
from pyspark.sql import functions as F

from shipscope.operators.facts import risk_features_frame
from shipscope.plans import sampling
from shipscope.plans.models import PRESETS, split_rows
from shipscope.sources.tables import Tables


@pytest.fixture(scope="module")
def sample(data_root):
    return os.path.join(data_root, "sf0.01")


def test_mth_smallest_matches_sorting(spark):
    # Made-up values with repeats, both ends of [0, 1) and a NULL.
    values = [0.0, 0.5, 0.5, 0.25, 0.999999, 1e-12, 0.75, None, 0.5, 0.1]
    df = spark.createDataFrame([(v,) for v in values], "u double")
    ordered = sorted(v for v in values if v is not None)
    for m in range(1, len(ordered) + 1):
        assert sampling.mth_smallest(df, "u", m) == ordered[m - 1]
    assert sampling.mth_smallest(df, "u", 0) is None
    assert sampling.mth_smallest(df, "u", len(ordered) + 1) is None


@pytest.mark.parametrize("stratified", [False, True])
def test_order_split_share_and_stability(spark, sample, stratified):
    rows = sampling.order_split(spark, sample, stratified=stratified).collect()
    ids = [r["order_id"] for r in rows]
    assert len(ids) == len(set(ids))
    groups = [None] if not stratified else [0, 1]
    for g in groups:
        part = [r for r in rows if g is None or r["order_late"] == g]
        share = sum(r["split"] == "test" for r in part) / len(part)
        assert abs(share - 0.2) <= 0.01
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        again = {r["order_id"]: r["split"] for r in sampling.order_split(spark, sample, stratified=stratified).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert again == {r["order_id"]: r["split"] for r in rows}


def test_order_labels_cover_model_input(spark, sample):
    t = Tables.at(spark, sample)
    feats = risk_features_frame(t)
    labels = sampling.order_labels(t)
    assert labels.count() == feats.select("order_id").distinct().count()
    brute = feats.groupBy("order_id").agg(F.max("late").alias("m"))
    mismatched = labels.join(brute, "order_id").where(F.col("order_late") != F.col("m")).count()
    assert mismatched == 0


def test_order_labels_read_no_items(spark, sample):
    assert not [f for f in sampling.order_labels(Tables.at(spark, sample)).inputFiles() if "order_items" in f]


def test_risk_features_read_the_items_once(spark, sample):
    plan = risk_features_frame(Tables.at(spark, sample))._jdf.queryExecution().executedPlan().toString()
    assert sum("FileScan" in line and "order_id#" in line and "seller_id#" in line for line in plan.splitlines()) == 1


def test_rows_to_fit_hold_only_what_is_used(spark, sample):
    rows = split_rows(Tables.at(spark, sample), PRESETS["route_only"], stratified=False)
    used = {"estimate_length", "route", "seller_state", "customer_state"}
    assert set(rows.columns) == {"order_id", "order_item_id", "late", "delay_time", "split"} | used
    assert {r["split"] for r in rows.select("split").distinct().collect()} == {"train", "test"}


def test_balanced_class_weights_brute_force(spark, sample):
    late = [r[0] for r in risk_features_frame(Tables.at(spark, sample)).select("late").collect()]
    n = len(late)
    counts = {v: late.count(v) for v in set(late)}
    got = {r["late"]: (r["rows"], r["weight"]) for r in sampling.balanced_class_weights(spark, sample).collect()}
    assert set(got) == set(counts)
    for v, c in counts.items():
        assert got[v][0] == c
        assert math.isclose(got[v][1], n / (len(counts) * c), rel_tol=1e-12)


def test_undersample_keeps_every_late_row_once(spark, sample):
    rows = sampling.undersample_on_time(spark, sample).collect()
    keys = [(r["order_id"], r["order_item_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    late = sum(r["late"] == 1 for r in rows)
    on_time = sum(r["late"] == 0 for r in rows)
    t = Tables.at(spark, sample)
    all_late = risk_features_frame(t).where(F.col("order_item_id").isNotNull() & (F.col("late") == 1)).count()
    assert late == all_late
    assert abs(on_time - late) <= 0.01 * late
    again = sorted(keys)
    assert sorted((r["order_id"], r["order_item_id"]) for r in sampling.undersample_on_time(spark, sample).collect()) == again


def test_oversample_copies_sum_to_on_time_count(spark, sample):
    rows = sampling.oversample_late(spark, sample).collect()
    keys = [(r["order_id"], r["order_item_id"]) for r in rows]
    assert len(keys) == len(set(keys))
    assert all(r["copies"] == 1 for r in rows if r["late"] == 0)
    assert all(r["copies"] >= 0 for r in rows if r["late"] == 1)
    on_time = sum(r["late"] == 0 for r in rows)
    late_copies = sum(r["copies"] for r in rows if r["late"] == 1)
    assert abs(late_copies - on_time) <= 0.01 * on_time
    t = Tables.at(spark, sample)
    train = {r[0] for r in sampling.assign_split(sampling.order_labels(t), stratified=True).where("split = 'train'").select("order_id").collect()}
    assert {k[0] for k in keys} <= train


def test_expand_copies_is_exact(spark):
    df = spark.createDataFrame([("a", 0), ("b", 1), ("c", 3), ("d", None)], "id string, copies bigint")
    got = sorted(r["id"] for r in sampling.expand_copies(df).collect())
    assert got == ["b", "c", "c", "c"]


def test_balancing_with_few_or_no_rows_of_a_class(spark):
    # Made-up labels: more late than on-time rows, then late ones alone.
    rows = [(f"o{i}", 1, int(i < 20)) for i in range(30)]
    frame = lambda rows: spark.createDataFrame(rows, "order_id string, order_item_id int, late int")
    assert sorted(tuple(r) for r in sampling.undersample(frame(rows)).collect()) == sorted(rows)
    assert [tuple(r) for r in sampling.class_weights(frame(rows[:20])).collect()] == [(1, 20, 0.5)]
    assert sampling.undersample(frame(rows[20:])).count() == 0
