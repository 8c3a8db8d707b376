"""Splits and class rebalancing for the lateness models, all deterministic and independent of
partitioning.

Every row or order gets a uniform pseudo-random number from a seeded 64-bit hash of its key, so
a rerun, a repartition or a lost executor never changes an assignment. Where an exact count is
needed (an 80/20 split, a sample as large as the late class), the threshold is the exact m-th
smallest hash value, found with a bucketed count: a 65,536-row histogram, then an exact pass
inside the one bucket that holds the m-th value. Nothing but those bounded tables reaches the
driver.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.functions.delivery import ARRIVAL, ESTIMATE, PURCHASE, delivered, late_flag
from shipscope.sources.tables import Tables

_BUCKETS = 1 << 16
_SCALE = float(1 << 53)


def uniform_hash(seed: int, *cols: str | Column) -> Column:
    """A number in [0, 1) from a seeded hash of the key columns."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.pmod(h, F.lit(1 << 53)).cast("double") / _SCALE


def mth_smallest(df: DataFrame, col: str, m: int) -> float | None:
    """The exact m-th smallest non-NULL value (1-based) of a [0, 1) column; None when m < 1 or
    m exceeds the non-NULL count."""
    if m < 1:
        return None
    df = df.where(F.col(col).isNotNull())
    counts = (
        df.groupBy(F.floor(F.col(col) * _BUCKETS).cast("int").alias("b"))
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy("b")
        .collect()
    )
    seen = 0
    for row in counts:
        if seen + row["n"] >= m:
            inside = m - seen
            return (
                df.where(F.floor(F.col(col) * _BUCKETS).cast("int") == row["b"])
                .select(col)
                .orderBy(col)
                .limit(inside)
                .agg(F.max(col))
                .first()[0]
            )
        seen += row["n"]
    return None


def delivered_orders(t: Tables) -> DataFrame:
    known = F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull() & F.col(ESTIMATE).isNotNull()
    return t.orders.where(delivered() & known)


def labelled_items(t: Tables) -> DataFrame:
    """Ids and late flag of the model input's rows, from orders and items alone."""
    rows = delivered_orders(t).join(t.items.select("order_id", "order_item_id"), "order_id", "left")
    return rows.select("order_id", "order_item_id", late_flag().alias("late"))


def order_labels(t: Tables) -> DataFrame:
    """Orders of the model input with ``order_late`` = 1 if they are late; all their items then are."""
    return delivered_orders(t).groupBy("order_id").agg(F.max(late_flag()).cast("int").alias("order_late"))


def assign_split(orders: DataFrame, test: float = 0.2, stratified: bool = False, seed: int = 42) -> DataFrame:
    """Mark each order 'test' or 'train': the round(test × n) orders with the smallest hash go
    to test, within each ``order_late`` class when ``stratified``."""
    u = orders.withColumn("__u", uniform_hash(seed, "order_id"))
    classes = [None] if not stratified else [0, 1]
    cond = None
    for cls in classes:
        part = u if cls is None else u.where(F.col("order_late") == cls)
        n = part.count()
        cut = mth_smallest(part, "__u", int(round(test * n)))
        if cut is None:
            continue
        term = F.col("__u") <= F.lit(cut)
        if cls is not None:
            term = term & (F.col("order_late") == cls)
        cond = term if cond is None else cond | term
    split = F.when(cond, "test").otherwise("train") if cond is not None else F.lit("train")
    return u.select("order_id", "order_late", split.alias("split"))


def order_split(spark: SparkSession, path: str, test: float = 0.2, stratified: bool = False, seed: int = 42) -> DataFrame:
    """Every order of the model input assigned to 'train' or 'test' (about 80/20), all items of
    an order together; optionally stratified by whether the order was late."""
    return assign_split(order_labels(Tables.at(spark, path)), test, stratified, seed)


def class_weights(rows: DataFrame, label: str = "late") -> DataFrame:
    """Per class present: rows and the weight n / (2 × rows) that balances two classes."""
    per = rows.groupBy(label).agg(F.count(F.lit(1)).alias("rows"))
    weight = F.sum("rows").over(Window.partitionBy(F.lit(0))) / (2 * F.col("rows"))
    return per.select(label, "rows", weight.cast("double").alias("weight"))


def balanced_class_weights(spark: SparkSession, path: str) -> DataFrame:
    """Row weights that balance late and on-time rows of the model input."""
    return class_weights(labelled_items(Tables.at(spark, path)))


def undersample(rows: DataFrame, label: str = "late", seed: int = 42) -> DataFrame:
    """All positive rows plus exactly as many negative rows, drawn without replacement by hash; all
    negative rows if there are fewer."""
    keyed = rows.withColumn("__u", uniform_hash(seed, "order_id", "order_item_id"))
    positives = keyed.where(F.col(label) == 1)
    negatives = keyed.where(F.col(label) == 0)
    wanted = positives.count()
    if wanted < negatives.count():
        cut = mth_smallest(negatives, "__u", wanted)
        negatives = negatives.where(F.col("__u") <= F.lit(cut)) if cut is not None else negatives.limit(0)
    return positives.unionByName(negatives).drop("__u")


def undersample_on_time(spark: SparkSession, path: str, seed: int = 42) -> DataFrame:
    """Balanced sample of item rows: every late row once and as many on-time rows."""
    rows = labelled_items(Tables.at(spark, path)).where(F.col("order_item_id").isNotNull())
    return undersample(rows.select("order_id", "order_item_id", "late"), seed=seed)


def oversample_copies(rows: DataFrame, label: str = "late", seed: int = 42) -> DataFrame:
    """Add ``copies``: 1 for negatives; for positives, how often they come up in as many draws with
    replacement as there are negatives.

    Draws are hashed positions among the positives, counted per position. Positives are numbered by
    hash in cells of about the square root of their count, so no task sorts them all.
    """
    keyed = rows.withColumn("__u", uniform_hash(seed, "order_id", "order_item_id"))
    positives, negatives = keyed.where(F.col(label) == 1), keyed.where(F.col(label) == 0)
    n_pos, n_neg = positives.count(), negatives.count()
    cells = max(1, math.isqrt(n_pos))
    positives = positives.withColumn("__cell", F.floor(F.col("__u") * cells))
    ahead = Window.partitionBy(F.lit(0)).orderBy("__cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = positives.groupBy("__cell").agg(F.count("*").alias("__n")).select(
        "__cell", F.coalesce(F.sum("__n").over(ahead), F.lit(0)).alias("__ahead")
    )
    inside = Window.partitionBy("__cell").orderBy("__u", "order_id", "order_item_id")
    numbered = positives.withColumn("__row", F.row_number().over(inside)).join(offsets, "__cell")
    numbered = numbered.withColumn("__place", F.col("__ahead") + F.col("__row") - 1)
    draws = rows.sparkSession.range(n_neg).select(F.floor(uniform_hash(seed + 1, "id") * n_pos).alias("__place"))
    drawn = numbered.join(draws.groupBy("__place").agg(F.count("*").alias("copies")), "__place", "left")
    late = drawn.select(*rows.columns, F.coalesce("copies", F.lit(0)).alias("copies"))
    return late.unionByName(negatives.select(*rows.columns, F.lit(1).cast("bigint").alias("copies")))


def training_rows(t: Tables, stratified: bool = True, test: float = 0.2) -> DataFrame:
    rows = labelled_items(t).where(F.col("order_item_id").isNotNull())
    split = assign_split(order_labels(t), test, stratified)
    return rows.join(split.where(F.col("split") == "train").select("order_id"), "order_id", "left_semi")


def oversample_late(spark: SparkSession, path: str, seed: int = 42) -> DataFrame:
    """Training items (stratified split) with the number of times each enters the balanced set."""
    rows = training_rows(Tables.at(spark, path), stratified=True).select("order_id", "order_item_id", "late")
    return oversample_copies(rows, seed=seed)


def expand_copies(df: DataFrame, copies: str = "copies") -> DataFrame:
    """One row per copy (a generator, no join)."""
    return df.where(F.col(copies) > 0).withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col(copies)))).drop("__copy")


def sample_rows(df: DataFrame, key: list[str], fraction: float = 0.1, seed: int = 42) -> DataFrame:
    """A seeded sample of about ``fraction`` of the rows, chosen by a hash of the key columns
    (the same rows on every rerun and partitioning)."""
    return df.where(uniform_hash(seed, *key) < F.lit(float(fraction)))
