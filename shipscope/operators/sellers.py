"""Sellers: experience (sale number) against on-time delivery, monthly volume, and the cohort of
sellers whose late share exceeds a threshold.

A seller's sale number comes from ``sequence_number``, which splits each seller by day, so the
seller holding a tenth of all rows is numbered by many tasks. Cohort membership is a per-seller
aggregate joined back on ``seller_id`` (bounded by the number of sellers).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.functions.delivery import ARRIVAL, CARRIER, ESTIMATE, LIMIT, PURCHASE, delivered, late_flag, on_time
from shipscope.functions.time import days_floor, days_trunc, in_month, month_start
from shipscope.operators.facts import enrich_items, orders_with_customer
from shipscope.operators.ranking import sequence_number
from shipscope.operators.stats import rate_by, summarize
from shipscope.session import ensure_checkpoint_dir
from shipscope.sources.tables import Tables


def sales_sequence(t: Tables) -> DataFrame:
    """Distinct (seller, order) sales of all orders, item-less orders under one NULL seller,
    numbered per seller by purchase then order id as ``nth_sale``."""
    sales = (
        t.orders.select("order_id", PURCHASE, ARRIVAL, ESTIMATE)
        .join(t.items.select("order_id", "seller_id"), "order_id", "left")
        .distinct()
    )
    return sequence_number(sales, ["seller_id"], PURCHASE, ["order_id"], "nth_sale")


def otd_by_nth_sale(spark: SparkSession, path: str, more_than: int = 700) -> DataFrame:
    """Sales, on-time sales and on-time rate by a seller's sale number."""
    s = sales_sequence(Tables.at(spark, path))
    return rate_by(s, ["nth_sale"], on_time(), rows="sales", more_than=more_than).select("nth_sale", "sales", "on_time", "otd")


def seller_experience_otd_by_month(spark: SparkSession, path: str, more_than: int = 50) -> DataFrame:
    """Monthly on-time rate of sellers' first sales against their sales after the fiftieth."""
    s = sales_sequence(Tables.at(spark, path))
    cohort = F.when(F.col("nth_sale") == 1, "first").when(F.col("nth_sale") > 50, "over_50")
    s = s.withColumn("cohort", cohort).where(F.col("cohort").isNotNull())
    return rate_by(
        s, ["cohort", month_start(PURCHASE).alias("month")], on_time(), rows="sales", more_than=more_than
    ).select("cohort", "month", "sales", "on_time", "otd")


# Experience bands by sale number: (column suffix, lowest, highest; None is open-ended).
EXPERIENCE_BANDS = [
    ("1", 1, 1),
    ("2_4", 2, 4),
    ("5_8", 5, 8),
    ("9_15", 9, 15),
    ("16_25", 16, 25),
    ("26_50", 26, 50),
    ("over_50", 51, None),
]


def experience_otd_matrix(spark: SparkSession, path: str, min_cell: int = 20, more_than: int = 50) -> DataFrame:
    """Monthly on-time rate with one column per experience band; a cell with fewer than
    ``min_cell`` sales is NULL, and a month needs more than ``more_than`` sales."""
    s = sales_sequence(Tables.at(spark, path)).withColumn("__ok", on_time())
    aggs = [F.count(F.lit(1)).alias("sales")]
    for name, lo, hi in EXPERIENCE_BANDS:
        band = F.col("nth_sale") >= lo if hi is None else F.col("nth_sale").between(lo, hi)
        aggs += [F.count_if(band).alias(f"__n_{name}"), F.count_if(band & F.col("__ok")).alias(f"__k_{name}")]
    monthly = s.groupBy(month_start(PURCHASE).alias("month")).agg(*aggs).where(F.col("sales") > more_than)
    return monthly.select(
        "month",
        "sales",
        *[
            F.when(F.col(f"__n_{n}") >= min_cell, F.lit(100.0) * F.col(f"__k_{n}") / F.col(f"__n_{n}")).alias(f"otd_{n}")
            for n, _, _ in EXPERIENCE_BANDS
        ],
    )


def _delivered_month_items(t: Tables, month: str) -> DataFrame:
    orders = t.orders.where(
        delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull() & in_month(PURCHASE, month)
    )
    return orders.join(t.items, "order_id")


def otd_by_seller_volume(spark: SparkSession, path: str, month: str = "2018-03") -> DataFrame:
    """Sellers grouped by their item count in one month: sellers, total items, unweighted mean
    seller on-time rate, and the most common of the sellers' main categories."""
    t = Tables.at(spark, path)
    rows = _delivered_month_items(t, month).join(t.product_dim, "product_id", "left")
    per_seller = rows.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("sales"),
        (F.lit(100.0) * F.count_if(on_time()) / F.count(F.lit(1))).alias("otd"),
        F.mode("category", deterministic=True).alias("main_category"),
    )
    return per_seller.groupBy(F.col("sales").cast("bigint").alias("sales")).agg(
        F.count(F.lit(1)).alias("sellers"),
        F.sum("sales").cast("bigint").alias("total_sales"),
        F.avg("otd").alias("avg_otd"),
        F.mode("main_category", deterministic=True).alias("top_category"),
    )


def top_sellers(spark: SparkSession, path: str, month: str = "2018-03") -> DataFrame:
    """Items sold per seller in one month among delivered orders, highest first."""
    rows = _delivered_month_items(Tables.at(spark, path), month)
    return rows.groupBy("seller_id").agg(F.count(F.lit(1)).alias("items")).orderBy(
        F.col("items").desc(), F.col("seller_id").asc_nulls_last()
    )


def busiest_seller(t: Tables) -> F.Column:
    """The seller with the most item rows, ties to the smallest id, as a scalar subquery."""
    counts = t.items.where(F.col("seller_id").isNotNull()).groupBy("seller_id").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(F.min_by("seller_id", F.struct(-F.col("n"), F.col("seller_id")))).scalar()


def seller_history(spark: SparkSession, path: str, seller_id: str | None = None) -> DataFrame:
    """Every item of one seller with its order's status and timestamps, price, delay days and
    category, in purchase order. The seller filter is pushed into the item scan. Without
    ``seller_id`` the busiest seller is shown."""
    t = Tables.at(spark, path)
    wanted = F.lit(seller_id) if seller_id is not None else busiest_seller(t)
    items = t.items.where(F.col("seller_id") == wanted)
    rows = t.orders.join(items, "order_id").join(t.product_dim, "product_id", "left")
    return rows.select(
        "order_id",
        "order_item_id",
        "order_status",
        PURCHASE,
        "order_approved_at",
        CARRIER,
        ARRIVAL,
        ESTIMATE,
        "price",
        days_trunc(ARRIVAL, ESTIMATE).alias("delay_time"),
        "category",
    ).orderBy(PURCHASE, "order_id", "order_item_id")


def seller_otd_by_customer_state(spark: SparkSession, path: str, month: str = "2018-03") -> DataFrame:
    """Each seller's on-time rate and item rows per destination state in one month."""
    t = Tables.at(spark, path)
    orders = orders_with_customer(t).where(
        delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull() & in_month(PURCHASE, month)
    )
    rows = orders.join(t.items, "order_id")
    return rate_by(rows, ["seller_id", "customer_state"], on_time()).select(
        "seller_id", "customer_state", "rows", "on_time", "otd"
    )


# ---------------------------------------------------------------------------------------------
# Late-share cohorts over handed-over items


def _handed_items(t: Tables) -> DataFrame:
    orders = t.orders.where(F.col(PURCHASE).isNotNull() & F.col(CARRIER).isNotNull())
    return orders.join(t.items, "order_id").withColumn("late", late_flag())


def seller_late_frame(t: Tables) -> DataFrame:
    per = _handed_items(t).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("late").cast("bigint").alias("late_rows")
    )
    return per.withColumn("late_pct", F.lit(100.0) * F.col("late_rows") / F.col("rows"))


def seller_late_rates(spark: SparkSession, path: str) -> DataFrame:
    """Late percentage per seller over handed-over items, beside the 75th percentile of that
    percentage across sellers (a scalar subquery over the per-seller table)."""
    per = seller_late_frame(Tables.at(spark, path))
    p75 = per.select(F.percentile("late_pct", 0.75)).scalar()
    return per.select("seller_id", "rows", "late_rows", "late_pct", p75.cast("double").alias("p75_late_pct"))


def seller_late_rate_distribution(spark: SparkSession, path: str, bins: int = 30) -> DataFrame:
    """How late percentages spread across sellers: a histogram of ``bins`` equal widths, every bin
    present, with the figures of a box plot on each row. Whiskers reach the last values within 1.5
    times the box beyond it. No sellers, no rows."""
    ensure_checkpoint_dir(spark)
    rates = seller_late_frame(Tables.at(spark, path)).select(F.col("late_pct").alias("v")).checkpoint()
    same = F.col("min") == F.col("max")
    box = summarize(rates, "v").withColumns(
        {"low": F.when(same, F.col("min") - 0.5).otherwise(F.col("min")), "high": F.when(same, F.col("max") + 0.5).otherwise(F.col("max"))}
    )
    placed = rates.join(F.broadcast(box), F.col("v").between(F.col("min"), F.col("max")))  # one row of figures
    # The small addend keeps a value on an inner edge in the upper bin when its quotient is rounded down.
    place = F.floor((F.col("v") - F.col("low")) / (F.col("high") - F.col("low")) * bins + 1e-9)
    counts = placed.groupBy(F.least(place, F.lit(bins - 1)).cast("int").alias("bin")).agg(F.count("*").alias("sellers"))
    width = (F.col("high") - F.col("low")) / bins
    grid = box.withColumn("bin", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))))
    return grid.join(counts, "bin", "left").select(
        "bin",
        (F.col("low") + F.col("bin") * width).alias("bin_from"),
        F.when(F.col("bin") == bins - 1, F.col("high")).otherwise(F.col("low") + (F.col("bin") + 1) * width).alias("bin_to"),
        F.coalesce("sellers", F.lit(0)).alias("sellers"),
        *("min", "q1", "median", "q3", "max", "whisker_low", "whisker_high", "outliers"),
    )


def late_concentration(spark: SparkSession, path: str, threshold: float = 10) -> DataFrame:
    """Sellers above the late threshold, their late items, all late items and the share."""
    per = seller_late_frame(Tables.at(spark, path))
    above = F.col("late_pct") > threshold
    return per.agg(
        F.count_if(above).alias("sellers_above"),
        F.coalesce(F.sum(F.when(above, F.col("late_rows"))), F.lit(0)).cast("bigint").alias("late_from_above"),
        F.coalesce(F.sum("late_rows"), F.lit(0)).cast("bigint").alias("late_total"),
    ).withColumn("share_pct", F.try_divide(F.lit(100.0) * F.col("late_from_above"), F.col("late_total")))


def _with_cohort(rows: DataFrame, t: Tables, threshold: float) -> DataFrame:
    """Attach each row's seller cohort; item rows without a seller form one NULL seller, which
    has a cohort of its own late share, so the key is matched NULL-safely."""
    per = seller_late_frame(t).select(
        F.col("seller_id").alias("__cohort_seller"),
        F.when(F.col("late_pct") > threshold, "high_late").otherwise("other").alias("cohort"),
    )
    joined = rows.join(per, rows["seller_id"].eqNullSafe(per["__cohort_seller"]), "left")
    return joined.drop("__cohort_seller")


def seller_cohort_profiles(spark: SparkSession, path: str, threshold: float = 10) -> DataFrame:
    """Per cohort and metric (price, distance, freight, weight): summary of per-seller means."""
    t = Tables.at(spark, path)
    orders = orders_with_customer(t).where(F.col(PURCHASE).isNotNull() & F.col(CARRIER).isNotNull())
    rows = enrich_items(orders.join(t.items, "order_id"), t)
    per_seller = rows.groupBy("seller_id").agg(
        F.avg(F.col("price").cast("double")).alias("price"),
        F.avg("distance").alias("distance"),
        F.avg(F.col("freight_value").cast("double")).alias("freight_value"),
        F.avg(F.col("product_weight_g").cast("double")).alias("product_weight_g"),
    )
    long = _with_cohort(per_seller, t, threshold).select(
        "cohort",
        F.stack(
            F.lit(4),
            F.lit("price"), F.col("price"),
            F.lit("distance"), F.col("distance"),
            F.lit("freight_value"), F.col("freight_value"),
            F.lit("product_weight_g"), F.col("product_weight_g"),
        ).alias("metric", "value"),
    ).where(F.col("value").isNotNull())
    ensure_checkpoint_dir(spark)
    return summarize(long.checkpoint(), "value", ["cohort", "metric"]).select(
        "cohort", "metric", F.col("n").alias("sellers"), "mean", "stddev", "min", "median", "max"
    )


def seller_cohort_state_mix(spark: SparkSession, path: str, threshold: float = 10) -> DataFrame:
    """Each cohort's percentage of handed-over items by seller state, and their difference."""
    t = Tables.at(spark, path)
    rows = _handed_items(t).join(t.seller_dim.select("seller_id", "seller_state"), "seller_id", "left")
    rows = _with_cohort(rows, t, threshold)
    high = F.col("cohort") == "high_late"
    per_state = rows.groupBy("seller_state").agg(
        F.count_if(high).alias("__h"), F.count_if(~high).alias("__o")
    )
    totals = rows.agg(F.count_if(high).alias("__th"), F.count_if(~high).alias("__to"))
    th = totals.select("__th").scalar()
    to = totals.select("__to").scalar()
    mixed = per_state.select(
        "seller_state",
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("__h"), th), F.lit(0.0)).alias("high_late_pct"),
        F.coalesce(F.try_divide(F.lit(100.0) * F.col("__o"), to), F.lit(0.0)).alias("other_pct"),
    )
    return mixed.withColumn("difference", F.col("high_late_pct") - F.col("other_pct"))


def seller_cohort_slack(spark: SparkSession, path: str, threshold: float = 10) -> DataFrame:
    """Per cohort: all its items, and the distribution of floored days from hand-over to the
    shipping limit over those that have one."""
    t = Tables.at(spark, path)
    rows = _with_cohort(_handed_items(t), t, threshold)
    slack = days_floor(LIMIT, CARRIER).cast("double")
    rows = rows.withColumn("__slack", slack)
    return rows.groupBy("cohort").agg(
        F.count(F.lit(1)).alias("items"),
        F.avg("__slack").alias("mean"),
        F.stddev_samp("__slack").alias("stddev"),
        F.min("__slack").alias("min"),
        F.percentile("__slack", 0.25).alias("q1"),
        F.percentile("__slack", 0.5).alias("median"),
        F.percentile("__slack", 0.75).alias("q3"),
        F.max("__slack").alias("max"),
    )


# ---------------------------------------------------------------------------------------------
# Seller scorecard


def seller_scorecard_frame(t: Tables) -> DataFrame:
    scores = t.distinct_reviews.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.avg("review_score").alias("__score")
    )
    rows = (
        t.orders.join(t.items.select("order_id", "seller_id"), "order_id")
        .join(scores, "order_id", "left")
        .select(
            "seller_id",
            month_start(PURCHASE).alias("month"),
            F.col(ARRIVAL).isNotNull().alias("__delivered"),
            on_time().alias("__on_time"),
            days_floor(CARRIER, PURCHASE).alias("__hand_over"),
            "__score",
        )
    )
    out = rows.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("__delivered")).alias("delivered_items"),
        F.count_if(F.coalesce(F.col("__on_time"), F.lit(False))).alias("on_time_items"),
        F.percentile(F.col("__hand_over").cast("double"), 0.5).alias("median_hand_over_days"),
        F.avg(F.col("__score").cast("double")).alias("avg_review_score"),
    )
    return out.withColumn(
        "otd", F.try_divide(F.lit(100.0) * F.col("on_time_items"), F.col("delivered_items")).cast("double")
    )


def seller_scorecard(spark: SparkSession, path: str) -> DataFrame:
    """Per seller and purchase month, the figures a seller-management team tracks: items sold,
    items delivered, items delivered on time and the on-time percentage of delivered items,
    the median whole days from purchase to carrier hand-over, and the mean review score of the
    orders behind the items (each order's distinct reviews averaged first).

    Items join their order header and the order's mean score (both on ``order_id``); one
    grouped aggregate over (seller, month) follows, combined map-side, so a seller with a third
    of all items spreads over as many tasks as its items' partitions until the final merge of
    one row per month. Hand-over days are small whole numbers, so the exact median holds few
    distinct values.
    """
    return seller_scorecard_frame(Tables.at(spark, path))


def seller_scorecard_trend(spark: SparkSession, path: str) -> DataFrame:
    """Each seller's scorecard month beside the seller's previous active month: the change in
    on-time percentage and in mean review score, to flag sellers that are getting worse.

    The window runs over the aggregated scorecard (one row per seller and active month), so even
    the busiest seller is a short partition; months without a purchase date are left out.
    """
    card = seller_scorecard_frame(Tables.at(spark, path)).where(F.col("month").isNotNull())
    prev = Window.partitionBy("seller_id").orderBy("month")
    return card.select(
        "seller_id",
        "month",
        "items",
        "otd",
        "avg_review_score",
        F.lag("month").over(prev).alias("previous_month"),
        (F.col("otd") - F.lag("otd").over(prev)).alias("otd_change"),
        (F.col("avg_review_score") - F.lag("avg_review_score").over(prev)).alias("score_change"),
    )


def seller_diagnosis(spark: SparkSession, path: str) -> DataFrame:
    """Every seller's place, sales, busiest month, goods, prices and lateness, also without sales: what
    sets sellers that deliver late apart from the others.

    Items are summed per sale (a seller's part of an order), then per seller and month, then per
    seller, so a seller with a third of all items is spread over many tasks until few rows are left.
    """
    t = Tables.at(spark, path)
    handed = F.col(PURCHASE).isNotNull() & F.col(CARRIER).isNotNull()
    sold = (
        t.items.join(t.orders.select("order_id", PURCHASE, CARRIER, ARRIVAL, ESTIMATE), "order_id")
        .join(t.product_dim, "product_id", "left")
        .withColumns({"handed": handed.cast("int"), "late": F.when(handed, late_flag())})
    )
    measures = {"price": "price", "freight": "freight_value", "weight": "product_weight_g"}
    sums = [F.sum(c).alias(name) for name, c in measures.items()]
    counts = [F.count(c).alias(f"{name}_n") for name, c in measures.items()]
    added = ["items", "orders", "shared", "handed", "late", *measures, *(f"{name}_n" for name in measures)]
    sales = (
        sold.groupBy("order_id", "seller_id")
        .agg(
            F.count("*").alias("items"),
            F.sum("handed").alias("handed"),
            F.sum("late").alias("late"),
            F.first(month_start(PURCHASE)).alias("month"),
            *sums,
            *counts,
        )
        .withColumn("orders", F.lit(1))
        .withColumn("shared", (F.count("seller_id").over(Window.partitionBy("order_id")) > 1).cast("int"))
        .where(F.col("seller_id").isNotNull())
    )
    months = sales.groupBy("seller_id", "month").agg(*(F.sum(c).alias(c) for c in added))
    busiest = F.when(F.col("month").isNotNull(), F.struct((-F.col("orders")).alias("fewer"), "month"))
    figures = months.groupBy("seller_id").agg(F.min(busiest).alias("busiest"), *(F.sum(c).alias(c) for c in added))
    categories = sold.groupBy("seller_id").agg(F.count_distinct("category").alias("categories"))
    mean = lambda name: F.try_divide(F.col(name).cast("double"), F.col(f"{name}_n")).alias(f"avg_{name}")
    known = t.sellers.join(figures, "seller_id", "left").join(categories, "seller_id", "left")
    return known.select(
        "seller_id",
        "seller_state",
        "seller_city",
        F.coalesce("items", F.lit(0)).cast("bigint").alias("items"),
        F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"),
        F.col("busiest.month").alias("main_month"),
        *map(mean, measures),
        F.coalesce("categories", F.lit(0)).cast("bigint").alias("categories"),
        F.try_divide(F.lit(100.0) * F.col("late"), F.col("handed")).alias("late_pct"),
        F.try_divide(F.lit(100.0) * F.col("shared"), F.col("orders")).alias("multi_seller_pct"),
    )
