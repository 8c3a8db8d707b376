"""Reviews against delivery: how scores move with delivery days, days late and product
popularity, and what well-reviewed products earn.

Reviews are de-duplicated (exact repeats once) before any join; a product's revenue credits each
order's payment once per product, never once per item row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.functions.delivery import ARRIVAL, ESTIMATE, PURCHASE, delivered, on_time
from shipscope.functions.time import calendar_age, days_trunc
from shipscope.operators.facts import known_order_facts, paid_per_order
from shipscope.operators.stats import equal_width_histogram, interpolate_by_position, left_closed_label, right_closed_bucket
from shipscope.session import ensure_checkpoint_dir
from shipscope.sources.tables import Tables


def _delivered_reviews(t: Tables, need_arrival: bool = False) -> DataFrame:
    o = t.orders.where(delivered())
    if need_arrival:
        o = o.where(F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull())
    return o.join(t.distinct_reviews.select("order_id", "review_score"), "order_id")


def review_by_delivery_days_frame(t: Tables, on_time_only: bool = False) -> DataFrame:
    rows = _delivered_reviews(t)
    if on_time_only:
        rows = rows.where(on_time())
    return rows.groupBy(days_trunc(ARRIVAL, PURCHASE).alias("delivery_time")).agg(
        F.avg("review_score").alias("avg_score"), F.count(F.lit(1)).alias("reviews")
    )


def review_by_delivery_days(spark: SparkSession, path: str, on_time_only: bool = False) -> DataFrame:
    """Mean review score and reviews per whole day of delivery time, delivered orders
    (optionally only those on time)."""
    return review_by_delivery_days_frame(Tables.at(spark, path), on_time_only)


def review_by_delay_days(spark: SparkSession, path: str) -> DataFrame:
    """Mean review score and reviews per signed whole day of arrival against the estimate."""
    rows = _delivered_reviews(Tables.at(spark, path))
    return rows.groupBy(days_trunc(ARRIVAL, ESTIMATE).alias("delay_time")).agg(
        F.avg("review_score").alias("avg_score"), F.count(F.lit(1)).alias("reviews")
    )


def review_by_delivery_bucket(spark: SparkSession, path: str) -> DataFrame:
    """Unweighted mean of per-day mean scores in right-closed five-day buckets up to 50 days,
    for all delivered and for on-time delivered orders."""
    t = Tables.at(spark, path)
    edges = list(range(0, 55, 5))
    frames = []
    for flag in (False, True):
        days = review_by_delivery_days_frame(t, flag)
        frames.append(
            days.withColumn("bucket_upper", right_closed_bucket("delivery_time", edges).cast("int"))
            .where(F.col("bucket_upper").isNotNull())
            .groupBy(F.lit(flag).alias("on_time_only"), "bucket_upper")
            .agg(F.avg("avg_score").alias("avg_score"), F.count(F.lit(1)).alias("days"))
        )
    return frames[0].unionByName(frames[1])


def _days(calendar: bool):
    """Whole days between two timestamps: elapsed, or the days of a calendar age beyond its months."""
    return (lambda end, start: calendar_age(end, start)["days"]) if calendar else days_trunc


def one_star_by_delivery_days(spark: SparkSession, path: str, calendar: bool = False) -> DataFrame:
    """Share of one-star reviews per whole day of delivery time, delivered orders. With ``calendar``, days
    start again from 0 after each full month, as in reports that show an age's day field alone."""
    rows = _delivered_reviews(Tables.at(spark, path), need_arrival=True)
    return (
        rows.groupBy(_days(calendar)(ARRIVAL, PURCHASE).alias("delivery_time"))
        .agg(F.count(F.lit(1)).alias("reviews"), F.count_if(F.col("review_score") == 1).alias("one_star"))
        .withColumn("one_star_pct", F.lit(100.0) * F.col("one_star") / F.col("reviews"))
    )


def one_star_matrix(spark: SparkSession, path: str, lateness: range = range(7), min_n: int = 10) -> DataFrame:
    """One-star percentage with a row per delivery day count and a column per day late in
    ``lateness``; cells with fewer than ``min_n`` reviews are NULL. One aggregate with a pair of
    conditional counts per column."""
    rows = _delivered_reviews(Tables.at(spark, path), need_arrival=True).withColumn(
        "__delay", days_trunc(ARRIVAL, ESTIMATE)
    )
    aggs = []
    for d in lateness:
        at_d = F.col("__delay") == d
        aggs.append(F.count_if(at_d).alias(f"__n{d}"))
        aggs.append(F.count_if(at_d & (F.col("review_score") == 1)).alias(f"__o{d}"))
    grouped = rows.groupBy(days_trunc(ARRIVAL, PURCHASE).alias("delivery_time")).agg(*aggs)
    return grouped.select(
        "delivery_time",
        *[
            F.when(F.col(f"__n{d}") >= min_n, F.lit(100.0) * F.col(f"__o{d}") / F.col(f"__n{d}")).alias(f"late_{d}")
            for d in lateness
        ],
    )


def one_star_matrix_interpolated(
    spark: SparkSession, path: str, lateness: range = range(7), min_n: int = 10
) -> DataFrame:
    """``one_star_matrix`` with every sparse cell filled: linear interpolation between present
    cells of the same column by row position, leading gaps left empty and trailing gaps carrying
    the last present value. There is one row per delivery day, so the table is small."""
    matrix = one_star_matrix(spark, path, lateness, min_n)
    return interpolate_by_position(matrix, "delivery_time", [f"late_{d}" for d in lateness])


def reviews_at_days_late(spark: SparkSession, path: str, days_late: int = 5, calendar: bool = False) -> DataFrame:
    """Per whole day of delivery time: reviews of delivered orders, and how many of them arrived
    exactly ``days_late`` whole days after the estimate (zero counts kept). ``calendar`` counts days as in
    ``one_star_by_delivery_days``."""
    rows = _delivered_reviews(Tables.at(spark, path), need_arrival=True)
    at_d = _days(calendar)(ARRIVAL, ESTIMATE) == F.lit(days_late)
    return rows.groupBy(_days(calendar)(ARRIVAL, PURCHASE).alias("delivery_time")).agg(
        F.count(F.lit(1)).alias("reviews"), F.count_if(at_d).alias("reviews_at_days_late")
    )


def low_score_by_delay(spark: SparkSession, path: str, between: tuple[int, int] | None = None) -> DataFrame:
    """Per whole day of delay: orders (reviewed or not), orders whose mean score is below 2, and
    their percentage. ``between`` zooms to an inclusive range of days."""
    f = known_order_facts(Tables.at(spark, path), numbered=False).where(F.col("delay_time").isNotNull())
    if between is not None:
        f = f.where(F.col("delay_time").between(*between))
    return (
        f.groupBy("delay_time")
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(F.col("average_review_score") < 2).alias("low_score"))
        .withColumn("low_score_pct", F.lit(100.0) * F.col("low_score") / F.col("orders"))
    )


def _product_scores(t: Tables) -> DataFrame:
    rows = t.items.select("order_id", "product_id").join(
        t.distinct_reviews.select("order_id", "review_score"), "order_id", "left"
    )
    return rows.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("review_score").alias("product_score"),
        F.count("review_score").alias("review_rows"),
    )


def review_by_product_frequency_frame(t: Tables) -> DataFrame:
    return _product_scores(t).groupBy(F.col("rows").cast("bigint").alias("rows")).agg(
        F.count(F.lit(1)).alias("products"), F.avg("product_score").alias("avg_score")
    )


def review_by_product_frequency(spark: SparkSession, path: str) -> DataFrame:
    """Per product sales-row count: number of products and unweighted mean of their mean scores."""
    return review_by_product_frequency_frame(Tables.at(spark, path))


FREQUENCY_EDGES = [0, 1, 5, 10, 50, 100, 500]


def review_by_frequency_bucket(spark: SparkSession, path: str) -> DataFrame:
    """Mean of the per-count mean scores in right-closed ranges of product sales-row counts."""
    per_count = review_by_product_frequency_frame(Tables.at(spark, path))
    return (
        per_count.withColumn("bucket_upper", right_closed_bucket("rows", FREQUENCY_EDGES).cast("int"))
        .where(F.col("bucket_upper").isNotNull())
        .groupBy("bucket_upper")
        .agg(F.sum("products").cast("bigint").alias("products"), F.avg("avg_score").alias("avg_score"))
    )


def revenue_by_review_bucket(spark: SparkSession, path: str, more_than: int = 10) -> DataFrame:
    """Products with more than ``more_than`` scored review rows, by unit bucket of mean score:
    sales rows, products and mean revenue, where revenue credits each distinct order's whole
    payment once per product."""
    t = Tables.at(spark, path)
    scores = _product_scores(t).where(F.col("review_rows") > more_than)
    sales = t.items.groupBy("product_id").agg(F.count(F.lit(1)).alias("sales"))
    product_orders = t.items.select("product_id", "order_id").distinct()
    revenue = (
        product_orders.join(paid_per_order(t), "order_id", "left")
        .groupBy("product_id")
        .agg(F.sum(F.coalesce(F.col("paid"), F.lit(0))).alias("revenue"))
    )
    bucket = left_closed_label("product_score", [1, 2, 3, 4, 5], ["1-2", "2-3", "3-4", "4-5"])
    rows = scores.join(sales, "product_id").join(revenue, "product_id").withColumn("score_bucket", bucket)
    return (
        rows.where(F.col("score_bucket").isNotNull())
        .groupBy("score_bucket")
        .agg(
            F.sum("sales").cast("bigint").alias("sales"),
            F.count(F.lit(1)).alias("products"),
            F.try_divide(F.sum("revenue").cast("double"), F.count("revenue")).alias("avg_revenue"),
        )
    )


def review_distributions(spark: SparkSession, path: str) -> DataFrame:
    """Equal-width histograms: order scores (10 bins), and delay days of orders scoring below 2
    and above 4 (50 bins each); empty bins included."""
    f = known_order_facts(Tables.at(spark, path), numbered=False).select("average_review_score", "delay_time")
    score = F.col("average_review_score")
    series = F.array(
        F.struct(F.lit("score").alias("series"), score.alias("value")),
        F.struct(
            F.when(score < 2, "delay_low").when(score > 4, "delay_high").alias("series"),
            F.col("delay_time").cast("double").alias("value"),
        ),
    )
    stacked = f.select(F.inline(series)).where("series is not null")
    # The order joins run once; each histogram then reads two narrow columns.
    ensure_checkpoint_dir(spark)
    stacked = stacked.checkpoint()
    scores = equal_width_histogram(stacked.where("series = 'score'"), "value", 10, "series")
    return scores.unionByName(equal_width_histogram(stacked.where("series <> 'score'"), "value", 50, "series"))
