"""How delivery is doing: monthly on-time rates, duration histograms, medians, and the
breakdowns by distance, weight, category, seller count, shipping buffer and stage.

All rates share ``rate_by``; all buckets of elapsed time share the bucket sets in
``shipscope.functions.delivery``. Order-grain queries read ``order_headers`` alone; item-grain
ones join items to their order on ``order_id`` and only then attach size-checked dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.functions.delivery import (
    APPROVED,
    ARRIVAL,
    CARRIER,
    DELIVERY_FIVE,
    DELIVERY_HIST,
    DELIVERY_SIX,
    ESTIMATE,
    LATENESS,
    LIMIT,
    PERFORMANCE,
    PURCHASE,
    bucket_by_days,
    bucket_ordinal,
    delivered,
    money_mean,
    on_time,
)
from shipscope.functions.time import (
    DAY_SECONDS,
    age_seconds,
    days_fraction,
    days_trunc,
    elapsed_seconds,
    hours_fraction,
    in_month,
    month_label,
    month_start,
)
from shipscope.operators.facts import enrich_items, orders_with_customer
from shipscope.operators.stats import exact_quantiles, rate_by, right_closed_bucket
from shipscope.session import ensure_checkpoint_dir
from shipscope.sources.tables import Tables


# ---------------------------------------------------------------------------------------------
# Monthly on-time delivery


def monthly_otd_frame(orders: DataFrame, more_than: int = 50) -> DataFrame:
    """On-time rate per purchase month over delivered orders with arrival and estimate."""
    rows = orders.where(delivered() & F.col(ARRIVAL).isNotNull() & F.col(ESTIMATE).isNotNull())
    out = rate_by(rows, [month_start(PURCHASE).alias("month")], on_time(), rows="orders", more_than=more_than)
    return out.select("month", "orders", "on_time", "otd")


def monthly_otd(spark: SparkSession, path: str, more_than: int = 50) -> DataFrame:
    """On-time delivery rate per purchase month, order grain: delivered orders with arrival and
    estimate, months with more than ``more_than`` orders."""
    return monthly_otd_frame(Tables.at(spark, path).orders, more_than)


def monthly_otd_with_sellers(spark: SparkSession, path: str, more_than: int = 50) -> DataFrame:
    """Per purchase month (``YYYY-MM``): item rows, distinct active sellers and item-grain OTD."""
    t = Tables.at(spark, path)
    orders = t.orders.where(delivered() & F.col(ARRIVAL).isNotNull() & F.col(ESTIMATE).isNotNull())
    rows = orders.join(t.items.select("order_id", "seller_id"), "order_id")
    out = rows.groupBy(month_label(PURCHASE).alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("seller_id").alias("sellers"),
        F.count_if(on_time()).alias("on_time"),
    )
    return out.where(F.col("rows") > more_than).select(
        "month", "rows", "sellers", "on_time", (F.lit(100.0) * F.col("on_time") / F.col("rows")).alias("otd")
    )


def monthly_orders(spark: SparkSession, path: str) -> DataFrame:
    """Delivered orders per purchase month."""
    o = Tables.at(spark, path).orders.where(delivered() & F.col(PURCHASE).isNotNull())
    return o.groupBy(month_start(PURCHASE).alias("month")).agg(F.count(F.lit(1)).alias("orders"))


def category_seasonality(spark: SparkSession, path: str, category: str = "sports_leisure") -> DataFrame:
    """Items sold per purchase month in one product category (English name, else original),
    any order status."""
    t = Tables.at(spark, path)
    prods = t.product_dim.where(F.col("category") == category).select("product_id")
    items = t.items.join(prods, "product_id", "left_semi").select("order_id")
    rows = items.join(t.orders.select("order_id", PURCHASE), "order_id")
    return rows.groupBy(month_start(PURCHASE).alias("month")).agg(F.count(F.lit(1)).alias("items"))


def monthly_estimate_length_frame(orders: DataFrame) -> DataFrame:
    rows = orders.where(delivered() & F.col(ESTIMATE).isNotNull() & F.col(PURCHASE).isNotNull())
    return rows.groupBy(month_start(PURCHASE).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days_trunc(ESTIMATE, PURCHASE)).alias("avg_estimate_length"),
    )


def monthly_estimate_length(spark: SparkSession, path: str) -> DataFrame:
    """Mean promised delivery days (whole days, truncated) per purchase month, delivered orders."""
    return monthly_estimate_length_frame(Tables.at(spark, path).orders)


def monthly_time_to_carrier(spark: SparkSession, path: str) -> DataFrame:
    """Mean whole days from purchase to carrier hand-over per purchase month, any status."""
    o = Tables.at(spark, path).orders.where(F.col(PURCHASE).isNotNull() & F.col(CARRIER).isNotNull())
    return o.groupBy(month_start(PURCHASE).alias("month")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(days_trunc(CARRIER, PURCHASE)).alias("avg_days_to_carrier"),
    )


# ---------------------------------------------------------------------------------------------
# Durations of delivered orders


def _measure(calendar: bool):
    """Seconds between two timestamps: elapsed, or as a calendar age with months of 30 days."""
    return age_seconds if calendar else elapsed_seconds


def delivery_medians(spark: SparkSession, path: str, calendar: bool = False) -> DataFrame:
    """Exact medians, in fractional days, of delivery time, of arrival against estimate, and of
    lateness among late orders; delivered orders only. With ``calendar``, time is counted in months of
    30 days, days and hours, as reports that subtract dates field by field show it."""
    o = Tables.at(spark, path).orders.where(delivered())
    days = lambda end, start: _measure(calendar)(end, start).cast("double") / DAY_SECONDS
    d = days(ARRIVAL, PURCHASE)
    v = days(ARRIVAL, ESTIMATE)
    series = [
        ("median_delivery_days", d),
        ("median_vs_estimate_days", v),
        ("median_lateness_days", F.when(F.col(ARRIVAL) > F.col(ESTIMATE), v)),
    ]
    args = [F.lit(len(series))]
    for name, col in series:
        args += [F.lit(name), col.cast("double")]
    long = o.select(F.stack(*args).alias("series", "value"))
    # The whole table is one group per series: the distributed exact median keeps it off one task.
    medians = exact_quantiles(long, "value", [0.5], ["series"])
    return medians.agg(
        *[F.max(F.when(F.col("series") == name, F.col("quantile"))).cast("double").alias(name) for name, _ in series]
    )


def approx_delivery_quantiles(
    spark: SparkSession, path: str, probs: tuple[float, ...] = (0.05, 0.25, 0.5, 0.75, 0.9, 0.95), accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles of delivery days and of arrival against estimate for very large
    volumes: ``percentile_approx`` keeps a bounded sketch per partition, so memory does not grow
    with the data (rank error at most 1/accuracy of n)."""
    o = Tables.at(spark, path).orders.where(
        delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull() & F.col(ESTIMATE).isNotNull()
    )
    long = o.select(
        F.explode(
            F.array(
                F.struct(F.lit("delivery_days").alias("measure"), days_fraction(ARRIVAL, PURCHASE).alias("v")),
                F.struct(F.lit("vs_estimate_days").alias("measure"), days_fraction(ARRIVAL, ESTIMATE).alias("v")),
            )
        ).alias("m")
    ).select("m.measure", "m.v")
    q = long.groupBy("measure").agg(
        F.percentile_approx("v", list(probs), accuracy).alias("qs"), F.count(F.lit(1)).alias("n")
    )
    ps = F.array(*[F.lit(float(p)) for p in probs])
    return q.select(
        "measure", "n", F.explode(F.arrays_zip(ps.alias("p"), F.col("qs").alias("value"))).alias("z")
    ).select("measure", F.col("z.p").alias("p"), F.col("z.value").alias("value"), F.col("n").cast("bigint").alias("n"))


def _histogram(o: DataFrame, seconds, bucket_set) -> DataFrame:
    bounds, labels = bucket_set
    b = bucket_by_days(seconds, bounds, labels)
    return o.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("orders")).select(
        "bucket", bucket_ordinal(F.col("bucket"), labels).cast("int").alias("ordinal"), "orders"
    )


def delivery_time_histogram(spark: SparkSession, path: str, calendar: bool = False) -> DataFrame:
    """Delivered orders per delivery-time bucket (<3, <7, <14, <30 days, else or no arrival). With
    ``calendar``, a month counts as 30 days, also February."""
    o = Tables.at(spark, path).orders.where(delivered())
    return _histogram(o, _measure(calendar)(ARRIVAL, PURCHASE), DELIVERY_HIST)


def performance_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Delivered orders by arrival against estimate: on time (strictly before) or four lateness
    ranges; arrival exactly at the estimate is late here."""
    o = Tables.at(spark, path).orders.where(delivered())
    return _histogram(o, elapsed_seconds(ARRIVAL, ESTIMATE), PERFORMANCE)


def lateness_histogram(spark: SparkSession, path: str) -> DataFrame:
    """Late delivered orders (arrival after estimate) per range of days late."""
    o = Tables.at(spark, path).orders.where(delivered() & (F.col(ARRIVAL) > F.col(ESTIMATE)))
    return _histogram(o, elapsed_seconds(ARRIVAL, ESTIMATE), LATENESS)


def late_orders_by_day(spark: SparkSession, path: str) -> DataFrame:
    """Orders per whole day late, for orders that arrived at least one whole day after the
    estimate."""
    o = Tables.at(spark, path).orders.select(days_trunc(ARRIVAL, ESTIMATE).alias("delay_time"))
    return o.where(F.col("delay_time") > 0).groupBy("delay_time").agg(F.count(F.lit(1)).alias("orders"))


def on_time_share(spark: SparkSession, path: str) -> DataFrame:
    """Count and share of delivered orders late versus on time (no arrival counts as on time)."""
    o = Tables.at(spark, path).orders.where(delivered())
    status = F.when(F.col(ARRIVAL) > F.col(ESTIMATE), "late").otherwise("on-time")
    counts = o.groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("orders"))
    # At most two rows: the window total runs over the aggregated result only.
    total = F.sum("orders").over(Window.partitionBy())
    pct = (F.col("orders").cast("decimal(38,10)") * 100 / total).cast("decimal(38,2)").cast("double")
    return counts.select("status", "orders", pct.alias("pct"))


# ---------------------------------------------------------------------------------------------
# Item-grain breakdowns


def _items_of_orders(t: Tables, orders: DataFrame | None = None) -> DataFrame:
    base = orders if orders is not None else t.orders
    return base.join(t.items, "order_id")


def distance_by_delivery_bucket(spark: SparkSession, path: str, more_than: int = 50) -> DataFrame:
    """Mean seller-to-customer distance and item rows per delivery-time bucket, all statuses."""
    t = Tables.at(spark, path)
    rows = enrich_items(orders_with_customer(t).join(t.items, "order_id"), t, products=False)
    b = bucket_by_days(elapsed_seconds(ARRIVAL, PURCHASE), *DELIVERY_FIVE)
    out = rows.groupBy(b.alias("bucket")).agg(F.count(F.lit(1)).alias("rows"), F.avg("distance").alias("avg_distance"))
    return out.where(F.col("rows") > more_than)


def distance_by_lateness(spark: SparkSession, path: str, more_than: int = 50) -> DataFrame:
    """Median seller-to-customer distance and item rows per on-time or lateness bucket."""
    t = Tables.at(spark, path)
    rows = enrich_items(orders_with_customer(t).join(t.items, "order_id"), t, products=False)
    b = bucket_by_days(elapsed_seconds(ARRIVAL, ESTIMATE), *PERFORMANCE)
    # Most items are on time: their median must not gather in one task.
    ensure_checkpoint_dir(spark)
    rows = rows.select(b.alias("bucket"), "distance").checkpoint()
    counts = rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > more_than)
    medians = exact_quantiles(rows, "distance", [0.5], ["bucket"]).select(
        F.col("bucket").alias("__bucket"), F.col("quantile").alias("median_distance")
    )
    return counts.join(medians, counts["bucket"].eqNullSafe(medians["__bucket"]), "left").drop("__bucket")


def weight_by_delivery_bucket(spark: SparkSession, path: str, more_than: int = 50) -> DataFrame:
    """Median product weight and item rows per delivery-time bucket, all statuses."""
    t = Tables.at(spark, path)
    rows = _items_of_orders(t).join(t.product_dim, "product_id", "left")
    b = bucket_by_days(elapsed_seconds(ARRIVAL, PURCHASE), *DELIVERY_FIVE)
    out = rows.groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.median("product_weight_g").cast("double").alias("median_weight")
    )
    return out.where(F.col("rows") > more_than)


def weight_by_lateness(spark: SparkSession, path: str) -> DataFrame:
    """Median product weight and item rows per on-time or lateness bucket, no minimum size."""
    t = Tables.at(spark, path)
    rows = _items_of_orders(t).join(t.product_dim, "product_id", "left")
    b = bucket_by_days(elapsed_seconds(ARRIVAL, ESTIMATE), *PERFORMANCE)
    return rows.groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("rows"), F.median("product_weight_g").cast("double").alias("median_weight")
    )


def delivery_time_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Mean delivery days and item rows per product category (NULL one group), all statuses."""
    t = Tables.at(spark, path)
    rows = _items_of_orders(t).join(t.product_dim, "product_id", "left")
    return rows.groupBy("category").agg(
        F.count(F.lit(1)).alias("rows"), F.avg(days_trunc(ARRIVAL, PURCHASE)).alias("avg_delivery_time")
    )


def _staged_cohort(orders: DataFrame, cohort: str) -> DataFrame:
    staged = orders.where(
        delivered() & F.col(APPROVED).isNotNull() & F.col(CARRIER).isNotNull() & F.col(ARRIVAL).isNotNull()
    )
    if cohort == "late":
        return staged.where(F.col(ARRIVAL) > F.col(ESTIMATE))
    if cohort == "early":
        return staged.where(F.col(ARRIVAL) < F.col(ESTIMATE))
    raise ValueError("cohort must be 'late' or 'early'")


def stage_bottlenecks(spark: SparkSession, path: str, cohort: str = "late", calendar: bool = False) -> DataFrame:
    """For late (or early) delivered orders with every stage timestamp: orders and mean total
    hours of approval, seller hand-over, carrier transit and the whole delivery, per
    delivery-time bucket. With ``calendar``, buckets and the whole delivery count a month as 30 days."""
    o = _staged_cohort(Tables.at(spark, path).orders, cohort)
    total = _measure(calendar)(ARRIVAL, PURCHASE)
    b = bucket_by_days(total, *DELIVERY_SIX)
    return o.groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg(hours_fraction(APPROVED, PURCHASE)).alias("approval_hours"),
        F.avg(hours_fraction(CARRIER, APPROVED)).alias("handover_hours"),
        F.avg(hours_fraction(ARRIVAL, CARRIER)).alias("carrier_hours"),
        F.avg(total.cast("double") / 3600).alias("total_hours"),
    )


def shipping_limit_slack(spark: SparkSession, path: str) -> DataFrame:
    """Items of late delivered orders: mean fractional days from hand-over to the shipping limit."""
    t = Tables.at(spark, path)
    rows = _staged_cohort(t.orders, "late").join(t.items, "order_id")
    return rows.agg(
        F.count(F.lit(1)).alias("items"), F.avg(days_fraction(LIMIT, CARRIER)).alias("avg_slack_days")
    )


def freight_by_delivery_bucket(spark: SparkSession, path: str, cohort: str = "late") -> DataFrame:
    """Mean freight per delivery-time bucket for items of late (or early) delivered orders."""
    t = Tables.at(spark, path)
    rows = _staged_cohort(t.orders, cohort).join(t.items, "order_id")
    b = bucket_by_days(elapsed_seconds(ARRIVAL, PURCHASE), *DELIVERY_SIX)
    return rows.groupBy(b.alias("bucket")).agg(
        F.count(F.lit(1)).alias("items"), money_mean("freight_value").alias("avg_freight")
    )


def otd_by_category(spark: SparkSession, path: str, month: str = "2018-03", more_than: int = 50) -> DataFrame:
    """Item rows and on-time rate per category for delivered items purchased in one month."""
    t = Tables.at(spark, path)
    orders = t.orders.where(
        delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull() & in_month(PURCHASE, month)
    )
    rows = _items_of_orders(t, orders).join(t.product_dim, "product_id", "left")
    return rate_by(rows, ["category"], on_time(), more_than=more_than).select("category", "rows", "on_time", "otd")


def otd_by_category_all_months(spark: SparkSession, path: str, more_than: int = 50) -> DataFrame:
    """Item rows and on-time rate per category and purchase month, delivered items, for every
    month at once (a category trend view); groups kept above ``more_than`` rows."""
    t = Tables.at(spark, path)
    orders = t.orders.where(delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull())
    rows = _items_of_orders(t, orders).join(t.product_dim, "product_id", "left")
    return rate_by(rows, ["category", month_start(PURCHASE).alias("month")], on_time(), more_than=more_than).select(
        "category", "month", "rows", "on_time", "otd"
    )


def otd_by_seller_count(spark: SparkSession, path: str) -> DataFrame:
    """Order-grain on-time rate by number of distinct sellers; item-less orders are a NULL group."""
    t = Tables.at(spark, path)
    per_order = t.items.groupBy("order_id").agg(F.count_distinct("seller_id").alias("sellers"))
    rows = t.orders.join(per_order, "order_id", "left")
    return rate_by(rows, ["sellers"], on_time(), rows="orders").select(
        F.col("sellers").cast("bigint").alias("sellers"), "orders", "on_time", "otd"
    )


def otd_by_shipping_buffer_frame(t: Tables) -> DataFrame:
    rows = _items_of_orders(t)
    return rate_by(rows, [days_trunc(LIMIT, PURCHASE).alias("buffer_days")], on_time()).select(
        "buffer_days", "rows", "on_time", "otd"
    )


def otd_by_shipping_buffer(spark: SparkSession, path: str) -> DataFrame:
    """Item-grain on-time rate per whole day between purchase and the seller's shipping limit."""
    return otd_by_shipping_buffer_frame(Tables.at(spark, path))


BUFFER_EDGES = [0, 5, 10, 20, 30, 50, 100, 150]


def otd_by_buffer_bucket(spark: SparkSession, path: str) -> DataFrame:
    """Unweighted mean of per-day on-time rates in right-closed ranges of shipping buffer days."""
    days = otd_by_shipping_buffer_frame(Tables.at(spark, path))
    b = right_closed_bucket("buffer_days", BUFFER_EDGES)
    return (
        days.withColumn("bucket_upper", b.cast("int"))
        .where(F.col("bucket_upper").isNotNull())
        .groupBy("bucket_upper")
        .agg(F.count(F.lit(1)).alias("days"), F.avg("otd").alias("avg_otd"))
    )
