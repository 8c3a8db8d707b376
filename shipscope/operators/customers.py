"""Customer behaviour: payments, repeat purchases, and what follows a review.

A person is ``customer_unique_id``; ``customer_id`` is issued per order. Time-ordered lookups
within a person (next purchase, spend in a later window, order sequence) use the day-split
helpers in ``shipscope.operators.ranking``, so a person with very many orders never lands in one
task and no pairs of a person's orders are formed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.functions.delivery import ARRIVAL, ESTIMATE, PURCHASE, delivered, money_mean
from shipscope.functions.time import DAY_SECONDS, days_trunc, elapsed_seconds, hours_trunc, month_start
from shipscope.operators.facts import known_order_facts, orders_with_customer, review_score_per_order
from shipscope.operators.ranking import next_event_time, prefix_totals, sequence_number
from shipscope.operators.stats import exact_quantiles
from shipscope.session import ensure_checkpoint_dir
from shipscope.sources.tables import Tables


def _round2(col) -> F.Column:
    """Round half up to 2 decimals through DECIMAL, so ties do not depend on binary doubles."""
    return F.round(col.cast("decimal(38,10)"), 2).cast("double")


def customer_lifetime_summary(spark: SparkSession, path: str) -> DataFrame:
    """Over people with at least one paid order: number of people and the mean, rounded to 2
    places, of their orders, mean payment row, total paid and days from first to last purchase."""
    t = Tables.at(spark, path)
    orders = orders_with_customer(t).where(F.col("customer_unique_id").isNotNull()).select(
        "order_id", "customer_unique_id", PURCHASE
    )
    pays = t.distinct_payments.where(F.col("order_id").isNotNull()).select("order_id", "payment_value")
    rows = orders.join(pays, "order_id")
    per_person = rows.groupBy("customer_unique_id").agg(
        F.count_distinct("order_id").alias("orders"),
        F.avg("payment_value").alias("mean_payment"),
        F.sum("payment_value").alias("total_paid"),
        days_trunc(F.max(PURCHASE), F.min(PURCHASE)).alias("lifetime_days"),
    )
    return per_person.agg(
        F.count(F.lit(1)).alias("customers"),
        _round2(F.avg("orders")).alias("avg_orders"),
        _round2(F.avg("mean_payment")).alias("avg_payment"),
        _round2(F.avg("total_paid")).alias("avg_total_paid"),
        _round2(F.avg("lifetime_days")).alias("avg_lifetime_days"),
    )


def payment_preferences(spark: SparkSession, path: str) -> DataFrame:
    """Per payment type: distinct payment rows, mean value and mean instalments (2 places)."""
    p = Tables.at(spark, path).distinct_payments
    return p.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"),
        _round2(F.avg("payment_value")).alias("avg_value"),
        _round2(F.avg("payment_installments")).alias("avg_installments"),
    )


def customers_by_state(spark: SparkSession, path: str) -> DataFrame:
    """Per customer state: distinct customer ids, distinct orders and mean payment row, keeping
    customers without orders."""
    t = Tables.at(spark, path)
    pays = t.distinct_payments.select("order_id", "payment_value")
    rows = (
        t.customers.select("customer_id", "customer_state")
        .join(t.orders.select("customer_id", "order_id"), "customer_id", "left")
        .join(pays, "order_id", "left")
    )
    return rows.groupBy("customer_state").agg(
        F.count_distinct("customer_id").alias("customer_ids"),
        F.count_distinct("order_id").alias("orders"),
        money_mean("payment_value").alias("avg_payment"),
    )


def review_response_time(spark: SparkSession, path: str) -> DataFrame:
    """Per review score: distinct reviews and mean whole hours (total, truncated) from creation
    to answer."""
    r = Tables.at(spark, path).distinct_reviews
    return r.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg(hours_trunc("review_answer_timestamp", "review_creation_date")).alias("avg_response_hours"),
    )


def purchases_by_hour(spark: SparkSession, path: str) -> DataFrame:
    """Per hour of day of purchase: joined payment rows and their mean value."""
    t = Tables.at(spark, path)
    rows = t.orders.select("order_id", PURCHASE).join(t.distinct_payments.select("order_id", "payment_value"), "order_id")
    return (
        rows.where(F.col(PURCHASE).isNotNull())
        .groupBy(F.hour(PURCHASE).alias("purchase_hour"))
        .agg(F.count(F.lit(1)).alias("payment_rows"), money_mean("payment_value").alias("avg_payment"))
    )


def satisfaction_by_status(spark: SparkSession, path: str) -> DataFrame:
    """Per order status over orders left-joined to distinct reviews: rows, mean score, mean
    delivery days."""
    t = Tables.at(spark, path)
    rows = t.orders.join(t.distinct_reviews.select("order_id", "review_score"), "order_id", "left")
    return rows.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("review_score").alias("avg_score"),
        F.avg(days_trunc(ARRIVAL, PURCHASE)).alias("avg_delivery_days"),
    )


# ---------------------------------------------------------------------------------------------
# Repeat purchases


def _spend_per_instant(t: Tables) -> DataFrame:
    """Item spend per (person, purchase instant), orders at one instant merged."""
    orders = orders_with_customer(t).where(
        F.col("customer_unique_id").isNotNull() & F.col(PURCHASE).isNotNull()
    ).select("order_id", "customer_unique_id", PURCHASE)
    items = t.items.groupBy("order_id").agg(F.sum("price").alias("__spend"))
    return (
        orders.join(items, "order_id")
        .groupBy("customer_unique_id", PURCHASE)
        .agg(F.sum("__spend").cast("decimal(28,2)").alias("spend"))
    )


def next_order_value(spark: SparkSession, path: str) -> DataFrame:
    """Per person and purchase instant: item spend beside the spend of the person's next instant.

    Instants are numbered per person (day-split, so a heavy buyer is spread over tasks) and each
    is joined to the one numbered after it: an equi-join on a unique key, no window over a person.
    """
    spend = _spend_per_instant(Tables.at(spark, path))
    numbered = sequence_number(spend, ["customer_unique_id"], PURCHASE, [], "__n")
    nxt = numbered.select(
        "customer_unique_id",
        (F.col("__n") - 1).alias("__n"),
        F.col(PURCHASE).alias("next_purchase_timestamp"),
        F.col("spend").alias("next_spend"),
    )
    return numbered.join(nxt, ["customer_unique_id", "__n"]).select(
        "customer_unique_id", PURCHASE, "spend", "next_purchase_timestamp", "next_spend"
    )


def customer_id_pairs(spark: SparkSession, path: str, target_pairs_per_task: int = 1_000_000) -> DataFrame:
    """All ordered pairs of different customer ids of one person (k ids give k × (k - 1) rows).

    The output is quadratic in a person's ids by definition. To keep one heavy person from
    producing all of its pairs in one task, each person's left side is split into
    ceil(k² / target) salt buckets and the right side is copied once per bucket, so the work of
    a person spreads over that many tasks; ordinary people get one bucket.
    """
    c = (
        Tables.at(spark, path)
        .customers.where(F.col("customer_unique_id").isNotNull() & F.col("customer_id").isNotNull())
        .select("customer_unique_id", "customer_id")
        .distinct()
    )
    sizes = c.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("__k")).where(F.col("__k") > 1)
    sizes = sizes.withColumn(
        "__salts", F.greatest(F.lit(1), F.ceil(F.col("__k") * F.col("__k") / F.lit(target_pairs_per_task))).cast("int")
    )
    left = c.join(sizes, "customer_unique_id").withColumn(
        "__salt", F.pmod(F.xxhash64("customer_id"), F.col("__salts")).cast("int")
    )
    right = (
        c.join(sizes, "customer_unique_id")
        .select(
            "customer_unique_id",
            F.col("customer_id").alias("other_customer_id"),
            F.explode(F.sequence(F.lit(0), F.col("__salts") - 1)).alias("__salt"),
        )
    )
    pairs = left.join(right, ["customer_unique_id", "__salt"]).where(F.col("customer_id") != F.col("other_customer_id"))
    return pairs.select("customer_unique_id", "customer_id", "other_customer_id")


def subsequent_spend_by_delivery_time(spark: SparkSession, path: str, days: int = 90) -> DataFrame:
    """Per delivery time of reviewed delivered orders: mean score, mean item spend of the same
    person's other orders bought in the ``days`` after arrival, and orders; only orders with
    such a purchase, and windows ending by the last purchase in the data.

    Spend inside (arrival, arrival + days) is a difference of two running totals of the person's
    spend by purchase time, both read in one as-of pass, minus the order's own spend when its own
    purchase falls inside the window. No pairs of a person's orders are formed.
    """
    t = Tables.at(spark, path)
    spend = t.items.groupBy("order_id").agg(
        F.sum("price").cast("decimal(28,2)").alias("__spend"),
        F.lit(1).cast("bigint").alias("__one"),
        F.max(F.col("price").isNotNull().cast("bigint")).alias("__priced"),
    )
    orders = orders_with_customer(t).select("order_id", "customer_unique_id", PURCHASE, ARRIVAL, "order_status")
    orders = orders.join(spend, "order_id", "left")
    # The latest purchase in the data, as a scalar subquery evaluated once.
    last_purchase = t.orders.select(F.max(PURCHASE)).scalar()
    end = F.timestamp_add("DAY", F.lit(days), F.col(ARRIVAL))
    # The window is open: its last instant lies one microsecond before its end.
    bounds = F.array(
        F.struct(F.col(ARRIVAL).alias("__at"), F.lit(-1).alias("__sign")),
        F.struct(F.timestamp_add("MICROSECOND", F.lit(-1), end).alias("__at"), F.lit(1).alias("__sign")),
    )
    own = (F.col(PURCHASE) > F.col(ARRIVAL)) & (F.col(PURCHASE) < end)
    points = orders.where(delivered() & (end <= last_purchase)).select(
        "order_id",
        "customer_unique_id",
        PURCHASE,
        ARRIVAL,
        *[F.when(own, F.col(c)).alias(f"{c}_own") for c in ("__spend", "__one", "__priced")],
        F.inline(bounds),
    )
    sums = {"__spend": "__sum", "__one": "__n_others", "__priced": "__n_priced"}
    events = orders.where("__one = 1")
    totals = prefix_totals(points, events, "customer_unique_id", "__at", PURCHASE, sums, inclusive=True)
    inside = lambda c: F.sum(F.col(sums[c]) * F.col("__sign")) - F.coalesce(F.max(f"{c}_own"), F.lit(0))
    counted = totals.groupBy("order_id", PURCHASE, ARRIVAL).agg(*[inside(c).alias(out) for c, out in sums.items()])
    # A sum over purchases whose prices are all unknown is unknown, not zero.
    counted = counted.withColumn("__others", F.when(F.col("__n_priced") > 0, F.col("__sum")))
    scored = counted.join(review_score_per_order(t), "order_id")
    kept = scored.where(F.col("__n_others") > 0)
    return kept.groupBy(days_trunc(ARRIVAL, PURCHASE).alias("delivery_time")).agg(
        F.avg("average_review_score").alias("avg_score"),
        F.try_divide(F.sum("__others").cast("double"), F.count("__others")).alias("avg_spend"),
        F.count(F.lit(1)).alias("orders"),
    )


def next_purchase_after_review_frame(t: Tables) -> DataFrame:
    reviews = (
        t.reviews.groupBy("review_id", "order_id").agg(F.min("review_creation_date").alias("review_creation_date"))
    )
    person = orders_with_customer(t).select("order_id", "customer_unique_id")
    points = reviews.join(person, "order_id", "left")
    purchases = orders_with_customer(t).select("customer_unique_id", PURCHASE)
    out = next_event_time(points, purchases, "customer_unique_id", "review_creation_date", PURCHASE, "next_purchase")
    return out.select("review_id", "order_id", "customer_unique_id", "review_creation_date", "next_purchase")


def next_purchase_after_review(spark: SparkSession, path: str) -> DataFrame:
    """For each (review, order): the reviewing person's earliest purchase strictly after the
    review was created (a forward as-of lookup), or NULL."""
    return next_purchase_after_review_frame(Tables.at(spark, path))


def time_to_next_purchase_by_score(spark: SparkSession, path: str) -> DataFrame:
    """Per review score: reviews, how many were followed by a purchase, and mean fractional days
    until that purchase."""
    t = Tables.at(spark, path)
    nxt = next_purchase_after_review_frame(t)
    scores = t.reviews.select("review_id", "order_id", "review_score").distinct()
    rows = (
        nxt.join(scores, nxt["review_id"].eqNullSafe(scores["review_id"]) & nxt["order_id"].eqNullSafe(scores["order_id"]))
        .select(nxt["order_id"], "review_score", "review_creation_date", "next_purchase")
        .groupBy("order_id", "review_score", "review_creation_date")
        .agg(F.min("next_purchase").alias("next_purchase"))
    )
    wait = elapsed_seconds("next_purchase", "review_creation_date").cast("double") / DAY_SECONDS
    return rows.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.count("next_purchase").alias("repurchasers"),
        F.avg(wait).alias("avg_wait_days"),
    )


# ---------------------------------------------------------------------------------------------
# Built on order facts


def median_spend_by_score(spark: SparkSession, path: str) -> DataFrame:
    """People grouped by their mean order score in unit buckets (0,1] ... (4,5]: people and the
    exact median of their lifetime spend net of freight."""
    f = known_order_facts(Tables.at(spark, path), numbered=False).where(
        F.col("average_review_score").isNotNull() & F.col("customer_unique_id").isNotNull()
    )
    per_person = f.groupBy("customer_unique_id").agg(
        F.avg("average_review_score").alias("mean_score"),
        F.coalesce(F.sum("payment_less_shipping"), F.lit(0)).alias("spend"),
    )
    bucket = F.ceil(F.col("mean_score")).cast("int")
    # The count and the quantile passes each read the people again: one reliable checkpoint of
    # this one-row-per-person table runs the order joins once.
    ensure_checkpoint_dir(spark)
    people = (
        per_person.where((F.col("mean_score") > 0) & (F.col("mean_score") <= 5))
        .select(bucket.alias("score_bucket"), F.col("spend").cast("double").alias("spend"))
        .checkpoint()
    )
    # Five score buckets hold every person: medians use the distributed exact quantile.
    counts = people.groupBy("score_bucket").agg(F.count(F.lit(1)).alias("people"))
    medians = exact_quantiles(people, "spend", [0.5], ["score_bucket"]).select(
        "score_bucket", F.col("quantile").alias("median_spend")
    )
    return counts.join(medians, "score_bucket", "left")


def order_count_distribution(spark: SparkSession, path: str) -> DataFrame:
    """People per number of orders placed, with the ratio to the next smaller present count."""
    o = orders_with_customer(Tables.at(spark, path)).where(F.col("customer_unique_id").isNotNull())
    per_person = o.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("orders"))
    dist = per_person.groupBy("orders").agg(F.count(F.lit(1)).alias("people"))
    # One row per distinct order count: a tiny table, so an unpartitioned window is fine.
    prev = F.lag("people").over(Window.orderBy("orders"))
    return dist.select(
        F.col("orders").cast("bigint").alias("orders"), "people", (F.col("people") / prev).alias("ratio_to_previous")
    )


def second_order_experience(spark: SparkSession, path: str) -> DataFrame:
    """Second orders split by whether the person placed a third: orders, mean score, mean
    delivery days and mean delay days."""
    f = known_order_facts(Tables.at(spark, path))
    thirds = f.where(F.col("nth_order") == 3).select("customer_unique_id").distinct()
    seconds = f.where(F.col("nth_order") == 2).join(
        thirds.withColumn("third_order", F.lit(True)), "customer_unique_id", "left"
    )
    return seconds.groupBy(F.coalesce("third_order", F.lit(False)).alias("third_order")).agg(
        F.count(F.lit(1)).alias("orders"),
        F.avg("average_review_score").alias("avg_score"),
        F.avg("delivery_time").alias("avg_delivery_time"),
        F.avg("delay_time").alias("avg_delay_time"),
    )


def score_by_order_count(spark: SparkSession, path: str) -> DataFrame:
    """Mean order score by the person's total number of orders."""
    f = known_order_facts(Tables.at(spark, path), numbered=False).where(F.col("customer_unique_id").isNotNull())
    totals = f.groupBy("customer_unique_id").agg(F.count(F.lit(1)).alias("total_orders"))
    return (
        f.join(totals, "customer_unique_id")
        .groupBy(F.col("total_orders").cast("bigint").alias("total_orders"))
        .agg(F.count(F.lit(1)).alias("orders"), F.avg("average_review_score").alias("avg_score"))
    )


def repurchase_by_first_review(spark: SparkSession, path: str, cutoff: float = 2) -> DataFrame:
    """Share of people who ordered again, by whether their first order's score was below
    ``cutoff``; people whose first order has no score are in neither group."""
    f = known_order_facts(Tables.at(spark, path)).where(F.col("customer_unique_id").isNotNull())
    per_person = f.groupBy("customer_unique_id").agg(
        F.max(F.when(F.col("nth_order") == 1, F.col("average_review_score"))).alias("first_score"),
        F.count(F.lit(1)).alias("orders"),
    )
    rows = per_person.where(F.col("first_score").isNotNull())
    return rows.groupBy((F.col("first_score") < cutoff).alias("first_score_low")).agg(
        F.count(F.lit(1)).alias("people"),
        F.count_if(F.col("orders") >= 2).alias("repurchasers"),
    ).withColumn("repurchase_pct", F.lit(100.0) * F.col("repurchasers") / F.col("people"))


def retention_by_first_delivery(spark: SparkSession, path: str) -> DataFrame:
    """Per month and delivery (late, on time, unknown) of people's first order, and month since then:
    people, how many of them ordered, their orders and spend.

    Orders are reduced to one row per person and month first, so the window that finds a person's
    first order sees as many rows as the person has active months, however many orders they hold.
    """
    t = Tables.at(spark, path)
    spend = t.items.groupBy("order_id").agg(F.sum("price").alias("spend"))
    known = F.col("customer_unique_id").isNotNull() & F.col(PURCHASE).isNotNull()
    delivery = (
        F.when(F.col(ARRIVAL).isNull() | F.col(ESTIMATE).isNull(), "unknown")
        .when(F.col(ARRIVAL) > F.col(ESTIMATE), "late")
        .otherwise("on_time")
    )
    active = (
        orders_with_customer(t)
        .where(known)
        .join(spend, "order_id", "left")
        .groupBy("customer_unique_id", month_start(PURCHASE).alias("month"))
        .agg(
            F.count("*").alias("orders"),
            F.sum("spend").alias("spend"),
            F.min(F.struct(PURCHASE, "order_id", delivery.alias("delivery"))).alias("first"),
        )
        .withColumn("first", F.min("first").over(Window.partitionBy("customer_unique_id")))
    )
    cohort = month_start(F.col("first").getField(PURCHASE))
    since = (F.year("month") - F.year("cohort_month")) * 12 + F.month("month") - F.month("cohort_month")
    months = (
        active.select("month", "orders", "spend", cohort.alias("cohort_month"), F.col("first.delivery").alias("first_delivery"))
        .groupBy("cohort_month", "first_delivery", since.cast("int").alias("months_since"))
        .agg(F.count("*").alias("active"), F.sum("orders").alias("orders"), F.sum("spend").alias("spend"))
    )
    # Everyone is active in the month of their first order.
    people = F.max(F.when(F.col("months_since") == 0, F.col("active"))).over(
        Window.partitionBy("cohort_month", "first_delivery")
    )
    return months.withColumn("people", people).select(
        "cohort_month",
        "first_delivery",
        "months_since",
        "people",
        "active",
        (F.lit(100.0) * F.col("active") / F.col("people")).alias("retention_pct"),
        "orders",
        F.coalesce("spend", F.lit(0)).cast("decimal(28,2)").alias("spend"),
    )
