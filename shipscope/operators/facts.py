"""Fact views: one row per order, one row per shipped item, and the model's feature rows.

Child tables (payments, reviews, items) are aggregated to order grain *before* they meet each
other, so no money is multiplied by a join fan-out. Dimension joins go fact-first: orders meet
customers (both order grain), then items, then size-checked dimensions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shipscope.functions.conform import whole_number
from shipscope.functions.delivery import (
    ARRIVAL,
    CARRIER,
    ESTIMATE,
    LIMIT,
    PURCHASE,
    delivered,
    delivery_class,
    equal_as_flag,
    haversine_km,
    late_flag,
    route,
)
from shipscope.functions.time import days_floor, days_trunc
from shipscope.operators.ranking import sequence_number
from shipscope.sources.extracts import extract_or, keep_extract, through_extract
from shipscope.sources.tables import Tables


# ---------------------------------------------------------------------------------------------
# Shared building blocks over a Tables bundle


def orders_with_customer(t: Tables) -> DataFrame:
    """Every order with its customer's person, zip, city and state (NULL when unknown)."""
    cust = t.customers.select(
        "customer_id", "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )
    return t.orders.join(cust, "customer_id", "left")


def review_score_per_order(t: Tables) -> DataFrame:
    """``order_id`` and the mean score of its distinct review rows."""
    return (
        t.distinct_reviews.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.avg("review_score").alias("average_review_score"))
    )


def paid_per_order(t: Tables) -> DataFrame:
    """``order_id`` and the sum of its distinct payment rows' values."""
    return (
        t.distinct_payments.where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.sum("payment_value").alias("paid"))
    )


def item_totals_per_order(t: Tables) -> DataFrame:
    """``order_id`` with item price and freight sums and item count."""
    return t.items.groupBy("order_id").agg(
        F.sum("price").alias("price"),
        F.sum("freight_value").alias("freight"),
        F.count(F.lit(1)).alias("item_rows"),
    )


def with_points(df: DataFrame, t: Tables, zip_col: str, lat: str, lng: str) -> DataFrame:
    """Attach the zip's median point under new names."""
    pts = t.zip_points.select(
        F.col("zip_code_prefix").alias(zip_col), F.col("latitude").alias(lat), F.col("longitude").alias(lng)
    )
    return df.join(pts, zip_col, "left")


def item_rows(t: Tables, keep_itemless: bool = True, orders: DataFrame | None = None) -> DataFrame:
    """Orders with customers, joined to their items; item-less orders kept with NULL item columns
    when ``keep_itemless``. Items of unknown orders are dropped."""
    base = orders if orders is not None else orders_with_customer(t)
    return base.join(t.items, "order_id", "left" if keep_itemless else "inner")


def enrich_items(df: DataFrame, t: Tables, sellers: bool = True, products: bool = True, distance: bool = True) -> DataFrame:
    """Add seller place, product category and weight, and seller-to-customer distance."""
    out = df
    if products:
        out = out.join(t.product_dim, "product_id", "left")
    if sellers or distance:
        out = out.join(
            t.seller_dim.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"),
            "seller_id",
            "left",
        )
    if distance:
        out = with_points(out, t, "seller_zip_code_prefix", "__s_lat", "__s_lng")
        out = with_points(out, t, "customer_zip_code_prefix", "__c_lat", "__c_lng")
        out = out.withColumn(
            "distance", haversine_km(F.col("__s_lat"), F.col("__s_lng"), F.col("__c_lat"), F.col("__c_lng"))
        ).drop("__s_lat", "__s_lng", "__c_lat", "__c_lng")
    return out


# ---------------------------------------------------------------------------------------------
# order_facts


def order_measures_frame(t: Tables) -> DataFrame:
    """One row per order: person, mean review score, money paid and paid less freight, delivery
    and delay days, delivery class. ``order_facts_frame`` without the order sequence number, for
    queries that do not need it (numbering is the costly part)."""
    orders = orders_with_customer(t).select(
        "order_id", "customer_unique_id", PURCHASE, "order_status", ARRIVAL, ESTIMATE
    )
    freight = t.items.groupBy("order_id").agg(F.sum("freight_value").alias("__freight"))
    joined = (
        orders.join(review_score_per_order(t), "order_id", "left")
        .join(paid_per_order(t).withColumnRenamed("paid", "total_payment_value"), "order_id", "left")
        .join(freight, "order_id", "left")
    )
    facts = joined.select(
        "order_id",
        "customer_unique_id",
        PURCHASE,
        "order_status",
        F.col("average_review_score").cast("double").alias("average_review_score"),
        F.col("total_payment_value").cast("decimal(28,2)").alias("total_payment_value"),
        (F.col("total_payment_value") - F.col("__freight")).cast("decimal(28,2)").alias("payment_less_shipping"),
        days_trunc(ARRIVAL, PURCHASE).alias("delivery_time"),
        days_trunc(ARRIVAL, ESTIMATE).alias("delay_time"),
        delivery_class().alias("delivery_performance"),
    )
    return facts


def order_facts_frame(t: Tables) -> DataFrame:
    """One row per order: person, mean review score, money paid and paid less freight, delivery
    and delay days, delivery class, and the person's order sequence number."""
    facts = order_measures_frame(t)
    known = facts.where(F.col("customer_unique_id").isNotNull())
    numbered = sequence_number(known, ["customer_unique_id"], PURCHASE, ["order_id"], "nth_order")
    unknown = facts.where(F.col("customer_unique_id").isNull()).withColumn("nth_order", F.lit(None).cast("int"))
    return numbered.unionByName(unknown)


ORDER_FACT_TABLES = ("order_headers", "customers", "order_payments", "order_items", "order_reviews")


def order_facts(spark: SparkSession, path: str, extract_path: str | None = None) -> DataFrame:
    """Order facts, written as an extract and read back.

    By default the extract is kept under the checkpoint folder, where the analyses of orders find it and
    skip these joins until a table changes. With ``extract_path`` it goes to that new folder instead.
    """
    t = Tables.at(spark, path)
    if extract_path:
        return through_extract(spark, order_facts_frame(t), extract_path, "order-facts")
    return keep_extract(t, "order-facts", ORDER_FACT_TABLES, order_facts_frame(t))


def known_order_facts(t: Tables, numbered: bool = True) -> DataFrame:
    """``order_facts`` from the kept extract, else computed; without ``nth_order`` unless ``numbered``."""
    facts = extract_or(t, "order-facts", ORDER_FACT_TABLES, order_facts_frame if numbered else order_measures_frame)
    return facts if numbered else facts.drop("nth_order")


# ---------------------------------------------------------------------------------------------
# shipment_facts


def shipment_columns() -> list:
    """Output columns of ``shipment_facts`` over ``shipment_rows``."""
    return [
    "order_id",
    "order_item_id",
    "seller_id",
    "seller_state",
    "seller_city",
    "order_status",
    F.col(PURCHASE).alias("purchase_date"),
    F.col("order_approved_at").alias("approved_date"),
    F.col(CARRIER).alias("carrier_date"),
    F.col(ARRIVAL).alias("customer_date"),
    F.col(ESTIMATE).alias("estimate_date"),
    LIMIT,
    "freight_value",
    "product_weight_g",
    "price",
    "distance",
    "category",
    days_trunc(ARRIVAL, PURCHASE).alias("delivery_time"),
    days_trunc(ARRIVAL, ESTIMATE).alias("delay_time"),
    late_flag().alias("late"),
    ]


def shipment_rows(t: Tables, keep_itemless: bool = True, orders: DataFrame | None = None) -> DataFrame:
    """Item rows with every attribute the shipment analyses use, under the order's own column
    names (purchase, carrier, arrival and estimate timestamps kept)."""
    return enrich_items(item_rows(t, keep_itemless, orders), t)


def shipment_facts_frame(t: Tables) -> DataFrame:
    return shipment_rows(t).select(*shipment_columns())


def shipment_facts(spark: SparkSession, path: str, extract_path: str | None = None) -> DataFrame:
    """One row per item of an existing order plus one per item-less order, with seller place,
    timestamps, freight, weight, price, distance, category, delivery and delay days, late flag.
    Kept as an extract like ``order_facts``."""
    t = Tables.at(spark, path)
    if extract_path:
        return through_extract(spark, shipment_facts_frame(t), extract_path, "shipment-facts")
    return keep_extract(t, "shipment-facts", RISK_FEATURE_TABLES, shipment_facts_frame(t))


def known_shipment_facts(t: Tables) -> DataFrame:
    """``shipment_facts`` from the kept extract, else computed."""
    return extract_or(t, "shipment-facts", RISK_FEATURE_TABLES, shipment_facts_frame)


# ---------------------------------------------------------------------------------------------
# stage_features


def handed_over_rows(t: Tables) -> DataFrame:
    """Shipment rows whose purchase and carrier hand-over are both known, with floored stage days."""
    orders = orders_with_customer(t).where(F.col(PURCHASE).isNotNull() & F.col(CARRIER).isNotNull())
    rows = shipment_rows(t, keep_itemless=True, orders=orders)
    return rows.withColumns(
        {
            "seller_days": days_floor(CARRIER, PURCHASE),
            "carrier_days": days_floor(ARRIVAL, CARRIER),
            "late": late_flag(),
        }
    )


def stage_features_frame(t: Tables) -> DataFrame:
    rows = handed_over_rows(t)
    freight = F.col("freight_value").cast("double")
    usable = F.col("freight_value") != 0
    return rows.select(
        "order_id",
        "order_item_id",
        "seller_id",
        "seller_days",
        "carrier_days",
        days_floor(ESTIMATE, PURCHASE).alias("estimate_length"),
        F.when(usable, F.col("product_weight_g").cast("double") / freight).alias("weight_per_freight"),
        F.when(usable, F.col("distance") / freight).alias("distance_per_freight"),
        (F.col("carrier_days") > 11).alias("carrier_over_11"),
        (F.col("seller_days") > 4).alias("seller_over_4"),
        F.col("late").cast("int").alias("late"),
    )


def stage_features(spark: SparkSession, path: str) -> DataFrame:
    """Handed-over items with floored seller and carrier stage days, promised days, weight and
    distance per unit of freight, and the two stage flags the lateness models use."""
    return stage_features_frame(Tables.at(spark, path))


# ---------------------------------------------------------------------------------------------
# risk_features


def risk_features_frame(t: Tables, per_customer: DataFrame | None = None) -> DataFrame:
    """One row per item of the delivered orders. ``per_customer`` has further features by ``customer_id``."""
    orders = orders_with_customer(t).where(
        delivered() & F.col(PURCHASE).isNotNull() & F.col(ARRIVAL).isNotNull() & F.col(ESTIMATE).isNotNull()
    )
    if per_customer is not None:  # joined here, where the orders are still partitioned by customer
        orders = orders.join(per_customer, "customer_id", "left")
    # Order-level figures come from the items alone (plus product weights). A window adds them by order_id,
    # the key that items and orders are joined by next, so the items are shuffled for it only once.
    order = Window.partitionBy("order_id")
    items = t.items.join(t.product_dim, "product_id", "left").withColumns(
        {
            "unique_seller_count": F.size(F.collect_set("seller_id").over(order)),
            "product_count": F.size(F.collect_set("product_id").over(order)),
            "total_order_weight": F.sum("product_weight_g").over(order).cast("bigint"),
        }
    )
    rows = orders.join(items, "order_id", "left").fillna(0, ["unique_seller_count", "product_count"])
    return enrich_items(rows, t, products=False).select(
        "order_id",
        "order_item_id",
        "customer_id",
        "customer_unique_id",
        days_trunc(ARRIVAL, ESTIMATE).alias("delay_time"),
        F.col("unique_seller_count").cast("bigint").alias("unique_seller_count"),
        days_trunc(LIMIT, PURCHASE).alias("delivery_time_buffer"),
        F.col("product_count").cast("bigint").alias("product_count"),
        "total_order_weight",
        "seller_state",
        "customer_state",
        route().alias("route"),
        days_trunc(ESTIMATE, PURCHASE).alias("estimate_length"),
        "freight_value",
        "product_weight_g",
        "price",
        "distance",
        "category",
        late_flag().alias("late"),
        equal_as_flag("seller_state", "customer_state").alias("same_state"),
        equal_as_flag("seller_city", "customer_city").alias("same_city"),
        *([] if per_customer is None else [c for c in per_customer.columns if c != "customer_id"]),
    )


RISK_FEATURE_TABLES = (
    "order_headers", "order_items", "customers", "sellers", "products", "geolocation", "category_translation"
)


def risk_features(spark: SparkSession, path: str, extract_path: str | None = None) -> DataFrame:
    """Per item of delivered orders: order-level and item-level features and the lateness
    targets, the input of every lateness model. Kept as an extract like ``order_facts``."""
    t = Tables.at(spark, path)
    if extract_path:
        return through_extract(spark, risk_features_frame(t), extract_path, "risk-features")
    return keep_extract(t, "risk-features", RISK_FEATURE_TABLES, risk_features_frame(t))


def known_risk_features(t: Tables, per_customer: DataFrame) -> DataFrame:
    """``risk_features`` from the kept extract, else computed, with the features of ``per_customer``."""
    rows = extract_or(t, "risk-features", RISK_FEATURE_TABLES, lambda t: risk_features_frame(t, per_customer))
    joined = set(per_customer.columns) <= set(rows.columns)
    return rows if joined else rows.join(per_customer, "customer_id", "left")


# ---------------------------------------------------------------------------------------------
# freight_facts

MEASURES = ("product_length_cm", "product_height_cm", "product_width_cm")


def freight_facts(spark: SparkSession, path: str, extract_path: str | None = None) -> DataFrame:
    """Weight, size, distance, freight and lateness of every item of ``shipment_facts``, for studying
    freight classes; written once as an extract and read back."""
    t = Tables.at(spark, path)
    sizes = t.products.select("product_id", *(whole_number(c).alias(c) for c in MEASURES))
    rows = shipment_rows(t).join(sizes, "product_id", "left").select(
        "order_id",
        "order_item_id",
        "product_weight_g",
        *MEASURES,
        "distance",
        "freight_value",
        late_flag().cast("int").alias("late"),
    )
    return through_extract(spark, rows, extract_path, "freight-facts")
