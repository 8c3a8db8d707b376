"""Data-quality audits: profiles, repeated rows and keys, dangling references, payment
reconciliation, and gaps in the order timeline.

Every audit is an aggregate or a semi/anti join; none collects rows to the driver. Per-order
money is aggregated per child table first, so a join never multiplies an amount.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.functions.conform import standardize_city
from shipscope.functions.delivery import ARRIVAL, CARRIER, ESTIMATE, PURCHASE, APPROVED, delivered
from shipscope.operators.facts import item_totals_per_order, paid_per_order
from shipscope.sources.tables import SCHEMAS, Tables


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


# ---------------------------------------------------------------------------------------------
# Profiles


def column_profile(spark: SparkSession, path: str) -> DataFrame:
    """Per table and column: type as read, rows, non-NULL values, exact distinct non-NULL values
    and whether NULLs occur. One aggregate pass per table."""
    t = Tables.at(spark, path)
    frames = []
    for name in SCHEMAS:
        df = t.read(name)
        aggs = [F.count(F.lit(1)).alias("__rows")]
        for f in df.schema.fields:
            aggs.append(F.count(F.col(f.name)).alias(f"nn__{f.name}"))
            aggs.append(F.count_distinct(F.col(f.name)).alias(f"nd__{f.name}"))
        wide = df.agg(*aggs)
        stacked = wide.select(
            F.lit(name).alias("table_name"),
            F.col("__rows").alias("row_count"),
            F.explode(
                F.array(
                    *[
                        F.struct(
                            F.lit(f.name).alias("column_name"),
                            F.lit(f.dataType.simpleString()).alias("data_type"),
                            F.col(f"nn__{f.name}").alias("non_null"),
                            F.col(f"nd__{f.name}").alias("distinct_values"),
                        )
                        for f in df.schema.fields
                    ]
                )
            ).alias("c"),
        )
        frames.append(
            stacked.select(
                "table_name",
                "c.column_name",
                "c.data_type",
                F.col("row_count").cast("bigint").alias("row_count"),
                F.col("c.non_null").cast("bigint").alias("non_null"),
                F.col("c.distinct_values").cast("bigint").alias("distinct_values"),
                (F.col("c.non_null") < F.col("row_count")).alias("has_null"),
            )
        )
    return _union_all(frames)


def duplicate_row_count(spark: SparkSession, path: str) -> DataFrame:
    """Per table: rows, and rows that repeat an earlier row in full (NULLs equal NULLs)."""
    t = Tables.at(spark, path)
    frames = []
    for name in SCHEMAS:
        df = t.read(name)
        per_row = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__n"))
        frames.append(
            per_row.agg(
                F.lit(name).alias("table_name"),
                F.coalesce(F.sum("__n"), F.lit(0)).cast("bigint").alias("rows"),
                F.coalesce(F.sum(F.col("__n") - 1), F.lit(0)).cast("bigint").alias("duplicate_rows"),
            )
        )
    return _union_all(frames)


CHECKED_KEYS = [
    ("customers", ["customer_id"]),
    ("order_headers", ["order_id"]),
    ("order_items", ["order_id", "order_item_id"]),
    ("order_payments", ["order_id", "payment_sequential"]),
    ("order_reviews", ["review_id"]),
    ("order_reviews", ["review_id", "order_id"]),
    ("products", ["product_id"]),
    ("sellers", ["seller_id"]),
    ("category_translation", ["product_category_name"]),
]


def duplicate_keys_frame(df: DataFrame, table: str, key: list[str]) -> DataFrame:
    """Key values occurring in more than one row, with counts; NULL parts group together."""
    counts = df.groupBy(*key).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") > 1)
    value = F.concat_ws("|", *[F.coalesce(F.col(k).cast("string"), F.lit("")) for k in key])
    return counts.select(
        F.lit(table).alias("table_name"),
        F.lit(",".join(key)).alias("key_columns"),
        value.alias("key_value"),
        F.col("occurrences").cast("bigint").alias("occurrences"),
    )


def duplicate_keys(spark: SparkSession, path: str) -> DataFrame:
    """Key values that occur more than once in each table's intended key, with counts."""
    t = Tables.at(spark, path)
    return _union_all([duplicate_keys_frame(t.read(name), name, key) for name, key in CHECKED_KEYS])


def repeated_review_ids(spark: SparkSession, path: str) -> DataFrame:
    """Full review rows (without comments) whose review_id occurs in more than one row."""
    reviews = Tables.at(spark, path).reviews.drop("review_comment_title", "review_comment_message")
    repeated = (
        reviews.where(F.col("review_id").isNotNull())
        .groupBy("review_id")
        .agg(F.count(F.lit(1)).alias("n"))
        .where(F.col("n") > 1)
        .select("review_id")
    )
    return reviews.join(repeated, "review_id", "left_semi")


def persons_with_many_customer_ids(spark: SparkSession, path: str) -> DataFrame:
    """Customer rows of people who have more than one distinct customer id, with the count."""
    c = Tables.at(spark, path).customers.where(F.col("customer_unique_id").isNotNull())
    many = (
        c.groupBy("customer_unique_id")
        .agg(F.count_distinct("customer_id").alias("customer_ids"))
        .where(F.col("customer_ids") > 1)
    )
    return c.join(many, "customer_unique_id").select(
        "customer_unique_id", "customer_id", "customer_zip_code_prefix", F.col("customer_ids").cast("bigint")
    )


def customer_ids_with_several_orders(spark: SparkSession, path: str) -> DataFrame:
    """Customer ids that appear on more than one distinct order, with the number of orders.

    A customer id is issued per order, so any row here is a key defect in the order headers."""
    o = Tables.at(spark, path).orders.where(F.col("customer_id").isNotNull())
    return one_to_many(o, "customer_id", "order_id", count_as="orders")


# ---------------------------------------------------------------------------------------------
# Exploration helpers over any DataFrame


def preview(df: DataFrame, key: str | list[str], n: int = 5, cols: list[str] | None = None) -> DataFrame:
    """The first ``n`` rows in key order (a stable sample to eyeball a table)."""
    keys = [key] if isinstance(key, str) else list(key)
    return (df.select(*cols) if cols else df).orderBy(*[F.col(k).asc_nulls_last() for k in keys]).limit(n)


def rows_missing(df: DataFrame, col: str, negate: bool = False) -> DataFrame:
    """Rows where ``col`` is NULL (or, with ``negate``, where it is present)."""
    return df.where(F.col(col).isNotNull() if negate else F.col(col).isNull())


def one_to_many(df: DataFrame, key: str, value: str, count_as: str = "values") -> DataFrame:
    """Keys holding more than one distinct non-NULL ``value``, with that count. One grouped
    aggregate: partial aggregation dedupes (key, value) before the shuffle."""
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count_distinct(value).cast("bigint").alias(count_as))
        .where(F.col(count_as) > 1)
    )


def distinct_counts(df: DataFrame, cols: list[str], count_null: bool = False) -> DataFrame:
    """Exact number of distinct values per column; with ``count_null`` a present NULL counts as
    one more value. One aggregate pass."""
    aggs = []
    for c in cols:
        aggs.append(F.count_distinct(c).alias(f"d__{c}"))
        aggs.append(F.max(F.col(c).isNull().cast("int")).alias(f"n__{c}"))
    wide = df.agg(*aggs)
    structs = [
        F.struct(
            F.lit(c).alias("column_name"),
            (F.col(f"d__{c}") + (F.coalesce(F.col(f"n__{c}"), F.lit(0)) if count_null else F.lit(0))).cast("bigint").alias("distinct_values"),
        )
        for c in cols
    ]
    return wide.select(F.inline(F.array(*structs)))


def lookup(df: DataFrame, **equals) -> DataFrame:
    """Rows whose columns equal the given values (pushed down to the scan as filters)."""
    cond = F.lit(True)
    for c, v in equals.items():
        cond = cond & (F.col(c) == F.lit(v))
    return df.where(cond)


def untranslated_categories(spark: SparkSession, path: str) -> DataFrame:
    """Distinct product categories, NULL included, with no exactly equal translation row."""
    t = Tables.at(spark, path)
    per_cat = t.products.groupBy("product_category_name").agg(F.count(F.lit(1)).alias("products"))
    known = t.translation.select("product_category_name").where(F.col("product_category_name").isNotNull())
    return per_cat.join(known, "product_category_name", "left_anti")


def timestamp_null_funnel(spark: SparkSession, path: str) -> DataFrame:
    """Per order status: orders and how many lack each of the five timeline timestamps."""
    o = Tables.at(spark, path).orders
    return o.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count_if(F.col(PURCHASE).isNull()).alias("null_purchase"),
        F.count_if(F.col(APPROVED).isNull()).alias("null_approved"),
        F.count_if(F.col(CARRIER).isNull()).alias("null_carrier"),
        F.count_if(F.col(ARRIVAL).isNull()).alias("null_arrival"),
        F.count_if(F.col(ESTIMATE).isNull()).alias("null_estimate"),
    )


def orders_without_items(spark: SparkSession, path: str) -> DataFrame:
    """Orders whose id matches no item row."""
    t = Tables.at(spark, path)
    return t.orders.join(t.items.select("order_id"), "order_id", "left_anti").select(
        "order_id", "order_status", PURCHASE
    )


# Documented relationships: (child table, child column, parent table, parent column).
RELATIONSHIPS = [
    ("order_headers", "customer_id", "customers", "customer_id"),
    ("order_items", "order_id", "order_headers", "order_id"),
    ("order_payments", "order_id", "order_headers", "order_id"),
    ("order_reviews", "order_id", "order_headers", "order_id"),
    ("order_items", "product_id", "products", "product_id"),
    ("order_items", "seller_id", "sellers", "seller_id"),
    ("customers", "customer_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("sellers", "seller_zip_code_prefix", "geolocation", "geolocation_zip_code_prefix"),
    ("products", "product_category_name", "category_translation", "product_category_name"),
]


def orphan_keys(spark: SparkSession, path: str) -> DataFrame:
    """Per documented relationship: child rows, NULL references, and non-NULL references that
    match no parent row. Parents are reduced to distinct keys before the anti join."""
    t = Tables.at(spark, path)
    frames = []
    for child, col, parent, pcol in RELATIONSHIPS:
        c = t.read(child).select(F.col(col).alias("__ref"))
        parents = t.read(parent).select(F.col(pcol).alias("__ref")).where(F.col("__ref").isNotNull()).distinct()
        orphans = c.where(F.col("__ref").isNotNull()).join(parents, "__ref", "left_anti")
        counts = c.select(F.lit(1).alias("rows"), F.col("__ref").isNull().cast("int").alias("nulls"), F.lit(0).alias("orph"))
        counts = counts.unionByName(orphans.select(F.lit(0).alias("rows"), F.lit(0).alias("nulls"), F.lit(1).alias("orph")))
        frames.append(
            counts.agg(
                F.lit(f"{child}.{col}").alias("relationship"),
                F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("child_rows"),
                F.coalesce(F.sum("nulls"), F.lit(0)).cast("bigint").alias("null_refs"),
                F.coalesce(F.sum("orph"), F.lit(0)).cast("bigint").alias("orphan_rows"),
            )
        )
    return _union_all(frames)


def standardized_cities(spark: SparkSession, path: str) -> DataFrame:
    """Every raw city spelling in customers, sellers and geolocation with its standard form
    (lower case, no diacritics, trimmed, single spaces) and its number of uses."""
    t = Tables.at(spark, path)
    raw = (
        t.customers.select(F.col("customer_city").alias("raw_city"))
        .unionByName(t.sellers.select(F.col("seller_city").alias("raw_city")))
        .unionByName(t.geolocation.select(F.col("geolocation_city").alias("raw_city")))
        .where(F.col("raw_city").isNotNull())
    )
    return raw.groupBy("raw_city").agg(F.count(F.lit(1)).alias("uses")).select(
        "raw_city", standardize_city("raw_city").alias("city"), "uses"
    )


# ---------------------------------------------------------------------------------------------
# Payment reconciliation


def order_payment_totals(spark: SparkSession, path: str, by: str = "price", n: int = 20) -> DataFrame:
    """Top ``n`` orders by item price (or by cost): price, freight, cost, amount paid, most
    instalments and number of payment types; orders with items and payments above 0."""
    t = Tables.at(spark, path)
    items = item_totals_per_order(t)
    pays = t.distinct_payments.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(
        F.sum("payment_value").alias("paid"),
        F.max("payment_installments").alias("max_installments"),
        F.count_distinct("payment_type").alias("payment_types"),
    )
    rows = (
        t.orders.select("order_id")
        .join(items, "order_id")
        .join(pays, "order_id")
        .where(F.col("paid") > 0)
        .select(
            "order_id",
            F.col("price").cast("decimal(28,2)").alias("price"),
            F.col("freight").cast("decimal(28,2)").alias("freight"),
            (F.col("price") + F.col("freight")).cast("decimal(28,2)").alias("cost"),
            F.col("paid").cast("decimal(28,2)").alias("paid"),
            F.col("max_installments").cast("int").alias("max_installments"),
            F.col("payment_types").cast("bigint").alias("payment_types"),
        )
    )
    if by not in ("price", "cost"):
        raise ValueError("by must be 'price' or 'cost'")
    return rows.orderBy(F.col(by).desc(), F.col("order_id").asc()).limit(n)


def _delivered_cost_paid(t: Tables) -> DataFrame:
    items = t.items.groupBy("order_id").agg(F.sum(F.col("price") + F.col("freight_value")).alias("cost"))
    return (
        t.orders.where(delivered())
        .select("order_id")
        .join(items, "order_id", "left")
        .join(paid_per_order(t), "order_id", "left")
    )


def underpaid_orders(spark: SparkSession, path: str, ratio: float = 0.8, n: int = 10) -> DataFrame:
    """Delivered orders with items whose payments fall below ``ratio`` of item price plus
    freight, the ``n`` costliest first."""
    rows = _delivered_cost_paid(Tables.at(spark, path)).where(F.col("cost").isNotNull())
    paid = F.coalesce(F.col("paid"), F.lit(0).cast("decimal(28,2)"))
    rows = rows.select(
        "order_id",
        F.col("cost").cast("decimal(28,2)").alias("cost"),
        paid.cast("decimal(28,2)").alias("paid"),
    ).where(F.col("paid") < F.col("cost") * F.lit(ratio).cast("decimal(10,4)"))
    out = rows.withColumn("paid_share", F.try_divide(F.col("paid").cast("double"), F.col("cost").cast("double")))
    return out.orderBy(F.col("cost").desc(), F.col("order_id").asc()).limit(n)


def payment_reconciliation(spark: SparkSession, path: str, tolerance: float | None = 50, n: int = 10) -> DataFrame:
    """Delivered orders whose amount paid differs from item cost by more than ``tolerance``
    (all when it is None), the ``n`` costliest first."""
    rows = _delivered_cost_paid(Tables.at(spark, path))
    zero = F.lit(0).cast("decimal(28,2)")
    rows = rows.select(
        "order_id",
        F.coalesce(F.col("cost"), zero).cast("decimal(28,2)").alias("cost"),
        F.coalesce(F.col("paid"), zero).cast("decimal(28,2)").alias("paid"),
    ).withColumn("difference", (F.col("paid") - F.col("cost")).cast("decimal(28,2)"))
    if tolerance is not None:
        rows = rows.where(F.abs(F.col("difference")) > F.lit(tolerance))
    return rows.orderBy(F.col("cost").desc(), F.col("order_id").asc()).limit(n)
