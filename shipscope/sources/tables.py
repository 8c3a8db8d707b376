"""Declared schemas of the nine marketplace exports and a lazy bundle that reads them.

Each table is stored as ``<root>/<name>.parquet``. Reads use a declared schema, so a file whose
columns drift fails loudly instead of silently changing types, and Catalyst prunes every read to
the columns a query uses and pushes its filters into the Parquet scan.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipscope.session import ensure_checkpoint_dir

MONEY = T.DecimalType(18, 2)
TS = T.TimestampNTZType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, T.StructType] = {
    "customers": _schema(
        ("customer_id", T.StringType()),
        ("customer_unique_id", T.StringType()),
        ("customer_zip_code_prefix", T.IntegerType()),
        ("customer_city", T.StringType()),
        ("customer_state", T.StringType()),
    ),
    "order_headers": _schema(
        ("order_id", T.StringType()),
        ("customer_id", T.StringType()),
        ("order_status", T.StringType()),
        ("order_purchase_timestamp", TS),
        ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS),
        ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS),
    ),
    "order_items": _schema(
        ("order_id", T.StringType()),
        ("order_item_id", T.IntegerType()),
        ("product_id", T.StringType()),
        ("seller_id", T.StringType()),
        ("shipping_limit_date", TS),
        ("price", MONEY),
        ("freight_value", MONEY),
    ),
    "order_payments": _schema(
        ("order_id", T.StringType()),
        ("payment_sequential", T.IntegerType()),
        ("payment_type", T.StringType()),
        ("payment_installments", T.IntegerType()),
        ("payment_value", MONEY),
    ),
    "order_reviews": _schema(
        ("review_id", T.StringType()),
        ("order_id", T.StringType()),
        ("review_score", T.IntegerType()),
        ("review_comment_title", T.StringType()),
        ("review_comment_message", T.StringType()),
        ("review_creation_date", TS),
        ("review_answer_timestamp", TS),
    ),
    "products": _schema(
        ("product_id", T.StringType()),
        ("product_category_name", T.StringType()),
        ("product_name_lenght", T.DoubleType()),
        ("product_description_lenght", T.DoubleType()),
        ("product_photos_qty", T.DoubleType()),
        ("product_weight_g", T.DoubleType()),
        ("product_length_cm", T.DoubleType()),
        ("product_height_cm", T.DoubleType()),
        ("product_width_cm", T.DoubleType()),
    ),
    "sellers": _schema(
        ("seller_id", T.StringType()),
        ("seller_zip_code_prefix", T.IntegerType()),
        ("seller_city", T.StringType()),
        ("seller_state", T.StringType()),
    ),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", T.IntegerType()),
        ("geolocation_lat", T.DoubleType()),
        ("geolocation_lng", T.DoubleType()),
        ("geolocation_city", T.StringType()),
        ("geolocation_state", T.StringType()),
    ),
    "category_translation": _schema(
        ("product_category_name", T.StringType()),
        ("product_category_name_english", T.StringType()),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)

# Dimension tables of a fixed universe (zip prefixes, categories) are broadcast to join them
# without shuffling the fact side, but only after a bounded count proves they are small.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_bounded(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast only when ``df`` provably holds at most ``max_rows`` rows.

    The check reads at most ``max_rows + 1`` rows. Beyond the bound the frame is returned as is
    and the planner picks a shuffle join (or adaptive execution converts it at run time).
    """
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


_ZIP_POINTS: dict[tuple, DataFrame] = {}


class Tables:
    """Lazy access to the nine exports under one root folder, plus shared conformed dimensions."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    @classmethod
    def at(cls, spark: SparkSession, root: str) -> "Tables":
        return cls(spark, root)

    def version(self, *names: str) -> tuple:
        """Changes when a file of the named tables is added, replaced or removed, or with the
        session. Only the file list is read. Results kept between calls use it as their key."""
        paths = [f"{self.root}/{name}.parquet" for name in names or TABLE_NAMES]
        files = self.spark.read.format("binaryFile").option("recursiveFileLookup", True).load(paths)
        state = files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("path", "modificationTime", "length"))).first()
        return (self.spark.sparkContext.applicationId, self.root, *state)

    def read(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(f"{self.root}/{name}.parquet")

    @property
    def customers(self) -> DataFrame:
        return self.read("customers")

    @property
    def orders(self) -> DataFrame:
        return self.read("order_headers")

    @property
    def items(self) -> DataFrame:
        return self.read("order_items")

    @property
    def payments(self) -> DataFrame:
        return self.read("order_payments")

    @property
    def reviews(self) -> DataFrame:
        return self.read("order_reviews")

    @property
    def products(self) -> DataFrame:
        return self.read("products")

    @property
    def sellers(self) -> DataFrame:
        return self.read("sellers")

    @property
    def geolocation(self) -> DataFrame:
        return self.read("geolocation")

    @property
    def translation(self) -> DataFrame:
        return self.read("category_translation")

    # Conformed pieces shared by many operators.

    @property
    def distinct_payments(self) -> DataFrame:
        """Payment rows with exact repeats counted once."""
        return self.payments.distinct()

    @property
    def distinct_reviews(self) -> DataFrame:
        """Review rows, exact repeats counted once, then without their comments: two reviews that
        differ only in a comment are two."""
        return self.reviews.distinct().drop("review_comment_title", "review_comment_message")

    @cached_property
    def zip_points(self) -> DataFrame:
        """One point per zip prefix: exact median latitude and longitude of its raw points.

        The zip universe is fixed, so the result is broadcast when its size check passes.
        """
        from shipscope.operators.loading import consolidate_geolocation_frame

        # Every distance query reads these points: they are stored once for each state of the table.
        key = self.version("geolocation")
        if key not in _ZIP_POINTS:
            ensure_checkpoint_dir(self.spark)
            points = consolidate_geolocation_frame(self.geolocation)
            _ZIP_POINTS[key] = points.select("zip_code_prefix", "latitude", "longitude").checkpoint()
        return broadcast_if_bounded(_ZIP_POINTS[key])

    @cached_property
    def category_names(self) -> DataFrame:
        """``product_category_name`` to its English name, size-checked for broadcast."""
        return broadcast_if_bounded(
            self.translation.select("product_category_name", "product_category_name_english")
        )

    @cached_property
    def seller_dim(self) -> DataFrame:
        """Sellers, broadcast when the size check passes (the table grows with the market)."""
        return broadcast_if_bounded(self.sellers)

    @cached_property
    def product_dim(self) -> DataFrame:
        """``product_categories``, broadcast when the size check passes."""
        return broadcast_if_bounded(self.product_categories)

    @property
    def product_categories(self) -> DataFrame:
        """``product_id``, English category (else the original), and weight as an integer."""
        from shipscope.functions.conform import whole_number

        return (
            self.products.join(self.category_names, "product_category_name", "left")
            .select(
                "product_id",
                F.coalesce("product_category_name_english", "product_category_name").alias("category"),
                whole_number("product_weight_g").alias("product_weight_g"),
            )
        )
