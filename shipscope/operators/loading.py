"""Loading: raw exports to eight typed, validated tables.

The flow is: read each raw export with a declared schema, keep a staging copy, validate keys,
quarantine rejected rows with a reason, conform types, and write the typed tables. Every load goes to
a new folder, so one that stops half-way leaves earlier tables as they were.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shipscope.functions.conform import whole_number
from shipscope.operators.stats import exact_quantiles
from shipscope.session import checkpoint_root
from shipscope.sources.extracts import through_extract
from shipscope.sources.raw import read_raw
from shipscope.sources.tables import SCHEMAS, broadcast_if_bounded
from shipscope.sources.versions import new_folder, newest, publish

# Raw export, typed table, and the typed table's declared key (None: no key).
TYPED_TABLES = [
    ("customers", "customers", ["customer_id"]),
    ("order_headers", "orders", ["order_id"]),
    ("order_items", "order_items", ["order_id", "order_item_id"]),
    ("products", "products", ["product_id"]),
    ("sellers", "sellers", ["seller_id"]),
    ("geolocation", "geolocation", None),
    ("order_reviews", "reviews", None),
    ("order_payments", "payments", None),
]

# Category translations known to be missing from the marketplace's translation export:
# (original category name, English name).
MISSING_TRANSLATIONS = [
    ("portateis_cozinha_e_preparadores_de_alimentos", "portable_kitchen_and_food_preparators"),
    ("pc_gamer", "pc_gamer"),
]

PRODUCT_INT_COLUMNS = [
    ("product_name_lenght", "product_name_length"),
    ("product_description_lenght", "product_description_length"),
    ("product_photos_qty", "product_photos_qty"),
    ("product_weight_g", "product_weight_g"),
    ("product_length_cm", "product_length_cm"),
    ("product_height_cm", "product_height_cm"),
    ("product_width_cm", "product_width_cm"),
]


# ---------------------------------------------------------------------------------------------
# Geolocation


def consolidate_geolocation_frame(geolocation: DataFrame) -> DataFrame:
    """One row per non-NULL zip prefix: exact median latitude and longitude (linear
    interpolation for even counts, repeated points counted) and the most frequent city and
    state, ties to the smallest value in binary order. All four are computed independently.

    Medians come from ``exact_quantiles`` over (zip, coordinate) groups, so a zip holding a
    large share of the points never lands whole in one task; ``mode`` aggregates partially on
    the map side (counts per zip and name), and names per zip are few.
    """
    pts = geolocation.where(F.col("geolocation_zip_code_prefix").isNotNull()).select(
        F.col("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").cast("double").alias("lat"),
        F.col("geolocation_lng").cast("double").alias("lng"),
        "geolocation_city",
        "geolocation_state",
    )
    coords = pts.select(
        "zip_code_prefix", F.stack(F.lit(2), F.lit("lat"), F.col("lat"), F.lit("lng"), F.col("lng")).alias("coord", "value")
    )
    medians = exact_quantiles(coords, "value", [0.5], ["zip_code_prefix", "coord"]).groupBy("zip_code_prefix").agg(
        F.max(F.when(F.col("coord") == "lat", F.col("quantile"))).alias("latitude"),
        F.max(F.when(F.col("coord") == "lng", F.col("quantile"))).alias("longitude"),
    )
    names = pts.groupBy("zip_code_prefix").agg(
        F.mode("geolocation_city", deterministic=True).alias("city"),
        F.mode("geolocation_state", deterministic=True).alias("state"),
    )
    return names.join(medians, "zip_code_prefix", "left").select("zip_code_prefix", "latitude", "longitude", "city", "state")


def consolidate_geolocation(spark: SparkSession, path: str) -> DataFrame:
    """Raw geolocation points reduced to one median point, modal city and modal state per zip."""
    return consolidate_geolocation_frame(read_raw(spark, path, "geolocation"))


# ---------------------------------------------------------------------------------------------
# Products and category translation


def add_missing_translations(translation: DataFrame) -> DataFrame:
    """Append the two known missing categories, only where absent, so a rerun changes nothing."""
    spark = translation.sparkSession
    extra = spark.createDataFrame(MISSING_TRANSLATIONS, SCHEMAS["category_translation"])
    return translation.unionByName(extra.join(translation, "product_category_name", "left_anti"))


def translate_products_frame(products: DataFrame, translation: DataFrame) -> DataFrame:
    """English category (exact match, else the original; NULL stays NULL), corrected attribute
    names, and whole-number attributes as integers."""
    names = translation.select(
        "product_category_name",
        F.col("product_category_name_english").alias("__english"),
        F.count(F.lit(1)).over(_by_name()).alias("__copies"),
    )
    guarded = names.select(
        "product_category_name",
        F.when(F.col("__copies") == 1, F.col("__english"))
        .otherwise(F.raise_error(F.lit("category_translation has several rows for one name")))
        .alias("__english"),
    )
    joined = products.join(broadcast_if_bounded(guarded), "product_category_name", "left")
    return joined.select(
        "product_id",
        F.coalesce("__english", "product_category_name").alias("product_category_name"),
        *[whole_number(src).alias(dst) for src, dst in PRODUCT_INT_COLUMNS],
    )


def _by_name():
    from pyspark.sql import Window

    return Window.partitionBy("product_category_name")


def translate_product_categories(spark: SparkSession, path: str) -> DataFrame:
    """Products conformed: English category name with fallback (after adding the two missing
    translations), corrected column names and integer attributes."""
    translation = add_missing_translations(read_raw(spark, path, "category_translation"))
    return translate_products_frame(read_raw(spark, path, "products"), translation)


# ---------------------------------------------------------------------------------------------
# Key validation


def part_by_key(rows: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """The rows whose key is theirs alone, and those that share it; keys have no NULL part.

    The shared keys are stored first. If they are few they are broadcast, and no whole row is shuffled.
    """
    shared = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select(*key)
    shared = through_extract(rows.sparkSession, shared, None, "shared-keys")
    return rows.join(shared, key, "left_anti"), rows.join(shared, key, "left_semi")


def split_by_key(df: DataFrame, key: list[str]) -> tuple[DataFrame, DataFrame]:
    """Split rows into (kept, rejected-with-reason) by a declared key.

    Rejected: a NULL key part ('null_key'); a later exact repeat of a row ('repeated_row'); every
    row of a key that occurs with different values ('conflicting_key'). Only rows that share a key are
    compared, with aggregates and semi joins, never a window over a key's rows.
    """
    null_key = None
    for c in key:
        cond = F.col(c).isNull()
        null_key = cond if null_key is None else null_key | cond
    alone, keyed = part_by_key(df.where(~null_key), key)
    distinct_rows = keyed.distinct()
    variants = distinct_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("__variants"))
    clean_keys = variants.where(F.col("__variants") == 1).select(*key)
    conflict_keys = variants.where(F.col("__variants") > 1).select(*key)
    kept = alone.unionByName(distinct_rows.join(clean_keys, key, "left_semi")).select(*df.columns)
    counted = keyed.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
    repeats = (
        counted.join(clean_keys, key, "left_semi")
        .where(F.col("__copies") > 1)
        .select(*df.columns, F.explode(F.sequence(F.lit(2), F.col("__copies"))).alias("__n"))
        .drop("__n")
        .withColumn("reason", F.lit("repeated_row"))
    )
    conflicts = keyed.join(conflict_keys, key, "left_semi").withColumn("reason", F.lit("conflicting_key"))
    nulls = df.where(null_key).withColumn("reason", F.lit("null_key"))
    rejected = nulls.unionByName(repeats).unionByName(conflicts)
    return kept, rejected


def conform_table(name: str, df: DataFrame, translation: DataFrame | None = None) -> DataFrame:
    """Project and cast one staged table to its typed form."""
    if name == "products":
        return translate_products_frame(df, translation)
    if name == "geolocation":
        return consolidate_geolocation_frame(df)
    if name == "order_reviews":
        return df.drop("review_comment_title", "review_comment_message")
    return df


def _warehouse(spark: SparkSession, name: str) -> str:
    return f"{checkpoint_root(spark)}/{name}"


def loaded_table(spark: SparkSession, name: str, target: str | None = None) -> DataFrame:
    """A table of the newest complete load: ``typed/orders``, ``staging/customers``, ``quarantine/sellers``..."""
    warehouse = target or _warehouse(spark, "typed-tables")
    folder = newest(spark, warehouse)
    if folder is None:
        raise ValueError(f"no load has been completed in {warehouse}")
    return spark.read.parquet(f"{folder}/{name}")


def load_typed_tables(
    spark: SparkSession, path: str, target: str | None = None, raw_format: str = "parquet"
) -> DataFrame:
    """Load the nine raw exports under ``path`` into eight typed tables, replacing an earlier load.

    Writes ``staging/<export>``, ``quarantine/<table>`` (rejected rows with a reason) and
    ``typed/<table>``, and returns one report row per typed table: rows read, rows written and rows
    rejected. All go to a new folder under ``target``, by default ``typed-tables`` under the session's
    checkpoint folder. ``loaded_table`` reads from the newest load that was completed, so a load that
    stops half-way changes nothing.
    """
    warehouse = target or _warehouse(spark, "typed-tables")
    target = new_folder(warehouse)
    staged = {}
    for raw in list(SCHEMAS):
        df = read_raw(spark, path, raw, fmt=raw_format)
        df.write.parquet(f"{target}/staging/{raw}")
        staged[raw] = spark.read.schema(SCHEMAS[raw]).parquet(f"{target}/staging/{raw}")
    translation = add_missing_translations(staged["category_translation"])
    reports = []
    for raw, typed, key in TYPED_TABLES:
        src = staged[raw]
        if key is not None:
            kept, rejected = split_by_key(src, key)
            rejected.write.parquet(f"{target}/quarantine/{typed}")
        else:
            kept = src
        conform_table(raw, kept, translation).write.parquet(f"{target}/typed/{typed}")
        written = spark.read.parquet(f"{target}/typed/{typed}")
        # Counted without a group key, an empty table still has its row in the report.
        counts = src.agg(F.count(F.lit(1)).alias("r"), F.lit(0).alias("w")).unionByName(
            written.agg(F.lit(0).alias("r"), F.count(F.lit(1)).alias("w"))
        )
        reports.append(counts.select(F.lit(typed).alias("table_name"), "r", "w", F.lit(key is not None).alias("keyed")))
    publish(spark, warehouse, target)
    union = reports[0]
    for r in reports[1:]:
        union = union.unionByName(r)
    summary = union.groupBy("table_name", "keyed").agg(
        F.sum("r").cast("bigint").alias("rows_read"), F.sum("w").cast("bigint").alias("rows_written")
    )
    return summary.select(
        "table_name",
        "rows_read",
        "rows_written",
        F.when(F.col("keyed"), F.col("rows_read") - F.col("rows_written")).otherwise(F.lit(0)).cast("bigint").alias(
            "rows_rejected"
        ),
    )


def column_figures(table: DataFrame, name: str) -> DataFrame:
    """Per column of ``table``: rows, non-NULL and distinct values, and characters in all its texts.

    Values are counted per column first, so a value that fills a column is one row when shuffled.
    """
    texts = {f.name for f in table.schema.fields if isinstance(f.dataType, T.StringType)}
    pairs = [x for c in table.columns for x in (F.lit(c), F.col(c).cast("string"))]
    values = table.select(F.stack(F.lit(len(table.columns)), *pairs).alias("column_name", "value"))
    counted = values.groupBy("column_name", "value").agg(F.count("*").alias("n"))
    present = F.when(F.col("value").isNotNull(), F.col("n"))
    figures = counted.groupBy("column_name").agg(
        F.sum("n").alias("row_count"),
        F.sum(present).alias("non_null"),
        F.count("value").alias("distinct_values"),
        F.sum(F.length("value") * F.col("n")).alias("characters"),
    )
    columns = table.sparkSession.createDataFrame([(c, c in texts) for c in table.columns], "column_name string, is_text boolean")
    zero = lambda c: F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
    return columns.join(figures, "column_name", "left").select(
        F.lit(name).alias("table_name"),
        "column_name",
        *map(zero, ("row_count", "non_null", "distinct_values")),
        F.when(F.col("is_text"), F.coalesce("characters", F.lit(0))).cast("bigint").alias("characters"),
    )


def load_csv_exports(spark: SparkSession, path: str, target: str | None = None) -> DataFrame:
    """Load the nine exports from ``<path>/<name>.csv`` into typed staging tables, and report on each of
    their columns, to compare with the figures of the system that they came from.

    Each load goes to a new folder under ``target``, by default ``csv-tables`` under the checkpoint
    folder. Only once all nine tables are there does it replace an earlier one, for ``loaded_table`` with
    that target and for the session's views ``staging_<name>``. So nobody sees half a load.
    """
    warehouse = target or _warehouse(spark, "csv-tables")
    target = new_folder(warehouse)
    for name in SCHEMAS:
        read_raw(spark, path, name, fmt="csv").write.parquet(f"{target}/{name}")
    publish(spark, warehouse, target)
    found = []
    for name, schema in SCHEMAS.items():
        table = spark.read.schema(schema).parquet(f"{target}/{name}")
        table.createOrReplaceTempView(f"staging_{name}")
        found.append(column_figures(table, name))
    return reduce(DataFrame.unionByName, found)
