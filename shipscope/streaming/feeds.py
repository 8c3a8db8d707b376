"""Structured Streaming jobs over the order and review feeds.

Each job reads its feed as a file stream with the declared schema, keeps its progress and any
aggregate state in a checkpoint folder, and publishes every micro-batch with ``foreachBatch``
into a keyed table stored merge-on-read: batch ``e`` writes its rows to ``updates/epoch=e``
and the current table is the latest row per key across all epochs. Writes are proportional to the
batch, not to the table. A batch replayed after a failure adds the same rows again under the same
epoch, where taking one row per key drops them, so a restart neither loses nor doubles rows.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.functions.delivery import ARRIVAL, CARRIER, ESTIMATE, LIMIT, PURCHASE, delivered, on_time
from shipscope.functions.time import hours_fraction, month_start
from shipscope.session import checkpoint_root
from shipscope.sources.tables import SCHEMAS


FILES_PER_BATCH = 1000


def feed(spark: SparkSession, folder: str, name: str, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Stream export ``name`` from ``folder``: files, or folders of part files, named
    ``<name>*.parquet``, oldest first, with the export's declared schema. ``read_order`` sorts rows
    as the feed delivers them: by file time, file, and row within the file."""
    return (
        spark.readStream.schema(SCHEMAS[name])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{name}*.parquet")
        .withColumn(
            "read_order",
            F.struct("_metadata.file_modification_time", "_metadata.file_path", "_metadata.row_index"),
        )
    )


def feed_target(spark: SparkSession, folder: str, job: str) -> str:
    """The same folder under the checkpoint folder for each run of a job over one feed."""
    return f"{checkpoint_root(spark)}/{job}-{hashlib.sha256(folder.rstrip('/').encode()).hexdigest()[:16]}"


def _prefer_rocksdb(spark: SparkSession) -> None:
    # Large keyed state belongs on local disk, not in executor memory.
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or spark.conf.get(key).endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def _run(query_builder, checkpoint: str) -> None:
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise RuntimeError(str(q.exception()))


def latest_per_key(updates: DataFrame, key: list[str], order: list[str]) -> DataFrame:
    """The row with the largest ``order`` per key: one aggregate with ``max_by``."""
    payload = [c for c in updates.columns if c not in key]
    agg = updates.groupBy(*key).agg(F.max_by(F.struct(*payload), F.struct(*order)).alias("__row"))
    return agg.select(*key, "__row.*")


# ---------------------------------------------------------------------------------------------
# Order upsert


def order_upsert_table(spark: SparkSession, target: str) -> DataFrame:
    """The current orders table: the last-read row per order id across all published batches."""
    updates = spark.read.parquet(f"{target}/updates")
    cols = [f.name for f in SCHEMAS["order_headers"].fields]
    latest = latest_per_key(updates.select(*cols, "epoch", "read_order"), ["order_id"], ["epoch", "read_order"])
    return latest.select(*cols)


def streaming_order_upsert(
    spark: SparkSession, path: str, target: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Keep a typed orders table current from the order feed in ``path``: each batch keeps the
    last-read row per order id and is published to ``target``; NULL ids go to a quarantine.
    Returns the table after every available file has been processed."""
    target = (target or feed_target(spark, path, "orders-upsert")).rstrip("/")

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.where(F.col("order_id").isNull()).drop("read_order").withColumn("reason", F.lit("null_order_id")).write.mode("append").parquet(f"{target}/quarantine/epoch={epoch}")
        keyed = batch.where(F.col("order_id").isNotNull())
        latest = latest_per_key(keyed, ["order_id"], ["read_order"])
        latest.write.mode("append").parquet(f"{target}/updates/epoch={epoch}")

    stream = feed(spark, path, "order_headers", files_per_batch)
    _run(stream.writeStream.foreachBatch(publish), f"{target}/_checkpoint")
    return order_upsert_table(spark, target)


# ---------------------------------------------------------------------------------------------
# Monthly on-time rate


def streaming_monthly_otd(spark: SparkSession, path: str, target: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Maintain the monthly on-time delivery rate from the order feed: running counts per
    purchase month live in checkpointed state; every batch publishes the months it changed.
    No watermark, so a late row updates its month whenever it arrives."""
    target = (target or feed_target(spark, path, "monthly-otd")).rstrip("/")
    _prefer_rocksdb(spark)
    stream = feed(spark, path, "order_headers", files_per_batch)
    counts = (
        stream.where(delivered() & F.col(ARRIVAL).isNotNull() & F.col(ESTIMATE).isNotNull())
        .groupBy(month_start(PURCHASE).alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), F.count_if(on_time()).alias("on_time"))
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(f"{target}/updates/epoch={epoch}")

    _run(counts.writeStream.outputMode("update").foreachBatch(publish), f"{target}/_checkpoint")
    updates = spark.read.parquet(f"{target}/updates")
    latest = latest_per_key(updates.select("month", "orders", "on_time", "epoch"), ["month"], ["epoch"])
    return latest.select(
        "month",
        F.col("orders").cast("bigint"),
        F.col("on_time").cast("bigint"),
        (F.lit(100.0) * F.col("on_time") / F.col("orders")).alias("otd"),
    )


# ---------------------------------------------------------------------------------------------
# Review scores


def streaming_review_scores(spark: SparkSession, path: str, target: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """Maintain each order's review count and mean score from the review feed, ignoring rows
    that exactly repeat an earlier row (kept as de-duplication state across batches)."""
    target = (target or feed_target(spark, path, "review-scores")).rstrip("/")
    _prefer_rocksdb(spark)
    stream = feed(spark, path, "order_reviews", files_per_batch)
    cols = [f.name for f in SCHEMAS["order_reviews"].fields]
    scores = (
        stream.dropDuplicates(cols)
        .where(F.col("order_id").isNotNull())
        .groupBy("order_id")
        .agg(F.count(F.lit(1)).alias("reviews"), F.sum("review_score").alias("score_sum"), F.count("review_score").alias("scored"))
    )

    def publish(batch: DataFrame, epoch: int) -> None:
        batch.write.mode("append").parquet(f"{target}/updates/epoch={epoch}")

    _run(scores.writeStream.outputMode("update").foreachBatch(publish), f"{target}/_checkpoint")
    updates = spark.read.parquet(f"{target}/updates")
    latest = latest_per_key(updates.select("order_id", "reviews", "score_sum", "scored", "epoch"), ["order_id"], ["epoch"])
    return latest.select(
        "order_id",
        F.col("reviews").cast("bigint"),
        F.try_divide(F.col("score_sum").cast("double"), F.col("scored")).alias("avg_score"),
    )


# ---------------------------------------------------------------------------------------------
# Missed shipping limits


def streaming_missed_shipping_limits(
    spark: SparkSession, path: str, target: str | None = None, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """An alert for every item that its seller handed over after the shipping limit, from the order and
    item feeds in ``path``.

    Both sides of the join are kept as state for good, so an order and its items may come in any order
    and any time apart. Only rows that can still match are kept, with the columns that an alert needs.
    The file sink's log commits each batch once, so a restart neither loses nor repeats alerts.
    """
    target = (target or feed_target(spark, path, "missed-limits")).rstrip("/")
    _prefer_rocksdb(spark)
    orders = feed(spark, path, "order_headers", files_per_batch).select("order_id", CARRIER).where(F.col(CARRIER).isNotNull())
    items = (
        feed(spark, path, "order_items", files_per_batch)
        .select("order_id", "order_item_id", "seller_id", LIMIT)
        .where(F.col(LIMIT).isNotNull())
    )
    alerts = (
        items.join(orders, "order_id")
        .where(F.col(CARRIER) > F.col(LIMIT))
        .select("order_id", "order_item_id", "seller_id", LIMIT, CARRIER, hours_fraction(CARRIER, LIMIT).alias("hours_late"))
    )
    _run(alerts.writeStream.format("parquet").option("path", f"{target}/alerts"), f"{target}/_checkpoint")
    return spark.read.schema(alerts.schema).parquet(f"{target}/alerts")
