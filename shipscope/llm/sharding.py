"""Shards that all carry the corpus's mixture of sources. Only Spark's own functions are used."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.llm.common import documents, durable, whole_text
from shipscope.llm.ranks import positions, unit_hash
from shipscope.session import scratch_path


def interleave(rows: DataFrame, stratum: str, shards: int, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` (from 0) and ``slot`` (its place there, from 0).

    Rows are shuffled by seed within each stratum. A row's fractional rank is its place there, and a
    random part of the step to the next, over the stratum's size; sorting by it interleaves the strata in proportion, and cutting that order
    into equal runs gives every shard the mixture of the whole. Shard sizes differ by one row at
    most, as does each stratum's share of a shard. A null stratum is one of its own; repeated rows
    each get a slot. Existing columns keep their names and values, except ``shard`` and ``slot``.
    Places are found without the data, which moves once, to meet them.
    """
    kept = [c for c in rows.columns if c.lower() not in ("shard", "slot")]
    path = scratch_path(rows.sparkSession, "rows")
    rows.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("data"),
        F.coalesce(F.concat(F.lit("="), F.col(stratum).cast("string")), F.lit("")).alias("stratum"),
        F.monotonically_increasing_id().alias("row"),
        unit_hash(*(F.col(f"`{c}`") for c in kept), seed=seed).alias("shuffled"),
    ).write.option("compression", "zstd").parquet(path)
    stored = rows.sparkSession.read.parquet(path)
    ranked = positions(stored.select("stratum", "row", "shuffled"), "stratum", "shuffled", ["row"]).select(
        "row",
        F.lit(0).alias("all"),
        F.xxhash64(F.lit(seed), "stratum").alias("turn"),
        ((F.col("place") + F.col("shuffled")) / F.col("group_rows")).alias("fraction"),
    )
    placed = positions(durable(ranked), "all", "fraction", ["turn", "row"]).withColumn(
        "shard", F.expr(f"place * {shards} div group_rows")
    )
    first = F.expr(f"(shard * group_rows + {shards - 1}) div {shards}")
    places = placed.select("row", F.col("shard").cast("int").alias("shard"), (F.col("place") - first).alias("slot"))
    return stored.select("row", "data").join(places, "row").select(
        *(F.col("data").getField(c).alias(c) for c in kept), "shard", "slot"
    )


def balanced_shards(spark: SparkSession, folder: str, shards: int = 16) -> DataFrame:
    """The documents written as shards of equal row counts and an equal mixture of sources.

    Each shard is a folder ``shard=s`` of whole documents with their ``slot``, under a new folder in the
    checkpoint root. Returned are the place, size and check sum of every document read from there.
    """
    path = scratch_path(spark, "shards")
    dealt = interleave(documents(spark, folder), "source", shards)
    dealt.write.partitionBy("shard").option("compression", "zstd").parquet(path)
    text = whole_text()
    return spark.read.schema(dealt.schema).parquet(path).select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )
