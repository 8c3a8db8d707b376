"""Credentials in texts, told apart by how widely each one is copied.

A key that many owners publish is an example from a manual; one that a single owner publishes looks
live. Every candidate is hashed and counted over the distinct repositories and owners of the whole
corpus. Only Spark's own functions are used.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shipscope.llm.common import documents, durable, whole_text
from shipscope.llm.spans import apart, hits, named, spans, written

ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS_KEY = r"AKIA[A-Z0-9]{12,}"
HEX = r"(?<![0-9a-f])[0-9a-f]{32,}"
#: A long run of letters and digits, the digits within reach of its start.
OPAQUE = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_=-]*+[0-9])[A-Za-z0-9+/_=-]{%d,}"
KINDS = ("assign", "access", "hex", "owned")


def find_secrets(
    docs: DataFrame,
    owner: str = "source",
    repository: str = "doc_id",
    example_owners: int = 3,
    length: int = 20,
    digits: int = 4,
    characters: int = 10,
) -> DataFrame:
    """One row per document: ``doc_id``, ``found`` (its spans), ``live`` and ``examples`` (counts).

    ``found`` is an array of (start, order, end, kind, value, owners, repositories), sorted by
    start. Assignments, access keys and long hex strings are always reported. Other opaque strings
    are reported as ``owned`` if fewer than ``example_owners`` owners have them; these are runs of at
    least ``length`` letters and digits, with ``digits`` digits and ``characters`` different characters
    at least, which leaves out words and plain numbers. A candidate with ``example_owners`` owners or
    more counts under ``examples``, else under ``live``.

    A null text has no spans; a null owner or repository counts as one of its own. Repeated rows
    each get a row and share their repository. Columns beyond those named are not read.
    """
    plain = docs.select("doc_id", F.col(owner).alias("owner"), F.col(repository).alias("repository"), whole_text().alias("text"))
    patterns = (ASSIGNED, ACCESS_KEY, HEX, OPAQUE % length)
    found = F.concat(*(hits(F.col("text"), kind, pattern) for kind, pattern in enumerate(patterns)))
    scanned = durable(plain.withColumn("hits", found).withColumn("row", F.monotonically_increasing_id()).drop("text"))
    assigned, owned = F.col("kind") == KINDS.index("assign"), F.col("kind") == KINDS.index("owned")
    value = F.col("value")
    mixed = (F.length(F.regexp_replace(value, "[^0-9]", "")) >= digits) & (F.size(F.array_distinct(F.split(value, ""))) >= characters)
    valid = spans(scanned, "owner", "repository").withColumn("value", F.when(assigned, F.regexp_extract(value, ASSIGNED, 1)).otherwise(value))
    valid = valid.where(F.when(assigned, F.length(value) >= 8).when(owned, mixed).otherwise(True))
    candidates = durable(apart(valid, ~owned).withColumn("hash", F.sha2(value, 256)))
    counts = (
        candidates.select("hash", "owner", "repository")
        .distinct()
        .groupBy("hash", "owner")
        .agg(F.count("*").alias("n"))
        .groupBy("hash")
        .agg(F.count("*").alias("owners"), F.sum("n").alias("repositories"))
    )
    example = F.col("owners") >= example_owners
    span = F.struct("start", F.col("kind").alias("order"), "end", named(F.col("kind"), KINDS).alias("kind"), "value", "owners", "repositories")
    judged = (
        candidates.join(counts, "hash")
        .groupBy("row")
        .agg(
            F.collect_list(F.when(~owned | ~example, span)).alias("found"),
            F.count_if(~example).alias("live"),
            F.count_if(example).alias("examples"),
        )
    )
    return scanned.select("row", "doc_id").join(judged, "row", "left").select(
        "doc_id",
        F.array_sort(F.coalesce("found", F.array())).alias("found"),
        F.coalesce("live", F.lit(0)).alias("live"),
        F.coalesce("examples", F.lit(0)).alias("examples"),
    )


def secrets_by_document(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds secrets, and how many of them look live."""
    found = F.col("found")
    base = F.filter(found, lambda x: x["kind"] != "owned")
    count = lambda kind: F.size(F.filter(found, lambda x: x["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return find_secrets(documents(spark, folder)).select(
        "doc_id",
        *map(count, KINDS[:3]),
        F.sha2(written(base), 256).alias("base_sha256"),
        written(found).alias("spans"),
        F.col("live").alias("n_live"),
        F.col("examples").alias("n_examples"),
    )
